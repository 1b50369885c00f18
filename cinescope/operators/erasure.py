"""Taking users out of tables for good, with the numbers of rows counted by the write itself."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from cinescope.functions.messages import INTEGER_TYPES, body, field, is_object, json_type


def names_user(value: Column, users: list[int]) -> Column:
    """Whether a message body is a JSON object with one of the users as an integer in ``user`` or ``userId``."""
    message = body(value)
    fields = [field(message, name) for name in ("user", "userId")]
    named = [json_type(f).isin(*INTEGER_TYPES) & F.try_variant_get(f, "$", "bigint").isin(users) for f in fields]
    return is_object(message) & (F.coalesce(named[0], F.lit(False)) | F.coalesce(named[1], F.lit(False)))


def erase(table: DataFrame, is_theirs: Column, path: str) -> tuple[int, int]:
    """Write the table without the rows for which ``is_theirs`` holds to a new ``path``; how many went and how many stayed.

    The new snapshot is read once more to make sure that none of them is left.
    """
    theirs, seen = F.coalesce(is_theirs, F.lit(False)), Observation()
    counts = [F.count_if(theirs).alias("n_deleted"), F.count_if(~theirs).alias("n_kept")]
    table.observe(seen, *counts).where(~theirs).write.parquet(path)
    if not table.sparkSession.read.schema(table.schema).parquet(path).where(theirs).isEmpty():
        raise RuntimeError(f"{path} still holds rows of erased users")
    return seen.get["n_deleted"], seen.get["n_kept"]
