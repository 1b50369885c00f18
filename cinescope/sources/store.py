"""The prediction store: a Parquet table of scored runs, one document per row.

Each row is ``_id, user, movie, title, prediction``; ``_id`` is 24 hex digits.
A run is appended as new files, and every change that removes rows (deleting
users, replacing their runs, compacting copies) writes a new snapshot folder
instead of rewriting the folder it reads.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinescope.sources.tables import id_table

STORE_SCHEMA = "_id string, user bigint, movie bigint, title string, prediction double"
STORE_COLUMNS = ["_id", "user", "movie", "title", "prediction"]


def scan(spark: SparkSession, path: str) -> DataFrame:
    """Every stored prediction with the fixed store schema."""
    return spark.read.schema(STORE_SCHEMA).parquet(path)


def write_snapshot(df: DataFrame, path: str, by_user: bool = False) -> DataFrame:
    """Write ``df`` as a complete store at a new ``path`` and return it read back.

    Files are sorted by user, so a one-user query skips row groups of other users.  Rows that
    come ``by_user`` in each partition already are written as they come.
    """
    rows = df.select(*STORE_COLUMNS)
    (rows if by_user else rows.sortWithinPartitions("user", "movie")).write.mode("errorifexists").parquet(path)
    return scan(df.sparkSession, path)


def _fresh_prefix(store: DataFrame | None) -> str:
    for _ in range(8):
        prefix = uuid.uuid4().hex[:8]
        if store is None or store.where(F.substring("_id", 1, 8) == prefix).limit(1).count() == 0:
            return prefix
    raise RuntimeError("could not find an unused id prefix")


def as_documents(run: DataFrame, store: DataFrame | None = None) -> DataFrame:
    """Store rows for a run of ``user_id, item_id, title, prediction``, each with a fresh unique ``_id``.

    The id is a run prefix that no stored id starts with, followed by the row's
    64-bit position in the run, so new ids never collide with old ones.
    """
    prefix = _fresh_prefix(store)
    suffix = F.lpad(F.lower(F.hex(F.monotonically_increasing_id())), 16, "0")
    return run.select(F.concat(F.lit(prefix), suffix).alias("_id"), F.col("user_id").cast("bigint").alias("user"),
                      F.col("item_id").cast("bigint").alias("movie"), F.col("title"),
                      F.col("prediction").cast("double").alias("prediction"))


def append(run_docs: DataFrame, path: str) -> None:
    """Append store rows to the store at ``path``; earlier rows are untouched and a rerun appends again."""
    run_docs.select(*STORE_COLUMNS).sortWithinPartitions("user", "movie").write.mode("append").parquet(path)


def import_dump(spark: SparkSession, dump_path: str, path: str) -> DataFrame:
    """Start a store at ``path`` from a dump of stored predictions."""
    return write_snapshot(scan(spark, dump_path), path)


def without_users(store: DataFrame, users: DataFrame) -> DataFrame:
    """Store rows whose user is not among ``users`` (a ``user_id`` column)."""
    return store.join(users.select(F.col("user_id").cast("bigint").alias("user")).distinct(), "user", "left_anti") \
        .select(*STORE_COLUMNS)


def delete_users(spark: SparkSession, path: str, users: list[int], new_path: str) -> tuple[DataFrame, int]:
    """Snapshot without the given users' rows, and the number of rows deleted."""
    store = scan(spark, path)
    after = write_snapshot(without_users(store, id_table(spark, users)), new_path)
    return after, store.count() - after.count()


def upsert_runs(spark: SparkSession, path: str, new_runs: DataFrame, served: DataFrame, new_path: str) -> DataFrame:
    """Snapshot where each served user's rows are replaced by the user's new run.

    ``served`` lists the users (``user_id``) whose rows go; ``new_runs`` holds
    their fresh ``user_id, item_id, title, prediction`` rows.  Other users'
    rows are copied unchanged, ids included.
    """
    store = scan(spark, path)
    kept = without_users(store, served)
    fresh = as_documents(new_runs, store)
    return write_snapshot(kept.unionByName(fresh), new_path)
