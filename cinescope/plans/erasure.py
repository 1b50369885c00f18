"""Erasing users from every table that knows them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinescope.functions.convert import to_int32
from cinescope.operators.erasure import erase, names_user
from cinescope.session import run_dir
from cinescope.sources.tables import RATING_ROWS, SCORE_RUNS, SCORE_STORE, TOPIC_RECORDS, USER_FACTORS, read_table, table_path


def erase_users(spark: SparkSession, tables_dir: str, users: tuple[int, ...] = (10, 16), out_dir: str | None = None) -> DataFrame:
    """``table_name, n_deleted, n_kept`` after writing new snapshots of five tables without the users' rows.

    The snapshots are tables of the same names in ``out_dir``; the tables they come from stay as they are, for whoever runs
    the job to remove once nothing reads them.  Rows without a usable user id belong to nobody and stay.
    """
    out_dir, ids = out_dir or run_dir(spark, "erased"), list(users)
    theirs = {RATING_ROWS: to_int32("userId").isin(ids), USER_FACTORS: F.col("id").isin(ids), TOPIC_RECORDS: names_user(F.col("value"), ids),
              SCORE_STORE: F.col("user").isin(ids), SCORE_RUNS: F.col("user").isin(ids)}
    rows = [(name, *erase(read_table(spark, tables_dir, name), is_theirs, table_path(out_dir, name))) for name, is_theirs in theirs.items()]
    return spark.createDataFrame(rows, "table_name string, n_deleted bigint, n_kept bigint")
