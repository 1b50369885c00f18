"""Named Parquet tables in one folder, one ``<name>.parquet`` per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

RATING_ROWS = "rating_rows"
MOVIE_ROWS = "movie_rows"
USER_FACTORS = "user_factors"
MOVIE_FACTORS = "movie_factors"
TOPIC_RECORDS = "topic_records"
SCORE_STORE = "score_store"
SCORE_RUNS = "score_runs"


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one table of the folder."""
    return spark.read.parquet(table_path(tables_dir, name))


def require_columns(df: DataFrame, columns, what: str) -> None:
    """Fail early, naming the missing columns, when an input lacks required ones."""
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise ValueError(f"{what} lacks required column(s) {missing}; it has {df.columns}")


def id_table(spark: SparkSession, ids, name: str = "user_id", type_name: str = "bigint") -> DataFrame:
    """A one-column table of given ids, such as the users to serve or delete."""
    return spark.createDataFrame([(int(i),) for i in ids], f"{name} {type_name}")


def row_count(df: DataFrame) -> DataFrame:
    """``n_rows``: the number of rows of ``df`` as a one-row table (no rows pass through the driver)."""
    from pyspark.sql import functions as F
    return df.agg(F.count(F.lit(1)).cast("bigint").alias("n_rows"))
