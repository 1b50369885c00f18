"""Queries over stored predictions: filters, total orders, pages and their summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cinescope.functions.scores import band_label, round_score, score_band
from cinescope.session import materialize, run_dir

def store_order() -> list:
    """Total order of stored predictions: best score first, then user, movie, title (NULL first) and id."""
    return [F.desc("prediction"), F.asc("user"), F.asc("movie"), F.asc_nulls_first("title"), F.asc("_id")]
MIN_PAGE_ROWS = 5


def filter_user(store: DataFrame, user: int | None) -> DataFrame:
    """Rows of one user; every row when ``user`` is None."""
    return store if user is None else store.where(F.col("user") == F.lit(user))


def filter_min_score(store: DataFrame, minimum: float) -> DataFrame:
    """Rows scoring at least ``minimum`` when it is above 0; every row otherwise."""
    return store.where(F.col("prediction") >= F.lit(float(minimum))) if minimum > 0 else store


def top_rows(store: DataFrame, limit: int, order=None) -> DataFrame:
    """The first ``limit`` rows in ``order`` with ``rank`` 1..n; a distributed top-k, then n rows numbered."""
    order = order or store_order()
    head = store.orderBy(*order).limit(limit)
    return head.withColumn("rank", F.row_number().over(Window.orderBy(*order)))


def query_recommendations(store: DataFrame, user: int | None = None, minimum: float = 0.0,
                          limit: int = 100) -> DataFrame:
    """``rank, _id, user, movie, title, prediction``: the best ``limit`` rows after both filters."""
    rows = top_rows(filter_min_score(filter_user(store, user), minimum), limit)
    return rows.select("rank", "_id", "user", "movie", "title", "prediction")


def report_page(store: DataFrame, user: int | None = None, threshold: float = 3.0, limit: int = 20) -> DataFrame:
    """``rank, user_id, item_id, title, score``: one page, best first, scores rounded to hundredths."""
    rows = top_rows(filter_min_score(filter_user(store, user), threshold), limit)
    return rows.select("rank", F.col("user").alias("user_id"), F.col("movie").alias("item_id"), "title",
                       round_score("prediction").alias("score"))


def _when_page_large_enough(page: DataFrame, result: DataFrame) -> DataFrame:
    n = page.agg(F.count(F.lit(1))).scalar()
    return result.where(n >= MIN_PAGE_ROWS)


def page_histogram(page: DataFrame, score: str = "score") -> DataFrame:
    """``band, label, n`` for bands 1..5 (empty bands count 0); empty when the page has under 5 rows."""
    spark = page.sparkSession
    counts = page.select(score_band(score).alias("band")).where(F.col("band").isNotNull()).groupBy("band").count()
    bands = spark.range(1, 6).select(F.col("id").cast("int").alias("band"))
    hist = (bands.join(counts, "band", "left")
            .select("band", band_label("band").alias("label"), F.coalesce("count", F.lit(0)).cast("bigint").alias("n")))
    return _when_page_large_enough(page, hist)


def page_stats(page: DataFrame, score: str = "score") -> DataFrame:
    """``statistic, value``: mean, min, max and sample stddev of the page, each rounded to hundredths."""
    s = F.col(score).cast("double")
    wide = page.agg(F.avg(s).alias("mean"), F.min(s).alias("min"), F.max(s).alias("max"),
                    F.stddev_samp(s).alias("stddev"))
    long = wide.unpivot([], ["mean", "min", "max", "stddev"], "statistic", "value")
    return _when_page_large_enough(page, long.select("statistic", round_score("value").alias("value")))


def score_stats(store: DataFrame) -> DataFrame:
    """``n, mean, min, max, stddev`` of every stored score, unrounded; stddev NULL below 2 rows."""
    p = F.col("prediction").cast("double")
    return store.agg(F.count(F.lit(1)).cast("bigint").alias("n"), F.avg(p).alias("mean"), F.min(p).alias("min"),
                     F.max(p).alias("max"), F.stddev_samp(p).alias("stddev"))


def rounded_scores(store: DataFrame) -> DataFrame:
    return store.select("_id", round_score("prediction").alias("score"))


def banded_scores(store: DataFrame) -> DataFrame:
    scored = rounded_scores(store)
    return scored.select("_id", "score", score_band("score").alias("band"),
                         band_label(score_band("score")).alias("label"))


def list_users(store: DataFrame) -> DataFrame:
    """Distinct users with stored predictions, ascending."""
    return store.select(F.col("user").alias("user_id")).distinct().orderBy("user_id")


def store_summary(store: DataFrame) -> DataFrame:
    """One row: the store's row count and every field of one stored row (NULLs for an empty store)."""
    sample = F.min(F.struct("_id", "user", "movie", "title", "prediction"))
    agg = store.agg(F.count(F.lit(1)).cast("bigint").alias("n_rows"), sample.alias("s"))
    return agg.select("n_rows", F.col("s._id").alias("sample_id"), F.col("s.user").alias("sample_user"),
                      F.col("s.movie").alias("sample_movie"), F.col("s.title").alias("sample_title"),
                      F.col("s.prediction").alias("sample_prediction"))


RUN_FIELDS = ["user", "movie", "title", "prediction"]


def duplicate_runs(store: DataFrame) -> DataFrame:
    """``user, movie, title, prediction, n_copies`` for stored rows repeated apart from their id."""
    return (store.groupBy(*RUN_FIELDS).agg(F.count(F.lit(1)).alias("n_copies"))
            .where(F.col("n_copies") >= 2))


def compacted(store: DataFrame) -> DataFrame:
    """One row per group of equal (user, movie, title, prediction): the one with the smallest id."""
    return (store.groupBy(*RUN_FIELDS).agg(F.min("_id").alias("_id"))
            .select("_id", *RUN_FIELDS))


def global_positions(df: DataFrame, order, name: str = "position") -> DataFrame:
    """Number every row 1..n in a total ``order`` without moving all rows into one task.

    Rows are range-partitioned and sorted, and each row takes its place within
    its partition from ``monotonically_increasing_id`` (whose low 33 bits count
    rows within a partition).  The sorted rows are written once under the
    shared folder so the numbers stay fixed, and each partition's row count
    gives its starting offset.
    """
    numbered = (df.orderBy(*order)
                .withColumn("_part", F.spark_partition_id())
                .withColumn("_row", F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1))))
    sorted_df = materialize(numbered, f"{run_dir(df.sparkSession, 'positions')}/rows")
    sizes = sorted_df.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"))
    offsets = sizes.select("_part", (F.sum("_size").over(Window.orderBy("_part")) - F.col("_size")).alias("_offset"))
    return (sorted_df.join(F.broadcast(offsets), "_part")
            .withColumn(name, (F.col("_offset") + F.col("_row") + 1).cast("bigint"))
            .drop("_part", "_offset", "_row"))
