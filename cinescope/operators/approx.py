"""Approximate summaries of clean ratings that stay cheap at any scale."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# HyperLogLog sketch size (log2 of buckets): about 0.8 % relative standard error,
# and exact in its small-list mode for movies with few raters.
HLL_LG_K = 14
QUANTILES = (0.1, 0.25, 0.5, 0.75, 0.9)
# percentile_approx accuracy; its rank error is at most 1 / accuracy of the row count.
QUANTILE_ACCURACY = 10_000


def approx_distinct_raters(clean: DataFrame, lg_k: int = HLL_LG_K) -> DataFrame:
    """``item_id, est_users``: distinct raters per movie from mergeable HLL sketches.

    Sketches are built per partition and merged, so a movie holding a third
    of all ratings sends one small sketch per task instead of its rows.
    """
    return (clean.groupBy("item_id")
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg("user_id", lg_k)).cast("bigint").alias("est_users")))


def approx_rating_quantiles(clean: DataFrame, quantiles=QUANTILES, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """``q, value``: for each q, a rating value whose rank is within 1 / accuracy of q."""
    values = F.percentile_approx("rating", list(quantiles), accuracy)
    qs = F.array(*[F.lit(float(q)) for q in quantiles])
    return (clean.agg(values.alias("v"))
            .select(F.inline(F.arrays_zip(qs.alias("q"), F.col("v").alias("value"))))
            .select(F.col("q").cast("double"), F.col("value").cast("float")))


def frequent_items(popularity: DataFrame, share: float = 0.01) -> DataFrame:
    """``item_id, est_ratings`` of movies holding at least ``share`` of all clean ratings.

    Counts come from the map-side combined per-movie aggregate, whose output
    has one row per movie, so the counts reported are exact.
    """
    total = popularity.agg(F.sum("n_ratings")).scalar()
    return (popularity.where(F.col("n_ratings") >= F.lit(share) * total)
            .select("item_id", F.col("n_ratings").cast("bigint").alias("est_ratings")))


def bernoulli_sample(df: DataFrame, key_cols, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """Keep each row independently with probability ``fraction``, decided by a seeded hash of ``key_cols``.

    The key must identify a row; the decision then depends neither on
    partitioning nor on row order, so a rerun or a retried task keeps the same rows.
    """
    h = F.xxhash64(F.lit(seed), *[F.col(c) for c in key_cols])
    u = h.bitwiseAND(F.lit((1 << 53) - 1)).cast("double") / float(1 << 53)
    return df.where(u < F.lit(fraction))
