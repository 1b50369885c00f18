"""Joins whose plan holds up when one key carries a large share of the rows.

A side is broadcast only after its rows and bytes have been counted.  Otherwise the
join shuffles, and keys that are hot on the large side are salted: their rows
spread over several salt values and the matching rows of the other side are
copied once per salt, so no single task receives a hot key's rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Largest row count and size of a side that may be broadcast to every executor.
MAX_BROADCAST_ROWS = 1_000_000
MAX_BROADCAST_BYTES = 256 << 20
# Number of salt values a hot key is spread over.
HOT_KEY_SALTS = 32
# A key is hot when it holds at least this share of the sampled rows.
HOT_KEY_SHARE = 0.002
HOT_KEY_SAMPLE = 0.02


def row_bytes(df: DataFrame) -> Column:
    """About how many bytes a row takes: 8 for each number or array element, and the length of each text."""
    sizes = []
    for name, kind in df.dtypes:
        column = F.col(f"`{name}`")
        if kind in ("string", "binary"):
            sizes.append(F.coalesce(F.octet_length(column), F.lit(0)))
        elif kind == "array<string>":
            sizes.append(F.coalesce(F.octet_length(F.concat_ws("", column)), F.lit(0)))
        elif kind.startswith("array"):
            sizes.append(8 * F.coalesce(F.greatest(F.size(column), F.lit(0)), F.lit(0)))
        else:
            sizes.append(F.lit(8))
    return sum(sizes[1:], sizes[0]).cast("long")


def has_at_most(df: DataFrame, max_rows: int, max_bytes: int = MAX_BROADCAST_BYTES) -> bool:
    """Whether ``df`` is within both bounds, counted in one aggregate that sends a row per task."""
    rows, size = df.agg(F.count(F.lit(1)), F.coalesce(F.sum(row_bytes(df)), F.lit(0))).first()
    return rows <= max_rows and size <= max_bytes


def hot_keys(df: DataFrame, key: str, share: float = HOT_KEY_SHARE,
             fraction: float = HOT_KEY_SAMPLE, seed: int = 17) -> list:
    """Key values holding at least ``share`` of a sample of ``df``.

    The sample only finds the hot values; it never decides which rows are kept.
    At most ``1 / share`` values can qualify, so the list is bounded.
    """
    sample = df.select(key).where(F.col(key).isNotNull()).sample(False, fraction, seed)
    counts = sample.groupBy(key).count()
    total = sample.count()
    if total == 0:
        return []
    limit = max(1, int(1 / share))
    rows = (counts.where(F.col("count") >= share * total)
            .orderBy(F.desc("count")).limit(limit).collect())
    return [r[0] for r in rows]


def salted_join(left: DataFrame, right: DataFrame, key: str, how: str = "inner",
                salts: int = HOT_KEY_SALTS, hot: list | None = None) -> DataFrame:
    """Equi-join on ``key`` that spreads the hot keys of ``left`` over ``salts`` tasks.

    Supports ``inner`` and ``left`` joins, where every left row meets each of its
    right partners exactly once, whatever its salt.
    """
    if how not in ("inner", "left"):
        raise ValueError(f"salted_join supports inner and left joins, not {how}")
    hot = hot_keys(left, key) if hot is None else hot
    if not hot:
        return left.join(right, key, how)
    is_hot_left = F.col(key).isin(hot)
    salt_left = F.when(is_hot_left, F.pmod(F.xxhash64(*[F.col(c) for c in left.columns]), F.lit(salts))).otherwise(0)
    salted_left = left.withColumn("_salt", salt_left.cast("int"))
    salt_values = F.when(F.col(key).isin(hot), F.sequence(F.lit(0), F.lit(salts - 1))).otherwise(F.array(F.lit(0)))
    salted_right = right.withColumn("_salt", F.explode(salt_values))
    return salted_left.join(salted_right, [key, "_salt"], how).drop("_salt")


def bounded_join(left: DataFrame, right: DataFrame, key: str, how: str = "inner",
                 max_broadcast_rows: int = MAX_BROADCAST_ROWS, probe: DataFrame | None = None) -> DataFrame:
    """Join ``left`` to ``right`` on ``key``: broadcast ``right`` if it is proven small, else salt hot keys.

    Hot keys are found on ``probe`` when given: a cheap source of the same key
    values (such as a one-column scan of the raw table ``left`` derives from),
    so finding them does not recompute ``left``'s whole plan.
    """
    if has_at_most(right, max_broadcast_rows):
        return left.join(F.broadcast(right), key, how)
    return salted_join(left, right, key, how, hot=hot_keys(probe if probe is not None else left, key))


def spread(df: DataFrame) -> DataFrame:
    """Spread a scan that yields fewer partitions than the cluster's cores (a small file, one row group).

    Scans of many files are left as they are; the round-robin shuffle is paid
    only when it puts idle cores to work, and it never makes more partitions
    than the session's shuffle-partition setting.
    """
    spark = df.sparkSession
    target = min(spark.sparkContext.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions")))
    if df.rdd.getNumPartitions() < target:
        return df.repartition(target)
    return df
