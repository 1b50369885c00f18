"""Connected components of a table of links, found by joins alone."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinescope.session import materialize


def connected_components(links: DataFrame, path: str) -> DataFrame:
    """``node`` and ``component``, the smallest node reachable from it, for every node of ``links`` (``a``, ``b``).

    Each round links every node's neighbours to the smallest of them, first the larger
    neighbours and then the smaller ones, until nothing changes.  The number of rounds
    grows with the logarithm of the longest path.  A round's links are stored below ``path``.
    """
    edges = links.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct()
    edges, before, turn = materialize(edges, f"{path}/0"), None, 0
    while True:
        after = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(20,0)"))).first()
        if after == before:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).union(
                edges.select("v", "v")).distinct()
        before, turn = after, turn + 1
        both = edges.union(edges.select("v", "u")).toDF("u", "v")
        least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        larger = both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = larger.groupBy("u").agg(F.min("v").alias("m"))
        smaller = larger.join(least, "u")
        edges = materialize(smaller.select(F.col("v").alias("u"), F.col("m").alias("v")).where("u <> v")
                            .union(least.select("u", "m")).distinct(), f"{path}/{turn}")
