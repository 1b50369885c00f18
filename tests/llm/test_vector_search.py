"""Vector search against all inner products."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from cinescope.llm import vector_search


def searched(rows, k=5):
    vectors = [(i, np.floor(256 * np.array(v, np.float64)).astype(object)) for i, v in rows
               if i is not None and v and all(x is not None and np.isfinite(x) for x in v)]
    out = []
    for query_id, query in vectors:
        if query_id % 5 == 0:
            scores = sorted((-sum(int(a) * int(b) for a, b in zip(query, v)), i) for i, v in vectors if i != query_id and len(v) == len(query))
            out += [(query_id, rank, i, -s) for rank, (s, i) in enumerate(scores[:k], 1)]
    return sorted(out)


@pytest.mark.parametrize("shard", [4096, 40])
def test_finds_the_largest_products_of_all(spark, monkeypatch, shard):
    monkeypatch.setattr(vector_search, "SHARD_VECTORS", shard)
    some = np.random.default_rng(4)
    rows = [(k, some.normal(size=6).round(1).tolist()) for k in range(150)]
    rows += [(k, [0.5] * 6) for k in range(150, 260)]
    rows += [(300, None), (305, []), (310, [1.0, None, 0.0, 0.0, 0.0, 0.0]), (315, [float("nan")] * 6), (320, [float("inf")] * 6), (None, [1.0] * 6)]
    rows += [(325, [1.0, 2.0]), (326, [3.0, -1.0]), (330, [7.0])]
    embeddings = spark.createDataFrame([(i, v, "x", 1) for i, v in rows], "vec_id long, embedding array<float>, shard string, size int")
    got = vector_search.nearest_by_inner_product(embeddings, F.col("vec_id") % 5 == 0).collect()
    assert sorted(map(tuple, got)) == searched([(i, v and [None if x is None else float(np.float32(x)) for x in v]) for i, v in rows])


def test_products_beyond_exact_floats(spark):
    rows = [(0, [3e6, 1.0]), (1, [3e6, 2.0]), (2, [3e6, 3.0]), (3, [1e30, 0.0])]
    got = vector_search.nearest_by_inner_product(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("vec_id") == 0, k=2).collect()
    assert [tuple(r) for r in got] == [(0, 1, 3, 2**63 - 1), (0, 2, 2, (256 * 3_000_000) ** 2 + 3 * 65536)]


def test_large_queries_among_small_vectors(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "SHARD_VECTORS", 8)
    some = np.random.default_rng(2)
    rows = [(k, (some.normal(size=3) * (1e9 if k % 10 == 0 else 3e4)).tolist()) for k in range(40)]
    got = vector_search.nearest_by_inner_product(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("vec_id") % 5 == 0).collect()
    limit = 2**63 - 1
    expected = [(q, i, max(-limit, min(limit, s))) for q, _, i, s in searched(rows)]
    assert sorted((r.query_id, r.vec_id, r.score) for r in got) == sorted(expected)


def test_queries_copied_for_each_shard_are_not_broadcast(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "SHARD_VECTORS", 8)
    embeddings = spark.range(64).select(F.col("id").alias("vec_id"), F.array(F.col("id").cast("float")).alias("embedding"))
    found = vector_search.nearest_by_inner_product(embeddings, F.col("vec_id") % 5 == 0)
    found.collect()
    assert "BroadcastHashJoin [size" not in found._jdf.queryExecution().executedPlan().toString()


def test_no_vectors(spark):
    none = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert vector_search.nearest_by_inner_product(none, F.col("vec_id") % 50 == 0).collect() == []
