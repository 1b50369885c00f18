"""Exact search for the vectors with the largest inner products, with a KD-tree per shard.

Vectors are dealt into shards of bounded size, and each shard is split at medians into
a tree whose nodes keep the tight box around their vectors.  The box bounds the inner
product of anything inside with a query, so a search visits the most promising
node first and stops when no box can beat the k-th result.  A first search of a
single shard gives each query a score that k vectors reach; every other search starts
from it.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cinescope.sources.tables import read_table

SCALE = 256
SHARD_VECTORS = 4096
LEAF_VECTORS = 64

FOUND_SCHEMA = "query_id long, vec_id long, score long"


as_integers = np.frompyfunc(int, 1, 1)


def scaled(components: np.ndarray) -> np.ndarray:
    """Whole-numbered components: floats where every inner product is exact in them, else Python integers."""
    whole = np.floor(SCALE * components)
    return whole if np.abs(whole).max(initial=0) ** 2 * whole.shape[1] < 2**53 else as_integers(whole)


class Shard:
    """A KD-tree over some vectors."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids, self.vectors = ids, vectors
        self.rows: list[np.ndarray | None] = []
        self.children: list[tuple[int, int]] = []
        self.low, self.high, self.least_id = [], [], []
        self._grow(np.arange(len(ids)))
        self.low, self.high = np.stack(self.low), np.stack(self.high)

    def _grow(self, rows: np.ndarray) -> int:
        node, some = len(self.rows), self.vectors[rows]
        low, high = some.min(axis=0), some.max(axis=0)
        self.rows.append(rows)
        self.children.append((0, 0))
        self.low.append(low)
        self.high.append(high)
        self.least_id.append(int(self.ids[rows].min()))
        if len(rows) > LEAF_VECTORS and (high > low).any():
            order = np.argsort(some[:, np.argmax(high - low)], kind="stable")
            half = len(rows) // 2
            self.rows[node] = None
            self.children[node] = (self._grow(rows[order[:half]]), self._grow(rows[order[half:]]))
        return node

    def search(self, query_ids: np.ndarray, queries: np.ndarray, floors: list[int | None], k: int) -> Iterator[tuple[int, int, int]]:
        """Each query's up to ``k`` best vectors that reach its floor: query id, vector id and score."""
        vectors, low, high = self.vectors, self.low, self.high
        if vectors.dtype != queries.dtype:  # products of floats and large integers would be rounded
            queries, vectors, low, high = map(as_integers, (queries, vectors, low, high))
        bounds = np.maximum(queries, 0) @ high.T + np.minimum(queries, 0) @ low.T
        for query_id, query, bound, floor in zip(query_ids.tolist(), queries, bounds, floors):
            best: list[tuple[int, int]] = []  # as score and negated id, worst first
            least = (-float("inf") if floor is None else floor, -float("inf"))
            nodes = [(-bound[0], self.least_id[0], 0)]
            while nodes and (-nodes[0][0], -nodes[0][1]) >= least:
                node = heapq.heappop(nodes)[2]
                rows = self.rows[node]
                if rows is None:
                    for child in self.children[node]:
                        heapq.heappush(nodes, (-bound[child], self.least_id[child], child))
                    continue
                scores = vectors[rows] @ query
                for at in np.flatnonzero(scores >= least[0]).tolist():
                    one = (int(scores[at]), -int(self.ids[rows[at]]))
                    if -one[1] != query_id and one >= least:
                        (heapq.heappush if len(best) < k else heapq.heappushpop)(best, one)
                        least = max(least, best[0]) if len(best) == k else least
            yield from ((query_id, -negated, score) for score, negated in best)


def _search(k: int):
    """Search the shard in every row for the queries beside it; the rows of a shard come one after another."""
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name, shard = None, None
        for batch in batches:
            for row in range(batch.num_rows):
                size, number, members, queries, floors = (batch[c][row] for c in ("size", "shard", "members", "queries", "floors"))
                if name != (size.as_py(), number.as_py()):
                    name, shard = (size.as_py(), number.as_py()), Shard(*_unpacked(members.values, size.as_py()))
                found = [*shard.search(*_unpacked(queries.values, size.as_py()), floors.as_py(), k)]
                ids, vectors, scores = zip(*found) if found else ((), (), ())
                limit = 2**63 - 1
                yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(vectors, pa.int64()),
                                                  pa.array([max(-limit, min(limit, s)) for s in scores], pa.int64())], ["query_id", "vec_id", "score"])
    return search


def _unpacked(members: pa.StructArray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The ids and whole-numbered vectors of an array of them."""
    ids, vectors = members.flatten()
    return ids.to_numpy(), scaled(vectors.flatten().to_numpy().reshape(len(ids), size))


def _grouped(vectors: DataFrame, groups: int, name: str, members: str) -> DataFrame:
    """Vectors of one length gathered into groups of bounded size, dealt by id."""
    return (vectors.groupBy("size", F.pmod(F.xxhash64("vec_id"), F.lit(groups)).cast("int").alias(name))
            .agg(F.collect_list(F.struct("vec_id", "vector")).alias(members)))


def nearest_by_inner_product(embeddings: DataFrame, is_query: Column, k: int = 5) -> DataFrame:
    """The ``k`` largest inner products of each query with all vectors but its own.

    Components are scaled by 256 and rounded down, so scores are whole numbers; one beyond
    the range of a long is given as its end.  Equal scores go to the smaller ``vec_id``.  A query
    gets all its partners if there are fewer than ``k``.  Rows whose id or vector is null, or whose
    vector holds a null or non-finite component, take no part, and vectors only meet
    vectors of their length.  Rows that repeat an id are the same vector to that query and are
    kept apart for others.  Other columns are ignored.
    """
    real = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    vectors = embeddings.where(F.col("vec_id").isNotNull() & real & (F.size("embedding") > 0)).select(
        F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>").alias("vector"), F.size("embedding").alias("size"))
    total, asked = vectors.agg(F.count("*"), F.count(F.when(is_query, 1))).first()
    shards, blocks = -(-total // SHARD_VECTORS) or 1, -(-asked // SHARD_VECTORS) or 1
    trees = _grouped(vectors, shards, "shard", "members")
    queries = _grouped(vectors.where(is_query), blocks, "block", "queries")

    # A score that k vectors of one shard reach, for each query that has so many there.
    no_floors = F.transform("queries", lambda q: F.lit(None).cast("long"))
    home = trees.hint("merge").join(queries.withColumn("shard", F.col("block")).withColumn("floors", no_floors), ["size", "shard"])
    floors = (home.select("size", "shard", "members", "queries", "floors").mapInArrow(_search(k), FOUND_SCHEMA)
              .groupBy("query_id").agg(F.when(F.count("*") >= k, F.min("score")).alias("floor")))
    asking = (vectors.where(is_query).join(floors, F.col("vec_id") == F.col("query_id"), "left")
              .groupBy("size", F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int").alias("block"))
              .agg(F.collect_list(F.struct("vec_id", "vector", "floor")).alias("_q"))
              .select("size", F.explode(F.sequence(F.lit(0), F.lit(shards - 1))).alias("shard"),
                      F.transform("_q", lambda q: F.struct(q["vec_id"].alias("vec_id"), q["vector"].alias("vector"))).alias("queries"),
                      F.col("_q.floor").alias("floors")))
    # Each shard gets all queries, far more than Spark estimates, so these must never be broadcast.
    found = (trees.hint("merge").join(asking, ["size", "shard"]).select("size", "shard", "members", "queries", "floors")
             .mapInArrow(_search(k), FOUND_SCHEMA))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def similar_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five best partners of every fiftieth vector of the folder."""
    return nearest_by_inner_product(read_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 50 == 0)
