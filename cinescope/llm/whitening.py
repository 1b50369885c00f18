"""Whitening: embeddings turned into uncorrelated components of variance one.

The components are those of the covariance, found without forming it.  Each task reduces its
centred rows to a small triangle by blockwise QR, triangles are stacked and reduced again
until one is left, and the singular values and vectors of that one are the components.
Vectors are whole numbers, so that sums, means and deviations are exact.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinescope.llm.bidiagonal import right_singular
from cinescope.session import materialize, run_dir
from cinescope.sources.tables import read_table

COMPONENTS = 16
SCALE, OFFSET = 64, 1_000_000
# Triangles that one task stacks, and rows that are reduced at once.
STACKED = 16
BLOCK_ROWS = 4096


@dataclass(frozen=True)
class Whitening:
    """Directions fitted to ``count`` vectors: one a row, with their share of the variance."""

    count: int
    sums: np.ndarray
    directions: np.ndarray
    variances: np.ndarray
    explained: np.ndarray
    identity_error: float = 0.0

    def centred(self, vectors: np.ndarray) -> np.ndarray:
        """``count`` times each vector's distance from the mean, exactly."""
        return self.count * vectors - self.sums

    def whitened(self, vectors: np.ndarray) -> np.ndarray:
        return self.centred(vectors) / self.count @ (self.directions / np.sqrt(self.variances)[:, None]).T


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy().reshape(len(column), -1)


def _column(rows: np.ndarray) -> pa.Array:
    return pa.array(list(rows), pa.list_(pa.from_numpy_dtype(rows.dtype)))


def _totals(vectors: DataFrame, numbers: Callable[[np.ndarray], np.ndarray], of: str) -> np.ndarray:
    """The sums of what ``numbers`` makes of each batch of vectors, place by place; as many as vectors are long or their square."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                yield pa.RecordBatch.from_arrays([_column(numbers(_matrix(batch["vector"])).reshape(1, -1))], ["numbers"])

    sums = (vectors.select("vector").mapInArrow(add, f"numbers array<{of}>").select(F.posexplode("numbers").alias("place", "number"))
            .groupBy("place").agg(F.sum("number")).orderBy("place").collect())
    return np.array([number for _, number in sums], np.int64 if of == "long" else np.float64)


def _triangle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The triangular factor of all rows of a task."""
    triangle = None
    for batch in batches:
        rows = _matrix(batch["row"]) if batch.num_rows else np.zeros((0, 0))
        for at in range(0, len(rows), BLOCK_ROWS):
            some = rows[at:at + BLOCK_ROWS]
            triangle = np.linalg.qr(some if triangle is None else np.vstack([triangle, some]), mode="r")
    if triangle is not None:
        yield pa.RecordBatch.from_arrays([_column(triangle)], ["row"])


def fit_whitening(vectors: DataFrame, components: int = COMPONENTS) -> Whitening | None:
    """The directions of largest variance of the distinct rows of ``vector`` (long arrays of one length); None without rows.

    There are fewer than ``components`` if the vectors vary in fewer directions.
    """
    path = run_dir(vectors.sparkSession, "whitening")
    vectors = materialize(vectors.select("vector").distinct(), f"{path}/distinct")
    count = vectors.count()
    if not count:
        return None
    sums = _totals(vectors, lambda some: some.sum(axis=0), "long")
    mean = Whitening(count, sums, *np.zeros((3, 0)))

    def centre(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([_column(mean.centred(_matrix(batch["vector"])) / count) if batch.num_rows
                                              else pa.array([], pa.list_(pa.float64()))], ["row"])

    rows = materialize(vectors.mapInArrow(lambda batches: _triangle(centre(batches)), "row array<double>"), f"{path}/0")
    turn = 0
    while (height := rows.count()) > len(sums):
        turn += 1
        rows = materialize(rows.repartition(-(-height // (STACKED * len(sums)))).mapInArrow(_triangle, "row array<double>"), f"{path}/{turn}")
    squares, directions = right_singular(np.array([row for row, in rows.collect()]), components)
    kept = squares[:len(directions)]
    found = Whitening(count, sums, directions, kept / count, kept / (squares.sum() or 1))
    if not len(directions):
        return found
    products = _totals(vectors, lambda some: found.whitened(some).T @ found.whitened(some), "double").reshape(len(kept), -1)
    return Whitening(count, sums, directions, found.variances, found.explained, float(np.abs(products / count - np.eye(len(kept))).max()))


def whiten(vectors: DataFrame, by: Whitening) -> DataFrame:
    """``vec_id, component, n, deviation, whitened, explained, identity_error`` for every row and component.

    ``deviation`` is the sum of squares of n times the distance from the mean, or null beyond the range of a long.
    """
    def components(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            some = _matrix(batch["vector"])
            centred = by.centred(some)
            if np.abs(centred).max().astype(float) ** 2 * centred.shape[1] >= 2**62:
                centred = centred.astype(object)
            deviations = [d if d < 2**63 else None for d in (centred**2).sum(axis=1).tolist()]
            yield pa.RecordBatch.from_arrays([batch["vec_id"], pa.array(deviations, pa.int64()), _column(by.whitened(some))],
                                             ["vec_id", "deviation", "values"])

    explained = F.array(*(F.lit(float(share)) for share in by.explained)).cast("array<double>")
    return (vectors.select("vec_id", "vector").mapInArrow(components, "vec_id long, deviation long, values array<double>")
            .select("vec_id", "deviation", F.posexplode("values").alias("place", "whitened"))
            .select("vec_id", (F.col("place") + 1).alias("component"), F.lit(by.count).cast("long").alias("n"), "deviation", "whitened",
                    F.get(explained, F.col("place")).alias("explained"), F.lit(by.identity_error).alias("identity_error")))


def whitened_embeddings(embeddings: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """The whitened components of every embedding, with values rounded down to a sixty-fourth.

    Rows whose vector is null, empty or has a null or non-finite component are left out, and so are
    vectors of another length than most (the longest, if lengths are equally common).  Repeated vectors count
    once in the fit, and each row is given back.  If all vectors are equal there are no components, and so no rows.
    Other columns are ignored.
    """
    real = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    vectors = embeddings.where(real & (F.size("embedding") > 0)).select(
        F.col("vec_id").cast("long"), F.transform("embedding", lambda x: F.floor(SCALE * x.cast("double")) + OFFSET).alias("vector"))
    length = vectors.groupBy(F.size("vector").alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    vectors = vectors.where(F.size("vector") == (length[0] if length else 0))
    fitted = fit_whitening(vectors, components) or Whitening(0, *np.zeros((4, 0)))
    return whiten(vectors if len(fitted.directions) else vectors.limit(0), fitted)


def whitened_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first whitened components of every embedding of the folder."""
    return whitened_embeddings(read_table(spark, tables_dir, "embeddings"))
