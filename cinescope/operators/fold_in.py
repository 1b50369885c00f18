"""Factors for users whom a model lacks, from their ratings and the movies' fixed factors.

A user's factors are the non-negative ones that minimise the squared errors of their ratings plus
a penalty that grows with the number of ratings, as in training.  All that this needs of the
ratings is a small matrix of sums, which Spark adds up, so a user may have any number of ratings.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinescope.operators.joins import bounded_join
from cinescope.operators.scoring import FactorModel

MAX_SWEEPS = 20_000


def least_squares(products: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """For each row, the x >= 0 with the least x'Ax - 2b'x, for positive definite A in ``products`` and b in ``targets``.

    One component is solved for at a time, for all rows at once, until none changes.
    """
    found = np.zeros_like(targets)
    for _ in range(MAX_SWEEPS):
        before = found.copy()
        for k in range(targets.shape[1]):
            left = targets[:, k] - np.einsum("ij,ij->i", products[:, k], found)
            found[:, k] = np.maximum(0, found[:, k] + left / products[:, k, k])
        if (np.abs(found - before) <= 1e-13 * np.abs(found).max(axis=1, keepdims=True)).all():
            break
    return found


def without_factors(users: DataFrame, model: FactorModel) -> DataFrame:
    """The distinct ids of ``users`` (``user_id``) whom the model lacks."""
    return users.distinct().join(model.user_side().select("user_id"), "user_id", "left_anti")


def fold_in(ratings: DataFrame, model: FactorModel, reg_param: float) -> DataFrame:
    """``user_id, n_ratings, features, loss`` for each user of ``ratings`` whom the model lacks.

    Only ratings of movies with factors count, every row by itself, and users without any get no row.
    ``loss`` is the sum that the features minimise.
    """
    rank = model.rank() or 0
    known = model.users.select(F.col("id").cast("int").alias("user_id"), F.lit(True).alias("_known"))
    new = bounded_join(ratings.select("user_id", "item_id", F.col("rating").cast("double").alias("rating")), known, "user_id", "left").where("_known is null")
    rated = bounded_join(new.drop("_known"), model.item_side(), "item_id", "left").where("item_features is not null")
    factor = [F.col("item_features")[k].cast("double") for k in range(rank)]
    products = [F.sum(factor[i] * factor[j]) for i in range(rank) for j in range(i + 1)]
    sums = rated.groupBy("user_id").agg(F.count("*").alias("n_ratings"), F.sum(F.col("rating") ** 2).alias("squares"),
                                        F.array(*(F.sum(F.col("rating") * f) for f in factor)).cast("array<double>").alias("targets"),
                                        F.array(*products).cast("array<double>").alias("products"))

    def solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            count, targets = batch["n_ratings"].to_numpy(), batch["targets"].flatten().to_numpy().reshape(-1, rank)
            matrix = np.zeros((len(count), rank, rank))
            rows, columns = np.tril_indices(rank)
            matrix[:, rows, columns] = matrix[:, columns, rows] = batch["products"].flatten().to_numpy().reshape(len(count), -1)
            matrix[:, range(rank), range(rank)] += reg_param * count[:, None]
            found = least_squares(matrix, targets)
            loss = batch["squares"].to_numpy() - 2 * (targets * found).sum(axis=1) + np.einsum("ni,nij,nj->n", found, matrix, found)
            yield pa.RecordBatch.from_arrays([batch["user_id"], batch["n_ratings"], pa.array([*found.astype(np.float32)], pa.list_(pa.float32())),
                                              pa.array(loss)], ["user_id", "n_ratings", "features", "loss"])

    return sums.mapInArrow(solve, "user_id int, n_ratings bigint, features array<float>, loss double")
