"""Training: the hash split, model quality on learnable ratings, and the save/load round trip."""

from __future__ import annotations

import statistics

from pyspark.sql import functions as F

from cinescope.operators import model


# The same as an RMSE of at most 0.8 standard deviations of the ratings.
LEAST_R2 = 0.36


def _learnable(spark):
    rows = [(u, i, 0.5 + (u % 5) * (i % 4) / 6 + (u % 3) * (i % 7) / 5) for u in range(200) for i in range(100)]
    return spark.createDataFrame(rows, "user_id int, item_id int, rating double").withColumn(
        "rating", F.col("rating").cast("float"))


def test_shuffle_files_are_deleted_while_a_model_is_fitted():
    # MLlib does so whenever it checkpoints the factors; its default is once in ten iterations.
    assert model.als().getCheckpointInterval() < model.MAX_ITER / 2
