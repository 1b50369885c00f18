"""Training: a repeatable train/test split and MLlib's non-negative ALS.

The split hashes the (user, movie) pair, so it does not depend on partitioning
or row order and every rating of a pair lands on one side.  Fitting, saving and
loading use ``pyspark.ml.recommendation``; the fitted model's factor tables are
exposed as a ``FactorModel`` so one scoring path serves every model.
"""

from __future__ import annotations

from pyspark.ml.recommendation import ALS, ALSModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinescope.operators.scoring import FactorModel

SPLIT_SEED = 42
TRAIN_PERCENT = 80

# Training settings of the served model: rank 10, 10 iterations, regularisation 0.1, non-negative factors.
RANK = 10
MAX_ITER = 10
REG_PARAM = 0.1
ALS_SEED = 42
# Factors are checkpointed every so many iterations, upon which MLlib deletes the shuffle files that led to them.
CHECKPOINT_ITERATIONS = 3


def split_bucket(user_col: str = "user_id", item_col: str = "item_id", seed: int = SPLIT_SEED) -> Column:
    """0..99 from the first 8 hex digits of md5('<seed>:<user>:<item>') read as an unsigned number."""
    digest = F.md5(F.concat_ws(":", F.lit(str(seed)), F.col(user_col).cast("string"), F.col(item_col).cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint") % 100


def hash_split(clean: DataFrame, seed: int = SPLIT_SEED, train_percent: int = TRAIN_PERCENT) -> DataFrame:
    """Every row with ``side`` = ``train`` or ``test``, decided by its (user, movie) pair alone."""
    side = F.when(split_bucket(seed=seed) < train_percent, "train").otherwise("test")
    return clean.withColumn("side", side)


def train_side(split: DataFrame) -> DataFrame:
    return split.where(F.col("side") == "train").drop("side")


def test_side(split: DataFrame) -> DataFrame:
    return split.where(F.col("side") == "test").drop("side")


def als(rank: int = RANK, max_iter: int = MAX_ITER, reg_param: float = REG_PARAM, seed: int = ALS_SEED,
        nonnegative: bool = True, user_col: str = "user_id", item_col: str = "item_id",
        rating_col: str = "rating", num_blocks: int | None = None) -> ALS:
    """The ALS estimator with the served model's defaults and an explicit seed."""
    est = ALS(rank=rank, maxIter=max_iter, regParam=reg_param, seed=seed, nonnegative=nonnegative,
              userCol=user_col, itemCol=item_col, ratingCol=rating_col, coldStartStrategy="drop",
              implicitPrefs=False, checkpointInterval=CHECKPOINT_ITERATIONS)
    if num_blocks:
        est = est.setNumUserBlocks(num_blocks).setNumItemBlocks(num_blocks)
    return est


# MLlib's own number of user and item blocks, kept on small clusters.
LEAST_BLOCKS = 10


def fit(train: DataFrame, **params) -> ALSModel:
    """Fit ALS on ``user_id, item_id, rating`` rows; rows with a NULL field never reach MLlib.

    Users and movies are dealt into as many blocks as the cluster has cores, unless ``num_blocks`` is given.
    """
    rows = train.select("user_id", "item_id", F.col("rating").cast("float")).dropna()
    params.setdefault("num_blocks", max(LEAST_BLOCKS, train.sparkSession.sparkContext.defaultParallelism))
    return als(**params).fit(rows)


def save(model: ALSModel, path: str) -> None:
    """Save the model, replacing any model already at ``path``."""
    model.write().overwrite().save(path)


def load(path: str) -> ALSModel:
    return ALSModel.load(path)


def factors(model: ALSModel) -> FactorModel:
    """The model's factor tables as ``id, features``."""
    return FactorModel(users=model.userFactors, items=model.itemFactors)


def long_form(model: ALSModel) -> DataFrame:
    """``side, id, features``: one row per user (side ``user``) and per movie (side ``item``)."""
    users = model.userFactors.select(F.lit("user").alias("side"), F.col("id").cast("int").alias("id"),
                                     F.col("features").cast("array<float>").alias("features"))
    items = model.itemFactors.select(F.lit("item").alias("side"), F.col("id").cast("int").alias("id"),
                                     F.col("features").cast("array<float>").alias("features"))
    return users.unionByName(items)


def transform(model: ALSModel, pairs: DataFrame) -> DataFrame:
    """MLlib's own scoring of ``user_id, item_id`` pairs; unknown ids are dropped."""
    return model.transform(pairs)
