"""Scoring (user, movie) pairs with a factor model given as two tables.

A factor model is a pair of DataFrames ``id, features ARRAY<FLOAT>``, whether it
was fitted here, saved earlier or loaded from anywhere else.  The predicted
rating is the float dot product of the two feature arrays, computed as a
built-in higher-order expression inside whole-stage code generation.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinescope.operators.joins import bounded_join


def dot(u, v, rank: int | None = None) -> Column:
    """Float dot product of two equally long float arrays; NULL when either is NULL.

    With ``rank`` known the sum is unrolled into plain arithmetic that Spark
    compiles; otherwise it folds over the zipped arrays.  Both add the products
    in index order, so they give the same float.
    """
    u = F.col(u) if isinstance(u, str) else u
    v = F.col(v) if isinstance(v, str) else v
    if rank:
        total = u.getItem(0) * v.getItem(0)
        for k in range(1, rank):
            total = total + u.getItem(k) * v.getItem(k)
        return F.when(u.isNotNull() & v.isNotNull(), total)
    return F.aggregate(F.zip_with(u, v, lambda a, b: a * b), F.lit(0.0).cast("float"),
                       lambda acc, x: acc + x)


@dataclass(frozen=True)
class FactorModel:
    """User and item factor tables of one model, each ``id, features``."""

    users: DataFrame
    items: DataFrame

    def user_side(self, name: str = "user_id") -> DataFrame:
        return self.users.select(F.col("id").cast("int").alias(name), F.col("features").alias("user_features"))

    def item_side(self, name: str = "item_id") -> DataFrame:
        return self.items.select(F.col("id").cast("int").alias(name), F.col("features").alias("item_features"))

    @contextmanager
    def kept(self) -> Iterator[FactorModel]:
        """The same model with its tables kept in memory, so that a streaming run reads them once."""
        try:
            yield FactorModel(self.users.persist(), self.items.persist())
        finally:
            self.users.unpersist()
            self.items.unpersist()

    def rank(self) -> int | None:
        """Length of the feature vectors, read from one item row (None for an empty model)."""
        row = self.items.select(F.size("features")).limit(1).collect()
        return int(row[0][0]) if row and row[0][0] and row[0][0] > 0 else None


def attach_factors(pairs: DataFrame, model: FactorModel, user_col: str = "user_id",
                   item_col: str = "item_id", probe: DataFrame | None = None) -> DataFrame:
    """Left-join both factor vectors to each pair; a side the model lacks stays NULL.

    Factor tables are broadcast when proven small and otherwise joined with hot
    keys salted, since a few movies and heavy raters hold a large share of rows.
    ``probe`` (columns ``user_col`` and ``item_col``) is a cheap source of the
    pairs' ids in which hot keys are looked for.
    """
    user_probe = None if probe is None else probe.select(user_col)
    item_probe = None if probe is None else probe.select(item_col)
    with_user = bounded_join(pairs, model.user_side(user_col), user_col, "left", probe=user_probe)
    return bounded_join(with_user, model.item_side(item_col), item_col, "left", probe=item_probe)


def missing_side() -> Column:
    """``user``, ``item`` or ``both`` for a pair the model cannot score, NULL when it can."""
    no_user = F.col("user_features").isNull()
    no_item = F.col("item_features").isNull()
    return (F.when(no_user & no_item, "both").when(no_user, "user").when(no_item, "item"))


def score_pairs(pairs: DataFrame, model: FactorModel, user_col: str = "user_id",
                item_col: str = "item_id", probe: DataFrame | None = None) -> DataFrame:
    """All pairs with ``prediction`` (NULL when unscorable) and ``missing`` (the absent side)."""
    cols = pairs.columns
    joined = attach_factors(pairs, model, user_col, item_col, probe)
    return joined.select(*cols, dot("user_features", "item_features", model.rank()).alias("prediction"),
                         missing_side().alias("missing"))


def predict(pairs: DataFrame, model: FactorModel, user_col: str = "user_id",
            item_col: str = "item_id", probe: DataFrame | None = None) -> DataFrame:
    """Pairs the model can score, with ``prediction``; the rest are dropped (cold start)."""
    cols = pairs.columns
    joined = attach_factors(pairs, model, user_col, item_col, probe)
    return (joined.where(F.col("user_features").isNotNull() & F.col("item_features").isNotNull())
            .select(*cols, dot("user_features", "item_features", model.rank()).alias("prediction")))


def cold_start(pairs: DataFrame, model: FactorModel, user_col: str = "user_id",
               item_col: str = "item_id", probe: DataFrame | None = None) -> DataFrame:
    """Pairs the model cannot score, with ``missing`` = ``user``, ``item`` or ``both``.

    Only whether a side has factors matters, so a flag is joined in place of each vector.
    """
    cols = pairs.columns
    known = FactorModel(*(side.select("id", F.when(F.col("features").isNotNull(), True).alias("features")) for side in (model.users, model.items)))
    joined = attach_factors(pairs, known, user_col, item_col, probe)
    return (joined.where(F.col("user_features").isNull() | F.col("item_features").isNull())
            .select(*cols, missing_side().alias("missing")))
