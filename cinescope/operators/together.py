"""Movies that the same users like."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinescope.session import materialize, run_dir


def liked_together(clean: DataFrame, min_rating: float = 3.0, min_share: float = 0.01) -> DataFrame:
    """``item_id, other_id, n_both, lift``: pairs of movies that at least ``min_share`` of all users like both.

    A user likes a movie that they rated ``min_rating`` or higher at least once.  A pair is only as common as its
    rarer movie, so rarer ones are left out before pairs are formed, which leaves few movies however many there are.
    """
    path = run_dir(clean.sparkSession, "liked")
    likes = materialize(clean.where(F.col("rating") >= min_rating).select("user_id", "item_id").distinct(), f"{path}/likes")
    n_users = likes.select("user_id").distinct().count()
    is_common = F.col("n") >= min_share * n_users
    common = materialize(likes.groupBy("item_id").agg(F.count("*").alias("n")).where(is_common), f"{path}/common")
    own = F.array_sort(F.collect_list("item_id"))
    lists = likes.join(common, "item_id", "left_semi").groupBy("user_id").agg(own.alias("own"))
    others = lists.select("own", F.posexplode("own").alias("place", "item_id")).select("item_id", F.explode(F.expr("slice(own, place + 2, size(own))")).alias("other_id"))
    pairs = others.groupBy("item_id", "other_id").agg(F.count("*").alias("n")).where(is_common).withColumnRenamed("n", "n_both")
    numbers = [common.select(F.col("item_id").alias(name), F.col("n").alias(f"n_{name}")) for name in ("item_id", "other_id")]
    lift = F.col("n_both") * F.lit(float(n_users)) / (F.col("n_item_id") * F.col("n_other_id").cast("double"))
    return pairs.join(numbers[0], "item_id").join(numbers[1], "other_id").select("item_id", "other_id", "n_both", lift.alias("lift"))
