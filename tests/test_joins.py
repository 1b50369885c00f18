"""Skew-safe joins give the same rows as a plain join."""

from __future__ import annotations

from collections import Counter

from cinescope.operators import joins


def test_salted_join_equals_plain_join_with_a_hot_key(spark):
    # One key holds a third of the left rows; the right side has two rows for it.
    left = spark.range(3000).selectExpr("CASE WHEN id % 3 = 0 THEN 1 ELSE id END AS k", "id AS v")
    right = spark.createDataFrame([(1, "a"), (1, "b"), (2, "c"), (5, None)], "k bigint, t string")
    for how in ("inner", "left"):
        plain = Counter(map(tuple, left.join(right, "k", how).collect()))
        salted = Counter(map(tuple, joins.salted_join(left, right, "k", how).collect()))
        assert salted == plain
        assert joins.hot_keys(left, "k", fraction=0.5) == [1]


def test_bounded_join_checks_size_before_broadcast(spark):
    left = spark.range(100).selectExpr("id % 7 AS k", "id")
    right = spark.range(7).selectExpr("id AS k", "id * 10 AS w")
    assert joins.has_at_most(right, 7) and not joins.has_at_most(right, 6)
    a = Counter(map(tuple, joins.bounded_join(left, right, "k", "left", max_broadcast_rows=10).collect()))
    b = Counter(map(tuple, joins.bounded_join(left, right, "k", "left", max_broadcast_rows=3).collect()))
    assert a == b == Counter(map(tuple, left.join(right, "k", "left").collect()))


def _rows(df):
    return Counter(tuple(tuple(v) if isinstance(v, list) else v for v in r) for r in df.collect())


def test_salted_path_with_a_probe_matches_a_plain_join(spark):
    from cinescope.plans import preparation, serving
    from tests.conftest import tables
    folder = tables("sf0.001")
    clean = preparation.clean_ratings(spark, folder)
    model = serving.factor_model(spark, folder)
    probe = serving._id_probe(spark, folder)
    for key, side in (("user_id", model.user_side()), ("item_id", model.item_side())):
        salted = joins.bounded_join(clean, side, key, "left", max_broadcast_rows=0, probe=probe.select(key))
        assert _rows(salted) == _rows(clean.join(side, key, "left"))
