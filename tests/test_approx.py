"""Approximate summaries checked against exact answers, and the seeded sample."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from cinescope.plans import preparation
from tests.conftest import tables


def test_distinct_raters_within_bound(spark):
    folder = tables("sf0.01")
    clean = preparation.clean_ratings(spark, folder)
    exact = {r.item_id: r.n for r in clean.groupBy("item_id").agg(F.countDistinct("user_id").alias("n")).collect()}
    got = {r.item_id: r.est_users for r in preparation.approx_distinct_raters(spark, folder).collect()}
    assert set(got) == set(exact)
    assert all(abs(got[i] - exact[i]) <= max(0.05 * exact[i], 2) for i in exact)


def test_quantiles_within_rank_error(spark):
    folder = tables("sf0.01")
    values = sorted(r.rating for r in preparation.clean_ratings(spark, folder).select("rating").collect())
    n = len(values)
    for r in preparation.approx_rating_quantiles(spark, folder).collect():
        assert r.value in values
        at_most = sum(v <= r.value for v in values)
        below = sum(v < r.value for v in values)
        assert at_most >= (r.q - 0.01) * n and below <= (r.q + 0.01) * n


def test_frequent_movies(spark):
    folder = tables("sf0.01")
    pop = {r.item_id: r.n_ratings for r in preparation.item_popularity(spark, folder).collect()}
    total = sum(pop.values())
    got = {r.item_id: r.est_ratings for r in preparation.approx_top_movies(spark, folder).collect()}
    assert {i for i, c in pop.items() if c >= 0.01 * total} <= set(got)
    assert all(pop[i] >= 0.009 * total and abs(c - pop[i]) <= 0.001 * total for i, c in got.items())


def test_sample_is_seeded_and_sized(spark):
    folder = tables("sf0.01")
    n = preparation.clean_ratings(spark, folder).count()
    a = preparation.sample_ratings(spark, folder).collect()
    b = preparation.sample_ratings(spark, folder).collect()
    assert sorted(a, key=str) == sorted(b, key=str)
    assert abs(len(a) - 0.01 * n) <= 4 * math.sqrt(n * 0.01 * 0.99)
    clean = {}
    for r in preparation.clean_ratings(spark, folder).collect():
        clean[tuple(r)] = clean.get(tuple(r), 0) + 1
    for r in a:
        assert clean.get(tuple(r), 0) > 0
    preview = preparation.preview_rows(spark, folder, n=5).collect()
    assert len(preview) == 5 and all(tuple(r) in clean for r in preview)
