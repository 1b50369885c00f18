"""Versions of the model, users folded in, and the quality of an order, against plain Python."""

from __future__ import annotations

import itertools
import math

import numpy as np
import pytest

from cinescope.operators.fold_in import fold_in
from cinescope.operators.scoring import FactorModel
from cinescope.plans import serving
from cinescope.sources import models
from tests.conftest import tables

FACTORS = "id int, features array<float>"


def test_serving_follows_the_log_and_an_earlier_version_can_return(spark, tmp_path):
    registry, folder = str(tmp_path), tables("sf0.001")
    assert models.served_version(spark, registry) is None
    with pytest.raises(ValueError):
        models.restore_previous(spark, registry)
    first, second = (models.save_version(spark.createDataFrame([(10, [float(k), 0.0])], FACTORS), spark.createDataFrame([(1, [1.0, 0.0])], FACTORS), registry)
                     for k in (1, 2))
    score = lambda: [r.prediction for r in serving.recommend_popular_for_user(spark, folder, 10, n=10_000, model_path=registry).collect()]
    models.serve(spark, registry, first)
    assert set(score()) == {1.0}
    models.serve(spark, registry, second)
    assert set(score()) == {2.0}
    assert models.restore_previous(spark, registry) == first and set(score()) == {1.0}
    assert [r.version for r in models.switches(spark, registry).orderBy("number").collect()] == [first, second, first]


def least(features, ratings, penalty):
    """The best of the solutions that each choice of positive components gives."""
    a, b, best = np.array(features, float), np.array(ratings, float), None
    for size in range(a.shape[1] + 1):
        for some in itertools.combinations(range(a.shape[1]), size):
            x, some = np.zeros(a.shape[1]), list(some)
            x[some] = np.linalg.solve(a[:, some].T @ a[:, some] + penalty * len(b) * np.eye(size), a[:, some].T @ b)
            loss = ((b - a @ x) ** 2).sum() + penalty * len(b) * (x**2).sum()
            if (x >= 0).all() and (best is None or loss < best[1]):
                best = x, loss
    return best


def test_folded_in_users_have_the_least_loss(spark):
    some = np.random.default_rng(3)
    items = [(k, some.random(4).round(2).tolist()) for k in range(30)]
    ratings = [(user, int(some.integers(0, 40)), float(some.integers(-2 if user == 5 else 1, 11)) / 2) for user in range(1, 9) for _ in range(3 * user)]
    ratings += [(20, 1, -1.0), (20, 2, 0.0), (21, 99, 4.0), ratings[0]]
    model = FactorModel(spark.createDataFrame([(2, [1.0] * 4)], FACTORS), spark.createDataFrame(items, FACTORS))
    got = {r.user_id: r for r in fold_in(spark.createDataFrame(ratings, "user_id int, item_id int, rating float"), model, 0.1).collect()}
    factors = dict(items)
    expected = {u: [(factors[i], r) for v, i, r in ratings if v == u and i in factors] for u in {r[0] for r in ratings} - {2}}
    assert set(got) == {u for u, rows in expected.items() if rows}
    for user, row in got.items():
        x, loss = least(*zip(*expected[user]), 0.1)
        assert row.n_ratings == len(expected[user]) and row.loss == pytest.approx(loss, abs=1e-6)
        np.testing.assert_allclose(row.features, x, atol=1e-5)
    assert got[20].features == [0.0] * 4
