"""Singular vectors and whitened embeddings against numpy's own decomposition."""

import numpy as np
import pytest

from cinescope.llm import whitening
from cinescope.llm.bidiagonal import right_singular


def matrices():
    some = np.random.default_rng(3)
    turn = np.linalg.qr(some.normal(size=(12, 12)))[0]
    return {
        "random": some.normal(size=(40, 12)), "graded": some.normal(size=(12, 12)) * 10.0 ** -np.arange(12), "one column": some.normal(size=(5, 1)),
        "few rows": some.normal(size=(3, 7)), "repeated values": np.diag([5.0] * 4 + [2.0] * 8) @ turn, "diagonal": np.diag([3.0, 3, 3, 1, 0, 0]),
        "close values": np.diag(1 + 1e-9 * np.arange(12)) @ turn, "zero": np.zeros((4, 4)), "repeated columns": np.tile(some.normal(size=(20, 3)), 3),
        "large": some.normal(size=(200, 96)), "two": some.normal(size=(2, 2)),
    }


@pytest.mark.parametrize("name", matrices())
def test_singular_values_and_vectors(name):
    matrix = matrices()[name]
    values, vectors = right_singular(matrix, matrix.shape[1])
    exact = np.zeros(matrix.shape[1])
    exact[:min(matrix.shape)] = np.linalg.svd(matrix, compute_uv=False)
    scale = exact[0] or 1
    np.testing.assert_allclose(np.sqrt(values), exact, atol=1e-14 * scale * len(exact), rtol=1e-13)
    assert (exact[len(vectors):] < 1e-13 * scale).all()
    np.testing.assert_allclose(vectors @ vectors.T, np.eye(len(vectors)), atol=1e-11)
    np.testing.assert_allclose(matrix.T @ (matrix @ vectors.T), vectors.T * exact[:len(vectors)] ** 2, atol=1e-12 * scale**2)


def whitened(rows, components=16):
    """Expected rows by vector id, and the largest entries of each component."""
    kept = [(i, [64 * x // 1 + 1_000_000 for x in map(float, v)]) for i, v in rows if v and len(v) == 6 and all(x is not None and np.isfinite(x) for x in v)]
    fit = np.array(sorted({tuple(v) for _, v in kept}))
    n, sums = len(fit), fit.sum(axis=0)
    values, vectors = np.linalg.eigh(np.cov(fit.T, bias=True))
    order = [k for k in np.argsort(-values) if values[k] > 1e-9][:components]
    out = {}
    for i, v in kept:
        centred = np.array(v) - sums / n
        out.setdefault(i, []).append((round(float(((n * np.array(v) - sums) ** 2).sum())),
                                      np.abs(centred @ vectors[:, order] / np.sqrt(values[order])), values[order] / values.sum()))
    return n, out


@pytest.mark.parametrize("block", [4096, 7])
def test_components_are_those_of_the_covariance(spark, monkeypatch, block):
    monkeypatch.setattr(whitening, "BLOCK_ROWS", block)
    monkeypatch.setattr(whitening, "STACKED", 2)
    some = np.random.default_rng(8)
    rows = [(k, (some.normal(size=6) * [9, 5, 3, 2, 1, 0]).tolist()) for k in range(400)]
    rows += [(k, rows[0][1]) for k in range(400, 600)] + [rows[5], (None, rows[7][1])]
    rows += [(700, None), (701, []), (702, [1.0, None, 0.0, 0.0, 0.0, 0.0]), (703, [float("nan")] * 6), (704, [float("inf")] * 6), (705, [1.0, 2.0])]
    table = spark.createDataFrame([(i, v, "x", 1.0) for i, v in rows], "vec_id long, embedding array<double>, vector string, n double").repartition(9)
    n, expected = whitened(rows)
    got = whitening.whitened_embeddings(table).collect()
    assert len(got) == 5 * sum(map(len, expected.values())) and {row.n for row in got} == {n}
    for row in got:
        deviation, values, shares = expected[row.vec_id][0]
        assert row.deviation == deviation and row.identity_error < 1e-9
        np.testing.assert_allclose([abs(row.whitened), row.explained], [values[row.component - 1], shares[row.component - 1]], atol=1e-9)


def test_large_deviations_and_vectors_without_variance(spark):
    rows = [(1, [0.0, 1e9]), (2, [0.0, -1e9]), (3, [0.0, 0.0])]
    got = whitening.whitened_embeddings(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()
    assert sorted((row.vec_id, row.component, row.deviation) for row in got) == [(1, 1, None), (2, 1, None), (3, 1, 0)]
    for same in ([], rows[:1], [(1, [2.0, 3.0]), (2, [2.0, 3.0])]):
        assert whitening.whitened_embeddings(spark.createDataFrame(same, "vec_id long, embedding array<double>")).collect() == []
