"""Whitened components against a dense eigendecomposition."""

from __future__ import annotations

import numpy as np
import pytest

from cabcorpus.llm.whitening import in_steps, leading_eigenpairs, run_whitened_embeddings, solve_corrections, whiten


def dense(rows, k):
    """Fits on distinct rows; projections up to their sign, deviations and shares."""
    fit = np.unique(rows, axis=0)
    mean = fit.mean(axis=0)
    values, axes = np.linalg.eigh((fit - mean).T @ (fit - mean) / len(fit))
    values, axes = values[::-1][:k], axes[:, ::-1][:, :k]
    n, sums = len(fit), fit.sum(axis=0)
    return (rows - mean) @ axes / np.sqrt(values), [sum((n * int(x) - int(s)) ** 2 for x, s in zip(r, sums)) for r in rows], \
        values / np.trace(np.cov(fit.T, bias=True)), n


@pytest.mark.parametrize("width,k", [(12, 16), (64, 16), (150, 5)])
def test_eigenpairs_reach_double_precision(width, k):
    rng = np.random.default_rng(width)
    values = np.sort(rng.uniform(1, 2, width))[::-1]
    values[1] = values[0]  # a tie
    turn = np.linalg.qr(rng.standard_normal((width, width)))[0]
    matrix = turn * values @ turn.T
    found, axes = leading_eigenpairs(lambda v: matrix @ v, width, k)
    k = min(k, width)
    assert found == pytest.approx(values[:k], rel=1e-12)
    assert np.abs(matrix @ axes - axes * found).max() < 1e-12 and np.abs(axes.T @ axes - np.eye(k)).max() < 1e-12


def test_corrections_solve_their_equations():
    rng = np.random.default_rng(1)
    half = rng.standard_normal((9, 9))
    targets, shifts = rng.standard_normal((9, 3)), np.array([0.0, 2.5, -1.0])
    x = solve_corrections(lambda v: (half + half.T) @ v, shifts, lambda v: v, targets, 9)
    assert np.allclose((half + half.T) @ x - shifts * x, targets, atol=1e-6)


def test_embeddings_are_whitened(spark, odd_dir):
    table = in_steps(spark.read.parquet(f"{odd_dir}/embeddings.parquet"), "embedding").select("vec_id", "x").collect()
    x = np.array([r.x for r in table])
    whitened, deviation, explained, n = dense(x, 16)
    found = {}
    for r in run_whitened_embeddings(spark, odd_dir).collect():
        found.setdefault(r.vec_id, {})[r.component] = r
    assert found.keys() == {r.vec_id for r in table}
    got = np.array([[found[r.vec_id][c].whitened for c in range(1, 17)] for r in table])
    assert np.abs(got * np.sign((got * whitened).sum(axis=0)) - whitened).max() < 1e-6
    for r, d in zip(table, deviation):
        one = found[r.vec_id][16]
        assert one.n == n and one.deviation == d and one.identity_error < 1e-9
        assert one.explained == pytest.approx(explained[15], rel=1e-9)


def test_odd_vectors(spark):
    rows = [(1, [0.0, 1.0, 5.0]), (1, [0.0, 1.0, 5.0]), (None, [1.0, 0.5, 5.0]), (3, [2.0, 9.0, 5.0]), (4, None), (5, [1.0, None, 2.0]),
            (6, [float("nan"), 1.0, 1.0]), (7, [float("-inf"), 1.0, 1.0]), (8, []), (9, [4.0])]
    vectors = spark.createDataFrame(rows, "id int, v array<float>").selectExpr("*", "'clash' as component")
    found = whiten(in_steps(vectors, "v"), "id").collect()
    assert sorted((r.id or 0, r.component) for r in found) == [(0, 1), (0, 2), (1, 1), (1, 1), (1, 2), (1, 2), (3, 1), (3, 2)]
    assert {r.n for r in found} == {3} and max(r.identity_error for r in found) < 1e-9
    for none in (vectors.limit(0), vectors.where("id = 1"), vectors.where("id > 3 and id < 9")):
        assert whiten(in_steps(none, "v"), "id").count() == 0


def test_deviations_beyond_64_bits(spark):
    vectors = spark.createDataFrame([(1, [2 ** 40, 0]), (2, [-(2 ** 40), 1])], "id int, x array<bigint>")
    assert {int(r.deviation) for r in whiten(vectors, "id").collect()} == {2 ** 82 + 1}
