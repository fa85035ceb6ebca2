"""Whitening against numpy's own eigenvalues."""

from __future__ import annotations

import numpy as np
import pytest

from retail_lifecycle.llm.whitening import fit_whitening, leading_eigenpairs, whiten

VECTORS = "vec_id long, x array<long>, whitened string"


@pytest.mark.parametrize("values", [
    0.9 ** np.arange(300), 1 + np.linspace(0, 1, 400) ** 2, np.repeat(np.arange(20, 0, -1.0), 20), np.r_[np.ones(5), np.zeros(300)], np.arange(1.0, 4), np.zeros(4)])
def test_eigenpairs(values):
    turn = np.linalg.qr(np.random.default_rng(1).normal(size=(len(values), len(values))))[0]
    matrix = (turn * values) @ turn.T
    found, vectors = leading_eigenpairs(lambda c: matrix @ c, len(values), 16)
    assert np.allclose(found, np.sort(values)[::-1][:16], atol=1e-12 * max(1, values.max()))
    assert np.abs(matrix @ vectors - vectors * found).max() <= 1e-12 * max(1, values.max())
    assert np.allclose(vectors.T @ vectors, np.eye(len(found)), atol=1e-12)


def test_whitening_far_from_zero(spark):
    rng = np.random.default_rng(2)
    own = (rng.normal(size=(400, 24)) * np.arange(10, 34)).astype(int) + 10**9
    rows = [(i, v.tolist(), "x") for i, v in enumerate(own)] + [(i, own[0].tolist(), "x") for i in (0, 900, None)]
    odd = [(901, None, "x"), (902, [None] * 24, "x"), (903, [1], "x"), (904, [], "x")]
    frame = spark.createDataFrame(rows + odd, VECTORS)
    fit = fit_whitening(frame, components=5)
    mean = own.mean(0)
    values, vectors = np.linalg.eigh(np.cov(own.T, bias=True))
    expected = (np.array([r[1] for r in rows]) - mean) @ vectors[:, :-6:-1] / np.sqrt(values[:-6:-1])
    found = sorted(whiten(frame, fit).collect(), key=lambda r: (r.vec_id is None, r.vec_id))
    order = sorted(range(len(rows)), key=lambda i: (rows[i][0] is None, rows[i][0] or 0))
    assert fit.n == 400 and fit.identity_error < 1e-9 and np.allclose(fit.explained, values[:-6:-1] / values.sum())
    assert np.allclose(np.abs([r.whitened for r in found]), np.abs(expected[order]), atol=1e-6)
    total = [int(t) for t in own.sum(0)]
    assert [r.deviation for r in found] == [sum((400 * int(x) - t) ** 2 for x, t in zip(rows[i][1], total, strict=True)) for i in order]


def test_vectors_that_do_not_vary(spark):
    frame = spark.createDataFrame([(1, [5, 5], "x"), (2, [5, 5], "x"), (3, None, "x")], VECTORS)
    assert fit_whitening(frame.where("x is null")) is None
    fit = fit_whitening(frame)
    assert fit.n == 1 and not len(fit.variances) and [(r.deviation, r.whitened) for r in whiten(frame, fit).collect()] == [(0, []), (0, [])]
    line = spark.createDataFrame([(1, [0, 0], "x"), (2, [2, 2], "x")], VECTORS)
    assert len(fit_whitening(line).variances) == 1
