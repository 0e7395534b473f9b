"""Whitened components against plain double-precision arithmetic, on made-up vectors."""

from __future__ import annotations

from fractions import Fraction

import numpy as np
import pytest

from loadlens.llm import whitening


def rows_of(spark, vectors):
    rows = [(k, v, "x") for k, v in enumerate(vectors)]
    return spark.createDataFrame(rows, "vec_id long, embedding array<double>, n string").repartition(3)


def test_components(spark):
    draw = np.random.Generator(np.random.PCG64(1))
    base = draw.normal(size=(300, 8)) @ np.diag([3, 2, 1, 1, 0.5, 0.4, 0.3, 0.2])
    odd = [None, [], [1.0] * 7 + [None], [1.0] * 7 + [float("nan")], [1.0] * 7 + [float("inf")]]
    vectors = [*odd, *base.tolist(), base[0].tolist()]
    found = {r.vec_id: r for r in whitening.whiten(rows_of(spark, vectors), 5).collect()}
    assert set(found) == set(range(5, 306))
    x = np.floor(64 * np.array(vectors[5:])).astype(np.int64) + 1_000_000
    n, sums = len(x), x.sum(axis=0)
    mean = [Fraction(int(s), n) for s in sums]
    apart = np.array([[float(int(v) - m) for v, m in zip(row, mean)] for row in x])
    covariance = apart.T @ apart / n
    values, ways = np.linalg.eigh(covariance)
    white = apart @ ways[:, ::-1][:, :5] / np.sqrt(values[::-1][:5])
    ours = np.array([found[k + 5].whitened for k in range(n)])
    assert np.allclose(ours * np.sign((ours * white).sum(axis=0)), white, atol=1e-9)
    for k, row in enumerate(x):
        got = found[k + 5]
        assert got.n == n and int(got.deviation) == sum((n * int(v) - int(s)) ** 2 for v, s in zip(row, sums))
        assert np.allclose(got.explained, values[::-1][:5] / np.trace(covariance)) and got.identity_error < 1e-9


def test_close_and_equal_eigenvalues():
    draw = np.random.Generator(np.random.PCG64(2))
    ways = np.linalg.qr(draw.normal(size=(12, 12)))[0]
    values = np.array([5, 5, 5, 3 + 1e-9, 3, 2 + 1e-5, 2, 1, 1e-3, 1e-3, 1e-8, 0])
    matrix = ways @ np.diag(values) @ ways.T
    matrix = (matrix + matrix.T) / 2
    found, x = whitening.eigen(matrix)
    assert np.allclose(found, values, atol=1e-14)
    assert np.abs(x.T @ x - np.eye(12)).max() < 1e-14
    assert np.abs(matrix @ x - x * found).max() < 1e-14
    # The two directions 1e-5 apart are told apart, which single precision alone can't do.
    assert np.abs(np.abs((x[:, 5:7] * ways[:, 5:7]).sum(axis=0)) - 1).max() < 1e-10


@pytest.mark.parametrize("vectors", [[], [None], [[1.0, 2.0]], [[1.0, 2.0]] * 3])
def test_without_variance(spark, vectors):
    assert [r.whitened for r in whitening.whiten(rows_of(spark, vectors)).collect()] == [[] for v in vectors if v]


def test_lengths_have_directions_of_their_own(spark):
    vectors = [[0.0, 1.0], [1.0, 0.0], [2.0, 5.0], [1.0], [2.0], [4.0]]
    found = {r.vec_id: r for r in whitening.whiten(rows_of(spark, vectors)).collect()}
    assert [len(found[k].whitened) for k in range(6)] == [2, 2, 2, 1, 1, 1] and {r.n for r in found.values()} == {3}


def test_large_numbers(spark):
    found = whitening.whiten(rows_of(spark, [[1e9, 0.0], [-1e9, 1.0], [0.0, 0.0]])).collect()
    x = [[int(64 * a) + 10**6, int(64 * b) + 10**6] for a, b in [(1e9, 0), (-1e9, 1), (0, 0)]]
    sums = [sum(c) for c in zip(*x)]
    assert {r.vec_id: int(r.deviation) for r in found} == {k: sum((3 * v - s) ** 2 for v, s in zip(row, sums)) for k, row in enumerate(x)}
