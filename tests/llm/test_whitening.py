"""Whitening against eigenvectors from numpy and exact integer sums."""

from __future__ import annotations

import numpy as np
import pytest

from dimhistory.llm import whitening


def matrices():
    rng = np.random.default_rng(2)
    yield rng.normal(size=(20, 20))
    yield rng.normal(size=(30, 30)) * np.logspace(0, -9, 30)
    yield np.diag([5.0, 5, 5, 3, 3, 1, 0, 0])  # equal values, and directions without variance
    yield np.kron(np.eye(3), rng.normal(size=(4, 4)))
    yield np.outer(rng.normal(size=6), rng.normal(size=6))
    yield np.array([[2.0]])
    wilkinson = np.diag(np.abs(np.arange(-10, 11.0))) + np.eye(21, k=1) + np.eye(21, k=-1)
    yield np.linalg.cholesky(wilkinson + 2 * np.eye(21)).T  # pairs of almost equal values
    yield rng.normal(size=(150, 150))


@pytest.mark.parametrize("matrix", list(matrices()))
def test_singular_values_and_directions(matrix):
    diagonal, upper, right = whitening.bidiagonal(matrix)
    values = whitening.squared_singular_values(diagonal, upper)
    _, expected, _ = np.linalg.svd(matrix)
    assert np.allclose(np.sqrt(values), expected, rtol=1e-12, atol=1e-13 * expected[0])
    kept = values[:4][values[:4] > 1e-20 * values[0]]
    found = whitening.directions(diagonal, upper, kept) @ right.T
    assert np.allclose(found @ found.T, np.eye(len(kept)), atol=1e-9)
    assert np.allclose(matrix.T @ (matrix @ found.T), found.T * kept, atol=1e-11 * values[0])


def test_small_singular_values_keep_their_digits():
    diagonal, upper = np.logspace(0, -12, 13), np.logspace(0, -12, 13)[:-1] / 3
    values = whitening.squared_singular_values(diagonal, upper)
    # The product of the singular values is the determinant.
    assert np.isclose(np.log(values).sum(), 2 * np.log(diagonal).sum(), rtol=1e-14)


def test_whitened_values_equal_eigenvectors(spark):
    rng = np.random.default_rng(4)
    vectors = rng.normal(size=(900, 12)) @ rng.normal(size=(12, 12)) * 0.3
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    rows += [(3, vectors[3].tolist()), (2000, vectors[5].tolist())] + [(3000 + i, vectors[7].tolist()) for i in range(400)]
    odd = [(4000, None), (4001, []), (4002, [None] * 12), (4003, [float("nan")] * 12), (4004, [float("inf")] * 12), (4005, [1.0])]
    table = spark.createDataFrame([(*r, "x") for r in rows + odd], "id long, vector array<double>, n string").repartition(20)
    found = whitening.whiten_vectors(table).collect()
    x = {i: np.floor(np.array(v) * 256).astype(int) for i, v in rows}
    distinct = np.unique(np.array(list(x.values())), axis=0)
    n, sums = len(distinct), distinct.sum(axis=0)
    covariance = np.cov(distinct.T, bias=True)
    e, directions = np.linalg.eigh(covariance)
    e, directions = e[::-1], directions[:, ::-1]
    assert len(found) == 4 * len(rows)
    signs = {}
    for r in found:
        expected = (x[r.id] - sums / n) @ directions[:, r.component - 1] / np.sqrt(e[r.component - 1])
        sign = signs.setdefault(r.component, np.sign(expected * r.whitened))
        assert np.isclose(r.whitened, sign * expected, rtol=1e-9, atol=1e-10)
        assert (r.n, r.deviation) == (n, ((n * x[r.id] - sums) ** 2).sum())
        assert np.isclose(r.explained, e[r.component - 1] / np.trace(covariance)) and r.identity_error < 1e-10


def test_vectors_that_do_not_differ(spark):
    table = spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.0])], "id long, vector array<double>")
    assert whitening.whiten_vectors(table).count() == whitening.whiten_vectors(table.limit(0)).count() == 0
    line = spark.createDataFrame([(i, [float(i), 2.0 * i]) for i in range(5)], "id long, vector array<float>")
    assert {r.component for r in whitening.whiten_vectors(line).collect()} == {1}
    assert whitening.Whitening(2, (1 << 62,), np.eye(1), np.ones(1), 1.0).deviations(np.array([[1 << 61], [5]])) == [0, None]


def test_query_whitens_every_embedding(spark, data_dir):
    found = whitening.whitened_embeddings(spark, data_dir("sf0.001"))
    ids = {r.vec_id for r in found.collect()}
    assert len(ids) == spark.read.parquet(data_dir("sf0.001") + "/embeddings.parquet").count()
