"""Whitening against floating-point linear algebra, and eigenpairs of matrices that defeat it."""

from __future__ import annotations

import numpy as np
import pytest

from tickwise.llm.spectrum import characteristic_polynomial, leading_eigenpairs
from tickwise.llm.whitening import fit_whitening, whitened

SCHEMA = "vec_id bigint, embedding array<float>, n string"


def test_whitened_components_equal_a_direct_solution(spark):
    vectors = np.random.default_rng(1).normal(0, 1, (300, 6)).astype(np.float32)
    vectors[0, 0] = 3e6  # needs more than one limb
    rows = [(i, v.tolist(), "x") for i, v in enumerate(vectors)] + [(0, vectors[0].tolist(), "x")]
    rows += [(900, None, ""), (901, [None] * 6, ""), (902, [float("nan")] + [0.0] * 5, ""), (903, [float("inf")] * 6, ""),
             (904, [1.0], ""), (905, [], "")]
    df = spark.createDataFrame(rows, SCHEMA)
    found = whitened(df, fit_whitening(df)).toPandas()
    assert len(found) == 301 * 4 and set(found.vec_id) == set(range(300)) and set(found.n) == {300}

    x = np.floor(vectors.astype(float) * 256)
    centred = x - x.mean(axis=0)
    values, directions = np.linalg.eigh(centred.T @ centred / 300)
    expected = centred @ directions[:, ::-1][:, :4] / np.sqrt(values[::-1][:4])
    for k in range(4):
        own = found[found.component == k + 1].drop_duplicates("vec_id").sort_values("vec_id").whitened.to_numpy()
        assert np.allclose(own * np.sign(own[1]), expected[:, k] * np.sign(expected[1, k]), atol=1e-6)
    exact = x.astype(int).astype(object)
    apart = ((300 * exact - exact.sum(axis=0)) ** 2).sum(axis=1)
    assert {r.vec_id: int(r.deviation) for r in found.itertuples()} == dict(enumerate(apart))
    assert found.identity_error.max() < 1e-9


@pytest.mark.parametrize("rows", [[], [(1, [0.5, 0.5], ""), (2, [0.5, 0.5], "")], [(1, None, "")]])
def test_without_variance_there_are_no_components(spark, rows):
    df = spark.createDataFrame(rows, SCHEMA)
    assert whitened(df, fit_whitening(df)).count() == 0


def test_close_equal_and_zero_eigenvalues():
    turn = np.array([[1, 2, 2], [2, 1, -2], [2, -2, 1]], object)  # orthogonal, with rows of length 3
    big = 10**30
    values, vectors = leading_eigenpairs(turn.T @ np.diag([big, big + 1, 0]).astype(object) @ turn, 3)
    assert len(values) == 2
    assert np.allclose(np.abs(vectors), np.abs(turn[[1, 0]].astype(float)) / 3, atol=1e-15)

    values, vectors = leading_eigenpairs(np.diag([7, 3, 7, 0]).astype(object), 4)
    assert values == [7, 7, 3] and np.allclose(vectors @ vectors.T, np.eye(3))


def test_the_polynomial_is_exact():
    assert characteristic_polynomial(np.array([[2, 1], [1, 2]], object)) == [3, -4, 1]
    assert characteristic_polynomial(np.diag([10**40, 1, 1]).astype(object)) == [-10**40, 2 * 10**40 + 1, -10**40 - 2, 1]
