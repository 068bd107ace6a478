"""Whitening against numpy's eigenvectors, and exact polynomials against worked ones."""

from __future__ import annotations

import numpy as np
import pytest

from bizlens.llm import polynomials
from bizlens.llm.whitening import whiten

SCHEMA = "vec_id long, embedding array<float>, n string, x int"


def test_polynomial_of_known_matrices():
    diagonal = np.diag([5, 5, 2, 0]).astype(object)
    assert polynomials.characteristic_polynomial(diagonal) == [0, -50, 45, -12, 1]
    assert polynomials.characteristic_polynomial(np.array([[2, 1], [1, 2]], object)) == [3, -4, 1]
    values, vectors = polynomials.principal_components(diagonal, 4)
    assert [float(v) for v in values] == [5, 5, 2]
    assert np.allclose((vectors @ vectors.T).astype(float), np.eye(3)) and np.allclose(vectors[:2, 2:].astype(float), 0)


def test_polynomial_of_a_large_matrix_vanishes_at_its_eigenvalues():
    x = np.random.default_rng(2).integers(-300, 300, (200, 30)).astype(object)
    matrix = x.T @ x
    polynomial = polynomials.characteristic_polynomial(matrix)
    assert polynomial[-2] == -np.trace(matrix)
    values, vectors = polynomials.principal_components(matrix, 5)
    expected, directions = np.linalg.eigh(matrix.astype(float))
    assert np.allclose([float(v) for v in values], expected[::-1][:5], rtol=1e-12)
    assert np.allclose(abs((vectors.astype(float) * directions[:, ::-1][:, :5].T).sum(axis=1)), 1, atol=1e-12)


def test_equals_numpy_and_leaves_out_odd_rows(spark):
    random = np.random.default_rng(1)
    good = (random.normal(size=(300, 6)) * [3, 2, 1, 0.5, 0.4, 0.3]).astype(np.float32)
    good[50:150] = good[0]  # many copies of one vector
    odd = [None, [], [1.0], [None] * 6, [float("nan")] * 6, [float("inf"), 0.0, 0.0, 0.0, 0.0, 0.0]]
    rows = [(i, v.tolist(), "clash", 1) for i, v in enumerate(good)] + [(1000 + i, v, None, None) for i, v in enumerate(odd)]
    got = whiten(spark.createDataFrame(rows, SCHEMA).repartition(7)).toPandas()
    x = np.floor(good.astype(float) * 256).astype(np.int64)
    fit = np.unique(x, axis=0)
    n, centred = len(fit), fit - fit.mean(axis=0)
    values, vectors = np.linalg.eigh(centred.T @ centred / n)
    assert len(got) == 300 * 4 and set(got["n"]) == {n} and got["identity_error"].max() < 1e-9
    for k, part in got.groupby("component"):
        part = part.sort_values("vec_id")
        white = (x - fit.mean(axis=0)) @ vectors[:, -k] / values[-k] ** 0.5
        sign = np.sign(white[0] * part["whitened"].iloc[0])
        assert np.allclose(part["whitened"] * sign, white, atol=1e-9)
        assert part["explained"].iloc[0] == pytest.approx(values[-k] / values.sum())
        assert [int(d) for d in part["deviation"]] == ((n * x - fit.sum(axis=0)) ** 2).sum(axis=1).tolist()


def test_large_entries_stay_exact(spark):
    rows = [(1, [1e12, 0.0], None, None), (2, [-3e12, 1.0], None, None), (3, [5e11, -1.0], None, None)]
    got = whiten(spark.createDataFrame(rows, SCHEMA.replace("float", "double"))).where("component = 1").toPandas()
    x = [[int(256 * c) for c in row[1]] for row in rows]
    sums = [sum(c) for c in zip(*x)]
    assert [int(d) for d in got.sort_values("vec_id")["deviation"]] == [sum((3 * c - s) ** 2 for c, s in zip(row, sums)) for row in x]


@pytest.mark.parametrize("rows", [[], [(1, [1.0, 2.0], None, None)] * 3, [(1, None, None, None)]], ids=["empty", "one vector", "no vector"])
def test_nothing_to_whiten(spark, rows):
    assert whiten(spark.createDataFrame(rows, SCHEMA)).count() == 0
