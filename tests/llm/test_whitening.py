"""Whitened coordinates against a full decomposition of the covariance matrix, on made-up vectors."""

from __future__ import annotations

import numpy as np
import pytest

from bazaarlens.llm.whitening import leading_directions, whiten

SCHEMA = "vec_id long, embedding array<double>, n long, entries string"


def table(spark, vectors: list) -> object:
    return spark.createDataFrame([(i, v, 0, "e") for i, v in enumerate(vectors)], SCHEMA).repartition(3)


def clusters(rows: int, size: int) -> np.ndarray:
    random = np.random.default_rng(size)
    return random.normal(size=(4, size))[random.integers(0, 4, rows)] + random.normal(size=(rows, size)) + 5


def expected(vectors: np.ndarray, components: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Squared deviations times n squared, coordinates and shares of the variance."""
    x = np.floor(64 * vectors).astype(int)
    apart = len(x) * x - x.sum(0)
    centred = apart / len(x)
    values, axes = np.linalg.eigh(centred.T @ centred / len(x))
    values, axes = values[::-1][:components], axes[:, ::-1][:, :components]
    return (apart**2).sum(1), centred @ axes / np.sqrt(values), values / np.square(centred).sum() * len(x)


@pytest.mark.parametrize("size", [5, 80])
def test_matches_the_full_decomposition(spark, size):
    vectors = clusters(900, size)
    odd = [None, [], [1.0] * (size + 1), [float("nan")] * size, [float("inf")] * size, [None] * size, [1e300] * size]
    found = whiten(table(spark, [*vectors.tolist(), *odd])).orderBy("vec_id").collect()
    deviations, coordinates, shares = expected(vectors, 32)
    assert [r["vec_id"] for r in found] == list(range(900)) and {r["n"] for r in found} == {900}
    assert [int(r["deviation"]) for r in found] == deviations.tolist()
    got = np.array([r["whitened"] for r in found])
    np.testing.assert_allclose(got * np.sign((got * coordinates).sum(0)), coordinates, atol=1e-8)
    np.testing.assert_allclose(found[0]["explained"], shares, rtol=1e-10)
    assert found[0]["identity_error"] < 1e-9


@pytest.mark.parametrize("floor", [1.0, 1e-3, 0.0])
def test_eigenvectors_of_flat_and_steep_spectra(floor):
    random = np.random.default_rng(3)
    values = np.concatenate([[1e6, 1e3, 1e3], np.linspace(3, 2, 30), floor * np.linspace(1, 0.8, 167)])
    axes = np.linalg.qr(random.normal(size=(200, 200)))[0]
    matrix = (axes * values) @ axes.T
    passes = []
    got, vectors = leading_directions(lambda block: passes.append(1) or matrix @ block, 200, 32)
    np.testing.assert_allclose(got, values[:32], rtol=1e-8)
    np.testing.assert_allclose(matrix @ vectors, vectors * got, atol=1e-5)
    assert len(passes) < 150


def test_vectors_without_variance_and_empty_tables(spark):
    same = whiten(table(spark, [[1.0, 2.0]] * 3)).collect()
    assert [(r["n"], int(r["deviation"]), r["whitened"]) for r in same] == [(3, 0, [])] * 3
    flat = whiten(table(spark, [[float(i), 2.0, float(i)] for i in range(9)])).collect()
    assert {len(r["whitened"]) for r in flat} == {1}
    assert whiten(table(spark, [[1.0]]).where("false")).isEmpty()
