"""Whitened embeddings against a dense eigendecomposition."""

from __future__ import annotations

import numpy as np
import pytest

from cropscope.llm.spectrum import Spectrum
from cropscope.llm.whitening import whiten


@pytest.mark.parametrize("seed", range(40))
def test_spectrum_grows_to_that_of_all_vectors(seed):
    rng = np.random.default_rng(seed)
    width, n = rng.integers(1, 9), rng.integers(2, 40)
    vectors = rng.integers(-3, 4, (n, width)) * rng.integers(0, 2, width)  # with flat directions
    vectors = vectors[rng.integers(0, n, n)] if seed % 2 else vectors
    grown, other = Spectrum.empty(width), Spectrum.empty(width)
    grown.add(vectors[:n // 2])
    for vector in vectors[n // 2:]:
        other.add(vector[None])
    grown.merge(other)
    centred = vectors - vectors.mean(axis=0)
    assert grown.count == n and (grown.sums == vectors.sum(axis=0)).all()
    assert np.allclose(grown.vectors * grown.values @ grown.vectors.T, centred.T @ centred, atol=1e-10)
    assert np.allclose(grown.vectors.T @ grown.vectors, np.eye(width), atol=1e-12)


def test_whitening_matches_a_dense_solution(spark):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(300, 12)) * np.linspace(2, 0.2, 12)
    rows = [(i, v.tolist(), "x") for i, v in enumerate(vectors)] + [(300, vectors[0].tolist(), None)]  # one repeat
    rows += [(301, None, "x"), (302, [1.0] * 11 + [None], "x"), (303, [float("nan")] * 12, "x"), (304, [float("inf")] * 12, "x")]
    df = spark.createDataFrame(rows, "id long, vector array<double>, whitened string")
    result, model = whiten(df.repartition(5), "vector", 4)
    got = {r["id"]: r["whitened"] for r in result.collect()}

    x = np.floor(256 * vectors).astype(np.int64)
    sums, centred = x.sum(axis=0), x - x.mean(axis=0)
    values, components = np.linalg.eigh(centred.T @ centred / 300)
    expected = centred @ components[:, ::-1][:, :4] / np.sqrt(values[::-1][:4])
    assert sorted(got) == list(range(301)) and got[300] == got[0]
    assert [got[i]["deviation"] for i in range(300)] == ((300 * x - sums) ** 2).sum(axis=1).tolist()
    assert np.allclose(np.abs([got[i]["values"] for i in range(300)]), np.abs(expected), atol=1e-10)
    assert model.count == 300 and model.identity_error < 1e-10


def test_whitening_of_odd_tables(spark):
    empty = spark.createDataFrame([], "vector array<float>")
    assert whiten(empty, "vector", 4)[0].count() == 0
    assert whiten(spark.createDataFrame([(None,)], "vector array<float>"), "vector", 4)[0].count() == 0
    lone, model = whiten(spark.createDataFrame([([1.0, 2.0],)] * 3, "vector array<float>"), "vector", 4)
    assert [r["whitened"]["values"] for r in lone.collect()] == [[None, None]] * 3 and model.identity_error is None
    short, _ = whiten(spark.createDataFrame([([1.0],), ([1.0, 0.0],), ([],), ([3.0, 1.0],)], "vector array<float>"), "vector", 2)
    values = [r["whitened"]["values"] for r in short.collect()]
    assert values[0] == values[1] != values[2]
