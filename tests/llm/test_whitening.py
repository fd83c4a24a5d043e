"""Whitening over distinct vectors equals whitening of every row, and sums are exact."""

from __future__ import annotations

import numpy as np
import pytest

from cleanfold.llm import whitening


def directly(vectors: np.ndarray, n_components: int):
    centred = vectors - vectors.mean(axis=0)
    variance, axes = np.linalg.eigh(centred.T @ centred / len(vectors))
    variance, axes = variance[::-1], axes[:, ::-1]
    return centred @ axes[:, :n_components] / np.sqrt(variance[:n_components]), variance[:n_components] / variance.sum()


def some_vectors(n: int) -> np.ndarray:
    rng = np.random.default_rng(3)
    vectors = (rng.normal(size=(n, 6)) * [90, 60, 40, 25, 10, 5] @ rng.normal(size=(6, 6))).astype(np.int64)
    vectors[n // 2:] = vectors[rng.integers(0, n // 10, n - n // 2)]
    vectors[rng.random(n) < 0.3] = vectors[0]
    return vectors


@pytest.mark.parametrize("offset", [0, 1_000_000])
def test_equals_whitening_of_every_row(spark, offset):
    vectors = some_vectors(2000)
    df = spark.createDataFrame([(i, v) for i, v in enumerate((vectors + offset).tolist())], "id long, vector array<long>").repartition(5)
    out, fit = whitening.whiten(df, n_components=4)
    rows = {r.id: r for r in out.collect()}
    expected, explained = directly(vectors, 4)
    got = np.array([rows[i].whitened for i in range(len(vectors))])
    assert len(rows) == fit.n == len(vectors)
    assert np.allclose(np.abs(got), np.abs(expected), atol=1e-8)
    # Either sign, but the same for all rows.
    assert all(np.allclose(got[:, i], s * expected[:, i], atol=1e-8) for i in range(4) for s in [np.sign(got[0, i] * expected[0, i])])
    assert np.allclose(fit.explained, explained) and fit.identity_error < 1e-8
    deviation = ((len(vectors) * vectors - vectors.sum(axis=0)) ** 2).sum(axis=1)
    assert [int(rows[i].deviation) for i in range(len(vectors))] == deviation.tolist()


def test_each_distinct_vector_once(spark):
    vectors = some_vectors(500)
    distinct = np.unique(vectors, axis=0)
    df = spark.createDataFrame([(v,) for v in vectors.tolist()], "vector array<int>")
    out, fit = whitening.whiten(df, n_components=3, count_copies=False)
    assert fit.n == len(distinct)
    got = {tuple(r.vector): r.whitened for r in out.collect()}
    assert np.allclose(np.abs([got[tuple(v)] for v in distinct.tolist()]), np.abs(directly(distinct, 3)[0]), atol=1e-8)


def test_odd_rows(spark):
    far = 10 ** 12
    rows = [(1, [far, 0], 1), (1, [far, 0], 2), (2, [-far, 0], 3), (None, [far, 0], 4), (3, None, 5), (4, [None, 1], 6), (5, [1], 7), (6, [], 8)]
    df = spark.createDataFrame(rows, "id long, v array<long>, x int")
    out, fit = whitening.whiten(df, vector="v")
    got = {r.x: r for r in out.collect()}
    assert out.columns == ["id", "v", "x", "whitened", "deviation"]
    # The second dimension never varies, so there is one component.
    assert sorted(got) == [1, 2, 3, 4] and {len(r.whitened) for r in got.values()} == {1} and fit.n == 4
    assert {int(got[x].deviation) for x in (1, 2, 4)} == {4 * far ** 2} and int(got[3].deviation) == 36 * far ** 2
    same, fit = whitening.whiten(spark.createDataFrame([(1, [3, 4]), (2, [3, 4])], "id long, vector array<long>"))
    assert [r.whitened for r in same.collect()] == [[], []] and fit.explained == []
    none, fit = whitening.whiten(df.where("v is null"), vector="v")
    assert none.collect() == [] and none.columns == out.columns and fit is None
