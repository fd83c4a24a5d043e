"""Top-k search against scoring every candidate."""

from __future__ import annotations

import numpy as np
import pytest

from cleanfold.llm import top_k


def plain(queries, rows, k):
    def usable(key, v):
        return key is not None and v and all(x is not None and np.isfinite(x) for x in v)
    out = []
    for q, v in queries:
        if usable(q, v):
            scores = sorted((-sum(a * b for a, b in zip(v, w)), i) for i, w in rows if usable(i, w) and i != q and len(w) == len(v))
            out += [(q, r + 1, i, -s) for r, (s, i) in enumerate(scores[:k])]
    return sorted(out)


@pytest.mark.parametrize("shard_rows, query_rows", [(300, 40), (100_000, 100_000)])
def test_results_equal_scoring_all(spark, monkeypatch, shard_rows, query_rows):
    monkeypatch.setattr(top_k, "SHARD_ROWS", shard_rows)
    monkeypatch.setattr(top_k, "QUERY_ROWS", query_rows)
    rng = np.random.default_rng(2)
    centers = rng.integers(-40, 40, (12, 8))
    rows = [(i, (centers[i % 12] + rng.integers(-3, 4, 8)).astype(float).tolist()) for i in range(1500)]
    rows += [(2000 + i, rows[7][1]) for i in range(700)]
    rows += [(5000, None), (5001, []), (5002, [None] * 8), (5003, [float("nan")] * 8), (5004, [1.0, 2.0]), (5005, [3.0, 4.0]), (None, rows[0][1])]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>").repartition(4)
    queries = [(i, v) for i, v in rows if i is None or i % 25 == 0 or i >= 5000]
    got = top_k.top_inner_products(df.where("vec_id is null or vec_id % 25 = 0 or vec_id >= 5000"), df, 5)
    assert sorted(map(tuple, got.collect())) == plain(queries, rows, 5)


def test_fewer_candidates_than_asked_for(spark):
    df = spark.createDataFrame([(1, [1.0]), (2, [2.0]), (3, [-1.0])], "vec_id long, embedding array<float>")
    got = sorted(map(tuple, top_k.top_inner_products(df, df, 5).collect()))
    assert got == [(1, 1, 2, 2.0), (1, 2, 3, -1.0), (2, 1, 1, 2.0), (2, 2, 3, -2.0), (3, 1, 1, -1.0), (3, 2, 2, -2.0)]
    assert top_k.top_inner_products(df.limit(0), df, 5).collect() == []
    assert top_k.top_inner_products(df, df.limit(0), 5).collect() == []
