"""Embedding near-duplicates against all pairs."""

from __future__ import annotations

import numpy as np

from cleanfold.llm import links, vector_dedup
from cleanfold.llm.lattice import minimal_vectors, nearest_points


def test_nearest_point_is_no_farther_than_its_neighbours():
    y = np.random.default_rng(0).normal(size=(500, 8)) * 3
    near = nearest_points(y)
    others = near[:, None] + minimal_vectors()
    assert (((y - near) ** 2).sum(1) <= ((y[:, None] - others) ** 2).sum(2).min(1) + 1e-12).all()


def some_vectors():
    rng = np.random.default_rng(4)
    rows = []
    for i in range(250):
        v = rng.normal(size=32)
        for _ in range(rng.choice([1, 1, 2, 6])):
            w = v + rng.normal(size=32) * np.linalg.norm(v) * 0.25 / np.sqrt(32)
            rows.append((len(rows), [float(np.float32(x)) for x in w * rng.choice([1, 7])], int(i % 3)))
    rows += [(10_000 + i, rows[5][1], rows[5][2]) for i in range(40)]
    nan, inf = float("nan"), float("inf")
    rows += [(20_000, None, 1), (20_001, [], 1), (20_002, [0.0] * 32, 1), (20_003, [nan] * 32, 1), (20_004, [inf] + [1.0] * 31, 1),
             (20_005, [None] + [1.0] * 31, 1), (20_006, rows[5][1], None), (20_007, [1.0, 2.0], 1), (20_008, [1.0, 2.0], 1),
             (3, rows[3][1], rows[3][2])]
    return rows


def plain(rows, cosine):
    def usable(v, label):
        return label is not None and v and all(x is not None and np.isfinite(x) for x in v) and any(v)
    n, links_of = len(rows), [0] * len(rows)
    label = list(range(n))
    pairs = []
    for i in range(n):
        for j in range(i):
            (_, v, a), (_, w, b) = rows[i], rows[j]
            if a == b and usable(v, a) and usable(w, b) and len(v) == len(w) and \
                    np.dot(v, w) / (np.linalg.norm(v) * np.linalg.norm(w)) >= cosine:
                pairs.append((i, j))
                links_of[i] += 1
                links_of[j] += 1
    for _ in range(n):
        before = list(label)
        for i, j in pairs:
            label[i] = label[j] = min(label[i], label[j])
        if before == label:
            break
    least = {}
    for i, (k, *_) in enumerate(rows):
        least[label[i]] = min(k, least.get(label[i], k))
    return sorted((k, links_of[i], least[label[i]], least[label[i]] == k) for i, (k, *_) in enumerate(rows))


def test_links_equal_all_pairs(spark):
    rows = some_vectors()
    df = spark.createDataFrame([(*r, 1) for r in rows], "vec_id long, embedding array<float>, label int, node int").repartition(3)
    assert sorted(map(tuple, vector_dedup.vector_links(df).collect())) == plain(rows, 0.93)


def test_cells_larger_than_a_block_count_each_pair_once(spark, monkeypatch):
    monkeypatch.setattr(links.comparison_groups, "__defaults__", (8,))
    rng = np.random.default_rng(1)
    v = rng.normal(size=16)
    rows = [(i, (v + rng.normal(size=16) * 0.1).tolist(), 0) for i in range(90)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    assert sorted(map(tuple, vector_dedup.vector_links(df).collect())) == plain(rows, 0.93)


def test_empty_table(spark):
    df = spark.createDataFrame([], "vec_id long, embedding array<float>, label int")
    assert vector_dedup.vector_links(df).collect() == []
