"""The toxicity network: exact gradients, held-out accuracy, whole texts and odd rows.

The texts and their labels are made up for these tests.
"""

from __future__ import annotations

import random
import zlib

import numpy as np
import pandas as pd

from cleanfold.llm import toxicity
from cleanfold.llm.gated_network import Features, Network, Words


def test_gradients_equal_differences():
    words = Words()
    rng = np.random.default_rng(0)
    windows = np.stack([np.r_[words.number([f"w{i}" for i in rng.integers(0, 20, n)]), np.zeros(9 - n, int)] for n in (9, 4, 0, 7)], axis=1)
    features, labels, network = Features(list(words)), np.array([1, 0, 1, 0], np.float32), Network(3)
    network.p = {k: v.astype(np.float64) for k, v in network.p.items()}
    _, gradient = network.gradients(features, windows, labels)
    for name, value in network.p.items():
        g = gradient[name]
        if isinstance(g, tuple):
            dense = np.zeros_like(value)
            dense[g[0]] = g[1]
            g = dense
        flat, g = value.reshape(-1), g.reshape(-1)
        for i in np.argsort(-np.abs(g))[:5]:
            old, losses = flat[i], []
            for step in (1e-3, -1e-3):
                flat[i] = old + step
                losses.append(network.gradients(features, windows, labels)[0])
            flat[i] = old
            assert abs((losses[0] - losses[1]) / 2e-3 - g[i]) < 2e-3 * max(0.05, abs(g[i])), name


def test_windows_cover_every_word_and_overlap():
    for n in (0, 1, 64, 65, 112, 113, 1000):
        windows = toxicity.windows_of(np.arange(1, n + 1))
        assert set(windows.ravel()) - {0} == set(range(1, n + 1))
        assert all(set(a) & set(b) - {0} for a, b in zip(windows.T, windows.T[1:]))


def made_up(n, seed):
    rng = random.Random(seed)
    syllables = ["ka", "lo", "mi", "ter", "an", "du", "ses", "or", "pi", "ven"]
    rows = []
    for i in range(n):
        words = ["".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(rng.randint(5, 400))]
        toxic = i % 4 == 0
        for _ in range(len(words) // 40 + 1 if toxic else 0):
            words[rng.randrange(len(words))] = "grumf" + rng.choice(syllables) + rng.choice(["", ",", "."])
        rows.append((i, " ".join(words), int(toxic)))
    return rows


def test_held_out_documents_are_scored_right(spark):
    rows = made_up(1200, 1)
    labels = spark.createDataFrame([(i, y) for i, _, y in rows] + [(0, 0), (9999, 1), (None, 1), (1, None)], "doc_id long, toxic int")
    odd = [(5000, None), (5001, ""), (5002, "?! ..."), (5003, rows[1][1] + " " + "calm words " * 50_000), (None, rows[4][1])]
    df = spark.createDataFrame([(i, t, 0.5) for i, t, _ in rows] + [(i, t, 0.5) for i, t in odd], "doc_id long, text string, toxicity double")
    model = toxicity.fit_toxicity(df, labels, per_label=400)
    got = toxicity.with_toxicity(df, model).withColumn("out", toxicity.held_out()).collect()
    assert len(got) == len(rows) + 5 and all(0 <= r.toxicity <= 1 for r in got)
    assert all(r.out == (r.doc_id is not None and zlib.crc32(str(r.doc_id).encode()) % 5 == 0) for r in got)
    label = {i: y for i, _, y in rows}
    test = [(r.toxicity >= 0.5) == label[r.doc_id] for r in got if r.out and r.doc_id in label]
    assert len(test) > 150 and np.mean(test) > 0.95
    by_id = {r.doc_id: r.toxicity for r in got}
    assert by_id[5000] == by_id[5001] < 0.5 and by_id[None] > 0.5


def test_without_labels_every_text_scores_their_share(spark):
    df = spark.createDataFrame([(1, "a"), (2, "b")], "doc_id long, text string")
    model = toxicity.fit_toxicity(df, spark.createDataFrame([], "doc_id long, toxic int"))
    assert {r.toxicity < 0.01 for r in toxicity.with_toxicity(df, model).collect()} == {True}
    assert toxicity.with_toxicity(df.limit(0), model).collect() == []


def test_a_toxic_passage_is_found_wherever_it_stands():
    rows = made_up(900, 2)
    model = toxicity.train([t for _, t, _ in rows], np.array([y for *_, y in rows]), 0.25)
    calm = made_up(2, 9)[1][1]
    texts = [" ".join([calm] * 5), " ".join([calm, "grumfka grumfor", calm, calm]), " ".join([calm] * 6 + ["grumflo grumfpi"])]
    assert [s >= 0.5 for s in next(model.scores(iter([pd.Series(texts)])))] == [False, True, True]
