"""Packed sequences: every id once, in order, with little padding."""

from __future__ import annotations

import os

import numpy as np

from cleanfold.llm import packing
from cleanfold.llm.byte_bpe import byte_bpe, tokenizer_file

TOKENIZER = tokenizer_file("byte_bpe_50k.json")


def test_windows_are_near_equal_and_hold_every_piece():
    sizes = np.random.default_rng(1).integers(1, 500, 800)
    window = packing.balanced_windows(sizes, 60)
    sums = np.bincount(window, weights=sizes)
    assert len(window) == 800 and len(sums) == 60 and sums.max() - sums.min() < 10


def test_window_count_rises_when_capacity_is_exceeded():
    parts = packing.pack_group(np.array([6, 6, 6, 6, 6]), 10)
    assert sum(n for _, _, n, _ in parts) == 30 and max(w for *_, w in parts) == 3
    for w in range(4):
        assert sum(n for _, _, n, x in parts if x == w) <= 10


def packed(df, **options):
    rows = packing.pack_documents(df, TOKENIZER, **options).collect()
    sequences = {}
    for r in rows:
        assert r.length > 0 and len(r.ids) == 4 * r.length
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for parts in sequences.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= options.get("capacity", 2048)
    return rows, len(sequences)


def test_every_id_lies_in_one_piece(spark):
    texts = [None, "", " ", "one word", "long text " * 5000, "<|endoftext|> inside", "same", "same"]
    texts += [f"text {i} " * (i % 90) for i in range(400)]
    df = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id int, text string, start string")
    rows, n = packed(df.coalesce(2), capacity=128)
    bpe, total = byte_bpe(TOKENIZER), 0
    for i, t in enumerate(texts):
        parts = sorted((r for r in rows if r.doc_id == i), key=lambda r: r.start)
        want = bpe.encode(t) + b"\x01\0\0\0"
        assert b"".join(r.ids for r in parts) == want
        assert [r.start for r in parts] == np.r_[0, np.cumsum([r.length for r in parts])[:-1]].tolist()
        assert {r.doc_tokens for r in parts} == {len(want) // 4}
        total += len(want) // 4
    assert n <= total / 128 * 1.01 + 4


def test_stored_documents_pack_with_little_padding(spark, sf001):
    rows, n = packed(spark.read.parquet(os.path.join(sf001, "documents.parquet")))
    assert n * 2048 < 1.01 * sum(r.length for r in rows) + 2 * 2048


def test_null_keys_and_empty_tables(spark):
    df = spark.createDataFrame([(None, "a b"), (None, "c")], "name string, text string")
    assert len(packed(df, key="name")[0]) >= 2
    assert packed(df.limit(0), key="name") == ([], 0)
    assert packed(spark.createDataFrame([("k", None)], df.schema), key="name", end_id=None) == ([], 0)
