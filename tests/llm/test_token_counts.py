"""Token counts against the library that made the vocabulary."""

from __future__ import annotations

import os
import random

import pytest

from cleanfold.llm import token_counts
from cleanfold.llm.byte_bpe import byte_bpe, tokenizer_file

PARTS = ["a", "the", " ", "  ", "\n", "\t", "'", "s", "7", ".", "é", "▁", "日", "<s>", "\x00", "\x1c", "\x85",
         " ", "　", "<|endoftext|>", "word"]


def odd_texts():
    rng = random.Random(2)
    return ["", " ", " a", "a ", "  a  b  ", "x" * 20_000, "word " * 50_000] + \
        ["".join(rng.choice(PARTS) for _ in range(rng.randint(0, 16))) for _ in range(5000)]


@pytest.fixture(scope="module")
def model():
    import sentencepiece
    return sentencepiece.SentencePieceProcessor(model_file=tokenizer_file("piece_bpe_32k.model"))


def test_counts_equal_the_library(spark, model):
    rows = list(enumerate([None, *odd_texts()]))
    df = spark.createDataFrame([(i, t, 1) for i, t in rows], "doc_id long, text string, n_tokens int")
    got = {r.doc_id: r for r in token_counts.with_token_counts(df, tokenizer_file("piece_bpe_32k.model")).collect()}
    for i, t in rows:
        n = len(model.encode(t or ""))
        assert (got[i].n_tokens, got[i].n_bytes, got[i].over_limit) == (n, len((t or "").encode()), n > 4096), t


def test_shortcut_words_are_single_tokens(model):
    whole = token_counts.whole_tokens(model)
    assert len(whole) > 10_000 and all(len(ids) == 1 for ids in model.encode(sorted(whole)))


def test_empty_table(spark):
    df = spark.createDataFrame([], "doc_id long, text string")
    assert token_counts.with_token_counts(df, tokenizer_file("piece_bpe_32k.model")).collect() == []


def test_byte_bpe_ids_equal_the_library(sf001):
    import numpy as np
    import pyarrow.parquet as pq
    from tokenizers import Tokenizer
    path = tokenizer_file("byte_bpe_50k.json")
    library, own = Tokenizer.from_file(path), byte_bpe(path)
    texts = pq.read_table(os.path.join(sf001, "documents.parquet"), columns=["text"])["text"].to_pylist()[:300]
    for text in odd_texts() + texts:
        assert np.frombuffer(own.encode(text), "<u4").tolist() == library.encode(text, add_special_tokens=False).ids
    assert own.encode(None) == b""
