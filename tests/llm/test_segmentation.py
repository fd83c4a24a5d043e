"""N-best segmentations against all segmentations, and the way back to the text."""

from __future__ import annotations

import random

import pytest

from cleanfold.llm import segmentation
from cleanfold.llm.byte_bpe import pack_ids, tokenizer_file

MODEL = tokenizer_file("piece_bpe_32k.model")


@pytest.fixture(scope="module")
def segmenter():
    return segmentation.Segmenter(MODEL, 4)


def all_segmentations(segmenter, text):
    if not text:
        return [(0.0, [])]
    found = []
    for n in range(1, len(text) + 1):
        piece = segmenter._pieces.get(text[:n])
        score, ids = (piece[0], [piece[1]]) if piece else (segmenter._unknown, [segmenter._bytes[b] for b in text[:1].encode()])
        if piece or n == 1:
            found += [(score + s, ids + rest) for s, rest in all_segmentations(segmenter, text[n:])]
    return found


def test_best_segmentations_equal_the_best_of_all(segmenter):
    rng = random.Random(3)
    texts = ["the cat", "a  b", " x", "in the end", "▁a", "é日\U0001f600", "\x00\x01", "trail "]
    texts += ["".join(rng.choice("theinra .,s") for _ in range(rng.randint(1, 12))) for _ in range(150)]
    for text, got in zip(texts, segmenter.encode_all(texts), strict=True):
        want = sorted(all_segmentations(segmenter, "▁" + text.replace(" ", "▁")), key=lambda x: -x[0])
        assert [s for s, _ in got] == pytest.approx([s / segmentation._UNIT for s, _ in want[:4]]), text
        assert {i for _, i in got} <= {pack_ids(i) for _, i in want} and len({i for _, i in got}) == len(got)


def test_round_trip_of_odd_rows(spark):
    texts = [None, "", " ", "  two  spaces ", "line\nbreak\ttab", "日本語 テキスト \U0001f600", "</s><s>", "x" * 30_000, "word " * 40_000, "a▁b"]
    df = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, segmentations int")
    coded = segmentation.with_segmentations(df, MODEL, n_best=3)
    best = coded.selectExpr("doc_id", "text", "segmentations", "segmentations[0].ids ids")
    for r in segmentation.with_decoded(best, MODEL).collect():
        assert r.decoded == (r.text or "").replace("▁", " ")
        assert [s.score for s in r.segmentations] == sorted((s.score for s in r.segmentations), reverse=True)
        assert len(r.segmentations) == 3 or r.doc_id not in (3, 4, 6, 7, 8, 9)
    assert segmentation.with_segmentations(df.limit(0), MODEL).collect() == []
