"""Token stores: what is written is read back, in order and by key."""

from __future__ import annotations

import os

import numpy as np
import pytest

from cleanfold.llm import token_store
from cleanfold.llm.byte_bpe import byte_bpe, tokenizer_file
from cleanfold.llm.perfect_hash import PerfectHash

TOKENIZER = tokenizer_file("byte_bpe_50k.json")


@pytest.mark.parametrize("n", [0, 1, 2, 100, 50_000])
def test_perfect_hash_numbers_every_key_once(n):
    keys = np.unique(np.random.default_rng(n).integers(-2 ** 63, 2 ** 63 - 1, n))
    made = PerfectHash.build(keys)
    assert np.array_equal(np.sort(made.numbers(keys)), np.arange(len(keys)))
    assert (made.numbers(np.arange(10_000)) == -1).all()


def test_round_trip(spark, tmp_path):
    texts = [None, "", "one", "two words", "long " * 30_000, "<|endoftext|>"] + [f"text {i}" * (i % 7) for i in range(300)]
    rows = [(i * 3 - 50, t) for i, t in enumerate(texts)] + [(None, "no key"), (None, None), (10, "again"), (10, "again")]
    df = spark.createDataFrame([(k, t, 0) for k, t in rows], "doc_id long, text string, key int").repartition(5)
    folder = f"{tmp_path}/store"
    token_store.write_token_store(df, folder, TOKENIZER, shard_ids=500)
    got = sorted(token_store.read_token_store(spark, folder).collect(), key=lambda r: r.start)
    bpe = byte_bpe(TOKENIZER)
    want = sorted((((k is not None), k or 0, bpe.encode(t) + b"\x02\0\0\0") for k, t in rows))
    assert sorted((r.key is not None, r.key or 0, bytes(r.ids)) for r in got) == want
    keys = [r.key for r in got]
    assert keys == sorted(keys, key=lambda k: (k is not None, k or 0))
    assert [r.start for r in got] == np.r_[0, np.cumsum([r.n_tokens for r in got])[:-1]].tolist()
    shards = token_store.read_manifest(spark, folder).where("first_key <= 10 and last_key >= 10").collect()
    found = [ids.tolist() for s in shards for ids in token_store.Shard(folder, s.shard).read(10)]
    assert len(found) == 3 and found.count(np.frombuffer(bpe.encode("again") + b"\x02\0\0\0", "<u4").tolist()) == 2
    assert token_store.Shard(folder, shards[0].shard).read(11) == []
    assert sum(f.endswith(".ids") for f in os.listdir(folder)) > 3


def test_empty_table(spark, tmp_path):
    token_store.write_token_store(spark.createDataFrame([], "doc_id long, text string"), f"{tmp_path}/s", TOKENIZER)
    assert token_store.read_token_store(spark, f"{tmp_path}/s").collect() == []
