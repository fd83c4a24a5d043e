"""Shard placement: even, stable and the same for equal keys."""

from __future__ import annotations

import numpy as np
import pytest

from cleanfold.llm import sharding

NAMES = [f"shard-{i}" for i in range(20)]


def test_shards_own_equal_shares_and_few_slots_move():
    whole, less = sharding.lookup_table(NAMES, 10_007), sharding.lookup_table(NAMES[:-1], 10_007)
    counts = np.bincount(whole)
    assert len(counts) == 20 and counts.max() - counts.min() <= 1
    assert np.mean((whole != less) & (whole != 19)) < 0.05


def test_refuses_tables_that_are_not_prime():
    for shards, slots in (([], 7), (["a", "a"], 7), (["a", "b"], 8), (["a", "b", "c"], 3)):
        with pytest.raises(ValueError):
            sharding.lookup_table(shards, slots)


def test_rows_keep_their_columns_and_equal_keys_meet(spark, tmp_path):
    rows = [(i % 500 if i % 50 else None, f"t{i}", "old", i) for i in range(2000)]
    df = spark.createDataFrame(rows, "doc_id long, text string, shard string, slot int")
    got = sharding.with_shards(df, NAMES, slots=10_007).collect()
    assert sorted((str(r.doc_id), r.text, r.slot) for r in got) == sorted((str(k), t, s) for k, t, _, s in rows)
    assert len({(r.doc_id, r.shard) for r in got}) == len({r.doc_id for r in got})
    sharding.write_shards(df, f"{tmp_path}/out", NAMES, slots=10_007, tasks_per_shard=2)
    assert spark.read.parquet(f"{tmp_path}/out").count() == 2000
    assert sharding.with_shards(df.limit(0), NAMES, slots=10_007).collect() == []
