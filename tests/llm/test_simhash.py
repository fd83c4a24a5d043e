"""SimHash near-duplicates against a plain comparison of all pairs."""

from __future__ import annotations

import random
import re

import numpy as np
import xxhash

from cleanfold.llm import simhash

LONG = " ".join(f"w{i % 977}" for i in range(300_000))


def plain_fingerprint(text):
    words = re.findall(rb"[^\x20\x09-\x0D]+", re.sub(rb"[A-Z]", lambda m: m[0].lower(), (text or "").encode()))
    shingles = [b" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(keys, prints, distance):
    label = list(range(len(keys)))
    for _ in keys:
        for i in range(len(keys)):
            for j in range(len(keys)):
                if (prints[i] ^ prints[j]).bit_count() <= distance:
                    label[i] = label[j] = min(label[i], label[j])
    groups = {}
    for i, k in enumerate(keys):
        if k is not None:
            groups[label[i]] = min(groups.get(label[i], k), k)
    return [groups.get(x) for x in label]


def some_rows():
    rng = random.Random(5)
    words = [f"word{i}" for i in range(400)]
    rows = []
    for i in range(60):
        text = [rng.choice(words) for _ in range(rng.randint(80, 300))]
        rows.append((i, " ".join(text)))
        for j in range(rng.choice([0, 0, 1, 3])):
            text[rng.randrange(len(text))] = "changed"
            rows.append((1000 + 10 * i + j, " ".join(text)))
    rows += [(5000, None), (5001, ""), (5002, " \n\t "), (5003, "two words"), (5004, "Two WORDS"), (5005, "Ä ß"),
             (None, rows[0][1]), (None, "alone without a key"), (7, rows[7][1]), (7, rows[7][1])]
    return rows


def test_fingerprints_equal_the_plain_definition():
    for text in [t for _, t in some_rows()] + ["a\x0bb\x0cc\x1cd e", "x" * 5000]:
        assert simhash.fingerprint(text) == plain_fingerprint(text)
    assert simhash.fingerprint(LONG) == plain_fingerprint(LONG)


def test_pairs_within_distance_equal_all_pairs():
    rng = np.random.default_rng(3)
    for distance in (0, 1, 2, 3, 5):
        base = rng.integers(0, 2 ** 63, 40, dtype=np.uint64)
        values = base[rng.integers(0, 40, 700)]
        for _ in range(4):
            values = values ^ (np.uint64(1) << rng.integers(0, 64, 700, dtype=np.uint64)) * rng.integers(0, 2, 700, dtype=np.uint64)
        group = np.sort(rng.choice([1, 2, 3, 50, 51, 52, 99], 700, p=[.6, .2, .1, .05, .03, .01, .01]))
        a, b = simhash.within_distance(values, group, distance)
        got = {(min(x, y), max(x, y)) for x, y in zip(a.tolist(), b.tolist())}
        assert len(got) == len(a)
        assert got == {(i, j) for i in range(700) for j in range(i + 1, 700) if group[i] == group[j]
                       and (int(values[i]) ^ int(values[j])).bit_count() <= distance}


def test_groups_equal_all_pairs(spark):
    rows = some_rows()
    df = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    got = sorted(((r.doc_id, r.fingerprint, r.component_id) for r in simhash.near_duplicate_groups(df).collect()), key=str)
    prints = [plain_fingerprint(t) for _, t in rows]
    parts = plain_components([k for k, _ in rows], prints, 3)
    assert got == sorted(((k, f"{p:016x}", c) for (k, _), p, c in zip(rows, prints, parts)), key=str)
    assert len({c for *_, c in got}) < len(rows) - 20


def test_a_bucket_larger_than_a_block_loses_no_link(spark, monkeypatch):
    monkeypatch.setattr(simhash.comparison_groups, "__defaults__", (16,))
    chain = [0]
    for i in range(150):
        chain.append(chain[-1] ^ (0b111 << i % 20))
    prints = spark.createDataFrame([(x,) for x in sorted(set(chain))], "fingerprint long")
    got = simhash.group_by_fingerprint(prints).collect()
    assert {r.fingerprint for r in got} == set(chain) and {r.root for r in got} == {0}


def test_one_row_of_each_group_stays_with_its_columns(spark):
    rows = [(k, t, f"s{i}", "x") for i, (k, t) in enumerate(some_rows())]
    df = spark.createDataFrame(rows, "doc_id long, text string, root string, fingerprint string")
    kept = simhash.drop_near_duplicates(df)
    assert kept.columns == df.columns
    groups = {r.component_id for r in simhash.near_duplicate_groups(df).collect()}
    assert {r.doc_id for r in kept.collect()} == groups
    assert {tuple(r) for r in kept.collect()} <= set(rows)
    assert simhash.near_duplicate_groups(kept).groupBy("component_id").count().where("count > 1").count() <= 1


def test_empty_table(spark):
    df = spark.createDataFrame([], "doc_id long, text string")
    assert simhash.near_duplicate_groups(df).collect() == [] and simhash.drop_near_duplicates(df).collect() == []
