"""Repeated word sequences: exactly the words in repeated windows go, as found by comparing every window."""

from __future__ import annotations

import random

from cleanfold.llm import substring_dedup


def by_every_window(docs, span):
    """Kept words, number of words and of removed words, from a table of all windows in order."""
    seen, out = set(), {}
    for key, text in sorted(docs, key=lambda d: d[0]):
        words = [w for w in (text or "").replace("\r", " ").replace("\t", " ").replace("\n", " ").split(" ") if w]
        gone = set()
        for i in range(len(words) - span + 1):
            window = tuple(words[i:i + span])
            if window in seen:
                gone.update(range(i, i + span))
            seen.add(window)
        out[key] = (" ".join(w for i, w in enumerate(words) if i not in gone), len(words), len(gone))
    return out


def mixed_documents(seed, n, letters):
    rng = random.Random(seed)
    word = lambda: f"w{rng.randrange(letters)}"
    passages = [[word() for _ in range(rng.randint(5, 80))] for _ in range(12)]
    docs = []
    for i in range(n):
        words = []
        for _ in range(rng.randint(0, 6)):
            words += [word() for _ in range(rng.randint(0, 30))]
            p = rng.choice(passages)
            a = rng.randrange(len(p))
            words += p[a:rng.randint(a, len(p))] if rng.random() < 0.6 else p
            if rng.random() < 0.1:
                words += [word()] * rng.randint(1, 60) + [word(), word()] * rng.randint(1, 30)
        docs.append((i * 3, "".join(w + rng.choice(["  ", "\n", "\t", " "]) for w in words)))
    return docs


def test_equals_the_comparison_of_every_window(spark):
    for seed, letters, span in ((1, 100_000, 20), (2, 3, 20), (3, 50, 8), (4, 2, 3)):
        docs = mixed_documents(seed, 120, letters)
        df = spark.createDataFrame(random.Random(0).sample(docs, len(docs)), "doc_id long, text string").repartition(5)
        got = {r.doc_id: (r.kept_text, r.n_words, r.n_removed) for r in substring_dedup.drop_repeated_spans(df, span_words=span).collect()}
        expected = by_every_window(docs, span)
        assert sum(e[2] for e in expected.values()) > 1000
        assert got == expected


def test_odd_rows(spark):
    rng = random.Random(5)
    long = " ".join(f"w{rng.randrange(10 ** 6)}" for _ in range(30))
    very_long = " ".join(f"v{rng.randrange(10 ** 6)}" for _ in range(200_000))
    rows = [(1, long), (2, f"before {long} after"), (2, long), (5, long + "\u00a0x"), (None, long), (None, f"{long} {long}"), (None, None),
            (6, None), (7, ""), (8, " \n"), (9, very_long), (10, "é " * 25)]
    df = spark.createDataFrame([(*r, "mine", 0) for r in rows], "doc_id long, text string, `first` string, n_words int")
    out = substring_dedup.drop_repeated_spans(df)
    assert out.columns == ["doc_id", "text", "first", "kept_text", "n_words", "n_removed"]
    got = sorted(((str(r.doc_id), r.kept_text, r.n_words, r.n_removed) for r in out.collect()), key=str)
    last = long.split()[-1] + " x"
    assert got == sorted([("1", long, 30, 0), ("2", "before after", 32, 30), ("2", "", 30, 30), ("5", long.split()[-1] + "\u00a0x", 30, 29), ("None", long, 30, 0),
                          ("None", long, 60, 30), ("None", "", 0, 0), ("6", "", 0, 0), ("7", "", 0, 0), ("8", "", 0, 0),
                          ("9", very_long, 200_000, 0), ("10", "é", 25, 24)], key=str)
    assert substring_dedup.drop_repeated_spans(df.limit(0)).collect() == []


def test_text_keys_and_ties(spark):
    """Rows with equal keys both keep a passage that no smaller key has."""
    passage = " ".join(f"p{i}" for i in range(25))
    df = spark.createDataFrame([("b", passage), ("b", passage + " end"), ("c", passage)], "name string, body string")
    got = sorted((r.name, r.n_removed) for r in substring_dedup.drop_repeated_spans(df, key="name", text="body").collect())
    assert got == [("b", 0), ("b", 0), ("c", 25)]
