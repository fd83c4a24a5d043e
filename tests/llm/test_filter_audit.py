"""Filter interactions equal a replay of every order over every document."""

from __future__ import annotations

import random
import re
from itertools import permutations

from pyspark.sql import functions as F

from cleanfold.llm import filter_audit

def replayed(docs, labels):
    """All counts, by applying the five filters in each order to each document."""
    failed = {}
    for i, (key, text, _) in enumerate(docs):
        text = text or ""
        words = [w for w in re.split("[\x20\x09-\x0d]+", text) if w]
        failed[i] = {name for name, fails in {
            "A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 2 * len(text), "D": re.search("[#$%&*|]", text),
            "E": any(k is not None and key is not None and k < key and (t or "") == text for k, t, _ in docs)}.items() if fails}
    good, toxic = ({k for k, *flags in labels if flags[i] == 1} for i in (0, 1))
    out = {}
    for part in {p or "" for *_, p in docs}:
        mine = [i for i, d in enumerate(docs) if (d[2] or "") == part]
        removed_by = dict.fromkeys("ABCDE", 0)
        for order in permutations("ABCDE"):
            left = set(mine)
            for step, name in enumerate(order, 1):
                gone = {i for i in left if name in failed[i]}
                redundant = sum(name in failed[i] for i in mine) - len(gone)
                left -= gone
                removed_by[name] += len(gone)
                out[part, "".join(order), step] = [len(left), len(gone), redundant, sum(failed[i] == {name} for i in mine),
                                                   sum(docs[i][0] in good for i in gone), sum(docs[i][0] in toxic for i in gone)]
        for (p, order, step), counts in out.items():
            if p == part:
                counts.append(removed_by[order[step - 1]])
    return {k: tuple(v) for k, v in out.items()}


def audited(spark, docs, labels):
    docs = spark.createDataFrame([(*d, 1, 2) for d in docs], "doc_id long, text string, source string, part int, hash int").repartition(3)
    labels = spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    flags = {"good": F.col("quality") == 1, "toxic": F.col("toxic") == 1}
    found = filter_audit.filter_interactions(docs, labels, filter_audit.text_failures(), flags=flags).collect()
    assert len({r[:3] for r in found}) == len(found)
    return {tuple(r[:3]): tuple(r[3:]) for r in found}


def test_equals_a_replay_of_every_order(spark):
    rng = random.Random(4)

    def text():
        n = rng.choice([5, 150, 199, 200, 260])
        words = [f"{rng.choice(['w', 'w', 'w', 'Big'])}{rng.randrange(rng.choice([20, 5000]))}" for _ in range(n)]
        return rng.choice([" ", "\n", " \t", "  "]).join(words) + rng.choice(["", "", " 5 %"])

    texts = [text() for _ in range(60)]
    docs = [(i, texts[0] if rng.random() < 0.3 else rng.choice(texts), rng.choice(["a", "b", None, ""])) for i in range(150)]
    # Odd rows: no text, no key, a repeated key with equal and other texts, a very long text.
    docs += [(150, None, "a"), (151, "", "a"), (None, texts[0], "b"), (None, texts[0], "b"), (7, texts[0], "b"), (7, texts[0], "b"),
             (7, "other", "c"), (152, "long text " * 200_000, "c")]
    labels = [(i, rng.randrange(2), rng.randrange(2)) for i in range(0, 200, 2)] + [(4, 1, None), (4, 0, 1), (None, 1, 1)]
    assert audited(spark, docs, labels) == replayed(docs, [r for r in labels if r[0] is not None])


def test_empty_tables(spark):
    assert audited(spark, [], [(1, 1, 1)]) == {}
    docs = [(1, "a b", "x"), (2, "a b", "x")]
    assert audited(spark, docs, []) == replayed(docs, [])
