"""Repeated runs of lines: found whenever long enough, and one copy always stays."""

from __future__ import annotations

import random

from cleanfold.llm import line_dedup


def line(rng, n):
    return " ".join(f"w{rng.randrange(10 ** 6)}" for _ in range(n))


def some_documents():
    rng = random.Random(8)
    passages = [[line(rng, rng.randint(3, 70)) for _ in range(rng.randint(1, 9))] for _ in range(30)]
    docs = []
    for i in range(150):
        lines = []
        for _ in range(rng.randint(1, 5)):
            lines += [line(rng, rng.randint(1, 30)) for _ in range(rng.randint(0, 5))] + ["", "Short footer."]
            if rng.random() < 0.6:
                p = rng.choice(passages)
                a = rng.randrange(len(p))
                lines += p[a:rng.randint(a + 1, len(p))] if rng.random() < 0.5 else p
        docs.append((i, "\n".join(lines)))
    return docs


def long_repeats(docs, run_words):
    """Lines of runs with at least ``run_words`` words that occurred before, found by trying every start."""
    places, found = {}, []
    for d, (_, text) in enumerate(docs):
        lines = [x.strip() for x in text.split("\n")]
        for i in range(len(lines)):
            n = 0
            for j in range(i, len(lines)):
                n += len(lines[j].split())
                if n >= run_words:
                    run = tuple(lines[i:j + 1])
                    if run in places:
                        found.append((d, i, j))
                    places.setdefault(run, (d, i))
                    break
    return found


def test_every_long_repeat_is_cut_and_one_copy_of_each_line_stays(spark):
    docs = some_documents()
    df = spark.createDataFrame([(*d, "x") for d in docs], "doc_id long, text string, runs string").repartition(4)
    got = {r.doc_id: r for r in line_dedup.drop_repeated_runs(df).collect()}
    repeats = long_repeats(docs, 50)
    assert len(repeats) > 100
    for d, _, _ in repeats:
        assert got[docs[d][0]].removed_lines > 0
    covered = {(d, line) for d, i, j in repeats for line in range(i, j + 1)}
    for d, (k, t) in enumerate(docs):
        # What is left of a document is part of its lines outside all long repeats.
        others = iter([line for i, line in enumerate(t.split("\n")) if (d, i) not in covered])
        assert not got[k].text or all(line in others for line in got[k].text.split("\n"))
    left = [(k, got[k].text) for k, _ in docs]
    assert {x for _, t in left for x in t.split("\n")} == {x for _, t in docs for x in t.split("\n")}
    for k, t in docs:
        assert got[k].removed_lines == len(t.split("\n")) - (len(got[k].text.split("\n")) if got[k].text else 0) or not got[k].text
    touched = {docs[d][0] for d, _, _ in long_repeats(docs, 25)}
    assert all(got[k].text == t for k, t in docs if k not in touched)


def test_odd_rows(spark):
    rng = random.Random(1)
    long = line(rng, 60)
    rows = [(1, long), (2, long), (2, long), (None, long), (None, None), (3, None), (4, ""), (5, "\n\n"),
            (6, "again and again\n" * 200), (7, line(rng, 200_000))]
    df = spark.createDataFrame([(*r, 9) for r in rows], "doc_id long, text string, removed_lines int")
    out = line_dedup.drop_repeated_runs(df)
    got = sorted(((str(r.doc_id), r.text, r.removed_lines) for r in out.collect()), key=str)
    assert out.columns == df.columns
    assert got == sorted([("1", long, 0), ("2", "", 1), ("2", "", 1), ("None", "", 1), ("None", None, 0), ("3", None, 0), ("4", "", 0),
                          ("5", "\n\n", 0), ("6", "again and again\n", 199), ("7", rows[-1][1], 0)], key=str)
    assert line_dedup.drop_repeated_runs(df.limit(0)).collect() == []


def test_words_are_what_any_white_space_parts(spark):
    rng = random.Random(3)
    tabs = "\n".join(line(rng, 15).replace(" ", "\t") for _ in range(5))
    no_break = "\n".join(line(rng, 15).replace(" ", "\u00a0") for _ in range(5))
    padded = "Total" + " " * 60 + "12"
    texts = [tabs, no_break, padded]
    rows = [(i, f"start {i}\n{texts[i % 3]}\nend {i}") for i in range(6)]
    got = {r.doc_id: r for r in line_dedup.drop_repeated_runs(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert [got[i].removed_lines for i in range(6)] == [0, 0, 0, 5, 5, 0]
    assert [got[i].text for i in (3, 4, 5)] == ["start 3\nend 3", "start 4\nend 4", rows[5][1]]
