"""Associations of many column pairs: each row is read once per column, and no digits are lost."""

from __future__ import annotations

from pyspark.sql import functions as F

from cleanfold.operators import association


def test_aggregates_grow_with_columns_not_with_pairs(spark, monkeypatch):
    rows = spark.range(50).select(*[(F.xxhash64("id", F.lit(i)) % 100).alias(f"x{i}") for i in range(8)])
    pairs = [(a, b) for i, a in enumerate(rows.columns) for b in rows.columns[i + 1:]]
    asked, agg = [], type(rows).agg
    monkeypatch.setattr(type(rows), "agg", lambda df, *exprs: asked.append(len(exprs)) or agg(df, *exprs))
    found = association.pearson_pairs(rows, pairs)
    assert max(asked) <= len(rows.columns) and list(found) == pairs
    for (a, b), (n, r) in found.items():
        assert n == 50 and abs(r - rows.corr(a, b)) < 1e-9


def test_pairs_that_are_constant_where_both_are_present(spark):
    """A column may vary as a whole and still be constant beside another one, far from its mean."""
    rows = [(0.1, float(i), 1e9 + i) for i in range(10)] + [(1e6 + i, None, float("nan")) for i in range(10)]
    df = spark.createDataFrame(rows, "a double, b double, c double")
    found = association.pearson_pairs(df, [("a", "b"), ("a", "c"), ("b", "c")])
    assert found[("a", "b")] == (10, None) and found[("a", "c")] == (10, None)
    assert found[("b", "c")][0] == 10 and abs(found[("b", "c")][1] - 1) < 1e-9


def test_eta_squared_groups_rows_once(spark, monkeypatch):
    """Totals come from the groups themselves, which are not built a second time to be joined to them."""
    rows = [(1e6 + x, float(x), g, h) for x, g, h in ((1, "a", "p"), (2, "a", None), (4, "b", "q"), (9, "b", "p"), (5, None, "q"))]
    df = spark.createDataFrame([*rows, (None, 3.0, "a", "q")], "x double, y double, g string, h string")

    def refuse(*_, **__):
        raise AssertionError("joined")
    monkeypatch.setattr(type(df), "join", refuse)
    names = [("x", "g"), ("x", "h"), ("y", "g"), ("y", "h")]
    found = association.eta_squared_pairs(df, names)
    for number, category in names:
        both = [(r[number], r[category]) for r in df.collect() if r[number] is not None and r[category] is not None]
        mean = sum(x for x, _ in both) / len(both)
        groups = {g: [x for x, other in both if other == g] for _, g in both}
        between = sum(len(xs) * (sum(xs) / len(xs) - mean) ** 2 for xs in groups.values())
        n, eta = found[(number, category)]
        assert n == len(both) and abs(eta - between / sum((x - mean) ** 2 for x, _ in both)) < 1e-6
