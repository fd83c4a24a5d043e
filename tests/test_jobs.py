"""Jobs without equivalent SQL, checked against brute force, round trips or laws."""

from __future__ import annotations

import math
import os
from statistics import NormalDist

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from cleanfold.jobs import charts, outliers, profiling, versions
from cleanfold.operators import association, quality
from cleanfold.sources.tables import read_table


def test_qq_normal_matches_filliben_positions(spark, sf001):
    got = charts.receipts_qq_normal(spark, sf001).orderBy("i").toPandas()
    n = len(got)
    m = [(i - 0.3175) / (n + 0.365) for i in range(1, n + 1)]
    m[-1] = 0.5 ** (1 / n)
    m[0] = 1 - m[-1]
    expect = [NormalDist().inv_cdf(p) for p in m]
    assert np.allclose(got["theoretical"], expect, rtol=1e-12, atol=1e-12)
    assert list(got["value"]) == sorted(got["value"])


def test_sample_points_repeatable_and_eligible(spark, sf001):
    df = read_table(spark, sf001, "receipts")
    a = charts.receipts_sample_points(spark, sf001)
    from cleanfold.operators.charts import sample_points
    b = sample_points(df.repartition(11), ["unit_price", "amount"], "row_id", 2000, 42)
    ids_a = sorted(r["row_id"] for r in a.collect())
    ids_b = sorted(r["row_id"] for r in b.collect())
    assert ids_a == ids_b and len(ids_a) == 2000 and len(set(ids_a)) == 2000
    assert a.where(F.col("x").isNull() | F.isnan("x") | F.col("y").isNull()).count() == 0
    bubbles = charts.receipts_bubble_points(spark, sf001)
    zmax = df.agg(F.max("quantity")).first()[0]
    r = bubbles.first()
    assert r["radius"] == pytest.approx(20 * r["z"] / zmax)


def test_version_walk(spark, sf001):
    got = [tuple(r) for r in versions.receipts_version_walk(spark, sf001).orderBy("version").collect()]
    df = read_table(spark, sf001, "receipts")
    kept = df.where(~(F.col("quantity") < 0) | F.col("quantity").isNull())
    assert got == [(0, df.count(), 18, False, True, False),
                   (1, kept.count(), 18, False, True, False),
                   (2, kept.where(F.col("store_id") == 7).count(), 18, True, True, False)]


def test_approximate_profiles_within_bounds(spark, sf001):
    got = {r["column_name"]: r for r in profiling.upload_approx_distinct(spark, sf001).collect()}
    pdf = pd.read_parquet(os.path.join(sf001, "pos_upload.parquet"))
    for col in pdf.columns:
        exact = pdf[col].dropna().nunique()
        assert abs(got[col]["distinct_est"] - exact) <= 0.05 * exact
        assert got[col]["nulls"] == pdf[col].isna().sum()
    b = outliers.upload_approx_outlier_bounds(spark, sf001).first()
    vals = pd.to_numeric(pdf["unit_price"].str.strip(), errors="coerce")
    ok = pdf["unit_price"].str.strip().str.fullmatch(r"[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?").fillna(False)
    v = np.sort(vals[ok].to_numpy())
    n = len(v)
    for q, got_q in ((0.25, b["q1"]), (0.75, b["q3"])):
        idx = math.floor((n - 1) * q + 0.5)
        lo, hi = np.searchsorted(v, got_q, "left"), np.searchsorted(v, got_q, "right") - 1
        assert lo - 0.001 * n <= idx <= hi + 0.001 * n
    assert b["outliers"] == int(((v < b["lower"]) | (v > b["upper"])).sum())


def test_health_checks_on_a_small_table(spark):
    # Made-up rows.
    rows = [(1.0, "a", " pad", "1", 5.0), (1.0, "b", "x", "2", -1.0), (1.0, "c", "y", "z", 1000.0),
            (1.0, "d", "ok", "3", 2.0), (1.0, "d", "ok", "3", 2.0)]
    df = spark.createDataFrame(rows, "const double, ids string, t string, mixed string, v double")
    got = {r["check_name"]: (r["passed"], r["columns"]) for r in quality.health_check(df).collect()}
    assert got["duplicate_rows"] == (False, [])
    assert got["zero_variance"] == (False, ["const"])
    assert got["whitespace"] == (False, ["t"])
    assert got["mixed_types"] == (False, ["mixed"])
    assert got["negative_values"] == (False, ["v"])
    assert got["high_cardinality"][1] == ["ids", "t", "mixed"]
    assert got["missing_values"] == (True, [])
    cards = {r["column_name"]: r for r in quality.column_health(df).collect()}
    assert cards["t"]["padded_count"] == 1 and cards["const"]["outlier_count"] == 0


def test_association_matrix_is_symmetric(spark, sf001):
    got = {(r["a"], r["b"]): r for r in profiling.receipts_full_report.__globals__["read_table"](
        spark, sf001, "receipts").limit(0).collect()} if False else None
    from cleanfold.jobs import association as ja
    m = {(r["a"], r["b"]): r["value"] for r in ja.receipts_association_matrix(spark, sf001).collect()}
    for (a, b), v in m.items():
        assert v == pytest.approx(m[(b, a)])
        if a == b:
            assert v == 1.0
        assert 0.0 <= abs(v) <= 1.0 + 1e-12
    rel = ja.receipts_relationships(spark, sf001).orderBy("rank").collect()
    scores = [abs(r["score"]) for r in rel]
    assert scores == sorted(scores, reverse=True)


def test_digest_and_overview_match_pandas(spark, odd):
    pdf = pd.read_parquet(os.path.join(odd, "receipts.parquet"))
    for col in ("unit_price", "discount", "tax", "amount"):
        pdf[col] = pdf[col].where(~np.isnan(pdf[col].astype(float)), None)
    got = {r["column_name"]: r for r in profiling.receipts_dataset_digest(spark, odd).collect()}
    for col in ("amount", "quantity", "rating"):
        s = pd.to_numeric(pdf[col], errors="coerce").dropna()
        r = got[col]
        assert r["kind"] == "NUMERIC" and r["missing"] == pdf[col].isna().sum()
        assert r["mean"] == pytest.approx(s.mean()) and r["median"] == pytest.approx(s.median())
        assert r["std"] == pytest.approx(s.std()) and r["min"] == pytest.approx(s.min())
    for col in ("payment", "category"):
        s = pdf[col].dropna()
        counts = s.value_counts()
        top = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0]))[:5]
        assert got[col]["cardinality"] == s.nunique() and got[col]["top5"] == [k for k, _ in top]
    assert got["is_rush"]["kind"] == "VARCHAR" and got["sold_at"]["kind"] == "DATETIME"
    ov = profiling.receipts_overview(spark, odd).first()
    data = pdf.drop(columns=["row_id"])
    assert ov["rows"] == len(data) and ov["columns"] == 17
    assert ov["missing_cells"] == int(data.isna().sum().sum())
    assert ov["duplicate_rows"] == len(data) - len(data.astype(str).drop_duplicates())
