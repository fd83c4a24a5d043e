"""Small hand-worked cases for the library's rules and validation errors."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from cleanfold.functions import quantiles as Q
from cleanfold.functions.stats import bias_adjusted_kurtosis, bias_adjusted_skew, moments
from cleanfold.operators import association, features, missing, outliers, profile, quality, rows
from cleanfold.operators.formulas import expression, math_expr, row_expr
from cleanfold.operators.ordering import assign_positions, fill_directional


def _vals(df, col):
    return [r[col] for r in df.collect()]


def test_three_quantile_definitions(spark):
    df = spark.createDataFrame([(x,) for x in [1.0, 2.0, 4.0, 8.0, 16.0, 64.0]], "x double")
    v = {"x": F.col("x")}
    assert Q.linear_quantiles(df, v, [0.25, 0.5, 0.75])["x"] == [2.5, 6.0, 14.0]
    assert Q.nearest_rank_quantiles(df, v, [0.25, 0.5, 0.75])["x"] == [2.0, 8.0, 16.0]
    assert Q.discrete_quantiles(df, v, [0.25, 0.5, 0.75])["x"] == [2.0, 4.0, 16.0]
    m = moments(df, ["x"])["x"]
    assert m["g1"] == pytest.approx(1.599267, abs=1e-6)
    assert bias_adjusted_skew(m["g1"], 6) == pytest.approx(2.189887, abs=1e-6)
    assert bias_adjusted_kurtosis(m["g2"], 6) == pytest.approx(4.921447, abs=1e-6)


def test_quantile_selection_rounds_match_sorting(spark, monkeypatch):
    import random
    rnd = random.Random(3)
    # Made-up values with a heavy tie so brackets must narrow several times.
    data = [rnd.lognormvariate(0, 2) for _ in range(3000)] + [5.0] * 1000
    df = spark.createDataFrame([(x,) for x in data], "x double").repartition(7)
    monkeypatch.setattr(Q, "COLLECT_LIMIT", 50)
    monkeypatch.setattr(Q, "APPROX_ACCURACY", 200)
    ranks = [0, 1, 999, 2000, 2001, 3999]
    got = Q.values_at_ranks(df, {"x": (F.col("x"), ranks)})["x"]
    s = sorted(data)
    assert [got[r] for r in ranks] == [s[r] for r in ranks]


def test_mode_ties_and_cardinality(spark):
    df = spark.createDataFrame([("b",), ("b",), ("a",), ("a",), ("c",), (None,)], "g string")
    filled = missing.impute(df, ["g"], "mode")
    assert sorted(_vals(filled, "g")) == ["a", "a", "a", "b", "b", "c"]
    cat = profile.categorical_stats(df).first()
    assert (cat["distinct_count"], cat["mode"], cat["mode_freq"]) == (3, "a", 2)
    health = quality.column_health(df).first()
    assert health["cardinality"] == 4


@pytest.mark.parametrize("parts", [1, 3])
def test_interpolation_independent_of_partitioning(spark, parts):
    d = [(0, None), (1, dt.datetime(2024, 1, 1)), (2, None), (3, None), (4, dt.datetime(2024, 1, 4)), (5, None)]
    df = spark.createDataFrame(d, "_row_id long, ts timestamp_ntz").repartition(parts)
    out = missing.impute(df, ["ts"], "interpolation", order_by="_row_id").orderBy("_row_id")
    assert _vals(out, "ts") == [None] + [dt.datetime(2024, 1, i) for i in (1, 2, 3, 4, 4)]


def test_forward_fill_crosses_empty_buckets(spark):
    data = [(i, 10 if i == 3 else None) for i in range(200)]
    df = spark.createDataFrame(data, "k long, v long").repartition(9)
    out = fill_directional(df, ["v"], "k", "forward").orderBy("k")
    vals = _vals(out, "v")
    assert vals[:3] == [None] * 3 and all(x == 10 for x in vals[3:])
    back = fill_directional(df, ["v"], "k", "backward").orderBy("k")
    vals = _vals(back, "v")
    assert all(x == 10 for x in vals[:4]) and all(x is None for x in vals[4:])


def test_positions_dense_and_stable(spark):
    df = spark.createDataFrame([(k * 7 % 1000,) for k in range(1000)], "k long").repartition(5)
    pos = assign_positions(df, "k", "p").orderBy("k").collect()
    assert [r["p"] for r in pos] == list(range(1000))


def test_cramers_v_with_and_without_yates(spark):
    data = [("x", "p")] * 10 + [("y", "q")] * 10
    df = spark.createDataFrame(data, "a string, b string")
    n, r, k, v, vy = association.cramers_v_pairs(df, [("a", "b")], yates=True)[("a", "b")]
    assert (n, r, k) == (20, 2, 2)
    assert v == pytest.approx(1.0) and vy == pytest.approx(0.9)


def test_degenerate_columns_have_no_arithmetic_errors(spark):
    df = spark.createDataFrame([(1.0, None, float("nan")), (1.0, None, 2.0), (1.0, None, 3.0)],
                               "constant double, all_null double, has_nan double")
    stats = {r["column_name"]: r for r in profile.numeric_stats(df).collect()}
    assert stats["constant"]["skewness"] is None and stats["all_null"]["count"] == 0
    assert stats["has_nan"]["count"] == 2
    scaled = features.scale(df, "minmax").collect()
    assert [r["constant"] for r in scaled] == [0.0, 0.0, 0.0] and scaled[0]["all_null"] is None
    empty = spark.createDataFrame([], "x double")
    assert profile.numeric_stats(empty).first()["count"] == 0
    assert outliers.bounds(empty, "x")["lower"] is None


def test_outlier_clip_trim_and_nulls(spark):
    df = spark.createDataFrame([(float(x),) for x in [1, 2, 3, 4, 5, 6, 7, 8, 9, 100]] + [(None,)], "x double")
    clipped = _vals(outliers.clip(df, "x", "iqr", 1.5, "nearest"), "x")
    assert None in clipped and max(v for v in clipped if v is not None) < 100
    kept = outliers.trim(df, "x", "iqr", 1.5, "nearest")
    assert kept.count() == 10
    assert outliers.trim(df, "x", "iqr", 1.5, "nearest", drop_nulls=True).count() == 9


def test_formulas_make_null_not_infinity(spark):
    df = spark.createDataFrame([(0.0, 0.0), (-1.0, 2.0), (1000.0, None)], "x double, y double")
    out = df.select(math_expr(F.col("x"), "divide_by", 0).alias("r"), math_expr(F.col("x"), "log").alias("l"),
                    math_expr(F.col("x"), "exp").alias("e"), row_expr(df, "row_mean", ["x", "y"]).alias("m")).collect()
    assert all(r["r"] is None for r in out)
    assert out[1]["l"] is None and out[2]["e"] is None and out[2]["m"] == 1000.0


def test_expression_quoting_and_aggregates(spark):
    df = spark.createDataFrame([(1.0, "a b"), (3.0, "c")], ["the x", "s"])
    out = expression(df, '"the x" - AVG("the x")', "d").orderBy("the x")
    assert _vals(out, "d") == [-1.0, 1.0]
    out2 = expression(df, "CASE WHEN \"s\" = 'a b' THEN 'yes' END", "f")
    assert sorted(map(str, _vals(out2, "f"))) == ["None", "yes"]
    with pytest.raises(ValueError):
        expression(df, "1", "S")


def test_round_halves_of_scaled_doubles(spark):
    df = spark.createDataFrame([(9.495,), (14.155,), (-2.5,), (7.45,)], "x double")
    away = expression(df, 'ROUND("x", 2)', "r")
    assert _vals(away, "r") == [9.49, 14.16, -2.5, 7.45]
    even = df.select(math_expr(F.col("x"), "round", 1).alias("r"))
    assert _vals(even, "r") == [9.5, 14.2, -2.5, 7.4]


def test_filters_are_literal_and_null_safe(spark):
    # Made-up product names.
    df = spark.createDataFrame([(1, "100% Crème_X2"), (2, "crème x2"), (3, None), (4, "50_% off")], "k long, s string")
    got = rows.filter_rows(df, [{"column": "s", "operator": "starts_with", "value": "CRÈME"},
                                {"column": "s", "operator": "ends_with", "value": "x2"}])
    assert sorted(_vals(got, "k")) == [2]
    pct = rows.filter_rows(df, [{"column": "s", "operator": "contains", "value": "_%"}])
    assert _vals(pct, "k") == [4]
    with pytest.raises(ValueError):
        rows.filter_rows(df, [{"column": "k", "operator": ">", "value": "seven"}])
    with pytest.raises(ValueError):
        rows.filter_rows(df, [{"column": "k", "operator": "~", "value": "1"}])


def test_edit_cell_validates(spark):
    df = spark.createDataFrame([(1, 5), (2, 6)], "row_id long, q long")
    assert sorted(_vals(rows.edit_cell(df, "row_id", 2, "q", "7"), "q")) == [5, 7]
    for bad in ("7.5", "seven"):
        with pytest.raises(ValueError):
            rows.edit_cell(df, "row_id", 2, "q", bad)
    with pytest.raises(ValueError):
        rows.edit_cell(df, "row_id", 99, "q", "1")


def test_onehot_null_column_and_cap(spark):
    df = spark.createDataFrame([(1, "b"), (2, None), (3, "a")], "k long, g string")
    out = features.onehot(df, "g")
    assert out.columns == ["k", "g_a", "g_b", "g_null"]
    with pytest.raises(ValueError):
        features.onehot(df, "g", max_levels=1)


def test_ecdf_with_a_dominant_value(spark, monkeypatch):
    from cleanfold.operators import charts
    monkeypatch.setattr(charts, "CHUNK", 7)
    data = [(5.0,)] * 50 + [(1.0,), (9.0,), (None,)]
    df = spark.createDataFrame(data, "x double").repartition(3)
    got = sorted((r["i"], r["value"], r["p"]) for r in charts.ecdf(df, "x").collect())
    vals = sorted(v for (v,) in data if v is not None)
    assert got == [(i + 1, v, (i + 1) / 52) for i, v in enumerate(vals)]


def test_date_shifts_and_parts(spark):
    from cleanfold.functions.dates import extract_part, shift_date
    df = spark.createDataFrame([("2024-01-31 10:00:00",), ("02/29/2024",), (None,)], "s string")
    out = df.select(shift_date(F.col("s"), "add", 1, "months", is_text=True).alias("m"),
                    shift_date(F.col("s"), "subtract", 1, "years", is_text=True).alias("y"),
                    shift_date(F.col("s"), "add", 30, "days", is_text=True).alias("d"),
                    extract_part(F.col("s"), "time", is_text=True).alias("t")).collect()
    assert out[0]["m"] == dt.datetime(2024, 2, 29, 10) and out[1]["y"] == dt.datetime(2023, 2, 28)
    assert out[0]["d"] == dt.datetime(2024, 3, 1, 10) and out[0]["t"] == "10:00:00" and out[2]["m"] is None


def test_grouped_density_matches_numpy(spark):
    from cleanfold.operators.charts import kde_by_group
    import numpy as np_
    r = np_.random.default_rng(1)
    data = [("a", float(x)) for x in r.normal(0, 1, 300)] + [("b", float(x)) for x in r.normal(5, 2, 200)]
    df = spark.createDataFrame(data, "g string, v double").repartition(3)
    got = kde_by_group(df, "v", "g").toPandas()
    for g in ("a", "b"):
        x = np_.array([v for k, v in data if k == g])
        h = x.std(ddof=1) * len(x) ** -0.2
        part = got[got["group"] == g].sort_values("i")
        expect = [np_.exp(-0.5 * ((p - x) / h) ** 2).sum() / (len(x) * h * np_.sqrt(2 * np_.pi)) for p in part["x"]]
        assert np_.allclose(part["density"], expect, rtol=1e-9)
