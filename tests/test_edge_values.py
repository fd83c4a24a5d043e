"""Values at the edges of the rules: constant columns, exact thresholds, text behind JSON, failed saves."""

from __future__ import annotations

import datetime as dt
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from cleanfold.functions import dates, text
from cleanfold.jobs import versions
from cleanfold.operators import association, charts, missing


def test_a_constant_column_explains_nothing(spark):
    df = spark.createDataFrame([(0.1, c) for c in "aabbbccccc" * 30], "x double, g string")
    assert association.eta_squared_pairs(df, [("x", "g")])[("x", "g")] == (300, None)


def test_a_column_filled_exactly_to_the_threshold_stays(spark):
    df = spark.createDataFrame([(i, i if i < 3 else None, i if i < 2 else None) for i in range(10)], "k int, a int, b int")
    assert missing.drop_sparse_columns(df, 70).columns == ["k", "a"]


def test_second_sixty_is_no_time(spark):
    df = spark.createDataFrame([("2024-01-01 10:00:60",), ("2024-01-01 10:00:59",)], "s string")
    assert [r[0] for r in df.select(dates.parse_datetime_col(F.col("s"))).collect()] == [None, dt.datetime(2024, 1, 1, 10, 0, 59)]


def test_title_case_of_a_letter_that_lowers_to_two(spark):
    df = spark.createDataFrame([("İstanbul oLD-town",), (" éCOLE d'ÉTÉ",)], "s string")
    assert [r[0] for r in df.select(text.title_case(F.col("s"))).collect()] == ["İstanbul Old-Town", " École D'Été"]


@pytest.mark.parametrize("size", ["sf0.01", "sf0.1"])
def test_joint_density_is_within_one_percent_of_the_peak(spark, size):
    df = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], size, "receipts.parquet"))
    got = charts.kde2d(df, "discount", "tax").toPandas().sort_values("density", ascending=False)
    x = df.select("discount", "tax").toPandas().dropna().to_numpy()
    inverse = np.linalg.inv(H := np.cov(x.T) * len(x) ** (-1 / 3))
    some = got.iloc[[*range(25), *range(25, 40_000, 1999)]]
    exact = []
    for a, b in some[["x", "y"]].to_numpy():
        d = x - [a, b]
        exact.append(np.exp(-0.5 * np.einsum("ni,ij,nj->n", d, inverse, d)).mean() / (2 * np.pi * np.sqrt(np.linalg.det(H))))
    assert len(got) == 40_000 and np.abs(some["density"] - exact).max() < 0.01 * max(exact)


def test_a_fork_and_its_source_go_their_own_ways(spark, sf001):
    got = {(r.history, r.version): (r.cols, r.is_current) for r in versions.receipts_fork(spark, sf001).collect()}
    assert got == {("source", 0): (18, False), ("source", 1): (18, False), ("source", 2): (17, True),
                   ("copy", 0): (18, True), ("copy", 1): (18, False)}
