"""Arriving rows are cleaned by stored rules, alike in any division into files and runs."""

from __future__ import annotations

from pyspark.sql import functions as F

from cleanfold.session import scratch_path
from cleanfold.streaming.fitted_cleaning import clean_arrivals

SCHEMA = "id long, day int, price double, kind string"


def test_rules_stay_and_the_first_copy_counts_across_runs(spark):
    past = spark.createDataFrame([(i, 0, float(i), " a ") for i in range(1, 6)] + [(9, 0, None, None)], SCHEMA)
    source, root = scratch_path(spark, "arrivals"), scratch_path(spark, "streams", "test")

    def arrive(rows, known=past):
        spark.createDataFrame(rows, SCHEMA).coalesce(1).write.mode("append").parquet(source)
        out = clean_arrivals(known, source, F.col("day") > 0, root, ["price"], ["kind"], "id")
        return {r["id"]: (r["price"], r["kind"], r["filled"], r["clipped"]) for r in out.collect()}

    # Filled prices are 1, 2, 3, 3, 4, 5, so the quartiles are 2.25 and 3.75.
    first = arrive([(20, 1, None, "b\t"), (21, 1, 100.0, None), (22, 0, 1.0, "old")])
    assert first == {20: (3.0, "b", ["price"], []), 21: (6.0, "a", ["kind"], ["price"])}
    # A copy of row 20 with a smaller key comes later, NaN for null; other earlier rows change no rule.
    changed = spark.createDataFrame([(1, 0, 77.0, "z")], SCHEMA)
    second = arrive([(11, 1, float("nan"), "b\t"), (23, 2, -50.0, "")], changed)
    assert second == {11: first[20], 21: first[21], 23: (0.0, "", [], ["price"])}
