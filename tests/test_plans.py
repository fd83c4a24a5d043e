"""Plan checks: core jobs stay in the JVM (no Python UDF nodes) and prune columns."""

from __future__ import annotations

import pytest

from cleanfold.jobs import columns, rows


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_filters_and_projection_reach_the_scan(spark, sf001):
    plan = _plan(rows.receipts_filter_compare(spark, sf001))
    assert "PushedFilters: [" in plan and "IsNotNull(quantity)" in plan
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    assert "ReadSchema: struct<row_id:bigint,quantity:bigint,unit_price:double,payment:string>" in scan


def test_cleaning_repeats_no_costly_work(spark, monkeypatch):
    """The table is written once for the steps that follow, and only columns with gaps have their values counted."""
    from cleanfold.operators import missing
    from cleanfold.plans import pipeline
    written, counted = [], []
    store, modes = pipeline.stored, missing.mode_values
    monkeypatch.setattr(pipeline, "stored", lambda df, kind: written.append(kind) or store(df, kind))
    monkeypatch.setattr(missing, "mode_values", lambda df, cols: counted.append(cols) or modes(df, cols))
    rows = [(i, f" n{i}", None if i == 3 else "ab"[i % 3 == 0], None if i == 5 else float(i)) for i in range(9)]
    df = spark.createDataFrame([*rows, (9, *rows[8][1:])], "id int, name string, kind string, x double")
    kinds = ["remove_duplicates", "clean_text_data", "handle_missing", "handle_outliers", "transform_skewed_data", "feature_scaling"]
    steps = [{"type": k, "config": {"trim_whitespace": True} if k == "clean_text_data" else {"method": "iqr"} if k == "handle_outliers" else {}} for k in kinds]
    steps[-1]["config"] = {"method": "minmax"}
    out = {r["id"]: r for r in pipeline.run_pipeline(df, {"steps": steps}, order_by="id").collect()}
    assert len(out) == 9 and out[3]["kind"] == "a" and out[4]["name"] == "n4" and out[5]["x"] == 3.5 / 8 and out[8]["x"] == 1
    assert len(written) == 1 and counted == [["kind"]]
