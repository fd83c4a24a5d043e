"""Every section of the full report arrives in its stacked form."""

from __future__ import annotations

from cleanfold.jobs.profiling import upload_file_report
from cleanfold.operators.features import onehot_names
from cleanfold.plans.report import full_report


def test_all_sections_with_many_distinct_texts(spark):
    rows = [(i, float(i % 7), f"code {i}", "ab"[i % 2], i % 3 == 0) for i in range(120)]
    df = spark.createDataFrame(rows, "id long, x double, code string, side string, flag boolean")
    found = {(r["section"], r["line"], r["statistic"]): r["value"] for r in full_report(df, exclude=["id"])["long"].collect()}
    assert {section for section, _, _ in found} == {
        "overview", "types", "numeric", "categorical", "other", "associations", "histograms", "value_counts"}
    assert found["overview", "", "rows"] == "120"
    assert sum(int(v) for (s, _, n), v in found.items() if s == "histograms" and n == "count") == 120
    assert found["associations", "code / side", "measure"] and found["value_counts", "side / 1", "count"] == "60"


def test_onehot_names_of_many_values(spark):
    df = spark.createDataFrame([(i, f"v{i:04d}", None) for i in range(1500)] + [(1500, None, None)], "id long, a string, b string")
    found = {r["id"]: r for r in onehot_names(df).collect()}
    assert found[7]["hot"] == ["a_v0007"] and found[0]["hot"] == found[1500]["hot"] == []
    assert {r["width"] for r in found.values()} == {1499}


def test_file_report_has_every_section(spark, tmp_path):
    rows = [(i, str(i), str(2 * i + 1), f"code {i}") for i in range(40)]
    spark.createDataFrame(rows, "line_no long, x string, y string, code string").write.parquet(str(tmp_path / "pos_upload.parquet"))
    found = {(r["section"], r["line"], r["statistic"]): r["value"] for r in upload_file_report(spark, str(tmp_path)).collect()}
    assert {section for section, _, _ in found} == {"numeric", "value_counts", "top_values", "correlation"}
    assert found["numeric", "x", "mean"] == "19.5" and abs(float(found["correlation", "x / y", "r"]) - 1) < 1e-9
    assert sum(s == "value_counts" for s, _, _ in found) == 40 and found["value_counts", "code / code 39", "count"] == "1"
    assert sum(s == "top_values" and n == "count" for s, _, n in found) == 15
