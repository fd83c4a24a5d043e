"""Audits, drift, spellings, typed uploads and model input, compared with plain Python over whole tables."""

from __future__ import annotations

import datetime as dt
import math
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from cleanfold.jobs import cleaning, profiling, sources
from cleanfold.operators import changes
from cleanfold.sources.tables import read_table


def known(v):
    return None if isinstance(v, float) and math.isnan(v) else v


@pytest.fixture(params=["sf001", "odd"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_drift(spark, folder):
    rows = read_table(spark, folder, "receipts").collect()
    got = {r.column_name: r for r in profiling.receipts_drift(spark, folder).collect()}
    periods = [[r for r in rows if r.sold_at and (r.sold_at >= dt.datetime(2025, 1, 1)) == later] for later in (False, True)]
    names = [n for n in rows[0].__fields__ if n not in ("row_id", "sold_at")]
    assert sorted(got) == sorted(names)
    for n in names:
        counts = [Counter(v for r in p if (v := known(r[n])) is not None) for p in periods]
        sizes = [sum(k.values()) for k in counts]
        r, values = got[n], sorted({*counts[0], *counts[1]})
        assert math.isclose(r.missing_before, 1 - sizes[0] / len(periods[0]), abs_tol=1e-12)
        assert math.isclose(r.missing_after, 1 - sizes[1] / len(periods[1]), abs_tol=1e-12)
        assert (r.new_values, r.gone_values) == (len(counts[1].keys() - counts[0]), len(counts[0].keys() - counts[1]))
        gaps = [counts[1][v] / sizes[1] - counts[0][v] / sizes[0] for v in values] if all(sizes) else []
        if not gaps:
            assert r["shift"] is None
        elif isinstance(values[0], (int, float)) and not isinstance(values[0], bool):
            assert math.isclose(r["shift"], max(abs(sum(gaps[:i + 1])) for i in range(len(gaps))), abs_tol=1e-9)
        else:
            assert math.isclose(r["shift"], sum(map(abs, gaps)) / 2, abs_tol=1e-9)


def test_column_details(spark, folder):
    rows = read_table(spark, folder, "receipts").collect()
    parts = defaultdict(dict)
    for r in profiling.receipts_column_details(spark, folder).collect():
        parts[r.column_name, r.part][r.position] = r
    for n in set(rows[0].__fields__) - {"row_id"}:
        values = [v for r in rows if (v := known(r[n])) is not None]
        stats = {r.name: r.value for r in parts[n, "stat"].values()}
        assert stats["count"] == len(values) and stats["distinct_count"] == len(set(values))
        if (n, "bin") in parts:
            assert sorted(parts[n, "bin"]) == list(range(20)) and sum(r.value for r in parts[n, "bin"].values()) == len(values)
            continue
        as_text = {bool: lambda v: str(v).lower(), dt.datetime: lambda v: v.strftime("%Y-%m-%d %H:%M:%S.%f")}
        counts = Counter(as_text.get(type(v), str)(v) for v in values)
        expected = sorted(counts.items(), key=lambda x: (-x[1], x[0]))
        assert [(r.name, int(r.value)) for _, r in sorted(parts[n, "value"].items())] == expected
        assert sorted(parts[n, "value"]) == list(range(len(counts)))


def test_cell_changes(spark):
    nan = float("nan")
    before = spark.createDataFrame([(1, "a", 1.0, None, 1), (2, None, nan, None, 2), (3, "b ", 3.0, None, 3), (4, "c", None, None, 4)],
                                   "id int, Name string, x double, gone string, n int")
    after = spark.createDataFrame([(1, "a", 1.0 + 1e-15, 1.0), (2, "m", 2.0, 2.5), (3, "b", None, 3.0)], "id int, name string, x double, n double")
    got = {r[0]: tuple(r[1:]) for r in changes.cell_changes(before, after, "id").collect()}
    assert got == {"Name": (False, 1, 1, 0, 1), "x": (False, 1, 0, 0, 1), "gone": (True, None, None, None, 1), "n": (False, 0, 1, 0, 1)}


def test_audit_of_the_default_cleaning(spark, folder):
    raw = read_table(spark, folder, "receipts")
    audit = {r.column_name: r for r in cleaning.receipts_cleaning_audit(spark, folder).collect()}
    assert set(audit) == set(raw.columns) - {"row_id"} and audit["note"].dropped and not audit["payment"].dropped
    distinct = {tuple(map(known, r)) for r in raw.drop("row_id").collect()}
    assert {r.rows_removed for r in audit.values()} == {raw.count() - len(distinct)}
    assert audit["payment"].filled > 0 and audit["payment"].changed > 0 and audit["returned"].filled == 0


def test_cleaned_upload(spark, folder):
    out = {r.line_no: r for r in sources.upload_cleaned(spark, folder).collect()}
    first, seen = {}, set()
    for r in sorted(read_table(spark, folder, "pos_upload").collect(), key=lambda r: r.line_no):
        if tuple(r)[1:] not in seen:
            seen.add(tuple(r)[1:])
            first[r.line_no] = r
    assert sorted(out) == sorted(first)
    stores = {r.store_code.strip().lower(): r.store_id for r in read_table(spark, folder, "stores").orderBy(F.desc("store_id")).collect()}
    words = {"", "#N/A", "#NA", "<NA>", "N/A", "NA", "NULL", "NaN", "-NaN", "nan", "-nan", "None", "n/a", "null"}
    for line, r in first.items():
        cells = {n: None if v is None or v.strip() in words else v.strip() for n, v in r.asDict().items() if n != "line_no"}
        new = out[line]
        assert new.store_id == stores.get((cells["store_code"] or "?").lower()) and new.category == cells["category"]
        assert new.failed == [n for n in r.__fields__ if n in sources.UPLOAD_TYPES and cells[n] is not None and new[n] is None]
        assert all(new[n] is None for n in sources.UPLOAD_TYPES if cells[n] is None)
        if re.fullmatch(r"\d+\.\d+", cells["tax"] or ""):
            assert new.tax == float(cells["tax"])
    assert any(r.failed for r in out.values())
