"""Jobs compared with equivalent standard SQL run by DuckDB over the stored test tables."""

from __future__ import annotations

import pytest

from compare import rows_of_duck, rows_of_spark, same_rows
from conftest import duck

from cleanfold.jobs import ( cleaning, columns,
                             rows, versions)

CASES = {
    "filter_compare": (rows.receipts_filter_compare, rows.FILTER_COMPARE_SQL),
    "filter_text": (rows.receipts_filter_text, rows.FILTER_TEXT_SQL),
    "filter_regex": (rows.receipts_filter_regex, rows.FILTER_REGEX_SQL),
    "filter_nulls": (rows.receipts_filter_nulls, rows.FILTER_NULLS_SQL),
    "search_rows": (rows.receipts_search_rows, rows.SEARCH_CASH_SQL),
    "sort_rows": (rows.receipts_sort_rows, rows.SORTED_POSITIONS_SQL),
    "page_rows": (rows.receipts_page_rows, rows.PAGE_500_SQL),
    "view_page": (rows.receipts_view_page, rows.VIEW_SQL),
    "fork_history": (versions.receipts_fork, versions.FORKED_HISTORIES_SQL),
    "edit_cell": (rows.receipts_edit_cell, rows.EDIT_CELL_SQL),
    "delete_rows": (rows.receipts_delete_rows, rows.DELETE_NEGATIVE_SQL),
    "assign_row_positions": (rows.upload_row_positions, rows.LINE_POSITIONS_SQL),
    "remove_duplicates": (cleaning.receipts_remove_duplicates, cleaning.FIRST_OF_DUPLICATES_SQL),
    "standardize_text": (cleaning.receipts_standardize_text, cleaning.STANDARDIZE_TEXT_SQL),
    "clean_text_step": (cleaning.receipts_clean_text, cleaning.CLEAN_TEXT_STEP_SQL),
    "text_case_length": (cleaning.receipts_text_case_length, cleaning.TEXT_CASE_LENGTH_SQL),
    "text_slice_replace": (cleaning.receipts_text_slice_replace, cleaning.TEXT_SLICE_REPLACE_SQL),
    "clip_all_step": (cleaning.receipts_clip_all, cleaning.CLIP_ALL_STEP_SQL),
    "scale_all_step": (cleaning.receipts_scale_all, cleaning.SCALE_ALL_STEP_SQL),
    "missing_step": (cleaning.receipts_missing_step, cleaning.MISSING_STEP_SQL),
    "clean_then_category_revenue": (cleaning.receipts_category_revenue, cleaning.CATEGORY_REVENUE_AFTER_CLEANING_SQL),
}


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request):
    import os
    from conftest import data_root
    return os.path.join(data_root(), request.param)


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_equivalent_sql(spark, folder, name):
    job, sql = CASES[name]
    con = duck(folder)
    ref_cols = con.sql(sql).columns
    got = job(spark, folder)
    ok, why = same_rows(rows_of_spark(got, ref_cols), rows_of_duck(con, sql, ref_cols))
    assert ok, why
