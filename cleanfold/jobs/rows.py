"""Row jobs: filters, search, sorting, paging, views, edits and positions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cleanfold.operators import rows as rw
from cleanfold.operators.ordering import assign_positions
from cleanfold.session import checkpoint, scratch_path
from cleanfold.sources.tables import read_table
from cleanfold.sources.versions import VersionStore


def _r(spark, folder):
    return read_table(spark, folder, "receipts")


def receipts_filter_compare(spark: SparkSession, folder: str) -> DataFrame:
    df = rw.filter_rows(_r(spark, folder), [
        {"column": "quantity", "operator": ">=", "value": "3"},
        {"column": "unit_price", "operator": "<", "value": "10"},
        {"column": "payment", "operator": "!=", "value": "cash"}])
    return df.select("row_id", "quantity", "unit_price", "payment")


def receipts_filter_text(spark: SparkSession, folder: str) -> DataFrame:
    df = rw.filter_rows(_r(spark, folder), [
        {"column": "product_name", "operator": "starts_with", "value": "crème"},
        {"column": "product_name", "operator": "ends_with", "value": "X2"},
        {"column": "category", "operator": "contains", "value": "E"}])
    return df.select("row_id", "product_name", "category")


def receipts_filter_regex(spark: SparkSession, folder: str) -> DataFrame:
    df = _r(spark, folder)
    cond = rw.condition(df, "product_name", "regex", "(oat|tea) (bar|blend)") | \
        rw.condition(df, "quantity", "regex", "^9{3}$")
    return df.where(cond).select("row_id", "product_name", "quantity")


def receipts_filter_nulls(spark: SparkSession, folder: str) -> DataFrame:
    df = rw.filter_rows(_r(spark, folder), [
        {"column": "sold_at", "operator": "is_null"},
        {"column": "customer_id", "operator": "is_not_null"},
        {"column": "unit_price", "operator": "is_not_null"}])
    return df.select("row_id", "customer_id", "unit_price")


def receipts_search_rows(spark: SparkSession, folder: str) -> DataFrame:
    df = _r(spark, folder)
    return rw.search(df, "Cash").select("row_id", rw.first_match(df, "Cash").alias("matched"))


SORT_KEYS = [{"column": "category", "order": "asc"}, {"column": "unit_price", "order": "desc"},
             {"column": "row_id", "order": "asc"}]


def receipts_sort_rows(spark: SparkSession, folder: str) -> DataFrame:
    df = _r(spark, folder).select("row_id", "category", F.nanvl("unit_price", F.lit(None).cast("double")).alias("unit_price"))
    pos = assign_positions(df, rw.sort_columns(df, SORT_KEYS), "pos")
    return pos.select("pos", "row_id", "category", "unit_price")


def receipts_page_rows(spark: SparkSession, folder: str) -> DataFrame:
    df = _r(spark, folder)
    total = df.count()
    pos = assign_positions(df.select("row_id", "amount"), "row_id", "pos")
    return pos.where(F.col("pos").between(500, 549)) \
        .select("pos", "row_id", "amount", F.lit(total).cast("long").alias("total_rows"))


VIEW_FILTERS = [{"column": "category", "operator": "contains", "value": "snack"},
                {"column": "amount", "operator": ">", "value": "20"}]
VIEW_SORT = [{"column": "amount", "order": "desc"}, {"column": "sold_at", "order": "asc"},
             {"column": "row_id", "order": "asc"}]


def receipts_view_page(spark: SparkSession, folder: str) -> DataFrame:
    """One page (positions 0-99) of a filtered, searched, sorted view with the match count."""
    df = _r(spark, folder)
    matched = rw.view(df, VIEW_FILTERS, "tea")
    total = matched.count()
    page = rw.page(matched, VIEW_SORT, 0, 100).collect()
    rows = [(i, r["row_id"], r["amount"], r["sold_at"], r["category"], r["product_name"], total)
            for i, r in enumerate(page)]
    return spark.createDataFrame(rows, "pos int, row_id bigint, amount double, sold_at timestamp_ntz, "
                                       "category string, product_name string, total_count bigint")


def receipts_commit_view(spark: SparkSession, folder: str) -> DataFrame:
    """The whole view, in order with positions, written as the next version."""
    df = _r(spark, folder)
    matched = rw.view(df, VIEW_FILTERS, "tea")
    ordered = assign_positions(matched, rw.sort_columns(matched, VIEW_SORT), "pos")
    store = VersionStore(spark, scratch_path(spark, "datasets", "receipts"))
    store.start(df, "import")
    saved = store.commit(ordered.select("pos", *df.columns).orderBy("pos"), "view")
    return saved


def _next_version(spark: SparkSession, before: DataFrame, after: DataFrame, description: str) -> DataFrame:
    """Write a changed table as the version after the one it came from, and read it back."""
    store = VersionStore(spark, scratch_path(spark, "datasets", "receipts"))
    store.start(before, "import")
    return store.commit(after, description)


def receipts_edit_cell(spark: SparkSession, folder: str) -> DataFrame:
    """One cell changed by row key, written as the next version."""
    df = _r(spark, folder)
    edited = rw.edit_cell(df, "row_id", 10, "quantity", "7")
    return _next_version(spark, df, edited, "edit cell").select("row_id", "quantity")


def receipts_delete_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Rows with negative quantity removed by key and the rest written as the next version, renumbered densely."""
    df = _r(spark, folder)
    keys = df.where(F.col("quantity") < 0).select("row_id")
    kept = _next_version(spark, df, rw.delete_rows(df, "row_id", keys), "delete rows")
    return assign_positions(kept.select("row_id"), "row_id", "pos").select("pos", "row_id")


def upload_row_positions(spark: SparkSession, folder: str) -> DataFrame:
    """Dense 0-based positions of the upload's lines in line order, stored once."""
    df = read_table(spark, folder, "pos_upload").select("line_no")
    return checkpoint(assign_positions(df, "line_no", "row_pos"))


# Equivalent standard SQL over the stored tables, stating what the jobs above return.
RECEIPTS_CLEAN_CTE = """r AS (SELECT * REPLACE (CASE WHEN isnan(unit_price) THEN NULL ELSE unit_price END AS unit_price,
  CASE WHEN isnan(discount) THEN NULL ELSE discount END AS discount, CASE WHEN isnan(tax) THEN NULL ELSE tax END AS tax,
  CASE WHEN isnan(amount) THEN NULL ELSE amount END AS amount) FROM receipts)"""

FILTER_COMPARE_SQL = f"""WITH {RECEIPTS_CLEAN_CTE}
SELECT row_id, quantity, unit_price, payment FROM r
WHERE quantity >= 3 AND unit_price < 10 AND payment <> 'cash'"""

FILTER_TEXT_SQL = """SELECT row_id, product_name, category FROM receipts
WHERE starts_with(lower(product_name), lower('crème')) AND suffix(lower(product_name), lower('X2'))
  AND contains(lower(category), lower('E'))"""

FILTER_REGEX_SQL = """SELECT row_id, product_name, quantity FROM receipts
WHERE coalesce(regexp_matches(product_name, '(?i)(oat|tea) (bar|blend)'), false)
   OR coalesce(regexp_matches(CAST(quantity AS VARCHAR), '^9{3}$'), false)"""

FILTER_NULLS_SQL = f"""WITH {RECEIPTS_CLEAN_CTE}
SELECT row_id, customer_id, unit_price FROM r
WHERE sold_at IS NULL AND customer_id IS NOT NULL AND unit_price IS NOT NULL"""

SEARCH_CASH_SQL = """SELECT row_id, CASE
  WHEN contains(lower(receipt_no), 'cash') THEN 'receipt_no' WHEN contains(lower(payment), 'cash') THEN 'payment'
  WHEN contains(lower(category), 'cash') THEN 'category' WHEN contains(lower(product_name), 'cash') THEN 'product_name'
  WHEN contains(lower(channel), 'cash') THEN 'channel' WHEN contains(lower(note), 'cash') THEN 'note' END AS matched
FROM receipts WHERE matched IS NOT NULL"""

SORTED_POSITIONS_SQL = f"""WITH {RECEIPTS_CLEAN_CTE}
SELECT row_number() OVER (ORDER BY category ASC NULLS LAST, unit_price DESC NULLS LAST, row_id) - 1 AS pos,
  row_id, category, unit_price FROM r"""

PAGE_500_SQL = """WITH p AS (SELECT row_number() OVER (ORDER BY row_id) - 1 AS pos, row_id, amount,
  count(*) OVER () AS total_rows FROM receipts)
SELECT pos, row_id, CASE WHEN isnan(amount) THEN NULL ELSE amount END AS amount, total_rows FROM p WHERE pos BETWEEN 500 AND 549"""

VIEW_SQL = f"""WITH {RECEIPTS_CLEAN_CTE}, v AS (SELECT * FROM r
  WHERE contains(lower(category), 'snack') AND amount > 20
    AND (contains(lower(receipt_no), 'tea') OR contains(lower(payment), 'tea') OR contains(lower(category), 'tea')
      OR contains(lower(product_name), 'tea') OR contains(lower(channel), 'tea') OR contains(lower(note), 'tea')))
SELECT * FROM (SELECT CAST(row_number() OVER (ORDER BY amount DESC NULLS LAST, sold_at ASC NULLS LAST, row_id) - 1 AS INT) AS pos,
  row_id, amount, sold_at, category, product_name, count(*) OVER () AS total_count FROM v) WHERE pos < 100"""

EDIT_CELL_SQL = "SELECT row_id, CASE WHEN row_id = 10 THEN 7 ELSE quantity END AS quantity FROM receipts"

DELETE_NEGATIVE_SQL = """SELECT row_number() OVER (ORDER BY row_id) - 1 AS pos, row_id FROM receipts
WHERE row_id NOT IN (SELECT row_id FROM receipts WHERE quantity < 0)"""

LINE_POSITIONS_SQL = "SELECT line_no, row_number() OVER (ORDER BY line_no) - 1 AS row_pos FROM pos_upload"

WHOLE_VIEW_SQL = f"""WITH {RECEIPTS_CLEAN_CTE}, v AS (SELECT * FROM r
  WHERE contains(lower(category), 'snack') AND amount > 20
    AND (contains(lower(receipt_no), 'tea') OR contains(lower(payment), 'tea') OR contains(lower(category), 'tea')
      OR contains(lower(product_name), 'tea') OR contains(lower(channel), 'tea') OR contains(lower(note), 'tea')))
SELECT row_number() OVER (ORDER BY amount DESC NULLS LAST, sold_at ASC NULLS LAST, row_id) - 1 AS pos, * FROM v"""
