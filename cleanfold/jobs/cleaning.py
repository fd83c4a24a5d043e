"""Cleaning jobs over the receipts and point-of-sale tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cleanfold.functions.columns import columns_of
from cleanfold.operators.changes import cell_changes
from cleanfold.operators.text import unify_spellings
from cleanfold.plans.pipeline import auto_clean, run_pipeline
from cleanfold.session import scratch_path
from cleanfold.sources.tables import read_table
from cleanfold.sources.versions import VersionStore


def receipts_auto_clean(spark: SparkSession, folder: str) -> DataFrame:
    """Default cleaning of the receipts, stored as the next version of the dataset.

    Row order is ``row_id``, which no step touches.  The cleaned table is
    written once and read back, so the caller's actions never re-run the fits.
    """
    raw = read_table(spark, folder, "receipts")
    store = VersionStore(spark, scratch_path(spark, "datasets", "receipts"))
    store.start(raw, "import")
    return store.commit(auto_clean(raw, order_by="row_id"), "auto_clean")


def receipts_category_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Clean the receipts by default, then count lines and sum amount per category."""
    cleaned = auto_clean(read_table(spark, folder, "receipts"), order_by="row_id")
    return cleaned.groupBy("category").agg(F.count(F.lit(1)).alias("receipts"),
                                           F.sum("amount").alias("revenue"))


def receipts_clean_text(spark: SparkSession, folder: str) -> DataFrame:
    """Trim, drop punctuation and drop digits in every text column of the receipts."""
    spec = {"steps": [{"id": 1, "type": "clean_text_data", "name": "text", "config": {
        "trim_whitespace": True, "remove_punctuation": True, "remove_numbers": True,
        "remove_special_chars": False}}]}
    out = run_pipeline(read_table(spark, folder, "receipts"), spec, order_by="row_id")
    return out.select("row_id", "receipt_no", "payment", "category", "product_name", "channel", "note")


def receipts_missing_step(spark: SparkSession, folder: str) -> DataFrame:
    """The missing-value step: drop half-empty columns, fill numbers by mean, text by a
    constant word and datetimes forward in row order."""
    spec = {"steps": [{"id": 1, "type": "handle_missing", "name": "missing", "config": {
        "drop_threshold": 50, "numeric_method": "mean", "categorical_method": "specific_value",
        "categorical_specific_value": "missing", "datetime_method": "ffill"}}]}
    return run_pipeline(read_table(spark, folder, "receipts"), spec, order_by="row_id")


def receipts_clip_all(spark: SparkSession, folder: str) -> DataFrame:
    """The outlier step: clip every numeric column at 1.5 IQR from linear quartiles."""
    spec = {"steps": [{"id": 1, "type": "handle_outliers", "name": "outliers",
                       "config": {"method": "iqr", "threshold": 1.5}}]}
    out = run_pipeline(read_table(spark, folder, "receipts"), spec, order_by="row_id")
    return out.select("row_id", "store_id", "customer_id", "quantity", "unit_price", "discount",
                      "tax", "amount", "rating", "returned")


def receipts_scale_all(spark: SparkSession, folder: str) -> DataFrame:
    """The scaling step with the robust method on every numeric column."""
    spec = {"steps": [{"id": 1, "type": "feature_scaling", "name": "scale", "config": {"method": "robust"}}]}
    out = run_pipeline(read_table(spark, folder, "receipts"), spec, order_by="row_id")
    return out.select("row_id", *[F.col(n).cast("double").alias(n) for n in
                                  ("store_id", "customer_id", "quantity", "unit_price", "discount",
                                   "tax", "amount", "rating", "returned")])


def receipts_remove_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Keep the first of each group of receipts equal in every column but row_id,
    with the size of its group."""
    from cleanfold.operators.rows import remove_duplicates
    report: dict = {}
    remove_duplicates(read_table(spark, folder, "receipts"), order_by="row_id", report=report)
    return report["copies"]


def receipts_standardize_text(spark: SparkSession, folder: str) -> DataFrame:
    """Each text-cleaning operation applied alone to the product names."""
    from cleanfold.functions import text as tx
    df = read_table(spark, folder, "receipts")
    s = F.col("product_name")
    return df.select("row_id", tx.strip_ws(s).alias("trimmed"), tx.remove_punctuation(s).alias("no_punct"),
                     tx.remove_digits(s).alias("no_digits"), tx.ascii_only(s).alias("ascii_only"))


def receipts_text_case_length(spark: SparkSession, folder: str) -> DataFrame:
    """Upper, lower and title case of product names, and the length of the payment text."""
    from cleanfold.operators.text import text_formula
    df = read_table(spark, folder, "receipts")
    df = text_formula(df, "to_upper", "product_name", "upper")
    df = text_formula(df, "to_lower", "product_name", "lower")
    df = text_formula(df, "to_title", "product_name", "title")
    df = text_formula(df, "len_chars", "payment", "len_chars")
    return df.select("row_id", "upper", "lower", "title", "len_chars")


def receipts_text_slice_replace(spark: SparkSession, folder: str) -> DataFrame:
    """Substring, literal and pattern replacement, extraction and split part of product names."""
    from cleanfold.operators.text import text_formula
    df = read_table(spark, folder, "receipts")
    df = text_formula(df, "slice", "product_name", "head", start=0, length=6)
    df = text_formula(df, "slice", "product_name", "tail", start=-5)
    df = text_formula(df, "replace_literal", "product_name", "first_amp", find="&", to="and")
    df = text_formula(df, "replace_regex", "product_name", "vowels", pattern="[aeiou]", to="*")
    df = text_formula(df, "extract_regex", "product_name", "pack", pattern=r"#(\d+)")
    df = text_formula(df, "split_get", "product_name", "last_word", delimiter=" ", index=-1)
    return df.select("row_id", "head", "tail", "first_amp", "vowels", "pack", "last_word")


def receipts_cleaning_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Per column, the cells that the default cleaning filled or changed, and what it dropped."""
    return cell_changes(read_table(spark, folder, "receipts"), receipts_auto_clean(spark, folder), "row_id")


def receipts_unified_spellings(spark: SparkSession, folder: str) -> DataFrame:
    """One spelling for values that differ only in case or white space, in every text column."""
    df = read_table(spark, folder, "receipts")
    return unify_spellings(df.select("row_id", *columns_of(df, "text")))



# Equivalent standard SQL stating what the jobs above return.
FIRST_OF_DUPLICATES_SQL = """SELECT min(row_id) AS row_id, count(*) AS copies FROM receipts
GROUP BY receipt_no, store_id, customer_id, sold_at, quantity, unit_price, discount, tax, amount, payment,
  category, product_name, is_rush, channel, note, rating, returned"""

STANDARDIZE_TEXT_SQL = r"""SELECT row_id,
  regexp_replace(product_name, '^\s+|\s+$', '', 'g') AS trimmed,
  regexp_replace(product_name, '[^\p{L}\p{N}_\s]', '', 'g') AS no_punct,
  regexp_replace(product_name, '\p{Nd}+', '', 'g') AS no_digits,
  regexp_replace(product_name, '[^A-Za-z0-9\s]', '', 'g') AS ascii_only
FROM receipts"""

CLEAN_TEXT_STEP_SQL = r"""SELECT row_id,
  regexp_replace(regexp_replace(regexp_replace(receipt_no, '^\s+|\s+$', '', 'g'), '[^\p{L}\p{N}_\s]', '', 'g'), '\p{Nd}+', '', 'g') AS receipt_no,
  regexp_replace(regexp_replace(regexp_replace(payment, '^\s+|\s+$', '', 'g'), '[^\p{L}\p{N}_\s]', '', 'g'), '\p{Nd}+', '', 'g') AS payment,
  regexp_replace(regexp_replace(regexp_replace(category, '^\s+|\s+$', '', 'g'), '[^\p{L}\p{N}_\s]', '', 'g'), '\p{Nd}+', '', 'g') AS category,
  regexp_replace(regexp_replace(regexp_replace(product_name, '^\s+|\s+$', '', 'g'), '[^\p{L}\p{N}_\s]', '', 'g'), '\p{Nd}+', '', 'g') AS product_name,
  regexp_replace(regexp_replace(regexp_replace(channel, '^\s+|\s+$', '', 'g'), '[^\p{L}\p{N}_\s]', '', 'g'), '\p{Nd}+', '', 'g') AS channel,
  regexp_replace(regexp_replace(regexp_replace(note, '^\s+|\s+$', '', 'g'), '[^\p{L}\p{N}_\s]', '', 'g'), '\p{Nd}+', '', 'g') AS note
FROM receipts"""

TEXT_CASE_LENGTH_SQL = r"""SELECT row_id, upper(product_name) AS upper, lower(product_name) AS lower,
  array_to_string(list_transform(regexp_extract_all(lower(product_name), '[^\p{L}]*\p{L}*'),
    lambda t: regexp_extract(t, '^[^\p{L}]*') || upper(substr(t, length(regexp_extract(t, '^[^\p{L}]*')) + 1, 1))
              || substr(t, length(regexp_extract(t, '^[^\p{L}]*')) + 2)), '') AS title,
  CAST(length(payment) AS INT) AS len_chars FROM receipts"""

TEXT_SLICE_REPLACE_SQL = r"""SELECT row_id, substring(product_name, 1, 6) AS head,
  CASE WHEN length(product_name) <= 5 THEN product_name ELSE substring(product_name, length(product_name) - 4) END AS tail,
  CASE WHEN strpos(product_name, '&') > 0 THEN substring(product_name, 1, strpos(product_name, '&') - 1) || 'and'
       || substring(product_name, strpos(product_name, '&') + 1) ELSE product_name END AS first_amp,
  regexp_replace(product_name, '[aeiou]', '*', 'g') AS vowels,
  CASE WHEN regexp_matches(product_name, '#(\d+)') THEN regexp_extract(product_name, '#(\d+)', 1) END AS pack,
  string_split(product_name, ' ')[-1] AS last_word
FROM receipts"""

CLIP_ALL_STEP_SQL = """WITH r AS (SELECT row_id, CAST(store_id AS DOUBLE) AS store_id, CAST(customer_id AS DOUBLE) AS customer_id,
  CAST(quantity AS DOUBLE) AS quantity, CASE WHEN isnan(unit_price) THEN NULL ELSE unit_price END AS unit_price, CASE WHEN isnan(discount) THEN NULL ELSE discount END AS discount,
  CASE WHEN isnan(tax) THEN NULL ELSE tax END AS tax, CASE WHEN isnan(amount) THEN NULL ELSE amount END AS amount, CAST(rating AS DOUBLE) AS rating,
  CAST(returned AS DOUBLE) AS returned FROM receipts),
q AS (SELECT {quartiles} FROM r)
SELECT row_id, {clips} FROM r, q"""

SCALE_ALL_STEP_SQL = """WITH r AS (SELECT row_id, CAST(store_id AS DOUBLE) AS store_id, CAST(customer_id AS DOUBLE) AS customer_id,
  CAST(quantity AS DOUBLE) AS quantity, CASE WHEN isnan(unit_price) THEN NULL ELSE unit_price END AS unit_price, CASE WHEN isnan(discount) THEN NULL ELSE discount END AS discount,
  CASE WHEN isnan(tax) THEN NULL ELSE tax END AS tax, CASE WHEN isnan(amount) THEN NULL ELSE amount END AS amount, CAST(rating AS DOUBLE) AS rating,
  CAST(returned AS DOUBLE) AS returned FROM receipts),
q AS (SELECT {quartiles} FROM r)
SELECT row_id, {scales} FROM r, q"""

_NUMS = ["store_id", "customer_id", "quantity", "unit_price", "discount", "tax", "amount", "rating", "returned"]
_Q = ", ".join(f"quantile_cont({n}, 0.25) AS {n}_q1, quantile_cont({n}, 0.5) AS {n}_q2, "
               f"quantile_cont({n}, 0.75) AS {n}_q3" for n in _NUMS)
CLIP_ALL_STEP_SQL = CLIP_ALL_STEP_SQL.format(quartiles=_Q, clips=", ".join(
    f"CASE WHEN {n}_q3 - {n}_q1 = 0 OR {n}_q1 IS NULL THEN {n} "
    f"WHEN {n} < {n}_q1 - 1.5 * ({n}_q3 - {n}_q1) THEN {n}_q1 - 1.5 * ({n}_q3 - {n}_q1) "
    f"WHEN {n} > {n}_q3 + 1.5 * ({n}_q3 - {n}_q1) THEN {n}_q3 + 1.5 * ({n}_q3 - {n}_q1) ELSE {n} END AS {n}"
    for n in _NUMS))
SCALE_ALL_STEP_SQL = SCALE_ALL_STEP_SQL.format(quartiles=_Q, scales=", ".join(
    f"({n} - {n}_q2) / CASE WHEN {n}_q3 - {n}_q1 = 0 THEN 1 ELSE {n}_q3 - {n}_q1 END AS {n}" for n in _NUMS))

MISSING_STEP_SQL = """WITH r AS (SELECT * REPLACE (CASE WHEN isnan(unit_price) THEN NULL ELSE unit_price END AS unit_price,
  CASE WHEN isnan(discount) THEN NULL ELSE discount END AS discount, CASE WHEN isnan(tax) THEN NULL ELSE tax END AS tax, CASE WHEN isnan(amount) THEN NULL ELSE amount END AS amount)
  FROM receipts)
SELECT row_id, coalesce(receipt_no, 'missing') AS receipt_no,
  coalesce(CAST(store_id AS DOUBLE), avg(store_id) OVER ()) AS store_id,
  coalesce(CAST(customer_id AS DOUBLE), avg(customer_id) OVER ()) AS customer_id,
  last_value(sold_at IGNORE NULLS) OVER (ORDER BY row_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sold_at,
  coalesce(CAST(quantity AS DOUBLE), avg(quantity) OVER ()) AS quantity,
  coalesce(unit_price, avg(unit_price) OVER ()) AS unit_price, coalesce(discount, avg(discount) OVER ()) AS discount,
  coalesce(tax, avg(tax) OVER ()) AS tax, coalesce(amount, avg(amount) OVER ()) AS amount,
  coalesce(payment, 'missing') AS payment, coalesce(category, 'missing') AS category,
  coalesce(product_name, 'missing') AS product_name, is_rush, coalesce(channel, 'missing') AS channel,
  coalesce(CAST(rating AS DOUBLE), avg(rating) OVER ()) AS rating,
  coalesce(CAST(returned AS DOUBLE), avg(returned) OVER ()) AS returned
FROM r"""

# The default cleaning sequence in SQL: dedupe, trim, fill (median, mode, interpolation),
# clip at 1.5 IQR; the note column is the one under 30% filled in these tables.
_AC_NUMS = ["store_id", "customer_id", "quantity", "unit_price", "discount", "tax", "amount", "rating", "returned"]
_AC_TEXT = ["receipt_no", "payment", "category", "product_name", "channel"]
CATEGORY_REVENUE_AFTER_CLEANING_SQL = (
    "WITH r AS (SELECT * REPLACE (CASE WHEN isnan(unit_price) THEN NULL ELSE unit_price END AS unit_price, CASE WHEN isnan(discount) THEN NULL ELSE discount END AS discount,"
    " CASE WHEN isnan(tax) THEN NULL ELSE tax END AS tax, CASE WHEN isnan(amount) THEN NULL ELSE amount END AS amount) FROM receipts),\n"
    "d AS (SELECT min(row_id) AS row_id, " + ", ".join(
        [f"{n}" for n in ["receipt_no", "store_id", "customer_id", "sold_at", "quantity", "unit_price", "discount", "tax",
                          "amount", "payment", "category", "product_name", "is_rush", "channel", "rating", "returned"]]) +
    " FROM r GROUP BY ALL),\n"
    "t AS (SELECT row_id, sold_at, is_rush, " + ", ".join(f"CAST({n} AS DOUBLE) AS {n}" for n in _AC_NUMS) + ", " +
    ", ".join(f"regexp_replace({n}, '^\\s+|\\s+$', '', 'g') AS {n}" for n in _AC_TEXT) + " FROM d),\n"
    "m AS (SELECT " + ", ".join(f"median({n}) AS {n}_med" for n in _AC_NUMS) + ", " +
    ", ".join(f"(SELECT {n} FROM t WHERE {n} IS NOT NULL GROUP BY {n} ORDER BY count(*) DESC, {n} LIMIT 1) AS {n}_mode"
              for n in _AC_TEXT) + " FROM t),\n"
    "p AS (SELECT *, row_number() OVER (ORDER BY row_id) - 1 AS pos FROM t),\n"
    "k AS (SELECT *, max(CASE WHEN sold_at IS NOT NULL THEN pos END) OVER (ORDER BY pos ROWS UNBOUNDED PRECEDING) AS pa,"
    " min(CASE WHEN sold_at IS NOT NULL THEN pos END) OVER (ORDER BY pos ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS pb FROM p),\n"
    "f AS (SELECT k.row_id, " + ", ".join(f"coalesce(k.{n}, m.{n}_med) AS {n}" for n in _AC_NUMS) + ", " +
    ", ".join(f"coalesce(k.{n}, m.{n}_mode) AS {n}" for n in _AC_TEXT) + " FROM k, m)\n"
    "SELECT category, count(*) AS receipts, sum(amount_c) AS revenue FROM (SELECT f.category, CASE"
    " WHEN q.q3 - q.q1 = 0 OR q.q1 IS NULL THEN f.amount WHEN f.amount < q.q1 - 1.5 * (q.q3 - q.q1) THEN q.q1 - 1.5 * (q.q3 - q.q1)"
    " WHEN f.amount > q.q3 + 1.5 * (q.q3 - q.q1) THEN q.q3 + 1.5 * (q.q3 - q.q1) ELSE f.amount END AS amount_c"
    " FROM f, (SELECT quantile_cont(amount, 0.25) AS q1, quantile_cont(amount, 0.75) AS q3 FROM f) q) GROUP BY category")
