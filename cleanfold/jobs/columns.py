"""Column jobs: renames, drops, merges, splits, names and type conversion."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cleanfold.functions.dates import shift_duration, shift_months
from cleanfold.operators import columns as co
from cleanfold.sources.tables import read_table


def receipts_rename_drop(spark: SparkSession, folder: str) -> DataFrame:
    """Rename payment to pay_method, then drop note and channel."""
    df = read_table(spark, folder, "receipts")
    return co.drop_columns(co.rename_column(df, "payment", "pay_method"), ["note", "channel"])


def receipts_merge_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Store and category joined as text with ' | ', keeping both inputs."""
    df = co.merge_columns(read_table(spark, folder, "receipts"), ["store_id", "category"], "store_category", " | ")
    return df.select("row_id", "store_id", "category", "store_category")


def receipts_split_column(spark: SparkSession, folder: str) -> DataFrame:
    """Receipt numbers split on '-' into batch and serial."""
    df = co.split_column(read_table(spark, folder, "receipts"), "receipt_no", "-", ["batch", "serial"])
    return df.select("row_id", "receipt_no", "batch", "serial")


def upload_camel_case_names(spark: SparkSession, folder: str) -> DataFrame:
    """Every column of the uploaded file renamed to camelCase."""
    return co.standardize_column_names(read_table(spark, folder, "pos_upload"), "camelCase")


def upload_convert_numeric(spark: SparkSession, folder: str) -> DataFrame:
    """Quantity and prices of the upload converted to numbers; other text becomes null."""
    df = read_table(spark, folder, "pos_upload")
    report: dict = {}
    for n in ("quantity", "unit_price", "sale_price"):
        df = co.convert(df, n, "numeric", report=report)
    return df.select("line_no", "quantity", "unit_price", "sale_price")


def upload_convert_boolean(spark: SparkSession, folder: str) -> DataFrame:
    """The rush flag of the upload as a boolean by fixed words."""
    df = co.convert(read_table(spark, folder, "pos_upload"), "is_rush", "boolean")
    return df.select("line_no", "is_rush")


def receipts_convert_to_text(spark: SparkSession, folder: str) -> DataFrame:
    """Quantity and rush flag as text; category marked as categorical."""
    df = read_table(spark, folder, "receipts")
    df = co.convert(df, "quantity", "string")
    df = co.convert(df, "is_rush", "string")
    df = co.convert(df, "category", "categorical")
    return df.select("row_id", "quantity", "is_rush", "category")


def upload_parse_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Order dates of the upload parsed from mixed layouts (month first)."""
    report: dict = {}
    df = co.convert(read_table(spark, folder, "pos_upload"), "order_date", "datetime", report=report)
    return df.select("line_no", "order_date")


def receipts_shift_datetime(spark: SparkSession, folder: str) -> DataFrame:
    """Sale time plus one calendar month, and minus 2 hours 30 minutes."""
    df = read_table(spark, folder, "receipts")
    return df.select("row_id", shift_months(F.col("sold_at"), 1).alias("plus_month"),
                     shift_duration(F.col("sold_at"), 2, 30, sign=-1).alias("minus_time"))


def receipts_extract_date_part(spark: SparkSession, folder: str) -> DataFrame:
    """Date and time of day of each sale as text."""
    df = read_table(spark, folder, "receipts")
    return df.select("row_id", F.date_format("sold_at", "yyyy-MM-dd").alias("sold_date"),
                     F.date_format("sold_at", "HH:mm:ss").alias("sold_time"))


# Equivalent standard SQL stating what the jobs above return.
RENAMED_AND_DROPPED_SQL = """SELECT row_id, receipt_no, store_id, customer_id, sold_at, quantity, unit_price, discount, tax,
  amount, payment AS pay_method, category, product_name, is_rush, rating, returned FROM receipts"""

STORE_CATEGORY_SQL = """SELECT row_id, store_id, category, CAST(store_id AS VARCHAR) || ' | ' || category AS store_category
FROM receipts"""

RECEIPT_NO_PARTS_SQL = """SELECT row_id, receipt_no, string_split(receipt_no, '-')[1] AS batch,
  string_split(receipt_no, '-')[2] AS serial FROM receipts"""

CAMEL_CASE_UPLOAD_SQL = """SELECT line_no AS lineNo, invoice_no AS invoiceNo, store_code AS storeCode,
  customer_ref AS customerRef, order_date AS orderDate, product_name AS productName, category, quantity,
  unit_price AS unitPrice, sale_price AS salePrice, tax, is_rush AS isRush, notes, source_system AS sourceSystem
FROM pos_upload"""

_NUM = r"^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"
UPLOAD_NUMBERS_SQL = "SELECT line_no, " + ", ".join(
    f"CASE WHEN regexp_matches({n}, '{_NUM}') THEN CAST(trim({n}) AS DOUBLE) END AS {n}"
    for n in ("quantity", "unit_price", "sale_price")) + " FROM pos_upload"

UPLOAD_RUSH_FLAG_SQL = """SELECT line_no, CASE WHEN lower(is_rush) IN ('true', '1', 'yes') THEN true
  WHEN lower(is_rush) IN ('false', '0', 'no') THEN false END AS is_rush FROM pos_upload"""

RECEIPTS_AS_TEXT_SQL = """SELECT row_id, CAST(quantity AS VARCHAR) AS quantity,
  CASE WHEN is_rush THEN 'true' WHEN NOT is_rush THEN 'false' END AS is_rush, category FROM receipts"""

UPLOAD_DATES_SQL = r"""WITH s AS (SELECT line_no, regexp_replace(order_date, '^\s+|\s+$', '', 'g') AS d FROM pos_upload)
SELECT line_no, coalesce(
  CASE WHEN regexp_matches(d, '^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$') THEN try_strptime(d, '%Y-%m-%d %H:%M:%S') END,
  CASE WHEN regexp_matches(d, '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}$') THEN try_strptime(d, '%Y-%m-%dT%H:%M:%S') END,
  CASE WHEN regexp_matches(d, '^\d{4}-\d{2}-\d{2}$') THEN try_strptime(d, '%Y-%m-%d') END,
  CASE WHEN regexp_matches(d, '^\d{2}/\d{2}/\d{4}$') THEN try_strptime(d, '%m/%d/%Y') END,
  CASE WHEN regexp_matches(d, '^\d{2}\.\d{2}\.\d{2}$') THEN try_strptime(
    substr(d, 1, 6) || CASE WHEN CAST(substr(d, 7, 2) AS INT) < 69 THEN '20' ELSE '19' END || substr(d, 7, 2),
    '%d.%m.%Y') END) AS order_date
FROM s"""

SHIFTED_TIMES_SQL = """SELECT row_id, sold_at + INTERVAL 1 MONTH AS plus_month,
  sold_at - INTERVAL 2 HOUR - INTERVAL 30 MINUTE AS minus_time FROM receipts"""

DATE_AND_TIME_TEXT_SQL = """SELECT row_id, strftime(sold_at, '%Y-%m-%d') AS sold_date, strftime(sold_at, '%H:%M:%S') AS sold_time
FROM receipts"""
