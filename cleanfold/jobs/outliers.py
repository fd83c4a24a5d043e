"""Outlier jobs over the receipts and the upload."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cleanfold.functions.columns import c
from cleanfold.functions.stats import numeric_value
from cleanfold.functions.text import to_number
from cleanfold.operators import outliers as ou
from cleanfold.sources.tables import read_table


def receipts_outlier_bounds(spark: SparkSession, folder: str) -> DataFrame:
    """Unit-price bounds by IQR 1.5, z-score 3 and percentile 0.01, with outlier counts."""
    df = read_table(spark, folder, "receipts")
    v = numeric_value(df, "unit_price")
    rows = []
    for method, t in (("iqr", 1.5), ("zscore", 3.0), ("percentile", 0.01)):
        b = ou.bounds(df, "unit_price", method, t, quantile_method="nearest")
        rows.append((method, t, b["lower"], b["upper"]))
    counts = df.agg(*[F.count_if(ou.outside(v, lo, hi)).alias(f"o{i}") if lo is not None else F.lit(0).alias(f"o{i}")
                      for i, (_, _, lo, hi) in enumerate(rows)]).first()
    out = [(m, t, lo, hi, counts[f"o{i}"]) for i, (m, t, lo, hi) in enumerate(rows)]
    return spark.createDataFrame(out, "method string, threshold double, lower double, upper double, outliers bigint")


def receipts_clip_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Unit price clipped to nearest-rank 1.5 IQR bounds."""
    report: dict = {}
    df = ou.clip(read_table(spark, folder, "receipts"), "unit_price", "iqr", 1.5, "nearest", report=report)
    return df.select("row_id", "unit_price")


def receipts_trim_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Rows whose amount lies beyond 3 sample deviations dropped; missing amounts kept."""
    report: dict = {}
    df = ou.trim(read_table(spark, folder, "receipts"), "amount", "zscore", 3.0, report=report)
    return df.select("row_id", F.nanvl("amount", F.lit(None).cast("double")).alias("amount"))


def receipts_outlier_sensitivity(spark: SparkSession, folder: str) -> DataFrame:
    """Outlier counts of amount over a ladder of thresholds."""
    return ou.sensitivity(read_table(spark, folder, "receipts"), "amount")


def upload_approx_outlier_bounds(spark: SparkSession, folder: str) -> DataFrame:
    """IQR bounds of the upload's unit price from approximate quartiles (rank error
    at most 0.001 n), and the exact count of values outside them."""
    df = read_table(spark, folder, "pos_upload").select(to_number(c("unit_price")).alias("v"))
    return ou.approx_iqr_summary(df, "v")


# Equivalent standard SQL stating what the jobs above return.  Nearest-rank quantile q of n
# sorted values is the value at 0-based index floor((n - 1) q + 0.5).
_NR = """(SELECT v FROM vals ORDER BY v LIMIT 1 OFFSET (SELECT CAST(floor((count(*) - 1) * {q} + 0.5) AS BIGINT) FROM vals))"""
_VALS = "vals AS (SELECT CASE WHEN isnan({c}) THEN NULL ELSE {c} END AS v FROM receipts WHERE {c} IS NOT NULL AND NOT isnan({c}))"

CLIPPED_UNIT_PRICE_SQL = f"""WITH {_VALS.format(c='unit_price')},
q AS (SELECT {_NR.format(q=0.25)} AS q1, {_NR.format(q=0.75)} AS q3)
SELECT row_id, CASE WHEN q3 - q1 = 0 THEN u WHEN u < q1 - 1.5 * (q3 - q1) THEN q1 - 1.5 * (q3 - q1)
  WHEN u > q3 + 1.5 * (q3 - q1) THEN q3 + 1.5 * (q3 - q1) ELSE u END AS unit_price
FROM (SELECT row_id, CASE WHEN isnan(unit_price) THEN NULL ELSE unit_price END AS u FROM receipts), q"""

TRIMMED_AMOUNT_SQL = """WITH r AS (SELECT row_id, CASE WHEN isnan(amount) THEN NULL ELSE amount END AS amount FROM receipts),
s AS (SELECT avg(amount) AS m, stddev_samp(amount) AS sd FROM r)
SELECT row_id, amount FROM r, s WHERE amount IS NULL OR sd = 0 OR sd IS NULL OR amount BETWEEN m - 3 * sd AND m + 3 * sd"""

UNIT_PRICE_BOUNDS_SQL = f"""WITH {_VALS.format(c='unit_price')},
q AS (SELECT {_NR.format(q=0.25)} AS q1, {_NR.format(q=0.75)} AS q3, {_NR.format(q=0.01)} AS p1,
  {_NR.format(q=0.99)} AS p99, (SELECT avg(v) FROM vals) AS m, (SELECT stddev_samp(v) FROM vals) AS sd),
b AS (SELECT 'iqr' AS method, CAST(1.5 AS DOUBLE) AS threshold, CASE WHEN q3 > q1 THEN q1 - 1.5 * (q3 - q1) END AS lower,
        CASE WHEN q3 > q1 THEN q3 + 1.5 * (q3 - q1) END AS upper FROM q
      UNION ALL SELECT 'zscore', CAST(3.0 AS DOUBLE), CASE WHEN sd > 0 THEN m - 3 * sd END, CASE WHEN sd > 0 THEN m + 3 * sd END FROM q
      UNION ALL SELECT 'percentile', CAST(0.01 AS DOUBLE), p1, p99 FROM q)
SELECT method, threshold, lower, upper,
  (SELECT count(*) FROM vals WHERE v < lower OR v > upper) AS outliers FROM b"""
