"""Formula, expression and window jobs over the receipts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cleanfold.functions.stats import numeric_value
from cleanfold.operators import formulas as fo
from cleanfold.sources.tables import read_table


def _r(spark, folder):
    return read_table(spark, folder, "receipts")


def receipts_math_formula(spark: SparkSession, folder: str) -> DataFrame:
    df = _r(spark, folder)
    x = numeric_value(df, "unit_price")
    specs = [("plus", "add_constant", 2.5), ("ratio", "divide_by", 0), ("half", "divide_by", 2),
             ("sq", "power", 2), ("r1", "round", 1), ("fl", "floor", None), ("ab", "abs", None),
             ("ln1", "log", None), ("lg1", "log10", None), ("ex", "exp", None), ("si", "sin", None)]
    return df.select("row_id", *[fo.math_expr(x, f, p).alias(name) for name, f, p in specs])


def receipts_row_formula(spark: SparkSession, folder: str) -> DataFrame:
    df = _r(spark, folder)
    cols = ["tax", "amount", "discount"]
    specs = [("diff", "subtract_cols"), ("quot", "divide_cols"), ("row_sum", "row_sum"),
             ("row_mean", "row_mean"), ("row_max", "row_max"), ("row_min", "row_min")]
    return df.select("row_id", *[fo.row_expr(df, f, cols).alias(name) for name, f in specs])


NET_EXPRESSION = ('CASE WHEN "quantity" > 0 AND "unit_price" IS NOT NULL THEN '
                  'ROUND("quantity" * "unit_price" * (1 - COALESCE("discount", 0)), 2) ELSE NULL END')


def receipts_apply_expression(spark: SparkSession, folder: str) -> DataFrame:
    out = fo.expression(_r(spark, folder), NET_EXPRESSION, "net")
    return out.select("row_id", F.col("net").cast("double").alias("net"))


def receipts_expression_with_aggregates(spark: SparkSession, folder: str) -> DataFrame:
    df = _r(spark, folder)
    out = fo.expression(df, '("amount" - AVG("amount")) / STDDEV("amount")', "amount_z")
    out = fo.expression(out, "COUNT(*)", "count_rows")
    return out.select("row_id", F.col("amount_z").cast("double").alias("amount_z"),
                      F.col("count_rows").cast("long").alias("count_rows"))


def receipts_window_expression(spark: SparkSession, folder: str) -> DataFrame:
    """Row number, rank, previous and next amount and store total per store in
    sale-time order, computed per (store, day) with carried offsets so a busy
    store does not land in one task."""
    from cleanfold.operators.grouped_order import ranked_within_groups
    df = _r(spark, folder).select("row_id", "store_id", "sold_at", "amount")
    out = ranked_within_groups(df, "store_id", "sold_at", "row_id", numeric_value(df, "amount"))
    return out.select("row_id", "store_id", "rn", "rk", F.col("prev_value").alias("prev_amount"),
                      F.col("next_value").alias("next_amount"), F.col("group_total").alias("store_total"))


# Equivalent standard SQL stating what the jobs above return.
_X = "CASE WHEN isnan(unit_price) THEN NULL ELSE unit_price END"
_FIN = "CASE WHEN isnan({0}) OR isinf({0}) THEN NULL ELSE {0} END"
UNIT_PRICE_FORMULAS_SQL = f"""WITH r AS (SELECT row_id, {_X} AS x FROM receipts)
SELECT row_id, x + 2.5 AS plus, CAST(NULL AS DOUBLE) AS ratio, x / 2 AS half, pow(x, 2) AS sq, round_even(x, 1) AS r1,
  CAST(floor(x) AS DOUBLE) AS fl, abs(x) AS ab,
  CASE WHEN x > -1 THEN ln(1 + x) END AS ln1, CASE WHEN x + 1 > 0 THEN log10(x + 1) END AS lg1,
  {_FIN.format('exp(x)')} AS ex, sin(x) AS si FROM r"""

ROW_FORMULAS_SQL = """WITH r AS (SELECT row_id, CASE WHEN isnan(tax) THEN NULL ELSE tax END AS a,
  CASE WHEN isnan(amount) THEN NULL ELSE amount END AS b, CASE WHEN isnan(discount) THEN NULL ELSE discount END AS c
  FROM receipts)
SELECT row_id, a - b AS diff, CASE WHEN b <> 0 THEN a / b END AS quot,
  coalesce(a, 0) + coalesce(b, 0) + coalesce(c, 0) AS row_sum,
  CASE WHEN (a IS NOT NULL)::INT + (b IS NOT NULL)::INT + (c IS NOT NULL)::INT > 0 THEN
    (coalesce(a, 0) + coalesce(b, 0) + coalesce(c, 0)) / ((a IS NOT NULL)::INT + (b IS NOT NULL)::INT + (c IS NOT NULL)::INT) END AS row_mean,
  greatest(a, b, c) AS row_max, least(a, b, c) AS row_min FROM r"""

NET_AMOUNT_SQL = """WITH r AS (SELECT row_id, quantity, CASE WHEN isnan(unit_price) THEN NULL ELSE unit_price END AS unit_price,
  CASE WHEN isnan(discount) THEN NULL ELSE discount END AS discount FROM receipts)
SELECT row_id, CASE WHEN quantity > 0 AND unit_price IS NOT NULL
  THEN round(quantity * unit_price * (1 - coalesce(discount, 0)), 2) END AS net FROM r"""

AMOUNT_Z_SQL = """WITH r AS (SELECT row_id, CASE WHEN isnan(amount) THEN NULL ELSE amount END AS amount FROM receipts)
SELECT row_id, CASE WHEN stddev_samp(amount) OVER () <> 0 THEN
  (amount - avg(amount) OVER ()) / stddev_samp(amount) OVER () END AS amount_z, count(*) OVER () AS count_rows FROM r"""

STORE_WINDOWS_SQL = """WITH r AS (SELECT row_id, store_id, sold_at, CASE WHEN isnan(amount) THEN NULL ELSE amount END AS amount FROM receipts)
SELECT row_id, store_id,
  CAST(row_number() OVER (PARTITION BY store_id ORDER BY sold_at ASC NULLS FIRST, row_id) AS INT) AS rn,
  CAST(rank() OVER (PARTITION BY store_id ORDER BY sold_at ASC NULLS FIRST) AS INT) AS rk,
  lag(amount) OVER (PARTITION BY store_id ORDER BY sold_at ASC NULLS FIRST, row_id) AS prev_amount,
  lead(amount) OVER (PARTITION BY store_id ORDER BY sold_at ASC NULLS FIRST, row_id) AS next_amount,
  sum(amount) OVER (PARTITION BY store_id) AS store_total FROM r"""
