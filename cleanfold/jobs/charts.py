"""Chart-table jobs over the receipts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cleanfold.operators import charts as ch
from cleanfold.sources.tables import read_table

SEED = 42


def _r(spark, folder):
    return read_table(spark, folder, "receipts")


def receipts_histogram(spark: SparkSession, folder: str) -> DataFrame:
    return ch.histogram(_r(spark, folder), "amount", 20)


def receipts_smoothed_histogram(spark: SparkSession, folder: str) -> DataFrame:
    return ch.smoothed_histogram(_r(spark, folder), "amount", 20)


def receipts_ecdf(spark: SparkSession, folder: str) -> DataFrame:
    return ch.ecdf(_r(spark, folder), "unit_price")


def receipts_qq_normal(spark: SparkSession, folder: str) -> DataFrame:
    return ch.qq_normal(_r(spark, folder), "amount")


def receipts_box_stats(spark: SparkSession, folder: str) -> DataFrame:
    return ch.box_stats(_r(spark, folder), "amount", "category", 15)


def receipts_sample_points(spark: SparkSession, folder: str) -> DataFrame:
    df = _r(spark, folder)
    pts = ch.sample_points(df, ["unit_price", "amount"], "row_id", 2000, SEED)
    return pts.select("row_id", F.col("unit_price").alias("x"), F.col("amount").alias("y"))


def receipts_bubble_points(spark: SparkSession, folder: str) -> DataFrame:
    return ch.bubble_points(_r(spark, folder), "unit_price", "amount", "quantity", "row_id", 2000, SEED)


def receipts_kde(spark: SparkSession, folder: str) -> DataFrame:
    return ch.kde(_r(spark, folder), "amount", 200)


def receipts_kde2d(spark: SparkSession, folder: str) -> DataFrame:
    return ch.kde2d(_r(spark, folder), "discount", "tax", 200)


def receipts_hexbin(spark: SparkSession, folder: str) -> DataFrame:
    return ch.hexbin(_r(spark, folder), "unit_price", "amount", 20)


def receipts_group_mean(spark: SparkSession, folder: str) -> DataFrame:
    return ch.group_mean(_r(spark, folder), "amount", "category")


def receipts_regression_line(spark: SparkSession, folder: str) -> DataFrame:
    return ch.regression_line(_r(spark, folder), "unit_price", "amount", 100)


def receipts_category_shares(spark: SparkSession, folder: str) -> DataFrame:
    return ch.category_shares(_r(spark, folder), "category", 7)


def receipts_pair_counts(spark: SparkSession, folder: str) -> DataFrame:
    return ch.pair_counts(_r(spark, folder), "category", "payment")


def receipts_grouped_counts(spark: SparkSession, folder: str) -> DataFrame:
    return ch.grouped_counts(_r(spark, folder), "category", "payment", 10, 5)


def receipts_crosstab(spark: SparkSession, folder: str) -> DataFrame:
    return ch.crosstab(_r(spark, folder), "category", "payment", 8)


# Equivalent standard SQL stating what the jobs above return.
_AMOUNT = "CASE WHEN isnan(amount) THEN NULL ELSE amount END"
AMOUNT_HISTOGRAM_SQL = f"""WITH v AS (SELECT {_AMOUNT} AS x FROM receipts),
m AS (SELECT CASE WHEN min(x) = max(x) THEN min(x) - 0.5 ELSE min(x) END AS lo,
             CASE WHEN min(x) = max(x) THEN max(x) + 0.5 ELSE max(x) END AS hi FROM v),
b AS (SELECT CAST(i AS INT) AS bin, lo + i * ((hi - lo) / 20) AS "left",
        CASE WHEN i = 19 THEN hi ELSE lo + (i + 1) * ((hi - lo) / 20) END AS "right" FROM m, range(20) t(i))
SELECT bin, "left", "right", (SELECT count(*) FROM v WHERE x >= "left" AND (x < "right" OR (bin = 19 AND x <= "right"))) AS count
FROM b"""

GROUP_MEANS_SQL = f"""SELECT category, count(*) AS n, avg(x) AS mean, stddev_samp(x) AS sd,
  avg(x) - 1.959964 * stddev_samp(x) / sqrt(count(*)) AS lower, avg(x) + 1.959964 * stddev_samp(x) / sqrt(count(*)) AS upper
FROM (SELECT category, {_AMOUNT} AS x FROM receipts) WHERE x IS NOT NULL AND category IS NOT NULL GROUP BY category"""

CATEGORY_PAIRS_SQL = """SELECT category, payment, count(*) AS count FROM receipts
WHERE category IS NOT NULL AND payment IS NOT NULL GROUP BY ALL"""

TOP_PAIRS_SQL = """WITH ta AS (SELECT category FROM receipts WHERE category IS NOT NULL GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 10),
tb AS (SELECT payment FROM receipts WHERE payment IS NOT NULL GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 5)
SELECT category, payment, count(*) AS count FROM receipts
WHERE category IN (SELECT * FROM ta) AND payment IN (SELECT * FROM tb) GROUP BY ALL"""

CROSSTAB_SQL = """WITH c AS (SELECT * FROM receipts WHERE category IS NOT NULL AND payment IS NOT NULL),
kp AS (SELECT payment FROM c GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 8),
cats AS (SELECT DISTINCT category FROM c)
SELECT cats.category, kp.payment, (SELECT count(*) FROM c WHERE c.category = cats.category AND c.payment = kp.payment) AS count
FROM cats, kp"""

CATEGORY_SHARES_SQL = """WITH v AS (SELECT category AS value, count(*) AS n FROM receipts WHERE category IS NOT NULL GROUP BY 1),
o AS (SELECT *, row_number() OVER (ORDER BY n DESC, value) AS rk, sum(n) OVER () AS tot FROM v)
SELECT CAST(rk AS INT) AS slice, value, n AS count, 100.0 * n / tot AS pct FROM o WHERE rk <= 7
UNION ALL SELECT 8, 'Other', CAST(sum(n) AS BIGINT), 100.0 * sum(n) / max(tot) FROM o WHERE rk > 7 HAVING count(*) > 0"""

REGRESSION_BAND_SQL = """WITH r AS (SELECT CASE WHEN isnan(unit_price) THEN NULL ELSE unit_price END AS x,
  CASE WHEN isnan(amount) THEN NULL ELSE amount END AS y FROM receipts),
c AS (SELECT * FROM r WHERE x IS NOT NULL AND y IS NOT NULL),
f AS (SELECT count(*) AS n, regr_slope(y, x) AS slope, regr_intercept(y, x) AS intercept, regr_sxx(y, x) AS sxx,
  avg(x) AS mx, min(x) AS x0, max(x) AS x1 FROM c),
s AS (SELECT sqrt(sum((c.y - (f.intercept + f.slope * c.x)) ^ 2) / (max(f.n) - 2)) AS s FROM c, f)
SELECT CAST(i AS INT) AS i, x0 + (x1 - x0) * i / 99 AS x, intercept + slope * (x0 + (x1 - x0) * i / 99) AS y_hat,
  intercept + slope * (x0 + (x1 - x0) * i / 99) - 1.959964 * s * sqrt(1.0 / n + ((x0 + (x1 - x0) * i / 99) - mx) ^ 2 / sxx) AS lower,
  intercept + slope * (x0 + (x1 - x0) * i / 99) + 1.959964 * s * sqrt(1.0 / n + ((x0 + (x1 - x0) * i / 99) - mx) ^ 2 / sxx) AS upper,
  slope, intercept FROM f, s, range(100) t(i)"""

UNIT_PRICE_ECDF_SQL = """WITH v AS (SELECT CASE WHEN isnan(unit_price) THEN NULL ELSE unit_price END AS value FROM receipts)
SELECT row_number() OVER (ORDER BY value) AS i, value, row_number() OVER (ORDER BY value) / count(*) OVER () AS p
FROM v WHERE value IS NOT NULL"""

BOX_STATS_SQL = f"""WITH c AS (SELECT category, {_AMOUNT} AS x FROM receipts WHERE category IS NOT NULL AND NOT isnan(amount) AND amount IS NOT NULL),
g AS (SELECT category FROM c GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 15),
q AS (SELECT category, count(*) AS n, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median,
  quantile_cont(x, 0.75) AS q3 FROM c WHERE category IN (SELECT * FROM g) GROUP BY 1),
w AS (SELECT q.*, (SELECT min(x) FROM c WHERE c.category = q.category AND x >= q1 - 1.5 * (q3 - q1)) AS whisker_low,
  (SELECT max(x) FROM c WHERE c.category = q.category AND x <= q3 + 1.5 * (q3 - q1)) AS whisker_high FROM q)
SELECT w.*, (SELECT count(*) FROM c WHERE c.category = w.category AND (x < whisker_low OR x > whisker_high)) AS outliers FROM w"""

HEXBIN_SQL = """WITH c AS (SELECT CASE WHEN isnan(unit_price) THEN NULL ELSE unit_price END AS x,
  CASE WHEN isnan(amount) THEN NULL ELSE amount END AS y FROM receipts),
p AS (SELECT * FROM c WHERE x IS NOT NULL AND y IS NOT NULL),
e AS (SELECT min(x) AS x0, coalesce(nullif(max(x) - min(x), 0), 1) / 20 AS sx, min(y) AS y0,
  coalesce(nullif(max(y) - min(y), 0), 1) / 11 AS sy FROM p),
u AS (SELECT (x - x0) / sx AS u, (y - y0) / sy AS v, x0, y0, sx, sy FROM p, e),
k AS (SELECT *, round_even(u, 0) AS ia, round_even(v, 0) AS ja, floor(u) AS ib, floor(v) AS jb FROM u),
d AS (SELECT *, (u - ia) ^ 2 + 3 * (v - ja) ^ 2 AS da, (u - ib - 0.5) ^ 2 + 3 * (v - jb - 0.5) ^ 2 AS db FROM k)
SELECT CASE WHEN da < db THEN 'A' ELSE 'B' END AS lattice, CAST(CASE WHEN da < db THEN ia ELSE ib END AS INT) AS i,
  CAST(CASE WHEN da < db THEN ja ELSE jb END AS INT) AS j,
  max(x0) + (CASE WHEN da < db THEN ia ELSE ib + 0.5 END) * max(sx) AS cx,
  max(y0) + (CASE WHEN da < db THEN ja ELSE jb + 0.5 END) * max(sy) AS cy, count(*) AS count
FROM d GROUP BY 1, 2, 3, CASE WHEN da < db THEN ia ELSE ib + 0.5 END, CASE WHEN da < db THEN ja ELSE jb + 0.5 END"""

SMOOTHED_HISTOGRAM_SQL = f"""WITH h AS ({AMOUNT_HISTOGRAM_SQL})
SELECT bin, "left", count, avg(count) OVER (ORDER BY bin ROWS BETWEEN 2 PRECEDING AND 2 FOLLOWING) AS smoothed FROM h"""

AMOUNT_DENSITY_SQL = f"""WITH v AS (SELECT {_AMOUNT} AS x FROM receipts),
s AS (SELECT count(x) AS n, stddev_samp(x) * pow(count(x), -0.2) AS h, min(x) AS lo, max(x) AS hi FROM v),
g AS (SELECT CAST(i AS INT) AS i, lo - 3 * h + i * ((hi + 3 * h) - (lo - 3 * h)) / 199 AS x, n, h FROM s, range(200) t(i)
      WHERE n >= 2 AND h > 0)
SELECT g.i, g.x, sum(exp(-0.5 * ((g.x - v.x) / g.h) ^ 2)) / (g.n * g.h * sqrt(2 * pi())) AS density
FROM g, v WHERE v.x IS NOT NULL GROUP BY g.i, g.x, g.n, g.h"""


def receipts_violin_density(spark: SparkSession, folder: str) -> DataFrame:
    """Amount densities of the 15 most frequent categories, cut at the data range (violins)."""
    return ch.kde_by_group(_r(spark, folder), "amount", "category", 200, cut=0.0, top=15)
