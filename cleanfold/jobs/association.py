"""Association jobs over the receipts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cleanfold.functions.columns import nan_to_null
from cleanfold.operators import association as asn
from cleanfold.sources.tables import read_table


def receipts_correlation_matrix(spark: SparkSession, folder: str) -> DataFrame:
    cols = ["quantity", "unit_price", "discount", "tax", "amount", "rating", "returned"]
    return asn.correlation_matrix(read_table(spark, folder, "receipts"), cols)


def receipts_cramers_v(spark: SparkSession, folder: str) -> DataFrame:
    df = read_table(spark, folder, "receipts")
    pairs = [("category", "payment"), ("is_rush", "returned")]
    got = asn.cramers_v_pairs(df, pairs, yates=True)
    rows = [(a, b, *got[(a, b)]) for a, b in pairs]
    return spark.createDataFrame(rows, "a string, b string, n bigint, r_levels int, k_levels int, "
                                       "v_plain double, v_yates double")


def receipts_eta_squared(spark: SparkSession, folder: str) -> DataFrame:
    df = read_table(spark, folder, "receipts")
    pairs = [("amount", "category"), ("unit_price", "payment")]
    got = asn.eta_squared_pairs(df, pairs)
    return spark.createDataFrame([(a, b, *got[(a, b)]) for a, b in pairs],
                                 "numeric string, category string, n bigint, eta_squared double")


def receipts_relationships(spark: SparkSession, folder: str) -> DataFrame:
    cols = ["amount", "unit_price", "discount", "quantity", "rating", "payment", "category", "is_rush"]
    df = nan_to_null(read_table(spark, folder, "receipts").select(*cols))
    return asn.relationships(df, "amount", cols)


def receipts_association_matrix(spark: SparkSession, folder: str) -> DataFrame:
    cols = ["amount", "unit_price", "discount", "rating", "payment", "category", "is_rush"]
    df = nan_to_null(read_table(spark, folder, "receipts").select(*cols))
    return asn.association_matrix(df, cols)


# Equivalent standard SQL stating what the jobs above return.
_CORR_COLS = ["quantity", "unit_price", "discount", "tax", "amount", "rating", "returned"]
_V = "CASE WHEN isnan(CAST({0} AS DOUBLE)) THEN NULL ELSE CAST({0} AS DOUBLE) END"
CORRELATIONS_SQL = " UNION ALL ".join(
    f"SELECT '{a}' AS a, '{b}' AS b, count(*) FILTER (WHERE x IS NOT NULL AND y IS NOT NULL) AS n, "
    f"CASE WHEN regr_count(y, x) >= 2 AND regr_sxx(y, x) > 0 AND regr_syy(y, x) > 0 "
    f"THEN regr_sxy(y, x) / sqrt(regr_sxx(y, x) * regr_syy(y, x)) END AS r "
    f"FROM (SELECT {_V.format(a)} AS x, {_V.format(b)} AS y FROM receipts)"
    for a in _CORR_COLS for b in _CORR_COLS)

ETA_SQUARED_SQL = " UNION ALL ".join(
    f"""SELECT * FROM (WITH c AS (SELECT x, g FROM (SELECT {_V.format(num)} AS x, {cat} AS g FROM receipts)
      WHERE x IS NOT NULL AND g IS NOT NULL),
    t AS (SELECT count(*) AS n, avg(x) AS m, count(DISTINCT g) AS k FROM c),
    gs AS (SELECT count(*) AS cnt, avg(x) AS gm FROM c GROUP BY g),
    b AS (SELECT sum(cnt * (gm - t.m) ^ 2) AS ssb FROM gs, t),
    w AS (SELECT sum((x - t.m) ^ 2) AS sst FROM c, t)
    SELECT '{num}' AS numeric, '{cat}' AS category, t.n AS n,
      CASE WHEN t.n >= 2 AND t.k >= 2 AND w.sst > 0 THEN b.ssb / w.sst END AS eta_squared FROM t, b, w)"""
    for num, cat in (("amount", "category"), ("unit_price", "payment")))

CRAMERS_V_SQL = " UNION ALL ".join(
    f"""SELECT * FROM (WITH c AS (SELECT CAST({a} AS VARCHAR) AS x, CAST({b} AS VARCHAR) AS y FROM receipts
      WHERE {a} IS NOT NULL AND {b} IS NOT NULL),
    n AS (SELECT count(*) AS n FROM c),
    rx AS (SELECT x, count(*) AS r FROM c GROUP BY x), cy AS (SELECT y, count(*) AS k FROM c GROUP BY y),
    cells AS (SELECT rx.x, cy.y, rx.r, cy.k, (SELECT count(*) FROM c WHERE c.x = rx.x AND c.y = cy.y) AS o FROM rx, cy),
    lv AS (SELECT (SELECT count(*) FROM rx) AS rl, (SELECT count(*) FROM cy) AS kl),
    chi AS (SELECT sum((o - r * k / n) ^ 2 / (r * k / n)) AS plain,
      sum((abs(o - r * k / n) - least(0.5, abs(o - r * k / n))) ^ 2 / (r * k / n)) AS yates FROM cells, n)
    SELECT '{a}' AS a, '{b}' AS b, n.n AS n, CAST(lv.rl AS INT) AS r_levels, CAST(lv.kl AS INT) AS k_levels,
      CASE WHEN n.n > 0 AND least(lv.rl, lv.kl) > 1 THEN sqrt(chi.plain / n.n / (least(lv.rl, lv.kl) - 1)) END AS v_plain,
      CASE WHEN n.n > 0 AND least(lv.rl, lv.kl) > 1 THEN sqrt(CASE WHEN lv.rl = 2 AND lv.kl = 2 THEN chi.yates ELSE chi.plain END
        / n.n / (least(lv.rl, lv.kl) - 1)) END AS v_yates FROM n, lv, chi)"""
    for a, b in (("category", "payment"), ("is_rush", "returned")))

_REL_NUMS = ["unit_price", "discount", "quantity", "rating"]
_REL_CATS = ["payment", "category", "is_rush"]
_R = "CASE WHEN isnan(CAST({0} AS DOUBLE)) THEN NULL ELSE CAST({0} AS DOUBLE) END"
AMOUNT_RELATIONSHIPS_SQL = ("WITH s AS (" + " UNION ALL ".join(
    [f"""SELECT {i} AS idx, '{n}' AS column_name, 'pearson' AS measure,
      CASE WHEN regr_count(y, x) >= 2 AND regr_sxx(y, x) > 0 AND regr_syy(y, x) > 0
           THEN regr_sxy(y, x) / sqrt(regr_sxx(y, x) * regr_syy(y, x)) END AS score
      FROM (SELECT {_R.format('amount')} AS y, {_R.format(n)} AS x FROM receipts)""" for i, n in enumerate(_REL_NUMS)] +
    [f"""SELECT * FROM (WITH c AS (SELECT x, g FROM (SELECT {_R.format('amount')} AS x, CAST({n} AS VARCHAR) AS g
        FROM receipts) WHERE x IS NOT NULL AND g IS NOT NULL),
      t AS (SELECT count(*) AS n, avg(x) AS m, count(DISTINCT g) AS k FROM c),
      gs AS (SELECT count(*) AS cnt, avg(x) AS gm FROM c GROUP BY g),
      b AS (SELECT sum(cnt * (gm - t.m) ^ 2) AS ssb FROM gs, t), w AS (SELECT sum((x - t.m) ^ 2) AS sst FROM c, t)
      SELECT {len(_REL_NUMS) + i} AS idx, '{n}' AS column_name, 'eta_squared' AS measure,
        CASE WHEN t.n >= 2 AND t.k >= 2 AND w.sst > 0 THEN b.ssb / w.sst END AS score FROM t, b, w)"""
     for i, n in enumerate(_REL_CATS)]) + """)
SELECT CAST(row_number() OVER (ORDER BY abs(coalesce(score, 0)) DESC, idx) AS INT) AS rank, column_name,
  CASE WHEN score IS NULL THEN 'N/A' ELSE measure END AS measure, coalesce(score, 0.0) AS score,
  CASE WHEN score IS NULL THEN 'N/A'
       WHEN measure = 'pearson' THEN CASE WHEN abs(score) < 0.2 THEN 'Very Weak' WHEN abs(score) < 0.4 THEN 'Weak'
         WHEN abs(score) < 0.6 THEN 'Moderate' WHEN abs(score) < 0.8 THEN 'Strong' ELSE 'Very Strong' END
       ELSE CASE WHEN score < 0.01 THEN 'Negligible' WHEN score < 0.06 THEN 'Weak' WHEN score < 0.14 THEN 'Moderate'
         ELSE 'Strong' END END AS label
FROM s""")

_AM_COLS = ["amount", "unit_price", "discount", "rating", "payment", "category", "is_rush"]
_AM_NUMS = {"amount", "unit_price", "discount", "rating"}


def _pair_sql(a, b):
    if a == b:
        return f"SELECT '{a}' AS a, '{b}' AS b, 'self' AS measure, 1.0 AS value"
    if a in _AM_NUMS and b in _AM_NUMS:
        return (f"SELECT '{a}', '{b}', 'pearson', coalesce(CASE WHEN regr_count(y, x) >= 2 AND regr_sxx(y, x) > 0 AND "
                f"regr_syy(y, x) > 0 THEN regr_sxy(y, x) / sqrt(regr_sxx(y, x) * regr_syy(y, x)) END, 0.0) "
                f"FROM (SELECT {_R.format(a)} AS x, {_R.format(b)} AS y FROM receipts)")
    if a not in _AM_NUMS and b not in _AM_NUMS:
        return f"""SELECT * FROM (WITH c AS (SELECT CAST({a} AS VARCHAR) AS x, CAST({b} AS VARCHAR) AS y FROM receipts
        WHERE {a} IS NOT NULL AND {b} IS NOT NULL),
      n AS (SELECT count(*) AS n FROM c), rx AS (SELECT x, count(*) AS r FROM c GROUP BY x),
      cy AS (SELECT y, count(*) AS k FROM c GROUP BY y),
      cells AS (SELECT rx.r, cy.k, (SELECT count(*) FROM c WHERE c.x = rx.x AND c.y = cy.y) AS o FROM rx, cy),
      lv AS (SELECT (SELECT count(*) FROM rx) AS rl, (SELECT count(*) FROM cy) AS kl),
      chi AS (SELECT sum((o - r * k / n) ^ 2 / (r * k / n)) AS chi2 FROM cells, n)
      SELECT '{a}', '{b}', 'cramers_v', coalesce(CASE WHEN n.n > 0 AND least(lv.rl, lv.kl) > 1
        THEN sqrt(chi.chi2 / n.n / (least(lv.rl, lv.kl) - 1)) END, 0.0) FROM n, lv, chi)"""
    num, cat = (a, b) if a in _AM_NUMS else (b, a)
    return f"""SELECT * FROM (WITH c AS (SELECT x, g FROM (SELECT {_R.format(num)} AS x, CAST({cat} AS VARCHAR) AS g
        FROM receipts) WHERE x IS NOT NULL AND g IS NOT NULL),
      t AS (SELECT count(*) AS n, avg(x) AS m, count(DISTINCT g) AS k FROM c),
      gs AS (SELECT count(*) AS cnt, avg(x) AS gm FROM c GROUP BY g),
      b AS (SELECT sum(cnt * (gm - t.m) ^ 2) AS ssb FROM gs, t), w AS (SELECT sum((x - t.m) ^ 2) AS sst FROM c, t)
      SELECT '{a}', '{b}', 'eta', coalesce(CASE WHEN t.n >= 2 AND t.k >= 2 AND w.sst > 0 THEN sqrt(b.ssb / w.sst) END, 0.0)
      FROM t, b, w)"""


ASSOCIATION_MATRIX_SQL = " UNION ALL ".join(_pair_sql(a, b) for a in _AM_COLS for b in _AM_COLS)
