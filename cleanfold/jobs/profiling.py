"""Profiling and data-quality jobs."""

from __future__ import annotations

import logging
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cleanfold.operators import profile as pr
from cleanfold.operators import quality as qa
from cleanfold.operators.changes import drift
from cleanfold.operators.typed_report import detect_types, typed_report, with_types
from cleanfold.plans.report import column_details
from cleanfold.session import scratch_path, stored
from cleanfold.sources.delimited import null_missing_words
from cleanfold.sources.tables import read_table

KEY = ["row_id"]


def _receipts(spark, folder):
    return read_table(spark, folder, "receipts")


def receipts_column_profiles(spark: SparkSession, folder: str) -> DataFrame:
    return pr.column_profiles(_receipts(spark, folder), exclude=KEY)


def receipts_schema_details(spark: SparkSession, folder: str) -> DataFrame:
    return pr.schema_details(_receipts(spark, folder), exclude=KEY)


def receipts_overview(spark: SparkSession, folder: str) -> DataFrame:
    return pr.overview(_receipts(spark, folder), exclude=KEY)


def receipts_type_summary(spark: SparkSession, folder: str) -> DataFrame:
    return pr.type_summary(_receipts(spark, folder), exclude=KEY)


def receipts_numeric_stats(spark: SparkSession, folder: str) -> DataFrame:
    return pr.numeric_stats(_receipts(spark, folder), exclude=KEY)


def receipts_categorical_stats(spark: SparkSession, folder: str) -> DataFrame:
    return pr.categorical_stats(_receipts(spark, folder), exclude=KEY)


def receipts_datetime_stats(spark: SparkSession, folder: str) -> DataFrame:
    return pr.other_stats(_receipts(spark, folder), ["sold_at", "is_rush"])


def receipts_value_counts(spark: SparkSession, folder: str) -> DataFrame:
    return pr.value_counts(_receipts(spark, folder), "category", 20)


def receipts_distinct_values(spark: SparkSession, folder: str) -> DataFrame:
    return pr.distinct_values(_receipts(spark, folder), "unit_price", "desc", ">100")


def receipts_dataset_digest(spark: SparkSession, folder: str) -> DataFrame:
    return pr.dataset_digest(_receipts(spark, folder))


def receipts_feature_roles(spark: SparkSession, folder: str) -> DataFrame:
    return pr.feature_roles(_receipts(spark, folder), exclude=KEY)


def upload_approx_distinct(spark: SparkSession, folder: str) -> DataFrame:
    return pr.approx_distinct_profile(read_table(spark, folder, "pos_upload"))


def receipts_health_check(spark: SparkSession, folder: str) -> DataFrame:
    return qa.health_check(_receipts(spark, folder), exclude=KEY)


def receipts_column_health(spark: SparkSession, folder: str) -> DataFrame:
    return qa.column_health(_receipts(spark, folder), exclude=KEY)


def upload_file_report(spark: SparkSession, folder: str) -> DataFrame:
    """Direct profile of the uploaded file after type sniffing, stacked as (section, line, statistic,
    value as text): the numeric summary with population spread and discrete quartiles, the count of
    every text value, the top 15 of each column, and the Pearson matrix."""
    from cleanfold.plans.report import LINE_NAMES, as_rows
    from cleanfold.sources.delimited import import_cells
    typed = import_cells(read_table(spark, folder, "pos_upload"), key="line_no")
    parts = pr.file_report(typed.drop("line_no"))
    names = {"value_counts": LINE_NAMES | {"value"}}
    return reduce(DataFrame.unionByName, [as_rows(frame, section, names.get(section, LINE_NAMES))
                                          for section, frame in parts.items() if frame is not None])


def receipts_full_report(spark: SparkSession, folder: str) -> DataFrame:
    """All sections of the full report stacked as (section, line, statistic, value as text)."""
    from cleanfold.plans.report import full_report
    return full_report(_receipts(spark, folder), exclude=KEY)["long"]


def receipts_column_details(spark: SparkSession, folder: str) -> DataFrame:
    """Every column's statistics with its histogram or the frequency of each value."""
    return column_details(read_table(spark, folder, "receipts").drop("row_id"))


def receipts_drift(spark: SparkSession, folder: str) -> DataFrame:
    """How far the receipts of 2025 on have moved from earlier ones, column by column."""
    df = read_table(spark, folder, "receipts")
    return drift(df, F.col("sold_at") >= F.lit("2025-01-01").cast("timestamp_ntz"), exclude=["row_id", "sold_at"])


def deliveries_typed_report(spark: SparkSession, folder: str) -> DataFrame:
    """An upload put together from its delivered files, typed and profiled column by column.

    A line that was delivered again counts once.  The rows per number, the most frequent other values and the
    correlations are stored beside the returned table, each in a folder named for it, which is logged.
    """
    lines = read_table(spark, folder, "upload_deliveries").dropDuplicates(["line_no"]).drop("line_no", "file_id")
    cells = stored(null_missing_words(lines), "upload_cells")
    report = typed_report(with_types(cells, detect_types(cells, cells.columns)))
    root = scratch_path(spark, "reports", "typed_upload")
    for name, frame in report.items():
        frame.write.parquet(f"{root}/{name}")
    logging.getLogger(__name__).info("report stored in %s", root)
    return spark.read.parquet(f"{root}/columns")



# Equivalent standard SQL stating what the jobs above return.
CATEGORY_TOP20_SQL = """SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, category) AS INT) AS rank, category AS value,
  count(*) AS count FROM receipts WHERE category IS NOT NULL GROUP BY category ORDER BY 1 LIMIT 20"""

UNIT_PRICES_ABOVE_100_SQL = """WITH d AS (SELECT DISTINCT unit_price AS value FROM receipts
  WHERE unit_price IS NOT NULL AND NOT isnan(unit_price) AND unit_price > 100)
SELECT * FROM (SELECT CAST(row_number() OVER (ORDER BY value DESC) AS INT) AS rank, value FROM d) WHERE rank <= 1000"""

_RECEIPT_COLS = [("receipt_no", "VARCHAR"), ("store_id", "INTEGER"), ("customer_id", "INTEGER"), ("sold_at", "DATETIME"),
                 ("quantity", "INTEGER"), ("unit_price", "FLOAT"), ("discount", "FLOAT"), ("tax", "FLOAT"),
                 ("amount", "FLOAT"), ("payment", "VARCHAR"), ("category", "VARCHAR"), ("product_name", "VARCHAR"),
                 ("is_rush", "BOOLEAN"), ("channel", "VARCHAR"), ("note", "VARCHAR"), ("rating", "INTEGER"),
                 ("returned", "INTEGER")]
_FLOATS = {"unit_price", "discount", "tax", "amount"}


def _null(n):
    return f"({n} IS NULL OR isnan({n}))" if n in _FLOATS else f"{n} IS NULL"


COLUMN_PROFILES_SQL = " UNION ALL ".join(
    f"SELECT CAST({i + 1} AS INT) AS position, '{n}' AS name, '{t}' AS dtype, "
    f"CASE WHEN count(*) = 0 THEN 0.0 ELSE 100.0 * count(*) FILTER (WHERE {_null(n)}) / count(*) END AS missing_pct "
    f"FROM receipts" for i, (n, t) in enumerate(_RECEIPT_COLS))

_NUMS = ["store_id", "customer_id", "quantity", "unit_price", "discount", "tax", "amount", "rating", "returned"]
NUMERIC_STATS_SQL = " UNION ALL ".join(
    f"SELECT '{n}' AS column_name, count(x) AS count, avg(x) AS mean, stddev_samp(x) AS std, var_samp(x) AS variance, "
    f"min(x) AS min, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median, quantile_cont(x, 0.75) AS q3, "
    f"max(x) AS max, sum(x) AS sum, CASE WHEN stddev_pop(x) > 0 THEN skewness(x) END AS skewness, "
    f"CASE WHEN stddev_pop(x) > 0 THEN kurtosis(x) END AS kurtosis, count(*) FILTER (WHERE x = 0) AS zeros, "
    f"100.0 * count(*) FILTER (WHERE x = 0) / nullif(count(x), 0) AS zeros_pct, count(DISTINCT x) AS distinct_count, "
    f"max(x) - min(x) AS range, quantile_cont(x, 0.75) - quantile_cont(x, 0.25) AS iqr, "
    f"CASE WHEN avg(x) = 0 THEN 0.0 ELSE stddev_samp(x) / avg(x) END AS cv "
    f"FROM (SELECT CAST(CASE WHEN isnan(CAST({n} AS DOUBLE)) THEN NULL ELSE {n} END AS DOUBLE) AS x FROM receipts)"
    for n in _NUMS)

_TEXTS = ["receipt_no", "payment", "category", "product_name", "channel", "note"]
CATEGORICAL_STATS_SQL = " UNION ALL ".join(
    f"SELECT '{n}' AS column_name, count({n}) AS count, count(DISTINCT {n}) AS distinct_count, "
    f"(SELECT {n} FROM receipts WHERE {n} IS NOT NULL GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1) AS mode, "
    f"(SELECT count(*) FROM receipts WHERE {n} IS NOT NULL GROUP BY {n} ORDER BY count(*) DESC, {n} LIMIT 1) AS mode_freq, "
    f"CAST(min(length({n})) AS INT) AS len_min, CAST(max(length({n})) AS INT) AS len_max, avg(length({n})) AS len_mean, "
    f"stddev_samp(length({n})) AS len_std FROM receipts" for n in _TEXTS)

FEATURE_ROLES_SQL = " UNION ALL ".join(
    f"SELECT '{n}' AS column_name, count(DISTINCT CASE WHEN {'isnan(' + n + ')' if n in _FLOATS else 'false'} THEN NULL ELSE {n} END) AS distinct_count, "
    f"CASE WHEN {str(t in ('INTEGER', 'FLOAT')).lower()} AND count(DISTINCT {n}) >= 100 THEN 'numeric' ELSE 'categorical' END AS role "
    f"FROM receipts" for n, t in _RECEIPT_COLS)

TYPE_COUNTS_SQL = """SELECT 'Numeric' AS class, 9 AS columns UNION ALL SELECT 'Categorical', 6
UNION ALL SELECT 'Temporal', 1 UNION ALL SELECT 'Other', 1"""

SOLD_AT_AND_RUSH_STATS_SQL = """WITH t AS (SELECT epoch_us(sold_at) AS us FROM receipts WHERE sold_at IS NOT NULL),
s AS (SELECT count(*) AS n, CAST(floor(sum(CAST(us AS HUGEINT)) / count(*)) AS BIGINT) AS mean_us,
  stddev_samp(us) / 1e6 AS sd, min(us) AS lo, CAST(floor(quantile_cont(us, 0.25)) AS BIGINT) AS q1,
  CAST(floor(quantile_cont(us, 0.5)) AS BIGINT) AS q2, CAST(floor(quantile_cont(us, 0.75)) AS BIGINT) AS q3,
  max(us) AS hi FROM t),
b AS (SELECT count(is_rush) AS n, count(DISTINCT is_rush) AS d,
  (SELECT CASE WHEN is_rush THEN 'true' ELSE 'false' END FROM receipts WHERE is_rush IS NOT NULL
     GROUP BY is_rush ORDER BY count(*) DESC, is_rush LIMIT 1) AS top,
  (SELECT count(*) FROM receipts WHERE is_rush IS NOT NULL GROUP BY is_rush ORDER BY count(*) DESC, is_rush LIMIT 1) AS freq
  FROM receipts)
SELECT 'sold_at' AS column_name, n AS count, make_timestamp(mean_us) AS mean, sd AS std_seconds, make_timestamp(lo) AS min,
  make_timestamp(q1) AS q1, make_timestamp(q2) AS median, make_timestamp(q3) AS q3, make_timestamp(hi) AS max,
  CAST(NULL AS BIGINT) AS distinct_count, CAST(NULL AS VARCHAR) AS top, CAST(NULL AS BIGINT) AS freq FROM s
UNION ALL SELECT 'is_rush', n, NULL, NULL, NULL, NULL, NULL, NULL, NULL, d, top, freq FROM b"""

SCHEMA_DETAILS_SQL = " UNION ALL ".join(
    f"SELECT '{n}' AS column_name, '{t}' AS data_type, count(*) FILTER (WHERE {_null(n)}) > 0 AS nullable, "
    f"count(*) FILTER (WHERE {_null(n)}) = 0 AND count(DISTINCT {n}) = count(*) AS is_unique FROM receipts"
    for n, t in [("receipt_no", "string"), ("store_id", "bigint"), ("customer_id", "bigint"), ("sold_at", "timestamp_ntz"),
                 ("quantity", "bigint"), ("unit_price", "double"), ("discount", "double"), ("tax", "double"),
                 ("amount", "double"), ("payment", "string"), ("category", "string"), ("product_name", "string"),
                 ("is_rush", "boolean"), ("channel", "string"), ("note", "string"), ("rating", "int"),
                 ("returned", "int")])

_HC_COLS = [n for n, _ in _RECEIPT_COLS]
_HC_NUMS = ["store_id", "customer_id", "quantity", "unit_price", "discount", "tax", "amount", "rating", "returned"]
_HC_TEXT = ["receipt_no", "payment", "category", "product_name", "channel", "note"]


def _hc_val(n):
    return f"CASE WHEN isnan(CAST({n} AS DOUBLE)) THEN NULL ELSE CAST({n} AS DOUBLE) END" if n in _HC_NUMS else n


def _nearest(n, q):
    v = _hc_val(n)
    return (f"(SELECT v FROM (SELECT {v} AS v FROM receipts) WHERE v IS NOT NULL ORDER BY v LIMIT 1 OFFSET "
            f"(SELECT CAST(floor((count({v}) - 1) * {q} + 0.5) AS BIGINT) FROM receipts))")


def _failing(flags):
    return "list_filter([" + ", ".join(f"CASE WHEN {cond} THEN '{n}' END" for n, cond in flags) + \
        "], lambda x: x IS NOT NULL)"


_CHECKS = {
    "missing_values": _failing([(n, f"count(*) FILTER (WHERE {_hc_val(n)} IS NULL) > 0") for n in _HC_COLS]),
    "zero_variance": _failing([(n, f"count(DISTINCT {_hc_val(n)}) <= 1") for n in _HC_COLS]),
    "global_outliers": _failing([(n, f"({_nearest(n, 0.75)} - {_nearest(n, 0.25)} > 0 AND "
                                     f"(min({_hc_val(n)}) < {_nearest(n, 0.25)} - 1.5 * ({_nearest(n, 0.75)} - {_nearest(n, 0.25)}) OR "
                                     f"max({_hc_val(n)}) > {_nearest(n, 0.75)} + 1.5 * ({_nearest(n, 0.75)} - {_nearest(n, 0.25)})))")
                                 for n in _HC_NUMS]),
    "unwanted_chars": _failing([(n, f"coalesce(bool_or(regexp_matches({n}, '[^A-Za-z0-9\\s.,!?''\"$%&()\\-]')), false)")
                                for n in _HC_TEXT]),
    "negative_values": _failing([(n, f"min({_hc_val(n)}) < 0") for n in _HC_NUMS]),
    "whitespace": _failing([(n, f"coalesce(bool_or({n} <> regexp_replace({n}, '^\\s+|\\s+$', '', 'g')), false)")
                            for n in _HC_TEXT]),
    "high_cardinality": _failing([(n, f"count(DISTINCT {n}) / count(*) > 0.5") for n in _HC_TEXT]),
    "mixed_types": _failing([(n, f"count(*) FILTER (WHERE regexp_matches({n}, '^\\s*[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?\\s*$')) "
                                 f"BETWEEN 1 AND count({n}) - 1") for n in _HC_TEXT]),
    "skewed_distributions": _failing([(n, f"stddev_pop({_hc_val(n)}) > 0 AND abs(skewness({_hc_val(n)}) * "
                                          f"(count({_hc_val(n)}) - 2) / sqrt(count({_hc_val(n)}) * (count({_hc_val(n)}) - 1))) > 1")
                                      for n in _HC_NUMS]),
}
HEALTH_CHECKS_SQL = ("WITH f AS (SELECT " + ", ".join(f"{expr} AS {name}" for name, expr in _CHECKS.items()) +
                     " FROM receipts), d AS (SELECT count(*) AS k FROM (SELECT " + ", ".join(_hc_val(n) + f" AS {n}" for n in _HC_COLS) +
                     ", count(*) AS c FROM receipts GROUP BY ALL) WHERE c > 1)\n" +
                     " UNION ALL ".join(
                         [f"SELECT '{name}' AS check_name, len({name}) = 0 AS passed, {name} AS columns FROM f"
                          for name in ("missing_values",)] +
                         ["SELECT 'duplicate_rows', k = 0, CAST([] AS VARCHAR[]) FROM d"] +
                         [f"SELECT '{name}', len({name}) = 0, {name} FROM f" for name in list(_CHECKS)[1:]]))

_TYPE_NAMES = dict(zip([n for n, _ in _RECEIPT_COLS],
                       ["string", "bigint", "bigint", "timestamp_ntz", "bigint", "double", "double", "double", "double",
                        "string", "string", "string", "boolean", "string", "string", "int", "int"]))


def _card_sql(n):
    v = _hc_val(n)
    miss = f"count(*) FILTER (WHERE {v} IS NULL)"
    common = f"SELECT '{n}' AS column_name, '{_TYPE_NAMES[n]}' AS data_type, {miss} AS missing_count, " \
             f"CASE WHEN count(*) = 0 THEN 0.0 ELSE 100.0 * {miss} / count(*) END AS missing_pct, "
    if n in _HC_NUMS:
        q1, q3 = _nearest(n, 0.25), _nearest(n, 0.75)
        out = (f"CASE WHEN {q3} - {q1} > 0 THEN count(*) FILTER (WHERE {v} < {q1} - 1.5 * ({q3} - {q1}) "
               f"OR {v} > {q3} + 1.5 * ({q3} - {q1})) ELSE 0 END")
        skew = (f"CASE WHEN count({v}) >= 2 AND stddev_pop({v}) > 0 THEN CASE WHEN count({v}) > 2 THEN "
                f"skewness({v}) * (count({v}) - 2) / sqrt(count({v}) * (count({v}) - 1)) ELSE 0.0 END END")
        rest = f"{out} AS outlier_count, {skew} AS skewness, CAST(NULL AS BIGINT) AS padded_count, " \
               f"CAST(NULL AS BIGINT) AS cardinality, CAST(NULL AS BIGINT) AS zone_count"
        flag = f"({miss} > 0 OR {out} > 0 OR coalesce(abs({skew}) > 1, false))"
    elif n in _HC_TEXT:
        pad = f"count(*) FILTER (WHERE {n} <> regexp_replace({n}, '^\\s+|\\s+$', '', 'g'))"
        rest = f"CAST(NULL AS BIGINT) AS outlier_count, CAST(NULL AS DOUBLE) AS skewness, {pad} AS padded_count, " \
               f"count(DISTINCT {n}) + CASE WHEN {miss} > 0 THEN 1 ELSE 0 END AS cardinality, CAST(NULL AS BIGINT) AS zone_count"
        flag = f"({miss} > 0 OR {pad} > 0)"
    else:
        zone = "CAST(0 AS BIGINT)" if _TYPE_NAMES[n] == "timestamp_ntz" else "CAST(NULL AS BIGINT)"
        rest = f"CAST(NULL AS BIGINT) AS outlier_count, CAST(NULL AS DOUBLE) AS skewness, CAST(NULL AS BIGINT) AS padded_count, " \
               f"CAST(NULL AS BIGINT) AS cardinality, {zone} AS zone_count"
        flag = f"({miss} > 0)"
    return common + rest + f", {flag} AS flagged FROM receipts"


COLUMN_HEALTH_SQL = " UNION ALL ".join(_card_sql(n) for n in _HC_COLS)

_DG_COLS = [("row_id", "bigint")] + [(n, _TYPE_NAMES[n]) for n, _ in _RECEIPT_COLS]


def _digest_row(n, t):
    num = t in ("bigint", "int", "double")
    v = f"CASE WHEN isnan(CAST({n} AS DOUBLE)) THEN NULL ELSE CAST({n} AS DOUBLE) END" if num else n
    kind = "NUMERIC" if num else ("DATETIME" if t == "timestamp_ntz" else "VARCHAR")
    miss = f"count(*) FILTER (WHERE {v} IS NULL)"
    head = (f"SELECT '{n}' AS column_name, '{kind}' AS kind, count(*) AS rows, 18 AS cols, {miss} AS missing, "
            f"CASE WHEN count(*) = 0 THEN 0.0 ELSE 100.0 * {miss} / count(*) END AS missing_pct, ")
    if num:
        body = (f"avg({v}) AS mean, median({v}) AS median, stddev_samp({v}) AS std, min({v}) AS min, max({v}) AS max, "
                "CAST(NULL AS BIGINT) AS cardinality, CAST(NULL AS VARCHAR[]) AS top5")
    elif kind == "VARCHAR":
        top = (f"(SELECT list(v ORDER BY c DESC, v) FROM (SELECT CAST({n} AS VARCHAR) AS v, count(*) AS c FROM receipts "
               f"WHERE {n} IS NOT NULL GROUP BY 1 ORDER BY c DESC, v LIMIT 5))")
        body = ("CAST(NULL AS DOUBLE) AS mean, CAST(NULL AS DOUBLE) AS median, CAST(NULL AS DOUBLE) AS std, "
                f"CAST(NULL AS DOUBLE) AS min, CAST(NULL AS DOUBLE) AS max, count(DISTINCT {n}) AS cardinality, "
                f"coalesce({top}, CAST([] AS VARCHAR[])) AS top5")
    else:
        body = ("CAST(NULL AS DOUBLE) AS mean, CAST(NULL AS DOUBLE) AS median, CAST(NULL AS DOUBLE) AS std, "
                "CAST(NULL AS DOUBLE) AS min, CAST(NULL AS DOUBLE) AS max, CAST(NULL AS BIGINT) AS cardinality, "
                "CAST(NULL AS VARCHAR[]) AS top5")
    return head + body + " FROM receipts"


DIGEST_SQL = " UNION ALL ".join(_digest_row(n, t) for n, t in _DG_COLS)

_UP_COLS = ["invoice_no", "store_code", "customer_ref", "order_date", "product_name", "category", "quantity",
            "unit_price", "sale_price", "tax", "is_rush", "notes", "source_system"]
_UP_MISSING = "'', '#N/A', '#NA', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', '-NaN', 'nan', '-nan', 'None', 'n/a', 'null'"
UPLOAD_FILE_REPORT_SQL = ("WITH cells AS (" + " UNION ALL ".join(
    f"SELECT '{n}' AS column_name, {n} AS value FROM pos_upload WHERE {n} IS NOT NULL AND {n} NOT IN ({_UP_MISSING})"
    for n in _UP_COLS) + """),
c AS (SELECT column_name, value, count(*) AS count FROM cells GROUP BY ALL),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY column_name ORDER BY count DESC, value) AS INT) AS rank FROM c)
SELECT 'value_counts' AS section, column_name || ' / ' || value AS line, 'count' AS statistic, CAST(count AS VARCHAR) AS value FROM c
UNION ALL SELECT 'top_values', column_name || ' / ' || rank, 'value', value FROM r WHERE rank <= 15
UNION ALL SELECT 'top_values', column_name || ' / ' || rank, 'count', CAST(count AS VARCHAR) FROM r WHERE rank <= 15""")

_DELIVERED_AS = {"order_no": "string", "ordered_on": "date", "paid_at": "timestamp", "store_code": "string", "product_name": "string",
                 "quantity": "bigint", "unit_price": "double", "is_gift": "boolean", "comment": "string"}


def _typed_column_sql(name: str, kind: str) -> str:
    number, time = kind in ("bigint", "double"), kind in ("date", "timestamp")
    stats = ["avg(v)", "stddev_pop(v)", "min(v)", "quantile_disc(v, 0.25)", "median(v)", "quantile_disc(v, 0.75)", "max(v)"]
    parts = [f"CAST({e if number else 'NULL'} AS DOUBLE) AS {a}" for e, a in zip(stats, ("mean", "std", "min", "q1", "median", "q3", "max"))]
    parts += [f"CAST({e if time else 'NULL'} AS TIMESTAMP) AS {a}" for e, a in (("min(v)", "earliest"), ("max(v)", "latest"))]
    return (f"SELECT '{name}' AS column_name, '{kind}' AS data_type, count(*) AS cells, count(*) - count(v) AS missing, "
            f"count(DISTINCT v) AS distinct_values, {', '.join(parts)} FROM (SELECT DISTINCT line_no, "
            f"CAST(CASE WHEN {name} NOT IN ('', '#N/A', '#NA', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', '-NaN', 'nan', '-nan', 'None', 'n/a', 'null') "
            f"THEN {name} END AS {kind}) AS v FROM upload_deliveries)")


# The types are those that the stored deliveries turn out to have.
TYPED_DELIVERIES_SQL = " UNION ALL ".join(_typed_column_sql(n, kind) for n, kind in _DELIVERED_AS.items())
