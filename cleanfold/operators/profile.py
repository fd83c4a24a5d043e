"""Profiles: per-column statistics, schema facts, overview and digests.

Each profile is a few aggregate jobs whose results are one small row per
column; those rows are returned as a typed DataFrame.  Statistics of many
columns share jobs: moments in one ``agg``, exact quartiles in one
selection, and value frequencies in one unpivoted ``groupBy``.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cleanfold.functions.columns import (FLOAT_TYPES, INTEGRAL_TYPES, c, columns_of, dtype_of,
                                         from_micros, kind_of, to_micros)
from cleanfold.functions.frequencies import top_k_per_group, value_counts_many
from cleanfold.functions.quantiles import discrete_quantiles, linear_quantiles
from cleanfold.functions.stats import (bias_adjusted_kurtosis, bias_adjusted_skew, moments,
                                       null_counts, numeric_value, value_of)


def _frame(df: DataFrame, rows: list, schema: str) -> DataFrame:
    return df.sparkSession.createDataFrame(rows, schema)


def display_type(dt: T.DataType) -> str:
    if isinstance(dt, INTEGRAL_TYPES):
        return "INTEGER"
    if isinstance(dt, (T.FloatType, T.DoubleType, T.DecimalType)):
        return "FLOAT"
    if isinstance(dt, T.StringType):
        return "VARCHAR"
    if isinstance(dt, T.BooleanType):
        return "BOOLEAN"
    if isinstance(dt, (T.TimestampType, T.TimestampNTZType)):
        return "DATETIME"
    if isinstance(dt, T.DateType):
        return "DATE"
    return dt.simpleString().upper()


def column_profiles(df: DataFrame, exclude=()) -> DataFrame:
    """Position, display type and missing percentage of every column."""
    cols = [n for n in df.columns if n not in set(exclude)]
    rows, nulls = null_counts(df, cols)
    out = [(i + 1, n, display_type(dtype_of(df, n)), 100.0 * nulls[n] / rows if rows else 0.0)
           for i, n in enumerate(cols)]
    return _frame(df, out, "position int, name string, dtype string, missing_pct double")


def distinct_counts(df: DataFrame, cols: list[str]) -> dict:
    """Exact distinct non-null values per column, all columns in one shuffle."""
    if not cols:
        return {}
    freq, _ = value_counts_many(df, cols)
    got = {r["i"]: (r["d"], r["m"]) for r in
           freq.groupBy("i").agg(F.count(F.lit(1)).alias("d"), F.max("cnt").alias("m")).collect()}
    return {n: got.get(i, (0, 0)) for i, n in enumerate(cols)}


def schema_details(df: DataFrame, exclude=()) -> DataFrame:
    """Type, whether a null occurs, and whether every value is distinct and non-null."""
    cols = [n for n in df.columns if n not in set(exclude)]
    rows, nulls = null_counts(df, cols)
    dist = distinct_counts(df, cols)
    out = [(n, dtype_of(df, n).simpleString(), nulls[n] > 0,
            nulls[n] == 0 and dist[n][1] <= 1) for n in cols]
    return _frame(df, out, "column_name string, data_type string, nullable boolean, is_unique boolean")


_WIDTHS = {T.BooleanType: 1, T.ByteType: 1, T.ShortType: 2, T.IntegerType: 4, T.FloatType: 4,
           T.DateType: 4}


def overview(df: DataFrame, exclude=()) -> DataFrame:
    """Rows, columns, missing cells, surplus duplicate rows and an estimated byte size."""
    cols = [n for n in df.columns if n not in set(exclude)]
    size = F.lit(0)
    for n in cols:
        dt = dtype_of(df, n)
        if isinstance(dt, (T.StringType, T.BinaryType)):
            size = size + F.coalesce(F.octet_length(c(n)), F.lit(0))
        else:
            size = size + F.lit(_WIDTHS.get(type(dt), 8))
    aggs = [F.count(F.lit(1)).alias("rows"), F.sum(size).alias("size")]
    for i, n in enumerate(cols):
        aggs.append(F.count_if(value_of(df, n).isNull()).alias(f"z{i}"))
    row = df.agg(*aggs).first()
    rows = row["rows"]
    missing = sum(row[f"z{i}"] for i in range(len(cols)))
    clean = df.select(*[value_of(df, n).alias(n) if isinstance(dtype_of(df, n), FLOAT_TYPES) else c(n)
                        for n in cols])
    distinct_rows = clean.groupBy(*[c(n) for n in cols]).agg(F.lit(1)).count() if cols else min(rows, 1)
    cells = rows * len(cols)
    out = [(rows, len(cols), missing, 100.0 * missing / cells if cells else 0.0,
            rows - distinct_rows, int(row["size"] or 0))]
    return _frame(df, out, "rows bigint, columns int, missing_cells bigint, missing_pct double, "
                           "duplicate_rows bigint, size_bytes bigint")


def type_class(dt: T.DataType) -> str:
    if isinstance(dt, (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType,
                       T.DoubleType, T.DecimalType)):
        return "Numeric"
    if isinstance(dt, (T.DateType, T.TimestampType, T.TimestampNTZType)):
        return "Temporal"
    if isinstance(dt, T.StringType):
        return "Categorical"
    return "Other"


def type_summary(df: DataFrame, exclude=()) -> DataFrame:
    """Number of columns per broad class; all four classes always present."""
    counts = {"Numeric": 0, "Categorical": 0, "Temporal": 0, "Other": 0}
    for f in df.schema.fields:
        if f.name not in set(exclude):
            counts[type_class(f.dataType)] += 1
    return _frame(df, list(counts.items()), "class string, columns int")


def numeric_stats(df: DataFrame, columns: list[str] | None = None, exclude=()) -> DataFrame:
    """Count, mean, spread, quartiles, extremes, sum, bias-adjusted skewness and
    kurtosis, zeros, distinct values, range, IQR and coefficient of variation."""
    cols = columns if columns is not None else columns_of(df, "numeric", exclude)
    m = moments(df, cols)
    extra = df.agg(*[F.count_if(numeric_value(df, n) == 0).alias(f"z{i}") for i, n in enumerate(cols)]).first() \
        if cols else None
    qs = linear_quantiles(df, {n: numeric_value(df, n) for n in cols}, [0.25, 0.5, 0.75],
                          counts={n: m[n]["n"] for n in cols}) if cols else {}
    dist = distinct_counts(df.select(*[numeric_value(df, n).alias(n) for n in cols]), cols) if cols else {}
    out = []
    for i, n in enumerate(cols):
        s = m[n]
        cnt = s["n"] or 0
        zeros = extra[f"z{i}"]
        if cnt == 0:
            out.append((n, 0, None, None, None, None, None, None, None, None, None, None, None,
                        zeros, None, 0, None, None, None))
            continue
        q1, med, q3 = qs[n]
        var = None if s["sds"] is None else s["sds"] ** 2
        mean = s["mean"]
        cv = None if s["sds"] is None else (0.0 if mean == 0 else s["sds"] / mean)
        out.append((n, cnt, mean, s["sds"], var, float(s["min"]), q1, med, q3, float(s["max"]),
                    float(s["sum"]), bias_adjusted_skew(s["g1"], cnt), bias_adjusted_kurtosis(s["g2"], cnt),
                    zeros, 100.0 * zeros / cnt, dist[n][0], float(s["max"]) - float(s["min"]), q3 - q1, cv))
    return _frame(df, out, "column_name string, count bigint, mean double, std double, variance double, "
                           "min double, q1 double, median double, q3 double, max double, sum double, "
                           "skewness double, kurtosis double, zeros bigint, zeros_pct double, "
                           "distinct_count bigint, range double, iqr double, cv double")


def categorical_stats(df: DataFrame, columns: list[str] | None = None, exclude=()) -> DataFrame:
    """Count, distinct values, mode and its frequency, and value-length statistics."""
    cols = columns if columns is not None else columns_of(df, "text", exclude)
    if not cols:
        return _frame(df, [], "column_name string, count bigint, distinct_count bigint, mode string, "
                              "mode_freq bigint, len_min int, len_max int, len_mean double, len_std double")
    aggs = []
    for i, n in enumerate(cols):
        ln = F.char_length(c(n))
        aggs += [F.count(c(n)).alias(f"n{i}"), F.min(ln).alias(f"lmin{i}"), F.max(ln).alias(f"lmax{i}"),
                 F.avg(ln).alias(f"lavg{i}"), F.stddev_samp(ln).alias(f"lsd{i}")]
    row = df.agg(*aggs).first()
    freq, slots = value_counts_many(df, cols)
    sn = slots[cols[0]]
    best = {r["i"]: r for r in freq.groupBy("i").agg(
        F.count(F.lit(1)).alias("d"),
        F.min(F.struct((-F.col("cnt")).alias("neg"), F.col(sn).alias("v"))).alias("b")).collect()}
    out = []
    for i, n in enumerate(cols):
        cnt = row[f"n{i}"]
        b = best.get(i)
        out.append((n, cnt, b["d"] if b else 0, b["b"]["v"] if b else None, -b["b"]["neg"] if b else None,
                    row[f"lmin{i}"], row[f"lmax{i}"], row[f"lavg{i}"], row[f"lsd{i}"]))
    return _frame(df, out, "column_name string, count bigint, distinct_count bigint, mode string, "
                           "mode_freq bigint, len_min int, len_max int, len_mean double, len_std double")


def other_stats(df: DataFrame, columns: list[str]) -> DataFrame:
    """Datetime columns: count, mean, sample sd in seconds, min, linear quartiles, max
    (microseconds, rounded down).  Other columns: count, distinct values, top value
    (as text) and its frequency."""
    times = [n for n in columns if kind_of(dtype_of(df, n)) == "datetime"]
    others = [n for n in columns if n not in times]
    rows = []
    if times:
        aggs = []
        for i, n in enumerate(times):
            v = to_micros(n)
            aggs += [F.count(v).alias(f"n{i}"), F.avg(v.cast("double")).alias(f"m{i}"),
                     F.stddev_samp(v.cast("double")).alias(f"s{i}"), F.min(v).alias(f"lo{i}"),
                     F.max(v).alias(f"hi{i}"), F.sum(v.cast("decimal(38,0)")).alias(f"sum{i}")]
        r = df.agg(*aggs).first()
        qs = linear_quantiles(df, {n: to_micros(n) for n in times}, [0.25, 0.5, 0.75],
                              counts={n: r[f"n{i}"] for i, n in enumerate(times)})
        for i, n in enumerate(times):
            cnt = r[f"n{i}"]
            if not cnt:
                rows.append((n, 0, None, None, None, None, None, None, None, None, None, None))
                continue
            mean = int(math.floor(r[f"sum{i}"] / cnt)) if r[f"sum{i}"] is not None else None
            q = [int(math.floor(x)) for x in qs[n]]
            sd = r[f"s{i}"] / 1e6 if r[f"s{i}"] is not None else None
            rows.append((n, cnt, mean, sd, r[f"lo{i}"], q[0], q[1], q[2], r[f"hi{i}"], None, None, None))
    if others:
        freq, slots = value_counts_many(df, others, as_text=True)
        got = {x["i"]: x for x in freq.groupBy("i").agg(
            F.sum("cnt").alias("n"), F.count(F.lit(1)).alias("d"),
            F.min(F.struct((-F.col("cnt")).alias("neg"), F.col("s_string").alias("v"))).alias("b")).collect()}
        for i, n in enumerate(others):
            g = got.get(i)
            rows.append((n, g["n"] if g else 0, None, None, None, None, None, None, None,
                         g["d"] if g else 0, g["b"]["v"] if g else None, -g["b"]["neg"] if g else None))
    schema = ("column_name string, count bigint, mean_us bigint, std_seconds double, min_us bigint, "
              "q1_us bigint, median_us bigint, q3_us bigint, max_us bigint, distinct_count bigint, "
              "top string, freq bigint")
    frame = _frame(df, rows, schema)
    return frame.select("column_name", "count",
                        *[from_micros(F.col(f"{k}_us")).alias(k) if k != "std_seconds" else F.col(k)
                          for k in ("mean", "std_seconds", "min", "q1", "median", "q3", "max")],
                        "distinct_count", "top", "freq")


def value_counts(df: DataFrame, column: str, k: int | None = 20) -> DataFrame:
    """Frequencies of the non-null values, most frequent first (ties by value), top ``k``."""
    v = value_of(df, column) if isinstance(dtype_of(df, column), FLOAT_TYPES) else c(column)
    counts = df.where(v.isNotNull()).groupBy(v.alias("value")).agg(F.count(F.lit(1)).alias("count"))
    ordered = counts.orderBy(F.col("count").desc(), F.col("value").asc())
    top = ordered.limit(k) if k else ordered
    rows = top.collect()
    return _frame(df, [(i + 1, r["value"], r["count"]) for i, r in enumerate(rows)],
                  T.StructType([T.StructField("rank", T.IntegerType()),
                                T.StructField("value", dtype_of(df, column)),
                                T.StructField("count", T.LongType())]))


def top_values_many(df: DataFrame, columns: list[str], k: int = 15) -> DataFrame:
    """The ``k`` most frequent values of several columns (as text; ties by value),
    from one shuffle and a two-stage top-k that never ranks a column in one task."""
    if not columns:
        return _frame(df, [], "column_name string, rank int, value string, count bigint")
    freq, _ = value_counts_many(df, columns, as_text=True)
    top = top_k_per_group(freq, ["i"], [F.col("cnt").desc(), F.col("s_string").asc()], k,
                          spread_by=F.col("s_string"))
    names = F.element_at(F.array(*[F.lit(n) for n in columns]), F.col("i") + 1)
    return top.select(names.alias("column_name"), F.col("_rank").cast("int").alias("rank"),
                      F.col("s_string").alias("value"), F.col("cnt").alias("count"))


def parse_range_filter(text: str):
    """``>a``, ``<a`` or ``a-b`` (inclusive) as (op, a, b); None when it does not parse."""
    t = (text or "").strip()
    try:
        if t.startswith(">"):
            return (">", float(t[1:]), None)
        if t.startswith("<"):
            return ("<", float(t[1:]), None)
        if "-" in t[1:]:
            k = t.index("-", 1)
            return ("between", float(t[:k]), float(t[k + 1:]))
    except ValueError:
        return None
    return None


def distinct_values(df: DataFrame, column: str, sort: str = "desc", filter_text: str = "",
                    limit: int = 1000, report: dict | None = None) -> DataFrame:
    """Up to ``limit`` sorted distinct non-null values, optionally range-filtered."""
    v = value_of(df, column) if isinstance(dtype_of(df, column), FLOAT_TYPES) else c(column)
    d = df.select(v.alias("value")).where(F.col("value").isNotNull())
    f = parse_range_filter(filter_text) if kind_of(dtype_of(df, column)) == "numeric" else None
    if f:
        op, a, b = f
        d = d.where(F.col("value") > a if op == ">" else F.col("value") < a if op == "<"
                    else F.col("value").between(a, b))
    d = d.distinct()
    if report is not None:
        report["matching"] = d.count()
    ordered = d.orderBy(F.col("value").desc() if sort == "desc" else F.col("value").asc()).limit(limit)
    rows = ordered.collect()
    return _frame(df, [(i + 1, r["value"]) for i, r in enumerate(rows)],
                  T.StructType([T.StructField("rank", T.IntegerType()),
                                T.StructField("value", dtype_of(df, column))]))


def feature_roles(df: DataFrame, exclude=(), numeric_cutoff: int = 100) -> DataFrame:
    """``numeric`` for a numeric column with at least 100 distinct values, else ``categorical``."""
    cols = [n for n in df.columns if n not in set(exclude)]
    clean = df.select(*[value_of(df, n).alias(n) if isinstance(dtype_of(df, n), FLOAT_TYPES) else c(n)
                        for n in cols])
    dist = distinct_counts(clean, cols)
    out = [(n, dist[n][0], "numeric" if kind_of(dtype_of(df, n)) == "numeric" and dist[n][0] >= numeric_cutoff
            else "categorical") for n in cols]
    return _frame(df, out, "column_name string, distinct_count bigint, role string")


def approx_distinct_profile(df: DataFrame, rsd: float = 0.01, exclude=()) -> DataFrame:
    """Exact rows and nulls, and a HyperLogLog estimate of distinct non-null values per column."""
    cols = [n for n in df.columns if n not in set(exclude)]
    aggs = [F.count(F.lit(1)).alias("rows")]
    for i, n in enumerate(cols):
        aggs += [F.count_if(c(n).isNull()).alias(f"z{i}"), F.approx_count_distinct(c(n), rsd).alias(f"d{i}")]
    row = df.agg(*aggs).first()
    out = [(n, row["rows"], row[f"z{i}"], row[f"d{i}"]) for i, n in enumerate(cols)]
    return _frame(df, out, "column_name string, rows bigint, nulls bigint, distinct_est bigint")


def dataset_digest(df: DataFrame, exclude=(), top_k: int = 5) -> DataFrame:
    """Compact per-column digest: shape, missing counts, numeric summary, text
    cardinality and the top values.  Raw values appear only in ``top5`` (``top_k=0``
    leaves them out)."""
    cols = [n for n in df.columns if n not in set(exclude)]
    rows, nulls = null_counts(df, cols)
    nums = [n for n in cols if kind_of(dtype_of(df, n)) == "numeric"]
    texts = [n for n in cols if kind_of(dtype_of(df, n)) not in ("numeric", "datetime")]
    m = moments(df, nums)
    med = linear_quantiles(df, {n: numeric_value(df, n) for n in nums}, [0.5],
                           counts={n: m[n]["n"] for n in nums}) if nums else {}
    card, tops = {}, {}
    if texts:
        freq, _ = value_counts_many(df, texts, as_text=True)
        freq = freq.persist()
        card = {r["i"]: r["d"] for r in freq.groupBy("i").agg(F.count(F.lit(1)).alias("d")).collect()}
        if top_k:
            top = top_k_per_group(freq, ["i"], [F.col("cnt").desc(), F.col("s_string").asc()], top_k,
                                  spread_by=F.col("s_string"))
            for r in top.select("i", "_rank", "s_string").collect():
                tops.setdefault(r["i"], []).append((r["_rank"], r["s_string"]))
        freq.unpersist()
    out = []
    for n in cols:
        kind = kind_of(dtype_of(df, n))
        label = "NUMERIC" if kind == "numeric" else "DATETIME" if kind == "datetime" else "VARCHAR"
        rec = [n, label, rows, len(cols), nulls[n], 100.0 * nulls[n] / rows if rows else 0.0]
        if n in m and m[n]["n"]:
            s = m[n]
            rec += [s["mean"], med[n][0], s["sds"], float(s["min"]), float(s["max"])]
        else:
            rec += [None] * 5
        if n in texts:
            i = texts.index(n)
            rec += [card.get(i, 0), [v for _, v in sorted(tops.get(i, []))] if top_k else None]
        else:
            rec += [None, None]
        out.append(tuple(rec))
    return _frame(df, out, "column_name string, kind string, rows bigint, cols int, missing bigint, "
                           "missing_pct double, mean double, median double, std double, min double, "
                           "max double, cardinality bigint, top5 array<string>")


def file_report(df: DataFrame) -> dict:
    """Profile of an uploaded file: population spread, discrete quartiles, per-value
    counts, the top 15 values and a Pearson matrix, as named frames."""
    from cleanfold.operators.association import correlation_matrix
    nums = columns_of(df, "numeric")
    m = moments(df, nums)
    qs = discrete_quantiles(df, {n: numeric_value(df, n) for n in nums}, [0.25, 0.5, 0.75],
                            counts={n: m[n]["n"] for n in nums}) if nums else {}
    stats = [(n, m[n]["n"], m[n]["mean"], m[n]["sdp"], None if not m[n]["n"] else float(m[n]["min"]),
              *(qs[n] if nums else [None] * 3), None if not m[n]["n"] else float(m[n]["max"])) for n in nums]
    texts = [n for n in df.columns if n not in nums]
    freq, _ = value_counts_many(df, texts, as_text=True) if texts else (None, None)
    top = None
    if freq is not None:
        top = top_k_per_group(freq, ["i"], [F.col("cnt").desc(), F.col("s_string").asc()], 15,
                              spread_by=F.col("s_string"))
        names = F.element_at(F.array(*[F.lit(n) for n in texts]), F.col("i") + 1)
        top = top.select(names.alias("column_name"), F.col("_rank").alias("rank"),
                         F.col("s_string").alias("value"), F.col("cnt").alias("count"))
        freq = freq.select(names.alias("column_name"), F.col("s_string").alias("value"), F.col("cnt").alias("count"))
    return {
        "numeric": _frame(df, stats, "column_name string, count bigint, mean double, std_pop double, "
                                     "min double, q1 double, median double, q3 double, max double"),
        "value_counts": freq,
        "top_values": top,
        "correlation": correlation_matrix(df, nums) if nums else None,
    }
