"""Data-quality checks over a whole table and per-column health cards.

All checks share two aggregate jobs (plus a quartile selection and a
distinct count): the table is never scanned once per check or per column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cleanfold.functions.columns import FLOAT_TYPES, c, dtype_of, kind_of
from cleanfold.functions.frequencies import value_counts_many
from cleanfold.functions.quantiles import nearest_rank_quantiles
from cleanfold.functions.stats import numeric_value, value_of
from cleanfold.functions.text import strip_ws, to_number

# Characters that text may hold without failing the unwanted-characters check.
ALLOWED_PUNCTUATION = ".,!?'\"$%&()-"
UNWANTED = r"(?U)[^A-Za-z0-9\s" + "".join("\\" + ch for ch in ALLOWED_PUNCTUATION) + "]"

CHECKS = ["missing_values", "duplicate_rows", "zero_variance", "global_outliers", "unwanted_chars",
          "negative_values", "whitespace", "high_cardinality", "mixed_types", "skewed_distributions"]


def _kinds(df, cols):
    return {n: kind_of(dtype_of(df, n)) for n in cols}


def health_check(df: DataFrame, exclude=(), iqr_threshold: float = 1.5) -> DataFrame:
    """Ten table-wide checks: ``(check_name, passed, columns)``; columns in table order."""
    cols = [n for n in df.columns if n not in set(exclude)]
    kinds = _kinds(df, cols)
    nums = [n for n in cols if kinds[n] == "numeric"]
    texts = [n for n in cols if kinds[n] == "text"]
    aggs = [F.count(F.lit(1)).alias("rows")]
    for i, n in enumerate(cols):
        v = value_of(df, n)
        aggs += [F.count_if(v.isNull()).alias(f"z{i}"), (F.min(v).eqNullSafe(F.max(v))).alias(f"const{i}")]
    for i, n in enumerate(nums):
        v = numeric_value(df, n)
        aggs += [F.min(v).alias(f"min{i}"), F.max(v).alias(f"max{i}"), F.skewness(v).alias(f"g1{i}"),
                 F.count(v).alias(f"n{i}"), F.stddev_pop(v).alias(f"sd{i}")]
    for i, n in enumerate(texts):
        s = c(n)
        aggs += [F.coalesce(F.bool_or(s.rlike(UNWANTED)), F.lit(False)).alias(f"bad{i}"),
                 F.coalesce(F.bool_or(s != strip_ws(s)), F.lit(False)).alias(f"ws{i}"),
                 F.count(s).alias(f"tn{i}"), F.count(to_number(s)).alias(f"num{i}")]
    row = df.agg(*aggs).first()
    rows = row["rows"]
    qs = nearest_rank_quantiles(df, {n: numeric_value(df, n) for n in nums}, [0.25, 0.75],
                                counts={n: row[f"n{i}"] for i, n in enumerate(nums)}) if nums else {}
    card = {}
    if texts:
        freq, _ = value_counts_many(df, texts)
        card = {r["i"]: r["d"] for r in freq.groupBy("i").agg(F.count(F.lit(1)).alias("d")).collect()}
    clean = df.select(*[value_of(df, n).alias(n) if isinstance(dtype_of(df, n), FLOAT_TYPES) else c(n)
                        for n in cols])
    dup = clean.groupBy(*[c(n) for n in cols]).count().where(F.col("count") > 1).limit(1).count() > 0 \
        if cols else False

    failing = {k: [] for k in CHECKS}
    for i, n in enumerate(cols):
        if row[f"z{i}"] > 0:
            failing["missing_values"].append(n)
        if row[f"const{i}"]:
            failing["zero_variance"].append(n)
    for i, n in enumerate(nums):
        q1, q3 = qs[n]
        if q1 is not None and q3 - q1 > 0:
            lo, hi = q1 - iqr_threshold * (q3 - q1), q3 + iqr_threshold * (q3 - q1)
            if row[f"min{i}"] < lo or row[f"max{i}"] > hi:
                failing["global_outliers"].append(n)
        if row[f"min{i}"] is not None and row[f"min{i}"] < 0:
            failing["negative_values"].append(n)
        g1 = row[f"g1{i}"]
        if g1 is not None and row[f"sd{i}"] and abs(g1) > 1:
            failing["skewed_distributions"].append(n)
    for i, n in enumerate(texts):
        if row[f"bad{i}"]:
            failing["unwanted_chars"].append(n)
        if row[f"ws{i}"]:
            failing["whitespace"].append(n)
        if rows and card.get(i, 0) / rows > 0.5:
            failing["high_cardinality"].append(n)
        if 0 < row[f"num{i}"] < row[f"tn{i}"]:
            failing["mixed_types"].append(n)
    out = []
    for k in CHECKS:
        if k == "duplicate_rows":
            out.append((k, not dup, []))
        else:
            out.append((k, not failing[k], failing[k]))
    return df.sparkSession.createDataFrame(out, "check_name string, passed boolean, columns array<string>")


def column_health(df: DataFrame, exclude=(), iqr_threshold: float = 1.5) -> DataFrame:
    """One health card per column: missing share; numbers: outlier count (nearest-rank
    IQR) and population skewness; text: padded values and cardinality counting null;
    datetimes: zone count.  ``flagged`` marks any problem."""
    cols = [n for n in df.columns if n not in set(exclude)]
    kinds = _kinds(df, cols)
    nums = [n for n in cols if kinds[n] == "numeric"]
    texts = [n for n in cols if kinds[n] == "text"]
    aggs = [F.count(F.lit(1)).alias("rows")]
    for i, n in enumerate(cols):
        aggs.append(F.count_if(value_of(df, n).isNull()).alias(f"z{i}"))
    for i, n in enumerate(nums):
        v = numeric_value(df, n)
        aggs += [F.count(v).alias(f"n{i}"), F.skewness(v).alias(f"g1{i}"), F.stddev_pop(v).alias(f"sd{i}")]
    for i, n in enumerate(texts):
        aggs.append(F.count_if(c(n) != strip_ws(c(n))).alias(f"pad{i}"))
    row = df.agg(*aggs).first()
    rows = row["rows"]
    qs = nearest_rank_quantiles(df, {n: numeric_value(df, n) for n in nums}, [0.25, 0.75],
                                counts={n: row[f"n{i}"] for i, n in enumerate(nums)}) if nums else {}
    bounds = {}
    for n in nums:
        q1, q3 = qs[n]
        if q1 is not None and q3 - q1 > 0:
            bounds[n] = (q1 - iqr_threshold * (q3 - q1), q3 + iqr_threshold * (q3 - q1))
    outl = {}
    if bounds:
        r2 = df.agg(*[F.count_if((numeric_value(df, n) < lo) | (numeric_value(df, n) > hi)).alias(f"o{i}")
                      for i, (n, (lo, hi)) in enumerate(bounds.items())]).first()
        outl = {n: r2[f"o{i}"] for i, n in enumerate(bounds)}
    card = {}
    if texts:
        freq, _ = value_counts_many(df, texts)
        card = {r["i"]: r["d"] for r in freq.groupBy("i").agg(F.count(F.lit(1)).alias("d")).collect()}
    out = []
    for i, n in enumerate(cols):
        dt = dtype_of(df, n)
        miss = row[f"z{i}"]
        rec = {"missing_count": miss, "missing_pct": 100.0 * miss / rows if rows else 0.0,
               "outlier_count": None, "skewness": None, "padded_count": None, "cardinality": None,
               "zone_count": None}
        if n in nums:
            j = nums.index(n)
            rec["outlier_count"] = outl.get(n, 0)
            g1, cnt, sd = row[f"g1{j}"], row[f"n{j}"], row[f"sd{j}"]
            rec["skewness"] = g1 if (cnt and cnt >= 2 and sd) else None
        elif n in texts:
            j = texts.index(n)
            rec["padded_count"] = row[f"pad{j}"]
            rec["cardinality"] = card.get(j, 0) + (1 if miss > 0 else 0)
        elif kinds[n] == "datetime":
            rec["zone_count"] = 1 if isinstance(dt, T.TimestampType) else 0
        flagged = (miss > 0 or (rec["outlier_count"] or 0) > 0 or (rec["padded_count"] or 0) > 0
                   or (rec["skewness"] is not None and abs(rec["skewness"]) > 1))
        out.append((n, dt.simpleString(), miss, rec["missing_pct"], rec["outlier_count"], rec["skewness"],
                    rec["padded_count"], rec["cardinality"], rec["zone_count"], flagged))
    return df.sparkSession.createDataFrame(
        out, "column_name string, data_type string, missing_count bigint, missing_pct double, "
             "outlier_count bigint, skewness double, padded_count bigint, cardinality bigint, "
             "zone_count bigint, flagged boolean")
