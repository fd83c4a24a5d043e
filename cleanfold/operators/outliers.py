"""Outlier bounds, clipping, trimming and threshold sensitivity.

An outlier lies strictly outside ``[lower, upper]``.  Bounds come from IQR
(``Q1 - t*IQR``, ``Q3 + t*IQR``), z-score (mean -/+ t sample deviations) or
percentiles (the ``t`` and ``1 - t`` quantiles).  Quartiles are either
nearest-rank (the sorted value at ``floor((n-1)q + 0.5)``, the interactive
default) or linear (the pipeline step's choice), both exact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from cleanfold.functions.columns import c, columns_of, require_columns
from cleanfold.functions.quantiles import (linear_quantiles, nearest_rank_quantiles)
from cleanfold.functions.stats import numeric_value

DEFAULT_THRESHOLDS = {"iqr": 1.5, "zscore": 3.0, "percentile": 0.01}


def _quantiles(df, cols, probs, method, counts=None):
    fn = nearest_rank_quantiles if method == "nearest" else linear_quantiles
    return fn(df, cols, probs, counts)


def bounds(df: DataFrame, column: str, method: str = "iqr", threshold: float | None = None,
           quantile_method: str = "nearest") -> dict:
    """Fitted bounds of one numeric column: ``{n, lower, upper, spread}``.

    ``lower``/``upper`` are None when the spread (IQR or deviation) is 0 or the
    column is empty.
    """
    require_columns(df, [column])
    t = DEFAULT_THRESHOLDS[method] if threshold is None else threshold
    v = numeric_value(df, column)
    if method == "zscore":
        row = df.agg(F.count(v).alias("n"), F.avg(v).alias("m"), F.stddev_samp(v).alias("s")).first()
        n, m, s = row["n"], row["m"], row["s"]
        if not n or s is None or s == 0:
            return {"n": n, "lower": None, "upper": None, "spread": s}
        return {"n": n, "lower": m - t * s, "upper": m + t * s, "spread": s}
    if method == "iqr":
        q1, q3 = _quantiles(df, {column: v}, [0.25, 0.75], quantile_method)[column]
        n = None
        if q1 is None:
            return {"n": 0, "lower": None, "upper": None, "spread": None}
        iqr = q3 - q1
        if iqr == 0:
            return {"n": n, "lower": None, "upper": None, "spread": 0.0, "q1": q1, "q3": q3}
        return {"n": n, "lower": q1 - t * iqr, "upper": q3 + t * iqr, "spread": iqr, "q1": q1, "q3": q3}
    if method == "percentile":
        lo, hi = _quantiles(df, {column: v}, [t, 1 - t], quantile_method)[column]
        return {"n": None, "lower": lo, "upper": hi, "spread": None if lo is None else hi - lo}
    raise ValueError(f"unknown outlier method: {method}")


def outside(v, lower, upper):
    return (v < F.lit(lower)) | (v > F.lit(upper))


def clip(df: DataFrame, column: str, method: str = "iqr", threshold: float | None = None,
         quantile_method: str = "nearest", report: dict | None = None) -> DataFrame:
    """Replace values below/above the bounds with the bound; nulls stay null."""
    b = bounds(df, column, method, threshold, quantile_method)
    if b["lower"] is None:
        if report is not None:
            report["rows_affected"] = 0
        return df
    v = numeric_value(df, column)
    lo, hi = F.lit(b["lower"]), F.lit(b["upper"])
    new = F.when(v < lo, lo).when(v > hi, hi).otherwise(v)
    out = df.withColumn(column, new if df.schema[column].dataType.typeName() in ("double", "float")
                        else new.cast("double"))
    if report is not None:
        obs = Observation(f"clip_{column}")
        out = df.observe(obs, F.count_if(outside(v, b["lower"], b["upper"])).alias("rows_affected")) \
            .withColumn(column, new)
        report["observation"] = obs
        report["bounds"] = b
    return out


def trim(df: DataFrame, column: str, method: str = "iqr", threshold: float | None = None,
         quantile_method: str = "nearest", drop_nulls: bool = False,
         report: dict | None = None) -> DataFrame:
    """Drop rows whose value lies outside the bounds; rows with a null value stay
    unless ``drop_nulls``."""
    b = bounds(df, column, method, threshold, quantile_method)
    v = numeric_value(df, column)
    if b["lower"] is None:
        keep = v.isNotNull() if drop_nulls else F.lit(True)
    else:
        inside = v.between(F.lit(b["lower"]), F.lit(b["upper"]))
        keep = inside if drop_nulls else (v.isNull() | inside)
    if report is not None:
        obs = Observation(f"trim_{column}")
        report["observation"] = obs
        report["bounds"] = b
        return df.withColumn("__keep", keep).observe(
            obs, F.count_if(~F.col("__keep")).alias("rows_dropped")).where("__keep").drop("__keep")
    return df.where(keep)


IQR_LADDER = [1.0 + 0.25 * i for i in range(9)]
ZSCORE_LADDER = [2.0 + 0.25 * i for i in range(9)]
PERCENTILE_LADDER = [0.001, 0.005, 0.01, 0.015, 0.02, 0.025, 0.05]


def sensitivity(df: DataFrame, column: str) -> DataFrame:
    """Outlier counts for a ladder of IQR, z-score and percentile thresholds.

    The fit is one moment aggregate plus one quantile selection; all 25 counts
    are one further aggregate of ``count_if`` calls.
    """
    spark = df.sparkSession
    v = numeric_value(df, column)
    row = df.agg(F.count(v).alias("n"), F.avg(v).alias("m"), F.stddev_samp(v).alias("s")).first()
    n, m, s = row["n"], row["m"], row["s"]
    probs = [0.25, 0.75] + [p for t in PERCENTILE_LADDER for p in (t, 1 - t)]
    qs = nearest_rank_quantiles(df, {column: v}, probs, {column: n})[column] if n else [None] * len(probs)
    q1, q3 = qs[0], qs[1]
    specs = []
    if n:
        for t in IQR_LADDER:
            specs.append(("iqr", t, q1 - t * (q3 - q1), q3 + t * (q3 - q1)))
        if s not in (None, 0.0):
            for t in ZSCORE_LADDER:
                specs.append(("zscore", t, m - t * s, m + t * s))
        for i, t in enumerate(PERCENTILE_LADDER):
            specs.append(("percentile", t, qs[2 + 2 * i], qs[3 + 2 * i]))
    schema = "method string, threshold double, outliers bigint"
    if not specs:
        return spark.createDataFrame([], schema)
    counts = df.agg(*[F.count_if(outside(v, lo, hi)).alias(f"o{i}")
                      for i, (_, _, lo, hi) in enumerate(specs)])
    stack = ", ".join(f"'{mth}', cast({t!r} as double), o{i}" for i, (mth, t, _, _) in enumerate(specs))
    return counts.selectExpr(f"stack({len(specs)}, {stack}) as (method, threshold, outliers)")


def clip_all(df: DataFrame, threshold: float = 1.5, exclude=(), quantile_method: str = "linear",
             columns: list[str] | None = None) -> DataFrame:
    """Clip every numeric column at IQR bounds, skipping empty or zero-spread columns.

    All quartiles come from one selection over all columns; the output numeric
    columns are double.
    """
    cols = columns if columns is not None else columns_of(df, "numeric", exclude)
    if not cols:
        return df
    vals = {n: numeric_value(df, n) for n in cols}
    qs = _quantiles(df, vals, [0.25, 0.75], quantile_method)
    out = {}
    for n in cols:
        q1, q3 = qs[n]
        v = vals[n]
        if q1 is None or q3 - q1 == 0:
            out[n] = v
            continue
        lo, hi = q1 - threshold * (q3 - q1), q3 + threshold * (q3 - q1)
        out[n] = F.when(v < F.lit(lo), F.lit(lo)).when(v > F.lit(hi), F.lit(hi)).otherwise(v)
    return df.withColumns(out)


def approx_iqr_summary(df: DataFrame, column: str, threshold: float = 1.5,
                       rank_error: float = 0.001) -> DataFrame:
    """IQR bounds from approximate quartiles and the exact count outside them.

    ``percentile_approx`` with accuracy ``1/rank_error`` returns values whose
    rank is within ``rank_error * n`` of the requested one; it is one pass with
    a bounded sketch per partition, suited to columns too large for exact
    selection.
    """
    v = numeric_value(df, column)
    accuracy = int(round(1.0 / rank_error)) * 2
    row = df.agg(F.count(v).alias("n"), F.percentile_approx(v, [0.25, 0.75], accuracy).alias("q")).first()
    n = row["n"]
    schema = "n bigint, q1 double, q3 double, lower double, upper double, outliers bigint"
    spark = df.sparkSession
    if not n:
        return spark.createDataFrame([(0, None, None, None, None, 0)], schema)
    q1, q3 = float(row["q"][0]), float(row["q"][1])
    lo, hi = q1 - threshold * (q3 - q1), q3 + threshold * (q3 - q1)
    out = df.agg(F.count_if(outside(v, lo, hi)).alias("o")).first()["o"]
    return spark.createDataFrame([(n, q1, q3, lo, hi, out)], schema)
