"""Scaling, skew correction, power transforms and categorical encoding.

Scalers are column expressions over fitted statistics, not MLlib vector
scalers: the table stays a table and each method keeps its own rule for a
zero divisor.  Nulls stay null in every output.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cleanfold.functions.columns import c, check_new_name, columns_of, finite, require_columns
from cleanfold.functions.quantiles import linear_quantiles
from cleanfold.functions.stats import bias_adjusted_skew, moments, numeric_value
from cleanfold.operators.profile import distinct_counts

SCALERS = ("standard", "minmax", "robust", "absmax", "mean_norm", "vector_norm")


def fit_scalers(df: DataFrame, cols: list[str], methods) -> dict:
    """Statistics every requested method needs, in at most two jobs."""
    aggs = []
    for i, n in enumerate(cols):
        v = numeric_value(df, n)
        aggs += [F.count(v).alias(f"n{i}"), F.avg(v).alias(f"mean{i}"), F.stddev_pop(v).alias(f"sdp{i}"),
                 F.min(v).alias(f"min{i}"), F.max(v).alias(f"max{i}"),
                 F.max(F.abs(v)).alias(f"amax{i}"), F.sqrt(F.sum(v * v)).alias(f"l2{i}")]
    row = df.agg(*aggs).first()
    fits = {n: {k: row[f"{k}{i}"] for k in ("n", "mean", "sdp", "min", "max", "amax", "l2")}
            for i, n in enumerate(cols)}
    if "robust" in methods:
        qs = linear_quantiles(df, {n: numeric_value(df, n) for n in cols}, [0.25, 0.5, 0.75],
                              counts={n: fits[n]["n"] for n in cols})
        for n in cols:
            fits[n]["q1"], fits[n]["median"], fits[n]["q3"] = qs[n]
    return fits


def scale_expr(v: Column, method: str, f: dict) -> Column:
    if f["n"] == 0:
        return v.cast("double")
    if method == "standard":
        sd = f["sdp"] if f["sdp"] else 1.0
        return (v - F.lit(f["mean"])) / F.lit(sd)
    if method == "minmax":
        rng = f["max"] - f["min"]
        return F.when(v.isNull(), None).otherwise(
            F.lit(0.0) if rng == 0 else (v - F.lit(f["min"])) / F.lit(rng))
    if method == "robust":
        iqr = f["q3"] - f["q1"]
        return (v - F.lit(f["median"])) / F.lit(iqr if iqr != 0 else 1.0)
    if method == "absmax":
        return F.when(v.isNull(), None).otherwise(
            F.lit(0.0) if not f["amax"] else v / F.lit(f["amax"]))
    if method == "mean_norm":
        rng = f["max"] - f["min"]
        return F.when(v.isNull(), None).otherwise(
            F.lit(0.0) if rng == 0 else (v - F.lit(f["mean"])) / F.lit(rng))
    if method == "vector_norm":
        return F.when(v.isNull(), None).otherwise(
            F.lit(0.0) if not f["l2"] else v / F.lit(f["l2"]))
    raise ValueError(f"unknown scaling method: {method}")


def scale(df: DataFrame, method: str, columns: list[str] | None = None, exclude=()) -> DataFrame:
    """Scale numeric columns in place (all numeric columns when none are named)."""
    if method not in SCALERS:
        raise ValueError(f"unknown scaling method: {method}")
    cols = columns if columns is not None else columns_of(df, "numeric", exclude)
    require_columns(df, cols)
    if not cols:
        return df
    fits = fit_scalers(df, cols, [method])
    return df.withColumns({n: scale_expr(numeric_value(df, n), method, fits[n]) for n in cols})


# -- skew corrections -----------------------------------------------------------

RIGHT_METHODS = ("log", "sqrt", "cbrt", "reciprocal", "box-cox", "yeo-johnson", "arcsinh")
LEFT_METHODS = ("square", "cube", "tesseractic", "reflection")


def unskew_expr(v: Column, method: str, f: dict) -> Column:
    """Fixed skew-correcting transforms; infinite or undefined results are null."""
    if method == "log":
        e = F.log1p(v - F.lit(f["min"]))
    elif method == "sqrt":
        e = F.sqrt(F.when(v < 0, F.lit(0.0)).otherwise(v))
    elif method == "cbrt":
        e = F.cbrt(v)
    elif method == "reciprocal":
        d = v + F.lit(1e-6)
        e = F.when(d != 0, F.lit(1.0) / d)
    elif method == "arcsinh":
        e = F.asinh(v)
    elif method == "square":
        e = F.pow(v, 2)
    elif method == "cube":
        e = F.pow(v, 3)
    elif method == "tesseractic":
        e = F.pow(v, 4)
    elif method == "reflection":
        e = F.log1p(F.lit(f["max"]) + F.lit(1.0) - v)
    else:
        raise ValueError(f"unknown skew method: {method}")
    return finite(e)


def unskew(df: DataFrame, column: str, method: str) -> DataFrame:
    v = numeric_value(df, column)
    if method in ("box-cox", "yeo-johnson"):
        return power_transform(df, column, method)
    row = df.agg(F.min(v).alias("min"), F.max(v).alias("max")).first()
    return df.withColumn(column, unskew_expr(v, method, {"min": row["min"], "max": row["max"]}))


def transform_skewed(df: DataFrame, right_method: str = "log", left_method: str = "square",
                     columns: list[str] | None = None, exclude=(), cutoff: float = 0.5) -> DataFrame:
    """Transform only skewed columns: bias-adjusted skewness above ``cutoff`` gets the
    right-skew method, below ``-cutoff`` the left-skew one; others are unchanged."""
    cols = columns if columns is not None else columns_of(df, "numeric", exclude)
    if not cols:
        return df
    m = moments(df, cols, ["n", "min", "max", "g1"])
    out = {}
    for n in cols:
        G1 = bias_adjusted_skew(m[n]["g1"], m[n]["n"])
        v = numeric_value(df, n)
        if G1 is not None and G1 > cutoff:
            if right_method in ("box-cox", "yeo-johnson"):
                df = power_transform(df, n, right_method)
                out[n] = c(n)
                continue
            out[n] = unskew_expr(v, right_method, m[n])
        elif G1 is not None and G1 < -cutoff:
            out[n] = unskew_expr(v, left_method, m[n])
        else:
            out[n] = v.cast("double")
    return df.withColumns(out)


# -- maximum-likelihood power transforms ----------------------------------------

def box_cox_expr(x: Column, lam: float) -> Column:
    if abs(lam) < 1e-12:
        return F.log(x)
    return (F.pow(x, F.lit(lam)) - 1) / F.lit(lam)


def yeo_johnson_expr(x: Column, lam: float) -> Column:
    pos = F.log1p(x) if abs(lam) < 1e-12 else (F.pow(x + 1, F.lit(lam)) - 1) / F.lit(lam)
    neg = -F.log1p(-x) if abs(lam - 2) < 1e-12 else \
        -(F.pow(1 - x, F.lit(2 - lam)) - 1) / F.lit(2 - lam)
    return F.when(x >= 0, pos).otherwise(neg)


def _loglik(df: DataFrame, x: Column, method: str, lambdas: list[float], n: int, jac: float) -> list[float]:
    """Log-likelihood of each lambda, all in one aggregate."""
    f = box_cox_expr if method == "box-cox" else yeo_johnson_expr
    aggs = [F.var_pop(f(x, lam)).alias(f"v{i}") for i, lam in enumerate(lambdas)]
    row = df.agg(*aggs).first()
    out = []
    for i, lam in enumerate(lambdas):
        var = row[f"v{i}"]
        if var is None or not math.isfinite(var) or var <= 0:
            out.append(-math.inf)
        else:
            out.append(-n / 2.0 * math.log(var) + (lam - 1) * jac)
    return out


def fit_power(df: DataFrame, column: str, method: str, lo: float = -5.0, hi: float = 5.0,
              tol: float = 1e-4) -> float | None:
    """Maximum-likelihood lambda by a fixed, repeatable search schedule.

    A grid of 21 points over ``[lo, hi]``, then repeated 21-point grids around
    the best point, each an aggregate job, until the spacing is below ``tol``.
    The likelihood is ``-n/2 ln(var_pop(y)) + (lambda - 1) * J`` (Box and Cox,
    1964; Yeo and Johnson, 2000) with ``J = sum(ln x)`` or
    ``sum(sign(x) ln(1 + |x|))``.
    """
    x = numeric_value(df, column)
    jac_expr = F.log(x) if method == "box-cox" else F.signum(x) * F.log1p(F.abs(x))
    row = df.agg(F.count(x).alias("n"), F.sum(jac_expr).alias("j"), F.min(x).alias("min")).first()
    n, jac = row["n"], row["j"]
    if not n or (method == "box-cox" and (row["min"] is None or row["min"] <= 0)):
        return None
    a, b = lo, hi
    best = None
    for _ in range(12):
        grid = [a + (b - a) * i / 20 for i in range(21)]
        ll = _loglik(df, x, method, grid, n, jac)
        k = max(range(21), key=lambda i: (ll[i], -abs(grid[i])))
        best = grid[k]
        step = (b - a) / 20
        if step < tol:
            break
        a, b = max(lo, best - step), min(hi, best + step)
    return best


def power_transform(df: DataFrame, column: str, method: str, report: dict | None = None) -> DataFrame:
    """Fit and apply Box-Cox (strictly positive columns) or Yeo-Johnson, unstandardized.

    Box-Cox leaves the column unchanged unless every value is > 0 and none is null.
    """
    x = numeric_value(df, column)
    if method == "box-cox":
        row = df.agg(F.count(F.lit(1)).alias("rows"), F.count_if(x.isNull() | (x <= 0)).alias("bad")).first()
        if row["rows"] == 0 or row["bad"] > 0:
            if report is not None:
                report["lambda"] = None
            return df
    lam = fit_power(df, column, method)
    if report is not None:
        report["lambda"] = lam
    if lam is None:
        return df
    f = box_cox_expr if method == "box-cox" else yeo_johnson_expr
    return df.withColumn(column, finite(f(x, lam)))


# -- encoding -------------------------------------------------------------------

MAX_ONEHOT_LEVELS = 1000


def hash_bucket(s: Column, buckets: int = 8) -> Column:
    """MD5 of the UTF-8 text as an unsigned integer, modulo ``buckets`` (a power of two up to 16)."""
    last = F.conv(F.substring(F.md5(s), 32, 1), 16, 10).cast("int")
    return F.when(s.isNotNull(), last % buckets)


def onehot(df: DataFrame, column: str, max_levels: int = MAX_ONEHOT_LEVELS, drop_first: bool = False,
           as_boolean: bool = False) -> DataFrame:
    """Replace a text column by one indicator column per distinct value, appended last.

    The vocabulary is found with one distinct aggregate and capped at
    ``max_levels`` (an error beyond it).  Nulls get their own last column
    ``{column}_null`` when present (not with ``drop_first``, where null is all 0).
    """
    require_columns(df, [column])
    s = c(column).cast("string")
    vocab_df = df.select(s.alias("v")).distinct().limit(max_levels + 2)
    vals = [r["v"] for r in vocab_df.collect()]
    has_null = any(v is None for v in vals)
    levels = sorted(v for v in vals if v is not None)
    if len(levels) > max_levels:
        raise ValueError(f"{column} has more than {max_levels} distinct values")
    if drop_first:
        levels = levels[1:]
        has_null = False
    rest = [c(n) for n in df.columns if n != column]
    names = [f"{column}_{v}" for v in levels] + ([f"{column}_null"] if has_null else [])
    base = df.drop(column)
    for nm in names:
        check_new_name(base, nm)
    one = (lambda e: e) if as_boolean else (lambda e: e.cast("int"))
    new = [one(F.coalesce(s == F.lit(v), F.lit(False))).alias(f"{column}_{v}") for v in levels]
    if has_null:
        new.append(one(s.isNull()).alias(f"{column}_null"))
    return df.select(*rest, *new)


def hashing(df: DataFrame, column: str, buckets: int = 8) -> DataFrame:
    """Replace a text column by ``buckets`` 0/1 columns ``{column}_hash_col_{i}``."""
    require_columns(df, [column])
    b = hash_bucket(c(column).cast("string"), buckets)
    rest = [c(n) for n in df.columns if n != column]
    new = [F.coalesce((b == i).cast("int"), F.lit(0)).alias(f"{column}_hash_col_{i}") for i in range(buckets)]
    return df.select(*rest, *new)


def hashing_all(df: DataFrame, columns: list[str] | None = None, buckets: int = 8, exclude=()) -> DataFrame:
    """Hash every text column into ``buckets`` shared count columns ``col_0``..."""
    cols = columns if columns is not None else columns_of(df, "text", exclude)
    if not cols:
        return df
    bs = [hash_bucket(c(n), buckets) for n in cols]
    rest = [c(n) for n in df.columns if n not in set(cols)]
    new = []
    for i in range(buckets):
        total = F.lit(0)
        for b in bs:
            total = total + F.coalesce((b == i).cast("int"), F.lit(0))
        new.append(total.cast("int").alias(f"col_{i}"))
    return df.select(*rest, *new)


def onehot_all(df: DataFrame, columns: list[str] | None = None, exclude=(),
               max_levels: int = MAX_ONEHOT_LEVELS) -> DataFrame:
    """Boolean dummies for every text column, dropping the first level; null is all false.

    All vocabularies come from one job: (column, value) pairs are unpivoted and
    made distinct, then capped per column.
    """
    cols = columns if columns is not None else columns_of(df, "text", exclude)
    if not cols:
        return df
    pairs = df.select(F.explode(F.array(*[F.struct(F.lit(i).alias("i"), c(n).alias("v"))
                                          for i, n in enumerate(cols)])).alias("e")) \
        .where(F.col("e.v").isNotNull()).select("e.i", "e.v").distinct()
    counts = pairs.groupBy("i").count().collect()
    for r in counts:
        if r["count"] > max_levels:
            raise ValueError(f"{cols[r['i']]} has more than {max_levels} distinct values")
    vocab: dict[int, list] = {}
    for r in pairs.collect():
        vocab.setdefault(r["i"], []).append(r["v"])
    rest = [c(n) for n in df.columns if n not in set(cols)]
    new = []
    for i, n in enumerate(cols):
        for v in sorted(vocab.get(i, []))[1:]:
            new.append(F.coalesce(c(n) == F.lit(v), F.lit(False)).alias(f"{n}_{v}"))
    return df.select(*rest, *new)


def onehot_names(df: DataFrame, columns: list[str] | None = None, exclude=()) -> DataFrame:
    """Replace all text columns by their true indicators, however many values they hold.

    Each distinct value but a column's smallest has an indicator ``{column}_{value}``.  ``hot`` lists
    those that a row makes true, in column order, and ``width`` counts the indicators of the whole table.
    """
    cols = columns if columns is not None else columns_of(df, "text", exclude)
    first = df.agg(F.lit(0), *[F.min(c(n)) for n in cols]).first()[1:]
    levels = distinct_counts(df, cols) if cols else {}
    width = sum(max(levels[n][0] - 1, 0) for n in cols)
    names = [F.when(c(n) != F.lit(v), F.concat(F.lit(f"{n}_"), c(n))) for n, v in zip(cols, first) if v is not None]
    hot = F.array_compact(F.array(*names)) if names else F.array().cast("array<string>")
    return df.select(*[c(n) for n in df.columns if n not in cols], hot.alias("hot"), F.lit(width).cast("long").alias("width"))
