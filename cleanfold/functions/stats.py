"""Statistics fitted in one pass over many columns.

Each fit is one aggregate job whose result is a handful of numbers per
column; only those numbers reach the driver.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cleanfold.functions.columns import c, dtype_of, kind_of, to_micros


def value_of(df: DataFrame, name: str) -> Column:
    """The column as used by statistics: NaN read as null, datetimes in microseconds."""
    dt = dtype_of(df, name)
    if isinstance(dt, (T.FloatType, T.DoubleType)):
        return F.nanvl(c(name), F.lit(None).cast("double"))
    if kind_of(dt) == "datetime":
        return to_micros(name)
    return c(name)


def numeric_value(df: DataFrame, name: str) -> Column:
    return value_of(df, name).cast("double")


_MOMENTS = {"n": F.count, "mean": F.avg, "sds": F.stddev_samp, "sdp": F.stddev_pop, "min": F.min, "max": F.max,
            "sum": F.sum, "g1": F.skewness, "g2": F.kurtosis}


def moments(df: DataFrame, cols: list[str], names=tuple(_MOMENTS)) -> dict:
    """count, mean, sd (sample and population), min, max, sum, g1, g2 per column, or those of ``names``."""
    if not cols:
        return {}
    names = [k for k in _MOMENTS if k in {*names, "sdp"}]
    row = df.agg(*[_MOMENTS[k](numeric_value(df, n)).alias(f"{k}{i}") for i, n in enumerate(cols) for k in names]).first()
    out = {}
    for i, name in enumerate(cols):
        out[name] = {k: _nan_none(row[f"{k}{i}"]) for k in names}
        if out[name]["sdp"] in (None, 0.0):
            out[name] |= {k: None for k in ("g1", "g2") if k in names}
    return out


def _nan_none(v):
    if isinstance(v, float) and math.isnan(v):
        return None
    return v


def bias_adjusted_skew(g1, n):
    """G1 = g1 * sqrt(n(n-1)) / (n-2); None when undefined."""
    if g1 is None or n is None or n < 3:
        return None
    return g1 * math.sqrt(n * (n - 1)) / (n - 2)


def bias_adjusted_kurtosis(g2, n):
    """G2 = ((n+1) g2 + 6)(n-1) / ((n-2)(n-3)); None when undefined."""
    if g2 is None or n is None or n < 4:
        return None
    return ((n + 1) * g2 + 6) * (n - 1) / ((n - 2) * (n - 3))


def mode_values(df: DataFrame, cols: list[str]) -> dict:
    """Most frequent non-null value per column, the smallest value winning a tie.

    All columns are counted in one shuffle: each row is unpivoted into
    (column index, typed value) pairs, which are counted with map-side
    combining; the winner per column is a ``min`` over (-count, value), a
    plain aggregate that never gathers one column's values in one task.
    """
    if not cols:
        return {}
    types = {n: dtype_of(df, n) for n in cols}
    slots = {}
    for n in cols:
        slots.setdefault(types[n].simpleString(), []).append(n)
    slot_names = sorted(slots)
    entries = []
    for i, n in enumerate(cols):
        v = value_of(df, n) if isinstance(types[n], (T.FloatType, T.DoubleType)) else c(n)
        fields = [F.lit(i).alias("i")]
        for sn in slot_names:
            fields.append((v if types[n].simpleString() == sn else F.lit(None).cast(types[slots[sn][0]]))
                          .alias(f"s_{sn}"))
        entries.append(F.when(v.isNotNull(), F.struct(*fields)))
    slot_cols = [F.col(f"e.s_{sn}").alias(f"s_{sn}") for sn in slot_names]
    pairs = df.select(F.explode(F.array(*entries)).alias("e")).where(F.col("e").isNotNull()) \
        .select(F.col("e.i").alias("i"), *slot_cols)
    keys = ["i"] + [f"s_{sn}" for sn in slot_names]
    counted = pairs.groupBy(*keys).agg(F.count(F.lit(1)).alias("cnt"))
    best = counted.groupBy("i").agg(
        F.min(F.struct((-F.col("cnt")).alias("neg"), *[F.col(f"s_{sn}") for sn in slot_names])).alias("b"))
    out = {n: None for n in cols}
    for row in best.collect():
        n = cols[row["i"]]
        out[n] = row["b"][f"s_{types[n].simpleString()}"]
    return out


def null_counts(df: DataFrame, cols: list[str]) -> tuple[int, dict]:
    """Row count and null count (NaN as null) per column, in one job."""
    aggs = [F.count(F.lit(1)).alias("rows")]
    for i, n in enumerate(cols):
        aggs.append(F.count_if(value_of(df, n).isNull()).alias(f"z{i}"))
    row = df.agg(*aggs).first()
    return row["rows"], {n: row[f"z{i}"] for i, n in enumerate(cols)}
