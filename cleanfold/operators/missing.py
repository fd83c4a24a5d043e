"""Missing values: statistic fills, directional fills, interpolation, drops.

Every fill is a fit (one aggregate giving a value per column) and an apply (a
``coalesce`` projection).  NaN in floating columns counts as missing.  When a
``report`` dict is passed, ``report['rows_affected']`` receives the number of
cells (or rows, for drops) the operation changes.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cleanfold.functions.columns import (FLOAT_TYPES, INTEGRAL_TYPES, c, dtype_of, from_micros,
                                         kind_of, require_columns, to_micros)
from cleanfold.functions.quantiles import linear_quantiles, median_micros
from cleanfold.functions.stats import mode_values, null_counts, value_of
from cleanfold.operators.ordering import fill_directional, interpolate_linear

METHODS = ("mean", "median", "mode", "ffill", "bfill", "specific_value", "drop_rows",
           "interpolation", "interpolate")


def _nan_free(df: DataFrame, cols) -> DataFrame:
    fix = {n: F.nanvl(c(n), F.lit(None).cast(dtype_of(df, n))) for n in cols
           if isinstance(dtype_of(df, n), FLOAT_TYPES)}
    return df.withColumns(fix) if fix else df


def _set_report(report, **values):
    if report is not None:
        report.update(values)


def convert_constant(value, dt: T.DataType):
    """Validate that a constant converts to ``dt``; returns a literal column."""
    text = str(value)
    try:
        if isinstance(dt, INTEGRAL_TYPES):
            if isinstance(value, float) and not value.is_integer():
                raise ValueError
            int(text.strip())
        elif isinstance(dt, (T.FloatType, T.DoubleType, T.DecimalType)):
            float(text.strip())
        elif isinstance(dt, (T.TimestampType, T.TimestampNTZType, T.DateType)):
            _dt.datetime.fromisoformat(text.strip())
        elif isinstance(dt, T.BooleanType):
            if text.strip().lower() not in ("true", "false", "1", "0", "yes", "no"):
                raise ValueError
            return F.lit(text.strip().lower() in ("true", "1", "yes"))
    except ValueError:
        raise ValueError(f"value {value!r} does not convert to {dt.simpleString()}") from None
    if isinstance(dt, (T.TimestampType, T.TimestampNTZType)):
        return F.lit(text.strip()).cast("timestamp_ntz").cast(dt)
    return F.lit(text.strip() if not isinstance(dt, T.StringType) else text).cast(dt)


def impute(df: DataFrame, columns: list[str], method: str, value=None,
           order_by: str | None = None, report: dict | None = None, counts: tuple[int, dict] | None = None) -> DataFrame:
    """Fill the nulls of ``columns`` by one method.

    ``mean`` and ``median`` need numeric columns (integers widen to double when
    the statistic is fractional; datetimes use the mean or median instant);
    ``mode`` takes the most frequent value, smallest on a tie; ``ffill`` and
    ``bfill`` take the nearest earlier or later value in ``order_by`` order;
    ``interpolation`` is linear on row position; ``specific_value`` converts
    ``value`` to each column's type; ``drop_rows`` drops rows with a null in
    any of the columns.  ``counts`` are the ``null_counts`` of the columns, if known.
    """
    if method not in METHODS:
        raise ValueError(f"unknown fill method: {method}")
    require_columns(df, columns)
    kinds = {n: kind_of(dtype_of(df, n)) for n in columns}
    if method in ("mean", "median"):
        bad = [n for n in columns if kinds[n] not in ("numeric", "datetime")]
        if bad:
            raise ValueError(f"{method} needs numeric columns: {', '.join(bad)}")
    if method in ("ffill", "bfill", "interpolation", "interpolate") and not order_by:
        raise ValueError(f"{method} needs a row order (order_by)")

    # Null counts are a job of their own: only when asked for, or needed by the fit.
    need_counts = report is not None or method == "median"
    rows, nulls = counts or (null_counts(df, columns) if need_counts else (None, None))
    df = _nan_free(df, columns)
    if method == "drop_rows":
        cond = F.lit(True)
        for n in columns:
            cond = cond & c(n).isNotNull()
        out = df.where(cond)
        if report is not None:
            from pyspark.sql import Observation
            obs = Observation("drop_rows")
            out = df.withColumn("__keep", cond).observe(
                obs, F.count_if(~F.col("__keep")).alias("rows_affected")).where("__keep").drop("__keep")
            report["observation"] = obs
        return out
    if nulls is not None:
        _set_report(report, rows_affected=sum(nulls[n] for n in columns), per_column={n: nulls[n] for n in columns})
    if method == "mean":
        aggs = []
        for i, n in enumerate(columns):
            v = to_micros(n) if kinds[n] == "datetime" else value_of(df, n).cast("double")
            aggs.append(F.avg(v).alias(f"m{i}"))
        row = df.agg(*aggs).first()
        fills = {}
        for i, n in enumerate(columns):
            m = row[f"m{i}"]
            if kinds[n] == "datetime":
                mean_us = datetime_fill_values(df, n)[0] if m is not None else None
                fills[n] = F.coalesce(c(n), from_micros(F.lit(mean_us)).cast(dtype_of(df, n)))
            else:
                fills[n] = F.coalesce(c(n).cast("double"), F.lit(m).cast("double"))
        return df.withColumns(fills)
    if method == "median":
        fills = {}
        nums = [n for n in columns if kinds[n] == "numeric"]
        med = linear_quantiles(df, {n: value_of(df, n).cast("double") for n in nums}, [0.5],
                               counts={n: rows - nulls[n] for n in nums})
        for n in nums:
            m = med[n][0]
            dt = dtype_of(df, n)
            if isinstance(dt, INTEGRAL_TYPES) and (m is None or float(m).is_integer()):
                fills[n] = F.coalesce(c(n), F.lit(None if m is None else int(m)).cast(dt))
            else:
                fills[n] = F.coalesce(c(n).cast("double"), F.lit(m).cast("double"))
        for n in columns:
            if kinds[n] == "datetime":
                m = median_micros(df, to_micros(n), rows - nulls[n])
                fills[n] = F.coalesce(c(n), from_micros(F.lit(m)).cast(dtype_of(df, n)))
        return df.withColumns(fills)
    if method == "mode":
        modes = mode_values(df, columns)
        return df.withColumns({n: F.coalesce(c(n), F.lit(modes[n]).cast(dtype_of(df, n)))
                               for n in columns})
    if method == "specific_value":
        lits = {n: convert_constant(value, dtype_of(df, n)) for n in columns}
        return df.withColumns({n: F.coalesce(c(n), lits[n]) for n in columns})
    if method in ("ffill", "bfill"):
        return fill_directional(df, columns, order_by, "forward" if method == "ffill" else "backward")
    return interpolate_linear(df, columns, order_by)


def datetime_fill_values(df: DataFrame, column: str) -> tuple:
    """Mean and median instant of a datetime column in microseconds, rounded down."""
    v = to_micros(column)
    row = df.agg(F.count(v).alias("n"), F.sum(v.cast("decimal(38,0)")).alias("s")).first()
    n = row["n"]
    if not n:
        return None, None
    mean = int(row["s"]) // n
    return mean, median_micros(df, v, n)


def drop_sparse_columns(df: DataFrame, threshold: float, exclude=(),
                        report: dict | None = None) -> DataFrame:
    """Drop columns whose non-null count is below ``100 - threshold`` percent of the rows.

    ``report['non_null']`` receives the count per column and ``report['kept']``
    whether each column stays.
    """
    if threshold >= 100 and report is None:
        return df  # even a column without values stays
    cols = [n for n in df.columns if n not in set(exclude)]
    rows, nulls = null_counts(df, cols)
    keep = {n: 100 * (rows - nulls[n]) >= rows * (100 - threshold) for n in cols}
    _set_report(report, rows=rows, non_null={n: rows - nulls[n] for n in cols}, kept=keep)
    dropped = [n for n in cols if not keep[n]]
    return df.drop(*dropped) if dropped else df
