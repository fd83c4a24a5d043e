"""Derived columns: math formulas, row formulas, SQL expressions and windows.

Results that are infinite or not a number (division by zero, logarithms of
values <= 0, overflow) are null, as are results of null inputs.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cleanfold.functions.columns import c, check_new_name, finite, nan_to_null, require_columns
from cleanfold.functions.stats import numeric_value
from cleanfold.session import sql_settings

# -- decimal rounding ----------------------------------------------------------------


def round_half_even(x: Column, digits: int) -> Column:
    """Round to ``digits`` decimals with ties to even.

    The value is scaled by ``10^digits`` in double arithmetic and a scaled value
    exactly halfway between two integers goes to the even one (so 7.45 -> 7.4,
    7.55 -> 7.6), as standard SQL engines round doubles.  Spark's ``bround``
    instead rounds the shortest decimal text of the value.
    """
    scale = 10.0 ** digits
    p = x * F.lit(scale)
    fl = F.floor(p).cast("double")
    tie = (p - fl) == F.lit(0.5)
    even = F.when(F.pmod(fl, F.lit(2.0)) == 0, fl).otherwise(fl + 1)
    big = F.abs(x) >= F.lit(2.0 ** 52 / scale)
    return F.when(big, x).otherwise(F.when(tie, even).otherwise(F.rint(p)) / F.lit(scale))


# -- math formulas -----------------------------------------------------------------

CONSTANT_FORMULAS = ("add_constant", "subtract_constant", "multiply_by", "divide_by", "power", "round",
                     "floor", "ceil", "abs", "log", "log10", "exp", "sin", "cos", "tan")


def math_expr(x: Column, formula: str, parameter=None) -> Column:
    """One numeric formula of a column and a constant, as a double."""
    p = None if parameter is None else float(parameter)
    if formula == "add_constant":
        e = x + F.lit(p)
    elif formula == "subtract_constant":
        e = x - F.lit(p)
    elif formula == "multiply_by":
        e = x * F.lit(p)
    elif formula == "divide_by":
        e = F.try_divide(x, F.lit(p))
    elif formula == "power":
        e = F.pow(x, F.lit(p))
    elif formula == "round":
        e = round_half_even(x, int(p or 0))
    elif formula in ("floor", "ceil"):
        f = F.floor if formula == "floor" else F.ceil
        e = F.when(F.abs(x) < F.lit(2.0 ** 52), f(x).cast("double")).otherwise(x)
    elif formula == "abs":
        e = F.abs(x)
    elif formula == "log":
        e = F.when(x > -1, F.log1p(x))
    elif formula == "log10":
        e = F.when(x + 1 > 0, F.log10(x + 1))
    elif formula == "exp":
        e = F.exp(x)
    elif formula == "sin":
        e = F.sin(x)
    elif formula == "cos":
        e = F.cos(x)
    elif formula == "tan":
        e = F.tan(x)
    else:
        raise ValueError(f"unknown formula: {formula}")
    return finite(e.cast("double"))


def formula(df: DataFrame, name: str, column: str, new: str, parameter=None) -> DataFrame:
    require_columns(df, [column])
    check_new_name(df, new)
    return df.withColumn(new, math_expr(numeric_value(df, column), name, parameter))


ROW_FORMULAS = ("add_cols", "subtract_cols", "multiply_cols", "divide_cols", "row_sum", "row_mean",
                "row_max", "row_min")


def row_expr(df: DataFrame, name: str, columns: list[str]) -> Column:
    vals = [numeric_value(df, n) for n in columns]
    if name in ("add_cols", "subtract_cols", "multiply_cols", "divide_cols"):
        if len(vals) < 2:
            raise ValueError(f"{name} needs two columns")
        a, b = vals[0], vals[1]
        e = {"add_cols": a + b, "subtract_cols": a - b, "multiply_cols": a * b,
             "divide_cols": F.try_divide(a, b)}[name]
    elif name == "row_sum":
        e = F.lit(0.0)
        for v in vals:
            e = e + F.coalesce(v, F.lit(0.0))
    elif name == "row_mean":
        s, k = F.lit(0.0), F.lit(0)
        for v in vals:
            s = s + F.coalesce(v, F.lit(0.0))
            k = k + v.isNotNull().cast("int")
        e = F.when(k > 0, s / k)
    elif name == "row_max":
        e = F.greatest(*vals) if len(vals) > 1 else vals[0]
    elif name == "row_min":
        e = F.least(*vals) if len(vals) > 1 else vals[0]
    else:
        raise ValueError(f"unknown row formula: {name}")
    return finite(e.cast("double"))


def row_formula(df: DataFrame, name: str, columns: list[str], new: str) -> DataFrame:
    require_columns(df, columns)
    check_new_name(df, new)
    return df.withColumn(new, row_expr(df, name, columns))


# -- SQL expressions -------------------------------------------------------------

_TOKEN = re.compile(r"'(?:[^']|'')*'|\"(?:[^\"]|\"\")*\"|`(?:[^`]|``)*`|[^'\"`]+", re.S)


def backtick_identifiers(text: str) -> str:
    """Rewrite standard double-quoted identifiers as Spark backtick identifiers.

    Single-quoted text is left alone, so ``'a "b"'`` stays a string.
    """
    out = []
    for tok in _TOKEN.findall(text):
        if tok.startswith('"'):
            out.append("`" + tok[1:-1].replace('""', '"').replace("`", "``") + "`")
        else:
            out.append(tok)
    return "".join(out)


AGGREGATES = ("AVG", "SUM", "COUNT", "MAX", "MIN", "STDDEV", "STDDEV_SAMP", "STDDEV_POP", "VARIANCE",
              "VAR_SAMP", "VAR_POP", "MEAN", "MEDIAN")
_AGG_START = re.compile(r"\b(" + "|".join(AGGREGATES) + r")\s*\(", re.I)


def _aggregate_calls(text: str) -> list[tuple[int, int]]:
    """Spans of aggregate calls without ``OVER`` outside quoted text."""
    spans = []
    masked = "".join(tok if not tok.startswith(("'", "`")) else " " * len(tok) for tok in _TOKEN.findall(text))
    pos = 0
    while True:
        m = _AGG_START.search(masked, pos)
        if not m:
            break
        depth, i = 0, m.end() - 1
        while i < len(masked):
            if masked[i] == "(":
                depth += 1
            elif masked[i] == ")":
                depth -= 1
                if depth == 0:
                    break
            i += 1
        end = i + 1
        if not re.match(r"\s*OVER\b", masked[end:], re.I):
            spans.append((m.start(), end))
        pos = end
    return spans


def _split_args(text: str) -> list[str]:
    """Top-level comma-separated arguments of a call's inner text."""
    args, depth, cur = [], 0, []
    for tok in _TOKEN.findall(text):
        if tok.startswith(("'", '"', "`")):
            cur.append(tok)
            continue
        for ch in tok:
            if ch == "(":
                depth += 1
            elif ch == ")":
                depth -= 1
            if ch == "," and depth == 0:
                args.append("".join(cur))
                cur = []
            else:
                cur.append(ch)
    args.append("".join(cur))
    return args


def round_half_away_sql(arg: str, digits: int) -> str:
    """SQL text rounding ``arg`` to ``digits`` decimals, halves away from zero.

    The value is scaled by ``10^digits`` in double arithmetic and a scaled value
    exactly halfway between two integers goes away from zero, as standard SQL
    engines round doubles; Spark's own ``ROUND`` rounds the shortest decimal
    text of the value instead, which differs for values such as 9.495.
    """
    scale = 10.0 ** digits
    x = f"CAST(({arg}) AS DOUBLE)"
    p = f"({x} * {scale!r}D)"
    fl = f"CAST(floor({p}) AS DOUBLE)"
    big = 2.0 ** 52 / scale
    return (f"(CASE WHEN abs({x}) >= {big!r}D THEN {x} WHEN {p} - {fl} = 0.5D THEN "
            f"(CASE WHEN {p} > 0 THEN {fl} + 1 ELSE {fl} END) / {scale!r}D ELSE rint({p}) / {scale!r}D END)")


_ROUND_START = re.compile(r"\bROUND\s*\(", re.I)


def rewrite_round(sql: str) -> str:
    """Replace every ``ROUND(x[, d])`` call outside quoted text by :func:`round_half_away_sql`."""
    masked = "".join(tok if not tok.startswith(("'", "`")) else " " * len(tok) for tok in _TOKEN.findall(sql))
    m = _ROUND_START.search(masked)
    if not m:
        return sql
    depth, i = 0, m.end() - 1
    while i < len(masked):
        if masked[i] == "(":
            depth += 1
        elif masked[i] == ")":
            depth -= 1
            if depth == 0:
                break
        i += 1
    args = _split_args(sql[m.end():i])
    inner = rewrite_round(args[0])
    digits = int(args[1].strip()) if len(args) > 1 else 0
    return sql[:m.start()] + round_half_away_sql(inner, digits) + rewrite_round(sql[i + 1:])


def expression(df: DataFrame, text: str, new: str) -> DataFrame:
    """Add a column from a SQL expression whose column names are double-quoted.

    Aggregate calls written without ``OVER`` (``"x" - AVG("x")``) are computed
    once over the whole table, in one job, and repeated on every row as
    literals; aggregates ``OVER (...)`` are ordinary window functions.
    Division by zero gives null; NaN counts as null.
    """
    check_new_name(df, new)
    spark = df.sparkSession
    base = nan_to_null(df)
    sql = rewrite_round(backtick_identifiers(text))
    spans = _aggregate_calls(sql)
    with sql_settings(spark, **{"spark.sql.ansi.enabled": False}):
        if spans:
            row = base.agg(*[F.expr(sql[a:b]).alias(f"a{i}") for i, (a, b) in enumerate(spans)]).first()
            parts, last = [], 0
            for i, (a, b) in enumerate(spans):
                v = row[f"a{i}"]
                lit = "NULL" if v is None else (f"CAST({float(v)!r} AS DOUBLE)" if isinstance(v, float)
                                                else f"CAST({v} AS BIGINT)" if isinstance(v, int) else repr(v))
                parts += [sql[last:a], f"({lit})"]
                last = b
            parts.append(sql[last:])
            sql = "".join(parts)
        out = base.withColumn(new, F.expr(sql))
        out.schema  # analyse while the settings hold
    return out
