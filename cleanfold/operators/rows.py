"""Filters, search, sorting, paging, cell edits, row deletes and deduplication.

Rows are addressed by a stable key column, never by physical position; dense
positions come from :func:`cleanfold.operators.ordering.assign_positions`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cleanfold.functions.columns import (FLOAT_TYPES, c, columns_of, dtype_of, require_columns)
from cleanfold.functions.text import contains_ci, ends_with_ci, starts_with_ci
from cleanfold.operators.missing import convert_constant

COMPARISONS = {"=": "eq", "==": "eq", "equals": "eq", "!=": "ne", ">": "gt", "greaterThan": "gt",
               "<": "lt", "lessThan": "lt", ">=": "ge", "<=": "le"}
TEXT_OPS = ("contains", "starts_with", "ends_with")
NULL_OPS = ("is_null", "is_not_null")


def _value(df: DataFrame, name: str) -> Column:
    dt = dtype_of(df, name)
    return F.nanvl(c(name), F.lit(None).cast(dt)) if isinstance(dt, FLOAT_TYPES) else c(name)


def condition(df: DataFrame, column: str, operator: str, value=None) -> Column:
    """One filter condition; a null (or NaN) value fails every comparison and text match.

    Comparisons are written on the bare column so Spark can push them into the
    Parquet scan; NaN is excluded by a separate test on floating columns.  A
    null result is left null, which ``where`` treats as false.
    """
    require_columns(df, [column])
    col = c(column)
    is_float = isinstance(dtype_of(df, column), FLOAT_TYPES)
    if operator in NULL_OPS:
        missing = (col.isNull() | F.isnan(col)) if is_float else col.isNull()
        return missing if operator == "is_null" else ~missing
    if operator in TEXT_OPS:
        s = col.cast("string")
        term = "" if value is None else str(value)
        return {"contains": contains_ci, "starts_with": starts_with_ci, "ends_with": ends_with_ci}[operator](s, term)
    if operator == "regex":
        return col.cast("string").rlike("(?iu)" + str(value))
    if operator not in COMPARISONS:
        raise ValueError(f"unknown filter operator: {operator}")
    lit = convert_constant(value, dtype_of(df, column))
    op = COMPARISONS[operator]
    e = {"eq": col == lit, "ne": col != lit, "gt": col > lit, "lt": col < lit, "ge": col >= lit, "le": col <= lit}[op]
    return (e & ~F.isnan(col)) if is_float else e


def filter_rows(df: DataFrame, filters: list[dict]) -> DataFrame:
    """Keep rows meeting every ``{column, operator, value}`` condition (AND)."""
    cond = F.lit(True)
    for f in filters:
        cond = cond & condition(df, f["column"], f["operator"], f.get("value"))
    return df.where(cond)


def search_condition(df: DataFrame, term: str, columns: list[str] | None = None) -> Column:
    cols = columns if columns else columns_of(df, "text")
    cond = F.lit(False)
    for n in cols:
        cond = cond | contains_ci(c(n).cast("string"), term)
    return cond


def search(df: DataFrame, term: str, columns: list[str] | None = None) -> DataFrame:
    """Keep rows where any chosen column (default: every text column) contains ``term``,
    ignoring case; the term is literal."""
    return df.where(search_condition(df, term, columns))


def first_match(df: DataFrame, term: str, columns: list[str] | None = None) -> Column:
    """Name of the first column (in the given order) whose value contains ``term``."""
    cols = columns if columns else columns_of(df, "text")
    e = F.lit(None).cast("string")
    for n in reversed(cols):
        e = F.when(F.coalesce(contains_ci(c(n).cast("string"), term), F.lit(False)), F.lit(n)).otherwise(e)
    return e


def sort_columns(df: DataFrame, keys: list[dict]) -> list[Column]:
    """Sort expressions with nulls last in both directions; NaN sorts as null."""
    out = []
    for k in keys:
        require_columns(df, [k["column"]])
        v = _value(df, k["column"])
        order = k.get("order", "asc")
        if order not in ("asc", "desc"):
            raise ValueError(f"unknown sort order: {order}")
        out.append(v.asc_nulls_last() if order == "asc" else v.desc_nulls_last())
    return out


def sort_rows(df: DataFrame, keys: list[dict]) -> DataFrame:
    return df.orderBy(*sort_columns(df, keys))


def page(df: DataFrame, order_by: list[dict], offset: int = 0, limit: int = 50) -> DataFrame:
    """Rows at positions ``offset`` .. ``offset + limit - 1`` of a sort order (top-k)."""
    return df.orderBy(*sort_columns(df, order_by)).offset(offset).limit(limit)


def view(df: DataFrame, filters: list[dict] | None = None, term: str | None = None,
         search_columns: list[str] | None = None, sort: list[dict] | None = None) -> DataFrame:
    """Filter, then search, then sort (no slice)."""
    out = filter_rows(df, filters or [])
    if term:
        out = out.where(search_condition(df, term, search_columns))
    if sort:
        out = out.orderBy(*sort_columns(df, sort))
    return out


def edit_cell(df: DataFrame, key: str, row_key, column: str, value) -> DataFrame:
    """Replace one cell; the row must exist and the value must convert exactly."""
    require_columns(df, [key, column])
    dt = dtype_of(df, column)
    lit = convert_constant(value, dt)
    if isinstance(dt, T.LongType | T.IntegerType | T.ShortType | T.ByteType):
        text = str(value).strip()
        if not text.lstrip("+-").isdigit():
            raise ValueError(f"value {value!r} does not convert to {dt.simpleString()}")
    if not df.where(c(key) == F.lit(row_key)).limit(1).count():
        raise ValueError(f"no row with {key} = {row_key!r}")
    return df.withColumn(column, F.when(c(key) == F.lit(row_key), lit).otherwise(c(column)))


def delete_rows(df: DataFrame, key: str, keys) -> DataFrame:
    """Remove rows whose key is in ``keys`` (a list or a one-column DataFrame of keys).

    A DataFrame of keys is removed with a ``left_anti`` join, which shuffles
    (or broadcasts, when Spark finds the key table small) instead of building a
    huge ``IN`` list.
    """
    require_columns(df, [key])
    if isinstance(keys, DataFrame):
        k = keys.select(keys.columns[0]).withColumnRenamed(keys.columns[0], "__key").distinct()
        return df.join(k, c(key) == F.col("__key"), "left_anti")
    return df.where(~c(key).isin(list(keys)))


def remove_duplicates(df: DataFrame, order_by: str | None = None, subset: list[str] | None = None,
                      report: dict | None = None) -> DataFrame:
    """Drop rows equal to an earlier row in every data column, keeping the first.

    Nulls equal nulls and NaN equals NaN.  With ``order_by`` the kept row is the
    one with the smallest key and the key is not a data column; ``report``
    then receives a frame of ``(order_by, copies)``.  The grouping shuffles
    once, with map-side combining of repeated rows.
    """
    if order_by is None:
        return df.dropDuplicates(subset) if subset else df.dropDuplicates()
    data = subset or [n for n in df.columns if n != order_by]
    others = [n for n in df.columns if n not in set(data) and n != order_by]
    aggs = [F.min(c(order_by)).alias(order_by), F.count(F.lit(1)).alias("__copies")]
    aggs += [F.min_by(c(n), c(order_by)).alias(n) for n in others]
    grouped = df.groupBy(*[c(n) for n in data]).agg(*aggs)
    if report is not None:
        report["copies"] = grouped.select(order_by, F.col("__copies").alias("copies"))
    return grouped.select(*[c(n) for n in df.columns])
