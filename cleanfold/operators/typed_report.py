"""Types of text columns, dates and times included, and a profile of the typed values."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cleanfold.functions.columns import c, columns_of
from cleanfold.functions.frequencies import value_counts_many
from cleanfold.functions.quantiles import discrete_quantiles, linear_quantiles
from cleanfold.functions.stats import moments, numeric_value
from cleanfold.operators.association import correlation_matrix
from cleanfold.operators.profile import distinct_counts, top_values_many

_DATE = r"[0-9]{4}-[0-9]{2}-[0-9]{2}"
# How a cell of each type is written.  A column gets the first type that all its cells fit.
WRITTEN_AS = {
    "bigint": r"^[+-]?[0-9]+\z",
    "double": r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z",
    "boolean": r"(?i)^(true|false)\z",
    "date": rf"^{_DATE}\z",
    "timestamp_ntz": rf"^{_DATE}( [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}})?\z",
}


def as_type(cell: Column, kind: str) -> Column:
    """The cell's value, or null where it isn't written as ``kind`` or is impossible (February 30, 65 bits)."""
    return F.when(cell.rlike(WRITTEN_AS[kind]), cell.try_cast(kind))


def detect_types(df: DataFrame, columns: list[str]) -> dict[str, str]:
    """The first type that fits every non-null cell of each text column; string for the rest and for empty columns."""
    if not columns:
        return {}
    kinds = list(WRITTEN_AS)
    fits = df.agg(*[e for i, n in enumerate(columns) for e in (
        F.count(c(n)).alias(f"n{i}"), *[F.count(as_type(c(n), kind)).alias(f"{kind}{i}") for kind in kinds])]).first()
    return {n: next((kind for kind in kinds if fits[f"n{i}"] and fits[f"{kind}{i}"] == fits[f"n{i}"]), "string")
            for i, n in enumerate(columns)}


def with_types(df: DataFrame, types: dict[str, str]) -> DataFrame:
    return df.withColumns({n: as_type(c(n), kind) for n, kind in types.items() if kind != "string"})


def typed_report(df: DataFrame, top: int = 15) -> dict[str, DataFrame]:
    """Profile of a typed table as named frames.

    ``columns`` has one row per column: its type, cells, missing and distinct values, then mean, population spread,
    extremes, median and discrete quartiles of numbers, and the first and last of dates and times.  ``number_counts``
    has the rows per value of each number column, ``top_values`` the most frequent values of every other column,
    ``correlation`` Pearson's r of the number columns.  A frame about columns that the table lacks is left out.
    """
    nums = columns_of(df, "numeric")
    times = columns_of(df, "datetime")
    others = [n for n in df.columns if n not in nums]
    stats = moments(df, nums) if nums else {}
    values, counts = {n: numeric_value(df, n) for n in nums}, {n: stats[n]["n"] for n in nums}
    medians = linear_quantiles(df, values, [0.5], counts) if nums else {}
    quartiles = discrete_quantiles(df, values, [0.25, 0.75], counts) if nums else {}
    distinct = distinct_counts(df, df.columns)
    number = lambda v: None if v is None else float(v)
    ends = df.agg(F.count(F.lit(1)).alias("cells"), *[F.count(c(n)).alias(f"n{i}") for i, n in enumerate(df.columns)],
                  *[f(c(n).cast("timestamp_ntz")).alias(f"{e}{i}") for i, n in enumerate(times) for e, f in (("first", F.min), ("last", F.max))]).first()
    rows = []
    for i, (n, kind) in enumerate(df.dtypes):
        s = stats.get(n, {})
        q1, q3 = quartiles.get(n, (None, None))
        first, last = (ends[f"{e}{times.index(n)}"] if n in times else None for e in ("first", "last"))
        rows.append((n, kind.removesuffix("_ntz"), ends["cells"], ends["cells"] - ends[f"n{i}"], distinct[n][0], s.get("mean"), s.get("sdp"),
                     number(s.get("min")), q1, medians.get(n, [None])[0], q3, number(s.get("max")), first, last))
    out = {"columns": df.sparkSession.createDataFrame(rows, (
        "column_name string, data_type string, cells bigint, missing bigint, distinct_values bigint, mean double, std double, min double, "
        "q1 double, median double, q3 double, max double, earliest timestamp_ntz, latest timestamp_ntz"))}
    if nums:
        freq, _ = value_counts_many(df, nums, as_text=True)
        out["number_counts"] = freq.select(F.element_at(F.array(*map(F.lit, nums)), F.col("i") + 1).alias("column_name"),
                                           F.col("s_string").cast("double").alias("value"), F.col("cnt").alias("count"))
        out["correlation"] = correlation_matrix(df, nums)
    if others:
        out["top_values"] = top_values_many(df, others, top)
    return out
