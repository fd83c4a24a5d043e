"""The full profile report: overview, statistics, chart tables and associations.

The input is persisted once and every section is computed from it; each
section is a frame of its own.  ``long`` stacks all of them as text, so the whole
report can be stored as one table.
"""

from __future__ import annotations

from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cleanfold.functions.columns import c, columns_of, dtype_of, kind_of, nan_to_null
from cleanfold.functions.frequencies import value_counts_many
from cleanfold.operators import association, charts, profile


#: Columns that name what a row of a section is about.
LINE_NAMES = {"column_name", "a", "b", "class"}


def full_report(df: DataFrame, exclude=(), bins: int = 20, top: int = 15) -> dict:
    """Named frames: overview, types, numeric / categorical / other statistics,
    histograms of every numeric column, the top values of every text column, and
    the association matrix over all numeric, text and boolean columns."""
    data = nan_to_null(df.drop(*exclude)).persist(StorageLevel.MEMORY_AND_DISK)
    nums = columns_of(data, "numeric")
    texts = columns_of(data, "text")
    others = [n for n in data.columns if n not in nums and n not in texts]
    cats = [n for n in data.columns if n not in nums and columns_of(data.select(n), ("text", "boolean"))]
    out = {
        "overview": profile.overview(data),
        "types": profile.type_summary(data),
        "numeric": profile.numeric_stats(data, nums),
        "categorical": profile.categorical_stats(data, texts),
        "other": profile.other_stats(data, others),
        "associations": association.association_matrix(data, nums + cats),
        "histograms": charts.histograms(data, nums, bins),
        "value_counts": profile.top_values_many(data, texts, top),
    }
    out["long"] = reduce(DataFrame.unionByName, [as_rows(frame, section) for section, frame in out.items()])
    out["_input"] = data
    return out


def column_details(df: DataFrame, columns: list[str] | None = None, bins: int = 20) -> DataFrame:
    """Each column's statistics with its histogram (numbers) or with the frequency of every value (others).

    Rows come in parts: ``stat`` (name, value), ``bin`` (left edge, count) and ``value`` (name, count, most frequent
    first), each numbered by ``position`` within its column.
    """
    data = nan_to_null(df.select(*[c(n) for n in columns or df.columns]))
    nums = columns_of(data, "numeric")
    others = [n for n in data.columns if n not in nums]
    texts = data.select(*[value_text(data, n).alias(n) for n in others])

    def stats(frame: DataFrame, leave=()) -> DataFrame:
        names = [n for n in frame.columns if n not in ("column_name", *leave)]
        return frame.select("column_name", F.lit("stat").alias("part"), F.posexplode(F.array(*[
            F.struct(F.lit(n).alias("name"), F.lit(None).cast("double").alias("left"), F.col(n).cast("double").alias("value")) for n in names]))
            .alias("position", "cell")).select("column_name", "part", F.col("position").cast("long"), "cell.*")

    bars = charts.histograms(data, nums, bins).select(
        "column_name", F.lit("bin").alias("part"), F.col("bin").cast("long").alias("position"), F.lit(None).cast("string").alias("name"),
        "left", F.col("count").cast("double").alias("value"))
    out = stats(profile.numeric_stats(data, nums)).union(bars)
    if not others:
        return out
    counts, slots = value_counts_many(texts, others)
    ranked = (ranks_in_groups(counts.select("i", F.col(slots[others[0]]).alias("name"), "cnt"))
              .select(F.element_at(F.array(*map(F.lit, others)), F.col("i") + 1).alias("column_name"), F.lit("value").alias("part"), "position",
                      "name", F.lit(None).cast("double").alias("left"), F.col("cnt").cast("double").alias("value")))
    return out.union(stats(profile.categorical_stats(texts, others), ("mode", "mode_freq"))).union(ranked)


def value_text(df: DataFrame, name: str):
    """A value as text; timestamps with six digits of the second."""
    if kind_of(dtype_of(df, name)) == "datetime":
        return F.date_format(c(name).cast("timestamp_ntz"), "yyyy-MM-dd HH:mm:ss.SSSSSS")
    return c(name).cast("string")


def ranks_in_groups(counts: DataFrame) -> DataFrame:
    """``position`` of each ``name`` within its group ``i``, by ``cnt`` descending, then by name.

    Names with equal counts are ranked in tasks of their own, cut by the name's first characters, so that a column
    whose values all occur once isn't sorted in one task.
    """
    start = F.substring("name", 1, 6)
    sizes = counts.groupBy("i", "cnt", start.alias("start")).agg(F.count(F.lit(1)).alias("size"))
    by_count = sizes.groupBy("i", "cnt").agg(F.sum("size").alias("of_count")).withColumn("before_count", F.coalesce(F.sum("of_count").over(
        Window.partitionBy("i").orderBy(F.desc("cnt")).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    before = sizes.withColumn("before_start", F.coalesce(F.sum("size").over(
        Window.partitionBy("i", "cnt").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    inside = F.row_number().over(Window.partitionBy("i", "cnt", "start").orderBy("name")) - 1
    return (counts.withColumn("start", start).withColumn("inside", inside).join(before.drop("size"), ["i", "cnt", "start"])
            .join(by_count.drop("of_count"), ["i", "cnt"])
            .withColumn("position", (F.col("inside") + F.col("before_start") + F.col("before_count")).cast("long")))


def as_rows(frame: DataFrame, section: str, line_names: set[str] = LINE_NAMES) -> DataFrame:
    """A report section as rows of ``section``, ``line`` (a row of the section), ``statistic`` and ``value``.

    A line is named by the section's text columns and by the place in its column, if it has one.
    """
    named = [f.name for f in frame.schema if f.dataType.simpleString() == "string" and f.name in line_names]
    named += [n for n in ("bin", "rank") if n in frame.columns]
    values = [F.struct(F.lit(n).alias("statistic"), F.col(n).cast("string").alias("value"))
              for n in frame.columns if n not in named]
    line = F.concat_ws(" / ", *[F.col(n).cast("string") for n in named])
    return frame.select(F.lit(section).alias("section"), line.alias("line"), F.inline(F.array(*values)))
