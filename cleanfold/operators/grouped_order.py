"""Ordered windows within groups that stay balanced when one group is huge.

A window partitioned by a store or a customer puts all of that key's rows in
one task; when one key holds a tenth or a third of the table that task
becomes the whole job.  Here each group is cut further into time buckets
(``floor(time / width)``): windows run per (group, bucket), and what a bucket
needs from the buckets before it (running totals, row counts, the last row)
comes from a table of one row per (group, bucket), which is small and
aggregated with partial combining.

Null times form their own bucket, ordered before every other bucket (nulls
first) or dropped by the caller.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cleanfold.functions.columns import c, to_micros

DAY_US = 86_400_000_000
NULL_BUCKET = -(2 ** 62)


def _with_buckets(df: DataFrame, t: str, width_us: int) -> DataFrame:
    us = to_micros(t)
    return df.withColumn("_us", us).withColumn(
        "_tb", F.coalesce(F.floor(us / F.lit(width_us)), F.lit(NULL_BUCKET)).cast("long"))


def running_and_range_totals(df: DataFrame, group: str, t: str, key: str, value: Column,
                             range_us: int, width_us: int = DAY_US) -> DataFrame:
    """Per group in (time, key) order: ``running`` (sum of ``value`` from the group's
    first row to the current one), ``range_sum`` and ``range_count`` over rows of the
    group whose time lies in ``[time - range_us, time]`` (equal times included).

    Rows with a null time are not allowed (filter them first), and ``key`` must be unique.

    Time is cut into spans of ``range_us``, so a range starts in the span before its row's: it holds
    that span's total without what lies before the range's start, and the row's own span up to the row.
    Each row therefore asks for two totals since the start of a span, one at its own time and one at the
    range's start.  They are running sums, so the work is linear however many rows a range holds.  Spans
    are cut into buckets of about ``width_us`` that run in tasks of their own.
    """
    per_span = max(1, -(-range_us // width_us))
    width = -(-range_us // per_span)
    d = df.select(c(group).alias("_g"), c(key).alias("_k"), to_micros(t).alias("_us"), value.cast("double").alias("_val"))
    none = F.lit(None).cast("double")
    events = d.select("_g", "_k", F.inline(F.array(
        F.struct(F.col("_us").alias("_at"), F.lit(1).alias("_row"), F.col("_val").alias("_val")),
        F.struct((F.col("_us") - range_us).alias("_at"), F.lit(0).alias("_row"), none.alias("_val")))))
    span = F.floor(F.col("_at") / F.lit(range_us))
    events = events.withColumn("_span", span).withColumn("_tb", F.floor((F.col("_at") - F.col("_span") * range_us) / F.lit(width)))

    # A range's start comes before the rows of its own time, which belong to the range.
    bucket = Window.partitionBy("_g", "_span", "_tb")
    peers = bucket.orderBy("_at", "_row").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    rows = bucket.orderBy("_at", "_row", "_k").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = events.select("*", F.sum("_val").over(rows).alias("_running"), F.sum("_val").over(peers).alias("_sum"),
                          F.count("_val").over(peers).alias("_values"), F.sum("_row").over(peers).alias("_rows"))

    totals = events.groupBy("_g", "_span", "_tb").agg(F.sum("_val").alias("_bsum"), F.count("_val").alias("_bvalues"), F.sum("_row").alias("_brows"))
    in_span = Window.partitionBy("_g", "_span")
    earlier = in_span.orderBy("_tb").rowsBetween(Window.unboundedPreceding, -1)
    ever = Window.partitionBy("_g").orderBy("_span", "_tb").rowsBetween(Window.unboundedPreceding, -1)
    carry = totals.select(
        F.col("_g").alias("_g2"), F.col("_span").alias("_span2"), F.col("_tb").alias("_tb2"), F.sum("_bsum").over(ever).alias("_before"),
        *[F.coalesce(F.sum(f"_b{n}").over(earlier), F.lit(0)).alias(f"_c{n}") for n in ("sum", "values", "rows")],
        *[F.coalesce(F.sum(f"_b{n}").over(in_span), F.lit(0)).alias(f"_t{n}") for n in ("sum", "values", "rows")])
    placed = local.join(carry, F.col("_g").eqNullSafe(F.col("_g2")) & (F.col("_span") == F.col("_span2")) & (F.col("_tb") == F.col("_tb2")))

    def part(n: str) -> Column:
        so_far = F.coalesce(F.col(f"_{n}"), F.lit(0)) + F.col(f"_c{n}")
        return F.sum(F.when(F.col("_row") == 1, so_far).otherwise(F.col(f"_t{n}") - so_far))

    running = F.when(F.col("_running").isNotNull() | F.col("_before").isNotNull(),
                     F.coalesce("_running", F.lit(0.0)) + F.coalesce("_before", F.lit(0.0)))
    per_row = placed.groupBy("_k").agg(F.max(F.when(F.col("_row") == 1, running)).alias("running"),
                                       F.when(part("values") > 0, part("sum")).alias("range_sum"), part("rows").alias("range_count"))
    return df.join(per_row, F.col("_k") == c(key)).drop("_k")


def ranked_within_groups(df: DataFrame, group: str, t: str, key: str, value: Column,
                         width_us: int = DAY_US) -> DataFrame:
    """Per group, ordered by time (nulls first) then key: ``rn`` (row number),
    ``rk`` (rank by time alone), ``prev_value`` / ``next_value`` (value of the
    row before / after) and ``group_total`` (sum of the group's values)."""
    d = _with_buckets(df.withColumn("_val", value), t, width_us)
    order = [F.col("_us").asc_nulls_first(), c(key).asc()]
    w = Window.partitionBy(c(group), "_tb").orderBy(*order)
    local = d.withColumn("_rn", F.row_number().over(w)) \
        .withColumn("_rk", F.rank().over(Window.partitionBy(c(group), "_tb").orderBy(F.col("_us").asc_nulls_first()))) \
        .withColumn("_lag", F.lag("_val").over(w)).withColumn("_lead", F.lead("_val").over(w)) \
        .withColumn("_first", F.row_number().over(w) == 1) \
        .withColumn("_last", F.row_number().over(Window.partitionBy(c(group), "_tb").orderBy(
            F.col("_us").desc_nulls_last(), c(key).desc())) == 1)
    ordkey = F.struct(F.col("_us").isNotNull().alias("a"), F.col("_us").alias("b"), c(key).alias("c"))
    per = d.groupBy(c(group).alias("_g"), "_tb").agg(
        F.count(F.lit(1)).alias("_size"), F.sum("_val").alias("_bsum"),
        F.max(F.struct(ordkey.alias("o"), F.col("_val").alias("v"))).alias("_lastrow"),
        F.min(F.struct(ordkey.alias("o"), F.col("_val").alias("v"))).alias("_firstrow"))
    wg = Window.partitionBy("_g").orderBy("_tb")
    per = per.withColumn("_offset", F.coalesce(F.sum("_size").over(wg.rowsBetween(Window.unboundedPreceding, -1)),
                                               F.lit(0))) \
        .withColumn("_prevlast", F.lag(F.col("_lastrow.v")).over(wg)) \
        .withColumn("_hasprev", F.lag(F.lit(1)).over(wg).isNotNull()) \
        .withColumn("_nextfirst", F.lead(F.col("_firstrow.v")).over(wg)) \
        .withColumn("_hasnext", F.lead(F.lit(1)).over(wg).isNotNull()) \
        .withColumn("group_total", F.sum("_bsum").over(Window.partitionBy("_g")))
    joined = local.join(per.select("_g", F.col("_tb").alias("_tb2"), "_offset", "_prevlast", "_hasprev",
                                   "_nextfirst", "_hasnext", "group_total"),
                        F.col("_g").eqNullSafe(c(group)) & (F.col("_tb2") == F.col("_tb")))
    return joined.withColumn("rn", (F.col("_offset") + F.col("_rn")).cast("int")) \
        .withColumn("rk", (F.col("_offset") + F.col("_rk")).cast("int")) \
        .withColumn("prev_value", F.when(F.col("_first"), F.when(F.col("_hasprev"), F.col("_prevlast")))
                    .otherwise(F.col("_lag"))) \
        .withColumn("next_value", F.when(F.col("_last"), F.when(F.col("_hasnext"), F.col("_nextfirst")))
                    .otherwise(F.col("_lead"))) \
        .drop("_g", "_tb", "_tb2", "_us", "_val", "_rn", "_rk", "_lag", "_lead", "_first", "_last", "_offset",
              "_prevlast", "_hasprev", "_nextfirst", "_hasnext")


def previous_time(df: DataFrame, group: str, t: str, width_us: int = DAY_US) -> DataFrame:
    """``prev_time``: the group's latest time strictly before each row's time (as-of).

    Rows with a null time are not allowed (filter them first)."""
    d = _with_buckets(df, t, width_us)
    w = Window.partitionBy(c(group), "_tb").orderBy("_us").rangeBetween(Window.unboundedPreceding, -1)
    local = d.withColumn("_prev_local", F.max(c(t)).over(w))
    per = d.groupBy(c(group).alias("_g"), "_tb").agg(F.max(c(t)).alias("_bmax"))
    per = per.withColumn("_carry", F.max("_bmax").over(
        Window.partitionBy("_g").orderBy("_tb").rowsBetween(Window.unboundedPreceding, -1)))
    joined = local.join(per.select("_g", F.col("_tb").alias("_tb2"), "_carry"),
                        F.col("_g").eqNullSafe(c(group)) & (F.col("_tb2") == F.col("_tb")))
    return joined.withColumn("prev_time", F.coalesce("_prev_local", "_carry")) \
        .drop("_g", "_tb", "_tb2", "_us", "_prev_local", "_carry")
