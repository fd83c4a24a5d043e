"""Row order without a single-partition window.

Operations that depend on row order (dense positions, forward and backward
fills, interpolation) would naively use a window with no ``PARTITION BY``,
which moves the whole table into one task.  Instead the order key is cut into
buckets at fixed boundaries taken from approximate quantiles of the key; each
bucket is ordered by its own window task, and a small per-bucket table (one
row per bucket, so its size is bounded by the bucket count, never by the data)
carries offsets or the last known value across bucket edges.

Bucket boundaries become literals of the plan, so a recomputed task after a
lost executor places every row in the same bucket again and the results do
not depend on how the input was split.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cleanfold.functions.columns import c, dtype_of, from_micros, kind_of, to_micros
from cleanfold.session import checkpoint

# Rows per ordering bucket aimed for; a bucket is one window task.
ROWS_PER_BUCKET = 2_000_000
MAX_BUCKETS = 8192


def bucket_count(n: int, spark=None) -> int:
    want = max(1, math.ceil(n / ROWS_PER_BUCKET))
    if spark is not None:
        want = max(want, int(spark.sparkContext.defaultParallelism))
    return int(min(MAX_BUCKETS, want, max(n, 1)))


def _order_value(df: DataFrame, key: str):
    """An orderable numeric stand-in for the key (microseconds for datetimes), or None."""
    kind = kind_of(dtype_of(df, key))
    if kind == "numeric":
        return c(key)
    if kind == "datetime":
        return to_micros(key)
    return None


def key_bounds(df: DataFrame, value: Column, buckets: int) -> list:
    """Sorted distinct boundary values splitting a numeric key into about ``buckets`` ranges."""
    if buckets <= 1:
        return []
    probs = [i / buckets for i in range(1, buckets)]
    row = df.agg(F.percentile_approx(value, probs, 10000).alias("b")).first()
    vals = row["b"] or []
    return sorted(set(v for v in vals if v is not None))


def bucket_of(key_col: Column, bounds: list) -> Column:
    """Bucket index of a key: a balanced tree of comparisons against ``bounds``.

    Bucket ``i`` holds keys in ``[bounds[i-1], bounds[i])``; null keys fall in the
    last bucket, matching an ascending order with nulls last.
    """
    def tree(lo: int, hi: int) -> Column:
        if lo == hi:
            return F.lit(lo)
        mid = (lo + hi) // 2
        return F.when(key_col < F.lit(bounds[mid]), tree(lo, mid)).otherwise(tree(mid + 1, hi))
    return tree(0, len(bounds))


def _bucketed(df: DataFrame, key: str, n: int | None = None):
    value = _order_value(df, key)
    if value is None:
        raise ValueError(f"ordered operations need a numeric or datetime key, not {key!r}")
    spark = df.sparkSession
    if n is None:
        n = df.count()
    bounds = key_bounds(df, value, bucket_count(n, spark))
    return df.withColumn("_bucket", bucket_of(value, bounds))


def _offsets(sizes: DataFrame) -> DataFrame:
    """Running offset per bucket over a table of one row per bucket."""
    w = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    return sizes.withColumn("_offset", F.coalesce(F.sum("_size").over(w), F.lit(0)))


def assign_positions(df: DataFrame, order_by, name: str = "row_pos",
                     tiebreak: list[str] | None = None, n: int | None = None) -> DataFrame:
    """Add a dense 0-based position in ``order_by`` order (ascending, nulls last).

    ``order_by`` is a column name or a list of sort expressions.  The order
    must be total for positions to be repeatable: give a unique key, or
    ``tiebreak`` columns that make it unique.

    A single numeric or datetime key is bucketed at approximate-quantile
    boundaries (plan literals).  Any other order is range-partitioned by
    Spark's sort, the partition of every row is stored with a checkpoint, and
    positions are offsets of those stored partitions plus a rank within each.
    """
    tiebreak = list(tiebreak or [])
    if isinstance(order_by, str) and not tiebreak and _order_value(df, order_by) is not None:
        d = _bucketed(df, order_by, n)
        order = [c(order_by).asc_nulls_last()]
        sizes = d.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_size"))
        local = d.withColumn("_local", F.row_number().over(Window.partitionBy("_bucket").orderBy(*order)) - 1)
    else:
        order = ([c(order_by).asc_nulls_last()] if isinstance(order_by, str) else list(order_by)) \
            + [c(t).asc_nulls_last() for t in tiebreak]
        d = checkpoint(df.orderBy(*order).withColumn("_bucket", F.spark_partition_id()))
        sizes = d.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_size"))
        local = d.withColumn("_local", F.row_number().over(Window.partitionBy("_bucket").orderBy(*order)) - 1)
    offsets = _offsets(sizes)
    out = local.join(F.broadcast(offsets.select("_bucket", "_offset")), "_bucket") \
        .withColumn(name, (F.col("_offset") + F.col("_local")).cast("long"))
    return out.drop("_bucket", "_local", "_offset")


def _as_orderable(df: DataFrame, col: str):
    """Value used for carrying/interpolating: microseconds for datetimes."""
    dt = dtype_of(df, col)
    if kind_of(dt) == "datetime":
        return to_micros(col), dt, True
    return c(col), dt, False


def fill_directional(df: DataFrame, cols: list[str], order_by: str, direction: str = "forward",
                     tiebreak: list[str] | None = None) -> DataFrame:
    """Fill nulls with the nearest earlier (forward) or later (backward) non-null value.

    Leading nulls (forward) or trailing nulls (backward) stay null.  The fill
    crosses bucket edges, including runs of buckets with no value at all.
    """
    if direction not in ("forward", "backward"):
        raise ValueError(f"unknown fill direction: {direction}")
    if not cols:
        return df
    d = _bucketed(df, order_by)
    keys = [c(order_by)] + [c(t) for t in (tiebreak or [])]
    okey = F.struct(*keys)
    # Both directions use a frame growing from the start of the bucket (linear time):
    # backward fills walk the bucket in descending order.
    if direction == "forward":
        order = [k.asc_nulls_last() for k in keys]
    else:
        order = [k.desc_nulls_first() for k in keys]
    w_local = Window.partitionBy("_bucket").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)

    # Last (or first) non-null value of every bucket: one row per bucket.
    edge_aggs = []
    for i, col in enumerate(cols):
        s = F.when(c(col).isNotNull(), F.struct(okey.alias("k"), c(col).alias("v")))
        edge_aggs.append((F.max(s) if direction == "forward" else F.min(s)).alias(f"_e{i}"))
    edges = d.groupBy("_bucket").agg(*edge_aggs)
    w_edges = Window.orderBy(F.col("_bucket").asc() if direction == "forward" else F.col("_bucket").desc()) \
        .rowsBetween(Window.unboundedPreceding, -1)
    carry_cols = []
    for i, _ in enumerate(cols):
        carry_cols.append(F.last(F.col(f"_e{i}.v"), ignorenulls=True).over(w_edges).alias(f"_carry{i}"))
    carries = edges.select("_bucket", *carry_cols)

    filled = d
    for i, col in enumerate(cols):
        filled = filled.withColumn(f"_loc{i}", F.last(c(col), ignorenulls=True).over(w_local))
    filled = filled.join(F.broadcast(carries), "_bucket", "left")
    out_cols = []
    for f in df.schema.fields:
        if f.name in cols:
            i = cols.index(f.name)
            out_cols.append(F.coalesce(c(f.name), F.col(f"_loc{i}"), F.col(f"_carry{i}"))
                            .cast(f.dataType).alias(f.name))
        else:
            out_cols.append(c(f.name))
    return filled.select(*out_cols)


def interpolate_linear(df: DataFrame, cols: list[str], order_by: str) -> DataFrame:
    """Linear interpolation on dense row position between the nearest known values.

    Leading nulls stay null and trailing nulls take the last known value.
    Datetimes interpolate in microseconds and round down; numbers in double.
    Known values are never changed, even when they are out of order.
    """
    if not cols:
        return df
    pos = "_ipos"
    n_rows = df.count()
    d = assign_positions(df, order_by, pos, n=n_rows)
    # Positions are dense in [0, n), so equal-width buckets of positions are balanced;
    # small tables are still spread over all cores.
    parallel = int(df.sparkSession.sparkContext.defaultParallelism)
    buckets = max(parallel, math.ceil(max(n_rows, 1) / ROWS_PER_BUCKET))
    per = max(1, math.ceil(max(n_rows, 1) / buckets))
    d = d.withColumn("_bucket", F.floor(F.col(pos) / F.lit(per)).cast("long"))

    vals = {}
    for i, col in enumerate(cols):
        v, dt, is_time = _as_orderable(df, col)
        vals[col] = (i, v, dt, is_time)
        d = d.withColumn(f"_v{i}", v if is_time else v.cast("double"))

    w_before = Window.partitionBy("_bucket").orderBy(F.col(pos).asc()).rowsBetween(Window.unboundedPreceding, 0)
    # The next known value walks the bucket backwards, so both frames grow from a bucket
    # edge and take linear time.
    w_after = Window.partitionBy("_bucket").orderBy(F.col(pos).desc()).rowsBetween(Window.unboundedPreceding, 0)
    edge_aggs = []
    for i, _ in enumerate(cols):
        s = F.when(F.col(f"_v{i}").isNotNull(), F.struct(F.col(pos).alias("p"), F.col(f"_v{i}").alias("v")))
        edge_aggs += [F.max(s).alias(f"_last{i}"), F.min(s).alias(f"_first{i}")]
    edges = d.groupBy("_bucket").agg(*edge_aggs)
    up = Window.orderBy(F.col("_bucket").asc()).rowsBetween(Window.unboundedPreceding, -1)
    down = Window.orderBy(F.col("_bucket").desc()).rowsBetween(Window.unboundedPreceding, -1)
    carry_cols = []
    for i, _ in enumerate(cols):
        carry_cols.append(F.last(F.col(f"_last{i}"), ignorenulls=True).over(up).alias(f"_cp{i}"))
        carry_cols.append(F.last(F.col(f"_first{i}"), ignorenulls=True).over(down).alias(f"_cn{i}"))
    carries = edges.select("_bucket", *carry_cols)

    for i, _ in enumerate(cols):
        s = F.when(F.col(f"_v{i}").isNotNull(), F.struct(F.col(pos).alias("p"), F.col(f"_v{i}").alias("v")))
        d = d.withColumn(f"_lp{i}", F.last(s, ignorenulls=True).over(w_before))
        d = d.withColumn(f"_ln{i}", F.last(s, ignorenulls=True).over(w_after))
    d = d.join(F.broadcast(carries), "_bucket", "left")

    out_cols = []
    for f in df.schema.fields:
        if f.name not in vals:
            out_cols.append(c(f.name))
            continue
        i, _, dt, is_time = vals[f.name]
        prev = F.coalesce(F.col(f"_lp{i}"), F.col(f"_cp{i}"))
        nxt = F.coalesce(F.col(f"_ln{i}"), F.col(f"_cn{i}"))
        p = F.col(pos)
        if is_time:
            dec = "decimal(38,0)"
            span = (nxt["v"].cast(dec) - prev["v"].cast(dec)) * (p - prev["p"]).cast(dec)
            step = F.floor(span / (nxt["p"] - prev["p"]).cast(dec))
            inter = from_micros((prev["v"].cast(dec) + step).cast("long"))
            fill = F.when(prev.isNull(), F.lit(None)).when(nxt.isNull(), from_micros(prev["v"])) \
                .otherwise(inter)
            out_cols.append(F.coalesce(c(f.name).cast("timestamp_ntz"), fill).cast(dt).alias(f.name))
        else:
            inter = prev["v"] + (nxt["v"] - prev["v"]) * (p - prev["p"]) / (nxt["p"] - prev["p"])
            fill = F.when(prev.isNull(), F.lit(None)).when(nxt.isNull(), prev["v"]).otherwise(inter)
            out_cols.append(F.coalesce(c(f.name).cast("double"), fill).alias(f.name))
    return d.select(*out_cols)


def running_total(df: DataFrame, order_by: str, value: str, name: str) -> DataFrame:
    """Running sum of ``value`` in ``order_by`` order (rows with equal keys are summed
    in their bucket order), without a one-task window: a window per bucket plus
    the totals of the earlier buckets."""
    d = _bucketed(df, order_by)
    w = Window.partitionBy("_bucket").orderBy(c(order_by)).rowsBetween(Window.unboundedPreceding, 0)
    totals = d.groupBy("_bucket").agg(F.sum(c(value)).alias("_tot"))
    carry = totals.withColumn("_carry", F.coalesce(F.sum("_tot").over(
        Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    return d.withColumn("_local", F.sum(c(value)).over(w)) \
        .join(F.broadcast(carry.select("_bucket", "_carry")), "_bucket") \
        .withColumn(name, F.col("_carry") + F.col("_local")).drop("_bucket", "_local", "_carry")
