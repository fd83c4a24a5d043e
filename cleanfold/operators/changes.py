"""What changed between two states of a table: cells by key, or distributions by period."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cleanfold.functions.columns import c, dtype_of, kind_of, nan_to_null
from cleanfold.operators.columns import snake_case
from cleanfold.operators.ordering import bucket_count, bucket_of


def _differs(a: Column, b: Column, kind: str) -> Column:
    if kind != "numeric":
        return a != b
    a, b = a.cast("double"), b.cast("double")
    return F.abs(a - b) > 1e-12 * F.greatest(F.abs(a), F.abs(b))


def cell_changes(before: DataFrame, after: DataFrame, key: str) -> DataFrame:
    """Per column of ``before``: whether ``after`` lacks it, and the cells filled, changed and still null.

    Rows are matched on ``key``, which must be unique; ``after`` may have snake-case names.  ``rows_removed`` counts
    the rows of ``before`` that ``after`` lacks.  NaN counts as null.  Numbers differ by more than 1e-12 of
    the larger one, whatever their types; everything else differs exactly.
    """
    names = {n: n if n in after.columns else snake_case(n) for n in before.columns if n != key}
    found = {n: other for n, other in names.items() if other in after.columns}
    old = nan_to_null(before).select(c(key).alias("key"), *[c(n).alias(f"a{i}") for i, n in enumerate(names)])
    new = nan_to_null(after).select(c(key).alias("key"), F.lit(True).alias("kept"),
                                    *[c(found[n]).alias(f"b{i}") for i, n in enumerate(names) if n in found])
    counts = [F.count_if(F.col("kept").isNull()).alias("rows_removed")]
    for i, n in enumerate(names):
        if n in found:
            a, b = F.col(f"a{i}"), F.col(f"b{i}")
            counts += [F.count_if(a.isNull() & b.isNotNull()).alias(f"filled{i}"),
                       F.count_if(_differs(a, b, kind_of(dtype_of(before, n)))).alias(f"changed{i}"),
                       F.count_if(F.col("kept") & a.isNull() & b.isNull()).alias(f"null{i}")]
    row = old.join(new, "key", "left").agg(*counts)
    none = F.lit(None).cast("long")
    return row.select(F.inline(F.array(*[F.struct(
        F.lit(n).alias("column_name"), F.lit(n not in found).alias("dropped"),
        *[(F.col(f"{of}{i}") if n in found else none).alias(name)
          for of, name in (("filled", "filled"), ("changed", "changed"), ("null", "still_null"))],
        F.col("rows_removed")) for i, n in enumerate(names)])))


def drift(df: DataFrame, is_after: Column, exclude=()) -> DataFrame:
    """Per column, how far its missing values and its distribution moved between two periods.

    ``is_after`` tells newer rows (true) from older ones (false); rows where it is null are left out.  ``shift`` is the largest
    difference between the periods' shares of values up to any number, for numeric columns, and
    half the sum of differences between all values' shares for others.  It is null if a period has no values.
    """
    cols = [n for n in df.columns if n not in exclude]
    data = nan_to_null(df.withColumn("_after", is_after).where("_after IS NOT NULL"))
    numeric = [n for n in cols if kind_of(dtype_of(df, n)) == "numeric"]
    later, known = F.col("_after"), {n: c(n).isNotNull() for n in cols}
    rows = data.count()
    # Numbers are cut into ranges, so that no task adds up a whole column in order.
    cuts = [i / bucket_count(rows, df.sparkSession) for i in range(1, bucket_count(rows, df.sparkSession))] or [0.5]
    totals = data.agg(F.count_if(later).alias("after"), F.count_if(~later).alias("before"),
                      *[F.count_if(later & known[n]).alias(f"after_{i}") for i, n in enumerate(cols)],
                      *[F.count_if(~later & known[n]).alias(f"before_{i}") for i, n in enumerate(cols)],
                      *[F.percentile_approx(c(n).cast("double"), cuts, 1000).alias(f"cuts_{i}") for i, n in enumerate(cols) if n in numeric]
                      ).first()
    cells = []
    for i, n in enumerate(cols):
        number = c(n).cast("double") + 0.0 if n in numeric else F.lit(None).cast("double")
        bucket = bucket_of(number, sorted(set(totals[f"cuts_{i}"] or []))) if n in numeric else F.lit(None)
        text = (number if dtype_of(df, n).typeName() in ("double", "float") else c(n)).cast("string")
        cells.append(F.when(known[n], F.struct(F.lit(i).alias("i"), bucket.cast("int").alias("bucket"), number.alias("number"), text.alias("text"))))
    values = (data.select("_after", F.explode(F.array_compact(F.array(*cells))).alias("cell")).groupBy("cell.i", "cell.bucket", "cell.number", "cell.text")
              .agg(F.count_if(later).alias("a"), F.count_if(~later).alias("b")))
    sizes = df.sparkSession.createDataFrame([(i, n, totals[f"before_{i}"], totals[f"after_{i}"]) for i, n in enumerate(cols)],
                                            "i int, column_name string, before long, after long")
    gap = F.col("a") / F.nullif("after", F.lit(0)) - F.col("b") / F.nullif("before", F.lit(0))
    values = values.join(F.broadcast(sizes), "i").select("i", "bucket", "number", "a", "b", gap.alias("gap"))
    before_bucket = Window.partitionBy("i").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    carried = (values.where("number IS NOT NULL").groupBy("i", "bucket").agg(F.sum("gap").alias("total"))
               .select("i", "bucket", F.coalesce(F.sum("total").over(before_bucket), F.lit(0.0)).alias("carry")))
    up_to = Window.partitionBy("i", "bucket").orderBy("number")
    moved = (values.where("number IS NOT NULL").withColumn("inside", F.sum("gap").over(up_to)).join(carried, ["i", "bucket"])
             .groupBy("i").agg(F.max(F.abs(F.col("carry") + F.col("inside"))).alias("largest")))
    summed = values.groupBy("i").agg((F.sum(F.abs("gap")) / 2).alias("half"), F.count_if(F.expr("a > 0 AND b = 0")).alias("new_values"),
                                     F.count_if(F.expr("b > 0 AND a = 0")).alias("gone_values"))
    missing = lambda period: (1 - F.col(period) / F.nullif(F.lit(totals[period]), F.lit(0))).alias(f"missing_{period}")
    is_number = F.col("column_name").isin(numeric)
    # Sums of shares may end a rounding error beyond 1.
    shift = F.when(F.expr("before > 0 AND after > 0"), F.least(F.when(is_number, F.col("largest")).otherwise(F.col("half")), F.lit(1.0)))
    return (sizes.join(summed, "i", "left").join(moved, "i", "left")
            .select("column_name", missing("before"), missing("after"), shift.alias("shift"),
                    *[F.coalesce(n, F.lit(0)).cast("long").alias(n) for n in ("new_values", "gone_values")]))
