"""Value frequencies of many columns in one shuffle, and bounded top-k.

Columns of different types are unpivoted into typed slots of one struct, so a
single ``groupBy`` counts every (column, value) pair with map-side combining
while values keep their own type for ordering (numbers compare as numbers,
text by code point).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cleanfold.functions.columns import FLOAT_TYPES, c, dtype_of

TOPK_BUCKETS = 64


def slot_name(dt: T.DataType) -> str:
    return "s_" + "".join(ch if ch.isalnum() else "_" for ch in dt.simpleString())


def value_counts_many(df: DataFrame, cols: list[str], as_text: bool = False) -> tuple[DataFrame, dict]:
    """Frame of ``(i, <typed slots>, cnt)``: one row per column index and non-null value.

    With ``as_text`` every value is cast to text into a single slot ``v``.
    Returns the frame and the slot each column uses.
    """
    types = {n: (T.StringType() if as_text else dtype_of(df, n)) for n in cols}
    slots = {}
    for n in cols:
        slots.setdefault(slot_name(types[n]), types[n])
    names = sorted(slots)
    entries = []
    for i, n in enumerate(cols):
        v = c(n)
        if isinstance(dtype_of(df, n), FLOAT_TYPES):
            v = F.nanvl(v, F.lit(None).cast(dtype_of(df, n)))
        if as_text:
            v = v.cast("string")
        fields = [F.lit(i).alias("i")] + [
            (v if slot_name(types[n]) == sn else F.lit(None).cast(slots[sn])).alias(sn) for sn in names]
        entries.append(F.when(v.isNotNull(), F.struct(*fields)))
    pairs = df.select(F.explode(F.array(*entries)).alias("e")).where(F.col("e").isNotNull()) \
        .select(F.col("e.i").alias("i"), *[F.col(f"e.{sn}").alias(sn) for sn in names])
    counted = pairs.groupBy("i", *names).agg(F.count(F.lit(1)).alias("cnt"))
    return counted, {n: slot_name(types[n]) for n in cols}


def top_k_per_group(df: DataFrame, group: list[str], order, k: int, spread_by=None,
                    buckets: int = TOPK_BUCKETS) -> DataFrame:
    """The first ``k`` rows of every group in ``order``, with a rank column ``_rank``.

    Two stages keep any one group off a single task: rows are first ranked
    within (group, hash bucket of ``spread_by``) and cut to ``k`` per bucket,
    then at most ``k * buckets`` rows per group are ranked again.
    """
    spread = spread_by if spread_by is not None else F.rand(7)
    stage = df.withColumn("_spread", F.pmod(F.hash(spread), F.lit(buckets)))
    w1 = Window.partitionBy(*group, "_spread").orderBy(*order)
    cut = stage.withColumn("_r1", F.row_number().over(w1)).where(F.col("_r1") <= k)
    w2 = Window.partitionBy(*group).orderBy(*order)
    return cut.withColumn("_rank", F.row_number().over(w2)).where(F.col("_rank") <= k) \
        .drop("_spread", "_r1")
