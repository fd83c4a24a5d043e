"""Constant-time placement of rows on shards through a permutation-filled lookup table.

Every shard orders the slots of a prime-sized table by a preference of its own.
The shards take turns, each claiming the first free slot of its order, until the
table is full.  A row goes to the shard that owns the slot of its key's hash.
All shards own almost equally many slots, and when one is added or removed, few
rows move between the others.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from cleanfold.llm.links import fresh_name

#: A prime, at least a hundred times the number of shards for loads within about 1 %.
TABLE_SLOTS = 65_537


def lookup_table(shards: list[str], slots: int = TABLE_SLOTS) -> np.ndarray:
    """The number of the shard that owns each slot.  ``slots`` must be a prime above the number of shards."""
    if not shards or len(set(shards)) != len(shards):
        raise ValueError("shards must have distinct names, at least one")
    if slots <= len(shards) or any(slots % d == 0 for d in range(2, int(slots ** 0.5) + 1)):
        raise ValueError("slots must be a prime above the number of shards")
    names = [s.encode() for s in shards]
    place = [xxh64_intdigest(s, 1) % slots for s in names]
    step = [xxh64_intdigest(s, 2) % (slots - 1) + 1 for s in names]
    owner, free = [-1] * slots, slots
    while True:
        for i in range(len(shards)):
            at = place[i]
            while owner[at] >= 0:
                at = (at + step[i]) % slots
            owner[at], place[i] = i, (at + step[i]) % slots
            free -= 1
            if not free:
                return np.array(owner, dtype=np.int32)


def with_shards(df: DataFrame, shards: list[str], key: str = "doc_id", slots: int = TABLE_SLOTS,
                name: str = "shard") -> DataFrame:
    """Add the name of the shard that each row's key belongs to.

    Rows with equal keys go to the same shard, and so do all rows with a null key.  The
    table is broadcast; it has ``slots`` rows whatever the data.  No row of ``df`` moves.
    A column called ``name`` is replaced.
    """
    spark, slot = df.sparkSession, fresh_name(df, "slot")
    owner = lookup_table(shards, slots)
    table = spark.createDataFrame([(i, shards[o]) for i, o in enumerate(owner.tolist())], f"`{slot}` long, `{name}` string")
    placed = df.withColumn(slot, F.pmod(F.xxhash64(F.col(key)), F.lit(slots)))
    return placed.drop(name).join(F.broadcast(table), slot).drop(slot)


def write_shards(df: DataFrame, folder: str, shards: list[str], key: str = "doc_id", slots: int = TABLE_SLOTS,
                 name: str = "shard", tasks_per_shard: int = 1) -> None:
    """Write the rows as Parquet, one subfolder for each shard, each written by ``tasks_per_shard`` tasks."""
    salt = F.pmod(F.xxhash64(*(F.col(f"`{c}`") for c in df.columns)), F.lit(tasks_per_shard))
    (with_shards(df, shards, key, slots, name).repartition(len(shards) * tasks_per_shard, F.col(name), salt)
     .write.partitionBy(name).parquet(folder))
