"""Shared steps of the operators that link similar rows: splitting large buckets, whole groups, components."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cleanfold.session import checkpoint, scratch_path

#: Rows of one bucket that are compared with each other at once.  A larger bucket is cut into blocks
#: of about this size, and every pair of blocks becomes a group of its own, so no task holds a whole
#: bucket, however many rows share it.
BLOCK_ROWS = 2048


def fresh_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores before it until no column of ``df`` has it (case ignored)."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name = "_" + name
    return name


def stored(df: DataFrame, kind: str) -> DataFrame:
    """Write a table to the shared checkpoint folder and read it again: a cut of lineage in compact form."""
    spark = df.sparkSession
    path = scratch_path(spark, kind)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def comparison_groups(rows: DataFrame, bucket: list[str], row_key: str, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Deal rows that share a bucket into groups in which each pair of them meets.

    Adds ``group`` (long), ``block`` and ``within`` (true where the group holds
    a single block, all of whose pairs are meant; else only pairs across its two
    blocks are).  Each pair of a bucket is meant in exactly one group.  Rows alone
    in their bucket are left out.  Read ``rows`` from a stored table: it is used twice.
    """
    sizes = rows.groupBy(*bucket).agg(F.count(F.lit(1)).alias("_rows")).where("_rows > 1")
    blocks = F.ceil(F.col("_rows") / F.lit(block_rows))
    return (rows.join(sizes, bucket)
            .withColumn("_blocks", blocks)
            .withColumn("block", F.pmod(F.xxhash64(F.lit("block"), row_key), F.col("_blocks")))
            .withColumn("_other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("_blocks") - 1)))
            .withColumn("within", F.col("block") == F.col("_other"))
            .withColumn("group", F.xxhash64(*bucket, F.least("block", "_other"), F.greatest("block", "_other")))
            .drop("_rows", "_blocks", "_other"))


def whole_groups(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Re-cut batches that are sorted by ``key`` so that each table holds whole groups only."""
    rest: pa.Table | None = None
    for batch in batches:
        if not batch.num_rows:
            continue
        table = pa.Table.from_batches([batch])
        table = pa.concat_tables([rest, table]) if rest is not None else table
        keys = table.column(key).to_numpy()
        cut = int(np.searchsorted(keys, keys[-1], side="left"))
        if cut:
            yield table.slice(0, cut)
        rest = table.slice(cut)
    if rest is not None:
        yield rest


def roots(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each of ``n`` items the smallest item that the links ``a[i] - b[i]`` connect it with."""
    root = np.arange(n)
    while True:
        low = np.minimum(root[a], root[b])
        if np.array_equal(root[a], root[b]):
            return root
        np.minimum.at(root, root[a], low)
        np.minimum.at(root, root[b], low)
        while not np.array_equal(root, up := root[root]):
            root = up


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (the smallest node reachable) of every node of ``links(src, dst)``.

    Each pass hangs the neighbours of every node on the smallest of them, first
    the larger ones and then the smaller ones, until only stars are left; the number
    of passes grows with the logarithm of the longest chain.  A node's smallest
    neighbour is found by a partial aggregate and joined back, so a node with very
    many links is not gathered anywhere.  Each pass is checkpointed.
    """
    def low(pairs: DataFrame) -> DataFrame:
        return pairs.groupBy("u").agg(F.min("v").alias("m"))

    edges = checkpoint(links.select(F.greatest("src", "dst").alias("u"), F.least("src", "dst").alias("v"))
                       .where("u <> v").distinct())
    before = None
    while True:
        both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = (both.join(low(both), "u").where("v > u")
                 .select(F.col("v").alias("u"), F.least("u", "m").alias("v")).where("u <> v").distinct())
        small = large.join(low(large), "u")
        edges = checkpoint(small.select(F.col("v").alias("u"), F.col("m").alias("v")).where("u <> v")
                           .union(small.select("u", F.col("m").alias("v"))).distinct())
        state = edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("u", "v"))).first()
        if state == before:
            break
        before = state
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).union(
        edges.select(F.col("v"), F.col("v")).distinct())
