"""Whitening of embeddings over distinct vectors, each weighted by its number of copies.

Equal vectors are one row with a weight.  The weighted covariance comes from a matrix product per
task, of vectors centred before multiplying, and only sums of the size of one such product
reach the driver.  Each distinct vector is then projected once and joined back to its rows.

Vectors hold whole numbers (quantized components), so sums are exact and a common offset of all
components, however large, costs no precision.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cleanfold.llm.links import fresh_name, stored

#: Vectors that hold more than one in this many rows are broadcast when rows are joined, so there are fewer than this.
HEAVY_SHARE = 1000


class Whitening(NamedTuple):
    """What was fitted: ``n`` vectors; each component's variance as a share of the total, largest first."""

    n: int
    explained: list[float]
    #: Largest absolute entry of the whitened vectors' covariance minus the identity.
    identity_error: float


def _matrix(column: pa.ListArray, width: int) -> np.ndarray:
    return column.flatten().to_numpy().reshape(-1, width)


def _total(df: DataFrame, column: str, width: int, part: Callable[[np.ndarray, np.ndarray], np.ndarray], kind: str) -> np.ndarray:
    """Sum ``part(vectors, weights)`` over all rows; each task adds up its own, Spark adds up the tasks, entry by entry."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = [part(_matrix(b.column(column), width), b.column("weight").to_numpy()).ravel() for b in batches if b.num_rows]
        if sums:
            total = np.sum(sums, axis=0)
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], ["at", "value"])

    found = df.select(column, "weight").mapInArrow(add, f"at long, value {kind}").groupBy("at").agg(F.sum("value").alias("value"))
    return np.array([r["value"] for r in found.orderBy("at").collect()])


def _outer(vectors: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return (vectors * weights[:, None]).T @ vectors


def _squares(scaled: np.ndarray) -> pa.Array:
    """Exact sums of squares of the rows, as decimals."""
    if not scaled.size or float(np.abs(scaled).max()) ** 2 * scaled.shape[1] < 2 ** 62:
        return pa.array((scaled * scaled).sum(axis=1)).cast(pa.decimal128(38, 0))
    return pa.array([sum(x * x for x in row) for row in scaled.tolist()], pa.decimal128(38, 0))


def whiten(df: DataFrame, vector: str = "vector", n_components: int = 32, count_copies: bool = True,
           name: str = "whitened", deviation: str = "deviation") -> tuple[DataFrame, Whitening | None]:
    """Add the whitened ``vector`` of each row: its first ``n_components`` principal components, each with variance one.

    ``vector`` is an array of whole numbers.  Rows where it is null, empty or holds a null are dropped, and so
    are vectors of another length than most (the longer of equally frequent lengths counts).  Repeated
    vectors count as often as they occur, or once if ``count_copies`` is false.  ``deviation`` is the exact sum
    over dimensions of ``(n x - S)²``, where S sums x over the n vectors.  Components without variance are left out, so equal
    vectors alone give empty arrays.  A table without vectors gives no rows, and None for the fit.  Columns with the
    names of the new ones are replaced.
    """
    x = F.col(f"`{vector}`")
    usable = df.where((F.size(x) > 0) & F.forall(x, lambda c: c.isNotNull()))
    lengths = usable.groupBy(F.size(x).alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    names = {c: fresh_name(df, c) for c in ("x", "w", "d")}
    kept = [F.col(f"`{c}`") for c in df.columns if c not in (name, deviation)]
    if lengths is None:
        return usable.select(*kept, F.array().cast("array<double>").alias(name), F.lit(None).cast("decimal(38,0)").alias(deviation)), None
    width = lengths["length"]
    usable = usable.where(F.size(x) == width)
    distinct = stored(usable.groupBy(x.cast("array<long>").alias("x")).agg(F.count("*").alias("copies"))
                      .withColumn("weight", F.col("copies") if count_copies else F.lit(1).cast("long")), "distinct_vectors")
    rows, n = distinct.agg(F.sum("copies"), F.sum("weight")).first()
    sums = _total(distinct, "x", width, lambda v, w: w @ v, "long")
    whole, rest = sums // n, sums % n / n

    def centred(vectors: np.ndarray) -> np.ndarray:
        return (vectors - whole).astype(np.float64) - rest

    covariance = _total(distinct, "x", width, lambda v, w: _outer(centred(v), w), "double").reshape(width, width) / n
    variance, axes = np.linalg.eigh((covariance + covariance.T) / 2)
    variance, axes = variance[::-1], axes[:, ::-1]
    some = int((variance[:n_components] > max(variance[0], 0) * width * np.finfo(float).eps).sum())
    onto = axes[:, :some] / np.sqrt(variance[:some])

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = _matrix(batch.column("x"), width)
            at = pa.array(np.arange(len(vectors) + 1) * some, pa.int32())
            yield pa.RecordBatch.from_arrays(
                [batch.column("x"), batch.column("copies"), batch.column("weight"), _squares(vectors * n - sums),
                 pa.ListArray.from_arrays(at, pa.array((centred(vectors) @ onto).ravel()))], ["x", "copies", "weight", "d", "w"])

    projected = stored(distinct.mapInArrow(project, "x array<long>, copies long, weight long, d decimal(38,0), w array<double>"),
                       "whitened_vectors")
    error = 0.0
    if some:
        mean = _total(projected, "w", some, lambda v, w: w @ v, "double") / n
        error = np.abs(_total(projected, "w", some, lambda v, w: _outer(v - mean, w), "double").reshape(some, some) / n - np.eye(some)).max()
    fitted = Whitening(n, (variance[:some] / variance.sum()).tolist(), float(error))

    by_vector = projected.select("copies", *(F.col(c).alias(names[c]) for c in names))
    is_heavy = F.col("copies") * HEAVY_SHARE > rows
    keyed = usable.withColumn(names["x"], x.cast("array<long>"))
    heavy = F.broadcast(by_vector.where(is_heavy).drop("copies"))
    joined = (keyed.join(heavy, names["x"])
              .unionByName(keyed.join(heavy, names["x"], "left_anti").join(by_vector.where(~is_heavy).drop("copies"), names["x"])))
    return joined.select(*kept, F.col(names["w"]).alias(name), F.col(names["d"]).alias(deviation)), fitted
