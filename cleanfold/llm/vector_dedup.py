"""Near-duplicate embeddings by lattice hashing.

Each table projects a unit vector at random onto eight dimensions and files it in the
cell of the nearest E8 lattice point.  The vector also visits the next nearest
cells, so that close vectors meet even where a cell border runs between them.
Vectors that meet are compared by cosine, so no link is wrong; the tables make
it unlikely that one is missed (below one in a thousand at cosine 0.93).

Equal vectors are one class with a number of copies.  A pair of classes may meet in
several cells; only the first of these counts it, so links are counted where they
are found and pairs never leave their task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cleanfold.llm.lattice import cells
from cleanfold.llm.links import comparison_groups, connected_components, roots, whole_groups
from cleanfold.session import checkpoint

TABLES = 4
NEIGHBOURS = 4
#: Length of a projected unit vector in lattice units.  Cells hold fewer vectors as it grows (by about its
#: eighth power), which suits larger corpora with more tables.
SCALE = 1.5
#: Links whose first meeting cell is worked out at once.
_PAIRS = 1 << 17


def lattice_cells(unit: np.ndarray, tables: int, neighbours: int, scale: float) -> np.ndarray:
    """Hashed cells ``(row, table, 1 + neighbours)`` of unit vectors, each vector's own cell first."""
    rng = np.random.default_rng(unit.shape[1])
    odd = rng.integers(0, 2 ** 62, 8) * 2 + 1
    found = np.empty((len(unit), tables, 1 + neighbours), dtype=np.int64)
    for t in range(tables):
        onto = rng.normal(size=(unit.shape[1], 8)) * (scale / np.sqrt(8))
        found[:, t] = (2 * cells(unit @ onto, neighbours)).astype(np.int64) @ odd
    return found


def _first_meeting(own_a, own_b, visits_a, visits_b, table: int, cell: int) -> np.ndarray:
    """Whether this table and cell are the first where each pair meets with one of them at home."""
    at_a = (own_a == own_b) | (own_a[:, :, None] == visits_b).any(axis=2)
    at_b = (own_a == own_b) | (own_b[:, :, None] == visits_a).any(axis=2)
    earlier = (at_a | at_b)[:, :table].any(axis=1)
    low = np.where(at_a & at_b, np.minimum(own_a, own_b), np.where(at_a, own_a, own_b))[:, table]
    return ~earlier & (low == cell)


def _linked(table: dict[str, np.ndarray], unit: np.ndarray, cosine: float, tables: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of one group that are close and count here."""
    close = np.triu(unit @ unit.T >= cosine, 1)
    if not table["within"][0]:
        close &= table["block"][:, None] != table["block"]
    a, b = np.nonzero(close)
    if not len(a):
        return a, b
    places = np.stack(table["places"]).reshape(len(unit), tables, -1)
    own, visits = places[:, :, 0], places[:, :, 1:]
    here = [_first_meeting(own[x], own[y], visits[x], visits[y], table["slot"][0], table["cell"][0])
            for x, y in ((a[i:i + _PAIRS], b[i:i + _PAIRS]) for i in range(0, len(a), _PAIRS))]
    here = np.concatenate(here)
    return a[here], b[here]


def vector_links(df: DataFrame, key: str = "vec_id", vector: str = "embedding", label: str = "label",
                 cosine: float = 0.93, tables: int = TABLES, neighbours: int = NEIGHBOURS,
                 scale: float = SCALE) -> DataFrame:
    """``key``, ``n_links``, ``component_id`` and ``kept`` of every row.

    Rows link if their labels are equal and the cosine of their vectors, in double precision, is at
    least ``cosine``.  ``n_links`` counts the other rows linked directly, copies included;
    ``component_id`` is the smallest key reachable over links; ``kept`` marks the row that bears it.
    Rows without a label, and vectors that are null, zero or hold null or non-finite
    components, link with nothing.  Vectors of different lengths never link.
    """
    rows = df.select(F.col(key).alias("key"), F.col(label).alias("label"), F.col(vector).alias("vector"))
    finite = F.forall("vector", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    usable = F.col("label").isNotNull() & finite & F.exists("vector", lambda x: x != 0)
    classes = checkpoint(rows.where(usable).groupBy("label", "vector").agg(F.min("key").alias("least"), F.count("*").alias("copies"))
                         .withColumn("node", F.monotonically_increasing_id()))
    kind = np.float32 if isinstance(rows.schema["vector"].dataType.elementType, T.FloatType) else np.float64

    def unit_vectors(packed: list[bytes]) -> np.ndarray:
        x = np.stack([np.frombuffer(v, kind) for v in packed]).astype(np.float64)
        x /= np.abs(x).max(axis=1, keepdims=True)
        return x / np.sqrt((x * x).sum(axis=1, keepdims=True))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            packed = [np.array(v, dtype=kind).tobytes() for v in batch.column("vector").to_pylist()]
            size, places = np.array([len(v) for v in packed]), [None] * len(packed)
            for n in np.unique(size):
                of = np.flatnonzero(size == n)
                found = lattice_cells(unit_vectors([packed[i] for i in of]), tables, neighbours, scale)
                for i, f in zip(of, found.reshape(len(of), -1)):
                    places[i] = f
            yield pa.RecordBatch.from_arrays([batch.column("node"), batch.column("copies"), pa.array(packed, pa.binary()),
                                              pa.array(places, pa.list_(pa.int64()))], ["node", "copies", "packed", "places"])

    placed = checkpoint(classes.select("node", "copies", "vector")
                        .mapInArrow(place, "node long, copies long, packed binary, places array<long>")
                        .join(classes.select("node", "label"), "node"))
    at = F.posexplode("places").alias("at", "cell")
    entries = (placed.select("node", "label", F.length("packed").alias("size"), at)
               .withColumn("slot", F.floor(F.col("at") / (1 + neighbours))))
    # Cells that nobody calls home, and cells with a single vector, hold no pair that counts.
    groups = comparison_groups(entries.drop("at"), ["label", "size", "slot", "cell"], "node")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "group"):
            group = table.column("group").to_numpy()
            starts = np.flatnonzero(np.r_[True, group[1:] != group[:-1]])
            whole = {c: table.column(c).to_numpy() for c in ("node", "copies", "block", "slot", "cell", "within", "places")}
            unit, out = unit_vectors(table.column("packed").to_pylist()), []
            for lo, hi in zip(starts, np.r_[starts[1:], len(group)]):
                part = {c: v[lo:hi] for c, v in whole.items()}
                a, b = _linked(part, unit[lo:hi], cosine, tables)
                if len(a):
                    n = hi - lo
                    links = np.bincount(a, part["copies"][b], n) + np.bincount(b, part["copies"][a], n)
                    met = np.flatnonzero(links)
                    out.append((part["node"][met], links[met].astype(np.int64), part["node"][roots(n, a, b)[met]]))
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*out)], ["node", "links", "root"])

    found = checkpoint(groups.join(placed.select("node", "copies", "packed", "places"), "node")
                       .select("group", "node", "copies", "block", "within", "slot", "cell", "packed", "places")
                       .repartition("group").sortWithinPartitions("group")
                       .mapInArrow(compare, "node long, links long, root long"))
    component = connected_components(found.select(F.col("node").alias("src"), F.col("root").alias("dst")))
    named = (classes.join(component, "node", "left").withColumn("component", F.coalesce("component", "node"))
             .join(found.groupBy("node").agg(F.sum("links").alias("links")), "node", "left"))
    least = named.groupBy("component").agg(F.min("least").alias("component_id"))
    by_class = (named.join(least, "component")
                .select("label", "vector", "component_id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")))
    return (rows.join(by_class, ["label", "vector"], "left")
            .select(F.col("key").alias(key), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                    F.coalesce("component_id", "key").alias("component_id"))
            .withColumn("kept", F.col(key).eqNullSafe(F.col("component_id"))))
