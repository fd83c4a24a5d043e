"""Token ids of a corpus as raw binary shards with an index for access by document key.

A store is a folder.  Each shard has a payload (``.ids``: the ids of its documents,
one document after the other, as little-endian unsigned integers and nothing else; of 16
bits where the vocabulary allows it, else of 32) and an index (``.npz``: keys, offsets and a minimal perfect hash from key to
offset).  A manifest (Parquet) lists the shards in key order.  Tasks write shards
under names of their own attempt, and only shards in the manifest count, so a
task that ran twice or died half-way leaves nothing that is read.
"""

from __future__ import annotations

import io
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cleanfold.llm.byte_bpe import ID_BYTES, byte_bpe, pack_ids
from cleanfold.llm.perfect_hash import PerfectHash

#: Ids of one shard (32 or 64 MB of payload); a document is never cut, so its last one may take it beyond.
SHARD_IDS = 1 << 24
_BATCH_BYTES = 1 << 25


def _file_system(folder: str) -> tuple[fs.FileSystem, str]:
    """The file system of a folder given as a path or URI, Hadoop's ``file:/x`` included."""
    if folder.startswith("file:/") and not folder.startswith("file://"):
        folder = "file://" + folder.removeprefix("file:")
    return fs.FileSystem.from_uri(folder)


class _ShardWriter:
    def __init__(self, folder: str, name: str, stored_type: str):
        self._fs, root = _file_system(folder)
        self.name, self._path, self._type = name, f"{root}/{name}", stored_type
        self._payload = self._fs.open_output_stream(f"{self._path}.ids")
        self._keys, self._lengths = [], []
        self.n_ids = 0

    def add(self, key: int | None, ids: bytes) -> None:
        self._payload.write(np.frombuffer(ids, "<u4").astype(self._type).tobytes())
        self._keys.append(key)
        self._lengths.append(len(ids) // ID_BYTES)
        self.n_ids += self._lengths[-1]

    def close(self) -> dict:
        """Finish payload and index; rows with a null key are kept but can't be looked up."""
        self._payload.close()
        has_key = np.array([k is not None for k in self._keys])
        keys = np.array([0 if k is None else k for k in self._keys], dtype=np.int64)
        distinct, first, count = np.unique(keys[has_key], return_index=True, return_counts=True)
        hashed = PerfectHash.build(distinct)
        entry = np.zeros((len(distinct), 2), dtype=np.int64)
        entry[hashed.numbers(distinct)] = np.c_[np.flatnonzero(has_key)[first], count]
        index = io.BytesIO()
        np.savez(index, keys=keys, type=self._type, has_key=has_key, offsets=np.r_[0, np.cumsum(self._lengths)].astype(np.int64),
                 entry=entry, sizes=hashed.sizes, bits=hashed.bits, fingerprints=hashed.fingerprints)
        with self._fs.open_output_stream(f"{self._path}.npz") as out:
            out.write(index.getvalue())
        return {"shard": self.name, "n_docs": len(keys), "n_ids": self.n_ids,
                "first_key": int(distinct[0]) if len(distinct) else None,
                "last_key": int(distinct[-1]) if len(distinct) else None}


class Shard:
    """Reads one shard: documents by key in constant time, or all in order."""

    def __init__(self, folder: str, name: str):
        self._fs, root = _file_system(folder)
        self._path = f"{root}/{name}"
        with self._fs.open_input_file(f"{self._path}.npz") as f:
            index = np.load(io.BytesIO(f.read()))
        self.keys, self.has_key, self.offsets = index["keys"], index["has_key"], index["offsets"]
        self._entry, self._type = index["entry"], np.dtype(str(index["type"]))
        self._hash = PerfectHash(index["sizes"], index["bits"], index["fingerprints"])

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """First document and number of documents of each key (0 if the shard has none)."""
        keys = np.asarray(keys, dtype=np.int64)
        number = self._hash.numbers(keys)
        known = number >= 0
        first, count = np.zeros(len(keys), dtype=np.int64), np.zeros(len(keys), dtype=np.int64)
        first[known], count[known] = self._entry[number[known]].T
        return first, count

    def read(self, key: int) -> list[np.ndarray]:
        """The ids of the documents under a key, read from their place in the payload."""
        (first,), (count,) = self.find(np.array([key]))
        size = self._type.itemsize
        with self._fs.open_input_file(f"{self._path}.ids") as f:
            return [np.frombuffer(f.read_at(int(b - a) * size, int(a) * size), self._type)
                    for a, b in zip(self.offsets[first:first + count], self.offsets[first + 1:first + count + 1])]

    def documents(self) -> Iterator[tuple[int | None, int, bytes]]:
        """Key, first id and packed ids of every document, each found through the index."""
        first, count = self.find(self.keys)
        seen = np.arange(len(self.keys)) - first
        if not np.all(~self.has_key | (seen >= 0) & (seen < count)):
            raise ValueError(f"{self._path}: the index doesn't lead to its documents")
        place = np.where(self.has_key, first + seen, np.arange(len(self.keys)))
        with self._fs.open_input_stream(f"{self._path}.ids") as f:
            payload = np.frombuffer(f.read(), self._type)
        for key, known, i in zip(self.keys.tolist(), self.has_key.tolist(), place.tolist()):
            a, b = int(self.offsets[i]), int(self.offsets[i + 1])
            yield key if known else None, a, pack_ids(payload[a:b])


def write_token_store(df: DataFrame, folder: str, tokenizer_path: str, key: str = "doc_id", text: str = "text",
                      end_id: int | None = 2, shard_ids: int = SHARD_IDS) -> None:
    """Encode whole texts and write their ids in ascending key order into a new store at ``folder``.

    ``end_id`` follows each document; a null text counts as empty.  Null keys come first and can be
    read but not looked up; rows with equal keys stand side by side.  ``folder`` must be reachable
    from every executor; one that has a manifest already is refused.
    """
    end = b"" if end_id is None else pack_ids([end_id])
    ordered = (df.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text"))
               .repartitionByRange("key").sortWithinPartitions("key", F.xxhash64("text")))
    _file_system(folder)[0].create_dir(_file_system(folder)[1], recursive=True)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part = byte_bpe(tokenizer_path), TaskContext.get().partitionId()
        attempt, shard, done = uuid.uuid4().hex[:8], None, []
        stored_type = "<u2" if max(encoder.largest_id, end_id or 0) < 1 << 16 else "<u4"
        for batch in batches:
            for k, t in zip(batch.column(0).to_pylist(), batch.column(1)):
                if shard is None:
                    shard = _ShardWriter(folder, f"part-{part:06d}-{len(done):06d}-{attempt}", stored_type)
                shard.add(k, encoder.encode(t.as_py()) + end)
                if shard.n_ids >= shard_ids:
                    done.append(shard.close())
                    shard = None
        if shard is not None:
            done.append(shard.close())
        if done:
            yield pa.RecordBatch.from_pylist([row | {"part": part, "number": i} for i, row in enumerate(done)],
                                             schema=manifest)

    manifest = pa.schema([("part", pa.int64()), ("number", pa.int64()), ("shard", pa.string()), ("n_docs", pa.int64()),
                          ("n_ids", pa.int64()), ("first_key", pa.int64()), ("last_key", pa.int64())])
    (ordered.mapInArrow(write, "part long, number long, shard string, n_docs long, n_ids long, first_key long, "
                               "last_key long").write.parquet(f"{folder}/manifest"))


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """The shards of a store in order, each with ``start``: the ids of all documents in shards before it.

    One row for each shard, so a single task can order them.
    """
    shards = spark.read.parquet(f"{folder}/manifest")
    before = Window.orderBy("part", "number").rowsBetween(Window.unboundedPreceding, -1)
    return shards.withColumn("start", F.coalesce(F.sum("n_ids").over(before), F.lit(0)))


def read_token_store(spark: SparkSession, folder: str) -> DataFrame:
    """``key``, ``start`` (ids of all documents before it), ``n_tokens`` and packed ``ids`` of every document."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                rows, size = [], 0
                for key, at, ids in Shard(folder, row["shard"]).documents():
                    rows.append((key, row["start"] + at, len(ids) // ID_BYTES, ids))
                    size += len(ids)
                    if size >= _BATCH_BYTES:
                        yield documents(rows)
                        rows, size = [], 0
                if rows:
                    yield documents(rows)

    def documents(rows: list[tuple]) -> pa.RecordBatch:
        kinds = [pa.int64(), pa.int64(), pa.int64(), pa.binary()]
        return pa.RecordBatch.from_arrays([pa.array(c, type=k) for c, k in zip(zip(*rows), kinds)],
                                          ["key", "start", "n_tokens", "ids"])

    shards = read_manifest(spark, folder).select("shard", "start")
    # One task for each shard: a number of partitions that is given isn't reduced, however little the list of shards weighs.
    return (shards.repartition(max(shards.count(), 1))
            .mapInArrow(read, "key long, start long, n_tokens long, ids binary"))
