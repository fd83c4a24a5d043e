"""Packing documents into training sequences by Karmarkar-Karp multiway differencing.

Full windows of long documents are sequences of their own.  What is left of each
document is packed in groups: every piece starts as a partial partition of its
own, and the two partial partitions with the largest imbalance are merged, full
windows of one onto empty windows of the other, until one partition with near-equal
windows is left.  If a window exceeds the capacity, the group is packed
again with more windows.  A few of the longest pieces stay out of the differencing
and are cut to fill the small gaps that it leaves.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cleanfold.llm.byte_bpe import ID_BYTES, byte_bpe, pack_ids

#: Pieces that are packed together; bounds a task's memory and the time of a merge.
GROUP_PIECES = 1024
#: Share of a group's tokens kept to fill gaps, a little more than the usual imbalance.
FILLER_SHARE = 1 / 32


def balanced_windows(sizes: np.ndarray, windows: int) -> np.ndarray:
    """The window of each piece, such that the windows' sums are close to equal.

    A partial partition holds its sums in descending order, less the smallest, and for each window the
    piece that stands for those in it.
    """
    onto = np.arange(len(sizes))
    heap = [(-int(s), i, np.array([s]), np.array([i])) for i, s in enumerate(sizes)]
    heapq.heapify(heap)
    for made in range(len(sizes), 2 * len(sizes) - 1):
        _, _, a, in_a = heapq.heappop(heap)
        _, _, b, in_b = heapq.heappop(heap)
        shared = max(0, len(a) + len(b) - windows)
        a_alone, b_alone = len(a) - shared, len(b) - shared
        onto[in_b[b_alone:][::-1]] = in_a[a_alone:]
        sums = np.concatenate([a[:a_alone], a[a_alone:] + b[b_alone:][::-1], b[:b_alone]])
        order = np.argsort(-sums, kind="stable")
        sums, inside = sums[order], np.concatenate([in_a, in_b[:b_alone]])[order]
        if len(sums) == windows:
            sums = sums - sums[-1]
        heapq.heappush(heap, (-int(sums[0]), made, sums, inside))
    while not np.array_equal(onto, onto[onto]):
        onto = onto[onto]
    return np.unique(onto, return_inverse=True)[1]


def pack_group(sizes: np.ndarray, capacity: int) -> list[tuple[int, int, int, int]]:
    """``(piece, start in it, length, window)`` of every part; parts of a window follow each other."""
    total = int(sizes.sum())
    order = np.argsort(-sizes, kind="stable")
    n_filler = int(np.searchsorted(np.cumsum(sizes[order]), total * FILLER_SHARE)) + 1
    filler, whole = order[:n_filler], np.sort(order[n_filler:])
    windows = -(-total // capacity)
    window = np.empty(0, dtype=np.int64)
    while len(whole):
        window = balanced_windows(sizes[whole], windows)
        if np.bincount(window, weights=sizes[whole]).max() <= capacity:
            break
        windows += 1
    parts = [(int(p), 0, int(sizes[p]), int(w)) for p, w in zip(whole, window)]
    room = capacity - np.bincount(window, weights=sizes[whole], minlength=windows).astype(np.int64)
    at = 0
    for piece in filler:
        start = 0
        while start < sizes[piece]:
            while not room[at]:
                at += 1
            take = int(min(room[at], sizes[piece] - start))
            parts.append((int(piece), start, take, at))
            room[at] -= take
            start += take
    return sorted(parts, key=lambda part: part[3])


class _Packer:
    """Packs the documents of one partition as they come."""

    def __init__(self, capacity: int, group_pieces: int, first_sequence: int, schema: pa.Schema):
        self._capacity, self._group_pieces, self._schema = capacity, group_pieces, schema
        self._sequence, self._waiting, self._rows = first_sequence, [], []

    def add(self, key, ids: bytes) -> None:
        n = len(ids) // ID_BYTES
        full = n - n % self._capacity
        for start in range(0, full, self._capacity):
            self._put(key, ids, start, self._capacity, n, self._sequence, 0)
            self._sequence += 1
        if full < n:
            self._waiting.append((key, ids[full * ID_BYTES:], full, n))
        if len(self._waiting) >= self._group_pieces:
            self.pack_waiting()

    def _put(self, key, ids: bytes, start: int, length: int, n: int, sequence: int, offset: int, skipped: int = 0):
        at = (start - skipped) * ID_BYTES
        self._rows.append((key, start, length, ids[at:at + length * ID_BYTES], n, sequence, offset))

    def pack_waiting(self) -> None:
        if not self._waiting:
            return
        sizes = np.array([len(ids) // ID_BYTES for _, ids, _, _ in self._waiting])
        offset, current = 0, None
        for piece, start, length, window in pack_group(sizes, self._capacity):
            if window != current:
                self._sequence += current is not None
                offset, current = 0, window
            key, ids, skipped, n = self._waiting[piece]
            self._put(key, ids, skipped + start, length, n, self._sequence, offset, skipped)
            offset += length
        self._sequence += 1
        self._waiting = []

    def take(self, at_least: int = 0) -> Iterator[pa.RecordBatch]:
        if len(self._rows) > at_least:
            columns = [pa.array(c, type=f.type) for c, f in zip(zip(*self._rows), self._schema)]
            self._rows = []
            yield pa.RecordBatch.from_arrays(columns, schema=self._schema)


def pack_documents(df: DataFrame, tokenizer_path: str, key: str = "doc_id", text: str = "text",
                   end_id: int | None = 1, capacity: int = 2048, group_pieces: int = GROUP_PIECES) -> DataFrame:
    """Pack the token ids of all documents into sequences of at most ``capacity`` ids.

    One row for each piece of a document: ``key``, ``start`` (the document's ids before
    it), ``length``, ``ids`` (little-endian unsigned 32-bit), ``doc_tokens``,
    ``sequence_id`` and ``offset`` (its place in the sequence).  Every id lies in
    exactly one piece.  ``end_id`` follows each document.  A null text counts as
    empty: only its end id is packed (without an end id it has no piece).  Rows with
    equal or null keys are packed each for itself.  Each partition packs its own
    documents, so no text moves between tasks; each has at most one sequence that
    is mostly empty for every group.
    """
    end = b"" if end_id is None else pack_ids([end_id])
    docs = df.select(F.col(key).alias("key"), F.col(text).alias("text"))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, packer = byte_bpe(tokenizer_path), None
        first = TaskContext.get().partitionId() << 33
        for batch in batches:
            if packer is None:
                kinds = [pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
                names = ["start", "length", "ids", "doc_tokens", "sequence_id", "offset"]
                schema = pa.schema([("key", batch.schema.field("key").type), *zip(names, kinds)])
                packer = _Packer(capacity, group_pieces, first, schema)
            for k, t in zip(batch.column(0), batch.column(1)):
                packer.add(k.as_py(), encoder.encode(t.as_py()) + end)
                yield from packer.take(at_least=4 * group_pieces)
        if packer is not None:
            packer.pack_waiting()
            yield from packer.take()

    kind = docs.schema["key"].dataType.simpleString()
    return docs.mapInArrow(pack, f"key {kind}, start long, length long, ids binary, doc_tokens long, "
                                 "sequence_id long, offset long").withColumnRenamed("key", key)
