"""Removing word sequences that occurred before, by a relative Lempel-Ziv parse.

Each document is parsed against the text before it, the reference, into factors: stretches
that the reference holds, each as long as possible.  Factors of at least ``span_words`` words go.

No document meets the whole reference.  Of the short word sequences within a window of
``span_words`` words, the one with the smallest hash is the window's anchor; neighbouring windows with a
common anchor make up a phrase.  Equal windows have equal anchors wherever they stand, so the reference
is an index from phrases to their first document, dealt over the cluster in blocks by hash.  A
phrase that the index knows from an earlier document continues a factor as a whole.  Where
a factor begins or ends, the phrase is new but its anchor is known from other phrases;
only there are single windows looked up.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from cleanfold.llm.links import fresh_name, stored

#: Words of the sequences that anchors are chosen from.  Longer ones are rarer, so fewer phrases share an
#: anchor; shorter ones leave more of them in a window, so phrases get longer and fewer.
ANCHOR_WORDS = 8
_BASE = 0x9E3779B97F4A7C15
_MIXER = np.uint64(0xD6E8FEB86659FD93)
_HALF = np.uint64(32)
#: Characters of texts that are cut into phrases at once.
_TOGETHER = 1 << 20


class Phrases(NamedTuple):
    """Phrases of several texts; ``first`` and ``last`` are windows, named by their first word among all words."""

    text: np.ndarray
    first: np.ndarray
    last: np.ndarray
    anchors: np.ndarray
    hashes: np.ndarray
    #: First word of each text, and what hashes any range of words.
    begin: np.ndarray
    hash_of: WordHashes


class WordHashes:
    """Hashes of ranges of words: prefix sums of the words' hashes times powers of an odd base."""

    def __init__(self, words: list[bytes]):
        n = len(words)
        powers = np.cumprod(np.full(n, _BASE, np.uint64))
        self._before = np.r_[np.uint64(0), np.cumsum(np.fromiter(map(xxh64_intdigest, words), np.uint64, n) * powers)]
        self._scale = np.cumprod(np.full(n, pow(_BASE, -1, 1 << 64), np.uint64))

    def __call__(self, start: np.ndarray, length: np.ndarray | int) -> np.ndarray:
        mixed = (self._before[start + length] - self._before[start]) * self._scale[start] * _MIXER
        return mixed ^ mixed >> _HALF


def words_of(text: str | None) -> list[bytes]:
    """The words of a text; spaces, tabs, line feeds, carriage returns, form feeds and vertical tabs part them."""
    return (text or "").encode().split()


def _lowest(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of each ``width`` consecutive values."""
    have = 1
    while 2 * have <= width:
        values, have = np.minimum(values[:-have], values[have:]), 2 * have
    return np.minimum(values[:len(values) - width + have], values[width - have:])


def phrases_of(texts: list[str | None], span_words: int) -> Phrases | None:
    """Cut texts into phrases; a text shorter than a window has none."""
    words = [words_of(t) for t in texts]
    size = np.fromiter(map(len, words), np.int64, len(words))
    end = np.cumsum(size)
    start = np.arange(end[-1])
    start = start[start + span_words <= np.repeat(end, size)]
    if not len(start):
        return None
    hash_of = WordHashes([w for some in words for w in some])
    anchor_words = min(ANCHOR_WORDS, span_words)
    at = np.arange(end[-1] - anchor_words + 1)
    short = hash_of(at, anchor_words)
    # Of equal hashes in a window the first counts, wherever the window stands.
    ranked = short >> _HALF << _HALF | at.astype(np.uint64)
    anchor = (_lowest(ranked, span_words - anchor_words + 1)[start] & np.uint64((1 << 32) - 1)).astype(np.int64)
    cut = np.flatnonzero(np.diff(anchor, prepend=-1))
    first, last = start[cut], start[np.r_[cut[1:], len(start)] - 1]
    return Phrases(np.searchsorted(end, first, side="right"), first, last, short[anchor[cut]].view(np.int64),
                   hash_of(first, last - first + span_words).view(np.int64), end - size, hash_of)


def _by_text(text: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Hashes that are only equal within the same text."""
    return hashes.view(np.uint64) + (text.astype(np.uint64) + np.uint64(1)) * np.uint64(_BASE)


def _first_here(values: np.ndarray) -> np.ndarray:
    """Whether each value is the first of its kind."""
    found = np.zeros(len(values), bool)
    found[np.unique(values, return_index=True)[1]] = True
    return found


def _parse(phrases: Phrases, keyed: np.ndarray, new: pa.Array, settled: pa.Array,
           span_words: int) -> tuple[tuple[np.ndarray, ...], tuple[np.ndarray, ...]]:
    """The repeated windows of several texts, and those that must be looked up.

    ``new`` lists the phrases of each text that no earlier one has, ``settled`` those of them whose anchor no other phrase has.
    Returns text, first and last window of stretches of repeated windows; and text, window, anchor and hash of open ones.
    """
    of, n_windows = _by_text(phrases.text, phrases.hashes), phrases.last - phrases.first + 1
    listed = [_by_text(np.repeat(np.arange(len(keyed)), np.diff(a.offsets.to_numpy())), a.flatten().to_numpy()) for a in (new, settled)]
    is_new = np.isin(of, listed[0]) & _first_here(of)
    is_open = is_new & ~np.isin(of, listed[1]) | ~keyed[phrases.text]
    size = n_windows[is_open]
    opened = np.repeat(np.flatnonzero(is_open), size)
    text = phrases.text[opened]
    window = np.arange(size.sum()) + np.repeat(phrases.first[is_open] - np.cumsum(size) + size, size)
    hashes = phrases.hash_of(window, span_words).view(np.int64)
    unseen = _first_here(_by_text(text, hashes))
    known = ~is_new & ~is_open
    stretches = (np.r_[phrases.text[known], text[~unseen]], np.r_[phrases.first[known], window[~unseen]],
                 np.r_[phrases.last[known], window[~unseen]])
    asked = unseen & keyed[text]
    return stretches, (text[asked], window[asked], phrases.anchors[opened[asked]], hashes[asked])


def _some_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Slices of batches with about as many characters of ``text`` as are handled at once."""
    for batch in batches:
        size = np.cumsum([len(t.as_py() or "") for t in batch.column("text")])
        at = 0
        while at < batch.num_rows:
            stop = max(at + 1, int(np.searchsorted(size, (size[at - 1] if at else 0) + _TOGETHER)))
            yield batch.slice(at, stop - at)
            at = stop


def drop_repeated_spans(df: DataFrame, key: str = "doc_id", text: str = "text", span_words: int = 20,
                        kept: str = "kept_text", n_words: str = "n_words", n_removed: str = "n_removed") -> DataFrame:
    """Add each text without the words that lie in a repeated window, and the numbers of its words and of those removed.

    A window is ``span_words`` consecutive words.  It is repeated if the same words also stand in a row with a
    smaller key, or further up in the same text.  Windows are judged on the texts as given, so one
    copy of everything stays.  The kept words are joined by single spaces; a null text has none.  All rows
    and columns stay; columns with the names of the three new ones are replaced.  Rows with equal keys are
    not compared with each other.  A row without a key has no place in the order: it is only searched for repeats
    within itself.
    """
    kind = df.schema[key].dataType.simpleString()
    document = F.concat_ws(":", F.hex(F.xxhash64(F.col(f"`{text}`"))), F.col(f"`{key}`").cast("string"))
    docs = df.select(document.alias("document"), F.col(f"`{key}`").alias("key"), F.col(f"`{text}`").alias("text"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _some_texts(batches):
            phrases = phrases_of(batch.column("text").to_pylist(), span_words)
            if phrases:
                yield pa.RecordBatch.from_arrays([batch.column("key").take(pa.array(phrases.text)), pa.array(phrases.anchors),
                                                  pa.array(phrases.hashes)], ["key", "anchor", "hash"])

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _some_texts(batches):
            phrases = phrases_of(batch.column("text").to_pylist(), span_words)
            if phrases:
                keyed = batch.column("key").is_valid().to_numpy(zero_copy_only=False)
                (text, first, last), (asked, window, anchors, hashes) = _parse(
                    phrases, keyed, batch.column("new"), batch.column("settled"), span_words)
                none, of = pa.nulls(len(text), pa.int64()), np.r_[text, asked]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("document").take(pa.array(of)), batch.column("key").take(pa.array(of)),
                     pa.concat_arrays([none, pa.array(anchors)]), pa.concat_arrays([none, pa.array(hashes)]),
                     pa.array(np.r_[first, window] - phrases.begin[of]), pa.array(np.r_[last, window] - phrases.begin[of])],
                    ["document", "key", "anchor", "hash", "first", "last"])

    # The reference: each phrase with the first document that has it.
    reference = (docs.where("key is not null").select("key", "text").mapInArrow(cut, f"key {kind}, anchor long, hash long")
                 .groupBy("anchor", "hash").agg(F.min("key").alias("key")))
    settled = (reference.groupBy("anchor").agg(F.count("*").alias("n"), F.min("hash").alias("hash"), F.min("key").alias("key"))
               .where("n = 1"))
    known = (reference.select("key", "hash", F.lit(False).alias("settled")).union(settled.select("key", "hash", F.lit(True)))
             .groupBy("key").agg(F.collect_list(F.when(~F.col("settled"), F.col("hash"))).alias("new"),
                                 F.collect_list(F.when(F.col("settled"), F.col("hash"))).alias("settled")))
    empty = F.array().cast("array<long>")
    parsed = stored(docs.join(known, "key", "left")
                    .select("document", "key", "text", *(F.coalesce(c, empty).alias(c) for c in ("new", "settled")))
                    .mapInArrow(parse, f"document string, key {kind}, anchor long, hash long, first long, last long"), "parsed")
    asked = parsed.where("hash is not null")
    firsts = asked.groupBy("anchor", "hash").agg(F.min("key").alias("key"))
    repeated = parsed.where("hash is null").union(asked.join(firsts, ["key", "anchor", "hash"], "left_anti").select(*parsed.columns))
    number, spans, result = (fresh_name(df, c) for c in ("document", "spans", "result"))
    repeated = repeated.groupBy(F.col("document").alias(number)).agg(F.collect_set(F.struct("first", "last")).alias(spans))

    @F.pandas_udf("kept string, words long, removed long")
    def remove(columns: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        for texts, found in columns:
            yield pd.DataFrame([_without(t, [] if s is None else [(r["first"], r["last"] + span_words) for r in s])
                                for t, s in zip(texts, found)], columns=["kept", "words", "removed"])

    made = {kept: "kept", n_words: "words", n_removed: "removed"}
    return (df.withColumn(number, document).join(repeated, number, "left")
            .withColumn(result, remove(F.col(f"`{text}`"), F.col(spans)))
            .select(*(F.col(f"`{c}`") for c in df.columns if c not in made), *(F.col(result)[f].alias(c) for c, f in made.items())))


def _without(text: str | None, spans: list[tuple[int, int]]) -> tuple[str, int, int]:
    """The words of a text outside all spans, its number of words and that of the removed ones."""
    words, kept, at = words_of(text), [], 0
    for first, stop in sorted(spans):
        kept += words[at:first]
        at = max(at, stop)
    kept += words[at:]
    return b" ".join(kept).decode(), len(words), len(words) - len(kept)
