"""SimHash near-duplicates: word-shingle fingerprints, linked by a bit-sliced comparison.

A fingerprint has 64 bits, each set if more than half of a text's shingle hashes
have it set.  Two texts link if their fingerprints differ in few bits.

Candidates: cut the 64 bits into two blocks more than the largest distance.  Two
fingerprints within the distance then agree on at least two whole blocks, so they
meet in the bucket of some pair of blocks.  No link is lost and a bucket
holds about one in 2**25 fingerprints (for distance 3).

Comparison: the fingerprints of a bucket are stored as bit planes, 64 to a machine
word.  One fingerprint is compared with 64 others at once, plane by plane: the
differing bits are added to bitwise counters that keep their carries, and a
word whose 64 distances all exceed the limit is left at once.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cleanfold.llm.links import comparison_groups, connected_components, fresh_name, roots, stored, whole_groups
from cleanfold.session import checkpoint

SEED = 42
#: Bytes of a text whose words are held as objects at once.
_SPAN = 1 << 20
#: Comparisons of one fingerprint with a word of 64 others that are made at once.
_ITEMS = 1 << 17
_ALL = np.uint64(0xFFFFFFFFFFFFFFFF)
_LANES = np.uint64(1) << np.arange(64, dtype=np.uint64)


def _word_lists(text: bytes) -> Iterator[list[bytes]]:
    """The words of a text in spans, so that a very long text is never one list."""
    at = 0
    while at < len(text):
        end = at + _SPAN
        while end < len(text) and not text[end:end + 1].isspace():
            end += 1
        yield text[at:end].split()
        at = end


def fingerprint(text: str | None, shingle_words: int = 3) -> int:
    """Unsigned 64-bit fingerprint of a text: A-Z lower-cased, words between ASCII white space."""
    from xxhash import xxh64_intdigest
    if not text:
        return 0
    ones, n, last = np.zeros(64, dtype=np.int64), 0, []
    for words in _word_lists(text.encode().lower()):
        words = last + words
        shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words))))
        hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(SEED)), dtype="<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
        n += len(hashes)
        last = words[-(shingle_words - 1):] if shingle_words > 1 else []
    if not n:
        return xxh64_intdigest(b" ".join(last), SEED) if last else 0
    return int(np.packbits(2 * ones > n, bitorder="little").view("<u8")[0])


def with_fingerprints(df: DataFrame, text: str = "text", shingle_words: int = 3,
                      name: str = "fingerprint") -> DataFrame:
    """Add the fingerprint of each whole text as a long with the same 64 bits.

    A text with fewer words than a shingle counts as one shingle; a null text or one
    without words has fingerprint zero.  A column of the same name is replaced.
    """
    @F.pandas_udf("long")
    def prints(texts: pd.Series) -> pd.Series:
        return pd.Series(np.fromiter((fingerprint(t, shingle_words) for t in texts), np.uint64, len(texts))
                         .view(np.int64))

    return df.withColumn(name, prints(F.col(text)))


def within_distance(values: np.ndarray, group: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions of all pairs of the same group whose fingerprints differ in at most ``distance`` bits.

    ``values`` (uint64) must be sorted by ``group``.
    """
    starts = np.flatnonzero(np.r_[True, group[1:] != group[:-1]])
    sizes = np.diff(np.r_[starts, len(group)])
    words = (sizes + 63) // 64
    first_word = np.r_[0, np.cumsum(words)[:-1]]
    of_group = np.repeat(np.arange(len(sizes)), sizes)
    inside = np.arange(len(values)) - starts[of_group]
    lane = first_word[of_group] * 64 + inside
    # Bit planes: bit b of the 64 fingerprints of a word, in one machine word.
    row_of = np.full(int(words.sum()) * 64, -1, dtype=np.int64)
    row_of[lane] = np.arange(len(values))
    bits = np.zeros((len(row_of), 64), dtype=np.uint8)
    bits[lane] = np.unpackbits(values.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    planes = np.ascontiguousarray(np.packbits(bits.T, axis=1, bitorder="little")).view("<u8")
    filled = np.packbits(row_of >= 0, bitorder="little").view("<u8")
    # Each fingerprint meets its own word and those behind it in its group.
    per_row = words[of_group] - inside // 64
    found_a, found_b = [], []
    bounds = np.searchsorted(np.cumsum(per_row), np.arange(0, int(per_row.sum()) + _ITEMS, _ITEMS))
    for lo, hi in zip(bounds, np.r_[bounds[1:], len(values)]):
        if lo >= hi:
            continue
        n = per_row[lo:hi]
        row = np.repeat(np.arange(lo, hi), n)
        word = lane[row] // 64 + np.arange(len(row)) - np.repeat(np.cumsum(n) - n, n)
        own = word == lane[row] // 64
        later = ~((_LANES[lane[row] % 64] << np.uint64(1)) - np.uint64(1))
        over = ~np.where(own, filled[word] & later, filled[word])
        # Counters start so that one more than the distance carries out of the highest.
        depth = max(1, distance.bit_length())
        spare = (1 << depth) - 1 - distance
        counters = [np.full(len(row), _ALL if spare >> d & 1 else 0, dtype=np.uint64) for d in range(depth)]
        for b in range(64):
            if b % 8 == 0 and b:
                alive = over != _ALL
                if not alive.any():
                    row = row[:0]
                    break
                if alive.mean() < 0.75:
                    row, word, over = row[alive], word[alive], over[alive]
                    counters = [c[alive] for c in counters]
            mine = np.uint64(0) - (values[row] >> np.uint64(b) & np.uint64(1))
            carry = planes[b][word] ^ mine
            for d in range(depth):
                counters[d], carry = counters[d] ^ carry, counters[d] & carry
            over |= carry
        if len(row):
            item, bit = np.nonzero(np.unpackbits((~over).view(np.uint8).reshape(-1, 8), axis=1, bitorder="little"))
            found_a.append(row[item])
            found_b.append(row_of[word[item] * 64 + bit])
    none = np.empty(0, dtype=np.int64)
    return np.concatenate([none, *found_a]), np.concatenate([none, *found_b])


def fingerprint_links(prints: DataFrame, distance: int = 3) -> DataFrame:
    """``src`` and ``dst``: links that connect all of the distinct ``fingerprint`` values within ``distance`` bits.

    Within a compared group only as many links come out as are needed to connect it, never all pairs.
    Read ``prints`` from a stored table: it is used twice.
    """
    edges = np.linspace(0, 64, distance + 3).round().astype(int)
    masks = [sum(((1 << int(hi)) - 1) ^ ((1 << int(lo)) - 1) for lo, hi in pair)
             for pair in combinations(list(zip(edges, edges[1:])), 2)]
    keys = F.array(*(F.struct(F.lit(i).alias("slot"),
                              F.col("fingerprint").bitwiseAND(F.lit(m - (1 << 64) if m >> 63 else m)).alias("bits"))
                     for i, m in enumerate(masks)))
    rows = prints.select("fingerprint", F.explode(keys).alias("key")).select("fingerprint", "key.*")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "group"):
            values = table.column("fingerprint").to_numpy().view(np.uint64)
            a, b = within_distance(values, table.column("group").to_numpy(), distance)
            root = roots(len(values), a, b)
            hung = np.flatnonzero(root != np.arange(len(values)))
            yield pa.RecordBatch.from_arrays([pa.array(values[hung].view(np.int64)),
                                              pa.array(values[root[hung]].view(np.int64))], ["src", "dst"])

    return (comparison_groups(rows, ["slot", "bits"], "fingerprint").select("group", "fingerprint")
            .repartition("group").sortWithinPartitions("group")
            .mapInArrow(compare, "src long, dst long").distinct())


def group_by_fingerprint(prints: DataFrame, distance: int = 3) -> DataFrame:
    """``fingerprint`` and ``root``, for every fingerprint that others link to: one root for each connected group."""
    distinct = checkpoint(prints.select("fingerprint").distinct())
    found = connected_components(fingerprint_links(distinct, distance))
    return found.select(F.col("node").alias("fingerprint"), F.col("component").alias("root"))


def near_duplicate_groups(df: DataFrame, key: str = "doc_id", text: str = "text", shingle_words: int = 3,
                          distance: int = 3) -> DataFrame:
    """``key``, ``fingerprint`` (16 hexadecimal digits) and ``component_id`` of every row.

    Rows connected through fingerprints at most ``distance`` bits apart share the
    smallest key among them as ``component_id``.  Null and empty texts have
    fingerprint zero and link like any other.  Repeated rows each get a row.  A null
    key never names a group unless all keys of the group are null.
    """
    prints = checkpoint(with_fingerprints(df.select(F.col(key).alias("key"), F.col(text).alias("text")), "text",
                                          shingle_words).select("key", "fingerprint"))
    least = prints.groupBy("fingerprint").agg(F.min("key").alias("key"))
    named = (least.join(group_by_fingerprint(prints, distance), "fingerprint", "left")
             .withColumn("root", F.coalesce("root", "fingerprint")))
    smallest = named.groupBy("root").agg(F.min("key").alias("component_id"))
    component = named.select("fingerprint", "root").join(smallest, "root").select("fingerprint", "component_id")
    return (prints.join(component, "fingerprint")
            .select(F.col("key").alias(key), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
                    "component_id"))


def drop_near_duplicates(df: DataFrame, key: str = "doc_id", text: str = "text", shingle_words: int = 3,
                         distance: int = 3) -> DataFrame:
    """One row of each group of near-duplicates, the one with the smallest key, with all of its columns.

    Groups are those of :func:`near_duplicate_groups`.  Of rows that tie on the key, any one stays.
    Rows with a null key stay only if no row of their group has a key.
    """
    mark = fresh_name(df, "fingerprint")
    rows = stored(with_fingerprints(df, text, shingle_words, mark), "fingerprinted")
    prints = rows.select(F.col(mark).alias("fingerprint"))
    whole = rows.select(F.struct(*(F.col(f"`{c}`") for c in df.columns)).alias("row"),
                        F.struct(F.col(key).isNull(), F.col(key)).alias("rank"), F.col(mark).alias("fingerprint"))
    return (whole.join(group_by_fingerprint(prints, distance), "fingerprint", "left")
            .groupBy(F.coalesce("root", "fingerprint").alias("root"))
            .agg(F.min_by("row", "rank").alias("row")).select("row.*"))
