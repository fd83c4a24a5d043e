"""Removing passages that repeat across documents, by winnowing over line hashes.

A seed is the shortest run of lines from some line on with ``seed_words`` words.  From
each run of lines with ``run_words`` words the seed with the smallest hash is selected.
The choice depends on nothing but the run, so two documents that share a run of that
length select the same seed in it.  Each selected seed is joined with its first
occurrence in the corpus, the match is extended line by line both ways, and the later of the
two runs is deleted.  That document may hold only a part of a passage which others share whole, so
an exact check follows: of all runs that just reach that length, every occurrence but the first goes.
The first occurrence of every line stays.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from cleanfold.llm.links import fresh_name, stored

_SEED = pa.struct([("seed", pa.int64()), ("at", pa.int32())])
_RUN = pa.struct([("hash", pa.int64()), ("first", pa.int32()), ("last", pa.int32())])
#: Documents that more than one in this many matches refer to are dealt over several tasks, so there are fewer than this.
HEAVY_SHARE = 1000


def line_hashes(text: str) -> tuple[np.ndarray, np.ndarray]:
    """A hash and the number of words of each line; white space at its ends doesn't count."""
    lines = [line.strip() for line in text.split("\n")]
    hashes = np.fromiter((xxh64_intdigest(line) for line in lines), np.uint64, len(lines)).view(np.int64)
    return hashes, np.fromiter((len(line.split()) for line in lines), np.int64, len(lines))


def winnow(hashes: np.ndarray, words: np.ndarray, seed_words: int, run_words: int) -> list[tuple[int, int]]:
    """``(seed hash, first line)`` of the seeds selected from one document."""
    before = np.r_[0, np.cumsum(words)]
    if before[-1] < run_words:
        return []
    last_of_seed = np.searchsorted(before, before[:-1] + seed_words) - 1
    last_of_run = np.searchsorted(before, before[:-1] + run_words) - 1
    n_seeds = int(np.searchsorted(last_of_seed, len(words)))
    packed = hashes.tobytes()
    seeds = [xxh64_intdigest(packed[8 * i:8 * int(e) + 8], 1) for i, e in enumerate(last_of_seed[:n_seeds])]
    selected, waiting, taken = [], deque(), 0
    for start, last in enumerate(last_of_run.tolist()):
        if last >= len(words):
            break
        while taken < n_seeds and last_of_seed[taken] <= last:
            while waiting and seeds[waiting[-1]] >= seeds[taken]:
                waiting.pop()
            waiting.append(taken)
            taken += 1
        while waiting[0] < start:
            waiting.popleft()
        if not selected or selected[-1] != waiting[0]:
            selected.append(waiting[0])
    return [(seeds[i] - (1 << 64) if seeds[i] >> 63 else seeds[i], i) for i in selected]


def shortest_runs(hashes: np.ndarray, words: np.ndarray, run_words: int) -> list[dict]:
    """Hash, first and last line of the shortest run from each line on that has ``run_words`` words."""
    before = np.r_[0, np.cumsum(words)]
    last = np.searchsorted(before, before[:-1] + run_words) - 1
    packed = hashes.tobytes()
    found = ((xxh64_intdigest(packed[8 * i:8 * e + 8], 2), i, e) for i, e in enumerate(last.tolist()) if e < len(words))
    return [{"hash": h - (1 << 64) if h >> 63 else h, "first": i, "last": e} for h, i, e in found]


def repeated_runs(later: np.ndarray, first: np.ndarray, matches: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """First and last line of each run around the matched lines that both documents share."""
    runs = set()
    for shift in {at - first_at for at, first_at in matches}:
        a, b = later[max(0, shift):], first[max(0, -shift):]
        n = min(len(a), len(b))
        ends = np.r_[-1, np.flatnonzero(a[:n] != b[:n]), n]
        for at in {at for at, first_at in matches if at - first_at == shift}:
            i = np.searchsorted(ends, at - max(0, shift))
            runs.add((int(ends[i - 1]) + 1 + max(0, shift), int(ends[i]) - 1 + max(0, shift)))
    return sorted(runs)


def drop_repeated_runs(df: DataFrame, key: str = "doc_id", text: str = "text", seed_words: int = 25,
                       run_words: int = 50, removed: str = "removed_lines") -> DataFrame:
    """Delete runs of lines that occurred before, in a document with a smaller key or further up in the same one.

    A repeated run of at least ``run_words`` words always goes as a whole, one with fewer than ``seed_words``
    words never.  All rows and columns stay; ``removed`` (replaced if there) counts the deleted lines.  A
    document all of whose lines go has an empty text.  A null text stays null.  Rows with a null key come
    last in order.  Rows equal in key and text count as one document, so they all keep the same lines.
    """
    number, runs_name = fresh_name(df, "document"), fresh_name(df, "runs")
    document = F.concat_ws(":", F.hex(F.xxhash64(F.col(text))), F.col(key).cast("string"))

    def select(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lines, seeds, runs = [], [], []
            for t in batch.column("text"):
                hashes, words = line_hashes(t.as_py())
                found = winnow(hashes, words, seed_words, run_words)
                lines.append(hashes if found else None)
                seeds.append([{"seed": s, "at": i} for s, i in found])
                runs.append(shortest_runs(hashes, words, run_words) if found else [])
            yield pa.RecordBatch.from_arrays(
                [batch.column("document"), batch.column("key"), pa.array(lines, pa.list_(pa.int64())),
                 pa.array(seeds, pa.list_(_SEED)), pa.array(runs, pa.list_(_RUN))], ["document", "key", "lines", "seeds", "runs"])

    docs = df.where(F.col(text).isNotNull()).select(document.alias("document"), F.col(key).alias("key"), F.col(text).alias("text"))
    kind = docs.schema["key"].dataType.simpleString()
    winnowed = stored(docs.mapInArrow(select, f"document string, key {kind}, lines array<long>, "
                                              "seeds array<struct<seed: long, at: int>>, "
                                              "runs array<struct<hash: long, first: int, last: int>>").where("lines is not null"), "lines")
    lines = winnowed.groupBy("document").agg(F.any_value("lines").alias("lines"))
    order = F.struct(F.col("key").isNull().alias("keyless"), "key", "document").alias("order")
    seeds = winnowed.select("document", order, F.explode("seeds").alias("found")).select("document", "order", "found.*")
    first = (seeds.groupBy("seed").agg(F.min(F.struct("order", "at")).alias("first"), F.count("*").alias("n")).where("n > 1")
             .select("seed", F.col("first.order.document").alias("first_document"), F.col("first.at").alias("first_at")))
    matches = (seeds.join(first, "seed").where("document <> first_document or at <> first_at")
               .groupBy("document", "first_document").agg(F.collect_set(F.struct("at", "first_at")).alias("matches")))

    def extend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [repeated_runs(a.values.to_numpy(), b.values.to_numpy(), [(m["at"], m["first_at"]) for m in pairs.as_py()])
                     for a, b, pairs in zip(batch.column("lines"), batch.column("first_lines"), batch.column("matches"))]
            yield pa.RecordBatch.from_arrays(
                [batch.column("document"), pa.array([[{"first": a, "last": b} for a, b in runs] for runs in found],
                                                    pa.list_(pa.struct([("first", pa.int32()), ("last", pa.int32())])))],
                ["document", "runs"])

    matches = stored(matches, "matches")
    heavy = F.broadcast(matches.groupBy("first_document").count().where(F.col("count") * HEAVY_SHARE > matches.count())
                        .select("first_document", F.ceil(F.col("count") * HEAVY_SHARE / matches.count()).alias("pieces")))
    pieces = F.coalesce("pieces", F.lit(1))
    later = (matches.join(heavy, "first_document", "left").withColumn("piece", F.pmod(F.xxhash64("document"), pieces)).drop("pieces")
             .join(lines, "document"))
    first_lines = (lines.select(F.col("document").alias("first_document"), F.col("lines").alias("first_lines"))
                   .join(heavy, "first_document", "left")
                   .withColumn("piece", F.explode(F.sequence(F.lit(0).cast("long"), pieces - 1))).drop("pieces"))
    extended = (later.join(first_lines, ["first_document", "piece"]).select("document", "lines", "first_lines", "matches")
                .mapInArrow(extend, "document string, runs array<struct<first: int, last: int>>"))
    occurrences = winnowed.select("document", order, F.explode("runs").alias("run")).select("document", "order", "run.*")
    firsts = (occurrences.groupBy("hash").agg(F.min(F.struct("order", "first")).alias("least"))
              .select("hash", F.col("least.order.document").alias("document"), F.col("least.first").alias("first")))
    again = (occurrences.join(firsts, ["hash", "document", "first"], "left_anti")
             .groupBy("document").agg(F.collect_set(F.struct("first", "last")).alias("runs")))
    runs = (extended.union(again).groupBy("document").agg(F.array_distinct(F.flatten(F.collect_list("runs"))).alias("runs"))
            .select(F.col("document").alias(number), F.col("runs").alias(runs_name)))
    whole = F.split(F.col(text), "\n", -1)
    kept = F.filter(whole, lambda line, i: ~F.exists(runs_name, lambda run: i.between(run["first"], run["last"])))
    kept = F.when(F.col(runs_name).isNotNull(), kept)
    gone = F.when(F.col(runs_name).isNotNull(), F.size(whole) - F.size(kept)).otherwise(0)
    return (df.withColumn(number, document).join(runs.hint("shuffle_hash"), number, "left")
            .withColumns({text: F.when(F.col(runs_name).isNull(), F.col(text)).otherwise(F.array_join(kept, "\n")), removed: gone})
            .select(*(F.col(f"`{c}`") for c in df.columns if c != removed), removed))
