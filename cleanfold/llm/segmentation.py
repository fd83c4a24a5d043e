"""SentencePiece encoding into the best segmentations of a text, and decoding.

The pieces of a vocabulary span a lattice over the characters of a text.  A forward
pass finds the best score with which each position can be reached.  The search for the
n best paths then runs backward from the end; what is still missing at a position is
exactly the score of the forward pass, so it takes up nothing but prefixes of paths that it returns.

No piece crosses the start of a word, so the lattice falls apart into words.  The forward pass
runs over all new words of several texts at once and also finds how much the second best path of
each loses.  The n best segmentations of a text differ from the best only in the n - 1 words that
lose least, and only these are searched.

A vocabulary made by merges has an order of its pieces but no probabilities; by Zipf's law a
piece is taken to be as probable as one over its rank.
"""

from __future__ import annotations

import functools
from collections.abc import Callable, Iterable, Iterator
from heapq import heappop, heappush, nsmallest
from math import log

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from cleanfold.llm.byte_bpe import pack_ids
from cleanfold.llm.token_counts import SPACE, words_of

#: Characters of the words that a task learns before it forgets those not met since the last time; bounds the memory of a worker.
REMEMBERED = 1 << 19
#: Characters of texts or of new words, or bytes of ids, that are handled at once.
_TOGETHER = 1 << 17
#: Scores are whole multiples of one over this, so that sums are exact and equal paths tie.
_UNIT = 1 << 20
#: Ids decoded at once.
_IDS = 1 << 16


def _normal_pieces(model) -> list[int]:
    """Ids of the pieces that stand for text."""
    other = model.is_byte, model.is_control, model.is_unknown, model.is_unused
    return [i for i in range(model.get_piece_size()) if not any(kind(i) for kind in other)]


def _byte_pieces(model) -> dict[int, int]:
    """Ids of the pieces for single bytes, which are named like ``<0x0A>``."""
    return {int(model.id_to_piece(i)[3:5], 16): i for i in range(model.get_piece_size()) if model.is_byte(i)}


def _together(items: Iterable, size: Callable[[object], int]) -> Iterator[list]:
    """Lists of consecutive items, each closed once its sizes reach the limit."""
    some, held = [], 0
    for item in items:
        some.append(item)
        held += size(item) + 1
        if held >= _TOGETHER:
            yield some
            some, held = [], 0
    if some:
        yield some


class Segmenter(dict):
    """``(best score, packed ids, loss of the second best)`` of each word led by one space."""

    def __init__(self, path: str, n_best: int):
        import sentencepiece
        super().__init__()
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        normal = sorted(_normal_pieces(model), key=lambda i: (-model.get_score(i), i))
        total = log(sum(1 / r for r in range(1, len(normal) + 1)))
        score = lambda rank: round((-log(rank) - total) * _UNIT)
        self._pieces = {model.id_to_piece(i): (score(rank), i) for rank, i in enumerate(normal, 1)}
        if any(SPACE in piece.lstrip(SPACE) for piece in self._pieces):
            raise ValueError("the vocabulary has pieces that cross the start of a word")
        self._n, self._held, self._older, self._searched = n_best, 0, {}, {}
        self._longest = max(map(len, self._pieces))
        self._bytes = _byte_pieces(model)
        self._unknown = score(len(normal)) - 10 * _UNIT
        self._size = model.get_piece_size()
        self._scores = np.full(self._size, self._unknown)
        for points, i in self._pieces.values():
            self._scores[i] = points
        # A tree of all beginnings of pieces: each step is its parent's number and a character.
        nodes = {"": 0}
        for piece in self._pieces:
            for n in range(1, len(piece) + 1):
                nodes.setdefault(piece[:n], len(nodes))
        steps = np.array([nodes[p[:-1]] << 21 | ord(p[-1]) for p in nodes if p] + [1 << 62])
        self._next = np.argsort(steps) + 1
        self._steps = steps[self._next - 1]
        # Most steps are first ones, so these are looked up by their character.
        self._first_steps = np.zeros(1 << 21, np.int32)
        first = steps[:-1] >> 21 == 0
        self._first_steps[steps[:-1][first]] = np.flatnonzero(first) + 1
        self._piece_at = np.array([self._pieces[p][1] if p in self._pieces else -1 for p in nodes])

    def _edges(self, text: str, start: int) -> list[tuple[int, int, int | tuple[int, ...]]]:
        """End, score and id of every piece that starts at a position; a character without one becomes bytes."""
        ends = range(start + 1, min(start + self._longest, len(text)) + 1)
        edges = [(end, *self._pieces[text[start:end]]) for end in ends if text[start:end] in self._pieces]
        if not edges or edges[0][0] != start + 1:
            edges.append((start + 1, self._unknown, tuple(self._bytes[b] for b in text[start].encode())))
        return edges

    def _all_edges(self, chars: np.ndarray, left: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """First character, length and id of every piece in many words; ids behind the vocabulary stand for characters.

        ``left`` is the number of characters from each one to the end of its word.
        """
        at, length, found = np.arange(len(chars)), 0, []
        while len(at):
            if length:
                key = node << 21 | chars[at + length]
                step = np.searchsorted(self._steps, key)
                real = self._steps[step] == key
                node = self._next[step[real]]
            else:
                node = self._first_steps[chars].astype(np.int64)
                real = node > 0
                node = node[real]
            at, length = at[real], length + 1
            piece = self._piece_at[node]
            found.append((at[piece >= 0], length, piece[piece >= 0]))
            more = left[at] > length
            at, node = at[more], node[more]
        single = np.zeros(len(chars), bool)
        single[found[0][0]] = True
        unknown = np.flatnonzero(~single)
        found.append((unknown, 1, self._size + chars[unknown]))
        starts, lengths, ids = zip(*found)
        return np.concatenate(starts), np.repeat(lengths, list(map(len, starts))), np.concatenate(ids)

    def _learn(self, words: list[str]) -> None:
        """The forward pass over many words at once, one position of all of them after the other."""
        texts = [SPACE + word.replace(" ", SPACE) for word in words]
        chars = np.frombuffer("".join(texts).encode("utf-32-le"), "<u4").astype(np.int64)
        size = np.fromiter(map(len, texts), np.int64, len(texts))
        word = np.repeat(np.arange(len(texts)), size)
        end = np.cumsum(size)
        first, length, piece = self._all_edges(chars, end[word] - np.arange(len(chars)))
        # Each word has one more position than characters.
        source, begin = first + word[first], end - size + np.arange(len(texts))
        target = source + length
        depth = target - begin[word[first]]
        order = np.argsort((depth * (target.max() + 1) + target) * (self._longest + 1) - length)
        source, target, piece, depth = source[order], target[order], piece[order], depth[order]
        score = np.where(piece < self._size, self._scores[np.minimum(piece, self._size - 1)], self._unknown)

        best = np.zeros(len(chars) + len(texts), np.int64)
        second, last = np.full(len(best), -(1 << 62)), np.zeros(len(best), np.int64)
        group = np.flatnonzero(np.diff(target, prepend=-1))
        sizes = np.diff(group, append=len(target))
        deeper = np.searchsorted(depth[group], np.arange(1, size.max() + 2)).tolist()
        for low, high in zip(deeper, deeper[1:]):
            starts, to = group[low:high], target[group[low:high]]
            edges = slice(starts[0], starts[-1] + sizes[high - 1])
            reached = best[source[edges]] + score[edges]
            top = np.maximum.reduceat(reached, starts - starts[0])
            wins = np.flatnonzero(reached == np.repeat(top, sizes[low:high]))[::-1]
            # The first of equal edges is written last and stays.
            last[target[edges][wins]] = wins + starts[0]
            chosen = last[to]
            reached[chosen - starts[0]] = second[source[chosen]] + score[chosen]
            best[to], second[to] = top, np.maximum.reduceat(reached, starts - starts[0])

        stop = begin + size
        used, at, start = np.zeros(len(best), bool), stop, np.zeros(len(best), bool)
        start[begin] = True
        while len(at):
            used[at] = True
            at = source[last[at]]
            at = at[~start[at]]
        ids, owner = piece[last[used]], np.repeat(np.arange(len(texts)), size + 1)[used]
        unknown = np.flatnonzero(ids >= self._size)
        if len(unknown):
            spelled = [[self._bytes[b] for b in chr(i - self._size).encode()] for i in ids[unknown].tolist()]
            room = np.ones(len(ids), np.int64)
            room[unknown] = list(map(len, spelled))
            replaced = np.repeat(ids >= self._size, room)
            owner, ids = np.repeat(owner, room), np.repeat(ids, room)
            ids[replaced] = [i for some in spelled for i in some]
        packed, cuts = pack_ids(ids), (4 * np.searchsorted(owner, np.arange(len(texts) + 1))).tolist()
        self.update(zip(words, zip(best[stop].tolist(), (packed[a:b] for a, b in zip(cuts, cuts[1:])),
                                   (best[stop] - second[stop]).tolist())))
        self._held += len(chars)

    def search(self, text: str) -> list[tuple[int, list[int]]]:
        """The n best segmentations of a string, best first; characters without a piece become bytes."""
        best, into = [0], [[] for _ in range(len(text) + 1)]
        for start in range(len(text)):
            for end, score, piece in self._edges(text, start):
                into[end].append((start, score, piece))
            best.append(max(best[before] + score for before, score, _ in into[start + 1]))
        # Entries: loss of the whole path, position, order of arrival, score behind it, pieces behind it.
        # Of equal paths the one closest to the start goes on, so ties are never all opened.
        heap, arrived, found = [(-best[-1], len(text), 0, 0, None)], 0, []
        while heap and len(found) < self._n:
            loss, at, _, behind, path = heappop(heap)
            if not at:
                ids = []
                while path:
                    ids.extend(path[0] if isinstance(path[0], tuple) else (path[0],))
                    path = path[1]
                found.append((-loss, ids))
                continue
            for start, score, piece in into[at]:
                arrived += 1
                heappush(heap, (-(best[start] + score + behind), start, arrived, score + behind, (piece, path)))
        return found

    def _others(self, word: str, best: int, packed: bytes) -> list[tuple[int, bytes]]:
        """What the other segmentations among the n best of a word lose, and their ids."""
        if word not in self._searched:
            found = ((best - score, pack_ids(ids)) for score, ids in self.search(SPACE + word.replace(" ", SPACE)))
            self._searched[word] = [other for other in found if other[1] != packed]
        return self._searched[word]

    def encode_all(self, texts: Iterable[str | None]) -> Iterator[list[tuple[float, bytes]]]:
        """The n best segmentations of each text, best first; only one, without ids, if it is null or empty."""
        for some in _together(texts, lambda text: len(text or "")):
            split = [words_of(text) if text else [] for text in some]
            if self._held > REMEMBERED:
                self._older = dict(self)
                self.clear()
                self._searched.clear()
                self._held = 0
            new = set().union(*split).difference(self)
            known = new & self._older.keys()
            self.update((word, self._older[word]) for word in known)
            self._held += sum(map(len, known))
            for words in _together(sorted(new - known), len):
                self._learn(words)
            yield from map(self._best, split)

    def _best(self, texts: list[str]) -> list[tuple[float, bytes]]:
        """The n best segmentations of the words of one text."""
        if not texts:
            return [(0.0, b"")]
        scores, ids, losses = zip(*map(self.__getitem__, texts))
        score = sum(scores)
        # Any other choice loses more than the n - 1 words whose second best loses least.
        open_to = [losses.index(min(losses))] if self._n == 2 else [i for _, i in nsmallest(self._n - 1, zip(losses, range(len(texts))))]
        others = [self._others(texts[i], scores[i], ids[i]) for i in open_to]
        heap, found = [(0, 0, ())], []
        while heap and len(found) < self._n:
            loss, first, changes = heappop(heap)
            other = list(ids) if changes else ids
            for i, packed in changes:
                other[i] = packed
            found.append(((score - loss) / _UNIT, b"".join(other)))
            for turn in range(first, len(open_to)):
                for more, packed in others[turn]:
                    heappush(heap, (loss + more, turn + 1, (*changes, (open_to[turn], packed))))
        return found


class Decoder:
    """Texts of packed ids."""

    def __init__(self, path: str):
        import sentencepiece
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        texts = {i: model.id_to_piece(i).replace(SPACE, " ").encode() for i in _normal_pieces(model)} | \
            {i: bytes([b]) for b, i in _byte_pieces(model).items()}
        texts = [texts.get(i, b"") for i in range(model.get_piece_size())]
        self._letters = np.frombuffer(b"".join(texts), np.uint8)
        self._lengths = np.array([len(t) for t in texts])
        self._starts = np.cumsum(self._lengths) - self._lengths

    def decode(self, packed: bytes) -> str:
        """The text of packed ids; bytes that are no valid text become replacement characters."""
        ids, text = np.frombuffer(packed, "<u4"), []
        for some in (ids[i:i + _IDS] for i in range(0, len(ids), _IDS)):
            length = self._lengths[some]
            text.append(self._letters[np.arange(length.sum()) + np.repeat(self._starts[some] - np.cumsum(length) + length, length)])
        return b"".join(t.tobytes() for t in text)[1:].decode(errors="replace")


@functools.lru_cache(maxsize=2)
def _segmenter(path: str, n_best: int) -> Segmenter:
    return Segmenter(path, n_best)


@functools.lru_cache(maxsize=2)
def _decoder(path: str) -> Decoder:
    return Decoder(path)


def with_segmentations(df: DataFrame, model_path: str, text: str = "text", n_best: int = 2,
                       name: str = "segmentations") -> DataFrame:
    """Add the ``n_best`` segmentations of each whole text: an array of ``score`` and packed ``ids``, best first.

    A text may have fewer.  A null or empty text has one without ids.  Equal scores come in a
    fixed order.  A column called ``name`` is replaced.  No row moves between tasks.
    """
    rest = df.drop(name).columns
    kept = [i for i, column in enumerate(df.columns) if column in rest]
    made = ArrayType(StructType().add("score", "double").add("ids", "binary"))
    schema = StructType([df.schema[i] for i in kept]).add(name, made)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        segmenter = _segmenter(model_path, n_best)
        kind = pa.list_(pa.struct([("score", pa.float64()), ("ids", pa.binary())]))
        for batch in batches:
            done = 0
            # The ids take more room than the texts, so they leave in smaller batches than these arrive in.
            coded = segmenter.encode_all(t.as_py() for t in batch.column(text))
            for found in _together(coded, lambda best: sum(len(ids) for _, ids in best)):
                some = batch.slice(done, len(found))
                added = pa.array([[{"score": s, "ids": i} for s, i in best] for best in found], kind)
                yield pa.RecordBatch.from_arrays([*(some.column(i) for i in kept), added], schema.names)
                done += len(found)

    return df.mapInArrow(encode, schema)


def with_decoded(df: DataFrame, model_path: str, ids: str = "ids", name: str = "decoded") -> DataFrame:
    """Add the text of packed ids.  It is the text they were made from, but for ``▁`` in it, which is read as a space."""
    @F.pandas_udf("string")
    def decode(packed: Iterator[pd.Series]) -> Iterator[pd.Series]:
        decoder = _decoder(model_path)
        for batch in packed:
            yield pd.Series([None if p is None else decoder.decode(p) for p in batch])

    return df.withColumn(name, decode(F.col(ids)))
