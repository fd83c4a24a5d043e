"""Token counts of whole texts under a SentencePiece BPE vocabulary, without encoding most words.

SentencePiece writes a space as ``▁`` and merges the characters of the whole
text.  When no piece of the vocabulary holds a ``▁`` after another character,
no merge can cross the start of a word, so a text's count is the sum of its
words' counts.  Many words are one piece of the vocabulary.  Which pieces
really encode alone as one token is proven once, by encoding every piece; words
among those count directly, and only the rest are merged.
"""

from __future__ import annotations

import functools
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPACE = "▁"
#: Merged words a task remembers before it starts afresh; bounds the memory of a worker.
REMEMBERED_WORDS = 400_000
#: Longer words (encoded data, text without spaces) are merged but not remembered.
LONGEST_REMEMBERED = 64

_WORDS = re.compile(r"[ ▁]*[^ ▁]+|[ ▁]+")


def words_of(text: str) -> list[str]:
    """The words of a text, each without the one space that leads it; the model puts a space before any text."""
    words = text.split(" ")
    if "" in words or SPACE in text:
        # Runs of spaces merge with each other, so they stay with the word behind them.
        words = [run[1:] for run in _WORDS.findall(" " + text)]
    return words


def whole_tokens(model) -> frozenset[str]:
    """Words (without their leading space) that the model encodes as exactly one token."""
    pieces = [model.id_to_piece(i) for i in range(model.get_piece_size())]
    if any(SPACE in piece.lstrip(SPACE) for piece in pieces):
        raise ValueError("the vocabulary has pieces that cross the start of a word")
    words = [p[1:] for p in pieces if p.startswith(SPACE) and len(p) > 1 and p[1] != SPACE]
    return frozenset(w for w, ids in zip(words, model.encode(words, num_threads=1)) if len(ids) == 1)


class WordCounts(dict):
    """Tokens by word, where each key stands for a word led by one space."""

    def __init__(self, path: str):
        import sentencepiece
        self._model = sentencepiece.SentencePieceProcessor(model_file=path)
        # The empty word is a last space without a word behind it, a token of its own.
        self._whole = dict.fromkeys(whole_tokens(self._model), 1) | {"": 1}
        super().__init__(self._whole)

    def __missing__(self, word: str) -> int:
        n = len(self._model.encode(word))
        if len(word) <= LONGEST_REMEMBERED:
            if len(self) >= REMEMBERED_WORDS + len(self._whole):
                self.clear()
                self.update(self._whole)
            self[word] = n
        return n

    def count(self, text: str | None) -> int:
        """Tokens of one text; a null text has none, like an empty one."""
        if not text:
            return 0
        return sum(map(self.__getitem__, words_of(text)))


@functools.lru_cache(maxsize=2)
def _word_counts(path: str) -> WordCounts:
    return WordCounts(path)


def with_token_counts(df: DataFrame, model_path: str, text: str = "text", limit: int = 4096) -> DataFrame:
    """Add ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit`` (more than ``limit`` tokens) of a text column.

    Whole texts of any length count, without begin or end tokens.  A null or
    empty text has no bytes and no tokens.  Columns of the same names are
    replaced.  ``model_path`` must name the vocabulary file on every worker.
    No row moves between tasks.
    """
    @F.pandas_udf("long")
    def tokens(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        counts = _word_counts(model_path)
        for batch in texts:
            yield pd.Series(np.fromiter(map(counts.count, batch), dtype=np.int64, count=len(batch)))

    whole = F.coalesce(F.col(text), F.lit(""))
    return (df.withColumns({"n_tokens": tokens(whole), "n_bytes": F.octet_length(whole).cast("long")})
            .withColumn("over_limit", F.col("n_tokens") > limit))
