"""Byte-level BPE ids of whole texts, as packed bytes, equal to those of the ``tokenizers`` library.

The vocabulary and its special strings come from the ``tokenizers`` JSON file;
``tiktoken`` merges by the same ranks several times faster and hands the ids
over without making a Python object of each.
"""

from __future__ import annotations

import functools
import json
import os

import numpy as np
import tiktoken

#: Ids are packed as little-endian unsigned integers of this many bytes.
ID_BYTES = 4

#: How byte-level BPE splits a text before merging.
_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file in ``folder``, which defaults to the folder TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def pack_ids(ids) -> bytes:
    return np.asarray(ids, dtype="<u4").tobytes()


def _bytes_by_character() -> dict[str, int]:
    """Vocabulary files write printable bytes as themselves and the rest as characters from 256 on."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class ByteBpe:
    """Encodes texts to packed ids; special strings inside a text become their special ids."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        self._special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        vocab, byte = spec["model"]["vocab"], _bytes_by_character()
        self.largest_id = max(*vocab.values(), *self._special.values())
        merged = [m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]]
        order = [vocab[a + b] for a, b in merged]
        if order != sorted(order):
            raise ValueError(f"{path}: ids don't follow the order of the merges")
        ranks = {bytes(byte[c] for c in piece): i for piece, i in vocab.items() if piece not in self._special}
        self._bpe = tiktoken.Encoding("byte_bpe", pat_str=_SPLIT, mergeable_ranks=ranks,
                                      special_tokens=self._special)

    def encode(self, text: str | None) -> bytes:
        """The packed ids of one text; a null text has none, like an empty one."""
        if not text:
            return b""
        special = {s for s in self._special if s in text}
        ids = self._bpe.encode_to_numpy(text, allowed_special=special, disallowed_special=())
        return ids.astype("<u4", copy=False).tobytes()


@functools.lru_cache(maxsize=2)
def byte_bpe(path: str) -> ByteBpe:
    """One encoder per worker process and vocabulary file."""
    return ByteBpe(path)
