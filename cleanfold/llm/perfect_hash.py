"""A minimal perfect hash over integer keys, built and read with whole-array operations.

Keys are hashed into a bit array a little larger than their number.  Keys that
are alone at their place stay there; those that collide go on to the next,
smaller array.  A key's number is the count of set bits before its place, so ``n``
keys get the numbers 0 to n - 1 and a look-up takes a constant number of steps.
A fingerprint stored for each number tells keys that were never stored apart.
"""

from __future__ import annotations

import numpy as np

_SPARE = 1.5


def _mixed(keys: np.ndarray, seed: int) -> np.ndarray:
    """A well-mixed 64-bit hash of each key (the finalizer of splitmix64)."""
    x = keys.astype(np.int64).view(np.uint64) + np.uint64((seed + 1) * 0x9E3779B97F4A7C15 & 0xFFFFFFFFFFFFFFFF)
    x = (x ^ x >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ x >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
    return x ^ x >> np.uint64(31)


class PerfectHash:
    """Numbers 0 to n - 1 for ``n`` distinct integer keys; -1 for nearly all other keys."""

    def __init__(self, sizes: np.ndarray, bits: np.ndarray, fingerprints: np.ndarray):
        self.sizes, self.bits, self.fingerprints = sizes, bits, fingerprints
        self._starts = np.r_[0, np.cumsum(sizes)]
        self._before = np.r_[0, np.cumsum(np.bitwise_count(bits).astype(np.int64))]

    @classmethod
    def build(cls, keys: np.ndarray) -> PerfectHash:
        left, sizes, levels = np.asarray(keys, dtype=np.int64), [], []
        while len(left):
            size = -(-int(len(left) * _SPARE + 1) // 64) * 64
            place = (_mixed(left, len(sizes)) % np.uint64(size)).astype(np.int64)
            alone = np.bincount(place, minlength=size) == 1
            sizes.append(size)
            levels.append(np.packbits(alone, bitorder="little").view("<u8"))
            left = left[~alone[place]]
        bits = np.concatenate([np.empty(0, "<u8"), *levels])
        made = cls(np.array(sizes, dtype=np.int64), bits, np.zeros(len(keys), dtype="<u4"))
        made.fingerprints[made._places(keys)] = cls._fingerprint(keys)
        return made

    @staticmethod
    def _fingerprint(keys: np.ndarray) -> np.ndarray:
        return (_mixed(np.asarray(keys), 1 << 20) >> np.uint64(32)).astype("<u4")

    def _places(self, keys: np.ndarray) -> np.ndarray:
        keys = np.asarray(keys, dtype=np.int64)
        found, left = np.full(len(keys), -1, dtype=np.int64), np.arange(len(keys))
        for level, size in enumerate(self.sizes):
            place = self._starts[level] + (_mixed(keys[left], level) % np.uint64(size)).astype(np.int64)
            word, bit = place // 64, (place % 64).astype(np.uint64)
            here = (self.bits[word] >> bit & np.uint64(1)).astype(bool)
            below = self.bits[word] & ((np.uint64(1) << bit) - np.uint64(1))
            found[left[here]] = (self._before[word] + np.bitwise_count(below))[here]
            left = left[~here]
        return found

    def numbers(self, keys: np.ndarray) -> np.ndarray:
        """The number of each key, or -1 where its fingerprint doesn't match."""
        found = self._places(keys)
        known = found >= 0
        known[known] = self.fingerprints[found[known]] == self._fingerprint(np.asarray(keys)[known])
        return np.where(known, found, -1)
