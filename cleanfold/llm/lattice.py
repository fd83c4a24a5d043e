"""The E8 lattice in eight dimensions: nearest point and neighbouring points, for many points at once."""

from __future__ import annotations

from itertools import combinations, product

import numpy as np


def minimal_vectors() -> np.ndarray:
    """The 240 shortest vectors of the lattice, which lead from a point to its neighbours."""
    pairs = [[a if k == i else b if k == j else 0 for k in range(8)]
             for i, j in combinations(range(8), 2) for a, b in product((1, -1), repeat=2)]
    halves = [v for v in product((0.5, -0.5), repeat=8) if sum(x < 0 for x in v) % 2 == 0]
    return np.array(pairs + halves)


def _nearest_even(y: np.ndarray) -> np.ndarray:
    """The nearest integer point with an even sum."""
    near = np.rint(y)
    odd = np.flatnonzero(near.sum(axis=1) % 2)
    worst = np.abs(y[odd] - near[odd]).argmax(axis=1)
    near[odd, worst] += np.where(y[odd, worst] >= near[odd, worst], 1, -1)
    return near


def nearest_points(y: np.ndarray) -> np.ndarray:
    """The lattice point nearest to each row of ``y``."""
    whole, half = _nearest_even(y), _nearest_even(y - 0.5) + 0.5
    closer = ((y - half) ** 2).sum(axis=1) < ((y - whole) ** 2).sum(axis=1)
    return np.where(closer[:, None], half, whole)


def cells(y: np.ndarray, neighbours: int) -> np.ndarray:
    """The nearest lattice point of each row and its ``neighbours`` next nearest ones, as ``(row, 1 + neighbours, 8)``."""
    own, steps = nearest_points(y), minimal_vectors()
    towards = (y - own) @ steps.T
    best = np.argsort(-towards, axis=1, kind="stable")[:, :neighbours]
    return np.concatenate([own[:, None], own[:, None] + steps[best]], axis=1)
