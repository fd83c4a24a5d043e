"""A small bidirectional gated recurrent network with attention pooling, in numpy.

Each word enters as a learned vector of its own and the mean of learned vectors of its
character trigrams, both found by hashing.  A window of words is read in both directions;
attention weighs the states of all words, and one logit comes out of their weighted mean.
"""

from __future__ import annotations

import numpy as np

WORD_BUCKETS, TRIGRAM_BUCKETS = 1 << 15, 1 << 14
VECTOR, STATE = 8, 8
#: Word number 0 fills windows up; it leaves the state as it is and gets no attention.
FILLER = 0

_PUNCTUATION = np.zeros(256, dtype=bool)
_PUNCTUATION[[b for b in range(33, 127) if not chr(b).isalnum()]] = True
_END = 10
_POWERS = np.cumprod(np.full(1 << 16, 0x100000001B3, np.uint64))


class Words(dict):
    """Numbers words as they appear, from 1 on."""

    def __missing__(self, word: str) -> int:
        self[word] = number = len(self) + 1
        return number

    def number(self, words: list[str]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.int32, len(words))


class Features:
    """Hash buckets of words and of their character trigrams, ASCII punctuation left out."""

    def __init__(self, words: list[str]):
        text = np.frombuffer(("\n" + "\n".join(words) + "\n").encode(), np.uint8)
        text = text[~_PUNCTUATION[text]].astype(np.uint64)
        ends = np.flatnonzero(text == _END)
        place = np.arange(len(text)) - np.repeat(ends, np.diff(np.r_[ends, len(text)]))
        sums = np.add.reduceat(text * _POWERS[np.minimum(place, len(_POWERS) - 1)], ends[:-1]) if words else text[:0]
        self.words = ((sums ^ sums >> np.uint64(29)) * _POWERS[5] >> np.uint64(40)).astype(np.int64) % WORD_BUCKETS
        # A trigram may start or end with the end of a word.  A word of nothing but punctuation counts as one.
        middle = np.flatnonzero(text[1:-1] != _END) + 1
        three = text[middle - 1] << np.uint64(16) | text[middle] << np.uint64(8) | text[middle + 1]
        hashed = (three * _POWERS[7] >> np.uint64(40)).astype(np.int64) % TRIGRAM_BUCKETS
        length = np.diff(ends) - 1
        self.size = np.maximum(length, 1)
        self.starts = np.r_[0, np.cumsum(self.size)[:-1]].astype(np.int64) if words else np.empty(0, np.int64)
        self.trigrams = np.zeros(int(self.size.sum()), np.int64)
        self.trigrams[np.repeat(self.starts, length) + np.arange(len(middle)) - np.repeat(np.cumsum(length) - length, length)] = hashed

    def of(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Word buckets, trigram buckets one after the other, and their number, for some of the words."""
        size = self.size[rows]
        inside = np.arange(int(size.sum())) - np.repeat(np.cumsum(size) - size, size)
        return self.words[rows], self.trigrams[np.repeat(self.starts[rows], size) + inside], size


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


def _row_sums(rows: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct rows and the sum of the values for each."""
    order = np.argsort(rows, kind="stable")
    rows = rows[order]
    starts = np.flatnonzero(np.r_[True, rows[1:] != rows[:-1]])
    return rows[starts], np.add.reduceat(values[order], starts, axis=0)


class Network:
    """Parameters and both passes.  Gate order in stacked weights: reset, update, candidate."""

    def __init__(self, seed: int = 0, parameters: dict[str, np.ndarray] | None = None):
        rng = np.random.default_rng(seed)
        draw = lambda *shape, scale: (rng.normal(size=shape) * scale).astype(np.float32)
        self.p = parameters or {
            "words": draw(WORD_BUCKETS, VECTOR, scale=0.3), "trigrams": draw(TRIGRAM_BUCKETS, VECTOR, scale=0.3),
            "input": draw(2, 2 * VECTOR, 3 * STATE, scale=0.3), "bias": np.zeros((2, 3 * STATE), np.float32),
            "state": draw(2, STATE, 3 * STATE, scale=0.3), "attention": draw(2 * STATE, scale=0.3),
            "out": draw(2 * STATE, scale=0.3), "level": np.zeros(1, np.float32)}

    def vectors(self, buckets: np.ndarray, trigrams: np.ndarray, size: np.ndarray) -> np.ndarray:
        """Input vectors of words with these features, after a first one for the filler."""
        starts = np.cumsum(size) - size
        mean = np.add.reduceat(self.p["trigrams"][trigrams], starts, axis=0) / size[:, None].astype(np.float32) \
            if len(size) else np.empty((0, VECTOR), np.float32)
        both = np.concatenate([self.p["words"][buckets], mean], axis=1)
        return np.concatenate([np.zeros((1, 2 * VECTOR), np.float32), both])

    def gate_inputs(self, vectors: np.ndarray) -> np.ndarray:
        """What each word adds to the gates of both directions: ``(direction, word, 3 * state)``."""
        return np.einsum("wi,dio->dwo", vectors, self.p["input"], optimize=True) + self.p["bias"][:, None]

    def forward(self, gates: np.ndarray, windows: np.ndarray, keep: bool = False):
        """Logits of windows ``(time, window)`` of positions in ``gates``; position 0 is the filler."""
        steps, n = windows.shape
        real = windows != FILLER
        full = real.all(axis=1)
        states, trace = np.empty((steps, n, 2 * STATE), np.float32), {}
        for d in (0, 1):
            h, out = np.zeros((n, STATE), np.float32), slice(d * STATE, (d + 1) * STATE)
            for t in range(steps) if d == 0 else range(steps - 1, -1, -1):
                x, u = gates[d][windows[t]], h @ self.p["state"][d]
                both = _sigmoid(x[:, :2 * STATE] + u[:, :2 * STATE])
                reset, update = both[:, :STATE], both[:, STATE:]
                if not full[t]:
                    update[~real[t]] = 1
                new = np.tanh(x[:, 2 * STATE:] + reset * u[:, 2 * STATE:])
                if keep:
                    trace[d, t] = (h, u[:, 2 * STATE:], reset, update, new)
                h = new + update * (h - new)
                states[t, :, out] = h
        energy = np.where(real, states @ self.p["attention"], np.float32(-1e9))
        weight = np.exp(energy - energy.max(axis=0))
        weight /= weight.sum(axis=0)
        pooled = np.einsum("tn,tns->ns", weight, states)
        logit = pooled @ self.p["out"] + self.p["level"][0]
        return (logit, (states, weight, pooled, trace)) if keep else logit

    def gradients(self, words: Features, windows: np.ndarray, label: np.ndarray) -> tuple[float, dict]:
        """Mean cross-entropy of windows of word numbers and its gradients; those of vectors only for rows in use."""
        used, inverse = np.unique(np.r_[FILLER, windows.ravel()], return_inverse=True)
        at = inverse[1:].reshape(windows.shape)
        buckets, flat, size = words.of(used[1:] - 1)
        vectors = self.vectors(buckets, flat, size)
        logit, (states, weight, pooled, trace) = self.forward(self.gate_inputs(vectors), at, keep=True)
        p, g = self.p, {k: np.zeros_like(self.p[k]) for k in ("level", "state")}
        loss = float(np.mean(np.logaddexp(0, logit) - label * logit))
        d_logit = ((_sigmoid(logit) - label) / len(label)).astype(np.float32)
        g["level"][0], g["out"] = d_logit.sum(), pooled.T @ d_logit
        d_pooled = d_logit[:, None] * p["out"]
        d_energy = weight * np.einsum("ns,tns->tn", d_pooled, states - pooled)
        g["attention"] = np.einsum("tn,tns->s", d_energy, states)
        d_states = weight[:, :, None] * d_pooled + d_energy[:, :, None] * p["attention"]
        d_gates, d_inputs = np.zeros((2, len(used), 3 * STATE), np.float32), np.empty((*at.shape, 3 * STATE), np.float32)
        for d in (0, 1):
            back = np.zeros((windows.shape[1], STATE), np.float32)
            for t in range(len(windows) - 1, -1, -1) if d == 0 else range(len(windows)):
                h, u_new, reset, update, new = trace[d, t]
                back = back + d_states[t, :, d * STATE:(d + 1) * STATE]
                moved = (at[t] != FILLER)[:, None]
                d_new = back * (1 - update) * (1 - new * new)
                d_update = back * (h - new) * update * (1 - update) * moved
                d_reset = d_new * u_new * reset * (1 - reset)
                d_u = np.concatenate([d_reset, d_update, d_new * reset], axis=1)
                g["state"][d] += h.T @ d_u
                d_inputs[t] = np.concatenate([d_reset, d_update, d_new], axis=1)
                back = back * update + d_u @ p["state"][d].T
            rows, sums = _row_sums(at.ravel(), d_inputs.reshape(-1, 3 * STATE))
            d_gates[d, rows] = sums
        g["bias"] = d_gates.sum(axis=1)
        g["input"] = np.einsum("wi,dwo->dio", vectors, d_gates)
        d_vectors = np.einsum("dwo,dio->wi", d_gates, p["input"])[1:]
        g["words"] = _row_sums(buckets, d_vectors[:, :VECTOR])
        g["trigrams"] = _row_sums(flat, np.repeat(d_vectors[:, VECTOR:] / size[:, None], size, axis=0))
        return loss, g


class Adam:
    def __init__(self, parameters: dict[str, np.ndarray], rate: float):
        self._p, self._rate, self._t = parameters, rate, 0
        self._m = {k: np.zeros_like(v) for k, v in parameters.items()}
        self._v = {k: np.zeros_like(v) for k, v in parameters.items()}

    def step(self, gradients: dict) -> None:
        """One step; rows without a gradient, given as ``(rows, values)``, stay as they are."""
        self._t += 1
        rate = self._rate * np.sqrt(1 - 0.999 ** self._t) / (1 - 0.9 ** self._t)
        for k, g in gradients.items():
            rows, g = g if isinstance(g, tuple) else (slice(None), g)
            self._m[k][rows] = m = 0.9 * self._m[k][rows] + 0.1 * g
            self._v[k][rows] = v = 0.999 * self._v[k][rows] + 0.001 * g * g
            self._p[k][rows] -= (rate * m / (np.sqrt(v) + 1e-8)).astype(np.float32)
