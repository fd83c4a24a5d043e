"""Toxicity scores of whole documents, learned from labelled ones.

A document is read in overlapping windows of words, all of them, and is as toxic as
its worst window.  Training knows labels of documents only, so each round of training
uses, for every document, the window that the network finds worst so far.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cleanfold.llm.gated_network import FILLER, STATE, Adam, Features, Network, Words

WINDOW_WORDS, STRIDE = 64, 48
#: Windows scored at once.
_BATCH = 512
#: Distinct words a task remembers before it starts afresh.
REMEMBERED_WORDS = 400_000
#: Words of a text that are objects at once.
_SPAN_CHARACTERS = 1 << 20


def windows_of(numbers: np.ndarray) -> np.ndarray:
    """All windows ``(time, window)`` of a text's word numbers; the last is filled up.  An empty text has one."""
    n = max(1, -(-max(0, len(numbers) - WINDOW_WORDS) // STRIDE) + 1)
    padded = np.full((n - 1) * STRIDE + WINDOW_WORDS, FILLER, np.int32)
    padded[:len(numbers)] = numbers
    return padded[np.arange(WINDOW_WORDS)[:, None] + np.arange(n) * STRIDE]


def number_words(words: Words, text: str | None) -> np.ndarray:
    """Word numbers of a whole text, made span by span so that a very long text is never one list."""
    text, spans, at = text or "", [np.empty(0, np.int32)], 0
    while at < len(text):
        end = at + _SPAN_CHARACTERS
        while end < len(text) and not text[end].isspace():
            end += 1
        spans.append(words.number(text[at:end].lower().split()))
        at = end
    return np.concatenate(spans)


@dataclass
class ToxicityModel:
    """A trained network, and how its worst logit in a document translates to a probability."""

    parameters: dict[str, np.ndarray]
    slope: float
    level: float

    def scores(self, batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        network, words, gates = Network(parameters=self.parameters), Words(), None
        for texts in batches:
            worst, wordless = np.full(len(texts), -np.inf, np.float32), np.zeros(len(texts), dtype=bool)
            waiting, owners, n = [], [], 0
            for i, text in enumerate(texts):
                numbers = number_words(words, text)
                wordless[i] = not len(numbers)
                waiting.append(windows_of(numbers))
                owners.append(np.full(waiting[-1].shape[1], i))
                n += waiting[-1].shape[1]
                if n >= 8 * _BATCH or i == len(texts) - 1:
                    gates = self._with_new_words(network, words, gates)
                    windows, owner = np.concatenate(waiting, axis=1), np.concatenate(owners)
                    for a in range(0, n, _BATCH):
                        np.maximum.at(worst, owner[a:a + _BATCH], network.forward(gates, windows[:, a:a + _BATCH]))
                    waiting, owners, n = [], [], 0
                    if len(words) > REMEMBERED_WORDS:
                        words, gates = Words(), None
            score = 1 / (1 + np.exp(-(self.slope * worst.astype(np.float64) + self.level)))
            yield pd.Series(np.where(wordless, 0.0, score))

    @staticmethod
    def _with_new_words(network: Network, words: Words, gates: np.ndarray | None) -> np.ndarray:
        """Gate inputs by word number, in an array with room for more words."""
        known = 0 if gates is None else int(gates[0, 0, 0])
        if gates is None or len(words) >= gates.shape[1]:
            larger = np.zeros((2, 2 * len(words) + 1, 3 * STATE), np.float32)
            if gates is not None:
                larger[:, :known + 1] = gates[:, :known + 1]
            gates = larger
        if known < len(words):
            new = Features(list(islice(words, known, None)))
            gates[:, known + 1:len(words) + 1] = network.gate_inputs(network.vectors(*new.of(np.arange(len(words) - known))))[:, 1:]
        # The filler's own row is never used by a gate, so it notes how many words are known.
        gates[0, 0, 0] = len(words)
        return gates


def train(texts: list[str], labels: np.ndarray, share: float, steps: int = 400, batch: int = 64, rate: float = 0.01,
          seed: int = 0) -> ToxicityModel:
    """Train on labelled texts.  ``share`` is the toxic share among all labelled documents, to which scores are fitted.

    Without both labels there is nothing to learn, and every text with words scores ``share``.
    """
    labels, rng, network, words = np.asarray(labels, np.float32), np.random.default_rng(seed), Network(seed), Words()
    if not 0 < labels.sum() < len(labels):
        return ToxicityModel(network.p, 0.0, float(np.log((share + 1e-6) / (1 - share + 1e-6))))
    windows = [windows_of(number_words(words, t)) for t in texts]
    count = np.array([w.shape[1] for w in windows])
    first, owner = np.cumsum(count) - count, np.repeat(np.arange(len(texts)), count)
    windows, features, optimizer = np.concatenate(windows, axis=1), Features(list(words)), Adam(network.p, rate)

    def worst() -> tuple[np.ndarray, np.ndarray]:
        gates = network.gate_inputs(network.vectors(*features.of(np.arange(len(words)))))
        logit = np.concatenate([network.forward(gates, windows[:, a:a + _BATCH]) for a in range(0, windows.shape[1], _BATCH)])
        last = np.lexsort((logit, owner))[first + count - 1]
        return last, logit[last]

    # Both labels weigh the same while training, however few documents one of them has.
    toxic, clean = np.flatnonzero(labels == 1), np.flatnonzero(labels == 0)
    for step in range(steps):
        if step >= steps * 2 // 5 and step % (steps // 10) == 0:
            chosen = worst()[0]
        elif step < steps * 2 // 5:
            chosen = first + rng.integers(0, count)
        some = np.r_[rng.choice(toxic, batch // 2), rng.choice(clean, batch // 2)]
        optimizer.step(network.gradients(features, windows[:, chosen[some]], labels[some])[1])
    return ToxicityModel(network.p, *_fitted(worst()[1].astype(np.float64), labels, share))


def _fitted(logit: np.ndarray, labels: np.ndarray, share: float) -> tuple[float, float]:
    """Slope and level that turn logits into probabilities at the given share of label 1."""
    weight = np.where(labels == 1, share / labels.mean(), (1 - share) / (1 - labels.mean()))
    weight, x, fit = weight / weight.sum(), np.c_[logit, np.ones(len(logit))], np.array([1.0, 0.0])
    for _ in range(100):
        p = 1 / (1 + np.exp(-np.clip(x @ fit, -30, 30)))
        slope = x.T @ (weight * (p - labels)) + 1e-3 * (fit - [1.0, 0.0])
        step = np.linalg.solve((x * (weight * p * (1 - p))[:, None]).T @ x + 1e-3 * np.eye(2), slope)
        fit = fit - step / max(1.0, np.abs(step).max() / 0.5)
    return max(0.0, float(fit[0])), float(fit[1])


def held_out(key: str = "doc_id"):
    """Whether a document belongs to the fifth of all documents whose labels are never learned from."""
    return F.coalesce(F.crc32(F.col(key).cast("string").cast("binary")) % 5 == 0, F.lit(False))


def fit_toxicity(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "toxic",
                 per_label: int = 1500, longest: int = 20_000) -> ToxicityModel:
    """Train on up to ``per_label`` labelled documents of each label, none of them held out.

    They are drawn by a hash of the key from documents of at most ``longest`` bytes, which bounds what
    comes to the driver.  A document labelled twice counts as toxic if either label says so.
    """
    known = (labels.where(F.col(label).isin(0, 1) & F.col(key).isNotNull() & ~held_out(key))
             .groupBy(key).agg(F.max(label).cast("int").alias("label")))
    n = {r["label"]: r["n"] for r in known.groupBy("label").agg(F.count("*").alias("n")).collect()}
    # Half as many again, since some of them are too long or missing.
    drawn = [known.where(F.col("label") == y).orderBy(F.xxhash64(key)).limit(per_label * 3 // 2) for y in (0, 1)]
    drawn = F.broadcast(drawn[0].union(drawn[1]).withColumnRenamed(key, "known"))
    texts = (docs.where(F.octet_length(text) <= longest).join(drawn, F.col(key) == F.col("known"))
             .select("known", "label", F.col(text).alias("text")))
    rows = sorted(map(tuple, texts.collect()), key=lambda r: (r[1], str(r[0]), r[2]))
    rows = [r for y in (0, 1) for r in [r for r in rows if r[1] == y][:per_label]]
    share = n.get(1, 0) / max(1, sum(n.values()))
    return train([r[2] for r in rows], np.array([r[1] for r in rows]), share)


def with_toxicity(df: DataFrame, model: ToxicityModel, text: str = "text", name: str = "toxicity") -> DataFrame:
    """Add the probability that each whole text is toxic; texts without words, null ones among them, score 0.

    No row moves.  A column called ``name`` is replaced.
    """
    shared = df.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        return shared.value.scores(texts)

    return df.withColumn(name, score(F.col(text)))
