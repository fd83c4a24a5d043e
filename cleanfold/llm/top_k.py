"""Exact search for the vectors with the highest inner products, by ball trees.

The candidates are dealt over shards, and each shard builds a ball tree.  No vector
of a ball with center ``c`` and radius ``r`` scores more than ``q.c + |q| r`` for a
query ``q``.  A query visits the leaves in descending order of this bound and stops
where it falls below the k-th best score so far.  Each query first searches one
shard; the k-th best score found there goes with it to all others, which can then
leave whole branches at once.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cleanfold.llm.links import stored

#: Candidates of one tree and queries that search it together; both bound a task's memory.
SHARD_ROWS = 1 << 14
QUERY_ROWS = 1 << 12
LEAF_ROWS = 128


class BallTree:
    """A balanced binary tree over the rows of ``vectors``; every level covers all rows."""

    def __init__(self, vectors: np.ndarray, keys: np.ndarray):
        order = np.argsort(keys, kind="stable")
        self.vectors, self.keys = vectors[order], keys[order]
        n, depth = len(keys), max(0, int(np.ceil(np.log2(max(1, len(keys)) / LEAF_ROWS))))
        rows, edges, self.centers, self.radii = np.arange(n), np.array([0, n]), [], []
        for level in range(depth + 1):
            parts = [rows[a:b] for a, b in zip(edges, edges[1:])]
            center = np.stack([self.vectors[p].mean(axis=0) for p in parts])
            self.centers.append(center)
            self.radii.append(np.array([np.sqrt(((self.vectors[p] - c) ** 2).sum(axis=1).max()) for p, c in zip(parts, center)]))
            if level < depth:
                rows = np.concatenate([self._split(p, c) for p, c in zip(parts, center)])
                edges = np.unique(np.r_[edges, [a + (b - a) // 2 for a, b in zip(edges, edges[1:])]])
        self.leaves = [np.sort(p) for p in parts]

    def _split(self, part: np.ndarray, center: np.ndarray) -> np.ndarray:
        """Order the rows of a ball so that its halves lie on either side of its longest stretch."""
        x = self.vectors[part]
        far = x[((x - center) ** 2).sum(axis=1).argmax()]
        other = x[((x - far) ** 2).sum(axis=1).argmax()]
        return part[np.argpartition(x @ (other - far), len(part) // 2)]

    def search(self, queries: np.ndarray, own: np.ndarray, k: int, floor: np.ndarray) -> pd.DataFrame:
        """The ``k`` best of this shard for each query, without those that score below its ``floor``."""
        length = np.sqrt((queries ** 2).sum(axis=1))
        alive = np.ones((len(queries), 1), dtype=bool)
        for center, radius in zip(self.centers, self.radii):
            if len(radius) > alive.shape[1]:
                alive = np.repeat(alive, 2, axis=1)
            bound = queries @ center.T + length[:, None] * radius
            bound += 1e-9 * (np.abs(bound) + length[:, None] * np.abs(radius) + 1)
            alive &= bound >= floor[:, None]
        bound = np.where(alive, bound, -np.inf)
        order = np.argsort(-bound, axis=1)
        kth = floor.copy()
        best_q, best_key, best_score = np.empty(0, np.int64), self.keys[:0], np.empty(0)
        for turn in range(order.shape[1]):
            leaf = order[:, turn]
            reach = bound[np.arange(len(queries)), leaf]
            going = np.flatnonzero((reach >= kth) & (reach > -np.inf))
            if not len(going):
                break
            found = [(best_q, best_key, best_score)]
            for at in np.unique(leaf[going]):
                q, rows = going[leaf[going] == at], self.leaves[at]
                score = queries[q] @ self.vectors[rows].T
                i, j = np.nonzero((score >= kth[q, None]) & (own[q, None] != self.keys[rows]))
                found.append((q[i], self.keys[rows[j]], score[i, j]))
            q, key, score = map(np.concatenate, zip(*found))
            by = np.lexsort((key, -score, q))
            q, key, score = q[by], key[by], score[by]
            start = np.searchsorted(q, np.arange(len(queries)))
            keep = np.arange(len(q)) - start[q] < k
            best_q, best_key, best_score = q[keep], key[keep], score[keep]
            full = np.bincount(best_q, minlength=len(queries)) == k
            last = np.searchsorted(best_q, np.arange(len(queries)), side="right") - 1
            kth[full] = np.maximum(kth[full], best_score[last[full]])
        return pd.DataFrame({"query": best_q, "key": best_key, "score": best_score})


def top_inner_products(queries: DataFrame, candidates: DataFrame, k: int = 5, key: str = "vec_id",
                       vector: str = "embedding") -> DataFrame:
    """The ``k`` candidates with the highest inner product for each query, all if there are fewer.

    Returns ``query_id``, ``rank`` (from 1), ``key`` and ``score``; equal scores rank by smaller key.
    Scores are computed in double precision, so integer ones are exact below 2**53.  A candidate
    with the query's own key doesn't count.  Keys are integers; rows with a null key, and vectors
    that are null or hold null or non-finite components, take no part.  Queries only
    meet candidates of the same length.  Repeated query rows give repeated results.
    """
    finite = F.forall("vector", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))

    def usable(df: DataFrame) -> DataFrame:
        return (df.select(F.col(key).cast("long").alias("key"), F.col(vector).cast("array<double>").alias("vector"))
                .where(F.col("key").isNotNull() & finite & (F.size("vector") > 0)).withColumn("size", F.size("vector")))

    rows = usable(candidates)
    asked = stored(usable(queries).withColumn("row", F.monotonically_increasing_id()), "queries")
    n_shards = max(1, -(-candidates.count() // SHARD_ROWS))
    n_blocks = max(1, -(-queries.count() // QUERY_ROWS))
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    dealt = lambda salt, n: F.pmod(F.xxhash64(F.lit(salt), "key"), F.lit(n)).cast("int")
    rows = rows.withColumn("shard", dealt("shard", n_shards)).withColumn("block", every(n_blocks))
    asked = asked.withColumn("block", dealt("block", n_blocks)).withColumn("first", dealt("first", n_shards))

    def search(shard: pd.DataFrame, block: pd.DataFrame) -> pd.DataFrame:
        if not len(shard) or not len(block):
            return pd.DataFrame({"row": [], "query_id": [], "key": [], "score": []})
        tree = BallTree(np.stack(shard["vector"]), shard["key"].to_numpy())
        own = block["key"].to_numpy()
        found = tree.search(np.stack(block["vector"]), own, k, block["floor"].to_numpy(dtype=float))
        found["row"], found["query_id"] = block["row"].to_numpy()[found["query"]], own[found["query"]]
        return found[["row", "query_id", "key", "score"]]

    def searched(block: DataFrame) -> DataFrame:
        by = ["size", "shard", "block"]
        return (rows.groupBy(*by).cogroup(block.select("row", "key", "vector", "floor", *by).groupBy(*by))
                .applyInPandas(search, "row long, query_id long, key long, score double"))

    first = stored(searched(asked.withColumn("shard", F.col("first")).withColumn("floor", F.lit(float("-inf")))), "top_k")
    floors = first.groupBy("row").agg(F.when(F.count("*") >= k, F.min("score")).alias("kth"))
    others = (asked.join(floors, "row", "left").withColumn("floor", F.coalesce("kth", F.lit(float("-inf"))))
              .withColumn("shard", every(n_shards)).where("shard <> first"))
    place = F.row_number().over(Window.partitionBy("row").orderBy(F.desc("score"), "key"))
    return (first.union(searched(others)).withColumn("rank", place).where(F.col("rank") <= k)
            .select("query_id", "rank", F.col("key").alias(key), "score"))
