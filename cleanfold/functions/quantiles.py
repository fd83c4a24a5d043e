"""Exact quantiles that stay bounded at any table size.

Spark's exact ``percentile`` keeps every distinct value of a group in one
aggregation buffer, which does not survive a column of billions of values.
Here an exact order statistic (the value at a 0-based rank among the sorted
non-null values) is found by selection:

1. ``percentile_approx`` proposes two values close around the rank;
2. one aggregate counts the values below and up to each of them, which either
   answers the rank or proves that it lies strictly between the two;
3. steps 1-2 repeat on the values between them until these are few;
4. those few are grouped and counted, and the rank is read off their counts.

Steps 1 and 2 are aggregates with partial (map-side) combining and shuffle one row
per task; only the last few values are shuffled themselves.  A value that holds a
third of all rows is an end of its bracket, so it costs nothing extra.

Three quantile definitions are built on top:

* linear: value at fractional rank ``(n-1)q``, interpolated between neighbours;
* nearest rank: value at rank ``floor((n-1)q + 0.5)``;
* discrete: the smallest value whose cumulative share reaches ``q``.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Rows per bracket that may be counted value by value to finish a selection.
COLLECT_LIMIT = 20000
# Accuracy handed to percentile_approx while narrowing a bracket.
APPROX_ACCURACY = 10000
# Each round leaves about a thousandth of the rows, so a rank not found by then is an error.
MAX_ROUNDS = 40


def _between(v: Column, lo, hi) -> Column:
    """Whether a value lies strictly between two others; ``None`` is no limit."""
    cond = v.isNotNull()
    if lo is not None:
        cond = cond & (v > F.lit(lo))
    if hi is not None:
        cond = cond & (v < F.lit(hi))
    return cond


def _by_bracket(states: list) -> dict:
    groups: dict = {}
    for st in sorted(states, key=lambda st: st["rank"]):
        groups.setdefault((st["key"], st["lo"], st["hi"]), []).append(st)
    return groups


def _narrow(df: DataFrame, cols: dict, states: list) -> None:
    """Answer each rank or narrow its bracket, by one job of sketches and one of counts.

    One sketch serves all ranks of a bracket, and neighbouring ranks share their proposal.
    """
    sketches, shared = [], []
    for g, ((key, lo, hi), members) in enumerate(_by_bracket(states).items()):
        probs: list = []
        for st in members:
            at = (st["rank"] - st["below"]) / st["inside"]
            reach = st["margin"] / APPROX_ACCURACY
            if probs and st["rank"] - shared[-1][2][-1]["rank"] == 1:
                probs[-1] = min(1.0, at + reach)
                shared[-1][2].append(st)
            else:
                shared.append((g, len(probs), [st]))
                probs += [max(0.0, at - reach), min(1.0, at + reach)]
        sketches.append(F.percentile_approx(F.when(_between(cols[key], lo, hi), cols[key]), probs, APPROX_ACCURACY).alias(f"p{g}"))
    proposed = df.agg(*sketches).first()

    ends: dict = {}
    for g, k, members in shared:
        for end in proposed[f"p{g}"][k:k + 2]:
            ends.setdefault((members[0]["key"], end), len(ends))
    counted = df.agg(*[e for (key, end), i in ends.items() for e in (
        F.count_if(cols[key] < F.lit(end)).alias(f"below{i}"), F.count_if(cols[key] <= F.lit(end)).alias(f"upto{i}"))]).first()
    for g, k, members in shared:
        lo, hi = proposed[f"p{g}"][k:k + 2]
        (below_lo, upto_lo), (below_hi, upto_hi) = (
            (counted[f"below{i}"], counted[f"upto{i}"]) for i in (ends[members[0]["key"], lo], ends[members[0]["key"], hi]))
        for st in members:
            if below_lo <= st["rank"] < upto_lo:
                st["answer"] = lo
            elif below_hi <= st["rank"] < upto_hi:
                st["answer"] = hi
            elif upto_lo <= st["rank"] < below_hi:
                st.update(lo=lo, hi=hi, below=upto_lo, inside=below_hi - upto_lo)
            else:
                st["margin"] *= 8.0


def _read_off(df: DataFrame, cols: dict, states: list) -> None:
    """Count each value inside the brackets, which hold at most ``COLLECT_LIMIT`` rows each, and read the ranks off."""
    groups = _by_bracket(states)
    inside = [_between(cols[key], lo, hi) for key, lo, hi in groups]
    entries = [F.when(cond, F.struct(F.lit(g).alias("g"), cols[key].alias("v")))
               for g, (cond, (key, _, _)) in enumerate(zip(inside, groups))]
    # Columns of different types can't share one array.
    by_type: dict = {}
    for (key, _, _), cond, entry in zip(groups, inside, entries):
        by_type.setdefault(df.select(cols[key]).schema[0].dataType.simpleString(), []).append((cond, entry))
    values: dict[int, list] = {}
    for members in by_type.values():
        rows = df.where(reduce(Column.__or__, [cond for cond, _ in members])) \
            .select(F.explode(F.array(*[entry for _, entry in members])).alias("e")).where(F.col("e").isNotNull()) \
            .groupBy("e.g", "e.v").count().collect()
        for g, v, count in rows:
            values.setdefault(g, []).append((v, count))
    for g, members in enumerate(groups.values()):
        ordered = sorted(values.get(g, []))
        for st in members:
            seen = st["below"]
            for v, count in ordered:
                seen += count
                if seen > st["rank"]:
                    st["answer"] = v
                    break


def values_at_ranks(df: DataFrame, targets: dict, counts: dict | None = None) -> dict:
    """Exact order statistics.

    ``targets`` maps a key to ``(value_column, [ranks])``; the value column is
    null where a row does not take part.  ``counts`` may give the non-null
    count per key when the caller already has it.  Returns
    ``{key: {rank: value}}``; a rank outside ``[0, n)`` gives ``None``.  A rank that
    can't be found, because the table changes from one reading to the next, is an error.
    """
    keys = list(targets)
    if not keys:
        return {}
    cols = {k: targets[k][0] for k in keys}
    if counts is None:
        row = df.agg(*[F.count(cols[k]).alias(f"n{i}") for i, k in enumerate(keys)]).first()
        counts = {k: row[f"n{i}"] for i, k in enumerate(keys)}
    states = [{"key": k, "rank": r, "lo": None, "hi": None, "below": 0, "inside": counts[k], "margin": 3.0, "answer": None}
              for k in keys for r in sorted({int(x) for x in targets[k][1]}) if 0 <= r < (counts[k] or 0)]
    pending = states
    for _ in range(MAX_ROUNDS):
        wide = [st for st in pending if st["inside"] > COLLECT_LIMIT]
        if not wide:
            break
        _narrow(df, cols, wide)
        pending = [st for st in pending if st["answer"] is None]
    if pending:
        _read_off(df, cols, [st for st in pending if st["inside"] <= COLLECT_LIMIT])
    lost = [(st["key"], st["rank"]) for st in states if st["answer"] is None]
    if lost:
        raise RuntimeError(f"no value found at these ranks, does the table change while it is read? {lost}")
    result: dict = {k: {int(r): None for r in targets[k][1]} for k in keys}
    for st in states:
        result[st["key"]][st["rank"]] = st["answer"]
    return result


def _to_float(v):
    return None if v is None else float(v)


def linear_quantiles(df: DataFrame, cols: dict, probs, counts: dict | None = None) -> dict:
    """Linear quantiles (value at fractional rank (n-1)q, interpolated).

    ``cols`` maps a key to a numeric value column (null where not counted).
    Returns ``{key: [value per prob]}`` with ``None`` for an empty column.
    """
    if counts is None:
        row = df.agg(*[F.count(v).alias(f"n{i}") for i, v in enumerate(cols.values())]).first()
        counts = {k: row[f"n{i}"] for i, k in enumerate(cols)}
    targets = {}
    for k, v in cols.items():
        n = counts[k] or 0
        ranks = set()
        for q in probs:
            if n > 0:
                h = (n - 1) * q
                ranks.add(int(math.floor(h)))
                ranks.add(min(int(math.floor(h)) + 1, n - 1))
        targets[k] = (v, sorted(ranks))
    got = values_at_ranks(df, targets, counts)
    out = {}
    for k in cols:
        n = counts[k] or 0
        vals = []
        for q in probs:
            if n == 0:
                vals.append(None)
                continue
            h = (n - 1) * q
            lo = int(math.floor(h))
            hi = min(lo + 1, n - 1)
            a, b = _to_float(got[k][lo]), _to_float(got[k][hi])
            vals.append(a + (h - lo) * (b - a))
        out[k] = vals
    return out


def nearest_rank_index(n: int, q: float) -> int:
    return int(math.floor((n - 1) * q + 0.5))


def nearest_rank_quantiles(df: DataFrame, cols: dict, probs, counts: dict | None = None) -> dict:
    """Nearest-rank quantiles: the sorted value at index floor((n-1)q + 0.5)."""
    if counts is None:
        row = df.agg(*[F.count(v).alias(f"n{i}") for i, v in enumerate(cols.values())]).first()
        counts = {k: row[f"n{i}"] for i, k in enumerate(cols)}
    targets = {k: (v, [nearest_rank_index(counts[k], q) for q in probs] if counts[k] else [])
               for k, v in cols.items()}
    got = values_at_ranks(df, targets, counts)
    return {k: [(_to_float(got[k][nearest_rank_index(counts[k], q)]) if counts[k] else None)
                for q in probs] for k in cols}


def discrete_quantiles(df: DataFrame, cols: dict, probs, counts: dict | None = None) -> dict:
    """Discrete quantiles: the smallest value whose cumulative share reaches q."""
    if counts is None:
        row = df.agg(*[F.count(v).alias(f"n{i}") for i, v in enumerate(cols.values())]).first()
        counts = {k: row[f"n{i}"] for i, k in enumerate(cols)}

    def idx(n, q):
        return max(int(math.ceil(q * n)) - 1, 0)

    targets = {k: (v, [idx(counts[k], q) for q in probs] if counts[k] else [])
               for k, v in cols.items()}
    got = values_at_ranks(df, targets, counts)
    return {k: [(_to_float(got[k][idx(counts[k], q)]) if counts[k] else None)
                for q in probs] for k in cols}


def median_micros(df: DataFrame, micros: Column, n: int):
    """Median of microsecond values (mean of the middle two when even), floored."""
    if not n:
        return None
    lo, hi = (n - 1) // 2, n // 2
    got = values_at_ranks(df, {"m": (micros, [lo, hi])}, {"m": n})["m"]
    return (int(got[lo]) + int(got[hi])) // 2
