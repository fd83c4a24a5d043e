"""Order-insensitive comparison of a Spark result with expected rows."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter, defaultdict


def _norm(v):
    if v is None:
        return None
    if hasattr(v, "item") and not isinstance(v, (str, bytes, list, tuple)):
        v = v.item()
    if isinstance(v, decimal.Decimal):
        v = float(v)
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return float(v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _coarse(v):
    if isinstance(v, float):
        return 0.0 if v == 0 else float(f"{v:.3g}")
    return v


def _close(a, b, rel):
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=rel, abs_tol=rel)
    return a == b


def rows_of_spark(df, columns):
    return [tuple(r[c] for c in columns) for r in df.select(*columns).collect()]


def rows_of_duck(con, sql, columns):
    rel = con.sql(sql)
    names = rel.columns
    idx = [names.index(c) for c in columns]
    return [tuple(r[i] for i in idx) for r in rel.fetchall()]


def same_rows(a, b, rel: float = 1e-7):
    """Multiset equality with floats equal within ``rel`` (relative or absolute).

    Rows are grouped by their non-float values; within a group, rows are
    matched in sorted order of their floats, then greedily.
    """
    na = [tuple(_norm(v) for v in r) for r in a]
    nb = [tuple(_norm(v) for v in r) for r in b]
    if len(na) != len(nb):
        return False, f"{len(na)} rows in spark, {len(nb)} expected; e.g. spark {na[:3]} ref {nb[:3]}"

    def key(r):
        return tuple(None if isinstance(v, float) else v for v in r)

    def fkey(r):
        return tuple((v is None, v if isinstance(v, float) else 0.0) for v in r)

    ga, gb = defaultdict(list), defaultdict(list)
    for r in na:
        ga[key(r)].append(r)
    for r in nb:
        gb[key(r)].append(r)
    missing, left = [], []
    for k, rows_a in ga.items():
        rows_b = sorted(gb.pop(k, []), key=fkey)
        rows_a = sorted(rows_a, key=fkey)
        rest_a = []
        rest_b = list(rows_b)
        if len(rows_a) == len(rows_b):
            rest_b = []
            for x, y in zip(rows_a, rows_b):
                if not all(_close(p, q, rel) for p, q in zip(x, y)):
                    rest_a.append(x)
                    rest_b.append(y)
        else:
            rest_a = rows_a
        for x in rest_a:
            hit = next((i for i, y in enumerate(rest_b) if all(_close(p, q, rel) for p, q in zip(x, y))), None)
            if hit is None:
                missing.append(x)
            else:
                rest_b.pop(hit)
        left.extend(rest_b)
    for rows_b in gb.values():
        left.extend(rows_b)
    if not missing and not left:
        return True, ""
    return False, f"{len(missing)} rows only in spark, e.g. {missing[:4]}; {len(left)} only expected e.g. {left[:4]}"
