"""Association between columns: Pearson r, Cramér's V and eta.

All column pairs of one kind are measured together: numeric pairs by products
of matrices, categorical pairs by unpivoting the pairs of each row and mixed
pairs by unpivoting its categories, counted with one shuffle.  Job count does not grow
with the number of columns or pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cleanfold.functions.columns import c, dtype_of, kind_of
from cleanfold.functions.stats import numeric_value

PEARSON_LABELS = [(0.2, "Very Weak"), (0.4, "Weak"), (0.6, "Moderate"), (0.8, "Strong"), (math.inf, "Very Strong")]
ETA_SQUARED_LABELS = [(0.01, "Negligible"), (0.06, "Weak"), (0.14, "Moderate"), (math.inf, "Strong")]
CRAMERS_V_LABELS = [(0.1, "Negligible"), (0.2, "Weak"), (0.4, "Moderate"), (math.inf, "Strong")]


def label(value: float, bands) -> str:
    for upper, name in bands:
        if abs(value) < upper:
            return name
    return bands[-1][1]


def _num(df, n):
    return numeric_value(df, n)


def _centres(df: DataFrame, columns: list[str]) -> list[float]:
    """The mean of each column's finite values.  Squares of distances from it lose no digits when they are summed."""
    finite = [F.when(F.abs(_num(df, n)) < math.inf, _num(df, n)) for n in columns]
    return [m or 0.0 for m in df.agg(*[F.avg(x).alias(f"m{i}") for i, x in enumerate(finite)]).first()]


def pearson_pairs(df: DataFrame, pairs: list[tuple[str, str]]) -> dict:
    """``{(a, b): (n, r)}`` over rows where both are present; r None when undefined.

    Each task multiplies the matrix of its rows with itself, which gives the sums of all pairs at once.  Pairs whose sums
    would lose digits (a column that is nearly constant where the other is present) are measured again, one by one.
    """
    if not pairs:
        return {}
    names = list(dict.fromkeys(n for pair in pairs for n in pair))
    width, centres = len(names), _centres(df, names)
    values = df.select(*[F.coalesce(_num(df, n) - F.lit(m), F.lit(math.nan)).alias(f"x{i}") for i, (n, m) in enumerate(zip(names, centres))])

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((4, width, width))
        for batch in batches:
            x = np.stack([column.to_numpy(zero_copy_only=False) for column in batch.columns], axis=1)
            there = ~np.isnan(x)
            x, there = np.where(there, x, 0.0), there.astype(float)
            with np.errstate(invalid="ignore", over="ignore"):
                total += [there.T @ there, x.T @ there, (x * x).T @ there, x.T @ x]
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel())], ["at", "v"])

    total = np.zeros(4 * width * width)
    for at, v in values.mapInArrow(products, "at long, v double").groupBy("at").agg(F.sum("v")).collect():
        total[at] = v
    count, sums, squares, crossed = total.reshape(4, width, width)
    out, unsure = {}, []
    for pair in pairs:
        i, j = map(names.index, pair)
        n = int(count[i, j])
        if n < 2:
            out[pair] = (n, None)
            continue
        sxx, syy = squares[i, j] - sums[i, j] ** 2 / n, squares[j, i] - sums[j, i] ** 2 / n
        if sxx > 1e-6 * squares[i, j] and syy > 1e-6 * squares[j, i] and math.isfinite(sxx * syy) and sxx * syy > 0:
            out[pair] = (n, _r(sxx, syy, crossed[i, j] - sums[i, j] * sums[j, i] / n))
        else:
            unsure.append(pair)
    found = out | _pearson_one_by_one(df, unsure)
    return {pair: found[pair] for pair in pairs}


def _r(sxx: float, syy: float, sxy: float) -> float:
    return float(max(-1.0, min(1.0, sxy / math.sqrt(sxx * syy))))


def _pearson_one_by_one(df: DataFrame, pairs: list[tuple[str, str]]) -> dict:
    if not pairs:
        return {}
    aggs = []
    for i, (a, b) in enumerate(pairs):
        x, y = _num(df, a), _num(df, b)
        aggs += [F.regr_count(y, x).alias(f"n{i}"), F.regr_sxx(y, x).alias(f"xx{i}"),
                 F.regr_syy(y, x).alias(f"yy{i}"), F.regr_sxy(y, x).alias(f"xy{i}")]
    row = df.agg(*aggs).first()
    out = {}
    for i, p in enumerate(pairs):
        n, sxx, syy, sxy = row[f"n{i}"], row[f"xx{i}"], row[f"yy{i}"], row[f"xy{i}"]
        r = None
        if n and n >= 2 and sxx and syy and sxx > 0 and syy > 0:
            r = max(-1.0, min(1.0, sxy / math.sqrt(sxx * syy)))
        out[p] = (n or 0, r)
    return out


def correlation_matrix(df: DataFrame, columns: list[str]) -> DataFrame:
    """Pearson r of every ordered pair of numeric columns, diagonal included."""
    pairs = [(a, b) for i, a in enumerate(columns) for b in columns[i:]]
    got = pearson_pairs(df, pairs)
    rows = []
    for (a, b), (n, r) in got.items():
        rows.append((a, b, n, r))
        if a != b:
            rows.append((b, a, n, r))
    return df.sparkSession.createDataFrame(rows, "a string, b string, n bigint, r double")


def _pair_cells(df: DataFrame, pairs: list[tuple[str, str]]) -> DataFrame:
    """Counts per (pair, a value, b value) over rows where both are present, one shuffle."""
    entries = []
    for i, (a, b) in enumerate(pairs):
        va, vb = c(a).cast("string"), c(b).cast("string")
        entries.append(F.when(va.isNotNull() & vb.isNotNull(),
                              F.struct(F.lit(i).alias("p"), va.alias("x"), vb.alias("y"))))
    return df.select(F.explode(F.array(*entries)).alias("e")).where(F.col("e").isNotNull()) \
        .groupBy(F.col("e.p").alias("p"), F.col("e.x").alias("x"), F.col("e.y").alias("y")) \
        .agg(F.count(F.lit(1)).alias("o"))


def cramers_v_pairs(df: DataFrame, pairs: list[tuple[str, str]], yates: bool = False) -> dict:
    """``{(a, b): (n, r_levels, k_levels, v_plain, v_yates)}``.

    chi2 = n * (sum(O^2 / (R C)) - 1) needs only the non-empty cells; Yates's
    correction (2x2 tables only) needs all four cells, which are few.
    """
    if not pairs:
        return {}
    cells = _pair_cells(df, pairs).persist()
    rows_m = cells.groupBy("p", "x").agg(F.sum("o").alias("R"))
    cols_m = cells.groupBy("p", "y").agg(F.sum("o").alias("C"))
    per = cells.join(rows_m, ["p", "x"]).join(cols_m, ["p", "y"]) \
        .groupBy("p").agg(F.sum("o").alias("n"), F.sum(F.col("o") * F.col("o") / (F.col("R") * F.col("C"))).alias("s"))
    levels_r = {r["p"]: r["k"] for r in rows_m.groupBy("p").agg(F.count(F.lit(1)).alias("k")).collect()}
    levels_c = {r["p"]: r["k"] for r in cols_m.groupBy("p").agg(F.count(F.lit(1)).alias("k")).collect()}
    sums = {r["p"]: (r["n"], r["s"]) for r in per.collect()}
    small = [p for p in sums if levels_r.get(p) == 2 and levels_c.get(p) == 2]
    two = {}
    if yates and small:
        for r in cells.where(F.col("p").isin(small)).collect():
            two.setdefault(r["p"], []).append((r["x"], r["y"], r["o"]))
    cells.unpersist()
    out = {}
    for i, pair in enumerate(pairs):
        n, s = sums.get(i, (0, None))
        r, k = levels_r.get(i, 0), levels_c.get(i, 0)
        d = min(r - 1, k - 1)
        if not n or d <= 0:
            out[pair] = (n or 0, r, k, None, None)
            continue
        chi2 = max(n * (s - 1.0), 0.0)
        v = math.sqrt(chi2 / n / d)
        vy = v
        if yates and i in two:
            xs = sorted({x for x, _, _ in two[i]})
            ys = sorted({y for _, y, _ in two[i]})
            obs = {(x, y): o for x, y, o in two[i]}
            R = {x: sum(obs.get((x, y), 0) for y in ys) for x in xs}
            C = {y: sum(obs.get((x, y), 0) for x in xs) for y in ys}
            chi2y = 0.0
            for x in xs:
                for y in ys:
                    e = R[x] * C[y] / n
                    dev = abs(obs.get((x, y), 0) - e)
                    dev -= min(0.5, dev)
                    chi2y += dev * dev / e
            vy = math.sqrt(chi2y / n / d)
        out[pair] = (n, r, k, v, vy)
    return out


def eta_squared_pairs(df: DataFrame, pairs: list[tuple[str, str]]) -> dict:
    """``{(numeric, category): (n, eta_squared)}`` over complete rows.

    Each row is counted once for each category column, with all its numbers.  Per category and number the count, mean
    and within-group sum of squares come from one shuffle; between = sum n_g (mean_g - mean)^2 and total = between +
    sum of the within-group sums.
    """
    if not pairs:
        return {}
    nums, cats = (list(dict.fromkeys(side)) for side in zip(*pairs))
    centres = _centres(df, nums)
    places = range(len(nums))
    groups = df.select(*[(_num(df, n) - F.lit(m)).alias(f"x{j}") for j, (n, m) in enumerate(zip(nums, centres))],
                       F.posexplode(F.array(*[c(n).cast("string") for n in cats])).alias("i", "g")) \
        .where(F.col("g").isNotNull()).groupBy("i", "g").agg(*[f(f"x{j}").alias(f"{name}{j}") for j in places for name, f in (
            ("n", F.count), ("m", F.avg), ("v", F.var_pop), ("low", F.min), ("high", F.max))])
    sums = []
    for j in places:
        n, m = F.col(f"n{j}"), F.col(f"m{j}")
        sums += [F.sum(n).alias(f"n{j}"), F.count_if(n > 0).alias(f"k{j}"), (F.min(f"low{j}") < F.max(f"high{j}")).alias(f"varies{j}"),
                 (F.sum(n * m * m) - F.sum(n * m) * F.sum(n * m) / F.sum(n)).alias(f"between{j}"), F.sum(n * F.col(f"v{j}")).alias(f"within{j}")]
    # Rounding can leave a constant column a tiny total, so its extremes tell whether it varies.
    got = {(nums[j], cats[r["i"]]): (r[f"n{j}"], r[f"k{j}"], r[f"between{j}"] if r[f"varies{j}"] else None, r[f"within{j}"])
           for r in groups.groupBy("i").agg(*sums).collect() for j in places}
    out = {}
    for i, pair in enumerate(pairs):
        n, k, ssb, ssw = got.get(pair, (0, 0, None, None))
        sst = None if ssb is None else ssb + ssw
        if not n or n < 2 or k < 2 or not sst or sst <= 0:
            out[pair] = (n or 0, None)
        else:
            out[pair] = (n, min(1.0, max(0.0, ssb / sst)))
    return out


def _is_numeric(df, n) -> bool:
    return kind_of(dtype_of(df, n)) == "numeric"


def relationships(df: DataFrame, target: str, columns: list[str] | None = None) -> DataFrame:
    """Score ``target`` against every other column by the measure their types call for.

    numeric/numeric: Pearson r; numeric/categorical: eta squared;
    categorical/categorical: Cramér's V (Yates on 2x2).  An undefined score is 0
    with measure and label ``N/A``.  Sorted by absolute score, ties in column order.
    """
    cols = [n for n in (columns or df.columns) if n != target]
    t_num = _is_numeric(df, target)
    nn = [n for n in cols if t_num and _is_numeric(df, n)]
    eta = [(target, n) for n in cols if t_num and not _is_numeric(df, n)] + \
          [(n, target) for n in cols if not t_num and _is_numeric(df, n)]
    cv = [(target, n) for n in cols if not t_num and not _is_numeric(df, n)]
    pr = pearson_pairs(df, [(target, n) for n in nn])
    et = eta_squared_pairs(df, eta)
    vv = cramers_v_pairs(df, cv, yates=True)
    scored = []
    for idx, n in enumerate(cols):
        if n in nn:
            r = pr[(target, n)][1]
            scored.append((n, "pearson", r, PEARSON_LABELS, idx))
        elif (target, n) in et or (n, target) in et:
            e = et.get((target, n)) or et.get((n, target))
            scored.append((n, "eta_squared", e[1], ETA_SQUARED_LABELS, idx))
        else:
            scored.append((n, "cramers_v", vv[(target, n)][4], CRAMERS_V_LABELS, idx))
    rows = []
    for n, measure, score, bands, idx in scored:
        if score is None:
            rows.append((n, "N/A", 0.0, "N/A", idx))
        else:
            rows.append((n, measure, float(score), label(score, bands), idx))
    rows.sort(key=lambda r: (-abs(r[2]), r[4]))
    out = [(i + 1, n, m, s, lab) for i, (n, m, s, lab, _) in enumerate(rows)]
    return df.sparkSession.createDataFrame(out, "rank int, column_name string, measure string, score double, label string")


def association_matrix(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Symmetric matrix of r, Cramér's V (no correction) and eta; unit diagonal;
    undefined values are 0.  One row per ordered pair (a, b)."""
    cols = list(columns or df.columns)
    nums = [n for n in cols if _is_numeric(df, n)]
    num_pairs, cat_pairs, mixed = [], [], []
    for i, a in enumerate(cols):
        for b in cols[i + 1:]:
            if a in nums and b in nums:
                num_pairs.append((a, b))
            elif a not in nums and b not in nums:
                cat_pairs.append((a, b))
            else:
                mixed.append((a, b) if a in nums else (b, a))
    pr = pearson_pairs(df, num_pairs)
    vv = cramers_v_pairs(df, cat_pairs)
    et = eta_squared_pairs(df, mixed)
    val = {}
    for p, (_, r) in pr.items():
        val[p] = ("pearson", r or 0.0)
    for p, got in vv.items():
        val[p] = ("cramers_v", got[3] or 0.0)
    for p, (_, e2) in et.items():
        val[p] = ("eta", math.sqrt(e2) if e2 is not None else 0.0)
    rows = []
    for a in cols:
        for b in cols:
            if a == b:
                rows.append((a, b, "self", 1.0))
                continue
            m, v = val.get((a, b)) or val.get((b, a))
            rows.append((a, b, m, float(v)))
    return df.sparkSession.createDataFrame(rows, "a string, b string, measure string, value double")
