"""The tables behind common charts.

Each function returns the small table a chart draws (bins, grid points,
groups, sampled points), computed with aggregates over the whole input.
Grids are fixed-size (20 bins, 200 points, ...), so every broadcast or
driver-side step here is bounded by the grid, never by the data.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cleanfold.functions.columns import c, require_columns
from cleanfold.functions.normal import norm_ppf
from cleanfold.functions.quantiles import values_at_ranks
from cleanfold.functions.stats import numeric_value

Z95 = 1.959964


def _spark(df):
    return df.sparkSession


def histogram(df: DataFrame, column: str, bins: int = 20) -> DataFrame:
    """Equal-width bins between min and max; empty bins included; last bin closed.

    A constant column spans ``min - 0.5`` to ``max + 0.5``.
    """
    v = numeric_value(df, column)
    row = df.agg(F.min(v).alias("lo"), F.max(v).alias("hi")).first()
    lo, hi = row["lo"], row["hi"]
    schema = "bin int, left double, right double, count bigint"
    if lo is None:
        return _spark(df).createDataFrame([], schema)
    if lo == hi:
        lo, hi = lo - 0.5, hi + 0.5
    w = (hi - lo) / bins
    edges = [lo + i * w for i in range(bins)] + [hi]
    guess = F.floor((v - F.lit(lo)) / F.lit(w)).cast("int")
    guess = F.least(F.greatest(guess, F.lit(0)), F.lit(bins - 1))
    # Correct floating rounding at the edges so bin i is exactly [edge_i, edge_i+1).
    edge_arr = F.array(*[F.lit(e) for e in edges])
    left_of = F.element_at(edge_arr, guess + 1)
    right_of = F.element_at(edge_arr, guess + 2)
    b = F.when(v < left_of, guess - 1).when((v >= right_of) & (guess < bins - 1), guess + 1).otherwise(guess)
    counts = df.where(v.isNotNull()).groupBy(b.alias("bin")).agg(F.count(F.lit(1)).alias("count"))
    frame = _spark(df).createDataFrame([(i, edges[i], edges[i + 1]) for i in range(bins)],
                                       "bin int, left double, right double")
    return frame.join(counts, "bin", "left").select("bin", "left", "right",
                                                    F.coalesce("count", F.lit(0)).cast("long").alias("count"))


def histograms(df: DataFrame, columns: list[str], bins: int = 20) -> DataFrame:
    """The histogram of several numeric columns from two jobs in all: one aggregate
    for every column's range, one shuffle counting (column, bin) pairs."""
    if not columns:
        return _spark(df).createDataFrame([], "column_name string, bin int, left double, right double, count bigint")
    aggs = []
    for i, n in enumerate(columns):
        v = numeric_value(df, n)
        aggs += [F.min(v).alias(f"lo{i}"), F.max(v).alias(f"hi{i}")]
    r = df.agg(*aggs).first()
    entries, frame = [], []
    for i, n in enumerate(columns):
        lo, hi = r[f"lo{i}"], r[f"hi{i}"]
        if lo is None:
            continue
        if lo == hi:
            lo, hi = lo - 0.5, hi + 0.5
        w = (hi - lo) / bins
        edges = [lo + k * w for k in range(bins)] + [hi]
        frame += [(n, k, edges[k], edges[k + 1]) for k in range(bins)]
        v = numeric_value(df, n)
        guess = F.least(F.greatest(F.floor((v - F.lit(lo)) / F.lit(w)).cast("int"), F.lit(0)), F.lit(bins - 1))
        arr = F.array(*[F.lit(e) for e in edges])
        b = F.when(v < F.element_at(arr, guess + 1), guess - 1) \
            .when((v >= F.element_at(arr, guess + 2)) & (guess < bins - 1), guess + 1).otherwise(guess)
        entries.append(F.when(v.isNotNull(), F.struct(F.lit(n).alias("c"), b.alias("b"))))
    grid = _spark(df).createDataFrame(frame, "column_name string, bin int, left double, right double")
    if not entries:
        return grid.withColumn("count", F.lit(0).cast("long"))
    counts = df.select(F.explode(F.array(*entries)).alias("e")).where(F.col("e").isNotNull()) \
        .groupBy(F.col("e.c").alias("column_name"), F.col("e.b").alias("bin")).agg(F.count(F.lit(1)).alias("count"))
    return grid.join(counts, ["column_name", "bin"], "left").select(
        "column_name", "bin", "left", "right", F.coalesce("count", F.lit(0)).cast("long").alias("count"))


def smoothed_histogram(df: DataFrame, column: str, bins: int = 20, span: int = 2) -> DataFrame:
    """Histogram with each count averaged over the bins up to ``span`` either side."""
    h = histogram(df, column, bins)
    w = Window.orderBy("bin").rowsBetween(-span, span)
    return h.select("bin", "left", "count", F.avg("count").over(w).alias("smoothed"))


CHUNK = 1_000_000


def sorted_with_positions(df: DataFrame, value) -> tuple[DataFrame, int]:
    """Every non-null value with its 1-based position ``i`` in ascending order.

    Equal values take consecutive positions, so only the distinct values need
    ordering: they are counted, their running offsets come from a bucketed
    running total, and each value's positions are generated back in chunks of
    at most a million, so a value held by a third of all rows is spread over
    many tasks instead of being sorted in one.
    """
    from cleanfold.operators.ordering import running_total
    counts = df.where(value.isNotNull()).groupBy(value.alias("value")).agg(F.count(F.lit(1)).alias("_c"))
    n = counts.agg(F.sum("_c")).first()[0] or 0
    offsets = running_total(counts, "value", "_c", "_upto").withColumn("_start", F.col("_upto") - F.col("_c"))
    chunks = offsets.withColumn("_k", F.explode(F.sequence(F.lit(0), F.floor((F.col("_c") - 1) / CHUNK).cast("long"))))
    spread = chunks.repartition(max(1, int(df.sparkSession.sparkContext.defaultParallelism)), "value", "_k")
    rows = spread.withColumn("i", F.explode(F.sequence(
        F.col("_start") + F.col("_k") * CHUNK + 1,
        F.least(F.col("_start") + (F.col("_k") + 1) * CHUNK, F.col("_upto")))))
    return rows.select("i", "value"), n


def ecdf(df: DataFrame, column: str) -> DataFrame:
    """Each sorted non-null value against its cumulative share ``i / n``."""
    rows, n = sorted_with_positions(df, numeric_value(df, column))
    return rows.select("i", "value", (F.col("i") / F.lit(max(n, 1))).alias("p"))


def qq_normal(df: DataFrame, column: str) -> DataFrame:
    """Sorted values against standard normal quantiles of Filliben's plotting positions."""
    pos, n = sorted_with_positions(df, numeric_value(df, column))
    if n == 0:
        return pos.select("i", "value", F.lit(None).cast("double").alias("theoretical"))
    last = 0.5 ** (1.0 / n)
    m = F.when(F.lit(n) == 1, F.lit(0.5)).when(F.col("i") == 1, F.lit(1 - last)) \
        .when(F.col("i") == n, F.lit(last)).otherwise((F.col("i") - 0.3175) / F.lit(n + 0.365))
    return pos.select("i", "value", norm_ppf(m).alias("theoretical"))


def top_values(df: DataFrame, column: str, k: int, value=None) -> list:
    """The ``k`` most frequent non-null values (ties by value), collected: ``k`` rows."""
    v = value if value is not None else c(column)
    rows = df.where(v.isNotNull()).groupBy(v.alias("v")).agg(F.count(F.lit(1)).alias("n")) \
        .orderBy(F.col("n").desc(), F.col("v").asc()).limit(k).collect()
    return [(r["v"], r["n"]) for r in rows]


def box_stats(df: DataFrame, value: str, by: str, top: int = 15, whisker: float = 1.5) -> DataFrame:
    """Linear quartiles, whiskers at the furthest values within 1.5 IQR, and outlier
    counts for each of the ``top`` most frequent groups."""
    v = numeric_value(df, value)
    g = c(by)
    complete = df.where(v.isNotNull() & g.isNotNull())
    groups = [x for x, _ in top_values(complete, by, top)]
    schema = ("category string, n bigint, q1 double, median double, q3 double, whisker_low double, "
              "whisker_high double, outliers bigint")
    if not groups:
        return _spark(df).createDataFrame([], schema)
    row = complete.agg(*[F.count_if(g == F.lit(x)).alias(f"n{i}") for i, x in enumerate(groups)]).first()
    counts = {i: row[f"n{i}"] for i in range(len(groups))}
    targets = {}
    for i, x in enumerate(groups):
        n = counts[i]
        ranks = set()
        for q in (0.25, 0.5, 0.75):
            h = (n - 1) * q
            ranks.update({int(math.floor(h)), min(int(math.floor(h)) + 1, n - 1)})
        targets[i] = (F.when(g == F.lit(x), v), sorted(ranks))
    got = values_at_ranks(complete, targets, counts)
    stats = []
    for i, x in enumerate(groups):
        n = counts[i]
        qs = []
        for q in (0.25, 0.5, 0.75):
            h = (n - 1) * q
            lo = int(math.floor(h))
            hi = min(lo + 1, n - 1)
            a, b = float(got[i][lo]), float(got[i][hi])
            qs.append(a + (h - lo) * (b - a))
        iqr = qs[2] - qs[0]
        stats.append((i, x, n, qs[0], qs[1], qs[2], qs[0] - whisker * iqr, qs[2] + whisker * iqr))
    aggs = []
    for i, x, n, q1, med, q3, lo, hi in stats:
        in_g = g == F.lit(x)
        aggs += [F.min(F.when(in_g & (v >= F.lit(lo)), v)).alias(f"wl{i}"),
                 F.max(F.when(in_g & (v <= F.lit(hi)), v)).alias(f"wh{i}")]
    wr = complete.agg(*aggs).first()
    out_aggs = []
    for i, x, *_ in stats:
        in_g = g == F.lit(x)
        out_aggs.append(F.count_if(in_g & ((v < F.lit(wr[f"wl{i}"])) | (v > F.lit(wr[f"wh{i}"])))).alias(f"o{i}"))
    orow = complete.agg(*out_aggs).first()
    out = [(x, n, q1, med, q3, wr[f"wl{i}"], wr[f"wh{i}"], orow[f"o{i}"])
           for i, x, n, q1, med, q3, _, _ in stats]
    return _spark(df).createDataFrame(out, schema)


def sample_points(df: DataFrame, columns: list[str], key: str, cap: int = 2000, seed: int = 42) -> DataFrame:
    """A repeatable sample of up to ``cap`` rows complete in ``columns``.

    Rows are ranked by a seeded hash of their key and the first ``cap`` kept
    (a bounded top-k), so the choice does not depend on partitioning and every
    row has the same chance.
    """
    require_columns(df, columns + [key])
    cond = F.lit(True)
    for n in columns:
        cond = cond & numeric_value(df, n).isNotNull() if df.schema[n].dataType.typeName() in (
            "double", "float") else cond & c(n).isNotNull()
    eligible = df.where(cond)
    return eligible.orderBy(F.xxhash64(F.lit(seed), c(key)), c(key)).limit(cap)


def bubble_points(df: DataFrame, x: str, y: str, z: str, key: str, cap: int = 2000, seed: int = 42) -> DataFrame:
    """Sampled complete rows with radius ``20 * z / max(z)`` (max over the whole table)."""
    zmax = df.agg(F.max(numeric_value(df, z))).first()[0]
    pts = sample_points(df, [x, y, z], key, cap, seed)
    radius = F.lit(None).cast("double") if not zmax else F.lit(20.0) * c(z) / F.lit(float(zmax))
    return pts.select(c(key), c(x).alias("x"), c(y).alias("y"), c(z).alias("z"), radius.alias("radius"))


def _kde_partials(grid: np.ndarray, h: float):
    def run(batches):
        acc = np.zeros(len(grid))
        for pdf in batches:
            x = pdf["v"].to_numpy(dtype=float)
            for start in range(0, len(x), 4096):
                chunk = x[start:start + 4096]
                z = (grid[None, :] - chunk[:, None]) / h
                acc += np.exp(-0.5 * z * z).sum(axis=0)
        yield pd.DataFrame({"i": np.arange(len(grid), dtype=np.int32), "s": acc})
    return run


def kde(df: DataFrame, column: str, points: int = 200, cut: float = 3.0) -> DataFrame:
    """Gaussian kernel density (bandwidth ``s * n^(-1/5)``) on an evenly spaced grid.

    Each partition sums the kernel over its values for every grid point with
    vectorised NumPy (Spark has no element-wise array sum aggregate); the
    partial sums, one small array per partition, are added by a ``groupBy``.
    """
    v = numeric_value(df, column)
    row = df.agg(F.count(v).alias("n"), F.stddev_samp(v).alias("s"), F.min(v).alias("lo"),
                 F.max(v).alias("hi")).first()
    n, s = row["n"], row["s"]
    schema = "i int, x double, density double"
    if not n or n < 2 or not s:
        return _spark(df).createDataFrame([], schema)
    h = s * n ** (-0.2)
    grid = np.linspace(row["lo"] - cut * h, row["hi"] + cut * h, points)
    parts = df.select(v.alias("v")).where(F.col("v").isNotNull()) \
        .mapInPandas(_kde_partials(grid, h), "i int, s double")
    norm = 1.0 / (n * h * math.sqrt(2 * math.pi))
    sums = parts.groupBy("i").agg(F.sum("s").alias("s"))
    frame = _spark(df).createDataFrame([(i, float(g)) for i, g in enumerate(grid)], "i int, x double")
    return frame.join(sums, "i", "left").select("i", "x", (F.coalesce("s", F.lit(0.0)) * norm).alias("density"))


def _grouped_kde_partials(params: dict, points: int):
    def run(batches):
        acc = {g: np.zeros(points) for g in params}
        for pdf in batches:
            for g, part in pdf.groupby("g", sort=False):
                grid, h = params[g]
                x = part["v"].to_numpy(dtype=float)
                for start in range(0, len(x), 4096):
                    z = (grid[None, :] - x[start:start + 4096, None]) / h
                    acc[g] += np.exp(-0.5 * z * z).sum(axis=0)
        for g, sums in acc.items():
            yield pd.DataFrame({"g": [g] * points, "i": np.arange(points, dtype=np.int32), "s": sums})
    return run


def kde_by_group(df: DataFrame, column: str, by: str, points: int = 200, cut: float = 3.0,
                 top: int = 15) -> DataFrame:
    """Gaussian densities of ``column`` for each of the ``top`` most frequent groups
    (violin charts use ``cut=0``); each group has its own bandwidth and grid.

    The per-group parameters (at most ``top`` rows) travel with the task; each
    partition adds its values' kernels per group and grid point, and the
    partial sums are added by a ``groupBy``.
    """
    v = numeric_value(df, column)
    complete = df.where(v.isNotNull() & c(by).isNotNull())
    groups = [x for x, _ in top_values(complete, by, top)]
    schema = "group string, i int, x double, density double"
    if not groups:
        return _spark(df).createDataFrame([], schema)
    keyed = complete.where(c(by).isin(groups)).select(c(by).cast("string").alias("g"), v.alias("v"))
    stats = keyed.groupBy("g").agg(F.count(F.lit(1)).alias("n"), F.stddev_samp("v").alias("s"),
                                   F.min("v").alias("lo"), F.max("v").alias("hi")).collect()
    params, norms, frame = {}, {}, []
    for r in stats:
        if r["n"] < 2 or not r["s"]:
            continue
        h = r["s"] * r["n"] ** (-0.2)
        grid = np.linspace(r["lo"] - cut * h, r["hi"] + cut * h, points)
        params[r["g"]] = (grid, h)
        norms[r["g"]] = 1.0 / (r["n"] * h * math.sqrt(2 * math.pi))
        frame += [(r["g"], i, float(x), norms[r["g"]]) for i, x in enumerate(grid)]
    if not params:
        return _spark(df).createDataFrame([], schema)
    sums = keyed.where(F.col("g").isin(list(params))) \
        .mapInPandas(_grouped_kde_partials(params, points), "g string, i int, s double") \
        .groupBy("g", "i").agg(F.sum("s").alias("s"))
    grid_df = _spark(df).createDataFrame(frame, "g string, i int, x double, norm double")
    return grid_df.join(sums, ["g", "i"], "left").select(
        F.col("g").alias("group"), "i", "x", (F.coalesce("s", F.lit(0.0)) * F.col("norm")).alias("density"))


def kde2d(df: DataFrame, x: str, y: str, points: int = 200, cut: float = 3.0) -> DataFrame:
    """Bivariate Gaussian density (kernel covariance ``C * n^(-1/3)``) on a square grid.

    Points are first gathered in cells much smaller than the kernel, whatever the output
    grid; each cell then adds to the grid points near it.  Nothing but the grid's sums is shuffled
    or held, and the error stays far below 1% of the peak density.
    """
    vx, vy = numeric_value(df, x), numeric_value(df, y)
    both = df.where(vx.isNotNull() & vy.isNotNull()).select(vx.alias("x"), vy.alias("y"))
    r = both.agg(F.count(F.lit(1)).alias("n"), F.covar_samp("x", "x").alias("sxx"),
                 F.covar_samp("y", "y").alias("syy"), F.covar_samp("x", "y").alias("sxy"),
                 F.min("x").alias("x0"), F.max("x").alias("x1"), F.min("y").alias("y0"),
                 F.max("y").alias("y1")).first()
    schema = "i int, j int, x double, y double, density double"
    n = r["n"]
    if not n or n < 3:
        return _spark(df).createDataFrame([], schema)
    C = np.array([[r["sxx"], r["sxy"]], [r["sxy"], r["syy"]]], dtype=float)
    if not np.all(np.isfinite(C)) or abs(np.linalg.det(C)) <= 1e-300 * max(1.0, abs(C).max()) ** 2:
        return _spark(df).createDataFrame([], schema)
    H = C * n ** (-1.0 / 3.0)
    hx, hy = math.sqrt(H[0, 0]), math.sqrt(H[1, 1])
    gx = np.linspace(r["x0"] - cut * hx, r["x1"] + cut * hx, points)
    gy = np.linspace(r["y0"] - cut * hy, r["y1"] + cut * hy, points)
    # A cell of a tenth of the kernel's narrowest width moves the density by far less than 1% of its peak.
    narrow = math.sqrt(1 - min(0.9999, H[0, 1] ** 2 / (H[0, 0] * H[1, 1])))
    cx, cy = hx * narrow / 10, hy * narrow / 10
    cells = both.groupBy(F.round((F.col("x") - r["x0"]) / cx).alias("u"), F.round((F.col("y") - r["y0"]) / cy).alias("w")) \
        .agg(F.avg("x").alias("x"), F.avg("y").alias("y"), F.count(F.lit(1)).cast("double").alias("m"))
    sums = cells.select("x", "y", "m").mapInPandas(_kernel_sums(gx, gy, H), "i int, j int, s double") \
        .groupBy("i", "j").agg(F.sum("s").alias("s"))
    norm = 1.0 / (2 * math.pi * math.sqrt(np.linalg.det(H)) * n)
    grid = _spark(df).createDataFrame([(i, j, float(gx[i]), float(gy[j])) for i in range(points) for j in range(points)],
                                      "i int, j int, x double, y double")
    return grid.join(sums, ["i", "j"], "left").select(
        "i", "j", "x", "y", (F.coalesce("s", F.lit(0.0)) * F.lit(norm)).alias("density"))


def _kernel_sums(gx: np.ndarray, gy: np.ndarray, H: np.ndarray):
    """Sums of the kernel over weighted points, for the grid points within six widths of each."""
    inverse, step_x, step_y = np.linalg.inv(H), gx[1] - gx[0], gy[1] - gy[0]
    reach_x = int(6 * math.sqrt(H[0, 0]) / step_x) + 1
    reach_y = int(6 * math.sqrt(H[1, 1]) / step_y) + 1

    def sums(batches):
        total = np.zeros((len(gx), len(gy)))
        for b in batches:
            x, y, m = (b[c].to_numpy() for c in ("x", "y", "m"))
            i0 = np.rint((x - gx[0]) / step_x).astype(int)
            j0 = np.rint((y - gy[0]) / step_y).astype(int)
            for i in (i0 + d for d in range(-reach_x, reach_x + 1)):
                dx = gx[0] + i * step_x - x
                for j in (j0 + d for d in range(-reach_y, reach_y + 1)):
                    dy = gy[0] + j * step_y - y
                    near = (i >= 0) & (i < len(gx)) & (j >= 0) & (j < len(gy))
                    k = m * np.exp(-0.5 * (inverse[0, 0] * dx * dx + 2 * inverse[0, 1] * dx * dy + inverse[1, 1] * dy * dy))
                    np.add.at(total, (i[near], j[near]), k[near])
        i, j = np.nonzero(total)
        yield pd.DataFrame({"i": i.astype("int32"), "j": j.astype("int32"), "s": total[i, j]})

    return sums


def hexbin(df: DataFrame, x: str, y: str, gridsize: int = 20) -> DataFrame:
    """Counts per hexagonal cell: the nearer centre of two offset lattices."""
    vx, vy = numeric_value(df, x), numeric_value(df, y)
    both = df.where(vx.isNotNull() & vy.isNotNull()).select(vx.alias("x"), vy.alias("y"))
    r = both.agg(F.min("x").alias("x0"), F.max("x").alias("x1"), F.min("y").alias("y0"), F.max("y").alias("y1")).first()
    schema = "lattice string, i int, j int, cx double, cy double, count bigint"
    if r["x0"] is None:
        return _spark(df).createDataFrame([], schema)
    ny = int(gridsize / math.sqrt(3))
    rx = (r["x1"] - r["x0"]) or 1.0
    ry = (r["y1"] - r["y0"]) or 1.0
    sx, sy = rx / gridsize, ry / ny
    u = (F.col("x") - F.lit(r["x0"])) / F.lit(sx)
    w = (F.col("y") - F.lit(r["y0"])) / F.lit(sy)
    ia, ja = F.bround(u, 0), F.bround(w, 0)
    ib, jb = F.floor(u), F.floor(w)
    da = (u - ia) * (u - ia) + 3 * (w - ja) * (w - ja)
    db = (u - ib - 0.5) * (u - ib - 0.5) + 3 * (w - jb - 0.5) * (w - jb - 0.5)
    use_a = da < db
    cell = both.select(F.when(use_a, "A").otherwise("B").alias("lattice"),
                       F.when(use_a, ia).otherwise(ib).cast("int").alias("i"),
                       F.when(use_a, ja).otherwise(jb).cast("int").alias("j"))
    counts = cell.groupBy("lattice", "i", "j").agg(F.count(F.lit(1)).alias("count"))
    off = F.when(F.col("lattice") == "B", F.lit(0.5)).otherwise(F.lit(0.0))
    return counts.select("lattice", "i", "j", (F.lit(r["x0"]) + (F.col("i") + off) * F.lit(sx)).alias("cx"),
                         (F.lit(r["y0"]) + (F.col("j") + off) * F.lit(sy)).alias("cy"), "count")


def group_mean(df: DataFrame, value: str, by: str) -> DataFrame:
    """Mean per group with a 95% normal-approximation interval."""
    v = numeric_value(df, value)
    g = c(by)
    agg = df.where(v.isNotNull() & g.isNotNull()).groupBy(g.alias("category")).agg(
        F.count(F.lit(1)).alias("n"), F.avg(v).alias("mean"), F.stddev_samp(v).alias("sd"))
    half = F.lit(Z95) * F.col("sd") / F.sqrt(F.col("n"))
    return agg.select("category", "n", "mean", "sd", (F.col("mean") - half).alias("lower"),
                      (F.col("mean") + half).alias("upper"))


def regression_line(df: DataFrame, x: str, y: str, points: int = 100) -> DataFrame:
    """Least-squares line with a 95% confidence band on an evenly spaced grid."""
    vx, vy = numeric_value(df, x), numeric_value(df, y)
    r = df.agg(F.regr_count(vy, vx).alias("n"), F.regr_sxx(vy, vx).alias("sxx"), F.regr_syy(vy, vx).alias("syy"),
               F.regr_sxy(vy, vx).alias("sxy"), F.regr_avgx(vy, vx).alias("mx"), F.regr_avgy(vy, vx).alias("my"),
               F.min(F.when(vy.isNotNull(), vx)).alias("x0"), F.max(F.when(vy.isNotNull(), vx)).alias("x1")).first()
    schema = "i int, x double, y_hat double, lower double, upper double, slope double, intercept double"
    n, sxx = r["n"], r["sxx"]
    if not n or n < 3 or not sxx or sxx <= 0:
        return _spark(df).createDataFrame([], schema)
    slope = r["sxy"] / sxx
    intercept = r["my"] - slope * r["mx"]
    sse = max(r["syy"] - r["sxy"] * r["sxy"] / sxx, 0.0)
    s = math.sqrt(sse / (n - 2))
    rows = []
    for i in range(points):
        gx = r["x0"] + (r["x1"] - r["x0"]) * i / (points - 1)
        yh = intercept + slope * gx
        half = Z95 * s * math.sqrt(1.0 / n + (gx - r["mx"]) ** 2 / sxx)
        rows.append((i, gx, yh, yh - half, yh + half, slope, intercept))
    return _spark(df).createDataFrame(rows, schema)


def category_shares(df: DataFrame, column: str, k: int = 7) -> DataFrame:
    """The ``k`` most frequent values and an ``Other`` slice, with percentages."""
    g = c(column)
    counts = df.where(g.isNotNull()).groupBy(g.alias("v")).agg(F.count(F.lit(1)).alias("n"))
    top = counts.orderBy(F.col("n").desc(), F.col("v").asc()).limit(k + 1).collect()
    tot = df.agg(F.count(g).alias("t")).first()["t"]
    rows = [(i + 1, r["v"], r["n"], 100.0 * r["n"] / tot) for i, r in enumerate(top[:k])]
    if len(top) > k:
        rest = tot - sum(r["n"] for r in top[:k])
        rows.append((k + 1, "Other", rest, 100.0 * rest / tot))
    return _spark(df).createDataFrame(rows, "slice int, value string, count bigint, pct double")


def pair_counts(df: DataFrame, a: str, b: str) -> DataFrame:
    return df.where(c(a).isNotNull() & c(b).isNotNull()).groupBy(c(a).alias(a), c(b).alias(b)) \
        .agg(F.count(F.lit(1)).alias("count"))


def grouped_counts(df: DataFrame, a: str, b: str, top_a: int = 10, top_b: int = 5) -> DataFrame:
    """Pair counts limited to the most frequent values of each column (small literal lists)."""
    ka = [v for v, _ in top_values(df, a, top_a)]
    kb = [v for v, _ in top_values(df, b, top_b)]
    return df.where(c(a).isin(ka) & c(b).isin(kb)).groupBy(c(a).alias(a), c(b).alias(b)) \
        .agg(F.count(F.lit(1)).alias("count"))


def crosstab(df: DataFrame, a: str, b: str, top_b: int = 8) -> DataFrame:
    """Zero-filled long-form contingency table of every ``a`` value and the ``top_b``
    largest ``b`` columns (among rows with both present)."""
    complete = df.where(c(a).isNotNull() & c(b).isNotNull())
    kept = [v for v, _ in top_values(complete, b, top_b)]
    counts = complete.where(c(b).isin(kept)).groupBy(c(a).alias(a), c(b).alias(b)) \
        .agg(F.count(F.lit(1)).alias("count"))
    cells = complete.select(c(a).alias(a)).distinct() \
        .select(a, F.explode(F.array(*[F.lit(v) for v in kept])).alias(b)) if kept else None
    if cells is None:
        return counts.limit(0)
    return cells.join(counts, [a, b], "left").select(a, b, F.coalesce("count", F.lit(0)).cast("long").alias("count"))
