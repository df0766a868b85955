"""Statistical operators: summaries, histograms, box plots, correlations, tests,
intervals, distribution fits and the bootstrap. Each runs as a few Spark
aggregates; only one-row or grid-sized results are small enough to matter."""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import LongType

from ridepulse.functions.columns import hash_uniform
from ridepulse.functions.distributions import norm_cdf, norm_ppf
from ridepulse.operators.broadcast import broadcast_if_small
from ridepulse.operators.ordering import running_total, with_row_index
from ridepulse.session import cut_lineage


def weighted_quantiles(counts: DataFrame, value: str, weight: str, qs: Sequence[float],
                       by: Sequence[str] = ()) -> DataFrame:
    """``by`` columns and ``quantiles``: exact quantiles, linear between order statistics, where each
    row of ``counts`` stands for ``weight`` equal values.

    ``value`` must be unique within a group. Ranks come from running totals over range
    partitions, so no task holds all values of a group.
    """
    group = F.struct(*by) if by else F.struct(F.lit(0).alias("all"))
    rows = counts.where(F.col(weight) > 0).select(group.alias("_g"), F.col(value).alias("_v"), F.col(weight).alias("_w"))
    placed = running_total(rows, ["_g", "_v"], "_w", "_before")
    groups = placed.groupBy("_g").agg(F.min("_before").alias("_start"), F.sum("_w").alias("_n"))
    first = F.col("_before") - F.col("_start")  # rank of the row's first value, from 0

    def at(rank: Column) -> Column:
        return F.max(F.when((first <= rank) & (rank < first + F.col("_w")), F.col("_v")))

    places = [F.lit(float(q)) * (F.col("_n") - 1) for q in qs]
    found = placed.join(groups, "_g").groupBy("_g").agg(F.first("_n").alias("_n"), *[
        at(end(p)).alias(f"{side}_{i}") for i, p in enumerate(places) for side, end in (("lo", F.floor), ("hi", F.ceil))])
    between = [F.col(f"lo_{i}") + (p - F.floor(p)) * (F.col(f"hi_{i}") - F.col(f"lo_{i}")) for i, p in enumerate(places)]
    return found.select(*[F.col(f"_g.{c}") for c in by], F.array(*between).alias("quantiles"))


def _in_groups(df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Rows that belong to a group: those without a null in ``by``."""
    return df.dropna(subset=list(by)) if by else df


def _per_group(rows: DataFrame, figures: DataFrame, by: Sequence[str]) -> DataFrame:
    """Add each group's figures to its rows; without ``by``, ``figures`` is a single row."""
    return rows.join(figures, list(by)) if by else rows.crossJoin(F.broadcast(figures))


def describe(df: DataFrame, cols: Sequence[str], name: str = "measure", by: Sequence[str] = ()) -> DataFrame:
    """Count, mean, sample std, min, linear quartiles and max of each column's non-null values.

    One row per column, or one for each column and combination of the ``by`` columns (rows with a null
    group are left out). Columns are stacked into (name, value) rows and equal values merged, in one pass
    over ``df``; every figure then comes from the counts.
    """
    keys = [*by, name]
    long = _in_groups(df, by).select(*by, F.explode(F.array(*[
        F.struct(F.lit(c).alias(name), F.col(c).cast("double").alias("value")) for c in cols
    ])).alias("s")).select(*by, f"s.{name}", "s.value")
    # A column's missing values are counted under a null value, so that a group without any value has its row.
    counted = cut_lineage(long.groupBy(*keys, "value").agg(F.count(F.lit(1)).alias("c")))
    counts = counted.where(F.col("value").isNotNull())
    totals = cut_lineage(counts.groupBy(*keys).agg(
        F.sum("c").alias("count"), (F.sum(F.col("value") * F.col("c")) / F.sum("c")).alias("mean"),
        F.min("value").alias("min"), F.max("value").alias("max")))
    off = F.col("value") - F.col("mean")
    means = totals.select(*keys, "mean")
    spread = (counts.join(means if by else F.broadcast(means), keys)  # one row per column
              .groupBy(*keys).agg(F.sum(off * off * F.col("c")).alias("_squares")))
    quartiles = weighted_quantiles(counts, "value", "c", (0.25, 0.5, 0.75), keys)
    order = F.array_position(F.array(*[F.lit(c) for c in cols]), F.col(name))
    spine = counted.select(*keys).distinct() if by else df.sparkSession.createDataFrame([(c,) for c in cols], f"{name} string")
    q = F.col("quantiles")
    return (spine.join(totals, keys, "left").join(spread, keys, "left").join(quartiles, keys, "left")
            .select(*keys, F.coalesce("count", F.lit(0)).cast("bigint").alias("count"), "mean",
                    F.when(F.col("count") >= 2, F.sqrt(F.try_divide("_squares", F.col("count") - 1))).alias("std"), "min",
                    q[0].alias("q25"), q[1].alias("q50"), q[2].alias("q75"), "max")
            .orderBy(*by, order))


def histogram(df: DataFrame, col: str, bins: int = 50) -> DataFrame:
    """Equal-width bins over [min, max], left-closed with the max in the last bin.

    Edges follow ``min + i * (max - min) / bins``; a value is moved one bin when
    rounding puts it across its bin's edge. Empty bins are kept.
    """
    vals = df.where(F.col(col).isNotNull()).select(F.col(col).cast("double").alias("v"))
    b = vals.agg(F.min("v").alias("lo"), F.max("v").alias("hi"), F.count(F.lit(1)).alias("n")).first()
    spark = df.sparkSession
    spine = spark.range(1, bins + 1).select(F.col("id").cast("int").alias("bin"))
    if b["n"] == 0:
        return spine.select("bin", F.lit(None).cast("double").alias("lo"), F.lit(None).cast("double").alias("hi"),
                            F.lit(0).cast("bigint").alias("count"), F.lit(None).cast("double").alias("density"))
    lo, hi, n = float(b["lo"]), float(b["hi"]), int(b["n"])
    width = (hi - lo) / bins

    def edge(i: Column) -> Column:
        return F.when(i >= bins, F.lit(hi)).otherwise(F.lit(lo) + i.cast("double") * F.lit(width))

    if width == 0:
        counts = vals.agg(F.count(F.lit(1)).alias("count")).withColumn("bin", F.lit(1))
    else:
        raw = F.least(F.floor((F.col("v") - lo) / width).cast("int"), F.lit(bins - 1))
        fixed = (F.when(F.col("v") < edge(F.col("_b")), F.col("_b") - 1)
                 .when((F.col("v") >= edge(F.col("_b") + 1)) & (F.col("_b") < bins - 1), F.col("_b") + 1)
                 .otherwise(F.col("_b")))
        counts = (vals.withColumn("_b", raw).withColumn("bin", fixed + 1)
                  .groupBy("bin").agg(F.count(F.lit(1)).alias("count")))
    out = spine.join(counts, "bin", "left").select(
        "bin", edge(F.col("bin") - 1).alias("lo"), edge(F.col("bin")).alias("hi"),
        F.coalesce("count", F.lit(0)).cast("bigint").alias("count"))
    density = F.col("count") / F.lit(n * width) if width > 0 else F.lit(None).cast("double")
    return out.withColumn("density", density).orderBy("bin")


def box_stats(df: DataFrame, value: str, by: str) -> DataFrame:
    """Quartiles, 1.5 IQR whiskers at the furthest values inside, and outlier count per group."""
    q = (df.groupBy(by).agg(F.percentile(F.col(value).cast("double"),
                                         F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75))).alias("_q"))
         .select(by, F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("median"), F.col("_q")[2].alias("q3"))
         .withColumn("iqr", F.col("q3") - F.col("q1")))
    v = F.col(value).cast("double")
    lo_fence = F.col("q1") - 1.5 * F.col("iqr")
    hi_fence = F.col("q3") + 1.5 * F.col("iqr")
    joined = df.join(broadcast_if_small(q), by)
    agg = joined.groupBy(by).agg(
        F.count(F.lit(1)).alias("n"),
        F.min(F.when(v >= lo_fence, v)).alias("whisker_lo"),
        F.max(F.when(v <= hi_fence, v)).alias("whisker_hi"),
        F.first("q1").alias("q1"), F.first("median").alias("median"),
        F.first("q3").alias("q3"), F.first("iqr").alias("iqr"))
    out = joined.join(agg.select(by, "whisker_lo", "whisker_hi"), by).groupBy(by).agg(
        F.count_if((v < F.col("whisker_lo")) | (v > F.col("whisker_hi"))).alias("outliers"))
    return agg.join(out, by).select(by, "n", "q1", "median", "q3", "iqr", "whisker_lo", "whisker_hi",
                                    F.col("outliers").cast("bigint"))


def _pair_moments(k: int, shift: np.ndarray):
    """Per Arrow batch, the pairwise-complete moment sums of k shifted columns:
    counts, sums, sums of squares and cross products, flattened into one array."""
    def run(batches):
        acc = np.zeros((4, k, k))
        seen = False
        for b in batches:
            x = b.to_numpy(dtype=float, na_value=np.nan) - shift
            m = (~np.isnan(x)).astype(float)
            x0 = np.where(m > 0, x, 0.0)
            acc += np.stack([m.T @ m, x0.T @ m, (x0 * x0).T @ m, x0.T @ x0])
            seen = True
        if seen:
            yield pd.DataFrame({"part": [acc.ravel()]})
    return run


def corr_matrix(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Pearson r of every ordered pair (diagonal included) over rows where both are present.

    Each Arrow batch reduces its rows to k-by-k moment sums with matrix products;
    the sums are added up elementwise with map-side combining, so only 4k² numbers per
    partition cross the shuffle. Values are measured from their column's mean, found in a
    first pass over all rows, which keeps the sums free of cancellation. r is null with
    fewer than two rows or a constant column.
    """
    spark = df.sparkSession
    k = len(cols)
    vals = df.select(*[F.col(c).cast("double").alias(c) for c in cols])
    means = vals.agg(*[F.avg(F.nanvl(c, F.lit(None).cast("double"))).alias(c) for c in cols]).first()
    shift = np.array([m if m is not None and math.isfinite(m) else 0.0 for m in means])
    parts = vals.mapInPandas(_pair_moments(k, shift), "part array<double>")
    sums = (parts.select(F.posexplode("part").alias("idx", "v")).groupBy("idx")
            .agg(F.sum("v").alias("v")).collect())
    acc = np.zeros(4 * k * k)
    for r in sums:
        acc[r["idx"]] = r["v"]
    n, sx, sxx, sxy = acc.reshape(4, k, k)
    rows = []
    for i in range(k):
        for j in range(k):
            nij = int(round(n[i, j]))
            r = None
            if nij >= 2:
                vi = sxx[i, j] - sx[i, j] ** 2 / nij
                vj = sxx[j, i] - sx[j, i] ** 2 / nij
                c = sxy[i, j] - sx[i, j] * sx[j, i] / nij
                if vi > 1e-12 * max(sxx[i, j], 1e-300) and vj > 1e-12 * max(sxx[j, i], 1e-300):
                    r = float(min(1.0, max(-1.0, c / math.sqrt(vi * vj))))
            rows.append((cols[i], cols[j], r, nij))
    return spark.createDataFrame(rows, "x string, y string, corr double, n bigint")


def two_proportion_z(df: DataFrame, group: Column, flag: Column, by: Sequence[str] = ()) -> DataFrame:
    """z-test of two shares with the pooled share; upper-tail and two-sided p-values.

    One test over all rows, or one for each combination of the ``by`` columns.
    """
    g = df.groupBy(*by).agg(
        F.count_if(group).alias("n1"), F.count_if(~group).alias("n0"),
        F.count_if(group & flag).alias("s1"), F.count_if(~group & flag).alias("s0"))
    p1 = F.try_divide(F.col("s1").cast("double"), F.col("n1"))
    p0 = F.try_divide(F.col("s0").cast("double"), F.col("n0"))
    p = F.try_divide((F.col("s1") + F.col("s0")).cast("double"), F.col("n1") + F.col("n0"))
    se = F.sqrt(p * (1 - p) * (F.try_divide(F.lit(1.0), F.col("n1")) + F.try_divide(F.lit(1.0), F.col("n0"))))
    z = F.when((p > 0) & (p < 1) & (F.col("n1") > 0) & (F.col("n0") > 0), (p1 - p0) / se)
    out = g.select(*by, F.col("n1").cast("bigint"), F.col("n0").cast("bigint"), p1.alias("p1"), p0.alias("p0"),
                   z.alias("z"))
    return out.select("*", norm_cdf(-F.col("z")).alias("p_upper"),
                      (2 * norm_cdf(-F.abs(F.col("z")))).alias("p_two_sided"))


def two_mean_z(df: DataFrame, group: Column, value: Column, by: Sequence[str] = ()) -> DataFrame:
    """z-test of two means with population variances; lower-tail and two-sided p-values.

    Rows whose group or value is null are left out. One test over all rows, or one for each
    combination of the ``by`` columns.
    """
    d = df.where(group.isNotNull() & value.isNotNull()).select(*by, group.alias("_g"), value.cast("double").alias("_v"))
    g1, g0 = F.col("_g"), ~F.col("_g")
    a = d.groupBy(*by).agg(
        F.count_if(g1).alias("n1"), F.count_if(g0).alias("n0"),
        F.avg(F.when(g1, F.col("_v"))).alias("m1"), F.avg(F.when(g0, F.col("_v"))).alias("m0"),
        F.var_pop(F.when(g1, F.col("_v"))).alias("v1"), F.var_pop(F.when(g0, F.col("_v"))).alias("v0"))
    se = F.sqrt(F.try_divide(F.col("v1"), F.col("n1")) + F.try_divide(F.col("v0"), F.col("n0")))
    z = F.when(se > 0, (F.col("m1") - F.col("m0")) / se)
    out = a.select(*by, F.col("n1").cast("bigint"), F.col("n0").cast("bigint"), "m1", "m0", z.alias("z"))
    return out.select("*", norm_cdf(F.col("z")).alias("p_lower"),
                      (2 * norm_cdf(-F.abs(F.col("z")))).alias("p_two_sided"))


def adjust_p_values(tests: DataFrame, p: str, out: str, by: Sequence[str]) -> DataFrame:
    """Add ``out``: p values adjusted for testing many groups at once (Benjamini and Hochberg 1995).

    The adjusted value is the smallest p' m / r(p') over all p' >= p of the ``by`` group, where m is its number of
    p values and r(p') that of those up to p'. A null p value doesn't count and stays null.
    """
    upto = Window.partitionBy(*by, F.col(p).isNull()).orderBy(p)  # equal values share a rank
    scaled = tests.withColumn("_scaled", F.col(p) * F.count(F.lit(1)).over(Window.partitionBy(*by, F.col(p).isNull())) / F.count(F.lit(1)).over(upto))
    above = Window.partitionBy(*by, F.col(p).isNull()).orderBy(F.desc(p))
    return scaled.withColumn(out, F.min("_scaled").over(above)).drop("_scaled")


def mean_ci(df: DataFrame, col: str, z: float = 1.959964, by: Sequence[str] = ()) -> DataFrame:
    """Normal interval, overall or per ``by`` group: mean +- z * population sd / sqrt(n)."""
    a = df.where(F.col(col).isNotNull()).groupBy(*by).agg(
        F.count(F.lit(1)).alias("n"), F.avg(col).alias("mean"), F.stddev_pop(col).alias("sd"))
    half = F.lit(z) * F.col("sd") / F.sqrt(F.col("n"))
    return a.select(*by, F.col("n").cast("bigint"), "mean", "sd", (F.col("mean") - half).alias("lo"),
                    (F.col("mean") + half).alias("hi"))


def ecdf(df: DataFrame, value: str, key: str) -> DataFrame:
    """Sorted values with y = (i - 1) / (n - 1) (0 when n = 1); ties get distinct y."""
    vals = df.where(F.col(value).isNotNull()).select(key, value)
    idx = with_row_index(vals, [F.col(value), F.col(key)], "i")
    n = idx.count()
    y = F.lit(0.0) if n <= 1 else (F.col("i") - 1) / F.lit(float(n - 1))
    return idx.select(key, value, F.col("i").cast("bigint"), y.alias("y"))


def ecdf_at(df: DataFrame, value: str, xs: dict[str, float], by: Sequence[str] = ()) -> DataFrame:
    """Interpolated ECDF F(x) = (c - 1 + (x - a) / (b - a)) / (n - 1) at each x,
    from one aggregation (no sort): c values <= x, a the largest of them, b the next.

    One row over all values, or one for each combination of the ``by`` columns.
    """
    v = F.col(value).cast("double")
    aggs = [F.count(F.lit(1)).alias("n")]
    for name, x in xs.items():
        aggs += [F.count_if(v <= x).alias(f"c_{name}"), F.max(F.when(v <= x, v)).alias(f"a_{name}"),
                 F.min(F.when(v > x, v)).alias(f"b_{name}")]
    a = _in_groups(df, by).where(v.isNotNull()).groupBy(*by).agg(*aggs)
    outs = []
    for name, x in xs.items():
        c, lo, hi, n = F.col(f"c_{name}"), F.col(f"a_{name}"), F.col(f"b_{name}"), F.col("n")
        f = (F.when(n < 2, None).when(c == 0, 0.0).when(c == n, 1.0)
             .otherwise((c - 1 + (F.lit(x) - lo) / (hi - lo)) / (n - 1)))
        outs.append(f.alias(name))
    return a.select(*by, F.col("n").cast("bigint"), *outs)


def normal_qq(df: DataFrame, value: str, key: str, by: Sequence[str] = ()) -> DataFrame:
    """Ordered values against standard normal quantiles of Filliben's positions,
    with the least-squares line of value on theoretical and its correlation.

    One plot of all values, or one for each combination of the ``by`` columns. A group's positions
    follow from those in the order of all rows, so no task sorts a whole group.
    """
    vals = _in_groups(df, by).where(F.col(value).isNotNull()).select(*by, key, value)
    placed = with_row_index(vals, [*[F.col(c) for c in by], F.col(value), F.col(key)], "_row")
    sizes = placed.groupBy(*by).agg((F.min("_row") - 1).alias("_before"), F.count(F.lit(1)).alias("_n"))
    idx = _per_group(placed, sizes, by).withColumn("i", F.col("_row") - F.col("_before"))
    last = F.pow(F.lit(0.5), 1 / F.col("_n"))
    m = (F.when(F.col("i") == F.col("_n"), last).when(F.col("i") == 1, 1 - last)
         .otherwise((F.col("i") - 0.3175) / (F.col("_n") + 0.365)))
    pts = idx.withColumn("theoretical", norm_ppf(m))
    line = pts.groupBy(*by).agg(F.regr_slope(value, "theoretical").alias("slope"),
                                F.regr_intercept(value, "theoretical").alias("intercept"),
                                F.try_divide(F.regr_sxy(value, "theoretical"),
                                             F.sqrt(F.regr_sxx(value, "theoretical") * F.regr_syy(value, "theoretical"))).alias("r"))
    return _per_group(pts, line, by).select(
        *by, F.col("i").cast("bigint"), key, "theoretical", F.col(value).alias("value"),
        "slope", "intercept", "r")


def trend_lines(df: DataFrame, fits: dict[str, tuple[Column, Column]], by: Sequence[str] = ()) -> DataFrame:
    """Per named (y, x): the least-squares line of y on x over rows where both are present, with
    the slope's standard error. All lines, also those of every combination of the ``by`` columns, come from one aggregation."""
    sums = _in_groups(df, by).groupBy(*by).agg(*[F.struct(
        F.lit(name).alias("fit"), F.regr_count(y, x).alias("n"), F.regr_slope(y, x).alias("slope"),
        F.regr_intercept(y, x).alias("intercept"), F.regr_r2(y, x).alias("r2"), F.regr_sxx(y, x).alias("sxx"),
        F.regr_syy(y, x).alias("syy"), F.regr_sxy(y, x).alias("sxy")).alias(f"_{name}") for name, (y, x) in fits.items()])
    sse = F.col("syy") - F.try_divide(F.col("sxy") * F.col("sxy"), F.col("sxx"))
    se = F.when((F.col("n") > 2) & (F.col("sxx") > 0),
                F.sqrt(F.greatest(sse, F.lit(0.0)) / (F.col("n") - 2) / F.col("sxx")))
    return sums.select(*by, F.inline(F.array(*[f"_{name}" for name in fits]))).select(
        *by, "fit", F.col("n").cast("bigint"), "slope", "intercept", "r2", se.alias("se_slope"))


def trend_bands(df: DataFrame, fits: dict[str, tuple[Column, Column]], by: Sequence[str] = (), log_x: Sequence[str] = (),
                points: int = 100, z: float = 1.959964) -> DataFrame:
    """The lines of ``trend_lines`` at ``points`` equally spaced x, with the band that holds the mean of y.

    The band is y +- z s sqrt(1/n + (u - m)^2 / S), with m the mean of u, S the sum of its squared deviations and
    s^2 the squared residuals over n - 2. u is x, or its logarithm for the fits named in ``log_x``, which
    leave out x <= 0. Fits of fewer than three rows or a single x have no band and no row. Residuals are
    summed in a second pass: taken from the sums of squares they would drown in rounding where points lie on a line.
    """
    pairs = {name: (y.cast("double"), F.when(x > 0, F.log(x)) if name in log_x else x.cast("double"), x.cast("double"))
             for name, (y, x) in fits.items()}
    rows = _in_groups(df, by).select(*by, *[
        F.when(y.isNotNull() & u.isNotNull(), F.struct(y.alias("y"), u.alias("u"), x.alias("x"))).alias(f"_{name}")
        for name, (y, u, x) in pairs.items()])
    lines = cut_lineage(rows.groupBy(*by).agg(*[F.struct(
        F.lit(name).alias("fit"), F.count(f"_{name}").alias("n"), F.regr_slope(f"_{name}.y", f"_{name}.u").alias("slope"),
        F.avg(f"_{name}.u").alias("m"), F.avg(f"_{name}.y").alias("mean_y"), F.regr_sxx(f"_{name}.y", f"_{name}.u").alias("sxx"),
        F.min(f"_{name}.x").alias("first"), F.max(f"_{name}.x").alias("last")).alias(f"line_{name}") for name in fits]))

    def residual(name: str) -> Column:
        line, row = F.col(f"line_{name}"), F.col(f"_{name}")
        return row["y"] - line["mean_y"] - line["slope"] * (row["u"] - line["m"])

    squares = _per_group(rows, broadcast_if_small(lines) if by else lines, by).groupBy(*by).agg(
        *[F.sum(residual(name) ** 2).alias(f"sse_{name}") for name in fits])
    each = _per_group(lines, squares, by).select(*by, F.explode(F.array(*[
        F.struct(F.col(f"line_{name}").alias("line"), F.col(f"sse_{name}").alias("sse")) for name in fits])).alias("f")).select(*by, "f.line.*", "f.sse")
    step = F.col("point") / F.lit(float(points - 1))
    u = F.when(F.col("fit").isin(*log_x), F.log("x")).otherwise(F.col("x")) if log_x else F.col("x")
    half = z * F.sqrt(F.col("sse") / (F.col("n") - 2)) * F.sqrt(1 / F.col("n") + (u - F.col("m")) ** 2 / F.col("sxx"))
    return (each.where("n > 2 AND first < last AND sxx > 0")
            .withColumn("point", F.explode(F.sequence(F.lit(0), F.lit(points - 1))))
            .withColumn("x", F.when(F.col("point") == points - 1, F.col("last")).otherwise(F.col("first") + (F.col("last") - F.col("first")) * step))
            .withColumns({"y": F.col("mean_y") + F.col("slope") * (u - F.col("m")), "_half": half})
            .select(*by, "fit", "point", F.col("n").cast("bigint"), "x", "y", (F.col("y") - F.col("_half")).alias("lo"),
                    (F.col("y") + F.col("_half")).alias("hi")))


# --- bootstrap ----------------------------------------------------------------

def _poisson_cdf(rate: float) -> tuple[int, np.ndarray]:
    """First count, and the CDF from there on, over every count whose mass matters in double precision.

    Masses follow from ratios of neighbours, summed as logarithms, so any rate works alike.
    """
    reach = 12 * math.sqrt(rate) + 30
    first = max(0, math.floor(rate - reach))
    steps = np.log(rate / np.arange(first + 1, math.ceil(rate + reach) + 1)) if rate > 0 else np.array([-np.inf])
    mass = np.cumsum(np.concatenate([[0.0], steps]))
    mass = np.exp(mass - mass.max())
    return first, np.cumsum(mass) / mass.sum()


def _poisson_quantile(u: np.ndarray, lam: np.ndarray) -> np.ndarray:
    """Inverse CDF of Poisson(lam) at u; each rate's CDF is summed once."""
    out = np.zeros(u.shape, dtype=np.int64)
    for rate in np.unique(lam):
        own = lam == rate
        first, cdf = _poisson_cdf(float(rate))
        out[own] = first + np.minimum(np.searchsorted(cdf, u[own]), len(cdf) - 1)
    return out


@pandas_udf(LongType())
def _poisson_weight(u: pd.Series, lam: pd.Series) -> pd.Series:
    return pd.Series(_poisson_quantile(u.to_numpy(dtype=float), lam.to_numpy(dtype=float)))


def _value_counts(values: DataFrame, value: str, by: Sequence[str]) -> DataFrame:
    """(*by, value, c), written once: all that a bootstrap needs to know of the rows."""
    return cut_lineage(values.where(F.col(value).isNotNull())
                       .groupBy(*by, F.col(value).cast("double").alias("value")).agg(F.count(F.lit(1)).alias("c")))


def bootstrap_weights(counts: DataFrame, reps: int, seed: str, by: Sequence[str] = ()) -> DataFrame:
    """(*by, rep, value, weight) with independent Poisson(1) weights per original row.

    ``counts`` holds each value once with its number of rows ``c``: their summed weight is a
    single Poisson(c) draw, so work grows with distinct values times replicates,
    not with rows times replicates, and a heavily repeated value costs one row.
    """
    w = counts.select(*by, "value", "c", F.explode(F.sequence(F.lit(1), F.lit(reps))).alias("rep"))
    u = hash_uniform(F.lit(str(seed)), F.concat_ws("|", *[F.col(c).cast("string") for c in by], F.col("rep").cast("string"),
                                                     F.format_string("%.17g", F.col("value"))))
    return (w.withColumn("weight", _poisson_weight(u, F.col("c").cast("double")))
            .where(F.col("weight") > 0).select(*by, "rep", "value", "weight"))


def _ends(level: float) -> Column:
    return F.array(F.lit((1 - level) / 2), F.lit((1 + level) / 2))


def bootstrap_mean_ci(values: DataFrame, value: str, reps: int = 1000, seed: str = "0",
                      level: float = 0.95, by: Sequence[str] = ()) -> DataFrame:
    """Mean and its bootstrap interval, overall or per ``by`` group (rows with a null group are left out)."""
    counts = _value_counts(values.dropna(subset=list(by)) if by else values, value, by)
    means = (bootstrap_weights(counts, reps, seed, by).groupBy(*by, "rep")
             .agg((F.sum(F.col("value") * F.col("weight")) / F.sum("weight")).alias("m")))
    ci = means.groupBy(*by).agg(F.percentile("m", _ends(level)).alias("_ci"))
    base = counts.groupBy(*by).agg(F.sum("c").alias("n"), F.try_divide(F.sum(F.col("value") * F.col("c")), F.sum("c")).alias("mean"))
    both = base.join(ci, list(by), "left") if by else base.crossJoin(ci)
    return both.select(*by, F.coalesce("n", F.lit(0)).cast("bigint").alias("n"), F.lit(reps).alias("reps"), "mean",
                       F.col("_ci")[0].alias("lo"), F.col("_ci")[1].alias("hi"))


def bootstrap_quantile_ci(values: DataFrame, value: str, qs: Sequence[float] = (0.15, 0.85),
                          reps: int = 1000, seed: str = "0", level: float = 0.95, by: Sequence[str] = ()) -> DataFrame:
    """Per q, and ``by`` group if given: the sample's quantile, and the mean and interval of the replicates' quantiles."""
    counts = _value_counts(_in_groups(values, by), value, by)
    per_rep = weighted_quantiles(bootstrap_weights(counts, reps, seed, by), "value", "weight", qs, [*by, "rep"])
    ci = (per_rep.select(*by, F.posexplode("quantiles").alias("k", "qval")).groupBy(*by, "k")
          .agg(F.avg("qval").alias("boot_mean"), F.percentile("qval", _ends(level)).alias("_ci")))
    sample = weighted_quantiles(counts, "value", "c", qs, by).select(*by, F.posexplode("quantiles").alias("k", "sample"))
    qdf = values.sparkSession.createDataFrame([(i, float(q)) for i, q in enumerate(qs)], "k int, q double")
    return ((sample.join(F.broadcast(qdf), "k") if by else qdf.join(sample, "k", "left")).join(ci, [*by, "k"], "left")
            .select(*by, "q", "sample", "boot_mean", F.col("_ci")[0].alias("lo"), F.col("_ci")[1].alias("hi"))
            .orderBy(*by, "q"))


def poisson_pmf_table(counts: DataFrame, col: str, kmax: int = 99, by: Sequence[str] = ()) -> DataFrame:
    """Poisson rate = mean of ``col``; fitted mass beside observed share for k = 0..kmax, overall or per ``by`` group."""
    rows = _in_groups(counts, by)
    fits = rows.groupBy(*by).agg(F.avg(col).alias("rate"), F.count(F.lit(1)).alias("n_hours"))
    spine = fits.withColumn("k", F.explode(F.sequence(F.lit(0), F.lit(kmax))))
    ln_fact = F.aggregate(F.sequence(F.lit(1), F.greatest(F.col("k"), F.lit(1))), F.lit(0.0),
                          lambda acc, j: acc + F.when(F.col("k") > 0, F.log(j.cast("double"))).otherwise(0.0))
    obs = rows.groupBy(*by, F.col(col).cast("int").alias("k")).agg(F.count(F.lit(1)).alias("_c"))
    pmf = (F.when(F.col("rate") == 0, F.when(F.col("k") == 0, 1.0).otherwise(0.0))
           .otherwise(F.exp(F.col("k") * F.log("rate") - F.col("rate") - ln_fact)))
    return (spine.join(obs, [*by, "k"], "left")
            .select(*by, "k", F.col("rate").cast("double").alias("rate"), pmf.alias("pmf"),
                    (F.coalesce("_c", F.lit(0)) / F.greatest("n_hours", F.lit(1))).alias("observed"),
                    F.col("n_hours").cast("bigint").alias("n_hours"))
            .orderBy(*by, "k"))
