"""Statistical operators against direct NumPy computations on small tables built here."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from ridepulse.operators import stats
from ridepulse.operators.models import ols

RNG = np.random.default_rng(5)


def _phi(z):
    return 0.5 * math.erfc(-z / math.sqrt(2))


def test_two_proportion_z(spark):
    g = RNG.random(400) < 0.3
    f = RNG.random(400) < np.where(g, 0.6, 0.45)
    df = spark.createDataFrame([(bool(a), bool(b)) for a, b in zip(g, f)], "g boolean, f boolean")
    got = stats.two_proportion_z(df, F.col("g"), F.col("f")).first()
    n1, n0 = g.sum(), (~g).sum()
    p1, p0, p = f[g].mean(), f[~g].mean(), f.mean()
    z = (p1 - p0) / math.sqrt(p * (1 - p) * (1 / n1 + 1 / n0))
    assert (got["n1"], got["n0"]) == (n1, n0)
    assert got["z"] == pytest.approx(z, rel=1e-9)
    assert got["p_upper"] == pytest.approx(1 - _phi(z), abs=1e-7)
    assert got["p_two_sided"] == pytest.approx(2 * (1 - _phi(abs(z))), abs=1e-7)


def test_two_mean_z_skips_nulls(spark):
    v = RNG.normal(10, 3, 300)
    g = RNG.random(300) < 0.4
    rows = [(bool(a), float(b)) for a, b in zip(g, v)] + [(None, 1.0), (True, None), (False, None)]
    df = spark.createDataFrame(rows, "g boolean, v double")
    got = stats.two_mean_z(df, F.col("g"), F.col("v")).first()
    z = (v[g].mean() - v[~g].mean()) / math.sqrt(v[g].var() / g.sum() + v[~g].var() / (~g).sum())
    assert (got["n1"], got["n0"]) == (g.sum(), (~g).sum())
    assert got["z"] == pytest.approx(z, rel=1e-9)
    assert got["p_lower"] == pytest.approx(_phi(z), abs=1e-7)


def test_mean_ci(spark):
    v = RNG.exponential(20, 250)
    df = spark.createDataFrame([(float(x),) for x in v] + [(None,)], "v double")
    got = stats.mean_ci(df, "v").first()
    half = 1.959964 * v.std() / math.sqrt(len(v))
    assert got["n"] == len(v)
    assert (got["lo"], got["hi"]) == pytest.approx((v.mean() - half, v.mean() + half), rel=1e-9)


def test_describe_matches_numpy(spark):
    a = RNG.normal(0, 1, 101)
    rows = [(float(x), float(x) * 2 if i % 5 else None) for i, x in enumerate(a)]
    df = spark.createDataFrame(rows, "a double, b double")
    got = {r["measure"]: r for r in stats.describe(df, ["a", "b"]).collect()}
    for name, vals in [("a", a), ("b", np.array([r[1] for r in rows if r[1] is not None]))]:
        r = got[name]
        assert r["count"] == len(vals)
        assert r["std"] == pytest.approx(vals.std(ddof=1), rel=1e-9)
        assert [r["q25"], r["q50"], r["q75"]] == pytest.approx(list(np.percentile(vals, [25, 50, 75])), rel=1e-9)


def test_histogram_matches_numpy(spark):
    v = np.concatenate([RNG.normal(50, 10, 500), [0.0, 100.0, 100.0]])
    df = spark.createDataFrame([(float(x),) for x in v], "v double")
    got = stats.histogram(df, "v", bins=20).orderBy("bin").collect()
    counts, _ = np.histogram(v, bins=20)
    assert [r["count"] for r in got] == list(counts)
    assert sum(r["density"] * (r["hi"] - r["lo"]) for r in got) == pytest.approx(1.0)


def test_corr_matrix_uses_pairwise_complete_rows(spark):
    x = RNG.normal(0, 1, 200)
    y = 0.5 * x + RNG.normal(0, 1, 200)
    rows = [(float(a), float(b) if i % 7 else None) for i, (a, b) in enumerate(zip(x, y))]
    df = spark.createDataFrame(rows, "x double, y double")
    got = {(r["x"], r["y"]): r for r in stats.corr_matrix(df, ["x", "y"]).collect()}
    keep = np.array([i % 7 != 0 for i in range(200)])
    assert got[("x", "y")]["corr"] == pytest.approx(np.corrcoef(x[keep], y[keep])[0, 1], rel=1e-9)
    assert got[("y", "x")]["n"] == keep.sum()
    assert got[("x", "x")]["corr"] == pytest.approx(1.0)


def test_box_stats(spark):
    v = np.concatenate([RNG.normal(0, 1, 200), [8.0, -9.0]])
    df = spark.createDataFrame([("a", float(x)) for x in v], "g string, v double")
    r = stats.box_stats(df, "v", "g").first()
    q1, med, q3 = np.percentile(v, [25, 50, 75])
    inside = v[(v >= q1 - 1.5 * (q3 - q1)) & (v <= q3 + 1.5 * (q3 - q1))]
    assert (r["q1"], r["median"], r["q3"]) == pytest.approx((q1, med, q3))
    assert (r["whisker_lo"], r["whisker_hi"]) == pytest.approx((inside.min(), inside.max()))
    assert r["outliers"] == len(v) - len(inside)


def test_ecdf_and_interpolated_probability(spark):
    # Repeated values get distinct positions; the key breaks ties.
    v = [5.0, 1.0, 3.0, 3.0, 9.0, 7.0, 3.0]
    df = spark.createDataFrame(list(enumerate(v)), "k int, v double")
    got = sorted((r["i"], r["v"], r["y"]) for r in stats.ecdf(df, "v", "k").collect())
    s = sorted(v)
    assert got == [(i + 1, s[i], i / (len(v) - 1)) for i in range(len(v))]
    at = stats.ecdf_at(df, "v", {"x4": 4.0, "x0": 0.0, "x10": 10.0}).first()
    assert at["x4"] == pytest.approx(np.interp(4.0, s, np.arange(len(s)) / (len(s) - 1)))
    assert (at["x0"], at["x10"]) == (0.0, 1.0)


def test_ols_matches_lstsq_and_drops_constant_terms(spark):
    n = 300
    x1, x2 = RNG.normal(0, 1, n), RNG.random(n) < 0.5
    y = 1.5 + 2.0 * x1 - 0.7 * x2 + RNG.normal(0, 0.5, n)
    df = spark.createDataFrame([(float(a), bool(b), float(c)) for a, b, c in zip(x1, x2, y)],
                               "x1 double, x2 boolean, y double")
    got = {r["term"]: r for r in ols(df, F.col("y"), {"x1": F.col("x1"), "x2": F.col("x2"),
                                                        "flat": F.lit(3.0)})}
    X = np.column_stack([np.ones(n), x1, x2.astype(float)])
    beta, *_ = np.linalg.lstsq(X, y, rcond=None)
    resid = y - X @ beta
    se = np.sqrt(np.diag(resid @ resid / (n - 3) * np.linalg.inv(X.T @ X)))
    assert set(got) == {"intercept", "x1", "x2"}
    for k, name in enumerate(["intercept", "x1", "x2"]):
        assert got[name]["coef"] == pytest.approx(beta[k], rel=1e-8)
        assert got[name]["se"] == pytest.approx(se[k], rel=1e-8)
    assert got["x1"]["r2"] == pytest.approx(1 - resid @ resid / ((y - y.mean()) @ (y - y.mean())))


def test_poisson_quantile_inverts_the_cdf():
    lam = np.array([0.5, 1.0, 3.0, 20.0, 499.0, 501.0, 60_000.0] * 40)
    u = RNG.random(lam.size)
    got = stats._poisson_quantile(u, lam)
    for rate in np.unique(lam):
        top = int(rate + 20 * math.sqrt(rate) + 40)
        cdf = np.cumsum([math.exp(-rate + j * math.log(rate) - math.lgamma(j + 1)) for j in range(top)])
        own = lam == rate
        assert got[own].tolist() == np.searchsorted(cdf, u[own]).tolist()


def test_corr_matrix_of_a_column_that_starts_late_and_far_from_zero(spark):
    x = RNG.normal(0, 1, 40_000)
    late = 1e9 + 0.5 * x + RNG.normal(0, 1, 40_000)
    rows = [(float(a), None if i < 20_000 else float(b)) for i, (a, b) in enumerate(zip(x, late))]
    got = {(r["x"], r["y"]): r for r in stats.corr_matrix(spark.createDataFrame(rows, "x double, late double"), ["x", "late"]).collect()}
    assert got["x", "late"]["n"] == 20_000
    assert got["x", "late"]["corr"] == pytest.approx(np.corrcoef(x[20_000:], late[20_000:])[0, 1], rel=1e-6)


def test_normal_qq_of_equal_and_single_values(spark):
    for n in (1, 5):
        rows = stats.normal_qq(spark.createDataFrame([(i, 7.0) for i in range(n)], "k int, v double"), "v", "k").collect()
        assert len(rows) == n and all(r["r"] is None and r["value"] == 7.0 for r in rows)


def test_bootstrap_intervals_are_reproducible_and_bracket_the_mean(spark):
    v = RNG.gamma(2.0, 15.0, 400).round(2)
    df = spark.createDataFrame([(float(x),) for x in v], "v double")
    a = stats.bootstrap_mean_ci(df, "v", reps=200, seed="3").first()
    b = stats.bootstrap_mean_ci(df.repartition(7), "v", reps=200, seed="3").first()
    assert (a["lo"], a["hi"]) == pytest.approx((b["lo"], b["hi"]))
    assert a["lo"] < v.mean() < a["hi"]
    se = v.std() / math.sqrt(len(v))
    assert (a["hi"] - a["lo"]) == pytest.approx(2 * 1.96 * se, rel=0.3)
    one = spark.createDataFrame([(4.0,)] * 30, "v double")
    c = stats.bootstrap_mean_ci(one, "v", reps=50, seed="3").first()
    assert (c["lo"], c["mean"], c["hi"]) == (4.0, 4.0, 4.0)


def test_corr_matrix_constant_empty_and_offset_columns(spark):
    x = RNG.normal(0, 1, 500)
    # A column around 1e9 with unit spread: naive raw sums would cancel.
    big = 1e9 + x + RNG.normal(0, 0.1, 500)
    rows = [(float(a), float(b), 5.0, None) for a, b in zip(x, big)]
    df = spark.createDataFrame(rows, "x double, big double, flat double, empty double").repartition(3)
    got = {(r["x"], r["y"]): r for r in stats.corr_matrix(df, ["x", "big", "flat", "empty"]).collect()}
    assert len(got) == 16
    assert got[("x", "big")]["corr"] == pytest.approx(np.corrcoef(x, big)[0, 1], rel=1e-6)
    assert got[("x", "flat")]["corr"] is None and got[("x", "flat")]["n"] == 500
    assert got[("x", "empty")]["corr"] is None and got[("x", "empty")]["n"] == 0


def test_weighted_quantiles_match_numpy_per_group(spark):
    rows = [(g, float(v), int(c)) for g in ("a", "b", None) for v, c in zip(RNG.permutation(60)[:25] / 4, RNG.integers(0, 9, 25))]
    rows.append(("one", 3.5, 1))
    qs = (0.0, 0.15, 0.5, 0.85, 1.0)
    got = {r["g"]: r["quantiles"] for r in stats.weighted_quantiles(
        spark.createDataFrame(rows, "g string, v double, c long"), "v", "c", qs, ["g"]).collect()}
    assert set(got) == {"a", "b", None, "one"}
    for group, found in got.items():
        own = [(v, c) for g, v, c in rows if g == group]
        assert found == pytest.approx(np.quantile(np.repeat(*map(np.array, zip(*own))), qs))


def test_describe_of_a_single_and_a_missing_value(spark):
    one, none = stats.describe(spark.createDataFrame([(2.0, None)], "a double, b double"), ["a", "b"]).collect()
    assert tuple(one) == ("a", 1, 2.0, None, 2.0, 2.0, 2.0, 2.0, 2.0)
    assert tuple(none) == ("b", 0, *[None] * 7)


def test_bootstrap_quantiles_bracket_the_sample(spark):
    v = RNG.gamma(2.0, 15.0, 500).round(1)
    got = stats.bootstrap_quantile_ci(spark.createDataFrame([(float(x),) for x in v], "v double"), "v", reps=200).collect()
    assert [r["sample"] for r in got] == pytest.approx(np.quantile(v, [0.15, 0.85]).tolist())
    draws = np.quantile(RNG.choice(v, (400, len(v))), [0.15, 0.85], axis=1)
    for r, own in zip(got, draws):
        assert r["lo"] <= r["sample"] <= r["hi"]
        assert r["boot_mean"] == pytest.approx(own.mean(), rel=0.03)


def test_inference_by_group_equals_each_group_alone(spark):
    rows = [(str(g), bool(RNG.random() < 0.4), float(RNG.normal(10 + g, 3))) for g in range(3) for _ in range(80)]
    df = spark.createDataFrame(rows, "g string, wet boolean, v double")
    for run in (lambda d, by: stats.two_mean_z(d, F.col("wet"), F.col("v"), by),
                lambda d, by: stats.two_proportion_z(d, F.col("wet"), F.col("v") > 11, by),
                lambda d, by: stats.mean_ci(d, "v", by=by)):
        for r in run(df, ["g"]).collect():
            assert tuple(r)[1:] == pytest.approx(tuple(run(df.where(F.col("g") == r["g"]), []).first()))
    for r in stats.bootstrap_mean_ci(df, "v", reps=100, by=["g"]).collect():
        own = [v for g, _, v in rows if g == r["g"]]
        assert r["n"] == 80 and r["mean"] == pytest.approx(np.mean(own)) and r["lo"] < r["mean"] < r["hi"]


def test_trend_lines(spark):
    x = RNG.normal(0, 1, 100)
    y = 3 - 2 * x + RNG.normal(0, 0.3, 100)
    df = spark.createDataFrame([(float(a), float(b)) for a, b in zip(x, y)] + [(1.0, None)], "x double, y double")
    line, flat = stats.trend_lines(df, {"line": (F.col("y"), F.col("x")), "flat": (F.col("y"), F.lit(1.0))}).collect()
    slope, intercept = np.polyfit(x, y, 1)
    rest = y - slope * x - intercept
    se = math.sqrt(rest @ rest / 98 / ((x - x.mean()) @ (x - x.mean())))
    assert (line["n"], line["slope"], line["intercept"], line["se_slope"]) == pytest.approx((100, slope, intercept, se))
    assert flat["slope"] is None and flat["se_slope"] is None


def test_figures_by_group_equal_each_group_alone(spark):
    rows = [(i, str(g), float(RNG.poisson(4 + g)), float(RNG.normal(g, 2))) for i, g in enumerate([0] * 40 + [1] * 25 + [2])]
    df = spark.createDataFrame([*rows, (98, None, 1.0, 1.0), (99, "3", None, None)], "id int, g string, v double, x double")
    fits = {"fit": (F.col("v"), F.col("x")), "g": (F.col("x"), F.col("v"))}
    for run in (lambda d, by: stats.describe(d, ["v", "x"], by=by),
                lambda d, by: stats.ecdf_at(d, "v", {"low": 2.0, "high": 5.5}, by),
                lambda d, by: stats.normal_qq(d, "v", "id", by),
                lambda d, by: stats.trend_lines(d, fits, by),
                lambda d, by: stats.trend_bands(d, fits, by, points=4),
                lambda d, by: stats.poisson_pmf_table(d.where("v IS NOT NULL"), "v", 12, by)):
        grouped = [tuple(r) for r in run(df, ["g"]).collect()]
        assert {"0", "1"} <= {r[0] for r in grouped} <= {"0", "1", "2", "3"}
        for g in {r[0] for r in grouped}:
            alone = sorted(map(tuple, run(df.where(F.col("g") == g), []).collect()), key=str)
            for own, other in zip(sorted((r[1:] for r in grouped if r[0] == g), key=str), alone, strict=True):
                assert [pytest.approx(v, rel=1e-9, abs=1e-9) if isinstance(v, float) else v for v in own] == list(other)


def test_bootstrap_quantiles_by_group(spark):
    own = {g: RNG.gamma(2.0, 5.0 + 9 * g, 150).round(1) for g in range(2)}
    df = spark.createDataFrame([(g, float(x)) for g, vs in own.items() for x in vs] + [(None, 1.0)], "g int, v double")
    got = stats.bootstrap_quantile_ci(df, "v", reps=100, by=["g"]).collect()
    assert [(r["g"], r["q"]) for r in got] == [(0, 0.15), (0, 0.85), (1, 0.15), (1, 0.85)]
    for r in got:
        assert r["sample"] == pytest.approx(np.quantile(own[r["g"]], r["q"])) and r["lo"] <= r["sample"] <= r["hi"]


def test_trend_bands(spark):
    x = RNG.uniform(1, 40, 60)
    y = 2 + 3 * np.log(x) + RNG.normal(0, 0.5, 60)
    df = spark.createDataFrame([(float(a), float(b)) for a, b in zip(x, y)] + [(None, 1.0), (2.0, None), (-1.0, 5.0)], "x double, y double")
    got = stats.trend_bands(df, {"log": (F.col("y"), F.col("x"))}, log_x=["log"], points=7).toPandas()
    u = np.log(x)
    slope, intercept = np.polyfit(u, y, 1)
    at = np.linspace(x.min(), x.max(), 7)
    s = math.sqrt(((y - intercept - slope * u) ** 2).sum() / 58)
    half = 1.959964 * s * np.sqrt(1 / 60 + (np.log(at) - u.mean()) ** 2 / ((u - u.mean()) ** 2).sum())
    line = intercept + slope * np.log(at)
    for name, want in {"x": at, "y": line, "lo": line - half, "hi": line + half}.items():
        assert got[name].tolist() == pytest.approx(want.tolist())
    two, one_x = [(1.0, 2.0), (3.0, 4.0)], [(1.0, 2.0), (1.0, 3.0), (1.0, 5.0)]  # no residuals, and no slope
    for rows in (two, one_x):
        assert stats.trend_bands(spark.createDataFrame(rows, "x double, y double"), {"fit": (F.col("y"), F.col("x"))}).count() == 0
