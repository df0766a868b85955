"""Demand models: time-ordered splits and folds, tree ensembles, scoring, least squares
and a negative binomial GLM.

Forests are grown in parts (see ``forests``) and boosted trees from cells of equal rows (see ``boosting``);
the linear models aggregate their normal equations with one Spark pass and
solve the small p-by-p system on the driver.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridepulse.functions.distributions import t_two_sided_p
from ridepulse.operators.boosting import BoostedModel, Boosting
from ridepulse.operators.forests import Forest, ForestModel
from ridepulse.operators.ordering import with_row_index
from ridepulse.session import cut_lineage

# The deepest tree: used where a model asks for "unlimited" depth.
MAX_TREE_DEPTH = 30
# Candidate thresholds per continuous feature; a fine grid stands in for the
# exhaustive threshold search of full-depth trees.
TREE_BINS = 256
# Value standing in for a missing feature, so trees can route such rows together.
MISSING_FEATURE = -1.0

FEATURE_SETS = {
    "A": ["dist_km", "hour", "dow", "mean_miles", "is_wet"],
    "B": ["dist_km", "hour", "dow", "mean_fare", "is_wet"],
    "C": ["dist_km", "hour", "dow", "bearing", "mean_fare"],
    "D": ["dist_km", "hour", "dow", "bearing", "mean_fare", "is_wet", "pop_density"],
    "E": ["dist_km", "hour", "dow", "bearing", "mean_fare", "pop_density"],
}


def time_split(rows: DataFrame, order: Sequence[str] = ("hour_start", "zone"),
               test_size: float = 0.2) -> DataFrame:
    """Add row_index (1..n in time order) and role: the first floor((1 - t) n) rows train."""
    idx = with_row_index(rows, [F.col(c) for c in order], "row_index")
    n = idx.count()
    cut = int(math.floor((1 - test_size) * n))
    return idx.withColumn("role", F.when(F.col("row_index") <= cut, "train").otherwise("test"))


def expanding_folds(train: DataFrame, k: int = 3, index: str = "row_index") -> DataFrame:
    """Fold i = 1..k trains on rows 1..n - (k - i + 1) m and validates on the next m rows,
    m = n div (k + 1). ``train`` must carry positions 1..n in ``index``."""
    n = train.count()
    m = n // (k + 1)
    folds = train.withColumn("fold", F.explode(F.sequence(F.lit(1), F.lit(k))))
    train_end = F.lit(n) - (F.lit(k) - F.col("fold") + 1) * F.lit(m)
    role = (F.when(F.col(index) <= train_end, "train")
            .when(F.col(index) <= train_end + m, "validate"))
    return folds.withColumn("role", role).where(F.col("role").isNotNull())


def assemble(features: Sequence[str]) -> VectorAssembler:
    return VectorAssembler(inputCols=list(features), outputCol="features", handleInvalid="keep")


def fill_features(df: DataFrame, features: Sequence[str]) -> DataFrame:
    return df.withColumns({c: F.coalesce(F.col(c).cast("double"), F.lit(MISSING_FEATURE))
                           for c in features})


def forest(trees: int = 10, depth: int | None = None, subset: str = "all", seed: int = 17,
           label: str = "num_rides") -> Forest:
    return Forest(trees, MAX_TREE_DEPTH if depth is None else depth, subset, seed, label, TREE_BINS)


def bagging(trees: int = 10, seed: int = 29, label: str = "num_rides") -> Forest:
    """Bootstrap-aggregated full-depth trees using every feature at each split."""
    return Forest(trees, MAX_TREE_DEPTH, "all", seed, label, TREE_BINS)


def boosting(rounds: int = 100, depth: int = 3, rate: float = 0.1, label: str = "num_rides") -> Boosting:
    return Boosting(rounds, depth, rate, label, TREE_BINS)


def fit(train: DataFrame, features: Sequence[str], estimator) -> PipelineModel | ForestModel | BoostedModel:
    if isinstance(estimator, (Forest, Boosting)):
        return estimator.fit(fill_features(train, features), features)
    return Pipeline(stages=[assemble(features), estimator]).fit(fill_features(train, features))


def predict(model: PipelineModel | ForestModel | BoostedModel, df: DataFrame, features: Sequence[str]) -> DataFrame:
    return model.transform(fill_features(df, features))


def score(pred: DataFrame, label: str = "num_rides", prediction: str = "prediction") -> dict:
    """R² = 1 - SSE/SST and RMSE = sqrt(SSE / n), from one aggregation."""
    return scores(pred, F.lit("all"), ["all"], label, prediction)["all"]


def scores(pred: DataFrame, by: Column, groups: Sequence[str], label: str = "num_rides", prediction: str = "prediction") -> dict[str, dict]:
    """``score`` of every group of rows, all from one aggregation."""
    y, p = F.col(label).cast("double"), F.col(prediction)
    found = {r["by"]: r for r in pred.groupBy(by.alias("by")).agg(
        F.count(F.lit(1)).alias("n"), F.sum((y - p) * (y - p)).alias("sse"), F.var_pop(y).alias("v")).collect()}
    out = {}
    for group in groups:
        n, sse, v = (found[group][c] for c in ("n", "sse", "v")) if group in found else (0, None, None)
        sst = (v or 0.0) * n
        out[group] = {"n": n, "r2": (1 - sse / sst) if sst else None, "rmse": math.sqrt(sse / n) if n else None}
    return out


def r2_of(pred: DataFrame, predictions: Sequence[str], label: str = "num_rides") -> list[float | None]:
    """R² of each of the prediction columns, all from one aggregation."""
    y = F.col(label).cast("double")
    sst, *sses = pred.agg(F.var_pop(y) * F.count(F.lit(1)), *[F.sum((y - F.col(p)) * (y - F.col(p))) for p in predictions]).first()
    return [1 - sse / sst if sst else None for sse in sses]


def ols(df: DataFrame, y: Column, terms: dict[str, Column]) -> list[dict]:
    """Least squares with an intercept; coefficients, standard errors, t and two-sided
    p-values (t with n - p degrees of freedom) and R².

    One aggregation collects X'X, X'y and y'y; terms without variation are dropped.
    """
    names = ["intercept"] + list(terms)
    p = len(names)
    # Written once, so that the many sums below read plain columns instead of repeating each term's expression.
    design = cut_lineage(df.select(y.cast("double").alias("y"), F.lit(1.0).alias("x0"),
                                   *[c.cast("double").alias(f"x{i + 1}") for i, c in enumerate(terms.values())]))
    yy, xs = F.col("y"), [F.col(f"x{i}") for i in range(p)]
    aggs = [F.count(F.lit(1)).alias("n"), F.sum(yy * yy).alias("yy"), F.sum(yy).alias("sy")]
    for i in range(p):
        aggs.append(F.sum(xs[i] * yy).alias(f"xy_{i}"))
        for j in range(i, p):
            aggs.append(F.sum(xs[i] * xs[j]).alias(f"xx_{i}_{j}"))
    r = design.agg(*aggs).first()
    n = r["n"]
    xtx = np.zeros((p, p))
    xty = np.zeros(p)
    for i in range(p):
        xty[i] = r[f"xy_{i}"] or 0.0
        for j in range(i, p):
            xtx[i, j] = xtx[j, i] = r[f"xx_{i}_{j}"] or 0.0
    keep = [0] + [i for i in range(1, p) if n and xtx[i, i] / n - (xtx[0, i] / n) ** 2 > 1e-12]
    a = xtx[np.ix_(keep, keep)]
    b = xty[keep]
    beta = np.linalg.solve(a, b)
    sse = float(r["yy"] - 2 * beta @ b + beta @ a @ beta)
    sst = float(r["yy"] - r["sy"] ** 2 / n)
    dof = n - len(keep)
    sigma2 = sse / dof if dof > 0 else float("nan")
    cov = sigma2 * np.linalg.inv(a)
    out = []
    for k, i in enumerate(keep):
        se = math.sqrt(float(cov[k, k])) if cov[k, k] > 0 else float("nan")
        t = float(beta[k]) / se if se and not math.isnan(se) else float("nan")
        out.append({"term": names[i], "coef": float(beta[k]), "se": se, "t": t,
                    "p_value": float(t_two_sided_p(t, dof)), "r2": float(1 - sse / sst) if sst else None,
                    "n": int(n)})
    return out


def negative_binomial(df: DataFrame, y: str, features: Sequence[str], alpha: float = 1.0,
                      max_iter: int = 100, tol: float = 1e-10) -> dict:
    """Log-link GLM with variance mu + alpha mu² (alpha 0 is Poisson), by IRLS.

    Each iteration is one Spark aggregation of X'WX and X'Wz; the driver solves
    the p-by-p system. Standard errors come from the inverse Fisher information.
    """
    rows = df.where(F.col(y).isNotNull())
    for c in features:
        rows = rows.where(F.col(c).isNotNull())
    xs = [F.lit(1.0)] + [F.col(c).cast("double") for c in features]
    p = len(xs)
    yv = F.col(y).cast("double")
    ybar = rows.agg(F.avg(yv)).first()[0]
    names = ["intercept"] + list(features)
    if not ybar:
        # No positive count: the likelihood has no finite maximum.
        n = rows.count()
        return {"terms": names, "coef": [None] * p, "se": [None] * p, "n": n, "converged": False,
                "pearson_chi2": None}
    beta = None
    converged = False
    info = None
    for _ in range(max_iter):
        if beta is None:
            mu = (yv + F.lit(ybar)) / 2
        else:
            eta_b = sum((F.lit(float(beta[i])) * xs[i] for i in range(p)), F.lit(0.0))
            mu = F.exp(eta_b)
        eta = F.log(mu)
        w = mu / (1 + alpha * mu)
        z = eta + F.try_divide(yv - mu, mu)
        aggs = [F.count(F.lit(1)).alias("n")]
        for i in range(p):
            aggs.append(F.sum(w * xs[i] * z).alias(f"b_{i}"))
            for j in range(i, p):
                aggs.append(F.sum(w * xs[i] * xs[j]).alias(f"a_{i}_{j}"))
        r = rows.agg(*aggs).first()
        a = np.zeros((p, p))
        b = np.zeros(p)
        for i in range(p):
            b[i] = r[f"b_{i}"]
            for j in range(i, p):
                a[i, j] = a[j, i] = r[f"a_{i}_{j}"]
        # A rank-deficient design (a constant feature on a small slice) has no
        # unique solution; the minimum-norm one keeps the fit defined.
        new = np.linalg.lstsq(a, b, rcond=None)[0]
        info = a
        if beta is not None and np.max(np.abs(new - beta) / (np.abs(beta) + 1e-8)) < tol:
            beta = new
            converged = True
            break
        beta = new
    # Fisher information at the final coefficients.
    eta_b = sum((F.lit(float(beta[i])) * xs[i] for i in range(p)), F.lit(0.0))
    mu = F.exp(eta_b)
    w = mu / (1 + alpha * mu)
    aggs = [F.count(F.lit(1)).alias("n"),
            F.sum(F.try_divide((yv - mu) * (yv - mu), mu + alpha * mu * mu)).alias("chi2")]
    for i in range(p):
        for j in range(i, p):
            aggs.append(F.sum(w * xs[i] * xs[j]).alias(f"a_{i}_{j}"))
    r = rows.agg(*aggs).first()
    info = np.zeros((p, p))
    for i in range(p):
        for j in range(i, p):
            info[i, j] = info[j, i] = r[f"a_{i}_{j}"]
    cov = np.linalg.pinv(info)
    se = np.sqrt(np.clip(np.diag(cov), 0.0, None))
    return {"terms": names, "coef": [float(b) for b in beta],
            "se": [float(x) for x in se], "n": int(r["n"]), "converged": bool(converged),
            "pearson_chi2": float(r["chi2"])}
