"""Splits, folds and models on tables with a known answer."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from ridepulse.operators import models


def test_split_and_folds_follow_time(spark):
    rows = spark.range(10).select((100 - F.col("id")).alias("hour_start"), F.lit("a").alias("zone"))
    split = models.time_split(rows, test_size=0.2)
    roles = [r["role"] for r in split.orderBy("hour_start").collect()]
    assert roles == ["train"] * 8 + ["test"] * 2
    folds = models.expanding_folds(split, 3).groupBy("fold").pivot("role", ["train", "validate"]).count().orderBy("fold").collect()
    assert [tuple(r) for r in folds] == [(1, 4, 2), (2, 6, 2), (3, 8, 2)]


@pytest.mark.parametrize("make", [lambda: models.forest(5, 6), lambda: models.bagging(3), lambda: models.boosting(20)])
def test_trees_find_a_planted_signal(spark, make):
    rng = np.random.default_rng(3)
    hour, rain = rng.integers(0, 24, 1500), rng.integers(0, 2, 1500)
    rides = 10 + 20 * (hour > 15) + 5 * rain * (hour < 8) + rng.normal(0, 0.5, 1500)
    df = spark.createDataFrame([(int(h), int(r), float(y)) for h, r, y in zip(hour, rain, rides)], "hour int, rain int, num_rides double")
    fitted = models.fit(df.where("hour % 5 > 0"), ["hour", "rain"], make())
    got = models.score(models.predict(fitted, df.where("hour % 5 = 0"), ["hour", "rain"]))
    assert got["n"] == int((hour % 5 == 0).sum())
    assert got["r2"] > 0.9


def test_score(spark):
    df = spark.createDataFrame([(1.0, 2.0), (2.0, 2.0), (6.0, 5.0)], "num_rides double, prediction double")
    assert models.score(df) == pytest.approx({"n": 3, "r2": 1 - 2 / 14, "rmse": (2 / 3) ** 0.5})


@pytest.mark.parametrize("alpha", [0.0, 1.0])
def test_count_model_solves_its_score_equations(spark, alpha):
    rng = np.random.default_rng(4)
    x = rng.normal(0, 1, 400)
    y = rng.poisson(np.exp(1.0 + 0.5 * x))
    df = spark.createDataFrame([(int(a), float(b)) for a, b in zip(y, x)] + [(None, 1.0), (3, None)], "y int, x double")
    fit = models.negative_binomial(df, "y", ["x"], alpha)
    assert fit["converged"] and fit["n"] == 400
    X = np.column_stack([np.ones(400), x])
    mu = np.exp(X @ fit["coef"])
    assert X.T @ ((y - mu) / (1 + alpha * mu)) == pytest.approx(np.zeros(2), abs=1e-5)
    information = X.T @ (X * (mu / (1 + alpha * mu))[:, None])
    assert fit["se"] == pytest.approx(np.sqrt(np.diag(np.linalg.inv(information))).tolist(), rel=1e-6)
    assert fit["pearson_chi2"] == pytest.approx(((y - mu) ** 2 / (mu + alpha * mu**2)).sum(), rel=1e-6)


def test_r2_of_several_predictions(spark):
    df = spark.createDataFrame([(1.0, 2.0, 1.0), (2.0, 2.0, 2.0), (6.0, 5.0, 6.0)], "num_rides double, a double, b double")
    assert models.r2_of(df, ["a", "b"]) == pytest.approx([1 - 2 / 14, 1.0])
    assert models.r2_of(df.limit(1), ["a"]) == [None]
