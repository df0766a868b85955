"""Demand-model jobs: modelling rows, the time split, folds, tree ensembles,
tuning, the weekly forecast, residuals, OLS and the negative binomial GLM."""

from __future__ import annotations

from collections.abc import Sequence
from multiprocessing.pool import ThreadPool

from pyspark import inheritable_thread_target
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ridepulse.functions.columns import DAY_PERIODS, airport_tract, day_period
from ridepulse.operators import models as M
from ridepulse.plans import demand
from ridepulse.session import cut_lineage, table_path, write_table

SPLIT_COLUMNS = ["zone", "hour_start", "num_rides", "mean_fare", "mean_miles", "dist_km", "bearing",
                 "pop_density", "hour", "dow", "is_wet"]


# Models that are fitted at the same time when several are compared.
FITS_AT_ONCE = 5


def select_modelling_rows(panel: DataFrame, keep_zero: bool = False) -> DataFrame:
    """Panel rows without holidays and airports (and zero-ride cells unless kept); rain as 0/1."""
    rows = panel.where(~F.col("is_holiday") & ~F.col("is_airport"))
    if not keep_zero:
        rows = rows.where(F.col("num_rides") > 0)
    return rows.withColumn("is_wet", (F.col("precip_flag") == "Wet").cast("int"))


def modelling_rows(spark: SparkSession, data_dir: str, keep_zero: bool = False) -> DataFrame:
    rows = select_modelling_rows(demand.build_demand_panel(spark, data_dir, keep_zero), keep_zero)
    return rows.select(*SPLIT_COLUMNS)


def split_rows(spark: SparkSession, data_dir: str, test_size: float = 0.2) -> DataFrame:
    """Modelling rows with row_index and role, materialised once for every fit that follows."""
    return M.time_split(modelling_rows(spark, data_dir), ("hour_start", "zone"), test_size)


def time_split(spark: SparkSession, data_dir: str, test_size: float = 0.2) -> DataFrame:
    return split_rows(spark, data_dir, test_size).select("zone", "hour_start", "row_index", "role")


def expanding_folds(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    train = split_rows(spark, data_dir).where(F.col("role") == "train")
    return M.expanding_folds(train, k).select(F.col("fold").cast("int"), "zone", "hour_start", "role")


def _fit_and_score(split: DataFrame, features: Sequence[str], estimator) -> tuple:
    model = M.fit(split.where(F.col("role") == "train"), features, estimator)
    found = M.scores(M.predict(model, split, features), F.col("role"), ["train", "test"])
    return model, found["train"], found["test"]


def forest_demand_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forest of 10 full-depth trees on feature set A; hold-out fit. The model is saved."""
    split = split_rows(spark, data_dir)
    model, tr, te = _fit_and_score(split, M.FEATURE_SETS["A"], M.forest(10))
    model.save(table_path(spark, "models/forest_demand"))
    return spark.createDataFrame(
        [(tr["n"], te["n"], tr["r2"], te["r2"], te["rmse"])],
        "n_train bigint, n_test bigint, r2_train double, r2_test double, rmse_test double")


def bagging_demand_model(spark: SparkSession, data_dir: str) -> DataFrame:
    split = split_rows(spark, data_dir)
    _, tr, te = _fit_and_score(split, M.FEATURE_SETS["B"], M.bagging(10))
    return spark.createDataFrame([(tr["n"], te["n"], te["r2"], te["rmse"])],
                                 "n_train bigint, n_test bigint, r2_test double, rmse_test double")


def boosting_demand_model(spark: SparkSession, data_dir: str) -> DataFrame:
    split = split_rows(spark, data_dir)
    _, tr, te = _fit_and_score(split, M.FEATURE_SETS["B"], M.boosting())
    return spark.createDataFrame([(tr["n"], te["n"], te["r2"], te["rmse"])],
                                 "n_train bigint, n_test bigint, r2_test double, rmse_test double")


def compare_demand_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forest, bagging and boosting on each feature set, scored on the same test rows."""
    split = split_rows(spark, data_dir)
    estimators = {"forest": lambda: M.forest(10), "bagging": lambda: M.bagging(10),
                  "boosting": lambda: M.boosting()}

    def compared(name: str, fs: str) -> tuple:
        _, _, te = _fit_and_score(split, M.FEATURE_SETS[fs], estimators[name]())
        return name, fs, te["n"], te["r2"], te["rmse"]

    # Boosting is a long row of short jobs and forests leave cores idle at their end, so fits run side by side.
    run = inheritable_thread_target(spark)(compared)
    with ThreadPool(FITS_AT_ONCE) as pool:
        out = pool.starmap(run, [(name, fs) for name in reversed(estimators) for fs in M.FEATURE_SETS], chunksize=1)
    out.sort(key=lambda row: list(estimators).index(row[0]))
    return spark.createDataFrame(out, "model string, feature_set string, n_test bigint, "
                                      "r2_test double, rmse_test double")


def final_forest(split: DataFrame):
    feats = M.FEATURE_SETS["E"]
    return M.fit(split.where(F.col("role") == "train"), feats, M.forest(50, 16)), feats


def forest_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """The final forest's impurity importances, names taken from the fitted model."""
    model, _ = final_forest(split_rows(spark, data_dir))
    ranked = sorted(model.importances().items(), key=lambda t: (-t[1], t[0]))
    return spark.createDataFrame([(n, float(v), i + 1) for i, (n, v) in enumerate(ranked)],
                                 "feature string, importance double, rank int")


TUNING_GRID = ([(t, "all", None) for t in (10, 20, 30, 50)]
               + [(10, s, d) for s in ("2", "all") for d in (12, 14, 16, 18)])


def tune(split: DataFrame, k: int = 3, grid=TUNING_GRID) -> list[tuple]:
    """Mean validation R² of each setting over time-ordered expanding folds.

    Settings with the same subset are read off one forest per fold: the first trees of a forest,
    cut at a depth, are the forest that a fit with these settings gives."""
    feats = M.FEATURE_SETS["E"]
    folds = M.expanding_folds(split.where(F.col("role") == "train"), k).persist()

    def scored(i: int, subset: str) -> dict:
        fold, same = folds.where(F.col("fold") == i), [g for g in grid if g[1] == subset]
        depths = [d for _, _, d in same]
        model = M.fit(fold.where(F.col("role") == "train"), feats,
                      M.forest(max(t for t, _, _ in same), None if None in depths else max(depths), subset))
        held_out = M.fill_features(fold.where(F.col("role") == "validate"), feats)
        predicted = model.predictions(held_out, [(t, d) for t, _, d in same])
        return dict(zip(same, M.r2_of(predicted, [f"p{n}" for n in range(len(same))])))

    # A small forest leaves cores idle, as do the last trees of a large one, so fits run side by side.
    run = inheritable_thread_target(split.sparkSession)(scored)
    with ThreadPool(FITS_AT_ONCE) as pool:
        found = pool.starmap(run, [(i, s) for i in range(k, 0, -1) for s in dict.fromkeys(s for _, s, _ in grid)], chunksize=1)
    folds.unpersist()
    known = {g: [f[g] for f in reversed(found) if f.get(g) is not None] for g in grid}
    return [(*g, sum(known[g]) / len(known[g]) if known[g] else None) for g in grid]


def tune_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per setting: cv_r2 over expanding folds; the best is refitted on all training rows.

    The 'sqrt' and 'log2' subsets both mean two features per split for six features,
    so they are one setting ('2')."""
    split = split_rows(spark, data_dir)
    results = tune(split)
    best = max((r for r in results if r[3] is not None),
               key=lambda r: (r[3], -r[0], -(r[2] if r[2] is not None else 99)))
    feats = M.FEATURE_SETS["E"]
    refit = M.fit(split.where(F.col("role") == "train"), feats, M.forest(best[0], best[2], best[1]))
    refit.save(table_path(spark, "models/tuned_forest"))
    rows = [(t, s, d, r, (t, s, d) == best[:3]) for t, s, d, r in results]
    return spark.createDataFrame(rows, "trees int, subset string, depth int, cv_r2 double, best boolean")


def weekly_demand_forecast(spark: SparkSession, data_dir: str,
                           scenarios: list[tuple] | None = None) -> DataFrame:
    """Panel to forecast: modelling rows, split, tuning, final forest, then predicted rides
    for all 168 weekday-hours of each (scenario_id, dist_km, bearing, pop_density, mean_fare)."""
    split = split_rows(spark, data_dir)
    write_table(split, "modelling_rows")
    results = tune(split)
    spark.createDataFrame(results, "trees int, subset string, depth int, cv_r2 double") \
        .write.mode("overwrite").parquet(table_path(spark, "forest_tuning"))
    model, feats = final_forest(split)
    model.save(table_path(spark, "models/final_forest"))
    scen = spark.createDataFrame(scenarios or [(1, 1.0, 180.0, 8000.0, 10.0)],
                                 "scenario_id int, dist_km double, bearing double, "
                                 "pop_density double, mean_fare double")
    grid = (scen.withColumn("dow", F.explode(F.sequence(F.lit(0), F.lit(6))))
            .withColumn("hour", F.explode(F.sequence(F.lit(0), F.lit(23)))))
    pred = M.predict(model, grid, feats).select(
        "scenario_id", F.col("dow").cast("int"), F.col("hour").cast("int"),
        F.col("prediction").alias("predicted_rides"))
    return write_table(pred, "weekly_forecast")


def demand_residuals(spark: SparkSession, data_dir: str) -> DataFrame:
    split = split_rows(spark, data_dir)
    model, feats = final_forest(split)
    return M.predict(model, split, feats).select(
        "zone", "hour_start", F.col("role").alias("phase"), F.col("num_rides").cast("bigint").alias("actual"),
        F.col("prediction").alias("fitted"), (F.col("num_rides") - F.col("prediction")).alias("residual"))


def zone_hour_forecast_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per tract, how far the final forest's hourly forecast is off on the held-out weeks, in rides and
    relative to the tract's mean, with the most predictable tracts ranked first."""
    split = split_rows(spark, data_dir)
    model, feats = final_forest(split)
    miss = F.col("num_rides") - F.col("prediction")
    zones = M.predict(model, split.where(F.col("role") == "test"), feats).groupBy("zone").agg(
        F.count(F.lit(1)).alias("n_test"), F.avg("num_rides").alias("mean_actual"), F.sqrt(F.avg(miss * miss)).alias("rmse"))
    return (zones.withColumn("relative_error", F.try_divide(F.col("rmse"), F.col("mean_actual")))
            .withColumn("predictability_rank", F.rank().over(Window.orderBy("relative_error"))))


def demand_ols(spark: SparkSession, data_dir: str) -> DataFrame:
    """OLS of ln(hourly rides) on distance, trip total, rain, airport and calendar dummies
    (baselines: afternoon, Monday)."""
    h = demand.build_hourly_demand(spark, data_dir).where(
        F.col("dist_km").isNotNull() & F.col("mean_total").isNotNull() & F.col("precip_flag").isNotNull())
    period = day_period(F.col("hour"))
    terms = {"dist_km": F.col("dist_km"), "mean_total": F.col("mean_total"),
             "is_wet": (F.col("precip_flag") == "Wet").cast("double"),
             "is_airport": airport_tract(F.col("zone")).cast("double")}
    terms |= {f"day_period_{p}": (period == p).cast("double") for p in DAY_PERIODS if p != "afternoon"}
    terms |= {f"dow_{d}": (F.col("dow") == d).cast("double") for d in range(1, 7)}
    rows = M.ols(h, F.log(F.col("num_rides").cast("double")), terms)
    return spark.createDataFrame([(r["term"], r["coef"], r["se"], r["t"], r["p_value"], r["r2"], r["n"])
                                  for r in rows],
                                 "term string, coef double, se double, t double, p_value double, "
                                 "r2 double, n bigint")


NB_FEATURES = ["dist_km", "pop_density"]


def negative_binomial_daily(spark: SparkSession, data_dir: str, alpha: float = 1.0) -> DataFrame:
    rates = cut_lineage(demand.zone_daily_rate(spark, data_dir))  # every iteration of the fit reads them
    fit = M.negative_binomial(rates, "daily_rides", NB_FEATURES, alpha)
    rows = [(t, c, s, c / s if s and c is not None else None, fit["n"], fit["converged"])
            for t, c, s in zip(fit["terms"], fit["coef"], fit["se"])]
    return spark.createDataFrame(rows, "term string, coef double, se double, z double, n bigint, "
                                       "converged boolean")


def dispersion_check(spark: SparkSession, data_dir: str) -> DataFrame:
    rates = cut_lineage(demand.zone_daily_rate(spark, data_dir))
    out = []
    for alpha in (1.0, 0.0):
        fit = M.negative_binomial(rates, "daily_rides", NB_FEATURES, alpha)
        dof = fit["n"] - 1 - len(NB_FEATURES)
        chi2 = fit["pearson_chi2"]
        out.append((alpha, chi2, dof, chi2 / dof if dof > 0 and chi2 is not None else None))
    return spark.createDataFrame(out, "alpha double, pearson_chi2 double, df bigint, dispersion double")


SEGMENT_FEATURES = ["trip_miles", "minutes", "fare", "tip_ratio", "hour", "pooled"]


def trip_segments(spark: SparkSession, data_dir: str, k: int = 5, seed: int = 11) -> DataFrame:
    """K-means usage segments of valid trips on standardised trip features, with the
    size, share and mean profile of each segment."""
    trips = demand.load_valid_trips(spark, data_dir, ["trip_miles", "trip_seconds", "fare", "tip",
                                                      "trip_start", "trips_pooled"])
    # Written once: scaling, clustering, the profile and the count all read them.
    feats = cut_lineage(trips.select(
        "trip_miles", (F.col("trip_seconds") / 60.0).alias("minutes"), "fare",
        F.try_divide(F.coalesce("tip", F.lit(0.0)), F.col("fare")).alias("tip_ratio"),
        F.hour("trip_start").cast("double").alias("hour"),
        F.coalesce(F.col("trips_pooled") > 1, F.lit(False)).cast("double").alias("pooled"),
    ).dropna(subset=SEGMENT_FEATURES))
    vec = M.assemble(SEGMENT_FEATURES).transform(feats)
    scaled = StandardScaler(inputCol="features", outputCol="scaled", withMean=True, withStd=True) \
        .fit(vec).transform(vec)
    model = KMeans(featuresCol="scaled", predictionCol="segment", k=k, seed=seed).fit(scaled)
    assigned = model.transform(scaled)
    prof = assigned.groupBy("segment").agg(F.count(F.lit(1)).alias("n_trips"),
                                           *[F.avg(c).alias(f"mean_{c}") for c in SEGMENT_FEATURES])
    n = feats.count()
    return prof.withColumn("share", F.col("n_trips") / F.lit(float(max(n, 1)))).orderBy("segment")
