"""A forecast of the week after the data ends, from what is known by then."""

from __future__ import annotations

import datetime as dt

from pyspark.ml import PipelineModel
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridepulse.functions.columns import weekday
from ridepulse.operators import models as M
from ridepulse.plans.demand import build_demand_panel
from ridepulse.session import cut_lineage, table_path

WEEK = dt.timedelta(days=7)
MEMORY = 4 * WEEK  # how far back a forecast looks
TRAINING_WEEKS = 4
FEATURES = ["usual", "by_level", "by_recent_level"]
FORECAST = ("zone string, hour_start timestamp_ntz, dow int, hour int, usual_rides double, predicted_rides double, "
            "usual_rmse double, model_rmse double")
CELL = ["cut", "zone", "dow", "hour"]


def known_by(panel: DataFrame, cuts: list[dt.datetime]) -> DataFrame:
    """For each of ``cuts``, every zone and hour of the week with features from the four weeks up to then alone.

    ``usual`` is the mean of the zone's rides in that hour of the week, null if there was none. The other
    two spread the zone's mean over all hours, or over those of the last week, as the city's rides spread over the week:
    rougher, but steadier where a zone has few rides.
    """
    time = lambda cut: F.lit(cut).cast("timestamp_ntz")
    seen = lambda cut: (F.col("hour_start") <= cut) & (F.col("hour_start") > cut - F.lit(MEMORY))
    past = panel.select("zone", "dow", "hour", "hour_start", F.col("num_rides").cast("double").alias("rides"),
                        F.explode(F.filter(F.array(*map(time, cuts)), seen)).alias("cut"))
    cells = past.groupBy(*CELL).agg(F.avg("rides").alias("usual"))
    recent = F.when(F.col("hour_start") > F.col("cut") - F.lit(WEEK), F.col("rides"))
    zones = past.groupBy("cut", "zone").agg(F.avg("rides").alias("level"), F.avg(recent).alias("recent_level"))
    city = (past.groupBy("cut", "dow", "hour").agg(F.avg("rides").alias("city"))
            .join(past.groupBy("cut").agg(F.avg("rides").alias("all")), "cut"))  # 168 rows a cut
    spread = F.coalesce(F.try_divide("city", "all"), F.lit(0.0))
    return (zones.withColumn("dow", F.explode(F.sequence(F.lit(0), F.lit(6)))).withColumn("hour", F.explode(F.sequence(F.lit(0), F.lit(23))))
            .join(F.broadcast(city), ["cut", "dow", "hour"], "left").join(cells, CELL, "left")
            .select(*CELL, F.col("usual").alias("usual_rides"), F.coalesce("usual", F.col("level") * spread, "level").alias("usual"),
                    (F.col("level") * spread).alias("by_level"), (F.coalesce("recent_level", "level") * spread).alias("by_recent_level")))


def following_week(panel: DataFrame, features: DataFrame, cuts: list[dt.datetime]) -> DataFrame:
    """The panel's rows of the week after each cut, with what was known by then."""
    week = F.coalesce(*[F.when((F.col("hour_start") > F.lit(c).cast("timestamp_ntz")) & (F.col("hour_start") <= F.lit(c + WEEK).cast("timestamp_ntz")),
                               F.lit(c).cast("timestamp_ntz")) for c in cuts])
    return panel.select("zone", "dow", "hour", "num_rides", week.alias("cut")).where("cut IS NOT NULL").join(features, CELL)


def fit_weeks(panel: DataFrame, features: DataFrame, end: dt.datetime) -> PipelineModel | None:
    """Least squares on the weeks up to ``end``, each with what was known before it. None without such weeks."""
    train = following_week(panel, features, [end - k * WEEK for k in range(1, TRAINING_WEEKS + 1)])
    return None if train.isEmpty() else M.fit(train, FEATURES, LinearRegression(labelCol="num_rides", solver="normal"))


def predicted(model: PipelineModel | None, rows: DataFrame) -> DataFrame:
    """``rows`` with ``predicted_rides``, never negative; the usual rides without a model."""
    if model is None:
        return rows.withColumn("predicted_rides", F.coalesce("usual", F.lit(0.0)))
    return M.predict(model, rows, FEATURES).withColumn("predicted_rides", F.greatest(F.lit(0.0), "prediction"))


def forecast_week(panel: DataFrame) -> tuple[DataFrame, PipelineModel | None]:
    """Rides for every zone of ``panel`` and each of the 168 hours after its last, and the fitted model.

    ``panel`` has ``zone``, ``hour_start``, ``dow``, ``hour`` and ``num_rides``, and is read several times. The last week is forecast too, from
    the rows before it alone, to see how far the model and the usual rides are off. If the model is
    no better there, the forecast is the usual rides, and the model returned is None.
    """
    spark, last = panel.sparkSession, panel.agg(F.max("hour_start")).first()[0]
    if last is None:
        return spark.createDataFrame([], FORECAST), None
    features = cut_lineage(known_by(panel, [last - k * WEEK for k in range(TRAINING_WEEKS + 2)]))
    before = last - WEEK
    tested = predicted(fit_weeks(panel, features, before), following_week(panel, features, [before])).where("usual_rides IS NOT NULL")
    off = lambda c: F.sqrt(F.avg((F.col(c) - F.col("num_rides")) ** 2))
    usual_rmse, model_rmse = tested.agg(off("usual_rides"), off("predicted_rides")).first()
    better = model_rmse is not None and model_rmse <= usual_rmse
    model = fit_weeks(panel, features, last) if better else None

    first = F.lit(last + dt.timedelta(hours=1)).cast("timestamp_ntz")
    ahead = F.pmod(F.col("dow") * 24 + F.col("hour") - weekday(first) * 24 - F.hour(first), F.lit(168))
    week = (panel.select("zone").distinct().withColumn("dow", F.explode(F.sequence(F.lit(0), F.lit(6))))
            .withColumn("hour", F.explode(F.sequence(F.lit(0), F.lit(23)))))
    rows = week.join(features.where(F.col("cut") == F.lit(last).cast("timestamp_ntz")).drop("cut"), CELL[1:], "left").fillna(0.0, FEATURES)
    return predicted(model, rows.withColumn("hour_start", first + F.make_dt_interval(hours=ahead))).select(
        "zone", "hour_start", "dow", "hour", "usual_rides", "predicted_rides",
        F.lit(usual_rmse).cast("double").alias("usual_rmse"),
        F.lit(model_rmse if better else usual_rmse).cast("double").alias("model_rmse")), model


def next_week_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast every tract's rides in the week after the data ends, and keep the fitted model."""
    panel = cut_lineage(build_demand_panel(spark, data_dir).select("zone", "hour_start", "dow", "hour", "num_rides"))
    forecast, model = forecast_week(panel)
    if model is not None:
        model.write().overwrite().save(table_path(spark, "models/next_week"))
    return forecast
