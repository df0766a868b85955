"""Demand tables: weather, enriched trips, hourly and daily demand, the dense panel
and per-zone profiles.

Trips are aggregated to (zone, hour) before any join, so every later join works
on the aggregate, and dimensions (weather, zones, areas) are broadcast after a
size check.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridepulse import config
from ridepulse.functions.columns import (airport_area, airport_tract, day_period, floor_hour,
                                         is_holiday, ride_length, round_hour)
from ridepulse.operators import aggregates as agg
from ridepulse.operators import spatial
from ridepulse.operators.asof import asof_join
from ridepulse.operators.broadcast import broadcast_if_small
from ridepulse.plans import dimensions
from ridepulse.session import cut_lineage, side_by_side, write_table
from ridepulse.sources import tables, weather
from ridepulse.sources.trips import valid_trips

TRIP_MEASURES = ["fare", "tip", "extra_charges", "trip_total", "trip_miles", "trip_seconds"]


def load_valid_trips(spark: SparkSession, data_dir: str, columns: list[str] | None = None) -> DataFrame:
    return valid_trips(tables.load(spark, data_dir, "trip_records"), columns)


# --- weather -----------------------------------------------------------------

def weather_reports_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    return weather.clean_hourly_reports(tables.load(spark, data_dir, "weather_reports"))


def weather_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    return weather.hourly_weather(tables.load(spark, data_dir, "weather_reports"))


def weather_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return weather.daily_weather(tables.load(spark, data_dir, "weather_reports"))


def export_weather_csv(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Write the hourly weather as a CSV extract with a header and return it read back."""
    from ridepulse.session import table_path
    path = out_path or table_path(spark, "weather_hourly_csv")
    hourly = weather_hourly(spark, data_dir).select("hour_start", "temp", "wind", "precip", "precip_flag")
    tables.export_csv(hourly, path)
    return (spark.read.option("header", True)
            .schema("hour_start timestamp_ntz, temp double, wind double, precip double, precip_flag string")
            .option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss").csv(path))


# --- hourly demand (rounded hours, as-of weather, inner zone join) ------------

def build_hourly_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    trips = load_valid_trips(spark, data_dir, ["trip_start", "pu_zone"] + TRIP_MEASURES)
    hourly = agg.hourly_rollup(trips, "pu_zone", round_hour(F.col("trip_start")), TRIP_MEASURES)
    hourly = agg.calendar_fields(hourly, "hour_start")
    zones = broadcast_if_small(dimensions.build_zone_dimension(spark, data_dir, impute_income=False))
    hourly = hourly.join(zones.drop("area"), "zone", "inner")
    reports = weather_reports_clean(spark, data_dir)
    hourly = asof_join(hourly, reports, "hour_start", "observed_at", "line_no",
                       ["temp", "wind", "precip", "precip_flag"])
    return hourly.select(
        "zone", "hour_start", "num_rides", "mean_fare", "mean_tip", "mean_extra", "mean_total",
        "mean_miles", "mean_seconds", "year", "month", "dow", "hour", "temp", "wind", "precip",
        "precip_flag", "area_sq_km", "median_income", "population", "pop_density", "dist_km")


def hourly_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and write the hourly demand table."""
    return write_table(build_hourly_demand(spark, data_dir), "hourly_demand")


def build_daily_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    hourly = build_hourly_demand(spark, data_dir)
    means = ["mean_fare", "mean_tip", "mean_total", "mean_miles", "mean_seconds", "temp", "precip"]
    return (hourly.groupBy("zone", F.to_date("hour_start").alias("day"))
            .agg(F.sum("num_rides").cast("bigint").alias("num_rides"),
                 *[F.avg(c).alias(c) for c in means],
                 F.first("pop_density", ignorenulls=True).alias("pop_density"),
                 F.first("dist_km", ignorenulls=True).alias("dist_km")))


def daily_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and write the daily demand table."""
    return write_table(build_daily_demand(spark, data_dir), "daily_demand")


# --- dense panel (floored hours, zero fill, snapped weather) ------------------

def hour_grid(sums: DataFrame) -> DataFrame:
    """Every zone with a ride by every hour with a ride anywhere.

    Only the first and last hour reach the driver; each zone explodes the hourly range
    between them and a semi-join on the (size-checked) distinct hours drops hours
    without any ride, so the grid needs no cross join and no collected list.
    """
    ntz = sums.schema["hour_start"].dataType
    lo, hi = sums.agg(F.min("hour_start"), F.max("hour_start")).first()
    hours = broadcast_if_small(sums.select("hour_start").distinct())
    span = F.sequence(F.lit(str(lo)).cast(ntz), F.lit(str(hi)).cast(ntz), F.expr("INTERVAL 1 HOUR"))
    return (sums.select("zone").distinct()
            .select("zone", F.explode(span if lo is not None else F.array().cast(f"array<{ntz.simpleString()}>")).alias("hour_start"))
            .join(hours, "hour_start", "left_semi"))


def build_demand_panel(spark: SparkSession, data_dir: str, keep_zero: bool = True) -> DataFrame:
    """Every zone with a ride by every hour with a ride anywhere, or only the cells with rides if not ``keep_zero``."""
    measures = ["fare", "tip", "trip_total", "trip_miles", "trip_seconds"]
    trips = load_valid_trips(spark, data_dir, ["trip_start", "pu_zone", "pu_wkt"] + measures)
    # The sums are written once, so that trips are read once: the zones' points, the hours and the panel itself all derive from them.
    sums, wx, zones, areas = side_by_side(
        spark,
        lambda: cut_lineage(agg.hourly_sums(trips.where(F.col("pu_zone").isNotNull()), {
            "zone": F.col("pu_zone"), "hour_start": floor_hour(F.col("trip_start")), "pu_wkt": F.col("pu_wkt")}, measures)),
        lambda: broadcast_if_small(weather_hourly(spark, data_dir).drop("line_no")),
        lambda: broadcast_if_small(dimensions.build_zone_dimension(spark, data_dir, impute_income=True)),
        lambda: broadcast_if_small(dimensions.build_area_dimension(spark, data_dir).select(F.col("area").alias("_area"), "side")))
    panel = agg.hourly_means(sums, ["zone", "hour_start"], measures)
    if keep_zero:
        panel = hour_grid(sums).join(panel, ["zone", "hour_start"], "left").fillna({"num_rides": 0})
    panel = panel.join(wx, "hour_start", "inner")
    panel = agg.calendar_fields(panel, "hour_start").withColumns({
        "is_weekend": F.col("dow") > 4,
        "is_holiday": is_holiday(F.col("hour_start")),
        "is_airport": airport_tract(F.col("zone")),
    })
    # One row per pickup zone, derived from the trips: left to adaptive execution,
    # which broadcasts it once its runtime size is known.
    bearings = spatial.zone_bearing(spatial.zone_points(sums, "zone", number=F.col("num_rides")))
    panel = (panel.join(zones.select("zone", "area", "median_income", "pop_density", "dist_km"), "zone", "left")
             .join(bearings, "zone", "left")
             .join(areas, F.col("area") == F.col("_area"), "left"))
    return panel.select(
        "zone", "hour_start", F.col("num_rides").cast("bigint").alias("num_rides"),
        "mean_fare", "mean_tip", "mean_total", "mean_miles", "mean_seconds",
        "year", "month", "dow", "hour", "is_weekend", "is_holiday", "temp", "wind", "precip",
        "precip_flag", "is_airport", "median_income", "pop_density", "dist_km", "bearing", "side")


def demand_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and write the dense panel, partitioned by month."""
    return write_table(build_demand_panel(spark, data_dir), "demand_panel", partition_by=["month"]) \
        .select(*build_panel_columns())


def build_panel_columns() -> list[str]:
    return ["zone", "hour_start", "num_rides", "mean_fare", "mean_tip", "mean_total", "mean_miles",
            "mean_seconds", "year", "month", "dow", "hour", "is_weekend", "is_holiday", "temp",
            "wind", "precip", "precip_flag", "is_airport", "median_income", "pop_density",
            "dist_km", "bearing", "side"]


def zone_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per zone over the whole period: means of hourly means and attributes, total rides."""
    panel = build_demand_panel(spark, data_dir)
    means = ["mean_fare", "mean_total", "mean_miles", "mean_seconds", "median_income",
             "pop_density", "dist_km", "bearing"]
    return (panel.groupBy("zone").agg(
        *[F.avg(c).alias(c) for c in means],
        F.avg(F.col("is_airport").cast("double")).alias("airport_share"),
        F.sum("num_rides").cast("bigint").alias("num_rides"),
        F.min_by("side", F.when(F.col("side").isNotNull(), F.col("hour_start"))).alias("side")))


def build_zone_daily_rate(panel: DataFrame, scale: float = 1.0) -> DataFrame:
    """Rides per day per non-airport zone with people; the divisor is whole days
    between the panel's first and last hour (holidays included)."""
    bounds = panel.agg(F.min("hour_start").alias("lo"), F.max("hour_start").alias("hi")).first()
    span_days = (bounds["hi"] - bounds["lo"]).days if bounds["lo"] is not None else 0
    rates = (panel.groupBy("zone").agg(
        F.sum(F.when(~F.col("is_holiday"), F.col("num_rides")).otherwise(0)).alias("rides"),
        F.first("dist_km", ignorenulls=True).alias("dist_km"),
        F.first("pop_density", ignorenulls=True).alias("pop_density"),
        F.max(F.col("is_airport").cast("int")).alias("_airport")))
    daily = F.floor(F.try_divide(F.col("rides") * F.lit(float(scale)), F.lit(span_days).cast("double")))
    return (rates.where((F.col("_airport") == 0) & (F.col("pop_density") > 0))
            .select("zone", daily.cast("bigint").alias("daily_rides"), "dist_km", "pop_density",
                    F.when(F.col("dist_km") > 0, 1.0 / F.col("dist_km")).otherwise(3.0).alias("inv_dist")))


def zone_daily_rate(spark: SparkSession, data_dir: str, scale: float = 1.0) -> DataFrame:
    panel = build_demand_panel(spark, data_dir).select(
        "zone", "hour_start", "num_rides", "is_holiday", "is_airport", "dist_km", "pop_density")
    return build_zone_daily_rate(cut_lineage(panel), scale)


# --- trip-level enrichment ----------------------------------------------------

def enrich_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every valid trip with sides, calendar parts, holiday, day period, ride length,
    area distances and airport flags (map-side only: dimensions are broadcast)."""
    trips = load_valid_trips(spark, data_dir, ["pu_zone", "do_zone", "trip_start", "trip_end",
                                               "pu_area", "do_area", "trip_miles"])
    areas = broadcast_if_small(dimensions.build_area_dimension(spark, data_dir).select("area", "side", "dist_km"))
    pu = areas.select(F.col("area").alias("_pu_area"), F.col("side").alias("pu_side"),
                      F.col("dist_km").alias("pu_area_dist_km"))
    do = areas.select(F.col("area").alias("_do_area"), F.col("side").alias("do_side"),
                      F.col("dist_km").alias("do_area_dist_km"))
    t = agg.calendar_fields(trips, "trip_start")
    t = (t.join(pu, F.col("pu_area") == F.col("_pu_area"), "left")
         .join(do, F.col("do_area") == F.col("_do_area"), "left"))
    pu_air = airport_area(F.col("pu_area"))
    return t.select(
        "trip_id", "pu_zone", "do_zone",
        floor_hour(F.col("trip_start")).alias("start_hour"),
        floor_hour(F.col("trip_end")).alias("end_hour"),
        "year", "month", "dow", "hour",
        (F.col("dow") > 4).alias("is_weekend"),
        is_holiday(F.col("trip_start")).alias("is_holiday"),
        day_period(F.col("hour")).alias("day_period"),
        ride_length(F.col("trip_miles")).alias("ride_length"),
        "pu_side", "do_side", "pu_area_dist_km", "do_area_dist_km",
        (pu_air | airport_area(F.col("do_area"))).alias("airport_either"),
        pu_air.alias("airport_pickup"))


def build_trips_with_context(spark: SparkSession, data_dir: str) -> DataFrame:
    trips = load_valid_trips(spark, data_dir, ["trip_start", "pu_zone", "fare", "tip", "trip_total",
                                               "trip_miles", "trip_seconds", "trips_pooled"])
    t = agg.calendar_fields(trips, "trip_start").withColumns({
        "minutes": F.col("trip_seconds") / 60.0,
        "is_weekend": F.col("dow") > 4,
        "is_holiday": is_holiday(F.col("trip_start")),
        "day_period": day_period(F.col("hour")),
        "airport_pickup": airport_tract(F.col("pu_zone")),
    })
    reports = weather_reports_clean(spark, data_dir)
    t = asof_join(t, reports, "trip_start", "observed_at", "line_no",
                  ["temp", "wind", "precip", "precip_flag"])
    zones = broadcast_if_small(dimensions.build_zone_dimension(spark, data_dir, impute_income=True)
                               .select(F.col("zone").alias("_zone"), "median_income", "pop_density", "dist_km"))
    t = t.join(zones, F.col("pu_zone") == F.col("_zone"), "left")
    return t.select(
        "trip_id", "trip_start", "fare", "tip", "trip_total", "trip_miles", "minutes",
        "trips_pooled", "year", "month", "dow", "hour", "is_weekend", "is_holiday", "day_period",
        "temp", "wind", "precip", "precip_flag", "median_income", "pop_density", "dist_km",
        "airport_pickup")


def trips_with_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and write the trips-with-context table."""
    return write_table(build_trips_with_context(spark, data_dir), "trips_with_context")


def trip_weather_asof(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each valid trip with the latest clean hourly report at or before its start."""
    trips = load_valid_trips(spark, data_dir, ["trip_start"])
    reports = weather_reports_clean(spark, data_dir)
    out = asof_join(trips, reports, "trip_start", "observed_at", "line_no",
                    ["temp", "precip", "precip_flag"])
    return out.select("trip_id", "trip_start", "line_no", "observed_at", "temp", "precip", "precip_flag")


def weather_demand_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per pickup tract, how rain moves demand: mean rides in wet hours against dry
    hours, compared within the same weekday-hour so that rain's own daily pattern
    does not pass for a demand effect.

    Built on the dense panel (zero-ride hours included). For each (tract, weekday,
    hour) cell with both wet and dry hours, the wet and dry means are taken; the
    tract's figures are the averages over those cells, and ``lift`` is their ratio.
    Both steps are grouped aggregates on keys the panel already spreads out.
    """
    panel = build_demand_panel(spark, data_dir)
    wet = F.col("precip_flag") == "Wet"
    rides = F.col("num_rides").cast("double")
    cells = panel.groupBy("zone", "dow", "hour").agg(
        F.count_if(wet).alias("nw"), F.count_if(~wet).alias("nd"),
        F.avg(F.when(wet, rides)).alias("wm"), F.avg(F.when(~wet, rides)).alias("dm"))
    both = F.col("wm").isNotNull() & F.col("dm").isNotNull()
    out = cells.groupBy("zone").agg(
        F.sum(F.when(both, F.col("nw")).otherwise(0)).cast("bigint").alias("wet_hours"),
        F.sum(F.when(both, F.col("nd")).otherwise(0)).cast("bigint").alias("dry_hours"),
        F.count_if(both).cast("bigint").alias("cells"),
        F.avg(F.when(both, F.col("wm"))).alias("wet_mean"),
        F.avg(F.when(both, F.col("dm"))).alias("dry_mean"))
    return out.withColumn("lift", F.try_divide(F.col("wet_mean"), F.col("dry_mean")))
