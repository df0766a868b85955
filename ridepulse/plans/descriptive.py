"""Descriptive jobs: ride counts, usage maps, tip rates, heatmaps, top-k lists,
summaries, histograms, box plots, correlations, sampling and paging."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ridepulse import config
from ridepulse.functions.columns import (TIP_BAND_LABELS, airport_tract, hash_uniform, tip_band,
                                         weekday)
from ridepulse.operators import aggregates as agg
from ridepulse.operators import stats
from ridepulse.operators.broadcast import broadcast_if_small
from ridepulse.operators.ordering import running_total
from ridepulse.plans import demand, dimensions
from ridepulse.session import cut_lineage
from ridepulse.sources import pages, tables


_valid = demand.load_valid_trips


def rides_by_pickup_tract(spark: SparkSession, data_dir: str) -> DataFrame:
    return agg.ride_counts(_valid(spark, data_dir, ["pu_zone"]), F.col("pu_zone"))


def rides_by_dropoff_tract(spark: SparkSession, data_dir: str) -> DataFrame:
    return agg.ride_counts(_valid(spark, data_dir, ["do_zone"]), F.col("do_zone"))


def rides_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid trips per start date with that day's summary weather."""
    counts = agg.ride_counts(_valid(spark, data_dir, ["trip_start"]), F.to_date("trip_start"), "day")
    wx = broadcast_if_small(demand.weather_daily(spark, data_dir))
    return (counts.join(wx, "day", "left")
            .select("day", "num_rides", "daily_temp", "daily_precip", "precip_flag",
                    (F.col("daily_precip") >= config.HEAVY_RAIN_THRESHOLD).alias("heavy_rain")))


def pickup_dropoff_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pickups and drop-offs per tract, full outer aligned; 0 at the end never seen."""
    trips = _valid(spark, data_dir, ["pu_zone", "do_zone"])
    pu = agg.ride_counts(trips, F.col("pu_zone")).withColumnRenamed("num_rides", "pickups")
    do = agg.ride_counts(trips, F.col("do_zone")).withColumnRenamed("num_rides", "dropoffs")
    both = pu.join(do, "zone", "full").fillna(0, ["pickups", "dropoffs"])
    return both.select("zone", "pickups", "dropoffs", (F.col("pickups") - F.col("dropoffs")).alias("net"))


def zone_map_rides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every boundary tract with its pickup count (0 when none): the table behind a map."""
    shapes = tables.load(spark, data_dir, "tract_shapes")
    counts = rides_by_pickup_tract(spark, data_dir)
    return (shapes.select(F.col("geoid10").alias("zone"), F.col("commarea").try_cast("int").alias("area"),
                          "coordinates")
            .join(counts, "zone", "left")
            .select("zone", "area", F.coalesce("num_rides", F.lit(0)).cast("bigint").alias("num_rides"),
                    "coordinates"))


def weekend_evening_total(spark: SparkSession, data_dir: str, dows: Sequence[int] = (5, 6),
                          hours: tuple[int, int] = (18, 22)) -> DataFrame:
    trips = _valid(spark, data_dir, ["pu_zone", "trip_start", "trip_total"])
    slot = trips.where(weekday(F.col("trip_start")).isin(list(dows))
                       & F.hour("trip_start").between(*hours) & F.col("pu_zone").isNotNull())
    return slot.groupBy(F.col("pu_zone").alias("zone")).agg(
        F.avg("trip_total").alias("mean_total"), F.count(F.lit(1)).alias("num_rides"))


def system_hourly_rain(spark: SparkSession, data_dir: str) -> DataFrame:
    """City-wide rides per rounded hour with the hour's as-of Wet/Dry flag."""
    hourly = demand.build_hourly_demand(spark, data_dir)
    return hourly.groupBy("hour_start").agg(
        F.sum("num_rides").cast("bigint").alias("num_rides"),
        F.min("precip_flag").alias("precip_flag"))


def tip_rate_airport(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tipped share for airport pickups against the rest, per hour and over all hours."""
    trips = _valid(spark, data_dir, ["pu_zone", "trip_start", "tip"]).select(
        airport_tract(F.col("pu_zone")).alias("airport_pickup"),
        F.hour("trip_start").alias("hour"), F.coalesce(F.col("tip") > 0, F.lit(False)).alias("tipped"))
    return (trips.rollup("airport_pickup", "hour")
            .agg(F.count_if("tipped").alias("tipped"), F.count(F.lit(1)).alias("trips"),
                 F.grouping_id().alias("_gid"))
            .where(F.col("_gid") < 3)
            .select("airport_pickup", "hour", "tipped", "trips",
                    (F.col("tipped") / F.col("trips")).alias("rate")))


def tip_rate_pooled(spark: SparkSession, data_dir: str) -> DataFrame:
    trips = _valid(spark, data_dir, ["trips_pooled", "tip"])
    return agg.rate_by_group(
        trips, [F.coalesce(F.col("trips_pooled") > 1, F.lit(False)).alias("pooled")],
        F.coalesce(F.col("tip") > 0, F.lit(False)))


def week_heatmap(spark: SparkSession, data_dir: str, start: str | None = None,
                 end: str | None = None) -> DataFrame:
    """Weekday-by-hour ride totals, seven rows of 24 hours for every pickup tract."""
    hourly = demand.build_hourly_demand(spark, data_dir)
    if start is not None:
        hourly = hourly.where(F.to_date("hour_start") >= F.lit(start).cast("date"))
    if end is not None:
        hourly = hourly.where(F.to_date("hour_start") <= F.lit(end).cast("date"))
    # Written first: the sums on top of the whole demand plan would be too much code for one generated method.
    hourly = cut_lineage(hourly.select("zone", "dow", "hour", "num_rides"))
    return agg.week_heatmap(hourly, "zone", "dow", "hour", "num_rides")


def densest_zones(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    zones = dimensions.build_zone_dimension(spark, data_dir).where(F.col("pop_density").isNotNull())
    top = zones.orderBy(F.desc("pop_density"), F.asc("zone")).limit(k)
    return top.select(F.row_number().over(Window.orderBy(F.desc("pop_density"), F.asc("zone")))
                      .cast("int").alias("rank"), "zone", "pop_density", "population", "area_sq_km")


def busiest_zone_days(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    daily = demand.build_daily_demand(spark, data_dir)
    order = [F.desc("num_rides"), F.asc("zone"), F.asc("day")]
    top = daily.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                      "zone", "day", "num_rides")


def describe_trip_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    cols = ["fare", "tip", "extra_charges", "trip_total", "trip_miles", "trip_seconds"]
    return stats.describe(_valid(spark, data_dir, cols), cols)


def tip_band_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips per tip-to-fare band in band order, empty bands included."""
    trips = _valid(spark, data_dir, ["tip", "fare"])
    counts = (trips.select(tip_band(F.try_divide(F.col("tip"), F.col("fare"))).alias("band"))
              .where(F.col("band").isNotNull()).groupBy("band").agg(F.count(F.lit(1)).alias("trips")))
    spine = spark.createDataFrame([(b, i + 1) for i, b in enumerate(TIP_BAND_LABELS)],
                                  "band string, band_order int")
    return (spine.join(counts, "band", "left")
            .select("band", "band_order", F.coalesce("trips", F.lit(0)).cast("bigint").alias("trips"))
            .orderBy("band_order"))


CONTEXT_COLUMNS = ["fare", "tip", "trip_total", "trip_miles", "minutes", "hour", "dow", "temp", "wind",
                   "precip", "is_wet", "is_holiday", "median_income", "pop_density", "dist_km",
                   "airport_pickup"]


def context_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    ctx = demand.build_trips_with_context(spark, data_dir).withColumns({
        "is_wet": F.when(F.col("precip_flag").isNull(), None)
        .otherwise((F.col("precip_flag") == "Wet").cast("int")),
        "is_holiday": F.col("is_holiday").cast("int"),
        "airport_pickup": F.col("airport_pickup").cast("int"),
    })
    return stats.corr_matrix(ctx, CONTEXT_COLUMNS)


def trip_total_histogram(spark: SparkSession, data_dir: str, bins: int = 50) -> DataFrame:
    return stats.histogram(_valid(spark, data_dir, ["trip_total"]), "trip_total", bins)


def rain_rides_box(spark: SparkSession, data_dir: str) -> DataFrame:
    hourly = system_hourly_rain(spark, data_dir).where(F.col("precip_flag").isNotNull())
    return stats.box_stats(hourly, "num_rides", "precip_flag")


RATE_COLUMNS = ["daily_rides", "dist_km", "pop_density", "inv_dist"]


def rate_pair_density(spark: SparkSession, data_dir: str, bins: int = 10) -> DataFrame:
    """Binned joint counts of every ordered pair of columns of the tract daily-rate table."""
    rates = cut_lineage(demand.zone_daily_rate(spark, data_dir))
    cols = RATE_COLUMNS
    b = rates.agg(*[F.min(F.col(c).cast("double")).alias(f"lo_{c}") for c in cols],
                  *[F.max(F.col(c).cast("double")).alias(f"hi_{c}") for c in cols]).first()

    def bin_of(c: str):
        lo, hi = b[f"lo_{c}"], b[f"hi_{c}"]
        v = F.col(c).cast("double")
        if lo is None or hi == lo:
            return F.when(v.isNotNull(), F.lit(1))
        return F.least(F.floor((v - lo) / ((hi - lo) / bins)) + 1, F.lit(bins)).cast("int")

    binned = rates.select(*[bin_of(c).alias(c) for c in cols])
    pairs = [F.struct(F.lit(x).alias("x"), F.lit(y).alias("y"), F.col(x).alias("bx"), F.col(y).alias("by"))
             for x in cols for y in cols if x != y]
    return (binned.select(F.inline(F.array(*pairs)))
            .where(F.col("bx").isNotNull() & F.col("by").isNotNull())
            .groupBy("x", "y", "bx", "by").agg(F.count(F.lit(1)).alias("count")))


def sample_trips(spark: SparkSession, data_dir: str, fraction: float = 0.05, seed: str = "42") -> DataFrame:
    """Reproducible Bernoulli sample keyed by trip_id, independent of partitioning."""
    trips = _valid(spark, data_dir, ["trip_start", "pu_zone", "fare", "trip_miles", "trip_total"])
    return trips.where(hash_uniform(seed, F.col("trip_id")) < fraction).select(
        "trip_id", "trip_start", "pu_zone", "fare", "trip_miles", "trip_total")


def trip_listing_page(spark: SparkSession, data_dir: str, offset: int = 0, n: int = 100) -> DataFrame:
    """One page of valid trips ordered by (trip_start, trip_id), with 1-based positions.

    Running totals over the trips per start time tell which start times the page covers;
    only their trips are ordered, however deep the page lies.
    """
    trips = _valid(spark, data_dir, ["trip_start", "pu_zone", "fare"])
    starts = running_total(trips.groupBy("trip_start").agg(F.count(F.lit(1)).alias("_n")), ["trip_start"], "_n", "_before")
    on_page = starts.where((F.col("_before") < offset + n) & (F.col("_before") + F.col("_n") > offset)).drop("_n")
    rank = F.row_number().over(Window.partitionBy("trip_start").orderBy("trip_id"))
    return (trips.join(broadcast_if_small(on_page), "trip_start")
            .select((F.col("_before") + rank).cast("bigint").alias("position"), "trip_id", "trip_start", "pu_zone", "fare")
            .where((F.col("position") > offset) & (F.col("position") <= offset + n)).orderBy("position"))


def demand_slice(spark: SparkSession, data_dir: str, zones: Sequence[str] | None = None,
                 start: str | None = None, end: str | None = None,
                 months: Sequence[int] | None = None, dows: Sequence[int] | None = None,
                 hours: Sequence[int] | None = None) -> DataFrame:
    """Hourly demand rows meeting every given condition; ranges include both ends."""
    df = demand.build_hourly_demand(spark, data_dir)
    if zones is not None:
        df = df.where(F.col("zone").isin(list(zones)))
    if start is not None:
        df = df.where(F.col("hour_start") >= F.lit(start).cast("timestamp_ntz"))
    if end is not None:
        df = df.where(F.col("hour_start") <= F.lit(end).cast("timestamp_ntz"))
    if months is not None:
        df = df.where(F.col("month").isin(list(months)))
    if dows is not None:
        df = df.where(F.col("dow").isin(list(dows)))
    if hours is not None:
        df = df.where(F.col("hour").isin(list(hours)))
    return df.select("zone", "hour_start", "num_rides", "mean_fare", "dow", "hour", "precip_flag")


def approx_zone_fare_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate fare quartiles per pickup tract (rank error about n / accuracy)."""
    trips = _valid(spark, data_dir, ["pu_zone", "fare"]).where(F.col("pu_zone").isNotNull())
    q = F.percentile_approx("fare", [0.25, 0.5, 0.75], accuracy)
    return (trips.groupBy(F.col("pu_zone").alias("zone"))
            .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
            .select("zone", "n", F.col("_q")[0].alias("q25"), F.col("_q")[1].alias("q50"),
                    F.col("_q")[2].alias("q75")))


def append_trip_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw trip records and page trip objects unioned by column name, every delivery kept."""
    rec = tables.load(spark, data_dir, "trip_records").select(
        F.lit("records").alias("source"), "trip_id", "trip_start", "trip_end", "fare", "tip",
        "trip_total", "trip_miles", "pu_tract")
    objs = pages.page_objects(tables.load(spark, data_dir, "trip_pages"), typed=False).select(
        F.lit("pages").alias("source"), "trip_id", "trip_start", "trip_end", "fare", "tip",
        "trip_total", "trip_miles", "pu_tract", "fetched_at")
    return rec.unionByName(objs, allowMissingColumns=True)
