"""How demand and traffic stray from the usual: unusual days, hot spots, slow hours, vehicles that gather, and rides
whose tract is withheld.

Trips are counted per tract, area or route before anything is joined, so the joins see no more rows than there are
places and hours.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ridepulse.functions.columns import DAY_PERIODS, day_period, floor_hour, is_holiday, weekday
from ridepulse.operators.broadcast import broadcast_if_small
from ridepulse.plans import demand, dimensions
from ridepulse.plans.places import exact_medians
from ridepulse.session import cut_lineage
from ridepulse.sources import tables


def at_every_time(places: DataFrame, times: DataFrame, time: str) -> DataFrame:
    """Every row of ``places`` at each of the distinct ``time`` values of ``times``, which are hours or days and so fit a single row."""
    calendar = times.agg(F.collect_set(time).alias("_times"))
    return places.crossJoin(F.broadcast(calendar)).select(*places.columns, F.explode("_times").alias(time))


def unusual_days(daily: DataFrame, limit: float = 3.5) -> DataFrame:
    """The tract-days whose rides are far from the tract's median for the weekday.

    ``daily`` has ``zone``, ``day`` and ``rides``; a day that is missing for a tract has no rides there, and a
    null zone only adds its day. ``score`` counts spreads: 1.4826 times the median distance from the median, which
    equals the standard deviation of normal values, but at least that of a Poisson count, and at least 1.
    """
    daily = cut_lineage(daily)
    grid = at_every_time(daily.select("zone").where("zone IS NOT NULL").distinct(), daily, "day")
    alike = Window.partitionBy("zone", weekday(F.col("day")))  # a row per week
    usual = (grid.join(daily, ["zone", "day"], "left").fillna({"rides": 0})
             .withColumn("usual_rides", F.median("rides").over(alike))
             .withColumn("_off", F.median(F.abs(F.col("rides") - F.col("usual_rides"))).over(alike)))
    spread = F.greatest(F.lit(1.0), F.sqrt("usual_rides"), 1.4826 * F.col("_off"))
    scored = usual.withColumn("score", (F.col("rides") - F.col("usual_rides")) / spread)
    return scored.where(F.abs("score") > limit).select("zone", "day", "rides", "usual_rides", "score")


def unusual_demand_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tract-days with far more or fewer rides than usual, with what may explain them: holidays and the day's weather."""
    trips = demand.load_valid_trips(spark, data_dir, ["pu_zone", "trip_start"])
    daily = trips.groupBy(F.col("pu_zone").alias("zone"), F.to_date("trip_start").alias("day")).agg(F.count(F.lit(1)).alias("rides"))
    weather = broadcast_if_small(demand.weather_daily(spark, data_dir).select("day", "daily_temp", "daily_precip"))
    return (unusual_days(daily).join(weather, "day", "left")
            .select("zone", "day", "rides", "usual_rides", "score", is_holiday(F.col("day")).alias("is_holiday"), "daily_temp", "daily_precip"))


def route_slowdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much longer trips take in each hour of the week than is usual on their routes.

    Every trip is compared with the median of its own route, so an hour isn't slow just because people ride far then.
    Routes with a single trip are left out.
    """
    trips = demand.load_valid_trips(spark, data_dir, ["pu_zone", "do_zone", "trip_start", "trip_seconds"])
    route = ["pu_zone", "do_zone"]
    trips = cut_lineage(trips.where("pu_zone IS NOT NULL AND do_zone IS NOT NULL AND trip_seconds > 0").select(
        *route, weekday(F.col("trip_start")).alias("dow"), F.hour("trip_start").alias("hour"), (F.col("trip_seconds") / 60).alias("minutes")))
    hours = trips.groupBy(*route, "dow", "hour").agg(F.count(F.lit(1)).alias("rides"), F.sum("minutes").alias("minutes"))
    sizes = trips.groupBy(*route).agg(F.count(F.lit(1)).alias("all")).where(F.col("all") > 1)
    usual = exact_medians(trips, route, "minutes", "usual").join(sizes, route)
    return (hours.join(usual, route).groupBy("dow", "hour")
            .agg(F.sum("rides").alias("num_rides"), (F.sum("minutes") / F.sum("rides")).alias("mean_minutes"),
                 (F.sum(F.col("usual") * F.col("rides")) / F.sum("rides")).alias("usual_minutes"))
            .withColumn("slowdown", F.col("mean_minutes") / F.col("usual_minutes")))


def vehicle_balance(trips: DataFrame) -> DataFrame:
    """Departures, arrivals and the day's running balance of every area in every hour.

    ``trips`` has ``pu_area``, ``trip_start``, ``do_area`` and ``trip_end``. An end without area or time doesn't count, nor does an
    arrival before the start.
    """
    end = lambda area, time, step: F.struct(F.col(area).alias("area"), floor_hour(time).alias("hour_start"), F.lit(step).alias("step"))
    arrival = F.when(F.col("trip_end") >= F.col("trip_start"), F.col("trip_end"))
    ends = trips.select(F.inline(F.array(end("pu_area", F.col("trip_start"), -1), end("do_area", arrival, 1)))).dropna()
    counts = cut_lineage(ends.groupBy("area", "hour_start").agg(F.count_if(F.col("step") < 0).alias("departures"), F.count_if(F.col("step") > 0).alias("arrivals")))
    grid = at_every_time(counts.select("area").distinct(), counts, "hour_start")
    day = Window.partitionBy("area", F.to_date("hour_start")).orderBy("hour_start").rowsBetween(Window.unboundedPreceding, 0)
    return (grid.join(counts, ["area", "hour_start"], "left").fillna(0, ["departures", "arrivals"])
            .withColumn("day_balance", F.sum(F.col("arrivals") - F.col("departures")).over(day)))


def area_vehicle_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where vehicles gather or run short: ``vehicle_balance`` of the community areas, with their side of the city."""
    trips = demand.load_valid_trips(spark, data_dir, ["pu_area", "trip_start", "do_area", "trip_end"])
    sides = broadcast_if_small(dimensions.build_area_dimension(spark, data_dir).where("area IS NOT NULL").select("area", "side"))
    return vehicle_balance(trips).join(sides, "area", "left").select("area", "side", "hour_start", "departures", "arrivals", "day_balance")


def spread_withheld(rides: DataFrame, tracts: DataFrame) -> DataFrame:
    """Hourly rides per tract, those without a tract shared out among the tracts of their area.

    ``rides`` has ``zone``, ``area``, ``hour_start`` and ``rides``, ``tracts`` has ``zone`` and ``area``. An area's withheld rides go to its tracts
    in proportion to their known rides over all hours, or in equal parts if there are none.
    """
    rides = cut_lineage(rides)
    known = rides.where("zone IS NOT NULL").groupBy("zone", "hour_start").agg(F.sum("rides").alias("known_rides"))
    withheld = rides.where("zone IS NULL AND area IS NOT NULL").groupBy("area", "hour_start").agg(F.sum("rides").alias("withheld"))
    area = Window.partitionBy("area")  # an area has tens of tracts
    weights = (tracts.where("area IS NOT NULL").distinct().join(known.groupBy("zone").agg(F.sum("known_rides").alias("_own")), "zone", "left")
               .fillna({"_own": 0}).withColumns({"_all": F.sum("_own").over(area), "_tracts": F.count(F.lit(1)).over(area)}))
    share = F.when(F.col("_all") > 0, F.try_divide("_own", "_all")).otherwise(1 / F.col("_tracts"))
    spread = (withheld.join(broadcast_if_small(weights.select("area", "zone", share.alias("share"))), "area")
              .groupBy("zone", "hour_start").agg(F.sum(F.col("withheld") * F.col("share")).alias("spread_rides")))
    return (known.join(spread, ["zone", "hour_start"], "full").fillna(0, ["known_rides", "spread_rides"])
            .withColumn("est_rides", F.col("known_rides") + F.col("spread_rides")).where("est_rides > 0"))


def full_demand_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly pickups per tract that add up to all trips, also those whose tract is withheld and only the area known."""
    trips = demand.load_valid_trips(spark, data_dir, ["pu_zone", "pu_area", "trip_start"])
    rides = trips.groupBy(F.col("pu_zone").alias("zone"), F.col("pu_area").alias("area"), floor_hour(F.col("trip_start")).alias("hour_start")).agg(F.count(F.lit(1)).alias("rides"))
    tracts = tables.load(spark, data_dir, "tract_shapes").select(F.col("geoid10").alias("zone"), F.col("commarea").try_cast("int").alias("area"))
    return spread_withheld(rides, tracts)


def neighbours(places: DataFrame, key: str, x: str, y: str, radius: float) -> DataFrame:
    """``key`` and ``near``: every two places at most ``radius`` apart, each with itself too.

    Places are compared only with those in their own and the eight surrounding cells of a grid as wide as the radius.
    """
    cell = lambda c: F.floor(F.col(c) / radius)
    around = F.sequence(F.lit(-1), F.lit(1))
    own = places.select(F.col(key), F.col(x).alias("_x"), F.col(y).alias("_y"), cell(x).alias("_column"), cell(y).alias("_row"))
    reach = (own.withColumn("_column", F.explode(F.transform(around, lambda d: F.col("_column") + d)))
             .withColumn("_row", F.explode(F.transform(around, lambda d: F.col("_row") + d))))
    others = own.withColumnsRenamed({key: "near", "_x": "_near_x", "_y": "_near_y"})
    apart = F.sqrt((F.col("_x") - F.col("_near_x")) ** 2 + (F.col("_y") - F.col("_near_y")) ** 2)
    return reach.join(others, ["_column", "_row"]).where(apart <= radius).select(key, "near")


def hot_spots(rides: DataFrame, near: DataFrame, by: str, z: float = 1.959964) -> DataFrame:
    """Getis and Ord's Gi* of every zone within each group ``by``: are the rides of its neighbourhood unusually many or few?

    ``rides`` has a row for each zone and group. ``z`` is null where all zones have equal rides, or where every zone is a neighbour.
    """
    whole = rides.groupBy(by).agg(F.count(F.lit(1)).alias("N"), F.avg("rides").alias("m"), F.stddev_pop("rides").alias("s"))
    around = (near.join(rides.select(F.col("zone").alias("near"), by, F.col("rides").alias("_rides")), "near")
              .groupBy("zone", by).agg(F.sum("_rides").alias("R"), F.count(F.lit(1)).cast("int").alias("neighbours")))
    k, n = F.col("neighbours"), F.col("N")
    spread = F.col("s") * F.sqrt(F.try_divide(n * k - k * k, n - 1))
    score = F.try_divide(F.col("R") - k * F.col("m"), spread)
    return (rides.join(around, ["zone", by]).join(F.broadcast(whole), by).withColumn("z", score)  # a row per group
            .select("zone", by, "rides", "neighbours", "z", F.when(F.col("z") >= z, "hot").when(F.col("z") <= -z, "cold").otherwise("none").alias("spot")))


def demand_hot_spots(spark: SparkSession, data_dir: str, radius_km: float = 3.0) -> DataFrame:
    """Clusters of neighbouring tracts with significantly more or fewer pickups than the rest of the city, by period of the day."""
    tracts = cut_lineage(dimensions.tract_geometry_measures(spark, data_dir).select("zone", "centroid_x", "centroid_y"))
    trips = demand.load_valid_trips(spark, data_dir, ["pu_zone", "trip_start"])
    counts = trips.groupBy(F.col("pu_zone").alias("zone"), day_period(F.hour("trip_start")).alias("day_period")).agg(F.count(F.lit(1)).alias("rides"))
    grid = tracts.select("zone", F.explode(F.array(*[F.lit(p) for p in DAY_PERIODS])).alias("day_period"))
    rides = cut_lineage(grid.join(counts, ["zone", "day_period"], "left").fillna({"rides": 0}))
    return hot_spots(rides, neighbours(tracts, "zone", "centroid_x", "centroid_y", 1000 * radius_km), "day_period")
