"""Where trips start and end: community areas found by their points, and flows between tracts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ridepulse.operators.location import locate
from ridepulse.plans.demand import load_valid_trips
from ridepulse.session import cut_lineage
from ridepulse.sources import tables


def locate_trip_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every valid trip with its pickup and drop-off area. A missing area is found by the trip's point, if it has one.

    ``pu_source`` and ``do_source`` tell an area that the trip came with (``given``) from one found by its point (``located``).
    """
    ends = ("pu", "do")
    trips = load_valid_trips(spark, data_dir, [f"{e}_{c}" for e in ends for c in ("area", "lon", "lat")])
    areas = tables.load(spark, data_dir, "area_shapes").withColumn("area", F.col("area_num_1").try_cast("int")).where("area IS NOT NULL")
    missing = lambda e, c: F.when(F.col(f"{e}_area").isNull(), F.col(f"{e}_{c}"))  # only these are looked up
    located = locate(trips, areas, "area", {f"{e}_found": (missing(e, "lon"), missing(e, "lat")) for e in ends})
    given = lambda e: F.col(f"{e}_area").isNotNull()
    return located.select("trip_id", *[column for e in ends for column in (
        F.coalesce(f"{e}_area", f"{e}_found").alias(f"{e}_area"),
        F.when(given(e), "given").when(F.col(f"{e}_found").isNotNull(), "located").alias(f"{e}_source"))])


def exact_medians(rows: DataFrame, by: list[str], value: str, out: str) -> DataFrame:
    """``by`` and ``out``: the median of each group's non-null values, the mean of the middle two for an even count.

    Equal values are counted before they are shuffled. A group's distinct values are then sorted, which can spill
    to disk, and not held together, so a group may be of any size.
    """
    counted = rows.where(F.col(value).isNotNull()).groupBy(*by, F.col(value).alias("_value")).agg(F.count(F.lit(1)).alias("_n"))
    sizes = counted.groupBy(*by).agg(F.sum("_n").alias("_all"))
    upto = F.sum("_n").over(Window.partitionBy(*by).orderBy("_value"))
    ranked = counted.withColumn("_upto", upto).join(sizes, by)
    low, high = F.floor((F.col("_all") + 1) / 2), F.floor(F.col("_all") / 2) + 1  # ranks of the middle values
    holds = lambda rank: (F.col("_upto") >= rank) & (F.col("_upto") - F.col("_n") < rank)
    return (ranked.where(holds(low) | holds(high)).groupBy(*by)
            .agg(((F.max(F.when(holds(low), F.col("_value"))) + F.max(F.when(holds(high), F.col("_value")))) / 2).alias(out)))


def origin_destination_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips between every two tracts that have any: their number and share of the origin's trips, the trips back,
    and the median total and duration."""
    trips = load_valid_trips(spark, data_dir, ["pu_zone", "do_zone", "trip_total", "trip_seconds"])
    # Written once: the trips are deduplicated, and three aggregates follow.
    trips = cut_lineage(trips.where("pu_zone IS NOT NULL AND do_zone IS NOT NULL")
                        .select("pu_zone", "do_zone", "trip_total", (F.col("trip_seconds") / 60).alias("minutes")))
    pair = ["pu_zone", "do_zone"]
    flows = cut_lineage(trips.groupBy(*pair).agg(F.count(F.lit(1)).alias("num_rides")))
    origins = flows.groupBy("pu_zone").agg(F.sum("num_rides").alias("origin_rides"))
    back = flows.select(F.col("do_zone").alias("pu_zone"), F.col("pu_zone").alias("do_zone"), F.col("num_rides").alias("return_rides"))
    return (flows.join(origins, "pu_zone").join(back, pair, "left")
            .join(exact_medians(trips, pair, "trip_total", "median_total"), pair, "left")
            .join(exact_medians(trips, pair, "minutes", "median_minutes"), pair, "left")
            .select(*pair, "num_rides", (F.col("num_rides") / F.col("origin_rides")).alias("origin_share"),
                    F.coalesce("return_rides", F.lit(0)).cast("bigint").alias("return_rides"), "median_total", "median_minutes"))
