"""Inference jobs: hypothesis tests, confidence intervals, bootstrap, distribution fits
and trend lines. All zones are processed in one job where the question is per zone."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ridepulse import config
from ridepulse.functions.columns import airport_tract, floor_hour
from ridepulse.operators import stats
from ridepulse.operators.broadcast import broadcast_if_small
from ridepulse.plans import demand, dimensions
from ridepulse.session import cut_lineage
from ridepulse.sources import tables
from ridepulse.sources.trips import started_trips

_valid = demand.load_valid_trips
AIRPORT = config.AIRPORT_TRACTS[0]


def pickup_gaps(spark: SparkSession, data_dir: str, hours: tuple[int, int] = (6, 21)) -> DataFrame:
    """Whole minutes since the tract's previous pickup, for daytime pickups.

    Uses every record with a parsable start (one per trip_id). Pickups are windowed
    per (tract, hour bucket) so a hot tract is split into many tasks; the first
    pickup of each bucket takes its predecessor from the tract's previous
    non-empty bucket, found on the small (tract, bucket) summary.
    """
    trips = (started_trips(tables.load(spark, data_dir, "trip_records"), ["pu_zone", "trip_start"])
             .where(F.col("pu_zone").isNotNull())
             .select(F.col("pu_zone").alias("zone"), "trip_id", "trip_start",
                     floor_hour(F.col("trip_start")).alias("_bucket")))
    in_bucket = Window.partitionBy("zone", "_bucket").orderBy("trip_start", "trip_id")
    with_prev = trips.withColumn("_prev", F.lag("trip_start").over(in_bucket))
    buckets = trips.groupBy("zone", "_bucket").agg(F.max("trip_start").alias("_last"))
    buckets = buckets.withColumn(
        "_prev_bucket_last", F.lag("_last").over(Window.partitionBy("zone").orderBy("_bucket")))
    joined = with_prev.join(buckets.select("zone", "_bucket", "_prev_bucket_last"), ["zone", "_bucket"])
    prev = F.coalesce(F.col("_prev"), F.col("_prev_bucket_last"))
    gaps = joined.where(prev.isNotNull()).select(
        "zone", "trip_id", "trip_start",
        F.timestamp_diff("MINUTE", prev, F.col("trip_start")).cast("bigint").alias("gap_minutes"))
    return gaps.where(F.hour("trip_start").between(*hours))


def _airport_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return (_valid(spark, data_dir, ["pu_zone", "trip_total"])
            .where((F.col("pu_zone") == AIRPORT) & F.col("trip_total").isNotNull())
            .select("trip_id", "trip_total"))


def airport_total_ecdf(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.ecdf(_airport_totals(spark, data_dir), "trip_total", "trip_id")


def airport_total_range_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    f = stats.ecdf_at(_airport_totals(spark, data_dir), "trip_total",
                      {"f20": 20.0, "f30": 30.0, "f60": 60.0, "f80": 80.0})
    return f.select("n", F.col("f20").alias("below_20"), (1 - F.col("f80")).alias("above_80"),
                    (F.col("f60") - F.col("f30")).alias("between_30_60"))


def airport_total_mean_ci(spark: SparkSession, data_dir: str, z: float = 1.959964) -> DataFrame:
    return stats.mean_ci(_airport_totals(spark, data_dir), "trip_total", z)


def bootstrap_total_mean_ci(spark: SparkSession, data_dir: str, reps: int = 1000, seed: str = "7") -> DataFrame:
    return stats.bootstrap_mean_ci(_airport_totals(spark, data_dir), "trip_total", reps, seed)


def bootstrap_total_quantile_ci(spark: SparkSession, data_dir: str, reps: int = 1000,
                                seed: str = "7") -> DataFrame:
    return stats.bootstrap_quantile_ci(_airport_totals(spark, data_dir), "trip_total", (0.15, 0.85),
                                       reps, seed)


def airport_total_normal_qq(spark: SparkSession, data_dir: str) -> DataFrame:
    vals = _airport_totals(spark, data_dir).where(F.col("trip_total") > 0)
    raw = stats.normal_qq(vals, "trip_total", "trip_id").withColumn("scale", F.lit("raw"))
    logs = stats.normal_qq(vals.withColumn("trip_total", F.log10("trip_total")), "trip_total",
                           "trip_id").withColumn("scale", F.lit("log10"))
    cols = ["scale", "i", "trip_id", "theoretical", "value", "slope", "intercept", "r"]
    return raw.select(*cols).unionByName(logs.select(*cols))


def tipping_airport_ztest(spark: SparkSession, data_dir: str) -> DataFrame:
    trips = _valid(spark, data_dir, ["pu_zone", "tip"])
    return stats.two_proportion_z(trips, airport_tract(F.col("pu_zone")),
                                  F.coalesce(F.col("tip") > 0, F.lit(False)))


def tipping_pooled_ztest(spark: SparkSession, data_dir: str) -> DataFrame:
    trips = _valid(spark, data_dir, ["trips_pooled", "tip"])
    return stats.two_proportion_z(trips, F.coalesce(F.col("trips_pooled") > 1, F.lit(False)),
                                  F.coalesce(F.col("tip") > 0, F.lit(False)))


def _rain_z(spark: SparkSession, data_dir: str, measure: str, by: tuple | list = ()) -> DataFrame:
    hourly = demand.build_hourly_demand(spark, data_dir)
    wet = F.when(F.col("precip_flag") == "Wet", True).when(F.col("precip_flag") == "Dry", False)
    return stats.two_mean_z(hourly, wet, F.col(measure), by)


def rain_duration_ztest(spark: SparkSession, data_dir: str) -> DataFrame:
    return _rain_z(spark, data_dir, "mean_seconds")


def rain_distance_ztest(spark: SparkSession, data_dir: str) -> DataFrame:
    return _rain_z(spark, data_dir, "mean_miles")


def downtown_lunch_poisson_fit(spark: SparkSession, data_dir: str, zone: str = config.ANCHOR_TRACT,
                               kmax: int = 99) -> DataFrame:
    hourly = demand.build_hourly_demand(spark, data_dir)
    rows = hourly.where((F.col("zone") == zone) & (F.col("dow") < 5) & F.col("hour").isin(11, 12, 13))
    return stats.poisson_pmf_table(rows, "num_rides", kmax)


GAP_GRID = (0, 7900, 100)


def pickup_gap_exponential_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per tract: exponential scale = mean gap; fitted density beside the observed
    histogram on the grid 0, 100, ..., 7900 (bin width 100)."""
    lo, hi, step = GAP_GRID
    # Equal gaps are counted once, and both the mean and the histogram derive from these counts.
    gaps = cut_lineage(pickup_gaps(spark, data_dir).groupBy("zone", "gap_minutes").agg(F.count(F.lit(1)).alias("_gaps")))
    per_zone = (gaps.groupBy("zone").agg((F.sum(F.col("gap_minutes") * F.col("_gaps")) / F.sum("_gaps")).alias("scale"),
                                         F.sum("_gaps").alias("_n"))
                .where(F.col("scale") > 0))
    binned = (gaps.where((F.col("gap_minutes") >= lo) & (F.col("gap_minutes") < hi + step))
              .groupBy("zone", (F.floor(F.col("gap_minutes") / step) * step).cast("int").alias("x"))
              .agg(F.sum("_gaps").alias("_c")))
    grid = per_zone.withColumn("x", F.explode(F.sequence(F.lit(lo), F.lit(hi), F.lit(step))))
    return (grid.join(binned, ["zone", "x"], "left")
            .select("zone", "x", "scale", (F.exp(-F.col("x") / F.col("scale")) / F.col("scale")).alias("fitted"),
                    (F.coalesce("_c", F.lit(0)) / (F.col("_n") * F.lit(float(step)))).alias("observed")))


def pickup_gap_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gaussian kernel density of daytime gaps per tract, Scott bandwidth s n^(-1/5).

    Gaps are first collapsed to (tract, gap, count), so work is distinct gaps times
    grid points."""
    lo, hi, step = GAP_GRID
    gaps = pickup_gaps(spark, data_dir)
    per_zone = (gaps.groupBy("zone").agg(F.count(F.lit(1)).alias("n"),
                                         F.stddev_samp("gap_minutes").alias("s"))
                .where((F.col("n") >= 2) & (F.col("s") > 0))
                .withColumn("h", F.col("s") * F.pow(F.col("n").cast("double"), -0.2)))
    values = gaps.groupBy("zone", "gap_minutes").agg(F.count(F.lit(1)).alias("c"))
    pts = values.join(per_zone, "zone").withColumn(
        "x", F.explode(F.sequence(F.lit(lo), F.lit(hi), F.lit(step))))
    u = (F.col("x") - F.col("gap_minutes")) / F.col("h")
    phi = F.exp(-0.5 * u * u) / F.lit((2 * 3.141592653589793) ** 0.5)
    return (pts.groupBy("zone", "x").agg(
        F.first("h").alias("bandwidth"),
        (F.sum(F.col("c") * phi) / (F.first("n") * F.first("h"))).alias("density")))


def fare_trend_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    trips = _valid(spark, data_dir, ["fare", "trip_miles", "trip_seconds", "tip"]).withColumn(
        "minutes", F.col("trip_seconds") / 60.0)
    tipped = F.when(F.col("tip") > 0, F.col("tip"))
    return stats.trend_lines(trips, {
        "fare_miles": (F.col("fare"), F.col("trip_miles")),
        "fare_minutes": (F.col("fare"), F.col("minutes")),
        "tip_fare": (tipped, F.col("fare")),
        "tipratio_logminutes": (F.try_divide(tipped, F.col("fare")), F.when(F.col("minutes") > 0, F.log(F.col("minutes")))),
    })


def tract_total_intervals(spark: SparkSession, data_dir: str, reps: int = 200, seed: str = "7") -> DataFrame:
    """Per pickup tract, the mean trip total with its normal and bootstrap intervals, all tracts in one job.

    Where the two intervals part, the tract's totals are too few or too skewed for the normal one.
    """
    totals = (_valid(spark, data_dir, ["pu_zone", "trip_total"]).where(F.col("pu_zone").isNotNull())
              .select(F.col("pu_zone").alias("zone"), "trip_total"))
    totals = cut_lineage(totals)
    drawn = stats.bootstrap_mean_ci(totals, "trip_total", reps, seed, by=["zone"])
    return stats.mean_ci(totals, "trip_total", by=["zone"]).join(
        drawn.select("zone", F.col("lo").alias("boot_lo"), F.col("hi").alias("boot_hi")), "zone")


def tract_rain_distance_ztest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per pickup tract, whether trips are shorter or longer in wet hours than in dry ones."""
    return _rain_z(spark, data_dir, "mean_miles", by=["zone"])


def tract_effect_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every pickup tract, whether rain changes the duration and distance of trips, and whether pooled rides tip less often.

    With hundreds of tracts some differ by chance, so p values are also adjusted over the tracts of each test.
    """
    hourly = cut_lineage(demand.build_hourly_demand(spark, data_dir).select("zone", "precip_flag", "mean_seconds", "mean_miles"))
    wet = F.when(F.col("precip_flag") == "Wet", True).when(F.col("precip_flag") == "Dry", False)
    columns = ["zone", "test", "n1", "n0", "m1", "m0", "z", "p_two_sided"]
    trips = _valid(spark, data_dir, ["pu_zone", "trips_pooled", "tip"]).where("pu_zone IS NOT NULL").withColumnRenamed("pu_zone", "zone")
    tests = (stats.two_proportion_z(trips, F.coalesce(F.col("trips_pooled") > 1, F.lit(False)), F.coalesce(F.col("tip") > 0, F.lit(False)), ["zone"])
             .withColumnsRenamed({"p1": "m1", "p0": "m0"}).withColumn("test", F.lit("pooled_tip")).select(columns))
    for test, measure in (("rain_seconds", "mean_seconds"), ("rain_miles", "mean_miles")):
        tests = tests.unionByName(stats.two_mean_z(hourly, wet, F.col(measure), ["zone"]).withColumn("test", F.lit(test)).select(columns))
    return stats.adjust_p_values(tests.where("n1 > 0 AND n0 > 0"), "p_two_sided", "p_adjusted", ["test"])


def tract_income_demand_elasticity(spark: SparkSession, data_dir: str, z: float = 1.959964) -> DataFrame:
    """Cross-tract elasticity of ride demand with respect to median household income.

    Each pickup tract's rides per day is its valid-trip count over the number of
    days with any valid trip; its logarithm is regressed on the log of the tract's
    median income. The slope is the elasticity, reported with its standard error
    and a normal 95% interval. Tracts without a positive income are left out.
    Trips are reduced to (tract, day) counts map-side before anything else.
    """
    trips = _valid(spark, data_dir, ["pu_zone", "trip_start"])
    per_day = cut_lineage(trips.groupBy(F.col("pu_zone").alias("zone"), F.to_date("trip_start").alias("day"))
                          .agg(F.count(F.lit(1)).alias("c")))
    days = per_day.select("day").distinct().count()
    per_tract = per_day.where(F.col("zone").isNotNull()).groupBy("zone").agg(F.sum("c").alias("rides"))
    incomes = broadcast_if_small(dimensions.census_tracts(spark, data_dir)
                                 .where(F.col("median_income") > 0).select("zone", "median_income"))
    pts = per_tract.join(incomes, "zone").select(
        F.log(F.col("rides") / F.lit(max(days, 1))).alias("y"), F.log("median_income").alias("x"))
    line = stats.trend_lines(pts, {"log_rides_per_day_on_log_income": (F.col("y"), F.col("x"))})
    return line.select("n", F.col("slope").alias("elasticity"), "intercept", "r2",
                       F.col("se_slope").alias("se"),
                       (F.col("slope") - F.lit(z) * F.col("se_slope")).alias("lo"),
                       (F.col("slope") + F.lit(z) * F.col("se_slope")).alias("hi"))


def expected_total_by_tract(spark: SparkSession, data_dir: str) -> DataFrame:
    """What a pickup in each tract brings in: the mean trip total with its 95% interval, and the range of the middle 70%."""
    totals = (_valid(spark, data_dir, ["pu_zone", "trip_total"]).where("pu_zone IS NOT NULL AND trip_total IS NOT NULL")
              .select(F.col("pu_zone").alias("zone"), "trip_total"))
    totals = cut_lineage(totals)
    counts = totals.groupBy("zone", "trip_total").agg(F.count(F.lit(1)).alias("c"))
    middle = stats.weighted_quantiles(counts, "trip_total", "c", (0.15, 0.85), ["zone"])
    return stats.mean_ci(totals, "trip_total", by=["zone"]).join(middle, "zone").select(
        "zone", "n", "mean", "sd", "lo", "hi", F.col("quantiles")[0].alias("q15"), F.col("quantiles")[1].alias("q85"))


def fare_trend_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trend lines of fares and tips of unshared trips with their 95% band, at 100 points each: for the whole city
    (zone ``all``) and for every pickup tract."""
    trips = _valid(spark, data_dir, ["pu_zone", "fare", "trip_miles", "trip_seconds", "tip", "trips_pooled"]).where("trips_pooled = 1")
    trips = cut_lineage(trips.select(F.col("pu_zone").alias("zone"), "fare", "trip_miles", "tip", (F.col("trip_seconds") / 60.0).alias("minutes")))
    tipped = F.when(F.col("tip") > 0, F.col("tip"))
    fits = {
        "fare_miles": (F.col("fare"), F.col("trip_miles")),
        "fare_minutes": (F.col("fare"), F.col("minutes")),
        "tip_fare": (tipped, F.col("fare")),
        "tipratio_logminutes": (tipped / F.col("fare"), F.col("minutes")),
    }
    city = stats.trend_bands(trips, fits, log_x=["tipratio_logminutes"]).select(F.lit("all").alias("zone"), "*")
    return city.unionByName(stats.trend_bands(trips, fits, ["zone"], ["tipratio_logminutes"]))
