"""Grouped aggregates. Each is one ``groupBy().agg()`` so partial aggregation runs
map-side and only per-key partial sums cross the shuffle, which absorbs hot
keys such as the downtown and airport tracts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridepulse.functions.columns import weekday

# Trip measure -> name of its hourly mean.
HOURLY_MEANS = {
    "fare": "mean_fare",
    "tip": "mean_tip",
    "extra_charges": "mean_extra",
    "trip_total": "mean_total",
    "trip_miles": "mean_miles",
    "trip_seconds": "mean_seconds",
}


def hourly_rollup(trips: DataFrame, zone: str, hour: Column,
                  measures: Sequence[str] = tuple(HOURLY_MEANS)) -> DataFrame:
    """Per (zone, hour_start): ride count and null-skipping means of trip measures."""
    return (trips.where(F.col(zone).isNotNull())
            .groupBy(F.col(zone).alias("zone"), hour.alias("hour_start"))
            .agg(F.count(F.lit(1)).alias("num_rides"),
                 *[F.avg(m).alias(HOURLY_MEANS[m]) for m in measures]))


def hourly_sums(trips: DataFrame, by: dict[str, Column], measures: Sequence[str]) -> DataFrame:
    """Per group: ``num_rides``, and the sum and number of each measure's values, from which ``hourly_means`` are made."""
    return (trips.groupBy(*[c.alias(name) for name, c in by.items()])
            .agg(F.count(F.lit(1)).alias("num_rides"),
                 *[f(m).alias(f"{name}_{m}") for m in measures for name, f in (("sum", F.sum), ("n", F.count))]))


def hourly_means(sums: DataFrame, by: Sequence[str], measures: Sequence[str]) -> DataFrame:
    """As ``hourly_rollup``, from ``hourly_sums`` over finer groups."""
    return sums.groupBy(*by).agg(
        F.sum("num_rides").alias("num_rides"),
        *[F.try_divide(F.sum(f"sum_{m}"), F.sum(f"n_{m}")).alias(HOURLY_MEANS[m]) for m in measures])


def calendar_fields(df: DataFrame, ts: str) -> DataFrame:
    """Add year, month, dow (Monday 0) and hour of ``ts``."""
    c = F.col(ts)
    return df.withColumns({"year": F.year(c), "month": F.month(c), "dow": weekday(c), "hour": F.hour(c)})


def ride_counts(trips: DataFrame, by: Column, name: str = "zone") -> DataFrame:
    return (trips.where(by.isNotNull()).groupBy(by.alias(name))
            .agg(F.count(F.lit(1)).alias("num_rides")))


def rate_by_group(df: DataFrame, group: list[Column], flag: Column) -> DataFrame:
    """Successes, trials and their share per group."""
    return (df.groupBy(*group)
            .agg(F.count_if(flag).alias("tipped"), F.count(F.lit(1)).alias("trips"))
            .withColumn("rate", F.try_divide(F.col("tipped").cast("double"), F.col("trips"))))


def week_heatmap(df: DataFrame, zone: str, dow: str, hour: str, value: str) -> DataFrame:
    """Weekday-by-hour sums per zone: 7 rows of 24 hour columns for every zone, gaps 0.

    Sums per hour are gathered to at most 24 a row, which then become columns; the 7 weekdays of
    every zone come from exploding a literal 0..6 array over the distinct zones.
    """
    cells = df.groupBy(zone, dow, hour).agg(F.sum(value).alias("_sum"))
    hours = F.map_from_entries(F.collect_list(F.struct(hour, "_sum")))
    sums = cells.groupBy(zone, dow).agg(hours.alias("_hours"))
    zones = df.select(zone).distinct().withColumn(dow, F.explode(F.sequence(F.lit(0), F.lit(6))))
    names = F.element_at(F.array(*[F.lit(n) for n in (
        "Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday")]),
        F.col(dow) + 1)
    grid = zones.join(sums, [zone, dow], "left")
    return grid.select(zone, F.col(dow).cast("int").alias(dow), names.alias("day_name"),
                       *[F.coalesce(F.try_element_at("_hours", F.lit(h)), F.lit(0)).cast("bigint").alias(f"h{h:02d}")
                         for h in range(24)])
