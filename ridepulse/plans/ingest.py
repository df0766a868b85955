"""Ingest jobs: cleaned trips with a quarantine, JSON page versions, and the merge of
corrected versions into the stored trips and their hourly demand."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ridepulse.functions.columns import floor_hour
from ridepulse.operators.broadcast import broadcast_if_small
from ridepulse.session import cut_lineage, table_path, write_table
from ridepulse.sources import pages, tables
from ridepulse.sources.schemas import CORRECTED_TRIPS as CORRECTED
from ridepulse.sources.trips import CLEAN_COLUMNS, invalid_reason, parse_trips
from ridepulse.versions import read_current, replace_partitions, replace_table

# Tasks that share the trips of a date when they are stored.
DATE_SLICES = 4
QUARANTINE_COLUMNS = ["trip_id", "trip_start_text", "fare", "trip_miles", "reason"]
MERGE_FIELDS = ["trip_start", "trip_end", "trip_seconds", "trip_miles", "pu_zone", "do_zone", "pu_area",
                "do_area", "fare", "tip", "extra_charges", "trip_total", "shared_authorized",
                "trips_pooled", "pu_lat", "pu_lon", "do_lat", "do_lon"]


def clean_and_quarantine(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(valid distinct trips, invalid records with a reason)."""
    parsed = parse_trips(raw).withColumn("reason", invalid_reason())
    valid = parsed.where(F.col("reason").isNull()).select(*CLEAN_COLUMNS).distinct()
    bad = parsed.where(F.col("reason").isNotNull()).select(*QUARANTINE_COLUMNS)
    return valid, bad


def ingest_trip_records(spark: SparkSession, data_dir: str, name: str = "trips_clean") -> DataFrame:
    """Write the cleaned trips table (partitioned by start_date) and its quarantine.

    Both are fully rewritten, so a rerun on the same input leaves the same rows.
    """
    valid, bad = clean_and_quarantine(tables.load(spark, data_dir, "trip_records"))
    write_table(bad, f"{name}_quarantine")
    return write_table(valid, name, partition_by=["start_date"]).select(*CLEAN_COLUMNS)


def ingest_trip_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per trip object of every page; unparsable pages and objects without a
    trip_id are written to the rejects table."""
    raw = tables.load(spark, data_dir, "trip_pages")
    write_table(pages.page_rejects(raw), "trip_page_rejects")
    return pages.trip_versions(raw)


def latest_versions(objs: DataFrame) -> DataFrame:
    """Per trip_id the object with the latest fetch (ties: higher page_id, later position)."""
    w = Window.partitionBy("trip_id").orderBy(F.desc("fetched_at"), F.desc("page_id"), F.desc("pos"))
    return objs.where(F.col("trip_id").isNotNull()).withColumn("_rn", F.row_number().over(w)) \
        .where("_rn = 1").drop("_rn")


def version_as_trip(latest: DataFrame) -> DataFrame:
    """Page objects in cleaned-trip form, keeping only valid versions."""
    v = latest.select(
        "trip_id", *[F.col(c) for c in ("trip_start", "trip_end", "trip_seconds", "trip_miles")],
        F.col("pu_tract").alias("pu_zone"), F.col("do_tract").alias("do_zone"),
        *[F.col(c) for c in ("pu_area", "do_area", "fare", "tip", "extra_charges", "trip_total",
                             "shared_authorized", "trips_pooled", "pu_lat", "pu_lon", "do_lat", "do_lon")],
        F.col("fetched_at").alias("version_fetched_at"))
    return v.where(invalid_reason().isNull())


def apply_versions(base: DataFrame, versions: DataFrame) -> DataFrame:
    """Upsert valid latest versions into base trips by trip_id: a version replaces every
    field of its trip, or is inserted when the trip is new. Invalid versions are dropped
    before this step, so they remove nothing."""
    b = base.select("trip_id", *MERGE_FIELDS,
                    (F.col("version_fetched_at") if "version_fetched_at" in base.columns
                     else F.lit(None).cast("timestamp_ntz")).alias("version_fetched_at"))
    v = versions.select("trip_id", *[F.col(c).alias(f"_v_{c}") for c in MERGE_FIELDS + ["version_fetched_at"]],
                        F.lit(True).alias("_has_v"))
    j = b.join(v, "trip_id", "full")
    has_v = F.coalesce(F.col("_has_v"), F.lit(False))
    out = j.select("trip_id", *[F.when(has_v, F.col(f"_v_{c}")).otherwise(F.col(c)).alias(c)
                                for c in MERGE_FIELDS + ["version_fetched_at"]])
    return out.withColumn("start_date", F.to_date("trip_start"))


def trips_to_correct(current: DataFrame, versions: DataFrame) -> DataFrame:
    """The stored trips that have a version, as they are before it. Written once: few trips do, but all must be read to find them."""
    return cut_lineage(current.join(broadcast_if_small(versions.select("trip_id")), "trip_id", "left_semi").select(CORRECTED.names))


def with_corrections(current: DataFrame, versions: DataFrame, outdated: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """The trips of all dates that ``versions`` touch, with the versions applied and by date, and these dates.

    A trip that a version moves to another date touches both. Few trips are corrected, so only these are joined and
    brought to their date; the others stay where they are. ``outdated`` are the ``trips_to_correct``, if they are known already.
    """
    outdated = trips_to_correct(current, versions) if outdated is None else outdated
    dates = cut_lineage(outdated.select("start_date").union(versions.select(F.to_date("trip_start"))).distinct())  # a row per date
    changed = cut_lineage(apply_versions(outdated, versions).select(CORRECTED.names))
    others = (current.join(F.broadcast(dates), "start_date", "left_semi")
              .join(broadcast_if_small(outdated.select("trip_id")), "trip_id", "left_anti"))
    return changed.hint("rebalance", "start_date").unionByName(others.select(CORRECTED.names)), dates


def read_corrected(spark: SparkSession, table: str) -> DataFrame:
    """The stored trips with the version that each was last corrected to."""
    return read_current(spark, table, "start_date", CORRECTED)


def store_trips(raw: DataFrame, table: str) -> None:
    """Store the valid trips of raw records, none of them corrected, as the table's whole content."""
    # Equal records have the same date and id, so one shuffle serves to find them and to bring a date's trips together.
    records = (parse_trips(raw).where(invalid_reason().isNull()).select(*CLEAN_COLUMNS)
               .withColumn("_slice", F.pmod(F.xxhash64("trip_id"), F.lit(DATE_SLICES))).repartition("start_date", "_slice"))
    trips = records.distinct().withColumn("version_fetched_at", F.lit(None).cast("timestamp_ntz"))
    replace_table(trips.select(CORRECTED.names), table, "start_date", placed=True)


def page_versions(raw_pages: DataFrame) -> DataFrame:
    """The latest version of each trip on the pages, where it is valid. Written once, as merging reads it several times."""
    return cut_lineage(version_as_trip(latest_versions(pages.page_objects(raw_pages))))


def merge_pages_into(spark: SparkSession, table: str, versions: DataFrame) -> DataFrame:
    """Merge latest valid versions into the stored trips and return these.

    Only dates that change are written, and all of them take effect at once: a merge that is stopped
    leaves the table as it was, and one that is repeated changes nothing.
    """
    merged, dates = with_corrections(read_corrected(spark, table), versions)
    replace_partitions(merged, table, "start_date", dates, placed=True)
    return read_corrected(spark, table)


def merge_trip_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the trip records, then merge the latest page version of each trip into them."""
    table = table_path(spark, "trips_corrected")
    store_trips(tables.load(spark, data_dir, "trip_records"), table)
    merged = merge_pages_into(spark, table, page_versions(tables.load(spark, data_dir, "trip_pages")))
    return merged.select("trip_id", "trip_start", "fare", "tip", "extra_charges", "trip_total", "trip_miles",
                         "trip_seconds", "pu_zone", "do_zone", "version_fetched_at")


# --- hourly demand that follows corrections -----------------------------------

CELL = ["zone", "hour_start"]
SUMS = {"fare": "fare", "tip": "tip", "trip_total": "total"}  # trip column -> name in the hourly table
HOURLY = "zone string, hour_start timestamp_ntz, rides bigint, fare double, tip double, total double, day date"


def in_cells(trips: DataFrame) -> DataFrame:
    """Trips with their cell: pickup tract and hour of start. Those without a tract have none."""
    return trips.where("pu_zone IS NOT NULL").withColumns({"zone": F.col("pu_zone"), "hour_start": floor_hour(F.col("trip_start"))})


def cell_sums(trips: DataFrame, *by: str) -> DataFrame:
    """Rides and summed money per cell, and per value of the columns ``by``."""
    return in_cells(trips).groupBy(*CELL, *by).agg(
        F.count(F.lit(1)).alias("rides"), *[F.coalesce(F.sum(c), F.lit(0.0)).alias(name) for c, name in SUMS.items()])


def changed_cells(outdated: DataFrame, versions: DataFrame) -> DataFrame:
    """The cells, before or after, of trips that a version adds or changes in cell or money. ``outdated`` are the ``trips_to_correct``."""
    compared = [*CELL, *SUMS]
    images = lambda trips: trips.withColumns({"zone": F.col("pu_zone"), "hour_start": floor_hour(F.col("trip_start"))})
    before = images(outdated).select("trip_id", F.struct(*compared).alias("before"))
    both = images(versions).select("trip_id", F.struct(*compared).alias("after")).join(before, "trip_id", "left")
    return (both.where(~F.col("before").eqNullSafe(F.col("after")))
            .select(F.explode(F.array(*[F.struct(*[F.col(f"{image}.{c}") for c in CELL]) for image in ("before", "after")])).alias("cell"))
            .select("cell.*").where("zone IS NOT NULL").distinct())


def restated_cells(cells: DataFrame, merged: DataFrame, outdated: DataFrame, versions: DataFrame) -> DataFrame:
    """The figures of ``cells`` before and after the ``versions``, from the ``merged`` trips and those ``outdated`` by them.

    Trips without a version count on both sides, so they are read once.
    """
    inside = lambda trips: in_cells(trips).join(cells, CELL, "left_semi").select("trip_id", "pu_zone", "trip_start", *SUMS)
    after = inside(merged).join(versions.select("trip_id", F.lit("after").alias("side")), "trip_id", "left").fillna("both", "side")
    sums = cell_sums(after.unionByName(inside(outdated).withColumn("side", F.lit("before"))), "side")
    return sums.groupBy(*CELL).agg(*[F.sum(F.when(F.col("side") != other, F.col(c))).alias(f"{c}_{when}") for c in ("rides", *SUMS.values())
                                     for when, other in (("before", "after"), ("after", "before"))]).fillna(0)


def restate_hours(spark: SparkSession, trips_table: str, hourly_table: str, versions: DataFrame) -> DataFrame:
    """Merge latest valid versions into the stored trips and the stored hourly table; returns the cells that they
    touch, with the figures before and after.

    Only the trips of touched dates are read again, and only these dates are written. The hours are
    stored before the trips: after a stop in between, a repeated call finds the same cells and ends the work.
    """
    current = read_corrected(spark, trips_table)
    outdated = trips_to_correct(current, versions)
    cells = broadcast_if_small(changed_cells(outdated, versions))
    merged, dates = with_corrections(current, versions, outdated)
    restated = cut_lineage(restated_cells(cells, merged, outdated, versions))
    after = restated.where("rides_after > 0").select(
        *CELL, *[F.col(f"{c}_after").alias(c) for c in ("rides", *SUMS.values())], F.to_date("hour_start").alias("day"))
    days = restated.select(F.to_date("hour_start").alias("day")).distinct()
    others = (read_current(spark, hourly_table, "day", HOURLY).join(broadcast_if_small(days), "day", "left_semi")
              .join(cells, CELL, "left_anti"))
    replace_partitions(others.unionByName(after), hourly_table, "day", days)
    replace_partitions(merged, trips_table, "start_date", dates, placed=True)
    return restated


def restate_hourly_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store trips and their hourly demand, then restate the hours that the corrections on the pages touch."""
    trips, hourly = table_path(spark, "trips_restated"), table_path(spark, "hourly_restated")
    store_trips(tables.load(spark, data_dir, "trip_records"), trips)
    replace_table(cell_sums(read_corrected(spark, trips)).withColumn("day", F.to_date("hour_start")), hourly, "day")
    return restate_hours(spark, trips, hourly, page_versions(tables.load(spark, data_dir, "trip_pages")))


# --- every version of a trip --------------------------------------------------

VERSIONED = ["trip_start", "pu_zone", "do_zone", "trip_seconds", "trip_miles", "fare", "tip", "extra_charges", "trip_total"]
HISTORY = ("trip_id string, version int, valid_from timestamp_ntz, valid_to timestamp_ntz, trip_start timestamp_ntz, pu_zone string, "
           "do_zone string, trip_seconds double, trip_miles double, fare double, tip double, extra_charges double, trip_total double")


def version_history(trips: DataFrame, objects: DataFrame) -> DataFrame:
    """Every version of each trip with the period in which it was current.

    ``trips`` are the trips as first recorded, current from the outset (``valid_from`` is null), ``objects`` those of the pages.
    Of a trip's valid objects with the same fetch time the last one counts, and a version that changes none of the
    ``VERSIONED`` columns is left out. The last version's ``valid_to`` is null.
    """
    values = F.struct(*VERSIONED)
    recorded = trips.select("trip_id", F.lit(None).cast("timestamp_ntz").alias("valid_from"), values.alias("values"))
    zoned = objects.where(F.col("trip_id").isNotNull() & invalid_reason().isNull()).withColumnsRenamed({"pu_tract": "pu_zone", "do_tract": "do_zone"})
    fetched = (zoned.groupBy("trip_id", F.col("fetched_at").alias("valid_from"))
               .agg(F.max_by(values, F.struct("page_id", "pos")).alias("values")))
    in_time = Window.partitionBy("trip_id").orderBy("valid_from")  # null, the record itself, comes first
    changes = (recorded.unionByName(fetched).withColumn("_before", F.lag("values").over(in_time))
               .where(~F.col("values").eqNullSafe(F.col("_before"))))
    return changes.select("trip_id", F.row_number().over(in_time).alias("version"), "valid_from",
                          F.lead("valid_from").over(in_time).alias("valid_to"), "values.*")


def trip_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the history of all trips, by date of start, and return it. Readers see the new table once it is complete."""
    trips = clean_and_quarantine(tables.load(spark, data_dir, "trip_records"))[0]
    history = version_history(trips, pages.page_objects(tables.load(spark, data_dir, "trip_pages")))
    table = table_path(spark, "trip_history")
    replace_table(history.withColumn("start_date", F.to_date("trip_start")), table, "start_date")
    return read_current(spark, table, "start_date", HISTORY)
