"""The four streaming jobs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ridepulse.functions.columns import (floor_hour, parse_local_time, plain_number, precip_flag,
                                         present_text)
from ridepulse.operators.broadcast import broadcast_if_small
from ridepulse.operators.ordering import carry_forward
from ridepulse.plans import ingest
from ridepulse.session import cut_lineage
from ridepulse.sources import pages, schemas, tables
from ridepulse.sources.trips import CLEAN_COLUMNS, invalid_reason, parse_trips
from ridepulse.streaming.state import (earlier_batches, file_source, gathered, overwrite_partitions, read_like, read_or_none,
                                       rewrite_partitions, stream_root, values_of_batch)


def _run(stream: DataFrame, handler, checkpoint: str) -> None:
    q = (stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
         .trigger(availableNow=True).start())
    q.awaitTermination()


# --- trip ingest --------------------------------------------------------------

def distinct_records(raw: DataFrame) -> DataFrame:
    """Valid and invalid records, each once. An invalid one has only what the quarantine keeps of it.

    ``start_date`` and the reason why a record is invalid follow from these columns, so they aren't kept.
    """
    parsed, valid = parse_trips(raw), invalid_reason().isNull()
    judged_by = ["trip_id", "trip_start", "fare", "trip_miles"]
    others = [c for c in CLEAN_COLUMNS if c not in [*judged_by, "start_date"]]
    return parsed.select(*judged_by, F.when(~valid, F.col("trip_start_text")).alias("trip_start_text"),
                         *[F.when(valid, F.col(c)).alias(c) for c in others]).distinct()


def new_trips_of_batch(batch: DataFrame, batch_id: int, clean_path: str, quarantine_path: str) -> DataFrame:
    """Validate one batch, quarantine its invalid rows and append trips not seen in any
    earlier batch to the cleaned table (partitions keyed by start_date and batch_id).

    Only the start dates present in the batch are read back for the duplicate check:
    repeated deliveries are identical, so a repeat always shares its start date.
    """
    spark = batch.sparkSession
    records = distinct_records(batch).persist()  # both tables are written from one pass over the batch
    bad = (records.withColumn("reason", invalid_reason()).where(F.col("reason").isNotNull())
           .select(*ingest.QUARANTINE_COLUMNS).withColumn("batch_id", F.lit(batch_id)))
    seen_bad = earlier_batches(read_or_none(spark, quarantine_path), batch_id)
    if seen_bad is not None:
        bad = bad.join(seen_bad.select("trip_id", "reason").distinct(), ["trip_id", "reason"], "left_anti")
    overwrite_partitions(gathered(bad, ["batch_id"]), quarantine_path, ["batch_id"])

    new = (records.where(invalid_reason().isNull())
           .withColumn("start_date", F.to_date("trip_start")).select(*CLEAN_COLUMNS))
    seen = earlier_batches(read_or_none(spark, clean_path), batch_id)
    if seen is not None:
        dates = [r[0] for r in new.select("start_date").distinct().collect()]
        keys = seen.where(F.col("start_date").isin(dates)).select("trip_id", "start_date")
        new = new.join(keys, ["trip_id", "start_date"], "left_anti")
    new = new.withColumn("batch_id", F.lit(batch_id))
    overwrite_partitions(gathered(new, ["start_date", "batch_id"]), clean_path, ["start_date", "batch_id"])
    records.unpersist()
    return read_like(new, clean_path).where(F.col("batch_id") == batch_id)


def run_trip_ingest(spark: SparkSession, source: str, root: str, max_files: int | None = None) -> str:
    clean, quarantine = f"{root}/trips", f"{root}/quarantine"
    reader = spark.readStream.schema(schemas.TRIP_RECORDS)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    _run(reader.parquet(source), lambda df, bid: new_trips_of_batch(df, bid, clean, quarantine),
         f"{root}/_checkpoint")
    return clean


def streaming_trip_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream trip records into the cleaned trips table, exactly once per trip_id."""
    source = file_source(data_dir, "trip_records")
    clean = run_trip_ingest(spark, source, stream_root(spark, "trip_ingest", source))
    columns = ["trip_id", "trip_start", "start_date", "pu_zone", "do_zone", "fare", "tip", "trip_total", "trip_miles", "trip_seconds"]
    found = read_or_none(spark, clean)
    if found is None:  # no valid trip has come yet
        found, _ = ingest.clean_and_quarantine(spark.createDataFrame([], schemas.TRIP_RECORDS))
    return found.select(*columns)


# --- hourly demand --------------------------------------------------------------

def _hourly_batch(batch: DataFrame, batch_id: int, root: str) -> None:
    spark = batch.sparkSession
    new = new_trips_of_batch(batch, batch_id, f"{root}/trips", f"{root}/quarantine")
    delta = (new.where(F.col("pu_zone").isNotNull())
             .groupBy(F.col("pu_zone").alias("zone"), floor_hour(F.col("trip_start")).alias("hour_start"))
             .agg(F.count(F.lit(1)).alias("num_rides"), F.sum("fare").alias("fare_sum"),
                  F.count("fare").alias("fare_n"))
             .withColumn("day", F.to_date("hour_start")).withColumn("batch_id", F.lit(batch_id)))
    deltas_path = f"{root}/deltas"
    overwrite_partitions(gathered(delta, ["day", "batch_id"]), deltas_path, ["day", "batch_id"])
    days = values_of_batch(spark, deltas_path, "day", batch_id)
    if not days:
        return
    # Recompute the changed days from every batch's deltas and upsert those partitions.
    changed = (read_like(delta, deltas_path).where(F.col("day").isin(days) & (F.col("batch_id") <= batch_id))
               .groupBy("day", "zone", "hour_start")
               .agg(F.sum("num_rides").alias("num_rides"), F.sum("fare_sum").alias("fare_sum"),
                    F.sum("fare_n").alias("fare_n")))
    rewrite_partitions(changed, f"{root}/hourly", ["day"])


def streaming_hourly_demand(spark: SparkSession, data_dir: str, max_files: int | None = None) -> DataFrame:
    """Ride counts and mean fare per pickup tract and hour, maintained from the trip stream.

    Late rows update their hour; a repeated trip_id counts once."""
    source = file_source(data_dir, "trip_records")
    root = stream_root(spark, "hourly_demand", source)
    reader = spark.readStream.schema(schemas.TRIP_RECORDS)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    _run(reader.parquet(source), lambda df, bid: _hourly_batch(df, bid, root), f"{root}/_checkpoint")
    return hourly_view(spark, root)


def hourly_view(spark: SparkSession, root: str) -> DataFrame:
    h = read_or_none(spark, f"{root}/hourly")
    if h is None:
        return spark.createDataFrame([], "zone string, hour_start timestamp_ntz, num_rides bigint, mean_fare double")
    return h.select("zone", "hour_start", F.col("num_rides").cast("bigint"),
                    F.try_divide(F.col("fare_sum"), F.col("fare_n").cast("double")).alias("mean_fare"))


# --- page upserts ---------------------------------------------------------------

def _bucket(buckets: int) -> Column:
    return F.pmod(F.xxhash64("trip_id"), F.lit(buckets)).cast("int").alias("bucket")


def as_served(base: DataFrame) -> DataFrame:
    """Base trips as they are served while no version replaces them."""
    return base.select("trip_id", *ingest.MERGE_FIELDS, F.lit(None).cast("timestamp_ntz").alias("version_fetched_at"),
                       F.to_date("trip_start").alias("start_date"), "bucket")


def _pages_batch(batch: DataFrame, batch_id: int, root: str, buckets: int) -> None:
    """Log the batch's trip versions, then write anew the buckets of served trips that they touch.

    A served bucket always comes from the base trips and the log, never from its own earlier
    content. So a batch that was stopped while writing loses nothing: it is applied again.
    """
    objs = pages.page_objects(batch).where(F.col("trip_id").isNotNull()).select("*", _bucket(buckets), F.lit(batch_id).alias("batch_id"))
    log_path = f"{root}/versions"
    overwrite_partitions(gathered(objs, ["bucket", "batch_id"]), log_path, ["bucket", "batch_id"])
    log = read_like(objs, log_path)
    touched = [r[0] for r in log.where(F.col("batch_id") == batch_id).select("bucket").distinct().collect()]
    if not touched:
        return
    own = F.col("bucket").isin(touched)
    latest = cut_lineage(ingest.version_as_trip(ingest.latest_versions(log.where(own & (F.col("batch_id") <= batch_id)))))
    base = batch.sparkSession.read.parquet(f"{root}/base").where(own)
    # Few trips have a version: only these are joined and shuffled, the others stay in their bucket.
    ids = broadcast_if_small(latest.select("trip_id"))
    changed = ingest.apply_versions(base.join(ids, "trip_id", "left_semi"), latest).select("*", _bucket(buckets))
    kept = as_served(base.join(ids, "trip_id", "left_anti"))
    overwrite_partitions(gathered(changed, ["bucket"]).unionByName(kept), f"{root}/trips", ["bucket"])


def _start_serving(spark: SparkSession, data_dir: str, root: str, buckets: int) -> None:
    """Write the base trips and, from them, the first served ones. The table ``ready`` is written last, so
    a start that was cut short begins again."""
    if read_or_none(spark, f"{root}/ready") is not None:
        return
    valid, _ = ingest.clean_and_quarantine(tables.load(spark, data_dir, "trip_records"))
    overwrite_partitions(gathered(valid.select("*", _bucket(buckets)), ["bucket"]), f"{root}/base", ["bucket"])
    overwrite_partitions(as_served(spark.read.parquet(f"{root}/base")), f"{root}/trips", ["bucket"])
    spark.range(1).write.mode("overwrite").parquet(f"{root}/ready")


def streaming_page_upserts(spark: SparkSession, data_dir: str, max_files: int | None = None,
                           buckets: int = 64) -> DataFrame:
    """Apply JSON trip pages as they arrive to the cleaned trips table; per trip the latest
    fetch wins whatever the arrival order, and replayed pages change nothing.

    Trips are kept in ``buckets`` by a hash of their id; a batch reads and writes only those it touches.
    """
    source = file_source(data_dir, "trip_pages")
    root = stream_root(spark, f"page_upserts_{buckets}", source)
    _start_serving(spark, data_dir, root, buckets)
    reader = spark.readStream.schema(schemas.TRIP_PAGES)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    _run(reader.parquet(source), lambda df, bid: _pages_batch(df, bid, root, buckets), f"{root}/_checkpoint")
    return read_or_none(spark, f"{root}/trips").select(
        "trip_id", "trip_start", "fare", "tip", "trip_total", "version_fetched_at")


# --- weather cleaning -------------------------------------------------------------

def _weather_batch(batch: DataFrame, batch_id: int, root: str) -> None:
    spark = batch.sparkSession
    state_path, out_path = f"{root}/state", f"{root}/clean"
    state = earlier_batches(read_or_none(spark, state_path), batch_id)
    carried = None
    if state is not None:
        last = state.orderBy(F.desc("batch_id")).select("last_temp").first()
        carried = None if last is None else last["last_temp"]
    rows = batch.where(present_text(F.col("hourly_dry_bulb_temp"))).select(
        "line_no", parse_local_time(F.col("report_time")).alias("observed_at"),
        plain_number(F.col("hourly_dry_bulb_temp")).alias("temp_parsed"),
        F.coalesce(plain_number(F.col("hourly_wind_speed")), F.lit(0.0)).alias("wind"),
        F.coalesce(plain_number(F.col("hourly_precip")), F.lit(0.0)).alias("precip"))
    # Carried forward month by month inside the batch; rows before the batch's first
    # valid reading take the value carried over from earlier batches.
    rows = carry_forward(rows, "temp_parsed", ["observed_at", "line_no"],
                         F.trunc(F.col("observed_at"), "month"), "_filled")
    out = rows.select(
        "line_no", "observed_at",
        F.coalesce(F.col("_filled"), F.lit(carried).cast("double")).alias("temp"),
        "wind", "precip", precip_flag(F.col("precip")).alias("precip_flag")).withColumn("batch_id", F.lit(batch_id))
    overwrite_partitions(gathered(out, ["batch_id"]), out_path, ["batch_id"])
    written = read_like(out, out_path).where(F.col("batch_id") == batch_id)
    last = written.orderBy(F.desc("observed_at"), F.desc("line_no")).select("temp").first()
    new_state = last["temp"] if last is not None and last["temp"] is not None else carried
    spark.createDataFrame([(batch_id, new_state)], "batch_id long, last_temp double") \
        .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(state_path)


def streaming_weather_clean(spark: SparkSession, data_dir: str, max_files: int | None = None) -> DataFrame:
    """Clean station reports as they arrive, carrying the last valid temperature across
    batches (and restarts) through a small state table."""
    source = file_source(data_dir, "weather_reports")
    root = stream_root(spark, "weather_clean", source)
    reader = spark.readStream.schema(schemas.WEATHER_REPORTS)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    _run(reader.parquet(source), lambda df, bid: _weather_batch(df, bid, root), f"{root}/_checkpoint")
    out = read_or_none(spark, f"{root}/clean")
    if out is None:
        return spark.createDataFrame([], "line_no bigint, observed_at timestamp_ntz, temp double, wind double, "
                                         "precip double, precip_flag string")
    return out.select("line_no", "observed_at", "temp", "wind", "precip", "precip_flag")
