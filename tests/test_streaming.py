"""Streaming jobs equal their batch counterparts after several batches and a restart."""

from __future__ import annotations

import os
import shutil
import tempfile

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from ridepulse.plans import demand, ingest
from ridepulse.sources import schemas, tables
from ridepulse.streaming import jobs, state
from tests.helpers import assert_same_rows


def _split_into(src: str, dst_dir: str, name: str, parts: int, start: int, stop: int) -> None:
    """Write slices start..stop-1 of ``parts`` equal row slices of ``src`` as files."""
    t = pq.read_table(src)
    step = -(-t.num_rows // parts)
    os.makedirs(dst_dir, exist_ok=True)
    for i in range(start, stop):
        pq.write_table(t.slice(i * step, step), os.path.join(dst_dir, f"{name}-{i:03d}.parquet"))


def test_trip_ingest_stream_survives_restart(spark, sf0001):
    src_dir = tempfile.mkdtemp(prefix="stream-src-")
    root = tempfile.mkdtemp(prefix="stream-root-")
    src = tables.table_location(sf0001, "trip_records")
    # Deliver the table in three files, stop, then deliver the rest and restart.
    _split_into(src, src_dir, "trips", 6, 0, 3)
    jobs.run_trip_ingest(spark, f"{src_dir}/*.parquet", root, max_files=1)
    _split_into(src, src_dir, "trips", 6, 3, 6)
    # A file delivered again later changes nothing.
    shutil.copy(os.path.join(src_dir, "trips-001.parquet"), os.path.join(src_dir, "trips-again.parquet"))
    clean = jobs.run_trip_ingest(spark, f"{src_dir}/*.parquet", root, max_files=2)
    got = spark.read.parquet(clean).select("trip_id", "fare", "pu_zone", "start_date").toPandas()
    want = ingest.clean_and_quarantine(tables.load(spark, sf0001, "trip_records"))[0] \
        .select("trip_id", "fare", "pu_zone", "start_date").toPandas()
    assert got["trip_id"].is_unique
    assert_same_rows(got, want, ["trip_id", "fare", "pu_zone", "start_date"])


def test_hourly_stream_equals_batch(spark, sf0001, monkeypatch):
    src_dir = tempfile.mkdtemp(prefix="stream-src-")
    src = tables.table_location(sf0001, "trip_records")
    _split_into(src, src_dir, "trip_records", 4, 0, 4)
    # The job names its source by folder; point it at the split copy.
    monkeypatch.setattr(jobs, "file_source", lambda d, n: f"{src_dir}/*.parquet")
    got = jobs.streaming_hourly_demand(spark, src_dir, max_files=1).toPandas()
    trips = demand.load_valid_trips(spark, sf0001, ["pu_zone", "trip_start", "fare"])
    want = (trips.where(F.col("pu_zone").isNotNull())
            .groupBy(F.col("pu_zone").alias("zone"), F.date_trunc("HOUR", "trip_start").cast("timestamp_ntz")
                     .alias("hour_start"))
            .agg(F.count(F.lit(1)).alias("num_rides"), F.avg("fare").alias("mean_fare"))).toPandas()
    assert_same_rows(got, want, ["zone", "hour_start", "num_rides", "mean_fare"])


def test_weather_stream_carries_temperature_across_batches(spark, sf0001, monkeypatch):
    src_dir = tempfile.mkdtemp(prefix="stream-src-")
    src = tables.table_location(sf0001, "weather_reports")
    _split_into(src, src_dir, "weather", 5, 0, 5)
    monkeypatch.setattr(jobs, "file_source", lambda d, n: f"{src_dir}/weather-*.parquet")
    got = jobs.streaming_weather_clean(spark, src_dir, max_files=1).toPandas()
    want = demand.weather_reports_clean(spark, sf0001).toPandas()
    assert_same_rows(got, want, list(want.columns))


def test_page_upserts_stream_equals_merge(spark, sf001, monkeypatch):
    src_dir = tempfile.mkdtemp(prefix="stream-src-")
    src = tables.table_location(sf001, "trip_pages")
    t = pq.read_table(src)
    os.makedirs(src_dir, exist_ok=True)
    # Newest page first: an older version arriving later must not win.
    for i in reversed(range(t.num_rows)):
        pq.write_table(t.slice(i, 1), os.path.join(src_dir, f"page-{t.num_rows - i:03d}.parquet"))
    monkeypatch.setattr(jobs, "file_source", lambda d, n: f"{src_dir}/page-*.parquet")
    got = jobs.streaming_page_upserts(spark, sf001, max_files=1).toPandas()
    want = ingest.merge_trip_corrections(spark, sf001).toPandas()
    cols = ["trip_id", "trip_start", "fare", "tip", "trip_total", "version_fetched_at"]
    assert_same_rows(got, want, cols)


def test_page_upserts_recover_from_a_stop_while_writing(spark, sf0001, monkeypatch):
    src_dir = tempfile.mkdtemp(prefix="stream-src-")
    table = pq.read_table(tables.table_location(sf0001, "trip_pages"))
    for i in range(3):
        step = -(-table.num_rows // 3)
        pq.write_table(table.slice(i * step, step), os.path.join(src_dir, f"page-{i}.parquet"))
    monkeypatch.setattr(jobs, "file_source", lambda d, n: f"{src_dir}/page-*.parquet")
    write, served = jobs.overwrite_partitions, []

    def stopped(df, path, by):
        if path.endswith("/trips"):
            served.append(path)
            if len(served) == 2:  # the first write starts the table, the second is a batch's
                write(df.where("trip_id > '5'"), path, by)
                raise RuntimeError("stopped by the test with half of the rows written")
        write(df, path, by)

    monkeypatch.setattr(jobs, "overwrite_partitions", stopped)
    with pytest.raises(Exception, match="stopped by the test"):
        jobs.streaming_page_upserts(spark, sf0001, max_files=1, buckets=4)
    got = jobs.streaming_page_upserts(spark, sf0001, max_files=1, buckets=4)
    want = ingest.merge_trip_corrections(spark, sf0001)
    assert_same_rows(got.toPandas(), want.toPandas(), got.columns)


def test_first_batch_without_usable_rows(spark, sf0001):
    src_dir, root = tempfile.mkdtemp(prefix="stream-src-"), tempfile.mkdtemp(prefix="stream-root-")
    trips = tables.load(spark, sf0001, "trip_records")
    (trips.limit(20).withColumn("fare", F.lit(None).cast(trips.schema["fare"].dataType)).coalesce(1)
     .write.parquet(f"{src_dir}/first"))
    clean = jobs.run_trip_ingest(spark, f"{src_dir}/*/*.parquet", root)
    trips.limit(500).coalesce(1).write.parquet(f"{src_dir}/second")
    jobs.run_trip_ingest(spark, f"{src_dir}/*/*.parquet", root)
    want = ingest.clean_and_quarantine(trips.limit(500))[0]
    assert spark.read.parquet(clean).count() == want.count() > 0


def test_streams_that_never_get_a_usable_row(spark, sf0001, monkeypatch):
    src_dir = tempfile.mkdtemp(prefix="stream-src-")
    for name, column in (("trip_records", "fare"), ("weather_reports", "hourly_dry_bulb_temp")):
        rows = tables.load(spark, sf0001, name).limit(20)
        rows.withColumn(column, F.lit(None).cast(rows.schema[column].dataType)).coalesce(1).write.parquet(f"{src_dir}/{name}")
    monkeypatch.setattr(jobs, "file_source", lambda d, n: f"{src_dir}/{n}/*.parquet")
    for job in (jobs.streaming_trip_ingest, jobs.streaming_hourly_demand, jobs.streaming_weather_clean):
        assert job(spark, src_dir).count() == 0


def test_a_batch_is_read_once_for_trips_and_quarantine(spark, tmp_path):
    good = dict.fromkeys(schemas.TRIP_RECORDS.names) | {"trip_id": "a", "trip_start": "2019-01-05T08:30:00.000", "fare": 5.0, "trip_miles": 1.0, "pu_tract": "17031081500.0"}
    rows = [good, good, good | {"trip_id": None}, good | {"trip_id": "b", "trip_start": "01/05/2019 08:30:00 AM"},
            good | {"trip_id": "c", "fare": 0.0}, good | {"trip_id": "c", "fare": 0.0, "tip": 2.0},
            good | {"trip_id": "c", "trip_miles": None}, good | {"trip_id": "d", "trip_start": "soon"}, good | {"trip_id": "d", "trip_start": None}]
    read = spark.sparkContext.accumulator(0)

    def counted(parts):
        for part in parts:
            read.add(part.num_rows)
            yield part

    trips, quarantine = str(tmp_path / "trips"), str(tmp_path / "quarantine")
    batch = spark.createDataFrame([tuple(r.values()) for r in rows], schemas.TRIP_RECORDS).mapInArrow(counted, schemas.TRIP_RECORDS)
    new = jobs.new_trips_of_batch(batch, 0, trips, quarantine)
    assert sorted(((r.trip_id, str(r.start_date), r.pu_zone) for r in new.collect()), key=str) == [
        ("a", "2019-01-05", "17031081500"), ("b", "2019-01-05", "17031081500"), (None, "2019-01-05", "17031081500")]
    bad = spark.read.parquet(quarantine).select("trip_id", "trip_start_text", "fare", "trip_miles", "reason").collect()
    assert sorted(map(tuple, bad), key=str) == [
        ("c", "2019-01-05T08:30:00.000", 0.0, 1.0, "fare not positive"), ("c", "2019-01-05T08:30:00.000", 5.0, None, "missing trip_miles"),
        ("d", "soon", 5.0, 1.0, "unparsable trip_start"), ("d", None, 5.0, 1.0, "unparsable trip_start")]
    assert read.value == len(rows)


def test_folders_name_the_days_of_a_batch(spark, tmp_path):
    table = str(tmp_path / "table")
    rows = spark.sql("SELECT * FROM VALUES (DATE'2019-01-05', 0, 1), (DATE'2019-01-06', 1, 1), (DATE'2019-01-04', 1, 1), (DATE'2019-01-04', 11, 1) t(day, batch_id, n)")
    state.overwrite_partitions(rows.where("false"), table, ["day", "batch_id"])
    assert state.values_of_batch(spark, table, "day", 1) == []
    state.overwrite_partitions(rows, table, ["day", "batch_id"])
    assert [state.values_of_batch(spark, table, "day", i) for i in (0, 1, 2)] == [["2019-01-05"], ["2019-01-04", "2019-01-06"], []]
