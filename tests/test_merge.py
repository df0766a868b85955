"""Merging corrected trip versions into the cleaned trips table, on tables built here."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ridepulse import versions as stored
from ridepulse.plans import ingest
from ridepulse.plans.ingest import MERGE_FIELDS, merge_pages_into
from ridepulse.sources import tables
from tests.helpers import close

SCHEMA = ("trip_id string, trip_start timestamp_ntz, trip_end timestamp_ntz, trip_seconds double, "
          "trip_miles double, pu_zone string, do_zone string, pu_area int, do_area int, fare double, "
          "tip double, extra_charges double, trip_total double, shared_authorized boolean, "
          "trips_pooled int, pu_lat double, pu_lon double, do_lat double, do_lon double")


def _trip(tid, day, fare):
    start = dt.datetime(2019, 1, day, 8, 30)
    return (tid, start, start + dt.timedelta(minutes=10), 600.0, 2.5, "17031081500", "17031320100", 8, 32,
            fare, 1.0, 0.0, fare + 1.0, False, 1, 41.9, -87.6, 41.88, -87.63)


def store(spark, table, rows):
    base = spark.createDataFrame(rows, SCHEMA).withColumn("version_fetched_at", F.lit(None).cast("timestamp_ntz"))
    stored.replace_table(base.withColumn("start_date", F.to_date("trip_start")), table, "start_date")


@pytest.mark.parametrize("day_one_keeps_a_trip", [False, True])
def test_merge_rewrites_touched_dates_and_moves_trips(spark, tmp_path, day_one_keeps_a_trip):
    table = str(tmp_path / "trips")
    rows = [_trip("a", 1, 10.0), _trip("b", 2, 11.0), _trip("c", 3, 12.0)]
    if day_one_keeps_a_trip:
        rows.append(_trip("e", 1, 13.0))
    store(spark, table, rows)
    fetched = dt.datetime(2019, 2, 1)
    versions = (spark.createDataFrame([_trip("a", 4, 20.0), _trip("d", 2, 30.0)], SCHEMA)
                .withColumn("version_fetched_at", F.lit(fetched).cast("timestamp_ntz")))

    merged = merge_pages_into(spark, table, versions).collect()
    got = {r["trip_id"]: r for r in merged}

    assert len(merged) == len(got) == len(rows) + 1
    assert set(got) == {"a", "b", "c", "d"} | ({"e"} if day_one_keeps_a_trip else set())
    assert (got["a"]["fare"], got["a"]["start_date"]) == (20.0, dt.date(2019, 1, 4))
    assert got["a"]["version_fetched_at"] == fetched
    assert (got["b"]["fare"], got["b"]["version_fetched_at"]) == (11.0, None)
    assert (got["c"]["fare"], got["c"]["start_date"]) == (12.0, dt.date(2019, 1, 3))
    assert got["d"]["fare"] == 30.0
    for tid, want in {"b": _trip("b", 2, 11.0), "d": _trip("d", 2, 30.0)}.items():
        assert [got[tid][c] for c in MERGE_FIELDS] == list(want[1:])


def contents(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_a_stopped_merge_leaves_the_table(spark, tmp_path, monkeypatch):
    table = str(tmp_path / "trips")
    store(spark, table, [_trip("a", 1, 10.0), _trip("b", 2, 11.0)])
    before = contents(ingest.read_corrected(spark, table))
    versions = spark.createDataFrame([_trip("a", 2, 20.0)], SCHEMA).withColumn("version_fetched_at", F.lit("2019-02-01").cast("timestamp_ntz"))
    merged, dates = ingest.with_corrections(ingest.read_corrected(spark, table), versions)

    read = stored._read

    def stop(spark, schema, base, *folders):
        if folders:  # the new files are written, but not listed yet
            raise KeyboardInterrupt
        return read(spark, schema, base)

    with monkeypatch.context() as patch:
        patch.setattr(stored, "_read", stop)
        with pytest.raises(KeyboardInterrupt):
            stored.replace_partitions(merged, table, "start_date", dates)
    assert len(list((tmp_path / "trips" / "data").glob("_commit=*"))) == 2
    assert contents(ingest.read_corrected(spark, table)) == before

    once = contents(merge_pages_into(spark, table, versions))
    assert once != before and contents(merge_pages_into(spark, table, versions)) == once


def test_tables_replace_whole_partitions(spark, tmp_path):
    table, schema = str(tmp_path / "t"), "day date, v int"
    rows = lambda *values: spark.createDataFrame([(dt.date(2019, 1, d), v) for d, v in values], schema)
    current = lambda: sorted((r.day.day, r.v) for r in stored.read_current(spark, table, "day", schema).collect())
    assert current() == []
    stored.replace_partitions(rows((1, 1), (2, 2), (2, 2), (3, 3)), table, "day")
    stored.replace_partitions(stored.read_current(spark, table, "day", schema).where("v = 2").withColumn("v", F.lit(9)), table, "day", rows((1, 0)))
    assert current() == [(2, 9), (2, 9), (3, 3)]
    stored.replace_table(rows((5, 5)), table, "day")
    assert current() == [(5, 5)]
    stored.replace_table(rows(), table, "day")
    assert current() == []


def hours(spark, table):
    return {(r.zone, r.hour_start): r[2:6] for r in stored.read_current(spark, table, "day", ingest.HOURLY).collect()}


@pytest.mark.parametrize("which", ["sf0001", "odd"])
def test_restated_hours_equal_a_new_count(spark, tmp_path, request, which):
    folder = request.getfixturevalue(which)
    trips, hourly = str(tmp_path / "trips"), str(tmp_path / "hourly")
    ingest.store_trips(tables.load(spark, folder, "trip_records"), trips)
    stored.replace_table(ingest.cell_sums(ingest.read_corrected(spark, trips)).withColumn("day", F.to_date("hour_start")), hourly, "day")
    before = hours(spark, hourly)
    versions = ingest.page_versions(tables.load(spark, folder, "trip_pages"))
    restated = ingest.restate_hours(spark, trips, hourly, versions).collect()
    after = hours(spark, hourly)
    anew = {(r.zone, r.hour_start): r[2:6] for r in ingest.cell_sums(ingest.read_corrected(spark, trips)).collect()}
    assert after.keys() == anew.keys() and all(close(a, b) for k in after for a, b in zip(after[k], anew[k]))

    none = (0, 0.0, 0.0, 0.0)
    touched = {(r.zone, r.hour_start): r for r in restated}
    assert len(touched) == len(restated) > 0
    for cell, r in touched.items():
        assert all(close(a, b) for a, b in zip(r[2::2], before.get(cell, none))) and all(close(a, b) for a, b in zip(r[3::2], after.get(cell, none)))
    assert {k: v for k, v in before.items() if k not in touched} == {k: v for k, v in after.items() if k not in touched}
    assert ingest.restate_hours(spark, trips, hourly, versions).count() == 0 and hours(spark, hourly) == after


def restate(spark, tmp_path, rows, corrected):
    """The restated cells, by tract and hour, after ``corrected`` trips are merged into ``rows``."""
    trips, hourly = str(tmp_path / "trips"), str(tmp_path / "hourly")
    store(spark, trips, rows)
    stored.replace_table(ingest.cell_sums(ingest.read_corrected(spark, trips)).withColumn("day", F.to_date("hour_start")), hourly, "day")
    versions = spark.createDataFrame(corrected, SCHEMA).withColumn("version_fetched_at", F.lit("2019-02-01").cast("timestamp_ntz"))
    return {(r.zone, r.hour_start.day): r[2:] for r in ingest.restate_hours(spark, trips, hourly, versions).collect()}


def test_restated_hours_of_odd_trips(spark, tmp_path):
    with_values = lambda trip, **values: tuple(values.get(f.split()[0], v) for f, v in zip(SCHEMA.split(", "), trip))
    rows = [_trip("twice", 1, 10.0), _trip("twice", 1, 12.0), with_values(_trip("no tip", 1, 5.0), tip=None), _trip(None, 1, 7.0),
            with_values(_trip("no tract", 2, 6.0), pu_zone=None), with_values(_trip("not a number", 3, 4.0), fare=float("nan")), _trip("same", 4, 8.0)]
    got = restate(spark, tmp_path, rows, [_trip("twice", 2, 20.0), _trip("no tract", 2, 6.0), _trip("new", 3, 3.0), _trip("same", 4, 8.0)])
    # rides, fare, tip and total, each before and after
    assert got == {("17031081500", 1): (4, 2, 34.0, 12.0, 3.0, 1.0, 38.0, 14.0),
                   ("17031081500", 2): (0, 3, 0.0, 46.0, 0.0, 3.0, 0.0, 49.0),
                   ("17031081500", 3): (1, 2, 0.0, 0.0, 1.0, 2.0, 5.0, 9.0)}


def test_restating_reads_the_stored_trips_once_for_the_corrected_and_once_for_the_others(spark, tmp_path, monkeypatch):
    reads, cut = [], ingest.cut_lineage

    def counted(df):
        reads.append(df._jdf.queryExecution().optimizedPlan().toString().count("Relation ["))
        return cut(df)

    monkeypatch.setattr(ingest, "cut_lineage", counted)
    restate(spark, tmp_path, [_trip("a", 1, 10.0), _trip("b", 1, 11.0)], [_trip("a", 2, 20.0)])
    assert sorted(reads) == [0, 0, 1, 1]
