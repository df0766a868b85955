"""Demand tables against a plain pass over the same trips, and column helpers at their edges."""

from __future__ import annotations

import datetime as dt
import re
from contextlib import redirect_stdout
from io import StringIO

import pandas as pd
import pytest
from pyspark.sql import functions as F

from ridepulse.functions import columns
from ridepulse.plans import demand
from tests.helpers import assert_same_rows


def test_panel_has_every_tract_in_every_hour_with_a_ride(spark, sf0001):
    trips = demand.load_valid_trips(spark, sf0001, ["pu_zone", "trip_start", "fare"]).toPandas().dropna(subset=["pu_zone"])
    trips["hour_start"] = trips["trip_start"].dt.floor("h")
    weather = set(demand.weather_hourly(spark, sf0001).toPandas()["hour_start"])
    hours = [h for h in trips["hour_start"].unique() if h in weather]
    grid = pd.MultiIndex.from_product([trips["pu_zone"].unique(), hours], names=["pu_zone", "hour_start"])
    cells = trips.groupby(["pu_zone", "hour_start"])["fare"].agg(["size", "mean"]).reindex(grid)
    panel = demand.build_demand_panel(spark, sf0001).select("zone", "hour_start", "num_rides", "mean_fare").toPandas()
    panel = panel.set_index(["zone", "hour_start"])
    assert panel.index.is_unique and set(panel.index) == set(grid)
    assert panel["num_rides"].to_dict() == cells["size"].fillna(0).astype(int).to_dict()
    both = panel["mean_fare"].astype(float).reindex(grid)
    assert both.fillna(-1).tolist() == pytest.approx(cells["mean"].fillna(-1).tolist())


def test_daily_rate_counts_whole_days(spark):
    first = dt.datetime(2019, 3, 4)
    rows = [("a", first, 40, False, False, 2.0, 10.0), ("a", first + dt.timedelta(days=6, hours=23), 5, False, False, 2.0, 10.0),
            ("a", first + dt.timedelta(days=1), 99, True, False, 2.0, 10.0), ("air", first, 9, False, True, 9.0, 10.0),
            ("empty", first, 9, False, False, 0.0, 0.0)]
    panel = spark.createDataFrame(rows, "zone string, hour_start timestamp_ntz, num_rides long, is_holiday boolean, "
                                        "is_airport boolean, dist_km double, pop_density double")
    assert [tuple(r) for r in demand.build_zone_daily_rate(panel, 20).collect()] == [("a", 150, 2.0, 10.0, 0.5)]


@pytest.mark.parametrize("make, values, wanted", [
    (columns.day_period, [0, 6, 7, 11, 15, 20, 21], ["earlymorning", "earlymorning", "morning", "midday", "afternoon", "evening", "lateevening"]),
    (columns.ride_length, [1.0, 5.0, 100.0, 100.1], ["0-1", "1-5", "20+", None]),
    (columns.tip_band, [0.0, 0.001, 0.2, 1.0, 1000.0], ["None", "0-5%", "20-50%", ">100%", None]),
    (columns.precip_flag, [0.01, 0.02], ["Dry", "Wet"]),
    (columns.airport_area, [8, 76], [False, True]),
    (columns.clean_tract, ["17031839100.0", " 17031839100 ", "1.70318391E10", "x"], ["17031839100"] * 3 + [None]),
])
def test_labels_at_their_edges(spark, make, values, wanted):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], ["i", "v"])
    assert [r[0] for r in df.orderBy("i").select(make(F.col("v"))).collect()] == wanted


def test_half_hours_round_to_the_even_hour(spark):
    at = lambda text: dt.datetime.fromisoformat(f"2019-01-01T{text}")
    pairs = {"00:30:00": at("00:00"), "01:30:00": at("02:00"), "02:30:00": at("02:00"), "02:30:01": at("03:00"), "23:30:00": dt.datetime(2019, 1, 2)}
    df = spark.createDataFrame([(at(t),) for t in pairs], "t timestamp_ntz")
    assert dict(df.select("t", columns.round_hour(F.col("t"))).collect()) == {at(t): want for t, want in pairs.items()}
    days = spark.createDataFrame([(dt.datetime(2019, 7, 4, 9),), (dt.datetime(2019, 7, 5),)], "t timestamp_ntz")
    assert [r[0] for r in days.select(columns.is_holiday(F.col("t"))).collect()] == [True, False]


def test_usual_and_unusual_spellings_of_a_time_agree(spark):
    spellings = {
        dt.datetime(2018, 11, 1, 0, 15): ["11/01/2018 12:15:00 AM", "11/1/2018 12:15:00 am", "2018-11-01T00:15:00.000", "2018-11-01 00:15"],
        dt.datetime(2019, 2, 28, 12, 0, 59): ["02/28/2019 12:00:59 PM", " 2/28/2019 12:00:59 PM", "2019-02-28T12:00:59", "2019-2-28 12:00:59"],
        None: ["02/29/2019 01:00:00 PM", "02/28/2019 13:00:00 PM", "2019-02-29T10:00:00", "2019-02-28T24:00:00", ""],
    }
    rows = [(text, time) for time, texts in spellings.items() for text in texts]
    got = spark.createDataFrame(rows, "text string, time timestamp_ntz").withColumn("parsed", columns.parse_local_time(F.col("text"))).collect()
    assert [r["parsed"] for r in got] == [r["time"] for r in got]


def test_a_filter_on_trip_times_stays_small_enough_to_be_compiled(spark, sf0001):
    spark.conf.set("spark.sql.adaptive.enabled", "false")  # shows the code before the plan has run
    try:
        with redirect_stdout(StringIO()) as plan:
            demand.load_valid_trips(spark, sf0001, ["trip_start", "pu_zone"]).explain("codegen")
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")
    sizes = [int(n) for n in re.findall(r"maxMethodCodeSize:(\d+)", plan.getvalue())]
    assert sizes and max(sizes) < 8000  # the JVM only interprets larger methods


def test_panel_without_empty_cells(spark, sf0001):
    full = demand.build_demand_panel(spark, sf0001)
    kept = demand.build_demand_panel(spark, sf0001, keep_zero=False)
    assert full.count() > kept.count()
    assert_same_rows(kept.toPandas(), full.where("num_rides > 0").toPandas(), demand.build_panel_columns())
