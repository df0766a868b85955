"""Running balances, shared-out rides and hot spots against plain computations on small tables."""

from __future__ import annotations

import datetime as dt
import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from ridepulse.functions.columns import DAY_PERIODS
from ridepulse.plans import patterns

START = dt.datetime(2019, 1, 5, 20)


def test_vehicle_balance(spark):
    rng = random.Random(4)
    area = lambda: rng.choice([None, 1, 2, 2, 2, 3])
    time = lambda: rng.choice([None, *[START + dt.timedelta(minutes=15 * rng.randrange(40)) for _ in range(9)]])
    trips = [(area(), time(), area(), time()) for _ in range(300)]
    out, back = Counter(), Counter()
    for pu, start, do, end in trips:
        if pu and start:
            out[pu, start.replace(minute=0)] += 1
        if do and start and end and end >= start:
            back[do, end.replace(minute=0)] += 1
    hours = sorted({h for _, h in [*out, *back]})
    expected = []
    for a in (1, 2, 3):
        for h in hours:
            day = [x for x in hours if x.date() == h.date() and x <= h]
            expected.append((a, h, out[a, h], back[a, h], sum(back[a, x] - out[a, x] for x in day)))
    rows = spark.createDataFrame(trips, "pu_area int, trip_start timestamp_ntz, do_area int, trip_end timestamp_ntz")
    assert sorted(map(tuple, patterns.vehicle_balance(rows).collect())) == expected
    assert patterns.vehicle_balance(rows.limit(0)).count() == 0


def test_withheld_rides_are_shared_out(spark):
    h1, h2 = START, START + dt.timedelta(hours=1)
    rides = spark.createDataFrame([
        ("a", 1, h1, 3), ("b", 1, h2, 1), ("x", None, h1, 5),  # the last tract has no boundary
        (None, 1, h1, 8), (None, 2, h2, 3), (None, 9, h1, 7), (None, None, h1, 2)],  # area 9 has no tracts
        "zone string, area int, hour_start timestamp_ntz, rides long")
    tracts = spark.createDataFrame([("a", 1), ("b", 1), ("c", 1), ("d", 2), ("e", 2), ("f", None)], "zone string, area int")
    got = {(r["zone"], r["hour_start"]): (r["known_rides"], r["spread_rides"], r["est_rides"]) for r in patterns.spread_withheld(rides, tracts).collect()}
    assert got == {("a", h1): (3, 6.0, 9.0), ("b", h1): (0, 2.0, 2.0), ("b", h2): (1, 0.0, 1.0), ("x", h1): (5, 0.0, 5.0),
                   ("d", h2): (0, 1.5, 1.5), ("e", h2): (0, 1.5, 1.5)}


def test_hot_spots(spark):
    rng = random.Random(6)
    points = {f"t{i}": (rng.uniform(-9, 9), rng.uniform(-9, 9)) for i in range(60)} | {"edge": (3.0, 0.0), "centre": (0.0, 0.0)}
    near = {a: {b for b in points if math.dist(points[a], points[b]) <= 3} for a in points}
    places = spark.createDataFrame([(k, *p) for k, p in points.items()], "zone string, x double, y double")
    pairs = patterns.neighbours(places, "zone", "x", "y", 3.0)
    assert sorted(map(tuple, pairs.collect())) == sorted((a, b) for a in points for b in near[a])

    rides = {k: int(40 * (p[0] > 4)) + rng.randrange(10) for k, p in points.items()}
    table = spark.createDataFrame([(k, g, r if g == "day" else 7) for k, r in rides.items() for g in ("day", "equal")], "zone string, g string, rides long")
    n, m = len(rides), sum(rides.values()) / len(rides)
    s = math.sqrt(sum((r - m) ** 2 for r in rides.values()) / n)
    spots = Counter()
    for r in patterns.hot_spots(table, pairs, "g").collect():
        k = len(near[r["zone"]])
        assert r["neighbours"] == k
        if r["g"] == "equal":
            assert (r["z"], r["spot"]) == (None, "none")
            continue
        z = (sum(rides[b] for b in near[r["zone"]]) - k * m) / (s * math.sqrt((n * k - k * k) / (n - 1)))
        assert r["z"] == pytest.approx(z, abs=1e-9)
        assert r["spot"] == ("hot" if z >= 1.959964 else "cold" if z <= -1.959964 else "none")
        spots[r["spot"]] += 1
    assert spots["hot"] and spots["none"]
    assert patterns.hot_spots(table.where("zone = 'edge'"), pairs.where("zone = 'edge' AND near = 'edge'"), "g").first()["z"] is None


def test_jobs_keep_every_place_and_trip(spark, odd):
    spots = patterns.demand_hot_spots(spark, odd)
    tracts = spark.read.parquet(f"{odd}/tract_shapes.parquet").select("geoid10").distinct().count()
    assert spots.count() == spots.select("zone", "day_period").distinct().count() == tracts * len(DAY_PERIODS)
    balance = patterns.area_vehicle_balance(spark, odd)
    assert balance.count() == balance.select("area", "hour_start").distinct().count() > 0
    assert balance.agg(F.sum("departures")).first()[0] == patterns.demand.load_valid_trips(spark, odd, ["pu_area"]).where("pu_area IS NOT NULL").count()
