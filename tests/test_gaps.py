"""Pickup gaps against a plain per-tract ordered pass over the same started trips."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from ridepulse.plans.inference import pickup_gaps
from ridepulse.sources import tables
from ridepulse.sources.trips import started_trips


@pytest.mark.parametrize("which", ["sf0001", "odd"])
def test_pickup_gaps_match_an_ordered_pass(spark, request, which):
    data_dir = request.getfixturevalue(which)
    trips = (started_trips(tables.load(spark, data_dir, "trip_records"), ["pu_zone", "trip_start"])
             .where(F.col("pu_zone").isNotNull())
             .select(F.col("pu_zone").alias("zone"), "trip_id", "trip_start").toPandas())
    want = set()
    for zone, g in trips.sort_values(["trip_start", "trip_id"]).groupby("zone", sort=False):
        prev = None
        for tid, ts in zip(g["trip_id"], g["trip_start"]):
            if prev is not None and 6 <= ts.hour <= 21:
                want.add((zone, tid, int((ts - prev).total_seconds() // 60)))
            prev = ts
    got = pickup_gaps(spark, data_dir).toPandas()
    assert len(got) == len(want)
    assert set(zip(got["zone"], got["trip_id"], got["gap_minutes"].astype(int))) == want
