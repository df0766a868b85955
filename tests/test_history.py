"""The history of trips against a plain replay of each trip's versions."""

from __future__ import annotations

import datetime as dt
import random

from ridepulse.plans import ingest

FIRST = dt.datetime(2019, 1, 5, 8)
OBJECT = ("trip_id string, trip_start timestamp_ntz, pu_tract string, do_tract string, trip_seconds double, trip_miles double, fare double, "
          "tip double, extra_charges double, trip_total double, fetched_at timestamp_ntz, page_id long, pos int")


def test_equals_a_replay(spark):
    rng = random.Random(8)
    values = lambda: (FIRST, rng.choice(["17031081500", None]), None, 600.0, rng.choice([2.0, 2.0, 2.0, None]), rng.choice([5.0, 7.5, 7.5, 0.0]),
                      rng.choice([None, 1.0]), 0.0, 9.0)
    valid = lambda v: v[4] is not None and v[5] > 0
    recorded = {f"t{i}": v for i in range(40) if valid(v := values())}
    objects = [(f"t{rng.randrange(60)}", *values(), FIRST + dt.timedelta(days=rng.randrange(1, 4)), page, pos)
               for page in range(60) for pos in range(5)] + [(None, *values(), FIRST, 99, 0)]
    expected = []
    for trip in {*recorded, *[o[0] for o in objects if o[0]]}:
        fetched = {}
        for o in sorted((o for o in objects if o[0] == trip and valid(o[1:10])), key=lambda o: o[11:]):
            fetched[o[10]] = o[1:10]
        versions = []
        for since, image in [(None, recorded.get(trip)), *sorted(fetched.items())]:
            if image and (not versions or versions[-1][1] != image):
                versions.append((since, image))
        until = [since for since, _ in versions[1:]] + [None]
        expected += [(trip, i + 1, since, until[i], *image) for i, (since, image) in enumerate(versions)]
    trips = spark.createDataFrame([(k, *v) for k, v in recorded.items()], ingest.HISTORY.replace("version int, valid_from timestamp_ntz, valid_to timestamp_ntz, ", ""))
    rng.shuffle(objects)
    got = ingest.version_history(trips, spark.createDataFrame(objects, OBJECT))
    assert sorted(map(tuple, got.collect()), key=str) == sorted(expected, key=str)
    assert max(r[1] for r in expected) > 2


def test_stored_history_has_one_current_version_a_trip(spark, odd):
    for _ in range(2):  # a repeated run stores the same table
        history = ingest.trip_version_history(spark, odd)
        trips = history.select("trip_id").distinct().count()
        assert trips == history.where("valid_to IS NULL").count() == history.where("version = 1").count() > 0
    merged = ingest.merge_trip_corrections(spark, odd).select("trip_id", *ingest.VERSIONED)
    assert merged.exceptAll(history.where("valid_to IS NULL").select(merged.columns)).count() == 0
