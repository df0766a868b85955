"""Which page bodies count as trip pages."""

from __future__ import annotations

from ridepulse.sources import pages

# Made-up bodies, some of them deliberately broken.
BODIES = {
    "a": '[{"trip_id": "x", "fare": 3.0}, {"trip_id": "y"}]',
    "b": '{"trip_id": "x", "fare": 3.0}',
    "c": '{"error": true}',
    "d": '[{"trip_id": "x"',
    "e": '[{"fare": 1.0}]',
    "f": "[]",
}


def test_only_arrays_give_trips_and_the_rest_is_reported(spark):
    raw = spark.createDataFrame([(i, k, b) for i, (k, b) in enumerate(BODIES.items())], "page_id long, fetched_at string, body string")
    found = {(r["fetched_at"], r["trip_id"]) for r in pages.page_objects(raw, typed=False).where("trip_id IS NOT NULL").collect()}
    assert found == {("a", "x"), ("a", "y")}
    assert {(r["fetched_at"], r["pos"]) for r in pages.page_rejects(raw).collect()} == {("b", None), ("c", None), ("d", None), ("e", 0)}
