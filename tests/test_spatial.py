"""Spatial measures on shapes whose values can be worked out by hand."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from ridepulse.functions.geometry import project_point
from ridepulse.operators import spatial


def _square(x, y, side, clockwise=False):
    ring = [(x, y), (x + side, y), (x + side, y + side), (x, y + side), (x, y)]
    return ring[::-1] if clockwise else ring


def _edges(spark, shapes):
    rows = [(key, part, ring, i, float(x), float(y)) for key, parts in shapes.items() for part, rings in enumerate(parts)
            for ring, vertices in enumerate(rings) for i, (x, y) in enumerate(vertices)]
    return spatial.boundary_edges(spark.createDataFrame(rows, "key string, part int, ring int, idx int, x double, y double"))


def test_area_centroid_and_distance(spark):
    edges = _edges(spark, {
        "square": [[_square(0, 0, 1000)]],
        "holed": [[_square(0, 0, 4000, clockwise=True), _square(1000, 1000, 2000, clockwise=True)]],
        "two": [[_square(0, 0, 1000)], [_square(3000, 0, 1000, clockwise=True)]],
    })
    got = {r["key"]: tuple(r)[1:] for r in spatial.polygon_measures(edges).collect()}
    assert got["square"] == pytest.approx((1.0, 500.0, 500.0))
    assert got["holed"] == pytest.approx((12.0, 2000.0, 2000.0))
    assert got["two"] == pytest.approx((2.0, 2000.0, 500.0))
    away = dict(spatial.distance_to(edges, F.lit(4000.0), F.lit(5000.0)).collect())
    assert away == pytest.approx({"square": 5.0, "holed": 1.0, "two": 4.0})
    inside = dict(spatial.distance_to(edges, F.lit(1500.0), F.lit(1600.0)).collect())
    assert inside["holed"] == pytest.approx(0.5)  # in the hole
    assert dict(spatial.distance_to(edges, F.lit(500.0), F.lit(600.0)).collect())["holed"] == 0.0


def test_projection_of_the_zone_origin(spark):
    x, y = spark.range(1).select(project_point(F.lit(-87.0), F.lit(0.0), 26916)).first()[0]
    assert (x, y) == pytest.approx((500_000, 0), abs=1e-3)


def test_points_and_bearings(spark):
    points = {"mid": (0, 0), "north": (0, 1), "east": (1, 0), "south": (0, -1), "west": (-1, 0)}
    rows = [(zone, f"POINT ({lon} {lat})") for zone, (lon, lat) in points.items() for _ in range(2)]
    rows += [("north", "POINT (5 5)"), ("north", None), (None, "POINT (1 1)")]
    found = spatial.zone_points(spark.createDataFrame(rows, "pu_zone string, pu_wkt string"))
    assert {r["zone"]: (r["lon"], r["lat"]) for r in found.collect()} == points
    assert {r["zone"]: r["n_points"] for r in found.collect()}["north"] == 2
    bearings = dict(spatial.zone_bearing(found, "mid", "from_anchor").collect())
    assert bearings == pytest.approx({"mid": 0, "north": 0, "east": 90, "south": 180, "west": 270})
