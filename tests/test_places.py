"""Areas found by points, against a plain test of every polygon in exact arithmetic."""

from __future__ import annotations

import json
import random
from fractions import Fraction

from pyspark.sql import functions as F

from ridepulse.operators.location import locate
from ridepulse.plans import places

SHAPE = "key int, geom_type string, coordinates string"


def plain(x: float, y: float, polygons: dict[int, list]) -> int | None:
    """The smallest key whose polygon has the point inside or on an edge."""
    x, y = Fraction(x), Fraction(y)
    for key in sorted(polygons):
        for rings in polygons[key]:
            inside = False
            for ring in rings:
                for (ax, ay), (bx, by) in zip(ring, ring[1:]):
                    ax, ay, bx, by = map(Fraction, (ax, ay, bx, by))
                    cross = (bx - ax) * (y - ay) - (x - ax) * (by - ay)
                    if cross == 0 and min(ax, bx) <= x <= max(ax, bx) and min(ay, by) <= y <= max(ay, by):
                        return key
                    inside ^= ((ay > y) != (by > y)) and ((cross > 0) == (by > ay))
            if inside:
                return key
    return None


def square(x, y, side, turned=False):
    ring = [[x, y], [x + side, y], [x + side, y + side], [x, y + side], [x, y]]
    return ring[::-1] if turned else ring


POLYGONS = {
    3: [[square(0, 0, 4), square(1, 1, 2)]],  # a hole
    2: [[square(3, 3, 3, turned=True)]],  # overlaps the first
    7: [[square(-5, -5, 1)], [[[-3, 0], [-1.5, 3], [-2.25, 0.5], [-0.5, -2], [-3, 0]]]],  # two parts, one slanted
}


def found(spark, points, polygons, size):
    rows = [(k, "MultiPolygon", json.dumps(parts)) for k, parts in polygons.items()]
    shapes = spark.createDataFrame([*rows, rows[0]], SHAPE)
    table = spark.createDataFrame(points, "x double, y double").withColumn("row", F.lit("a name of the operator's own"))
    got = locate(table, shapes, "key", {"area": (F.col("x"), F.col("y"))}, size)
    assert got.columns == ["x", "y", "row", "area"]
    return sorted(map(tuple, got.select("x", "y", "area").collect()), key=str)


def test_equals_testing_every_polygon(spark):
    rng = random.Random(2)
    points = [(rng.randint(-24, 28) / 4, rng.randint(-24, 28) / 4) for _ in range(600)]  # many on edges and corners
    points += [(rng.uniform(-6, 7), rng.uniform(-6, 7)) for _ in range(600)]
    expected = sorted(((x, y, plain(x, y, POLYGONS)) for x, y in points), key=str)
    assert {2, 3, 7, None} == {e[2] for e in expected}
    for size in (0.3, 1.0, 50.0):
        assert found(spark, points, POLYGONS, size) == expected


def test_points_on_slanted_edges_and_missing_coordinates(spark):
    triangle = {1: [[[[-87.7, 41.8], [-87.6, 41.9], [-87.7, 41.9], [-87.7, 41.8]]]]}
    points = [(-87.7 + k / 1000, 41.8 + k / 1000) for k in range(101)]  # on the long edge, as near as doubles get
    assert {r[2] for r in found(spark, points, triangle, 0.01)} == {1}
    assert [r[2] for r in found(spark, [(None, 41.85), (-87.69, None), (None, None), (0.0, 0.0)], triangle, 0.01)] == [None] * 4


def test_given_areas_stay(spark, odd):
    rows = places.locate_trip_areas(spark, odd)
    assert rows.count() == rows.select("trip_id").distinct().count() > 0
    sources = {(r.pu_source, r.pu_area is None) for r in rows.collect()}
    assert {("given", False), (None, True)} <= sources <= {("given", False), ("located", False), (None, True)}


def test_medians_of_odd_and_even_counts(spark):
    values = {"a": [3, 1, 2, 2, None], "b": [1, 1, 1, 4], "c": [1, 2, 2, 4, 9, 9], "d": [5], "e": [None]}
    rows = spark.createDataFrame([(k, None if v is None else float(v)) for k, vs in values.items() for v in vs], "g string, v double")
    assert dict(places.exact_medians(rows, ["g"], "v", "m").collect()) == {"a": 2.0, "b": 1.0, "c": 3.0, "d": 5.0}
