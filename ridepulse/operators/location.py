"""Find the polygon that each point lies in, by a grid.

The polygons are cut into square cells. A cell inside a polygon settles all its points at once. Only
where an edge may pass through a cell are points tested, and then against the edges in the cell's
row alone. Cells are joined to points by equality, one row per cell, so no point meets every polygon and no row multiplies.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridepulse import config
from ridepulse.operators.broadcast import broadcast_if_small
from ridepulse.operators.spatial import boundary_edges, boundary_vertices

ON_EDGE = 1e-12  # distance, in the polygons' unit, within which a point counts as on an edge


def _within(x: Column, y: Column, edges: Column) -> Column:
    """Whether a point is on one of the edges, or to its right an odd number of them crosses its height."""
    def side(e: Column) -> Column:
        return (e["x2"] - e["x1"]) * (y - e["y1"]) - (x - e["x1"]) * (e["y2"] - e["y1"])

    def touches(e: Column) -> Column:
        length = F.sqrt((e["x2"] - e["x1"]) ** 2 + (e["y2"] - e["y1"]) ** 2)
        beside = lambda v, a, b: v.between(F.least(a, b) - ON_EDGE, F.greatest(a, b) + ON_EDGE)
        return (F.abs(side(e)) <= ON_EDGE * length) & beside(x, e["x1"], e["x2"]) & beside(y, e["y1"], e["y2"])

    crossed = F.filter(edges, lambda e: ((e["y1"] > y) != (e["y2"] > y)) & ((side(e) > 0) == (e["y2"] > e["y1"])))
    return F.exists(edges, touches) | (F.size(crossed) % 2 == 1)


def polygon_cells(shapes: DataFrame, key: str, size: float) -> DataFrame:
    """``_row``, ``_column`` and ``_found``: the polygons that reach into each cell of the grid.

    ``_found`` has a polygon's ``key`` and the ``edges`` that decide which of the cell's points it holds, null
    if it holds them all. Every part of a polygon has an entry of its own.
    """
    cell = lambda v: F.floor(v / size)
    # Rows that share a key are polygons of their own, and equal ones are one.
    shapes = shapes.select(F.struct(F.col(key).alias("key"), F.xxhash64("coordinates")).alias("own"), "geom_type", "coordinates").distinct()
    edges = boundary_edges(boundary_vertices(shapes, "own", config.WGS84_EPSG)).select(
        "key", "part", F.struct("x1", "y1", "x2", "y2").alias("e"), F.least("x1", "x2").alias("west"), F.greatest("x1", "x2").alias("east"),
        F.explode(F.sequence(cell(F.least("y1", "y2") - ON_EDGE), cell(F.greatest("y1", "y2") + ON_EDGE))).alias("row"))
    rows = edges.groupBy("key", "part", "row").agg(F.collect_list("e").alias("edges"), F.min("west").alias("west"), F.max("east").alias("east"))
    cells = rows.withColumn("column", F.explode(F.sequence(cell(F.col("west") - ON_EDGE), cell(F.col("east") + ON_EDGE))))
    left = F.col("column") * size
    near = F.exists("edges", lambda e: (F.least(e["x1"], e["x2"]) - 2 * ON_EDGE <= left + size) & (F.greatest(e["x1"], e["x2"]) + 2 * ON_EDGE >= left))
    inside = _within(left + size / 2, (F.col("row") + 0.5) * size, F.col("edges"))
    return (cells.withColumn("near", near).where(F.col("near") | inside)
            .groupBy(F.col("row").alias("_row"), F.col("column").alias("_column"))
            .agg(F.collect_list(F.struct("key.key", F.when(F.col("near"), F.col("edges")).alias("edges"))).alias("_found")))


def locate(points: DataFrame, shapes: DataFrame, key: str, places: dict[str, tuple[Column, Column]], size: float = 0.01) -> DataFrame:
    """Add a column for each of ``places``: the smallest ``key`` of the polygons that hold its (longitude, latitude).

    ``shapes`` has ``geom_type`` and ``coordinates`` in degrees, as has ``size``, the width of a cell.
    Edges are straight lines, a point on one (also a hole's) belongs to the polygon, and one within a hole
    doesn't. The column is null where a coordinate is missing or no polygon holds the point.
    """
    cells = broadcast_if_small(polygon_cells(shapes, key, size))
    for name, (lon, lat) in places.items():
        holds = F.filter("_found", lambda c: c["edges"].isNull() | _within(lon, lat, c["edges"]))
        at = (F.floor(lat / size) == F.col("_row")) & (F.floor(lon / size) == F.col("_column"))
        points = (points.join(cells, at, "left").withColumn(name, F.array_min(F.transform(holds, lambda c: c["key"])))
                  .drop("_row", "_column", "_found"))
    return points
