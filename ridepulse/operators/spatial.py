"""Spatial enrichment over whole tables of polygons and points."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridepulse import config
from ridepulse.functions.geometry import initial_bearing, project_point
from ridepulse.sources.boundaries import parse_geometry


def boundary_vertices(shapes: DataFrame, key: str, epsg: int = config.UTM16N_EPSG) -> DataFrame:
    """One row per polygon vertex: key, part, ring, idx and projected x, y.

    Exploding to a vertex table keeps projection and measuring in ordinary
    (code-generated) projections and aggregates, whatever the polygon sizes.
    """
    geom = parse_geometry(F.col("geom_type"), F.col("coordinates"))
    parts = shapes.select(F.col(key).alias("key"), F.posexplode(geom).alias("part", "_rings"))
    rings = parts.select("key", "part", F.posexplode("_rings").alias("ring", "_verts"))
    verts = rings.select("key", "part", "ring", F.posexplode("_verts").alias("idx", "_v"))
    xy = project_point(F.col("_v")[0], F.col("_v")[1], epsg)
    return verts.select("key", "part", "ring", "idx", xy.alias("_xy")).select(
        "key", "part", "ring", "idx", F.col("_xy")[0].alias("x"), F.col("_xy")[1].alias("y"))


def boundary_edges(vertices: DataFrame) -> DataFrame:
    """One row per ring edge (x1, y1) -> (x2, y2); rings repeat their first vertex."""
    w = Window.partitionBy("key", "part", "ring").orderBy("idx")
    return (vertices.withColumn("x2", F.lead("x").over(w)).withColumn("y2", F.lead("y").over(w))
            .where(F.col("x2").isNotNull())
            .select("key", "part", "ring", "idx", F.col("x").alias("x1"), F.col("y").alias("y1"), "x2", "y2"))


def polygon_measures(edges: DataFrame) -> DataFrame:
    """key, area_sq_km and area-weighted centroid (metres): holes subtracted, any winding.

    Edges are shifted to each polygon's first vertex before the cross products so the
    sums keep their precision for coordinates in the millions of metres.
    """
    first = Window.partitionBy("key").orderBy("part", "ring", "idx")
    e = (edges.withColumn("ox", F.first("x1").over(first)).withColumn("oy", F.first("y1").over(first))
         .withColumns({"ax": F.col("x1") - F.col("ox"), "ay": F.col("y1") - F.col("oy"),
                       "bx": F.col("x2") - F.col("ox"), "by": F.col("y2") - F.col("oy")})
         .withColumn("cross", F.col("ax") * F.col("by") - F.col("bx") * F.col("ay")))
    per_ring = e.groupBy("key", "part", "ring").agg(
        F.sum("cross").alias("a2"), F.sum((F.col("ax") + F.col("bx")) * F.col("cross")).alias("mx"),
        F.sum((F.col("ay") + F.col("by")) * F.col("cross")).alias("my"),
        F.first("ox").alias("ox"), F.first("oy").alias("oy"))
    # Outer rings count positive and holes negative, whatever their winding.
    sign = F.signum("a2") * F.when(F.col("ring") == 0, 1.0).otherwise(-1.0)
    tot = per_ring.groupBy("key").agg(
        F.sum(F.col("a2") * sign).alias("a2"), F.sum(F.col("mx") * sign).alias("mx"),
        F.sum(F.col("my") * sign).alias("my"), F.first("ox").alias("ox"), F.first("oy").alias("oy"))
    return tot.select("key", (F.col("a2") / 2 / 1e6).alias("area_sq_km"),
                      (F.col("mx") / (3 * F.col("a2")) + F.col("ox")).alias("centroid_x"),
                      (F.col("my") / (3 * F.col("a2")) + F.col("oy")).alias("centroid_y"))


def distance_to(edges: DataFrame, px: Column, py: Column) -> DataFrame:
    """key, dist_km: km from each polygon's nearest point to (px, py); 0 when it contains it.

    Containment is ray-crossing parity over all rings of a part (holes included)."""
    dx, dy = F.col("x2") - F.col("x1"), F.col("y2") - F.col("y1")
    len2 = dx * dx + dy * dy
    t = F.when(len2 > 0, ((F.col("_px") - F.col("x1")) * dx + (F.col("_py") - F.col("y1")) * dy) / len2)
    t = F.greatest(F.lit(0.0), F.least(F.lit(1.0), F.coalesce(t, F.lit(0.0))))
    qx, qy = F.col("x1") + t * dx, F.col("y1") + t * dy
    seg = F.sqrt((F.col("_px") - qx) ** 2 + (F.col("_py") - qy) ** 2)
    straddles = (F.col("y1") > F.col("_py")) != (F.col("y2") > F.col("_py"))
    x_at = dx * (F.col("_py") - F.col("y1")) / dy + F.col("x1")
    crosses = straddles & (F.col("_px") < x_at)
    e = edges.withColumns({"_px": px, "_py": py})
    per_part = e.groupBy("key", "part").agg(F.min(seg).alias("d"), F.count_if(crosses).alias("c"))
    return per_part.groupBy("key").agg(
        F.when(F.max((F.col("c") % 2 == 1).cast("int")) == 1, 0.0).otherwise(F.min("d") / 1000.0)
        .alias("dist_km"))


def measure_boundaries(shapes: DataFrame, key: str, anchor=None, epsg: int = config.UTM16N_EPSG) -> DataFrame:
    """Shapes with area_sq_km, centroid_x, centroid_y and, given an anchor key, dist_km
    from each boundary's nearest point to the anchor's centroid."""
    edges = boundary_edges(boundary_vertices(shapes, key, epsg))
    m = polygon_measures(edges)
    if anchor is not None:
        anchor_xy = m.where(F.col("key") == F.lit(anchor)).select(
            F.struct("centroid_x", "centroid_y").alias("c")).scalar()
        m = m.join(distance_to(edges, anchor_xy["centroid_x"], anchor_xy["centroid_y"]), "key", "left")
    return shapes.join(m.withColumnRenamed("key", key), key, "left")


def reproject(shapes: DataFrame, key: str, epsg: int = config.UTM16N_EPSG) -> DataFrame:
    """key, geometry: every vertex projected, parts, rings and vertex order kept."""
    v = boundary_vertices(shapes, key, epsg)
    rings = v.groupBy("key", "part", "ring").agg(
        F.sort_array(F.collect_list(F.struct("idx", F.array("x", "y").alias("xy")))).alias("_v"))
    rings = rings.select("key", "part", "ring", F.transform("_v", lambda s: s["xy"]).alias("_ring"))
    parts = rings.groupBy("key", "part").agg(F.sort_array(F.collect_list(F.struct("ring", "_ring"))).alias("_r"))
    parts = parts.select("key", "part", F.transform("_r", lambda s: s["_ring"]).alias("_part"))
    geo = parts.groupBy("key").agg(F.sort_array(F.collect_list(F.struct("part", "_part"))).alias("_p"))
    return geo.select(F.col("key").alias(key), F.transform("_p", lambda s: s["_part"]).alias("geometry"))


def zone_points(trips: DataFrame, zone: str = "pu_zone", wkt: str = "pu_wkt", number: Column | None = None) -> DataFrame:
    """Each zone's point: the most frequent WKT text among its trips (ties: smaller text).

    Trips reach the shuffle only as partial (zone, wkt) counts. ``number`` is the trips that a row stands for, 1 if not given.
    """
    counts = (trips.where(F.col(zone).isNotNull() & F.col(wkt).isNotNull())
              .groupBy(F.col(zone).alias("zone"), F.col(wkt).alias("wkt"))
              .agg(F.sum(F.lit(1) if number is None else number).alias("n_trips")))
    w = Window.partitionBy("zone").orderBy(F.desc("n_trips"), F.asc("wkt"))
    nums = r"POINT\s*\(\s*([-+0-9.eE]+)\s+([-+0-9.eE]+)\s*\)"
    return (counts
            .withColumn("n_points", F.count(F.lit(1)).over(Window.partitionBy("zone")))
            .withColumn("_rn", F.row_number().over(w)).where("_rn = 1")
            .select("zone", "wkt",
                    F.regexp_extract("wkt", nums, 1).try_cast("double").alias("lon"),
                    F.regexp_extract("wkt", nums, 2).try_cast("double").alias("lat"),
                    "n_trips", "n_points"))


def zone_bearing(points: DataFrame, anchor: str = config.ANCHOR_TRACT,
                 direction: str = "to_anchor") -> DataFrame:
    """Initial great-circle bearing between each zone's point and the anchor's point."""
    anchor_pt = points.where(F.col("zone") == anchor).select(F.struct("lat", "lon")).scalar()
    alat, alon = anchor_pt["lat"], anchor_pt["lon"]
    if direction == "to_anchor":
        b = initial_bearing(F.col("lat"), F.col("lon"), alat, alon)
    elif direction == "from_anchor":
        b = initial_bearing(alat, alon, F.col("lat"), F.col("lon"))
    else:
        raise ValueError("direction must be 'to_anchor' or 'from_anchor'")
    return (points.where(alat.isNotNull())
            .select("zone", F.when(F.col("zone") == anchor, 0.0).otherwise(b).alias("bearing")))
