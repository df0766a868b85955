"""Zone dimensions: census attributes, tract and community-area geometry, points and bearings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridepulse import config
from ridepulse.functions.columns import airport_area, title_case
from ridepulse.operators import spatial
from ridepulse.operators.broadcast import broadcast_if_small
from ridepulse.session import write_table
from ridepulse.sources import census, tables
from ridepulse.sources.trips import valid_trips


def census_tracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per census tract with median income and population (latest reply wins)."""
    return census.census_tracts(tables.load(spark, data_dir, "census_reply"))


def tract_measures(spark: SparkSession, data_dir: str,
                   anchor: str = config.ANCHOR_TRACT) -> DataFrame:
    """Every tract polygon measured in UTM 16N: area, centroid and distance to downtown."""
    shapes = tables.load(spark, data_dir, "tract_shapes")
    return spatial.measure_boundaries(shapes, "geoid10", anchor)


def tract_geometry_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    m = tract_measures(spark, data_dir)
    return m.select(F.col("geoid10").alias("zone"), F.col("commarea").try_cast("int").alias("area"),
                    "area_sq_km", "centroid_x", "centroid_y", "dist_km")


def build_zone_dimension(spark: SparkSession, data_dir: str, impute_income: bool = True,
                         keep_geometry: bool = False) -> DataFrame:
    """Boundary tracts left-joined to census attributes, with density and distance.

    With ``impute_income`` a missing or non-positive income is replaced by the mean
    of the positive incomes over the output tracts (a one-row aggregate).
    """
    m = tract_measures(spark, data_dir)
    cen = census.census_tracts(tables.load(spark, data_dir, "census_reply"))
    z = (m.join(cen, m["geoid10"] == cen["zone"], "left")
         .select(m["geoid10"].alias("zone"), F.col("commarea").try_cast("int").alias("area"),
                 "area_sq_km", "median_income", "population", "dist_km",
                 *(["coordinates", "geom_type"] if keep_geometry else [])))
    if impute_income:
        mean_income = z.agg(F.avg(F.when(F.col("median_income") > 0, F.col("median_income")))).scalar()
        z = z.withColumn("median_income", F.when(F.col("median_income") > 0, F.col("median_income"))
                         .otherwise(mean_income))
    z = z.withColumn("pop_density", F.try_divide(F.col("population").cast("double"), F.col("area_sq_km")))
    cols = ["zone", "area", "area_sq_km", "median_income", "population", "pop_density", "dist_km"]
    return z.select(*cols, *(["geom_type", "coordinates"] if keep_geometry else []))


def zone_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and write the zones table; the boundary geometry is kept only in this table."""
    written = write_table(build_zone_dimension(spark, data_dir, keep_geometry=True), "zones")
    return written.drop("geom_type", "coordinates")


def build_area_dimension(spark: SparkSession, data_dir: str,
                         anchor_area: int = config.ANCHOR_AREA) -> DataFrame:
    """Community areas: side, projected area, distance to the downtown area, airport flag."""
    shapes = tables.load(spark, data_dir, "area_shapes").withColumn(
        "area", F.col("area_num_1").try_cast("int"))
    measured = spatial.measure_boundaries(shapes, "area", anchor_area)
    sides = (tables.load(spark, data_dir, "area_sides")
             .where(F.col("ca_id").isNotNull())
             .groupBy("ca_id").agg(F.min(title_case(F.col("side"))).alias("side")))
    return (measured.join(broadcast_if_small(sides), F.col("area") == F.col("ca_id"), "left")
            .select("area", "community", "side", "area_sq_km", "dist_km",
                    airport_area(F.col("area")).alias("is_airport_area")))


def area_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_area_dimension(spark, data_dir)


def reproject_boundaries(spark: SparkSession, data_dir: str,
                         epsg: int = config.UTM16N_EPSG) -> DataFrame:
    """Every tract boundary projected to UTM 16N metres (26916) or Web Mercator (3857)."""
    shapes = tables.load(spark, data_dir, "tract_shapes")
    geo = spatial.reproject(shapes, "geoid10", epsg)
    return shapes.select("geoid10").join(geo, "geoid10", "left").select(
        F.col("geoid10").alias("zone"), F.lit(epsg).alias("epsg"), "geometry")


def zone_points(spark: SparkSession, data_dir: str) -> DataFrame:
    trips = valid_trips(tables.load(spark, data_dir, "trip_records"), ["pu_zone", "pu_wkt"])
    return spatial.zone_points(trips)


def zone_bearing(spark: SparkSession, data_dir: str, direction: str = "to_anchor") -> DataFrame:
    return spatial.zone_bearing(zone_points(spark, data_dir), config.ANCHOR_TRACT, direction)
