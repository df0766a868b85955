"""Declared schemas of the raw inputs. Every source is read with one of these."""

from pyspark.sql.types import (ArrayType, BooleanType, DateType, DoubleType, IntegerType, LongType,
                               StringType, StructField, StructType, TimestampNTZType)

TRIP_RECORDS = StructType([
    StructField("trip_id", StringType()),
    StructField("trip_start", StringType()),
    StructField("trip_end", StringType()),
    StructField("trip_seconds", DoubleType()),
    StructField("trip_miles", DoubleType()),
    StructField("pu_tract", StringType()),
    StructField("do_tract", StringType()),
    StructField("pu_area", IntegerType()),
    StructField("do_area", IntegerType()),
    StructField("fare", DoubleType()),
    StructField("tip", DoubleType()),
    StructField("extra_charges", DoubleType()),
    StructField("trip_total", DoubleType()),
    StructField("shared_authorized", BooleanType()),
    StructField("trips_pooled", IntegerType()),
    StructField("pu_lat", DoubleType()),
    StructField("pu_lon", DoubleType()),
    StructField("pu_wkt", StringType()),
    StructField("do_lat", DoubleType()),
    StructField("do_lon", DoubleType()),
    StructField("do_wkt", StringType()),
])

TRIP_PAGES = StructType([
    StructField("page_id", LongType()),
    StructField("fetched_at", TimestampNTZType()),
    StructField("page_offset", LongType()),
    StructField("body", StringType()),
])

# One object of a trip page body: the trip record fields without the WKT points.
PAGE_TRIP = StructType([f for f in TRIP_RECORDS.fields if not f.name.endswith("_wkt")])

# A stored trip that corrections can change; version_fetched_at is null until one does.
CORRECTED_TRIPS = StructType([
    StructField("trip_id", StringType()),
    StructField("trip_start", TimestampNTZType()),
    StructField("trip_end", TimestampNTZType()),
    StructField("pu_zone", StringType()),
    StructField("do_zone", StringType()),
    *[f for f in PAGE_TRIP.fields if f.name not in ("trip_id", "trip_start", "trip_end", "pu_tract", "do_tract")],
    StructField("version_fetched_at", TimestampNTZType()),
    StructField("start_date", DateType()),
])

WEATHER_REPORTS = StructType([
    StructField("line_no", LongType()),
    StructField("report_time", StringType()),
    StructField("report_type", StringType()),
    StructField("hourly_dry_bulb_temp", StringType()),
    StructField("hourly_wind_speed", StringType()),
    StructField("hourly_precip", StringType()),
    StructField("daily_avg_dry_bulb_temp", StringType()),
    StructField("daily_avg_wind_speed", StringType()),
    StructField("daily_precip", StringType()),
    StructField("remarks", StringType()),
])

CENSUS_REPLY = StructType([
    StructField("fetch_id", LongType()),
    StructField("fetched_at", TimestampNTZType()),
    StructField("reply", ArrayType(ArrayType(StringType()))),
])

TRACT_SHAPES = StructType([
    StructField("geoid10", StringType()),
    StructField("commarea", StringType()),
    StructField("statefp10", StringType()),
    StructField("countyfp10", StringType()),
    StructField("tractce10", StringType()),
    StructField("name10", StringType()),
    StructField("namelsad10", StringType()),
    StructField("geom_type", StringType()),
    StructField("coordinates", StringType()),
])

AREA_SHAPES = StructType([
    StructField("area_num_1", StringType()),
    StructField("community", StringType()),
    StructField("shape_area", StringType()),
    StructField("geom_type", StringType()),
    StructField("coordinates", StringType()),
])

AREA_SIDES = StructType([
    StructField("ca_id", IntegerType()),
    StructField("side", StringType()),
])

BY_NAME = {
    "trip_records": TRIP_RECORDS,
    "trip_pages": TRIP_PAGES,
    "weather_reports": WEATHER_REPORTS,
    "census_reply": CENSUS_REPLY,
    "tract_shapes": TRACT_SHAPES,
    "area_shapes": AREA_SHAPES,
    "area_sides": AREA_SIDES,
}
