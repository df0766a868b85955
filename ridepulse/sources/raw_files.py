"""Readers for the files as they are published: trip and weather CSV, boundary GeoJSON.

CSV values may be quoted and then hold commas, line breaks and doubled quotes. A file with a line break in a value
can't be cut at any line, so one task reads it; all other files are cut for many tasks. Which files have such values is
found out by a look at every line, unless ``line_breaks`` tells it for all of them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from ridepulse.operators.ordering import with_row_index
from ridepulse.sources import schemas
from ridepulse.sources.boundaries import parse_geometry

# Column of weather_reports -> its name in the station's CSV header.
WEATHER_HEADER = {
    "report_time": "DATE",
    "report_type": "REPORT_TYPE",
    "hourly_dry_bulb_temp": "HourlyDryBulbTemperature",
    "hourly_wind_speed": "HourlyWindSpeed",
    "hourly_precip": "HourlyPrecipitation",
    "daily_avg_dry_bulb_temp": "DailyAverageDryBulbTemperature",
    "daily_avg_wind_speed": "DailyAverageWindSpeed",
    "daily_precip": "DailyPrecipitation",
    "remarks": "REM",
}
# Boundary layer -> its features' properties for the key and the name.
BOUNDARY_LAYERS = {"tract": ("geoid10", "namelsad10"), "area": ("area_num_1", "community")}
GEOMETRY = "struct<type: string, coordinates: string>"


# A line whose values are all complete: without quotes, or quoted from end to end.
_VALUE = r'(?:"[^"]*+(?:""[^"]*+)*+"|[^",]*+)'
WHOLE_LINE = f"^{_VALUE}(?:,{_VALUE})*+$"


def _csv(spark: SparkSession, path: str, line_breaks: bool | None, schema: StructType | None = None, **options) -> DataFrame:
    """The files' rows, with ``_file`` and ``_block``: the file and where the part that a task read begins."""
    file = F.col("_metadata.file_path")

    def read(breaks: bool, only: Column = F.lit(True)) -> DataFrame:
        rows = spark.read.options(header=True, multiLine=breaks, escape='"', **options).csv(path, schema=schema)
        return rows.where(only).select("*", file.alias("_file"), F.col("_metadata.file_block_start").alias("_block"))

    if line_breaks is not None:
        return read(line_breaks)
    cut = spark.read.text(path).where(~F.col("value").rlike(WHOLE_LINE)).select(file.alias("file")).distinct()
    files = [r["file"] for r in cut.collect()]
    return read(False, ~file.isin(files)).unionByName(read(True, file.isin(files))) if files else read(False)


def _known(name: str, kind: str) -> Column:
    """The column, with empty text and NaN as null."""
    column = F.col(f"`{name}`")
    return (F.when(column != "", column) if kind == "string" else F.when(~F.isnan(column), column) if kind == "double" else column).alias(name)


def parse_trips_csv(spark: SparkSession, path: str, line_breaks: bool | None = None) -> DataFrame:
    """The 21 trip columns, named by position, and ``malformed``: the text of a line that has more or fewer values, or
    one of another type, else null."""
    schema = StructType([*schemas.TRIP_RECORDS.fields, StructField("malformed", StringType())])
    rows = _csv(spark, path, line_breaks, schema, columnNameOfCorruptRecord="malformed")
    return rows.select(*[_known(f.name, f.dataType.simpleString()) for f in schemas.TRIP_RECORDS], "malformed")


def read_trips_csv(spark: SparkSession, path: str, line_breaks: bool | None = None) -> DataFrame:
    """Trip records from CSV files with a header line each, without malformed lines. Empty text is null."""
    return parse_trips_csv(spark, path, line_breaks).where("malformed IS NULL").drop("malformed")


def load_trips_csv(spark: SparkSession, path: str, table: str, line_breaks: bool | None = None) -> tuple[DataFrame, DataFrame]:
    """Read trip CSV files once into a table at ``table``; returns its trip records and the malformed lines (``line``)."""
    rows = parse_trips_csv(spark, path, line_breaks)
    rows.withColumn("rejected", F.col("malformed").isNotNull()).write.mode("overwrite").partitionBy("rejected").parquet(table)
    stored = spark.read.schema(rows.withColumn("rejected", F.lit(True)).schema).parquet(table)
    return (stored.where("NOT rejected").drop("malformed", "rejected"),
            stored.where("rejected").select(F.col("malformed").alias("line")))


def read_weather_csv(spark: SparkSession, path: str, header: dict[str, str] = WEATHER_HEADER, line_breaks: bool | None = None) -> DataFrame:
    """Station reports from CSV, columns found by header name and kept as text. ``line_no`` counts the
    reports in file order, as values are carried forward along it. Absent columns and empty text are null."""
    raw = _csv(spark, path, line_breaks)
    found = [_known(name, "string") if name in raw.columns else F.lit(None).cast("string") for name in header.values()]
    rows = raw.select(*[c.alias(name) for c, name in zip(found, header)], "_file", "_block",
                      F.monotonically_increasing_id().alias("_row"))
    return with_row_index(rows, ["_file", "_block", "_row"], "line_no").select("line_no", *header)


def _features(spark: SparkSession, path: str, properties: list[str]) -> DataFrame:
    """One row per feature of GeoJSON feature collections. A file is read by one task."""
    feature = f"struct<properties: struct<{', '.join(f'`{n}`: string' for n in properties)}>, geometry: {GEOMETRY}>"
    return (spark.read.schema(f"features array<{feature}>").option("multiLine", True).json(path)
            .select(F.inline("features"))
            .select("properties.*", F.col("geometry.type").alias("geom_type"), "geometry.coordinates"))


def read_boundaries(spark: SparkSession, path: str, table: str = "tract_shapes") -> DataFrame:
    """One row per feature, with the properties that ``table`` has (``tract_shapes`` or ``area_shapes``)."""
    return _features(spark, path, [n for n in schemas.BY_NAME[table].names if n not in ("geom_type", "coordinates")])


def read_boundary_layers(spark: SparkSession, paths: dict[str, str], layers: dict[str, tuple[str, str]] = BOUNDARY_LAYERS) -> DataFrame:
    """The features of several layers, each with its own properties, as one table.

    ``paths`` has a path for each layer of ``layers`` to read. Returns ``layer``, ``boundary_id``, ``name``, ``geom_type`` and
    ``geometry``: parts, rings, vertices and [longitude, latitude], with the values and the order of the file.
    """
    found = None
    for layer, path in paths.items():
        key, name = layers[layer]
        rows = _features(spark, path, [key, name]).select(
            F.lit(layer).alias("layer"), F.col(key).alias("boundary_id"), F.col(name).alias("name"), "geom_type",
            parse_geometry(F.col("geom_type"), F.col("coordinates")).alias("geometry"))
        found = rows if found is None else found.unionByName(rows)
    return found
