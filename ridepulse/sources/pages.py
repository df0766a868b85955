"""JSON trip pages: each body is a JSON array of trip objects."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from ridepulse.functions.columns import clean_tract, parse_local_time
from ridepulse.sources import schemas

_BODY = ArrayType(schemas.PAGE_TRIP)

PAGE_COLUMNS = [
    "page_id", "fetched_at", "trip_id", "trip_start", "trip_end", "trip_seconds",
    "trip_miles", "pu_tract", "do_tract", "pu_area", "do_area", "fare", "tip",
    "extra_charges", "trip_total", "shared_authorized", "trips_pooled",
]


def _with_objects(pages: DataFrame) -> DataFrame:
    # from_json would read a single object as an array of one; only arrays have a length.
    return pages.withColumn("_objs", F.when(F.json_array_length("body").isNotNull(),
                                            F.from_json("body", _BODY, {"mode": "PERMISSIVE"})))


def page_objects(pages: DataFrame, typed: bool = True) -> DataFrame:
    """One row per object of every parsable page, with its page's id, fetch time and
    position in the page (``pos``, 0-based). Repeated trips on several pages all stay."""
    objs = _with_objects(pages).select(
        "page_id", "fetched_at", F.posexplode("_objs").alias("pos", "o"))
    cols = [F.col(f"o.{f.name}").alias(f.name) for f in schemas.PAGE_TRIP.fields]
    out = objs.select("page_id", "fetched_at", "pos", *cols)
    if typed:
        out = out.withColumns({
            "trip_start": parse_local_time(F.col("trip_start")),
            "trip_end": parse_local_time(F.col("trip_end")),
            "pu_tract": clean_tract(F.col("pu_tract")),
            "do_tract": clean_tract(F.col("do_tract")),
        })
    return out


def page_rejects(pages: DataFrame) -> DataFrame:
    """Pages whose body is not a JSON array, and objects without a trip_id."""
    parsed = _with_objects(pages)
    bad_pages = parsed.where(F.col("_objs").isNull()).select(
        "page_id", "fetched_at", F.lit(None).cast("long").alias("pos"),
        F.lit("body is not a JSON array of trip objects").alias("reason"))
    objs = parsed.where(F.col("_objs").isNotNull()).select(
        "page_id", "fetched_at", F.posexplode("_objs").alias("pos", "o"))
    bad_objs = objs.where(F.col("o").isNull() | F.col("o.trip_id").isNull()).select(
        "page_id", "fetched_at", "pos", F.lit("object without trip_id").alias("reason"))
    return bad_pages.unionByName(bad_objs)


def trip_versions(pages: DataFrame) -> DataFrame:
    """Parsed trip objects with a trip_id, in the ingest column order."""
    return page_objects(pages).where(F.col("trip_id").isNotNull()).select(*PAGE_COLUMNS)
