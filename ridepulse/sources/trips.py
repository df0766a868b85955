"""Trip records: parse, validate and deduplicate.

A record is valid when its start parses, fare > 0 and trip_miles > 0 (a null
counts as not valid). Repeated deliveries carry the same trip_id and identical
values, so one row per trip_id is kept. Deduplication is one shuffle keyed by
trip_id, a uniformly hashed key that no tract skew can concentrate.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridepulse.functions.columns import clean_tract, parse_local_time

# Columns of a cleaned trip, in table order.
CLEAN_COLUMNS = [
    "trip_id", "trip_start", "trip_end", "start_date", "trip_seconds", "trip_miles",
    "pu_zone", "do_zone", "pu_area", "do_area", "fare", "tip", "extra_charges",
    "trip_total", "shared_authorized", "trips_pooled", "pu_lat", "pu_lon", "do_lat",
    "do_lon",
]


def parse_trips(raw: DataFrame) -> DataFrame:
    """Typed trip columns: local timestamps and cleaned tract ids; other columns kept."""
    start = parse_local_time(F.col("trip_start"))
    return raw.withColumns({
        "trip_start_text": F.col("trip_start"),
        "trip_start": start,
        "trip_end": parse_local_time(F.col("trip_end")),
        "start_date": F.to_date(start),
        "pu_zone": clean_tract(F.col("pu_tract")),
        "do_zone": clean_tract(F.col("do_tract")),
    })


def _defaults(start, fare, miles):
    return (F.col("trip_start") if start is None else start, F.col("fare") if fare is None else fare,
            F.col("trip_miles") if miles is None else miles)


def invalid_reason(start: Column | None = None, fare: Column | None = None,
                   miles: Column | None = None) -> Column:
    """Why a parsed record is rejected; null for a valid record."""
    start, fare, miles = _defaults(start, fare, miles)
    return (
        F.when(start.isNull(), "unparsable trip_start")
        .when(fare.isNull(), "missing fare")
        .when(fare <= 0, "fare not positive")
        .when(miles.isNull(), "missing trip_miles")
        .when(miles <= 0, "trip_miles not positive")
    )


def is_valid(start: Column | None = None, fare: Column | None = None,
             miles: Column | None = None) -> Column:
    start, fare, miles = _defaults(start, fare, miles)
    return start.isNotNull() & (fare > 0) & (miles > 0)


def valid_trips(raw: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per trip_id among valid records.

    Repeated deliveries are identical rows, so deduplication is a hash aggregate on
    the whole (projected) row: map-side partial aggregation and no sort.
    ``columns`` restricts the output (trip_id is always kept) so that only the
    needed columns cross the deduplication shuffle.
    """
    parsed = parse_trips(raw).where(is_valid())
    keep = ["trip_id"] + [c for c in (columns or CLEAN_COLUMNS + ["pu_wkt", "do_wkt"]) if c != "trip_id"]
    return parsed.select(*keep).distinct()


def started_trips(raw: DataFrame, columns: list[str]) -> DataFrame:
    """One row per trip_id among all records with a parsable start, valid or not."""
    parsed = parse_trips(raw).where(F.col("trip_start").isNotNull())
    keep = ["trip_id"] + [c for c in columns if c != "trip_id"]
    return parsed.select(*keep).distinct()
