"""Column -> Column helpers. All are built-in Spark expressions (no Python UDFs)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from ridepulse import config

_US_TS = r"^\s*(\d{1,2})/(\d{1,2})/(\d{4})\s+(\d{1,2}):(\d{2}):(\d{2}(?:\.\d+)?)\s*([AaPp][Mm])\s*$"
_ISO_TS = r"^\s*(\d{4})-(\d{1,2})-(\d{1,2})[T ](\d{1,2}):(\d{2})(?::(\d{2}(?:\.\d+)?))?\s*$"
# The usual spellings, whose parts have fixed places.
_USUAL_US_TS = r"^[01]\d/[0-3]\d/[12]\d{3} (?:0[1-9]|1[0-2]):[0-5]\d:[0-5]\d [AP]M$"
_USUAL_ISO_TS = r"^[12]\d{3}-[01]\d-[0-3]\dT[0-2]\d:[0-5]\d:[0-5]\d(?:\.\d{1,6})?$"
_PLAIN_NUMBER = r"^\s*[-+]?(\d+\.?\d*|\.\d+)\s*$"


def _part(c: Column, pattern: str, idx: int, kind: str = "int") -> Column:
    return F.regexp_extract(c, pattern, idx).try_cast(kind)


def _any_spelling(c: Column) -> Column:
    h12 = _part(c, _US_TS, 4)
    pm = F.upper(F.regexp_extract(c, _US_TS, 7)) == "PM"
    us = F.try_make_timestamp_ntz(
        _part(c, _US_TS, 3), _part(c, _US_TS, 1), _part(c, _US_TS, 2),
        F.when(h12.between(1, 12), (h12 % 12) + F.when(pm, 12).otherwise(0)),
        _part(c, _US_TS, 5), _part(c, _US_TS, 6, "decimal(8,6)"),
    )
    iso_sec = F.coalesce(_part(c, _ISO_TS, 6, "decimal(8,6)"), F.lit(0).cast("decimal(8,6)"))
    iso = F.try_make_timestamp_ntz(
        _part(c, _ISO_TS, 1), _part(c, _ISO_TS, 2), _part(c, _ISO_TS, 3),
        _part(c, _ISO_TS, 4), _part(c, _ISO_TS, 5), iso_sec,
    )
    return F.when(c.rlike(_US_TS), us).when(c.rlike(_ISO_TS), iso)


def parse_local_time(c: Column) -> Column:
    """Text in ``MM/dd/yyyy hh:mm:ss AM`` or ISO ``yyyy-MM-ddTHH:mm:ss[.SSS]`` form to
    a zone-less local timestamp; anything else (or an impossible date) gives null.

    The usual spellings are cut at fixed places, which takes far less time than a pattern for every part."""
    c = c.cast("string")
    at = lambda start, length: F.substring(c, start, length)
    hour = at(12, 2).try_cast("int") % 12 + F.when(at(21, 1) == "P", 12).otherwise(0)
    usual_us = F.concat(at(7, 4), F.lit("-"), at(1, 2), F.lit("-"), at(4, 2), F.lit("T"), hour.cast("string"), at(14, 6))
    # As a lambda, the other spellings stay out of the code generated for a filter, which would grow too large to be compiled.
    other = F.transform(F.array(c), _any_spelling)[0]
    return (F.when(c.rlike(_USUAL_US_TS), usual_us.try_cast("timestamp_ntz"))
            .when(c.rlike(_USUAL_ISO_TS), c.try_cast("timestamp_ntz"))
            .otherwise(other))


def clean_tract(c: Column) -> Column:
    """Trim a tract id; reduce a float spelling ('17031839100.0', '1.70318391E10') to digits."""
    t = F.trim(c.cast("string"))
    as_decimal = t.try_cast("double").try_cast("decimal(20,0)").cast("string")
    return (
        F.when(t.rlike(r"^\d+$"), t)
        .when(t.rlike(r"^\d+\.0*$"), F.regexp_extract(t, r"^(\d+)", 1))
        .when(t.rlike(r"^[-+]?\d+(\.\d+)?[eE][-+]?\d+$"), as_decimal)
    )


def plain_number(c: Column) -> Column:
    """The value of text that is a plain decimal number; null for anything else
    ('T', '31s', '*', empty)."""
    c = c.cast("string")
    return F.when(c.rlike(_PLAIN_NUMBER), F.trim(c).try_cast("double"))


def present_text(c: Column) -> Column:
    """True when the text is neither null nor blank."""
    return c.isNotNull() & (F.trim(c) != "")


def floor_hour(ts: Column) -> Column:
    """Truncate a timestamp_ntz to the hour, without any time-zone conversion."""
    return ts - F.make_dt_interval(F.lit(0), F.lit(0), F.minute(ts), F.date_part(F.lit("SECOND"), ts))


def round_hour(ts: Column) -> Column:
    """Nearest hour; an exact half hour goes to the even hour."""
    h0 = floor_hour(ts)
    into = F.minute(ts) * 60 + F.date_part(F.lit("SECOND"), ts)
    up = (into > 1800) | ((into == 1800) & (F.hour(h0) % 2 == 1))
    return F.when(up, h0 + F.expr("INTERVAL 1 HOUR")).otherwise(h0)


def weekday(ts: Column) -> Column:
    """Day of week with Monday = 0 ... Sunday = 6."""
    return F.weekday(ts)


def is_holiday(ts: Column, dates: Sequence[str] = config.HOLIDAYS) -> Column:
    return F.coalesce(F.to_date(ts).isin([F.lit(d).cast("date") for d in dates]), F.lit(False))


# Parts of the day in time order, with the last hour of each.
DAY_PERIODS = {"earlymorning": 6, "morning": 10, "midday": 14, "afternoon": 17, "evening": 20, "lateevening": 23}


def day_period(hour: Column) -> Column:
    """Label of the part of day: 0-6, 7-10, 11-14, 15-17, 18-20, 21-23."""
    return F.coalesce(*[F.when(hour.between(0, last), name) for name, last in DAY_PERIODS.items()])


def ride_length(miles: Column) -> Column:
    """Right-closed distance bands (-1, 1], (1, 5], (5, 20], (20, 100]; null beyond."""
    return (
        F.when((miles > -1) & (miles <= 1), "0-1")
        .when((miles > 1) & (miles <= 5), "1-5")
        .when((miles > 5) & (miles <= 20), "5-20")
        .when((miles > 20) & (miles <= 100), "20+")
    )


# Tip-to-fare bands: left-closed lower edges and their labels, in band order.
TIP_BAND_EDGES = (0.0, 0.001, 0.05, 0.1, 0.2, 0.5, 1.0, 1000.0)
TIP_BAND_LABELS = ("None", "0-5%", "5-10%", "10-20%", "20-50%", "50-100%", ">100%")


def tip_band(ratio: Column) -> Column:
    out = None
    for lo, hi, label in zip(TIP_BAND_EDGES[:-1], TIP_BAND_EDGES[1:], TIP_BAND_LABELS):
        cond = (ratio >= lo) & (ratio < hi)
        out = F.when(cond, label) if out is None else out.when(cond, label)
    return out


def precip_flag(precip: Column, threshold: float = config.WET_THRESHOLD,
                inclusive: bool = False) -> Column:
    wet = precip >= threshold if inclusive else precip > threshold
    return F.when(wet, "Wet").otherwise("Dry")


def hash_uniform(seed: str | Column, key: Column) -> Column:
    """Reproducible uniform in [0, 1): first 8 hex digits of md5('seed:key') / 2^32."""
    seed_col = seed if isinstance(seed, Column) else F.lit(str(seed))
    digest = F.md5(F.concat_ws(":", seed_col, key.cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint").cast("double") / float(2**32)


def airport_tract(zone: Column, tracts: Sequence[str] = config.AIRPORT_TRACTS) -> Column:
    return F.coalesce(zone.isin(list(tracts)), F.lit(False))


def airport_area(area: Column, areas: Sequence[int] = config.AIRPORT_AREAS) -> Column:
    return F.coalesce(area.isin(list(areas)), F.lit(False))


def title_case(c: Column) -> Column:
    """Trim and capitalise each word: 'far north ' -> 'Far North'."""
    return F.initcap(F.lower(F.regexp_replace(F.trim(c), r"\s+", " ")))
