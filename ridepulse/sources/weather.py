"""Station weather reports: hourly and daily cleaning.

The report file is one station's log, so its size is fixed by the period
(about 30 lines a day) and never by trip volume. Carry-forward follows the file
order but runs month by month, with a one-row-per-month fix-up for months that
open with unparsable readings, so no window holds the whole log; a
multi-station feed also partitions by station.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridepulse import config
from ridepulse.functions.columns import (parse_local_time, plain_number, precip_flag,
                                         present_text, round_hour)
from ridepulse.operators.ordering import carry_forward


FILE_ORDER = ["observed_at", "line_no"]


def _month(c: str = "observed_at"):
    return F.trunc(F.col(c), "month")


def clean_hourly_reports(reports: DataFrame, threshold: float = config.WET_THRESHOLD,
                         by: list[str] | None = None) -> DataFrame:
    """Rows with an hourly temperature text, one per line: temperature carried
    forward over unparsable values, wind and rain defaulted to 0, Wet/Dry label."""
    rows = reports.where(present_text(F.col("hourly_dry_bulb_temp"))).select(
        *(by or []),
        "line_no",
        parse_local_time(F.col("report_time")).alias("observed_at"),
        plain_number(F.col("hourly_dry_bulb_temp")).alias("temp_parsed"),
        F.coalesce(plain_number(F.col("hourly_wind_speed")), F.lit(0.0)).alias("wind"),
        F.coalesce(plain_number(F.col("hourly_precip")), F.lit(0.0)).alias("precip"),
    )
    rows = carry_forward(rows, "temp_parsed", FILE_ORDER, _month(), "temp", by=by)
    return rows.select(
        *(by or []),
        "line_no", "observed_at", "temp",
        "wind", "precip",
        precip_flag(F.col("precip"), threshold).alias("precip_flag"),
    )


def snap_hourly(clean: DataFrame) -> DataFrame:
    """One row per rounded hour: the first report (in file order) rounding to it."""
    w = Window.partitionBy("hour_start").orderBy("observed_at", "line_no")
    return (clean.withColumn("hour_start", round_hour(F.col("observed_at")))
            .where(F.col("hour_start").isNotNull())
            .withColumn("_rn", F.row_number().over(w))
            .where("_rn = 1")
            .select("hour_start", "temp", "wind", "precip", "precip_flag", "line_no"))


def hourly_weather(reports: DataFrame, threshold: float = config.WET_THRESHOLD) -> DataFrame:
    return snap_hourly(clean_hourly_reports(reports, threshold))


def daily_weather(reports: DataFrame, threshold: float = config.WET_THRESHOLD) -> DataFrame:
    """One row per day from the daily summary lines; temperature carried forward,
    rain defaulted to 0, wind left null when unparsable."""
    rows = reports.where(present_text(F.col("daily_avg_dry_bulb_temp"))).select(
        "line_no",
        parse_local_time(F.col("report_time")).alias("observed_at"),
        plain_number(F.col("daily_avg_dry_bulb_temp")).alias("temp_parsed"),
        plain_number(F.col("daily_avg_wind_speed")).alias("daily_wind"),
        F.coalesce(plain_number(F.col("daily_precip")), F.lit(0.0)).alias("daily_precip"),
    )
    filled = carry_forward(rows, "temp_parsed", FILE_ORDER, _month(), "daily_temp")
    first = Window.partitionBy("day").orderBy("observed_at", "line_no")
    return (filled.withColumn("day", F.to_date("observed_at"))
            .where(F.col("day").isNotNull())
            .withColumn("_rn", F.row_number().over(first)).where("_rn = 1")
            .select("day", "daily_temp", "daily_wind", "daily_precip",
                    precip_flag(F.col("daily_precip"), threshold).alias("precip_flag")))
