"""Backward as-of join: attach to each left row the latest right row at or before it.

Spark has no as-of join in the DataFrame API, and a range join on a single
station has no equi-key, so a plain non-equi join would be a nested loop. The
right side (reports) is turned into validity intervals [t_j, t_{j+1}) and each
interval is exploded into the hour buckets it overlaps. The left side then
joins on its own hour bucket plus the interval condition: an equi-join whose
right side is small, checked and broadcast, so the large left side is never
shuffled or sorted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridepulse.functions.columns import floor_hour
from ridepulse.operators.broadcast import broadcast_if_small
from ridepulse.operators.ordering import next_value


def asof_join(left: DataFrame, right: DataFrame, left_ts: str, right_ts: str,
              tiebreak: str, right_cols: list[str]) -> DataFrame:
    """Left join each ``left`` row to the right row with the largest ``right_ts`` <=
    ``left[left_ts]``; among equal times the one with the largest ``tiebreak`` wins.

    No tolerance: rows earlier than every right row keep nulls. Row count is kept.
    """
    keep = [c for c in dict.fromkeys([right_ts, tiebreak] + right_cols)]
    latest_per_time = Window.partitionBy(right_ts).orderBy(F.desc(tiebreak))
    r = (right.where(F.col(right_ts).isNotNull()).select(*keep)
         .withColumn("_rn", F.row_number().over(latest_per_time)).where("_rn = 1").drop("_rn"))
    # Each report is valid until the next one; found month by month.
    r = next_value(r, right_ts, F.trunc(F.col(right_ts), "month"), "_valid_to")
    # Hour of the latest report: later left rows look it up in that bucket.
    last_bucket = r.agg(floor_hour(F.max(right_ts))).scalar()
    end = F.coalesce(F.col("_valid_to") - F.expr("INTERVAL 1 MICROSECOND"), F.col(right_ts))
    r = r.withColumn("_bucket", F.explode(F.sequence(
        floor_hour(F.col(right_ts)), floor_hour(end), F.expr("INTERVAL 1 HOUR"))))
    r = r.withColumnsRenamed({c: f"_r_{c}" for c in keep} | {"_valid_to": "_r_valid_to",
                                                              "_bucket": "_r_bucket"})
    r = broadcast_if_small(r)
    lb = F.least(floor_hour(F.col(left_ts)), last_bucket)
    cond = ((lb == F.col("_r_bucket"))
            & (F.col(f"_r_{right_ts}") <= F.col(left_ts))
            & (F.col("_r_valid_to").isNull() | (F.col(left_ts) < F.col("_r_valid_to"))))
    joined = left.join(r, cond, "left")
    return joined.select(*left.columns, *[F.col(f"_r_{c}").alias(c) for c in keep
                                          if c not in left.columns])
