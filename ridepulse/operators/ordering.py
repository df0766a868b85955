"""Global row positions without funnelling rows through one partition.

``with_row_index`` range-partitions on the full (unique) ordering key, sorts
within partitions, and checkpoints the result so partition boundaries are
fixed. Only one count per partition reaches the driver; each row's position
is its partition's offset plus its rank inside the partition. A unique
tiebreaker in the key lets the range partitioner split even a value that
holds a third of all rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridepulse.session import cut_lineage


def with_row_index(df: DataFrame, order: list[Column | str], index_col: str = "row_index",
                   num_partitions: int | None = None) -> DataFrame:
    """Add a 1-based position in the total order ``order`` (which must be unique)."""
    spark = df.sparkSession
    # Without a number, adaptive execution fits the partitions to the rows: every later step has a task for each of them.
    dealt = df.repartitionByRange(num_partitions, *order) if num_partitions else df.repartitionByRange(*order)
    sorted_df = (dealt.sortWithinPartitions(*order)
                 .withColumn("_pid", F.spark_partition_id())
                 .withColumn("_mid", F.monotonically_increasing_id()))
    fixed = cut_lineage(sorted_df)
    counts = fixed.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"), F.min("_mid").alias("_base"))
    rows = sorted(counts.collect(), key=lambda r: r["_pid"])
    offsets, running = [], 0
    for r in rows:
        offsets.append((r["_pid"], running, r["_base"]))
        running += r["_n"]
    if not offsets:
        return fixed.drop("_pid", "_mid").withColumn(index_col, F.lit(None).cast("bigint"))
    off = spark.createDataFrame(offsets, "_pid int, _off long, _base long")
    return (fixed.join(F.broadcast(off), "_pid")
            .withColumn(index_col, F.col("_off") + (F.col("_mid") - F.col("_base")) + 1)
            .drop("_pid", "_mid", "_off", "_base"))


def running_total(df: DataFrame, order: list[Column | str], amount: str, out: str) -> DataFrame:
    """Add ``out``: the sum of ``amount`` over all earlier rows in the total order ``order`` (unique).

    Rows are range-partitioned on the order and summed within partitions; one sum per
    partition reaches the driver.
    """
    spark = df.sparkSession
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    fixed = cut_lineage(df.repartitionByRange(n, *order).withColumn("_pid", F.spark_partition_id()))
    offsets, running = [], 0
    for part, total in sorted(fixed.groupBy("_pid").agg(F.sum(amount)).collect()):
        offsets.append((part, running))
        running += total
    earlier = Window.partitionBy("_pid").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return (fixed.join(F.broadcast(spark.createDataFrame(offsets, "_pid int, _off long")), "_pid")
            .withColumn(out, F.col("_off") + F.coalesce(F.sum(amount).over(earlier), F.lit(0))).drop("_pid", "_off"))


def carry_forward(df: DataFrame, value: str, order: list[str], bucket: Column, out: str,
                  by: list[str] | None = None) -> DataFrame:
    """Add ``out``: the last non-null ``value`` at or before each row in the total
    order ``order`` (within each ``by`` group), without putting a whole group in
    one ordered window partition.

    ``bucket`` must not decrease along ``order`` (a month of the timestamp, say).
    Each bucket carries forward on its own window partition; a row still null
    there takes the last value of the nearest earlier bucket, looked up in a
    table of one row per bucket.
    """
    by = by or []
    within = (Window.partitionBy(*by, "_bucket").orderBy(*order)
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    keyed = df.withColumn("_bucket", bucket)
    local = keyed.withColumn("_local", F.last(value, ignorenulls=True).over(within))
    tails = (keyed.groupBy(*by, "_bucket")
             .agg(F.max_by(F.col(value), F.when(F.col(value).isNotNull(), F.struct(*order)))
                  .alias("_tail")))
    earlier = Window.partitionBy(*by).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    carry = tails.select(*by, "_bucket", F.last("_tail", ignorenulls=True).over(earlier).alias("_carry"))
    # Rows without a bucket sort first and have nothing earlier, so an equi-join
    # that leaves them unmatched gives them the right (null) carry.
    return (local.join(F.broadcast(carry), [*by, "_bucket"], "left")
            .withColumn(out, F.coalesce(F.col("_local"), F.col("_carry")))
            .drop("_bucket", "_local", "_carry"))


def next_value(df: DataFrame, ts: str, bucket: Column, out: str) -> DataFrame:
    """Add ``out``: the next larger ``ts`` in the table (null for the last row).

    ``ts`` must be unique and non-null, and ``bucket`` must not decrease with it.
    The next value inside a bucket comes from a window partitioned by bucket; the
    last row of a bucket takes the first value of the following bucket.
    """
    keyed = df.withColumn("_bucket", bucket)
    local = keyed.withColumn("_local", F.lead(ts).over(Window.partitionBy("_bucket").orderBy(ts)))
    heads = keyed.groupBy("_bucket").agg(F.min(ts).alias("_head"))
    following = heads.select("_bucket", F.lead("_head").over(Window.orderBy("_bucket")).alias("_next"))
    return (local.join(F.broadcast(following), "_bucket", "left")
            .withColumn(out, F.coalesce(F.col("_local"), F.col("_next")))
            .drop("_bucket", "_local", "_next"))
