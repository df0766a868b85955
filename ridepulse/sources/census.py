"""Census service replies: array-of-arrays JSON whose first element is the header."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridepulse.functions.columns import plain_number


def census_tracts(replies: DataFrame) -> DataFrame:
    """One row per tract (state || county || tract) with median income and population.

    Fields are mapped by the header's names. Non-positive or non-numeric income is
    null. When several replies carry a tract, the latest fetch wins.
    """
    exploded = replies.select(
        "fetch_id", "fetched_at",
        F.col("reply")[0].alias("header"),
        F.posexplode("reply").alias("pos", "rec"),
    ).where("pos > 0")

    def field(name: str):
        return F.try_element_at("rec", F.array_position("header", F.lit(name)).cast("int"))

    income = plain_number(field("B19013_001E"))
    population = field("B01003_001E")
    rows = exploded.select(
        "fetch_id", "fetched_at",
        F.concat(F.trim(field("state")), F.trim(field("county")), F.trim(field("tract"))).alias("zone"),
        F.when(income > 0, income).alias("median_income"),
        F.when(F.trim(population).rlike(r"^[-+]?\d+$"), F.trim(population).try_cast("bigint"))
        .alias("population"),
        field("NAME").alias("name"),
    ).where(F.col("zone").isNotNull())
    latest = Window.partitionBy("zone").orderBy(F.desc("fetched_at"), F.desc("fetch_id"))
    return (rows.withColumn("_rn", F.row_number().over(latest)).where("_rn = 1")
            .select("zone", "median_income", "population", "name"))
