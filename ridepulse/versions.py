"""Partitioned tables that change in one step.

A table's folder holds ``data``, partitioned by the commit that wrote the files and by one column, and
``commits``, which has a row for each partition that a commit replaced. A partition's content is what the last
commit that names it wrote. New files count only once their commit is listed, and a list is a single
file that appears at once. So readers see a change whole or not at all, and a job that is stopped before the end leaves
the table as it was. Old files stay. One job at a time may write to a table.
"""

from __future__ import annotations

import uuid
from urllib.parse import unquote

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

COMMITS = "part string, commit string, number long"


def _read(spark: SparkSession, schema: StructType | str, base: str, *folders: str) -> DataFrame:
    """Parquet folders below ``base``; no rows if there is no such folder."""
    try:
        return spark.read.schema(schema).option("basePath", base).parquet(*folders or [base])
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return spark.createDataFrame([], schema)
        raise


def _last_commits(spark: SparkSession, path: str) -> list[Row]:
    """``part``, ``commit`` and ``number`` of every partition that the table has had; ``commit`` is null for an emptied one."""
    last = F.max_by(F.struct("commit", "number"), "number").alias("last")
    return _read(spark, COMMITS, f"{path}/commits").groupBy("part").agg(last).select("part", "last.*").collect()


def replace_table(df: DataFrame, path: str, by: str, placed: bool = False) -> None:
    """Make ``df`` the whole content of the table, new or not; see ``replace_partitions``."""
    spark = df.sparkSession
    replace_partitions(df, path, by, spark.createDataFrame([(p["part"],) for p in _last_commits(spark, path)], f"{by} string"), placed)


def replace_partitions(df: DataFrame, path: str, by: str, touched: DataFrame | None = None, placed: bool = False) -> None:
    """Replace the partitions that ``df`` has rows of and those of the values ``by`` in ``touched``; the others stay.

    A partition that is touched but has no rows in ``df`` becomes empty. ``df`` may read the table itself.
    ``placed`` says that the rows of a partition lie together already, as the table's own do: they are written without a shuffle.
    ``by`` is a date, or another type whose text can name a folder, and never null.
    """
    spark, commit = df.sparkSession, uuid.uuid4().hex
    number = max((p["number"] for p in _last_commits(spark, path)), default=0) + 1
    rows = df if placed else df.hint("rebalance", by)
    (rows.withColumn("_commit", F.lit(commit)).write.mode("append")
     .partitionBy("_commit", by).parquet(f"{path}/data"))
    # Folders name the partitions that were written, so the new files need not be opened to find them.
    files = _read(spark, df.schema, f"{path}/data", f"{path}/data/_commit={commit}").inputFiles()
    written = {unquote(file.split("/")[-2]).removeprefix(f"{by}=") for file in files}
    replaced = spark.createDataFrame([(part, commit) for part in sorted(written)], "part string, commit string")
    if touched is not None:
        replaced = replaced.join(touched.select(F.col(by).cast("string").alias("part")).distinct(), "part", "full")
    replaced.withColumn("number", F.lit(number).cast("long")).coalesce(1).write.mode("append").parquet(f"{path}/commits")


def read_current(spark: SparkSession, path: str, by: str, schema: StructType | str) -> DataFrame:
    """The table as its last commit left it. Only current files are listed and read."""
    folders = [f"{path}/data/_commit={p['commit']}/{by}={p['part']}" for p in _last_commits(spark, path) if p["commit"]]
    columns = spark.createDataFrame([], schema).columns
    return (_read(spark, schema, f"{path}/data", *folders) if folders else spark.createDataFrame([], schema)).select(columns)
