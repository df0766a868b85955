"""Load raw tables from a folder of Parquet files, each with its declared schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ridepulse.sources import schemas


def table_location(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one raw table (``<data_dir>/<name>.parquet``) with its declared schema."""
    return spark.read.schema(schemas.BY_NAME[name]).parquet(table_location(data_dir, name))


def export_csv(df: DataFrame, path: str) -> None:
    """Write an extract as a CSV folder with a header row, replacing an earlier one."""
    (df.write.mode("overwrite").option("header", True)
     .option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss").csv(path))
