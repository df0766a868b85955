"""Helpers for idempotent micro-batch writes into Parquet tables."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from ridepulse.session import cut_lineage, table_path


def stream_root(spark: SparkSession, kind: str, source: str) -> str:
    """Folder of one stream's tables and checkpoint, distinct per source."""
    digest = hashlib.md5(source.encode()).hexdigest()[:12]
    return table_path(spark, f"streams/{kind}_{digest}")


def read_or_none(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return None


def read_like(df: DataFrame, path: str) -> DataFrame:
    """The table at ``path`` with the columns of ``df``, empty while no row has been written to it."""
    return df.sparkSession.read.schema(df.schema).parquet(path)


def gathered(df: DataFrame, partition_by: list[str]) -> DataFrame:
    """Bring the rows of a partition together, in pieces of an even size, so that few files are written."""
    return df.hint("rebalance", *partition_by)


def overwrite_partitions(df: DataFrame, path: str, partition_by: list[str]) -> None:
    """Replace exactly the partitions present in ``df`` (others are left alone). Rows are written where they lie; see ``gathered``."""
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partition_by).parquet(path))


def rewrite_partitions(df: DataFrame, path: str, partition_by: list[str]) -> None:
    """Like ``overwrite_partitions`` for content derived from the table itself: the
    new content is checkpointed first so the table is not read while overwritten."""
    overwrite_partitions(gathered(cut_lineage(df), partition_by), path, partition_by)


def values_of_batch(spark: SparkSession, path: str, by: str, batch_id: int) -> list[str]:
    """The values of ``by`` for which a batch has written rows to a table partitioned by it and ``batch_id``.

    The folders of the batch's files name them, so no rows are read. ``by`` is a date, or another type whose text can name a folder.
    """
    written = read_or_none(spark, f"{path}/{by}=*/batch_id={batch_id}")
    return [] if written is None else sorted({file.split("/")[-3].removeprefix(f"{by}=") for file in written.inputFiles()})


def earlier_batches(df: DataFrame | None, batch_id: int) -> DataFrame | None:
    return None if df is None else df.where(F.col("batch_id") < batch_id)


def file_source(data_dir: str, name: str) -> str:
    """Glob naming exactly ``<data_dir>/<name>.parquet`` for a file stream source."""
    return f"{data_dir.rstrip('/')}/{name[:-1]}[{name[-1]}].parquet"
