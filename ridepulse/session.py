"""Where the library keeps intermediate and output tables.

Output tables live under ``ridepulse.warehouse.dir`` when set, else under the
cluster's shared ``spark.checkpoint.dir``. Nothing is ever written to a
machine-local temporary folder.
"""

from __future__ import annotations

from collections.abc import Callable
from multiprocessing.pool import ThreadPool

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

WAREHOUSE_KEY = "ridepulse.warehouse.dir"


def shared_root(spark: SparkSession) -> str:
    root = spark.conf.get(WAREHOUSE_KEY, None)
    if root:
        return root.rstrip("/")
    ckpt = spark.conf.get("spark.checkpoint.dir", None)
    if ckpt:
        return ckpt.rstrip("/") + "/ridepulse_tables"
    raise RuntimeError(
        f"set {WAREHOUSE_KEY} or spark.checkpoint.dir to a folder shared by the cluster"
    )


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Point reliable checkpoints at the shared folder named by the session."""
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        ckpt = spark.conf.get("spark.checkpoint.dir", None)
        if not ckpt:
            raise RuntimeError("spark.checkpoint.dir is not set")
        sc.setCheckpointDir(ckpt)


def table_path(spark: SparkSession, name: str) -> str:
    return f"{shared_root(spark)}/{name}"


def write_table(df: DataFrame, name: str, partition_by: list[str] | None = None,
                mode: str = "overwrite") -> DataFrame:
    """Write ``df`` as a Parquet table and return the table read back.

    Rows of a partition are brought together first, in pieces of an even size, so a task does
    not write a file for every partition.
    """
    spark = df.sparkSession
    path = table_path(spark, name)
    writer = df.write.mode(mode)
    if partition_by:
        writer = df.hint("rebalance", *partition_by).write.mode(mode).partitionBy(*partition_by)
    writer.parquet(path)
    return spark.read.parquet(path)


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` with a reliable checkpoint in the shared folder."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def side_by_side(spark: SparkSession, *jobs: Callable[[], DataFrame]) -> list[DataFrame]:
    """The results of jobs that don't need each other, run at the same time: small ones leave most cores idle."""
    ensure_checkpoint_dir(spark)
    with ThreadPool(len(jobs)) as pool:
        return pool.map(inheritable_thread_target(spark)(lambda job: job()), jobs, chunksize=1)
