"""What jobs with Python tasks over texts share: broadcast objects and the size of their batches."""

from __future__ import annotations

import gc
import pickle
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from typing import TypeVar

from pyspark import cloudpickle
from pyspark.sql import SparkSession

T = TypeVar("T")


def share(spark: SparkSession, value: T) -> Callable[[], T]:
    """Broadcast ``value``; the function returned gives it back in a task.

    A Python worker unpacks it once and hands the same object to all its later tasks, so what the
    object has cached stays warm.
    """
    packed = spark.sparkContext.broadcast(cloudpickle.dumps(value))

    def get() -> T:
        held = vars(packed)
        if "unpacked" not in held:
            gc.collect()  # what earlier jobs shared may be large, and is freed only now
            held["unpacked"] = pickle.loads(packed.value)
        return held["unpacked"]

    return get


def limit_batches(spark: SparkSession, rows: int = 1_000) -> None:
    """Hand at most this many rows at once to Python tasks, from now on in this session.

    Spark's default of 10,000 suits numbers. As many texts, held by Spark and by Python, would take
    hundreds of megabytes in every task.
    """
    key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(spark.conf.get(key)) <= rows:
        spark.conf.set(key, str(rows))


@contextmanager
def small_batches(spark: SparkSession, rows: int = 1_000) -> Iterator[None]:
    """As ``limit_batches``, but only for the jobs that run within."""
    key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(key)
    limit_batches(spark, rows)
    try:
        yield
    finally:
        spark.conf.set(key, before)
