"""What jobs over vectors share: usable vectors, matrices of a batch, and sums over all tasks."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def finite(vector: Column | str) -> Column:
    """Whether a vector is there and all its components are finite numbers."""
    known = F.forall(vector, lambda c: F.coalesce(F.abs(c.cast("double")) < float("inf"), F.lit(False)))
    return F.coalesce(known, F.lit(False))


def scaled(vector: Column | str, factor: int, offset: int = 0) -> Column:
    """Every component x as the integer floor(factor * x) + offset, kept within 2**40 of the offset."""
    whole = lambda c: F.floor(F.greatest(F.least(c.cast("double") * factor, F.lit(2.0 ** 40)), F.lit(-2.0 ** 40))).cast("long")
    return F.transform(vector, lambda c: whole(c) + F.lit(offset).cast("long"))


def matrix(column: pa.Array) -> np.ndarray:
    """A batch's vectors, which have the same length, as rows of a matrix."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def added(partials: DataFrame, column: str, shape: tuple[int, ...]) -> np.ndarray:
    """Add up the arrays in ``column`` component by component; only the total reaches the driver."""
    rows = (partials.where(F.col(column).isNotNull()).select(F.posexplode(column))
            .groupBy("pos").agg(F.sum("col").alias("total")).collect())
    kind = np.int64 if dict(partials.dtypes)[column] == "array<bigint>" else np.float64
    total = np.zeros(int(np.prod(shape)), kind)
    for pos, value in rows:
        total[pos] = value
    return total.reshape(shape)
