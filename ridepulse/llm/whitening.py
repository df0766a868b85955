"""Whitening components of vectors by shifted Cholesky QR.

The centred vectors form a tall matrix A. A pass over them adds up the small matrix QᵀQ of their current
form Q = A R⁻¹, whose Cholesky factor then multiplies R. The first factor is shifted, so that it exists
even for nearly dependent columns; two more passes make Q orthogonal to working precision. The
singular values and vectors of R are then those of A. Covariances would square A's condition number; R does not.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridepulse.llm.vectors import added, matrix

PASSES = 3
NO_VARIANCE = 1e-11  # of the largest singular value: what rounding leaves where the vectors don't vary


@dataclass
class Whitening:
    """A fitted transform: ``components`` has unit rows by falling ``variances``."""

    n: int
    sums: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    total_variance: float

    def centred(self, rows: np.ndarray) -> np.ndarray:
        """Integer rows less the mean; the whole part is taken off exactly."""
        return (rows - self.sums // self.n) - (self.sums % self.n) / self.n

    def apply(self, rows: np.ndarray) -> np.ndarray:
        """Whitened rows; NaN for a component without variance."""
        scale = np.sqrt(np.where(self.variances > 0, self.variances, np.nan))
        return self.centred(rows) @ self.components.T / scale


def _gram(vectors: DataFrame, form: Callable[[np.ndarray], np.ndarray], width: int) -> np.ndarray:
    """The sum of QᵀQ over the rows that ``form`` makes of the vectors, with a last column of ones."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width + 1, width + 1))
        for batch in batches:
            if len(batch):
                rows = form(matrix(batch["vector"]))
                rows = np.column_stack([rows, np.ones(len(rows))])
                total += rows.T @ rows
        yield pa.RecordBatch.from_arrays([pa.array([total.ravel()], pa.list_(pa.float64()))], ["gram"])

    return added(vectors.select("vector").mapInArrow(run, "gram array<double>"), "gram", (width + 1, width + 1))


def _factor(gram: np.ndarray, shift: float) -> np.ndarray:
    """The upper Cholesky factor of a matrix plus ``shift`` on its diagonal; more is added only if it has none."""
    while True:
        try:
            return np.linalg.cholesky(gram + shift * np.eye(len(gram))).T
        except np.linalg.LinAlgError:
            shift = max(10 * shift, 1e-15 * np.trace(gram), 1e-300)


def fit_whitening(vectors: DataFrame, components: int) -> Whitening | None:
    """Fit on all of ``vector``: arrays of integers (long) of one length. None without rows.

    Repeated rows count each. Where the vectors vary in fewer directions than asked for, the other
    components have variance 0.
    """
    dims = vectors.agg(F.max(F.size("vector"))).first()[0] or 0
    if dims < 1:
        return None

    def column_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(dims + 1, np.int64)
        for batch in batches:
            total += [*matrix(batch["vector"]).sum(0), len(batch)] if len(batch) else 0
        yield pa.RecordBatch.from_arrays([pa.array([total], pa.list_(pa.int64()))], ["sums"])

    *sums, n = added(vectors.select("vector").mapInArrow(column_sums, "sums array<long>"), "sums", (dims + 1,))
    model = Whitening(int(n), np.array(sums), np.eye(dims), np.ones(dims), 0.0)
    r, factors = np.eye(dims), []

    def orthogonal(rows: np.ndarray) -> np.ndarray:
        """The centred rows times the inverse of every factor so far, by triangular solves."""
        rows = model.centred(rows).T
        for factor in factors:
            rows = np.linalg.solve(factor.T, rows)
        return rows.T

    for number in range(PASSES):
        gram = _gram(vectors, orthogonal, dims)[:-1, :-1]
        # The shift that keeps a first factorisation of n rows from breaking down (11 (nd + d(d + 1)) u |A|²).
        shift = 11 * (n * dims + dims * (dims + 1)) * np.finfo(float).eps / 2 * np.linalg.norm(gram, 2) if number == 0 else 0.0
        factors.append(_factor(gram, shift))
        r = factors[-1] @ r
    _, singular, directions = np.linalg.svd(r)
    singular[singular <= NO_VARIANCE * max(singular[0], 1e-300)] = 0
    variances = singular ** 2 / n
    model.components, model.variances, model.total_variance = directions[:components], variances[:components], float(variances.sum())
    return model


def identity_error(vectors: DataFrame, model: Whitening) -> float | None:
    """How far the whitened vectors' covariance is from the identity at most, over components with variance."""
    kept = int((model.variances > 0).sum())
    if not kept:
        return None
    total = _gram(vectors, lambda rows: model.apply(rows)[:, :kept], kept)
    mean = total[-1, :-1] / model.n
    return float(np.abs(total[:-1, :-1] / model.n - np.outer(mean, mean) - np.eye(kept)).max())


def whiten(vectors: DataFrame, model: Whitening) -> DataFrame:
    """``vectors`` with ``whitened``: an array of one value per component, null where it has no variance."""
    @F.arrow_udf("array<double>")
    def apply(column: pa.Array) -> pa.Array:
        values = model.apply(matrix(column)) if len(column) else np.zeros((0, len(model.variances)))
        ends = np.arange(len(column) + 1, dtype=np.int32) * values.shape[1]
        return pa.ListArray.from_arrays(pa.array(ends), pa.array(values.ravel(), from_pandas=True))

    return vectors.withColumn("whitened", apply("vector"))
