"""Cluster vectors around moving centroids, measuring only those that may change their cluster.

A vector's gap is the distance to its second nearest centroid less that to its own. Moving centroids
can narrow it by no more than the own centroid's move and the largest move of another. Every
cluster adds these up as its drift, and keeps its vectors in a heap by gap plus the drift at that
time. A round pops the vectors whose entry the drift has reached and measures only these against
all centroids. All arithmetic that decides is on integers, so results are exact.

Vectors lie in blocks, written once as a table bucketed by block number. A round joins them with their
heaps, which are small: only the heaps are shuffled and written anew.
"""

from __future__ import annotations

import heapq
import uuid
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridepulse.llm.vectors import added, matrix
from ridepulse.session import cut_lineage, table_path

BLOCK_ROWS = 2_048
ENTRY = np.dtype([("gap", "f8"), ("row", "i4")])
HEAPS = "block long, heaps array<binary>, change array<long>"


class Clusters(NamedTuple):
    """``members``: vec_id, cluster, distance (squared). ``centroids``: cluster, centroid."""

    members: DataFrame
    centroids: DataFrame


def squared_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Exact squared distances between integer vectors, a row per point."""
    largest = max(int(np.abs(points).max(initial=0)), int(np.abs(centroids).max(initial=0)))
    if points.shape[1] * (2 * largest) ** 2 < 2 ** 53:  # then doubles are exact
        p, c = points.astype(np.float64), centroids.astype(np.float64)
        return ((p * p).sum(1)[:, None] - 2 * p @ c.T + (c * c).sum(1)).astype(np.int64)
    return np.stack([((points - c) ** 2).sum(1) for c in centroids], axis=1)


class Block:
    """Some vectors with the heaps of their clusters; a new block's vectors are all still to be measured."""

    def __init__(self, points: np.ndarray, k: int, heaps: list[bytes] | None = None):
        self.points, self.fresh = points, heaps is None
        self.heaps = [np.frombuffer(h, ENTRY).tolist() for h in heaps] if heaps else [[] for _ in range(k)]

    def reassign(self, centroids: np.ndarray, drift: np.ndarray) -> np.ndarray:
        """Measure the vectors whose gap has expired; returns the change of every cluster's sum and count."""
        old, rows = [], []
        for c, heap in enumerate(self.heaps):
            while heap and heap[0][0] <= drift[c]:
                rows.append(heapq.heappop(heap)[1])
                old.append(c)
        rows = np.arange(len(self.points)) if self.fresh else np.array(rows, np.int64)
        change = np.zeros((len(centroids), self.points.shape[1] + 1), np.int64)
        if not len(rows):
            return change
        popped = self.points[rows]
        squared = squared_distances(popped, centroids)
        new = squared.argmin(1)  # of equal distances, the first
        near = np.sqrt(np.sort(squared, axis=1)[:, :2].astype(np.float64))
        gaps = near[:, 1] - near[:, 0] if len(centroids) > 1 else np.full(len(rows), np.inf)
        gaps += drift[new] - 1e-9 * (near.sum(1) + drift[new])  # less what rounding may have added
        for row, c, gap in zip(rows.tolist(), new.tolist(), gaps.tolist()):
            heapq.heappush(self.heaps[c], (gap, row))
        counted = np.column_stack([popped, np.ones(len(rows), np.int64)])
        for sign, owner in ((1, new), (-1, np.array(old, np.int64))):
            for c in np.unique(owner):
                change[c] += sign * counted[owner == c].sum(0)
        self.fresh = False
        return change

    def packed(self) -> list[bytes]:
        return [np.array(h, ENTRY).tobytes() for h in self.heaps]

    def owners(self) -> np.ndarray:
        """Each vector's cluster."""
        found = np.zeros(len(self.points), np.int32)
        for c, heap in enumerate(self.heaps):
            found[[row for _, row in heap]] = c
        return found


def _write_blocks(vectors: DataFrame, name: str) -> DataFrame:
    """``block``, ``ids``, ``points``: the vectors in blocks, as a table bucketed by block."""
    id_type = vectors.schema["vec_id"].dataType.simpleString()

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        for batch in batches:
            for start in range(0, len(batch), BLOCK_ROWS):
                part = batch.slice(start, BLOCK_ROWS)
                points = matrix(part["vector"])
                small = points.astype(np.int32) if np.abs(points).max(initial=0) < 2 ** 31 else points
                ids = pa.ListArray.from_arrays(pa.array([0, len(part)], pa.int32()), part["vec_id"])
                yield pa.RecordBatch.from_arrays([pa.array([number], pa.int64()), ids, pa.array([small.tobytes()])], ["block", "ids", "points"])
                number += 1

    blocks = vectors.select("vec_id", "vector").mapInArrow(pack, f"block long, ids array<{id_type}>, points binary")
    buckets = int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    (blocks.repartition(buckets, "block").write.bucketBy(buckets, "block")
     .option("path", table_path(vectors.sparkSession, name)).saveAsTable(name))
    return vectors.sparkSession.table(name)


def cluster_vectors(vectors: DataFrame, start: list[list[int]], rounds: int) -> Clusters:
    """Move the centroids ``start`` for some rounds and assign every vector to the nearest.

    ``vectors`` has ``vec_id`` and ``vector``, an array of integers (long) as long as the centroids.
    A round assigns all vectors by squared distance, of equal ones to the smaller number, and then
    moves every centroid to the floor of its vectors' mean. A centroid without vectors stays. Repeated
    rows count each. Without vectors or centroids, no row comes back; other columns are ignored.
    """
    spark, k = vectors.sparkSession, len(start)
    id_type = vectors.schema["vec_id"].dataType.simpleString()
    members, table = f"vec_id {id_type}, cluster int, distance long", "cluster int, centroid array<long>"
    if not start:
        return Clusters(spark.createDataFrame([], members), spark.createDataFrame([], table))
    centroids, drift = np.array(start, np.int64), np.zeros(k)
    dims = centroids.shape[1]
    sums = np.zeros((k, dims + 1), np.int64)
    name, heaps = f"vector_blocks_{uuid.uuid4().hex}", None
    blocks = _write_blocks(vectors, name)

    def opened(batch: pa.RecordBatch) -> Iterator[tuple[int, pa.Scalar, Block]]:
        for i, (block, ids, points) in enumerate(zip(batch["block"], batch["ids"], batch["points"])):
            raw, n = points.as_py(), len(ids.values)
            held = np.frombuffer(raw, f"i{len(raw) // (n * dims)}").reshape(n, dims).astype(np.int64)
            yield block.as_py(), ids, Block(held, k, batch["heaps"][i].as_py() if "heaps" in batch.schema.names else None)

    def measured(centroids: np.ndarray, drift: np.ndarray):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = np.zeros((k, dims + 1), np.int64)
            row = lambda *values: pa.RecordBatch.from_arrays(
                [pa.array([v], t) for v, t in zip(values, (pa.int64(), pa.list_(pa.binary()), pa.list_(pa.int64())))], ["block", "heaps", "change"])
            for batch in batches:
                for number, _, block in opened(batch):
                    total += block.reassign(centroids, drift)
                    yield row(number, block.packed(), None)
            yield row(None, None, total.ravel())  # one for the task; as it has no block, it joins none
        return run

    def assigned(centroids: np.ndarray, drift: np.ndarray):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for _, ids, block in opened(batch):
                    block.reassign(centroids, drift)
                    owners = block.owners()
                    distance = ((block.points - centroids[owners]) ** 2).sum(1)
                    yield pa.RecordBatch.from_arrays([ids.values, pa.array(owners), pa.array(distance)], ["vec_id", "cluster", "distance"])
        return run

    for _ in range(rounds):
        held = blocks if heaps is None else blocks.join(heaps.select("block", "heaps"), "block")
        heaps = cut_lineage(held.mapInArrow(measured(centroids, drift), HEAPS))
        sums += added(heaps, "change", sums.shape)
        some = sums[:, -1:] > 0
        moved = np.where(some, sums[:, :-1] // np.where(some, sums[:, -1:], 1), centroids)
        step = np.sqrt(((moved - centroids).astype(np.float64) ** 2).sum(1))
        others = np.array([np.delete(step, c).max(initial=0) for c in range(k)])
        centroids, drift = moved, drift + (step + others) * (1 + 1e-12)
    held = blocks if heaps is None else blocks.join(heaps.select("block", "heaps"), "block")
    found = cut_lineage(held.mapInArrow(assigned(centroids, drift), members))
    spark.sql(f"DROP TABLE {name}")  # the name only: the files stay with the run's other tables
    return Clusters(found, spark.createDataFrame(list(enumerate(centroids.tolist())), table))
