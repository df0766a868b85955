"""Clusters against plain rounds that measure every vector."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from ridepulse.llm import clustering, queries

SCHEMA = "vec_id long, vector array<long>, cluster string, block string"  # the last two: names of the operator's own


def plain(points: np.ndarray, centroids: np.ndarray, rounds: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    distances = lambda: np.stack([((points - c) ** 2).sum(1) for c in centroids], 1)
    for _ in range(rounds):
        own = distances().argmin(1)
        centroids = np.array([points[own == c].sum(0) // (own == c).sum() if (own == c).any() else centroids[c] for c in range(len(centroids))])
    final = distances()
    return final.argmin(1), final.min(1), centroids


def compare(spark, points: np.ndarray, k: int, rounds: int) -> None:
    start = points[:k]
    rows = spark.createDataFrame([(i, p, "x", "y") for i, p in enumerate(points.tolist())], SCHEMA).repartition(5)
    found = clustering.cluster_vectors(rows, start.tolist(), rounds)
    own, distance, centroids = plain(points, start, rounds)
    assert sorted(map(tuple, found.members.collect())) == list(zip(range(len(points)), own.tolist(), distance.tolist()))
    assert [r.centroid for r in found.centroids.orderBy("cluster").collect()] == centroids.tolist()


def test_equals_measuring_every_vector(spark):
    rng = np.random.default_rng(4)
    groups = rng.integers(-500, 500, (6, 8))[rng.integers(0, 6, 6_000)] + rng.integers(-90, 90, (6_000, 8))
    compare(spark, groups, k=9, rounds=7)


def test_ties_copies_empty_clusters_and_large_values(spark):
    rng = np.random.default_rng(5)
    grid = rng.integers(0, 3, (900, 2))  # many copies, many equal distances, and starts that share a place
    compare(spark, grid, k=8, rounds=4)
    compare(spark, grid[:3], k=3, rounds=2)
    compare(spark, rng.integers(-2 ** 27, 2 ** 27, (300, 3)), k=4, rounds=3)
    compare(spark, grid, k=1, rounds=2)
    compare(spark, grid, k=2, rounds=0)


def test_few_vectors_are_measured_once_centroids_settle():
    rng = np.random.default_rng(6)
    centres = np.array([[0, 0], [10_000, 0], [0, 10_000]])
    block = clustering.Block(centres[rng.integers(0, 3, 2_000)] + rng.integers(-50, 50, (2_000, 2)), 3)
    assert block.reassign(centres, np.zeros(3))[:, -1].sum() == 2_000
    block.points = np.empty((2_000, 2), object)  # a vector that is measured now raises an error
    assert not block.reassign(centres + 5, np.full(3, 15.0)).any()


def test_embeddings_with_gaps(spark, tmp_path):
    nan, good = float("nan"), [0.5] * 64
    rows = [(1, good), (2, None), (3, [None] * 64), (4, [nan] * 64), (5, good[:9]), (6, [-0.5] * 64), (6, [-0.5] * 64), (None, good)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>").withColumn("distance", F.lit("x"))
    table.write.parquet(f"{tmp_path}/some/embeddings.parquet")
    got = queries.vector_clusters(spark, f"{tmp_path}/some").collect()
    assert sorted((r.vec_id or 0, r.distance, r.inertia) for r in got) == [(0, 0, 0), (1, 0, 0), (6, 0, 0), (6, 0, 0)]
    table.limit(0).write.parquet(f"{tmp_path}/none/embeddings.parquet")
    assert queries.vector_clusters(spark, f"{tmp_path}/none").count() == 0
