"""Whitened vectors against an eigendecomposition of the covariance."""

from __future__ import annotations

import numpy as np
import pytest

from ridepulse.llm import queries, whitening


def table(spark, rows):
    return spark.createDataFrame([(i, r, "extra") for i, r in enumerate(rows)], "vec_id long, vector array<long>, whitened string").repartition(4)


def test_equals_eigenvectors_of_the_covariance(spark):
    rng = np.random.default_rng(1)
    points = (rng.normal(size=(3_000, 12)) @ rng.normal(size=(12, 12)) * np.logspace(4, 1, 12)).astype(np.int64) + 1_000_000
    model = whitening.fit_whitening(table(spark, points.tolist()), components=5)
    values, vectors = np.linalg.eigh(np.cov(points.T, bias=True))
    assert model.n == 3_000 and model.sums.tolist() == points.sum(0).tolist()
    assert model.variances == pytest.approx(values[::-1][:5], rel=1e-9)
    assert model.total_variance == pytest.approx(values.sum(), rel=1e-9)
    assert np.abs((model.components * vectors.T[::-1][:5]).sum(1)) == pytest.approx(np.ones(5), abs=1e-9)
    got = {r.vec_id: r.whitened for r in whitening.whiten(table(spark, points.tolist()).drop("whitened"), model).collect()}
    assert np.cov(np.array([got[i] for i in range(3_000)]).T, bias=True) == pytest.approx(np.eye(5), abs=1e-9)
    assert whitening.identity_error(table(spark, points.tolist()), model) < 1e-9


def test_nearly_dependent_columns(spark):
    rng = np.random.default_rng(2)
    one = rng.integers(-10 ** 7, 10 ** 7, 2_000)
    points = np.column_stack([one, one + rng.integers(-3, 4, 2_000), rng.integers(0, 100, 2_000)])  # correlation 1 - 1e-14
    rows = table(spark, points.tolist())
    assert whitening.identity_error(rows, whitening.fit_whitening(rows, 3)) < 1e-6


def test_flat_directions_and_odd_tables(spark, tmp_path):
    rows = table(spark, [[5, i, 2 * i] for i in range(50)])  # varies in one direction
    model = whitening.fit_whitening(rows, 3)
    assert (model.variances > 0).tolist() == [True, False, False] and whitening.identity_error(rows, model) < 1e-9
    assert {tuple(x is None for x in r.whitened) for r in whitening.whiten(rows, model).collect()} == {(False, True, True)}
    single = table(spark, [[5, 6]])
    model = whitening.fit_whitening(single, 9)
    assert model.variances.tolist() == [0, 0] and whitening.identity_error(single, model) is None
    assert whitening.fit_whitening(rows.limit(0), 3) is None
    nan = float("nan")
    odd = spark.createDataFrame([(1, [1.0, 2.0]), (2, None), (3, [nan, 1.0]), (None, [2.0, 2.0]), (5, [None, 2.0]), (6, [])],
                                "vec_id long, embedding array<float>")
    odd.write.parquet(f"{tmp_path}/some/embeddings.parquet")
    got = queries.whitened_vectors(spark, f"{tmp_path}/some").collect()
    assert {(r.vec_id, r.component, r.n, r.deviation) for r in got} == {(i, c, 2, 64 ** 2) for i in (1, None) for c in (1, 2)}
    odd.limit(0).write.parquet(f"{tmp_path}/none/embeddings.parquet")
    assert queries.whitened_vectors(spark, f"{tmp_path}/none").count() == 0
