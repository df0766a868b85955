"""Forests grown in parts: equal to forests grown whole, cut and saved without a change."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from ridepulse.operators import forests


@pytest.fixture(scope="module")
def rows(spark):
    rng = np.random.default_rng(5)
    a, b = rng.integers(0, 40, 3000), rng.integers(0, 12, 3000)
    y = a // 4 + 3 * (b > 5) + rng.integers(0, 3, 3000)
    return spark.createDataFrame([(float(i), float(j), int(k)) for i, j, k in zip(a, b, y)], "a double, b double, num_rides int").localCheckpoint()


def predicted(model, rows, settings=((None, None),)):
    columns = [f"p{i}" for i in range(len(settings))]
    return [tuple(r) for r in model.predictions(rows, list(settings)).orderBy("a", "b", "num_rides").select(*columns).collect()]


@pytest.mark.parametrize("subset", ["all", "1"])
def test_parts_give_the_same_trees_as_whole_trees(rows, monkeypatch, subset):
    forest = forests.Forest(3, 30, subset)
    whole = forest.fit(rows, ["a", "b"])
    monkeypatch.setattr(forests, "PART_ROWS", 200)
    parts = forest.fit(rows, ["a", "b"])
    assert len(whole.top) == 3 and len(parts.top) > 30
    assert np.array(predicted(parts, rows)) == pytest.approx(np.array(predicted(whole, rows)))
    assert parts.importances() == pytest.approx(whole.importances())
    assert sum(parts.importances().values()) == pytest.approx(1)


def test_a_cut_forest_is_the_smaller_forest(rows, monkeypatch):
    monkeypatch.setattr(forests, "PART_ROWS", 500)
    cut = predicted(forests.Forest(4, 30).fit(rows, ["a", "b"]), rows, [(2, 1), (4, 6), (2, None)])
    for i, (trees, depth) in enumerate([(2, 1), (4, 6), (2, 30)]):
        small = predicted(forests.Forest(trees, depth).fit(rows, ["a", "b"]), rows)
        assert [r[i] for r in cut] == pytest.approx([r[0] for r in small])


def test_full_depth_separates_all_features_and_survives_saving(spark, rows, monkeypatch, tmp_path):
    monkeypatch.setattr(forests, "PART_ROWS", 300)
    exact = rows.withColumn("num_rides", (F.col("a") * 12 + F.col("b")).cast("int"))
    model = forests.Forest(5, 30).fit(exact, ["a", "b"])
    assert model.transform(exact).where(F.abs(F.col("prediction") - F.col("num_rides")) > 8).isEmpty()
    model.save(str(tmp_path / "forest"))
    loaded = forests.ForestModel.load(spark, str(tmp_path / "forest"))
    assert np.array(predicted(loaded, exact)) == pytest.approx(np.array(predicted(model, exact)))


def test_many_equal_rows_stay_in_one_leaf(spark, monkeypatch):
    monkeypatch.setattr(forests, "PART_ROWS", 100)
    rows = spark.range(2000).select(F.when(F.col("id") < 1900, 1.0).otherwise(F.col("id") % 7 + 2.0).alias("a"), (F.col("id") < 1900).cast("int").alias("num_rides"))
    model = forests.Forest(2, 30).fit(rows, ["a"])
    got = model.transform(rows).groupBy("num_rides").agg(F.count("*"), F.min("prediction"), F.max("prediction")).orderBy("num_rides").collect()
    assert [tuple(r) for r in got] == [(0, 100, 0.0, 0.0), (1, 1900, 1.0, 1.0)]


@pytest.mark.parametrize("count", [1, 3])
def test_both_ways_to_find_cuts_agree(count):
    rng = np.random.default_rng(6)
    slot, column, w, y = (rng.integers(low, high, 4000) for low, high in ((0, 50), (0, 200), (1, 4), (0, 9)))
    slot[:count] = range(50, 50 + count)  # nodes of one row have no cut
    weight, total = np.bincount(slot, w), np.bincount(slot, w * y)
    found = [f(slot, column, w, w * y, weight, total, total**2 / weight) for f in (forests.cuts_by_histogram, forests.cuts_by_sorting)]
    assert found[0][0].tolist() == found[1][0].tolist() and found[0][1].tolist() == found[1][1].tolist()
    assert (found[0][0][:50] > 0).all() and (found[0][0][50:] == -1).all()
