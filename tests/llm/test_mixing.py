"""Targets against sharing round by round, and what the mix takes against its targets."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from ridepulse.llm import mixing, queries


def shared_out(sizes: dict, weights: dict, share: float, most: float) -> dict:
    """Share by weight; cap what exceeds its limit and share the rest again, until nothing does."""
    target, left = {}, share * sum(sizes.values())
    while open_ := [s for s in sizes if s not in target]:
        unit = left / sum(weights[s] for s in open_)
        full = [s for s in open_ if unit * weights[s] > most * sizes[s]]
        if not full:
            return target | {s: unit * weights[s] for s in open_}
        for s in full:
            target[s] = most * sizes[s]
            left -= target[s]
    return target


@pytest.fixture(scope="module")
def corpus(documents):
    rng = random.Random(6)
    rows = [(i, "w " * rng.randint(0, 60), "en", rng.choice(["a", "a", "a", "a", "b", "B", "é", None])) for i in range(3_000)]
    return documents(rows + [(9_000, None, None, "b"), (9_001, "\x0b one\ttwo ", None, "b")])


def test_targets_and_taken_words(spark, corpus):
    rows = mixing.mix_sources(corpus, queries.cycled_weights(corpus), share=1.5, max_epochs=2).join(
        corpus.select("doc_id", "source", F.col("text").alias("t")), "doc_id").collect()
    sizes, taken, targets = {}, {}, {}
    for r in rows:
        assert r["size"] == len((r.t or "").split()) and r.copies in (0, 1, 2) and r.taken == r.copies * r["size"]
        sizes[r.source] = sizes.get(r.source, 0) + r["size"]
        taken[r.source] = taken.get(r.source, 0) + r.taken
        targets[r.source] = r.target
    weights = dict(zip(["B", "a", "b", "é", None], [3, 1, 2, 3, 1]))
    expected = shared_out(sizes, weights, 1.5, 2)
    assert all(targets[s] == pytest.approx(expected[s]) for s in sizes)
    assert all(abs(taken[s] - targets[s]) <= 60 for s in sizes)
    assert {r.source: r.source_size for r in rows} == sizes


def test_reruns_agree_and_larger_budgets_keep_what_smaller_ones_took(spark, corpus):
    weights = queries.cycled_weights(corpus)
    taken = lambda share: {r.doc_id for r in mixing.mix_sources(corpus.repartition(3), weights, share).where("copies > 0").collect()}
    small = taken(0.3)
    assert small == taken(0.3) and small < taken(0.6)


def test_the_mix_itself_repeats_rows(spark, corpus):
    weights = queries.cycled_weights(corpus)
    copies = {r.doc_id: r.copies for r in mixing.mix_sources(corpus, weights, 1.5, 2).collect() if r.copies}
    mixed = mixing.take_mix(corpus, weights, 1.5, 2)
    assert mixed.columns == corpus.columns
    assert {r.doc_id: r["count"] for r in mixed.groupBy("doc_id").count().collect()} == copies


def test_odd_tables(spark, documents, corpus):
    empty = corpus.limit(0)
    assert mixing.mix_sources(empty, queries.cycled_weights(empty)).count() == 0
    blank = documents([(1, None, None, "a"), (2, "", None, "a"), (None, " ", None, None)])
    assert {(r["size"], r.taken) for r in mixing.mix_sources(blank, queries.cycled_weights(blank)).collect()} == {(0, 0)}
    only_b = spark.createDataFrame([("b", 1)], "source string, weight int")
    assert {r.source for r in mixing.take_mix(corpus, only_b, 0.1).select("source").distinct().collect()} == {"b"}
