"""Fingerprints and components against brute force."""

from __future__ import annotations

import random

import numpy as np
import pytest
import xxhash

from ridepulse.llm import simhash
from ridepulse.llm.components import connected_components


def slow_fingerprint(text: str) -> int:
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text).encode().split()
    shingles = [b" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def smallest_reachable(nodes: list[int], linked) -> dict[int, int]:
    root = {n: n for n in nodes}
    for a in sorted(nodes):
        for b in nodes:
            if root[a] != root[b] and linked(a, b):
                low, high = sorted((root[a], root[b]))
                root = {n: low if r == high else r for n, r in root.items()}
    return root


def test_every_close_pair_meets_at_an_anchor():
    rng = np.random.default_rng(4)
    left = rng.integers(0, 1 << 63, 3_000, np.uint64)
    flips = [sum(1 << int(b) for b in rng.choice(64, rng.integers(0, 4), replace=False)) for _ in left]
    right = left ^ np.array(flips, np.uint64)
    home, there = simhash.anchors(left)[0][:, [0, 16]], simhash.anchors(right)
    assert all((np.isin(h, a[real])).any() for h, a, real in zip(home, *there))


def test_components_match_brute_force(spark, documents):
    rng = random.Random(3)
    base = [rng.choice(["ab", "cd", "Ef", "gh", "ij", "kl", "mé"]) + str(rng.randint(0, 99)) for _ in range(400)]
    texts = {1: None, 2: "", 3: "\n ", 4: "one", 5: "ONE", 6: "two words", 7: "É", 8: "é", 9: "word " * 30_000}
    for i in range(10, 150):  # copies with up to three words changed, and unrelated texts
        words = list(base) if i % 3 else rng.choices(base, k=60)
        for _ in range(i % 4):
            words[rng.randrange(len(words))] = f"new{i}"
        texts[i] = " ".join(words)
    prints = {i: slow_fingerprint(t or "") for i, t in texts.items()}
    expected = smallest_reachable(list(texts), lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 3)
    got = simhash.near_duplicates(documents(list(texts.items())).repartition(5)).collect()
    assert {r.doc_id: (r.fingerprint, r.component_id) for r in got} == {i: (f"{prints[i]:016x}", expected[i]) for i in texts}
    assert len(set(expected.values())) < len(texts) - 50


def test_spanning_links_join_what_is_close():
    prints = np.array([0, 1, 3, 7, 15, 15 << 40, 15 << 40 | 1], np.uint64)
    links = simhash.spanning_links(7, prints, np.arange(7), 1)
    assert len(links) == 5 and smallest_reachable(list(range(7)), lambda a, b: (a, b) in links or (b, a) in links)[4] == 0


def test_odd_rows(spark, documents):
    docs = documents([(None, "lonely"), (None, "shared"), (7, "shared"), (7, "shared"), (9, "shared")])
    got = sorted((r.doc_id or 0, r.component_id or 0) for r in simhash.near_duplicates(docs).collect())
    assert got == [(0, 0), (0, 7), (7, 7), (7, 7), (9, 7)]
    assert simhash.near_duplicates(docs.limit(0)).count() == 0
    with pytest.raises(ValueError):
        simhash.near_duplicates(docs, max_bits=4)


def test_connected_components_of_chains_stars_and_loops(spark):
    links = [(i, i + 1) for i in range(100, 160)] + [(500, i) for i in range(501, 700)] + [(3, 2), (2, 3), (2, 1), (9, 9), (None, 4)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    expected = {i: 100 for i in range(100, 161)} | {i: 500 for i in range(500, 700)} | {1: 1, 2: 1, 3: 1}
    assert got == expected
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0
