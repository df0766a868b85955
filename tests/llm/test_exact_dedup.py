"""Exact duplicates against grouping in plain Python, and the hash coding's round trip."""

from __future__ import annotations

import hashlib
import re

import numpy as np
import pytest

from ridepulse.llm import exact_dedup, golomb


@pytest.mark.parametrize("values", [[], [0], [5], [0, 1, 2, 3], [7, 1 << 46], list(range(0, 9_000, 7))])
def test_hash_lists_survive_coding(values):
    values = np.array(values, np.int64)
    assert golomb.decode(len(values), *golomb.encode(values)).tolist() == values.tolist()


def test_groups_match_plain_grouping(spark, documents):
    texts = {1: None, 2: "", 3: " \n", 4: " ", 5: "a b", 6: "a \t\x0b b", 7: "a\xa0b", 8: "A b", 9: " a b", 10: "x" * 300_000, 11: "x" * 300_000}
    texts |= {i: "hot  text" if i % 2 else "hot\ntext" for i in range(20, 400)} | {i: f"only {i}" for i in range(400, 900)}
    normal = {i: re.sub(r"[\x20\x09-\x0D]+", " ", t or "") for i, t in texts.items()}
    groups: dict[str, list[int]] = {}
    for i, text in normal.items():
        groups.setdefault(text, []).append(i)
    got = exact_dedup.exact_duplicates(documents(list(texts.items())).repartition(7)).collect()
    assert len(got) == len(texts)
    for r in got:
        group = groups[normal[r.doc_id]]
        assert (r.keep_id, r.group_size, r.kept) == (min(group), len(group), r.doc_id == min(group))
        assert r.text_sha256 == hashlib.sha256(normal[r.doc_id].encode()).hexdigest()


def test_rows_without_id_repeated_rows_and_no_rows(spark, documents):
    docs = documents([(None, "same"), (None, "same"), (1, "same"), (1, "same"), (2, "same")])
    got = sorted((r.doc_id or 0, r.keep_id, r.group_size, r.kept) for r in exact_dedup.exact_duplicates(docs).collect())
    assert got == [(0, None, 1, True), (0, None, 1, True), (1, 1, 3, True), (1, 1, 3, True), (2, 1, 3, False)]
    assert exact_dedup.exact_duplicates(docs.limit(0)).count() == 0
