"""Token counts after edits against encoding the edited text anew."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from ridepulse.llm import token_trees
from ridepulse.llm.fast_encoding import FastEncoder

# Made-up pieces whose borders move when neighbours change.
PARTS = [" ", "  ", "\n", "a", "the", " the", "'s", "!", "é", "1", "\t", " x", "<|endoftext|>", "\xa0"]


def test_any_edit_counts_like_encoding_anew(codec):
    rng, encoder = random.Random(8), FastEncoder(codec)
    for _ in range(4_000):
        text = "".join(rng.choices(PARTS, k=rng.randint(0, 14)))
        tree = token_trees.TokenTree.of(text, encoder)
        assert tree.tokens == codec.count_ordinary(text)
        for _ in range(4):
            start, length, new = rng.randint(0, len(text) + 1), rng.randint(0, 5), "".join(rng.choices(PARTS, k=rng.randint(0, 3)))
            tree.edit(start, length, new)
            text = text[:start] + new + text[start + length:]
            assert (tree.text, tree.tokens) == (text, codec.count_ordinary(text))


def test_edits_of_long_texts_encode_little(codec):
    tree = token_trees.TokenTree.of("some words here " * 20_000, FastEncoder(codec))
    tree.edit(160_000, 5, "other")
    assert tree.encoded < 40 and tree.tokens == codec.count_ordinary(tree.text)


def test_odd_rows(spark, documents, codec, tmp_path):
    rows = [(1, None), (2, ""), (3, "one two three"), (3, "one two three"), (4, "x" * 200_000)]
    edits = ("from_json('[{\"start\": 4, \"length\": 3, \"replacement\": \"many more\"}, null, {\"length\": 1}, {\"start\": 0}]', "
             "'array<struct<start: int, length: int, replacement: string>>')")
    path = str(tmp_path / "trees")
    token_trees.index_tokens(documents(rows), codec).write.parquet(path)
    trees, count = spark.read.parquet(path), codec.count_ordinary
    first = token_trees.edit_documents(trees.withColumn("edits", F.expr(edits)), codec)
    got = {(r.doc_id, r.tokens_before, r.tokens_after, r.n_edits) for r in first.collect()}
    assert (3, count("one two three"), count("one many more three"), 2) in got and (1, 0, count("many more"), 2) in got
    no_edits = trees.withColumn("edits", F.lit(None).cast(token_trees.EDIT))
    assert all(r.tokens_before == r.tokens_after and not r.changes for r in token_trees.edit_documents(no_edits, codec).collect())
    assert token_trees.edit_documents(no_edits.limit(0), codec).count() == 0


def test_two_rounds_of_edits_from_stored_trees(spark, documents, codec, tmp_path):
    rng = random.Random(3)
    texts = {i: "".join(rng.choices(PARTS, k=rng.randint(0, 60))) for i in range(200)} | {200: "x" * 3_000 + " many" * 300}
    path = lambda name: str(tmp_path / name)
    token_trees.index_tokens(documents(list(texts.items())), codec).write.parquet(path("trees"))
    stored = spark.read.parquet(path("trees"))
    for number in (1, 2):
        edits = {i: [(rng.randint(0, 80), rng.randint(0, 9), "".join(rng.choices(PARTS, k=3))) for _ in range(3)] for i in texts}
        wanted = spark.createDataFrame(list(edits.items()), f"doc_id long, edits {token_trees.EDIT}")
        token_trees.edit_documents(stored.join(wanted, "doc_id"), codec).write.parquet(path(f"round{number}"))
        after = spark.read.parquet(path(f"round{number}"))
        before = dict(texts)
        for i, changes in edits.items():
            for start, length, new in changes:
                texts[i] = texts[i][:start] + new + texts[i][start + length:]
        assert {r.doc_id: (r.tokens_before, r.tokens_after) for r in after.collect()} == {
            i: (codec.count_ordinary(before[i]), codec.count_ordinary(texts[i])) for i in texts}
        stored = spark.read.parquet(path("trees")).join(after.select("doc_id", "changes"), "doc_id")
    assert dict(token_trees.edited_texts(stored).collect()) == texts
