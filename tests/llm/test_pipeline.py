"""The corpus pipeline on documents with planted copies and letterless texts."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

import corpus_pipeline
from ridepulse.llm import queries

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def test_each_stage_takes_effect_and_keeps_clean_documents(spark, tokenizer_path, tmp_path):
    rng = random.Random(7)
    words = [f"{a}{b}" for a in ("ta", "ri", "mo", "lu", "ke") for b in ("na", "so", "pi", "de", "vu", "xa")]
    text = lambda: " ".join(rng.choices(words, k=400))
    clean = {i: text() for i in range(60)}
    rows = [(i, t, "en", "ab"[i % 2], len(t)) for i, t in clean.items()]
    rows += [(100, clean[3].replace(" ", " \n", 5), "en", "a", 1), (101, clean[4] + " more", "en", "b", 1)]  # an exact and a near copy
    rows += [(102, None, None, None, None), (103, "123 !!", "en", "a", 1), (104, "", "en", "a", 0)]
    docs = spark.createDataFrame(rows, SCHEMA)
    kept = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        stage(spark, docs, "").write.parquet(str(tmp_path / name))
        docs = spark.read.parquet(str(tmp_path / name))
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
        kept[name] = {r.doc_id for r in docs.collect()}
    assert kept["language_id"] == {*clean, 100, 101}
    assert kept["exact_dedup"] == {*clean, 101}
    assert {*clean} <= kept["near_dedup"] <= {*clean, 101}
    tokens = corpus_pipeline.STAGES[-1][1](spark, docs, "").collect()
    codec = queries.document_codec()
    assert len(tokens) == docs.count() and all(r.token_ids == codec.encode(clean.get(r.doc_id, clean[4] + " more")) for r in tokens)


def test_without_any_language_to_learn_texts_with_letters_stay(spark):
    texts = ["the house", None, "", "12 !?", "été", "猫", "7 b"]
    docs = spark.createDataFrame([(i, t, None, "a", 1) for i, t in enumerate(texts)], SCHEMA)
    assert {r.doc_id for r in corpus_pipeline.keep_known_languages(spark, docs, "").collect()} == {0, 4, 5, 6}


def test_repeated_rows_and_rows_without_id_leave_one_copy(spark, tmp_path):
    rng = random.Random(3)
    one, two, three, four = (" ".join(rng.choices([f"w{i}" for i in range(500)], k=4_000)) for _ in range(4))
    rows = [(1, one), (1, one), (1, one.replace(" ", "  ", 1)), (None, one), (None, two), (None, two), (2, three), (2, one), (2, four),
            (None, three + " more"), (None, four + " more")]
    docs = spark.createDataFrame([(i, t, "en", "a", 1) for i, t in rows], SCHEMA).repartition(3)
    corpus_pipeline.drop_exact_copies(spark, docs, "").write.parquet(str(tmp_path / "exact"))
    exact = spark.read.parquet(str(tmp_path / "exact"))
    texts = lambda found: sorted((r.doc_id or 0, " ".join(r.text.split())) for r in found.collect())
    assert texts(exact) == sorted([(1, one), (0, two), (2, three), (2, four), (0, three + " more"), (0, four + " more")])
    near = texts(corpus_pipeline.drop_near_copies(spark, exact, ""))
    assert len(near) == 4 and {t.removesuffix(" more") for _, t in near} == {one, two, three, four}


def test_any_column_names_and_predicted_languages(spark, tokenizer_path, tmp_path):
    rng = random.Random(4)
    words = {"en": "the of and house tree river".split(), "es": "el de y casa piedra río".split()}  # made-up texts
    rows = [(i, " ".join(rng.choices(words[lang], k=300)), lang if i % 5 else None) for i, lang in enumerate(["en", "es"] * 40)]
    docs = spark.createDataFrame([*rows, (900, rows[7][1], "es")], "doc_id long, text string, lang string")
    names = ["_hash", "_key", "key", "hash", "row", "found", "repeated", "times", "count", "a.b"]
    docs = docs.select("*", F.lit("a").alias("source"), *[F.lit(n).alias(n) for n in names])
    columns = docs.columns
    for name, stage in corpus_pipeline.STAGES[:-1]:
        stage(spark, docs, "").write.parquet(str(tmp_path / name))
        docs = spark.read.parquet(str(tmp_path / name))
        assert docs.columns == columns
        assert all(r[n] == n for r in docs.collect() for n in names)
        assert {(r.doc_id, r.lang) for r in docs.collect()} <= {(i, ["en", "es"][i % 2]) for i in range(80)} | {(900, "es")}
    assert 900 not in {r.doc_id for r in docs.collect()}
