"""From raw documents to training tokens, in stages that are written and read again.

Each stage takes ``(spark, docs, data_dir)`` and works on everything the one before it kept. All but
the last return the columns of ``documents``.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ridepulse.llm import byte_pairs, exact_dedup, language, mixing, queries, simhash
from ridepulse.operators.broadcast import broadcast_if_small
from ridepulse.session import table_path


def _row(docs: DataFrame) -> Column:
    """A document's columns packed as one, so that they may have any names."""
    return F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row")


def _with_keys(docs: DataFrame) -> DataFrame:
    """``key``, ``text`` and ``row``: the key is the doc_id if just one row has it, else a number above 2**62 made from the text."""
    repeated = docs.groupBy("doc_id").count().where("count > 1 AND doc_id IS NOT NULL").select("doc_id", F.lit(True).alias("repeated"))
    made = F.xxhash64("text").bitwiseAND((1 << 62) - 1) + F.lit(1 << 62)
    return (docs.select("doc_id", "text", _row(docs)).join(broadcast_if_small(repeated), "doc_id", "left")
            .select(F.coalesce(F.when(F.col("repeated").isNull(), F.col("doc_id")), made).alias("key"), "text", "row"))


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents whose language can't be told: those without any letter. Where ``lang`` is null, it becomes
    the predicted language.

    Without any labelled text to learn from, only the letters are looked for.
    """
    model = language.train_language_model(docs.where(~queries.held_out()))
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = docs.select(_row(docs), language.language_column(spark, model, "text").alias("found"))
    filled = F.coalesce("row.lang", "found.lang_pred").alias("lang")
    return (found.where(F.col("found.lang_pred") != language.UNDETERMINED)
            .select(*[filled if c == "lang" else F.col(f"row.`{c}`") for c in docs.columns]))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Of documents equal but for white space, keep the one with the smallest id, and that once."""
    return exact_dedup.distinct_texts(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Of each group of near duplicates, keep the document with the smallest id.

    Documents without an id, or with one that other texts have too, come after all others. No two
    documents may have the same text.
    """
    keyed = _with_keys(docs)
    groups = simhash.near_duplicates(keyed.select(F.col("key").alias("doc_id"), "text"), shingle=3, max_bits=3)
    copies = groups.where("doc_id <> component_id").select(F.col("doc_id").alias("key"))
    return keyed.join(broadcast_if_small(copies), "key", "left_anti").select("row.*")


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Bring the sources to their weights. Documents of a source in demand come up to twice."""
    return mixing.take_mix(docs, queries.cycled_weights(docs), share=1.5, max_epochs=2)


def tokenize(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Encode what is left: ``doc_id``, ``token_ids``."""
    return byte_pairs.tokenize(docs, queries.document_codec())


STAGES = [
    ("language_id", keep_known_languages),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("mix", mix),
    ("tokenize", tokenize),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; every stage's output stays in a new folder of the run."""
    folder = table_path(spark, f"corpus_{uuid.uuid4().hex}")
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
