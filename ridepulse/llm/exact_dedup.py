"""Exact deduplication by an exchange of compressed fingerprints.

Texts are equal when they are identical after replacing each run of ASCII white space by one
space. Moving every text, or even every digest, to find the few that repeat is wasteful, so:

1. Each partition sorts the short hashes of its texts and sends each range of the hash space,
   Golomb-coded, to the range's owner. It keeps the document ids in the same order.
2. An owner merges the lists it gets and answers every sender with a bitmap of the hashes that
   some other partition has too.
3. Documents with a marked hash, or one that repeats within the partition, are suspects. Only
   their texts are shuffled and grouped byte by byte, with partial aggregation first, so a text
   that a third of all documents share leaves each partition once.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ridepulse.llm import golomb
from ridepulse.operators.broadcast import broadcast_if_small
from ridepulse.session import cut_lineage

LISTS = ("sender int, owner int, count int, width int, unary binary, rest binary, "
         "ids array<long>, repeated array<long>")


def normalised(text: Column | str) -> Column:
    """The text with each run of ASCII white space as one space; a null text is empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")


def _send(owners: int, bits: int) -> Callable:
    """Hash lists of one partition, one row for each owner it has hashes for."""
    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = [(b["hash"].to_numpy(), b["doc_id"].to_numpy()) for b in batches if b.num_rows]
        if not parts:
            return
        hashes = np.concatenate([p[0] for p in parts]).view(np.uint64) >> np.uint64(64 - bits)
        ids = np.concatenate([p[1] for p in parts])
        order = np.argsort(hashes, kind="stable")
        hashes, ids = hashes[order].astype(np.int64), ids[order]
        first = np.diff(hashes, prepend=-1) > 0
        again = ~first | np.append(~first[1:], False)
        owner = (hashes * owners) >> bits
        rows = []
        for o in np.unique(owner[first]):
            own = slice(*np.searchsorted(owner, [o, o + 1]))
            unique = hashes[own][first[own]]
            rows.append((TaskContext.get().partitionId(), int(o), len(unique),
                         *golomb.encode(unique), ids[own][first[own]], ids[own][again[own]]))
        yield pa.RecordBatch.from_arrays(
            [pa.array(c, t) for c, t in zip(zip(*rows), [pa.int32()] * 4 + [pa.binary()] * 2 + [pa.list_(pa.int64())] * 2)],
            names=["sender", "owner", "count", "width", "unary", "rest", "ids", "repeated"])
    return send


def _answer(lists: pd.DataFrame) -> pd.DataFrame:
    """For one owner: per sender, which of its hashes another sender has too."""
    hashes = [golomb.decode(*x) for x in zip(lists["count"], lists["width"], lists["unary"], lists["rest"])]
    values, senders = np.unique(np.concatenate(hashes), return_counts=True)
    shared = values[senders > 1]
    marks = [np.packbits(np.isin(h, shared, assume_unique=True)).tobytes() for h in hashes]
    return pd.DataFrame({"sender": lists["sender"], "owner": lists["owner"], "marks": marks})


@F.arrow_udf(T.ArrayType(T.LongType()))
def _marked(ids: pa.Array, marks: pa.Array) -> pa.Array:
    """The ids whose bit is set."""
    picked = []
    for own, bits in zip(ids, marks.to_pylist()):
        own = own.values.to_numpy()
        picked.append(own[np.unpackbits(np.frombuffer(bits, np.uint8), count=len(own)).astype(bool)])
    return pa.array(picked, pa.list_(pa.int64()))


def suspects(hashed: DataFrame) -> DataFrame:
    """``doc_id`` of every row of ``hashed`` (doc_id, hash) whose shortened hash occurs again.

    ``hashed`` is read twice and must give the same rows both times, so pass a written table.
    """
    spark = hashed.sparkSession
    owners = int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = hashed.where("doc_id IS NOT NULL")
    # Ten bits beyond the number of rows leave about one text in a thousand a false suspect.
    bits = min(48, 10 + math.ceil(math.log2(rows.count() + 2)))
    lists = cut_lineage(rows.coalesce(owners).mapInArrow(_send(owners, bits), LISTS))
    answers = (lists.select("sender", "owner", "count", "width", "unary", "rest").groupBy("owner")
               .applyInPandas(_answer, "sender int, owner int, marks binary"))
    elsewhere = (lists.select("sender", "owner", "ids").join(answers, ["sender", "owner"])
                 .select(F.explode(_marked("ids", "marks")).alias("doc_id")))
    return elsewhere.union(lists.select(F.explode("repeated"))).distinct()


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``keep_id`` (smallest doc_id with an equal text),
    ``group_size``, ``kept`` (whether this is that document) and ``text_sha256``.

    A null text is empty, and empty texts equal each other. Rows that repeat a doc_id and its text
    count in ``group_size`` and share one verdict. A row without a doc_id is never compared: it is
    kept, in a group of its own. Columns other than ``doc_id`` and ``text`` are ignored.
    """
    text = normalised("text")
    digests = cut_lineage(docs.select("doc_id", F.sha2(text, 256).alias("text_sha256"), F.xxhash64(text).alias("hash")))
    again = broadcast_if_small(suspects(digests.select("doc_id", "hash")))
    groups = (docs.select("doc_id", "text").join(again, "doc_id", "left_semi")
              .groupBy(text.alias("text")).agg(F.min("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
              .where("group_size > 1").select(F.sha2("text", 256).alias("text_sha256"), "keep_id", "group_size"))
    compared = F.col("doc_id").isNotNull()
    return (digests.join(broadcast_if_small(groups), "text_sha256", "left")
            .select("doc_id", F.when(compared, F.coalesce("keep_id", "doc_id")).alias("keep_id"),
                    F.when(compared, F.coalesce("group_size", F.lit(1))).otherwise(1).cast("long").alias("group_size"),
                    F.when(compared, F.coalesce(F.col("keep_id") == F.col("doc_id"), F.lit(True))).otherwise(True).alias("kept"),
                    "text_sha256"))


def distinct_texts(docs: DataFrame) -> DataFrame:
    """The rows of ``docs``, but of those with equal texts only the one with the smallest doc_id.

    A row without a doc_id stays only if no row with one has its text. Rows that repeat a doc_id and its
    text leave one, the smallest by the other columns, which must be of types that Spark can order.
    Only rows whose text's hash occurs again are shuffled.
    """
    # The row is packed, so that its columns may have any names.
    hashed = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), F.xxhash64(normalised("text")).alias("hash"))
    hashes = cut_lineage(hashed.select("hash"))
    # The hash stands in for the doc_id, which can be missing or repeated.
    again = broadcast_if_small(suspects(hashes.select(F.col("hash").alias("doc_id"), "hash")).withColumnRenamed("doc_id", "hash"))
    order = [F.col("row.doc_id").isNull().alias("no_id"), F.col("row.doc_id"), F.col("row")]
    first = (hashed.join(again, "hash", "left_semi").groupBy(normalised("row.text"))
             .agg(F.min(F.struct(*order)).alias("first")))
    return hashed.join(again, "hash", "left_anti").select("row.*").union(first.select("first.row.*"))
