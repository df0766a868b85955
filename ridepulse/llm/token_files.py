"""Token ids as compact binary files, in the order of their documents.

A file holds segments, each followed by a line break that isn't part of it. All numbers are little-endian.
A segment has, in this order:

* ``HEADER``: the mark, the shard and the segment's number in it, then how many documents, ids and blocks follow;
* a bit per document, from the highest bit on, which is 0 where the document has no id;
* every document's id (int64) and number of token ids (uint32);
* where each block starts, and the last one ends, in bytes after this list (uint32);
* the blocks, of ``BLOCK_IDS`` token ids each; the last one has the rest.

A block is coded by a patched frame of reference. ``FRAME`` holds its smallest id, a width in bits and the number of
exceptions. Then come what each id exceeds the smallest by, in its lowest ``width`` bits, from the
lowest bit on; the exceptions' places in the block (uint16); and their excess without those bits (uint32).
The width is the smallest that holds nine in ten of a block's ids, so a few large ids don't widen the rest.
"""

from __future__ import annotations

import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ridepulse.llm.byte_pairs import BytePairCodec
from ridepulse.llm.fast_encoding import FastEncoder
from ridepulse.llm.sharing import share, small_batches
from ridepulse.operators.broadcast import broadcast_if_small

MARK = b"TKID"
HEADER = "<4sIIIQI"
FRAME = "<IBH"
BLOCK_IDS = 1_024
SHARE_PACKED = 0.9
SEGMENT_IDS = 1 << 20
FILE_SEGMENTS = 16


def pack_block(ids: np.ndarray) -> bytes:
    """Code up to ``BLOCK_IDS`` token ids."""
    smallest = int(ids.min())
    excess = ids.astype(np.int64) - smallest
    bits = np.frexp(excess)[1]  # the length of each number in bits
    width = int(np.searchsorted(np.bincount(bits).cumsum(), SHARE_PACKED * len(ids)))
    large = np.flatnonzero(bits > width)
    every_bit = np.unpackbits(excess.astype("<u4").view(np.uint8).reshape(-1, 4), axis=1, bitorder="little")
    packed = np.packbits(every_bit[:, :width], bitorder="little")
    return (struct.pack(FRAME, smallest, width, len(large)) + packed.tobytes()
            + large.astype("<u2").tobytes() + (excess[large] >> width).astype("<u4").tobytes())


def unpack_block(data: memoryview, count: int) -> np.ndarray:
    """The ``count`` token ids that ``pack_block`` was given."""
    smallest, width, n_large = struct.unpack_from(FRAME, data)
    middle = struct.calcsize(FRAME) + (count * width + 7) // 8
    every_bit = np.zeros((count, 32), np.uint8)
    every_bit[:, :width] = np.unpackbits(np.frombuffer(data[struct.calcsize(FRAME):middle], np.uint8),
                                         count=count * width, bitorder="little").reshape(count, width)
    ids = np.packbits(every_bit, bitorder="little").view("<u4").astype(np.int64) + smallest
    places = np.frombuffer(data, "<u2", n_large, middle)
    ids[places] += np.frombuffer(data, "<u4", n_large, middle + 2 * n_large).astype(np.int64) << width
    return ids.astype("<i4")


def pack_segment(shard: int, number: int, doc_ids: list[int | None], documents: list[np.ndarray]) -> bytes:
    """Code whole documents, given by their ids and token ids."""
    ids = np.concatenate(documents)
    blocks = [pack_block(ids[i:i + BLOCK_IDS]) for i in range(0, len(ids), BLOCK_IDS)]
    return b"".join([
        struct.pack(HEADER, MARK, shard, number, len(doc_ids), len(ids), len(blocks)),
        np.packbits([d is not None for d in doc_ids]).tobytes(),
        np.array([d or 0 for d in doc_ids], "<i8").tobytes(), np.array([len(d) for d in documents], "<u4").tobytes(),
        np.cumsum([0, *map(len, blocks)]).astype("<u4").tobytes(), *blocks])


class Segment:
    """A segment that starts at a place of a file's content. ``ids`` decodes only the blocks that it needs."""

    def __init__(self, content: memoryview, at: int):
        mark, self.shard, self.number, n_docs, self.n_ids, n_blocks = struct.unpack_from(HEADER, content, at)
        if mark != MARK:
            raise ValueError(f"no token segment at byte {at}")
        at += struct.calcsize(HEADER)
        known = np.unpackbits(np.frombuffer(content, np.uint8, (n_docs + 7) // 8, at), count=n_docs)
        at += (n_docs + 7) // 8
        self.doc_ids = [d if k else None for d, k in zip(np.frombuffer(content, "<i8", n_docs, at).tolist(), known)]
        self.ends = np.cumsum(np.frombuffer(content, "<u4", n_docs, at + 8 * n_docs), dtype=np.int64)
        at += 12 * n_docs
        self.starts = np.frombuffer(content, "<u4", n_blocks + 1, at)
        at += 4 * (n_blocks + 1)
        self.blocks, self.end = content[at:at + int(self.starts[-1])], at + int(self.starts[-1])

    def ids(self, start: int, end: int) -> np.ndarray:
        """The token ids from place ``start`` up to ``end`` of the segment."""
        first, last = start // BLOCK_IDS, -(-end // BLOCK_IDS)
        parts = [unpack_block(self.blocks[self.starts[b]:self.starts[b + 1]], min(BLOCK_IDS, self.n_ids - b * BLOCK_IDS))
                 for b in range(first, last)]
        return np.concatenate(parts or [np.zeros(0, "<i4")])[start - first * BLOCK_IDS:end - first * BLOCK_IDS]


def segments(content: bytes) -> Iterator[Segment]:
    """The segments of a whole file."""
    view, at = memoryview(content), 0
    while at < len(view):
        segment = Segment(view, at)
        yield segment
        at = segment.end + 1


def write_token_files(docs: DataFrame, codec: BytePairCodec, path: str, end_id: int) -> None:
    """Encode every ``text`` and write its token ids, with ``end_id`` after each, as files in a new folder.

    Documents are in ascending order of ``doc_id`` (long), without an id first; the files' names keep that order.
    A null text is empty, repeated rows are written each time, and other columns are ignored.
    A file holds some 16 million ids; only a longer document makes a larger one.
    """
    spark = docs.sparkSession
    shared, order = share(spark, FastEncoder(codec)), ["doc_id", F.xxhash64("text")]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, number, held, doc_ids, documents = TaskContext.get().partitionId(), 0, 0, [], []
        end = np.array([end_id], "<i4").tobytes()
        segment = lambda: pa.RecordBatch.from_arrays([pa.array([pack_segment(shard, number, doc_ids, documents)])], ["segment"])
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"], batch["text"]):  # one at a time: the texts of a batch are large
                doc_ids.append(doc_id.as_py())
                documents.append(np.frombuffer(shared().encode_packed(text.as_py() or "") + end, "<i4"))
                held += len(documents[-1])
                if held >= SEGMENT_IDS:
                    yield segment()
                    number, held, doc_ids, documents = number + 1, 0, [], []
        if documents:
            yield segment()

    ordered = docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange(*order).sortWithinPartitions(*order)
    with small_batches(spark):
        (ordered.mapInArrow(encode, "segment binary").select(F.col("segment").cast("string").alias("value"))
         .write.option("maxRecordsPerFile", FILE_SEGMENTS).option("compression", "none").text(path))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """The documents in a folder of token files: ``doc_id``, ``start``, ``ids``.

    ``start`` is the number of ids in all documents before this one. ``ids`` are packed 32-bit
    integers, as ``numpy.frombuffer(ids, "<i4")`` reads them. The files are read twice: first for the sizes of segments.
    """
    files = spark.read.format("binaryFile").load(path).select("content")

    def sizes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch["content"]:
                rows = [(s.shard, s.number, s.n_ids) for s in segments(content.as_buffer())]
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows)], ["shard", "number", "n_ids"])

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch["content"]:
                for s in segments(content.as_buffer()):
                    ids = pa.py_buffer(s.ids(0, s.n_ids))
                    starts = np.concatenate([[0], s.ends])
                    packed = pa.Array.from_buffers(pa.large_binary(), len(s.doc_ids), [None, pa.py_buffer(4 * starts), ids])
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([v] * len(s.doc_ids), pa.int64()) for v in (s.shard, s.number)]
                        + [pa.array(s.doc_ids, pa.int64()), pa.array(starts[:-1]), packed.cast(pa.binary())],
                        ["shard", "number", "doc_id", "place", "ids"])

    found = files.mapInArrow(sizes, "shard long, number long, n_ids long")
    shards = found.groupBy("shard").agg(F.sum("n_ids").alias("all"))  # a row per task of the writing job
    earlier = lambda column, window: F.coalesce(F.sum(column).over(window.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    shards = shards.select("shard", earlier("all", Window.orderBy("shard")).alias("before"))
    starts = found.join(F.broadcast(shards), "shard").select(
        "shard", "number", (F.col("before") + earlier("n_ids", Window.partitionBy("shard").orderBy("number"))).alias("before"))
    return (files.mapInArrow(documents, "shard long, number long, doc_id long, place long, ids binary")
            .join(broadcast_if_small(starts), ["shard", "number"])
            .select("doc_id", (F.col("before") + F.col("place")).alias("start"), "ids"))
