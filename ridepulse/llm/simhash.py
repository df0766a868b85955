"""Near-duplicate groups by SimHash fingerprints and anchor points.

A fingerprint has 64 bits, each the majority vote of the hashes of the text's shingles. To find
all fingerprints within ``MAX_BITS`` = 3 bits without comparing everything with everything, two
disjoint blocks of 31 bits are looked at. Of three differing bits at most one lies in one of the
blocks. In each block the words of the Hamming code are the anchors: the code covers every 31-bit
pattern within one bit. So each fingerprint has a home anchor at most one bit away, and any
partner with at most one more differing bit lies within two bits of that anchor. Every
fingerprint is sent to all anchors within two bits (16 of 2**26), and at each anchor those at
home there are compared with all that were sent.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridepulse.llm.components import connected_components
from ridepulse.llm.sharing import limit_batches
from ridepulse.session import cut_lineage

MAX_BITS = 3
BLOCK = 31
_BITS = (np.arange(256)[:, None] >> np.arange(8)) & 1
_PLACES = np.uint64(1) << np.arange(64, dtype=np.uint64)


def fingerprint(text: bytes | None, shingle: int = 3, seed: int = 42) -> int:
    """SimHash of a UTF-8 text's lower-cased (A-Z) word shingles, repeats included.

    Words are what ASCII white space separates. A text with fewer words than a shingle is one
    shingle; without any word the fingerprint is 0.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    count = max(1, len(words) - shingle + 1)
    shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle)))) if count > 1 else [b" ".join(words)]
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(seed)), np.uint64, count)
    by_byte = hashes.astype("<u8").view(np.uint8).reshape(-1, 8)
    votes = np.concatenate([np.bincount(by_byte[:, i], minlength=256) @ _BITS for i in range(8)])
    return int(_PLACES[2 * votes > count].sum(dtype=np.uint64))


def fingerprint_column(text: Column | str, shingle: int = 3, seed: int = 42) -> Column:
    """The fingerprint of a text column as a long with the same 64 bits."""
    of = partial(fingerprint, shingle=shingle, seed=seed)

    @F.arrow_udf("long")
    def fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array(np.array([of(t.as_py()) for t in texts], np.uint64).view(np.int64))

    return fingerprints(F.col(text).cast("binary") if isinstance(text, str) else text.cast("binary"))


def anchors(prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each fingerprint: its 32 anchors, a block's home anchor first, and which of them differ.

    Columns 0-15 are the first block's anchors, 16-31 the second's. A pattern that is itself a code
    word has no other anchor within two bits.
    """
    place = np.arange(BLOCK + 1)  # Hamming code: a word's set places, counted from 1, XOR to zero
    flip = np.where(place > 0, 1 << np.maximum(place - 1, 0), 0)
    near, real = [], []
    for block in range(2):
        bits = (prints >> np.uint64(BLOCK * block)).astype(np.int64) & ((1 << BLOCK) - 1)
        odd = np.zeros(len(bits), np.int64)
        for i in range(BLOCK):
            odd ^= ((bits >> i) & 1) * (i + 1)
        # Flipping places p and p^odd (place 0: none) makes a code word; each pair counts once.
        pair = place[None] ^ odd[:, None]
        once = (place < pair) | ((place == 0) & (pair == 0))
        found = np.argsort(~once, axis=1, kind="stable")[:, :16]
        words = bits[:, None] ^ flip[found] ^ flip[np.take_along_axis(pair, found, 1)]
        near.append(words | (block << BLOCK))
        real.append(np.take_along_axis(once, found, 1))
    return np.hstack(near), np.hstack(real)


def _to_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for whole in batches:
        for batch in (whole.slice(i, 2_000) for i in range(0, whole.num_rows, 2_000)):
            prints, ids = batch["print"].to_numpy(), batch["first_id"].to_numpy()
            near, real = anchors(prints.view(np.uint64))
            row, column = np.nonzero(real)
            yield pa.RecordBatch.from_arrays(
                [pa.array(near[row, column]), pa.array(column % 16 > 0), pa.array(prints[row]), pa.array(ids[row])],
                names=["anchor", "visits", "print", "first_id"])


def spanning_links(home: int, prints: np.ndarray, ids: np.ndarray, max_bits: int) -> list[tuple[int, int]]:
    """Links that join all of one anchor's fingerprints that lie within ``max_bits`` of one at home.

    The first ``home`` rows are at home. At most one link fewer than there are rows comes back,
    however many pairs are close.
    """
    group, links = np.arange(len(prints)), []
    for i in range(home):
        close = np.unique(group[np.bitwise_count(prints ^ prints[i]) <= max_bits])
        if len(close) > 1:
            links += [(ids[close[0]], ids[other]) for other in close[1:]]
            group[np.isin(group, close[1:])] = close[0]
    return links


def _compare(max_bits: int):
    """Compare the rows of each anchor; rows come sorted by anchor, those at home first."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, ...]] = []

        def links(rows: tuple[np.ndarray, ...]) -> pa.RecordBatch:
            anchor, visits, prints, ids = rows
            starts = np.flatnonzero(np.diff(anchor, prepend=-1))
            ends = np.append(starts[1:], len(anchor))
            some = (ends - starts > 1) & ~visits[starts]
            found = []
            for a, b in zip(starts[some], ends[some]):
                found += spanning_links(int((~visits[a:b]).sum()), prints[a:b].view(np.uint64), ids[a:b], max_bits)
            pairs = np.array(found, np.int64).reshape(-1, 2)
            return pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], names=["a", "b"])

        for batch in batches:
            if not batch.num_rows:
                continue
            rows = tuple(c.to_numpy(zero_copy_only=False) for c in batch.columns)
            last = int(np.searchsorted(rows[0], rows[0][-1]))  # the last anchor may go on in the next batch
            if last:
                yield links(tuple(map(np.concatenate, zip(*held, tuple(c[:last] for c in rows)))))
                held = []
            held.append(tuple(c[last:] for c in rows))
        if held:
            yield links(tuple(map(np.concatenate, zip(*held))))
    return compare


def near_duplicates(docs: DataFrame, shingle: int = 3, max_bits: int = MAX_BITS) -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id``.

    Documents whose fingerprints differ in at most ``max_bits`` (0 to 3) bits are linked, and
    ``component_id`` is the smallest doc_id that links lead to. Texts without a word (null, empty,
    white space) have fingerprint zero and are linked like any other. Repeated rows come back
    repeated. A row without a doc_id links others through its fingerprint's group only if some
    document with an id shares it. Columns other than ``doc_id`` and ``text`` are ignored.
    """
    if not 0 <= max_bits <= MAX_BITS:
        raise ValueError(f"max_bits must be from 0 to {MAX_BITS}")
    limit_batches(docs.sparkSession)
    prints = cut_lineage(docs.select("doc_id", fingerprint_column("text", shingle).alias("print")))
    groups = cut_lineage(prints.groupBy("print").agg(F.min("doc_id").alias("first_id")))
    links = (groups.where("first_id IS NOT NULL")
             .mapInArrow(_to_anchors, "anchor long, visits boolean, print long, first_id long")
             .repartition("anchor").sortWithinPartitions("anchor", "visits")
             .mapInArrow(_compare(max_bits), "a long, b long"))
    joined = connected_components(links).withColumnRenamed("node", "first_id")
    components = (groups.join(joined, "first_id", "left")
                  .select("print", F.coalesce("component", "first_id").alias("component_id")))
    return (prints.join(components, "print")
            .select("doc_id", F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"), "component_id"))
