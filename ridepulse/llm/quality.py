"""Quality rules: surface counts of a text, and how much more it resembles trusted text than the
corpus at large.

Hashed unigrams and bigrams are counted over a trusted part and over the whole corpus. A text's
score is the log-likelihood ratio of the two multinomials over its n-grams, divided by their
number, and every text above a fixed threshold is kept. Nothing is drawn at random.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridepulse.llm.memo import Memo
from ridepulse.llm.sharing import limit_batches
from ridepulse.operators.broadcast import broadcast_if_small

SYMBOLS = b"#*$%&|<>"
WHITE = b" \t\n\x0b\x0c\r"
WORD = re.compile(rb"[^\x20\x09-\x0D]")
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


class WordIds:
    """Numbers words as they come, and hashes them. Only texts beyond ``limit`` words get numbers above it."""

    def __init__(self, limit: int = 400_000):
        self.limit, self.hashes = limit, np.zeros(limit, np.uint64)
        self.ids = Memo(self._number, None, 1 << 40)

    def _number(self, word: bytes) -> int:
        self.hashes[len(self.ids)] = xxhash.xxh64_intdigest(word)
        return len(self.ids)

    def of(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Numbers (equal only for equal words within the call) and hashes of one text's words."""
        if len(self.ids) + len(words) > self.limit:
            self.ids.clear()
            if len(words) > self.limit:  # a text this long gets numbers of its own
                _, ids = np.unique(np.array(words, object), return_inverse=True)
                return ids.astype(np.int64), np.array([xxhash.xxh64_intdigest(w) for w in words], np.uint64)
        ids = np.fromiter(map(self.ids.__getitem__, words), np.int64, len(words))
        return ids, self.hashes[ids]


def grams(hashes: np.ndarray, buckets: int) -> np.ndarray:
    """Buckets of a text's words and word pairs."""
    pairs = (hashes[:-1] * np.uint64(0x9E3779B97F4A7C15)) ^ hashes[1:]
    return (np.concatenate([hashes, pairs]) % np.uint64(buckets)).astype(np.int64)


def count_grams(corpus: DataFrame, trusted: DataFrame, buckets: int = 1 << 16) -> np.ndarray:
    """N-grams per bucket in all of ``corpus`` and in the documents of ``trusted`` (doc_id): 2 x buckets."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, found = WordIds(), np.zeros((2, buckets), np.int64)
        for batch in batches:
            for text, good in zip(batch["text"], batch["good"].to_pylist()):
                n = np.bincount(grams(words.of(text.as_py().split())[1], buckets), minlength=buckets)
                found[0] += n
                if good:
                    found[1] += n
        some = np.flatnonzero(found[0])
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(found[0][some]), pa.array(found[1][some])],
                                         names=["bucket", "raw", "good"])

    limit_batches(corpus.sparkSession)
    marks = broadcast_if_small(trusted.select("doc_id").distinct().withColumn("good", F.lit(True)))
    texts = (corpus.select("doc_id", F.col("text").cast("binary").alias("text")).where("text IS NOT NULL")
             .join(marks, "doc_id", "left").select("text", "good"))
    sums = (texts.mapInArrow(count, "bucket long, raw long, good long")
            .groupBy("bucket").agg(F.sum("raw").alias("raw"), F.sum("good").alias("good")).toPandas())
    counts = np.zeros((2, buckets), np.int64)
    counts[:, sums["bucket"].astype(int)] = sums[["raw", "good"]].to_numpy().T
    return counts


def likelihood_ratios(counts: np.ndarray) -> np.ndarray:
    """Per bucket, log P(trusted) - log P(corpus).

    The trusted counts are smoothed with ``len`` pseudo-counts spread like the corpus, so a rare
    n-gram that the trusted part happens to lack counts little against a text.
    """
    raw, good = counts.astype(float)
    if not good.sum():
        return np.zeros(len(raw))
    like_raw = (raw + 0.5) / (raw + 0.5).sum()
    return np.log((good + len(raw) * like_raw) / (good.sum() + len(raw))) - np.log(like_raw)


@dataclass(frozen=True)
class QualityRules:
    """The base rules fail a text with fewer than ``min_words`` words, or of whose words more than
    ``max_repeat_percent`` lie in repeated windows of three; the score must reach ``min_score``."""
    min_words: int = 50
    max_repeat_percent: int = 50
    min_score: float = -0.15


def surface(text: bytes, words: list[bytes], ids: np.ndarray) -> tuple[int, ...]:
    """``COUNTS`` of one text."""
    visible = text.translate(None, WHITE)
    chars = len(visible.decode("utf-8", "replace"))
    repeats = 0
    if len(ids) > 3:
        if ids.max() < 1 << 21:
            windows = (ids[:-2] << 42) | (ids[1:-1] << 21) | ids[2:]
        else:  # three numbers don't fit one integer, so the pairs are numbered first
            _, pairs = np.unique((ids[:-2] << 32) | ids[1:-1], return_inverse=True)
            windows = (pairs << 32) | ids[2:]
        _, which, times = np.unique(windows, return_inverse=True, return_counts=True)
        again = np.flatnonzero(times[which] > 1)
        covered = np.zeros(len(ids), bool)
        for step in range(3):
            covered[again + step] = True
        repeats = int(covered.sum())
    lines = [line for line in text.split(b"\n") if WORD.search(line)]
    return (len(words), chars, len(visible) - len(visible.translate(None, SYMBOLS)), len(lines) - len(set(lines)), repeats)


def judge_quality(docs: DataFrame, ratios: np.ndarray, rules: QualityRules = QualityRules()) -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``n_words``, ``word_chars`` (code points in words),
    ``n_symbols``, ``n_dup_lines`` (lines with a word that equal an earlier one), ``n_repeat_words``
    (words in three-word windows found twice or more), ``base_failed``, ``kept`` and ``score``.

    A null, empty or blank text has no words: its counts and score are 0 and the base rules fail it.
    Columns other than ``doc_id`` and ``text`` are ignored; repeated rows get equal verdicts.
    """
    limit_batches(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(ratios)

    @F.arrow_udf("struct<" + ", ".join(f"{c}: long" for c in COUNTS) + ", score: double>")
    def measure(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        ratio, numbers = shared.value, WordIds()
        for texts in batches:
            rows = []
            for text in texts:
                text = text.as_py() or b""
                words = text.split()
                ids, hashes = numbers.of(words)
                score = float(ratio[grams(hashes, len(ratio))].mean()) if words else 0.0
                rows.append((*surface(text, words, ids), score))
            columns = list(zip(*rows)) or [()] * 6
            yield pa.StructArray.from_arrays([pa.array(c, pa.int64()) for c in columns[:5]] + [pa.array(columns[5], pa.float64())],
                                             [*COUNTS, "score"])

    failed = (F.col("n_words") < rules.min_words) | (100 * F.col("n_repeat_words") > rules.max_repeat_percent * F.col("n_words"))
    return (docs.select("doc_id", measure(F.col("text").cast("binary")).alias("_m")).select("doc_id", "_m.*")
            .select("doc_id", *COUNTS, failed.alias("base_failed"),
                    (~failed & (F.col("score") >= rules.min_score)).alias("kept"), "score"))
