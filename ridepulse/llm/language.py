"""Language identification by known words, backing off to character n-grams.

Training counts every word of a sample of labelled texts, drawn for each language alone. A text's score
for a language is the sum over its words of the word's log frequency in that language. A word that
training did not see is scored by its longest character n-grams that are known, trying progressively shorter ones.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ridepulse.llm.memo import Memo
from ridepulse.llm.sharing import limit_batches, share
from ridepulse.operators.broadcast import broadcast_if_small

UNDETERMINED = "und"
LETTERS = re.compile(r"[^\W\d_]+")


def words_of(chunk: str) -> list[str]:
    """The lower-case runs of letters in a piece of text."""
    return LETTERS.findall(chunk.lower())


class LanguageModel:
    """Per-language log frequencies of known words and of the n-grams inside them.

    ``counts`` maps a word to its count per language, ``totals`` a language to all its words.
    """

    def __init__(self, counts: dict[str, dict[str, int]], totals: dict[str, int], longest: int = 5):
        self.languages, self.longest = sorted(totals), longest
        seen = np.array([[by_lang.get(lang, 0) for lang in self.languages] for by_lang in counts.values()], float)
        seen = seen.reshape(len(counts), len(self.languages))
        size = np.array([totals[lang] for lang in self.languages], float)
        self.words = {word: i for i, word in enumerate(counts)}  # rows of scores; those of n-grams follow
        word_scores = np.log((seen + 0.5) / (size + 0.5 * len(counts))).astype(np.float32)
        grams: dict[str, int] = {}
        places = [(grams.setdefault(gram, len(grams)), i) for word, i in self.words.items()
                  for n in range(1, longest + 1) for gram in self._grams(word, n)]
        gram, word = np.array(places, np.int32).reshape(-1, 2).T
        found = np.stack([np.bincount(gram, column[word], len(grams)) for column in seen.T], axis=1) if places else seen
        length = np.array(list(map(len, grams)), int)
        by_length = np.array([found[length == n].sum(0) for n in range(longest + 1)])
        gram_scores = np.log((found + 0.5) / (by_length[length] + 0.5 * len(found))).astype(np.float32)
        self.scores = np.concatenate([word_scores, gram_scores])
        self.grams = {gram: i + len(counts) for gram, i in grams.items()}
        self._start()

    def _start(self) -> None:
        # Scores of the chunks of text seen so far, one row each; the memo maps a chunk to its row.
        self._room = max(1_000, min(800_000, 16_000_000 // max(1, len(self.languages))))
        self._scores = np.zeros((self._room + 1, len(self.languages)), np.float32)
        self._rows = Memo(self._row, None)
        self._new: list[tuple[int, int]] = []  # rows still without a score, and how many rows of scores each takes
        self._new_found: list[int] = []

    def __getstate__(self) -> dict:
        return {k: v for k, v in self.__dict__.items() if not k.startswith("_")}

    def __setstate__(self, state: dict) -> None:
        self.__dict__.update(state)
        self._start()

    @staticmethod
    def _grams(word: str, size: int) -> list[str]:
        padded = f" {word} " if size > 1 else word
        return [padded[i:i + size] for i in range(len(padded) - size + 1)]

    def _found(self, word: str) -> list[int]:
        """Rows of ``scores`` whose mean is the word's score: its own if it is known, else its longest known n-grams'."""
        if (known := self.words.get(word)) is not None:
            return [known]
        get = self.grams.get
        for size in range(self.longest, 0, -1):
            if found := [i for i in map(get, self._grams(word, size)) if i is not None]:
                return found
        return []

    def _row(self, chunk: str) -> int:
        row = len(self._rows) + 1
        if len(chunk) > self._rows.longest:  # not kept, so its words are summed on the side, in row 0
            row = 0
        for word in words_of(chunk):
            if found := self._found(word):
                self._new.append((row, len(found)))
                self._new_found.extend(found)
        return row

    def _score_new(self, first: int) -> None:
        """Work out the scores of all rows from ``first`` on, and row 0, at once."""
        self._scores[first:len(self._rows) + 1] = 0
        self._scores[0] = 0
        if self._new:
            rows, sizes = np.array(self._new, np.int64).T
            sums = np.add.reduceat(self.scores[self._new_found], np.cumsum(sizes) - sizes)
            np.add.at(self._scores, rows, sums / sizes[:, None].astype(np.float32))
        self._new, self._new_found = [], []

    def _sum(self, chunks: list[str]) -> np.ndarray:
        if len(self._rows) + len(chunks) > self._room:  # rows are given out anew, but never within one sum
            self._rows.clear()
        first = len(self._rows) + 1
        rows = np.fromiter(map(self._rows.__getitem__, chunks), np.int32, len(chunks))
        self._score_new(first)
        long = self._scores[0].astype(float)
        self._scores[0] = 0
        return self._scores[rows].sum(0, dtype=float) + long

    def predict(self, text: str | None) -> tuple[str, float]:
        """The likeliest language and its posterior probability under equal priors."""
        if not text or not self.languages or not any(map(str.isalpha, text)):
            return UNDETERMINED, 0.0
        total = np.zeros(len(self.languages))
        chunks = text.split()
        step = min(50_000, self._room)
        for start in range(0, len(chunks), step):
            total += self._sum(chunks[start:start + step])
        best = int(total.argmax())
        return self.languages[best], float(1 / np.exp(np.maximum(total - total[best], -700)).sum())


def draw_labelled(labelled: DataFrame, max_rows: int, max_chars: int) -> DataFrame:
    """``lang`` and ``text``: different texts of each language, in the order of a hash, until they have ``max_chars``
    characters or are ``max_rows``. The text that passes the bound is still whole."""
    rows = labelled.select("lang", "text", F.xxhash64("text").alias("hash")).where("lang IS NOT NULL AND text IS NOT NULL AND text <> ''")
    order = Window.partitionBy("lang").orderBy("hash")
    before = F.coalesce(F.sum("chars").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    drawn = (rows.select("lang", "hash", F.length("text").alias("chars")).distinct()
             .withColumn("place", F.row_number().over(order)).where(F.col("place") <= max_rows)  # applied before the shuffle, too
             .withColumn("before", before).where(F.col("before") < max_chars).select("lang", "hash"))
    return rows.join(broadcast_if_small(drawn), ["lang", "hash"]).groupBy("lang", "hash").agg(F.min("text").alias("text")).select("lang", "text")


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(lang, word, n) per task."""
    seen: Counter = Counter()
    for batch in batches:
        for lang, text in zip(batch["lang"].to_pylist(), batch["text"]):
            seen.update((lang, word) for word in words_of(text.as_py()))
    langs, words = zip(*seen) if seen else ((), ())
    yield pa.RecordBatch.from_arrays([pa.array(langs, pa.string()), pa.array(words, pa.string()), pa.array(list(seen.values()), pa.int64())],
                                     names=["lang", "word", "n"])


def train_language_model(labelled: DataFrame, max_rows: int = 1_000, max_chars: int = 400_000) -> LanguageModel:
    """Learn from rows of ``labelled`` that have both ``text`` and ``lang``.

    Of each language, up to ``max_rows`` different texts are drawn, and no more once they have ``max_chars`` characters. This
    bounds the model, which goes to the driver and the executors. Every word of these texts counts, however
    rare, and a rare language gets as many as a common one.
    """
    limit_batches(labelled.sparkSession)
    counts: dict[str, dict[str, int]] = defaultdict(dict)
    totals: Counter = Counter()
    for lang, word, n in (draw_labelled(labelled, max_rows, max_chars).mapInArrow(_count_words, "lang string, word string, n long")
                          .groupBy("lang", "word").agg(F.sum("n")).orderBy("word", "lang").toLocalIterator()):
        counts[word][lang] = n
        totals[lang] += n
    return LanguageModel(counts, dict(totals))


def language_column(spark: SparkSession, model: LanguageModel, text: Column | str) -> Column:
    """``struct<lang_pred, score>`` for a text column.

    Declared nondeterministic, so that a filter on it above doesn't work it out a second time.
    """
    limit_batches(spark)
    shared = share(spark, model)

    @F.arrow_udf("struct<lang_pred: string, score: double>")
    def predict(texts: pa.Array) -> pa.Array:
        found = [shared().predict(t.as_py()) for t in texts]
        return pa.StructArray.from_arrays([pa.array([x[0] for x in found], pa.string()),
                                           pa.array([x[1] for x in found], pa.float64())], ["lang_pred", "score"])

    return predict.asNondeterministic()(text)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Per document of ``docs``: ``doc_id``, ``lang_pred`` and ``score`` (0 to 1).

    ``lang_pred`` is a learned language, or ``und`` with score 0 for a null text, a text without
    any letter, or a model that has learned nothing. Equal scores go to the language that sorts
    first. Only ``doc_id`` and ``text`` are read; repeated rows give repeated results.
    """
    return (docs.select("doc_id", language_column(docs.sparkSession, model, "text").alias("_found"))
            .select("doc_id", "_found.*"))
