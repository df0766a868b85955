"""Surface counts against plain Python, and the score on planted good and bad text."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np

from ridepulse.llm import quality


def plain_counts(text: str) -> tuple[int, ...]:
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = Counter(zip(words, words[1:], words[2:]))
    repeated = {i + k for i in range(len(words) - 2) if windows[tuple(words[i:i + 3])] > 1 for k in range(3)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated))


def test_counts_match_plain_python(spark, documents):
    rng = random.Random(1)
    texts = [None, "", " \n", "a b c a b c", "a b c d\r\na b c d\r\n\n x", "é # é\x0b|é", "same " * 3_000, "z" * 100_000]
    texts += ["".join(rng.choices(["a", "b", "ß", " ", " ", "\n", "#", "c "], k=rng.randint(0, 90))) for _ in range(300)]
    got = quality.judge_quality(documents(list(enumerate(texts))), np.zeros(64)).collect()
    for r in got:
        expected = plain_counts(texts[r.doc_id] or "")
        assert tuple(r[c] for c in quality.COUNTS) == expected, texts[r.doc_id]
        assert r.base_failed == (expected[0] < 50 or 100 * expected[4] > 50 * expected[0])
        assert r.kept == (not r.base_failed)
    assert quality.judge_quality(documents([(1, "a")]).limit(0), np.zeros(64)).count() == 0


def test_texts_longer_than_the_word_table():
    small = quality.WordIds(limit=8)
    words = [b"a", b"b", b"a", *(str(i).encode() for i in range(20))]
    ids, hashes = small.of(words)
    assert ids[0] == ids[2] != ids[1] and len(set(ids)) == 22 and (hashes == quality.WordIds().of(words)[1]).all()
    assert (small.of(words[:3])[1] == hashes[:3]).all()


def test_windows_of_texts_with_millions_of_distinct_words():
    many = 1 << 21
    for ids, repeated in (([0, many, 5, 1, 0, 5], 0), ([0, many, 5, 0, many, 5], 6)):
        words = [str(i).encode() for i in ids]
        assert quality.surface(b" ".join(words), words, np.array(ids, np.int64))[-1] == repeated


def test_score_tells_planted_junk_from_text_like_the_trusted(spark, documents):
    rng = random.Random(4)
    words = [f"word{i}" for i in range(200)]
    good = lambda: " ".join(rng.choices(words, k=80))
    junk = lambda: " ".join(w.upper() + "!!" for w in rng.choices(words, k=80))  # made up: shouting
    corpus = documents([(i, junk() if i % 4 == 0 else good()) for i in range(800)] + [(None, good()), (801, None)])
    trusted = spark.createDataFrame([(i,) for i in range(400) if i % 4], "doc_id long")
    ratios = quality.likelihood_ratios(quality.count_grams(corpus, trusted))
    kept = {r.doc_id: r.kept for r in quality.judge_quality(corpus, ratios).collect()}
    assert all(kept[i] == (i % 4 > 0) for i in range(800))
    assert not quality.likelihood_ratios(quality.count_grams(corpus, trusted.limit(0))).any()
