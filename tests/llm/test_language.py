"""Language identification on held-out texts and odd rows."""

from __future__ import annotations

import math
import random
from collections import Counter

import pytest

from ridepulse.llm import language, queries

# Made-up vocabularies; the two languages share "a" and "no".
WORDS = {"en": "the of and house tree walking a no river stone".split(), "es": "el de y casa árbol caminando a no río piedra".split()}


def sentence(lang: str, rng: random.Random, size: int = 12) -> str:
    return " ".join(rng.choices(WORDS[lang], k=size)) + "."


def model(documents) -> language.LanguageModel:
    rng = random.Random(2)
    rows = [(i, sentence(lang, rng), lang, None) for i, lang in enumerate(["en", "es"] * 40)]
    return language.train_language_model(documents([*rows, (900, "ignored", None, None), (901, None, "en", None)]))


def test_new_texts_and_unseen_words(spark, documents):
    found, rng = model(documents), random.Random(9)
    assert found.languages == ["en", "es"]
    for lang in WORDS:
        assert all(found.predict(sentence(lang, rng))[0] == lang for _ in range(50))
    assert found.predict("houses trees walked")[0] == "en"  # no such word was seen, but their n-grams were
    assert found.predict("casas árboles caminar")[0] == "es"


def test_every_word_counts_however_rare(documents):
    word = lambda i, letters: "".join(letters[i // 10 ** k % 10] for k in range(5))  # made-up words, seen once each
    once = " ".join(word(i, "abcdefghij") for i in range(60_000))
    rows = [(1, once, "aa", None), *[(i, f"{word(i, 'klmnopqrst')} kkkkk", "kk", None) for i in range(2, 3_000)], (9_000, "uvw uvw wuv", "uu", None)]
    found = language.train_language_model(documents(rows))
    assert found.languages == ["aa", "kk", "uu"] and len(found.words) > 60_000
    assert [found.predict(t)[0] for t in (word(59_999, "abcdefghij"), "kkkkk", "wuv")] == ["aa", "kk", "uu"]


def test_scores_equal_a_plain_computation(documents):
    texts = {"en": ["the house the tree", "a stone"], "es": ["la casa", "a la piedra la"]}
    found = language.train_language_model(documents([(i, t, lang, None) for lang, ts in texts.items() for i, t in enumerate(ts + ts[:1])]))
    counts = {lang: Counter(" ".join(ts).split()) for lang, ts in texts.items()}
    known = set().union(*counts.values())

    def padded(word, n):
        whole = f" {word} " if n > 1 else word
        return [whole[i:i + n] for i in range(len(whole) - n + 1)]

    def log_share(seen, item, kinds):
        return math.log((seen[item] + 0.5) / (sum(seen.values()) + 0.5 * kinds))

    def score(word, lang):
        if word in known:
            return log_share(counts[lang], word, len(known))
        for n in range(5, 0, -1):
            grams = {x: Counter(g for w, c in counts[x].items() for g in padded(w, n) * c) for x in counts}
            kinds = len(set().union(*[{g for m in range(1, 6) for w in known for g in padded(w, m)}]))
            if seen := [g for g in padded(word, n) if any(grams[x][g] for x in grams)]:
                return sum(log_share(grams[lang], g, kinds) for g in seen) / len(seen)
        return 0.0

    for text in ("the piedra", "houses", "treestone casas a", "qqq", "hat the los"):
        totals = {lang: sum(score(w, lang) for w in text.split()) for lang in texts}
        best = max(sorted(totals), key=totals.get)
        lang, share = found.predict(text)
        assert lang == best and share == pytest.approx(1 / sum(math.exp(t - totals[best]) for t in totals.values()), abs=1e-5)


def test_a_sample_is_bounded_per_language(documents):
    rows = [(i, f"text {i}", "en", None) for i in range(500)] + [(i, "copied", "en", None) for i in range(500)] + [(1, "uno", "es", None), (2, "", "es", None)]
    drawn = lambda *bounds: Counter(r.lang for r in language.draw_labelled(documents(rows), *bounds).collect())
    assert drawn(1_000, 10 ** 9) == {"en": 501, "es": 1} and drawn(20, 10 ** 9) == {"en": 20, "es": 1}
    assert 10 <= drawn(1_000, 80)["en"] <= 14


def test_odd_rows(spark, documents):
    rows = [(1, None), (2, ""), (3, "12 !? ²"), (4, "the house"), (4, "the house"), (5, "the " * 60_000), (6, "house" * 5_000)]
    docs = documents(rows)
    got = sorted((r.doc_id, r.lang_pred) for r in language.identify_languages(docs, model(documents)).collect())
    assert got == [(1, "und"), (2, "und"), (3, "und"), (4, "en"), (4, "en"), (5, "en"), (6, "en")]
    untrained = language.train_language_model(docs)  # no row has a language
    assert {(r.lang_pred, r.score) for r in language.identify_languages(docs, untrained).collect()} == {("und", 0.0)}
    assert language.identify_languages(docs.limit(0), untrained).count() == 0


def test_long_chunks_and_small_caches_do_not_change_scores(spark, documents):
    found = model(documents)
    text = " ".join(["the house", "x" * 100 + "the", "casa", "y" * 90] * 400)
    before = found.predict(text)
    found._room = 1_000
    assert found.predict(text) == before == found.predict(text)


def test_held_out_accuracy(spark, sf001):
    labelled = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "lang")
    rows = queries.document_languages(spark, sf001).join(labelled, "doc_id").where("held_out AND lang IS NOT NULL").collect()
    assert len(rows) > 200
    assert sum(r.lang == r.lang_pred for r in rows) >= 0.97 * len(rows)
    assert all(0 <= r.score <= 1 for r in rows)
