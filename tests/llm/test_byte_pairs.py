"""Token ids against the tokenizers library, and exact round trips."""

from __future__ import annotations

import random

from tokenizers import Tokenizer

from ridepulse.llm import byte_pairs

# Made-up texts of characters that pre-tokenizers treat differently: kinds of white space,
# contractions, digits, combining marks, a special token's string.
PARTS = [" ", "  ", "\n", "\t", "\r", "\x0b", "\x1c", "\x85", "\xa0", "​", "　", "'s", "'re", "'", "a", "é", "1", "٣", "²",
         "一", "़", "<|endoftext|>", "<|", "😀", ".", "!", "_", "the", " the", "́"]


def odd_texts(count: int) -> list[str]:
    rng = random.Random(5)
    return ["", " ", "a" * 5_000, "ab " * 3_000, " " * 200] + ["".join(rng.choices(PARTS, k=rng.randint(1, 14))) for _ in range(count)]


def test_ids_and_text_match_the_library(codec, tokenizer_path):
    library, texts = Tokenizer.from_file(tokenizer_path), odd_texts(3_000)
    for text, expected in zip(texts, library.encode_batch(texts, add_special_tokens=False)):
        ids = codec.encode(text)
        assert ids == expected.ids, text[:80]
        assert codec.decode(ids) == library.decode(ids, skip_special_tokens=False) == text


def test_tokenize_covers_null_empty_and_repeated_rows(spark, documents, codec):
    docs = documents([(1, None), (2, ""), (3, "the cat"), (3, "the cat"), (None, "a")])
    rows = byte_pairs.tokenize(docs, codec).collect()
    assert sorted((r.doc_id or 0, r.token_ids) for r in rows) == [
        (0, codec.encode("a")), (1, []), (2, []), (3, codec.encode("the cat")), (3, codec.encode("the cat"))]
    assert byte_pairs.tokenize(docs.limit(0), codec).count() == 0


def test_decoding_restores_long_and_odd_texts(spark, documents, codec):
    texts = [t for t in odd_texts(200)] + ["word " * 50_000]
    tokens = byte_pairs.tokenize(documents(list(enumerate(texts))), codec)
    decoded = tokens.select("doc_id", byte_pairs.decode_column(spark, codec, "token_ids").alias("text")).collect()
    assert {r.doc_id: r.text for r in decoded} == dict(enumerate(texts))
