"""Fixtures for the text operators: rows that the tests build, and the tokenizer file."""

from __future__ import annotations

import os

import pytest

from ridepulse.llm.byte_pairs import BytePairCodec, load_codec

DOCUMENT = "doc_id long, text string, lang string, source string, score string"


@pytest.fixture(scope="session")
def documents(spark):
    """Build a documents table from (doc_id, text) or (doc_id, text, lang, source) rows. The extra
    column ``score`` has the name of an operator's own output."""
    def build(rows):
        return spark.createDataFrame([(*r, None, None)[:4] + ("extra",) for r in rows], DOCUMENT)
    return build


@pytest.fixture(scope="session")
def tokenizer_path() -> str:
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, "byte_bpe_50k.json")


@pytest.fixture(scope="session")
def codec(tokenizer_path) -> BytePairCodec:
    return load_codec(tokenizer_path)
