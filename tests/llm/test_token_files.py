"""Token files: exact round trips of blocks, segments and whole tables."""

from __future__ import annotations

import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ridepulse.llm import queries, token_files


@settings(max_examples=300, deadline=None)
@given(st.lists(st.one_of(st.integers(0, 50), st.integers(0, 2 ** 31 - 1)), min_size=1, max_size=1_024))
def test_any_block_comes_back(ids):
    packed = token_files.pack_block(np.array(ids, np.int32))
    assert token_files.unpack_block(memoryview(packed), len(ids)).tolist() == ids


def test_few_large_ids_cost_little():
    ids = np.full(1_024, 100, np.int32)
    ids[::2] = 107
    small = len(token_files.pack_block(ids))
    ids[:50] = 2 ** 30
    assert small == 7 + 1_024 * 3 // 8 and len(token_files.pack_block(ids)) == small + 50 * 6


def test_a_range_needs_only_its_blocks():
    rng = np.random.default_rng(3)
    documents = [rng.integers(0, 50_000, n).astype(np.int32) for n in (1, 3_000, 1_024, 5)]
    content = token_files.pack_segment(4, 2, [7, None, -3, 9], documents)
    segment = token_files.Segment(memoryview(content), 0)
    assert (segment.shard, segment.number, segment.doc_ids, segment.end) == (4, 2, [7, None, -3, 9], len(content))
    whole = np.concatenate(documents)
    for start, end in [(0, 0), (0, 4_030), (1_023, 1_025), (2_048, 3_072), (4_029, 4_030)]:
        assert segment.ids(start, end).tolist() == whole[start:end].tolist()
    segment.blocks = segment.blocks[:segment.starts[1]]  # without the others, the first is still readable
    assert segment.ids(5, 900).tolist() == whole[5:900].tolist()
    with pytest.raises(ValueError):
        token_files.Segment(memoryview(b"x" * 50), 0)


def test_documents_come_back_in_order(spark, documents, codec, tmp_path, monkeypatch):
    monkeypatch.setattr(token_files, "SEGMENT_IDS", 50)
    monkeypatch.setattr(token_files, "FILE_SEGMENTS", 2)
    texts = {i: f"text {i} of many\n" * (i % 7) for i in range(400)} | {77: "long " * 30_000, 78: "", 79: None, 80: "<|endoftext|> é"}
    rows = [*texts.items(), (5, texts[5]), (None, "no id"), (-4, "negative")]
    token_files.write_token_files(documents(rows).repartition(6), codec, str(tmp_path / "ids"), end_id=2)
    got = sorted(token_files.read_token_files(spark, str(tmp_path / "ids")).collect(), key=lambda r: r.start)
    expected = sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0))
    assert [r.doc_id for r in got] == [i for i, _ in expected]
    place = 0
    for row, (_, text) in zip(got, expected):
        ids = codec.encode(text or "") + [2]
        assert row.start == place and np.frombuffer(row.ids, "<i4").tolist() == ids
        place += len(ids)
    token_files.write_token_files(documents(rows[:0]), codec, str(tmp_path / "none"), end_id=2)
    assert token_files.read_token_files(spark, str(tmp_path / "none")).count() == 0


def test_equals_the_tokenizers_library(spark, sf001, tokenizer_path):
    tokenizer = pytest.importorskip("tokenizers").Tokenizer.from_file(tokenizer_path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    texts = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text").orderBy("doc_id").collect()
    expected, start = [], 0
    for doc_id, text in texts:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        expected.append((doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        start += len(ids)
    assert sorted(map(tuple, queries.document_token_files(spark, sf001).collect())) == expected
