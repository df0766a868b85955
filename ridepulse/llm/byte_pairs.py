"""Byte-pair encoding and decoding of text columns.

A text is cut into pre-tokens. Each pre-token starts as a doubly linked list of single-byte
symbols; a priority queue holds the rank of every adjacent pair that has a merge. The lowest
rank is merged first, and queue entries whose pair no longer exists are skipped, so a pre-token
of n bytes costs O(n log n) even when a text has no spaces at all. Decoding concatenates the
vocabulary's byte strings.

The vocabulary is a tokenizer file in the JSON format of the ``tokenizers`` library with a
byte-level BPE model. It is read once where the job is built and broadcast: its size is fixed.
"""

from __future__ import annotations

import heapq
import json
import re
from array import array

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ridepulse.llm.memo import Memo
from ridepulse.llm.sharing import limit_batches, share

# How byte-level BPE cuts a text before merging: English contractions, then runs of letters,
# digits or other marks with at most one leading space, then white space.
PRE_TOKEN = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")


def byte_symbols() -> dict[str, int]:
    """The printable character that stands for each byte in a byte-level vocabulary: visible
    Latin-1 characters stand for themselves, the rest follow from U+0100 on in byte order."""
    visible = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}


class BytePairCodec:
    """Encodes strings to token ids and back. ``tokenizer_json`` is the file's content."""

    def __init__(self, tokenizer_json: str):
        spec = json.loads(tokenizer_json)
        vocab, symbols = spec["model"]["vocab"], byte_symbols()
        self.strings: dict[int, bytes] = {i: bytes(symbols[c] for c in s) for s, i in vocab.items()}
        self.byte_ids = [vocab[c] for c, _ in sorted(symbols.items(), key=lambda x: x[1])]
        pairs = [p.split(" ") if isinstance(p, str) else p for p in spec["model"]["merges"]]
        self.ranks = {(vocab[left], vocab[right]): rank for rank, (left, right) in enumerate(pairs)}
        self.merged = [vocab[left + right] for left, right in pairs]  # by rank
        self.special = {t["content"]: t["id"] for t in spec.get("added_tokens", [])}
        self.strings |= {i: s.encode() for s, i in self.special.items()}
        self._start()

    def _start(self) -> None:
        longest_first = sorted(self.special, key=len, reverse=True)
        self._special = re.compile("(" + "|".join(map(re.escape, longest_first)) + ")") if longest_first else None
        self._pieces = Memo(self._encode_piece)
        self._words = Memo(self._encode_word, 1_000_000)

    def __getstate__(self) -> dict:
        return {k: v for k, v in self.__dict__.items() if not k.startswith("_")}

    def __setstate__(self, state: dict) -> None:
        self.__dict__.update(state)
        self._start()

    def merge(self, piece: bytes) -> list[int]:
        """Token ids of one pre-token."""
        ids, rank_of, merged = [self.byte_ids[b] for b in piece], self.ranks.get, self.merged
        n = len(ids)
        before, after = list(range(-1, n - 1)), [*range(1, n), -1]
        # A queue entry is a rank and a place in one integer: the lowest rank first, then the leftmost.
        queue = [rank * n + i for i, rank in enumerate(map(rank_of, zip(ids, ids[1:]))) if rank is not None]
        heapq.heapify(queue)
        while queue:
            rank, i = divmod(heapq.heappop(queue), n)
            j, new = after[i], merged[rank]
            if ids[i] < 0 or j < 0 or (now := rank_of((ids[i], ids[j]))) is None or merged[now] != new:
                continue  # stale: a neighbour was merged since this entry was queued
            k, h = after[j], before[i]
            ids[i], ids[j], after[i] = new, -1, k
            if k >= 0:
                before[k] = i
                if (rank := rank_of((new, ids[k]))) is not None:
                    heapq.heappush(queue, rank * n + i)
            if h >= 0 and (rank := rank_of((ids[h], new))) is not None:
                heapq.heappush(queue, rank * n + h)
        return [i for i in ids if i >= 0]

    def _encode_piece(self, piece: str) -> bytes:
        return array("i", self.merge(piece.encode("utf-8", "replace"))).tobytes()

    def _encode_word(self, word: str) -> bytes | None:
        """A word after one space; None where the space may belong to a longer run."""
        if word.isalpha():  # one pre-token
            return self._encode_piece(" " + word)
        if not word or word[0].isspace():
            return None
        first, *rest = PRE_TOKEN.findall(" " + word)
        start = self._words[first[1:]] if first[1:].isalpha() else self._pieces[first]
        return start + b"".join(map(self._pieces.__getitem__, rest))

    def encode_ordinary(self, text: str) -> bytes:
        """Ids as packed 32-bit integers; special tokens' strings count as ordinary text.

        A single space followed by a visible character always starts a pre-token, so words can
        be looked up whole. Texts with other runs of white space are cut by the pattern.
        """
        first, *words = text.split(" ")
        coded = list(map(self._words.__getitem__, words))
        if None in coded:
            return b"".join(map(self._pieces.__getitem__, PRE_TOKEN.findall(text)))
        return b"".join(map(self._pieces.__getitem__, PRE_TOKEN.findall(first))) + b"".join(coded)

    def count_ordinary(self, text: str) -> int:
        return len(self.encode_ordinary(text)) // 4

    def count_after_space(self, words: list[str]) -> np.ndarray | None:
        """Tokens of each word after one space; None if a space belongs to a longer run of white space."""
        coded = list(map(self._words.__getitem__, words))
        return None if None in coded else np.fromiter(map(len, coded), np.int32, len(coded)) // 4

    def encode_packed(self, text: str) -> bytes:
        """Ids as packed 32-bit integers; special tokens' strings become their ids."""
        if not self._special or not any(s in text for s in self.special):
            return self.encode_ordinary(text)
        return b"".join(
            array("i", [self.special[part]]).tobytes() if k % 2 else self.encode_ordinary(part)
            for k, part in enumerate(self._special.split(text)))

    def encode(self, text: str) -> list[int]:
        return np.frombuffer(self.encode_packed(text), np.int32).tolist()

    def decode(self, ids: list[int]) -> str:
        return b"".join(map(self.strings.__getitem__, ids)).decode("utf-8", "replace")


def load_codec(path: str) -> BytePairCodec:
    """Read a tokenizer file where the job is built; executors get it by broadcast."""
    with open(path, encoding="utf-8") as f:
        return BytePairCodec(f.read())


def encode_column(spark: SparkSession, codec: BytePairCodec, text: Column | str) -> Column:
    """``array<int>``: the token ids of ``text``. A null text has no tokens."""
    limit_batches(spark)
    shared = share(spark, codec)

    @F.arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        ids, ends = bytearray(), [0]
        for text in texts:  # one at a time: the texts of a batch are large
            ids += shared().encode_packed(text.as_py() or "")
            ends.append(len(ids) // 4)
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(ids, np.int32)))

    return encode(text)


def decode_column(spark: SparkSession, codec: BytePairCodec, ids: Column | str) -> Column:
    """The text of an array of token ids; null for a null array."""
    limit_batches(spark)
    shared = share(spark, codec)

    @F.arrow_udf("string")
    def decode(rows: pa.Array) -> pa.Array:
        return pa.array([None if r is None else shared().decode(r) for r in
                         (x.values.to_numpy(zero_copy_only=False).tolist() if x.is_valid else None for x in rows)],
                        pa.string())

    return decode(ids)


def tokenize(docs: DataFrame, codec: BytePairCodec) -> DataFrame:
    """Encode every document's whole text: ``doc_id``, ``token_ids``.

    A null or empty text gives an empty array, repeated rows give repeated results, and columns
    other than ``doc_id`` and ``text`` are ignored.
    """
    return docs.select("doc_id", encode_column(docs.sparkSession, codec, "text").alias("token_ids"))
