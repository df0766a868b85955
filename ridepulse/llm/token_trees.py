"""Token counts that follow edits without encoding the whole text again.

A document keeps a segment tree. Its leaves are the pieces of the text that start at a single space
before a visible ASCII character, where a pre-token always starts whatever surrounds it, so the
counts of the pieces add up. Every inner node holds the characters and tokens below it. An edit
walks down to the pieces it touches, encodes only these, and updates the sums above them.

A stored tree is its text and one byte a piece; everything else follows from the text. Edits are stored
as the pieces that they changed, so an edited document needs no second tree.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridepulse.llm.byte_pairs import BytePairCodec
from ridepulse.llm.fast_encoding import FastEncoder
from ridepulse.llm.sharing import limit_batches, share

EDIT = "array<struct<start: int, length: int, replacement: string>>"
TREE = "struct<text: string, tokens: binary>"
CHANGES = "array<struct<start: int, length: int, text: string, tokens: int>>"
MANY = 255  # stands for this many tokens or more; the exact numbers then follow the last piece's byte


def piece_borders(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Where each piece of a text starts, and the last one ends, in characters and in UTF-8 bytes."""
    chars = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4")
    starts = np.flatnonzero((chars[:-1] == 32) & (chars[1:] > 32) & (chars[1:] < 127))
    borders = np.concatenate([[0], starts[starts > 0], [len(chars)]])
    sizes = 1 + (chars >= 0x80).astype(np.int64) + (chars >= 0x800) + (chars >= 0x10000)
    return borders, np.concatenate([[0], np.cumsum(sizes)])[borders]


def piece_tokens(text: str, encoder: FastEncoder) -> np.ndarray:
    """Tokens of each piece of a text."""
    ends = np.cumsum(encoder.lengths[encoder.encode_ordinary(text)])
    return np.diff(np.searchsorted(ends, piece_borders(text)[1], side="right"))


def pack_tokens(tokens: np.ndarray) -> bytes:
    return np.minimum(tokens, MANY).astype(np.uint8).tobytes() + tokens[tokens >= MANY].astype("<i4").tobytes()


def unpack_tokens(packed: bytes, pieces: int) -> np.ndarray:
    tokens = np.frombuffer(packed, np.uint8, pieces).astype(np.int64)
    tokens[tokens == MANY] = np.frombuffer(packed, "<i4", offset=pieces)
    return tokens


class TokenTree:
    """A text with its characters and tokens by piece. ``encoded`` counts the characters encoded by edits, and
    ``changes`` has the pieces that they changed."""

    def __init__(self, text: str, tokens: np.ndarray | bytes, encoder: FastEncoder):
        chars = np.diff(piece_borders(text)[0])
        tokens = unpack_tokens(tokens, len(chars)) if isinstance(tokens, bytes) else tokens
        self.text, self.encoder, self.encoded, self.changes = text, encoder, 0, []
        self.size = 1 << max(0, len(chars) - 1).bit_length()
        self.sums = np.zeros((2 * self.size, 2), np.int64)  # node i has children 2i and 2i+1
        self.sums[self.size:self.size + len(chars)] = np.stack([chars, tokens], axis=1)
        self._add_up(0, self.size - 1)

    @classmethod
    def of(cls, text: str, encoder: FastEncoder) -> TokenTree:
        return cls(text, piece_tokens(text, encoder), encoder)

    def _add_up(self, first: int, last: int) -> None:
        """Renew the sums above a range of leaves."""
        a, b = self.size + first, self.size + last
        while a > 1:
            a, b = a // 2, b // 2
            self.sums[a:b + 1] = self.sums[2 * a:2 * b + 2].reshape(-1, 2, 2).sum(1)

    def _find(self, char: int) -> tuple[int, int]:
        """The leaf that holds a character, and the characters before that leaf."""
        node, before = 1, 0
        while node < self.size:
            node *= 2
            if char - before >= self.sums[node, 0]:
                before += int(self.sums[node, 0])
                node += 1
        return node - self.size, before

    @property
    def tokens(self) -> int:
        return int(self.sums[1, 1])

    def edit(self, start: int, length: int, replacement: str) -> None:
        """Replace ``length`` characters from ``start``; positions beyond the text are moved to its end."""
        start = min(max(start, 0), len(self.text))
        end = min(start + max(length, 0), len(self.text))
        # A piece starts at a space and the character after it: both must lie before the edit.
        left = self._find(max(start - 2, 0))[1] if self.text else 0
        last, before_last = self._find(max(end - 1, 0)) if self.text else (0, 0)
        right = before_last + int(self.sums[self.size + last, 0])
        touched = self.text[left:start] + replacement + self.text[end:right]
        self.encoded += len(touched)
        self.change(left, right - left, touched, len(self.encoder.encode_ordinary(touched)))

    def change(self, start: int, length: int, text: str, tokens: int) -> None:
        """Replace whole pieces, ``length`` characters from ``start``, by one with known tokens."""
        first, last = (self._find(start)[0], self._find(start + length - 1)[0]) if self.text else (0, 0)
        self.text = self.text[:start] + text + self.text[start + length:]
        self.sums[self.size + first:self.size + last + 1] = 0
        self.sums[self.size + first] = len(text), tokens
        self.changes.append((start, length, text, tokens))
        self._add_up(first, last)


def index_tokens(docs: DataFrame, codec: BytePairCodec, *keep: str) -> DataFrame:
    """``doc_id``, ``tree`` and the columns ``keep``: every text with its tokens by piece.

    Write the result to keep it between rounds of edits. A null text is empty. Strings of special
    tokens count as ordinary text.
    """
    limit_batches(docs.sparkSession)
    shared = share(docs.sparkSession, FastEncoder(codec))

    @F.arrow_udf(TREE)
    def index(texts: pa.Array) -> pa.Array:
        packed = pa.array([pack_tokens(piece_tokens(t.as_py() or "", shared())) for t in texts], pa.binary())
        return pa.StructArray.from_arrays([texts.fill_null(""), packed], ["text", "tokens"])

    return docs.select("doc_id", index("text").alias("tree"), *keep)


def _tree(stored: pa.StructScalar, changes: pa.ListScalar | None, encoder: FastEncoder) -> TokenTree:
    """A stored tree after the changes of earlier edits."""
    tree = TokenTree(stored["text"].as_py(), stored["tokens"].as_py(), encoder)
    for c in (changes.as_py() if changes is not None else None) or ():
        tree.change(c["start"], c["length"], c["text"], c["tokens"])
    return tree


def edit_documents(docs: DataFrame, codec: BytePairCodec) -> DataFrame:
    """Apply each row's ``edits`` to its ``tree`` and count its tokens.

    ``edits`` is an array of (start, length, replacement) in characters, applied in order, each to the
    text that the one before it left. Null edits, or an edit with a null start, change nothing; a
    null length is 0 and a null replacement empty. Returns ``doc_id``, ``tokens_before``,
    ``tokens_after``, ``n_edits``, ``encoded_chars`` (characters encoded for the edits) and ``changes``: all
    pieces changed so far. For the next round, store these and give them back beside the same tree.
    """
    limit_batches(docs.sparkSession)
    shared = share(docs.sparkSession, FastEncoder(codec))
    counts = ("tokens_before", "tokens_after", "n_edits", "encoded_chars")
    change = pa.list_(pa.struct([("start", pa.int32()), ("length", pa.int32()), ("text", pa.string()), ("tokens", pa.int32())]))

    @F.arrow_udf("struct<" + ", ".join(f"{c}: long" for c in counts) + f", changes: {CHANGES}>")
    def apply(trees: pa.Array, earlier: pa.Array, edits: pa.Array) -> pa.Array:
        rows, changed = [], []
        for stored, changes, wanted in zip(trees, earlier, edits):  # one at a time: the texts of a batch are large
            tree = _tree(stored, changes, shared())
            before, wanted = tree.tokens, [e for e in wanted.as_py() or () if e and e["start"] is not None]
            for e in wanted:
                tree.edit(e["start"], e["length"] or 0, e["replacement"] or "")
            rows.append((before, tree.tokens, len(wanted), tree.encoded))
            changed.append([dict(zip(("start", "length", "text", "tokens"), c)) for c in tree.changes])
        columns = [pa.array(c, pa.int64()) for c in (zip(*rows) if rows else [()] * len(counts))]
        return pa.StructArray.from_arrays([*columns, pa.array(changed, change)], [*counts, "changes"])

    earlier = F.col("changes") if "changes" in docs.columns else F.lit(None)
    return docs.select("doc_id", apply("tree", earlier.cast(CHANGES), F.col("edits").cast(EDIT)).alias("_r")).select("doc_id", "_r.*")


def edited_texts(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``text``: each row's ``tree`` after its ``changes``. Index these anew once changes grow many."""
    change = lambda text, c: F.concat(F.substring(text, F.lit(1), c["start"]), c["text"], F.substring(text, c["start"] + c["length"] + 1, F.length(text)))
    return docs.select("doc_id", F.aggregate(F.coalesce("changes", F.array().cast(CHANGES)), F.col("tree.text"), change).alias("text"))
