"""The fast encoder against the plain one."""

from __future__ import annotations

import pickle
import random

from ridepulse.llm.fast_encoding import FastEncoder

# Made-up pieces whose borders move when neighbours change.
PARTS = [" ", "  ", "\n", "a", "the", " the", "'s", "'S", "!", "é", "1", "²", "漢", "\t", " x", "<|endoftext|>", "\xa0", "\x85", "̀"]


def test_equal_ids(codec):
    encoder, rng = pickle.loads(pickle.dumps(FastEncoder(codec))), random.Random(11)
    texts = ["".join(rng.choices(PARTS, k=rng.randint(0, 12))) for _ in range(5_000)]
    for text in [*texts, "x" * 300_000, " " * 1_500_000 + "a"]:
        assert encoder.encode_packed(text) == codec.encode_packed(text)
