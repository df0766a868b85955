"""The same token ids as ``byte_pairs`` gives, several times as fast, by the ``tiktoken`` library."""

from __future__ import annotations

import numpy as np
import tiktoken

from ridepulse.llm.byte_pairs import PRE_TOKEN, BytePairCodec


class FastEncoder:
    """Encodes as ``codec`` does. Its ids must rise in the order of merges, as they do in vocabularies grown by merging."""

    def __init__(self, codec: BytePairCodec):
        if codec.merged != sorted(codec.merged):
            raise ValueError("the vocabulary's ids don't follow the order of its merges")
        special = set(codec.special.values())
        self.codec = codec
        self.encoding = tiktoken.Encoding("bytes", pat_str=PRE_TOKEN.pattern, special_tokens=codec.special,
                                          mergeable_ranks={s: i for i, s in codec.strings.items() if i not in special})
        self.lengths = np.zeros(max(codec.strings) + 1, np.int64)  # of each token in bytes
        for i, s in codec.strings.items():
            self.lengths[i] = len(s)

    def encode_packed(self, text: str) -> bytes:
        """Ids as packed 32-bit integers; special tokens' strings become their ids."""
        try:
            return self.encoding.encode_to_numpy(text, allowed_special="all").astype("<i4").tobytes()
        except ValueError:  # its pattern matcher gives up on a million blanks in a row
            return self.codec.encode_packed(text)

    def encode_ordinary(self, text: str) -> np.ndarray:
        """Ids, with special tokens' strings as ordinary text."""
        try:
            return self.encoding.encode_to_numpy(text, disallowed_special=()).astype("<i4")
        except ValueError:
            return np.frombuffer(self.codec.encode_ordinary(text), "<i4")
