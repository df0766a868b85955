"""Golomb coding of sorted hashes: gaps as a unary quotient and a fixed-width remainder.

Quotients and remainders are kept apart, so both directions are array operations.
"""

from __future__ import annotations

import numpy as np


def encode(hashes: np.ndarray) -> tuple[int, bytes, bytes]:
    """Code ascending non-negative integers: remainder width, packed quotients, packed remainders."""
    gaps = np.diff(hashes, prepend=0)
    width = int(max(1.0, 0.69 * gaps.mean())).bit_length() - 1 if len(gaps) else 0
    ends = np.cumsum((gaps >> width) + 1) - 1  # a quotient q is q zeros and a one
    unary = np.zeros(int(ends[-1]) + 1 if len(ends) else 0, np.uint8)
    unary[ends] = 1
    rest = (gaps[:, None] >> np.arange(width)) & 1
    return width, np.packbits(unary).tobytes(), np.packbits(rest.astype(np.uint8)).tobytes()


def decode(count: int, width: int, unary: bytes, rest: bytes) -> np.ndarray:
    """The ``count`` integers that ``encode`` was given."""
    ends = np.flatnonzero(np.unpackbits(np.frombuffer(unary, np.uint8)))
    quotients = np.diff(ends, prepend=-1) - 1
    bits = np.unpackbits(np.frombuffer(rest, np.uint8), count=count * width).reshape(count, width)
    return np.cumsum((quotients << width) + bits @ (1 << np.arange(width, dtype=np.int64)))
