"""A bounded cache that fills itself, for work repeated on every occurrence of a word."""

from __future__ import annotations

from collections.abc import Callable


class Memo(dict):
    """Maps a string to ``make(string)``, computed on first use.

    Strings longer than ``longest`` are never kept. With a ``limit``, about that many strings are:
    when half of them have come since the last time, those not used since then are dropped.
    Without one, the owner clears the cache in time.
    """

    def __init__(self, make: Callable, limit: int | None = 400_000, longest: int = 64):
        super().__init__()
        self.make, self.limit, self.longest, self.earlier = make, limit, longest, {}

    def __missing__(self, key):
        if (value := self.earlier.get(key)) is None:
            value = self.make(key)
        if len(key) <= self.longest:
            if self.limit and 2 * len(self) >= self.limit:
                self.earlier = dict(self)
                self.clear()
            self[key] = value
        return value
