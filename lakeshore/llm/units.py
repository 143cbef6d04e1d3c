"""Splitting texts into units that tokenize alike wherever they stand.

Byte-level BPE first splits a text by a pattern whose pieces start, at most, with one
space and hold none elsewhere, white space runs aside.  So a single space between two
other characters always starts a new piece, and what stands between such spaces can be
encoded once and remembered.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import islice


class UnitMemo(dict):
    """Remembers the encoding of units; ``encode`` gets a unit with its leading space.

    The value is None for units next to a longer run of white space, whose pieces depend
    on their neighbours; texts with such units are encoded whole."""

    #: Characters of a unit that is worth holding.
    LONGEST = 40

    def __init__(self, encode: Callable[[str], bytes], most: int = 800_000):
        """``most``: units held at most, of some 200 bytes each."""
        super().__init__()
        self.encode, self.most = encode, most

    def __missing__(self, unit: str) -> bytes | None:
        if not unit or unit[0].isspace() or unit[-1].isspace():
            value = None
        else:
            value = self.encode(" " + unit)
        if len(unit) <= self.LONGEST:
            self[unit] = value
        return value

    def text(self, text: str) -> bytes:
        """The encoding of a whole text."""
        if len(self) > self.most:  # the common units came first, so the latest go
            for unit in list(islice(reversed(self), self.most // 2)):
                del self[unit]
        first, *units = text.split(" ")
        if first and not first[-1].isspace():
            try:
                return self.encode(first) + b"".join(map(self.__getitem__, units))
            except TypeError:
                pass  # a unit is None
        return self.encode(text)
