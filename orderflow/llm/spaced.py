"""Encoding texts through a memory of their blank-separated parts.

Byte-level tokenizers split a text before each blank that stands between two other characters. Most texts therefore
encode part by part, and most parts occur again and again, so each is encoded once per batch of texts at most.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Characters of remembered parts per task; beyond them all is forgotten, which costs time and nothing else.
MEMORY = 8_000_000


class SpacedEncoder:
    """``encode`` turns a list of texts into a list of their ids, each as bytes of little-endian unsigned 32-bit ids."""

    def __init__(self, encode: Callable[[list[str]], list[bytes]]):
        self.encode = encode
        self.first: dict[str, bytes | None] = {}
        self.later: dict[str, bytes | None] = {}
        self.size = 0

    def _learn(self, known: dict[str, bytes | None], parts: set[str], before: str) -> None:
        new = list(parts.difference(known))
        self.size += sum(map(len, new)) + 8 * len(new)
        known.update(zip(new, self.encode([before + part for part in new])))
        # White space next to the blank changes where the text is split.
        known.update((part, None) for part in new if not part or part[0].isspace() or part[-1].isspace())

    def __call__(self, texts: list[str]) -> list[bytes]:
        """The ids of each text."""
        if self.size > MEMORY:
            self.__init__(self.encode)
        parts = [text.split(" ") for text in texts]
        self._learn(self.first, {p[0] for p in parts}, "")
        self._learn(self.later, set().union(*(p[1:] for p in parts)), " ")
        out = []
        for text, (first, *rest) in zip(texts, parts):
            try:
                out.append(b"".join([self.first[first], *map(self.later.__getitem__, rest)]))
            except TypeError:  # a part has no ids of its own
                out.append(self.encode([text])[0])
        return out


def text_lists(column: pa.Array, most: int = 1 << 20) -> Iterator[list[str]]:
    """The texts of a string column in lists of about ``most`` bytes; a null text is empty."""
    column = column.fill_null("").cast(pa.large_string())
    sizes = np.cumsum(pc.binary_length(column).to_numpy(zero_copy_only=False))
    first = 0
    while first < len(column):
        last = int(np.searchsorted(sizes, (sizes[first - 1] if first else 0) + most, side="right"))
        last = min(max(last, first + 1), len(column))
        yield column.slice(first, last - first).to_pylist()
        first = last
