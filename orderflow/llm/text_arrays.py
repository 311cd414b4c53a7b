"""Words of many documents as numpy arrays, read straight from Arrow string buffers.

A word is a run of bytes outside a set of separator bytes. Every separator is an ASCII byte, so runs of UTF-8 bytes
and runs of characters are the same. Words are named by 64-bit hashes, which stand for them in counts and sets.
"""

from __future__ import annotations

import ctypes
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

#: Blank, tab, line feed, vertical tab, form feed, carriage return.
SPACES = bytes([0x20, *range(0x09, 0x0E)])
#: All ASCII bytes but letters and digits.
NOT_ALPHANUMERIC = bytes(b for b in range(128) if not chr(b).isalnum())
#: Texts are worked on in slices of about so many bytes; a longer text is a slice of its own.
SLICE_BYTES = 1 << 20
BATCH_ROWS = 1000
_BATCH_SETTING = "spark.sql.execution.arrow.maxRecordsPerBatch"

_DRAWS = np.random.default_rng(7)
_BYTE_CODES = _DRAWS.integers(1, 1 << 63, 256, dtype=np.uint64) | np.uint64(1)
_PLACES = 1 << 14
_PLACE_CODES = _DRAWS.integers(1, 1 << 63, _PLACES, dtype=np.uint64) | np.uint64(1)
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values one to one, so that every bit depends on all others."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def small_batches(spark: SparkSession) -> None:
    """Let the session send at most ``BATCH_ROWS`` rows at a time to Python, as rows with whole texts are large."""
    if not 0 < int(spark.conf.get(_BATCH_SETTING)) <= BATCH_ROWS:
        spark.conf.set(_BATCH_SETTING, BATCH_ROWS)


def free_memory() -> None:
    """Give back to the system what numpy and Arrow no longer use; the driver, which goes on to other jobs, would hold it."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only some C libraries have it
    if trim is not None:
        trim(0)


def text_slices(texts: pa.Array, most: int = SLICE_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield (first row, bytes, offsets) for successive rows of a string column; a null text is empty.

    Row ``first + i`` holds ``bytes[offsets[i]:offsets[i + 1]]``.
    """
    ends = np.cumsum(pc.binary_length(texts).fill_null(0).to_numpy(zero_copy_only=False), dtype=np.int64)
    first = 0
    while first < len(texts):
        last = int(np.searchsorted(ends, (ends[first - 1] if first else 0) + most, side="right"))
        last = min(max(last, first + 1), len(texts))
        part = texts.slice(first, last - first).fill_null("").cast(pa.large_string())
        _, places, data = part.buffers()
        offsets = np.frombuffer(places, dtype=np.int64, count=len(part) + 1, offset=8 * part.offset)
        raw = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
        yield first, raw[offsets[0] : offsets[-1]], offsets - offsets[0]
        first = last


def hashed_words(raw: np.ndarray, offsets: np.ndarray, separators: bytes = SPACES) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in order, with A-Z read as a-z, and per row where its words begin among them."""
    if not len(raw):
        return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64)
    part_of_word = np.ones(256, dtype=bool)
    part_of_word[list(separators)] = False
    inside = part_of_word[raw]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    rows = offsets[:-1][offsets[:-1] < len(raw)]
    begins[rows] = inside[rows]
    starts = np.flatnonzero(begins)
    if not len(starts):
        return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64)
    codes = np.where(part_of_word, _BYTE_CODES[_LOWER], np.uint64(0))
    place = np.arange(len(raw), dtype=np.int32)
    lengths = np.diff(starts, append=len(raw))
    place[starts[0] :] -= np.repeat(starts, lengths).astype(np.int32)
    place &= _PLACES - 1
    words = np.add.reduceat(codes[raw] * _PLACE_CODES[place], starts)
    return mix(words), np.searchsorted(starts, offsets)


def row_of_each(bounds: np.ndarray) -> np.ndarray:
    """The row number of each word, from where the rows' words begin."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
