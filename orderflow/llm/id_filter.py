"""A filter of fixed size that lets most rows without a partner be left out before their texts are shuffled for a join.

Ids are hashed to ``BITS`` bits. A set bit says that an id may be among those marked, an unset one that it is not, so an exact join
must follow. With more ids than bits the filter lets everything through, and is still right.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderflow.llm.text_arrays import free_memory, mix

#: It bounds what is sent to all tasks at 8 MB.
BITS = 1 << 26


def _places(ids: np.ndarray) -> np.ndarray:
    return (mix(ids.view(np.uint64)) % np.uint64(BITS)).astype(np.int64)


def _marked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The filter's 64-bit words that are not zero."""
    bits = np.zeros(BITS // 8, np.uint8)
    for batch in batches:
        places = _places(batch.column(0).to_numpy(zero_copy_only=False))
        np.bitwise_or.at(bits, places >> 3, (1 << (places & 7)).astype(np.uint8))
    words = bits.view(np.int64)
    full = np.flatnonzero(words)
    yield pa.RecordBatch.from_arrays([pa.array(full), pa.array(words[full])], names=["place", "bits"])


def marks(ids: DataFrame) -> bytes:
    """The filter of a table with one column of non-null longs."""
    found = ids.mapInArrow(_marked, "place long, bits long").groupBy("place").agg(F.bit_or("bits").alias("bits")).toArrow()
    words = np.zeros(BITS // 64, np.int64)
    words[found["place"].to_numpy()] = found["bits"].to_numpy()
    del found
    free_memory()
    return words.tobytes()


def may_be_in(marks: bytes, ids: np.ndarray) -> np.ndarray:
    """For each id, whether it may be among those marked."""
    places = _places(ids)
    return (np.frombuffer(marks, np.uint8)[places >> 3] >> (places & 7).astype(np.uint8)) & 1 == 1


def likely_in(ids: DataFrame, rows: DataFrame, column: str) -> Column:
    """Whether the id in ``column`` of ``rows`` may be in ``ids``; false for null."""
    shared = rows.sparkSession.sparkContext.broadcast(marks(ids))

    @F.arrow_udf("boolean")
    def likely(column: pa.Array) -> pa.Array:
        return pa.array(may_be_in(shared.value, column.to_numpy(zero_copy_only=False)))

    return F.col(column).isNotNull() & likely(F.coalesce(F.col(column).cast("long"), F.lit(0)))
