"""Packing documents into training sequences by vector best fit.

A sequence has three capacities: tokens, documents and attention cost (the sum of squared lengths). All three needs of
a piece follow from its length, so pieces of one length are alike and the plan is made for the counts of pieces per length: at most one
number for each possible length, however large the corpus. Lengths are placed from the longest on. Of the open sequences
that can take a piece under every constraint, those with the smallest weighted norm of what would be left are filled
first; new ones are opened when none is left. Sequences in the same state are handled as one range of numbers.

Pieces then look up their place by length and rank among the pieces of that length, which they get from counts per task.
"""

from __future__ import annotations

import zlib
from array import array
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderflow.llm.byte_pairs import BytePairs, encoded
from orderflow.llm.spaced import SpacedEncoder, text_lists
from orderflow.session import scratch_path


@dataclass(frozen=True)
class Capacity:
    """What one sequence holds at most, and how much unused tokens, documents and attention cost weigh against each other."""

    tokens: int
    documents: int | None = None
    attention: int | None = None
    weights: tuple[float, float, float] = (1.0, 0.0, 0.01)

    def limits(self) -> tuple[int, int, int]:
        return (self.tokens, self.documents or self.tokens, self.attention or self.tokens**2)


def plan_sequences(counts: dict[int, int], capacity: Capacity) -> np.ndarray:
    """Place ``counts[length]`` pieces of each length.

    Returns rows ``(length, first, sequence, each, offset)``, sorted: from its ``first``-th piece on, a length fills
    consecutive sequences from number ``sequence`` on with ``each`` pieces, beginning at token ``offset`` of each.
    """
    empty = capacity.limits()
    scale = [w / limit**2 for w, limit in zip(capacity.weights, empty)]
    open_ranges: dict[tuple[int, int, int], list[tuple[int, int]]] = {}
    rows: list[tuple[int, int, int, int, int]] = []
    opened = 0

    def room(left: tuple[int, int, int], need: tuple[int, int, int]) -> int:
        return min(have // one for have, one in zip(left, need))

    for length in sorted(counts, reverse=True):
        need, placed, total = (length, 1, length * length), 0, counts[length]
        if not room(empty, need):
            raise ValueError(f"a piece of {length} tokens does not fit into an empty sequence")

        def fill(left: tuple[int, int, int], first: int, number: int, each: int) -> None:
            after = tuple(have - each * one for have, one in zip(left, need))
            rows.append((length, placed, first, each, empty[0] - left[0]))
            if min(after) > 0:
                open_ranges.setdefault(after, []).append((first, number))

        fitting = [left for left in open_ranges if room(left, need)]
        fitting.sort(key=lambda left: (sum(s * (have - one) ** 2 for s, have, one in zip(scale, left, need)), left))
        for left in [*fitting, empty]:
            most = room(left, need)
            ranges = open_ranges.pop(left, []) if left != empty else [(opened, -(-(total - placed) // most))]
            for k, (first, number) in enumerate(ranges):
                full = min(number, (total - placed) // most)
                if full:
                    fill(left, first, full, most)
                    placed += full * most
                rest = total - placed if full < number else 0
                if rest:
                    fill(left, first + full, 1, rest)
                    placed += rest
                used = full + bool(rest)
                if left == empty:
                    opened += used
                elif used < number:
                    open_ranges.setdefault(left, []).append((first + used, number - used))
            if placed == total:
                break
    return np.array(sorted(rows), np.int64).reshape(-1, 5)


#: The regular expressions of tiktoken overflow on long runs of white space; longer texts are encoded by sentencepiece.
SHORT = 10_000


@lru_cache(maxsize=2)
def _encoder(vocabulary: BytePairs) -> SpacedEncoder:
    pieces = {piece: rank for rank, piece in enumerate(vocabulary.pieces)}
    encoding = tiktoken.Encoding("ranks", pat_str=vocabulary.pattern, mergeable_ranks=pieces, special_tokens={})

    def ids(text: str) -> bytes:
        if len(text) > SHORT:
            return encoded(vocabulary, [text])[0].tobytes()
        return array("I", encoding.encode_ordinary(text)).tobytes()

    return SpacedEncoder(lambda texts: list(map(ids, texts)))


def cut_documents(documents: DataFrame, vocabulary: BytePairs, end_id: int, tokens: int, ids: bool = False) -> DataFrame:
    """Tokenize documents (``doc_id, text``) and cut those longer than ``tokens``.

    Each document ends with ``end_id``; a null text is
    that id alone. Only the first piece of a document may be shorter than ``tokens``. Returns ``doc_id, piece, start, length,
    ids_crc32``, the task that made the piece and its number among the task's pieces of equal length, and with ``ids`` the token ids.
    """
    shared = documents.sparkSession.sparkContext.broadcast(vocabulary)
    end = np.array([end_id], "<u4").tobytes()

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = _encoder(shared.value)
        task, seen = TaskContext.get().partitionId(), np.zeros(tokens + 1, np.int64)
        for batch in batches:
            at = 0
            for texts in text_lists(batch.column(1)):
                rows, values = [], []
                for row, data in enumerate(encode(texts), at):
                    data += end
                    start, number = 0, len(data) // 4
                    stop = number % tokens or tokens
                    for piece in range(-(-number // tokens)):
                        own = data[4 * start : 4 * stop]
                        length = stop - start
                        rows.append((row, piece, start, length, zlib.crc32(own), task, int(seen[length])))
                        seen[length] += 1
                        start, stop = stop, stop + tokens
                        if ids:
                            values.append(own)
                at += len(texts)
                row, *columns = np.array(rows, np.int64).T
                columns = [batch.column(0).take(pa.array(row)), columns[0].astype(np.int32), *columns[1:]]
                if ids:
                    ends = np.cumsum([0, *(len(v) // 4 for v in values)])
                    columns.append(pa.ListArray.from_arrays(ends.astype(np.int32), np.frombuffer(b"".join(values), "<i4")))
                yield pa.RecordBatch.from_arrays([c if isinstance(c, pa.Array) else pa.array(c) for c in columns], names=names)

    schema = "doc_id long, piece int, start long, length long, ids_crc32 long, task long, nth long" + ", ids array<int>" * ids
    names = [column.split()[0] for column in schema.split(", ")]
    return documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(pieces, schema)


def pack_documents(
    documents: DataFrame, vocabulary: BytePairs, end_id: int, capacity: Capacity, ids: bool = False
) -> DataFrame:
    """Cut documents (see ``cut_documents``) and place every piece in a sequence, in as few sequences as best fit finds.

    Returns ``doc_id, piece, start, length, ids_crc32, sequence_id, offset`` and, if asked for, ``ids``. Sequences are
    filled without gaps from offset 0. Rows that repeat a document, or have no id, are packed like all others.
    """
    spark = documents.sparkSession
    path = scratch_path(spark, "pieces")
    cut_documents(documents, vocabulary, end_id, capacity.tokens, ids).write.parquet(path)
    pieces = spark.read.parquet(path)
    by_task = pieces.groupBy("length", "task").agg(F.count("*").alias("n"))
    earlier = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    by_task = by_task.select("length", "task", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    counts = {r["length"]: r["n"] for r in pieces.groupBy("length").agg(F.count("*").alias("n")).collect()}
    shared = spark.sparkContext.broadcast(plan_sequences(counts, capacity))

    @F.arrow_udf("struct<sequence_id: long, offset: long>")
    def place(length: pa.Array, rank: pa.Array) -> pa.Array:
        lengths, firsts, sequences, each, offsets = shared.value.T
        length, rank = length.to_numpy(), rank.to_numpy()
        bits = np.int64(48)
        row = np.searchsorted((lengths << bits) + firsts, (length << bits) + rank, side="right") - 1
        after = rank - firsts[row]
        return pa.StructArray.from_arrays(
            [pa.array(sequences[row] + after // each[row]), pa.array(offsets[row] + after % each[row] * length)],
            ["sequence_id", "offset"])

    placed = pieces.join(by_task, ["length", "task"]).withColumn("at", place("length", F.col("before") + F.col("nth")))
    kept = ["doc_id", "piece", "start", "length", "ids_crc32", "at.sequence_id", "at.offset"]
    return placed.select(*kept, *["ids"] * ids)
