"""Approximate nearest neighbours by multi-index hashing.

Vectors become codes of ``BITS`` bits: the signs of their coordinates after a rotation that is learned so that signs lose little.
Each byte of a code is a substring with its own index. Codes that differ in at most ``radius`` bits agree, in at least one
substring, up to the pigeonhole's share of them, so looking up all near values of each substring finds every code within the
radius. Those are ranked by the distances of their vectors. The radius comes from the true neighbours in a sample.

Rows are dealt into blocks of bounded size. A task keeps one block in memory with its indexes, and all queries pass by it.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderflow.llm.folds import about

BITS = 64
#: Larger tables have about so many blocks of rows, and each query goes to every block, so few blocks mean few copies of queries.
BLOCKS = 256
#: But a block has at least so many rows, and at most so many components of vectors, which fill 128 MB.
BLOCK_ROWS, BLOCK_COMPONENTS = 8_192, 1 << 24
#: The share of true neighbours in the sample that the radius reaches.
REACHED = 0.98
_VALUES = np.arange(256, dtype=np.uint8)
_APART = np.bitwise_count(_VALUES[:, None] ^ _VALUES[None, :])


@dataclass(frozen=True)
class BinaryIndex:
    """Codes are the signs of ``(vector - mean) @ rotation``."""

    mean: np.ndarray
    rotation: np.ndarray
    radius: int

    def codes(self, vectors: np.ndarray) -> np.ndarray:
        return np.packbits((vectors - self.mean) @ self.rotation > 0, axis=1)


def learn_index(sample: np.ndarray, count: int) -> BinaryIndex:
    """Learn rotations from ``sample`` (rows of doubles) and the radius that reaches its ``count`` nearest neighbours."""
    mean = sample.mean(axis=0)
    centred = sample - mean
    _, axes = np.linalg.eigh(centred.T @ centred)
    draws, parts = np.random.default_rng(5), []
    while sum(p.shape[1] for p in parts) < BITS:
        main = axes[:, ::-1][:, :BITS]
        reduced = centred @ main
        rotation = np.linalg.qr(draws.normal(size=(main.shape[1],) * 2))[0]
        for _ in range(30):
            left, _, right = np.linalg.svd(reduced.T @ np.where(reduced @ rotation > 0, 1.0, -1.0))
            rotation = left @ right
        parts.append(main @ rotation)
    index = BinaryIndex(mean, np.hstack(parts)[:, :BITS], BITS)
    codes, asked = index.codes(sample), sample[:500]
    distances = (asked**2).sum(1)[:, None] + (sample**2).sum(1) - 2 * asked @ sample.T
    distances[np.arange(len(asked)), np.arange(len(asked))] = np.inf
    nearest = np.argsort(distances, axis=1)[:, : min(count, len(sample) - 1)]
    apart = np.bitwise_count(codes[: len(asked), None] ^ codes[nearest]).sum(axis=2)
    return BinaryIndex(mean, index.rotation, int(np.quantile(apart, REACHED, method="higher")) if apart.size else BITS)


def _within(tables: list[tuple[np.ndarray, np.ndarray]], codes: np.ndarray, code: np.ndarray, radius: int) -> np.ndarray:
    """The rows whose codes differ from ``code`` in at most ``radius`` bits."""
    share, rest = divmod(radius, len(tables))
    seen = np.zeros(len(codes), bool)
    for k, (order, starts) in enumerate(tables):
        # Were all of the first ``rest + 1`` substrings further apart than the share, and the others than one less,
        # the codes would be further apart than the radius.
        for value in np.flatnonzero(_APART[code[k]] <= share - (k > rest)):
            seen[order[starts[value] : starts[value + 1]]] = True
    found = np.flatnonzero(seen)
    return found[np.bitwise_count(codes[found] ^ code).sum(axis=1) <= radius]


class _Block:
    """Rows in memory with an index for each byte of their codes; ``ids`` ascend, and of rows that repeat an id the first counts."""

    def __init__(self, index: BinaryIndex, ids: np.ndarray, vectors: np.ndarray):
        first = np.diff(ids, prepend=ids[:1] - 1) != 0
        self.index, self.ids, self.vectors = index, ids[first], vectors[first]
        self.codes = index.codes(self.vectors)
        self.tables = []
        for column in self.codes.T:
            order = np.argsort(column, kind="stable")
            self.tables.append((order, np.searchsorted(column[order], np.arange(257))))

    def nearest(self, query: int, vector: np.ndarray, code: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and distances of the ``count`` nearest rows among those within the radius, without the row of id ``query``."""
        found = _within(self.tables, self.codes, code, self.index.radius)
        if len(found) <= count:  # too few within the radius: take the nearest codes, ties included
            apart = np.bitwise_count(self.codes ^ code).sum(axis=1)
            limit = np.sort(apart)[min(count, len(apart) - 1)] if len(apart) else 0
            found = np.flatnonzero(apart <= limit)
        found = found[self.ids[found] != query]
        distances = np.sqrt(((self.vectors[found] - vector) ** 2).sum(axis=1))
        best = np.lexsort((self.ids[found], distances))[:count]
        return self.ids[found][best], distances[best]


def _usable(vector: Column) -> Column:
    real = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(real & F.exists(vector, lambda x: x != 0), F.lit(False))


def nearest_vectors(
    queries: DataFrame, rows: DataFrame, count: int = 10, id_column: str = "vec_id", vector_column: str = "embedding",
    sample_rows: int = 4096,
) -> DataFrame:
    """For each of ``queries`` the ``count`` nearest of ``rows`` by Euclidean distance, without the row of the query's own id.

    Returns ``query_id, rank`` (from 1), ``vec_id, score``, ties going to the smaller id; fewer rows where there are
    fewer. The rotation and radius are learned from about ``sample_rows`` rows. Null and zero vectors, those with a component
    that is null or not finite, and rows without an id take no part, nor do vectors whose length is not the most common one.
    Of the other rows, those that repeat an id count as one, with the smallest of their vectors.
    """
    spark = rows.sparkSession

    def cleaned(table: DataFrame) -> DataFrame:
        table = table.select(F.col(id_column).cast("long").alias("id"), F.col(vector_column).alias("vector"))
        return table.filter(F.col("id").isNotNull() & _usable(F.col("vector")))

    rows, queries = cleaned(rows), cleaned(queries)
    lengths = rows.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    if lengths is None:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    rows, queries = (table.filter(F.size("vector") == lengths["n"]) for table in (rows, queries))
    queries = queries.groupBy("id").agg(F.min("vector").alias("vector"))
    sample = about(rows, sample_rows, "id").orderBy("id", "vector").toArrow()["vector"].to_pylist()
    shared = spark.sparkContext.broadcast(learn_index(np.array(sample, np.float64), count))
    block_rows = min(max(BLOCK_ROWS, lengths["count"] // BLOCKS), max(1, BLOCK_COMPONENTS // lengths["n"]))
    blocks = -(-lengths["count"] // block_rows)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The rows of one block come first, then the queries."""
        block, parts = None, [(np.zeros(0, np.int64), np.zeros((0, lengths["n"])))]
        for batch in batches:
            ids = batch["id"].to_numpy()
            vectors = batch["vector"].flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(ids), -1)
            first = int(np.searchsorted(batch["asks"].to_numpy(zero_copy_only=False), True))
            if first:
                parts.append((ids[:first], vectors[:first]))
            if first == len(ids):
                continue
            if block is None:
                block, parts = _Block(shared.value, *map(np.concatenate, zip(*parts))), []
            codes = shared.value.codes(vectors[first:])
            found = [block.nearest(*query, count) for query in zip(ids[first:], vectors[first:], codes)]
            asked = np.repeat(ids[first:], [len(near) for near, _ in found])
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in (asked, *map(np.concatenate, zip(*found)))], ["query_id", "vec_id", "score"])

    own = rows.select(F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int").alias("block"), F.lit(False).alias("asks"), "id", "vector")
    asked = queries.select(F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"), F.lit(True).alias("asks"), "id", "vector")
    dealt = own.union(asked).repartitionById(blocks, "block").sortWithinPartitions("asks", "id", "vector")
    found = dealt.select("asks", "id", "vector").mapInArrow(search, "query_id long, vec_id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return found.withColumn("rank", rank).filter(F.col("rank") <= count).select("query_id", "rank", "vec_id", "score")
