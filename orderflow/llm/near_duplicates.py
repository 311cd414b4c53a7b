"""Near-duplicate documents: MinHash with tensored banding, every link confirmed on full shingle sets.

Plain banding needs fresh MinHash values for each of its tables. Here a small pool of hash pairs is drawn once, and
each table's key combines two pairs of the pool: ``POOL`` pairs give ``POOL * (POOL - 1) / 2`` tables, so the MinHash
work grows with the square root of the number of tables. Two documents meet in a table if two of their pairs agree;
at a similarity of 0.75 that fails in about 2 of 10,000 cases.

Documents of one table and key are sorted, not gathered: rows are dealt out by ranges of (key, id), so a key that a
third of all documents share spreads over many tasks. Each document is compared with the smallest id before it under
that key and, where that leaves documents apart, with its neighbour in an order that puts similar ones side by side.

That joins most groups at little cost, but not one whose documents are only similar to a common original. So where a key still
has documents of different groups, every pair of them that meets in a table is compared, in blocks of bounded size.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderflow.llm.components import connected_components
from orderflow.llm.id_filter import marks, may_be_in
from orderflow.llm.text_arrays import hashed_words, mix, small_batches, text_slices
from orderflow.session import checkpoint_root, scratch_path

POOL = 14
_TABLES = np.array(list(combinations(range(POOL), 2)))
#: Low bits of a key that only sort the documents under it.
_ORDER_BITS = np.uint64(20)
#: Documents to compare with each other are dealt into blocks of about so many shingles a side.
BLOCK_SHINGLES = 1 << 17
_DRAWS = np.random.default_rng(11)
_FACTORS = _DRAWS.integers(1, 1 << 63, 2 * POOL, dtype=np.uint64) | np.uint64(1)
_SHIFTS = _DRAWS.integers(1, 1 << 63, 2 * POOL, dtype=np.uint64)


def shingle_sets(raw: np.ndarray, offsets: np.ndarray, width: int) -> Iterator[np.ndarray]:
    """Sorted distinct hashes of each row's runs of ``width`` words; a shorter text is one run; no words, no hashes."""
    words, bounds = hashed_words(raw, offsets)
    if len(words) >= width:
        runs = np.zeros(len(words) - width + 1, np.uint64)
        for k in range(width):
            runs = runs * np.uint64(0x9E3779B97F4A7C15) + words[k : k + len(runs)]
        runs = mix(runs)
    for begin, end in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        if end - begin >= width:
            yield np.unique(runs[begin : end - width + 1])
        elif end > begin:
            whole = np.array([end - begin], np.uint64)
            for word in words[begin:end]:
                whole = mix(whole * np.uint64(0x9E3779B97F4A7C15) + word)
            yield whole
        else:
            yield np.zeros(0, np.uint64)


def _minima(found: np.ndarray) -> np.ndarray:
    """The MinHash values of a set that is not empty."""
    least = np.full(2 * POOL, np.iinfo(np.uint64).max)
    for part in np.array_split(found, len(found) // 65536 + 1):
        hashed = part[None, :] * _FACTORS[:, None] + _SHIFTS[:, None]
        np.minimum(least, (hashed ^ (hashed >> np.uint64(32))).min(axis=1), out=least)
    return mix(least)


def _pairs(least: np.ndarray) -> np.ndarray:
    """One value for each pair of the pool, from rows of MinHash values."""
    least = least.reshape(-1, POOL, 2)
    return mix(least[:, :, 0] * np.uint64(3) + mix(least[:, :, 1]))


def _signatures(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, digests, minima = [], [], []
            for _, raw, offsets in text_slices(batch.column(1)):
                for found in shingle_sets(raw, offsets, width):
                    sizes.append(len(found))
                    if len(found):
                        digests.append((int(np.add.reduce(found)), int(np.add.reduce(mix(found + np.uint64(1))))))
                        minima.append(_minima(found).tobytes())
                    else:
                        digests.append((0, 0))
                        minima.append(b"")
            digests = np.array(digests, np.uint64).reshape(-1, 2).view(np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(digests[:, 0]), pa.array(digests[:, 1]),
                 pa.array(minima, pa.binary())],
                names=["id", "n_shingles", "d1", "d2", "minima"],
            )

    return run


def _table_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One (key, id) for each document and table."""
    for batch in batches:
        for at in range(0, batch.num_rows, 2000):
            part = batch.slice(at, 2000)
            least = np.frombuffer(b"".join(part.column(1).to_pylist()), np.uint64).reshape(-1, POOL, 2)
            pairs = _pairs(least)
            left, right = _TABLES.T
            keys = mix(mix(pairs[:, left] + np.arange(len(_TABLES), dtype=np.uint64)) + pairs[:, right])
            near = least[:, (right + 1) % POOL, 0] & np.uint64(0x3FF)
            near = (near << np.uint64(10)) | (least[:, (right + 2) % POOL, 0] & np.uint64(0x3FF))
            keys = ((keys >> _ORDER_BITS) << _ORDER_BITS) | near
            ids = np.repeat(part.column(0).to_numpy(zero_copy_only=False), len(_TABLES))
            yield pa.RecordBatch.from_arrays([pa.array(keys.ravel().view(np.int64)), pa.array(ids)], names=["key", "id"])


def _links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From rows sorted by (key, id): pairs to compare, and the smallest id of a bucket that may go on in another task.

    ``kind`` 0: a document and the smallest id before it in its bucket; 1: a document and the one just before it;
    2: ``a`` is the first or last bucket of this task and ``b`` its smallest id so far.
    """
    schema = pa.schema([("kind", pa.int8()), ("a", pa.int64()), ("b", pa.int64())])

    def rows(kind: int, a: np.ndarray, b: np.ndarray) -> pa.RecordBatch:
        pairs = np.unique(np.stack([a, b], axis=1), axis=0) if len(a) else np.zeros((0, 2), np.int64)
        return pa.RecordBatch.from_arrays(
            [pa.array(np.full(len(pairs), kind, np.int8)), pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], schema=schema)

    held = None  # bucket, its smallest id, its last id
    first = None
    for batch in batches:
        if not batch.num_rows:
            continue
        buckets = batch.column(0).to_numpy() >> np.int64(20)
        ids = batch.column(1).to_numpy()
        carried = held is not None and held[0] == buckets[0]
        if held is not None and not carried and first is None:
            first = held
        if carried:
            buckets = np.concatenate([[held[0], held[0]], buckets])
            ids = np.concatenate([[held[1], held[2]], ids])
        segment = np.cumsum(np.diff(buckets, prepend=buckets[0]) != 0)
        values, ranks = np.unique(ids, return_inverse=True)
        low = np.minimum.accumulate(ranks - segment * len(values)) + segment * len(values)
        same = segment[1:] == segment[:-1]
        now, before, least = ids[1:][same], ids[:-1][same], values[low[:-1][same]]
        yield rows(0, now[now != least], least[now != least])
        apart = (before != least) & (now != before)
        yield rows(1, now[apart], before[apart])
        if first is None and segment[-1]:
            end = int(np.searchsorted(segment, 1)) - 1
            first = (int(buckets[0]), int(values[low[end]]), 0)
        held = (int(buckets[-1]), int(values[low[-1]]), int(ids[-1]))
    ends = [x for x in (first, held) if x is not None]
    yield rows(2, np.array([x[0] for x in ends], np.int64), np.array([x[1] for x in ends], np.int64))


def _sets_of(width: int, wanted: bytes):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.filter(pa.array(may_be_in(wanted, batch.column(0).to_numpy(zero_copy_only=False))))
            for first, raw, offsets in text_slices(batch.column(1)):
                sets = list(shingle_sets(raw, offsets, width))
                ends = np.cumsum([0, *map(len, sets)])
                values = pa.array(np.concatenate(sets).view(np.int64))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, len(sets)), pa.ListArray.from_arrays(pa.array(ends, pa.int32()), values)],
                    names=["id", "shingles"],
                )

    return run


def _confirmed(pairs: DataFrame, texts: DataFrame, width: int, percent: int) -> DataFrame:
    """Those of ``pairs`` (a, b) whose full shingle sets are similar enough."""
    ids = pairs.select("a").union(pairs.select("b")).distinct()
    sets = texts.mapInArrow(_sets_of(width, marks(ids)), "id long, shingles array<long>")
    path = scratch_path(texts.sparkSession, "shingle-sets")
    sets.dropDuplicates(["id"]).write.parquet(path)
    sets = texts.sparkSession.read.parquet(path)
    left = sets.select(F.col("id").alias("a"), F.col("shingles").alias("of_a"))
    right = sets.select(F.col("id").alias("b"), F.col("shingles").alias("of_b"))
    size_a, size_b = F.size("of_a"), F.size("of_b")
    both = F.size(F.array_intersect("of_a", "of_b"))
    return (
        pairs.join(left, "a")
        .join(right, "b")
        .filter(100 * F.least(size_a, size_b) >= percent * F.greatest(size_a, size_b))
        .filter(100 * both >= percent * (size_a + size_b - both))
        .select("a", "b")
    )


def _paired_sets_of(width: int, wanted: bytes):
    """Like ``_sets_of``, with the values of the pool's pairs, and without empty sets."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _sets_of(width, wanted)(batches):
            batch = batch.filter(pc.greater(pc.list_value_length(batch.column(1)), 0))
            if batch.num_rows:
                ends = np.cumsum(pc.list_value_length(batch.column(1)).to_numpy())
                sets = np.split(batch.column(1).flatten().to_numpy().view(np.uint64), ends[:-1])
                pairs = _pairs(np.stack([_minima(found) for found in sets])).view(np.int64)
                places = pa.array(np.arange(len(sets) + 1) * POOL, pa.int32())
                yield batch.append_column("pairs", pa.ListArray.from_arrays(places, pa.array(pairs.ravel())))

    return run


def _links_in_block(block: pa.Table, percent: int) -> tuple[list[int], list[int]]:
    """Links that join the components of a block: each document of side 2 is compared with those of sides 0 and 1.

    Two documents are compared under the first pair of the pool in which they agree, if they agree in another one too.
    Once joined, components are not compared again.
    """
    column = lambda name: block.column(name).combine_chunks()
    ids, side, part = (column(name).to_numpy().copy() for name in ("id", "side", "component"))
    place = block.column("place")[0].as_py()
    pairs = column("pairs").flatten().to_numpy().reshape(-1, POOL)
    sizes = pc.list_value_length(column("shingles")).to_numpy().astype(np.int64)
    starts = np.cumsum(sizes) - sizes
    values, ranks = np.unique(column("shingles").flatten().to_numpy(), return_inverse=True)
    marked = np.zeros(len(values), np.uint8)
    left, right = [], []
    for a in np.flatnonzero(side == 2):
        # Two documents of side 2 are on side 1 as well, and are compared once.
        met = np.flatnonzero((part != part[a]) & ((side == 0) | (side == 1) & (ids > ids[a])))
        met = met[100 * np.minimum(sizes[met], sizes[a]) >= percent * np.maximum(sizes[met], sizes[a])]
        agree = pairs[met] == pairs[a]
        met = met[(agree.argmax(axis=1) == place) & (agree.sum(axis=1) >= 2)]
        if not len(met):
            continue
        own = ranks[starts[a] : starts[a] + sizes[a]]
        marked[own] = 1
        both = np.add.reduceat(marked[ranks], starts, dtype=np.int64)[met]
        marked[own] = 0
        met = met[100 * both >= percent * (sizes[met] + sizes[a] - both)]
        joined, at = np.unique(part[met], return_index=True)
        left += [int(ids[a])] * len(at)
        right += ids[met[at]].tolist()
        part[np.isin(part, joined)] = part[a]
    return left, right


def _links_in_blocks(percent: int):
    """From rows sorted by block: the links of all blocks."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, name = [], None
        links = lambda: pa.RecordBatch.from_arrays(
            [pa.array(x, pa.int64()) for x in _links_in_block(pa.Table.from_batches(held), percent)], names=["a", "b"])
        for batch in batches:
            if not batch.num_rows:
                continue
            names = np.stack([batch.column(c).to_numpy().astype(np.int64) for c in ("place", "pair", "row", "col")], axis=1)
            cuts = [0, *(np.flatnonzero((names[1:] != names[:-1]).any(axis=1)) + 1).tolist(), len(names)]
            for begin, end in zip(cuts[:-1], cuts[1:]):
                if held and name != names[begin].tolist():
                    yield links()
                    held = []
                name = names[begin].tolist()
                held.append(batch.slice(begin, end - begin))
        if held:
            yield links()

    return run


def _links_of_open(opened: DataFrame, texts: DataFrame, width: int, percent: int) -> DataFrame:
    """Links (a, b) that join all similar documents of ``opened`` (id, component) whose components differ.

    Documents that agree in a pair of the pool form a bucket. Those outside its largest component are compared with all of
    it, on a grid of blocks: the rows deal out the former, the columns all documents.
    """
    spark = texts.sparkSession
    path = scratch_path(spark, "open-sets")
    sets = texts.mapInArrow(_paired_sets_of(width, marks(opened.select("id"))), "id long, shingles array<long>, pairs array<long>")
    sets.join(opened, "id").write.parquet(path)
    sets = spark.read.parquet(path)
    # Two documents that agree in two pairs agree in one before the last.
    rows = sets.select("id", "component", F.size("shingles").alias("size"), F.posexplode(F.slice("pairs", 1, POOL - 1)).alias("place", "pair"))
    parts = rows.groupBy("place", "pair", "component").agg(F.sum("size").alias("size"))
    buckets = (
        parts.groupBy("place", "pair")
        .agg(F.sum("size").alias("total"), F.max(F.struct("size", "component")).alias("largest"))
        .filter("total > largest.size")
        .select(
            "place", "pair", F.col("largest.component").alias("home"),
            F.ceil((F.col("total") - F.col("largest.size")) / BLOCK_SHINGLES).alias("n_rows"),
            F.ceil(F.col("total") / BLOCK_SHINGLES).alias("n_cols"),
        )
    )
    outside = F.col("component") != F.col("home")
    dealt = lambda number: F.pmod(F.xxhash64("id"), F.col(number))
    steps = lambda number: F.sequence(F.lit(0).cast("long"), F.col(number) - 1)
    in_column = F.transform(steps("n_rows"), lambda row: F.struct(
        outside.cast("int").alias("side"), row.alias("row"), dealt("n_cols").alias("col")))
    in_row = F.transform(steps("n_cols"), lambda col: F.struct(F.lit(2).alias("side"), dealt("n_rows").alias("row"), col.alias("col")))
    placed = (
        rows.select("id", "component", "place", "pair")
        .distinct()
        .join(buckets.repartition(F.xxhash64("place", "pair")), ["place", "pair"])
        .select("id", "place", "pair", F.explode(F.when(outside, F.concat(in_column, in_row)).otherwise(in_column)).alias("at"))
        .select("id", "place", "pair", "at.*")
    )
    block = ["place", "pair", "row", "col"]
    return (
        placed.join(sets, "id")
        .repartition(*block)
        .sortWithinPartitions(*block)
        .mapInArrow(_links_in_blocks(percent), "a long, b long")
        .distinct()
    )


def near_duplicates(
    documents: DataFrame, id_column: str = "doc_id", text_column: str = "text", width: int = 5, percent: int = 75
) -> DataFrame:
    """Group documents whose sets of ``width``-word shingles have a Jaccard similarity of ``percent`` % or more.

    Words are runs of anything but ASCII white space, with A-Z read as a-z; a text with fewer than ``width`` words is
    one shingle. Returns ``doc_id, n_shingles, component_id, kept``: the size of the document's set, the smallest id
    that it is linked with over any number of links, and whether that is its own.

    A null text, or one without words, has no shingles and is linked with nothing. Rows that repeat an id are read as
    one document and returned once, with its largest text's size. Rows without an id are left out. Other columns are not
    looked at.
    """
    spark = documents.sparkSession
    checkpoint_root(spark)
    small_batches(spark)
    texts = documents.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text")).filter("id IS NOT NULL")
    path = scratch_path(spark, "signatures")
    texts.mapInArrow(_signatures(width), "id long, n_shingles long, d1 long, d2 long, minima binary").write.parquet(path)
    signed = spark.read.parquet(path)
    full = signed.filter("n_shingles > 0")
    first = full.groupBy("d1", "d2").agg(F.min("id").alias("first"))
    # Equal sets go on as one document.
    alone = full.join(first.select(F.col("first").alias("id")).distinct(), "id", "left_semi").select("id", "minima")
    path = scratch_path(spark, "links")
    (
        alone.mapInArrow(_table_keys, "key long, id long")
        .repartitionByRange("key", "id")
        .sortWithinPartitions("key", "id")
        .mapInArrow(_links, "kind byte, a long, b long")
        .distinct()
        .write.parquet(path)
    )
    links = spark.read.parquet(path)
    ends = links.filter("kind = 2")
    joined = ends.join(ends.groupBy("a").agg(F.min("b").alias("least")), "a").filter("b <> least")
    pairs = links.filter("kind = 0").select("a", "b").union(joined.select(F.col("b").alias("a"), F.col("least").alias("b")))
    sure = _confirmed(pairs.distinct(), texts, width, percent)
    parts = connected_components(sure)
    # Neighbours that the first links left apart.
    of_a = parts.select(F.col("node").alias("a"), F.col("component").alias("part_a"))
    of_b = parts.select(F.col("node").alias("b"), F.col("component").alias("part_b"))
    apart = (
        links.filter("kind = 1")
        .select("a", "b")
        .join(of_a, "a", "left")
        .join(of_b, "b", "left")
        .filter("coalesce(part_a, a) <> coalesce(part_b, b)")
        .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        .distinct()
        .checkpoint()
    )
    more = _confirmed(apart, texts, width, percent)
    copies = full.join(first, ["d1", "d2"]).filter("id <> first").select(F.col("id").alias("a"), F.col("first").alias("b"))
    parts = connected_components(
        parts.select(F.col("node").alias("a"), F.col("component").alias("b")).union(more)
    )
    # The first links hold each bucket together, so every component that shares one with another is at an end of a link between two.
    of_a = parts.select(F.col("node").alias("a"), F.col("component").alias("part_a"))
    of_b = parts.select(F.col("node").alias("b"), F.col("component").alias("part_b"))
    between = (
        pairs.join(of_a, "a", "left")
        .join(of_b, "b", "left")
        .select(F.coalesce("part_a", "a").alias("part_a"), F.coalesce("part_b", "b").alias("part_b"))
        .filter("part_a <> part_b")
        .select(F.explode(F.array("part_a", "part_b")).alias("component"))
        .distinct()
        .checkpoint()
    )
    if not between.isEmpty():
        opened = (
            alone.select("id").distinct()
            .join(parts.withColumnRenamed("node", "id"), "id", "left")
            .select("id", F.coalesce("component", "id").alias("component"))
            .join(between, "component", "left_semi")
            .checkpoint()
        )
        rest = _links_of_open(opened, texts, width, percent)
        parts = connected_components(parts.select(F.col("node").alias("a"), F.col("component").alias("b")).union(rest))
    top = copies.join(parts, F.col("b") == F.col("node"), "left").select(
        F.col("a").alias("id"), F.coalesce("component", "b").alias("component")
    )
    top = top.union(parts.select(F.col("node").alias("id"), "component"))
    return (
        signed.groupBy("id")
        .agg(F.max("n_shingles").alias("n_shingles"))
        .join(top.groupBy("id").agg(F.min("component").alias("component")), "id", "left")
        .select(
            F.col("id").alias("doc_id"),
            "n_shingles",
            F.coalesce("component", "id").alias("component_id"),
            F.coalesce(F.col("component") == F.col("id"), F.lit(True)).alias("kept"),
        )
    )
