"""Joining documents by the Jaccard distance of their shingle sets, as points of a metric space.

Unrelated documents are all at distance 1 from each other, where no triangle inequality tells them apart. Documents that are close share almost
all of their first shingles in any fixed random order. So the space is first cut by single shingles: documents that share one of
their ``FIRST`` first lie in its region, and those that share fewer than ``FEWEST`` with any other have no partner and drop out. (A linked pair shares fewer
with a probability of about 1 in 10**11.)

Each of the others joins the pivot that it shares most with, a document at the middle of its surroundings. Within such a region, further
pivots cut Voronoi cells. A document also goes to every cell whose pivot is nearer than its own pivot and twice the greatest distance of a link, as its partner
may be there. Cells are cut again until they are small, and their documents are compared in full.

Links across the borders of the pivots' regions are found the same way in those regions of single shingles whose documents are still apart.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderflow.llm.components import connected_components
from orderflow.llm.id_filter import marks, may_be_in
from orderflow.llm.near_duplicates import shingle_sets
from orderflow.llm.text_arrays import mix, small_batches, text_slices
from orderflow.session import checkpoint_root, stored

FIRST, FEWEST = 32, 8
#: Documents of a region with more shingles are dealt into parts of about so many, and any two parts are joined.
PART_SHINGLES = 1 << 19
#: Regions of more parts are cut by a second shingle, and a third.
MOST_PARTS = 4
#: Cells of so many documents are compared in full, others are cut by so many pivots.
CELL, PIVOTS = 48, 8


def _list_array(parts: list[np.ndarray]) -> pa.ListArray:
    ends = np.cumsum([0, *map(len, parts)])
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(parts).view(np.int64)))


def _signed(width: int):
    """Per document: the size of its set, a digest of it, and its first shingles."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, raw, offsets in text_slices(batch.column(1)):
                sets = list(shingle_sets(raw, offsets, width))
                sums = np.array([(np.add.reduce(s), np.add.reduce(mix(s ^ np.uint64(0x5555)))) for s in sets], np.uint64).view(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(at, len(sets)), pa.array(list(map(len, sets)), pa.int64()), pa.array(sums[:, 0]), pa.array(sums[:, 1]),
                     _list_array([s[:FIRST] for s in sets])],
                    names=["id", "n", "d1", "d2", "first"])

    return run


def _sets_of(width: int, wanted: bytes):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.filter(pa.array(may_be_in(wanted, batch.column(0).to_numpy(zero_copy_only=False))))
            for at, raw, offsets in text_slices(batch.column(1)):
                sets = list(shingle_sets(raw, offsets, width))
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(at, len(sets)), _list_array(sets)], names=["id", "shingles"])

    return run


class _Cells:
    """The documents of two parts of a region, their sets as numbers, and the group that each is known to belong to."""

    def __init__(self, table: pa.Table, percent: int):
        column = lambda name: table[name].combine_chunks()
        self.ids, self.group = column("id").to_numpy(), column("component").to_numpy().copy()
        self.percent, self.links = percent, []
        self.sizes = pc.list_value_length(column("shingles")).to_numpy().astype(np.int64)
        self.ends = np.cumsum(self.sizes)
        values, self.shingles = np.unique(column("shingles").flatten().to_numpy(), return_inverse=True)
        self.marked = np.zeros(len(values), np.uint8)

    def _sets(self, members: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        flat = np.concatenate([self.shingles[self.ends[i] - self.sizes[i] : self.ends[i]] for i in members])
        return flat, np.cumsum(self.sizes[members]) - self.sizes[members]

    def _shared(self, a: int, sets: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
        own = self.shingles[self.ends[a] - self.sizes[a] : self.ends[a]]
        self.marked[own] = 1
        both = np.add.reduceat(self.marked[sets[0]], sets[1], dtype=np.int64)
        self.marked[own] = 0
        return both

    def compare(self, members: np.ndarray) -> None:
        """Link all groups that have similar documents among ``members``."""
        sets = self._sets(members)
        groups, number = np.unique(self.group[members], return_counts=True)
        # Of two documents of different groups, one is outside the largest.
        for a in members[self.group[members] != groups[number.argmax()]]:
            both = self._shared(a, sets)
            close = 100 * both >= self.percent * (self.sizes[members] + self.sizes[a] - both)
            for b in members[close & (self.group[members] != self.group[a])]:
                if self.group[b] != self.group[a]:
                    self.links.append((self.ids[a], self.ids[b]))
                    self.group[self.group == self.group[b]] = self.group[a]

    def join(self, members: np.ndarray) -> None:
        """Cut ``members`` into cells around pivots far from each other, and join each cell."""
        if (self.group[members] == self.group[members[0]]).all():
            return
        if len(members) <= CELL:
            return self.compare(members)
        sets, pivot, rows = self._sets(members), 0, []
        for _ in range(PIVOTS):
            both = self._shared(members[pivot], sets)
            rows.append(1 - both / (self.sizes[members] + self.sizes[members[pivot]] - both))
            pivot = np.min(rows, axis=0).argmax()
        distances = np.array(rows)
        inside = distances <= distances.min(axis=0) + 2 * (1 - self.percent / 100) + 1e-9
        if 4 * inside.sum(axis=1).max() > 3 * len(members):
            return self.compare(members)
        for cell in np.unique(inside, axis=0):
            if cell.any():
                self.join(members[cell])


def _joined(percent: int):
    """From rows sorted by region and parts: the links of each."""

    def links(held: list[pa.RecordBatch]) -> pa.RecordBatch:
        cells = _Cells(pa.Table.from_batches(held), percent)
        cells.join(np.arange(len(cells.ids)))
        found = np.array(cells.links, np.int64).reshape(-1, 2)
        return pa.RecordBatch.from_arrays([pa.array(found[:, 0]), pa.array(found[:, 1])], names=["a", "b"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, name = [], None
        for batch in batches:
            if not batch.num_rows:
                continue
            names = np.stack([batch.column(c).to_numpy() for c in ("key", "row", "col")], axis=1)
            cuts = [0, *(np.flatnonzero((names[1:] != names[:-1]).any(axis=1)) + 1).tolist(), len(names)]
            for begin, end in zip(cuts[:-1], cuts[1:]):
                if held and name != names[begin].tolist():
                    yield links(held)
                    held = []
                name = names[begin].tolist()
                held.append(batch.slice(begin, end - begin))
        if held:
            yield links(held)

    return run


def _links_within(regions: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links ``a, b`` that join all similar documents which share a region of ``regions`` (``key, id, n, component``)."""
    parts = regions.groupBy("key").agg(F.ceil(F.sum("n") / PART_SHINGLES).alias("parts"), F.count("*").alias("members")).filter("members > 1")
    part = F.pmod(F.xxhash64("id"), F.col("parts"))
    cells = F.transform(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1), lambda k: F.struct(F.least(part, k).alias("row"), F.greatest(part, k).alias("col")))
    placed = regions.join(parts, "key").select("key", "id", "component", F.explode(cells).alias("cell")).select("key", "cell.*", "id", "component")
    cell = ["key", "row", "col"]
    return placed.join(sets, "id").repartition(*cell).sortWithinPartitions(*cell).select(*cell, "id", "component", "shingles").mapInArrow(
        _joined(percent), "a long, b long")


def _apart(members: DataFrame) -> DataFrame:
    """The regions of ``members`` whose documents are in different groups; of regions with the same documents, one."""
    regions = members.groupBy("key").agg(
        F.min("component").alias("low"), F.max("component").alias("high"), F.count("*").alias("number"),
        F.sum(F.xxhash64("id").cast("decimal(38,0)")).alias("all"))
    return members.join(regions.filter("low <> high").groupBy("number", "all").agg(F.min("key").alias("key")).select("key"), "key", "left_semi")


def _divided(members: DataFrame, signed: DataFrame) -> DataFrame:
    """``members`` with large regions of mostly unrelated documents cut by the next shingle that some of them share."""
    for _ in range(2):
        sizes = members.groupBy("key").agg(F.sum("n").alias("total"), F.count("*").alias("number"), F.approx_count_distinct("component").alias("groups"))
        large = sizes.filter((F.col("total") > MOST_PARTS * PART_SHINGLES) & (2 * F.col("groups") > F.col("number"))).select("key").checkpoint()
        if large.isEmpty():
            return members
        later = F.posexplode(F.slice("first", F.col("at") + 2, F.lit(FIRST))).alias("further", "next")
        cut = members.join(large, "key").join(signed.select("id", "first"), "id").select("key", "id", "n", "component", "at", later)
        cut = cut.select(F.xxhash64("key", "next").alias("key"), "id", "n", "component", (F.col("at") + F.col("further") + 1).alias("at"))
        members = _apart(stored(members.join(large, "key", "left_anti").union(cut), "regions"))
    return members


def join_similar(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text", width: int = 5, percent: int = 80) -> DataFrame:
    """Link documents whose sets of ``width``-word shingles have a Jaccard similarity of ``percent`` % (80 or more) or more.

    Words are runs of anything but ASCII white space, with A-Z read as a-z; a text with fewer than ``width`` words is one shingle. Returns
    ``doc_id, n_shingles, component_id``: the size of the document's set and the smallest id that it is linked with over any number of links.

    A null text, or one without words, has no shingles and is linked with nothing. Rows that repeat an id are read as one document and returned
    once, with the size of its largest text. Rows without an id are left out. Other columns are not looked at.
    """
    if percent < 80:
        raise ValueError("documents less than 80 % alike may share too few of their first shingles to be found")
    checkpoint_root(documents.sparkSession)
    small_batches(documents.sparkSession)
    texts = documents.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).cast("string").alias("text")).filter("id IS NOT NULL")
    signed = stored(texts.mapInArrow(_signed(width), "id long, n long, d1 long, d2 long, first array<long>"), "first-shingles")
    full = signed.filter("n > 0")
    # Equal sets go on as one document.
    copies = full.groupBy("d1", "d2").agg(F.min("id").alias("like"))
    alone = full.join(copies.select(F.col("like").alias("id")).distinct(), "id", "left_semi").dropDuplicates(["id", "d1", "d2"])

    listed = alone.select("id", "n", F.posexplode("first").alias("at", "key"))
    shared = listed.groupBy("key").agg(F.count("*").alias("size")).filter("size > 1")
    listed = stored(listed.join(shared, "key"), "shared-shingles")
    enough = F.least(F.lit(FEWEST), F.ceil(F.col("n") * percent / 100))
    able = listed.groupBy("id").agg(F.count("*").alias("number"), F.max("n").alias("n"), F.sum("size").alias("weight")).filter(F.col("number") >= enough)
    members = stored(listed.drop("size").join(able.select("id", "weight"), "id"), "regions")

    wanted = marks(members.select("id").distinct())
    sets = texts.mapInArrow(_sets_of(width, wanted), "id long, shingles array<long>").filter("size(shingles) > 0")
    sets = stored(sets.groupBy("id").agg(F.max("shingles").alias("shingles")), "shingle-sets")

    pivots = members.groupBy("key").agg(F.max(F.struct("weight", -F.col("id"))).alias("pivot")).select("key", (-F.col("pivot.col2")).alias("pivot"))
    nearest = members.join(pivots, "key").groupBy("id", "pivot").agg(F.count("*").alias("common"), F.max("n").alias("n"))
    nearest = nearest.groupBy("id").agg(F.max(F.struct("common", -F.col("pivot"))).alias("best"), F.max("n").alias("n"))
    regions = nearest.select((-F.col("best.col2")).alias("key"), "id", "n", F.col("id").alias("component"))
    parts = connected_components(_links_within(regions, sets, percent))

    known = members.join(parts.withColumnRenamed("node", "id"), "id", "left").select("key", "id", "n", F.coalesce("component", "id").alias("component"), "at")
    borders = _divided(stored(_apart(known), "borders"), signed)
    further = _links_within(borders, sets, percent)
    parts = connected_components(parts.select(F.col("node").alias("a"), F.col("component").alias("b")).union(further))

    found = full.join(copies, ["d1", "d2"]).join(parts.withColumnRenamed("node", "like"), "like", "left").select("id", F.coalesce("component", "like").alias("component"))
    return (
        signed.groupBy("id").agg(F.max("n").alias("n_shingles"))
        .join(found.groupBy("id").agg(F.min("component").alias("component")), "id", "left")
        .select(F.col("id").alias("doc_id"), "n_shingles", F.coalesce("component", "id").alias("component_id"))
    )
