"""Value distributions of all columns of a table, from sketches that can be stored and added up.

A sketch holds, for each column, values that each stand for about equally many rows between their neighbours, and values that are frequent
somewhere. Sketches of different files or partitions are added by putting their rows together, so new files never need the old ones to be read again.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderflow.operators.asof import running_sum

#: Values kept per step of a sketch. Each step adds half of their share to the error in ranks: 0.05 %.
POINTS = 1024
#: Rows that are summed up at once, and sketches that are summed up in the next step.
ROWS, SKETCHES = 1 << 16, 64
#: Values with a smaller share of the rows summed up at once are not counted, so counts are low by that share at most.
LEAST_SHARE = 0.002
#: Final share from which a value is frequent: all with 2 % or more are, and none with less than 1 %.
FREQUENT_SHARE = 0.015
_POINT, _EDGE, _FREQUENT = range(3)


def _thinned(values: pa.Array, weights: np.ndarray) -> tuple[pa.Array, np.ndarray]:
    """At most ``POINTS`` of the sorted ``values``, with the same total weight."""
    order = pc.sort_indices(values)
    values, weights = values.take(order), weights[order.to_numpy()]
    if len(values) <= POINTS:
        return values, weights
    ends = np.cumsum(weights)
    shares = np.arange(POINTS + 1) * int(ends[-1]) // POINTS
    middle = np.searchsorted(ends, (shares[:-1] + shares[1:]) / 2)
    return values.take(pa.array(np.minimum(middle, len(values) - 1))), np.diff(shares)


class _ColumnSketch:
    """What one task knows about one column: sketches of each step that are not summed up yet."""

    def __init__(self) -> None:
        self.steps: list[list[tuple[pa.Array, np.ndarray]]] = [[]]

    def add(self, values: pa.Array, weights: np.ndarray, step: int = 0) -> None:
        if len(self.steps) == step:
            self.steps.append([])
        self.steps[step].append(_thinned(values, weights))
        if len(self.steps[step]) == SKETCHES:
            held, self.steps[step] = self.steps[step], []
            self.add(pa.concat_arrays([v for v, _ in held]), np.concatenate([w for _, w in held]), step + 1)


def _sketched(rows: int, schema: pa.Schema) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def found(at: int, kind: int, values: pa.Array, weights: np.ndarray) -> pa.RecordBatch:
        columns = [pa.array(np.full(len(values), at, np.int32)), pa.array(np.full(len(values), kind, np.int32)), pa.array(weights.astype(np.int64))]
        columns += [values.cast(f.type) if k == at else pa.nulls(len(values), f.type) for k, f in enumerate(list(schema)[3:])]
        return pa.RecordBatch.from_arrays(columns, schema=schema)

    def summed(table: pa.Table, sketches: list[_ColumnSketch]) -> Iterator[pa.RecordBatch]:
        for at, sketch in enumerate(sketches):
            values = table.column(at).combine_chunks().drop_null()
            if not len(values):
                continue
            sketch.add(values, np.ones(len(values), np.int64))
            edges = pc.min_max(values)
            yield found(at, _EDGE, pa.array([edges["min"].as_py(), edges["max"].as_py()], values.type), np.zeros(2))
            counts = values.value_counts()
            often = counts.filter(pc.greater_equal(counts.field("counts"), LEAST_SHARE * len(values)))
            yield found(at, _FREQUENT, often.field("values"), often.field("counts").to_numpy())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sketches, held = [_ColumnSketch() for _ in range(len(schema) - 3)], []
        for batch in batches:
            held.append(batch)
            if sum(b.num_rows for b in held) >= rows:
                yield from summed(pa.Table.from_batches(held), sketches)
                held = []
        if held:
            yield from summed(pa.Table.from_batches(held), sketches)
        for at, sketch in enumerate(sketches):
            for values, weights in (s for step in sketch.steps for s in step):
                yield found(at, _POINT, values, weights)

    return run


def sketch_columns(table: DataFrame, rows: int = ROWS) -> DataFrame:
    """A sketch of all columns of ``table``: ``at`` (the column's position), ``kind, weight`` and the table's own columns, of which each row has one."""
    from pyspark.sql.pandas.types import to_arrow_type

    schema = pa.schema([("at", pa.int32()), ("kind", pa.int32()), ("weight", pa.int64())] + [(f.name, to_arrow_type(f.dataType)) for f in table.schema])
    types = ", ".join(["at int", "kind int", "weight long", *(f"`{f.name}` {f.dataType.simpleString()}" for f in table.schema)])
    return table.mapInArrow(_sketched(rows, schema), types)


def distributions(sketches: DataFrame, text: Callable[[Column, str], Column]) -> DataFrame:
    """``column_name, value_count, bounds, frequent, frequent_rows`` for each column, from ``sketch_columns`` or several of its results put together.

    ``bounds`` are 101 values, evenly spaced by rank, the first and last exact; the others are at most 1 % of the rows off. ``frequent`` values have
    2 % of the rows or more, or nearly so, most frequent first. ``text`` writes a column of a given type as text. A column without values has empty lists.
    """
    columns = sketches.columns[3:]
    types = dict(sketches.dtypes)
    written = F.coalesce(*(text(F.col(c), types[c]) for c in columns))
    points = running_sum(sketches.filter(F.col("kind") != _FREQUENT), ["at", *columns], F.col("weight"), "upto")
    ends = points.groupBy("at").agg(F.sum("weight").alias("n"), F.max("upto").alias("end"))
    ranked = points.join(F.broadcast(ends), "at").withColumn("upto", F.col("upto") - F.col("end") + F.col("n"))
    # A value bounds the hundredths whose ranks it stands for.
    hundredth = lambda rank: F.floor(rank * 100 / F.col("n")).cast("int")
    first, last = hundredth(F.col("upto") - F.col("weight")) + 1, F.least(hundredth(F.col("upto")), F.lit(99))
    inner = ranked.filter((F.col("weight") > 0) & (first <= last)).select("at", F.explode(F.sequence(first, last)).alias("i"), written.alias("value"))
    lows = [F.min(c).alias(c) for c in columns]
    highs = [F.max(c).alias(c) for c in columns]
    edges = [points.groupBy("at").agg(*side).select("at", F.lit(i).alias("i"), written.alias("value")) for i, side in ((0, lows), (100, highs))]
    bounds = inner.union(edges[0]).union(edges[1]).groupBy("at").agg(F.array_sort(F.collect_list(F.struct("i", "value")))["value"].alias("bounds"))
    often = sketches.filter(F.col("kind") == _FREQUENT).groupBy("at", written.alias("value")).agg(F.sum("weight").alias("rows"))
    often = often.join(F.broadcast(ends), "at").filter(F.col("rows") >= FREQUENT_SHARE * F.col("n"))
    often = often.groupBy("at").agg(F.array_sort(F.collect_list(F.struct((-F.col("rows")).alias("less"), "value"))).alias("f"))
    names = sketches.sparkSession.createDataFrame(list(enumerate(columns)), "at int, column_name string")
    empty = lambda kind: F.array().cast(f"array<{kind}>")
    return names.join(ends, "at", "left").join(bounds, "at", "left").join(often, "at", "left").select(
        "column_name", F.coalesce("n", F.lit(0)).alias("value_count"), F.coalesce("bounds", empty("string")).alias("bounds"),
        F.coalesce(F.col("f.value"), empty("string")).alias("frequent"),
        F.coalesce(F.transform("f.less", lambda rows: -rows), empty("long")).alias("frequent_rows"))
