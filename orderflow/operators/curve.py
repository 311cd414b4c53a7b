"""A row's place on a space-filling curve over several columns.

Each column is cut into ranges that hold about equally many rows, and the bits of the ranges' numbers are dealt out in turn (a Z-order curve).
Rows near each other on the curve are near in every column, so files that hold pieces of it have narrow extremes in all of them.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderflow.operators.asof import micros

#: Bits per column, so that there are ``2 ** BITS`` ranges.
BITS = 6


def _number(df: DataFrame, name: str) -> Column:
    """A number that rises with the column; for texts from their first six bytes."""
    kind = dict(df.dtypes)[name]
    if kind == "string":
        return F.conv(F.rpad(F.substring(F.hex(F.encode(name, "UTF-8")), 1, 12), 12, "0"), 16, 10).cast("double")
    return (micros(F.col(name)) if kind == "timestamp_ntz" else F.col(name)).cast("double")


def _range_of(number: Column, bounds: list[float]) -> Column:
    """The number of the range between ``bounds``; for a value that fills several ranges the middle one, and for NULL the first."""
    known = F.array(*map(F.lit, bounds)).cast("array<double>")
    below, up_to = F.filter(known, lambda bound: bound < number), F.filter(known, lambda bound: bound <= number)
    return F.shiftright(F.size(below) + F.size(up_to), 1).cast("long")


def curve_place(df: DataFrame, names: list[str]) -> Column:
    """The place as a long, for at most ten columns, of which earlier ones part the rows first; NULL counts as smallest.

    Bounds of ranges are estimated in one pass over ``df``.
    """
    shares = [i / (1 << BITS) for i in range(1, 1 << BITS)]
    numbers = [_number(df, name) for name in names]
    bounds = df.agg(*[F.percentile_approx(number, shares).alias(f"b{i}") for i, number in enumerate(numbers)]).first()
    bits = []
    for i, number in enumerate(numbers):
        part = _range_of(number, bounds[i] or [])
        bits += [F.shiftleft(F.shiftright(part, b).bitwiseAND(F.lit(1)), (b + 1) * len(names) - 1 - i).cast("long") for b in range(BITS)]
    return reduce(Column.bitwiseOR, bits)
