"""Column expressions shared by the jobs.

Random draws are keyed hashes rather than ``rand(seed)``: ``rand`` depends on how rows are partitioned, so a
retried or repartitioned plan would draw differently. A keyed draw depends only on (seed, tag, key), where the
tag names the call site, so every call site draws independently and every re-run draws the same values.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

_TWO_POW_53 = float(2**53)

# Cycled values of the shop's generators, in index order (index modulo the list length).
COUNTRIES = ["Norway", "Sweden", "Denmark", "Finland", "Iceland"]
CATEGORIES = ["Electronics", "Furniture", "Clothing", "Books"]
STATUSES = ["pending", "completed", "shipped", "cancelled"]


def uniform(seed: int, tag: str, *keys) -> Column:
    """A uniform double in [0, 1) that depends only on ``seed``, ``tag`` and the key columns.

    The top 53 bits of a 64-bit xxHash of (seed, tag, keys) divided by 2**53: exact in a double, JVM-side and
    inside whole-stage code generation.
    """
    cols = [F.col(k) if isinstance(k, str) else k for k in keys]
    h = F.xxhash64(F.lit(int(seed)), F.lit(str(tag)), *cols)
    return F.shiftrightunsigned(h, 11).cast("double") / F.lit(_TWO_POW_53)


def round_half_even_int(x: Column) -> Column:
    """Round a double to the nearest integer, exact halves to the even neighbour (a cast would truncate)."""
    return F.rint(x).cast("int")


def to_cents(x: Column) -> Column:
    """Round a double to cents, halves away from zero for non-negative values, as ``decimal(10,2)``.

    ``floor(x * 100 + 0.5)`` is used rather than ``round`` so that the rule is explicit and the same in any
    engine; the division is done in decimal so no binary fraction leaks into the result.
    """
    cents = F.floor(x * F.lit(100.0) + F.lit(0.5)).cast("decimal(20,0)")
    return (cents / F.lit(100)).cast("decimal(10,2)")


def money(x: Column) -> Column:
    return x.cast("decimal(10,2)")


def ts_literal(value: datetime | str) -> Column:
    """A ``timestamp_ntz`` literal; a bare ``lit(datetime)`` would be zoned."""
    text = value.isoformat(sep=" ") if isinstance(value, datetime) else str(value)
    return F.lit(text).cast("timestamp_ntz")


def minus(ts: Column, delta: timedelta) -> Column:
    return ts - F.lit(delta)


def trunc_hour(ts: Column) -> Column:
    """Truncate to the hour, keeping the ``timestamp_ntz`` type (``date_trunc`` alone returns a zoned value)."""
    return F.date_trunc("hour", ts).cast("timestamp_ntz")


def pick(values: list, index: Column) -> Column:
    """Element ``index`` (0-based) of a literal list; NULL when out of range."""
    return F.get(F.array(*[F.lit(v) for v in values]), index.cast("int"))


def cycle(values: list, i: Column) -> Column:
    """``values[i % len(values)]``, with the remainder taking the dividend's sign as SQL does."""
    return pick(values, i % F.lit(len(values)))


def seconds_between(later: Column, earlier: Column) -> Column:
    """``later - earlier`` in seconds with the microsecond fraction, as a double (exact microsecond difference)."""
    diff = F.unix_micros(later.cast("timestamp")) - F.unix_micros(earlier.cast("timestamp"))
    return diff.cast("double") / F.lit(1e6)
