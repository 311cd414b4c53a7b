"""Running sums over a whole table, and totals at many points, without one task that sees every row.

Rows are dealt out by ranges of the ordering columns. Each range is summed, the sums of the ranges before it become its
offset, and a window inside the range does the rest. The only step over all ranges has one row for each.

"How many changes at or before T" for many T is then one running sum over the changes and the points together; no
change is compared with a point, and neither table is gathered or bounded.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderflow.session import checkpoint_root


def micros(ts: Column) -> Column:
    """A ``timestamp_ntz`` as microseconds since the epoch (read as UTC)."""
    return F.unix_micros(ts.cast("timestamp"))


def running_sum(df: DataFrame, order_by: list[str], value: Column, name: str) -> DataFrame:
    """``df`` plus ``name``: the sum of ``value`` (a long) up to and including each row in ``order_by`` order.

    NULLs come first. The rows are checkpointed once dealt out, so that sums and numbering read the same ranges.
    """
    checkpoint_root(df.sparkSession)
    order = [F.col(c).asc_nulls_first() for c in order_by]
    dealt = df.withColumn("_value", value).repartitionByRange(*order).withColumn("_range", F.spark_partition_id()).checkpoint()
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = dealt.groupBy("_range").agg(F.sum("_value").alias("_sum")).select(
        "_range", F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_offset")
    )
    inside = Window.partitionBy("_range").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    return (
        dealt.withColumn("_sum", F.sum("_value").over(inside))
        .join(offsets, on="_range", how="inner")
        .withColumn(name, (F.col("_offset") + F.col("_sum")).cast("bigint"))
        .drop("_range", "_value", "_sum", "_offset")
    )


def totals_at_or_before(df: DataFrame, value: str, points: DataFrame, point: str, name: str, weight: str | None = None) -> DataFrame:
    """For every distinct non-NULL ``point`` of ``points``: ``name``, the sum of ``weight`` (default 1) over rows of ``df``
    whose ``value`` is at or before it. Rows with a NULL ``value`` do not count."""
    amount = F.sum(F.col(weight)) if weight else F.count(F.lit(1))
    rows = df.filter(F.col(value).isNotNull()).groupBy(F.col(value).alias("_at")).agg(amount.cast("bigint").alias("_w"))
    asked = points.filter(F.col(point).isNotNull()).select(F.col(point).alias("_at")).distinct()
    both = rows.withColumn("_asks", F.lit(False)).unionByName(
        asked.select("_at", F.lit(0).cast("bigint").alias("_w"), F.lit(True).alias("_asks"))
    )
    summed = running_sum(both, ["_at", "_asks"], F.col("_w"), name)
    return summed.filter("_asks").select(F.col("_at").alias(point), name)
