"""Dense surrogate keys for new rows, continuing above a high-water mark.

A global ``row_number()`` without a partition runs in one task, and ``monotonically_increasing_id`` is neither dense nor
stable. A running count over ranges of the ordering columns is both, and does not depend on how the input is partitioned.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderflow.operators.asof import running_sum


def assign_identity(df: DataFrame, order_by: list[str] | str, start: int, name: str) -> DataFrame:
    """``df`` plus column ``name`` = ``start`` + 1, 2, ... in ``order_by`` order, NULLs first."""
    order_by = [order_by] if isinstance(order_by, str) else list(order_by)
    numbered = running_sum(df, order_by, F.lit(1).cast("bigint"), name)
    return numbered.withColumn(name, F.col(name) + F.lit(int(start)))


def high_water(df: DataFrame, key: str) -> int:
    """The largest value of ``key`` (0 for an empty table)."""
    value = df.agg(F.max(key)).first()[0]
    return int(value) if value is not None else 0
