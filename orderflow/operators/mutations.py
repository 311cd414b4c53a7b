"""Table mutations as pure transformations: each returns the next state of the table.

Parquet tables cannot be updated in place, so an insert, update or delete produces a new DataFrame that the
caller writes to a new path (never over the path being read).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderflow.operators.sampling import flag_sampled


def update_where(df: DataFrame, hit: Column, assignments: dict[str, Column]) -> DataFrame:
    """Set ``assignments`` on rows where ``hit`` is true; right-hand sides see the old row.

    One projection: every assigned column becomes ``when(hit, new).otherwise(old)`` cast to its old type. A NULL
    ``hit`` leaves the row unchanged.
    """
    types = dict(df.dtypes)
    cond = F.coalesce(hit, F.lit(False))
    cols = [
        F.when(cond, assignments[c].cast(types[c])).otherwise(F.col(c)).alias(c) if c in assignments else F.col(c)
        for c in df.columns
    ]
    return df.select(cols)


def update_sampled(
    df: DataFrame, keys: DataFrame, key: str, n: int, assignments: dict[str, Column]
) -> DataFrame:
    """Apply ``assignments`` to the rows whose key is in ``keys`` (a sample of at most ``n`` keys)."""
    flagged = flag_sampled(df, keys, key, n, "_hit")
    return update_where(flagged, F.col("_hit"), assignments).drop("_hit").select(df.columns)


def delete_keys(df: DataFrame, keys: DataFrame, key: str, broadcast_ok: bool) -> DataFrame:
    """Rows of ``df`` whose key is not in ``keys``."""
    right = F.broadcast(keys.select(key)) if broadcast_ok else keys.select(key)
    return df.join(right, on=key, how="left_anti")


def not_in(df: DataFrame, column: str, sub: DataFrame, sub_column: str) -> DataFrame:
    """SQL ``column NOT IN (SELECT sub_column FROM sub)`` with its NULL rules.

    If the subquery holds a NULL, nothing qualifies; if it is empty, every row qualifies (even a NULL one);
    otherwise rows with a non-NULL value absent from the subquery qualify. Spark's own plan for a NULL-aware
    anti join broadcasts the subquery; here the subquery's row and NULL counts are probed once and a plain
    anti join (shuffled or broadcast by the planner) does the rest.
    """
    stats = sub.agg(
        F.count(F.lit(1)).alias("rows"), F.count(F.when(F.col(sub_column).isNull(), 1)).alias("nulls")
    ).first()
    if stats["rows"] == 0:
        return df
    if stats["nulls"] > 0:
        return df.limit(0)
    keys = sub.select(F.col(sub_column).alias(column)).distinct()
    return df.filter(F.col(column).isNotNull()).join(keys, on=column, how="left_anti")


def append(target: DataFrame, rows: DataFrame) -> DataFrame:
    """Bag union by column name, in the target's column order."""
    return target.unionByName(rows.select(target.columns))
