"""Declared table rules as set-based checks.

Each check returns the violating rows; ``enforce`` raises when any exist. Parquet tables cannot declare keys,
NOT NULL or length limits, so these checks are what keeps a write path honest. All of them are single scans,
aggregations and joins - no row-at-a-time code.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderflow.sources.tables import TableSpec


class ConstraintViolation(Exception):
    """Raised by ``enforce``; ``violations`` holds the failing rows as a DataFrame."""

    def __init__(self, message: str, violations: DataFrame | None = None):
        super().__init__(message)
        self.violations = violations


def check_not_null(df: DataFrame, key: str, cols: list[str]) -> DataFrame:
    """Rows with a NULL in any of ``cols``: ``key`` and ``missing``, the NULL columns joined by commas."""
    missing = F.concat_ws(",", *[F.when(F.col(c).isNull(), F.lit(c)) for c in cols])
    any_null = reduce(lambda a, b: a | b, [F.col(c).isNull() for c in cols])
    return df.filter(any_null).select(key, missing.alias("missing"))


def check_unique(df: DataFrame, key: str, col: str) -> DataFrame:
    """Every row whose non-NULL ``col`` value is held by more than one row, with ``occurrences``.

    Values compare exactly (case, blanks and Unicode form count). The values are counted with a partial
    aggregation (a value held by many rows collapses before the shuffle) and only the repeated ones are joined
    back. Dealing these out anew lets Spark see how few they are and broadcast them or, if they are many, split the rows of a hot value.
    """
    present = df.filter(F.col(col).isNotNull())
    repeated = (
        present.groupBy(col).agg(F.count(F.lit(1)).alias("occurrences")).filter(F.col("occurrences") > 1)
    )
    return present.join(repeated.repartition(F.xxhash64(col)), on=col, how="inner").select(key, col, "occurrences")


def check_foreign_key(child: DataFrame, row_key: str, column: str, parent: DataFrame, parent_column: str) -> DataFrame:
    """Child rows whose non-NULL ``column`` names no parent row: ``row_key``, ``column`` name, ``missing_id``."""
    parent_keys = parent.select(F.col(parent_column).alias(column)).filter(F.col(column).isNotNull())
    return (
        child.filter(F.col(column).isNotNull())
        .join(parent_keys, on=column, how="left_anti")
        .select(row_key, F.lit(column).alias("column"), F.col(column).alias("missing_id"))
    )


def check_type_bounds(df: DataFrame, key: str, limits: dict[str, int]) -> DataFrame:
    """One row per row and text column longer than its limit, in Unicode characters: ``key, column, length``."""
    parts = [
        df.filter(F.char_length(F.col(c)) > F.lit(n)).select(
            key, F.lit(c).alias("column"), F.char_length(F.col(c)).cast("int").alias("length")
        )
        for c, n in limits.items()
    ]
    return reduce(DataFrame.unionByName, parts)


def length_limits(spec: TableSpec) -> dict[str, int]:
    return {c.name: c.max_length for c in spec.columns if c.max_length is not None}


def required_columns(spec: TableSpec) -> list[str]:
    return [c.name for c in spec.columns if not c.nullable and c.name != spec.key]


def _violation(rule: str, column: str) -> F.Column:
    return F.struct(F.lit(rule).alias("rule"), F.lit(column).alias("column"))


def rule_violations(
    table_name: str,
    df: DataFrame,
    spec: TableSpec,
    parents: dict[str, DataFrame] | None = None,
) -> DataFrame:
    """All violations of ``spec`` in ``df`` as ``table_name, row_id, rule, column``.

    Rules: ``not_null`` for required non-key columns, ``unique`` for repeated keys and declared unique columns,
    ``length`` for text over its limit, ``foreign_key`` for references that name no row of the given parent.
    """
    key = spec.key
    # Rules on single rows are judged in one pass.
    broken = [F.when(F.col(c).isNull(), _violation("not_null", c)) for c in required_columns(spec)]
    broken += [F.when(F.char_length(F.col(c)) > n, _violation("length", c)) for c, n in length_limits(spec).items()]
    out = []
    if broken:
        found = F.filter(F.array(*broken), lambda v: v.isNotNull())
        out.append(df.select(F.col(key).alias("row_id"), F.explode(found).alias("v")).select("row_id", "v.rule", "v.column"))
    for c in (key, *spec.unique):
        out.append(
            check_unique(df, key, c).select(F.col(key).alias("row_id"), F.lit("unique").alias("rule"), F.lit(c).alias("column"))
        )
    for fk in spec.foreign_keys:
        if parents and fk.parent in parents:
            out.append(
                check_foreign_key(df, key, fk.column, parents[fk.parent], fk.parent_column).select(
                    F.col(key).alias("row_id"), F.lit("foreign_key").alias("rule"), F.col("column")
                )
            )
    return reduce(DataFrame.unionByName, out).select(
        F.lit(table_name).alias("table_name"), F.col("row_id").cast("bigint"), "rule", "column"
    )


def enforce(violations: DataFrame, what: str) -> None:
    """Raise ``ConstraintViolation`` when ``violations`` has any row (one action: a limit-1 probe)."""
    if violations.limit(1).count() > 0:
        raise ConstraintViolation(f"{what}: constraint violations found", violations)
