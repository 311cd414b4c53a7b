"""Snapshot export and restore of the shop tables.

An export is a folder ``<root>/<snapshot_id>/<table>`` per table plus a manifest with each table's row count,
written last, so an export without a manifest is known to be incomplete. Restore always copies into a new
location and checks the copy against the manifest.
"""

from __future__ import annotations

from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderflow.functions.expressions import ts_literal
from orderflow.operators.comparison import differing_ranges, differing_rows, hash_tree
from orderflow.sources.tables import path_exists

MANIFEST = "_manifest"


def snapshot_id_for(at: datetime) -> str:
    """The snapshot id of a time: ``yyyyMMdd'T'HHmmss``."""
    return at.strftime("%Y%m%dT%H%M%S")


def snapshot_tables(tables: dict[str, DataFrame], root: str, at: datetime, seq: int) -> DataFrame:
    """Export every table whole under ``root/<snapshot_id>/<name>`` and return the manifest.

    Refuses an existing destination. Each table is written once; the row counts are taken from the written
    files, and the manifest is written after every table.
    """
    spark = next(iter(tables.values())).sparkSession
    sid = snapshot_id_for(at)
    dest = f"{root.rstrip('/')}/{sid}"
    if path_exists(spark, dest):
        raise FileExistsError(f"snapshot destination {dest} exists")
    for name, df in tables.items():
        df.write.mode("errorifexists").parquet(f"{dest}/{name}")
    counts = [
        spark.read.parquet(f"{dest}/{name}")
        .agg(F.count(F.lit(1)).cast("bigint").alias("row_count"))
        .select(F.lit(i).alias("_pos"), F.lit(name).alias("table_name"), "row_count")
        for i, name in enumerate(tables)
    ]
    manifest = counts[0]
    for part in counts[1:]:
        manifest = manifest.unionByName(part)
    manifest = manifest.orderBy("_pos").select(
        F.lit(sid).alias("snapshot_id"),
        ts_literal(at).alias("taken_at"),
        F.lit(int(seq)).cast("bigint").alias("seq"),
        "table_name",
        "row_count",
    )
    manifest.coalesce(1).write.mode("errorifexists").parquet(f"{dest}/{MANIFEST}")
    return spark.read.parquet(f"{dest}/{MANIFEST}")


def restore_snapshot(spark: SparkSession, root: str, snapshot_id: str, dest: str) -> DataFrame:
    """Copy an export into ``dest`` (never in place) and compare each table with the manifest and, by its content, with the export.

    Returns ``table_name, expected_rows, restored_rows, ok``; raises when any count or row differs. An existing
    destination is refused.
    """
    src = f"{root.rstrip('/')}/{snapshot_id}"
    if not path_exists(spark, f"{src}/{MANIFEST}"):
        raise FileNotFoundError(f"snapshot {snapshot_id} has no manifest under {root}; the export is incomplete")
    if path_exists(spark, dest):
        raise FileExistsError(f"restore destination {dest} exists; restores never overwrite")
    manifest = spark.read.parquet(f"{src}/{MANIFEST}")
    names = [r["table_name"] for r in manifest.select("table_name").collect()]
    parts = []
    for name in names:
        spark.read.parquet(f"{src}/{name}").write.mode("errorifexists").parquet(f"{dest}/{name}")
        parts.append(
            spark.read.parquet(f"{dest}/{name}")
            .agg(F.count(F.lit(1)).cast("bigint").alias("restored_rows"))
            .select(F.lit(name).alias("table_name"), "restored_rows")
        )
    restored = parts[0]
    for part in parts[1:]:
        restored = restored.unionByName(part)
    report = (
        manifest.select("table_name", F.col("row_count").alias("expected_rows"))
        .join(restored, on="table_name", how="left")
        .select(
            "table_name",
            "expected_rows",
            "restored_rows",
            F.coalesce(F.col("expected_rows") == F.col("restored_rows"), F.lit(False)).alias("ok"),
        )
    )
    bad = report.filter(~F.col("ok")).collect()
    if bad:
        raise RuntimeError(f"restore of {snapshot_id} does not match its manifest: {[r.asDict() for r in bad]}")
    for name in names:
        exported, copied = spark.read.parquet(f"{src}/{name}"), spark.read.parquet(f"{dest}/{name}")
        key = exported.columns[0]
        if not differing_ranges(hash_tree(exported, key), hash_tree(copied, key)).isEmpty():
            raise RuntimeError(f"restored table {name} differs from snapshot {snapshot_id}")
    return report


def find_damage(source: dict[str, DataFrame], restored: dict[str, DataFrame]) -> DataFrame:
    """``table_name, row_id, difference`` for every row of ``restored`` tables that is not as in ``source``; a row's id is its first column."""
    found = []
    for name, table in source.items():
        rows = differing_rows(table, restored[name], table.columns[0])
        found.append(rows.select(F.lit(name).alias("table_name"), F.col(table.columns[0]).alias("row_id"), "difference"))
    return reduce(DataFrame.union, found)


SNAPSHOT_TABLES = ("shoppers", "products", "purchases", "purchase_lines")
DEFAULT_AT = datetime(2024, 1, 1, 0, 0, 0)


def run_snapshot_tables(
    spark: SparkSession, root: str, at: datetime = DEFAULT_AT, seq: int = 0, out: str | None = None
) -> DataFrame:
    """Export the four shop tables under ``out`` (a new folder by default) and return the manifest."""
    from orderflow.session import scratch_path
    from orderflow.sources.tables import BY_STORED_NAME, scan_table

    tables = {name: scan_table(spark, root, BY_STORED_NAME[name]) for name in SNAPSHOT_TABLES}
    return snapshot_tables(tables, out or scratch_path(spark, "snapshots"), at, seq)


SNAPSHOT_TABLES_SQL = """
SELECT '20240101T000000' AS snapshot_id, TIMESTAMP '2024-01-01 00:00:00' AS taken_at, CAST(0 AS BIGINT) AS seq,
       'shoppers' AS table_name, CAST(COUNT(*) AS BIGINT) AS row_count FROM shoppers
UNION ALL SELECT '20240101T000000', TIMESTAMP '2024-01-01 00:00:00', 0, 'products', COUNT(*) FROM products
UNION ALL SELECT '20240101T000000', TIMESTAMP '2024-01-01 00:00:00', 0, 'purchases', COUNT(*) FROM purchases
UNION ALL SELECT '20240101T000000', TIMESTAMP '2024-01-01 00:00:00', 0, 'purchase_lines', COUNT(*) FROM purchase_lines
"""
