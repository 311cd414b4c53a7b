"""Table layout and statistics: clustering for selective reads and per-column profiles.

Parquet has no secondary indexes. The orders table's access paths (by status, by recent order date) are served by
the file layout instead: one folder per status value, so a status filter prunes folders, and within a status files
that each hold a contiguous range of order dates, newest first, so row-group statistics prune date filters.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderflow.operators.curve import curve_place
from orderflow.operators.distributions import distributions, sketch_columns
from orderflow.session import scratch_path, stored
from orderflow.sources.tables import CUSTOMERS, ORDER_ITEMS, ORDERS, PRODUCTS, TableSpec, scan_table

#: Begins the name of each value's folder.
FOLDER_MARK = "is "


def cluster_table(df: DataFrame, path: str, partition_col: str, order_col: str) -> None:
    """Write ``df`` in one folder per value of ``partition_col`` with ``order_col`` ranges per file, newest first.

    ``repartitionByRange`` on (partition value, order column descending) gives each task a contiguous slice, whose
    number follows the size of the data, and ``sortWithinPartitions`` orders rows inside each file. Folders are named by
    ``FOLDER_MARK`` and the value in URL encoding, so that an empty text is told apart from NULL, digits stay text and names are
    ASCII whatever the value. File systems bound the length of names, mostly to 255 characters.
    """
    (
        df.repartitionByRange(F.col(partition_col).asc_nulls_first(), F.col(order_col).desc_nulls_last())
        .sortWithinPartitions(F.col(partition_col).asc_nulls_first(), F.col(order_col).desc_nulls_last())
        .withColumn(partition_col, F.concat(F.lit(FOLDER_MARK), F.url_encode(partition_col)))
        .write.mode("errorifexists")
        .partitionBy(partition_col)
        .parquet(path)
    )


def read_clustered(spark: SparkSession, path: str, spec: TableSpec, partition_col: str) -> DataFrame:
    """The table as it was written; a filter on ``partition_col`` reads only that value's folder."""
    stored = spark.read.schema(spec.schema).parquet(path)
    value = F.url_decode(F.substring(F.col(partition_col), len(FOLDER_MARK) + 1, 1 << 30))
    return stored.withColumn(partition_col, value).select(*spec.column_names)


def run_cluster_table(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Rewrite the orders table clustered by status and order date; returns the table read back."""
    path = out or scratch_path(spark, "orders_clustered")
    cluster_table(scan_table(spark, root, ORDERS), path, "status", "order_date")
    return read_clustered(spark, path, ORDERS, "status")


CLUSTER_TABLE_SQL = "SELECT order_id, customer_id, order_date, total_amount, status FROM purchases"


def cluster_by_curve(df: DataFrame, path: str, columns: list[str], key: str, files: int | None = None) -> None:
    """Write ``df`` so that a filter on any one of ``columns`` can skip most files; ``key`` splits places that hold many rows.

    The number of files follows the size of the data unless ``files`` states it.
    """
    placed = df.withColumn("_place", curve_place(df, columns))
    order = [F.col("_place"), F.col(key)]
    dealt = placed.repartitionByRange(files, *order) if files else placed.repartitionByRange(*order)
    dealt.sortWithinPartitions(*order).drop("_place").write.mode("errorifexists").parquet(path)


def run_cluster_orders_by_curve(spark: SparkSession, root: str, out: str | None = None, files: int | None = None) -> DataFrame:
    """Rewrite the orders table for selective reads by status, order date or customer alike; returns the table read back."""
    path = out or scratch_path(spark, "orders_on_curve")
    cluster_by_curve(scan_table(spark, root, ORDERS), path, ["status", "order_date", "customer_id"], "order_id", files)
    return spark.read.schema(ORDERS.schema).parquet(path)


def _as_text(col: F.Column, dtype: str) -> F.Column:
    """Extremes as text: integers plainly, decimals as stored (two places), timestamps without zero fractions."""
    return col.cast("string")


def profile(df: DataFrame, approximate: bool = False, rsd: float = 0.02) -> DataFrame:
    """One row per column: rows, NULLs, distinct non-NULL values, minimum and maximum (as text).

    All statistics come from one aggregation over the table (one pass, partial aggregation per task); the
    per-column results are turned into rows by exploding an array of structs. Exact distinct counts need a distinct aggregate per column; the approximate form
    uses HyperLogLog++ (``approx_count_distinct``) and keeps a fixed-size sketch per task.
    """
    cols = df.columns
    dtypes = dict(df.dtypes)
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, c in enumerate(cols):
        distinct = F.approx_count_distinct(c, rsd) if approximate else F.count_distinct(F.col(c))
        aggs += [
            F.count(F.when(F.col(c).isNull(), 1)).alias(f"_n{i}"),
            distinct.alias(f"_d{i}"),
            _as_text(F.min(c), dtypes[c]).alias(f"_lo{i}"),
            _as_text(F.max(c), dtypes[c]).alias(f"_hi{i}"),
        ]
    one = df.agg(*aggs)
    rows = [
        F.struct(
            F.lit(c).alias("column_name"),
            F.col("_rows").cast("bigint").alias("row_count"),
            F.col(f"_n{i}").cast("bigint").alias("null_count"),
            F.col(f"_d{i}").cast("bigint").alias("distinct_count"),
            F.col(f"_lo{i}").alias("min_value"),
            F.col(f"_hi{i}").alias("max_value"),
        )
        for i, c in enumerate(cols)
    ]
    return one.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


def run_profile_table(spark: SparkSession, root: str) -> DataFrame:
    return profile(scan_table(spark, root, ORDERS))


def _profile_sql(table: str, cols: list[str]) -> str:
    parts = [
        f"SELECT '{c}' AS column_name, CAST(COUNT(*) AS BIGINT) AS row_count, "
        f"CAST(COUNT(*) - COUNT({c}) AS BIGINT) AS null_count, CAST(COUNT(DISTINCT {c}) AS BIGINT) AS distinct_count, "
        f"{_duck_text(f'MIN({c})')} AS min_value, {_duck_text(f'MAX({c})')} AS max_value FROM {table}"
        for c in cols
    ]
    return "\nUNION ALL\n".join(parts)


def _duck_text(expr: str) -> str:
    """DuckDB text of a value; timestamps lose trailing zeros of the fraction as Spark's cast does."""
    return (
        f"CASE WHEN typeof({expr}) LIKE 'TIMESTAMP%' THEN "
        f"regexp_replace(regexp_replace(strftime(CAST({expr} AS TIMESTAMP), '%Y-%m-%d %H:%M:%S.%f'), '0+$', ''), '\\.$', '') "
        f"ELSE CAST({expr} AS VARCHAR) END"
    )


PROFILE_TABLE_SQL = _profile_sql("purchases", ORDERS.column_names)


def run_profile_table_approx(spark: SparkSession, root: str) -> DataFrame:
    return profile(scan_table(spark, root, ORDER_ITEMS), approximate=True)


#: The column that each table is grouped by, and the one that orders its files, largest first.
LAYOUTS = ((CUSTOMERS, "country", "created_at"), (PRODUCTS, "category", "product_id"), (ORDERS, "status", "order_date"))


def run_optimize_shop_tables(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write customers by country, products by category and orders by status under ``out``; returns statistics of all columns.

    Each copy is a folder named as its table, to be read by ``read_clustered``. Distinct values are estimated.
    """
    out = out or scratch_path(spark, "optimized")
    for spec, group, order in LAYOUTS:
        cluster_table(scan_table(spark, root, spec), f"{out}/{spec.stored_as}", group, order)
    statistics = [
        profile(scan_table(spark, root, spec), approximate=True).select(F.lit(spec.stored_as).alias("table_name"), "*")
        for spec in (CUSTOMERS, PRODUCTS, ORDERS, ORDER_ITEMS)
    ]
    return reduce(DataFrame.union, statistics)


def run_column_distributions(spark: SparkSession, root: str) -> DataFrame:
    """Evenly spaced bounds and the most frequent values of every column of the four shop tables."""
    found = []
    for spec in (CUSTOMERS, PRODUCTS, ORDERS, ORDER_ITEMS):
        sketches = stored(sketch_columns(scan_table(spark, root, spec)), "column_sketches")
        found.append(distributions(sketches, _as_text).select(F.lit(spec.stored_as).alias("table_name"), "*"))
    return reduce(DataFrame.union, found)
