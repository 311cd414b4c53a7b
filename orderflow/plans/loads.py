"""The shop's load jobs, run end to end on a folder of tables.

``run_order_load`` adds customers, products and orders, backfills order lines, produces the three reports and runs
the two small updates. ``run_write_heavy_load`` runs seven marked phases of upserts, bulk inserts, reprices, line
churn and wide rows. Every step writes the rows that it changes and the next step reads them back, so each
step's plan stays short and a lost executor only repeats the current step.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderflow.operators.identity import assign_identity, high_water
from orderflow.plans.generators import (
    DEFAULT_NOW,
    DEFAULT_SEED,
    generate_customers,
    generate_orders,
    generate_payloads,
    generate_products,
)
from orderflow.plans.maintenance import (
    apply_defaults,
    backfilled_lines,
    churned_lines,
    complete_pending_orders,
    decrement_stock,
    next_marker,
    reprice_orders,
    reprice_products,
)
from orderflow.plans.reports import hourly_revenue, revenue_by_country, sales_by_category, table_row_counts
from orderflow.session import scratch_path, stored
from orderflow.sources.tables import CUSTOMERS, DISPLAY_NAMES, SHOP_TABLES, conform, scan_table, table_path
from orderflow.sources.versions import LayeredTable

ORDER_TABLES = ["customers", "products", "orders", "order_items"]
WRITE_HEAVY_TABLES = ["customers", "products", "orders", "order_items", "payloads", "markers"]

# Marker texts written after each of the seven write-heavy phases.
PHASE_MARKERS = [
    "load run started",
    "single-row customer writes done",
    "bulk product and order inserts done",
    "random updates done",
    "line churn done",
    "wide rows written",
    "load run finished",
]


class TableSet:
    """The current state of each table. Every step publishes new versions of the tables that it changes, and writes changed rows only."""

    def __init__(self, spark: SparkSession, root: str, names: list[str], work: str):
        self.spark, self.work, self.step = spark, work, 0
        self.tables = {n: scan_table(spark, root, SHOP_TABLES[n]) for n in names}
        self.layers = {
            n: LayeredTable(spark, f"{work}/{n}", SHOP_TABLES[n].schema, table_path(root, SHOP_TABLES[n].stored_as)) for n in names}

    def __getitem__(self, name: str) -> DataFrame:
        return self.tables[name]

    def _commit(self, name: str, **changes: DataFrame) -> int:
        self.step += 1
        version = self.layers[name].commit(**changes)
        self.tables[name] = self.layers[name].read()
        return version

    def add(self, **rows: DataFrame) -> None:
        """Add rows to tables."""
        for name, new in rows.items():
            self._commit(name, added=conform(new, SHOP_TABLES[name]))

    def update(self, name: str, change: Callable[[DataFrame], DataFrame]) -> None:
        """Apply ``change``, which returns all rows and columns that it is given, some with new values; only rows that differ are written."""
        spec = SHOP_TABLES[name]
        after = change(self.layers[name].located().withColumn("_before", F.struct(*spec.column_names)))
        image = F.struct(*(F.col(c.name).cast(c.dtype).alias(c.name) for c in spec.columns))
        self._commit(name, replaced=after.filter(~image.eqNullSafe(F.col("_before"))))

    def delete(self, name: str, keys: DataFrame) -> None:
        """Delete the rows with ``keys``."""
        self._commit(name, removed=self.layers[name].located().join(keys, on=SHOP_TABLES[name].key, how="left_semi"))

    def changes(self, name: str) -> DataFrame:
        """What all steps so far changed in a table, one row for each key."""
        return self.layers[name].changes(SHOP_TABLES[name].key, 0, self.layers[name].latest())

    def undo(self) -> None:
        """Go back to the tables as they were before the first step."""
        for name, table in self.layers.items():
            table.go_back(0)
            self.tables[name] = table.read()

    def counts(self, names: list[str]) -> DataFrame:
        return table_row_counts([(DISPLAY_NAMES[n], self.tables[n]) for n in names])


def _customers_from_index(rows: DataFrame, customers: DataFrame, now: datetime) -> DataFrame:
    """Generated customer rows as new customers with keys above the highest existing key, in index order."""
    numbered = assign_identity(rows, "i", high_water(customers, "customer_id"), "customer_id")
    return apply_defaults(numbered.select("customer_id", "name", "email", "country"), CUSTOMERS, now)


def order_load(tables: TableSet, now: datetime, seed: int, reports_out: str | None = None) -> None:
    """The order load on ``tables`` (updated in place, step by step)."""
    new_c = generate_customers(tables["customers"], 1000, 1999, "load")
    tables.add(customers=_customers_from_index(new_c, tables["customers"], now))

    new_p = generate_products(tables["products"], 1000, 1499, seed, 50.0, 5000.0, 500, "Product ")
    tables.add(products=new_p.drop("i"))

    new_o = generate_orders(tables["customers"], 5000, seed, now, 100.0, 20000.0, high_water(tables["orders"], "order_id"))
    tables.add(orders=new_o)

    tables.add(order_items=backfilled_lines(tables["orders"], tables["order_items"], tables["products"], seed))

    if reports_out:
        revenue_by_country(tables["customers"], tables["orders"]).write.parquet(f"{reports_out}/revenue_by_country")
        sales_by_category(tables["products"], tables["order_items"]).write.parquet(f"{reports_out}/sales_by_category")
        hourly_revenue(tables["orders"], tables["customers"]).write.parquet(f"{reports_out}/hourly_revenue")

    tables.update("orders", lambda orders: complete_pending_orders(orders, now, 500))
    tables.update("products", lambda products: decrement_stock(products, seed, 200))


def run_order_load(
    spark: SparkSession, root: str, now: datetime = DEFAULT_NOW, seed: int = DEFAULT_SEED, out: str | None = None
) -> DataFrame:
    """Run the order load and report the row counts of the four tables afterwards."""
    work = out or scratch_path(spark, "order_load")
    tables = TableSet(spark, root, ORDER_TABLES, work)
    order_load(tables, now, seed, reports_out=f"{work}/reports")
    return tables.counts(ORDER_TABLES)


def load_reports(tables: TableSet) -> DataFrame:
    """The three reports in one table: ``report``, the columns that it groups by, ``row_count, amount, mean``."""
    revenue = revenue_by_country(tables["customers"], tables["orders"])
    sales = sales_by_category(tables["products"], tables["order_items"])
    hourly = hourly_revenue(tables["orders"], tables["customers"])

    def rows(report: str, groups: DataFrame, count: str, amount: str, mean: str | None) -> DataFrame:
        held = lambda c, kind: (F.col(c) if c in groups.columns else F.lit(None)).cast(kind).alias(c)
        return groups.select(
            F.lit(report).alias("report"), held("order_hour", "timestamp_ntz"), held("country", "string"), held("category", "string"),
            F.col(count).alias("row_count"), F.col(amount).cast("decimal(31,2)").alias("amount"),
            (F.col(mean) if mean else F.lit(None)).cast("decimal(14,6)").alias("mean"))

    return (
        rows("revenue_by_country", revenue, "total_orders", "revenue", None)
        .union(rows("sales_by_category", sales, "items_sold", "total_sales", "avg_price"))
        .union(rows("hourly_revenue", hourly, "order_count", "hourly_revenue", "avg_order_value"))
    )


def run_order_load_reports(
    spark: SparkSession, root: str, now: datetime = DEFAULT_NOW, seed: int = DEFAULT_SEED, out: str | None = None
) -> DataFrame:
    """Run the order load and return its three reports on the tables that it wrote."""
    tables = TableSet(spark, root, ORDER_TABLES, out or scratch_path(spark, "order_load"))
    order_load(tables, now, seed)
    return load_reports(tables)


def undo_order_load(
    spark: SparkSession, root: str, now: datetime = DEFAULT_NOW, seed: int = DEFAULT_SEED, out: str | None = None
) -> DataFrame:
    """Run the order load, list what it changed, and take it back without copying a table.

    Returns ``table_name, inserted, updated, deleted`` (rows that the load changed), ``loaded_rows`` and ``row_count`` (rows before and after it was undone).
    """
    tables = TableSet(spark, root, ORDER_TABLES, out or scratch_path(spark, "undone_load"))
    order_load(tables, now, seed)
    number = lambda change: F.count(F.when(F.col("change") == change, 1)).alias(change)
    changed = [
        tables.changes(n).agg(*map(number, ("inserted", "updated", "deleted"))).select(F.lit(DISPLAY_NAMES[n]).alias("table_name"), "*") for n in ORDER_TABLES]
    loaded = tables.counts(ORDER_TABLES).withColumnRenamed("row_count", "loaded_rows")
    tables.undo()
    return reduce(DataFrame.union, changed).join(loaded, "table_name").join(tables.counts(ORDER_TABLES), "table_name")


def _rename_customers(customers: DataFrame, rows: DataFrame) -> DataFrame:
    """Customers with the name of the generated row that has exactly their email, if there is one."""
    named = customers.join(rows.select("email", F.col("name").alias("_name")), on="email", how="left")
    return named.withColumn("name", F.coalesce("_name", "name")).select(customers.columns)


def write_heavy_load(tables: TableSet, now: datetime, seed: int, run: int = 1) -> None:
    """The seven marked phases of the write-heavy job on ``tables``; the markers are then listed in id order in
    ``marker_list`` in the tables' working folder."""

    def mark(phase: int) -> None:
        tables.add(markers=next_marker(tables["markers"], f"phase_{phase}", PHASE_MARKERS[phase - 1], now))

    mark(1)
    wal_users = generate_customers(tables["customers"], 1, 500, "wal")
    unknown = wal_users.join(tables["customers"].select("email").filter("email IS NOT NULL"), on="email", how="left_anti")
    new_c = stored(_customers_from_index(unknown, tables["customers"], now), "new_customers")
    tables.update("customers", lambda customers: _rename_customers(customers, wal_users))
    tables.add(customers=new_c)
    mark(2)
    run_seed = seed + run
    new_p = generate_products(tables["products"], 2000, 3999, run_seed, 100.0, 9000.0, 1000, "WAL-Product-")
    new_o = generate_orders(
        tables["customers"], 10000, run_seed, now, 500.0, 50000.0, high_water(tables["orders"], "order_id")
    )
    tables.add(products=new_p.drop("i"), orders=new_o)
    mark(3)
    tables.update("orders", lambda orders: reprice_orders(orders, run_seed, 5000))
    tables.update("products", lambda products: reprice_products(products, run_seed, 1000))
    mark(4)
    deleted, lines = churned_lines(tables["order_items"], tables["orders"], tables["products"], run_seed)
    tables.delete("order_items", deleted)
    tables.add(order_items=lines)
    mark(5)
    tables.add(payloads=generate_payloads(tables["payloads"], 200, 500, now))
    mark(6)
    mark(7)
    listed = tables["markers"].orderBy(F.col("id").asc_nulls_last())
    listed.write.parquet(f"{tables.work}/marker_list/run={run}")


def run_write_heavy_load(
    spark: SparkSession, root: str, now: datetime = DEFAULT_NOW, seed: int = DEFAULT_SEED, out: str | None = None
) -> DataFrame:
    """Run the write-heavy job once and report the row counts of the five data tables afterwards."""
    tables = TableSet(spark, root, WRITE_HEAVY_TABLES, out or scratch_path(spark, "write_heavy"))
    write_heavy_load(tables, now, seed)
    return tables.counts(["customers", "products", "orders", "order_items", "payloads"])


def repeat_write_heavy_runs(
    spark: SparkSession,
    root: str,
    k: int = 3,
    now: datetime = DEFAULT_NOW,
    seed: int = DEFAULT_SEED,
    out: str | None = None,
) -> DataFrame:
    """Run the write-heavy job ``k`` times in a row; row counts of the six tables after each run."""
    tables = TableSet(spark, root, WRITE_HEAVY_TABLES, out or scratch_path(spark, "write_heavy_runs"))
    reports = []
    for run in range(1, k + 1):
        write_heavy_load(tables, now, seed, run)
        reports.append(tables.counts(WRITE_HEAVY_TABLES).select(F.lit(run).alias("run"), "table_name", "row_count"))
    result = reports[0]
    for r in reports[1:]:
        result = result.unionByName(r)
    return result
