"""One wide table of order lines with what reports need of their orders, customers and products."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderflow.operators.replay import table_as_of
from orderflow.plans.history import base_tables, current_orders_sql
from orderflow.session import scratch_path, stored
from orderflow.sources.tables import read_shop


def order_line_facts(lines: DataFrame, orders: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """Every line with its order's customer, country, date and status, its product's category and its value.

    References that are NULL or name no row leave the columns that they would fill NULL. Orders get their country first and are
    stored, so that the joins read plain tables, whose hot keys Spark splits.
    """
    known = orders.join(customers.select("customer_id", "country"), "customer_id", "left")
    known = stored(known.select("order_id", "customer_id", "country", "order_date", "status", F.lit(True).alias("order_found")), "orders_with_country")
    joined = lines.join(known, "order_id", "left").join(products.select("product_id", "category"), "product_id", "left")
    return joined.select(
        "order_item_id", "order_id", F.coalesce("order_found", F.lit(False)).alias("order_found"), "customer_id", "country",
        "order_date", "status", "product_id", "category", "quantity", "unit_price",
        (F.col("quantity") * F.col("unit_price")).cast("decimal(21,2)").alias("line_value"))


def run_build_order_line_facts(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Build the reporting table on the current orders, write it under ``out`` and return it."""
    t = read_shop(spark, root, ("customers", "products", "order_items"))
    orders, changes, _, base_seq, _ = base_tables(spark, root)
    path = out or scratch_path(spark, "order_line_facts")
    order_line_facts(t["order_items"], table_as_of(orders, base_seq, changes), t["customers"], t["products"]).write.parquet(path)
    return spark.read.parquet(path)


BUILD_ORDER_LINE_FACTS_SQL = f"""
WITH o AS ({current_orders_sql()})
SELECT l.order_item_id, l.order_id, o.order_id IS NOT NULL AS order_found, o.customer_id, s.country, o.order_date, o.status,
       l.product_id, p.category, l.quantity, l.unit_price, CAST(l.quantity * l.unit_price AS DECIMAL(21,2)) AS line_value
FROM purchase_lines l LEFT JOIN o ON l.order_id = o.order_id LEFT JOIN shoppers s ON o.customer_id = s.customer_id
LEFT JOIN products p ON l.product_id = p.product_id
"""
