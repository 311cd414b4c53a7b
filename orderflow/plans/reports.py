"""The shop's read workload: revenue, sales and hourly reports, row-count summaries and simple lookups.

The reports join a large fact table (orders or order lines) to a dimension on a foreign key and group by a
dimension column. Joining first would shuffle every order and put the hot customer (or hot product) into one
join task. The fact side is therefore aggregated by the join key first - a partial aggregation that collapses
each hot key map-side - and only one row per key is joined to the dimension. Summing per-key counts and sums is
exactly the same as counting and summing joined rows, even if a key matched several dimension rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderflow.functions.expressions import trunc_hour
from orderflow.sources.tables import (
    CUSTOMERS,
    DISPLAY_NAMES,
    ORDER_ITEMS,
    ORDERS,
    PAYLOADS,
    PRODUCTS,
    read_shop,
    scan_table,
)


def revenue_by_country(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """``country, total_orders, revenue`` over orders with a known customer, highest revenue first.

    Every status counts; orders with a NULL or unknown customer drop out; countries group exactly as stored and
    NULL is a group; revenue is NULL when all of a group's amounts are.
    """
    per_customer = orders.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum("total_amount").alias("amount")
    )
    joined = per_customer.join(customers.select("customer_id", "country"), on="customer_id", how="inner")
    return (
        joined.groupBy("country")
        .agg(
            F.sum("n").cast("bigint").alias("total_orders"),
            F.sum("amount").cast("decimal(20,2)").alias("revenue"),
        )
        .orderBy(F.col("revenue").desc_nulls_first(), F.col("country").asc_nulls_last())
    )


REVENUE_BY_COUNTRY_SQL = """
SELECT s.country,
       CAST(COUNT(*) AS BIGINT) AS total_orders,
       CAST(SUM(p.total_amount) AS DECIMAL(20,2)) AS revenue
FROM purchases p
JOIN shoppers s ON p.customer_id = s.customer_id
GROUP BY s.country
ORDER BY revenue DESC NULLS FIRST, country ASC NULLS LAST
"""


def _mean_half_up(total: str, count: str) -> Column:
    """``total / count`` of money rounded half up to six places, by whole-number division, so that it is rounded once."""
    millionths = f"CAST(CAST({total} AS DECIMAL(28,2)) * CAST(1000000 AS DECIMAL(7,0)) AS DECIMAL(36,0))"
    halves = f"CAST(2 * {millionths} + {count} AS DECIMAL(38,0)) div CAST(2 * {count} AS DECIMAL(20,0))"
    return F.expr(f"CASE WHEN {count} > 0 THEN CAST(CAST({halves} AS DECIMAL(14,0)) * 0.000001 AS DECIMAL(14,6)) END")


def sales_by_category(products: DataFrame, items: DataFrame) -> DataFrame:
    """``category, items_sold, total_sales, avg_price`` over lines with a known product, highest sales first.

    ``items_sold`` counts lines, not units; ``total_sales`` is the exact sum of quantity x unit price;
    ``avg_price`` is the unweighted mean unit price rounded half up to six places.
    """
    per_product = items.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(F.col("quantity") * F.col("unit_price")).alias("sales"),
        F.sum("unit_price").alias("price_sum"),
        F.count("unit_price").alias("price_n"),
    )
    joined = per_product.join(products.select("product_id", "category"), on="product_id", how="inner")
    grouped = joined.groupBy("category").agg(
        F.sum("n").cast("bigint").alias("items_sold"),
        F.sum("sales").cast("decimal(31,2)").alias("total_sales"),
        F.sum("price_sum").alias("price_sum"),
        F.sum("price_n").alias("price_n"),
    )
    return grouped.select(
        "category",
        "items_sold",
        "total_sales",
        _mean_half_up("price_sum", "price_n").alias("avg_price"),
    ).orderBy(F.col("total_sales").desc_nulls_first(), F.col("category").asc_nulls_last())


def _mean_half_up_sql(total: str, count: str) -> str:
    """DuckDB text for ``total / count`` rounded half up to six places, in exact integer arithmetic."""
    micros = f"(CAST(ROUND({total} * 100) AS HUGEINT) * 10000)"
    return (
        f"CAST(CAST({micros} // {count} + CASE WHEN 2 * ({micros} % {count}) >= {count} THEN 1 ELSE 0 END"
        f" AS DECIMAL(38,0)) * CAST(0.000001 AS DECIMAL(7,6)) AS DECIMAL(14,6))"
    )


SALES_BY_CATEGORY_SQL = f"""
SELECT p.category,
       CAST(COUNT(*) AS BIGINT) AS items_sold,
       CAST(SUM(CAST(l.quantity AS DECIMAL(38,0)) * l.unit_price) AS DECIMAL(31,2)) AS total_sales,
       {_mean_half_up_sql("SUM(l.unit_price)", "COUNT(l.unit_price)")} AS avg_price
FROM purchase_lines l
JOIN products p ON l.product_id = p.product_id
GROUP BY p.category
ORDER BY total_sales DESC NULLS FIRST, category ASC NULLS LAST
"""


def hourly_revenue(orders: DataFrame, customers: DataFrame, k: int = 100) -> DataFrame:
    """The first ``k`` (hour, country) groups: latest hour first, then highest revenue, then country.

    ``order_hour`` is the order time truncated to the hour (NULL date, NULL hour); the mean order value is over
    non-NULL amounts, six places rounded half up. The final ``orderBy().limit(k)`` is a top-k, planned as a
    per-task heap of ``k`` rows rather than a full sort.
    """
    per_customer_hour = orders.groupBy("customer_id", trunc_hour(F.col("order_date")).alias("order_hour")).agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("total_amount").alias("amount"),
        F.count("total_amount").alias("amount_n"),
    )
    joined = per_customer_hour.join(customers.select("customer_id", "country"), on="customer_id", how="inner")
    grouped = joined.groupBy("order_hour", "country").agg(
        F.sum("n").cast("bigint").alias("order_count"),
        F.sum("amount").cast("decimal(20,2)").alias("hourly_revenue"),
        F.sum("amount_n").alias("amount_n"),
    )
    return (
        grouped.select(
            "order_hour",
            "country",
            "order_count",
            "hourly_revenue",
            (F.col("hourly_revenue") / F.col("amount_n")).cast("decimal(14,6)").alias("avg_order_value"),
        )
        .orderBy(
            F.col("order_hour").desc_nulls_first(),
            F.col("hourly_revenue").desc_nulls_first(),
            F.col("country").asc_nulls_last(),
        )
        .limit(k)
    )


HOURLY_REVENUE_SQL = f"""
SELECT CAST(date_trunc('hour', p.order_date) AS TIMESTAMP) AS order_hour,
       s.country,
       CAST(COUNT(*) AS BIGINT) AS order_count,
       CAST(SUM(p.total_amount) AS DECIMAL(20,2)) AS hourly_revenue,
       {_mean_half_up_sql("SUM(p.total_amount)", "COUNT(p.total_amount)")} AS avg_order_value
FROM purchases p
JOIN shoppers s ON p.customer_id = s.customer_id
GROUP BY 1, 2
ORDER BY order_hour DESC NULLS FIRST, hourly_revenue DESC NULLS FIRST, country ASC NULLS LAST
LIMIT 100
"""


def table_row_counts(tables: list[tuple[str, DataFrame]]) -> DataFrame:
    """``table_name, row_count`` for each (display name, table), in the given order, as one lazy plan."""
    parts = [
        df.agg(F.count(F.lit(1)).cast("bigint").alias("row_count")).select(
            F.lit(name).alias("table_name"), F.lit(i).alias("_pos"), "row_count"
        )
        for i, (name, df) in enumerate(tables)
    ]
    return reduce(DataFrame.unionByName, parts).orderBy("_pos").drop("_pos")


TABLE_ROW_COUNTS_SQL = """
SELECT 'Customers' AS table_name, CAST(COUNT(*) AS BIGINT) AS row_count FROM shoppers
UNION ALL SELECT 'Products', CAST(COUNT(*) AS BIGINT) FROM products
UNION ALL SELECT 'Orders', CAST(COUNT(*) AS BIGINT) FROM purchases
UNION ALL SELECT 'Order Items', CAST(COUNT(*) AS BIGINT) FROM purchase_lines
UNION ALL SELECT 'WAL Demo Blobs', CAST(COUNT(*) AS BIGINT) FROM payloads
"""


def orders_without_items(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Orders that no order line refers to; lines with a NULL order id belong to no order."""
    refs = items.select("order_id").filter(F.col("order_id").isNotNull()).distinct()
    return orders.join(refs, on="order_id", how="left_anti")


ORDERS_WITHOUT_ITEMS_SQL = """
SELECT o.* FROM purchases o
WHERE NOT EXISTS (SELECT 1 FROM purchase_lines l WHERE l.order_id = o.order_id)
"""


# Runnable jobs over a folder of shop tables.


def run_revenue_by_country(spark: SparkSession, root: str) -> DataFrame:
    t = read_shop(spark, root, ("customers", "orders"))
    return revenue_by_country(t["customers"], t["orders"])


def run_sales_by_category(spark: SparkSession, root: str) -> DataFrame:
    t = read_shop(spark, root, ("products", "order_items"))
    return sales_by_category(t["products"], t["order_items"])


def run_hourly_revenue(spark: SparkSession, root: str, k: int = 100) -> DataFrame:
    t = read_shop(spark, root, ("customers", "orders"))
    return hourly_revenue(t["orders"], t["customers"], k)


def run_table_row_counts(spark: SparkSession, root: str) -> DataFrame:
    specs = (CUSTOMERS, PRODUCTS, ORDERS, ORDER_ITEMS, PAYLOADS)
    return table_row_counts([(DISPLAY_NAMES[s.name], scan_table(spark, root, s)) for s in specs])


def run_orders_without_items(spark: SparkSession, root: str) -> DataFrame:
    t = read_shop(spark, root, ("orders", "order_items"))
    return orders_without_items(t["orders"], t["order_items"])


def run_scan_table(spark: SparkSession, root: str) -> DataFrame:
    """The orders table read with its declared schema."""
    return scan_table(spark, root, ORDERS)


SCAN_TABLE_SQL = "SELECT order_id, customer_id, order_date, total_amount, status FROM purchases"
