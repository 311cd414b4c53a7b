"""Customers: merging those who share an email address, their value, and copies without their names."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderflow.operators.asof import running_sum
from orderflow.plans.history import CURRENT_ORDERS_SQL, run_current_orders
from orderflow.session import scratch_path, stored
from orderflow.sources.tables import CUSTOMERS, ORDERS, read_shop, read_signups, scan_table, write_table


def duplicate_customers(customers: DataFrame) -> DataFrame:
    """``customer_id, kept_id`` of each customer whose email one with a smaller id has too.

    Emails are equal if they are so in lower case and without blanks at both ends; NULL and blank ones equal none.
    """
    keyed = customers.select("customer_id", F.lower(F.trim("email")).alias("_email")).filter("_email <> ''")
    shared = keyed.groupBy("_email").agg(F.min("customer_id").alias("kept_id"), F.count("*").alias("n")).filter("n > 1")
    # Stored, so that the join reads a plain table and a hot email is split.
    shared = stored(shared.select("_email", "kept_id"), "shared_emails")
    return keyed.join(shared, "_email").filter("customer_id <> kept_id").select("customer_id", "kept_id")


def run_merge_duplicate_customers(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Merge customers by email and move their orders to the one with the smallest id.

    Writes the next customers and orders and ``merged_customers`` (each removed id and the one that replaces it) under ``out``. Returns
    the remaining customers with the number ``merged`` into each and of ``orders`` that name it.
    """
    t = read_shop(spark, root, ("customers", "orders"))
    out = out or scratch_path(spark, "merged_customers")
    duplicate_customers(t["customers"]).write.parquet(f"{out}/merged_customers")
    gone = spark.read.parquet(f"{out}/merged_customers")
    write_table(t["customers"].join(gone, "customer_id", "left_anti"), out, CUSTOMERS)
    moved = t["orders"].join(gone, "customer_id", "left").withColumn("customer_id", F.coalesce("kept_id", "customer_id"))
    write_table(moved, out, ORDERS)
    merged = gone.groupBy(F.col("kept_id").alias("customer_id")).agg(F.count("*").alias("merged"))
    orders = scan_table(spark, out, ORDERS).groupBy("customer_id").agg(F.count("*").alias("orders"))
    remaining = scan_table(spark, out, CUSTOMERS).join(merged, "customer_id", "left").join(orders, "customer_id", "left")
    return remaining.select(*CUSTOMERS.column_names, *(F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("merged", "orders")))


MERGE_DUPLICATE_CUSTOMERS_SQL = """
WITH k AS (SELECT customer_id, CASE WHEN trim(email, ' ') <> '' THEN min(customer_id) OVER (PARTITION BY lower(trim(email, ' ')))
                               ELSE customer_id END AS kept_id FROM shoppers)
SELECT s.*, (SELECT CAST(count(*) AS BIGINT) FROM k WHERE k.kept_id = s.customer_id AND k.customer_id <> s.customer_id) AS merged,
       (SELECT CAST(count(*) AS BIGINT) FROM purchases p JOIN k ON p.customer_id = k.customer_id WHERE k.kept_id = s.customer_id) AS orders
FROM shoppers s WHERE s.customer_id IN (SELECT kept_id FROM k)
"""


def customer_value(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Orders, revenue, first and last order of every customer, and the rank of their revenue in their country; equal revenues share a rank.

    Orders are summed up per customer before they are joined, and ranks come from running counts over ranges of revenue, so neither a customer
    with many orders nor a large country is one task.
    """
    sums = orders.groupBy("customer_id").agg(
        F.count("*").alias("orders"), F.sum("total_amount").alias("revenue"), F.min("order_date").alias("first_order"), F.max("order_date").alias("last_order"))
    valued = stored(customers.select("customer_id", "country").join(sums, "customer_id", "left").select(
        "customer_id", "country", F.coalesce("orders", F.lit(0)).alias("orders"), F.coalesce("revenue", F.lit(0)).cast("decimal(20,2)").alias("revenue"),
        "first_order", "last_order"), "customer_value")
    steps = valued.groupBy("country", (-F.col("revenue")).alias("less")).agg(F.count("*").alias("number"))
    upto = running_sum(steps, ["country", "less"], F.col("number"), "upto").withColumn("above", F.col("upto") - F.col("number"))
    starts = upto.groupBy(F.col("country").alias("of")).agg(F.min("above").alias("start"))
    ranks = upto.join(starts, F.col("country").eqNullSafe(F.col("of"))).select("of", "less", (F.col("above") - F.col("start") + 1).alias("country_rank"))
    same = F.col("country").eqNullSafe(F.col("of")) & (F.col("revenue") == -F.col("less"))
    return valued.join(ranks, same).select(*valued.columns, "country_rank")


def run_customer_value_report(spark: SparkSession, root: str) -> DataFrame:
    """The value of every customer on the orders table after all changes."""
    return customer_value(scan_table(spark, root, CUSTOMERS), run_current_orders(spark, root))


CUSTOMER_VALUE_SQL = f"""
WITH o AS ({CURRENT_ORDERS_SQL}),
v AS (SELECT s.customer_id, s.country, COUNT(o.order_id) AS orders, CAST(COALESCE(SUM(o.total_amount), 0) AS DECIMAL(20,2)) AS revenue,
             MIN(o.order_date) AS first_order, MAX(o.order_date) AS last_order
      FROM shoppers s LEFT JOIN o ON o.customer_id = s.customer_id GROUP BY ALL)
SELECT *, rank() OVER (PARTITION BY country ORDER BY revenue DESC) AS country_rank FROM v
"""


def mask_customers(customers: DataFrame, signups: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Both tables without real names and email addresses; two emails are equal afterwards exactly when they were before.

    An email is named after the first customer who has it, or else after its first sign-up. NULLs stay.
    """
    known = customers.groupBy("email").agg(F.min("customer_id").alias("c")).join(signups.groupBy("email").agg(F.min("signup_id").alias("s")), "email", "full")
    number = F.when(F.col("c").isNotNull(), F.concat(F.lit("customer"), "c")).otherwise(F.concat(F.lit("signup"), "s"))
    masks = stored(known.filter("email IS NOT NULL").select("email", F.concat(number, F.lit("@example.com")).alias("mask")), "email_masks")

    def masked(table: DataFrame, title: str) -> DataFrame:
        name = F.when(F.col("name").isNotNull(), F.concat(F.lit(title), table.columns[0]))
        return table.join(masks, "email", "left").withColumns({"name": name, "email": F.col("mask")}).select(table.columns)

    return masked(customers, "Customer "), masked(signups, "Signup ")


def run_masked_customer_copy(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write customers and sign-ups without names and addresses under ``out``, as tables of their own, and return both in one."""
    out = out or scratch_path(spark, "masked")
    found = []
    for name, table in zip(("shoppers", "signups"), mask_customers(scan_table(spark, root, CUSTOMERS), read_signups(spark, root))):
        table.write.parquet(f"{out}/{name}.parquet")
        table = spark.read.parquet(f"{out}/{name}.parquet")
        key, at = table.columns[0], table.columns[-1]
        found.append(table.select(F.lit(name).alias("source"), F.col(key).alias("id"), "name", "email", "country", F.col(at).alias("at")))
    return found[0].union(found[1])


MASKED_CUSTOMERS_SQL = """
WITH m AS (SELECT email, CASE WHEN MIN(c) IS NOT NULL THEN 'customer' || MIN(c) ELSE 'signup' || MIN(s) END || '@example.com' AS mask
           FROM (SELECT email, customer_id AS c, NULL AS s FROM shoppers UNION ALL SELECT email, NULL, signup_id FROM signups)
           WHERE email IS NOT NULL GROUP BY email)
SELECT 'shoppers' AS source, customer_id AS id, CASE WHEN name IS NOT NULL THEN 'Customer ' || customer_id END AS name, mask AS email, country, created_at AS at
FROM shoppers LEFT JOIN m USING (email)
UNION ALL
SELECT 'signups', signup_id, CASE WHEN name IS NOT NULL THEN 'Signup ' || signup_id END, mask, country, received_at FROM signups LEFT JOIN m USING (email)
"""
