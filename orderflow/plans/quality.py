"""Rule checks over the shop tables and the validated load of raw exports.

The checks report violations; ``load_order_tables`` uses the same rules to split each raw export into accepted
rows and a quarantine, table by table, so that references are checked against accepted parents only.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderflow.operators.constraints import (
    ConstraintViolation,
    check_foreign_key,
    check_not_null,
    check_type_bounds,
    check_unique,
    rule_violations,
)
from orderflow.operators.replay import ORDER_COLUMNS, ORDER_IMAGE, keep_latest
from orderflow.session import checkpoint_root, scratch_path
from orderflow.sources.tables import (
    CUSTOMERS,
    ORDER_ITEMS,
    ORDERS,
    PRODUCTS,
    conform,
    read_changes,
    read_declared,
    read_shop,
    scan_table,
    table_path,
)


def run_check_not_null(spark: SparkSession, root: str) -> DataFrame:
    """Customers missing a required name or email."""
    return check_not_null(scan_table(spark, root, CUSTOMERS), "customer_id", ["name", "email"])


CHECK_NOT_NULL_SQL = """
SELECT customer_id,
       CASE WHEN name IS NULL AND email IS NULL THEN 'name,email' WHEN name IS NULL THEN 'name' ELSE 'email' END AS missing
FROM shoppers WHERE name IS NULL OR email IS NULL
"""


def run_check_unique(spark: SparkSession, root: str) -> DataFrame:
    """Customers whose email is shared with another customer."""
    return check_unique(scan_table(spark, root, CUSTOMERS), "customer_id", "email")


CHECK_UNIQUE_SQL = """
SELECT customer_id, email, occurrences FROM (
  SELECT customer_id, email, CAST(COUNT(*) OVER (PARTITION BY email) AS BIGINT) AS occurrences
  FROM shoppers WHERE email IS NOT NULL) WHERE occurrences > 1
"""


def run_check_foreign_key(spark: SparkSession, root: str) -> DataFrame:
    """Order lines whose order or product reference names no existing row."""
    t = read_shop(spark, root, ("products", "orders", "order_items"))
    lines = t["order_items"]
    return check_foreign_key(lines, "order_item_id", "order_id", t["orders"], "order_id").unionByName(
        check_foreign_key(lines, "order_item_id", "product_id", t["products"], "product_id")
    )


CHECK_FOREIGN_KEY_SQL = """
SELECT order_item_id, 'order_id' AS "column", order_id AS missing_id FROM purchase_lines l
WHERE order_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM purchases p WHERE p.order_id = l.order_id)
UNION ALL
SELECT order_item_id, 'product_id', product_id FROM purchase_lines l
WHERE product_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM products p WHERE p.product_id = l.product_id)
"""


def run_check_type_bounds(spark: SparkSession, root: str) -> DataFrame:
    """Customer text values longer than their declared limits."""
    return check_type_bounds(
        scan_table(spark, root, CUSTOMERS), "customer_id", {"name": 100, "email": 100, "country": 50}
    )


CHECK_TYPE_BOUNDS_SQL = """
SELECT customer_id, 'name' AS "column", CAST(length(name) AS INTEGER) AS length FROM shoppers WHERE length(name) > 100
UNION ALL SELECT customer_id, 'email', CAST(length(email) AS INTEGER) FROM shoppers WHERE length(email) > 100
UNION ALL SELECT customer_id, 'country', CAST(length(country) AS INTEGER) FROM shoppers WHERE length(country) > 50
"""


def constraint_report(tables: dict[str, DataFrame]) -> DataFrame:
    """Every declared-rule violation of the four shop tables, one row per (table, row, rule, column)."""
    parents = {"customers": tables["customers"], "orders": tables["orders"], "products": tables["products"]}
    parts = [
        rule_violations(spec.stored_as, tables[spec.name], spec, parents)
        for spec in (CUSTOMERS, PRODUCTS, ORDERS, ORDER_ITEMS)
    ]
    return reduce(DataFrame.unionByName, parts)


def run_constraint_report(spark: SparkSession, root: str) -> DataFrame:
    return constraint_report(read_shop(spark, root))


CONSTRAINT_REPORT_SQL = """
SELECT 'shoppers' AS table_name, customer_id AS row_id, 'not_null' AS rule, 'name' AS "column" FROM shoppers WHERE name IS NULL
UNION ALL SELECT 'shoppers', customer_id, 'not_null', 'email' FROM shoppers WHERE email IS NULL
UNION ALL SELECT 'shoppers', customer_id, 'unique', 'customer_id' FROM
  (SELECT customer_id, COUNT(*) OVER (PARTITION BY customer_id) AS n FROM shoppers) WHERE n > 1
UNION ALL SELECT 'shoppers', customer_id, 'unique', 'email' FROM
  (SELECT customer_id, COUNT(*) OVER (PARTITION BY email) AS n FROM shoppers WHERE email IS NOT NULL) WHERE n > 1
UNION ALL SELECT 'shoppers', customer_id, 'length', 'name' FROM shoppers WHERE length(name) > 100
UNION ALL SELECT 'shoppers', customer_id, 'length', 'email' FROM shoppers WHERE length(email) > 100
UNION ALL SELECT 'shoppers', customer_id, 'length', 'country' FROM shoppers WHERE length(country) > 50
UNION ALL SELECT 'products', product_id, 'not_null', 'product_name' FROM products WHERE product_name IS NULL
UNION ALL SELECT 'products', product_id, 'not_null', 'price' FROM products WHERE price IS NULL
UNION ALL SELECT 'products', product_id, 'unique', 'product_id' FROM
  (SELECT product_id, COUNT(*) OVER (PARTITION BY product_id) AS n FROM products) WHERE n > 1
UNION ALL SELECT 'products', product_id, 'length', 'product_name' FROM products WHERE length(product_name) > 100
UNION ALL SELECT 'products', product_id, 'length', 'category' FROM products WHERE length(category) > 50
UNION ALL SELECT 'purchases', order_id, 'unique', 'order_id' FROM
  (SELECT order_id, COUNT(*) OVER (PARTITION BY order_id) AS n FROM purchases) WHERE n > 1
UNION ALL SELECT 'purchases', order_id, 'length', 'status' FROM purchases WHERE length(status) > 20
UNION ALL SELECT 'purchases', order_id, 'foreign_key', 'customer_id' FROM purchases p
  WHERE customer_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM shoppers s WHERE s.customer_id = p.customer_id)
UNION ALL SELECT 'purchase_lines', order_item_id, 'not_null', 'quantity' FROM purchase_lines WHERE quantity IS NULL
UNION ALL SELECT 'purchase_lines', order_item_id, 'not_null', 'unit_price' FROM purchase_lines WHERE unit_price IS NULL
UNION ALL SELECT 'purchase_lines', order_item_id, 'unique', 'order_item_id' FROM
  (SELECT order_item_id, COUNT(*) OVER (PARTITION BY order_item_id) AS n FROM purchase_lines) WHERE n > 1
UNION ALL SELECT 'purchase_lines', order_item_id, 'foreign_key', 'order_id' FROM purchase_lines l
  WHERE order_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM purchases p WHERE p.order_id = l.order_id)
UNION ALL SELECT 'purchase_lines', order_item_id, 'foreign_key', 'product_id' FROM purchase_lines l
  WHERE product_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM products p WHERE p.product_id = l.product_id)
"""


def _reasons(*pairs) -> F.Column:
    """An array of the reason texts whose condition holds (NULL conditions count as false)."""
    return F.filter(
        F.array(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(text)) for cond, text in pairs]),
        lambda x: x.isNotNull(),
    )


def load_order_tables(spark: SparkSession, raw_root: str, out: str) -> DataFrame:
    """Validate the four raw exports, write accepted tables under ``out`` and rejected rows to a quarantine.

    Each file is read with its declared schema (a mismatch fails before anything is written). Customers are
    checked first, then orders against accepted customers, then products, then lines against accepted orders and
    products. Accepted tables are written and read back before their children are checked, which also cuts the
    lineage. The quarantine (``out/quarantine``) holds ``table_name, row_id, reason`` with reasons joined by
    commas. Returns ``table_name, rows_read, rows_accepted, rows_rejected``.
    """
    checkpoint_root(spark)
    raw = read_shop(spark, raw_root)
    quarantine = f"{out.rstrip('/')}/quarantine"

    def split(name: str, flagged: DataFrame, spec) -> DataFrame:
        """Write accepted rows of ``flagged`` (no reasons) as ``spec`` and rejected ones to the quarantine."""
        flagged = flagged.checkpoint()  # joined and judged once for both
        accepted_path = table_path(out, spec.stored_as)
        flagged.filter(F.size("_reasons") == 0).select(*spec.column_names).write.mode("errorifexists").parquet(
            accepted_path
        )
        flagged.filter(F.size("_reasons") > 0).select(
            F.lit(name).alias("table_name"),
            F.col(spec.key).alias("row_id"),
            F.array_join("_reasons", ",").alias("reason"),
        ).write.mode("append").parquet(quarantine)
        return spark.read.parquet(accepted_path)

    first_ids = raw["customers"].filter(F.col("email").isNotNull()).groupBy("email").agg(
        F.min("customer_id").alias("_first_id")
    )
    first_with_email = F.col("_first_id")
    customers = split(
        "shoppers",
        raw["customers"].join(first_ids, on="email", how="left").withColumn(
            "_reasons",
            _reasons(
                (F.col("name").isNull(), "name is null"),
                (F.col("email").isNull(), "email is null"),
                (F.char_length("name") > 100, "name too long"),
                (F.char_length("email") > 100, "email too long"),
                (F.char_length("country") > 50, "country too long"),
                (F.col("email").isNotNull() & (F.col("customer_id") > first_with_email), "duplicate email"),
            ),
        ),
        CUSTOMERS,
    )
    products = split(
        "products",
        raw["products"].withColumn(
            "_reasons",
            _reasons(
                (F.char_length("product_name") > 100, "product_name too long"),
                (F.char_length("category") > 50, "category too long"),
            ),
        ),
        PRODUCTS,
    )
    # Stored keys leave the join its own shuffle on both sides, so that Spark can split a customer or product with many rows.
    known_customers = customers.select("customer_id").distinct().withColumn("_known", F.lit(True)).checkpoint()
    orders = split(
        "purchases",
        raw["orders"]
        .join(known_customers, on="customer_id", how="left")
        .withColumn(
            "_reasons",
            _reasons(
                (F.char_length("status") > 20, "status too long"),
                (F.col("customer_id").isNotNull() & F.col("_known").isNull(), "unknown customer"),
            ),
        ),
        ORDERS,
    )
    known_orders = orders.select("order_id").distinct().withColumn("_order_ok", F.lit(True)).checkpoint()
    known_products = products.select("product_id").distinct().withColumn("_product_ok", F.lit(True)).checkpoint()
    accepted_lines = split(
        "purchase_lines",
        raw["order_items"]
        .join(known_orders, on="order_id", how="left")
        .join(known_products, on="product_id", how="left")
        .withColumn(
            "_reasons",
            _reasons(
                (F.col("order_id").isNotNull() & F.col("_order_ok").isNull(), "unknown order"),
                (F.col("product_id").isNotNull() & F.col("_product_ok").isNull(), "unknown product"),
            ),
        ),
        ORDER_ITEMS,
    )

    counts = [
        ("shoppers", raw["customers"], customers),
        ("products", raw["products"], products),
        ("purchases", raw["orders"], orders),
        ("purchase_lines", raw["order_items"], accepted_lines),
    ]
    parts = []
    for i, (n, r, a) in enumerate(counts):
        parts.append(r.select(F.lit(i).alias("_pos"), F.lit(n).alias("table_name"), F.lit(1).alias("_read"), F.lit(0).alias("_ok")))
        parts.append(a.select(F.lit(i).alias("_pos"), F.lit(n).alias("table_name"), F.lit(0).alias("_read"), F.lit(1).alias("_ok")))
    tallies = reduce(DataFrame.unionByName, parts).groupBy("_pos", "table_name").agg(
        F.sum("_read").cast("bigint").alias("rows_read"), F.sum("_ok").cast("bigint").alias("rows_accepted")
    )
    return tallies.select(
        "_pos", "table_name", "rows_read", "rows_accepted",
        (F.col("rows_read") - F.col("rows_accepted")).cast("bigint").alias("rows_rejected"),
    ).orderBy("_pos").drop("_pos")


def run_load_order_tables(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    return load_order_tables(spark, root, out or scratch_path(spark, "load_order_tables"))


LOAD_ORDER_TABLES_SQL = """
WITH c AS (
  SELECT * FROM shoppers s
  WHERE name IS NOT NULL AND email IS NOT NULL AND length(name) <= 100 AND length(email) <= 100
    AND (country IS NULL OR length(country) <= 50)
    AND NOT EXISTS (SELECT 1 FROM shoppers t WHERE t.email = s.email AND t.customer_id < s.customer_id)),
p AS (SELECT * FROM products WHERE (product_name IS NULL OR length(product_name) <= 100)
        AND (category IS NULL OR length(category) <= 50)),
o AS (SELECT * FROM purchases x WHERE (status IS NULL OR length(status) <= 20)
        AND (customer_id IS NULL OR EXISTS (SELECT 1 FROM c WHERE c.customer_id = x.customer_id))),
l AS (SELECT * FROM purchase_lines x
        WHERE (order_id IS NULL OR EXISTS (SELECT 1 FROM o WHERE o.order_id = x.order_id))
          AND (product_id IS NULL OR EXISTS (SELECT 1 FROM p WHERE p.product_id = x.product_id)))
SELECT 'shoppers' AS table_name, (SELECT COUNT(*) FROM shoppers) AS rows_read, (SELECT COUNT(*) FROM c) AS rows_accepted,
       (SELECT COUNT(*) FROM shoppers) - (SELECT COUNT(*) FROM c) AS rows_rejected
UNION ALL SELECT 'products', (SELECT COUNT(*) FROM products), (SELECT COUNT(*) FROM p),
       (SELECT COUNT(*) FROM products) - (SELECT COUNT(*) FROM p)
UNION ALL SELECT 'purchases', (SELECT COUNT(*) FROM purchases), (SELECT COUNT(*) FROM o),
       (SELECT COUNT(*) FROM purchases) - (SELECT COUNT(*) FROM o)
UNION ALL SELECT 'purchase_lines', (SELECT COUNT(*) FROM purchase_lines), (SELECT COUNT(*) FROM l),
       (SELECT COUNT(*) FROM purchase_lines) - (SELECT COUNT(*) FROM l)
"""


def new_orders_from_changes(orders: DataFrame, changes: DataFrame) -> DataFrame:
    """Orders created in the change history: ids absent from ``orders`` whose highest-seq change is an upsert.

    The row is that change's image. One aggregation on ``order_id`` (partial ``max_by`` before the exchange)
    finds the latest change per order; its output is already distributed by ``order_id``, so the anti join
    against ``orders`` shuffles only the table's key column.
    """
    latest = keep_latest(changes.select("order_id", "seq", "op", *ORDER_IMAGE), "order_id", ORDER_IMAGE)
    return (
        latest.filter(F.col("op") == "upsert")
        .join(orders.select("order_id"), on="order_id", how="left_anti")
        .select(*ORDER_COLUMNS)
    )


def order_batch_violations(batch: DataFrame, customers: DataFrame) -> DataFrame:
    """Rule violations of a batch of order rows as ``order_id, rule, column``.

    Rules: the key is present (``not_null``) and held by one row (``unique``), the status fits its limit
    (``length``) and a non-NULL customer reference names a customer (``foreign_key``).
    """
    missing_key = batch.filter(F.col("order_id").isNull()).select(
        F.col("order_id").cast("bigint").alias("row_id"), F.lit("not_null").alias("rule"), F.lit("order_id").alias("column")
    )
    declared = rule_violations("purchases", batch, ORDERS, {"customers": customers}).select("row_id", "rule", "column")
    return missing_key.unionByName(declared).withColumnRenamed("row_id", "order_id")


def append_new_orders_checked(spark: SparkSession, table: str, changes: DataFrame, customers: DataFrame, work: str) -> DataFrame:
    """Append the orders created in ``changes`` to the orders table at ``table``, all or nothing.

    The batch of new rows is computed once and staged under ``work`` so that the checks and the append see the
    same rows. If any rule fails, the violations are written to ``work/violations`` and ``ConstraintViolation``
    is raised carrying them; the table is left as it was. Otherwise only the batch's files are added to the
    table folder (one append job, committed as a whole), so the cost grows with the batch, not the table.
    Running it again finds no new orders and appends nothing. Returns the table read back.
    """
    work = work.rstrip("/")
    orders = read_declared(spark, table, ORDERS.schema)
    staged_path = f"{work}/batch"
    conform(new_orders_from_changes(orders, changes), ORDERS).write.mode("errorifexists").parquet(staged_path)
    batch = spark.read.schema(ORDERS.schema).parquet(staged_path)
    violations = order_batch_violations(batch, customers)
    if violations.limit(1).count() > 0:
        report_path = f"{work}/violations"
        violations.write.mode("errorifexists").parquet(report_path)
        raise ConstraintViolation(
            "new orders break declared rules; nothing was appended", spark.read.parquet(report_path)
        )
    batch.write.mode("append").parquet(table)
    return read_declared(spark, table, ORDERS.schema)


def run_append_new_orders_checked(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Copy ``purchases`` to a new table under ``out`` and append the orders created in ``row_changes`` to it."""
    out = (out or scratch_path(spark, "append_new_orders_checked")).rstrip("/")
    table = table_path(out, ORDERS.stored_as)
    scan_table(spark, root, ORDERS).write.mode("errorifexists").parquet(table)
    return append_new_orders_checked(
        spark, table, read_changes(spark, root), scan_table(spark, root, CUSTOMERS), f"{out}/append_work"
    )


APPEND_NEW_ORDERS_CHECKED_SQL = """
WITH latest AS (SELECT * FROM row_changes QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY seq DESC) = 1)
SELECT order_id, customer_id, order_date, total_amount, status FROM purchases
UNION ALL
SELECT order_id, customer_id, order_date, total_amount, status FROM latest l
WHERE op = 'upsert' AND NOT EXISTS (SELECT 1 FROM purchases p WHERE p.order_id = l.order_id)
"""
