"""Generated stand-in rows for the shop tables, reproducible by seed and distributed over ``spark.range``.

Generators never use ``rand``: every random value is a keyed draw on the row's index and a per-column tag, so a
re-run, a retried task or a different partitioning produces the same rows.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderflow.functions.expressions import (
    CATEGORIES,
    COUNTRIES,
    STATUSES,
    cycle,
    pick,
    round_half_even_int,
    to_cents,
    ts_literal,
    uniform,
)
from orderflow.operators.identity import high_water
from orderflow.operators.sampling import sample_keys
from orderflow.operators.series import generate_series, repeat_rows
from orderflow.sources.tables import CUSTOMERS, ORDERS, PAYLOADS, PRODUCTS, scan_table

DEFAULT_SEED = 20240101
DEFAULT_NOW = datetime(2024, 4, 1, 0, 0, 0)

# Name and email patterns of generated customers, by job style: (name prefix, email prefix, email domain).
CUSTOMER_STYLES = {
    "load": ("Customer ", "customer", "@loadtest.no"),
    "wal": ("WAL-User-", "wal-user-", "@demo.no"),
}


def generate_customers(shoppers: DataFrame, lo: int, hi: int, style: str = "load") -> DataFrame:
    """Customers for indexes ``lo..hi``: ``i, name, email, country`` (country cycled by ``i % 5``).

    In the ``load`` style an index whose email already belongs to a shopper (compared exactly) is skipped; in the
    ``wal`` style it is kept, since that job renames the existing customer. The existing emails are found by a
    semi join of the shoppers against the generated emails, whose number is known in advance (``hi - lo + 1``),
    so the big table is never shuffled for it.
    """
    spark = shoppers.sparkSession
    name_prefix, email_prefix, domain = CUSTOMER_STYLES[style]
    i = F.col("i")
    rows = generate_series(spark, lo, hi).select(
        i,
        F.concat(F.lit(name_prefix), i.cast("string")).alias("name"),
        F.concat(F.lit(email_prefix), i.cast("string"), F.lit(domain)).alias("email"),
        cycle(COUNTRIES, i).alias("country"),
    )
    if style != "load":
        return rows
    taken = shoppers.select("email").join(rows.select("email"), on="email", how="left_semi")
    return rows.join(taken.distinct(), on="email", how="left_anti").select("i", "name", "email", "country")


def run_generate_customers(spark: SparkSession, root: str, lo: int = 1000, hi: int = 1999, style: str = "load") -> DataFrame:
    return generate_customers(scan_table(spark, root, CUSTOMERS), lo, hi, style)


GENERATE_CUSTOMERS_SQL = """
SELECT i, 'Customer ' || i AS name, 'customer' || i || '@loadtest.no' AS email,
       ['Norway', 'Sweden', 'Denmark', 'Finland', 'Iceland'][1 + i % 5] AS country
FROM range(1000, 2000) t(i)
WHERE NOT EXISTS (SELECT 1 FROM shoppers s WHERE s.email = 'customer' || i || '@loadtest.no')
"""


def generate_products(
    products: DataFrame,
    lo: int = 1000,
    hi: int = 1499,
    seed: int = DEFAULT_SEED,
    pmin: float = 50.0,
    pspan: float = 5000.0,
    smax: int = 500,
    name_prefix: str = "Product ",
) -> DataFrame:
    """Products for indexes ``lo..hi`` with keys continuing above the largest ``product_id``."""
    spark = products.sparkSession
    base = high_water(products, "product_id")
    i = F.col("i")
    return generate_series(spark, lo, hi).select(
        i,
        (F.lit(base + 1 - lo) + i).cast("bigint").alias("product_id"),
        F.concat(F.lit(name_prefix), i.cast("string")).alias("product_name"),
        cycle(CATEGORIES, i).alias("category"),
        to_cents(F.lit(float(pmin)) + uniform(seed, "price", i) * F.lit(float(pspan))).alias("price"),
        round_half_even_int(uniform(seed, "stock", i) * F.lit(float(smax))).alias("stock_quantity"),
    )


def run_generate_products(spark: SparkSession, root: str) -> DataFrame:
    return generate_products(scan_table(spark, root, PRODUCTS))


def pick_one(df: DataFrame, key: str, seed: int, tag: str):
    """One key drawn uniformly from ``df`` (``None`` if empty): a single-row sample, collected."""
    row = sample_keys(df, key, 1, seed, tag).first()
    return None if row is None else row[0]


def generate_orders(
    shoppers: DataFrame,
    n: int = 5000,
    seed: int = DEFAULT_SEED,
    now: datetime = DEFAULT_NOW,
    amin: float = 100.0,
    aspan: float = 20000.0,
    high_water_mark: int = 0,
) -> DataFrame:
    """``n`` orders for one customer drawn once from ``shoppers``, keys above ``high_water_mark``."""
    spark = shoppers.sparkSession
    customer = pick_one(shoppers.filter(F.col("customer_id").isNotNull()), "customer_id", seed, "order-customer")
    i = F.col("i")
    return generate_series(spark, 1, n).select(
        (F.lit(int(high_water_mark)) + i).cast("bigint").alias("order_id"),
        F.lit(customer).cast("bigint").alias("customer_id"),
        ts_literal(now).alias("order_date"),
        to_cents(F.lit(float(amin)) + uniform(seed, "amount", i) * F.lit(float(aspan))).alias("total_amount"),
        pick(STATUSES, F.floor(uniform(seed, "status", i) * F.lit(len(STATUSES)))).alias("status"),
    )


def run_generate_orders(spark: SparkSession, root: str) -> DataFrame:
    return generate_orders(scan_table(spark, root, CUSTOMERS))


def generate_payloads(payloads: DataFrame, n: int = 200, times: int = 500, now: datetime = DEFAULT_NOW) -> DataFrame:
    """``n`` wide rows: the token ``WAL-demo-payload-<i>-`` repeated ``times`` times, ids above the largest id."""
    spark = payloads.sparkSession
    base = high_water(payloads, "id")
    i = F.col("i")
    token = F.concat(F.lit("WAL-demo-payload-"), i.cast("string"), F.lit("-"))
    return generate_series(spark, 1, n).select(
        (F.lit(base) + i).cast("bigint").alias("id"),
        F.repeat(token, times).alias("payload"),
        ts_literal(now).alias("created_at"),
    )


def run_generate_payloads(spark: SparkSession, root: str) -> DataFrame:
    return generate_payloads(scan_table(spark, root, PAYLOADS))


GENERATE_PAYLOADS_SQL = f"""
SELECT CAST((SELECT COALESCE(MAX(id), 0) FROM payloads) + i AS BIGINT) AS id,
       repeat('WAL-demo-payload-' || i || '-', 500) AS payload,
       TIMESTAMP '{DEFAULT_NOW.isoformat(sep=" ")}' AS created_at
FROM range(1, 201) t(i)
"""


def run_generate_series(spark: SparkSession, root: str, lo: int = 1, hi: int = 3) -> DataFrame:
    """Every order paired with each integer ``lo..hi``."""
    return repeat_rows(scan_table(spark, root, ORDERS).select("order_id"), lo, hi)


GENERATE_SERIES_SQL = "SELECT order_id, CAST(i AS BIGINT) AS i FROM purchases, range(1, 4) t(i)"


def keyed_uniform_draw(df: DataFrame, key: str, seed: int, tag: str) -> DataFrame:
    return df.select(key, uniform(seed, tag, key).alias("u"))


def run_keyed_uniform_draw(spark: SparkSession, root: str, seed: int = DEFAULT_SEED, tag: str = "draw") -> DataFrame:
    return keyed_uniform_draw(scan_table(spark, root, ORDERS), "order_id", seed, tag)


def round_to_integer_draws(df: DataFrame, key: str, seed: int, scale: float = 20, offset: float = 1) -> DataFrame:
    """Integer quantities ``round(u * scale + offset)``, halves to even, from the ``quantity`` draw."""
    u = uniform(seed, "quantity", key)
    return df.select(key, round_half_even_int(u * F.lit(float(scale)) + F.lit(float(offset))).alias("quantity"))


def run_round_to_integer_draws(spark: SparkSession, root: str, seed: int = DEFAULT_SEED) -> DataFrame:
    return round_to_integer_draws(scan_table(spark, root, ORDERS), "order_id", seed)


def run_sample_orders(spark: SparkSession, root: str, n: int = 500, seed: int = DEFAULT_SEED) -> DataFrame:
    """Exactly ``min(n, rows)`` distinct orders, uniformly without replacement."""
    return sample_keys(scan_table(spark, root, ORDERS), "order_id", n, seed, "sample-orders")
