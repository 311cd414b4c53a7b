"""Laws of the random, approximate and multi-step jobs, checked against brute force over the sf0.01 tables."""

import math

from pyspark.sql import functions as F

from orderflow.operators.identity import high_water
from orderflow.plans import generators, loads, monitoring
from orderflow.plans.layout import profile
from orderflow.sources.tables import CUSTOMERS, ORDER_ITEMS, ORDERS, PRODUCTS, read_changes, scan_table


def test_sample_orders_laws(spark, sf):
    orders = scan_table(spark, sf, ORDERS)
    sample = generators.run_sample_orders(spark, sf, n=300, seed=5)
    ids = [r[0] for r in sample.collect()]
    assert len(ids) == len(set(ids)) == 300
    assert sample.join(orders, "order_id", "left_anti").count() == 0
    assert generators.run_sample_orders(spark, sf, n=10**7, seed=5).count() == orders.count()


def test_sample_inclusion_rate_is_uniform(spark):
    df = spark.range(0, 200).withColumnRenamed("id", "k")
    from orderflow.operators.sampling import sample_keys

    hits = {}
    for seed in range(200):
        for r in sample_keys(df, "k", 20, seed).collect():
            hits[r[0]] = hits.get(r[0], 0) + 1
    rates = [hits.get(k, 0) / 200 for k in range(200)]
    assert abs(sum(rates) / len(rates) - 0.1) < 1e-9
    assert max(rates) < 0.25


def test_generators(spark, sf):
    products = scan_table(spark, sf, PRODUCTS)
    top = high_water(products, "product_id")
    gen = generators.generate_products(products, 1000, 1499, 7)
    assert gen.agg(F.min("product_id"), F.max("product_id")).first() == (top + 1, top + 500)
    p = gen.agg(F.min("price"), F.max("price"), F.min("stock_quantity"), F.max("stock_quantity")).first()
    assert float(p[0]) >= 50 and float(p[1]) <= 5050 and p[2] >= 0 and p[3] <= 500
    orders = generators.run_generate_orders(spark, sf)
    assert orders.count() == 5000 and orders.select("customer_id").distinct().count() == 1
    customer = orders.first()["customer_id"]
    assert scan_table(spark, sf, CUSTOMERS).filter(F.col("customer_id") == customer).count() >= 1
    quantities = generators.run_round_to_integer_draws(spark, sf).agg(F.min("quantity"), F.max("quantity")).first()
    assert quantities == (1, 21)
    u = generators.run_keyed_uniform_draw(spark, sf)
    share = u.filter((F.col("u") >= 0.25) & (F.col("u") < 0.5)).count() / u.count()
    assert abs(share - 0.25) < 0.03


def test_distinct_customers_estimate(spark, sf):
    changes = read_changes(spark, sf)
    est = {r["commit_day"]: (r["changes"], r["customers"]) for r in monitoring.distinct_customers_per_day(changes).collect()}
    exact = (
        changes.dropDuplicates(["seq"])
        .filter((F.col("op") == "upsert") & F.col("customer_id").isNotNull())
        .groupBy(F.to_date("ts").alias("d"))
        .agg(F.count(F.lit(1)).alias("n"), F.countDistinct("customer_id").alias("c"))
        .collect()
    )
    for r in exact:
        n, c = est[r["d"]]
        assert n == r["n"]
        assert c == r["c"] if r["c"] < 50 else abs(c - r["c"]) <= 0.1 * r["c"]


def test_lag_quantiles_within_rank_error(spark, sf):
    changes = read_changes(spark, sf)
    got = {r["commit_day"]: r for r in monitoring.arrival_lag_quantiles(changes).collect()}
    lags = (
        changes.groupBy("seq").agg(F.min("ts").alias("ts"), F.min("arrived_at").alias("a"))
        .select(F.to_date("ts").alias("d"), ((F.unix_micros(F.col("a").cast("timestamp")) - F.unix_micros(F.col("ts").cast("timestamp"))) / 1e6).alias("lag"))
        .groupBy("d").agg(F.sort_array(F.collect_list("lag")).alias("l"))
        .collect()
    )
    for r in lags:
        values, n = r["l"], len(r["l"])
        row = got[r["d"]]
        assert row["changes"] == n and row["max_lag"] == values[-1]
        for q, name in ((0.5, "p50"), (0.95, "p95"), (0.99, "p99")):
            exact_rank = max(1, math.ceil(q * n))
            ranks = [i + 1 for i, v in enumerate(values) if v == row[name]]
            assert ranks and min(abs(k - exact_rank) for k in ranks) <= math.ceil(0.01 * n)


def test_profile_approx_within_ten_percent(spark, sf):
    items = scan_table(spark, sf, ORDER_ITEMS)
    approx = {r["column_name"]: r for r in profile(items, approximate=True).collect()}
    exact = {r["column_name"]: r for r in profile(items).collect()}
    for name, r in exact.items():
        a = approx[name]
        assert (a["row_count"], a["null_count"], a["min_value"], a["max_value"]) == (
            r["row_count"], r["null_count"], r["min_value"], r["max_value"])
        assert abs(a["distinct_count"] - r["distinct_count"]) <= 0.1 * r["distinct_count"]


def test_order_load_counts(spark, sf):
    customers = scan_table(spark, sf, CUSTOMERS)
    emails = {f"customer{i}@loadtest.no" for i in range(1000, 2000)}
    present = customers.filter(F.col("email").isin(list(emails))).select("email").distinct().count()
    counts = {r["table_name"]: r["row_count"] for r in loads.run_order_load(spark, sf).collect()}
    lines = scan_table(spark, sf, ORDER_ITEMS)
    has_null = lines.filter(F.col("order_id").isNull()).count() > 0
    assert counts["Customers"] == customers.count() + 1000 - present
    assert counts["Products"] == scan_table(spark, sf, PRODUCTS).count() + 500
    assert counts["Orders"] == scan_table(spark, sf, ORDERS).count() + 5000
    assert has_null and counts["Order Items"] == lines.count()


def test_repeated_write_heavy_runs(spark, sf):
    out = {(r["run"], r["table_name"]): r["row_count"] for r in loads.repeat_write_heavy_runs(spark, sf, k=2).collect()}
    customers = scan_table(spark, sf, CUSTOMERS)
    present = customers.filter(F.col("email").rlike("^wal-user-[0-9]+@demo[.]no$")).select("email").distinct().count()
    assert out[(1, "Customers")] == customers.count() + 500 - present
    assert out[(2, "Customers")] == out[(1, "Customers")]
    assert out[(2, "Products")] - out[(1, "Products")] == 2000
    assert out[(2, "Orders")] - out[(1, "Orders")] == 10000
    assert out[(2, "WAL Demo Blobs")] - out[(1, "WAL Demo Blobs")] == 200
    assert out[(2, "Markers")] - out[(1, "Markers")] == 7
    assert out[(2, "Order Items")] - out[(1, "Order Items")] == 1000
