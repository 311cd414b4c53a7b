"""Recovery drills, repairs and merges: laws on the shop's tables and small built cases."""

import zlib
from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from orderflow.plans import history, layout, loads, recovery
from orderflow.plans.customers import run_merge_duplicate_customers
from orderflow.sources.tables import CHANGES_SCHEMA, CUSTOMERS, ORDERS, scan_table, write_table
from tests.helpers import canonical

DAY = datetime(2024, 2, 3)


def _order(key, status="new"):
    return (key, 1, DAY, Decimal("1.00"), status)


def test_recovered_orders_have_the_expected_checksum(spark, sf, duck):
    row = recovery.run_recover_orders_to_marker_checked(spark, sf).first()
    assert row["ok"] and row["expected_rows"] > 0
    total = 0
    for order in duck.sql(history.orders_as_of_sql(f"TIMESTAMP '{row['target_time']}'")).fetchall():
        values = [v.strftime("%Y-%m-%d %H:%M:%S.%f") if isinstance(v, datetime) else v for v in order]
        total += zlib.crc32("|".join("\\N" if v is None else str(v) for v in values).encode())
    assert total == row["recovered_checksum"]


def test_recovery_needs_a_usable_marker(spark, sf):
    with pytest.raises(ValueError, match="does not exist"):
        recovery.run_recover_orders_to_marker_checked(spark, sf, marker_id=-1)


def test_all_tables_survive_their_loss(spark, sf):
    rows = {r["table_name"]: r for r in recovery.run_backup_load_restore_drill(spark, sf).collect()}
    assert all(r["differing_rows"] == 0 and r["rows_recovered"] == r["rows_before_loss"] for r in rows.values())
    gained = {name: r["rows_before_loss"] - r["rows_at_backup"] for name, r in rows.items()}
    assert gained.pop("shoppers") <= 500
    assert gained == {"products": 2000, "purchases": 10000, "purchase_lines": 1000, "markers": 7, "payloads": 200}


def test_differences_between_tables_are_counted(spark):
    table = lambda *rows: spark.createDataFrame(rows, "k int, v string")
    before, after = table((1, "a"), (2, None), (3, "c")), table((1, "b"), (2, None), (4, None))
    changes = {(r["op"], r["k"], r["v"]) for r in recovery.row_differences(before, after, "k").collect()}
    assert changes == {("upsert", 1, "b"), ("delete", 3, None), ("upsert", 4, None)}
    assert tuple(recovery.compare_tables(before, after).first()) == (3, 3, 4)


def test_only_deletes_of_the_window_are_undone(spark):
    orders = spark.createDataFrame([_order(k) for k in (1, 2, 3, 4)], ORDERS.schema)

    def change(seq, day, op, key, status=None):
        image = _order(key, status)[1:] if op == "upsert" else (None,) * 4
        return (seq, datetime(2024, 2, day), datetime(2024, 2, day), op, key, *image)

    changes = spark.createDataFrame(
        [
            change(11, 2, "delete", 1), change(19, 20, "delete", 1),  # removed in the window, then deleted again
            change(12, 9, "delete", 2),  # outside
            change(13, 3, "delete", 3), change(14, 4, "upsert", 3, "again"),  # created again
            change(15, 1, "upsert", 5, None), change(16, 7, "delete", 5), change(16, 7, "delete", 5),  # created, removed, delivered twice
            change(17, 3, "delete", 6),  # never existed
        ],
        CHANGES_SCHEMA,
    )
    out = recovery.restore_deleted_orders(orders, changes, 10, recovery.DELETED_SINCE, recovery.DELETED_UNTIL)
    found = {r["order_id"]: (r["status"], r["restored"]) for r in out.collect()}
    assert found == {1: ("new", True), 3: ("again", False), 4: ("new", False), 5: (None, True)}


def test_customers_merge_by_email(spark, tmp_root):
    # Customers made up for this test.
    emails = ["b@x.no", " B@X.no ", "ÅSE@x.no", "åse@x.no", None, None, "", "  ", "b@x.no\t"]
    people = [(i, f"P{i}", e, None, DAY) for i, e in enumerate(emails, 1)]
    write_table(spark.createDataFrame(people, CUSTOMERS.schema), tmp_root, CUSTOMERS)
    orders = [(i, c, DAY, None, None) for i, c in enumerate([1, 2, 2, 4, None, 99], 1)]
    write_table(spark.createDataFrame(orders, ORDERS.schema), tmp_root, ORDERS)
    out = run_merge_duplicate_customers(spark, tmp_root, f"{tmp_root}/next")
    found = {r["customer_id"]: (r["email"], r["merged"], r["orders"]) for r in out.collect()}
    assert found == {1: ("b@x.no", 1, 3), 3: ("ÅSE@x.no", 1, 1)} | {i: (emails[i - 1], 0, 0) for i in range(5, 10)}
    moved = scan_table(spark, f"{tmp_root}/next", ORDERS)
    assert [r["customer_id"] for r in moved.orderBy("order_id").collect()] == [1, 1, 1, 3, None, 99]


def test_optimized_tables_keep_their_rows(spark, sf, tmp_root, duck):
    statistics = {(r["table_name"], r["column_name"]): r for r in layout.run_optimize_shop_tables(spark, sf, tmp_root).collect()}
    assert len(statistics) == 20
    for spec, group, _ in layout.LAYOUTS:
        back = layout.read_clustered(spark, f"{tmp_root}/{spec.stored_as}", spec, group)
        assert canonical(map(tuple, back.collect())) == canonical(duck.sql(f"FROM {spec.stored_as}").fetchall())
    for (table, column), row in statistics.items():
        rows, known, exact = duck.sql(f"SELECT count(*), count({column}), count(DISTINCT {column}) FROM {table}").fetchall()[0]
        assert (row["row_count"], row["null_count"]) == (rows, rows - known)
        assert abs(row["distinct_count"] - exact) <= 0.1 * exact


def test_load_reports_cover_the_new_orders(spark, sf):
    reports = loads.run_order_load_reports(spark, sf)
    before = history.revenue_by_country(scan_table(spark, sf, CUSTOMERS), scan_table(spark, sf, ORDERS))
    rows = {r["report"]: r["n"] for r in reports.groupBy("report").agg(F.sum("row_count").alias("n")).collect()}
    assert set(rows) == {"revenue_by_country", "sales_by_category", "hourly_revenue"}
    assert rows["revenue_by_country"] >= before.agg(F.sum("total_orders")).first()[0] + 5000
    latest = reports.filter("report = 'hourly_revenue'").agg(F.max("row_count"), F.count("*")).first()
    assert latest[0] >= 5000 and latest[1] == 100
