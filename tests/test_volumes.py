"""Volumes of the change log and the change archive, and recovered orders, against plain calculations."""

import glob
import os
from collections import Counter, defaultdict
from datetime import datetime


from orderflow.plans import history, monitoring
from orderflow.sources.tables import read_changes
from orderflow.streaming import jobs
from tests.helpers import canonical


def test_archive_size_by_day(spark, sf, tmp_root):
    found = {r["change_date"]: tuple(r)[1:] for r in jobs.run_archive_size_by_day(spark, sf, tmp_root).collect()}
    rows = Counter(r["ts"].date() for r in read_changes(spark, sf).select("ts").collect())
    sizes = defaultdict(list)
    for path in glob.glob(f"{tmp_root}/data/change_date=*/*.parquet"):
        sizes[datetime.strptime(path.split("change_date=")[1][:10], "%Y-%m-%d").date()].append(os.path.getsize(path))
    assert found == {day: (sum(sizes[day]), len(sizes[day]), number) for day, number in rows.items()}


def test_change_log_volume(spark):
    # Made-up changes: one delivered twice, one in the next hour.
    schema = "seq bigint, ts timestamp_ntz, arrived_at timestamp_ntz, op string, order_id bigint, customer_id bigint, order_date timestamp_ntz, total_amount decimal(10,2), status string"
    at = [datetime(2024, 1, 1, 5, 10), datetime(2024, 1, 1, 5, 50), datetime(2024, 1, 1, 6, 0)]
    row = lambda seq, ts, status: (seq, ts, ts, "upsert", seq, None, None, None, status)
    changes = spark.createDataFrame([row(1, at[0], "a"), row(1, at[0], "a"), row(2, at[1], "a" * 101), row(3, at[2], "a")], schema)
    found = [r.asDict() for r in monitoring.change_log_volume(changes).collect()]
    numbers = [r["changes"] for r in found]
    sizes = [next(v for k, v in r.items() if "bytes" in k and "per" not in k) for r in found]
    assert numbers == [2, 1] and sizes[0] == 2 * sizes[1] + 100


def test_orders_recovered_to_a_marker_are_those_of_its_time(spark, sf):
    orders, changes, _, base_seq, base_time = history.base_tables(spark, sf)
    markers = spark.read.parquet(f"{sf}/markers.parquet")
    marker, target = history.recovery_target(markers, None, base_time)
    live = {r["order_id"]: tuple(r) for r in orders.collect()}
    for r in sorted(changes.filter(f"seq > {base_seq}").collect(), key=lambda r: r["seq"]):
        if r["ts"] <= target:
            live.pop(r["order_id"], None)
            if r["op"] == "upsert":
                live[r["order_id"]] = (r["order_id"], r["customer_id"], r["order_date"], r["total_amount"], r["status"])
    found = history.recover_orders_to_marker(spark, sf).select("order_id", "customer_id", "order_date", "total_amount", "status")
    assert canonical([tuple(r) for r in found.collect()]) == canonical(live.values())
