"""Edge cases of the shop's rules on small rows built here."""

from datetime import datetime, timedelta
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from orderflow.functions.expressions import round_half_even_int, uniform
from orderflow.operators.constraints import (
    ConstraintViolation,
    check_foreign_key,
    check_not_null,
    check_type_bounds,
    check_unique,
)
from orderflow.operators.identity import assign_identity
from orderflow.operators.mutations import not_in
from orderflow.operators.replay import table_as_of
from orderflow.operators.sampling import sample_keys, sample_rows
from orderflow.operators.series import generate_series, repeat_rows
from orderflow.plans.history import order_counts_at_markers, resolve_recovery_targets
from orderflow.plans.reports import revenue_by_country
from orderflow.sources.tables import CUSTOMERS, ORDERS

T0 = datetime(2024, 1, 1)
ORDER_SCHEMA = "order_id bigint, customer_id bigint, order_date timestamp_ntz, total_amount decimal(10,2), status string"
CHANGE_SCHEMA = (
    "seq bigint, ts timestamp_ntz, arrived_at timestamp_ntz, op string, order_id bigint, customer_id bigint, "
    "order_date timestamp_ntz, total_amount decimal(10,2), status string"
)


def test_rounding_halves_to_even(spark):
    df = spark.createDataFrame([(2.5,), (2.7,), (3.5,), (0.5,)], "x double")
    assert [r[0] for r in df.select(round_half_even_int(F.col("x"))).collect()] == [2, 3, 4, 0]


def test_not_in_null_rules(spark):
    keys = spark.createDataFrame([(1,), (2,)], "k bigint")

    def sub(vals):
        return spark.createDataFrame([(v,) for v in vals], "k bigint")

    assert sorted(r[0] for r in not_in(keys, "k", sub([1]), "k").collect()) == [2]
    assert not_in(keys, "k", sub([1, None]), "k").count() == 0
    assert sorted(r[0] for r in not_in(keys, "k", sub([]), "k").collect()) == [1, 2]


def test_null_revenue_sorts_first(spark):
    customers = spark.createDataFrame([(1, "A"), (2, "B")], "customer_id bigint, country string")
    orders = spark.createDataFrame(
        [(1, 1, None, None, "pending"), (2, 2, None, Decimal("5.00"), "pending")], ORDER_SCHEMA
    )
    rows = revenue_by_country(customers, orders).collect()
    assert rows[0]["country"] == "A" and rows[0]["revenue"] is None


def test_identity_is_dense_and_partition_independent(spark):
    df = spark.range(1, 2001).select((F.col("id") * 7).alias("k"))
    one = assign_identity(df.coalesce(1), "k", 100, "new")
    many = assign_identity(df.repartition(7), "k", 100, "new")
    a = sorted((r["k"], r["new"]) for r in one.collect())
    b = sorted((r["k"], r["new"]) for r in many.collect())
    assert a == b
    assert [n for _, n in a] == list(range(101, 2101))


def test_sample_exact_distinct_and_partition_independent(spark):
    df = spark.range(0, 5000).withColumnRenamed("id", "k")
    a = {r[0] for r in sample_keys(df.coalesce(1), "k", 123, 9).collect()}
    b = {r[0] for r in sample_keys(df.repartition(5), "k", 123, 9).collect()}
    assert a == b and len(a) == 123
    assert sample_keys(df, "k", 10_000, 9).count() == 5000


def test_large_sample_uses_cutoff_and_stays_exact(spark, monkeypatch):
    import orderflow.operators.sampling as sampling

    monkeypatch.setattr(sampling, "SMALL_SAMPLE_ROWS", 50)
    df = spark.range(0, 3000).withColumnRenamed("id", "k")
    big = {r[0] for r in sample_rows(df, "k", 1234, 3).collect()}
    monkeypatch.setattr(sampling, "SMALL_SAMPLE_ROWS", 10_000)
    small = {r[0] for r in sample_rows(df, "k", 1234, 3).collect()}
    assert big == small and len(big) == 1234


def test_uniform_draw_is_keyed(spark):
    df = spark.range(0, 1000).withColumnRenamed("id", "k")
    a = df.coalesce(1).select("k", uniform(1, "a", "k").alias("u")).collect()
    b = df.repartition(3).select("k", uniform(1, "a", "k").alias("u")).collect()
    assert sorted(map(tuple, a)) == sorted(map(tuple, b))
    assert all(0.0 <= r["u"] < 1.0 for r in a)


def test_series_never_counts_down(spark):
    assert generate_series(spark, 3, 1).count() == 0
    one = spark.createDataFrame([(1,), (None,)], "order_id bigint")
    assert repeat_rows(one, 1, 3).count() == 6
    assert repeat_rows(one, 5, 4).count() == 0


def test_long_series_is_chunked(spark, monkeypatch):
    import orderflow.operators.series as series

    monkeypatch.setattr(series, "CHUNK", 8)
    one = spark.createDataFrame([(1,), (2,)], "order_id bigint")
    out = series.repeat_rows(one, 1, 100)
    assert out.count() == 200 and out.select("i").distinct().count() == 100


def test_constraint_checks(spark):
    # Made-up customers: a NULL name, a repeated email, an over-long name.
    customers = spark.createDataFrame(
        [
            (1, None, "a@x", "Norway", None),
            (2, "B", "dup@x", "Norway", None),
            (3, "C", "dup@x", "Norway", None),
            (4, "D" * 101, "d@x", "Norway", None),
        ],
        CUSTOMERS.schema,
    )
    orders = spark.createDataFrame([(10, 99, None, None, None), (11, None, None, None, None)], ORDERS.schema)
    assert [r["customer_id"] for r in check_not_null(customers, "customer_id", ["name", "email"]).collect()] == [1]
    assert sorted(r["customer_id"] for r in check_unique(customers, "customer_id", "email").collect()) == [2, 3]
    fk = check_foreign_key(orders, "order_id", "customer_id", customers, "customer_id").collect()
    assert [(r["order_id"], r["missing_id"]) for r in fk] == [(10, 99)]
    bounds = check_type_bounds(customers, "customer_id", {"name": 100}).collect()
    assert [(r["customer_id"], r["length"]) for r in bounds] == [(4, 101)]


def _changes(spark, rows):
    return spark.createDataFrame(
        [(s, ts, ts, op, k, 1, None, None, st) for s, ts, op, k, st in rows], CHANGE_SCHEMA
    )


def test_replay_upsert_delete_upsert(spark):
    base = spark.createDataFrame([(9, 1, None, None, "base")], ORDER_SCHEMA)
    t1, t2, t3 = T0 + timedelta(hours=1), T0 + timedelta(hours=2), T0 + timedelta(hours=3)
    ch = _changes(
        spark,
        [(12, t3, "upsert", 5, "c"), (10, t1, "upsert", 5, "a"), (11, t2, "delete", 5, None), (11, t2, "delete", 5, None),
         (13, t1, "delete", 77, None)],
    )

    def state(t):
        return {r["order_id"]: r["status"] for r in table_as_of(base, 0, ch, target=t).collect()}

    assert state(t1) == {9: "base", 5: "a"}
    assert state(t2) == {9: "base"}
    assert state(t3) == {9: "base", 5: "c"}
    assert state(T0) == {9: "base"}


def test_counts_at_markers_match_brute_force(spark):
    base = spark.createDataFrame([(1, 1, None, None, "x"), (2, 1, None, None, "x")], ORDER_SCHEMA)

    def h(n):
        return T0 + timedelta(hours=n)

    ch = _changes(
        spark,
        [(10, h(1), "delete", 1, None), (11, h(2), "upsert", 3, "n"), (12, h(2), "delete", 3, None),
         (13, h(3), "upsert", 1, "back"), (14, h(4), "delete", 9, None)],
    )
    times = [h(0), h(1), h(2), h(3), h(5)]
    markers = spark.createDataFrame(
        [(i, f"phase_{i}", "m", t) for i, t in enumerate(times, start=1)] + [(99, "phase_1", None, None)],
        "id bigint, phase string, marker string, recorded_at timestamp_ntz",
    )
    got = {r["marker_id"]: r["live_orders"] for r in order_counts_at_markers(markers, base, ch, 0, T0).collect()}
    want = {i: table_as_of(base, 0, ch, target=t).count() for i, t in enumerate(times, start=1)}
    assert got == want


def test_recovery_targets_brute_force(spark):

    def h(n):
        return T0 + timedelta(hours=n)

    snaps = spark.createDataFrame(
        [("a", h(0), 0, "on_demand", "completed"), ("b", h(2), 11, "scheduled", "completed"),
         ("c", h(3), None, "scheduled", "failed")],
        "snapshot_id string, taken_at timestamp_ntz, last_seq bigint, method string, state string",
    )
    ch = _changes(spark, [(10, h(1), "upsert", 1, "x"), (11, h(2), "upsert", 1, "y"), (12, h(2), "upsert", 2, "z"),
                          (12, h(2), "upsert", 2, "z"), (13, h(4), "delete", 1, None)])
    markers = spark.createDataFrame(
        [(1, "p", "m", h(1)), (2, "p", "m", h(3)), (3, "p", "m", h(5)), (4, "p", "m", None), (5, "p", "m", h(-1))],
        "id bigint, phase string, marker string, recorded_at timestamp_ntz",
    )
    got = {r["marker_id"]: (r["snapshot_id"], r["changes_to_replay"], r["recoverable"])
           for r in resolve_recovery_targets(markers, snaps, ch).collect()}
    assert got == {1: ("a", 1, True), 2: ("b", 1, True), 3: ("b", 2, True), 4: (None, None, False), 5: (None, None, False)}


def test_identity_with_clustered_keys(spark):
    # A third of the keys sit in a narrow range; numbering must stay dense and ordered.
    wide = spark.range(0, 2000).select((F.col("id") * 1_000_000).alias("k"))
    narrow = spark.range(0, 1000).select((F.lit(5_000_000_000) + F.col("id")).alias("k"))
    df = wide.unionByName(narrow)
    out = sorted((r["k"], r["new"]) for r in assign_identity(df, "k", 0, "new").collect())
    assert [n for _, n in out] == list(range(1, 3001))


def _order_table(spark, root, rows):
    path = f"{root}/purchases.parquet"
    spark.createDataFrame(rows, ORDERS.schema).write.parquet(path)
    return path


def test_checked_append_adds_created_orders_once(spark, tmp_root):
    from orderflow.plans.quality import append_new_orders_checked

    table = _order_table(spark, tmp_root, [(1, 1, T0, Decimal("5.00"), "pending")])
    customers = spark.createDataFrame([(1, "a", "a@x", "NL", T0), (2, "b", "b@x", "DE", T0)], CUSTOMERS.schema)
    t1, t2 = T0 + timedelta(hours=1), T0 + timedelta(hours=2)
    ch = spark.createDataFrame(
        [
            (10, t1, t1, "upsert", 2, 2, t1, Decimal("7.00"), "new"),
            (11, t2, t2, "upsert", 2, 2, t1, Decimal("8.00"), "paid"),
            (11, t2, t2, "upsert", 2, 2, t1, Decimal("8.00"), "paid"),
            (12, t1, t1, "upsert", 3, None, t1, Decimal("1.00"), "new"),
            (13, t1, t1, "upsert", 4, 1, t1, Decimal("1.00"), "new"),
            (14, t2, t2, "delete", 4, None, None, None, None),
            (15, t2, t2, "upsert", 1, 1, T0, Decimal("9.00"), "changed"),
        ],
        CHANGE_SCHEMA,
    )
    out = append_new_orders_checked(spark, table, ch, customers, f"{tmp_root}/work1")
    rows = {r["order_id"]: (r["total_amount"], r["status"]) for r in out.collect()}
    assert rows == {1: (Decimal("5.00"), "pending"), 2: (Decimal("8.00"), "paid"), 3: (Decimal("1.00"), "new")}
    again = append_new_orders_checked(spark, table, ch, customers, f"{tmp_root}/work2")
    assert again.count() == 3


def test_checked_append_fails_whole_and_reports_rules(spark, tmp_root):
    from orderflow.plans.quality import append_new_orders_checked

    table = _order_table(spark, tmp_root, [(1, 1, T0, Decimal("5.00"), "pending")])
    customers = spark.createDataFrame([(1, "a", "a@x", "NL", T0)], CUSTOMERS.schema)
    ch = spark.createDataFrame(
        [
            (10, T0, T0, "upsert", 2, 1, T0, Decimal("7.00"), "fine"),
            (11, T0, T0, "upsert", 3, 99, T0, Decimal("7.00"), "fine"),
            (12, T0, T0, "upsert", 4, 1, T0, Decimal("7.00"), "x" * 21),
            (13, T0, T0, "upsert", None, 1, T0, Decimal("7.00"), "fine"),
        ],
        CHANGE_SCHEMA,
    )
    with pytest.raises(ConstraintViolation) as err:
        append_new_orders_checked(spark, table, ch, customers, f"{tmp_root}/work")
    found = {(r["order_id"], r["rule"], r["column"]) for r in err.value.violations.collect()}
    assert found == {(3, "foreign_key", "customer_id"), (4, "length", "status"), (None, "not_null", "order_id")}
    assert [r["order_id"] for r in spark.read.parquet(table).collect()] == [1]


@pytest.mark.parametrize("direction", ["previous", "next"])
def test_neighbor_matches_window_across_chunks(spark, direction):
    from pyspark.sql import Window

    from orderflow.operators.neighbors import with_neighbor

    rows = [(1, s, f"hot-{s}") for s in range(0, 300, 3)]
    rows += [(2, 7, "a"), (2, None, "base"), (3, 5, None), (3, 6, "b"), (None, 4, "nk"), (None, None, "nk-base")]
    df = spark.createDataFrame(rows, "k bigint, seq bigint, v string")
    got = with_neighbor(df, "k", "seq", ["v", "seq"], direction, "n_", chunk_size=8)
    w = Window.partitionBy("k").orderBy(F.col("seq").asc_nulls_first())
    shift = F.lag if direction == "previous" else F.lead
    want = df.select("*", shift("v").over(w).alias("n_v"), shift("seq").over(w).alias("n_seq"))
    assert sorted(map(tuple, got.collect()), key=str) == sorted(map(tuple, want.collect()), key=str)


def test_liveness_flips_match_unchunked_walk(spark):
    import random

    from pyspark.sql import Window

    from orderflow.plans.history import liveness_flips

    rnd = random.Random(7)
    rows = []
    for seq in range(1, 400):
        key = 1 if seq % 3 else rnd.choice([2, 3, 4])
        ts = T0 + timedelta(minutes=rnd.randrange(0, 600))
        rows.append((key, seq, ts, rnd.choice(["upsert", "upsert", "delete"])))
    rows.append((5, 9, T0, "delete"))
    events = spark.createDataFrame(rows, "order_id bigint, seq bigint, ts timestamp_ntz, op string")
    running = Window.partitionBy("order_id").orderBy("ts", "seq").rowsBetween(Window.unboundedPreceding, 0)
    ordered = Window.partitionBy("order_id").orderBy("ts", "seq")
    walk = events.withColumn("_alive", F.max_by("op", "seq").over(running) == "upsert")
    walk = walk.withColumn("_was", F.coalesce(F.lag("_alive").over(ordered), F.lit(False)))
    want = walk.filter(F.col("_alive") != F.col("_was")).select(
        "ts", F.when(F.col("_alive"), F.lit(1)).otherwise(F.lit(-1)).alias("w")
    )
    got = liveness_flips(events, timedelta(minutes=7))
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))
