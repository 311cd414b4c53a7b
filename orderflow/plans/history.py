"""Change history of the orders table: point-in-time state, versions, recovery planning and retention.

The orders table is exported at a base snapshot (``purchases``, snapshot ``20240101T000000``) and every later
change is recorded in ``row_changes``. Replaying the changes onto the base gives the table at any time; see
``orderflow.operators.replay`` for the one-aggregation replay. Jobs that must leave a table behind write it under
the given output folder (a new folder under the session's checkpoint root by default) and return it read back.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderflow.functions.expressions import ts_literal
from orderflow.operators.asof import micros, running_sum, totals_at_or_before
from orderflow.operators.neighbors import with_neighbor
from orderflow.operators.replay import (
    BASE_SNAPSHOT_ID,
    ORDER_COLUMNS,
    ORDER_IMAGE,
    considered_changes,
    distinct_changes,
    snapshot_info,
    table_as_of,
    versions,
)
from orderflow.plans.reports import revenue_by_country
from orderflow.session import scratch_path, stored
from orderflow.sources.rollups import ChangeRollups
from orderflow.sources.tables import ORDERS, CUSTOMERS, path_exists, read_changes, read_snapshots, scan_table

# Defaults of the runnable jobs: a target inside the recorded history and the end of that history.
DEFAULT_TARGET = datetime(2024, 2, 15, 12, 0, 0)
HISTORY_END = datetime(2024, 4, 1, 0, 0, 0)
DEFAULT_DELAYED_NOW = datetime(2024, 3, 15, 12, 0, 0)


def base_tables(spark: SparkSession, root: str):
    """Orders at the base snapshot, the changes, the snapshots, and the base's last ``seq`` and time."""
    orders = scan_table(spark, root, ORDERS)
    changes = read_changes(spark, root)
    snapshots = read_snapshots(spark, root)
    base_seq, base_time = snapshot_info(snapshots, BASE_SNAPSHOT_ID)
    return orders, changes, snapshots, int(base_seq), base_time


def _write_and_read(df: DataFrame, path: str) -> DataFrame:
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


def orders_as_of_sql(target: str | None) -> str:
    """DuckDB text for the orders at ``target``, an SQL expression, or after all changes."""
    cut = f" AND ts <= {target}" if target else ""
    return f"""
WITH base AS (SELECT last_seq FROM snapshots WHERE snapshot_id = '{BASE_SNAPSHOT_ID}'),
ch AS (SELECT DISTINCT * FROM row_changes WHERE seq > (SELECT last_seq FROM base){cut}),
latest AS (SELECT * FROM ch QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY seq DESC) = 1)
SELECT order_id, customer_id, order_date, total_amount, status FROM latest WHERE op = 'upsert'
UNION ALL
SELECT p.order_id, p.customer_id, p.order_date, p.total_amount, p.status FROM purchases p
WHERE NOT EXISTS (SELECT 1 FROM latest l WHERE l.order_id = p.order_id)
"""


def current_orders_sql() -> str:
    """DuckDB text for the orders after all changes."""
    return orders_as_of_sql(None)


def _replay_sql(target: datetime) -> str:
    return orders_as_of_sql(f"TIMESTAMP '{target}'")


def run_table_as_of(spark: SparkSession, root: str, target: datetime = DEFAULT_TARGET) -> DataFrame:
    """The orders table as it stood at ``target`` (inclusive)."""
    orders, changes, _, base_seq, _ = base_tables(spark, root)
    return table_as_of(orders, base_seq, changes, "order_id", ORDER_IMAGE, target)


TABLE_AS_OF_SQL = _replay_sql(DEFAULT_TARGET)


def run_orders_from_rollups(spark: SparkSession, root: str, target: datetime = DEFAULT_TARGET, out: str | None = None) -> DataFrame:
    """The orders table as it stood at ``target``, read from changes that are rolled up under ``out`` by days and longer ranges.

    The first run rolls up all whole days of the history. Later runs with the same ``out`` add new days only.
    """
    orders, changes, _, base_seq, base_time = base_tables(spark, root)
    rollups = ChangeRollups(spark, out or scratch_path(spark, "order_rollups"), base_seq, base_time, "order_id", ORDER_IMAGE)
    last = changes.agg(F.max("ts")).first()[0]
    if last is not None:
        rollups.add(changes, (last - base_time).days)
    return rollups.as_of(orders, changes, target)


def run_current_orders(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The latest orders table (base plus every change), written as a compacted table and read back."""
    orders, changes, _, base_seq, _ = base_tables(spark, root)
    current = table_as_of(orders, base_seq, changes, "order_id", ORDER_IMAGE, None)
    return _write_and_read(current, out or scratch_path(spark, "current_orders"))


CURRENT_ORDERS_SQL = current_orders_sql()


def run_delayed_order_copy(
    spark: SparkSession, root: str, now: datetime = DEFAULT_DELAYED_NOW, delay: timedelta = timedelta(hours=1)
) -> DataFrame:
    """A delayed copy: the orders table as it stood at ``now - delay``."""
    orders, changes, _, base_seq, _ = base_tables(spark, root)
    return table_as_of(orders, base_seq, changes, "order_id", ORDER_IMAGE, now - delay)


DELAYED_ORDER_COPY_SQL = _replay_sql(DEFAULT_DELAYED_NOW - timedelta(hours=1))


def run_revenue_by_country_as_of(spark: SparkSession, root: str, target: datetime = DEFAULT_TARGET) -> DataFrame:
    """Revenue per country on the orders table as it stood at ``target``."""
    customers = scan_table(spark, root, CUSTOMERS)
    return revenue_by_country(customers, run_table_as_of(spark, root, target))


REVENUE_BY_COUNTRY_AS_OF_SQL = f"""
WITH state AS ({_replay_sql(DEFAULT_TARGET)})
SELECT s.country, CAST(COUNT(*) AS BIGINT) AS total_orders, CAST(SUM(o.total_amount) AS DECIMAL(20,2)) AS revenue
FROM state o JOIN shoppers s ON o.customer_id = s.customer_id
GROUP BY s.country
ORDER BY revenue DESC NULLS FIRST, country ASC NULLS LAST
"""


def _marker_target(markers: DataFrame, marker_id: int | None):
    if marker_id is None:
        row = (
            markers.filter(F.col("recorded_at").isNotNull())
            .orderBy(F.col("recorded_at").desc(), F.col("id").desc())
            .select("id", "recorded_at")
            .first()
        )
    else:
        row = markers.filter(F.col("id") == F.lit(int(marker_id))).select("id", "recorded_at").first()
    if row is None:
        raise ValueError(f"marker {marker_id} does not exist")
    return row["id"], row["recorded_at"]


def recovery_target(markers: DataFrame, marker_id: int | None, base_time: datetime) -> tuple[int, datetime]:
    """A marker (by default the latest) and its time; fails if it is absent, has no time or precedes the base snapshot."""
    mid, target = _marker_target(markers, marker_id)
    if target is None:
        raise ValueError(f"marker {mid} has no recorded time; it is not a recovery target")
    if target < base_time:
        raise ValueError(f"marker {mid} at {target} precedes the base snapshot taken at {base_time}")
    return mid, target


def recover_orders_to_marker(
    spark: SparkSession, root: str, marker_id: int | None = None, out: str | None = None
) -> DataFrame:
    """Point-in-time recovery drill: rebuild the orders table at a marker's time into a new location.

    Fails when the marker is absent, has no time, or precedes the base snapshot. ``marker_id`` defaults to the
    latest recorded marker. The recovered table is written to ``out`` (which must not exist) and read back.
    """
    from orderflow.sources.tables import MARKERS

    orders, changes, _, base_seq, base_time = base_tables(spark, root)
    _, target = recovery_target(scan_table(spark, root, MARKERS), marker_id, base_time)
    dest = out or scratch_path(spark, "recovered_orders")
    if path_exists(spark, dest):
        raise FileExistsError(f"recovery destination {dest} exists; recovery never writes in place")
    state = table_as_of(orders, base_seq, changes, "order_id", ORDER_IMAGE, target)
    return _write_and_read(state, dest)


def order_versions(
    orders: DataFrame, changes: DataFrame, base_seq: int, base_time: datetime
) -> DataFrame:
    return versions(orders, base_seq, base_time, changes, "order_id", ORDER_IMAGE)


def run_order_versions(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Every version of every order with its validity interval, written as a version table and read back."""
    orders, changes, _, base_seq, base_time = base_tables(spark, root)
    table = order_versions(orders, changes, base_seq, base_time)
    return _write_and_read(table, out or scratch_path(spark, "order_versions"))


ORDER_VERSIONS_SQL = f"""
WITH b AS (SELECT last_seq, taken_at FROM snapshots WHERE snapshot_id = '{BASE_SNAPSHOT_ID}'),
ev AS (
  SELECT order_id, CAST(NULL AS BIGINT) AS seq, 'upsert' AS op, (SELECT taken_at FROM b) AS valid_from,
         customer_id, order_date, total_amount, status FROM purchases
  UNION ALL
  SELECT DISTINCT order_id, seq, op, ts, customer_id, order_date, total_amount, status
  FROM row_changes WHERE seq > (SELECT last_seq FROM b)
),
w AS (SELECT *, lead(valid_from) OVER (PARTITION BY order_id ORDER BY seq ASC NULLS FIRST) AS valid_to FROM ev)
SELECT order_id, seq, valid_from, valid_to, customer_id, order_date, total_amount, status,
       valid_to IS NULL AS is_current
FROM w WHERE op = 'upsert'
"""


def order_status_transitions(orders: DataFrame, changes: DataFrame, base_seq: int) -> DataFrame:
    """Counts of consecutive (from_status, to_status) pairs of one order with no delete between them.

    The previous change of each order is found per chunk of its sequence range, so an order with a very long
    history does not become one task.
    """
    base_rows = orders.select(
        "order_id", F.lit(None).cast("bigint").alias("seq"), F.lit("upsert").alias("op"), "status"
    )
    moves = considered_changes(changes, base_seq).select("order_id", "seq", "op", "status")
    events = stored(base_rows.unionByName(moves).dropDuplicates(["order_id", "seq"]), "order_events")
    paired = with_neighbor(events, "order_id", "seq", ["op", "status"], "previous", "prev_").select(
        "op", F.col("status").alias("to_status"), "prev_op", F.col("prev_status").alias("from_status")
    )
    return (
        paired.filter((F.col("op") == "upsert") & (F.col("prev_op") == "upsert"))
        .groupBy("from_status", "to_status")
        .agg(F.count(F.lit(1)).cast("bigint").alias("transitions"))
        .orderBy(
            F.col("transitions").desc(),
            F.col("from_status").asc_nulls_first(),
            F.col("to_status").asc_nulls_first(),
        )
    )


def run_order_status_transitions(spark: SparkSession, root: str) -> DataFrame:
    orders, changes, _, base_seq, _ = base_tables(spark, root)
    return order_status_transitions(orders, changes, base_seq)


ORDER_STATUS_TRANSITIONS_SQL = f"""
WITH b AS (SELECT last_seq FROM snapshots WHERE snapshot_id = '{BASE_SNAPSHOT_ID}'),
ev AS (
  SELECT order_id, CAST(NULL AS BIGINT) AS seq, 'upsert' AS op, status FROM purchases
  UNION ALL
  SELECT DISTINCT order_id, seq, op, status FROM row_changes WHERE seq > (SELECT last_seq FROM b)
),
p AS (SELECT op, status AS to_status,
             lag(op) OVER (PARTITION BY order_id ORDER BY seq ASC NULLS FIRST) AS prev_op,
             lag(status) OVER (PARTITION BY order_id ORDER BY seq ASC NULLS FIRST) AS from_status FROM ev)
SELECT from_status, to_status, CAST(COUNT(*) AS BIGINT) AS transitions
FROM p WHERE op = 'upsert' AND prev_op = 'upsert'
GROUP BY from_status, to_status
ORDER BY transitions DESC, from_status ASC NULLS FIRST, to_status ASC NULLS FIRST
"""


def changes_per_order(changes: DataFrame) -> DataFrame:
    """Per order: distinct changes, upserts, deletes, first and last seq and time, and the last operation.

    Changes are de-duplicated by (order, seq) and counted per task before they meet by order, so that an order with many
    changes is no burden to one task.
    """
    distinct = changes.select("order_id", "seq", "ts", "op").dropDuplicates(["order_id", "seq"])
    return distinct.groupBy("order_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("changes"),
        F.count(F.when(F.col("op") == "upsert", 1)).cast("bigint").alias("upserts"),
        F.count(F.when(F.col("op") == "delete", 1)).cast("bigint").alias("deletes"),
        F.min("seq").alias("first_seq"),
        F.max("seq").alias("last_seq"),
        F.min_by("ts", "seq").alias("first_ts"),
        F.max_by("ts", "seq").alias("last_ts"),
        F.max_by("op", "seq").alias("last_op"),
    )


def run_changes_per_order(spark: SparkSession, root: str) -> DataFrame:
    return changes_per_order(read_changes(spark, root))


CHANGES_PER_ORDER_SQL = """
WITH d AS (SELECT DISTINCT * FROM row_changes)
SELECT order_id, CAST(COUNT(*) AS BIGINT) AS changes,
       CAST(COUNT(*) FILTER (WHERE op = 'upsert') AS BIGINT) AS upserts,
       CAST(COUNT(*) FILTER (WHERE op = 'delete') AS BIGINT) AS deletes,
       MIN(seq) AS first_seq, MAX(seq) AS last_seq,
       arg_min(ts, seq) AS first_ts, arg_max(ts, seq) AS last_ts, arg_max(op, seq) AS last_op
FROM d GROUP BY order_id
"""


def compact_change_feed(changes: DataFrame) -> DataFrame:
    """Each change once, in seq order (a range-partitioned sort, not a single-task one)."""
    return distinct_changes(changes).orderBy("seq")


def run_compact_change_feed(spark: SparkSession, root: str) -> DataFrame:
    return compact_change_feed(read_changes(spark, root))


COMPACT_CHANGE_FEED_SQL = "SELECT DISTINCT * FROM row_changes ORDER BY seq"


def _completed_snapshots(snapshots: DataFrame) -> DataFrame:
    """Completed snapshots by time; of several taken at one instant the one with the most changes."""
    return (
        snapshots.filter((F.col("state") == "completed") & F.col("last_seq").isNotNull())
        .groupBy("taken_at")
        .agg(F.max_by("snapshot_id", "last_seq").alias("snapshot_id"), F.max("last_seq").alias("base_seq"))
    )


def resolve_recovery_targets(markers: DataFrame, snapshots: DataFrame, changes: DataFrame) -> DataFrame:
    """Per marker: the latest completed snapshot at or before its time and the distinct changes to replay.

    The number of snapshots at or before a marker names the latest one. Commit times never fall as ``seq`` grows, so
    the changes with ``seq > base_seq`` and ``ts <= T`` are those up to T less those up to ``base_seq``.
    """
    numbered = running_sum(_completed_snapshots(snapshots), ["taken_at"], F.lit(1).cast("bigint"), "_s")
    reached = totals_at_or_before(numbered, "taken_at", markers, "recorded_at", "_s")
    snaps = numbered.select("_s", "snapshot_id", "base_seq")
    m = markers.join(reached, on="recorded_at", how="left").join(snaps, on="_s", how="left")
    distinct = distinct_changes(changes.select("seq", "ts"))
    up_to_time = totals_at_or_before(distinct, "ts", markers, "recorded_at", "_by_time")
    up_to_base = totals_at_or_before(distinct, "seq", snaps, "base_seq", "_by_seq")
    joined = m.join(up_to_time, on="recorded_at", how="left").join(up_to_base, on="base_seq", how="left")
    return joined.select(
        F.col("id").alias("marker_id"),
        "phase",
        "recorded_at",
        "snapshot_id",
        "base_seq",
        F.when(F.col("snapshot_id").isNotNull(), F.greatest(F.col("_by_time") - F.col("_by_seq"), F.lit(0))).cast("bigint").alias("changes_to_replay"),
        F.col("snapshot_id").isNotNull().alias("recoverable"),
    )


def run_resolve_recovery_targets(spark: SparkSession, root: str) -> DataFrame:
    from orderflow.sources.tables import MARKERS

    return resolve_recovery_targets(scan_table(spark, root, MARKERS), read_snapshots(spark, root), read_changes(spark, root))


RESOLVE_RECOVERY_TARGETS_SQL = """
WITH s AS (SELECT taken_at, arg_max(snapshot_id, last_seq) AS snapshot_id, max(last_seq) AS base_seq
           FROM snapshots WHERE state = 'completed' AND last_seq IS NOT NULL GROUP BY taken_at),
m AS (SELECT mk.id, mk.phase, mk.recorded_at,
             (SELECT s.snapshot_id FROM s WHERE s.taken_at <= mk.recorded_at ORDER BY s.taken_at DESC LIMIT 1) AS snapshot_id,
             (SELECT s.base_seq FROM s WHERE s.taken_at <= mk.recorded_at ORDER BY s.taken_at DESC LIMIT 1) AS base_seq
      FROM markers mk),
d AS (SELECT DISTINCT seq, ts FROM row_changes)
SELECT m.id AS marker_id, m.phase, m.recorded_at, m.snapshot_id, m.base_seq,
       CASE WHEN m.snapshot_id IS NULL THEN NULL ELSE
         (SELECT CAST(COUNT(*) AS BIGINT) FROM d WHERE d.seq > m.base_seq AND d.ts <= m.recorded_at) END AS changes_to_replay,
       m.snapshot_id IS NOT NULL AS recoverable
FROM m
"""


def _later(a: F.Column, b: F.Column) -> F.Column:
    """Of two ``(seq, op)`` decisions, either possibly NULL, the one with the higher ``seq``."""
    return F.when(b.isNull() | (a.isNotNull() & (a.getField("seq") > b.getField("seq"))), a).otherwise(b)


def liveness_flips(events: DataFrame, chunk: timedelta = timedelta(hours=1)) -> DataFrame:
    """Times at which an order becomes live (``w = 1``) or stops being live (``w = -1``).

    ``events`` holds ``order_id, seq, ts, op``, one row per change. Walking an order's changes in ``(ts, seq)``
    order, the order is live after a change when the change with the highest ``seq`` seen so far is an upsert;
    a flip is a change after which that answer differs from the one before it (an order starts not live).

    The walk is cut into chunks of commit time: a running decision inside each (order, chunk) group is combined
    with the decision carried from the order's earlier chunks, a running maximum over a per-chunk summary. An
    order with a very long history is therefore spread over the tasks of its chunks instead of one task.
    """
    width = int(chunk.total_seconds() * 1_000_000)
    # Equi-join columns (a non-NULL stand-in for the key plus a null flag) let the join reuse the window's
    # partitioning and order instead of shuffling and sorting the events again.
    staged = (
        events.withColumn("_kn", F.col("order_id").isNull())
        .withColumn("_kv", F.coalesce(F.col("order_id"), F.lit(0).cast("bigint")))
        .withColumn("_chunk", F.floor(micros(F.col("ts")) / F.lit(width)).cast("bigint"))
    )
    parts = ["_kv", "_kn", "_chunk"]
    decision = F.struct("seq", "op")
    inner = Window.partitionBy(*parts).orderBy("ts", "seq")
    local = staged.select(
        *parts,
        "ts",
        F.max_by(decision, "seq").over(inner.rowsBetween(Window.unboundedPreceding, 0)).alias("_upto"),
        F.max_by(decision, "seq").over(inner.rowsBetween(Window.unboundedPreceding, -1)).alias("_before"),
    )
    summary = staged.groupBy(*parts).agg(F.max_by(decision, "seq").alias("_best"))
    earlier = Window.partitionBy("_kv", "_kn").orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    carried = summary.select(
        *parts, F.max_by("_best", F.col("_best").getField("seq")).over(earlier).alias("_carry")
    )
    joined = local.join(carried, on=parts, how="inner")
    alive = F.coalesce(_later(F.col("_upto"), F.col("_carry")).getField("op") == "upsert", F.lit(False))
    was = F.coalesce(_later(F.col("_before"), F.col("_carry")).getField("op") == "upsert", F.lit(False))
    return joined.select("ts", alive.alias("_alive"), was.alias("_was")).filter(
        F.col("_alive") != F.col("_was")
    ).select("ts", F.when(F.col("_alive"), F.lit(1)).otherwise(F.lit(-1)).alias("w"))


def order_counts_at_markers(
    markers: DataFrame, orders: DataFrame, changes: DataFrame, base_seq: int, base_time: datetime
) -> DataFrame:
    """Live orders at each marker time at or after the base snapshot.

    Per order, the changes are walked in time order with a running "highest seq so far" decision; each time the
    decision flips between live and deleted it emits +1 or -1 at that time (``liveness_flips``). The number of
    live orders at T is the sum of the events at or before T, answered for all marker times at once by interval
    counting.
    """
    spark = markers.sparkSession
    base_rows = orders.select(
        "order_id", F.lit(int(base_seq)).cast("bigint").alias("seq"), ts_literal(base_time).alias("ts"),
        F.lit("upsert").alias("op"),
    )
    moves = considered_changes(changes, base_seq).select("order_id", "seq", "ts", "op")
    events = base_rows.unionByName(moves).dropDuplicates(["order_id", "seq"])
    flips = liveness_flips(stored(events, "order_events"))
    eligible = markers.filter(F.col("recorded_at").isNotNull() & (F.col("recorded_at") >= ts_literal(base_time)))
    live = totals_at_or_before(flips, "ts", eligible, "recorded_at", "live_orders", "w")
    return eligible.join(live, on="recorded_at", how="left").select(F.col("id").alias("marker_id"), "recorded_at", "live_orders")


def run_order_counts_at_markers(spark: SparkSession, root: str) -> DataFrame:
    from orderflow.sources.tables import MARKERS

    orders, changes, _, base_seq, base_time = base_tables(spark, root)
    return order_counts_at_markers(scan_table(spark, root, MARKERS), orders, changes, base_seq, base_time)


ORDER_COUNTS_AT_MARKERS_SQL = f"""
WITH b AS (SELECT last_seq, taken_at FROM snapshots WHERE snapshot_id = '{BASE_SNAPSHOT_ID}'),
m AS (SELECT id, recorded_at FROM markers WHERE recorded_at IS NOT NULL AND recorded_at >= (SELECT taken_at FROM b)),
ch AS (SELECT DISTINCT seq, ts, op, order_id FROM row_changes WHERE seq > (SELECT last_seq FROM b)),
dec AS (SELECT m.id, ch.order_id, arg_max(ch.op, ch.seq) AS op
        FROM m JOIN ch ON ch.ts <= m.recorded_at GROUP BY m.id, ch.order_id),
flag AS (SELECT dec.*, EXISTS (SELECT 1 FROM purchases p WHERE p.order_id = dec.order_id) AS in_base FROM dec)
SELECT m.id AS marker_id, m.recorded_at,
       CAST((SELECT COUNT(*) FROM purchases)
            - COUNT(f.order_id) FILTER (WHERE f.in_base)
            + COUNT(f.order_id) FILTER (WHERE f.op = 'upsert') AS BIGINT) AS live_orders
FROM m LEFT JOIN flag f ON f.id = m.id
GROUP BY m.id, m.recorded_at
"""


def retention_plan(snapshots: DataFrame, changes: DataFrame, now: datetime, window: timedelta) -> DataFrame:
    """Keep or expire each snapshot and each daily change partition under a recovery window.

    The anchor is the newest completed snapshot taken at or before ``now - window`` (the earliest completed one
    if none is that old); snapshots older than the anchor, and failed ones, expire; a day of changes is kept
    while it holds any change after the anchor's last sequence number.
    """
    completed = snapshots.filter(F.col("state") == "completed")
    cutoff = ts_literal(now - window)
    anchor = (
        completed.filter(F.col("taken_at") <= cutoff).orderBy(F.col("taken_at").desc(), F.col("last_seq").desc()).first()
        or completed.orderBy(F.col("taken_at").asc(), F.col("last_seq").asc()).first()
    )
    if anchor is None:
        raise ValueError("no completed snapshot: nothing can be recovered")
    anchor_time, anchor_seq = anchor["taken_at"], anchor["last_seq"]
    snap_plan = snapshots.select(
        F.lit("snapshot").alias("kind"),
        F.col("snapshot_id").alias("item"),
        F.when(
            (F.col("state") == "completed") & (F.col("taken_at") >= ts_literal(anchor_time)), F.lit("keep")
        ).otherwise(F.lit("expire")).alias("action"),
    )
    day_plan = (
        changes.groupBy(F.to_date("ts").alias("d"))
        .agg(F.max("seq").alias("max_seq"))
        .select(
            F.lit("changes").alias("kind"),
            F.date_format("d", "yyyy-MM-dd").alias("item"),
            F.when(F.col("max_seq") > F.lit(int(anchor_seq)), F.lit("keep")).otherwise(F.lit("expire")).alias("action"),
        )
    )
    return snap_plan.unionByName(day_plan)


def run_retention_plan(
    spark: SparkSession, root: str, now: datetime = HISTORY_END, window: timedelta = timedelta(days=1)
) -> DataFrame:
    return retention_plan(read_snapshots(spark, root), read_changes(spark, root), now, window)


def _retention_sql(now: datetime, window: timedelta) -> str:
    cutoff = (now - window).isoformat(sep=" ")
    return f"""
WITH c AS (SELECT * FROM snapshots WHERE state = 'completed'),
a AS (SELECT * FROM (
        (SELECT taken_at, last_seq, 0 AS pref FROM c WHERE taken_at <= TIMESTAMP '{cutoff}'
         ORDER BY taken_at DESC, last_seq DESC LIMIT 1)
        UNION ALL
        (SELECT taken_at, last_seq, 1 AS pref FROM c ORDER BY taken_at ASC, last_seq ASC LIMIT 1))
      ORDER BY pref LIMIT 1)
SELECT 'snapshot' AS kind, snapshot_id AS item,
       CASE WHEN state = 'completed' AND taken_at >= (SELECT taken_at FROM a) THEN 'keep' ELSE 'expire' END AS action
FROM snapshots
UNION ALL
SELECT 'changes', strftime(CAST(ts AS DATE), '%Y-%m-%d'),
       CASE WHEN MAX(seq) > (SELECT last_seq FROM a) THEN 'keep' ELSE 'expire' END
FROM row_changes GROUP BY CAST(ts AS DATE)
"""


RETENTION_PLAN_SQL = _retention_sql(HISTORY_END, timedelta(days=1))
