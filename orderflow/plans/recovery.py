"""Recovery drills, what a recovery would lose, and the repair of accidental deletes.

A drill takes the way that a real recovery would: tables are exported, later changes archived, the export restored to a new
location and the archive replayed onto it. Only then is the result compared with the tables that it should equal.
"""

from __future__ import annotations

from datetime import datetime, timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderflow.functions.expressions import ts_literal
from orderflow.operators.comparison import differing_rows
from orderflow.operators.replay import ORDER_COLUMNS, ORDER_IMAGE, considered_changes, table_as_of
from orderflow.plans.generators import DEFAULT_NOW, DEFAULT_SEED
from orderflow.plans.history import HISTORY_END, base_tables, current_orders_sql, orders_as_of_sql, recovery_target, retention_plan
from orderflow.plans.loads import WRITE_HEAVY_TABLES, TableSet, write_heavy_load
from orderflow.session import scratch_path, stored
from orderflow.sources.snapshots import restore_snapshot, snapshot_id_for, snapshot_tables
from orderflow.sources.tables import MARKERS, ORDERS, SHOP_TABLES, scan_table
from orderflow.streaming.jobs import archive_changes, table_source

#: Drills go back to the first start of a load from this time on, unless a marker is named.
DRILLS_SINCE = datetime(2024, 3, 1)
DELETED_SINCE, DELETED_UNTIL = datetime(2024, 2, 1), datetime(2024, 2, 8)


def drill_marker(markers: DataFrame, since: datetime = DRILLS_SINCE) -> int:
    """The lowest id among markers of a load's first phase that were recorded at ``since`` or later."""
    started = markers.filter((F.col("phase") == "phase_1") & (F.col("recorded_at") >= ts_literal(since)))
    marker = started.agg(F.min("id")).first()[0]
    if marker is None:
        raise ValueError(f"no load started since {since}")
    return marker


def _target(spark: SparkSession, root: str, marker_id: int | None, base_time: datetime) -> tuple[int, datetime]:
    markers = scan_table(spark, root, MARKERS)
    return recovery_target(markers, drill_marker(markers) if marker_id is None else marker_id, base_time)


def order_checksum() -> F.Column:
    """The unsigned CRC-32 of an order's values joined by ``|``, with NULL as ``\\N``."""
    values = {c: F.col(c).cast("string") for c in ORDER_COLUMNS}
    values["order_date"] = F.date_format("order_date", "yyyy-MM-dd HH:mm:ss.SSSSSS")
    return F.crc32(F.concat_ws("|", *(F.coalesce(v, F.lit("\\N")) for v in values.values())).cast("binary"))


def run_recover_orders_to_marker_checked(
    spark: SparkSession, root: str, marker_id: int | None = None, out: str | None = None
) -> DataFrame:
    """Rehearse the recovery of the orders table to a marker's time and compare it with the expected state.

    The recovered table is made from the restored export and the archived changes alone and written under ``out``.
    Returns one row with the number of orders and the sum of ``order_checksum`` on both sides. Fails if the marker is
    absent, has no time, or precedes the export.
    """
    orders, changes, _, base_seq, base_time = base_tables(spark, root)
    marker, target = _target(spark, root, marker_id, base_time)
    out = out or scratch_path(spark, "recovery_drill")
    snapshot_tables({ORDERS.stored_as: orders}, f"{out}/export", base_time, base_seq)
    archive = archive_changes(spark, table_source(root, "row_changes"), f"{out}/archive")
    restore_snapshot(spark, f"{out}/export", snapshot_id_for(base_time), f"{out}/restored")
    restored = spark.read.parquet(f"{out}/restored/{ORDERS.stored_as}")
    table_as_of(restored, base_seq, archive, target=target).write.parquet(f"{out}/recovered")
    sides = {
        "expected": table_as_of(orders, base_seq, changes, target=target),
        "recovered": spark.read.parquet(f"{out}/recovered"),
    }
    rows = reduce(DataFrame.union, (t.select(F.lit(side).alias("side"), order_checksum().alias("crc")) for side, t in sides.items()))
    of = lambda side: F.when(F.col("side") == side, F.col("crc"))
    found = rows.agg(
        *(F.count(of(side)).alias(f"{side}_rows") for side in sides),
        *(F.coalesce(F.sum(of(side)), F.lit(0)).alias(f"{side}_checksum") for side in sides),
    )
    same = (F.col("expected_rows") == F.col("recovered_rows")) & (F.col("expected_checksum") == F.col("recovered_checksum"))
    return found.select(
        F.lit(marker).cast("bigint").alias("marker_id"), ts_literal(target).alias("target_time"), *found.columns, same.alias("ok"))


def recovery_losses(orders: DataFrame, changes: DataFrame, base_seq: int, target: datetime) -> DataFrame:
    """Orders that differ between ``target`` and now: ``order_id, loss`` and status and amount on both sides.

    Both states come from one aggregation per order.
    """
    row = F.struct("op", F.struct(*ORDER_IMAGE).alias("image"))
    base = orders.select("order_id", F.lit(base_seq).cast("bigint").alias("seq"), F.lit(True).alias("early"), F.lit("upsert").alias("op"), *ORDER_IMAGE)
    moves = considered_changes(changes, base_seq).select(
        "order_id", "seq", (F.col("ts") <= ts_literal(target)).alias("early"), "op", *ORDER_IMAGE)
    both = base.union(moves).groupBy("order_id").agg(
        F.max_by(row, F.when(F.col("early"), F.col("seq"))).alias("then"), F.max_by(row, "seq").alias("now"))
    image = lambda side: F.when(F.col(f"{side}.op") == "upsert", F.col(f"{side}.image")).alias(side)
    both = both.select("order_id", image("then"), image("now")).filter(~F.col("then").eqNullSafe(F.col("now")))
    loss = F.when(F.col("then").isNull(), "created").when(F.col("now").isNull(), "deleted").otherwise("changed")
    return both.select(
        "order_id", loss.alias("loss"), F.col("then.status").alias("status_then"), F.col("now.status").alias("status_now"),
        F.col("then.total_amount").alias("amount_then"), F.col("now.total_amount").alias("amount_now"))


def run_recovery_loss_report(spark: SparkSession, root: str, marker_id: int | None = None) -> DataFrame:
    """What later work on orders a recovery to a marker's time would lose."""
    orders, changes, _, base_seq, base_time = base_tables(spark, root)
    _, target = _target(spark, root, marker_id, base_time)
    return recovery_losses(orders, changes, base_seq, target)


#: For the marker that drills go back to by default.
RECOVERY_LOSS_REPORT_SQL = f"""
WITH m AS (SELECT recorded_at AS t FROM markers WHERE phase = 'phase_1' AND recorded_at >= TIMESTAMP '{DRILLS_SINCE}' ORDER BY id LIMIT 1),
a AS ({orders_as_of_sql("(SELECT t FROM m)")}), b AS ({current_orders_sql()})
SELECT coalesce(a.order_id, b.order_id) AS order_id,
       CASE WHEN a.order_id IS NULL THEN 'created' WHEN b.order_id IS NULL THEN 'deleted' ELSE 'changed' END AS loss,
       a.status AS status_then, b.status AS status_now, a.total_amount AS amount_then, b.total_amount AS amount_now
FROM a FULL JOIN b ON a.order_id = b.order_id
WHERE a.order_id IS NULL OR b.order_id IS NULL OR a.customer_id IS DISTINCT FROM b.customer_id OR a.order_date IS DISTINCT FROM b.order_date
   OR a.total_amount IS DISTINCT FROM b.total_amount OR a.status IS DISTINCT FROM b.status
"""


def restore_deleted_orders(orders: DataFrame, changes: DataFrame, base_seq: int, since: datetime, until: datetime) -> DataFrame:
    """Current orders and those whose removal has ``since <= ts < until``, the latter with ``restored`` true.

    The first delete after an order's last upsert removed it; later ones did nothing.
    """
    upsert_seq = F.when(F.col("op") == "upsert", F.col("seq"))
    base = orders.select("order_id", F.lit(base_seq).cast("bigint").alias("seq"), F.lit("upsert").alias("op"), *ORDER_IMAGE)
    moves = considered_changes(changes, base_seq)
    last = base.union(moves.select(base.columns)).groupBy("order_id").agg(
        F.max("seq").alias("last_seq"), F.max(upsert_seq).alias("upsert_seq"), F.max_by(F.struct(*ORDER_IMAGE), upsert_seq).alias("image"))
    last = stored(last.filter("upsert_seq IS NOT NULL"), "last_images")
    gone = last.filter("last_seq > upsert_seq")
    removed = (
        moves.filter("op = 'delete'").select("order_id", "seq", "ts")
        .join(gone.select("order_id", "upsert_seq"), "order_id")
        .filter("seq > upsert_seq")
        .groupBy("order_id").agg(F.min_by("ts", "seq").alias("removed_at"))
        .filter((F.col("removed_at") >= ts_literal(since)) & (F.col("removed_at") < ts_literal(until)))
    )
    live = last.filter("last_seq = upsert_seq").select("order_id", "image.*", F.lit(False).alias("restored"))
    return live.union(gone.join(removed, "order_id", "left_semi").select("order_id", "image.*", F.lit(True).alias("restored")))


def run_restore_deleted_orders(
    spark: SparkSession, root: str, since: datetime = DELETED_SINCE, until: datetime = DELETED_UNTIL, out: str | None = None
) -> DataFrame:
    """Bring back orders deleted in a time window and keep all other work; the repaired table is written under ``out``."""
    orders, changes, _, base_seq, _ = base_tables(spark, root)
    path = out or scratch_path(spark, "repaired_orders")
    restore_deleted_orders(orders, changes, base_seq, since, until).write.parquet(path)
    return spark.read.parquet(path)


RESTORE_DELETED_ORDERS_SQL = f"""
WITH s AS (SELECT last_seq FROM snapshots WHERE snapshot_id = '20240101T000000'),
ev AS (SELECT order_id, (SELECT last_seq FROM s) AS seq, NULL AS ts, 'upsert' AS op, customer_id, order_date, total_amount, status FROM purchases
       UNION ALL SELECT DISTINCT order_id, seq, ts, op, customer_id, order_date, total_amount, status FROM row_changes
       WHERE seq > (SELECT last_seq FROM s)),
up AS (SELECT * FROM ev WHERE op = 'upsert' QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY seq DESC) = 1),
del AS (SELECT ev.order_id, arg_min(ev.ts, ev.seq) AS ts FROM ev JOIN up ON ev.order_id = up.order_id AND ev.seq > up.seq GROUP BY ev.order_id)
SELECT up.order_id, up.customer_id, up.order_date, up.total_amount, up.status, del.order_id IS NOT NULL AS restored
FROM up LEFT JOIN del ON up.order_id = del.order_id
WHERE del.order_id IS NULL OR (del.ts >= TIMESTAMP '{DELETED_SINCE}' AND del.ts < TIMESTAMP '{DELETED_UNTIL}')
"""


def row_differences(before: DataFrame, after: DataFrame, key: str) -> DataFrame:
    """The changes that turn ``before`` into ``after``: ``op`` (upsert or delete) and the row after it, NULLs for a delete."""
    old = before.select(key, F.struct(*after.columns).alias("_old"))
    new = after.select(key, F.struct(*after.columns).alias("_new"))
    changed = old.join(new, key, "full").filter(~F.col("_old").eqNullSafe(F.col("_new")))
    op = F.when(F.col("_new").isNull(), "delete").otherwise("upsert")
    return changed.select(op.alias("op"), key, *(F.col("_new")[c].alias(c) for c in after.columns if c != key))


class ArchivedTables(TableSet):
    """Tables whose every step also archives the rows that it inserted, updated or deleted."""

    def _commit(self, name: str, **changes: DataFrame) -> int:
        spec, version = SHOP_TABLES[name], super()._commit(name, **changes)
        nothing = [F.lit(None).cast(c.dtype).alias(c.name) for c in spec.columns if c.name != spec.key]
        if "removed" in changes:
            rows = changes["removed"].select(F.lit("delete").alias("op"), spec.key, *nothing)
        else:
            rows = self.layers[name].written(version).select(F.lit("upsert").alias("op"), *spec.column_names)
        rows.write.parquet(f"{self.work}/archive/{name}/seq={self.step}")
        return version

    def archived(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.work}/archive/{name}").withColumn("seq", F.col("seq").cast("bigint"))


def compare_tables(loaded: DataFrame, recovered: DataFrame) -> DataFrame:
    """One row: the rows of both tables, and how many are found in one of them only; NULL equals NULL."""
    sides = loaded.select("*", F.lit(1).alias("_l"), F.lit(0).alias("_r")).unionByName(
        recovered.select("*", F.lit(0).alias("_l"), F.lit(1).alias("_r")))
    rows = sides.groupBy(*loaded.columns).agg(F.sum("_l").alias("l"), F.sum("_r").alias("r"))
    total = lambda value, name: F.coalesce(F.sum(value), F.lit(0)).cast("bigint").alias(name)
    return rows.agg(
        total(F.col("l"), "rows_before_loss"), total(F.col("r"), "rows_recovered"), total(F.abs(F.col("l") - F.col("r")), "differing_rows"))


def run_backup_load_restore_drill(
    spark: SparkSession, root: str, seed: int = DEFAULT_SEED, now: datetime = DEFAULT_NOW, out: str | None = None
) -> DataFrame:
    """Rehearse the loss of all tables after a write-heavy load, and fail if any recovered table differs.

    The tables are exported, the load archives each row that it changes, and the recovered tables, written under
    ``out``, are the restored export with the archive replayed onto it. Returns one row per table.
    """
    out = out or scratch_path(spark, "restore_drill")
    tables = ArchivedTables(spark, root, WRITE_HEAVY_TABLES, f"{out}/load")
    stored_as = {name: SHOP_TABLES[name].stored_as for name in WRITE_HEAVY_TABLES}
    manifest = snapshot_tables({stored_as[name]: tables[name] for name in stored_as}, f"{out}/export", now, 0)
    write_heavy_load(tables, now, seed)
    restore_snapshot(spark, f"{out}/export", snapshot_id_for(now), f"{out}/restored")
    rows = []
    for name, folder in stored_as.items():
        spec = SHOP_TABLES[name]
        image = [c for c in spec.column_names if c != spec.key]
        restored = spark.read.parquet(f"{out}/restored/{folder}")
        table_as_of(restored, 0, tables.archived(name), spec.key, image).write.parquet(f"{out}/recovered/{folder}")
        found = compare_tables(tables[name], spark.read.parquet(f"{out}/recovered/{folder}"))
        rows.append(found.select(F.lit(folder).alias("table_name"), "*"))
    report = manifest.select("table_name", F.col("row_count").alias("rows_at_backup")).join(reduce(DataFrame.union, rows), "table_name")
    report = stored(report, "drill_report")
    if differing := [r["table_name"] for r in report.filter("differing_rows > 0").collect()]:
        raise RuntimeError(f"recovered tables differ from the lost ones: {', '.join(differing)}")
    return report


def expire_backups(
    orders: DataFrame, base_seq: int, changes: DataFrame, snapshots: DataFrame, now: datetime, window: timedelta, out: str
) -> DataFrame:
    """Keep only the backups that recovery within ``window`` needs, and prove that it still works at both of its ends.

    Each snapshot to keep is exported, the changes are archived by day, and the days that ``retention_plan`` expires are deleted again. Orders are then recovered from what is left, at
    ``now - window`` and ``now``, and compared row by row with their state at that time. Fails if a target has no snapshot before it, or if any order differs.
    """
    spark = orders.sparkSession
    usable = (F.col("state") == "completed") & F.col("last_seq").isNotNull()
    snapshots = snapshots.withColumn("state", F.when(usable, "completed").otherwise("failed"))
    plan = stored(retention_plan(snapshots, changes, now, window), "retention_plan")
    kept = snapshots.join(plan.filter("kind = 'snapshot' AND action = 'keep'").select(F.col("item").alias("snapshot_id")), "snapshot_id", "left_semi")
    kept = sorted(kept.select("taken_at", "last_seq", "snapshot_id").collect())
    for _, last_seq, snapshot_id in kept:
        table_as_of(orders, base_seq, changes.filter(F.col("seq") <= last_seq)).write.parquet(f"{out}/snapshots/{snapshot_id}")
    archive = f"{out}/changes"
    changes.withColumn("change_date", F.to_date("ts")).repartition("change_date").write.partitionBy("change_date").parquet(archive)
    for row in plan.filter("kind = 'changes' AND action = 'expire'").collect():
        folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{archive}/change_date={row['item']}")
        folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)
    left = spark.read.schema(changes.schema).parquet(archive)
    report = []
    for target in (now - window, now):
        before = [row for row in kept if row["taken_at"] <= target]
        if not before:
            raise RuntimeError(f"no snapshot is left to recover orders to {target}")
        _, last_seq, snapshot_id = before[-1]
        path = f"{out}/recovered/{target:%Y%m%dT%H%M%S}"
        table_as_of(spark.read.parquet(f"{out}/snapshots/{snapshot_id}"), last_seq, left, target=target).write.parquet(path)
        recovered = spark.read.parquet(path)
        differing = differing_rows(table_as_of(orders, base_seq, changes, target=target), recovered, "order_id").count()
        replayed = considered_changes(left, last_seq, target).select("seq").distinct().count()
        report.append((target, snapshot_id, replayed, recovered.count(), differing))
    if any(row[-1] for row in report):
        raise RuntimeError(f"orders recovered after expiry differ: {report}")
    return spark.createDataFrame(
        report, "target_time timestamp_ntz, snapshot_id string, changes_replayed bigint, recovered_orders bigint, differing_orders bigint")


def run_expire_backups_checked(
    spark: SparkSession, root: str, now: datetime = HISTORY_END, window: timedelta = timedelta(days=1), out: str | None = None
) -> DataFrame:
    orders, changes, snapshots, base_seq, _ = base_tables(spark, root)
    return expire_backups(orders, base_seq, changes, snapshots, now, window, out or scratch_path(spark, "expired_backups"))
