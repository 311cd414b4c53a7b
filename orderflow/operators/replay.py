"""Point-in-time state of a keyed table from a base export plus an ordered change history.

A change row is ``(seq, ts, op, key, row image...)`` where ``seq`` totally orders the changes, ``op`` is
``upsert`` (the full row after the change) or ``delete``. Repeated deliveries of one ``seq`` are identical rows.

Replay is not a sequential loop: the base rows are tagged with the base sequence number and unioned with the
considered changes, and one aggregation keeps, per key, the row with the highest ``seq`` (``max_by``). That is a
single shuffle on the key with map-side partial aggregation, insensitive to repeated deliveries and to the order
in which changes are stored.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderflow.functions.expressions import ts_literal
from orderflow.operators.neighbors import with_neighbor
from orderflow.session import stored

ORDER_COLUMNS = ["order_id", "customer_id", "order_date", "total_amount", "status"]
ORDER_IMAGE = ["customer_id", "order_date", "total_amount", "status"]
BASE_SNAPSHOT_ID = "20240101T000000"


def snapshot_info(snapshots: DataFrame, snapshot_id: str = BASE_SNAPSHOT_ID):
    """``(last_seq, taken_at)`` of one snapshot of the manifest (a one-row lookup)."""
    row = snapshots.filter(F.col("snapshot_id") == snapshot_id).select("last_seq", "taken_at").first()
    if row is None:
        raise ValueError(f"snapshot {snapshot_id} is not in the manifest")
    return row["last_seq"], row["taken_at"]


def considered_changes(changes: DataFrame, base_seq: int, target: datetime | Column | None = None) -> DataFrame:
    """Changes after the base and, when a target is given, committed at or before it (inclusive)."""
    kept = changes.filter(F.col("seq") > F.lit(int(base_seq)))
    if target is not None:
        t = target if isinstance(target, Column) else ts_literal(target)
        kept = kept.filter(F.col("ts") <= t)
    return kept


def latest_per_key(
    base: DataFrame,
    changes: DataFrame,
    key: str,
    image: list[str],
    base_seq: int,
) -> DataFrame:
    """Per key, the deciding row among the base and ``changes``: columns ``key, seq, op, *image``.

    Base rows count as upserts at ``base_seq``; changes must already be limited to ``seq > base_seq``.
    Deletes are kept as tombstones (``op = 'delete'``).
    """
    tagged = base.select(
        key, F.lit(int(base_seq)).cast("bigint").alias("seq"), F.lit("upsert").alias("op"), *image
    )
    moves = changes.select(key, "seq", "op", *image)
    return keep_latest(tagged.unionByName(moves), key, image)


def keep_latest(rows: DataFrame, key: str, image: list[str]) -> DataFrame:
    """Per key, the row (``seq, op, *image``) with the highest ``seq``: one aggregation with partial merge."""
    latest = rows.groupBy(key).agg(F.max_by(F.struct("seq", "op", *image), "seq").alias("_r"))
    return latest.select(key, "_r.*")


def table_as_of(
    base: DataFrame,
    base_seq: int,
    changes: DataFrame,
    key: str = "order_id",
    image: list[str] | None = None,
    target: datetime | Column | None = None,
) -> DataFrame:
    """The table at ``target`` (inclusive; ``None`` means after every change): one row per live key."""
    image = image or ORDER_IMAGE
    considered = considered_changes(changes, base_seq, target)
    latest = latest_per_key(base, considered, key, image, base_seq)
    return latest.filter(F.col("op") == "upsert").select(key, *image)


def distinct_changes(changes: DataFrame) -> DataFrame:
    """Each ``seq`` once (repeated deliveries are identical rows)."""
    return changes.dropDuplicates(["seq"])


def versions(
    base: DataFrame,
    base_seq: int,
    base_time: datetime,
    changes: DataFrame,
    key: str = "order_id",
    image: list[str] | None = None,
) -> DataFrame:
    """Every row image with its validity interval ``[valid_from, valid_to)``.

    The base row of a key comes first (``seq`` NULL, ``valid_from`` the snapshot time), then its upserts in
    ``seq`` order; ``valid_to`` is the time of the key's next change of any kind. Deletes only close the
    version before them. Repeated deliveries are removed first (partial aggregation collapses copies before the
    shuffle); the next change is found per chunk of each key's sequence range, so a key with a very long history
    is spread over many tasks (see ``orderflow.operators.neighbors``).
    """
    image = image or ORDER_IMAGE
    base_rows = base.select(
        key,
        F.lit(None).cast("bigint").alias("seq"),
        F.lit("upsert").alias("op"),
        ts_literal(base_time).alias("valid_from"),
        *image,
    )
    moves = considered_changes(changes, base_seq).select(
        key, "seq", "op", F.col("ts").alias("valid_from"), *image
    )
    events = stored(base_rows.unionByName(moves).dropDuplicates([key, "seq"]), "versions")
    with_next = with_neighbor(events, key, "seq", ["valid_from"], "next", "next_").withColumnRenamed(
        "next_valid_from", "valid_to"
    )
    return with_next.filter(F.col("op") == "upsert").select(
        key,
        "seq",
        "valid_from",
        "valid_to",
        *image,
        F.col("valid_to").isNull().alias("is_current"),
    )
