"""Streaming jobs fed file by file, stopped and restarted, compared with their batch forms."""

import os

import pyarrow.parquet as pq
import pytest

from orderflow.operators.replay import ORDER_IMAGE, snapshot_info, table_as_of
from orderflow.plans import monitoring
from orderflow.sources.logs import parse_lines
from orderflow.sources.tables import ORDERS, read_changes, read_server_logs, read_snapshots, scan_table
from orderflow.streaming import jobs
from tests.helpers import canonical


def _split(src: str, dest: str, parts: int, first: int | None = None) -> None:
    """Write the rows of one Parquet file as ``parts`` files in stored order (the first ``first`` only)."""
    os.makedirs(dest, exist_ok=True)
    table = pq.read_table(src)
    step = -(-table.num_rows // parts)
    for i in range(parts if first is None else first):
        pq.write_table(table.slice(i * step, step), f"{dest}/part-{i:03d}.parquet")


def _rows(df):
    return canonical([tuple(r) for r in df.collect()])


def test_archive_survives_restart(spark, sf, tmp_root):
    feed = f"{tmp_root}/feed"
    _split(f"{sf}/row_changes.parquet", feed, 6, first=3)
    out = f"{tmp_root}/archive"
    jobs.archive_changes(spark, feed, out, max_files=1)
    _split(f"{sf}/row_changes.parquet", feed, 6)
    archived = jobs.archive_changes(spark, feed, out, max_files=2)
    source = read_changes(spark, sf)
    assert _rows(archived.drop("change_date")) == _rows(source)
    assert archived.filter("change_date != to_date(ts)").count() == 0


def test_replica_equals_batch_replay(spark, sf, tmp_root):
    feed = f"{tmp_root}/feed"
    _split(f"{sf}/row_changes.parquet", feed, 5, first=2)
    base = scan_table(spark, sf, ORDERS)
    base_seq, _ = snapshot_info(read_snapshots(spark, sf))
    out = f"{tmp_root}/copy"
    jobs.apply_change_stream(spark, base, int(base_seq), feed, out, max_files=1)
    _split(f"{sf}/row_changes.parquet", feed, 5)
    copy = jobs.apply_change_stream(spark, base, int(base_seq), feed, out, max_files=1)
    expected = table_as_of(base, int(base_seq), read_changes(spark, sf), "order_id", ORDER_IMAGE)
    assert _rows(copy) == _rows(expected)


def test_late_older_change_never_overwrites_a_delete(spark, tmp_root):
    # Made-up changes: a delete arrives first, then an older upsert of the same order in a later file.
    schema = "seq bigint, ts timestamp_ntz, arrived_at timestamp_ntz, op string, order_id bigint, customer_id bigint, order_date timestamp_ntz, total_amount decimal(10,2), status string"
    feed = f"{tmp_root}/feed"
    spark.sql("select 20L seq, timestamp_ntz'2024-01-02' ts, timestamp_ntz'2024-01-02' arrived_at, 'delete' op, 1L order_id, cast(null as bigint) customer_id, cast(null as timestamp_ntz) order_date, cast(null as decimal(10,2)) total_amount, cast(null as string) status").write.parquet(f"{feed}/a")
    spark.sql("select 10L seq, timestamp_ntz'2024-01-01' ts, timestamp_ntz'2024-01-03' arrived_at, 'upsert' op, 1L order_id, 1L customer_id, cast(null as timestamp_ntz) order_date, cast(null as decimal(10,2)) total_amount, 'late' status").write.parquet(f"{feed}/b")
    base = spark.createDataFrame([(1, 1, None, None, "base")], ORDERS.schema)
    copy = jobs.apply_change_stream(spark, base, 0, f"{feed}/*", f"{tmp_root}/copy", max_files=1)
    assert copy.count() == 0
    assert schema


def test_log_stream_parses_once_per_offset(spark, sf, tmp_root):
    feed = f"{tmp_root}/feed"
    _split(f"{sf}/server_logs.parquet", feed, 3)
    records = jobs.parse_log_stream(spark, feed, f"{tmp_root}/logs", max_files=1)
    raw = read_server_logs(spark, sf)
    assert records.count() == raw.select("log_offset").distinct().count()
    batch = parse_lines(raw.dropDuplicates(["log_offset"]))
    assert _rows(records) == _rows(batch)
    quarantine = spark.read.parquet(f"{tmp_root}/logs/quarantine/batch=*")
    assert quarantine.count() == batch.filter("malformed").count()


def test_malformed_lines_are_flagged(spark):
    # Made-up log lines: good, padded, cut short, plain text, trailing text.
    lines = spark.createDataFrame(
        [
            (1, "p", '{"level":"error","ts":"2024-01-01T00:00:01.5Z","logger":"db","msg":"m"}'),
            (2, "p", ' \t{"level":"info","ts":"2024-01-01T00:00:02Z","extra":1}\t'),
            (3, "p", '{"level":"info","ts":"2024'),
            (4, "p", "plain text"),
            (5, "p", '{"level":"info"} tail'),
        ],
        "log_offset bigint, pod string, line string",
    )
    out = {r["log_offset"]: r for r in parse_lines(lines).collect()}
    assert [out[i]["malformed"] for i in range(1, 6)] == [False, False, True, True, True]
    assert out[2]["level"] == "info" and out[2]["logging_pod"] is None and out[2]["raw"] is None
    assert out[4]["raw"] == "plain text" and out[4]["level"] is None
    assert str(out[1]["ts"]) == "2024-01-01 00:00:01.500000"


def test_error_counts_match_batch(spark, sf, tmp_root):
    feed = f"{tmp_root}/feed"
    _split(f"{sf}/server_logs.parquet", feed, 3)
    streamed = jobs.log_errors_by_pod(spark, feed, f"{tmp_root}/errors", max_files=1)
    records = parse_lines(read_server_logs(spark, sf).dropDuplicates(["log_offset"]))
    errors = records.filter("not malformed and level = 'error' and ts is not null")
    expected = errors.groupBy("pod", monitoring.window_start(errors["ts"], __import__("datetime").timedelta(minutes=5)).alias("w")).count()
    assert streamed.count() == expected.count()
    assert streamed.agg({"errors": "sum"}).first()[0] == errors.count()


def test_a_line_repeated_many_batches_later_counts_once(spark, tmp_root):
    # Log lines made up for this test: offset 1 is in every file, offset 10 + n only in file n.
    line = '{"level":"error","ts":"2024-01-01T00:00:01Z"}'
    for n in range(5):
        rows = spark.createDataFrame([(1, "p", line), (1, "p", line), (10 + n, "p", line)], "log_offset bigint, pod string, line string")
        rows.coalesce(1).write.mode("append").parquet(f"{tmp_root}/feed")
    assert jobs.parse_log_stream(spark, f"{tmp_root}/feed", f"{tmp_root}/logs", max_files=1).count() == 6
    assert [r["errors"] for r in jobs.log_errors_by_pod(spark, f"{tmp_root}/feed", f"{tmp_root}/errors", max_files=1).collect()] == [6]


def test_change_rate_stream_never_exceeds_batch(spark, sf, tmp_root):
    feed = f"{tmp_root}/feed"
    _split(f"{sf}/row_changes.parquet", feed, 8)
    streamed = {r["window_start"]: r["changes"] for r in jobs.change_rate_stream(spark, feed, f"{tmp_root}/rate", max_files=1).collect()}
    batch = {r["window_start"]: r["changes"] for r in monitoring.change_rate(read_changes(spark, sf)).collect()}
    assert streamed and all(w in batch and c <= batch[w] for w, c in streamed.items())
