"""Operational metrics from the change history and the server logs.

They stand in for a database's transaction-rate, log-volume, replica-lag and error metrics. Every metric is a
grouped aggregate with partial aggregation, so at most one row per group and task is shuffled; the only full
shuffles are the de-duplications of repeated deliveries, which must see every copy of a ``seq`` together.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderflow.functions.expressions import seconds_between, trunc_hour
from orderflow.operators.replay import distinct_changes
from orderflow.sources.logs import parse_lines
from orderflow.sources.tables import read_changes, read_server_logs


def _interval_text(interval: timedelta) -> str:
    return f"{int(interval.total_seconds())} seconds"


def window_start(ts: F.Column, interval: timedelta) -> F.Column:
    """Start of the tumbling window of length ``interval`` (aligned to midnight UTC) holding ``ts``."""
    return F.window(ts.cast("timestamp"), _interval_text(interval)).start.cast("timestamp_ntz")


def change_rate(changes: DataFrame, interval: timedelta = timedelta(hours=1)) -> DataFrame:
    """Changes, upserts and deletes per tumbling window of commit time, and changes per second."""
    seconds = interval.total_seconds()
    return (
        distinct_changes(changes.select("seq", "ts", "op"))
        .groupBy(window_start(F.col("ts"), interval).alias("window_start"))
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("changes"),
            F.count(F.when(F.col("op") == "upsert", 1)).cast("bigint").alias("upserts"),
            F.count(F.when(F.col("op") == "delete", 1)).cast("bigint").alias("deletes"),
        )
        .withColumn("changes_per_second", F.col("changes") / F.lit(float(seconds)))
    )


def run_change_rate(spark: SparkSession, root: str, interval: timedelta = timedelta(hours=1)) -> DataFrame:
    return change_rate(read_changes(spark, root), interval)


CHANGE_RATE_SQL = """
WITH d AS (SELECT DISTINCT seq, ts, op FROM row_changes)
SELECT date_trunc('hour', ts) AS window_start, CAST(COUNT(*) AS BIGINT) AS changes,
       CAST(COUNT(*) FILTER (WHERE op = 'upsert') AS BIGINT) AS upserts,
       CAST(COUNT(*) FILTER (WHERE op = 'delete') AS BIGINT) AS deletes,
       COUNT(*) / 3600.0 AS changes_per_second
FROM d GROUP BY 1
"""


def _first_arrivals(changes: DataFrame) -> DataFrame:
    """One row per seq with its commit time and earliest arrival."""
    return changes.groupBy("seq").agg(F.min("ts").alias("ts"), F.min("arrived_at").alias("arrived_at"))


def late_change_summary(changes: DataFrame, threshold: timedelta = timedelta(minutes=5)) -> DataFrame:
    """Per commit day: distinct changes, changes that arrived later than ``threshold``, and the worst lag."""
    lag = seconds_between(F.col("arrived_at"), F.col("ts"))
    return (
        _first_arrivals(changes)
        .withColumn("_lag", lag)
        .groupBy(F.to_date("ts").alias("change_date"))
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("changes"),
            F.count(F.when(F.col("_lag") > F.lit(threshold.total_seconds()), 1)).cast("bigint").alias("late_changes"),
            F.max("_lag").alias("max_lag_seconds"),
        )
    )


def run_late_change_summary(spark: SparkSession, root: str) -> DataFrame:
    return late_change_summary(read_changes(spark, root))


LATE_CHANGE_SUMMARY_SQL = """
WITH d AS (SELECT seq, MIN(ts) AS ts, MIN(arrived_at) AS arrived_at FROM row_changes GROUP BY seq),
l AS (SELECT ts, (epoch_us(arrived_at) - epoch_us(ts)) / 1000000.0 AS lag FROM d)
SELECT CAST(ts AS DATE) AS change_date, CAST(COUNT(*) AS BIGINT) AS changes,
       CAST(COUNT(*) FILTER (WHERE lag > 300) AS BIGINT) AS late_changes, MAX(lag) AS max_lag_seconds
FROM l GROUP BY 1
"""


def arrival_lag_quantiles(changes: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per commit day: distinct changes, approximate p50/p95/p99 arrival lag and the exact maximum lag.

    ``percentile_approx`` keeps a bounded sketch per day and returns values that occur in the data, with rank
    error at most 1/``accuracy`` of the day's count.
    """
    lag = seconds_between(F.col("arrived_at"), F.col("ts"))
    q = F.percentile_approx("_lag", [0.5, 0.95, 0.99], accuracy)
    return (
        _first_arrivals(changes)
        .withColumn("_lag", lag)
        .groupBy(F.to_date("ts").alias("commit_day"))
        .agg(F.count(F.lit(1)).cast("bigint").alias("changes"), q.alias("_q"), F.max("_lag").alias("max_lag"))
        .select(
            "commit_day",
            "changes",
            F.col("_q")[0].alias("p50"),
            F.col("_q")[1].alias("p95"),
            F.col("_q")[2].alias("p99"),
            "max_lag",
        )
        .orderBy("commit_day")
    )


def run_arrival_lag_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return arrival_lag_quantiles(read_changes(spark, root))


def distinct_customers_per_day(changes: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Per commit day: upsert changes with a customer, and an HLL estimate of their distinct customers.

    The sketch (``hll_sketch_agg``) is mergeable, so each task ships one small sketch per day; it counts small
    sets exactly (list and set modes) and has about 0.8% relative standard error at ``lg_config_k`` = 14.
    """
    considered = distinct_changes(changes.select("seq", "ts", "op", "customer_id")).filter(
        (F.col("op") == "upsert") & F.col("customer_id").isNotNull()
    )
    return (
        considered.groupBy(F.to_date("ts").alias("commit_day"))
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("changes"),
            F.hll_sketch_estimate(F.hll_sketch_agg("customer_id", lg_config_k)).cast("bigint").alias("customers"),
        )
        .orderBy("commit_day")
    )


def run_distinct_customers_per_day_approx(spark: SparkSession, root: str) -> DataFrame:
    return distinct_customers_per_day(read_changes(spark, root))


def change_log_volume(changes: DataFrame, interval: timedelta = timedelta(hours=1)) -> DataFrame:
    """Bytes of change records produced per window of commit time.

    A change's size is the UTF-8 length of its row as one JSON document - the volume a logical log of these
    changes would carry - summed with the change count per window; repeated deliveries count once.
    """
    record = F.to_json(F.struct(*[F.col(c) for c in changes.columns]))
    return (
        distinct_changes(changes)
        .groupBy(window_start(F.col("ts"), interval).alias("window_start"))
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("changes"),
            F.sum(F.octet_length(record)).cast("bigint").alias("log_bytes"),
        )
        .withColumn("bytes_per_second", F.col("log_bytes") / F.lit(interval.total_seconds()))
        .orderBy("window_start")
    )


def run_change_log_volume(spark: SparkSession, root: str) -> DataFrame:
    return change_log_volume(read_changes(spark, root))


def log_level_counts(records: DataFrame) -> DataFrame:
    """Well-formed records per hour and level (levels case-sensitive, as written)."""
    return (
        records.filter(~F.col("malformed") & F.col("ts").isNotNull() & F.col("level").isNotNull())
        .groupBy(trunc_hour(F.col("ts")).alias("log_hour"), "level")
        .agg(F.count(F.lit(1)).cast("bigint").alias("lines"))
        .orderBy("log_hour", "level")
    )


def run_log_level_counts(spark: SparkSession, root: str) -> DataFrame:
    # Parsed first, so that only short columns are shuffled to find lines shipped twice.
    records = parse_lines(read_server_logs(spark, root)).select("log_offset", "malformed", "ts", "level")
    return log_level_counts(records.dropDuplicates(["log_offset"]))


LOG_LEVEL_COUNTS_SQL = r"""
WITH l AS (SELECT DISTINCT ON (log_offset) log_offset, trim(line, ' ' || chr(9)) AS s FROM server_logs),
j AS (SELECT json_extract_string(s, '$.level') AS level,
             try_strptime(json_extract_string(s, '$.ts'), ['%Y-%m-%dT%H:%M:%S.%fZ', '%Y-%m-%dT%H:%M:%SZ']) AS ts
      FROM l WHERE json_valid(s) AND s LIKE '{%}' AND json_type(s) = 'OBJECT')
SELECT date_trunc('hour', ts) AS log_hour, level, CAST(COUNT(*) AS BIGINT) AS lines
FROM j WHERE ts IS NOT NULL AND level IS NOT NULL
GROUP BY 1, 2 ORDER BY 1, 2
"""


def hourly_operations(changes: DataFrame, records: DataFrame) -> DataFrame:
    """Per hour with a change or a log record: changes, those that a copy still lacks at its end, how far it is behind, log records and errors.

    ``changes`` and ``records`` hold each change and log line once. A change waits at the end of every hour between its ``ts`` and ``arrived_at``.
    """
    hour = trunc_hour(F.col("ts"))
    first, last = hour + F.expr("INTERVAL 1 HOUR"), trunc_hour(F.col("arrived_at"))
    ends = changes.filter(first <= last).select("ts", F.explode(F.sequence(first, last, F.expr("INTERVAL 1 HOUR"))).alias("end"))
    behind = ends.groupBy((F.col("end") - F.expr("INTERVAL 1 HOUR")).alias("hour")).agg(
        F.count("*").alias("waiting"), seconds_between(F.max("end"), F.min("ts")).alias("lag_seconds"))
    changed = changes.groupBy(hour.alias("hour")).agg(F.count("*").alias("changes"))
    logged = records.filter(~F.col("malformed") & F.col("ts").isNotNull()).groupBy(hour.alias("hour")).agg(
        F.count("*").alias("log_records"), F.count(F.when(F.col("level") == "error", 1)).alias("log_errors"))
    return changed.join(logged, "hour", "full").join(behind, "hour", "left").select(
        "hour", *(F.coalesce(c, F.lit(0).cast(kind)).alias(c) for c, kind in (
            ("changes", "long"), ("waiting", "long"), ("lag_seconds", "double"), ("log_records", "long"), ("log_errors", "long"))))


def run_hourly_operations_report(spark: SparkSession, root: str) -> DataFrame:
    records = parse_lines(read_server_logs(spark, root)).select("log_offset", "malformed", "ts", "level").dropDuplicates(["log_offset"])
    return hourly_operations(distinct_changes(read_changes(spark, root)), records)


HOURLY_OPERATIONS_SQL = r"""
WITH l AS (SELECT DISTINCT ON (log_offset) log_offset, trim(line, ' ' || chr(9)) AS s FROM server_logs),
j AS (SELECT json_extract_string(s, '$.level') AS level,
             try_strptime(json_extract_string(s, '$.ts'), ['%Y-%m-%dT%H:%M:%S.%fZ', '%Y-%m-%dT%H:%M:%SZ']) AS ts
      FROM l WHERE json_valid(s) AND s LIKE '{%}' AND json_type(s) = 'OBJECT'),
lh AS (SELECT date_trunc('hour', ts) AS hour, COUNT(*) AS log_records, COUNT(*) FILTER (level = 'error') AS log_errors FROM j WHERE ts IS NOT NULL GROUP BY 1),
c AS (SELECT DISTINCT seq, ts, arrived_at FROM row_changes),
ch AS (SELECT date_trunc('hour', ts) AS hour, COUNT(*) AS changes FROM c GROUP BY 1),
h AS (SELECT hour, COALESCE(changes, 0) AS changes, COALESCE(log_records, 0) AS log_records, COALESCE(log_errors, 0) AS log_errors FROM ch FULL JOIN lh USING (hour)),
w AS (SELECT hour, COUNT(*) AS waiting, epoch_us(hour + INTERVAL 1 HOUR) - epoch_us(MIN(ts)) AS lag
      FROM h JOIN c ON ts < hour + INTERVAL 1 HOUR AND arrived_at >= hour + INTERVAL 1 HOUR GROUP BY hour)
SELECT hour, changes, COALESCE(waiting, 0), COALESCE(lag, 0) / 1e6, log_records, log_errors FROM h LEFT JOIN w USING (hour)
"""
