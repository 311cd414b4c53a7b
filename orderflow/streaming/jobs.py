"""Structured Streaming jobs over the change feed, the sign-up feed and the shipped server logs.

Sources are folders (or glob patterns) of Parquet files read with a declared schema, so new files are picked up as
they land. Every job keeps a checkpoint under its output folder and can be stopped and restarted: the file source
and the checkpoint give exactly-once input, and every ``foreachBatch`` sink writes its batch to a path named by the
batch id, so a batch replayed after a failure overwrites its own output instead of applying twice.

``run_to_completion`` drives a query with ``availableNow`` (all data present now, in as many micro-batches as the
source limits allow) and returns when it is done.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import _parse_datatype_string

from orderflow.operators.replay import ORDER_IMAGE, keep_latest
from orderflow.plans.maintenance import apply_signups, merge_summaries, summarize_signups
from orderflow.operators.replay import BASE_SNAPSHOT_ID, snapshot_info
from orderflow.plans.generators import DEFAULT_NOW
from orderflow.session import scratch_path, use_utc
from orderflow.sources.logs import RECORD_COLUMNS, parse_lines
from orderflow.sources.tables import (
    CHANGES_SCHEMA,
    CUSTOMERS,
    ORDERS,
    SERVER_LOGS_SCHEMA,
    SIGNUPS_SCHEMA,
    path_exists,
    read_snapshots,
    scan_table,
)
from orderflow.sources.versions import BucketedTable, complete_batches

ARCHIVE_CODEC = "zstd"


def table_source(root: str, name: str) -> str:
    """A file-source path for the table ``name`` under ``root``.

    A glob rather than the plain path, because a streaming file source must be given a folder or a pattern; the
    pattern matches the table whether it is stored as one file or as a folder of files.
    """
    return f"{root.rstrip('/')}/{name}.parque[t]"


def read_stream(spark: SparkSession, source: str, schema: str, max_files: int | None = None) -> DataFrame:
    """A streaming DataFrame over the Parquet files at ``source`` (a folder or a glob pattern)."""
    use_utc(spark)
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(source)


def run_to_completion(query: StreamingQuery) -> None:
    """Wait for an ``availableNow`` query and re-raise its failure, if any."""
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise error


def latest_version(spark: SparkSession, folder: str) -> DataFrame | None:
    """The newest complete batch output under ``folder``, or ``None`` before the first batch."""
    done = complete_batches(spark, folder)
    return spark.read.parquet(f"{folder}/batch={done[-1]}") if done else None


# Change archive.


def archive_changes(spark: SparkSession, source: str, out: str, max_files: int | None = None) -> DataFrame:
    """Append the change stream to compressed Parquet files partitioned by commit date.

    No watermark and no de-duplication: every input row is archived exactly once, however late it arrives. The
    file sink's commit log and the checkpoint make a restart continue where it stopped. Returns the archive.
    """
    stream = read_stream(spark, source, CHANGES_SCHEMA, max_files).withColumn("change_date", F.to_date("ts"))
    query = (
        stream.writeStream.format("parquet")
        .option("path", f"{out}/data")
        .option("checkpointLocation", f"{out}/_checkpoint")
        .option("compression", ARCHIVE_CODEC)
        .partitionBy("change_date")
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )
    run_to_completion(query)
    return read_archive(spark, out)


def read_archive(spark: SparkSession, out: str) -> DataFrame:
    columns = _parse_datatype_string(CHANGES_SCHEMA).fieldNames()
    return spark.read.parquet(f"{out}/data").select(*columns, "change_date")


def archive_size_by_day(spark: SparkSession, out: str) -> DataFrame:
    """Stored bytes, files and rows of the change archive per commit date, from the file listing and the data."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.parquet").load(f"{out}/data")
    by_file = files.select(
        F.to_date(F.regexp_extract("path", r"change_date=(\d{4}-\d{2}-\d{2})", 1)).alias("change_date"),
        F.col("length").alias("bytes"),
    ).groupBy("change_date").agg(F.sum("bytes").cast("bigint").alias("stored_bytes"), F.count(F.lit(1)).alias("files"))
    rows = read_archive(spark, out).groupBy("change_date").agg(F.count(F.lit(1)).cast("bigint").alias("rows"))
    return by_file.join(rows, on="change_date", how="full").orderBy("change_date")


# Replicated copy of the orders table.


def apply_change_stream(
    spark: SparkSession,
    base: DataFrame,
    base_seq: int,
    source: str,
    out: str,
    max_files: int | None = None,
    buckets: int = 64,
) -> DataFrame:
    """Keep a readable copy of the orders table current from the change stream.

    The copy holds, per order, the row with the highest ``seq`` seen so far, deletes included as tombstones, so a late or replayed older change
    never overwrites a newer one. Orders are dealt into ``buckets`` by a hash of their key. Each micro-batch rewrites the buckets that it has changes
    for and publishes, at ``out/copy/batch=<id>``, a complete copy that takes the others from earlier batches. A batch that is
    replayed after a stop starts from the same copy as before, so nothing is applied twice. Returns the live rows of the newest copy.
    """
    use_utc(spark)
    columns = ["order_id", *ORDER_IMAGE]
    tagged = base.select("order_id", F.lit(int(base_seq)).cast("bigint").alias("seq"), F.lit("upsert").alias("op"), *ORDER_IMAGE)
    table = BucketedTable(spark, out, tagged.schema, "order_id", buckets)

    def merge(batch: DataFrame, batch_id: int) -> None:
        changes = batch.filter(F.col("seq") > F.lit(int(base_seq))).select(tagged.columns)
        earlier = complete_batches(spark, table.copy, before=batch_id)
        if not earlier:  # the first copy is written whole
            table.write(keep_latest(tagged.unionByName(changes), "order_id", ORDER_IMAGE), batch_id)
            return
        previous = earlier[-1]
        touched = [row[0] for row in changes.select(table.bucket()).distinct().collect()]
        known = table.read(previous, touched)
        table.write(keep_latest(known.unionByName(changes), "order_id", ORDER_IMAGE), batch_id, previous, touched)

    query = (
        read_stream(spark, source, CHANGES_SCHEMA, max_files)
        .writeStream.foreachBatch(merge)
        .option("checkpointLocation", f"{out}/_checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    run_to_completion(query)
    copies = complete_batches(spark, table.copy)
    return table.read(copies[-1]).filter("op = 'upsert'").select(*columns) if copies else base.select(*columns)


# Sign-up merges into customers.


def upsert_signup_stream(
    spark: SparkSession, customers: DataFrame, source: str, out: str, now: datetime, max_files: int | None = None
) -> DataFrame:
    """Merge the sign-up feed into customers batch by batch; each batch writes a new customers version.

    Files may arrive in any order. Each batch adds its sign-ups to the first and last one known per email (``out/emails/batch=<n>``), and makes
    ``out/customers/batch=<n>`` from the starting table ``customers`` and those. So the newest version, which is returned, is always
    what one merge of all sign-ups so far would give. New customers may get other keys in a later version if an earlier
    sign-up arrives only then. A replayed batch rewrites its own outputs only.
    """
    folder, emails = f"{out}/customers", f"{out}/emails"

    def merge(batch: DataFrame, batch_id: int) -> None:
        known = summarize_signups(batch)
        earlier = complete_batches(spark, emails, before=batch_id)
        if earlier:
            known = merge_summaries(spark.read.parquet(f"{emails}/batch={earlier[-1]}").unionByName(known))
        known.write.mode("overwrite").parquet(f"{emails}/batch={batch_id}")
        merged = spark.read.parquet(f"{emails}/batch={batch_id}")
        apply_signups(customers, merged, now).write.mode("overwrite").parquet(f"{folder}/batch={batch_id}")

    query = (
        read_stream(spark, source, SIGNUPS_SCHEMA, max_files)
        .writeStream.foreachBatch(merge)
        .option("checkpointLocation", f"{out}/_checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    run_to_completion(query)
    latest = latest_version(spark, folder)
    return customers if latest is None else latest


# Server logs.


def _unseen(rows: DataFrame, folder: str, batch_id: int, key: str = "log_offset") -> DataFrame:
    """The rows of a batch, one per key, without those whose key an earlier batch stored under ``folder``.

    Of the stored rows only keys between the batch's smallest and largest are read, so that a repeat is found however late it
    comes, and nothing is kept in memory between batches.
    """
    once = rows.dropDuplicates([key])
    if not path_exists(rows.sparkSession, folder):
        return once
    lowest, highest = rows.agg(F.min(key), F.max(key)).first()
    stored = rows.sparkSession.read.schema(f"{key} bigint, batch bigint").parquet(folder)
    earlier = stored.filter((F.col("batch") < batch_id) & F.col(key).between(lowest, highest))
    return once.join(earlier.select(key), on=key, how="left_anti")


def parse_log_stream(spark: SparkSession, source: str, out: str, max_files: int | None = None) -> DataFrame:
    """Parse shipped log lines into records; malformed lines also go to a quarantine.

    A line shipped twice (same ``log_offset``) is looked up among the records of earlier batches and dropped. Each batch writes its records to ``out/records/batch=<id>`` and its malformed lines to
    ``out/quarantine/batch=<id>``. Returns all records.
    """

    def sink(batch: DataFrame, batch_id: int) -> None:
        parsed = parse_lines(_unseen(batch, f"{out}/records", batch_id))
        parsed.write.mode("overwrite").parquet(f"{out}/records/batch={batch_id}")
        spark.read.parquet(f"{out}/records/batch={batch_id}").filter("malformed").select(
            "log_offset", "pod", "raw"
        ).write.mode("overwrite").parquet(f"{out}/quarantine/batch={batch_id}")

    lines = read_stream(spark, source, SERVER_LOGS_SCHEMA, max_files)
    query = (
        lines.writeStream.foreachBatch(sink)
        .option("checkpointLocation", f"{out}/_checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    run_to_completion(query)
    if not path_exists(spark, f"{out}/records"):
        return spark.createDataFrame([], _records_schema())
    return spark.read.parquet(f"{out}/records/batch=*").select(*RECORD_COLUMNS)


def _records_schema() -> str:
    return (
        "log_offset bigint, pod string, level string, ts timestamp_ntz, logger string, msg string, "
        "logging_pod string, malformed boolean, raw string"
    )


def log_errors_by_pod(
    spark: SparkSession, source: str, out: str, window: timedelta = timedelta(minutes=5), max_files: int | None = None
) -> DataFrame:
    """Streaming count of ``error`` records per shipping pod and five-minute window.

    No record is dropped for arriving late: each batch stores the offsets of its new lines under ``out/lines`` and writes
    what it adds to each window to ``out/updates/batch=<id>``. The count of a window is the sum over all batches.
    """
    interval = f"{int(window.total_seconds())} seconds"

    def sink(batch: DataFrame, batch_id: int) -> None:
        lines = parse_lines(_unseen(batch, f"{out}/lines", batch_id))
        error_time = F.when(~F.col("malformed") & (F.col("level") == "error"), F.col("ts"))
        lines.select("log_offset", "pod", error_time.alias("error_time")).write.mode("overwrite").parquet(f"{out}/lines/batch={batch_id}")
        errors = spark.read.parquet(f"{out}/lines/batch={batch_id}").filter("error_time IS NOT NULL")
        errors.groupBy("pod", F.window(F.col("error_time").cast("timestamp"), interval).alias("w")).agg(
            F.count(F.lit(1)).cast("bigint").alias("errors")
        ).select(
            "pod",
            F.col("w.start").cast("timestamp_ntz").alias("window_start"),
            F.col("w.end").cast("timestamp_ntz").alias("window_end"),
            "errors",
        ).write.mode("overwrite").parquet(f"{out}/updates/batch={batch_id}")

    query = (
        read_stream(spark, source, SERVER_LOGS_SCHEMA, max_files)
        .writeStream.foreachBatch(sink)
        .option("checkpointLocation", f"{out}/_checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    run_to_completion(query)
    if not path_exists(spark, f"{out}/updates"):
        return spark.createDataFrame([], "pod string, window_start timestamp_ntz, window_end timestamp_ntz, errors bigint")
    updates = spark.read.parquet(f"{out}/updates/batch=*")
    return (
        updates.groupBy("pod", "window_start", "window_end")
        .agg(F.sum("errors").cast("bigint").alias("errors"))
        .select("pod", "window_start", "window_end", "errors")
    )


# Windowed change rate with a watermark.


def change_rate_stream(
    spark: SparkSession,
    source: str,
    out: str,
    interval: timedelta = timedelta(hours=1),
    delay: timedelta = timedelta(minutes=10),
    max_files: int | None = None,
) -> DataFrame:
    """Changes per window of commit time, emitted once the watermark (largest ``ts`` minus ``delay``) passes.

    Repeated deliveries are dropped while their window is open (the state of a ``seq`` is kept as long as its window),
    changes arriving after their window closed are dropped, and each window is written once, in append mode. Returns the emitted windows.
    """
    changes = read_stream(spark, source, CHANGES_SCHEMA, max_files).withColumn("_event", F.col("ts").cast("timestamp"))
    delay_text = f"{int(delay.total_seconds())} seconds"
    counted = (
        changes.withWatermark("_event", delay_text)
        .select("seq", F.window("_event", f"{int(interval.total_seconds())} seconds").alias("w"))
        .dropDuplicates(["seq", "w"])
        .groupBy("w")
        .agg(F.count(F.lit(1)).cast("bigint").alias("changes"))
        .select(F.col("w.start").cast("timestamp_ntz").alias("window_start"), "changes")
    )
    query = (
        counted.writeStream.format("parquet")
        .option("path", f"{out}/windows")
        .option("checkpointLocation", f"{out}/_checkpoint")
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )
    run_to_completion(query)
    return spark.read.schema("window_start timestamp_ntz, changes bigint").parquet(f"{out}/windows")


# Alerts on lasting high change rates.


def high_rate_episodes(hours: DataFrame, factor: float = 1.0, lasting: int = 4) -> DataFrame:
    """Unbroken runs of at least ``lasting`` hours with more changes than ``factor`` times the mean of the 24 hours before each.

    ``hours`` has ``hour`` (hours since the epoch, once each) and ``changes``. Hours that it lacks between the first and last had no changes. The first 24 hours
    have no day before them and are never high. There is one row for each hour of the history, so the windows here are small.
    """
    span = hours.agg(F.min("hour").alias("low"), F.max("hour").alias("high")).filter("low IS NOT NULL")
    every = span.select(F.explode(F.sequence("low", "high")).alias("hour")).join(hours, "hour", "left").fillna(0, ["changes"])
    order = Window.orderBy("hour")
    day = order.rowsBetween(-24, -1)
    rated = every.select("hour", "changes", F.row_number().over(order).alias("place"), F.sum("changes").over(day).alias("before"))
    high = rated.filter((F.col("place") > 24) & (24 * F.col("changes") > factor * F.col("before")))
    runs = high.withColumn("run", F.col("hour") - F.row_number().over(order)).groupBy("run").agg(
        F.min("hour").alias("first"), F.max("hour").alias("last"), F.sum("changes").alias("changes"), F.max("changes").alias("peak_changes"))
    at = lambda hour: F.timestamp_seconds(hour * 3600).cast("timestamp_ntz")
    return runs.filter(F.col("last") - F.col("first") + 1 >= lasting).select(
        at(F.col("first")).alias("started_at"), at(F.col("first") + lasting).alias("alerted_at"), at(F.col("last") + 1).alias("ended_at"), "changes", "peak_changes")


def change_rate_alerts(
    spark: SparkSession, source: str, out: str, factor: float = 1.0, lasting: int = 4, max_files: int | None = None
) -> DataFrame:
    """Watch the change stream and raise one alert per episode of ``high_rate_episodes``.

    Each change counts once, in the hour of its ``ts``, however late or often it arrives. Each batch stores the changes that are new under ``out/changes``, and the
    alerts that it raises under ``out/alerts``, both under its own number. An episode that overlaps one of an earlier batch is known and raises no
    further alert, also after a restart, when late changes have moved its start. Returns the episodes as they are now.
    """
    use_utc(spark)
    counted, alerts = f"{out}/changes", f"{out}/alerts"

    def episodes() -> DataFrame:
        hours = spark.read.schema("seq bigint, hour bigint, batch bigint").parquet(counted).groupBy("hour").agg(F.count("*").alias("changes"))
        return high_rate_episodes(hours, factor, lasting)

    def watch(batch: DataFrame, batch_id: int) -> None:
        new = _unseen(batch.select("seq", "ts"), counted, batch_id, "seq")
        hour = F.floor(F.unix_seconds(F.col("ts").cast("timestamp")) / 3600).alias("hour")
        new.select("seq", hour).write.mode("overwrite").parquet(f"{counted}/batch={batch_id}")
        raised, earlier = episodes(), complete_batches(spark, alerts, before=batch_id)
        if earlier:
            known = spark.read.parquet(*(f"{alerts}/batch={n}" for n in earlier)).select(F.col("started_at").alias("since"), F.col("ended_at").alias("until"))
            raised = raised.join(F.broadcast(known), (F.col("started_at") < F.col("until")) & (F.col("since") < F.col("ended_at")), "left_anti")
        raised.write.mode("overwrite").parquet(f"{alerts}/batch={batch_id}")

    query = (
        read_stream(spark, source, CHANGES_SCHEMA, max_files)
        .writeStream.foreachBatch(watch)
        .option("checkpointLocation", f"{out}/_checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    run_to_completion(query)
    if not path_exists(spark, counted):
        return high_rate_episodes(spark.createDataFrame([], "hour bigint, changes bigint"), factor, lasting)
    return episodes()


# Runnable jobs over a folder of shop tables; outputs go to a new folder under the checkpoint root by default.


def run_archive_changes(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    return archive_changes(spark, table_source(root, "row_changes"), out or scratch_path(spark, "change_archive"))


def run_archive_size_by_day(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Archive the change stream, then measure the stored bytes per commit date."""
    folder = out or scratch_path(spark, "change_archive")
    archive_changes(spark, table_source(root, "row_changes"), folder)
    return archive_size_by_day(spark, folder)


def run_apply_change_stream(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    base = scan_table(spark, root, ORDERS)
    base_seq, _ = snapshot_info(read_snapshots(spark, root), BASE_SNAPSHOT_ID)
    return apply_change_stream(
        spark, base, int(base_seq), table_source(root, "row_changes"), out or scratch_path(spark, "order_copy")
    )


def run_upsert_signup_stream(
    spark: SparkSession, root: str, now: datetime = DEFAULT_NOW, out: str | None = None
) -> DataFrame:
    customers = scan_table(spark, root, CUSTOMERS)
    return upsert_signup_stream(
        spark, customers, table_source(root, "signups"), out or scratch_path(spark, "signup_merge"), now
    )


def run_parse_json_logs(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    return parse_log_stream(spark, table_source(root, "server_logs"), out or scratch_path(spark, "parsed_logs"))


def run_log_errors_by_pod_stream(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    return log_errors_by_pod(spark, table_source(root, "server_logs"), out or scratch_path(spark, "log_errors"))


def run_change_rate_alerts(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    return change_rate_alerts(spark, table_source(root, "row_changes"), out or scratch_path(spark, "rate_alerts"))


CHANGE_RATE_ALERTS_SQL = """
WITH c AS (SELECT date_trunc('hour', ts) AS hour, COUNT(DISTINCT seq) AS n FROM row_changes GROUP BY 1),
h AS (SELECT unnest(generate_series((SELECT MIN(hour) FROM c), (SELECT MAX(hour) FROM c), INTERVAL 1 HOUR)) AS hour),
r AS (SELECT hour, COALESCE(n, 0) AS n, row_number() OVER (ORDER BY hour) AS place,
             AVG(COALESCE(n, 0)) OVER (ORDER BY hour ROWS BETWEEN 24 PRECEDING AND 1 PRECEDING) AS mean
      FROM h LEFT JOIN c USING (hour)),
e AS (SELECT *, place - row_number() OVER (ORDER BY hour) AS run FROM r WHERE place > 24 AND n > mean)
SELECT MIN(hour), MIN(hour) + INTERVAL 4 HOUR, MAX(hour) + INTERVAL 1 HOUR, CAST(SUM(n) AS BIGINT), CAST(MAX(n) AS BIGINT)
FROM e GROUP BY run HAVING COUNT(*) >= 4
"""


def run_change_rate_stream(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    return change_rate_stream(spark, table_source(root, "row_changes"), out or scratch_path(spark, "change_rate"))


ARCHIVE_CHANGES_SQL = "SELECT *, CAST(ts AS DATE) AS change_date FROM row_changes"
