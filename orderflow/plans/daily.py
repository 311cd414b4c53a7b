"""Bringing customers and orders up to date day by day, with every day's version kept readable.

Each table is stored once, as rows with the days on which they held (``since``, the first, and ``until``, the first on which they no longer did; NULL stands
for before the first day and after the last). A day's version is a filter on those. All days are worked out together, from one event per row and day.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderflow.functions.expressions import ts_literal
from orderflow.operators.identity import assign_identity, high_water
from orderflow.operators.neighbors import with_neighbor
from orderflow.operators.replay import ORDER_IMAGE, considered_changes
from orderflow.plans.generators import DEFAULT_NOW
from orderflow.plans.history import base_tables
from orderflow.session import scratch_path, stored
from orderflow.sources.tables import CUSTOMERS, ORDERS, TableSpec, read_signups, scan_table

_FIRST_DAY = "DATE'1970-01-01'"


def _day(ts: str) -> F.Column:
    """The day of a timestamp, counted from 1970."""
    return F.datediff(F.to_date(ts), F.expr(_FIRST_DAY)).cast("bigint")


def order_events(orders: DataFrame, changes: DataFrame, base_seq: int) -> DataFrame:
    """Each order at the start (``day`` NULL) and at the end of every day on which it changed: ``order_id, day, live, row``."""
    image = F.struct(*ORDER_IMAGE)
    start = orders.select("order_id", F.lit(None).cast("bigint").alias("day"), F.lit(True).alias("live"), image.alias("row"))
    daily = considered_changes(changes, base_seq).groupBy("order_id", _day("ts").alias("day")).agg(
        F.max_by(F.struct((F.col("op") == "upsert").alias("live"), image.alias("row")), "seq").alias("last"))
    return start.union(daily.select("order_id", "day", "last.live", "last.row"))


def customer_events(customers: DataFrame, signups: DataFrame, now: datetime) -> DataFrame:
    """Each customer at the start and after every day on which their email signed up: ``customer_id, day, live, row``.

    A day's sign-ups rename all customers with exactly their email to the last name given, or add one customer with the first country given.
    """
    valid = signups.filter("name IS NOT NULL AND email IS NOT NULL")
    daily = stored(valid.groupBy("email", _day("received_at").alias("day")).agg(
        F.max_by("name", "signup_id").alias("new_name"), F.min("signup_id").alias("first_id"), F.min_by("country", "signup_id").alias("first_country")), "daily_signups")
    row = lambda name: F.struct(F.col(name).alias("name"), "email", "country", "created_at")
    start = customers.select("customer_id", F.lit(None).cast("bigint").alias("day"), row("name").alias("row"))
    renamed = customers.join(daily, "email").select("customer_id", "day", row("new_name").alias("row"))
    unknown = daily.join(customers.filter("email IS NOT NULL").select("email"), "email", "left_anti")
    first = unknown.groupBy("email").agg(F.min("day").alias("start"), F.min_by("first_id", "day").alias("first_id"), F.min_by("first_country", "day").alias("country"))
    numbered = assign_identity(first, ["start", "first_id"], high_water(customers, "customer_id"), "customer_id").drop("first_id")
    added = unknown.select("email", "day", "new_name").join(numbered.withColumn("created_at", ts_literal(now)), "email")
    events = start.union(renamed).union(added.select("customer_id", "day", row("new_name").alias("row")))
    return events.select("customer_id", "day", F.lit(True).alias("live"), "row")


def keep_versions(events: DataFrame, key: str, path: str) -> DataFrame:
    """Write the rows of ``events`` with the days on which they held to ``path``; returns, per day, rows ``inserted, changed, deleted``."""
    events = stored(with_neighbor(events, key, "day", ["live", "row"]), "daily_events")
    day = lambda c: F.date_add(F.expr(_FIRST_DAY), F.col(c).cast("int"))
    dated = with_neighbor(events.select(key, "day", "live", "row"), key, "day", ["day"], "next", "next_").filter("live")
    dated.select(key, "row.*", day("day").alias("since"), day("next_day").alias("until")).write.parquet(path)
    before, live = F.coalesce("prev_live", F.lit(False)), F.col("live")
    number = lambda condition: F.count(F.when(condition, 1))
    return events.filter("day IS NOT NULL").groupBy(day("day").alias("day")).agg(
        number(live & ~before).alias("inserted"), number(live & before & ~F.col("row").eqNullSafe(F.col("prev_row"))).alias("changed"),
        number(~live & before).alias("deleted"))


def version_on(spark: SparkSession, folder: str, spec: TableSpec, day: date) -> DataFrame:
    """A table as it was at the end of ``day``, from what ``refresh_shop_daily`` wrote."""
    held = (F.col("since").isNull() | (F.col("since") <= F.lit(day))) & (F.col("until").isNull() | (F.col("until") > F.lit(day)))
    return spark.read.parquet(f"{folder}/{spec.stored_as}_versions").filter(held).select(spec.column_names)


def refresh_shop_daily(spark: SparkSession, root: str, now: datetime = DEFAULT_NOW, out: str | None = None) -> DataFrame:
    """Apply the sign-ups and order changes of every day; one row per table and day on which its feed has rows.

    Writes all versions of both tables and the last ones, as tables of their own, under ``out``. A row that is back at its old state at the end of a day did
    not change on it.
    """
    out = out or scratch_path(spark, "daily_refresh")
    orders, changes, _, base_seq, _ = base_tables(spark, root)
    customers, signups = scan_table(spark, root, CUSTOMERS), read_signups(spark, root)
    jobs = (
        (CUSTOMERS, customers, customer_events(customers, signups, now), signups.select(F.to_date("received_at").alias("day"))),
        (ORDERS, orders, order_events(orders, changes, base_seq), changes.select(F.to_date("ts").alias("day"))),
    )
    reports = []
    for spec, start, events, feed in jobs:
        versions = f"{out}/{spec.stored_as}_versions"
        counts = keep_versions(events, spec.key, versions)
        spark.read.parquet(versions).filter("until IS NULL").select(spec.column_names).write.parquet(f"{out}/{spec.stored_as}.parquet")
        days = feed.distinct().join(counts, "day", "left").fillna(0)
        # One row for each day, so this window is small.
        grown = F.sum(F.col("inserted") - F.col("deleted")).over(Window.orderBy("day"))
        reports.append(days.select(
            F.lit(spec.stored_as).alias("table_name"), "day", "inserted", "changed", "deleted", (F.lit(start.count()) + grown).alias("rows_after")))
    return reports[0].union(reports[1])


REFRESH_SHOP_DAILY_SQL = """
WITH b AS (SELECT last_seq FROM snapshots WHERE snapshot_id = '20240101T000000'),
oe AS (SELECT order_id AS id, NULL AS day, TRUE AS live, row(customer_id, order_date, total_amount, status) AS r FROM purchases
       UNION ALL SELECT order_id, CAST(ts AS DATE), arg_max(op = 'upsert', seq), arg_max(row(customer_id, order_date, total_amount, status), seq)
       FROM row_changes WHERE seq > (SELECT last_seq FROM b) GROUP BY ALL),
d AS (SELECT email, CAST(received_at AS DATE) AS day, arg_max(name, signup_id) AS name FROM signups WHERE name IS NOT NULL AND email IS NOT NULL GROUP BY ALL),
ce AS (SELECT CAST(customer_id AS VARCHAR) AS id, NULL AS day, TRUE AS live, name AS r FROM shoppers
       UNION ALL SELECT CAST(customer_id AS VARCHAR), day, TRUE, d.name FROM d JOIN shoppers USING (email)
       UNION ALL SELECT email, day, TRUE, name FROM d WHERE email NOT IN (SELECT email FROM shoppers WHERE email IS NOT NULL)),
o AS (SELECT 'purchases' AS t, day, live, COALESCE(lag(live) OVER w, FALSE) AS was, r IS DISTINCT FROM lag(r) OVER w AS other FROM oe WINDOW w AS (PARTITION BY id ORDER BY day NULLS FIRST)),
c AS (SELECT 'shoppers' AS t, day, live, COALESCE(lag(live) OVER w, FALSE) AS was, r IS DISTINCT FROM lag(r) OVER w AS other FROM ce WINDOW w AS (PARTITION BY id ORDER BY day NULLS FIRST)),
n AS (SELECT t, day, COUNT(*) FILTER (live AND NOT was) AS i, COUNT(*) FILTER (live AND was AND other) AS ch, COUNT(*) FILTER (was AND NOT live) AS de
      FROM (SELECT * FROM o UNION ALL SELECT * FROM c) WHERE day IS NOT NULL GROUP BY ALL),
f AS (SELECT DISTINCT 'purchases' AS t, CAST(ts AS DATE) AS day FROM row_changes UNION ALL SELECT DISTINCT 'shoppers', CAST(received_at AS DATE) FROM signups)
SELECT t, day, COALESCE(i, 0), COALESCE(ch, 0), COALESCE(de, 0),
       CAST(CASE t WHEN 'purchases' THEN (SELECT COUNT(*) FROM purchases) ELSE (SELECT COUNT(*) FROM shoppers) END
            + SUM(COALESCE(i, 0) - COALESCE(de, 0)) OVER (PARTITION BY t ORDER BY day) AS BIGINT)
FROM f LEFT JOIN n USING (t, day)
"""
