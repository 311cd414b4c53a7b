"""Edge cases of single jobs: mismatched files, odd partition values, exact rounding, strict log lines, hot keys, series ends."""

import re
from datetime import datetime, timedelta
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from orderflow.operators.asof import running_sum, totals_at_or_before
from orderflow.operators.constraints import check_unique
from orderflow.operators.identity import assign_identity
from orderflow.operators.series import generate_series
from orderflow.plans.layout import cluster_table, read_clustered
from orderflow.plans.reports import sales_by_category
from orderflow.sources.logs import parse_lines
from orderflow.sources.tables import CHANGES_SCHEMA, ORDERS, read_declared
from orderflow.streaming import jobs


def test_every_file_must_match_the_schema(spark, tmp_root):
    for extra, problem in (("CAST(2 AS long) AS a", "missing column b"), ("CAST(2 AS int) AS a, 'y' AS b", "column a is int")):
        path = f"{tmp_root}/{abs(hash(problem))}"
        spark.sql("SELECT CAST(1 AS long) AS a, 'x' AS b").coalesce(1).write.parquet(path)
        read_declared(spark, path, "a long, b string").collect()
        spark.sql(f"SELECT {extra}").coalesce(1).write.mode("append").parquet(path)
        with pytest.raises(ValueError, match=problem):
            read_declared(spark, path, "a long, b string")


def test_clustering_keeps_every_status(spark, tmp_root):
    statuses = ["", None, "007", "is x", "a/b=c", " shipped", "NaN", "zurückgegeben", "a+b%20"]
    rows = [(i, i, datetime(2024, 1, 1 + i), Decimal("1.50"), s) for i, s in enumerate(statuses)]
    cluster_table(spark.createDataFrame(rows, ORDERS.schema), f"{tmp_root}/t", "status", "order_date")
    back = read_clustered(spark, f"{tmp_root}/t", ORDERS, "status")
    assert sorted(back.collect(), key=lambda r: r["order_id"]) == rows
    one = back.filter(F.col("status") == "007")
    assert [r["order_id"] for r in one.collect()] == [2]
    plan = one._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"PartitionFilters: \[[^\]]", plan)


def test_mean_is_rounded_once(spark):
    # 320,002 prices of 500.00 and one of 500.16: the mean ends in ...4999984, which two roundings would turn up.
    products = spark.sql("SELECT CAST(1 AS long) AS product_id, 'Books' AS category")
    price = F.when(F.col("id") == 0, F.lit("500.16")).otherwise(F.lit("500.00")).cast("decimal(10,2)")
    lines = spark.range(320_003).select(F.lit(1).cast("long").alias("product_id"), F.lit(1).alias("quantity"), price.alias("unit_price"))
    exact = (Decimal("500.00") * 320_002 + Decimal("500.16")) / 320_003
    assert sales_by_category(products, lines).first()["avg_price"] == exact.quantize(Decimal("0.000001"), "ROUND_HALF_UP")


def test_only_one_json_object_is_a_log_line(spark):
    # Log lines made up for this test.
    lines = ['{"level":"info"}', "{'level':'info'}", '{"level":"a"} {"level":"b"}', '{"level":"a"},{"level":"b"}', '{"level":"a"} tail}', '[{"level":"a"}]', "{}", ""]
    table = spark.createDataFrame([(i, "p", line) for i, line in enumerate(lines)], "log_offset long, pod string, line string")
    assert [r["malformed"] for r in parse_lines(table).orderBy("log_offset").collect()] == [False, True, True, True, True, True, False, True]


def test_series_may_end_at_the_largest_number(spark):
    top = 2**63 - 1
    assert [r["i"] for r in generate_series(spark, top - 2, top).orderBy("i").collect()] == [top - 2, top - 1, top]


def test_numbering_with_a_hot_key_and_large_values(spark):
    rows = spark.range(20_000).select(F.when(F.col("id") % 2 == 0, F.lit(2**62)).otherwise(F.col("id")).alias("k"), F.col("id").alias("tie"))
    found = assign_identity(rows, ["k", "tie"], 10, "n").orderBy("k", "tie").collect()
    assert [r["n"] for r in found] == list(range(11, 20_011))


def test_totals_at_points(spark):
    rows = spark.createDataFrame([(1, 5), (2, -3), (2, 4), (None, 9), (7, 1)], "at long, w long")
    points = spark.createDataFrame([(0,), (2,), (2,), (6,), (7,), (None,)], "p long")
    assert dict(map(tuple, totals_at_or_before(rows, "at", points, "p", "n", "w").collect())) == {0: 0, 2: 6, 6: 6, 7: 7}
    assert running_sum(rows.limit(0), ["at"], F.col("w"), "n").collect() == []


def test_change_rate_counts_late_changes_of_open_windows(spark, tmp_root):
    start = datetime(2024, 1, 1)
    minutes = [[1, 50], [40, 58], [45, 45], [200]]  # the second and third batch are behind the watermark, in an open window
    seq = 0
    for batch in minutes:
        rows = []
        for minute in batch:
            seq += 1
            at = start + timedelta(minutes=minute)
            rows.append((seq, at, at, "delete", seq, None, None, None, None))
        spark.createDataFrame(rows + rows[:1], CHANGES_SCHEMA).coalesce(1).write.mode("append").parquet(f"{tmp_root}/feed")
    found = jobs.change_rate_stream(spark, f"{tmp_root}/feed", f"{tmp_root}/out", max_files=1).collect()
    assert {r["window_start"]: r["changes"] for r in found}[start] == 6


def test_a_hot_email_is_not_joined_in_one_task(spark):
    # Half of the rows share one email.
    email = F.when(F.col("id") % 2 == 0, "same").otherwise(F.col("id").cast("string"))
    found = check_unique(spark.range(20_000).select("id", email.alias("email")), "id", "email")
    assert found.count() == 10_000 and found.filter("occurrences <> 10000").count() == 0
    found.collect()
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan.split("Initial Plan")[0]
