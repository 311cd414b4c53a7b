"""Orders along a space-filling curve: how many files a filter on one column has to open."""

from datetime import datetime

from pyspark.sql import functions as F

from orderflow.operators.curve import curve_place
from orderflow.plans.layout import run_cluster_orders_by_curve


def test_a_filter_on_any_column_skips_most_files(spark, sf, tmp_root):
    table = run_cluster_orders_by_curve(spark, sf, f"{tmp_root}/orders", files=512)
    columns = ["status", "order_date", "customer_id"]
    extremes = table.groupBy("_metadata.file_name").agg(*[f(c).alias(f"{n}_{c}") for c in columns for n, f in (("lo", F.min), ("hi", F.max))])
    files = extremes.collect()
    assert len(files) > 400
    shares = {}
    for column, value in (("status", "pending"), ("order_date", datetime(2023, 8, 17)), ("customer_id", 1234)):
        opened = sum(row[f"lo_{column}"] is not None and row[f"lo_{column}"] <= value <= row[f"hi_{column}"] for row in files)
        shares[column] = opened / len(files)
    assert all(0 < share <= 0.35 for share in shares.values()), shares


def test_places_without_values(spark):
    rows = spark.createDataFrame([(None, None), (None, 3)], "a string, b long")
    nothing, three = (r[0] for r in rows.orderBy("b").select(curve_place(rows, ["a", "b"])).collect())
    assert nothing == 0 < three
    assert rows.limit(0).select(curve_place(rows.limit(0), ["a", "b"])).collect() == []
