"""Differences between tables found by their hashes, and value distributions against exact ranks and counts."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from orderflow.operators.comparison import differing_ranges, differing_rows, hash_tree
from orderflow.operators.distributions import distributions, sketch_columns
from orderflow.sources.tables import ORDERS, scan_table


def test_every_kind_of_difference_is_found(spark):
    table = lambda *rows: spark.createDataFrame(rows, "k long, a string, b string")
    source = table((1, "a", None), (2, "é", "x"), (3, "c", "x"), (4, "d", "x"), (4, "d", "x"), (9_000_000, "e", "x"), (None, "f", "x"), (7, "g", "x"))
    copy = table((1, None, "a"), (2, "é", "x"), (3, "c", "x"), (3, "c", "x"), (4, "d", "x"), (5, "n", "x"), (None, "F", "x"), (7, "g", "x"))
    found = {r["k"]: r["difference"] for r in differing_rows(source, copy, "k").collect()}
    assert found == {1: "changed", 2: "changed", 3: "repeated", 4: "missing", 5: "extra", 9_000_000: "missing", None: "changed"}
    assert differing_rows(source, source.repartition(3), "k").isEmpty()
    assert differing_rows(source.limit(0), copy.limit(0), "k").isEmpty()


def test_only_ranges_that_differ_are_read(spark):
    source = spark.range(3_000_000).select(F.col("id").alias("k"), (F.col("id") * 7).alias("v"))
    copy = source.withColumn("v", F.when(F.col("k") == 2_500_000, 0).otherwise(F.col("v")))
    ranges = differing_ranges(hash_tree(source, "k"), hash_tree(copy, "k")).collect()
    assert [r["node"] for r in ranges] == [2_500_000 // 1024]


def _ranked(table, name):
    return sorted(str(r[0]) if r[0] is not None else None for r in table.select(F.col(name)).filter(F.col(name).isNotNull()).collect())


@pytest.mark.parametrize("parts", [1, 5])
def test_distributions_keep_their_error_bounds(spark, sf, parts):
    # Few rows at a time, so that sketches are summed up often; all values are read as text, whose order Python shares.
    table = scan_table(spark, sf, ORDERS).select(*(F.col(c).cast("string").alias(c) for c in ORDERS.column_names)).withColumn("nothing", F.lit(None).cast("string"))
    sketches = None
    for part in range(parts):  # sketches of new rows are put beside those of earlier ones
        new = sketch_columns(table.filter(F.pmod(F.xxhash64("order_id"), F.lit(parts)) == part), rows=50)
        sketches = new if sketches is None else sketches.union(new)
    found = {r["column_name"]: r for r in distributions(sketches, lambda column, _: column).collect()}
    assert (found["nothing"]["value_count"], found["nothing"]["bounds"], found["nothing"]["frequent"]) == (0, [], [])
    for name in ORDERS.column_names:
        values, row = _ranked(table, name), found[name]
        n = len(values)
        assert row["value_count"] == n and len(row["bounds"]) == 101
        assert (row["bounds"][0], row["bounds"][100]) == (values[0], values[-1])
        first, last = {}, {}
        for rank, value in enumerate(values, 1):
            first.setdefault(value, rank)
            last[value] = rank
        for i, value in enumerate(row["bounds"]):
            assert first[value] - 0.01 * n - 1 <= i * n / 100 <= last[value] + 0.01 * n + 1
        counts = Counter(values)
        assert {v for v, c in counts.items() if c >= 0.02 * n} <= set(row["frequent"]) <= {v for v, c in counts.items() if c >= 0.01 * n}
        assert all(abs(counts[v] - c) <= 0.005 * n for v, c in zip(row["frequent"], row["frequent_rows"]))
        assert row["frequent_rows"] == sorted(row["frequent_rows"], reverse=True)
