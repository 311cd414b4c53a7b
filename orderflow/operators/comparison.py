"""Finding where two tables differ, from hashes over ranges of their keys.

Each range of ``LEAF_KEYS`` keys is summed up by its number of rows and the sum of their hashes, whatever their order. Ranges of ranges are summed up the same
way. The trees of two tables are compared from the top, and only rows of ranges that differ are compared one by one. A tree can be stored beside a table, which then
need not be read again to be compared.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LEAF_KEYS = 1024
#: Ranges of one level that make up one of the next.
FANOUT = 256
LEVELS = 3


def hash_tree(table: DataFrame, key: str) -> DataFrame:
    """``level, node, number, total`` for every range of keys, from level 0 (``LEAF_KEYS`` keys) up; rows without a key are in a node of their own."""
    columns = sorted(table.columns)
    # Nulls do not change a hash, so where they stand is hashed as well.
    row = F.xxhash64(*columns, *(F.isnull(c) for c in columns)).cast("decimal(38,0)")
    leaves = table.groupBy(F.floor(F.col(key) / LEAF_KEYS).alias("node")).agg(F.count("*").alias("number"), F.sum(row).alias("total"))
    levels = [leaves.select(F.lit(0).alias("level"), "node", "number", "total")]
    for level in range(1, LEVELS):
        node = F.floor(F.col("node") / FANOUT**level).alias("node")
        levels.append(leaves.groupBy(node).agg(F.sum("number").alias("number"), F.sum("total").alias("total")).select(F.lit(level).alias("level"), "node", "number", "total"))
    return reduce(DataFrame.union, levels)


def differing_ranges(left: DataFrame, right: DataFrame) -> DataFrame:
    """The leaves (column ``node``) in which two trees differ; a range is only looked at if the one around it differs."""
    found = None
    for level in reversed(range(LEVELS)):
        a, b = (tree.filter(F.col("level") == level).select("node", "number", "total") for tree in (left, right))
        if found is not None:
            inside = lambda t: F.floor(t["node"] / FANOUT).eqNullSafe(found["around"])
            a, b = (t.join(found, inside(t), "left_semi") for t in (a, b))
        sides = a.withColumn("side", F.lit(1)).union(b.withColumn("side", F.lit(-1)))
        apart = sides.groupBy("node").agg(F.sum(F.col("number") * F.col("side")).alias("number"), F.sum(F.col("total") * F.col("side")).alias("total"))
        found = apart.filter("number <> 0 OR total <> 0").select(F.col("node").alias("around"))
    return found.withColumnRenamed("around", "node")


def differing_rows(source: DataFrame, copy: DataFrame, key: str) -> DataFrame:
    """``key, difference`` for every key whose rows differ between ``source`` and ``copy``, which have the same columns.

    ``missing``: the copy lacks the key, or holds its row less often; ``extra``: only the copy has the key; ``repeated``: the copy holds the same row more often;
    ``changed``: the rows have other values. NULL equals NULL, and text is compared exactly.
    """
    columns = source.columns
    ranges = differing_ranges(hash_tree(source, key), hash_tree(copy, key))
    within = lambda table: table.join(ranges, F.floor(table[key] / LEAF_KEYS).eqNullSafe(ranges["node"]), "left_semi").select(columns)
    sides = within(source).withColumns({"_source": F.lit(1), "_copy": F.lit(0)}).union(within(copy).withColumns({"_source": F.lit(0), "_copy": F.lit(1)}))
    rows = sides.groupBy(columns).agg(F.sum("_source").alias("_source"), F.sum("_copy").alias("_copy"))
    total = lambda condition: F.sum(F.when(condition, 1).otherwise(0))
    keys = rows.groupBy(key).agg(
        F.sum("_source").alias("source"), F.sum("_copy").alias("copy"),
        total((F.col("_source") == 0) | (F.col("_copy") == 0)).alias("other"),
        total(F.col("_copy") > F.col("_source")).alias("more"), total(F.col("_copy") < F.col("_source")).alias("less"))
    difference = (
        F.when(F.col("copy") == 0, "missing").when(F.col("source") == 0, "extra").when(F.col("other") > 0, "changed")
        .when(F.col("more") > 0, "repeated").when(F.col("less") > 0, "missing"))
    return keys.select(key, difference.alias("difference")).filter("difference IS NOT NULL")
