"""Tables kept in versions: buckets, bitmaps of removed rows, and jobs that stop between writing rows and publishing them."""

from pyspark.sql import functions as F

from orderflow.plans.loads import undo_order_load
from orderflow.sources.tables import ORDERS, scan_table
from orderflow.sources.versions import BucketedTable, LayeredTable, complete_batches, paths_of
from tests.helpers import canonical


def _rows(df):
    return canonical([tuple(r) for r in df.collect()])


def test_a_batch_rewrites_the_buckets_it_touches(spark, tmp_root):
    table = BucketedTable(spark, tmp_root, "k long, v string", "k", 8)
    rows = spark.range(100).select(F.col("id").alias("k"), F.lit("old").alias("v"))
    table.write(rows, 0)
    touched = [row[0] for row in rows.filter("k = 7").select(table.bucket()).collect()]
    changed = table.read(0, touched).withColumn("v", F.when(F.col("k") == 7, "new").otherwise(F.col("v")))
    table.write(changed, 1, 0, touched)
    before, after = (dict(paths_of(spark, table.copy, version)) for version in (0, 1))
    assert [part for part in before if before[part] != after[part]] == [str(touched[0])]
    assert _rows(table.read(1)) == canonical([(k, "new" if k == 7 else "old") for k in range(100)])
    assert table.read(0).filter("v = 'new'").isEmpty()


def test_rows_without_a_published_version_do_not_count(spark, tmp_root):
    table = BucketedTable(spark, tmp_root, "k long, v string", "k", 4)
    rows = spark.range(10).select(F.col("id").alias("k"), F.lit("old").alias("v"))
    table.write(rows, 0)
    # A job that stops after writing a bucket leaves rows, but no version that names them.
    rows.withColumn("v", F.lit("half")).withColumn("bucket", table.bucket()).write.partitionBy("bucket").parquet(f"{table.rows}/batch=1")
    assert complete_batches(spark, table.copy) == [0] and table.read(0).filter("v = 'half'").isEmpty()
    table.write(rows.withColumn("v", F.lit("new")), 1, 0)
    assert table.read(1).filter("v = 'new'").count() == 10


def _differences(before, after):
    """Inserted, updated and deleted keys between two lists of rows with unique keys."""
    before, after = ({row[0]: tuple(row) for row in rows} for rows in (before, after))
    found = {k: "inserted" if k not in before else "deleted" if k not in after else "updated" for k in before.keys() | after.keys() if before.get(k) != after.get(k)}
    return {k: (change, before.get(k), after.get(k)) for k, change in found.items()}


def test_versions_are_compared_and_gone_back_to(spark, tmp_root):
    rows = spark.range(5000).select(F.col("id").alias("k"), F.when(F.col("id") % 7 > 0, F.col("id").cast("string")).alias("v"))
    rows.repartition(3).write.parquet(f"{tmp_root}/base")
    table = LayeredTable(spark, f"{tmp_root}/table", rows.schema, f"{tmp_root}/base")
    new = lambda first, last: spark.range(first, last).select(F.col("id").alias("k"), F.lit("new").alias("v"))
    table.commit(removed=table.located().filter("k % 100 = 1"), added=new(9000, 9020))
    table.commit(replaced=table.located().filter("k % 50 = 3 OR k = 9001").withColumn("v", F.lit(None).cast("string")))
    # Added and removed in between, and changed back to its first value.
    table.commit(removed=table.located().filter("k = 9002"), replaced=table.located().filter("k = 53").withColumn("v", F.lit("53")))
    states = [table.read(v).collect() for v in range(4)]
    compared = lambda a, b: {r.k: (r.change, r.before and tuple(r.before), r.after and tuple(r.after)) for r in table.changes("k", a, b).collect()}
    for a, b in ((0, 1), (0, 3), (1, 2), (2, 3), (3, 3)):
        assert compared(a, b) == _differences(states[a], states[b])
    table.compact()
    assert compared(0, 4) == _differences(states[0], states[3]) and compared(3, 4) == {}
    assert table.go_back(1) == 5
    assert _rows(table.read()) == canonical([tuple(r) for r in states[1]]) and compared(4, 5) == _differences(states[3], states[1])


def test_an_undone_load_leaves_the_tables_as_they_were(spark, sf):
    found = {r.table_name: r for r in undo_order_load(spark, sf).collect()}
    assert set(found) == {"Customers", "Products", "Orders", "Order Items"}
    assert found["Orders"].row_count == scan_table(spark, sf, ORDERS).count() and found["Orders"].inserted == 5000
    assert found["Products"].inserted == 500 and 0 < found["Products"].updated <= 200
    assert all(r.loaded_rows == r.row_count + r.inserted - r.deleted for r in found.values())
