"""Tables kept in versions, each of which names the files that it consists of.

A version is a small Parquet folder ``<folder>/batch=<number>`` of ``part, path`` rows, written after the files that it names. A version without
``_SUCCESS`` does not exist for readers, so a job that stops half-way changes nothing, and may write the same version again.
"""

from __future__ import annotations

import re
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from orderflow.operators.comparison import LEAF_KEYS, differing_ranges, hash_tree
from orderflow.session import checkpoint_root


def complete_batches(spark: SparkSession, folder: str, before: int | None = None) -> list[int]:
    """The numbers of all complete outputs ``<folder>/batch=<number>``, in order, or of those before one."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(folder)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(path):
        return []
    names = {status.getPath().getName(): status.getPath() for status in fs.listStatus(path)}
    found = [
        int(name.split("=", 1)[1]) for name, place in names.items()
        if name.startswith("batch=") and fs.exists(jvm.org.apache.hadoop.fs.Path(place, "_SUCCESS"))
    ]
    return sorted(n for n in found if before is None or n < before)


def publish(spark: SparkSession, folder: str, version: int, paths: list[tuple[str, str]]) -> None:
    """Write the version that consists of ``paths``, pairs of a part's name and a path."""
    spark.createDataFrame(paths, "part string, path string").coalesce(1).write.mode("overwrite").parquet(f"{folder}/batch={version}")


def paths_of(spark: SparkSession, folder: str, version: int) -> list[tuple[str, str]]:
    """The pairs that ``publish`` wrote."""
    return [tuple(row) for row in spark.read.schema("part string, path string").parquet(f"{folder}/batch={version}").collect()]


class BucketedTable:
    """A table dealt into ``buckets`` by a hash of its key, where each version writes only the buckets that it changes.

    ``root/rows/batch=<n>`` holds the buckets that version ``n`` wrote, and ``root/copy/batch=<n>`` names the current files of all.
    """

    def __init__(self, spark: SparkSession, root: str, schema: StructType | str, key: str, buckets: int):
        self.spark, self.rows, self.copy = spark, f"{root}/rows", f"{root}/copy"
        self.schema, self.key, self.buckets = schema, key, buckets

    def bucket(self) -> Column:
        return F.pmod(F.xxhash64(self.key), F.lit(self.buckets)).cast("int")

    def write(self, rows: DataFrame, version: int, previous: int | None = None, touched: list[int] | None = None) -> None:
        """Publish ``version``: the ``touched`` buckets (default: all) hold ``rows``, the others are as in ``previous``."""
        touched = list(range(self.buckets)) if touched is None else touched
        folder = f"{self.rows}/batch={version}"
        dealt = rows.withColumn("bucket", self.bucket())
        dealt.repartition("bucket").write.partitionBy("bucket").mode("overwrite").parquet(folder)
        files = self.spark.read.schema("bucket int").parquet(folder).inputFiles()
        written = {int(found[1]) for found in (re.search(r"/bucket=(\d+)/", file) for file in files) if found}
        kept = {} if previous is None else {int(part): path for part, path in paths_of(self.spark, self.copy, previous)}
        kept = {part: path for part, path in kept.items() if part not in touched}
        kept.update({part: f"{folder}/bucket={part}" for part in written})
        publish(self.spark, self.copy, version, [(str(part), path) for part, path in sorted(kept.items())])

    def read(self, version: int, touched: list[int] | None = None) -> DataFrame:
        """The rows of a version, or of some of its buckets."""
        paths = [path for part, path in paths_of(self.spark, self.copy, version) if touched is None or int(part) in touched]
        return self.spark.read.schema(self.schema).parquet(*paths) if paths else self.spark.createDataFrame([], self.schema)


class LayeredTable:
    """A table whose updates and deletes write changed rows only.

    It starts as the files at ``base``, which are never written to. Later versions add files of new and changed rows and bitmaps of the rows that no longer count, one
    64-bit word for 64 rows of a file. Reading leaves those rows out. The bitmaps should stay small enough to go to every task, so once more than
    ``most_removed`` rows are out, the next version writes the table anew.

    Files of earlier versions stay, so these can be read, compared and gone back to.
    """

    def __init__(self, spark: SparkSession, root: str, schema: StructType, base: str, most_removed: int = 250_000):
        checkpoint_root(spark)
        self.spark, self.root, self.schema, self.most_removed = spark, root, schema, most_removed
        self.versions = f"{root}/versions"
        if not complete_batches(spark, self.versions):
            publish(spark, self.versions, 0, [("rows", base)])

    def latest(self) -> int:
        return complete_batches(self.spark, self.versions)[-1]

    def _marks(self, paths: list[str]) -> DataFrame:
        return self.spark.read.schema("file string, word long, bits long").parquet(*paths)

    def located(self, version: int | None = None) -> DataFrame:
        """The rows with their places: columns ``_file`` and ``_row`` besides the table's own."""
        return self._placed(paths_of(self.spark, self.versions, self.latest() if version is None else version))

    def _placed(self, layers: list[tuple[str, str]]) -> DataFrame:
        rows = self.spark.read.schema(self.schema).parquet(*(path for part, path in layers if part == "rows"))
        rows = rows.select(*self.schema.names, F.col("_metadata.file_name").alias("_file"), F.col("_metadata.row_index").alias("_row"))
        removed = [path for part, path in layers if part == "removed"]
        return self._marked(rows, removed, "left").filter("_out IS NOT TRUE").drop("_out") if removed else rows

    def _marked(self, rows: DataFrame, removed: list[str], how: str) -> DataFrame:
        """``rows`` with ``_out``, which is true for those that bitmaps name. Spark sends the bitmaps to every task while they are small."""
        marks = self._marks(removed).groupBy("file", "word").agg(F.bit_or("bits").alias("bits"))
        at = (F.col("_file") == F.col("file")) & (F.floor(F.col("_row") / 64) == F.col("word"))
        return rows.join(marks, at, how).select(*rows.columns, F.expr("getbit(bits, cast(_row % 64 AS int)) = 1").alias("_out"))

    def read(self, version: int | None = None) -> DataFrame:
        return self.located(version).select(self.schema.names)

    def commit(self, removed: DataFrame | None = None, replaced: DataFrame | None = None, added: DataFrame | None = None) -> int:
        """Publish the next version: without the rows ``removed``, with those ``replaced`` holding new values, and with those ``added``.

        The first two are rows of ``located``. Returns the version's number.
        """
        latest = self.latest()
        version, layers = latest + 1, paths_of(self.spark, self.versions, latest)
        place = "_file string, _row long"
        changed, gone = f"{self.root}/rows/batch={version}", f"{self.root}/removed/batch={version}"
        nowhere = [F.lit(None).cast("string").alias("_file"), F.lit(None).cast("long").alias("_row")]
        new = [] if replaced is None else [replaced.select(*self.schema.names, "_file", "_row")]
        new += [] if added is None else [added.select(*self.schema.names, *nowhere)]
        if new:
            reduce(DataFrame.union, new).write.mode("overwrite").parquet(changed)
            layers.append(("rows", changed))
        places = [self.spark.read.schema(place).parquet(changed).filter("_row IS NOT NULL")] if replaced is not None else []
        places += [removed.select("_file", "_row")] if removed is not None else []
        if places:
            word = reduce(DataFrame.union, places).groupBy(F.col("_file").alias("file"), F.floor(F.col("_row") / 64).alias("word"))
            word.agg(F.expr("bit_or(shiftleft(1L, cast(_row % 64 AS int)))").alias("bits")).write.mode("overwrite").parquet(gone)
            layers.append(("removed", gone))
        marks = [path for part, path in layers if part == "removed"]
        publish(self.spark, self.versions, version, layers)
        if marks and self._removed(marks) > self.most_removed:
            self.compact()
        return version

    def go_back(self, version: int) -> int:
        """Publish the next version with the rows of an earlier one. No row is written."""
        latest = self.latest()
        publish(self.spark, self.versions, latest + 1, paths_of(self.spark, self.versions, version))
        return latest + 1

    def changes(self, key: str, since: int, version: int | None = None) -> DataFrame:
        """What differs between version ``since`` and a later one: ``key, change, before, after``, the last two being rows.

        ``change`` is ``inserted``, ``updated`` or ``deleted``. Where a key stands in several rows, only those that differ count. Only rows that were
        written or removed in between are compared. If the table was written anew or went back, the ranges of keys that differ are.
        """
        first, last = (paths_of(self.spark, self.versions, v) for v in (since, self.latest() if version is None else version))
        new = [layer for layer in last if layer not in first]
        names = self.schema.names
        if set(first) <= set(last):
            files, removed = [layer for layer in new if layer[0] == "rows"], [path for part, path in new if part == "removed"]
            none = self.spark.createDataFrame([], self.schema)
            before = self._marked(self._placed(first), removed, "inner").filter("_out") if removed else none
            after = self._placed(files + [layer for layer in last if layer[0] == "removed"]) if files else none
        else:
            before, after = self._placed(first), self._placed(last)
            ranges = differing_ranges(*(hash_tree(rows.select(names), key) for rows in (before, after)))
            before, after = (rows.join(ranges, F.floor(rows[key] / LEAF_KEYS).eqNullSafe(ranges["node"]), "left_semi") for rows in (before, after))
        sides = before.select(*names, F.lit(-1).alias("_side")).union(after.select(*names, F.lit(1).alias("_side")))
        rows = sides.groupBy(names).agg(F.sum("_side").alias("_side")).filter("_side <> 0")
        image = lambda side: F.max(F.when(side, F.struct(names)))
        keys = rows.groupBy(key).agg(image(F.col("_side") < 0).alias("before"), image(F.col("_side") > 0).alias("after"))
        change = F.when(F.col("before").isNull(), "inserted").when(F.col("after").isNull(), "deleted").otherwise("updated")
        return keys.select(key, change.alias("change"), "before", "after")

    def written(self, version: int) -> DataFrame:
        """The new and changed rows that ``commit`` wrote for a version."""
        return self.spark.read.schema(self.schema).parquet(f"{self.root}/rows/batch={version}")

    def _removed(self, paths: list[str]) -> int:
        return self._marks(paths).agg(F.coalesce(F.sum(F.bit_count("bits")), F.lit(0))).first()[0]

    def compact(self) -> int:
        """Publish the next version: the same rows in new files, without bitmaps."""
        version = self.latest() + 1
        path = f"{self.root}/rows/batch={version}"
        self.read().write.mode("overwrite").parquet(path)
        publish(self.spark, self.versions, version, [("rows", path)])
        return version
