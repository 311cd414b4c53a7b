"""Changes rolled up over days, pairs of days, fours and so on, for quick reads of a table as it stood far from its export.

A roll-up holds the last change of each key in its range of days. Any number of whole days since the export is made up of at most one range of
each length, so a read takes few roll-ups, each key once in each, and replays single changes of the last day only.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderflow.functions.expressions import ts_literal
from orderflow.operators.replay import considered_changes, latest_per_key
from orderflow.sources.versions import complete_batches, paths_of, publish

DAY = timedelta(days=1)


def ranges(days: int) -> list[tuple[int, int]]:
    """The fewest ranges that make up the first ``days`` days, as ``(level, number)``: days ``number * 2**level`` and on, ``2**level`` of them."""
    found, first = [], 0
    for level in reversed(range(days.bit_length())):
        if days >> level & 1:
            found.append((level, first >> level))
            first += 1 << level
    return found


class ChangeRollups:
    """Roll-ups in ``root`` of the changes after the export of last sequence number ``base_seq``, taken at ``start``.

    Version ``n`` covers the first ``n`` days after ``start``. Adding days writes the ranges that they complete, from ranges of half
    the length, and leaves all others as they are. Days are to be added when no more of their changes can arrive.
    """

    def __init__(self, spark: SparkSession, root: str, base_seq: int, start: datetime, key: str, image: list[str]):
        self.spark, self.root, self.versions = spark, root, f"{root}/versions"
        self.base_seq, self.start, self.key, self.image = base_seq, start, key, image

    def covered(self) -> int:
        """The number of days that are rolled up."""
        return max(complete_batches(self.spark, self.versions), default=0)

    def _since(self, changes: DataFrame, days: int) -> DataFrame:
        return considered_changes(changes, self.base_seq).filter(F.col("ts") >= ts_literal(self.start + days * DAY))

    def add(self, changes: DataFrame, days: int) -> None:
        """Roll up all changes until ``days`` days after the start; ``changes`` must hold those of the new days."""
        done = self.covered()
        if days <= done:
            return
        paths = dict(paths_of(self.spark, self.versions, done)) if done else {}
        passed = F.timestamp_diff("DAY", ts_literal(self.start), F.col("ts"))
        rows = self._since(changes, done).filter(F.col("ts") < ts_literal(self.start + days * DAY)).withColumn("range", passed)
        schema = rows.select(self.key, "seq", "op", *self.image).schema
        for level in range(days.bit_length()):
            new = range(done >> level, days >> level)
            if not new:
                break
            if level:  # from both halves of each range
                names = (f"{level - 1}/{half}" for half in range(2 * new.start, 2 * new.stop))
                halves = [paths[name] for name in names if name in paths]
                if not halves:
                    break
                half = F.regexp_extract("_metadata.file_path", r"/range=(\d+)/", 1).cast("int")
                rows = self.spark.read.schema(schema).parquet(*halves).withColumn("range", F.shiftright(half, 1))
            last = rows.groupBy("range", self.key).agg(F.max_by(F.struct("seq", "op", *self.image), "seq").alias("last"))
            folder = f"{self.root}/rows/batch={days}/level={level}"
            last = last.select("range", self.key, "last.*").repartitionByRange("range", self.key)
            last.write.mode("overwrite").partitionBy("range").parquet(folder)
            written = {row[0] for row in self.spark.read.schema("range int").parquet(folder).distinct().collect()}
            paths.update({f"{level}/{number}": f"{folder}/range={number}" for number in written})
        publish(self.spark, self.versions, days, sorted(paths.items()))

    def as_of(self, base: DataFrame, changes: DataFrame, target: datetime) -> DataFrame:
        """The table at ``target`` (inclusive), from its rows at the export, roll-ups and the ``changes`` after them."""
        done = self.covered()
        days = max(0, min(done, (target - self.start) // DAY))
        paths = dict(paths_of(self.spark, self.versions, done)) if days else {}
        moves = self._since(changes, days).filter(F.col("ts") <= ts_literal(target)).select(self.key, "seq", "op", *self.image)
        rolled = [paths[name] for name in (f"{level}/{number}" for level, number in ranges(days)) if name in paths]
        if rolled:
            moves = moves.union(self.spark.read.schema(moves.schema).parquet(*rolled))
        latest = latest_per_key(base, moves, self.key, self.image, self.base_seq)
        return latest.filter(F.col("op") == "upsert").select(self.key, *self.image)
