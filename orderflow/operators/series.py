"""Integer series: ``generate_series(lo, hi)`` and repeating each row once per series value.

Both ends are included and ``lo > hi`` gives no rows (Spark's ``sequence`` would count down instead, so that case
is handled before it is reached).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Values generated inline per input row; longer ranges are split into chunks of this size first.
CHUNK = 1 << 16


def generate_series(spark: SparkSession, lo: int, hi: int, name: str = "i") -> DataFrame:
    """Integers ``lo..hi`` inclusive as a distributed range (empty when ``lo > hi``)."""
    if lo > hi:
        return spark.range(0).select(F.col("id").alias(name))
    return spark.range(hi - lo + 1).select((F.lit(lo).cast("bigint") + F.col("id")).alias(name))


def repeat_rows(df: DataFrame, lo: int, hi: int, name: str = "i") -> DataFrame:
    """Each row of ``df`` once per integer ``lo..hi``, with the integer in column ``name``.

    Short ranges are expanded in place with ``explode(sequence(...))``, which streams through whole-stage code
    generation without a join or shuffle. Long ranges (billions of values) are first expanded into chunk starts,
    spread over the cluster, and only then expanded within each chunk, so no task materialises a large array.
    """
    if lo > hi:
        return df.withColumn(name, F.lit(None).cast("bigint")).limit(0)
    length = hi - lo + 1
    if length <= CHUNK:
        return df.withColumn(name, F.explode(F.sequence(F.lit(lo).cast("bigint"), F.lit(hi).cast("bigint"))))
    chunks = -(-length // CHUNK)
    starts = df.withColumn(
        "_chunk", F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(chunks - 1).cast("bigint")))
    )
    spread = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))
    starts = starts.repartition(max(spread, 1))
    first = F.lit(lo).cast("bigint") + F.col("_chunk") * F.lit(CHUNK)
    # Compared before anything is added, so that a range may end at the largest 64-bit number.
    last = F.when(first > F.lit(hi - CHUNK + 1), F.lit(hi).cast("bigint")).otherwise(first + F.lit(CHUNK - 1))
    return starts.withColumn(name, F.explode(F.sequence(first, last))).drop("_chunk")
