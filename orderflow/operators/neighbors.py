"""The previous or next row of the same key in sequence order, without putting a whole key into one task.

A window partitioned by the key alone sends every row of a key to one task, so a key that holds a large share of
a change history becomes one huge sort. Here each key's rows are cut into chunks of its sequence range
(``floor(seq / chunk_size)``). The window runs per (key, chunk), which bounds every window group by the chunk
size; only the first (or last) row of a chunk has its neighbour outside the chunk, and it takes it from the
adjacent non-empty chunk of the same key, found with a window over a per-chunk summary of one row per
(key, chunk). Hot keys are spread over as many tasks as they have chunks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_CHUNK = 1 << 20
_NULL_FIRST = -(2**63)


def with_neighbor(
    df: DataFrame,
    key: str,
    seq: str,
    cols: list[str],
    direction: str = "previous",
    prefix: str = "prev_",
    chunk_size: int = DEFAULT_CHUNK,
) -> DataFrame:
    """``df`` plus ``prefix + c`` for each ``c`` in ``cols``, taken from the neighbouring row of the same key.

    Rows of a key are ordered by ``seq`` ascending with NULL first; ``seq`` is an integer column that is unique
    within a key (at most one NULL per key); ``key`` is a numeric or string column. ``direction`` is ``previous``
    or ``next``; a row without a neighbour gets NULLs. A NULL key is a key of its own, as in a window.
    """
    if direction not in ("previous", "next"):
        raise ValueError("direction must be 'previous' or 'next'")
    previous = direction == "previous"
    kind = dict(df.dtypes)[key]
    filler = F.lit("") if kind == "string" else F.lit(0).cast(kind)
    # A plain equi-join on (stand-in key, null flag, chunk) keeps the window's partitioning and order, so the
    # large side is not shuffled or sorted again; a NULL key stays a key of its own through the flag.
    order = F.coalesce(F.col(seq).cast("bigint"), F.lit(_NULL_FIRST))
    staged = (
        df.withColumn("_kn", F.col(key).isNull())
        .withColumn("_kv", F.coalesce(F.col(key), filler))
        .withColumn("_ord", order)
        .withColumn("_chunk", F.floor(F.col("_ord") / F.lit(chunk_size)).cast("bigint"))
    )
    image = F.struct(*[F.col(c) for c in cols])
    parts = ["_kv", "_kn", "_chunk"]

    inner = Window.partitionBy(*parts).orderBy("_ord")
    shift = F.lag if previous else F.lead
    local = staged.withColumn("_near", shift(image).over(inner)).withColumn(
        "_inside", shift(F.col("_ord")).over(inner).isNotNull()
    )

    edge = F.max_by if previous else F.min_by
    summary = staged.groupBy(*parts).agg(edge(image, "_ord").alias("_edge"))
    across = Window.partitionBy("_kv", "_kn").orderBy("_chunk")
    carried = summary.select(*parts, shift("_edge").over(across).alias("_carry"))

    joined = local.join(carried, on=parts, how="inner")
    near = F.when(F.col("_inside"), F.col("_near")).otherwise(F.col("_carry"))
    return joined.withColumn("_n", near).select(
        *df.columns, *[F.col("_n").getField(c).alias(prefix + c) for c in cols]
    )
