"""Exact uniform sampling without replacement, reproducible by seed and independent of partitioning.

Every row gets a keyed uniform draw ``u`` (see ``orderflow.functions.expressions.uniform``); the sample is the
``n`` rows with the smallest ``(u, key)``. Because the draws are independent and identically distributed, every
subset of size ``n`` is equally likely, and because they are keyed, the same seed selects the same rows on any
partitioning or retry.

Small samples are planned as ``TakeOrderedAndProject`` (a per-task heap of ``n`` rows). Large samples would push
too many rows through the final merge task, so they instead locate the exact cut-off draw with a few histogram
passes over the draws (each pass is a partial aggregation into a fixed number of buckets) and then select by a
plain filter, which stays fully parallel.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderflow.functions.expressions import uniform

# Largest sample taken through a single ordered merge; larger ones use the histogram cut-off.
SMALL_SAMPLE_ROWS = 200_000
# Histogram resolution of one refinement pass of the cut-off search.
HISTOGRAM_BUCKETS = 1 << 14

# Sample sizes up to this bound are joined back by broadcasting the sampled keys.
BROADCAST_SAMPLE_ROWS = 1_000_000


def with_draw(df: DataFrame, key: str, seed: int, tag: str, name: str = "_u") -> DataFrame:
    return df.withColumn(name, uniform(seed, tag, key))


def sample_rows(df: DataFrame, key: str, n: int, seed: int, tag: str = "sample") -> DataFrame:
    """Exactly ``min(n, rows)`` rows of ``df`` chosen uniformly without replacement (``key`` must be unique)."""
    if n <= 0:
        return df.limit(0)
    drawn = with_draw(df, key, seed, tag)
    if n <= SMALL_SAMPLE_ROWS:
        return drawn.orderBy("_u", key).limit(n).drop("_u")
    return _sample_by_cutoff(drawn, key, n).drop("_u")


def sample_keys(df: DataFrame, key: str, n: int, seed: int, tag: str = "sample") -> DataFrame:
    """The keys of ``sample_rows``: a single-column DataFrame."""
    return sample_rows(df.select(key), key, n, seed, tag)


def _sample_by_cutoff(drawn: DataFrame, key: str, n: int) -> DataFrame:
    lo, hi = 0.0, 1.0
    remaining = n
    taken = F.lit(False)
    while True:
        width = (hi - lo) / HISTOGRAM_BUCKETS
        in_range = (F.col("_u") >= F.lit(lo)) & (F.col("_u") < F.lit(hi))
        bucket = F.least(F.floor((F.col("_u") - F.lit(lo)) / F.lit(width)), F.lit(HISTOGRAM_BUCKETS - 1))
        counts = dict(
            drawn.filter(in_range).groupBy(bucket.alias("b")).count().collect()
        )
        if not counts:
            return drawn.filter(taken)
        cumulative = 0
        chosen = None
        for b in sorted(counts):
            if cumulative + counts[b] >= remaining:
                chosen = b
                break
            cumulative += counts[b]
        if chosen is None:  # fewer rows than requested: take everything in range
            return drawn.filter(taken | in_range)
        cut_lo = lo + chosen * width
        cut_hi = hi if chosen == HISTOGRAM_BUCKETS - 1 else lo + (chosen + 1) * width
        taken = taken | ((F.col("_u") >= F.lit(lo)) & (F.col("_u") < F.lit(cut_lo)))
        remaining -= cumulative
        if counts[chosen] <= SMALL_SAMPLE_ROWS or cut_hi - cut_lo <= 1e-15:
            boundary = (F.col("_u") >= F.lit(cut_lo)) & (F.col("_u") < F.lit(cut_hi))
            edge = drawn.filter(boundary).orderBy("_u", key).limit(remaining)
            return drawn.filter(taken).unionByName(edge)
        lo, hi = cut_lo, cut_hi


def flag_sampled(df: DataFrame, keys: DataFrame, key: str, n: int, flag: str = "_hit") -> DataFrame:
    """``df`` with a boolean column telling whether its key is among ``keys`` (a sample of at most ``n`` keys).

    The sampled key set is at most ``n`` rows, so it is broadcast when ``n`` is within the broadcast bound;
    beyond it the join is left to the planner.
    """
    marked = keys.select(key).withColumn(flag, F.lit(True))
    if n <= BROADCAST_SAMPLE_ROWS:
        marked = F.broadcast(marked)
    return df.join(marked, on=key, how="left").withColumn(flag, F.coalesce(F.col(flag), F.lit(False)))
