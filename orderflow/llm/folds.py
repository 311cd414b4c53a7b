"""Splits of labelled rows: which rows a model may learn from, and bounded samples of them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def in_fold(id_column: str, folds: int, fold: int) -> Column:
    """Whether crc32 of the id's decimal text leaves the remainder ``fold``; false without an id."""
    return F.coalesce(F.pmod(F.crc32(F.col(id_column).cast("string").cast("binary")), F.lit(folds)) == fold, F.lit(False))


def about(rows: DataFrame, most: int, id_column: str) -> DataFrame:
    """All of ``rows``, or if there are more than ``most``, about that many, chosen by a hash of their id."""
    share = most / max(most, rows.count())
    return rows.filter(F.pmod(F.xxhash64(F.lit("sample"), id_column), F.lit(1 << 30)) < int(share * (1 << 30)))
