"""Shipped server log lines to typed records.

A line is well formed when, after stripping surrounding blanks and tabs, it is a single JSON object. Its fields
``level, ts, logger, msg, logging_pod`` are read as text (absent ones NULL, extra ones ignored) and ``ts`` - an
ISO-8601 UTC time ending in ``Z``, with or without microseconds - becomes a ``timestamp_ntz`` in UTC. Anything
else (cut short, plain text, trailing text) is malformed: its parsed fields are NULL and ``raw`` keeps the line.
Each line is parsed as the only element of a JSON array, so that text after the object makes it malformed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LOG_FIELDS = ["level", "ts", "logger", "msg", "logging_pod"]
_JSON_SCHEMA = "array<struct<level: string, ts: string, logger: string, msg: string, logging_pod: string>>"
TS_FORMAT = "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]'Z'"

RECORD_COLUMNS = ["log_offset", "pod", "level", "ts", "logger", "msg", "logging_pod", "malformed", "raw"]


def parse_ts(text: Column) -> Column:
    """An ISO-8601 UTC text with a trailing ``Z`` as ``timestamp_ntz`` (NULL when it does not parse)."""
    return F.try_to_timestamp(text, F.lit(TS_FORMAT)).cast("timestamp_ntz")


def parse_lines(lines: DataFrame) -> DataFrame:
    """``log_offset, pod, line`` rows to ``log_offset, pod, level, ts, logger, msg, logging_pod, malformed, raw``."""
    stripped = F.trim(F.col("line"), F.lit(" \t"))
    parsed = lines.withColumn("_s", stripped).withColumn(
        "_a", F.from_json(F.concat(F.lit("["), F.col("_s"), F.lit("]")), _JSON_SCHEMA, {"allowSingleQuotes": "false"})
    )
    parsed = parsed.withColumn("_j", F.get("_a", F.lit(0)))
    ok = (
        (F.size("_a") == 1)
        & F.col("_j").isNotNull()
        & F.col("_s").startswith("{")
        & F.col("_s").endswith("}")
    )

    def field(name: str) -> Column:
        return F.when(F.col("_ok"), F.col(f"_j.{name}"))

    return parsed.withColumn("_ok", F.coalesce(ok, F.lit(False))).select(
        "log_offset",
        "pod",
        field("level").alias("level"),
        parse_ts(field("ts")).alias("ts"),
        field("logger").alias("logger"),
        field("msg").alias("msg"),
        field("logging_pod").alias("logging_pod"),
        (~F.col("_ok")).alias("malformed"),
        F.when(~F.col("_ok"), F.col("line")).alias("raw"),
    )
