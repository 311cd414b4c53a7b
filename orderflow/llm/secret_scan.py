"""Secrets in texts: known shapes, and strings that pass for random.

Known shapes are assignments to password-like names, access-key ids and long hexadecimal numbers. Any other long run of letters,
or of letters and digits, is tested for randomness under the smallest encoding that it fits: a chi-squared test of how evenly it uses the
alphabet, a runs test of letters against digits (without digits, of capitals against the rest), and a test of serial correlation, combined by Fisher's method. Ordinary words, paths and
numbers fail these tests. How clearly they fail depends on their length, so the limit below which a string is cleared as ordinary is set for each
range of lengths, with and without digits, by the Benjamini-Hochberg rule: of the strings so cleared, at most ``CLEARED_IN_ERROR`` are
expected to be random. A string of letters in one case is too much like a long word to pass.

Everything is a column expression; spans are given in characters, the end being exclusive.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderflow.llm.quality_rules import once

#: The shapes, in the order in which spans of equal start are listed, and the fewest characters of a match (of its value for
#: ``assign``).
ASSIGN = r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
SHAPES = {"assign": (ASSIGN, 12), "access": (r"AKIA[A-Z0-9]{14,}", 18), "hex": (r"[0-9a-f]{16,}", 16)}
RANDOM = "random"
KINDS = (*SHAPES, RANDOM)
#: Strings to test: at least 20 characters, letters among them.
CANDIDATE = r"(?<![A-Za-z0-9+/_-])(?=[0-9+/_-]*[A-Za-z])[A-Za-z0-9+/_-]{20,}"
CLEARED_IN_ERROR = 0.05
#: Lengths are told apart by the power of two that they reach, up to the last of these.
_LENGTHS = 8
_STEPS = 20


def _spans(text: Column, kind: str, pattern: str, value: int = 0, least: int = 0) -> Column:
    """All matches of ``pattern`` from the left as ``array<struct<start, kind, end, value>>``, with group ``value``.

    The lengths of the matches and of the texts between them add up to the places.
    """
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    values = F.regexp_extract_all(text, F.lit(pattern), F.lit(value)) if value else None
    empty = F.expr("CAST(array() AS array<struct<start: int, kind: int, end: int, value: string>>)")

    def placed(found: Column, values: Column, gaps: Column) -> Column:
        def step(state: Column, i: Column) -> Column:
            start = state["at"] + F.length(F.get(gaps, i))
            return once(start, lambda start: once(start + F.length(F.get(found, i)), lambda end: F.struct(
                end.alias("at"),
                F.concat(state["spans"], F.array(F.struct(
                    start.alias("start"), F.lit(KINDS.index(kind)).alias("kind"), end.alias("end"), F.get(values, i).alias("value")))).alias("spans"))))

        return F.aggregate(
            F.sequence(F.lit(0), F.size(found) - 1), F.struct(F.lit(0).alias("at"), empty.alias("spans")), step, lambda state: state["spans"])

    all_of = once(F.struct(found.alias("f"), (values if value else found).alias("v"), F.split(text, pattern, -1).alias("g")),
                  lambda x: F.when(F.size(x["f"]) > 0, placed(x["f"], x["v"], x["g"])).otherwise(empty))
    return F.when(text.rlike(pattern), F.filter(all_of, lambda s: F.length(s["value"]) >= least)).otherwise(empty)


def _two_sided(z: Column) -> Column:
    """The chance of a normal value at least as far from 0 as ``z``, by a logistic approximation good to 0.0002."""
    size = F.least(F.abs(z), F.lit(30.0))
    return 2 / (1 + F.exp(1.5976 * size + 0.070565 * size * size * size))


def _has_digits(value: Column) -> Column:
    return value.rlike("[0-9]")


def randomness(value: Column) -> Column:
    """The chance that a random string of the inferred encoding looks as ordered as ``value`` does."""
    number = lambda pattern: F.length(F.regexp_replace(value, pattern, "")).cast("double")
    runs = lambda pattern: F.length(F.regexp_replace(value, pattern, "x")).cast("double")
    # Without digits, capitals take their place, and the frequent letters are small ones.
    sizes = F.when(_has_digits(value), F.struct(
        F.length(value).cast("double").alias("n"), number("[^0-9]+").alias("marked"), number("[^etaoinshrETAOINSHR]+").alias("common"),
        runs("[0-9]+|[^0-9]+").alias("runs"), F.lit(10.0).alias("places"),
        # Letters of one case only leave out 26 characters of the alphabet.
        F.when(value.rlike("^[0-9a-fA-F]+$"), 16.0).when(value.rlike("[a-z]") & value.rlike("[A-Z]"), 62.0).otherwise(36.0).alias("alphabet"),
    )).otherwise(F.struct(
        F.length(value).cast("double").alias("n"), number("[^A-Z]+").alias("marked"), number("[^etaoinshr]+").alias("common"),
        runs("[A-Z]+|[^A-Z]+").alias("runs"), F.lit(26.0).alias("places"), F.lit(52.0).alias("alphabet")))

    def tested(s: Column) -> Column:
        n = s["n"]
        # The frequent letters of English take 9 places of each case; of the hexadecimal ones they are a and e.
        common = F.when(s["alphabet"] == 16, 2.0).when(s["alphabet"] == 62, 18.0).otherwise(9.0)
        share = lambda places: n * places / s["alphabet"]
        part = lambda seen, wanted: (seen - wanted) * (seen - wanted) / wanted
        uneven = (part(s["marked"], share(s["places"])) + part(s["common"], share(common))
                  + part(n - s["marked"] - s["common"], share(s["alphabet"] - s["places"] - common)))
        both = 2 * s["marked"] * (n - s["marked"])
        spread = F.sqrt(F.greatest(both * (both - n) / (n * n * (n - 1)), F.lit(0.01)))
        runs = (s["runs"] - both / n - 1) / spread
        return F.struct(n.alias("n"), F.exp(-F.least(uneven, F.lit(600.0)) / 2).alias("even"), _two_sided(runs).alias("runs"))

    codes = F.transform(F.split(value, ""), lambda c: F.ascii(c).cast("double"))
    total = lambda values: F.aggregate(values, F.lit(0.0), lambda a, b: a + b)

    def correlation(codes: Column) -> Column:
        def around(mean: Column) -> Column:
            square = total(F.transform(codes, lambda c: (c - mean) * (c - mean)))
            next_to = total(F.transform(codes, lambda c, i: (c - mean) * (F.coalesce(F.get(codes, i + 1), mean) - mean)))
            return F.sqrt(F.size(codes).cast("double")) * next_to / F.greatest(square, F.lit(1e-9))

        return once(total(codes) / F.size(codes), around)

    def combined(t: Column, serial: Column) -> Column:
        logs = -sum(F.log(F.greatest(p, F.lit(1e-200))) for p in (t["even"], t["runs"], serial))
        return once(logs, lambda x: F.exp(-x) * (1 + x + x * x / 2))

    return once(once(sizes, tested), lambda t: combined(t, _two_sided(once(codes, correlation))))


def _length_range(value: Column) -> Column:
    """The number of a string's range of lengths; it is negative for strings without digits."""
    length = F.least(F.floor(F.log2(F.length(value).cast("double"))), F.lit(_LENGTHS)).cast("int")
    return F.when(_has_digits(value), length).otherwise(-length)


def _candidates(text: Column) -> Column:
    return _spans(text, RANDOM, CANDIDATE)


def clearing_limits(texts: DataFrame, text: Column) -> dict[int, float]:
    """For each range of lengths, the chance up to which a string is cleared as ordinary.

    The strings of all texts are counted per range and step of the chance's logarithm, so the counts that reach the driver are few.
    """
    text = F.coalesce(text.cast("string"), F.lit(""))
    found = texts.select(F.explode(F.regexp_extract_all(text, F.lit(CANDIDATE), F.lit(0))).alias("value"))
    step = F.floor(-F.log(F.greatest(randomness(F.col("value")), F.lit(1e-100))) * _STEPS).cast("int")
    counts = found.groupBy(_length_range(F.col("value")).alias("length"), step.alias("step")).count().collect()
    limits = {}
    for length in {r["length"] for r in counts}:
        steps = sorted(((r["step"], r["count"]) for r in counts if r["length"] == length), reverse=True)
        number, seen, limits[length] = sum(n for _, n in steps), 0, 0.0
        for at, n in steps:
            seen += n
            chance = math.exp(-at / _STEPS)
            if chance <= CLEARED_IN_ERROR * seen / number:
                limits[length] = chance
    return limits


def secret_spans(text: Column, limits: dict[int, float]) -> Column:
    """The secrets of a text as ``array<struct<start, kind, end, value>>`` in order; ``kind`` numbers ``KINDS``.

    Strings that pass for random are added where they touch no known shape. A null text has none.
    """
    text = F.coalesce(text.cast("string"), F.lit(""))
    known = F.concat(*(_spans(text, kind, pattern, 2 * (kind == "assign"), least) for kind, (pattern, least) in SHAPES.items()))
    limit = lambda value: F.coalesce(*(F.when(_length_range(value) == length, F.lit(p)) for length, p in limits.items()), F.lit(0.0))

    def added(known: Column) -> Column:
        apart = lambda s: ~F.exists(known, lambda k: (k["start"] < s["end"]) & (s["start"] < k["end"]))
        random = F.filter(_candidates(text), lambda s: apart(s) & (randomness(s["value"]) > limit(s["value"])))
        return F.sort_array(F.concat(known, random))

    return once(known, added)


def listed(spans: Column, kinds: tuple[str, ...] = KINDS) -> Column:
    """Spans of the given kinds as ``kind:start:end``, joined by commas."""
    names = F.array(*map(F.lit, KINDS))
    wanted = F.filter(spans, lambda s: s["kind"] < len(kinds)) if kinds != KINDS else spans
    return F.array_join(F.transform(wanted, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")


def redacted(text: Column, spans: Column) -> Column:
    """The text with each secret replaced by ``[SECRET]``; overlapping ones are replaced together."""

    def step(state: Column, s: Column) -> Column:
        between = F.substring(text, state["at"] + 1, F.greatest(s["start"] - state["at"], F.lit(0)))
        return F.struct(
            F.greatest(state["at"], s["end"]).alias("at"),
            F.when(s["start"] < state["at"], state["parts"]).otherwise(F.concat(state["parts"], F.array(between, F.lit("[SECRET]")))).alias("parts"))

    start = F.struct(F.lit(0).alias("at"), F.expr("CAST(array() AS array<string>)").alias("parts"))
    whole = F.aggregate(spans, start, step, lambda state: F.concat(
        F.array_join(state["parts"], ""), F.substring(text, state["at"] + 1, F.length(text))))
    return F.when(F.size(spans) > 0, whole).otherwise(text)


def find_secrets(documents: DataFrame) -> DataFrame:
    """Secrets of every document (``doc_id, text``): ``doc_id, spans`` as described at ``secret_spans``."""
    limits = clearing_limits(documents, F.col("text"))
    return documents.select("doc_id", secret_spans(F.col("text"), limits).alias("spans"))


def redact_secrets(documents: DataFrame, text_column: str = "text") -> DataFrame:
    """All rows and columns of ``documents``, with the secrets in their texts replaced; a null text stays null."""
    limits = clearing_limits(documents, F.col(text_column))
    clean = once(secret_spans(F.col(text_column), limits), lambda spans: redacted(F.col(text_column).cast("string"), spans))
    return documents.withColumn(text_column, clean)
