"""Quality rules kept as a ledger of failure bits.

Every document is measured once and every rule evaluated once; the ledger holds the measurements and one bit per failed
rule. A policy is a named set of rules, so a new version of it, or the question what a rule does to it, needs no text
again: a document passes if it shares no bit with the policy, and a count of documents per combination of bits answers the rest.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WHITE = r"[ \t-\r]"
NOT_WHITE = r"[^ \t-\r]"
MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_capitals", "n_letters", "n_spelling")

#: A document fails a rule where the condition on its measurements holds. A rule's place is its bit: add rules at the end only.
RULES = {
    "few_words": "n_words < 50",
    "repeated_phrases": "100 * n_repeat_words > 50 * n_words",
    "short_words": "word_chars < 2 * n_words",
    "long_words": "word_chars > 15 * n_words",
    "symbols": "10 * n_symbols > n_words",
    "repeated_lines": "10 * n_dup_lines > 3 * n_lines",
    "capitals": "2 * n_capitals > n_letters",
    "few_letters": "10 * n_spelling < 6 * word_chars",
}
#: The first policy only asks for enough text that does not repeat itself.
POLICIES = {1: ("few_words", "repeated_phrases"), 2: tuple(RULES)}
BASE, LATEST = 1, 2


def once(value: Column, then: Callable[[Column], Column]) -> Column:
    """``then(value)``, with ``value`` computed once however often ``then`` uses it."""
    return F.transform(F.array(value), then)[0]


def _repeated(words: Column) -> Column:
    """How many words stand in a run of three words that occurs twice or more."""

    def covered(starts: Column) -> Column:
        # A run covers three words, or as many as there are before the next one begins.
        steps = F.transform(starts, lambda at, i: F.least(F.lit(3), F.coalesce(F.get(starts, i + 1) - at, F.lit(3))))
        return F.aggregate(steps, F.lit(0), lambda total, step: total + step)

    def repeated_starts(runs: Column) -> Column:
        same = lambda run, i: F.coalesce(F.get(runs, i)["run"] == run["run"], F.lit(False))
        return F.transform(F.filter(runs, lambda run, i: same(run, i - 1) | same(run, i + 1)), lambda run: run["at"])

    three = lambda word, i: F.struct(F.xxhash64(word, F.get(words, i + 1), F.get(words, i + 2)).alias("run"), i.alias("at"))
    runs = F.transform(F.slice(words, 1, F.greatest(F.size(words) - 2, F.lit(0))), three)
    return once(F.sort_array(runs), lambda ordered: once(F.sort_array(repeated_starts(ordered)), covered))


def measured(text: Column) -> Column:
    """The measurements of a text as a struct of longs; a null text is an empty one.

    Words are runs of anything but ASCII white space. Repeated lines are those with a word that equal an earlier line.
    """
    text = F.coalesce(text.cast("string"), F.lit(""))
    words = F.array_remove(F.split(text, f"{WHITE}+"), "")
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(NOT_WHITE))
    number = lambda pattern: F.length(F.regexp_replace(text, pattern, ""))
    by_words = once(words, lambda w: F.struct(F.size(w).alias("n"), _repeated(w).alias("repeated")))
    by_lines = once(lines, lambda x: F.struct(F.size(x).alias("n"), (F.size(x) - F.size(F.array_distinct(x))).alias("repeated")))
    values = once(F.struct(by_words.alias("w"), by_lines.alias("l")), lambda m: F.struct(
        m["w"]["n"].cast("long").alias("n_words"),
        number(f"{WHITE}+").cast("long").alias("word_chars"),
        number(r"[^#*$%&|<>]+").cast("long").alias("n_symbols"),
        m["l"]["repeated"].cast("long").alias("n_dup_lines"),
        m["w"]["repeated"].cast("long").alias("n_repeat_words"),
        m["l"]["n"].cast("long").alias("n_lines"),
        number(r"\P{Lu}+").cast("long").alias("n_capitals"),
        number(r"\P{L}+").cast("long").alias("n_letters"),
        # Many scripts write vowels as marks that combine with a letter.
        number(r"[^\p{L}\p{M}]+").cast("long").alias("n_spelling"),
    ))
    return values


def policy_bits(version: int) -> int:
    """The bits of a policy's rules."""
    return sum(1 << list(RULES).index(rule) for rule in POLICIES[version])


def failures(text: Column) -> Column:
    """A struct of a text's measurements and ``failed``, the bits of the rules that it fails."""
    bits = lambda m: sum(
        (F.when(_condition(rule, m), F.lit(1 << bit)).otherwise(F.lit(0)) for bit, rule in enumerate(RULES.values())), F.lit(0).cast("long"))
    return once(measured(text), lambda m: F.struct(*(m[name].alias(name) for name in MEASURES), bits(m).alias("failed")))


def _condition(rule: str, measures: Column) -> Column:
    """A rule of the form ``a * measure < or > b * measure``, on a struct of measurements."""
    left, sign, right = rule.partition(" < ") if " < " in rule else rule.partition(" > ")

    def side(words: str) -> Column:
        *factor, last = words.split(" * ")
        value = F.lit(int(last)) if last.isdigit() else measures[last]
        return F.lit(int(factor[0])) * value if factor else value

    return side(left) < side(right) if sign == " < " else side(left) > side(right)


def rule_ledger(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Measurements and failure bits of every document: its id, the columns in ``MEASURES`` and ``failed``.

    Repeated rows stay; a null text is measured as an empty one.
    """
    return documents.select(F.col(id_column), failures(F.col(text_column)).alias("m")).select(id_column, "m.*")


def passes(failed: Column, version: int = LATEST) -> Column:
    """Whether failure bits leave a document in under a policy."""
    return failed.bitwiseAND(F.lit(policy_bits(version)).cast("long")) == 0


def ablations(ledger: DataFrame, version: int = LATEST) -> DataFrame:
    """What each rule of a policy does: ``rule, failing`` (documents that fail it) and ``only`` (those that fail no other).

    Documents are counted per combination of bits first, so the rest of the work does not grow with them.
    """
    bits = F.col("failed").bitwiseAND(F.lit(policy_bits(version)).cast("long"))
    counts = ledger.groupBy(bits.alias("bits")).agg(F.count("*").alias("n"))
    rules = F.explode(F.array(*(
        F.struct(F.lit(rule).alias("rule"), F.lit(policy_bits(version) & 1 << bit).cast("long").alias("bit"))
        for bit, rule in enumerate(RULES) if rule in POLICIES[version])))
    each = counts.select("bits", "n", rules.alias("r")).select("bits", "n", "r.rule", "r.bit")
    total = lambda condition: F.sum(F.when(condition, F.col("n")).otherwise(0))
    return each.groupBy("rule").agg(
        total(F.col("bits").bitwiseAND(F.col("bit")) != 0).alias("failing"), total(F.col("bits") == F.col("bit")).alias("only"))
