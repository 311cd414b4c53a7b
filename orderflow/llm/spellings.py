"""Spelling variants: words that differ in one letter, grouped under the most frequent spelling.

Two words that differ in one letter share their first or their second half, and they have the same length or neighbouring ones. So words
are sorted by length and half, and only those that agree in both are compared. That is done for many words at once: the product of a matrix
of letter counts with itself gives the squared distance between the counts of any two words. One changed letter makes it two at most, so only
pairs up to that are looked at letter by letter.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderflow.session import checkpoint_root, stored

RUN = r"[A-Za-zÀ-ÿ]+"
#: Words that share a length and a half are dealt into parts of about so many, and the parts are compared two by two.
PART_WORDS = 4096
#: Letters are counted in so many columns; letters that share one can only bring words closer, so no pair is lost.
COLUMNS = 32
#: Rows of a block of the product.
BLOCK = 512
_PADDED = 48


def letter_runs(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``doc_id, word`` for every run of Latin letters in every text, with A-Z read as a-z; a null text has none."""
    runs = F.explode(F.regexp_extract_all(F.col(text_column).cast("string"), F.lit(RUN), F.lit(0))).alias("word")
    capitals = "".join(map(chr, range(65, 91)))
    return documents.select(F.col(id_column).alias("doc_id"), runs).withColumn("word", F.translate("word", capitals, capitals.lower()))


def _letter_counts(codes: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    rows = np.repeat(np.arange(len(lengths)), lengths)
    return np.bincount(rows * COLUMNS + codes % COLUMNS, minlength=len(lengths) * COLUMNS).reshape(-1, COLUMNS).astype(np.float32)


def _padded(codes: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The first letters of each word, one word a row."""
    out = np.zeros((len(lengths), _PADDED), np.uint32)
    at = np.arange(len(codes)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    near = at < _PADDED
    out[np.repeat(np.arange(len(lengths)), lengths)[near], at[near]] = codes[near]
    return out


def _one_edit(short: str, long: str) -> bool:
    """Whether one letter was changed in, or added to, ``short``, which is not the longer one."""
    first = next((k for k, (a, b) in enumerate(zip(short, long)) if a != b), len(short))
    return short != long and short[first + (len(short) == len(long)) :] == long[first + 1 :]


def _edited(words: list[str], letters: np.ndarray, lengths: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For pairs of words, ``a`` not the longer one, whether they differ in exactly one letter."""
    out = np.zeros(len(a), bool)
    long = lengths[b] > _PADDED
    out[long] = [_one_edit(words[i], words[j]) for i, j in zip(a[long].tolist(), b[long].tolist())]
    rest = np.flatnonzero(~long)
    for at in range(0, len(rest), 1 << 16):
        now = rest[at : at + (1 << 16)]
        left, right, size = letters[a[now]], letters[b[now]], lengths[a[now]]
        other = left != right
        added = lengths[b[now]] > size
        # With one letter added, all letters from the first difference on have moved by one.
        first = np.where(other.any(axis=1), other.argmax(axis=1), _PADDED)
        moved = np.zeros_like(other)
        moved[:, :-1] = left[:, :-1] != right[:, 1:]
        moved &= np.arange(_PADDED) < size[:, None]
        last = np.where(moved.any(axis=1), _PADDED - 1 - moved[:, ::-1].argmax(axis=1), -1)
        out[now] = np.where(added, last < first, other.sum(axis=1) == 1)
    return out


def _near_pairs(table: pa.Table) -> pa.RecordBatch:
    """The pairs that differ in one letter among words sorted by group; a pair that also shares its first half is left to that group."""
    words = table["word"].to_pylist()
    base, part, first_half = (table[c].to_numpy() for c in ("base", "part", "first_half"))
    names = np.stack([table[c].to_numpy() for c in ("name", "row", "col")], axis=1)
    group = np.cumsum(np.r_[0, (names[1:] != names[:-1]).any(axis=1)])
    ends = np.searchsorted(group, group, side="right")
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    codes = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32).astype(np.int64)
    counts, letters = _letter_counts(codes, lengths), _padded(codes, lengths)
    squares = (counts**2).sum(axis=1)
    found = []
    for start in range(0, len(words), BLOCK):
        stop = min(start + BLOCK, len(words))
        end = ends[stop - 1]
        apart = squares[start:stop, None] + squares[None, start:end] - 2 * (counts[start:stop] @ counts[start:end].T)
        a, b = np.nonzero(apart < 2.5)
        a, b = a + start, b + start
        # Words of the longer length are only compared with those of the shorter one, and parts of a divided group with each other.
        keep = (a < b) & (group[a] == group[b]) & ((lengths[a] == base[a]) | (lengths[b] == base[b]))
        keep &= (part[a] != part[b]) | (names[a, 1] == names[a, 2])
        a, b = a[keep], b[keep]
        a, b = np.where(lengths[a] > lengths[b], b, a), np.where(lengths[a] > lengths[b], a, b)
        keep = _edited(words, letters, lengths, a, b)
        a, b = a[keep], b[keep]
        again = np.array([words[i][: base[i] // 2] == words[j][: base[i] // 2] for i, j in zip(a.tolist(), b.tolist())], bool)
        keep = first_half[a] | ~again if len(a) else np.zeros(0, bool)
        found.append(np.stack([a[keep], b[keep]]))
    a, b = np.concatenate(found, axis=1)
    own, other = pa.array(np.r_[a, b]), pa.array(np.r_[b, a])
    column = lambda name, at: table[name].combine_chunks().take(at)
    return pa.RecordBatch.from_arrays([column("word", own), column("word", other), column("n", other)], names=["word", "near", "near_n"])


def _compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From words sorted by group: all near pairs, found for whole groups at a time."""
    held, rows = [], 0
    for batch in batches:
        if not batch.num_rows:
            continue
        held.append(batch)
        rows += batch.num_rows
        if rows < 4 * BLOCK:
            continue
        table = pa.Table.from_batches(held).combine_chunks()
        names = np.stack([table[c].to_numpy() for c in ("name", "row", "col")], axis=1)
        cut = int(np.flatnonzero((names != names[-1]).any(axis=1))[-1]) + 1 if (names[0] != names[-1]).any() else 0
        if cut:
            yield _near_pairs(table.slice(0, cut))
        held, rows = table.slice(cut).to_batches(), len(table) - cut
    if held:
        yield _near_pairs(pa.Table.from_batches(held).combine_chunks())


def near_words(counts: DataFrame, least_length: int = 5) -> DataFrame:
    """``word, near, near_n`` for all two words of ``counts`` (``word, n``, words once each) that differ in exactly one letter, both ways round."""
    length = F.length("word")
    # The shorter of two words sets the length of the half.
    bases = F.filter(F.array(length, length - 1), lambda k: k >= least_length)
    halves = counts.select("word", "n", F.explode(bases).alias("base"))
    first, second = F.floor(F.col("base") / 2), F.col("base") - F.floor(F.col("base") / 2)
    halves = halves.select("word", "n", "base", F.explode(F.array(F.lit(True), F.lit(False))).alias("first_half"))
    half = F.when(F.col("first_half"), F.substring("word", F.lit(1), first)).otherwise(F.right("word", second))
    halves = halves.withColumn("name", F.xxhash64("base", "first_half", half))
    large = halves.groupBy("name").agg(F.ceil(F.count("*") / PART_WORDS).alias("parts")).filter("parts > 1")
    dealt = halves.join(large, "name", "left").withColumn("parts", F.coalesce("parts", F.lit(1)))
    dealt = dealt.withColumn("part", F.pmod(F.xxhash64("word"), F.col("parts")))
    cell = F.transform(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1), lambda k: F.struct(
        F.least("part", k).alias("row"), F.greatest("part", k).alias("col")))
    placed = dealt.select("name", "base", "first_half", "part", "word", "n", F.explode(cell).alias("cell"))
    group = ["name", "row", "col"]
    placed = placed.select("name", "cell.*", "base", "first_half", "part", "word", "n")
    return placed.repartition(*group).sortWithinPartitions(*group).mapInArrow(_compared, "word string, near string, near_n long")


def _roots(forms: DataFrame) -> DataFrame:
    """``word, root`` for each ``word, form``: the last of the forms that lead on from it. Every step at least doubles the count, so they are few."""
    steps = forms.select("word", F.col("form").alias("root")).checkpoint()
    while True:
        ahead = steps.select(F.col("word").alias("root"), F.col("root").alias("further"))
        joined = steps.join(ahead, "root", "left").select("word", F.coalesce("further", "root").alias("root"), F.isnotnull("further").alias("moved"))
        joined = joined.checkpoint()
        if joined.filter("moved").isEmpty():
            return joined.select("word", "root")
        steps = joined.select("word", "root")


def group_spellings(words: DataFrame, least_length: int = 5, least_count: int = 3, factor: int = 2) -> DataFrame:
    """Group the spellings of ``words``, a table with one row of column ``word`` for each occurrence.

    Words of at least ``least_length`` letters that occur at least ``least_count`` times are returned once each, with ``form``, the most
    frequent word that differs from it in exactly one letter, if that is at least ``factor`` times as frequent, else null (of equally frequent
    ones the first in code-point order); ``root``, the last word that forms lead to, or the word itself; ``n``, its occurrences; ``n_near``, the number of
    words that differ from it in one letter; and ``form_n``. Null words are left out, and other columns are not looked at.
    """
    checkpoint_root(words.sparkSession)
    counts = words.filter(F.length("word") >= least_length).groupBy("word").agg(F.count("*").alias("n")).filter(F.col("n") >= least_count)
    counts = stored(counts, "word-counts")
    near = near_words(counts, least_length).groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct(-F.col("near_n"), "near")).alias("best"))
    forms = counts.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(-F.col("best.col1") >= factor * F.col("n"), F.struct(F.col("best.near").alias("form"), (-F.col("best.col1")).alias("form_n"))).alias("f"))
    forms = stored(forms.select("word", "n", "n_near", "f.form", "f.form_n"), "word-forms")
    roots = _roots(forms.filter("form IS NOT NULL"))
    return forms.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
