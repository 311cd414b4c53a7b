"""Language identification: multinomial naive Bayes over hashed character n-grams.

Texts are read as lower-case letters with one blank for each run of anything else. Each position names one n-gram of
every length up to ``LENGTHS``, hashed into one of ``2 ** BITS`` places. The model is one matrix of log-probabilities, places by
languages, so its size does not depend on the corpus; with very many languages it has fewer places. It is broadcast, and a
batch of texts is scored by gathering the matrix rows of its n-grams and adding them up per text.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cache, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderflow.llm.folds import about, in_fold
from orderflow.llm.text_arrays import text_slices

LENGTHS = 4
BITS = 16
UNKNOWN = "und"
#: Most numbers in the matrix, which then has 64 MB: places are halved until it fits, from 257 languages on.
MATRIX_CELLS = 1 << 24
#: Numbers added up at a time when texts are scored.
SCORED_CELLS = 1 << 22


@dataclass(frozen=True)
class LanguageModel:
    """``languages`` in alphabetic order; ``weights[place, language]`` with a last row of zeros; ``priors``."""

    languages: tuple[str, ...]
    weights: np.ndarray
    priors: np.ndarray

    @property
    def bits(self) -> int:
        return (len(self.weights) - 1).bit_length() - 1


@cache
def _folded() -> np.ndarray:
    """For each code point its lower-case letter, or a blank if it is no letter."""
    return np.array([ord(chr(c).lower()[0]) if chr(c).isalpha() else 32 for c in range(0x110000)], np.uint32)


def _letters(raw: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The letters and single blanks of all rows, and where each row begins among them."""
    folded = _folded()[np.frombuffer(raw.tobytes().decode("utf-8").encode("utf-32-le"), np.uint32)]
    offsets = np.concatenate([[0], np.cumsum((raw & 0xC0) != 0x80)])[offsets]
    keep = folded != 32
    keep[1:] |= folded[:-1] != 32
    keep[offsets[:-1][offsets[:-1] < len(keep)]] = True
    return folded[keep], np.concatenate([[0], np.cumsum(keep)])[offsets]


def _bits(languages: int) -> int:
    """The places of a model of so many languages, as a power of two."""
    return min(BITS, (MATRIX_CELLS // max(1, languages)).bit_length() - 1)


def _places(letters: np.ndarray, offsets: np.ndarray, bits: int) -> Iterator[np.ndarray]:
    """For each n-gram length, the place of the n-gram that begins at each position; ``2 ** bits`` where a row is over."""
    hashed = np.zeros(len(letters), np.uint64)
    for n in range(LENGTHS):
        hashed = hashed * np.uint64(0x100000001B3)
        hashed[: max(len(letters) - n, 0)] += letters[n:] + np.uint64(1)
        places = ((hashed * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - bits)).astype(np.int32)
        for back in range(1, n + 1):
            ends = offsets[1:] - back
            places[ends[ends >= offsets[:-1]]] = 1 << bits
        yield places


def _counts(batches: Iterator[pa.RecordBatch], bits: int) -> Iterator[pa.RecordBatch]:
    """How often each place occurs in the texts of each language."""
    over = 1 << bits
    for batch in batches:
        for language in pc.unique(batch.column(1)).to_pylist():
            texts = batch.filter(pc.equal(batch.column(1), language)).column(0)
            total = np.zeros(over + 1, np.int64)
            for _, raw, offsets in text_slices(texts):
                if len(raw):
                    for places in _places(*_letters(raw, offsets), bits):
                        total += np.bincount(places, minlength=over + 1)
            found = np.flatnonzero(total[:over])
            yield pa.RecordBatch.from_arrays(
                [pa.array([language] * len(found), pa.string()), pa.array(found), pa.array(total[found])], names=["lang", "place", "n"])


def learn_languages(rows: DataFrame, text_column: str = "text", label_column: str = "lang") -> LanguageModel:
    """Count the n-grams of labelled ``rows``; rows without a label or text teach nothing.

    The counts that reach the driver have one row for each language and place, at most ``MATRIX_CELLS`` whatever the number of texts.
    """
    known = rows.filter(F.col(label_column).isNotNull() & F.col(text_column).isNotNull())
    rows_of = {r[0]: r[1] for r in known.groupBy(F.col(label_column).cast("string")).count().collect()}
    languages = tuple(sorted(rows_of))
    bits = _bits(len(languages))
    weights = np.zeros(((1 << bits) + 1, len(languages)), np.float32)
    if not languages:
        return LanguageModel((), weights, np.zeros(0))
    counts = known.select(F.col(text_column).cast("string").alias("text"), F.col(label_column).cast("string").alias("lang"))
    counts = counts.mapInArrow(partial(_counts, bits=bits), "lang string, place long, n long").groupBy("lang", "place").agg(F.sum("n").alias("n")).toArrow()
    column = np.searchsorted(languages, counts["lang"].to_numpy().astype(str)) if len(counts) else np.zeros(0, int)
    weights[counts["place"].to_numpy(), column] = counts["n"].to_numpy()
    smoothed = weights[:-1].astype(np.float64) + 0.5
    weights[:-1] = np.log(smoothed / smoothed.sum(axis=0))
    priors = np.array([rows_of[x] for x in languages], np.float64)
    return LanguageModel(languages, weights, np.log(priors / priors.sum()))


def _add_up(model: LanguageModel, places: list[np.ndarray], starts: np.ndarray, rows: np.ndarray, totals: np.ndarray) -> None:
    """Add to ``totals[rows]`` the weights of all n-grams of each text; text ``i`` of ``rows`` begins at position ``starts[i]``."""
    step = max(1, SCORED_CELLS // len(model.languages))
    for low in range(0, len(places[0]), step):
        high = min(low + step, len(places[0]))
        sums = model.weights[places[0][low:high]]
        for more in places[1:]:
            sums += model.weights[more[low:high]]
        first, last = np.searchsorted(starts, low, side="right") - 1, np.searchsorted(starts, high)
        totals[rows[first:last]] += np.add.reduceat(sums, np.maximum(starts[first:last] - low, 0), axis=0, dtype=np.float64)


def language_of(model: LanguageModel, texts: DataFrame) -> Callable[[Column], Column]:
    """A function from a text column to ``struct<lang_pred string, score double>``.

    ``score`` is the model's probability of the language that it names. A null text, or one without a letter, is
    ``und`` with score 0, as is every text if the model knows no language. Of equally likely languages the first in
    alphabetic order is named.
    """
    shared = texts.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("struct<lang_pred: string, score: double>")
    def predicted(column: pa.Array) -> pa.Array:
        known = shared.value
        names, scores = [], []
        for _, raw, offsets in text_slices(column):
            rows = len(offsets) - 1
            totals = np.tile(known.priors, (rows, 1))
            lettered = np.zeros(rows, bool)
            if len(raw) and known.languages:
                letters, offsets = _letters(raw, offsets)
                full = np.flatnonzero(np.diff(offsets))
                _add_up(known, list(_places(letters, offsets, known.bits)), offsets[full], full, totals)
                lettered[full] = np.maximum.reduceat(letters, offsets[full]) > 32
            if not known.languages:
                names += [UNKNOWN] * rows
                scores += [0.0] * rows
                continue
            best = totals.argmax(axis=1)
            sure = 1 / np.exp(totals - totals.max(axis=1, keepdims=True)).sum(axis=1)
            names += [known.languages[b] if has else UNKNOWN for b, has in zip(best, lettered)]
            scores += np.where(lettered, sure, 0.0).tolist()
        return pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(scores, pa.float64())], ["lang_pred", "score"])

    return predicted


def identify_languages(documents: DataFrame, folds: int = 3, held_out: int = 1, sample_rows: int = 20_000) -> DataFrame:
    """Predict the language of every text, from a model of the texts outside the held-out fold.

    ``documents`` has ``doc_id, text, lang``; the model learns from all labelled texts that are not held out or, if
    there are more, from about ``sample_rows`` of them. Returns ``doc_id, held_out, lang_pred, score`` for every row, in
    which repeated rows stay and rows without an id count as not held out but teach nothing.
    """
    outside = documents.filter(F.col("doc_id").isNotNull() & F.col("lang").isNotNull() & ~in_fold("doc_id", folds, held_out))
    model = learn_languages(about(outside, sample_rows, "doc_id"))
    predicted = language_of(model, documents)
    return documents.select(
        "doc_id", in_fold("doc_id", folds, held_out).alias("held_out"), predicted(F.col("text")).alias("p")
    ).select("doc_id", "held_out", "p.lang_pred", "p.score")
