"""Quality scores from a factorisation machine.

A text's features are its distinct words, hashed, its structure (symbols, capitals, repetition, lines, word lengths) and its
size, each of the latter cut into ranges learned from the sample. The machine gives each feature a weight and a short vector; every pair
of features interacts by the product of their vectors. The sum over all pairs is half the squared sum minus the sum of squares, so
scoring is linear in the number of features.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderflow.llm.folds import about, in_fold
from orderflow.llm.text_arrays import NOT_ALPHANUMERIC, SPACES, hashed_words, row_of_each, text_slices
from orderflow.llm.toxicity import labelled

WORD_BITS = 15
RANGES = 16
FACTORS = 8
#: How much all words of a text weigh together, against 1 for each measure.
WORDS_WEIGHT = 0.5

_KINDS = np.zeros(256, np.uint8)
for _kind, _bytes in enumerate((b"\n", SPACES.replace(b"\n", b""), bytes(range(65, 91)), b"0123456789", b"#*$%&|<>", b"!?.,;:\"'()-"), 1):
    _KINDS[list(_bytes)] = _kind


@dataclass(frozen=True)
class QualityModel:
    """``edges[measure]`` between ranges; per feature a weight and a vector; and the offset."""

    edges: np.ndarray
    weights: np.ndarray
    vectors: np.ndarray
    offset: float


def _measures(raw: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Structure and size of each text."""
    rows = len(offsets) - 1
    size = np.diff(offsets)
    row = np.repeat(np.arange(rows), size)
    lines, blanks, capitals, digits, symbols, stops = np.bincount(
        row * 8 + _KINDS[raw], minlength=8 * rows).reshape(rows, 8)[:, 1:7].T
    words, bounds = hashed_words(raw, offsets)
    number = np.diff(bounds)
    of = row_of_each(bounds)
    distinct = np.zeros(rows, np.int64)
    again = np.zeros(rows, np.int64)
    if len(words):
        order = np.lexsort((words, of))
        new = np.ones(len(words), bool)
        new[1:] = (np.diff(words[order].view(np.int64)) != 0) | (np.diff(of[order]) != 0)
        distinct = np.bincount(of[order], new, minlength=rows)
        again = np.bincount(of[1:], (words[1:] == words[:-1]) & (of[1:] == of[:-1]), minlength=rows)
    size, some = np.maximum(size, 1), np.maximum(number, 1)
    return np.column_stack([
        np.log1p(number), np.log1p(size), size / some, some / (lines + 1), distinct / some, again / some,
        capitals / size, digits / size, symbols / size, stops / size, blanks / size])


def _features(raw: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct hashed words of each text: their places, their value, and the texts that they belong to."""
    words, bounds = hashed_words(raw, offsets, NOT_ALPHANUMERIC)
    rows = row_of_each(bounds)
    both = np.unique((rows << WORD_BITS) | (words >> np.uint64(64 - WORD_BITS)).astype(np.int64))
    rows = both >> WORD_BITS
    number = np.bincount(rows, minlength=len(offsets) - 1)
    return both & ((1 << WORD_BITS) - 1), WORDS_WEIGHT / np.sqrt(np.maximum(number, 1))[rows], rows


def _with_ranges(edges: np.ndarray, measures: np.ndarray, places: np.ndarray, values: np.ndarray, rows: np.ndarray):
    """Features of words and of measures together, sorted by text."""
    ranges = [np.searchsorted(edge, column, side="right") for edge, column in zip(edges, measures.T)]
    ranges = np.column_stack(ranges) + np.arange(len(edges)) * RANGES + (1 << WORD_BITS)
    places = np.concatenate([places, ranges.ravel()])
    values = np.concatenate([values, np.ones(ranges.size)])
    rows = np.concatenate([rows, np.repeat(np.arange(len(measures)), ranges.shape[1])])
    order = np.argsort(rows, kind="stable")
    return places[order], values[order], rows[order]


def _score(weights, vectors, offset, places, values, rows, number) -> tuple[np.ndarray, np.ndarray]:
    """The machine's output per text, and the sums of its vectors."""
    starts = np.searchsorted(rows, np.arange(number))
    terms = vectors[places] * values[:, None]
    sums = np.add.reduceat(terms, starts, axis=0)
    squares = np.add.reduceat(np.einsum("ij,ij->i", terms, terms), starts)
    linear = np.add.reduceat(weights[places] * values, starts)
    return offset + linear + 0.5 * ((sums**2).sum(axis=1) - squares), sums


def _chance(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -500, 500)))


def _fit(places, values, rows, labels, edges, epochs: int = 12, batch: int = 256, rate: float = 0.02, pull: float = 1e-4) -> QualityModel:
    """Fit the machine to labels by Adam on the logistic loss, in random batches of texts."""
    draws = np.random.default_rng(3)
    size = (1 << WORD_BITS) + len(edges) * RANGES
    state = np.zeros((size, FACTORS + 1))
    state[:, 1:] = draws.normal(0, 0.05, (size, FACTORS))
    share = np.clip(labels.mean(), 0.01, 0.99)
    offset = float(np.log(share / (1 - share)))
    first, second, step = np.zeros_like(state), np.zeros_like(state), 0
    ends = np.searchsorted(rows, np.arange(len(labels) + 1))
    for _ in range(epochs):
        for chosen in np.array_split(draws.permutation(len(labels)), -(-len(labels) // batch)):
            number = ends[chosen + 1] - ends[chosen]
            at = np.repeat(ends[chosen] - np.cumsum(number) + number, number) + np.arange(number.sum())
            p, v, r = places[at], values[at], np.repeat(np.arange(len(chosen)), number)
            out, sums = _score(state[:, 0], state[:, 1:], offset, p, v, r, len(chosen))
            error = (_chance(out) - labels[chosen]) / len(chosen)
            offset -= rate * float(error.sum())
            found, where = np.unique(p, return_inverse=True)
            pushed = (error[r] * v)[:, None]
            slope = np.column_stack([pushed, pushed * (sums[r] - state[p, 1:] * v[:, None])])
            slope = np.column_stack([np.bincount(where, column, minlength=len(found)) for column in slope.T]) + pull * state[found]
            step += 1
            first[found] = 0.9 * first[found] + 0.1 * slope
            second[found] = 0.99 * second[found] + 0.01 * slope**2
            state[found] -= rate * first[found] / (1 - 0.9**step) / (np.sqrt(second[found] / (1 - 0.99**step)) + 1e-8)
    return QualityModel(edges, state[:, 0].astype(np.float32), state[:, 1:].astype(np.float32), offset)


def learn_quality(rows: DataFrame, sample_rows: int = 8_000) -> QualityModel:
    """Learn from ``doc_id, text, quality`` (1 is good, 0 is not), from about ``sample_rows`` rows if there are more.

    The sample's features are gathered on the driver, which bounds their number; rows without text or label teach nothing.
    Without any labelled row every text scores one half.
    """
    sample = about(rows.filter("quality IN (0, 1) AND text IS NOT NULL"), sample_rows, "doc_id")

    @F.arrow_udf("struct<measures: array<double>, places: array<int>>")
    def gathered(column: pa.Array) -> pa.Array:
        measures, places = [], []
        for _, raw, offsets in text_slices(column):
            measures += list(_measures(raw, offsets))
            found, _, rows = _features(raw, offsets)
            places += np.split(found.astype(np.int32), np.searchsorted(rows, np.arange(1, len(offsets) - 1)))
        return pa.StructArray.from_arrays(
            [pa.array(measures, pa.list_(pa.float64())), pa.array(places, pa.list_(pa.int32()))], ["measures", "places"])

    found = sample.select(gathered("text").alias("f"), F.col("quality").cast("double"), "doc_id").select("f.*", "quality", "doc_id")
    found = found.toArrow().combine_chunks().sort_by("doc_id")
    if not len(found):
        size = (1 << WORD_BITS) + 11 * RANGES
        return QualityModel(np.zeros((11, RANGES - 1)), np.zeros(size, np.float32), np.zeros((size, FACTORS), np.float32), 0.0)
    measures = np.array(found["measures"].to_pylist())
    places = found["places"].combine_chunks()
    number = places.value_lengths().to_numpy()
    edges = np.quantile(measures, np.arange(1, RANGES) / RANGES, axis=0).T
    rows_of = np.repeat(np.arange(len(found)), number)
    values = WORDS_WEIGHT / np.sqrt(np.maximum(number, 1))[rows_of]
    features = _with_ranges(edges, measures, places.flatten().to_numpy().astype(np.int64), values, rows_of)
    return _fit(*features, found["quality"].to_numpy(), edges)


def quality_of(model: QualityModel, documents: DataFrame, text: Column) -> Column:
    """The probability (double) that a text of ``documents`` is good; a null text is an empty one."""
    shared = documents.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def score(column: pa.Array) -> pa.Array:
        known, out = shared.value, [np.zeros(0)]
        for _, raw, offsets in text_slices(column):
            features = _with_ranges(known.edges, _measures(raw, offsets), *_features(raw, offsets))
            out.append(_chance(_score(known.weights, known.vectors, known.offset, *features, len(offsets) - 1)[0].astype(np.float64)))
        return pa.array(np.concatenate(out))

    return score(text)


def score_quality(documents: DataFrame, labels: DataFrame, folds: int = 3, held_out: int = 1, threshold: float = 0.5) -> DataFrame:
    """Score every text of ``documents`` (``doc_id, text``), learning from ``labels`` outside the held-out fold.

    Returns ``doc_id, held_out, score, predicted`` for every row; repeated rows stay.
    """
    model = learn_quality(labelled(documents, labels, "quality", folds, held_out))
    scored = documents.select(
        "doc_id", in_fold("doc_id", folds, held_out).alias("held_out"), quality_of(model, documents, F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
