"""Token counts under a unigram vocabulary, without building the tokens.

An Aho-Corasick automaton names every vocabulary piece that ends at each character of a word. Dynamic programming keeps, for
each place, the best score and the number of pieces that reach it. Rules as in the tokenizers library's unigram model: of
equal scores the longer last piece wins; a character that is no piece scores ``UNKNOWN_PENALTY`` below the worst piece and
falls back to one token per byte if the vocabulary has all byte pieces, else neighbouring ones form one unknown token.

Blanks become ``▁``, one is put before a text that does not begin with one, and each begins a word of its own.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from orderflow.llm.spaced import MEMORY, text_lists

BLANK = "▁"
UNKNOWN_PENALTY = 10.0


def ranked_vocabulary(model: bytes) -> tuple[tuple[str, float], ...]:
    """The pieces of a sentencepiece model with log-probabilities by Zipf's law, the first being the likeliest.

    For models whose scores only rank the pieces, as those of byte-pair encoding do.
    """
    processor = SentencePieceProcessor(model_proto=model)
    pieces = processor.id_to_piece(list(range(processor.get_piece_size())))
    return tuple(zip(pieces, (-np.log(np.arange(len(pieces)) + 1.0) - np.log(np.log(len(pieces) + 1.0))).tolist()))


class UnigramCounter:
    """Counts tokens of words, remembering the counts of words that it has seen."""

    def __init__(self, vocabulary: Iterable[tuple[str, float]]):
        scores = dict(vocabulary)
        self.found = ahocorasick.Automaton()
        for piece, score in scores.items():
            self.found.add_word(piece, (len(piece), score))
        self.found.make_automaton()
        self.unknown = min(scores.values()) - UNKNOWN_PENALTY
        self.by_bytes = all(f"<0x{b:02X}>" in scores for b in range(256))
        self.known: dict[str, int] = {}
        self.size = 0

    def word(self, word: str) -> int:
        """The number of tokens of one word, taken as it is."""
        n = len(word)
        ends: list[list[tuple[int, float]]] = [[] for _ in range(n)]
        for end, piece in self.found.iter(word):
            ends[end].append(piece)
        best, tokens, after_unknown = [0.0] * (n + 1), [0] * (n + 1), [False] * (n + 1)
        for end, pieces in enumerate(ends, 1):
            top = None
            single = False
            for length, score in pieces:  # longest first
                total = score + best[end - length]
                if top is None or total > top:
                    top, start = total, end - length
                single = length == 1
            unknown = False
            if not single:
                total = self.unknown + best[end - 1]
                if top is None or total > top:
                    top, start, unknown = total, end - 1, True
            best[end], after_unknown[end] = top, unknown
            if not unknown:
                tokens[end] = tokens[start] + 1
            elif self.by_bytes:
                tokens[end] = tokens[start] + len(word[start].encode())
            else:
                tokens[end] = tokens[start] + (not after_unknown[start])
        return tokens[n]

    def __call__(self, texts: list[str]) -> list[int]:
        """The number of tokens of each text."""
        if self.size > MEMORY:
            self.known, self.size = {}, 0
        words = []
        for text in texts:
            parts = text.replace(BLANK, " ").split(" ")
            words.append(parts[1:] if not parts[0] else parts)
        for new in set().union(*words).difference(self.known):
            self.known[new] = self.word(BLANK + new)
            self.size += len(new) + 8
        return [sum(map(self.known.__getitem__, parts)) for parts in words]


@lru_cache(maxsize=2)
def _counter(vocabulary: tuple[tuple[str, float], ...]) -> UnigramCounter:
    return UnigramCounter(vocabulary)


def token_count(vocabulary: tuple[tuple[str, float], ...], documents: DataFrame, text: Column) -> Column:
    """The number of tokens (``long``) of a text column of ``documents``; a null or empty text has none."""
    shared = documents.sparkSession.sparkContext.broadcast(vocabulary)

    @F.arrow_udf("long")
    def count(column: pa.Array) -> pa.Array:
        return pa.array([n for texts in text_lists(column) for n in _counter(shared.value)(texts)], pa.int64())

    return count(text)
