"""Byte-level byte-pair encoding and decoding through sentencepiece.

A vocabulary of ranked byte strings is written as a sentencepiece model: each byte stands for one character, each piece
scores minus its rank, and normalisation changes nothing. Merging by score is then merging by rank. A split pattern cuts texts into
pre-tokens, each of which is encoded on its own; a pre-token that is itself a piece is that piece. Decoding maps ids back to bytes.
"""

from __future__ import annotations

import base64
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto

from orderflow.llm.spaced import SpacedEncoder, text_lists

#: Contractions, then letters, digits or other signs with up to one blank before them, then white space.
SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: Byte b stands for the letter with this number plus b.
FIRST_LETTER = 0x100
_TO_LETTERS = {b: FIRST_LETTER + b for b in range(256)}


def read_ranks(lines: bytes) -> list[bytes]:
    """The byte strings of a rank file (a base64 string and its rank per line) in the order of their ranks, from 0."""
    ranks = {int(rank): base64.b64decode(piece) for piece, rank in map(bytes.split, lines.splitlines()) if piece}
    if sorted(ranks) != list(range(len(ranks))):
        raise ValueError("ranks must run from 0 without gaps")
    return [ranks[k] for k in range(len(ranks))]


def sentencepiece_model(pieces: list[bytes]) -> bytes:
    """A serialised sentencepiece model whose ids are the ranks of ``pieces``."""
    model = ModelProto()
    for rank, piece in enumerate(pieces):
        model.pieces.add(piece=piece.decode("latin-1").translate(_TO_LETTERS), score=-rank, type=ModelProto.SentencePiece.NORMAL)
    model.pieces.add(piece="<unk>", score=0, type=ModelProto.SentencePiece.UNKNOWN)
    model.trainer_spec.model_type = 2  # byte-pair encoding
    model.trainer_spec.unk_id = len(pieces)
    model.normalizer_spec.name = "identity"
    model.normalizer_spec.add_dummy_prefix = False
    model.normalizer_spec.remove_extra_whitespaces = False
    model.normalizer_spec.escape_whitespaces = False
    return model.SerializeToString()


@dataclass(frozen=True)
class BytePairs:
    """A vocabulary, its sentencepiece form and the pattern that cuts texts into pre-tokens."""

    pieces: tuple[bytes, ...]
    model: bytes
    pattern: str = SPLIT_PATTERN

    @classmethod
    def from_ranks(cls, lines: bytes, pattern: str = SPLIT_PATTERN) -> BytePairs:
        pieces = read_ranks(lines)
        if missing := set(map(bytes, zip(range(256)))).difference(pieces):
            raise ValueError(f"{len(missing)} single bytes have no rank")
        return cls(tuple(pieces), sentencepiece_model(pieces), pattern)


@lru_cache(maxsize=2)
def _encoder(model: bytes, pieces: tuple[bytes, ...], pattern: str) -> SpacedEncoder:
    processor = SentencePieceProcessor(model_proto=model)
    split = regex.compile(pattern)
    whole = {piece: np.array([rank], "<u4").tobytes() for rank, piece in enumerate(pieces)}

    def encode(texts: list[str]) -> list[bytes]:
        cut = [[word.encode() for word in split.findall(text)] for text in texts]
        new = list(set().union(*cut).difference(whole)) if cut else []
        letters = [word.decode("latin-1").translate(_TO_LETTERS) for word in new]
        ids = [np.array(x, "<u4").tobytes() for x in processor.encode(letters, out_type=int, num_threads=1)] if new else []
        found = dict(zip(new, ids))
        return [b"".join([whole.get(word) or found[word] for word in words]) for words in cut]

    return SpacedEncoder(encode)


def encoded(vocabulary: BytePairs, texts: list[str]) -> list[np.ndarray]:
    """The ids of each text."""
    encode = _encoder(vocabulary.model, vocabulary.pieces, vocabulary.pattern)
    return [np.frombuffer(ids, "<u4") for ids in encode(texts)]


def decoded(vocabulary: BytePairs, ids: np.ndarray) -> bytes:
    """The bytes that ``ids`` stand for."""
    return b"".join(map(vocabulary.pieces.__getitem__, ids.tolist()))


def encode_texts(vocabulary: BytePairs, documents: DataFrame, text: Column) -> Column:
    """The token ids (``array<int>``) of a text column of ``documents``; a null text has none."""
    shared = documents.sparkSession.sparkContext.broadcast(vocabulary)

    @F.arrow_udf("array<int>")
    def ids(column: pa.Array) -> pa.Array:
        found = [x for texts in text_lists(column) for x in encoded(shared.value, texts)]
        ends = np.cumsum([0, *map(len, found)]).astype(np.int32)
        return pa.ListArray.from_arrays(ends, np.concatenate([np.zeros(0, "<u4"), *found]).view("<i4"))

    return ids(text)


def decode_ids(vocabulary: BytePairs, documents: DataFrame, ids: Column) -> Column:
    """The bytes (``binary``) of an ``array<int>`` column of token ids; null stays null."""
    shared = documents.sparkSession.sparkContext.broadcast(vocabulary)

    @F.arrow_udf("binary")
    def data(column: pa.Array) -> pa.Array:
        return pa.array([None if x is None else b"".join(map(shared.value.pieces.__getitem__, x)) for x in column.to_pylist()], pa.binary())

    return data(ids)
