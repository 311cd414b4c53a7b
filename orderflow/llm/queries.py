"""Runnable forms of the text jobs over a folder of tables."""

from __future__ import annotations

import hashlib
import os
from functools import cache

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderflow.llm.byte_pairs import BytePairs, decoded, encoded
from orderflow.llm.jaccard_join import join_similar
from orderflow.llm.languages import identify_languages
from orderflow.llm.near_duplicates import near_duplicates
from orderflow.llm.packing import Capacity, pack_documents
from orderflow.llm.quality_model import score_quality
from orderflow.llm.quality_rules import BASE, LATEST, MEASURES, passes, rule_ledger
from orderflow.llm.secret_scan import KINDS, SHAPES, find_secrets, listed
from orderflow.llm.spaced import text_lists
from orderflow.llm.token_counts import ranked_vocabulary, token_count
from orderflow.llm.vector_search import nearest_vectors

#: The vocabulary of training sequences (the one that ``byte_bpe_50k.json`` describes too), the id that ends each document
#: in them, and their length.
RANKS = "byte_bpe_50k.tiktoken"
END_ID = 2
SEQUENCE_TOKENS = 1024


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def tokenizer_file(name: str, folder: str | None = None) -> bytes:
    """The content of a file in ``folder``, by default that of the environment variable ``TOKENIZER_DIR``."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def run_identify_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document."""
    return identify_languages(_table(spark, root, "documents"))


def run_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """The group of near-duplicates of every document."""
    return near_duplicates(_table(spark, root, "documents"))


def run_pack_documents(spark: SparkSession, root: str) -> DataFrame:
    """The place of every piece of every document in training sequences."""
    return pack_documents(_table(spark, root, "documents"), BytePairs.from_ranks(tokenizer_file(RANKS)), END_ID, Capacity(SEQUENCE_TOKENS))


@cache
def _decimals(number: int) -> list[str]:
    return list(map(str, range(number)))


def run_encode_texts(spark: SparkSession, root: str) -> DataFrame:
    """Digests of every document's token ids and of the bytes that they decode to, made in one pass over the texts."""
    documents = _table(spark, root, "documents")
    shared = spark.sparkContext.broadcast(BytePairs.from_ranks(tokenizer_file("byte_bpe_multi_50k.tiktoken")))

    @F.arrow_udf("struct<n_tokens: long, ids_sha256: string, decoded_sha256: string>")
    def digests(column: pa.Array) -> pa.Array:
        vocabulary, rows = shared.value, []
        names = _decimals(len(vocabulary.pieces))
        for texts in text_lists(column):
            for ids in encoded(vocabulary, texts):
                decimal = ",".join(map(names.__getitem__, ids.tolist())).encode()
                rows.append((len(ids), hashlib.sha256(decimal).hexdigest(), hashlib.sha256(decoded(vocabulary, ids)).hexdigest()))
        number, first, second = zip(*rows) if rows else ((), (), ())
        return pa.StructArray.from_arrays(
            [pa.array(number, pa.int64()), pa.array(first, pa.string()), pa.array(second, pa.string())],
            ["n_tokens", "ids_sha256", "decoded_sha256"])

    return documents.select("doc_id", digests("text").alias("d")).select("doc_id", "d.*")


def run_count_tokens(spark: SparkSession, root: str) -> DataFrame:
    """The number of tokens of every document under the ranked vocabulary of ``piece_bpe_32k.model``."""
    documents = _table(spark, root, "documents")
    vocabulary = ranked_vocabulary(tokenizer_file("piece_bpe_32k.model"))
    return documents.select("doc_id", token_count(vocabulary, documents, F.col("text")).alias("n_tokens"))


def run_score_quality(spark: SparkSession, root: str) -> DataFrame:
    """The quality score of every document."""
    return score_quality(_table(spark, root, "documents"), _table(spark, root, "labels"))


def run_quality_rules(spark: SparkSession, root: str) -> DataFrame:
    """Measurements of every document and whether it passes the first and the latest policy."""
    ledger = rule_ledger(_table(spark, root, "documents"))
    kept = passes(F.col("failed"), BASE) & passes(F.col("failed"), LATEST)
    return ledger.select(
        "doc_id", *MEASURES[:5], (~passes(F.col("failed"), BASE)).alias("base_failed"), kept.alias("kept"), "failed")


def run_find_secrets(spark: SparkSession, root: str) -> DataFrame:
    """The secrets of every document: their number by known shape, a digest of those, and all spans."""
    found = find_secrets(_table(spark, root, "documents"))
    number = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == KINDS.index(kind))).cast("long")
    return found.select(
        "doc_id", *(number(kind).alias(f"n_{kind}") for kind in SHAPES),
        F.sha2(listed(F.col("spans"), tuple(SHAPES)).cast("binary"), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))


def run_nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The ten nearest vectors of every hundredth one."""
    vectors = _table(spark, root, "embeddings")
    return nearest_vectors(vectors.filter("vec_id % 100 = 0"), vectors)


def run_join_similar(spark: SparkSession, root: str) -> DataFrame:
    """The group of every document under links of a Jaccard similarity of 80 % or more."""
    return join_similar(_table(spark, root, "documents"))
