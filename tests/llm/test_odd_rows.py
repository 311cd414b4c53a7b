"""Every text job on rows that are null, empty, very long, repeated or without an id, beside columns with clashing names."""

import pytest
from pyspark.sql import functions as F
from orderflow.llm import queries
from orderflow.llm.byte_pairs import BytePairs
from orderflow.llm.near_duplicates import near_duplicates
from orderflow.llm.packing import Capacity, pack_documents
from orderflow.llm.quality_rules import ablations, rule_ledger
from orderflow.llm.vector_search import nearest_vectors

CLASHING = ("score", "kept", "length", "id", "spans", "component_id", "task", "quality", "toxic", "m", "n_words", "place")
ROWS = [
    (1, "one plain line of words", "en"), (2, None, "en"), (3, "", None), (4, " \n\t ", "de"), (5, "word " * 60_000, "en"),
    (6, "x" * 200_000, "en"), (7, "\n" * 150_000 + "end", None), (8, "ein Satz über Bäume 🌳", "de"), (8, "ein Satz über Bäume 🌳", "de"),
    (None, "no id here", "en"), (None, None, None), (11, "one plain line of words", "en"),
]


def _documents(spark, rows):
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    return table.withColumns({name: F.lit("x") for name in CLASHING})


def _labels(spark, empty=False):
    rows = [] if empty else [(1, 1, 0), (2, 0, 1), (5, 0, 0), (8, 1, 1), (8, None, None), (None, 1, 1), (11, 1, 0)]
    return spark.createDataFrame(rows, "doc_id long, quality int, toxic int").withColumn("text", F.lit("clash"))


def _vocabulary():
    return BytePairs.from_ranks(queries.tokenizer_file(queries.RANKS))


def test_near_duplicates(spark):
    found = {r["doc_id"]: r for r in near_duplicates(_documents(spark, ROWS)).collect()}
    assert sorted(found) == [1, 2, 3, 4, 5, 6, 7, 8, 11]
    assert found[11]["component_id"] == 1 and not found[11]["kept"]
    assert all(r["kept"] == (k != 11) for k, r in found.items())
    assert [found[k]["n_shingles"] for k in (1, 2, 3, 4, 5, 6, 8)] == [1, 0, 0, 0, 1, 1, 1]
    assert near_duplicates(_documents(spark, [])).collect() == []


def test_packing(spark):
    packed = pack_documents(_documents(spark, ROWS), _vocabulary(), 2, Capacity(1024)).collect()
    assert sum(r["piece"] == 0 for r in packed) == len(ROWS)
    assert pack_documents(_documents(spark, []), _vocabulary(), 2, Capacity(1024)).collect() == []


def test_vectors(spark):
    rows = [(0, [1.0, 0.0]), (1, [1.0, 0.0]), (2, [0.0, 0.0]), (3, None), (4, [float("nan"), 1.0]), (5, [None, 1.0]), (6, [0.0, 1.0]),
            (7, [1.0]), (None, [1.0, 1.0]), (6, [0.0, 1.0]), (8, [float("inf"), 1.0]), (9, [1.0, 0.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>").withColumn("score", F.lit(1))
    found = nearest_vectors(table.filter("vec_id IN (0, 3)"), table).orderBy("rank").collect()
    assert [(r["query_id"], r["rank"], r["vec_id"]) for r in found] == [(0, 1, 1), (0, 2, 9), (0, 3, 6)]
    assert nearest_vectors(table.limit(0), table.limit(0)).collect() == []
    assert nearest_vectors(table.limit(0), table).collect() == []


def test_ablations_of_no_documents(spark):
    assert ablations(rule_ledger(_documents(spark, []))).collect() == []
