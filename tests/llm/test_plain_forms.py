"""Models and searches against plain calculations on small rows made up for the tests."""

import math
from collections import Counter

import numpy as np
import pytest

from orderflow.llm import languages, vector_search
from orderflow.llm.languages import LENGTHS, learn_languages, language_of
from orderflow.llm.vector_search import nearest_vectors


def _grams(text):
    """All n-grams of the letters of a text, with one blank for each run of anything else."""
    letters = "".join(c.lower() if c.isalpha() else " " for c in text)
    letters = "".join(c for i, c in enumerate(letters) if i == 0 or c != " " or letters[i - 1] != " ")
    return Counter(letters[i : i + n] for n in range(1, LENGTHS + 1) for i in range(len(letters) - n + 1))


def test_languages_equal_naive_bayes_without_hashing(spark):
    taught = [("ab ab cab", "x"), ("abba! ba", "x"), ("cd dcd 12", "y"), ("dc", "y"), ("Ünder é", "z")]
    asked = ["ab", "dcdc cd", "a, b; c d", "é ü", "ab cd" * 300_000, "x"]  # the long one is added up in parts
    model = learn_languages(spark.createDataFrame(taught, "text string, lang string"))
    texts = spark.createDataFrame([(i, t) for i, t in enumerate(asked)], "i long, text string").coalesce(1)
    found = texts.select("i", language_of(model, texts)(texts.text).alias("p")).orderBy("i").collect()
    counts = {lang: sum((_grams(t) for t, one in taught if one == lang), Counter()) for lang in "xyz"}
    for text, row in zip(asked, found):
        scores = {}
        for lang, known in counts.items():
            whole = sum(known.values()) + 0.5 * 2**languages.BITS
            prior = math.log(sum(one == lang for _, one in taught) / len(taught))
            scores[lang] = prior + sum(n * math.log((known[g] + 0.5) / whole) for g, n in _grams(text).items())
        best = max(scores, key=scores.get)
        assert row.p.lang_pred == best
        assert row.p.score == pytest.approx(1 / sum(math.exp(s - scores[best]) for s in scores.values()), abs=1e-3)


def test_many_languages_share_fewer_places(spark, monkeypatch):
    monkeypatch.setattr(languages, "MATRIX_CELLS", 1 << 16)
    words = ["".join(chr(0x4E00 + 40 * lang + i) for i in range(30)) for lang in range(60)]  # each language has its own letters
    rows = spark.createDataFrame([(w, f"l{i:02}") for i, w in enumerate(words)], "text string, lang string")
    model = learn_languages(rows)
    assert len(model.languages) == 60 and model.weights.size <= 1 << 17
    right = rows.select((language_of(model, rows)(rows.text).lang_pred == rows.lang).cast("int").alias("right"))
    assert right.groupBy().sum("right").first()[0] == 60


def test_vectors_in_many_blocks(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "BLOCK_ROWS", 100)
    vectors = np.random.default_rng(3).normal(size=(900, 8)).round(1)
    vectors[500:520] = vectors[0]  # ties
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(7, (vectors[7] + 50).tolist())]  # a repeated id
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>").repartition(5)
    found = nearest_vectors(table.filter("vec_id % 100 = 0"), table, count=10).orderBy("query_id", "rank").collect()
    hits = 0
    for query in range(0, 900, 100):
        distances = np.sqrt(((vectors - vectors[query]) ** 2).sum(axis=1))
        best = [int(i) for i in np.lexsort((np.arange(900), distances)) if i != query][:10]
        mine = [row for row in found if row.query_id == query]
        assert [row["rank"] for row in mine] == list(range(1, 11)) and len({row.vec_id for row in mine}) == 10
        assert all(row.score == distances[row.vec_id] for row in mine)
        hits += len({row.vec_id for row in mine} & set(best))
        if query in (0, 500):
            assert [row.vec_id for row in mine] == best
    assert hits >= 0.95 * 90
