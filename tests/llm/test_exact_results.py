"""Scores, secrets, digests and the stages of the pipeline against plain calculations, row by row, on texts made up for the tests."""

import hashlib
import math
import random
import re
import string
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F
from orderflow.llm import queries, quality_model
from orderflow.llm.byte_pairs import SPLIT_PATTERN, read_ranks
from orderflow.llm.quality_model import FACTORS, RANGES, WORD_BITS, WORDS_WEIGHT, QualityModel, quality_of
from orderflow.llm.secret_scan import KINDS, randomness, secret_spans
from orderflow.llm.text_arrays import hashed_words

WORD = re.compile(r"[^\x20\x09-\x0D]+")
CLEAN = " ".join(f"{a}{b}" for a in ("river", "tree", "stone", "cloud", "house", "road", "field", "lamp") for b in ("s", "side", "man", "way", "bed", "light", "top", "work"))
ODD = [
    (1, "one plain line of words"), (2, None), (3, ""), (4, " \n\t "), (5, "word " * 60_000), (6, "x" * 200_000), (7, "\n" * 150_000 + "end"),
    (8, "ein Satz über Bäume 🌳"), (8, "ein Satz über Bäume 🌳"), (None, "no id here"), (None, None), (11, "one plain line of words"),
]


def _documents(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, text string").withColumns({"score": F.lit("x"), "n_chars": F.length("text")})


def _place(word):
    raw = np.frombuffer(word.encode(), np.uint8)
    return int(hashed_words(raw, np.array([0, len(raw)]))[0][0]) >> (64 - WORD_BITS)


def _features(text, edges):
    """Places and values of a text's features."""
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text)
    words, count = WORD.findall(lower), lambda signs: sum(c in signs for c in text)
    size, number = max(len(text.encode()), 1), max(len(words), 1)
    measures = [
        math.log1p(len(words)), math.log1p(size), size / number, number / (text.count("\n") + 1), len(set(words)) / number,
        sum(a == b for a, b in zip(words, words[1:])) / number, count(string.ascii_uppercase) / size, count(string.digits) / size,
        count("#*$%&|<>") / size, count("!?.,;:\"'()-") / size, count(" \t\v\f\r") / size]
    places = {_place(word) for word in re.findall(r"[a-z0-9\x80-\U0010FFFF]+", lower)}
    found = [(place, WORDS_WEIGHT / math.sqrt(len(places))) for place in places]
    return found + [((1 << WORD_BITS) + i * RANGES + sum(m >= edge for edge in edges[i]), 1.0) for i, m in enumerate(measures)]


def test_quality_scores_add_up_all_pairs_of_features(spark):
    draw, size = np.random.default_rng(11), (1 << WORD_BITS) + 11 * RANGES
    edges = np.sort(draw.uniform(0, 4, (11, RANGES - 1)) * np.array([1, 2, 4, 8, .3, .1, .1, .1, .1, .1, .1])[:, None], axis=1)
    model = QualityModel(edges, draw.normal(0, 0.2, size).astype(np.float32), draw.normal(0, 0.3, (size, FACTORS)).astype(np.float32), 0.3)
    texts = [CLEAN, "", "A a a, B! #12\nb b\n\n", "naïve café 東京 🌳", "x", " \t\n"]
    table = _documents(spark, list(enumerate(texts)))
    found = [r[0] for r in table.orderBy("doc_id").select(quality_of(model, table, F.col("text"))).collect()]
    for text, score in zip(texts, found):
        features = _features(text, edges)
        total = model.offset + sum(float(model.weights[p]) * x for p, x in features)
        total += sum(float(model.vectors[p] @ model.vectors[q]) * x * y for (p, x), (q, y) in combinations(features, 2))
        assert score == pytest.approx(1 / (1 + math.exp(-total)), abs=1e-5)


def test_quality_without_labels_is_one_half(spark):
    table = _documents(spark, ODD)
    model = quality_model.learn_quality(table.select("doc_id", "text", F.lit(None).cast("int").alias("quality")))
    assert {r[0] for r in table.select(quality_of(model, table, F.col("text"))).collect()} == {0.5}


#: The known shapes, as Python states them, with the group whose length counts and the fewest characters.
SHAPES = {
    "assign": (r"""(?i:(password|passwd|secret|token|api_?key))["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""", 2, 12),
    "access": ("AKIA[A-Z0-9]+", 0, 18),
    "hex": ("[0-9a-f]+", 0, 16),
}


def test_known_secrets_equal_those_found_one_by_one(spark):
    draw = random.Random(21)
    bits = ["password", "Secret", "API_KEY", "apikey", "token", "=", ": ", "'", '"', " ", "AKIA", "ABCDEFGH12", "0123456789ab", "deadbeef", "é", "🌳", "\n", ".-/", "Q9"]
    texts = ["".join(draw.choices(bits, k=draw.randrange(0, 40))) for _ in range(600)]
    table = _documents(spark, list(enumerate(texts)))
    rows = table.select("doc_id", secret_spans(F.col("text"), {}).alias("spans")).collect()
    for row in rows:
        due = sorted(
            (m.start(), list(KINDS).index(kind), m.end()) for kind, (shape, group, least) in SHAPES.items()
            for m in re.finditer(shape, texts[row.doc_id]) if len(m[group]) >= least)
        assert [(s.start, s.kind, s.end) for s in row.spans if KINDS[s.kind] in SHAPES] == due


def _randomness(value):
    n, digits = len(value), any(c.isdigit() for c in value)
    if digits:
        mark, often, places = str.isdigit, "etaoinshrETAOINSHR", 10
        alphabet = 16 if re.fullmatch("[0-9a-fA-F]+", value) else 62 if value.upper() != value != value.lower() else 36
    else:
        mark, often, places, alphabet = str.isupper, "etaoinshr", 26, 52
    common = {16: 2, 62: 18}.get(alphabet, 9)
    marked = [mark(c) for c in value]
    seen = [sum(marked), sum(c in often for c in value)]
    wanted = [n * places / alphabet, n * common / alphabet]
    uneven = sum((s - w) ** 2 / w for s, w in zip([*seen, n - sum(seen)], [*wanted, n - sum(wanted)]))
    both = 2 * seen[0] * (n - seen[0])
    runs = 1 + sum(a != b for a, b in zip(marked, marked[1:]))
    spread = math.sqrt(max(both * (both - n) / (n * n * (n - 1)), 0.01))
    codes = np.array([ord(c) for c in value], float) - np.mean([ord(c) for c in value])
    serial = math.sqrt(n) * (codes[1:] @ codes[:-1]) / max(codes @ codes, 1e-9)
    two_sided = lambda z: math.erfc(abs(z) / math.sqrt(2))
    x = -sum(math.log(max(p, 1e-200)) for p in (math.exp(-uneven / 2), two_sided((runs - both / n - 1) / spread), two_sided(serial)))
    return math.exp(-x) * (1 + x + x * x / 2)


def test_randomness_equals_the_three_tests_combined(spark):
    draw = random.Random(22)  # the keys are made up
    kinds = [string.ascii_letters + string.digits, string.ascii_lowercase + string.digits, "0123456789abcdef", string.ascii_letters]
    values = ["".join(draw.choices(kind, k=draw.randrange(20, 70))) for kind in kinds for _ in range(50)]
    values += ["createOrReplaceTempView", "a-long-path-with-2021-in-it", "A" * 30, "0a" * 20]
    found = spark.createDataFrame(list(enumerate(values)), "i long, v string").select("i", randomness(F.col("v")).alias("p")).collect()
    assert all(row.p == pytest.approx(_randomness(values[row.i]), abs=2e-3) for row in found)


def test_digests_of_ids_and_decoded_bytes(spark, tmp_root):
    _documents(spark, ODD).write.parquet(f"{tmp_root}/documents.parquet")
    ranks = {p: k for k, p in enumerate(read_ranks(queries.tokenizer_file("byte_bpe_multi_50k.tiktoken")))}
    own = tiktoken.Encoding("own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    digest = lambda data: hashlib.sha256(data).hexdigest()
    found = queries.run_encode_texts(spark, tmp_root).collect()
    assert Counter((r.doc_id, r.decoded_sha256) for r in found) == Counter((i, digest((t or "").encode())) for i, t in ODD)
    for i, text in ODD:
        if i not in (6, 7):  # the plain library takes very long for these
            ids = own.encode_ordinary(text or "")
            assert (i, len(ids), digest(",".join(map(str, ids)).encode())) in {(r.doc_id, r.n_tokens, r.ids_sha256) for r in found}
    _documents(spark, []).write.parquet(f"{tmp_root}/none/documents.parquet")
    assert queries.run_encode_texts(spark, f"{tmp_root}/none").collect() == []


def _ids(rows):
    return Counter(r.doc_id for r in rows.collect())
