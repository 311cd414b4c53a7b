"""Conversation repair, spelling groups and the Jaccard join against brute force, with odd rows. All texts are made up for the tests."""

import hashlib
import heapq
import random
import re
from collections import defaultdict

from pyspark.sql import functions as F

from orderflow.llm.components import connected_components
from orderflow.llm.conversations import message_digests, plan_repairs, repaired_messages
from orderflow.llm.jaccard_join import join_similar
from orderflow.llm.spellings import group_spellings, letter_runs


def _cheapest(messages):
    """The cheapest repair of (role, text, must go, cut short), by trying edits in order of cost and then of their letters."""
    heap, done = [(0, "", 0, "", ())], set()
    while heap:
        cost, audit, at, last, out = heapq.heappop(heap)
        if (at, last) in done:
            continue
        done.add((at, last))
        if at == len(messages) and last in ("", "a"):
            return cost, audit, "\n".join(out)
        allowed = {"": "su", "s": "u", "u": "a", "a": "u"}[last]
        names = {c: {"u": "user", "a": "assistant"}[c] for c in allowed if c != "s"}
        for c, name in names.items():
            heapq.heappush(heap, (cost + 2, audit + "I", at, c, (*out, f"{name}:")))
        if at < len(messages):
            role, text, gone, cut = messages[at]
            heapq.heappush(heap, (cost + 3, audit + "D", at + 1, last, out))
            if not gone:
                if role and role[0] in allowed:
                    heapq.heappush(heap, (cost + cut, audit + "K", at + 1, role[0], (*out, f"{role}:{text}")))
                for c, name in names.items():
                    heapq.heappush(heap, (cost + 2 + cut, audit + "R", at + 1, c, (*out, f"{name}:{text}")))


def test_repairs_are_the_cheapest(spark):
    draw, rows, expected = random.Random(2), [], {}
    for conversation in range(150):
        seen, messages = set(), []
        for turn in range(draw.randrange(1, 9)):
            role, text = draw.choice(["system", "user", "user", "assistant", "assistant", "tool", ""]), draw.choice(["a.", "b!", "cut", " ", "d?\n", "e"])
            blank = not text.strip()
            again = (role, text) in seen and not blank
            seen.add((role, text))
            rows.append((conversation, turn, role, text))
            messages.append((role, text, blank or again, not blank and not again and text.strip()[-1] not in ".!?"))
        expected[conversation] = _cheapest(messages)
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").repartition(5)
    plans = plan_repairs(table).cache()
    digests = {r["conv_id"]: r["sha256"] for r in message_digests(repaired_messages(table, plans)).collect()}
    for r in plans.collect():
        cost, audit, text = expected[r["conv_id"]]
        assert (r["cost"], r["audit"]) == (cost, audit)
        assert digests.get(r["conv_id"], hashlib.sha256(b"").hexdigest()) == hashlib.sha256(text.encode()).hexdigest()


def test_odd_conversations(spark):
    rows = [(1, None, None, None), (1, None, "user", "x" * 300_000 + "."), (1, 4, "assistant", "y."), (1, 4, "assistant", "y."), (None, 1, "user", "z."), (2, 9, None, "")]
    rows += [(3, turn, ("user", "assistant")[turn % 2], f"{turn}.") for turn in range(30_000)]  # longer than a batch
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").withColumns({"audit": F.lit("clash"), "digest": F.lit(1)})
    found = {r["conv_id"]: r for r in plan_repairs(table).collect()}
    assert sorted(found) == [1, 2, 3]
    assert (found[1]["audit"], found[1]["blank"], found[1]["duplicate"], found[1]["gaps"]) == ("DKKD", 1, 1, 0)
    assert (found[2]["audit"], found[2]["cost"], found[3]["audit"], found[3]["cost"]) == ("D", 3, "K" * 30_000, 0)
    assert repaired_messages(table, plan_repairs(table)).groupBy("conv_id").count().orderBy("conv_id").collect() == [(1, 2), (3, 30_000)]
    assert plan_repairs(table.limit(0)).isEmpty()


def test_spellings_match_brute_force(spark):
    draw, words = random.Random(3), []
    for _ in range(60):
        word = "".join(draw.choices("abcdeéß", k=draw.randrange(4, 12)))
        words += [word] * draw.randrange(1, 40)
        for _ in range(6):
            at = draw.randrange(len(word))
            words += [word[:at] + draw.choice(["", "a", "é", word[at] + "b"]) + word[at + 1 :]] * draw.randrange(1, 9)
    words += ["x" * 200_000] * 3 + ["x" * 199_999] * 9 + [None]
    counts = {w: words.count(w) for w in set(words) - {None} if len(w) >= 5 and words.count(w) >= 3}

    def one_edit(a, b):
        a, b = sorted((a, b), key=len)
        if len(b) - len(a) > 1 or a == b:
            return False
        k = next((k for k, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
        return a[k + (len(a) == len(b)) :] == b[k + 1 :]

    near = {w: [v for v in counts if one_edit(w, v)] for w in counts}
    form = {w: min(vs, key=lambda v: (-counts[v], v)) for w, vs in near.items() if vs}
    form = {w: v for w, v in form.items() if counts[v] >= 2 * counts[w]}
    root = lambda w: root(form[w]) if w in form else w
    table = spark.createDataFrame([(w,) for w in words], "word string").withColumn("n", F.lit("clash"))
    found = {r["word"]: tuple(r)[1:] for r in group_spellings(table).collect()}
    assert found == {w: (form.get(w), root(w), n, len(near[w]), counts.get(form.get(w))) for w, n in counts.items()}
    assert group_spellings(table.limit(0)).isEmpty()


def test_letter_runs(spark):
    table = spark.createDataFrame([(1, "Don't ÉTÉ_x 12"), (2, None), (3, "")], "doc_id long, text string").withColumn("word", F.lit("clash"))
    assert [r["word"] for r in letter_runs(table).collect()] == ["don", "t", "ÉtÉ", "x"]


def _joined(rows):
    sets, holders, group = {}, defaultdict(list), {}
    root = lambda x: x if group[x] == x else root(group[x])
    for row, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        sets[row] = {tuple(words[k : k + 5]) for k in range(len(words) - 4)} or ({tuple(words)} if words else set())
        group[row] = row
        shared = defaultdict(int)
        for shingle in sets[row]:
            for other in holders[shingle]:
                shared[other] += 1
            holders[shingle].append(row)
        for other, both in shared.items():
            if 100 * both >= 80 * (len(sets[row]) + len(sets[other]) - both):
                a, b = root(row), root(other)
                group[max(a, b)] = min(a, b)
    return {row: (len(found), root(row)) for row, found in sets.items()}


def test_similar_documents_match_all_pairs(spark):
    draw, texts = random.Random(3), []
    number = lambda: str(draw.randrange(10**6))
    for _ in range(30):
        first = [number() for _ in range(draw.choice([3, 7, 12, 40, 80, 300]))]
        for changes in (0, 0, 1, 1, 2, 3, 5, 7, 8, 10):
            words = list(first)
            for _ in range(changes):
                words[draw.randrange(len(words))] = number()
            texts.append(" ".join(words))
    passage = [number() for _ in range(60)]  # many documents share it and nothing else
    texts += [" ".join(passage + [number() for _ in range(60)]) for _ in range(400)]
    original = [number() for _ in range(300)]
    for _ in range(300):
        words = list(original)
        for at in draw.sample(range(300), draw.choice([2, 5, 6, 7, 8, 9])):
            words[at] = number()
        texts.append(" ".join(words))
    texts += ["", " \n", "word " * 60_000]
    rows = list(enumerate(texts))
    table = spark.createDataFrame([*rows, (0, texts[0]), (len(texts), None), (None, "x")], "doc_id long, text string")
    table = table.withColumns({"id": F.lit("clash"), "n": F.lit(1), "component": F.lit(2)})
    found = {r["doc_id"]: tuple(r)[1:] for r in join_similar(table).collect()}
    assert found == _joined(rows) | {len(texts): (0, len(texts))}
    assert join_similar(table.limit(0)).isEmpty()


def test_components_of_a_small_graph_take_few_files(spark):
    draw = random.Random(4)
    edges = [(draw.randrange(3000), draw.randrange(3000)) for _ in range(1400)] + [(k, k + 1) for k in range(5000, 5100)]
    least = {node: node for edge in edges for node in edge}
    while True:
        before = dict(least)
        for a, b in edges:
            least[a] = least[b] = min(least[a], least[b])
        if least == before:
            break
    merging = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(merging, "false")
    try:
        found = connected_components(spark.createDataFrame(edges, "a long, b long"))
        assert {tuple(row) for row in found.collect()} == {(node, first) for node, first in least.items() if node != first}
        assert found.rdd.getNumPartitions() == 1
    finally:
        spark.conf.unset(merging)
