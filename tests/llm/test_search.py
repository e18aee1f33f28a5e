"""Ranked search against scoring every document. All texts are made up for the tests."""

import math
import random
import re
from collections import Counter

import numpy as np

from seaframe.llm import search


def terms(text):
    found = re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", text or "")
    return ["".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in word) for word in found]


def score_all(documents, queries, k):
    counted = [(i, Counter(terms(text))) for i, text in documents]
    count = sum(bool(c) for _, c in counted)
    total = sum(sum(c.values()) for _, c in counted)
    held = Counter(word for _, c in counted for word in c)
    ranked = []
    for item, text in queries:
        scores = []
        for i, own in counted:
            score = 0
            for word in terms(text):
                if own[word]:
                    m = 75 + 25 * sum(own.values()) * count // total
                    weight = math.floor(1000 * math.log((2 * count + 2) / (2 * held[word] + 1)))
                    score += weight * (1_000_000_000 * own[word] // (1000 * own[word] + 12 * m))
            if score:
                scores.append((-score, i is None, i))
        ranked += [(item, rank + 1, i, -s) for rank, (s, _, i) in enumerate(sorted(scores)[:k])]
    return ranked


def found_in(spark, documents, queries, k):
    docs = spark.createDataFrame(documents, "id long, text string").selectExpr("id", "text", "id as score")
    asked = spark.createDataFrame(queries, "item long, text string")
    found = search.rank_texts(docs.repartition(3), "id", "text", asked, "item", "text", k).collect()
    return sorted(map(tuple, found), key=lambda r: (r[0], r[1]))


def test_search_equals_scoring_every_document(spark, monkeypatch):
    draw = random.Random(5)
    words = ["a", "B2", "é", "ÉCOLE", "x_y", "of"] + [f"w{i}" for i in range(80)]
    text = lambda n: " ".join(draw.choice(words[:draw.choice([6, 20, 86])]) for _ in range(draw.randint(1, n)))
    documents = [(i, text(60)) for i in range(400)]
    documents += [(1000 + i, t) for i, t in documents[:50]]  # exact copies rank by id
    documents += [(2000, None), (2001, ""), (2002, "--"), (None, documents[3][1]), (2003, "a " * 50_000)]
    queries = [(i, text(12)) for i in range(20)] + [(20, None), (21, ""), (22, "unheard"), (23, "w1 w1 W1")]
    expected = sorted(score_all(documents, queries, 7), key=lambda r: (r[0], r[1]))
    assert found_in(spark, documents, queries, 7) == expected
    for name, value in (("BLOCK_DOCUMENTS", 30), ("FIRST_READ", 2), ("QUERY_BYTES", 200)):
        monkeypatch.setattr(search, name, value)
    assert found_in(spark, documents, queries, 7) == expected


def test_empty_tables(spark):
    assert found_in(spark, [], [(1, "a")], 3) == []
    assert found_in(spark, [(1, "a")], [], 3) == []


def test_reads_stop_only_when_the_best_are_settled(monkeypatch):
    monkeypatch.setattr(search, "FIRST_READ", 4)
    draw = np.random.default_rng(2)
    for _ in range(500):
        documents, k = int(draw.integers(1, 200)), int(draw.integers(1, 8))
        sums, lists, order = np.zeros(documents, np.int64), [], draw.permutation(documents)
        for _ in range(draw.integers(1, 6)):
            docs = draw.permutation(documents)[:draw.integers(1, documents + 1)]
            scores = np.sort(draw.integers(1, draw.choice([4, 1000]), len(docs)))[::-1]
            sums[docs] += scores
            lists.append((docs, scores))
        best, found = search.best_of_lists(lists, documents, k, order)
        assert best.tolist() == sorted(np.flatnonzero(sums).tolist(), key=lambda i: (-sums[i], order[i]))[:k]
        assert found.tolist() == sums[best].tolist()
