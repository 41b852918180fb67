"""Ranked search against scoring every document for every query. All texts are made up for the test."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from allotment.llm import ranked_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain_search(documents, queries, k):
    held = [(doc_id, Counter(terms(text))) for doc_id, text in documents]
    held = [(doc_id, c) for doc_id, c in held if c]
    n, total = len(held), sum(c.total() for _, c in held)
    df = Counter(t for _, c in held for t in c)
    found = []
    for item_id, text in queries:
        scores = []
        for doc_id, counts in held:
            m = 25 + 75 * counts.total() * n // total
            score = 0
            for t in terms(text):
                if tf := counts[t]:
                    w = math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1)))
                    score += w * (10**9 * tf // (1000 * tf + 8 * m))
            if score:
                scores.append((-score, doc_id))
        found += [(item_id, r, doc_id, -s) for r, (s, doc_id) in enumerate(sorted(scores)[:k], 1)]
    return found


@pytest.mark.parametrize("in_bundle", [256, 3])
def test_search_equals_scoring_every_document(spark, monkeypatch, in_bundle):
    monkeypatch.setattr(ranked_search, "QUERIES_IN_BUNDLE", in_bundle)
    rng = random.Random(5)
    words = [f"w{int(rng.paretovariate(0.6)) % 400}" for _ in range(3000)] + ["Été", "ÉTÉ", "naïve", "x\xa0y", "B2B", "日本 語"]
    documents = [(k, rng.choice([" ", ", ", "\n-"]).join(rng.choices(words, k=rng.choice([1, 5, 40, 300])))) for k in range(700)]
    documents += [(1000 + k, documents[3][1]) for k in range(30)]
    documents += [(2000, None), (2001, ""), (2002, " ... "), (2003, "W1 " * 20_000)]
    queries = [(k, " ".join(rng.choices(words, k=rng.choice([1, 8, 40])))) for k in range(12)]
    queries += [(50, None), (51, "unheardof"), (52, documents[3][1]), (53, "ÉTÉ été; W1 w1 w1")]
    rows = [(d, t, 1, "x") for d, t in documents]
    table = spark.createDataFrame(rows, "doc_id long, text string, rank int, term string").repartition(4)
    asked = spark.createDataFrame([(*q, 0.5) for q in queries] + [(*queries[0], 0.5)], "item_id long, text string, score double")
    found = ranked_search.best_documents(table, asked).collect()
    assert sorted(tuple(r) for r in found) == sorted(plain_search(documents, queries, 10))
    assert ranked_search.best_documents(table.where("false"), asked).count() == 0
    assert ranked_search.best_documents(table, asked.where("false")).count() == 0
