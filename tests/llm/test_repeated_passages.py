"""Removal of repeated passages against a plain count of all windows. All texts are made up for the tests."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest

from allotment.llm import repeated_passages
from allotment.llm.fm_index import FmIndex


def plain_removal(texts):
    words = [(t or "").encode().split() for t in texts]
    windows = Counter(tuple(w[k : k + 35]) for w in words for k in range(len(w) - 34))
    for w in words:
        gone = set()
        for k in range(len(w) - 34):
            if windows[tuple(w[k : k + 35])] > 1:
                gone.update(range(k, k + 35))
        yield len(w), len(gone), b" ".join(x for k, x in enumerate(w) if k not in gone).decode()


def corpus():
    rng = random.Random(11)
    vocabulary = [f"w{k}" for k in range(60)] + ["É", "é", "a\xa0b", "W1", "w1,", "w1\0", "w1\0\0"]

    def prose(n):
        return " ".join(rng.choices(vocabulary, k=n))

    shared = [prose(n) for n in (34, 35, 36, 80, 300)]
    texts = [f"{prose(rng.randrange(40))} {rng.choice(shared)}\n\t{prose(rng.randrange(60))}" for _ in range(150)]
    long_text = prose(3000)
    changed = long_text.split()
    changed[::50] = ["other"] * len(changed[::50])
    texts += [long_text, " ".join(changed), texts[0], texts[0], None, "", " \n ", "the " * 500, "x y " * 40, prose(34)]
    return [*texts, f"{shared[3]} {shared[3]}", f"{shared[0]}", "tail " + shared[1]]


@pytest.mark.parametrize(("largest", "words"), [(40_000, 1_000_000), (3, 2_000)])
def test_removal_equals_counting_all_windows(spark, monkeypatch, largest, words):
    monkeypatch.setattr(repeated_passages, "LARGEST_GROUP", largest)
    monkeypatch.setattr(repeated_passages, "SHARD_WORDS", words)
    texts = corpus()
    rows = [(k, t, 0, 1) for k, t in enumerate(texts)]
    table = spark.createDataFrame(rows, "doc_id long, text string, n_words int, anchor int").repartition(6)
    found = {r.doc_id: (r.n_words, r.n_removed, r.text) for r in repeated_passages.without_repeats(table).collect()}
    assert [found[k] for k in range(len(texts))] == list(plain_removal(texts))
    assert repeated_passages.without_repeats(table.where("false")).count() == 0


def test_index_counts_like_a_scan():
    rng = np.random.default_rng(2)
    text = np.append(rng.integers(1, 5, 400), 0)
    index = FmIndex(text, np.ones(len(text), np.int64), 12)
    ends = np.arange(12, 401)
    longest = index.longest_repeats(text, ends, np.full(len(ends), 12))
    for end, length in zip(ends, longest, strict=True):
        runs = [sum(np.array_equal(text[k : k + n], text[end - n : end]) for k in range(400)) for n in (length, length + 1)]
        assert runs[0] > 1 or not length
        assert length == 12 or runs[1] == 1
