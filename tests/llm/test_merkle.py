"""Merkle proofs against a plain loop over a small table with odd rows. All texts are made up for the test."""

from __future__ import annotations

import hashlib
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from allotment.llm import merkle


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def tree(leaves):
    """The top of a tree and each leaf's sibling hashes, from the leaf upwards."""
    siblings, paths, level = [[] for _ in leaves], [[k] for k in range(len(leaves))], list(leaves)
    while len(level) > 1:
        runs = [range(k, min(k + 3, len(level))) for k in range(0, len(level), 3)]
        for run in runs:
            for k in run:
                for leaf in paths[k]:
                    siblings[leaf] += [level[j] for j in run if j != k]
        paths = [[leaf for k in run for leaf in paths[k]] for run in runs]
        level = [sha("".join(level[k] for k in run)) for run in runs]
    return level[0], siblings


@pytest.mark.parametrize("digits", [1, 6])
def test_proofs_equal_a_plain_loop(spark, monkeypatch, digits):
    monkeypatch.setattr(merkle, "DIGITS", digits)
    monkeypatch.setattr(merkle, "BLOCK", 3**digits)
    sizes = {None: 4, "": 1, "b": 29, "é": 3, "a": 10, "Z": 9}
    rows = [(k, source, f"text {k}\n", 5) for source, n in sizes.items() for k in range(n)]
    rows += [(None, "b", None, 1), (7, "b", "text 7\n", 5), (8, "b", "", None)]
    table = spark.createDataFrame(rows, "id long, source string, text string, root int").repartition(5)
    leaf = merkle.leaf_hash(F.col("id"), F.col("source"), F.col("text"))
    proofs = merkle.merkle_proofs(table.withColumn("leaf", leaf), "source", "id")
    found = proofs.select("*", merkle.proof_hash(F.col("proof")).alias("siblings")).collect()

    def own(row):
        values = [None if v is None else str(v) for v in row[:3]]
        return sha("".join("-" if v is None else f"{len(v.encode())}:{v}" for v in values))

    def by_source(row):
        return (row[1] is not None, (row[1] or "").encode())

    ordered = sorted(rows, key=lambda r: (*by_source(r), r[0] is not None, r[0] or 0, own(r)))
    trees = [(key, [own(r) for r in group]) for key, group in groupby(ordered, by_source)]
    tops = [tree(leaves) for _, leaves in trees]
    root, above = tree([top for top, _ in tops])
    expected = [
        (leaf, subroot, root, sha("".join(own_siblings + beyond)))
        for (_, leaves), (subroot, siblings), beyond in zip(trees, tops, above, strict=True)
        for leaf, own_siblings in zip(leaves, siblings, strict=True)
    ]
    assert sorted((r.leaf, r.subroot, r.root, r.siblings) for r in found) == sorted(expected)


def test_only_changed_rows_fail(spark):
    table = spark.range(50).select("id", F.lit("s").alias("source"), F.sha2(F.col("id").cast("string"), 256).alias("leaf"))
    proofs = merkle.merkle_proofs(table, "source", "id")
    other = F.when(F.col("id") % 7 == 0, F.sha2(F.lit("changed"), 256)).otherwise(F.col("leaf"))
    wrong = proofs.where(merkle.folded(other, F.col("proof")) != F.col("root"))
    assert {r.id for r in wrong.collect()} == set(range(0, 50, 7))
    assert merkle.merkle_proofs(table.where("false"), "source", "id").count() == 0
