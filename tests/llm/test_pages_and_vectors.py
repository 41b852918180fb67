"""Web archives and vector search on small tables with odd rows. All pages and vectors are made up for the tests."""

from __future__ import annotations

import hashlib

import numpy as np
from pyspark.sql import functions as F

from allotment.llm import vector_search, web_archive


def test_archive_round_trip(spark, tmp_path):
    same = "<p>equal page</p>" * 20
    rows = [(k, f"http://a.test/{k}", f"<html>{k} {'text ' * (k % 50)}</html>") for k in range(300)]
    rows += [(900, "http://a.test/\r\nX: 1", same), (901, None, same), (-5, "u", same), (902, "u", None), (903, "u", "")]
    rows += [(904, "u", "tiny"), (905, "u", "tiny"), (None, "u", same), (906, "u", "x\r\n\r\n" * 300_000)]
    pages = spark.createDataFrame([(*r, 1) for r in rows], "page_id long, url string, html string, records int")
    files = web_archive.write_archive(pages, str(tmp_path))
    found = {r.page_id: r for r in web_archive.read_archive(files).collect()}
    assert len(found) == len(rows)
    for page_id, _, html in rows:
        payload, row = (html or "").encode(), found[page_id]
        assert (row.payload_bytes, row.payload_digest) == (len(payload), hashlib.sha256(payload).hexdigest())
        revisits = page_id in (900, 901)
        assert (row.record_type, row.refers_to) == (("revisit", -5) if revisits else ("response", None))
    assert web_archive.read_archive(web_archive.write_archive(pages.where("false"), str(tmp_path))).count() == 0


def test_pages_that_share_an_id_keep_their_own_payloads(spark, tmp_path):
    first, second, other = "<p>first</p>" * 20, "<p>second</p>" * 20, "<p>other</p>" * 20
    rows = [(1, first), (2, second), (7, first), (7, other), (7, other), (7, second), (8, other)]
    pages = spark.createDataFrame([(k, "u", html) for k, html in rows], "page_id long, url string, html string")
    found = web_archive.read_archive(web_archive.write_archive(pages, str(tmp_path))).collect()
    name = {hashlib.sha256(text.encode()).hexdigest(): text for text in (first, second, other)}
    assert sorted((r.page_id, name[r.payload_digest], r.refers_to or 0) for r in found) == sorted(
        [(1, first, 0), (2, second, 0), (7, first, 1), (7, other, 0), (7, other, 0), (7, second, 2), (8, other, 7)]
    )


def test_neighbours_equal_brute_force(spark, monkeypatch):
    rng = np.random.default_rng(1)
    vectors = np.round(rng.normal(size=(600, 8)), 1).astype(np.float32)
    vectors[100:250] = vectors[100]
    rows = [(k, v.tolist()) for k, v in enumerate(vectors)]
    odd = [(1000, None), (1100, [0.0] * 8), (1200, [1.0, None] * 4), (1300, [float("nan")] * 8), (1400, [1.0]), (None, [1.0] * 8)]
    table = spark.createDataFrame([(*r, 1) for r in rows + odd], "vec_id long, embedding array<float>, cell int")
    monkeypatch.setattr(vector_search, "PART", 40)
    found = vector_search.nearest_neighbours(table, F.col("vec_id") % 50 == 0, wanted=600).collect()
    exact = vectors.astype(np.float64)
    assert {r.query_id for r in found} == set(range(0, 600, 50))
    for query in range(0, 600, 50):
        distance = np.sqrt(((exact - exact[query]) ** 2).sum(1))
        order = [k for k in np.lexsort((np.arange(600), distance)) if k != query][:10]
        mine = sorted((r.rank, r.vec_id, r.score) for r in found if r.query_id == query)
        assert mine == [(n + 1, k, distance[k]) for n, k in enumerate(order)]
    assert vector_search.nearest_neighbours(table.where("false"), F.lit(True)).count() == 0


def test_all_vectors_of_an_id_are_searched(spark):
    rows = [(0, [0.0, 1.0]), (0, [9.0, 1.0]), (1, [0.0, 2.0]), (1, [9.0, 4.0]), (2, [5.0, 1.0]), (2, [9.0, 1.5]), (2, [9.0, 1.5])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    found = vector_search.nearest_neighbours(table, F.col("vec_id") == 0, k=2).collect()
    assert sorted((r.rank, r.vec_id, r.score) for r in found) == [(1, 2, 0.5), (2, 1, 1.0)]
