"""Text operators on small tables with odd rows. All texts are made up for the tests."""

from __future__ import annotations

import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from allotment.llm import decontamination, importance, language, packing, simhash, token_counts, token_store, toxicity
from allotment.llm.components import connected_components
from allotment.llm.tokens import Encoder, default_tokenizer
from allotment.session import checkpointed

WORDS = {
    "aa": ["tola", "mira", "sepu", "loka", "vani", "deru", "pilo", "gamu", "resi", "noba"],
    "bb": ["schtrum", "krelft", "zwompf", "grintz", "blarsch", "dropft", "klumm", "fratz", "stolk", "quarz"],
}
INSULTS = ["grumblewort", "snarkface", "dungbrain"]


def sentence(rng, words, n=40):
    return " ".join(rng.choices(words, k=n)) + "."


def documents(spark, rows):
    """Rows (doc_id, text, lang) with more columns, some named like the operators' own."""
    schema = "doc_id long, text string, lang string, score double, bits long, start long, count long, part string"
    return spark.createDataFrame([(*r, None, 1, 2, None, "x") for r in rows], schema)


@pytest.fixture(scope="module")
def odd(spark):
    rng = random.Random(3)
    text = sentence(rng, WORDS["aa"])
    long_text = " ".join(sentence(rng, WORDS["bb"], 2000) for _ in range(5))
    rows = [(1, text, "aa"), (2, None, None), (3, "", "aa"), (4, text, "aa"), (4, text, "aa"), (None, text, "aa")]
    rows += [(5, long_text, "bb"), (6, " \n  \t", "bb"), (7, "é" * 3000, None), (8, "12 34 !!", None)]
    return documents(spark, rows)


def test_encoder_equals_the_tokenizer():
    texts = ["", " ", " a", "a  b", "a\n b", "x,. y.", "it's 's", "é² b²., 1.2.3", "a<|endoftext|> b", "b\xa0c \xa0 d", "t\t \tx\n\n\ny "]
    whole = Tokenizer.from_file(default_tokenizer())
    for ends in (False, True):
        tokens, bounds = Encoder(default_tokenizer(), ends).encode(pa.array(texts, pa.large_string()))
        for k, text in enumerate(texts):
            e = whole.encode(text, add_special_tokens=False)
            assert tokens[bounds[k] : bounds[k + 1]].tolist() == ([x for _, x in e.offsets] if ends else e.ids)


def check_ids(text, end):
    ids = Tokenizer.from_file(default_tokenizer()).encode(text or "", add_special_tokens=False).ids
    return np.array([*ids, end], "<u4")


def test_packing_places_every_piece_once(spark, odd):
    rows = packing.pack_documents(odd, capacity=64).collect()
    places = sorted((r.sequence_id, r.offset, r.length) for r in rows)
    for (s, at, n), (after, start, _) in zip(places, [*places[1:], (None, 0, 0)], strict=True):
        assert at + n <= 64 and start == (at + n if after == s else 0)
    for doc_id, text in {(r.doc_id, r.text) for r in odd.collect()}:
        ids = check_ids(text, 2)
        mine = [r for r in rows if r.doc_id == doc_id]
        assert sum(r.length for r in mine) == len(ids) * (2 if doc_id == 4 else 1)
        assert all(r.ids_crc32 == zlib.crc32(ids[r.start : r.start + r.length].tobytes()) for r in mine)
    assert packing.pack_documents(odd.where("false")).count() == 0


def test_local_search_empties_bins_and_keeps_items():
    # Best fit needs three bins of ten; exchanging pieces fills two.
    lengths = [6, 4, 4, 3, 3]
    start = [[0, 3], [1, 2], [4]]
    found = packing.empty_bins([list(b) for b in start], lengths, 10)
    assert len(found) == 2 and sorted(i for b in found for i in b) == list(range(5))
    rng = random.Random(5)
    lengths = [rng.randint(1, 99) for _ in range(2000)]
    found = packing.empty_bins(packing.best_fit(lengths, 100), lengths, 100)
    assert sorted(i for b in found for i in b) == list(range(2000))
    assert max(sum(lengths[i] for i in b) for b in found) <= 100
    assert len(found) <= 1.02 * sum(lengths) / 100


def test_token_files_round_trip(spark, odd, tmp_path):
    files = token_store.write_token_store(odd, str(tmp_path))
    rows = sorted(token_store.read_token_store(files).collect(), key=lambda r: r.start)
    expected = sorted(((r.doc_id, r.text) for r in odd.collect()), key=lambda x: (x[0] is not None, x[0] or 0))
    before = 0
    for row, (doc_id, text) in zip(rows, expected, strict=True):
        ids = check_ids(text, 0)
        assert tuple(row) == (doc_id, before, len(ids), zlib.crc32(ids.tobytes()))
        before += len(ids)
    path = files.first()["file"]
    with open(path, "r+b") as file:
        file.seek(20)
        byte = file.read(1)
        file.seek(20)
        file.write(bytes([byte[0] ^ 255]))
    with pytest.raises(Exception):
        token_store.TokenFile(path).read(0)
    assert token_store.read_token_store(token_store.write_token_store(odd.where("false"), str(tmp_path))).count() == 0


@pytest.mark.parametrize("rule", ["first", "last"])
def test_section_tokens_add_up(spark, rule):
    texts = ["one line", "first\n\n\nlast line\n", None, "a\nb"]
    rows = token_counts.section_tokens(documents(spark, [(k, t, None) for k, t in enumerate(texts)]), rule=rule).collect()
    for k, text in enumerate(texts):
        mine = sorted((r for r in rows if r.doc_id == k), key=lambda r: r.section)
        assert sum(r.n_tokens for r in mine) == len(check_ids(text, 0)) - 1
        assert "".join((text or "")[r.start : r.start + r.n_chars] for r in mine) == (text or "")


def slow_fingerprint(text):
    words = (text or "").encode().lower().split()
    runs = [b" ".join(words[i : i + 3]) for i in range(len(words) - 2)] or [b" ".join(words)] * bool(words)
    hashes = [xxhash.xxh64_intdigest(r, 42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicates_equal_brute_force(spark, odd):
    rng = random.Random(11)
    rows = [(r.doc_id, r.text, None) for r in odd.collect()]
    for k in range(10, 130, 4):
        words = sentence(rng, WORDS["aa"] + WORDS["bb"], 300).split()
        for copy in range(4):
            rows.append((k + copy, " ".join(words), None))
            words[rng.randrange(300)] = rng.choice(WORDS["aa"])
    groups = simhash.near_duplicate_groups(documents(spark, rows))
    prints = {i: slow_fingerprint(t) for i, t, _ in rows if i is not None}
    group = {i: i for i in prints}
    for _ in prints:
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= 3:
                    group[a] = group[b] = min(group[a], group[b])
        if all(group[g] == g for g in group.values()):
            break
    found = groups.collect()
    assert len(found) == len(rows)
    assert all(r.bits % (1 << 64) == prints[r.doc_id] for r in found if r.doc_id is not None)
    assert all(r.component_id == (None if r.doc_id is None else group[r.doc_id]) for r in found)


def test_a_large_shard_is_cut_without_losing_links(spark):
    chain = [(k, (1 << k) - 1) for k in range(60)]
    links = simhash.near_links(spark.createDataFrame(chain, "rep long, bits long"), radius=1, shard_size=4)
    assert {r.component for r in connected_components(links).collect()} == {0}
    assert connected_components(links).count() == 59


def near_codes(rng, count):
    """Made-up distinct fingerprints, a third of them a few bits from an earlier one, so that chains form."""
    codes = [rng.getrandbits(64) for _ in range(2 * count // 3)]
    while len(codes) < count:
        codes.append(codes[rng.randrange(len(codes))] ^ sum({1 << rng.randrange(64) for _ in range(rng.randint(1, 5))}))
    return np.unique(np.array(codes, np.uint64))


def slow_components(codes, radius):
    """The least index reachable from each code, comparing all pairs."""
    near = np.bitwise_count(codes[:, None] ^ codes[None]) <= radius
    group = np.arange(len(codes))
    while True:
        least = np.where(near, group[None], len(codes)).min(1)
        if (least == group).all():
            return group
        group = least


def test_tree_search_equals_comparison_of_all_pairs():
    codes = near_codes(random.Random(3), 3000)
    ids = np.random.default_rng(3).permutation(len(codes))
    tree = simhash.bk_tree(codes, np.arange(len(codes)))
    assert isinstance(tree, tuple) and all(np.bitwise_count(codes[c[0]] ^ codes[tree[0]]) == d for d, c in tree[1].items() if isinstance(c, tuple))
    a, b = simhash.group_links(codes, ids, 3)
    found = np.arange(len(codes))
    found[a] = b
    by_id = np.empty_like(codes)
    by_id[ids] = codes
    expected = slow_components(by_id, 3)
    assert (expected != np.arange(len(codes))).sum() > 300
    assert (found == expected).all()


def test_shards_of_any_size_lose_no_link(spark):
    codes = near_codes(random.Random(4), 2500)
    expected = slow_components(codes, 3)
    classes = spark.createDataFrame([(k, int(c)) for k, c in enumerate(codes.view(np.int64))], "rep long, bits long")
    for shard_size in (1000, 30):
        groups = connected_components(simhash.near_links(classes, 3, shard_size)).collect()
        found = {r.node: r.component for r in groups}
        assert [found.get(k, k) for k in range(len(codes))] == expected.tolist()


def slow_overlap(document, item):
    """Most equal words of any overlap of at least 75 % equal words, over all alignments that share a seed."""
    most = 0
    for shift in range(-len(item) + 1, len(document)):
        same = [document[k] == item[k - shift] for k in range(max(0, shift), min(len(document), shift + len(item)))]
        seeded = any(
            all(same[k + n] for n, bit in enumerate(mask) if bit == "1")
            for mask in decontamination.MASKS
            for k in range(len(same) - len(mask) + 1)
        )
        if seeded:
            for a in range(len(same)):
                for b in range(a + 1, len(same) + 1):
                    equal = sum(same[a:b])
                    most = max(most, equal if equal >= 0.75 * (b - a) else 0)
    return most


def test_benchmark_overlaps_equal_comparison_at_every_place(spark):
    rng = random.Random(8)
    vocabulary = [a + b for a in WORDS["aa"] for b in WORDS["bb"]]
    items = {k: rng.choices(vocabulary, k=size) for k, size in enumerate((8, 12, 16, 20, 24))}
    texts = {}
    for doc_id in range(60):
        words = rng.choices(vocabulary, k=15)
        for item in rng.choices(list(items.values()), k=rng.randint(1, 3)):
            passage = item[rng.randrange(6) :]
            for _ in range(rng.randint(0, 5)):
                passage[rng.randrange(len(passage))] = "other"
            words += passage + rng.choices(vocabulary, k=rng.randrange(4))
        texts[doc_id] = words
    expected = {(d, k): slow_overlap(words, item) for d, words in texts.items() for k, item in items.items()}
    benchmark = spark.createDataFrame([(k, " ".join(v)) for k, v in items.items()], "item_id long, text string")
    rows = documents(spark, [(k, " ".join(v), None) for k, v in texts.items()])
    found = {(r.doc_id, r.item_id): r for r in decontamination.benchmark_overlaps(rows, benchmark).collect()}
    assert {k: r.equal_words for k, r in found.items()} == {
        k: n for k, n in expected.items() if n >= min(10, len(items[k[1]]))
    }
    assert all(r.equal_words >= 0.75 * r.length for r in found.values())


def test_passages_repeated_in_one_text(spark):
    rng = random.Random(9)
    passage = sentence(rng, [a + b for a in WORDS["aa"] for b in WORDS["bb"]], 20)
    benchmark = spark.createDataFrame([(1, passage)], "item_id long, text string")
    rows = documents(spark, [(1, "one two " + f"{passage} " * 3000, None), (2, f"one {passage}", None)])
    found = decontamination.benchmark_overlaps(rows, benchmark).collect()
    assert {(r.doc_id, r.start, r.length, r.equal_words) for r in found} == {(1, 2, 20, 20), (2, 1, 20, 20)}


def test_benchmark_passages_are_found_despite_replaced_words(spark, odd):
    rng = random.Random(2)
    vocabulary = [a + b for a in WORDS["aa"] for b in WORDS["bb"]]
    items = [(k, sentence(rng, vocabulary, 24)) for k in range(6)] + [(8, None), (None, "x y z"), (9, "short")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    rows = [(r.doc_id, r.text, None) for r in odd.collect()]
    for k in range(6):
        passage = items[k][1].upper().split()
        passage[7 + k], passage[15] = "replaced", "too"
        rows.append((100 + k, f"{sentence(rng, vocabulary)} {' '.join(passage)} {sentence(rng, vocabulary)}", None))
        rows.append((200 + k, sentence(rng, vocabulary, 200), None))
    found = decontamination.benchmark_overlaps(documents(spark, rows), benchmark).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(100 + k, k) for k in range(6)}
    assert all(r.start == 40 and r.length == 24 and r.equal_words == 22 for r in found)
    assert decontamination.benchmark_overlaps(odd, benchmark.where("false")).count() == 0


def copied_with_replacements(spark, n, replaced):
    """What is found of an item of n words in a document that copies it with some words replaced."""
    words = [f"w{k}" for k in range(n)]
    copy = ["other" if k in replaced else w for k, w in enumerate(words)]
    text = " ".join([*(f"a{k}" for k in range(20)), *copy, *(f"b{k}" for k in range(20))])
    benchmark = spark.createDataFrame([(1, " ".join(words))], "item_id long, text string")
    found = decontamination.benchmark_overlaps(documents(spark, [(5, text, None)]), benchmark).collect()
    return [(r.start, r.length, r.equal_words) for r in found]


def test_neighbouring_replaced_words_do_not_split_a_passage(spark):
    assert copied_with_replacements(spark, 21, {9, 10, 11}) == [(20, 21, 18)]


def test_equal_words_outside_the_seeds_count(spark):
    assert copied_with_replacements(spark, 15, {0, 10}) == [(21, 14, 13)]
    assert copied_with_replacements(spark, 15, {7, 8}) == [(20, 15, 13)]
    assert copied_with_replacements(spark, 40, {*range(9, 19)}) == [(20, 40, 30)]


def test_short_benchmark_texts_are_found_when_copied_whole(spark):
    assert copied_with_replacements(spark, 8, {}) == [(20, 8, 8)]
    assert copied_with_replacements(spark, 9, {}) == [(20, 9, 9)]
    assert copied_with_replacements(spark, 9, {8}) == []


def test_language_of_unseen_documents(spark, odd):
    rng = random.Random(4)
    rows = [(k, sentence(rng, WORDS[lang]), lang) for k in range(200) for lang in [("aa", "bb")[k % 2]]]
    docs = documents(spark, rows)
    model = language.language_model(docs)
    found = {r.doc_id: r for r in language.predict_language(docs.where(toxicity.held_out()), model).collect()}
    assert found and all(r.lang_pred == ("aa", "bb")[k % 2] for k, r in found.items())
    other = {r.doc_id: r.lang_pred for r in language.predict_language(odd, model).collect()}
    assert (other[2], other[3], other[6], other[8]) == ("und",) * 4 and (other[1], other[5]) == ("aa", "bb")
    nothing = language.language_model(docs.where("false"))
    assert {r.lang_pred for r in language.predict_language(odd, nothing).collect()} == {"und"}


def test_toxic_documents_are_told_apart(spark, odd):
    rng = random.Random(6)
    texts, toxic = [], []
    for k in range(700):
        words = sentence(rng, WORDS["aa"] + WORDS["bb"], 60).split()
        if k % 2:
            words[rng.randrange(60)] = rng.choice(INSULTS)
        texts.append(" ".join(words))
        toxic.append(k % 2)
    model = toxicity.train(texts[:500], np.array(toxic[:500]))
    found = toxicity.score_toxicity(documents(spark, [(k, t, None) for k, t in enumerate(texts[500:])]), model)
    right = [(r.score >= 0.5) == bool(toxic[500 + r.doc_id]) for r in found.collect()]
    assert len(right) == 200 and np.mean(right) > 0.95
    assert all(0 <= r.score <= 1 for r in toxicity.score_toxicity(odd, model).collect())


def slow_logit(text, model):
    """The network's answer for one text, filter by filter and place by place."""
    block = toxicity.read_block(pa.array([text], pa.large_string()))
    vectors = toxicity._word_vectors(block, model.embeddings)[block.codes]
    hidden = []
    for weights in model.filters:
        places = range(len(vectors) - len(weights) + 1)
        hidden.append(np.max([sum(vectors[p + j] @ w for j, w in enumerate(weights)) for p in places], axis=0))
    return np.maximum(np.concatenate(hidden) + model.bias, 0) @ model.output + model.constant


def test_toxicity_depends_on_the_text_alone():
    rng = random.Random(12)
    texts = [sentence(rng, WORDS["aa"], rng.randrange(1, 30)) for _ in range(120)]
    texts += [f"{rng.choice(INSULTS)} {t}" for t in texts] + ["", "tola"]
    model = toxicity.train(texts, np.array([0] * 120 + [1] * 120 + [0, 0]))
    shuffled = rng.sample(texts, len(texts))
    for order in (texts, shuffled):
        scored = toxicity.logits(toxicity.read_block(pa.array(order, pa.large_string())), model)
        assert np.allclose(scored, [slow_logit(t, model) for t in order], atol=1e-3)


def test_labelled_texts_may_all_be_long_or_missing(spark):
    rng = random.Random(13)
    rows = [(k, sentence(rng, WORDS["aa"], 5500), "aa") for k in range(20)]
    docs = documents(spark, rows)
    found = language.predict_language(docs, language.language_model(docs))
    assert {r.lang_pred for r in found.collect()} == {"aa"}
    for labels in ([(k, 0) for k in range(20)], []):
        model = toxicity.toxicity_model(docs, spark.createDataFrame(labels, "doc_id long, toxic int"))
        assert {r.score for r in toxicity.score_toxicity(docs, model).collect()} == {0.0}
        assert toxicity.without_toxic(docs, model).count() == 20
    assert language.in_known_language(docs, None).count() == 20


def test_packing_search_reaches_every_bin():
    rng = random.Random(1)
    lengths = [rng.randint(200, 500) for _ in range(1500)]
    bins = packing.empty_bins(packing.best_fit(lengths, 1024), lengths, 1024)
    assert sorted(i for b in bins for i in b) == list(range(1500))
    assert max(sum(lengths[i] for i in b) for b in bins) <= 1024
    assert len(bins) <= 538


def test_resampling_prefers_the_target(spark, odd):
    rng = random.Random(8)
    rows = [(k, sentence(rng, WORDS[("aa", "bb")[k % 2]]), None) for k in range(300)]
    docs = documents(spark, rows)
    found = importance.resample(docs, docs.where("doc_id < 100 AND doc_id % 2 = 0").select("doc_id"), 0.5).collect()
    assert sum(r.selected for r in found) == 150
    assert np.mean([r.doc_id % 2 == 0 for r in found if r.selected]) > 0.95
    keys = spark.createDataFrame([(float(rng.randint(0, 50)),) for _ in range(500)], "key double")
    ranked = sorted((r[0] for r in keys.collect()), reverse=True)
    for k in (1, 77, 500):
        assert importance.kth_largest(keys, "key", k, bins=4, few=10) == ranked[k - 1]
    assert importance.resample(odd, docs.select("doc_id")).count() == odd.count()
    assert importance.resample(odd.where("false"), docs.select("doc_id")).count() == 0


def test_pipeline_stages_keep_clean_documents(spark, tmp_path):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    clean = docs.where("doc_id % 7 = 0").withColumn("part", F.lit(1))
    for _, stage in corpus_pipeline.STAGES[1:4]:
        kept = stage(spark, clean, folder)
        assert kept.columns == clean.columns and 0.7 * clean.count() <= kept.count() <= clean.count()
    lost = documents(spark, [(None, "tola mira", None)])
    assert corpus_pipeline.without(lost, docs).count() == 1


def test_pipeline_judges_rows_with_missing_or_repeated_ids(spark, monkeypatch):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    leaked = spark.read.parquet(f"{folder}/benchmark.parquet").first()["text"]
    rng = random.Random(9)
    clean, copied, other = (sentence(rng, WORDS["aa"] + WORDS["bb"], 60) for _ in range(3))
    rows = [(1, INSULTS[0]), (1, clean), (None, INSULTS[0]), (2, leaked), (2, other), (None, leaked)]
    rows += [(4, copied), (3, copied), (3, copied), (None, copied)]

    def without_toxic(docs, model):
        return docs.where(~F.col("text").contains(INSULTS[0]))

    monkeypatch.setattr(corpus_pipeline, "toxicity_model", lambda *_: None)
    monkeypatch.setattr(corpus_pipeline, "without_toxic", without_toxic)
    docs = documents(spark, [(*r, "aa") for r in rows])
    for _, stage in corpus_pipeline.STAGES[:4]:
        docs = checkpointed(stage(spark, docs, folder))
    assert sorted((r.doc_id, r.text) for r in docs.collect()) == sorted([(1, clean), (2, other), (3, copied)])
