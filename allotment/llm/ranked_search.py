"""Ranked full-text search: the best documents for each of many query texts.

Documents are read once, in segments of bounded size. A segment lists, for every term
that some query may ask for, the documents that hold it and how often. Terms belong to
owners by how common they are. The queries travel in bundles: in each segment, a bundle
passes the owners one after another, rarest terms first, and meets each owner's lists by
a cogroup. It carries the scores collected so far, for no more documents than can still
be among the best, and the owner adds the contributions of its terms. All contributions
are integers, so results do not depend on the order of additions.

A document is left out once the queries' remaining terms cannot lift it to the scores
that enough other documents of its segment already have. That drops no result.

Terms are runs of ASCII letters, digits and non-ASCII characters; only A-Z are
lower-cased. Null and empty texts have no terms. Rows without an id are left out. Rows
repeating a document's id are ranked one by one; different texts of one query id
count as one text. Equal scores are ranked by document id.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from allotment.llm.text import blocks, strings, text_column
from allotment.session import checkpointed
from allotment.sources.tables import read_table

TERM_BYTES = bytes(
    b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256)
)
HASH_SEED = 42  # the seed of Spark's own xxhash64
SLOTS = 1 << 22
# Shares of all documents up to which a term belongs to the first, second and third owner.
OWNERS = (1 / 64, 1 / 16, 1 / 4)
QUERIES_IN_BUNDLE = 256
UNIT = 1_000_000
BUNDLE = (
    "segment long, bundle long, doc_ids array<long>, norms array<long>, "
    "queries array<long>, places array<array<int>>, scores array<array<long>>"
)


def split_terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Bounds of each text's terms, their codes and the vocabulary that the codes number."""
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    plain = data.slice(int(bounds[0]), int(bounds[-1] - bounds[0])).to_pybytes() if data else b""
    moved = pa.py_buffer((bounds - bounds[0]).tobytes())
    spaced = pa.Array.from_buffers(pa.large_string(), len(texts), [None, moved, pa.py_buffer(plain.translate(TERM_BYTES))])
    lists = pc.ascii_split_whitespace(spaced)
    encoded = lists.flatten().dictionary_encode()
    codes = encoded.indices.to_numpy(zero_copy_only=False)
    kept = pc.greater(pc.binary_length(encoded.dictionary), 0).to_numpy(zero_copy_only=False)[codes]
    starts = lists.offsets.to_numpy().astype(np.int64)
    return np.concatenate([[0], np.cumsum(kept)])[starts - starts[0]], codes[kept], encoded.dictionary


def query_terms(queries: DataFrame) -> DataFrame:
    """``item_id``, ``term`` and how many ``times`` the query has it."""

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bounds, codes, vocabulary = split_terms(text_column(batch, "text"))
            owner = np.repeat(np.arange(batch.num_rows), np.diff(bounds))
            columns = [batch.column("item_id").take(pa.array(owner)), vocabulary.take(pa.array(codes)).cast(pa.string())]
            yield pa.RecordBatch.from_arrays(columns, ["item_id", "term"])

    rows = queries.where("item_id IS NOT NULL").select("item_id", "text").distinct()
    terms = rows.mapInArrow(split, "item_id long, term string")
    return terms.groupBy("item_id", "term").agg(F.count("*").alias("times"))


def wanted_slots(terms: DataFrame) -> np.ndarray:
    """Marks the slots of a table of fixed size that hash values of the terms fall into."""
    slots = terms.select(F.pmod(F.xxhash64("term"), F.lit(SLOTS)).alias("slot")).distinct().toArrow()
    table = np.zeros(SLOTS, bool)
    table[slots["slot"].to_numpy()] = True
    return table


def segments(documents: DataFrame, wanted: np.ndarray) -> DataFrame:
    """The documents of each segment with their numbers of terms, and a row for each wanted term's list.

    The row of a segment itself has no ``term``: ``doc_ids`` and ``numbers`` are its documents and their sizes.
    In a term's row, ``places`` are documents of the segment (from 0) and ``numbers`` the term's occurrences.
    """
    schema = "segment long, term string, doc_ids array<long>, places array<int>, numbers array<int>"
    types = pa.schema(
        [("segment", pa.int64()), ("term", pa.string()), ("doc_ids", pa.list_(pa.int64()))]
        + [(n, pa.list_(pa.int32())) for n in ("places", "numbers")]
    )

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        segment = TaskContext.get().partitionId() << 32
        for batch in batches:
            texts = text_column(batch, "text")
            for first, last in blocks(texts):
                bounds, codes, vocabulary = split_terms(texts.slice(first, last - first))
                ids, sizes = batch.column("doc_id").slice(first, last - first), np.diff(bounds)
                whole = [[segment], [None], [ids.to_pylist()], [None], [sizes.astype(np.int32)]]
                yield pa.RecordBatch.from_arrays([pa.array(c, t.type) for c, t in zip(whole, types, strict=True)], schema=types)
                hashes = (xxhash.xxh64_intdigest(t, HASH_SEED) & (SLOTS - 1) for t in strings(vocabulary))
                asked = wanted[np.fromiter(hashes, np.int64, len(vocabulary))]
                place = np.repeat(np.arange(last - first), sizes)
                hit = asked[codes]
                found, counts = np.unique(codes[hit].astype(np.int64) * (last - first) + place[hit], return_counts=True)
                term, place = np.divmod(found, last - first)
                starts = np.flatnonzero(np.diff(term, prepend=-1))
                cuts = pa.array(np.append(starts, len(term)).astype(np.int32))
                columns = [
                    pa.array(np.full(len(starts), segment)),
                    vocabulary.take(pa.array(term[starts])).cast(pa.string()),
                    pa.nulls(len(starts), pa.list_(pa.int64())),
                    pa.ListArray.from_arrays(cuts, pa.array(place.astype(np.int32))),
                    pa.ListArray.from_arrays(cuts, pa.array(counts.astype(np.int32))),
                ]
                yield pa.RecordBatch.from_arrays(columns, schema=types)
                segment += 1

    rows = documents.where("doc_id IS NOT NULL").select("doc_id", "text")
    return rows.mapInArrow(read, schema)


def _lists(column: pa.ChunkedArray) -> list[np.ndarray]:
    return [part.values.to_numpy(zero_copy_only=False) for part in column]


def _owner_stage(k: int):
    def add(bundle: pa.Table, lists: pa.Table) -> pa.Table:
        """The bundle with the contributions of one owner's terms to its scores."""
        if not len(lists) or not len(bundle):
            return bundle
        norms = bundle["norms"][0].values.to_numpy()
        carried = {
            query: (places.values.to_numpy(), scores.values.to_numpy())
            for query, places, scores in zip(
                bundle["queries"][0].as_py(), bundle["places"][0].values, bundle["scores"][0].values, strict=True
            )
        }
        asking, left = defaultdict(list), {}
        rows = zip(lists["weight"].to_pylist(), _lists(lists["places"]), _lists(lists["numbers"]), lists["asked"], strict=True)
        for weight, places, numbers, asked in rows:
            often = numbers.astype(np.int64)
            gained = weight * (1000 * UNIT * often // (1000 * often + 8 * norms[places]))
            for query in asked.as_py():
                asking[query["item_id"]].append((places, gained * query["times"]))
                left[query["item_id"]] = query["left"]
        for query, parts in asking.items():
            total = np.zeros(len(norms), np.int64)
            if query in carried:
                total[carried[query][0]] = carried[query][1]
            for places, gained in parts:
                total[places] += gained
            places = np.flatnonzero(total)
            if len(places) > k:
                scores = total[places]
                places = places[scores + UNIT * left[query] >= np.partition(scores, -k)[-k]]
            carried[query] = places.astype(np.int32), total[places]
        places, scores = zip(*carried.values(), strict=True)
        columns = {
            "queries": [list(carried)],
            "places": [list(places)],
            "scores": [list(scores)],
        }
        for name, value in columns.items():
            at = bundle.schema.get_field_index(name)
            bundle = bundle.set_column(at, name, pa.array(value, bundle.schema.field(name).type))
        return bundle

    return add


def best_documents(documents: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` documents with the highest positive scores for each query: ``item_id``, ``rank``, ``doc_id``, ``score``.

    A term found in df of N documents weighs ``floor(1000 * ln((2 N + 2) / (2 df + 1)))``. Repeats within a document
    add less and less, and long documents less than short ones; see ``norms`` and ``gained``.
    """
    terms = checkpointed(query_terms(queries))
    index = checkpointed(segments(documents, wanted_slots(terms)))
    whole = index.where("term IS NULL")
    sizes = whole.select(F.explode("numbers").alias("n")).where("n > 0")
    n_documents, n_terms = sizes.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()

    lists = index.where("term IS NOT NULL")
    spread = lists.groupBy("term").agg(F.sum(F.size("places")).alias("df"))
    weight = F.floor(1000 * F.log((2 * n_documents + 2) / (2 * F.col("df") + 1)))
    owner = sum((F.col("df") > share * n_documents).cast("int") for share in OWNERS)
    weighed = terms.join(spread, "term").select("*", weight.alias("weight"), owner.alias("owner"))
    later = Window.partitionBy("item_id").orderBy("owner").rangeBetween(1, Window.unboundedFollowing)
    left = F.coalesce(F.sum(F.col("weight") * F.col("times")).over(later), F.lit(0))
    count = max(1, -(-terms.select("item_id").distinct().count() // QUERIES_IN_BUNDLE))
    bundle = F.pmod(F.xxhash64("item_id"), F.lit(count))
    asked = weighed.select("*", left.alias("left"), bundle.alias("bundle")).groupBy("term", "bundle", "weight", "owner")
    asked = checkpointed(asked.agg(F.collect_list(F.struct("item_id", "times", "left")).alias("asked")))

    norm = F.expr(f"transform(numbers, n -> 25L + (75L * n * {n_documents}L) div {max(1, n_terms)}L)")
    bundles = whole.select(
        "segment",
        F.explode(F.sequence(F.lit(0).cast("long"), F.lit(count - 1).cast("long"))).alias("bundle"),
        "doc_ids",
        norm.alias("norms"),
        F.array().cast("array<long>").alias("queries"),
        F.array().cast("array<array<int>>").alias("places"),
        F.array().cast("array<array<long>>").alias("scores"),
    )
    for stage in range(len(OWNERS) + 1):
        owned = lists.select(F.col("segment").alias("met"), "term", "places", "numbers").join(
            asked.where(F.col("owner") == stage).withColumnRenamed("bundle", "by"), "term"
        )
        meeting = owned.select("met", "by", "places", "numbers", "weight", "asked").groupBy("met", "by")
        bundles = bundles.groupBy("segment", "bundle").cogroup(meeting).applyInArrow(_owner_stage(k), BUNDLE)

    each = bundles.select("doc_ids", F.explode(F.arrays_zip("queries", "places", "scores")).alias("q"))
    found = each.select("doc_ids", F.col("q.queries").alias("item_id"), F.explode(F.arrays_zip("q.places", "q.scores")).alias("d"))
    scored = found.select("item_id", F.col("doc_ids")[F.col("d.places")].alias("doc_id"), F.col("d.scores").alias("score"))
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    best = scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return best.select("item_id", "rank", "doc_id", "score")


def benchmark_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that match each benchmark text best."""
    return best_documents(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
