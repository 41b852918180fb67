"""Benchmark passages in documents, found with spaced seeds.

A seed hashes a few words of a short window and ignores the others, as fixed by a
mask; with several masks, a copied passage still shares seeds after some of its
words were replaced. Documents are read once. Their seeds are looked up in a bit
table of the benchmark's seeds, whose size is fixed. Around each hit, as many words
are kept as a benchmark text can reach; stretches that meet become one. Equal
stretches are treated once: their seeds are joined with the benchmark's, and each
join hit is verified by aligning the stretch with the benchmark text word by word.

Words are compared in lower case without punctuation at their ends. A benchmark
text with fewer words than the shortest mask cannot be found, nor can a copy whose
replaced words leave no seed whole. Null and empty texts match nothing. Rows
repeating an id count as one document, and rows without an id are not reported.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from allotment.llm.text import SEED, blocks, hash_words, mix, split_words, text_column
from allotment.session import checkpointed
from allotment.sources.tables import read_table

MASKS = ("110110101", "111010011", "10110111")
TABLE_BITS = 26


def seeds(words: np.ndarray, mask: str) -> np.ndarray:
    """The hash of the words under the mask at every position where the mask fits."""
    count = max(0, len(words) - len(mask) + 1)
    total = np.full(count, np.uint64(len(mask) * 1_000_003 + int(mask, 2)))
    for place, factor in zip(
        [k for k, bit in enumerate(mask) if bit == "1"],
        np.multiply.accumulate(np.full(len(mask), SEED)),
        strict=False,
    ):
        total += words[place : place + count] * factor
    return mix(total)


def _word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    words = split_words(texts)
    return words.offsets, hash_words(words.vocabulary)[words.codes] if len(words.codes) else np.zeros(0, np.uint64)


def _lists(offsets: np.ndarray, values: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values.view(np.int64)))


def benchmark_words(benchmark: DataFrame) -> DataFrame:
    """``item_id`` and the hashed ``item_words`` of every benchmark text."""

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = _lists(*_word_hashes(text_column(batch, "text")))
            yield pa.RecordBatch.from_arrays([batch.column("item_id"), words], ["item_id", "item_words"])

    rows = benchmark.where("item_id IS NOT NULL").select("item_id", "text")
    return rows.mapInArrow(split, "item_id long, item_words array<long>")


def in_table(hashes: np.ndarray, table: np.ndarray) -> np.ndarray:
    """Positions of the seeds whose bit is set."""
    slot = hashes >> np.uint64(64 - TABLE_BITS)
    return np.flatnonzero(table[slot >> np.uint64(6)] >> (slot & np.uint64(63)) & np.uint64(1))


def seed_rows(lists: DataFrame, key: str, words: str, table: np.ndarray | None = None) -> DataFrame:
    """``key``, ``seed`` and its position ``at`` for every seed of lists of hashed words, or those in the table."""

    def expand(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for owner, part in zip(batch.column(key).to_pylist(), batch.column(words), strict=True):
                values = part.values.to_numpy(zero_copy_only=False).view(np.uint64)
                found = [seeds(values, mask) for mask in MASKS]
                places = [np.arange(len(x)) if table is None else in_table(x, table) for x in found]
                at = np.concatenate(places)
                hashes = np.concatenate([x[k] for x, k in zip(found, places, strict=True)]).view(np.int64)
                columns = [pa.array(np.full(len(at), owner)), pa.array(hashes), pa.array(at)]
                yield pa.RecordBatch.from_arrays(columns, [key, "seed", "at"])

    return lists.select(key, words).mapInArrow(expand, f"{key} long, seed long, at long")


def seed_table(benchmark_seeds: DataFrame) -> np.ndarray:
    """Bits that are set where a benchmark seed falls; the table has ``2 ** TABLE_BITS`` bits for any benchmark."""
    slot = F.shiftrightunsigned("seed", 64 - TABLE_BITS)
    bit = F.expr("shiftleft(1L, cast(slot & 63 AS int))")
    cells = benchmark_seeds.select(slot.alias("slot")).groupBy(F.shiftright("slot", 6).alias("cell"))
    rows = cells.agg(F.bit_or(bit).alias("bits")).toArrow()
    table = np.zeros(1 << (TABLE_BITS - 6), np.uint64)
    table[rows["cell"].to_numpy()] = rows["bits"].to_numpy().view(np.uint64)
    return table


def matching_stretches(documents: DataFrame, table: np.ndarray, longest: int) -> DataFrame:
    """``doc_id``, first word ``start`` and hashed ``words`` of every stretch around possible benchmark seeds.

    A stretch holds all words of its document that a text of ``longest`` words can cover together with a seed.
    """
    before = longest - min(map(len, MASKS))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = text_column(batch, "text")
            for first, last in blocks(texts):
                offsets, words = _word_hashes(texts.slice(first, last - first))
                hits = []
                for mask in MASKS:
                    hit = in_table(seeds(words, mask), table)
                    inside = hit + len(mask) <= offsets[np.searchsorted(offsets, hit, side="right")]
                    hits.append(hit[inside])
                hit = np.unique(np.concatenate(hits))
                if not len(hit):
                    continue
                document = np.searchsorted(offsets, hit, side="right") - 1
                begin = np.maximum(hit - before, offsets[document])
                end = np.minimum(hit + longest, offsets[document + 1])
                apart = (begin[1:] > end[:-1]) | (document[1:] != document[:-1])
                head = np.concatenate([[0], np.flatnonzero(apart) + 1])
                start, stop = begin[head], end[np.concatenate([head[1:] - 1, [len(hit) - 1]])]
                sizes = stop - start
                bounds = np.concatenate([[0], np.cumsum(sizes)])
                taken = np.repeat(start - bounds[:-1], sizes) + np.arange(bounds[-1])
                owner = document[head]
                columns = [
                    batch.column("doc_id").take(pa.array(first + owner)),
                    pa.array(start - offsets[owner]),
                    _lists(bounds, words[taken]),
                ]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "start", "words"])

    rows = documents.where("doc_id IS NOT NULL").select("doc_id", "text")
    return rows.mapInArrow(search, "doc_id long, start long, words array<long>")


def longest_overlap(left: np.ndarray, right: np.ndarray, shift: int, identity: float) -> tuple[int, int, int]:
    """Start in ``left``, length and equal words of the longest overlap when ``right`` begins at ``left[shift]``.

    At least the given share of its words are equal. No other such overlap has more equal words. Unequal words at
    its ends are left out.
    """
    low, high = max(0, shift), min(len(left), shift + len(right))
    equal = left[low:high] == right[low - shift : high - shift]
    surplus = np.concatenate([[0], np.cumsum(equal)]) - identity * np.arange(len(equal) + 1)
    ahead = np.maximum.accumulate(surplus[::-1])[::-1]
    stops = np.searchsorted(-ahead, 1e-9 - surplus, side="right") - 1
    start = int((stops - np.arange(len(stops))).argmax())
    places = start + np.flatnonzero(equal[start : stops[start]])
    if not len(places):
        return low, 0, 0
    return low + int(places[0]), int(places[-1] - places[0]) + 1, len(places)


def benchmark_overlaps(
    documents: DataFrame, benchmark: DataFrame, min_words: int = 10, identity: float = 0.75
) -> DataFrame:
    """The longest overlap of each document with each benchmark text that it copies from.

    Returns ``doc_id``, ``item_id``, the first shared word ``start`` (from 0), ``length`` in words and the number
of ``equal_words``, which is at least ``min_words``, or all words of a shorter benchmark text.
    """
    items = checkpointed(benchmark_words(benchmark))
    item_seeds = seed_rows(items, "item_id", "item_words")
    table = seed_table(item_seeds)
    longest = items.agg(F.max(F.size("item_words"))).first()[0] or 0
    found = matching_stretches(documents, table, longest)
    found = checkpointed(found.withColumn("content", F.xxhash64("words")))
    contents = found.select("content", "words").dropDuplicates(["content"])
    hits = (
        seed_rows(contents, "content", "words", table)
        .join(item_seeds.withColumnRenamed("at", "item_at"), "seed")
        .select("content", "item_id", (F.col("at") - F.col("item_at")).alias("shift"))
        .distinct()
    )

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = [batch.column(n) for n in ("words", "item_words", "shift")]
            overlaps = np.array(
                [
                    longest_overlap(a.values.to_numpy(), b.values.to_numpy(), shift.as_py(), identity)
                    for a, b, shift in zip(*columns, strict=True)
                ],
                np.int64,
            ).reshape(-1, 3)
            overlaps[:, 0] += batch.column("skipped").to_numpy()
            names = ["content", "item_id", "within", "length", "equal_words"]
            kept = [batch.column("content"), batch.column("item_id"), *map(pa.array, overlaps.T)]
            needed = np.minimum(pc.list_value_length(batch.column("item_words")).to_numpy(), min_words)
            yield pa.RecordBatch.from_arrays(kept, names).filter(pa.array(overlaps[:, 2] >= needed))

    # A hit takes along only the words that its benchmark text covers, however long the stretch is.
    skipped, shift = F.greatest("shift", F.lit(0)), F.least("shift", F.lit(0))
    covered = F.slice("words", (skipped + 1).cast("int"), (F.size("item_words") + shift).cast("int"))
    verified = (
        hits.join(items, "item_id")
        .join(contents, "content")
        .select(
            "content", "item_id", "item_words", covered.alias("words"), shift.alias("shift"), skipped.alias("skipped")
        )
        .mapInArrow(verify, "content long, item_id long, within long, length long, equal_words long")
        .groupBy("content", "item_id")
        .agg(F.max(F.struct("equal_words", -F.col("length"), -F.col("within"))).alias("found"))
    )
    place = F.struct("found.equal_words", "found.col2", F.col("found.col3") - F.col("start"))
    best = found.select("doc_id", "start", "content").join(verified, "content").groupBy("doc_id", "item_id")
    return best.agg(F.max(place).alias("best")).select(
        "doc_id",
        "item_id",
        (-F.col("best.col3")).alias("start"),
        (-F.col("best.col2")).alias("length"),
        "best.equal_words",
    )


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document that holds a passage of the benchmark, with the passage's place."""
    return benchmark_overlaps(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
