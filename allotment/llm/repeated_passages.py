"""Passages that occur more than once in a corpus, found with full-text indexes, and their removal.

A window is a run of 35 words of one document. A word is removed if a window covers it
whose words also start anywhere else, in the same document or another.

Every window has an anchor: of all its runs of eight words, the one with the least hash.
Equal windows have equal anchors, so only windows whose anchor occurs more than once can
repeat. Neighbouring windows with one anchor form a stretch. Stretches are dealt to
shards by anchor, equal ones as one with a count. Each shard builds an FM-index of its
stretches and streams them against it, which tells the longest repeated run of words up to
each place; runs of at least a window are reported. A shard's size is bounded: stretches of
an anchor shared by very many different ones are dealt by whole windows instead.

Words are runs of characters other than ASCII white space, compared unchanged. Null and
empty texts have none. Repeated rows repeat each other's windows. All texts are read whole.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from allotment.llm.decontamination import in_table, seed_table
from allotment.llm.fm_index import FmIndex
from allotment.llm.text import SEED, blocks, mix, text_column
from allotment.session import checkpointed
from allotment.sources.tables import read_table

WINDOW = 35
ANCHOR = 8
PLACE_BITS = np.uint64(24)
SHARD_WORDS = 1_000_000
LARGEST_GROUP = 40_000
BROADCAST_ROWS = 100_000
BLOCK_BYTES = 1_000_000
FILLED = bytes(b != 0x20 and not 0x09 <= b <= 0x0D for b in range(256))


class Stretches(NamedTuple):
    """Neighbouring windows with one anchor: ``count`` windows from word ``start`` on, in text ``owner``."""

    owner: np.ndarray
    start: np.ndarray
    count: np.ndarray
    anchor: np.ndarray
    content: np.ndarray


@lru_cache(maxsize=2)
def _powers(bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the seed and of its inverse, ``2 ** bits`` of each."""
    inverse = np.uint64(pow(int(SEED), -1, 1 << 64))
    return tuple(np.multiply.accumulate(np.full(1 << bits, x)) for x in (SEED, inverse))


def hashed_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bounds of each text's words and the words' hashes, from one running sum over the bytes of all texts."""
    _, offsets, data = texts.buffers()
    edges = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    raw = np.frombuffer(data, np.uint8)[edges[0] : edges[-1]] if edges[-1] > edges[0] else np.zeros(0, np.uint8)
    edges = edges - edges[0]
    filled = np.frombuffer(raw.tobytes().translate(FILLED) + b"\0", bool)
    begins = filled.copy()
    begins[1:] &= ~filled[:-1]
    begins[edges[:-1]] = filled[edges[:-1]]
    starts = np.flatnonzero(begins)
    closes = filled.copy()
    closes[:-1] &= ~filled[1:] | begins[1:]
    stops = np.flatnonzero(closes) + 1
    powers, inverses = _powers(max(20, len(raw).bit_length()))
    sums = np.zeros(len(raw) + 1, np.uint64)
    np.cumsum(raw * powers[: len(raw)], out=sums[1:])
    sizes = (stops - starts).astype(np.uint64)
    return np.searchsorted(starts, edges), mix((sums[stops] - sums[starts]) * inverses[starts] + mix(sizes))


def _runs(words: np.ndarray, length: int) -> np.ndarray:
    """A hash of every run of ``length`` words, put together from runs of powers of two."""
    done, total, part, width = 0, None, words, 1
    count = len(words) - length + 1
    while width <= length:
        if length & width:
            piece = part[done : done + count]
            total = piece if total is None else total * np.uint64(pow(int(SEED), width, 1 << 64)) + piece
            done += width
        part = part[: len(part) - width] * np.uint64(pow(int(SEED), width, 1 << 64)) + part[width:]
        width *= 2
    return mix(total)


def stretches(bounds: np.ndarray, words: np.ndarray) -> Stretches:
    """All windows of some texts, grouped by neighbours with the same anchor."""
    if len(words) < WINDOW:
        return Stretches(*[np.zeros(0, np.int64)] * 3, *[np.zeros(0, np.uint64)] * 2)
    anchors = _runs(words, ANCHOR)
    mask = (np.uint64(1) << PLACE_BITS) - np.uint64(1)
    least, width, reach = (anchors & ~mask) | (np.arange(len(anchors), dtype=np.uint64) & mask), 1, WINDOW - ANCHOR + 1
    while width < reach:
        shift = min(width, reach - width)
        least = np.minimum(least[:-shift], least[shift:])
        width += shift
    first = np.arange(len(least))
    owner = np.searchsorted(bounds, first, side="right") - 1
    inside = first + WINDOW <= bounds[owner + 1]
    first, least, owner = first[inside], least[inside], owner[inside]
    head = np.flatnonzero(np.diff(least, prepend=~least[:1]) != 0) if len(least) else first
    start, count = first[head], np.diff(np.append(head, len(first)))
    place = start + ((least[head] - start.astype(np.uint64)) & mask).astype(np.int64)
    whole = _runs(words, WINDOW)
    content = mix(whole[start] * SEED + whole[start + count - 1]) + count.astype(np.uint64)
    # The least hashes are small numbers; mixed again, they spread over all of a table's slots.
    return Stretches(owner[head], start, count, mix(anchors[place] + SEED), content)


def repeated_anchors(documents: DataFrame) -> np.ndarray:
    """A bit table of fixed size that marks the anchors of more than one stretch, and few others."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, _, found in _read_stretches(batches):
            short, counts = np.unique((found.anchor >> np.uint64(32)).astype(np.uint32), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(short.view(np.int32)), pa.array(counts)], ["short", "n"])

    counted = documents.select("text").mapInArrow(read, "short int, n long").groupBy("short").agg(F.sum("n").alias("n"))
    return seed_table(counted.where("n > 1").select(F.shiftleft(F.col("short").cast("long"), 32).alias("seed")))


def _read_stretches(
    batches: Iterator[pa.RecordBatch], table: np.ndarray | None = None
) -> Iterator[tuple[pa.RecordBatch, tuple[int, np.ndarray, np.ndarray], Stretches]]:
    """Each block's batch; its first row, bounds and words; and its stretches, or those with an anchor in the table."""
    for batch in batches:
        texts = text_column(batch, "text")
        for first, last in blocks(texts, BLOCK_BYTES):
            bounds, words = hashed_words(texts.slice(first, last - first))
            found = stretches(bounds, words)
            if table is not None:
                found = Stretches(*(x[in_table(found.anchor, table)] for x in found))
            if len(found.start):
                yield batch, (first, bounds, words), found


def stretch_words(documents: DataFrame, table: np.ndarray) -> DataFrame:
    """``anchor``, ``content``, ``copies`` and ``words`` (as 32-bit hashes) of each different stretch in the table."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, (_, _, words), found in _read_stretches(batches, table):
            content, one, copies = np.unique(found.content, return_index=True, return_counts=True)
            sizes = found.count[one] + WINDOW - 1
            reached = np.concatenate([[0], np.cumsum(sizes)])
            taken = np.repeat(found.start[one] - reached[:-1], sizes) + np.arange(reached[-1])
            held = pa.array((words[taken] >> np.uint64(32)).astype(np.uint32).view(np.int32))
            lists = pa.ListArray.from_arrays(pa.array(reached.astype(np.int32)), held)
            columns = [pa.array(found.anchor[one].view(np.int64)), pa.array(content.view(np.int64)), pa.array(copies), lists]
            yield pa.RecordBatch.from_arrays(columns, ["anchor", "content", "copies", "words"])

    rows = documents.select("text").mapInArrow(read, "anchor long, content long, copies long, words array<int>")
    return rows.groupBy("anchor", "content").agg(F.sum("copies").alias("copies"), F.any_value("words").alias("words"))


def stretch_places(documents: DataFrame, table: np.ndarray) -> DataFrame:
    """``text_key``, ``start``, ``anchor`` and ``content`` of each text's stretches in the table."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, (first, bounds, _), found in _read_stretches(batches, table):
            columns = [
                batch.column("text_key").take(pa.array(first + found.owner)),
                pa.array((found.start - bounds[found.owner]).astype(np.int32)),
                pa.array(found.anchor.view(np.int64)),
                pa.array(found.content.view(np.int64)),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["text_key", "start", "anchor", "content"])

    rows = documents.select(text_key().alias("text_key"), "text")
    return rows.mapInArrow(read, "text_key binary, start int, anchor long, content long").distinct()


def text_key() -> F.Column:
    """The MD5 checksum of the text: rows with equal texts lose the same words."""
    return F.unhex(F.md5("text"))


def shard_repeats(words: np.ndarray, sizes: np.ndarray, copies: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The repeated parts of stretches, which lie one after another: the first word and the number of windows of each.

    ``sizes`` are the stretches' words. Windows ``low`` to ``high`` of a stretch are open at first. One search decides
    many: read backwards from a range's end, all windows before the first new run of words repeat, and no window that
    holds the new run does.
    """
    text = np.zeros(len(words) + len(sizes), np.int64)
    owner = np.repeat(np.arange(len(sizes)), sizes)
    text[np.arange(len(words)) + owner] = np.unique(words, return_inverse=True)[1] + 1
    index = FmIndex(text, np.repeat(copies, sizes + 1), WINDOW)
    low = np.cumsum(sizes + 1) - sizes - 1
    high, from_end = low + sizes - WINDOW, np.ones(len(sizes), bool)
    found = []
    while len(low):
        end = np.where(from_end, high, low) + WINDOW
        new = end - index.longest_repeats(text, end, end - low) - 1
        # Reading from the end of the range, or from the end of its first window, stopped at the word ``new``.
        last = end - WINDOW
        repeated = new < last
        found.append((np.maximum(new + 1, low)[repeated], (last - np.maximum(new, low - 1))[repeated]))
        stopped = new >= low
        ahead, across = from_end & stopped, np.maximum(low, new - WINDOW + 1)
        rest = ~from_end
        ranges = [
            (low[ahead], new[ahead] - WINDOW, np.ones(int(ahead.sum()), bool)),
            (across[ahead], np.minimum(new, high - 1)[ahead], np.zeros(int(ahead.sum()), bool)),
            (np.maximum(new, low)[rest] + 1, high[rest], ~stopped[rest]),
        ]
        low, high, from_end = (np.concatenate(x) for x in zip(*ranges, strict=True))
        open_ = low <= high
        low, high, from_end = low[open_], high[open_], from_end[open_]
    first, count = (np.concatenate(x) for x in zip(*found, strict=True))
    return first, count


def _index_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows arrive sorted by anchor; a shard ends with an anchor once it holds enough words."""
    names = ("anchor", "content", "copies")
    held: list[pa.RecordBatch] = []
    waiting = 0
    for batch in chain(batches, [None]):
        if batch is not None:
            held.append(batch)
            waiting += len(batch.column("words").flatten())
            if waiting < SHARD_WORDS:
                continue
        if not held:
            continue
        rows = pa.Table.from_batches(held).combine_chunks()
        anchor = rows["anchor"].to_numpy()
        stop = len(anchor) if batch is None else int(np.flatnonzero(anchor == anchor[-1])[0])
        held = rows.slice(stop).to_batches()
        waiting = sum(len(b.column("words").flatten()) for b in held)
        rows = rows.slice(0, stop)
        if not len(rows):
            continue
        anchor, content, copies = (rows[n].to_numpy() for n in names)
        lists = rows["words"].combine_chunks()
        sizes = pc.list_value_length(lists).to_numpy().astype(np.int64)
        first, count = shard_repeats(lists.flatten().to_numpy(), sizes, copies)
        begins = np.cumsum(sizes + 1) - sizes - 1
        stretch = np.searchsorted(begins, first, side="right") - 1
        columns = [anchor[stretch], content[stretch], first - begins[stretch], count]
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["anchor", "content", "first", "count"])


def _repeats(different: DataFrame) -> DataFrame:
    """``anchor``, ``content``, ``first`` window and ``count`` of each repeated part of the stretches."""
    rows = different.select("anchor", "content", "copies", "words")
    return rows.repartition("anchor").sortWithinPartitions("anchor").mapInArrow(
        _index_shards, "anchor long, content long, first long, count long"
    )


def _repeats_by_window(different: DataFrame) -> DataFrame:
    """The same for stretches of large groups, whose windows are dealt by all their words; equal ones meet again."""
    numbers = F.sequence(F.lit(0), F.size("words") - WINDOW)
    windows = F.transform(numbers, lambda i: F.struct(i.alias("first"), F.slice("words", i + 1, WINDOW).alias("words")))
    single = different.select("anchor", "content", "copies", F.explode(windows).alias("w"))
    single = single.select("anchor", "content", "copies", "w.*").withColumn("window", F.xxhash64("words"))
    alone = single.groupBy(F.col("window").alias("anchor"), F.lit(0).cast("long").alias("content")).agg(
        F.sum("copies").alias("copies"), F.any_value("words").alias("words")
    )
    met = _repeats(alone).select(F.col("anchor").alias("window"), "count")
    first = F.col("first").cast("long").alias("first")
    return single.select("anchor", "content", first, "window").join(met, "window").drop("window")


def repeated_spans(documents: DataFrame) -> DataFrame:
    """``text_key`` (MD5 of the text) and ``spans`` of each text with repeated windows: ``first`` window and ``count``."""
    table = repeated_anchors(documents)
    different = checkpointed(stretch_words(documents, table))
    large = different.groupBy("anchor").count().where(F.col("count") > LARGEST_GROUP).select("anchor")
    large = checkpointed(large)
    if not (count := large.count()):
        spans = _repeats(different)
    else:
        large = F.broadcast(large) if count <= BROADCAST_ROWS else large
        split = _repeats_by_window(different.join(large, "anchor", "left_semi"))
        spans = _repeats(different.join(large, "anchor", "left_anti")).unionByName(split)
    own = stretch_places(documents, table).join(spans, ["anchor", "content"])
    span = F.struct((F.col("start") + F.col("first")).alias("first"), "count")
    return own.groupBy("text_key").agg(F.collect_list(span).alias("spans"))


def without_repeats(documents: DataFrame) -> DataFrame:
    """``doc_id`` and ``text`` of every row without repeated passages, its words joined by one space.

    ``n_words`` are the words of the whole text, ``n_removed`` those that went.
    """

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, totals, removed = [], [], []
            for text, spans in zip(text_column(batch, "text"), batch.column("spans"), strict=True):
                words = text.as_buffer().to_pybytes().split()
                totals.append(len(words))
                if spans.is_valid:
                    change = np.zeros(len(words) + 1, np.int64)
                    first, count = (f.to_numpy() for f in spans.values.flatten())
                    np.add.at(change, first, 1)
                    np.add.at(change, first + count + WINDOW - 1, -1)
                    words = [words[k] for k in np.flatnonzero(np.cumsum(change[:-1]) == 0)]
                removed.append(totals[-1] - len(words))
                texts.append(b" ".join(words))
            columns = [batch.column("doc_id"), pa.array(texts, pa.binary()).cast(pa.string()), pa.array(totals), pa.array(removed)]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "text", "n_words", "n_removed"])

    rows = documents.select("doc_id", "text", text_key().alias("text_key"))
    marked = rows.join(repeated_spans(documents), "text_key", "left").select("doc_id", "text", "spans")
    return marked.mapInArrow(remove, "doc_id long, text string, n_words long, n_removed long")


def deduplicated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without passages of 35 or more words that occur again, as a checksum of what is left."""
    kept = without_repeats(read_table(spark, data_dir, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))
