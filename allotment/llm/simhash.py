"""Near-duplicate documents by SimHash fingerprints, searched with BK-trees.

A fingerprint has 64 bits; bit b is set when more than half of the hashes of a
document's word shingles have it set. Two documents are linked when their
fingerprints differ in few bits, and linked documents form groups.

Equal fingerprints are first reduced to one representative. If at most r bits
differ, then of r + 1 blocks of bits at least one is equal, so every pair within
reach meets in a bucket keyed by bits of one block. Keys get longer with the number
of fingerprints, so a bucket holds some thousands at any size of the corpus. Each
bucket is a shard with a BK-tree of its own: the children of a node are keyed by
their Hamming distance to it, and a search follows only the edges within the radius
of the query's own distance. Shards are dealt out by a shuffle, since together they
hold the fingerprints of the whole corpus. A bucket too large for one tree is cut
into parts that meet in pairs, so no link is lost and no task grows with the bucket.

Null and empty texts have fingerprint zero and are linked like any other. Rows
without an id get a fingerprint but belong to no group.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from itertools import chain, combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from allotment.llm.components import connected_components
from allotment.llm.text import strings, text_column
from allotment.session import checkpointed
from allotment.sources.tables import read_table

BITS = 64
HASH_SEED = 42
SPACE = re.compile(rb"[\x20\x09-\x0D]")
LEAF = 24


def _slices(data: bytes, size: int = 1 << 20) -> Iterator[bytes]:
    """The text in slices that end at white space, so that a very long text needs little memory."""
    start = 0
    while len(data) - start > size:
        space = SPACE.search(data, start + size)
        if not space:
            break
        yield data[start : space.start()]
        start = space.end()
    yield data[start:] if start else data


def fingerprint(text: str, shingle: int = 3) -> int:
    """The fingerprint as a signed 64-bit integer."""
    votes, total, words = np.zeros(BITS, np.int64), 0, []
    for part in _slices(text.encode()):
        words = words + part.lower().split()
        count = len(words) - shingle + 1
        if count > 0:
            runs = map(b" ".join, zip(*(words[k:] for k in range(shingle)), strict=False))
            hashes = np.fromiter(map(xxhash.xxh64_intdigest, runs, repeat(HASH_SEED)), "<u8", count)
            votes += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, np.int64)
            total += count
            words = words[count:]
    if not total and words:
        whole = np.array([xxhash.xxh64_intdigest(b" ".join(words), HASH_SEED)], "<u8")
        votes, total = np.unpackbits(whole.view(np.uint8), bitorder="little").astype(np.int64), 1
    return int(np.packbits(2 * votes > total, bitorder="little").view("<i8")[0])


def fingerprints(documents: DataFrame, shingle: int = 3) -> DataFrame:
    """``doc_id`` and ``bits`` of every row."""

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = text_column(batch, "text")
            bits = np.fromiter((fingerprint(t, shingle) for t in strings(texts)), np.int64, len(texts))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(bits)], ["doc_id", "bits"])

    return documents.select("doc_id", "text").mapInArrow(compute, "doc_id long, bits long")


def bk_tree(bits: np.ndarray, members: np.ndarray):
    """A BK-tree over ``bits[members]``: a pivot and its subtrees by distance, or a few members as a leaf."""
    if len(members) <= LEAF:
        return members
    pivot, rest = members[0], members[1:]
    distance = np.bitwise_count(bits[rest] ^ bits[pivot])
    return pivot, {int(d): bk_tree(bits, rest[distance == d]) for d in np.unique(distance)}


def least_near(tree, bits: np.ndarray, queries: np.ndarray, labels: np.ndarray, radius: int):
    """Of the tree's members at most ``radius`` bits from each query, itself included: the least label, and how many."""
    least, count = labels.copy(), np.zeros(len(bits), np.int64)
    open_nodes = [(tree, queries)]
    while open_nodes:
        node, asking = open_nodes.pop()
        if isinstance(node, np.ndarray):
            near = np.bitwise_count(bits[asking][:, None] ^ bits[node][None]) <= radius
            count[asking] += near.sum(1)
            least[asking] = np.minimum(least[asking], np.where(near, labels[node][None], len(bits)).min(1))
            continue
        pivot, children = node
        distance = np.bitwise_count(bits[asking] ^ bits[pivot]).astype(np.int64)
        reached = asking[distance <= radius]
        count[reached] += 1
        least[reached] = np.minimum(least[reached], labels[pivot])
        for edge, child in children.items():
            reached = asking[np.abs(distance - edge) <= radius]
            if len(reached):
                open_nodes.append((child, reached))
    return least[queries], count[queries]


def group_links(bits: np.ndarray, ids: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that join each set of fingerprints connected within one shard to the set's least id.

    Members search the tree together for the least label near them, and labels merge until none changes.
    """
    order = np.argsort(ids, kind="stable")
    bits, ids = bits[order], ids[order]
    tree = bk_tree(bits, np.arange(len(bits)))
    labels = asking = np.arange(len(bits))
    while True:
        least, near = least_near(tree, bits, asking, labels, radius)
        lower = least < labels[asking]
        if not lower.any():
            break
        merged = np.arange(len(bits))
        np.minimum.at(merged, labels[asking[lower]], least[lower])
        while (merged[merged] != merged).any():
            merged = merged[merged]
        labels = merged[labels]
        asking = asking[near > 1]
    linked = labels != np.arange(len(bits))
    return ids[linked], ids[labels[linked]]


def _shard_links(radius: int):
    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows arrive sorted by shard; the last shard of a batch may go on in the next."""
        names, held = ("bucket", "part", "bits", "rep"), None
        for batch in chain(batches, [None]):
            if batch is not None:
                new = [batch.column(n).to_numpy() for n in names]
                held = new if held is None else [np.concatenate(x) for x in zip(held, new, strict=True)]
            if held is None or not len(held[0]):
                continue
            bucket, part, bits, rep = held
            starts = np.flatnonzero((np.diff(bucket) != 0) | (np.diff(part) != 0)) + 1
            edges = np.concatenate([[0], starts, [len(bucket)] if batch is None else []]).astype(np.int64)
            for k in np.flatnonzero(np.diff(edges) > 1):
                links = group_links(bits.view(np.uint64)[edges[k] : edges[k + 1]], rep[edges[k] : edges[k + 1]], radius)
                yield pa.RecordBatch.from_arrays([pa.array(ends) for ends in links], ["a", "b"])
            held = [x[edges[-1] :] for x in held]

    return link


def shard_keys(count: int, radius: int, shard_size: int) -> list[F.Column]:
    """Keys of the shards that a fingerprint belongs to, one of which it shares with any other within ``radius``.

    With r + n blocks of bits, fingerprints within r bits agree in at least n blocks. A key takes as many bits of
    n blocks as make shards of a quarter to half of ``shard_size`` out of ``count`` fingerprints; n is the least
    number of blocks that have so many bits.
    """
    if count <= shard_size:
        return [F.lit(0).cast("long")]
    needed = math.ceil(math.log2(count / shard_size)) + 1
    equal = next((n for n in range(1, BITS - radius) if n * (BITS // (radius + n)) >= needed), 1)
    width = BITS // (radius + equal)
    taken = min(width, -(-needed // equal))
    keys = []
    for number, blocks in enumerate(combinations(range(radius + equal), equal)):
        key = F.lit(number).cast("long")
        for block in blocks:
            part = F.shiftrightunsigned("bits", block * width).bitwiseAND((1 << taken) - 1)
            key = F.shiftleft(key, taken) + part
        keys.append(key)
    return keys


def near_links(classes: DataFrame, radius: int = 3, shard_size: int = 8192) -> DataFrame:
    """Links ``a``, ``b`` that connect all ``rep`` ids whose ``bits`` are within ``radius``."""
    keys = shard_keys(classes.count(), radius, shard_size)
    rows = classes.select("rep", "bits", F.explode(F.array(*keys)).alias("bucket"))
    large = rows.groupBy("bucket").count().where(F.col("count") > shard_size)
    cut = F.coalesce(F.ceil(F.col("count") / shard_size), F.lit(1))
    own = F.pmod(F.xxhash64("bits"), F.col("cuts"))
    shards = (
        rows.join(large, "bucket", "left")
        .select("rep", "bits", "bucket", cut.alias("cuts"))
        .withColumn("own", own)
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("cuts") - 1)))
        .select("bucket", (F.least("own", "other") * F.col("cuts") + F.greatest("own", "other")).alias("part"), "bits", "rep")
    )
    return (
        shards.repartition("bucket", "part")
        .sortWithinPartitions("bucket", "part")
        .mapInArrow(_shard_links(radius), "a long, b long")
    )


def near_duplicate_groups(documents: DataFrame, shingle: int = 3, radius: int = 3) -> DataFrame:
    """``doc_id``, ``bits`` and ``component_id`` (the least id in the document's group) of every row."""
    marked = checkpointed(fingerprints(documents, shingle))
    classes = checkpointed(marked.where("doc_id IS NOT NULL").groupBy("bits").agg(F.min("doc_id").alias("rep")))
    groups = connected_components(near_links(classes, radius))
    found = classes.join(groups, classes.rep == groups.node, "left").select(
        "bits", F.coalesce("component", "rep").alias("component")
    )
    group = F.when(F.col("doc_id").isNotNull(), F.col("component"))
    return marked.join(found, "bits", "left").select("doc_id", "bits", group.alias("component_id"))


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate group of every document: ``doc_id``, ``fingerprint`` in hexadecimal and ``component_id``."""
    groups = near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")
