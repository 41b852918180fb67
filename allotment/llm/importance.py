"""Choosing raw documents that resemble good ones, by importance resampling.

Two bags of hashed n-grams (words and word pairs) describe how likely a text is
under the target text and under the raw text. Their log ratio is the document's
importance, and adding Gumbel noise and keeping the largest values draws a sample
without replacement in proportion to it. Documents differ much in length, so the
ratio is that of a passage of fixed length with the document's mix of n-grams.

Null and empty texts have a ratio of 0. Noise depends only on the id, so a run can
be repeated, and rows that repeat an id and text are chosen together.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from allotment.llm.text import SEED, blocks, hash_words, mix, split_words, text_column
from allotment.session import checkpointed
from allotment.sources.tables import read_table

BUCKET_BITS = 15
PASSAGE = 100


def _ngrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bucket of each word and word pair, and the text it is in."""
    words = split_words(texts)
    hashes = hash_words(words.vocabulary)[words.codes] if len(words.codes) else np.zeros(0, np.uint64)
    row = np.repeat(np.arange(len(texts)), np.diff(words.offsets))
    same = row[1:] == row[:-1]
    pairs = mix(hashes[:-1] * SEED + hashes[1:])[same]
    shift = np.uint64(64 - BUCKET_BITS)
    return np.concatenate([hashes, pairs]) >> shift, np.concatenate([row, row[:-1][same]])


def ngram_counts(documents: DataFrame, target: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """N-grams in each bucket over all documents, and over those whose ids are in ``target`` (a bounded table)."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        raw, wanted = np.zeros(1 << BUCKET_BITS, np.int64), np.zeros(1 << BUCKET_BITS, np.int64)
        for batch in batches:
            texts = text_column(batch, "text")
            chosen = batch.column("wanted").to_numpy(zero_copy_only=False)
            for first, last in blocks(texts):
                buckets, row = _ngrams(texts.slice(first, last - first))
                raw += np.bincount(buckets.astype(np.int64), minlength=len(raw))
                of_target = chosen[first:last][row]
                wanted += np.bincount(buckets[of_target].astype(np.int64), minlength=len(raw))
        used = np.flatnonzero(raw)
        columns = [pa.array(used), pa.array(raw[used]), pa.array(wanted[used])]
        yield pa.RecordBatch.from_arrays(columns, ["bucket", "raw", "wanted"])

    marked = documents.select("doc_id", "text").join(
        F.broadcast(target.select("doc_id", F.lit(True).alias("wanted"))), "doc_id", "left"
    )
    parts = marked.select("text", F.coalesce("wanted", F.lit(False)).alias("wanted")).mapInArrow(
        count, "bucket long, raw long, wanted long"
    )
    rows = parts.groupBy("bucket").agg(F.sum("raw").alias("raw"), F.sum("wanted").alias("wanted")).toArrow()
    counts = np.zeros((2, 1 << BUCKET_BITS), np.int64)
    counts[:, rows["bucket"].to_numpy()] = rows["raw"].to_numpy(), rows["wanted"].to_numpy()
    return counts[0], counts[1]


def log_ratios(raw: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Log of each bucket's share of the target over its share of the raw text, with one count added to each."""
    return np.log((wanted + 1) / (wanted.sum() + len(wanted))) - np.log((raw + 1) / (raw.sum() + len(raw)))


def importance(documents: DataFrame, ratios: np.ndarray) -> DataFrame:
    """``doc_id``, ``log_ratio`` and ``key`` (the ratio with Gumbel noise) of every row."""

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = text_column(batch, "text")
            for first, last in blocks(texts):
                buckets, row = _ngrams(texts.slice(first, last - first))
                total = np.bincount(row, ratios[buckets], last - first)
                mean = total / np.maximum(np.bincount(row, minlength=last - first), 1)
                columns = [batch.column("doc_id").slice(first, last - first), pa.array(mean * PASSAGE)]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "log_ratio"])

    weighed = documents.select("doc_id", "text").mapInArrow(weigh, "doc_id long, log_ratio double")
    uniform = (F.shiftrightunsigned(F.xxhash64("doc_id"), 12) + F.lit(0.5)) / F.lit(float(1 << 52))
    return weighed.withColumn("key", F.col("log_ratio") - F.log(-F.log(uniform)))


def kth_largest(values: DataFrame, column: str, k: int, bins: int = 4096, few: int = 10_000) -> float:
    """The k-th largest value of a column without nulls, found by counting ever narrower ranges."""
    low, high = values.agg(F.min(column), F.max(column)).first()
    while True:
        inside = values.where(F.col(column).between(low, high))
        width = (high - low) / bins
        if width <= 0 or low + width == low:
            return low
        place = F.least(F.floor((F.col(column) - low) / width), F.lit(bins - 1))
        ranges = inside.groupBy(place.alias("bin")).agg(
            F.count("*").alias("n"), F.min(column).alias("low"), F.max(column).alias("high")
        )
        for found in sorted(ranges.collect(), key=lambda r: -r["bin"]):
            if found["n"] >= k:
                break
            k -= found["n"]
        low, high = found["low"], found["high"]
        if found["n"] <= few:
            rows = values.where(F.col(column).between(low, high)).select(column).collect()
            return sorted((r[0] for r in rows), reverse=True)[k - 1]


def resample(documents: DataFrame, target: DataFrame, share: float = 0.5) -> DataFrame:
    """Every row with its ``log_ratio``, its ``key`` and whether it is ``selected`` for a sample of the given share."""
    scored = checkpointed(importance(documents, log_ratios(*ngram_counts(documents, target))))
    total = scored.count()
    if not total:
        return scored.withColumn("selected", F.lit(False))
    least = kth_largest(scored, "key", max(1, round(total * share)))
    return scored.withColumn("selected", F.col("key") >= least)


def good_documents(labels: DataFrame, max_documents: int = 20_000) -> DataFrame:
    """Ids of up to ``max_documents`` documents labelled as good, chosen by a hash of the id."""
    known = labels.where("quality = 1 AND doc_id IS NOT NULL").select("doc_id").distinct()
    return known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_documents)


def resampled_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Importance of every document, and the half that is sampled to resemble documents of good quality."""
    return resample(read_table(spark, data_dir, "documents"), good_documents(read_table(spark, data_dir, "labels")))
