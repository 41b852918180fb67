"""Columnar word splitting and hashing, shared by the text operators.

Everything works on distinct words: Arrow splits a block of texts and numbers
its words, Python and numpy then treat each distinct word once, and positions
are looked up by number.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructField, StructType

PUNCTUATION = "!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~«»“”„’‘…–—¿¡"
SEED = np.uint64(0x9E3779B97F4A7C15)


class Words(NamedTuple):
    """The words of some texts: text i holds ``codes[offsets[i]:offsets[i + 1]]``, numbers into ``vocabulary``."""

    offsets: np.ndarray
    codes: np.ndarray
    vocabulary: pa.Array


def strings(texts: pa.Array) -> list[str]:
    """The texts as Python strings, by way of numpy, which is faster than Arrow's own conversion."""
    return texts.to_numpy(zero_copy_only=False).tolist()


def blocks(texts: pa.Array, max_bytes: int = 8_000_000) -> Iterator[tuple[int, int]]:
    """Row ranges of at most ``max_bytes`` of text (a longer text gets a range of its own)."""
    sizes = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64))
    start = 0
    while start < len(texts):
        before = sizes[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(sizes, before + max_bytes, side="right")))
        yield start, stop
        start = stop


def split_words(texts: pa.Array) -> Words:
    """Whitespace-delimited words, lower case and without punctuation at either end; null texts have none."""
    lists = pc.ascii_split_whitespace(pc.fill_null(texts.cast(pa.large_string()), ""))
    offsets = lists.offsets.to_numpy().astype(np.int64)
    encoded = lists.flatten().dictionary_encode()
    codes = encoded.indices.to_numpy(zero_copy_only=False)
    clean = pc.utf8_trim(pc.utf8_lower(encoded.dictionary), characters=PUNCTUATION).dictionary_encode()
    codes = clean.indices.to_numpy(zero_copy_only=False)[codes]
    kept = pc.greater(pc.binary_length(clean.dictionary), 0).to_numpy(zero_copy_only=False)[codes]
    if not kept.all():
        offsets = np.concatenate([[0], np.cumsum(kept)])[offsets - offsets[0]]
        codes = codes[kept]
    return Words(offsets - offsets[0], codes, clean.dictionary)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the information of unsigned 64-bit hashes over all their bits."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def hash_words(vocabulary: pa.Array) -> np.ndarray:
    """A 64-bit hash of each word's UTF-8 bytes, the same in every task."""
    return np.fromiter(map(xxhash.xxh64_intdigest, strings(vocabulary)), np.uint64, len(vocabulary))


def word_pieces(vocabulary: pa.Array, sizes: tuple[int, ...]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each size, hashes of the words' character n-grams and the ascending number of the word each belongs to.

    N-grams are taken in bytes, with both ends of a word marked.
    """
    if not len(vocabulary):
        return
    marked = strings(pc.replace_substring(vocabulary, "\x01", "\x02"))
    raw = np.frombuffer(("\x01" + "\x01".join(marked) + "\x01").encode(), np.uint8)
    ends = raw == 1
    word = np.cumsum(ends) - 1
    ended = np.concatenate([[0], np.cumsum(ends)])
    for n in sizes:
        count = len(raw) - n + 1
        if count <= 0:
            continue
        h = np.full(count, np.uint64(n))
        for k in range(n):
            h = h * SEED + raw[k : k + count]
        inside = ended[n - 1 : n - 1 + count] == ended[1 : 1 + count]
        yield mix(h[inside]), word[:count][inside]


def passages(text: Column, max_chars: int, parts: int = 10) -> Column:
    """The text, or of a longer one as many characters in passages spread evenly from its start to its end."""
    size = max_chars // parts
    gap = (F.length(text) - size) / (parts - 1)
    cut = F.transform(F.sequence(F.lit(0), F.lit(parts - 1)), lambda i: F.substring(text, (i * gap).cast("int") + 1, F.lit(size)))
    return F.when(F.length(text) <= max_chars, text).otherwise(F.array_join(cut, " "))


def with_text_value(documents: DataFrame, name: str, values: Callable[[pa.Array], pa.Array], kind: DataType) -> DataFrame:
    """``documents`` with a column computed from each block of texts; a column of that name is replaced."""
    documents = documents.drop(name)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.append_column(name, values(text_column(batch, "text")))

    return documents.mapInArrow(add, StructType([*documents.schema.fields, StructField(name, kind)]))


def text_column(batch: pa.RecordBatch, name: str) -> pa.Array:
    """A text column of a batch with nulls read as empty text."""
    return pc.fill_null(batch.column(name).cast(pa.large_string()), "")
