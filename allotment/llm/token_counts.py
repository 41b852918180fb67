"""Token counts of the sections of a document.

Counting each section on its own gives other tokens than the model will see, since
tokens can reach across a boundary. Here a document is encoded once as a whole, and
its tokens' character spans are joined with the spans of its sections. A token that
crosses a boundary goes to one section by rule: the one that holds its ``first``
character, or the one that holds its ``last``. So the counts of the sections add
up to the document's.

Sections are lines; a line break belongs to the line it ends. Null and empty texts
have one section without tokens. Repeated rows are counted one by one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from allotment.llm.text import blocks, text_column
from allotment.llm.tokens import default_tokenizer, encoder
from allotment.sources.tables import read_table


def section_tokens(documents: DataFrame, tokenizer: str | None = None, rule: str = "first") -> DataFrame:
    """``doc_id``, ``section`` (from 0), its first character ``start``, its ``n_chars`` and ``n_tokens``."""
    if rule not in ("first", "last"):
        raise ValueError("rule is 'first' or 'last'")
    tokenizer = tokenizer or default_tokenizer()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = text_column(batch, "text")
            for first, last in blocks(texts):
                part = texts.slice(first, last - first)
                ends, bounds = encoder(tokenizer, True).encode(part)
                ends = ends.astype(np.int64)
                lines = pc.split_pattern(part, "\n")
                sections = np.diff(lines.offsets.to_numpy().astype(np.int64))
                row = np.repeat(np.arange(len(part)), sections)
                head = np.cumsum(sections) - sections
                sizes = pc.utf8_length(lines.flatten()).to_numpy(zero_copy_only=False).astype(np.int64) + 1
                sizes[head + sections - 1] -= 1
                begins = np.cumsum(sizes) - sizes
                if rule == "first":
                    before = np.concatenate([[0], ends[:-1]])
                    before[bounds[:-1][bounds[:-1] < len(ends)]] = 0
                    character = np.minimum(before, ends - 1)
                else:
                    character = ends - 1
                character += np.repeat(begins[head], np.diff(bounds))
                section = np.searchsorted(begins, character, side="right") - 1
                columns = {
                    "doc_id": batch.column("doc_id").take(pa.array(first + row)),
                    "section": pa.array((np.arange(len(row)) - head[row]).astype(np.int32)),
                    "start": pa.array(begins - begins[head][row]),
                    "n_chars": pa.array(sizes),
                    "n_tokens": pa.array(np.bincount(section, minlength=len(row)).astype(np.int64)),
                }
                yield from pa.table(columns).to_batches(max_chunksize=65_536)

    schema = "doc_id long, section int, start long, n_chars long, n_tokens long"
    return documents.select("doc_id", "text").mapInArrow(count, schema)


def document_section_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts of every line of every document."""
    return section_tokens(read_table(spark, data_dir, "documents"))
