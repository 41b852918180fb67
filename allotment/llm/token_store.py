"""Token ids in seekable Zstandard files.

A file holds the ids of a range of documents in ascending order of their id, as
little-endian 32-bit integers in independent Zstandard frames. A skippable frame
with the documents' ids and places follows, then the seek table of the Zstandard
seekable format: each frame's compressed and plain size and a checksum of its plain
bytes. A reader finds a document in the index and decompresses only its frames; any
Zstandard tool can still decompress the whole file.

Null and empty texts hold only the end token. Rows without an id come first; rows
that repeat an id are stored one after another. Extra columns are ignored.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from allotment.llm.files import create_file, open_file
from allotment.llm.text import text_column
from allotment.llm.tokens import default_tokenizer, encoded_blocks
from allotment.session import checkpointed, job_folder
from allotment.sources.tables import read_table

END_TOKEN = 0
FRAME_BYTES = 1 << 18
SKIPPABLE = 0x184D2A50
SEEK_TABLE = 0x184D2A5E
SEEK_MAGIC = 0x8F92EAB1
CHECKSUMS = 0x80


class TokenFileWriter:
    """Writes one file; documents are added in order, frames leave memory as soon as they are full."""

    def __init__(self, stream: pa.NativeFile):
        self.stream, self.pending = stream, bytearray()
        self.entries: list[tuple[int, int, int]] = []
        self.ids: list[int | None] = []
        self.sizes: list[int] = []
        self.compressor = zstandard.ZstdCompressor(level=3)

    def add(self, doc_id: int | None, ids: bytes) -> None:
        self.ids.append(doc_id)
        self.sizes.append(len(ids) // 4)
        self.pending += ids
        while len(self.pending) >= FRAME_BYTES:
            self._frame(bytes(self.pending[:FRAME_BYTES]))
            del self.pending[:FRAME_BYTES]

    def _frame(self, plain: bytes) -> None:
        packed = self.compressor.compress(plain)
        self.stream.write(packed)
        self.entries.append((len(packed), len(plain), xxhash.xxh64_intdigest(plain) & 0xFFFFFFFF))

    def close(self) -> None:
        if self.pending:
            self._frame(bytes(self.pending))
        index = pa.table({"doc_id": pa.array(self.ids, pa.int64()), "n_tokens": pa.array(self.sizes, pa.int64())})
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, index.schema) as writer:
            writer.write_table(index)
        body = self.compressor.compress(sink.getvalue().to_pybytes())
        self.stream.write(struct.pack("<II", SKIPPABLE, len(body)) + body)
        self.entries.append((len(body) + 8, 0, xxhash.xxh64_intdigest(b"") & 0xFFFFFFFF))
        table = b"".join(struct.pack("<III", *e) for e in self.entries)
        footer = struct.pack("<IBI", len(self.entries), CHECKSUMS, SEEK_MAGIC)
        self.stream.write(struct.pack("<II", SEEK_TABLE, len(table) + len(footer)) + table + footer)
        self.stream.close()


class TokenFile:
    """Random access to the documents of one file."""

    def __init__(self, path: str):
        self.file = open_file(path)
        size = self.file.size()
        count, _, magic = struct.unpack("<IBI", self.file.read_at(9, size - 9))
        if magic != SEEK_MAGIC:
            raise ValueError(f"{path} has no seek table")
        table = self.file.read_at(12 * count, size - 9 - 12 * count)
        self.entries = np.frombuffer(table, "<u4").reshape(-1, 3).astype(np.int64)
        self.places = np.concatenate([[0], np.cumsum(self.entries[:, 0])])
        self.reached = np.concatenate([[0], np.cumsum(self.entries[:, 1])])
        packed = self.file.read_at(int(self.entries[-1, 0]) - 8, int(self.places[-2]) + 8)
        self.documents = pa.ipc.open_stream(zstandard.ZstdDecompressor().decompress(packed)).read_all()
        sizes = self.documents["n_tokens"].to_numpy()
        self.starts = np.cumsum(sizes) - sizes
        self.last: tuple[int, bytes] = (-1, b"")

    def _frame(self, k: int) -> bytes:
        if self.last[0] != k:
            packed = self.file.read_at(int(self.entries[k, 0]), int(self.places[k]))
            plain = zstandard.ZstdDecompressor().decompress(packed, max_output_size=int(self.entries[k, 1]))
            if xxhash.xxh64_intdigest(plain) & 0xFFFFFFFF != self.entries[k, 2]:
                raise ValueError(f"frame {k} is damaged")
            self.last = (k, plain)
        return self.last[1]

    def read(self, row: int) -> bytes:
        """The ids of the document in a row of the index."""
        start = 4 * int(self.starts[row])
        stop = start + 4 * self.documents["n_tokens"][row].as_py()
        first, last = np.searchsorted(self.reached, [start, stop - 1], side="right") - 1
        parts = b"".join(self._frame(k) for k in range(first, last + 1))
        return parts[start - int(self.reached[first]) : stop - int(self.reached[first])]


def write_token_store(documents: DataFrame, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Tokenize every row into files under ``folder``; returns each ``file`` with its ``part`` and ``n_tokens``."""
    tokenizer = tokenizer or default_tokenizer()

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        writer, path, total = None, "", 0
        end = np.array([END_TOKEN], "<u4").tobytes()
        for batch in batches:
            if not batch.num_rows:
                continue
            if writer is None:
                path, stream = create_file(folder, ".tokens.zst")
                writer = TokenFileWriter(stream)
            for first, tokens, bounds in encoded_blocks(text_column(batch, "text"), tokenizer):
                ids = batch.column("doc_id").slice(first, len(bounds) - 1).to_pylist()
                data = tokens.astype("<u4").tobytes()
                for doc_id, a, b in zip(ids, bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
                    writer.add(doc_id, data[4 * a : 4 * b] + end)
                total += len(tokens) + len(ids)
        if writer:
            writer.close()
            yield pa.RecordBatch.from_pylist(
                [{"part": TaskContext.get().partitionId(), "file": path, "n_tokens": total}]
            )

    ordered = documents.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    return checkpointed(ordered.mapInArrow(write, "part long, file string, n_tokens long"))


def read_token_store(files: DataFrame) -> DataFrame:
    """``doc_id``, ``start`` (ids of all documents before), ``n_tokens`` and ``ids_crc32`` from the files."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                stored = TokenFile(row["file"])
                checksums = [zlib.crc32(stored.read(k)) for k in range(len(stored.documents))]
                columns = {
                    "doc_id": stored.documents["doc_id"],
                    "start": pa.array(stored.starts + row["before"]),
                    "n_tokens": stored.documents["n_tokens"],
                    "ids_crc32": pa.array(checksums, pa.int64()),
                }
                yield from pa.table(columns).to_batches()

    before = F.sum("n_tokens").over(Window.orderBy("part")) - F.col("n_tokens")
    placed = files.select("file", before.alias("before")).repartition(max(1, files.count()))
    return placed.mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long")


def stored_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the ids of all documents to files in the shared folder and read every document back."""
    return read_token_store(write_token_store(read_table(spark, data_dir, "documents"), job_folder(spark, "tokens")))
