"""Web pages in WARC files that share a Zstandard dictionary.

Records are compressed one by one, so a reader can start at any of them; a
dictionary built from archived records makes up for what single small records lose.
It stands at the start of each file in a skippable frame, as the WARC convention for
Zstandard has it, so every file can be read alone.

A payload is archived once: of the pages with equal payloads of some size, the one
with the least id is a ``response`` and the others ``revisit`` it. Null payloads are
empty. Pages without an id are archived as responses. Rows that repeat an id are
archived one by one, each judged by its own payload.
"""

from __future__ import annotations

import hashlib
import re
import struct
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime

import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from allotment.llm.files import create_file, open_file
from allotment.llm.text import text_column
from allotment.session import checkpointed, job_folder
from allotment.sources.tables import read_table

DICTIONARY = 0x184D2A5D
DICTIONARY_BYTES = 112_640
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
WITHOUT_ID = 1 << 64
UNSAFE = re.compile(r"[\x00-\x20\x7f]")
READ_BYTES = 1 << 20


def record_id(page_id: int | None) -> str:
    """A record's URN, which carries the page id."""
    return f"<urn:uuid:{uuid.UUID(int=WITHOUT_ID if page_id is None else page_id % (1 << 64))}>"


def page_of(urn: str) -> int | None:
    number = uuid.UUID(urn.strip("<>")).int
    return None if number == WITHOUT_ID else number - (1 << 64 if number >> 63 else 0)


def make_record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One WARC record; a revisit has the headers of its payload but not the payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    revisit = refers_to is not None
    block = http if revisit else http + payload
    headers = [
        "WARC/1.1",
        f"WARC-Type: {'revisit' if revisit else 'response'}",
        f"WARC-Record-ID: {record_id(page_id)}",
        f"WARC-Date: {date}",
        f"WARC-Payload-Digest: sha256:{hashlib.sha256(payload).hexdigest()}",
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    if url:
        safe = UNSAFE.sub(lambda m: f"%{ord(m[0]):02X}", url)
        headers.insert(4, f"WARC-Target-URI: {safe}")
    if revisit:
        headers[-1:-1] = [f"WARC-Profile: {REVISIT_PROFILE}", f"WARC-Refers-To: {record_id(refers_to)}"]
    return "\r\n".join(headers).encode("utf-8", "replace") + b"\r\n\r\n" + block + b"\r\n\r\n"


def parse_record(record: bytes) -> dict:
    """What the headers say, and size and digest of the payload; a stored payload must match its digest."""
    head, _, rest = record.partition(b"\r\n\r\n")
    headers = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[: int(headers["Content-Length"])].partition(b"\r\n\r\n")
    size = int(re.search(rb"Content-Length: (\d+)", http)[1])
    digest = headers["WARC-Payload-Digest"].removeprefix("sha256:")
    if headers["WARC-Type"] == "response" and (len(payload), hashlib.sha256(payload).hexdigest()) != (size, digest):
        raise ValueError(f"payload of {headers['WARC-Record-ID']} is damaged")
    return {
        "page_id": page_of(headers["WARC-Record-ID"]),
        "payload_bytes": size,
        "payload_digest": digest,
        "record_type": headers["WARC-Type"],
        "refers_to": page_of(headers["WARC-Refers-To"]) if "WARC-Refers-To" in headers else None,
    }


def train_dictionary(records: list[bytes]) -> bytes:
    """A dictionary built from records; none if they are too few to build one."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, records, k=256, d=8).as_bytes()
    except zstandard.ZstdError:
        return b""


def read_records(path: str) -> Iterator[bytes]:
    """The records of one file, decompressed one after another."""
    with open_file(path) as file:
        magic, size = struct.unpack("<II", file.read(8))
        if magic != DICTIONARY:
            raise ValueError(f"{path} does not start with a dictionary frame")
        stored = file.read(size)
        decompressor = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(stored) if stored else None)
        data = file.read(READ_BYTES)
        while data:
            frame, parts = decompressor.decompressobj(), []
            while not frame.eof:
                if not data:
                    raise ValueError(f"{path} ends within a record")
                parts.append(frame.decompress(data))
                data = frame.unused_data if frame.eof else file.read(READ_BYTES)
            yield b"".join(parts)
            data = data or file.read(READ_BYTES)


def payload_digest() -> Column:
    return F.sha2(F.col("html").cast("binary"), 256)


def first_payloads(pages: DataFrame, least_bytes: int) -> DataFrame:
    """``page_id``, ``digest`` and ``refers_to`` of every payload that also belongs to a page with a smaller id."""
    digests = pages.where((F.octet_length("html") >= least_bytes) & F.col("page_id").isNotNull()).select(
        "page_id", payload_digest().alias("digest")
    )
    first = digests.groupBy("digest").agg(F.min("page_id").alias("refers_to"), F.max("page_id").alias("last"))
    shared = first.where("last > refers_to").select("digest", "refers_to")
    return digests.join(shared, "digest").where("page_id > refers_to").select("page_id", "digest", "refers_to").distinct()


def write_archive(
    pages: DataFrame, folder: str, least_bytes: int = 100, samples: int = 1000, sample_bytes: int = 65_536
) -> DataFrame:
    """Archive every row; returns each ``file`` with its number of ``records``.

    The dictionary is built from up to ``samples`` pages of at most ``sample_bytes``, chosen by a hash of their id.
    """
    date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    small = pages.where(F.octet_length("html") <= sample_bytes)
    chosen = small.select("page_id").orderBy(F.xxhash64("page_id"), "page_id").limit(samples).distinct()
    sample = small.join(F.broadcast(chosen), "page_id").select("page_id", "url", "html").limit(samples).collect()
    dictionary = train_dictionary([make_record(r.page_id, r.url, r.html.encode(), None, date) for r in sample])

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shared = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
        compressor = zstandard.ZstdCompressor(level=3, dict_data=shared)
        stream, path, count = None, "", 0
        for batch in batches:
            if batch.num_rows and stream is None:
                path, stream = create_file(folder, ".warc.zst")
                stream.write(struct.pack("<II", DICTIONARY, len(dictionary)) + dictionary)
            columns = [batch.column("page_id"), batch.column("url"), text_column(batch, "html"), batch.column("refers_to")]
            for page_id, url, html, refers_to in zip(*columns, strict=True):
                payload = html.as_buffer().to_pybytes()
                record = make_record(page_id.as_py(), url.as_py(), payload, refers_to.as_py(), date)
                stream.write(compressor.compress(record))
            count += batch.num_rows
        if stream:
            stream.close()
            yield pa.RecordBatch.from_pylist([{"file": path, "records": count}])

    rows = pages.select("page_id", "url", "html", payload_digest().alias("digest"))
    marked = rows.join(first_payloads(pages, least_bytes), ["page_id", "digest"], "left").drop("digest")
    return checkpointed(marked.mapInArrow(write, "file string, records long"))


def read_archive(files: DataFrame) -> DataFrame:
    """What each record of the files holds, one file for each task."""
    schema = pa.schema(
        [
            ("page_id", pa.int64()),
            ("payload_bytes", pa.int64()),
            ("payload_digest", pa.string()),
            ("record_type", pa.string()),
            ("refers_to", pa.int64()),
        ]
    )

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch.column("file").to_pylist():
                rows = []
                for record in read_records(path):
                    rows.append(parse_record(record))
                    if len(rows) == 4096:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows = []
                yield pa.RecordBatch.from_pylist(rows, schema)

    return files.select("file").repartition(max(1, files.count())).mapInArrow(
        read, "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long"
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages in the shared folder and read every record back."""
    return read_archive(write_archive(read_table(spark, data_dir, "pages"), job_folder(spark, "archive")))
