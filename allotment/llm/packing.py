"""Packing documents into as few fixed-length token sequences as possible.

Every document is tokenized once and ends with an end token. Documents longer than
a sequence are cut into full sequences, behind a first piece that takes the rest.
Pieces shorter than a sequence are packed in groups of bounded size: best fit
first, longest piece first; then a local search over the sequences that are not
full. It takes an emptier one and moves its pieces out, or exchanges one or two of
them for a shorter piece of any other sequence, found by the room it would leave. Each step raises the sum of squared fills, until
a sequence is empty or no step is left.

Only ids and token counts are shuffled, never texts or tokens. Null and empty
texts are documents of one token, the end token. Rows are packed one by one, so
repeated rows and rows without an id are packed as well.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from allotment.llm.text import text_column
from allotment.llm.tokens import default_tokenizer, encoded_blocks
from allotment.sources.tables import read_table

END_TOKEN = 2


def best_fit(lengths: list[int], capacity: int) -> list[list[int]]:
    """Put each item, longest first, into the fullest bin that has room; returns the items of each bin."""
    bins: list[list[int]] = []
    with_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms = 0
    for item in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
        size = lengths[item]
        fitting = rooms >> size
        if fitting:
            room = size + (fitting & -fitting).bit_length() - 1
            chosen = with_room[room].pop()
            if not with_room[room]:
                rooms &= ~(1 << room)
            bins[chosen].append(item)
        else:
            room, chosen = capacity, len(bins)
            bins.append([item])
        if room > size:
            with_room[room - size].append(chosen)
            rooms |= 1 << (room - size)
    return bins


class Openings:
    """Where a piece, or two, of any size fit: into the gap of a bin, or in place of one of its items.

    ``least[r]`` is the size of the smallest item whose place, with the gap of its bin, holds ``r`` units; 0 for a gap.
    """

    def __init__(self, lengths: list[int], capacity: int):
        self.lengths, self.capacity = lengths, capacity
        self.places: list[list[tuple[int, int, int, int]]] = [[] for _ in range(capacity + 1)]
        self.least = np.full(capacity + 1, capacity + 1)
        self.bins: dict[int, tuple[int, list[int], int]] = {}
        self.changes = 0

    def _refresh(self, reaches: set[int]) -> None:
        for reach in reaches:
            places = self.places[reach]
            while places and (places[0][1] not in self.bins or self.bins[places[0][1]][0] != places[0][2]):
                heappop(places)
            self.least[reach] = places[0][0] if places else self.capacity + 1

    def _reaches(self, items: list[int], gap: int) -> set[int]:
        return {gap, *(gap + self.lengths[i] for i in items)}

    def put(self, number: int, items: list[int]) -> None:
        self.changes += 1
        gap = self.capacity - sum(self.lengths[i] for i in items)
        self.bins[number] = self.changes, items, gap
        for size, item in [(0, -1), *((self.lengths[i], i) for i in items)]:
            heappush(self.places[gap + size], (size, number, self.changes, item))
        self._refresh(self._reaches(items, gap))

    def take(self, number: int) -> list[int]:
        _, items, gap = self.bins.pop(number)
        self._refresh(self._reaches(items, gap))
        return items

    def best(self, items: list[int]) -> tuple[list[int], int, int] | None:
        """The exchange that lowers the fill of a bin with these items most: items given, bin they go to, item back or -1."""
        offers = [[i] for i in items] + [[i, j] for n, i in enumerate(items) for j in items[:n]]
        sizes = np.array([sum(self.lengths[i] for i in offer) for offer in offers])
        # Squared fills grow only if the other bin ends up fuller than this one was: with less room than this one had.
        room = self.capacity - sum(self.lengths[i] for i in items)
        if not room:
            return None
        near = sliding_window_view(np.append(self.least, np.full(room, self.capacity + 1)), room)[sizes]
        back = near.min(1)
        k = int((sizes - back).argmax())
        if sizes[k] <= back[k]:
            return None
        _, number, _, item = self.places[int(sizes[k]) + int(near[k].argmin())][0]
        return offers[k], number, item


def empty_bins(bins: list[list[int]], lengths: list[int], capacity: int) -> list[list[int]]:
    """Local search over the bins that are not full; returns all bins that still hold items.

    Each bin in turn, emptiest first, gives its items to any other bins that can take them. The search ends when no
    fewer bins could hold the items, or once no bin of a whole round could be emptied.
    """
    fills = [sum(lengths[i] for i in b) for b in bins]
    openings = Openings(lengths, capacity)
    loose = [k for k, fill in enumerate(fills) if fill < capacity]
    done = [b for b, fill in zip(bins, fills, strict=True) if fill == capacity]
    needed = -(-sum(fills[k] for k in loose) // capacity)
    if len(loose) <= needed:
        return bins
    for k in loose:
        openings.put(k, bins[k])
    emptied = True
    while emptied and len(openings.bins) > needed:
        emptied = False
        for source in sorted(openings.bins, key=lambda k: -openings.bins[k][2]):
            items = openings.take(source)
            while items and (found := openings.best(items)):
                given, other, back = found
                taken = openings.take(other)
                openings.put(other, [i for i in taken if i != back] + given)
                items = [i for i in items if i not in given] + [back] * (back >= 0)
            if items:
                openings.put(source, items)
            else:
                emptied = True
                if len(openings.bins) <= needed:
                    break
    return done + [items for _, items, _ in openings.bins.values()]


def token_pieces(documents: DataFrame, tokenizer: str, capacity: int) -> DataFrame:
    """``doc_id``, ``n_tokens`` and the checksum of each piece's ids for every row."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        end = np.array([END_TOKEN], "<u4").tobytes()
        for batch in batches:
            sizes, checksums = [], []
            for _, tokens, bounds in encoded_blocks(text_column(batch, "text"), tokenizer):
                data = tokens.astype("<u4").tobytes()
                for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
                    ids = data[4 * a : 4 * b] + end
                    first = (b - a) % capacity + 1
                    cuts = [0, *range(4 * first, len(ids) + 1, 4 * capacity)]
                    sizes.append(b - a + 1)
                    checksums.append([zlib.crc32(ids[i:j]) for i, j in zip(cuts[:-1], cuts[1:], strict=True)])
            columns = [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(checksums, pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_tokens", "checksums"])

    return documents.select("doc_id", "text").mapInArrow(encode, "doc_id long, n_tokens long, checksums array<long>")


def pack_documents(
    documents: DataFrame, tokenizer: str | None = None, capacity: int = 1024, group_size: int = 65_536
) -> DataFrame:
    """Where each piece of each row goes: ``sequence_id`` and ``offset``.

    ``piece`` counts a document's pieces from 0, ``start`` is the number of its tokens before the piece,
    ``length`` the piece's tokens and ``ids_crc32`` the checksum of its ids as little-endian 32-bit integers.
    About ``group_size`` documents are packed together.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(batches, SCHEMA)
        if not len(table):
            return
        totals = table["n_tokens"].to_numpy()
        first = (totals - 1) % capacity + 1
        pieces = -(-totals // capacity)
        row = np.repeat(np.arange(len(totals)), pieces)
        piece = np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
        start = np.where(piece > 0, first[row] + (piece - 1) * capacity, 0)
        length = np.where(piece > 0, capacity, first[row])
        short = np.flatnonzero(length < capacity)
        sequence, offset = np.arange(len(row)), np.zeros(len(row), np.int64)
        lengths = length[short].tolist()
        for items in empty_bins(best_fit(lengths, capacity), lengths, capacity):
            places = short[items]
            sequence[places] = places[0]
            offset[places] = np.cumsum(length[places]) - length[places]
        columns = {
            "doc_id": table["doc_id"].combine_chunks().take(pa.array(row)),
            "piece": pa.array(piece.astype(np.int32)),
            "start": pa.array(start),
            "length": pa.array(length),
            "ids_crc32": table["checksums"].combine_chunks().flatten(),
            "sequence_id": pa.array(sequence + (TaskContext.get().partitionId() << 40)),
            "offset": pa.array(offset),
        }
        yield from pa.table(columns).to_batches(max_chunksize=65_536)

    groups = max(1, -(-documents.count() // group_size))
    return (
        token_pieces(documents, tokenizer or default_tokenizer(), capacity)
        .repartition(groups)
        .mapInArrow(
            pack,
            "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long",
        )
    )


SCHEMA = pa.schema([("doc_id", pa.int64()), ("n_tokens", pa.int64()), ("checksums", pa.list_(pa.int64()))])


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document packed into sequences of at most 1024 tokens."""
    return pack_documents(read_table(spark, data_dir, "documents"))
