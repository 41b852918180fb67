"""A full-text index over words that counts how often any run of words occurs.

The Burrows-Wheeler transform of a text lists, for its suffixes in sorted order, the word
before each. A wavelet matrix keeps that list as packed bits, one layer for each bit of a
word's number, and counts any word up to any place. Searching backwards, each further
word narrows the range of suffixes that start with the words read so far.
"""

from __future__ import annotations

import numpy as np


def sorted_suffixes(text: np.ndarray, depth: int) -> np.ndarray:
    """Starts of all suffixes of ``text`` in the order of their first ``depth`` words.

    Ranks by a number of words, taken at two or more places, give ranks by more words.
    """
    rank, width = text.astype(np.int64), 1
    while True:
        base = int(rank.max()) + 2
        key, reached = rank + 1, width
        while reached < depth and base * (int(key.max()) + 1) < 1 << 63:
            shift = min(reached, depth - width)
            key = key * base
            key[: len(key) - shift] += rank[shift:] + 1
            reached = shift + width
        order = np.argsort(key)
        if reached == depth:
            return order
        key = key[order]
        rank = np.empty(len(text), np.int64)
        rank[order] = np.cumsum(np.diff(key, prepend=key[:1]) != 0)
        width = reached


class WaveletMatrix:
    """Numbers as packed bits, most significant first, that can be counted up to any place."""

    def __init__(self, values: np.ndarray):
        self.layers = []
        for bit in reversed(range(max(1, int(values.max()).bit_length()))):
            ones = (values >> bit & 1).astype(bool)
            packed = np.packbits(np.append(ones, np.zeros(64 - len(ones) % 64, bool)), bitorder="little").view(np.uint64)
            before = np.concatenate([[0], np.cumsum(np.bitwise_count(packed).astype(np.int64))])
            self.layers.append((bit, packed, before, len(ones) - int(ones.sum())))
            values = np.concatenate([values[~ones], values[ones]])

    def sink(self, values: np.ndarray, places: np.ndarray) -> np.ndarray:
        """Where the places lead in the last layer; less the same for place 0, it counts the value before a place."""
        for bit, packed, before, zeros in self.layers:
            word, rest = places >> 6, (places & 63).astype(np.uint64)
            ones = before[word] + np.bitwise_count(packed[word] & ((np.uint64(1) << rest) - np.uint64(1)))
            places = np.where(values >> bit & 1, zeros + ones, places - ones)
        return places


class FmIndex:
    """Counts runs of up to ``depth`` words in ``text``; each place of the text counts ``copies`` times.

    Word numbers start at 1; 0 separates passages and is never searched for.
    """

    def __init__(self, text: np.ndarray, copies: np.ndarray, depth: int):
        order = sorted_suffixes(text, depth)
        self.matrix = WaveletMatrix(text[order - 1])
        self.starts = np.concatenate([[0], np.cumsum(np.bincount(text))])
        numbers = np.arange(len(self.starts) - 1)
        self.base = self.starts[:-1] - self.matrix.sink(numbers, np.zeros(len(numbers), np.int64))
        self.copies = np.concatenate([[0], np.cumsum(copies[order])])

    def longest_repeats(self, text: np.ndarray, ends: np.ndarray, most: np.ndarray, least_copies: int = 2) -> np.ndarray:
        """Matching statistics: the length of the longest run of words up to each end that the index counts often enough.

        Runs end before ``text[end]``; searches stop at the length ``most``.
        """
        found = np.zeros(len(ends), np.int64)
        active = np.arange(len(ends))
        low, high = np.zeros(len(ends), np.int64), np.full(len(ends), len(self.copies) - 1)
        while len(active):
            word = text[ends[active] - found[active] - 1]
            both = self.matrix.sink(np.concatenate([word, word]), np.concatenate([low, high]))
            low, high = (self.base[word] + x for x in np.split(both, 2))
            enough = self.copies[high] - self.copies[low] >= least_copies
            found[active[enough]] += 1
            going = enough.copy()
            going[enough] = found[active[enough]] < most[active[enough]]
            active, low, high = active[going], low[going], high[going]
        return found
