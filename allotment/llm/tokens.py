"""Exact tokenization of whole texts, one distinct piece at a time.

A byte-level tokenizer never joins a word to the space that follows it, so a text
can be cut before each single space and its pieces encoded one by one. Each
distinct piece of a block of texts is encoded once and remembered for the next
blocks, which is many times faster than encoding every text from the start.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import accumulate, chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from allotment.llm.text import blocks, strings

TOKENIZER_FILE = "byte_bpe_50k.json"
CUT = re.compile(r"(?<=\S)(?= \S)")
# A space beside other white space, in Arrow's syntax; such texts are cut with more care.
ODD_SPACE = r"[\s\v\x1c-\x1f\x{85}\pZ] |  ?[\s\v\x1c-\x1f\x{85}\pZ]"
REMEMBERED = 300_000


def default_tokenizer() -> str:
    """The byte-level tokenizer in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


# Byte-level models write each byte as one letter: printable Latin-1 as itself, the rest from U+0100 on.
PRINTABLE = {*range(33, 127), *range(161, 173), *range(174, 256)}
LETTERS = dict(zip([b for b in range(256) if b not in PRINTABLE], range(256, 512), strict=False))
SPACE_LETTER = chr(LETTERS[32])


def _byte_letters(piece: str) -> str:
    if piece.isascii():
        return piece.replace(" ", SPACE_LETTER)
    return piece.encode().decode("latin-1").translate(LETTERS)


class Encoder:
    """Token ids (or the end offsets of tokens, in characters) of whole texts; made once in each Python process."""

    def __init__(self, path: str, ends: bool = False):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.ends = ends
        self.known: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}

    def _recall(self, pieces: Iterable[str]) -> list[str]:
        """Bring pieces back from the older half of the memory; returns those that are new."""
        known, older = self.known, self.older
        new = []
        for piece in pieces:
            if piece in older:
                known[piece] = older[piece]
            elif piece not in known:
                new.append(piece)
        return new

    def _encode_batch(self, pieces: list[str]) -> list:
        encode = self.tokenizer.encode_batch if self.ends else self.tokenizer.encode_batch_fast
        return encode(pieces, add_special_tokens=False)

    def _encode_pieces(self, pieces: list[str]) -> None:
        """Remember the tokens of pieces.

        Full stops and commas at the end of a word are tokens of their own. A piece of letters alone goes
        straight to the tokenizer's merge model, which it would reach undivided.
        """
        known = self.known
        whole, ended, stems, tails = [], [], [], []
        for piece in pieces:
            if piece[-1:] in ".," and (stem := piece.rstrip(".,"))[-1:].isalnum():
                ended.append(piece)
                stems.append(stem)
                tails.append(piece[len(stem) :])
            else:
                whole.append(piece)
        tokenize = self.tokenizer.model.tokenize
        other = []
        for piece in chain(whole, self._recall({*stems, *tails})):
            if not piece.lstrip(" ").isalpha() or self.ends and not piece.isascii():
                other.append(piece)
            elif self.ends:
                known[piece] = array("I", accumulate(len(t.value) for t in tokenize(_byte_letters(piece)))).tobytes()
            else:
                known[piece] = array("I", [t.id for t in tokenize(_byte_letters(piece))]).tobytes()
        for k in range(0, len(other), 1000):
            for piece, e in zip(other[k : k + 1000], self._encode_batch(other[k : k + 1000]), strict=True):
                known[piece] = array("I", [end for _, end in e.offsets] if self.ends else e.ids).tobytes()
        for piece, stem, tail in zip(ended, stems, tails, strict=True):
            rest = known[tail]
            if self.ends:
                rest = array("I", [end + len(stem) for end in array("I", rest)]).tobytes()
            known[piece] = known[stem] + rest

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All tokens of the texts one after another, and where each text's tokens start (one bound more than texts)."""
        mask = pc.match_substring_regex(texts, ODD_SPACE)
        places = np.flatnonzero(mask.to_numpy(zero_copy_only=False))
        odd = {int(i): CUT.split(t) for i, t in zip(places, strings(texts.filter(mask)), strict=True)}
        if odd:
            texts = pc.if_else(mask, "", texts)
        lists = pc.split_pattern(texts, " ")
        bounds = lists.offsets.to_numpy().astype(np.int64)
        encoded = lists.flatten().dictionary_encode()
        words = strings(encoded.dictionary)
        codes = encoded.indices.to_numpy(zero_copy_only=False).astype(np.int64)
        first, place = np.unique(codes[bounds[:-1]], return_inverse=True)
        codes[bounds[:-1]] = len(words) + place
        pieces = [" " + w for w in words] + [words[i] for i in first]
        if odd:
            numbers = {}
            rows = np.split(codes, bounds[1:-1])
            for i, cut in odd.items():
                rows[i] = np.array([numbers.setdefault(p, len(pieces) + len(numbers)) for p in cut], np.int64)
            pieces += numbers
            codes = np.concatenate(rows)
            bounds = np.concatenate([[0], np.cumsum([len(r) for r in rows])])
        if len(self.known) > REMEMBERED:
            self.known, self.older = {}, self.known
        values = list(map(self.known.get, pieces))
        if missing := {p for p, v in zip(pieces, values, strict=True) if v is None}:
            self._encode_pieces(self._recall(missing))
            values = list(map(self.known.__getitem__, pieces))
        sizes = np.fromiter(map(len, values), np.int64, len(values)) // 4
        starts = np.cumsum(sizes) - sizes
        counts = sizes[codes]
        reached = np.concatenate([[0], np.cumsum(counts)])
        taken = np.repeat(starts[codes] - reached[:-1], counts) + np.arange(reached[-1])
        tokens = np.frombuffer(b"".join(values), np.uint32)[taken]
        if self.ends:
            lengths = np.fromiter(map(len, pieces), np.int64, len(pieces))[codes]
            before = np.cumsum(lengths) - lengths
            before -= np.repeat(np.append(before, 0)[bounds[:-1]], np.diff(bounds))
            tokens = tokens + np.repeat(before, counts)
        return tokens, reached[bounds]


@lru_cache(maxsize=4)
def encoder(path: str, ends: bool) -> Encoder:
    return Encoder(path, ends)


def encoded_blocks(texts: pa.Array, path: str, ends: bool = False) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """The first row, tokens and token bounds of each block of texts."""
    for start, stop in blocks(texts):
        yield start, *encoder(path, ends).encode(texts.slice(start, stop - start))
