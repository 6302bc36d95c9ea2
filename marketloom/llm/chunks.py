"""Tokenise each distinct stretch of text between white space once.

Tokenizers of this kind never join text across white space, so a text's tokens
are those of its stretches, one after another.  Those that also part letters from
signs have far fewer distinct stretches: a word is one whatever sign follows it.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable

import numpy as np
import pyarrow as pa

from marketloom.llm.wordhash import EXACT, SPACE_BYTES, U64, find_words

TABLE_BITS = 22

#: Bytes between which such a tokenizer always parts a text.  An apostrophe may belong to a word.
_CODES = np.arange(256)
LETTERS = np.isin(_CODES, [*b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789"])
SIGNS = (_CODES > 32) & (_CODES < 127) & ~LETTERS & (_CODES != ord("'"))


class ChunkCache:
    """Remembers the values (arrays of numbers) of stretches; forgets them all at ``most`` numbers.

    ``encode`` takes distinct stretches and returns all their values, one
    after another, and how many each has.  With ``split_signs``, stretches also
    end between letters and signs, but never inside one of the texts in ``whole``.
    """

    def __init__(self, encode: Callable[[list[str]], tuple[np.ndarray, np.ndarray]], most: int = 6_000_000,
                 split_signs: bool = False, whole: Iterable[str] = ()):
        self.encode, self.most, self.split_signs = encode, most, split_signs
        self.whole = re.compile(b"|".join(re.escape(text.encode()) for text in whole) or b"(?!)", re.IGNORECASE)
        self.clear()

    def clear(self) -> None:
        self.keys = np.zeros(1 << TABLE_BITS, dtype=U64)
        self.rows = np.zeros(1 << TABLE_BITS, dtype=np.int32)
        self.values, self.used = np.zeros(1 << 16, dtype=np.int32), 0
        self.starts, self.sizes, self.count = np.zeros(1 << 16, np.int64), np.zeros(1 << 16, np.int32), 0

    def _append(self, values: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        while self.used + len(values) > len(self.values):
            self.values = np.concatenate([self.values, np.zeros_like(self.values)])
        while self.count + len(sizes) > len(self.sizes):
            self.starts = np.concatenate([self.starts, np.zeros_like(self.starts)])
            self.sizes = np.concatenate([self.sizes, np.zeros_like(self.sizes)])
        rows = np.arange(self.count, self.count + len(sizes))
        self.values[self.used:self.used + len(values)] = values
        self.starts[rows] = self.used + np.cumsum(sizes) - sizes
        self.sizes[rows] = sizes
        self.used, self.count = self.used + len(values), self.count + len(sizes)
        return rows

    def _cuts(self, data: np.ndarray) -> np.ndarray:
        """Whether a stretch ends before each byte though no white space does."""
        letters, signs = LETTERS[data], SIGNS[data]
        cuts = np.zeros(len(data), dtype=bool)
        cuts[1:] = (letters[1:] & signs[:-1]) | (signs[1:] & letters[:-1])
        for found in self.whole.finditer(memoryview(data)):
            cuts[found.start():found.end() + 1] = False
        return cuts

    def rows_of(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(cache row of every stretch, bounds of the documents among them)."""
        if self.used > self.most:
            self.clear()
        words = find_words(data, offsets, ~SPACE_BYTES, EXACT, self._cuts(data) if self.split_signs else None)
        hashes = words.hashes() | U64(1)
        slots = (hashes >> U64(64 - TABLE_BITS)).astype(np.int64)
        rows = self.rows[slots]
        missing = np.flatnonzero(self.keys[slots] != hashes)
        if len(missing):
            new, first, back = np.unique(hashes[missing], return_index=True, return_inverse=True)
            at = missing[first]
            start, size = words.start[at], words.end[at] - words.start[at]
            inner = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size)
            text = pa.LargeStringArray.from_buffers(
                len(at), pa.py_buffer(np.concatenate([[0], np.cumsum(size)]).astype(np.int64)),
                pa.py_buffer(np.ascontiguousarray(data[np.repeat(start, size) + inner])))
            fresh = self._append(*self.encode(text.to_pylist()))
            slots = (new >> U64(64 - TABLE_BITS)).astype(np.int64)
            self.keys[slots], self.rows[slots] = new, fresh
            # Of new stretches with one slot the last stays; keys and rows are written in the same order.
            rows[missing] = fresh[back]
        return rows, words.bounds

    def lengths(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Sum of the stretches' first values per document."""
        rows, bounds = self.rows_of(data, offsets)
        sums = np.concatenate([[0], np.cumsum(self.values[self.starts[rows]], dtype=np.int64)])
        return sums[bounds[1:]] - sums[bounds[:-1]]

    def sequences(self, data: np.ndarray, offsets: np.ndarray, end: int) -> tuple[np.ndarray, np.ndarray]:
        """(all values of all documents with ``end`` behind each document, values per document)."""
        rows, bounds = self.rows_of(data, offsets)
        sizes = self.sizes[rows].astype(np.int64)
        sums = np.concatenate([[0], np.cumsum(sizes)])
        per = sums[bounds[1:]] - sums[bounds[:-1]] + 1
        inside = np.ones(int(per.sum()), dtype=bool)
        inside[np.cumsum(per) - 1] = False
        out = np.full(len(inside), end, dtype=np.int32)
        out[inside] = self.values[np.repeat(self.starts[rows] - sums[:-1], sizes) + np.arange(sums[-1])]
        return out, per
