"""Vectorised words of an Arrow text column: positions and 64-bit hashes.

A word is a run of ASCII letters, digits and bytes of non-ASCII characters;
A-Z count as a-z.  Hashes are polynomials over the bytes, taken from one
running sum, so that no Python object is made for a word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash

U64 = np.uint64
BASE = 0x9E3779B97F4A7C15 | 1
INVERSE = pow(BASE, -1, 1 << 64)
#: Text bytes that are worked on together; a longer document is a slice of its own.
SLICE_BYTES = 2_000_000
#: Longer words are hashed one by one: sums modulo 2**64 are equal for some different texts of 512 letters.
LONG_BYTES = 128


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit word."""
    x = x ^ (x >> U64(30))
    x = x * U64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> U64(27))
    x = x * U64(0x94D049BB133111EB)
    return x ^ (x >> U64(31))


def _tables() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    codes = np.arange(256)
    folded = np.where((codes >= 65) & (codes <= 90), codes + 32, codes)
    letters = ((codes >= 48) & (codes <= 57)) | ((folded >= 97) & (folded <= 122)) | (codes >= 128)
    values = mix(np.arange(1, 257).astype(U64) * U64(BASE))
    return letters, values[folded], values


WORD_BYTES, FOLDED, EXACT = _tables()
SPACE_BYTES = np.isin(np.arange(256), [9, 10, 13, 32])
_powers: dict[int, np.ndarray] = {}


def _power(base: int, length: int) -> np.ndarray:
    """The first powers of ``base`` modulo 2**64; kept for the next slice."""
    have = _powers.get(base)
    if have is None or len(have) < length:
        steps = np.full(max(length, SLICE_BYTES + 1), base, dtype=U64)
        steps[0] = 1
        have = np.multiply.accumulate(steps)
        if len(have) <= 4 * SLICE_BYTES:
            _powers[base] = have
    return have[:length]


@dataclass
class Words:
    """Words of some documents; ``bounds[d]:bounds[d + 1]`` are those of document d."""

    data: np.ndarray
    offsets: np.ndarray
    start: np.ndarray
    end: np.ndarray
    bounds: np.ndarray
    sums: np.ndarray
    values: np.ndarray

    @property
    def documents(self) -> int:
        return len(self.offsets) - 1

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def hashes(self, longest: int | None = None) -> np.ndarray:
        """A hash per word, or per its first ``longest`` bytes."""
        end = self.end if longest is None else np.minimum(self.end, self.start + longest)
        found = mix((self.sums[end] - self.sums[self.start]) * _power(INVERSE, len(self.sums))[self.start])
        for k in np.flatnonzero(end - self.start > LONG_BYTES):
            found[k] = xxhash.xxh3_64_intdigest(self.values[self.data[self.start[k]:end[k]]])
        return found


def find_words(data: np.ndarray, offsets: np.ndarray, members: np.ndarray = WORD_BYTES,
               values: np.ndarray = FOLDED, cuts: np.ndarray | None = None) -> Words:
    """Runs of ``members`` bytes; a document's border always ends a run, and so does a byte before a cut."""
    inside = members[data]
    before = np.empty(len(data) + 1, dtype=bool)
    before[0] = False
    before[1:] = inside
    before[offsets[:-1]] = False
    if cuts is not None:
        before[:-1] &= ~cuts
    start = np.flatnonzero(inside & ~before[:-1])
    after = np.zeros(len(data) + 1, dtype=bool)
    after[:-1] = inside
    after[offsets[1:]] = False
    if cuts is not None:
        after[:-1] &= ~cuts
    end = np.flatnonzero(inside & ~after[1:]) + 1
    sums = np.zeros(len(data) + 1, dtype=U64)
    np.cumsum(values[data] * _power(BASE, len(data)), out=sums[1:])
    return Words(data, offsets, start, end, np.searchsorted(start, offsets), sums, values)


def text_slices(texts: pa.Array | pa.ChunkedArray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, bytes, offsets) of row ranges of about ``SLICE_BYTES``; null is empty text."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        last = int(np.searchsorted(offsets, offsets[first] + SLICE_BYTES, "right")) - 1
        last = min(max(last, first + 1), len(texts))
        yield first, data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first]
        first = last


def shingle_hashes(words: Words, width: int) -> tuple[np.ndarray, np.ndarray]:
    """(document, hash) per run of ``width`` words; a shorter text is one shingle, no word is none."""
    hashes, counts = words.hashes(), words.counts
    made = np.where(counts > 0, np.maximum(counts - width + 1, 1), 0)
    owner = np.repeat(np.arange(words.documents), made)
    first = np.arange(len(owner)) - np.repeat(np.cumsum(made) - made, made) + words.bounds[owner]
    out = np.zeros(len(owner), dtype=U64)
    stop = words.bounds[owner + 1]
    for k in range(width):
        at = first + k
        here = at < stop
        out = mix(out + U64(k + 1) + np.where(here, hashes[np.minimum(at, len(hashes) - 1)], U64(0)))
    return owner, out
