"""Range coder for token ids, driven by a mix of order-0 to order-2 predictions.

Ids are cut into blocks of ``BLOCK``.  Each block starts with an empty model and
carries a checksum, so that one damaged block costs no other.  In a block, the
last id that followed the previous two ids (order 2) and the one that followed
the previous id (order 1) are predicted; each prediction gets the share of the
probability that its kind has earned lately at its present confidence.  The
rest belongs to the order-0 model: recently counted size classes of ids, with
equal shares inside a class (low ids are frequent ones in usual vocabularies).

All blocks of a call are coded in step with each other, one id of each at a time.
"""

from __future__ import annotations

import zlib

import numpy as np

BLOCK = 2048
MODEL_BITS = 10
#: Blocks coded in step, which bounds the memory of their models.
LANES = 4096
UNITS = 64
REFRESH = 64
TOP = np.uint64(1 << 32)
SHORT = np.uint64(16)
SHARE_BITS = 15  # the two predictions share at most this much of 2**16
GAIN = np.int32((1 << SHARE_BITS) - 128)


class _Model:
    """What all blocks of a call know so far; one row or stretch of each table per block."""

    def __init__(self, blocks: int, classes: int):
        lanes = np.arange(blocks)
        self.blocks, self.classes, self.turn = blocks, classes, 0
        self.at = lanes << MODEL_BITS
        self.pairs = np.zeros(blocks << MODEL_BITS, dtype=np.int32)
        self.singles = np.zeros(blocks << MODEL_BITS, dtype=np.int32)
        self.trust = np.full(blocks * 8, 1 << 12, dtype=np.int32)
        self.trust_at = lanes * 8
        self.one = self.two = np.zeros(blocks, dtype=np.int32)
        self.counts, self.count_at = np.ones((blocks, classes)), lanes * classes
        self.came = np.zeros((REFRESH, blocks), dtype=np.int64)  # the classes since the last refresh
        self._refresh()

    def _refresh(self) -> None:
        """Deal the order-0 units out by the counts; each class keeps one unit at least."""
        spare = UNITS - self.classes
        sums = np.cumsum(self.counts, axis=1)
        edge = np.floor(sums / sums[:, -1:] * spare + 1e-9).astype(np.int64) + np.arange(1, self.classes + 1)
        edge[:, -1] = UNITS
        self.edges = np.concatenate([np.zeros((self.blocks, 1), np.int64), edge], axis=1)
        self.edge_at = np.arange(self.blocks) * (self.classes + 1)
        marks = np.zeros((self.blocks, UNITS + 1), dtype=np.int32)
        np.put_along_axis(marks, edge, 1, axis=1)
        self.class_of = np.cumsum(marks[:, :UNITS], axis=1, dtype=np.int32).reshape(-1)
        self.edges = self.edges.astype(np.int32).reshape(-1)

    def predict(self):
        """(order-2 id, its share, order-1 id, its share); ids are stored plus one, 0 is none.

        Products may overflow: only their lower bits choose the place in a table.
        """
        self.i2 = self.at + (((self.two * 40503 + self.one * 30011) >> 3) & ((1 << MODEL_BITS) - 1))
        self.i1 = self.at + ((self.one * 2654435 >> 5) & ((1 << MODEL_BITS) - 1))
        self.e2, self.e1 = self.pairs[self.i2], self.singles[self.i1]
        c2, c1 = self.e2 >> 2, self.e1 >> 2
        self.sure2, self.sure1 = self.e2 & 3, self.e1 & 3
        self.t2, self.t1 = self.trust_at + self.sure2, self.trust_at + 4 + self.sure1
        self.old2, self.old1 = self.trust[self.t2], self.trust[self.t1]
        # Products with a condition are faster here than a choice by it.
        return c2, self.old2 * (c2 > 0), c1, self.old1 * ((c1 > 0) & (c1 != c2))

    def learn(self, c2, c1, ids, kind) -> None:
        """``ids`` came, in size class ``kind``."""
        known = ids + 1
        for table, at, sure, guess, trust, old in ((self.pairs, self.i2, self.sure2, c2, self.t2, self.old2),
                                                   (self.singles, self.i1, self.sure1, c1, self.t1, self.old1)):
            hit = guess == known
            self.trust[trust] = old + (hit * GAIN + 64 - old >> 4)
            table[at] = (known << 2) + hit * np.minimum(sure + 1, 3)
        np.add(self.count_at, kind, out=self.came[self.turn % REFRESH])
        self.two, self.one = self.one, known
        self.turn += 1
        if self.turn % REFRESH == 0:
            self.counts += np.bincount(self.came.reshape(-1), minlength=self.counts.size).reshape(self.counts.shape)
            self._refresh()


def _size_classes(limit: int) -> np.ndarray:
    """The size class of each id: the length of ``id + 1`` in bits, less one."""
    return np.floor(np.log2(np.arange(1, limit + 2)) + 1e-12).astype(np.int32)


def _classes(limit: int) -> int:
    return int(limit).bit_length() + 1


def _plan(count: int) -> tuple[int, np.ndarray]:
    blocks = -(-count // BLOCK)
    sizes = np.full(blocks, BLOCK, dtype=np.int64)
    if blocks:
        sizes[-1] = count - BLOCK * (blocks - 1)
    return blocks, sizes


def encode(ids: np.ndarray, limit: int) -> list[bytes]:
    """One coded block per ``BLOCK`` ids, which are below ``limit``; 32-bit checksum of the ids first."""
    step = BLOCK * LANES
    return [b for a in range(0, len(ids), step) for b in _encode(ids[a:a + step], limit)]


def decode(coded: list[bytes], count: int, limit: int) -> np.ndarray:
    """The ``count`` ids of all blocks; a block that differs from its checksum is an error."""
    parts = [_decode(coded[k:k + LANES], min(count - k * BLOCK, LANES * BLOCK), limit)
             for k in range(0, len(coded), LANES)]
    return np.concatenate(parts) if parts else np.zeros(0, dtype=np.int64)


def _encode(ids: np.ndarray, limit: int) -> list[bytes]:
    blocks, sizes = _plan(len(ids))
    table = np.zeros(blocks * BLOCK, dtype=np.int32)
    table[:len(ids)] = ids
    table = np.ascontiguousarray(table.reshape(blocks, BLOCK).T)
    classes = _size_classes(limit)[table]
    model = _Model(blocks, _classes(limit))
    low, width = np.zeros(blocks, np.uint64), np.full(blocks, 1 << 48, np.uint64)
    # Two digits an id and three at the end; those that are not kept give way to the next.
    digits, kept = np.zeros((2 * BLOCK + 3, blocks), np.int32), np.zeros((2 * BLOCK + 3, blocks), bool)
    row, one = 0, np.int32(1)

    def shift() -> None:
        nonlocal low, width, row
        small = width < TOP
        digits[row], kept[row] = low >> np.uint64(32), small
        row += 1
        small = small.astype(np.uint64)
        low = (low & (small - np.uint64(1) | np.uint64(0xFFFFFFFF))) << small * SHORT
        width = width << small * SHORT

    for turn in range(int(sizes.max())):
        current, kind = table[turn], classes[turn]
        c2, f2, c1, f1 = model.predict()
        hit2, hit1 = (c2 == current + 1) & (f2 > 0), (c1 == current + 1) & (f1 > 0)
        miss = ~(hit2 | hit1)
        unit = (65536 - f2 - f1) >> 6
        edge = model.edge_at + kind
        below = model.edges[edge]
        start = f2 * ~hit2 + (f1 + unit * below) * miss
        share = f2 * hit2 + f1 * hit1 + unit * (model.edges[edge + 1] - below) * miss
        width = width >> SHORT
        low = low + width * start.astype(np.uint64)
        width = width * share.astype(np.uint64)
        shift()
        width = width >> (kind * miss).astype(np.uint64)
        low = low + width * ((current + 1 - (one << kind)) * miss).astype(np.uint64)
        shift()
        if turn + 1 == sizes[-1]:  # the last block may end early: what follows is left out below
            last_row, tail = row, low[-1]
        model.learn(c2, c1, current, kind)
    low[-1] = tail
    kept[last_row:, -1] = False
    for k in (32, 16, 0):
        digits[row], kept[row] = (low >> np.uint64(k)) & np.uint64(0x1FFFF if k == 32 else 0xFFFF), True
        row += 1
    ends = np.cumsum(np.count_nonzero(kept, axis=0))
    first = np.concatenate([[0], ends[:-1]])
    digits = np.concatenate([  # a few blocks at a time fit the processor's cache
        digits[:, k:k + 16].T.reshape(-1).take(np.flatnonzero(kept[:, k:k + 16].T)) for k in range(0, blocks, 16)])
    at = np.flatnonzero(digits >> 16)
    while len(at):
        digits[at] &= 0xFFFF
        digits[at - 1] += 1
        at = at[digits[at - 1] >> 16 > 0] - 1
    raw = digits.astype("<u2")
    return [zlib.crc32(ids[k * BLOCK:(k + 1) * BLOCK].astype("<u4").tobytes()).to_bytes(4, "little")
            + raw[a:b].tobytes() for k, (a, b) in enumerate(zip(first, ends, strict=True))]


def _decode(coded: list[bytes], count: int, limit: int) -> np.ndarray:
    blocks, sizes = _plan(count)
    lengths = np.array([len(b) // 2 - 2 for b in coded])
    first = np.cumsum(lengths + 2) - lengths - 2
    digits = np.frombuffer(b"".join(b[4:] + b"\0\0\0\0" for b in coded), dtype="<u2")
    digits = np.concatenate([digits, np.zeros(2 * BLOCK + 8, digits.dtype)])
    model = _Model(blocks, _classes(limit))
    code = (digits[first].astype(np.uint64) << np.uint64(32)) | (digits[first + 1].astype(np.uint64) << SHORT) | digits[first + 2]
    place, width = first + 3, np.full(blocks, 1 << 48, np.uint64)
    out, one = np.zeros((BLOCK, blocks), dtype=np.int32), np.int32(1)
    class_of_id, units = _size_classes(limit), np.arange(blocks) * UNITS

    def shift() -> None:
        nonlocal code, width, place
        small = (width < TOP).astype(np.uint64)
        code = (code << small * SHORT) | digits[place] * small
        width = width << small * SHORT
        place = place + small.view(np.int64)

    with np.errstate(all="ignore"):  # the last block runs on behind its end, over zeros
        for turn in range(int(sizes.max())):
            c2, f2, c1, f1 = model.predict()
            width = width >> SHORT
            value = np.minimum(code / width, 65535).astype(np.int32)
            hit2, both = value < f2, f2 + f1
            hit1 = ~hit2 & (value < both)
            miss = value >= both
            unit = (65536 - both) >> 6
            slot = np.minimum((value - both) * miss / unit, UNITS - 1).astype(np.int64)
            kind = model.class_of[units + slot]
            edge = model.edge_at + kind
            below = model.edges[edge]
            start = f2 * ~hit2 + (f1 + unit * below) * miss
            share = f2 * hit2 + f1 * hit1 + unit * (model.edges[edge + 1] - below) * miss
            code = code - width * start.astype(np.uint64)
            width = width * share.astype(np.uint64)
            shift()
            width = width >> (kind * miss).astype(np.uint64)
            rest = (code / width).astype(np.int32) * miss
            code = code - width * rest.astype(np.uint64)
            shift()
            ids = (c2 * hit2 + c1 * hit1 + (rest + (one << kind)) * miss - 1) & 0x7FFFFFFF
            kind = class_of_id[np.minimum(ids, limit)]
            out[turn] = ids
            model.learn(c2, c1, ids, kind)
    out = out.T.reshape(-1)[:count]
    for k, block in enumerate(coded):
        if zlib.crc32(out[k * BLOCK:(k + 1) * BLOCK].astype("<u4").tobytes()) != int.from_bytes(block[:4], "little"):
            raise ValueError(f"block {k} does not match its checksum")
    return out
