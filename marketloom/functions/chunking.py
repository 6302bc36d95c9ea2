"""Recursive text splitting into overlapping chunks.

Packing is sequential within one text (each chunk depends on where the last
one ended), so this is the one step that runs as Python.  It runs as an
Arrow UDF: whole columns of texts cross to the Python worker per batch and
every text is split independently, so the work spreads over all tasks of the
stage.  Only a few texts of a batch are Python objects at any time.
"""

from __future__ import annotations

from collections import deque

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketloom.functions.columns import map_slices

# Separators tried in order: blank line, newline, space, then single characters.
SEPARATORS = ("\n\n", "\n", " ", "")
CHUNK_SIZE = 1000
CHUNK_OVERLAP = 200


def _pieces(text: str, sep: str) -> list[str]:
    """Split keeping each separator at the start of the piece after it."""
    if sep == "":
        return list(text)
    parts = text.split(sep)
    return [parts[0]] + [sep + p for p in parts[1:]]


def split_text(text: str, size: int = CHUNK_SIZE, overlap: int = CHUNK_OVERLAP,
               separators: tuple[str, ...] = SEPARATORS) -> list[str]:
    """Chunks of at most ``size`` characters at the coarsest boundary present.

    Pieces are packed while the buffer stays within ``size``.  When the next
    piece does not fit, the buffer is emitted (stripped, unless blank) and
    pieces are dropped from its front until it is within ``overlap`` and the
    next piece fits, so the overlap is made of whole pieces.  A piece of
    ``size`` or more flushes the buffer and is split with the remaining
    separators; no overlap crosses it.
    """
    out: list[str] = []
    idx = next((i for i, s in enumerate(separators) if s == "" or s in text), len(separators) - 1)
    sep, rest = separators[idx], separators[idx + 1:]
    buf: deque[str] = deque()
    length = 0

    def flush() -> None:
        chunk = "".join(buf).strip()
        if chunk:
            out.append(chunk)

    for piece in _pieces(text, sep):
        n = len(piece)
        if n >= size and rest:
            flush()
            buf.clear()
            length = 0
            out.extend(split_text(piece, size, overlap, rest))
            continue
        if length + n > size and buf:
            flush()
            while buf and (length > overlap or length + n > size):
                length -= len(buf.popleft())
        buf.append(piece)
        length += n
    flush()
    return out


@F.arrow_udf(T.ArrayType(T.StringType()))
def recursive_chunks(texts: pa.Array) -> pa.Array:
    """Arrow-batched :func:`split_text` over a column of texts; a null text has no chunks."""
    return map_slices(texts, lambda text: split_text(text) if text is not None else [], pa.list_(pa.string()))


def chunk_column(text: Column | str) -> Column:
    return recursive_chunks(F.col(text) if isinstance(text, str) else text)
