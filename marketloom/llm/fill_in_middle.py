"""Fill-in-the-middle documents: prefix, middle and suffix change places inside one buffer.

A text is cut twice.  The buffer first holds ``<P>prefix<M>middle<S>suffix``.
Two neighbouring segments change places by a rotation: reverse each of them, then
both together.  Form ``psm`` rotates middle and suffix, ``spm`` brings the suffix
to the front.  The same rotation the other way restores the text exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"
#: Bytes that a reversal swaps at a time.
STEP = 1 << 16


def reverse(data: np.ndarray) -> None:
    """Reverse ``data`` in place, with a bounded spare buffer."""
    a, b = 0, len(data)
    while b - a > 1:
        step = min(STEP, (b - a) // 2)
        left = data[a:a + step].copy()
        data[a:a + step] = data[b - step:b][::-1]
        data[b - step:b] = left[::-1]
        a, b = a + step, b - step


def exchange(buffer: bytearray, start: int, border: int, end: int) -> None:
    """Let ``buffer[start:border]`` and ``buffer[border:end]`` change places."""
    data = np.frombuffer(buffer, dtype=np.uint8)
    for a, b in ((start, border), (border, end), (start, end)):
        reverse(data[a:b])


def byte_places(text: bytes, *places: int) -> list[int]:
    """Where the code points of the given numbers start in UTF-8 text."""
    if text.isascii():
        return list(places)
    starts = np.flatnonzero(np.frombuffer(text, dtype=np.int8) >= -64)
    return [int(starts[k]) if k < len(starts) else len(text) for k in places]


def rotated(text: bytes, form: str, cut: int, second: int) -> bytearray:
    """``text``, cut at two bytes, in the given form."""
    buffer = bytearray(text)
    buffer[second:second] = SUFFIX
    buffer[cut:cut] = MIDDLE
    buffer[0:0] = PREFIX
    middle, suffix = cut + len(PREFIX), second + len(PREFIX) + len(MIDDLE)
    exchange(buffer, 0 if form == "spm" else middle, suffix, len(buffer))
    return buffer


def restored(output: bytes, form: str) -> bytearray:
    """The text that :func:`rotated` was given."""
    buffer = bytearray(output)
    if form == "plain":
        return buffer
    # The text holds none of the sentinels, so the first one found is the one put there.
    suffix, middle = buffer.find(SUFFIX), buffer.find(MIDDLE)
    if form == "spm":
        border, start = buffer.find(PREFIX), 0
        exchange(buffer, 0, border, len(buffer))
        middle, suffix = middle - border, len(buffer) - border
    else:
        start = suffix
        exchange(buffer, start, middle, len(buffer))
        middle, suffix = start, start + len(buffer) - middle
    del buffer[suffix:suffix + len(SUFFIX)]
    del buffer[middle:middle + len(MIDDLE)]
    del buffer[:len(PREFIX)]
    return buffer


def _rotate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        out = []
        columns = (batch.column(c).to_pylist() for c in ("form", "prefix_chars", "middle_chars"))
        for text, form, prefix, middle in zip(batch.column("text"), *columns, strict=True):
            text = text.as_buffer().to_pybytes()
            out.append(text if form == "plain" else bytes(rotated(text, form, *byte_places(text, prefix, prefix + middle))))
        yield _replaced(batch, "text", "output", out)


def _restore(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        pairs = zip(batch.column("output"), batch.column("form").to_pylist(), strict=True)
        yield _replaced(batch, "output", "restored", [bytes(restored(o.as_buffer().to_pybytes(), f)) for o, f in pairs])


def _replaced(batch: pa.RecordBatch, old: str, new: str, values: list[bytes]) -> pa.RecordBatch:
    texts = pa.array(values, pa.binary()).view(pa.string())
    kept = [c for c in batch.schema.names if c != old]
    return pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), texts], [*kept, new])


def rotate_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", seed: int = 1,
                     plain_percent: int = 10, spm_percent: int = 20) -> DataFrame:
    """Per row: id, n (code points), form, prefix_chars, middle_chars and output.

    ``seed`` and the id alone decide the cuts and the form.  ``plain_percent`` of the texts, empty
    ones (null counts as empty) and those that hold a sentinel stay as they
    are, as form ``plain`` without lengths; ``spm_percent`` of the rest get
    form ``spm``, the others ``psm``.  A null id is drawn like an empty one.
    Repeated rows give equal rows.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    name = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(id_col).cast("string"), F.lit("")))
    rows = docs.select(F.col(id_col).alias("id"), text.alias("text"), F.char_length(text).cast("bigint").alias("n"),
                       F.sha2(name, 256).alias("hash"))
    first, second, plain, spm = (F.conv(F.substring("hash", 8 * k + 1, 8), 16, 10).cast("bigint") for k in range(4))
    cuts = [draw % (F.col("n") + 1) for draw in (first, second)]
    marked = F.lit(False)
    for sentinel in (PREFIX, SUFFIX, MIDDLE):
        marked = marked | F.contains("text", F.lit(sentinel.decode()))
    form = F.when((F.col("n") == 0) | marked | (plain % 100 >= 100 - plain_percent), "plain").when(
        spm % 100 < spm_percent, "spm").otherwise("psm")
    rows = rows.withColumn("form", form)
    cut = F.col("form") != "plain"
    rows = rows.select("id", "n", "form", F.when(cut, F.least(*cuts)).alias("prefix_chars"),
                       F.when(cut, F.greatest(*cuts) - F.least(*cuts)).alias("middle_chars"), "text")
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(_rotate, f"id {kind}, n bigint, form string, prefix_chars bigint, middle_chars bigint, "
                           "output string").withColumnRenamed("id", id_col)


def restore_documents(rotated_docs: DataFrame) -> DataFrame:
    """Replace ``output`` by ``restored``, the text that it was made from; other columns stay."""
    rows = rotated_docs.select(*[c for c in rotated_docs.columns if c not in ("output", "restored")], "output")
    kinds = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema.fields[:-1])
    return rows.mapInArrow(_restore, f"{kinds}, restored string")
