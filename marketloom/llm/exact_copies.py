"""Exact copies by content-defined chunks: texts are equal if their lists of chunk identifiers are.

A text, with each run of white space as one space, is cut where a hash of its
last bytes says so.  Each chunk gets a 128-bit identifier, and a text becomes
its ordered list of identifiers, one or two hundredths of its length.  Lists are
compared, grouped and joined; the documents themselves stay where they are.

Identifiers are verified: the bytes behind every identifier of a repeated list
are compared over the whole table.  Should two different chunks share one, the
job starts again with another seed, so no result ever rests on an unchecked hash.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_left
from collections.abc import Callable, Iterator
from itertools import count

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketloom.llm.sizes import broadcast_if_small
from marketloom.llm.skew import join_groups
from marketloom.llm.wordhash import text_slices
from marketloom.session import ensure_checkpoint_dir

#: Bytes that decide about a cut; chunks have about 1,300 bytes, within these limits.
WINDOW, LEAST, MOST = 16, 256, 8192
CUT_BITS = np.uint32((1 << 10) - 1 << 22)
ID_BYTES = 16
#: A task remembers chunks of so many bytes that it has already sent.
REMEMBERED = 64_000_000

SPACE = np.isin(np.arange(256), [32, *range(9, 14)])
GEAR = np.random.default_rng(11).integers(0, 1 << 32, 256, dtype=np.uint32)

Digest = Callable[[bytes, int], bytes]


def one_space(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The texts with each run of white space replaced by one space."""
    space = SPACE[data]
    keep = np.ones(len(data), dtype=bool)
    keep[1:] = ~(space[1:] & space[:-1])
    starts = offsets[:-1][offsets[:-1] < len(data)]
    keep[starts] = True  # a run ends with its text
    places = np.concatenate([[0], np.cumsum(keep)])
    out = np.where(space, np.uint8(32), data)[keep]
    return out, places[offsets]


def cut_places(data: np.ndarray, offsets: np.ndarray) -> Iterator[list[int]]:
    """Chunk borders of every text, its two ends included; they depend on the text alone."""
    rolled = GEAR[data]
    step = 1
    while step < WINDOW:
        rolled[step:] += rolled[:-step] << np.uint32(step)
        step *= 2
    found = (np.flatnonzero((rolled & CUT_BITS) == 0) + 1).tolist()
    for start, end in zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True):
        cuts = [start]
        # The limits keep cuts out of a text's first bytes, where the hash still sees the text before.
        while end - cuts[-1] > LEAST:
            at = bisect_left(found, cuts[-1] + LEAST)
            cuts.append(min(found[at] if at < len(found) else end, cuts[-1] + MOST, end))
        if cuts[-1] < end:
            cuts.append(end)
        yield cuts


def _chunks(batch: pa.RecordBatch) -> Iterator[tuple[int, memoryview, list[list[int]]]]:
    for first, data, offsets in text_slices(batch.column("text")):
        data, offsets = one_space(data, offsets)
        yield first, memoryview(data), list(cut_places(data, offsets))


def _recipes(digest: Digest, seed: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, texts in _chunks(batch):
                lists = [b"".join([digest(data[a:b], seed) for a, b in zip(cuts, cuts[1:])]) for cuts in texts]
                sums = [hashlib.sha256(data[cuts[0]:cuts[-1]]).digest() for cuts in texts]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id").slice(first, len(texts)), pa.array(sums, pa.binary()),
                     pa.array(lists, pa.binary())], ["id", "sha256", "recipe"])
    return run


def _identified(digest: Digest, seed: int):
    """Each chunk with its identifier; a task sends equal chunks once, as far as it remembers them."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sent: dict[bytes, bytes] = {}
        held = 0
        for batch in batches:
            for _, data, texts in _chunks(batch):
                new = []
                for cuts in texts:
                    for a, b in zip(cuts, cuts[1:]):
                        name = digest(data[a:b], seed)
                        if sent.get(name) != data[a:b]:
                            sent[name] = bytes(data[a:b])
                            held += b - a
                            new.append((name, sent[name]))
                if held > REMEMBERED:
                    sent, held = {}, 0
                yield pa.RecordBatch.from_arrays(
                    [pa.array([n for n, _ in new], pa.binary()), pa.array([c for _, c in new], pa.binary())],
                    ["chunk_id", "chunk"])
    return run


def _ids_of(recipe: str) -> Column:
    """The identifiers of a list, one row each."""
    places = F.sequence(F.lit(0), (F.octet_length(recipe) / ID_BYTES - 1).cast("int"))
    return F.explode(F.transform(places, lambda k: F.substring(recipe, k * ID_BYTES + 1, F.lit(ID_BYTES))))


def find_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                digest: Digest = xxhash.xxh3_128_digest) -> DataFrame:
    """One row per input row: id, keep_id, group_size, kept and text_sha256.

    Rows with equal texts, but for the length and kind of white space, form a
    group; ``keep_id`` is its smallest id, and exactly one row of it has
    ``kept``: that with this id, or one of them where ids repeat.  A null text
    counts as empty; a null id counts as greater than any other.
    ``text_sha256`` is the digest of the text with single spaces.  An empty
    table gives an empty one.  ``digest(bytes, seed)`` gives the identifier of
    16 bytes.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = docs.schema["id"].dataType.simpleString()
    for seed in count():
        recipes = docs.mapInArrow(_recipes(digest, seed), f"id {kind}, sha256 binary, recipe binary").withColumn(
            "row", F.monotonically_increasing_id()).checkpoint()
        first = F.min(F.struct(F.isnull("id").alias("no_id"), "id", "row")).alias("first")
        repeated = recipes.groupBy("recipe").agg(first, F.count("*").alias("group_size")).where(
            "group_size > 1").checkpoint()
        wanted = repeated.where("octet_length(recipe) > 0").select(_ids_of("recipe").alias("chunk_id")).distinct().checkpoint()
        chunks = docs.mapInArrow(_identified(digest, seed), "chunk_id binary, chunk binary").join(
            broadcast_if_small(wanted), "chunk_id", "left_semi")
        if chunks.distinct().groupBy("chunk_id").count().where("count > 1").isEmpty():
            break
    found = join_groups(recipes, repeated, "recipe", "group_size")
    alone = F.isnull("group_size")
    return found.select(
        F.col("id").alias(id_col), F.when(alone, F.col("id")).otherwise(F.col("first.id")).alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("bigint").alias("group_size"),
        (alone | (F.col("first.row") == F.col("row"))).alias("kept"), F.lower(F.hex("sha256")).alias("text_sha256"))


def drop_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` without the rows whose text an earlier id already has; ids must be unique and not null."""
    gone = find_copies(docs, id_col, text_col).where("not kept").select(id_col).checkpoint()
    return docs.join(broadcast_if_small(gone), id_col, "left_anti")
