"""Near-duplicate documents by ProbMinHash signatures, banding and exact verification.

A document is the set of its five-word runs (shingles), each weighted by
``1 + ln(count)``.  Every shingle sends a Poisson stream of arrivals, at its
weight's rate, to random registers; a register keeps its first arrival.  Two
documents agree in a register with the probability Jaccard similarity of their
weighted shingles.  A document's stream ends as soon as no register can be won.

Registers are cut into bands.  Documents that agree in a band are candidates,
and the candidates that hang together form a cluster.  Inside a cluster the
shingle sets themselves are compared: every pair that shares the cluster and is
at least ``similarity`` alike (Jaccard of the plain sets) ends in one class.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketloom.llm.graph import components
from marketloom.llm.sizes import broadcast_if_small
from marketloom.llm.wordhash import U64, find_words, mix, shingle_hashes, text_slices
from marketloom.session import ensure_checkpoint_dir

SHINGLE_WORDS = 5
SIMILARITY = 0.8
#: Short bands: texts alike as plain sets also meet where lines repeat unequally and the weights differ.
BANDS, ROWS = 48, 4
#: Shingles of a cluster that one task compares at once; larger clusters are cut into blocks.
BLOCK_SHINGLES = 1_000_000


def content_hashes(words) -> np.ndarray:
    """One hash per document over its words in order; only words count, not case or punctuation."""
    hashes, out = words.hashes(), np.zeros(words.documents, dtype=U64)
    place = np.arange(len(hashes)) - np.repeat(words.bounds[:-1], words.counts)
    sums = np.concatenate([np.zeros(1, U64), np.cumsum(mix(hashes ^ mix(place.astype(U64))))])
    out[:] = sums[words.bounds[1:]] - sums[words.bounds[:-1]]
    return mix(out)


def weighted_shingles(owner: np.ndarray, hashes: np.ndarray):
    """Distinct (document, shingle) pairs with their weights."""
    keys = np.sort((owner.astype(U64) << U64(40)) | (hashes >> U64(24)))
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else keys.astype(int)
    counts = np.diff(np.append(first, len(keys)))
    keys = keys[first]
    return (keys >> U64(40)).astype(np.int64), mix(keys & U64((1 << 40) - 1)), 1 + np.log(counts)


def signatures(owner: np.ndarray, hashes: np.ndarray, weights: np.ndarray, documents: int,
               registers: int) -> np.ndarray:
    """ProbMinHash registers, one row per document; rows without shingles hold the largest value.

    A register's upper half is the arrival time, its lower half names the shingle.
    """
    best = np.full(documents * registers, np.iinfo(np.uint64).max, dtype=U64)
    time, names, turn = np.zeros(len(owner)), hashes & U64(0xFFFFFFFF), 0
    last = np.full(documents, np.inf)
    while len(owner):
        turn += 1
        draw = mix(hashes + U64(turn * 0x9E3779B97F4A7C15 % 2**64))
        time = time - np.log(((draw >> U64(11)).astype(np.float64) + 0.5) * 2.0**-53) / weights
        place = (mix(draw) % U64(registers)).astype(np.int64)
        key = (time.astype(np.float32).view(np.uint32).astype(U64) << U64(32)) | names
        np.minimum.at(best, owner * registers + place, key)
        if turn < 16 or turn % 16 == 0:
            open_ = owner[np.concatenate([[True], owner[1:] != owner[:-1]])]
            worst = best.reshape(documents, registers)[open_].max(axis=1) >> U64(32)
            last[open_] = np.where(worst == 0xFFFFFFFF, np.inf,
                                   worst.astype(np.uint32).view(np.float32).astype(np.float64))
            go = time <= last[owner]
            owner, hashes, weights, time, names = (x[go] for x in (owner, hashes, weights, time, names))
    return best.reshape(documents, registers)


def band_hashes(registers: np.ndarray, bands: int) -> np.ndarray:
    """One hash per document and band, over the shingles that won the band's registers."""
    names = (registers & U64(0xFFFFFFFF)).reshape(len(registers), bands, -1)
    out = np.repeat(np.arange(1, bands + 1, dtype=U64)[None, :], len(registers), axis=0)
    for k in range(names.shape[2]):
        out = mix(out * U64(31) + names[:, :, k] + U64(1))
    return out


def _sketch(bands: int, rows: int, width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, offsets in text_slices(batch.column("text")):
                words = find_words(data, offsets)
                owner, hashes, weights = weighted_shingles(*shingle_hashes(words, width))
                found = band_hashes(signatures(owner, hashes, weights, words.documents, bands * rows), bands)
                none = words.counts == 0
                node = pa.array(content_hashes(words).view(np.int64), mask=none)
                found = pa.FixedSizeListArray.from_arrays(found.reshape(-1).view(np.int64), bands)
                yield pa.RecordBatch.from_arrays(
                    [*(batch.column(c).slice(first, words.documents) for c in ("id", "digest")), node,
                     found.cast(pa.list_(pa.int64()))], ["id", "digest", "node", "bands"])
    return run


def _shingle_sets(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, offsets in text_slices(batch.column("text")):
                words = find_words(data, offsets)
                owner, hashes, _ = weighted_shingles(*shingle_hashes(words, width))
                cuts = np.searchsorted(owner, np.arange(words.documents + 1)).astype(np.int32)
                sets = pa.ListArray.from_arrays(cuts, hashes.view(np.int64))
                yield pa.RecordBatch.from_arrays(
                    [*(batch.column(c).slice(first, words.documents) for c in ("node", "cluster")), sets],
                    ["node", "cluster", "shingles"])
    return run


def similar_links(flat: np.ndarray, sizes: np.ndarray, similarity: float) -> list[tuple[int, int]]:
    """Links that join every pair of sets at least ``similarity`` alike, found by a breadth-first walk.

    A set is compared only with sets not reached yet: a link between two reached
    ones would join nothing new.  ``flat`` holds the sets one after another.
    """
    _, flat = np.unique(flat, return_inverse=True)
    shared = np.bincount(flat)[flat] > 1
    owner = np.repeat(np.arange(len(sizes)), sizes)[shared]
    flat = flat[shared]
    cuts = np.searchsorted(owner, np.arange(len(sizes) + 1))
    mark = np.zeros(int(flat.max(initial=-1)) + 1, dtype=bool)
    left = np.ones(len(sizes), dtype=bool)
    rest_owner, rest_flat, links, gone = owner, flat, [], 0
    for seed in range(len(sizes)):
        if not left[seed]:
            continue
        left[seed], queue = False, [seed]
        while queue:
            at = queue.pop()
            gone += 1
            if gone * 8 > len(sizes) and gone > 16:  # what is reached is not compared again
                keep = left[rest_owner]
                rest_owner, rest_flat, gone = rest_owner[keep], rest_flat[keep], 0
            own = flat[cuts[at]:cuts[at + 1]]
            mark[own] = True
            common = np.bincount(rest_owner[mark[rest_flat]], minlength=len(sizes))
            mark[own] = False
            alike = left & (common >= similarity * (sizes + sizes[at] - common) - 1e-9) & (common > 0)
            found = np.flatnonzero(alike)
            left[found] = False
            queue.extend(found.tolist())
            links.extend((at, int(x)) for x in found)
    return links


def _verify(similarity: float):
    def run(group: pa.Table) -> pa.Table:
        sets = group.column("shingles").combine_chunks()
        nodes = group.column("node").to_numpy()
        links = np.array(similar_links(sets.flatten().to_numpy(), sets.value_lengths().to_numpy(),
                                       similarity), dtype=np.int64).reshape(-1, 2)
        return pa.table({"a": nodes[links[:, 0]], "b": nodes[links[:, 1]]})
    return run


def near_duplicate_classes(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                           similarity: float = SIMILARITY, width: int = SHINGLE_WORDS,
                           bands: int = BANDS, rows: int = ROWS) -> DataFrame:
    """One row per input row: id, class_id (smallest id of its class), digest of the text, root.

    ``root`` names the class even where ids repeat: it is the least hash of its texts' words.  Null texts and
    texts without a word are in no class: root is null and class_id their own
    id.  Texts of fewer than ``width`` words are one shingle.  Repeated rows
    stay, each with its class.  An empty table gives an empty one.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).withColumn(
        "digest", F.xxhash64("text"))
    kind = docs.schema["id"].dataType.simpleString()
    sketched = docs.mapInArrow(_sketch(bands, rows, width), f"id {kind}, digest bigint, node bigint, "
                               "bands array<bigint>").checkpoint()
    buckets = sketched.where("node is not null").select("node", F.posexplode("bands").alias("band", "hash"))
    heads = buckets.groupBy("band", "hash").agg(F.min("node").alias("b"), F.max("node").alias("c"))
    heads = heads.where("b <> c").drop("c").checkpoint()
    clusters = components(buckets.join(broadcast_if_small(heads), ["band", "hash"])
                          .select(F.col("node").alias("a"), "b"))
    texts = sketched.where("node is not null").groupBy("node").agg(
        F.min(F.struct("id", "digest")).alias("least"), F.min("id").alias("class_id"))
    members = texts.join(clusters, "node").select(
        F.col("least.id").alias("first_id"), "least.digest", "node", F.col("root").alias("cluster")).checkpoint()
    own_text = F.col("id").eqNullSafe(F.col("first_id")) & (F.col("d.digest") == F.col("m.digest"))
    sets = docs.alias("d").join(broadcast_if_small(members).alias("m"), own_text).select(
        "node", "cluster", "text").mapInArrow(
        _shingle_sets(width), "node bigint, cluster bigint, shingles array<bigint>")
    sets = sets.dropDuplicates(["node"]).checkpoint()
    blocks = sets.groupBy("cluster").agg(
        F.ceil(F.sum(F.size("shingles")) / BLOCK_SHINGLES).cast("int").alias("blocks"))
    pairs = sets.join(blocks, "cluster").withColumn("own", F.pmod(F.xxhash64("node"), "blocks").cast("int"))
    pairs = pairs.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    pairs = pairs.select("node", "shingles", "cluster", F.least("own", "other").alias("low"),
                         F.greatest("own", "other").alias("high"))
    links = pairs.groupBy("cluster", "low", "high").applyInArrow(_verify(similarity), "a bigint, b bigint")
    found = components(links)
    firsts = texts.select("node", "class_id")
    linked = firsts.join(found, "node").checkpoint()
    least = linked.groupBy("root").agg(F.min("class_id").alias("linked_id"))
    linked = linked.join(least, "root").select("node", "linked_id", "root")
    classes = firsts.join(linked, "node", "left").select(
        "node", F.coalesce("linked_id", "class_id").alias("class_id"), F.coalesce("root", "node").alias("root"))
    return sketched.select("id", "digest", "node").join(classes, "node", "left").select(
        F.col("id").alias(id_col), F.coalesce("class_id", "id").alias("class_id"), "digest", "root")


def keep_first(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """``docs`` with one row of each near-duplicate class: the one whose id is the class's.

    Rows without a word are kept.  All columns stay as they are.
    """
    found = near_duplicate_classes(docs, id_col, text_col, **options).where("root is not null")
    rows = found.groupBy("root", "digest", F.col(id_col).alias("kept_id")).agg(F.count("*").alias("copies")).checkpoint()
    first = rows.groupBy("root").agg(F.min(F.struct(F.isnull("kept_id"), "kept_id", "digest")).alias("row"))
    first = first.select(F.col("row.kept_id").alias("kept_id"), F.col("row.digest").alias("kept_digest"))
    repeated = rows.where("copies > 1").select("kept_id", F.col("digest").alias("kept_digest"))
    gone = rows.select("kept_id", F.col("digest").alias("kept_digest")).exceptAll(first)
    gone = gone.checkpoint()

    def same(rows: DataFrame):
        return docs[id_col].eqNullSafe(rows["kept_id"]) & (F.xxhash64(docs[text_col]) == rows["kept_digest"])

    left = docs.join(broadcast_if_small(gone), same(gone), "left_anti")
    repeated = repeated.checkpoint()
    if repeated.isEmpty():
        return left
    few = broadcast_if_small(repeated)
    again = left.join(few, same(repeated), "left_semi").dropDuplicates([id_col, text_col])
    return left.join(few, same(repeated), "left_anti").unionByName(again)
