"""Prefix trie of conversations, built as a burst trie.

A conversation is its sequence of turn identifiers (16 bytes a turn).  Equal
conversations are counted first; each distinct sequence then lies in a container
under a trie head, at first that of its opening turn.  A container with too many
sequences bursts: its common turns become nodes of the upper trie, and its
sequences move to new containers by their next turn.  What remains is sorted and
swept into nodes, one container at a time, so that a task holds one container and
never a whole group.  The few nodes above the containers are summed from them.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketloom.llm.sizes import broadcast_if_small
from marketloom.session import ensure_checkpoint_dir

TURN_BYTES = 16
#: Distinct sequences that a container holds before it bursts.
CONTAINER = 2000
#: Conversation ids that are listed together before their lists are hashed one after another.
ID_BLOCK = 1000
NO_ENDS = hashlib.sha256(b"").hexdigest()

NODE = ("conv_id bigint, depth bigint, parent_conv_id bigint, n_convs bigint, n_children bigint, n_leaves bigint, "
        "saved_tokens bigint, ends_sha256 string")


def turn_ids(turns: DataFrame) -> DataFrame:
    """Add ``turn_id`` (32 hexadecimal digits of role and text) and ``words`` to every turn."""
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    whole = F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text)
    return turns.withColumns({"turn_id": F.substring(F.sha2(whole, 256), 1, 2 * TURN_BYTES),
                              "words": F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+"))})


def _hash_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Join the id lists of each sequence, which come in order, and hash them as one text."""
    seq, words, total, least, digest = None, None, 0, 0, None

    def row() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array([seq], pa.binary()), pa.array([words], pa.list_(pa.int32())), pa.array([total], pa.int64()),
             pa.array([least], pa.int64()), pa.array([digest.hexdigest()])], ["seq", "words", "n", "least", "ends"])

    for batch in batches:
        for item in batch.to_pylist():
            if digest is None or item["seq"] != seq:
                if digest:
                    yield row()
                seq, words, total, least, digest = item["seq"], item["words"], 0, item["least"], hashlib.sha256()
            else:
                digest.update(b",")
            digest.update(item["ids"].encode())
            total += item["n"]
    if digest:
        yield row()


def sequences(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Distinct turn sequences: ``seq``, ``words`` of each turn, ``n`` conversations, the ``least`` id, ``ends``."""
    rows = turn_ids(turns).groupBy("conv_id").agg(
        F.sort_array(F.collect_list(F.struct("place", "turn_id", "words"))).alias("turns"))
    if conversations is not None:
        rows = conversations.select("conv_id").distinct().join(rows, "conv_id", "left")
    found = F.coalesce(F.col("turns"), F.array())
    rows = rows.select("conv_id", F.unhex(F.array_join(found["turn_id"], "")).alias("seq"), found["words"].alias("words"))
    # A sequence that very many conversations share is listed block by block of their ids.
    block = F.floor(F.col("conv_id") / ID_BLOCK).alias("block")
    ids = F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",")
    lists = rows.groupBy("seq", block).agg(F.first("words").alias("words"), F.count("*").alias("n"),
                                           F.min("conv_id").alias("least"), ids.alias("ids"))
    return lists.repartition("seq").sortWithinPartitions("seq", "block").select(
        "seq", "words", "n", "least", "ids").mapInArrow(
        _hash_ids, "seq binary, words array<int>, n bigint, least bigint, ends string")


def common_turns(a: bytes, b: bytes) -> int:
    """How many turns two sequences share from their start."""
    most = min(len(a), len(b)) // TURN_BYTES * TURN_BYTES
    if a[:most] == b[:most]:
        return most // TURN_BYTES
    differ = np.frombuffer(a, np.uint8, most) != np.frombuffer(b, np.uint8, most)
    return int(differ.argmax()) // TURN_BYTES


def _common(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        head, low, high = (c.to_pylist() for c in batch.columns)
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array([common_turns(a, b) for a, b in zip(low, high, strict=True)], pa.int32())],
            ["head", "shared"])


def _start(seq: str, turns: Column | int) -> Column:
    """The first ``turns`` turns of a sequence."""
    turns = turns if isinstance(turns, Column) else F.lit(turns)
    return F.substring(F.col(seq), F.lit(1), turns * TURN_BYTES)


def contained(rows: DataFrame, container: int = CONTAINER) -> DataFrame:
    """Add each sequence's container ``head``, and whether it ``ends`` above all containers.

    A burst skips the turns that all its sequences share: their least and
    greatest sequence share the same.  There are thus as many rounds as
    oversized containers lie below each other, however long the shared turns are.
    """
    rows = rows.withColumns({"head": _start("seq", 1), "above": F.octet_length("seq") == 0}).checkpoint()
    while True:
        large = rows.where("not above").groupBy("head").agg(
            F.count("*").alias("size"), F.min("seq").alias("low"), F.max("seq").alias("high"))
        large = large.where(F.col("size") > container).select("head", "low", "high")
        large = large.mapInArrow(_common, "head binary, shared int").checkpoint()
        if large.isEmpty():
            return rows
        turns = F.octet_length("seq") / TURN_BYTES
        moved = F.col("shared").isNotNull() & ~F.col("above")
        rows = rows.join(broadcast_if_small(large), "head", "left").withColumns({
            "head": F.when(moved, _start("seq", F.col("shared") + 1)).otherwise(F.col("head")),
            "above": F.col("above") | F.coalesce(moved & (turns == F.col("shared")), F.lit(False)),
        }).drop("shared").checkpoint()


class Container:
    """The nodes of one container, from its head down; sequences come in order."""

    def __init__(self, top: int):
        self.top, self.path, self.before = top, [], b""
        self.conv, self.depth, self.parent, self.n, self.words, self.ends = [], [], [], [], [], []

    def add(self, seq: bytes, words: list[int], n: int, least: int, ends: str) -> None:
        if self.path:
            del self.path[common_turns(self.before, seq) - self.top + 1:]
        self.before = seq
        for node in self.path:
            self.n[node] += n
            self.conv[node] = min(self.conv[node], least)
        for depth in range(self.top + len(self.path), len(seq) // TURN_BYTES + 1):
            self.parent.append(self.path[-1] if self.path else -1)
            self.path.append(len(self.conv))
            self.conv.append(least)
            self.depth.append(depth)
            self.n.append(n)
            self.words.append(words[depth - 1])
            self.ends.append(NO_ENDS)
        self.ends[self.path[-1]] = ends

    def nodes(self) -> list[list]:
        """Columns of the finished nodes in the order of ``NODE``; the head comes first, without a parent."""
        count = len(self.conv)
        children, leaves = [0] * count, [0] * count
        saved = [(n - 1) * w for n, w in zip(self.n, self.words, strict=True)]
        for node in range(count - 1, -1, -1):
            leaves[node] = leaves[node] or 1
            if node:
                up = self.parent[node]
                children[up] += 1
                leaves[up] += leaves[node]
                saved[up] += saved[node]
        parents = [None if p < 0 else self.conv[p] for p in self.parent]
        return [self.conv, self.depth, parents, self.n, children, leaves, saved, self.ends]


def _sweep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kinds = [pa.int64()] * 7 + [pa.string(), pa.binary(), pa.list_(pa.int32())]
    names = [*(part.split()[0] for part in NODE.split(", ")), "path", "path_words"]
    out: list[list] = [[] for _ in kinds]
    head, container, words = None, None, None

    def close() -> None:
        columns = container.nodes()
        rest = [None] * (len(columns[0]) - 1)
        for column, values in zip(out, [*columns, [head, *rest], [words[:container.top], *rest]], strict=True):
            column.extend(values)

    def batch_of() -> pa.RecordBatch:
        made = pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(out, kinds, strict=True)], names)
        for column in out:
            column.clear()
        return made

    for batch in batches:
        for row in batch.to_pylist():
            if row["head"] != head:
                if container:
                    close()
                    if len(out[0]) > 10_000:
                        yield batch_of()
                head, words = row["head"], row["words"]
                container = Container(len(head) // TURN_BYTES)
            container.add(row["seq"], row["words"], row["n"], row["least"], row["ends"])
    if container:
        close()
        yield batch_of()


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, container: int = CONTAINER) -> DataFrame:
    """One row per node of the trie of all conversations, with the columns of ``NODE``.

    ``turns`` holds conv_id, place, role and text.  Turns are ordered by
    ``place`` (null first); turns of one place stay in an order that their
    contents decide.  Null roles and texts are empty.  ``conversations`` may
    name conversations without turns, which belong to the root alone.

    A node is a distinct sequence of first turns.  ``conv_id`` is the smallest of
    the ``n_convs`` conversations that start with it, ``n_leaves`` counts the
    childless nodes in its subtree (itself included), and ``saved_tokens`` the
    words that the subtree's nodes save by being stored once.  ``ends_sha256``
    hashes the ids of the conversations that end there.  No conversation, no node.
    """
    ensure_checkpoint_dir(turns.sparkSession)
    rows = contained(sequences(turns, conversations), container)
    swept = rows.where("not above").repartition("head").sortWithinPartitions("head", "seq").select(
        "head", "seq", "words", "n", "least", "ends").mapInArrow(
        _sweep, f"{NODE}, path binary, path_words array<int>").checkpoint()

    # Nodes above the containers: every start of a head, and what ends there.
    heads = swept.where("path is not null")
    parts = heads.select("conv_id", "depth", "n_convs", "n_leaves", "saved_tokens", "path", "path_words",
                         (F.col("depth") - 1).alias("last"))
    ended = rows.where("above").select(
        F.col("least").alias("conv_id"), (F.octet_length("seq") / TURN_BYTES).cast("bigint").alias("depth"),
        F.col("n").alias("n_convs"), F.lit(0).cast("bigint").alias("n_leaves"), F.lit(0).cast("bigint").alias("saved_tokens"),
        F.col("seq").alias("path"), F.col("words").alias("path_words"))
    parts = parts.unionByName(ended.withColumn("last", F.col("depth")))
    at = F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("last"))).alias("at")
    ends = rows.where("above").select(F.col("seq").alias("path"), F.col("ends").alias("own_ends"))
    upper = parts.select("*", at).groupBy(_start("path", F.col("at").cast("int")).alias("path"), F.col("at").alias("depth")).agg(
        F.min("conv_id").alias("conv_id"), F.sum("n_convs").alias("n_convs"), F.sum("n_leaves").alias("n_leaves"),
        F.sum("saved_tokens").alias("saved_below"),
        F.max(F.coalesce(F.try_element_at("path_words", F.nullif(F.col("at"), F.lit(0)).cast("int")), F.lit(0))).alias("words"))
    upper = upper.withColumn("own_saved", (F.col("n_convs") - 1) * F.col("words")).checkpoint()
    up = _start("path", (F.col("depth") - 1).cast("int"))
    starts = F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("depth"))).alias("at")
    saved = upper.select("path", "own_saved", starts).groupBy(
        _start("path", F.col("at").cast("int")).alias("path")).agg(F.sum("own_saved").alias("saved_here"))
    children = upper.where("depth > 0").select(up.alias("path")).unionByName(heads.select(up.alias("path"))).groupBy(
        "path").agg(F.count("*").alias("n_children"))
    parents = broadcast_if_small(upper.select(F.col("path").alias("up"), F.col("conv_id").alias("parent_conv_id")).checkpoint())
    above = upper.join(saved, "path").join(children, "path", "left").join(ends, "path", "left")
    above = above.withColumn("up", F.when(F.col("depth") > 0, up)).join(parents, "up", "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", F.coalesce("n_children", F.lit(0)).alias("n_children"),
        F.greatest("n_leaves", F.lit(1)).alias("n_leaves"), (F.col("saved_below") + F.col("saved_here")).alias("saved_tokens"),
        F.coalesce("own_ends", F.lit(NO_ENDS)).alias("ends_sha256"))
    tops = heads.drop("parent_conv_id").withColumn("up", up).join(parents, "up")
    return swept.where("path is null").select(*above.columns).unionByName(
        tops.select(*above.columns)).unionByName(above)
