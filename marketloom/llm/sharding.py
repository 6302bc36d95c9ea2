"""Sharding by a hierarchical weighted hash tree: region, rack, then shard.

Every shard draws ``-ln(u) / weight`` with u from a hash of the row's key and the
shard's name.  A rack's draw is the least of its shards', a region's the least of
its racks', and a row goes down to the least draw at each level.  The least of such
draws behaves like one draw with their total weight, so each subtree gets its
share, and a new or reweighted shard changes no other draw: rows move only into
it or out of it, whatever subtree it lies in.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: A shard's rows are numbered in so many hash buckets, which keeps each window small.
BUCKETS = 2048


@dataclass(frozen=True)
class Node:
    """A region, rack or shard; ``shard`` is set on the lowest level only."""

    name: str
    weight: float = 1.0
    children: tuple[Node, ...] = field(default=())
    shard: int | None = None


def even_tree(shards: int, racks: int = 2, per_rack: int = 2) -> Node:
    """``shards`` equal shards, filled up region by region: ``racks`` racks of ``per_rack`` shards each."""
    regions: dict[int, dict[int, list[Node]]] = {}
    for shard in range(shards):
        region, rack = shard // (racks * per_rack), shard // per_rack
        regions.setdefault(region, {}).setdefault(rack, []).append(Node(f"shard{shard}", shard=shard))

    def group(name: str, children: list[Node]) -> Node:
        return Node(name, sum(c.weight for c in children), tuple(children))

    return group("root", [group(f"region{r}", [group(f"rack{k}", leaves) for k, leaves in racks_.items()])
                          for r, racks_ in regions.items()])


def _least_draw(key: Column, node: Node, share: float) -> Column:
    """The least draw below ``node`` and its shard; ``share`` is the node's part of all weight."""
    if node.shard is not None:
        high = F.shiftrightunsigned(F.xxhash64(key, F.lit(node.name)), 11)
        draw = -F.log((high + F.lit(0.5)) / F.lit(2.0**53)) / F.lit(share)
        return F.struct(draw.alias("draw"), F.lit(node.shard).alias("shard"))
    total = sum(child.weight for child in node.children)
    draws = [_least_draw(key, child, share * child.weight / total) for child in node.children]
    return F.least(*draws) if len(draws) > 1 else draws[0]


def shard_of(key: Column, tree: Node) -> Column:
    """The shard that a row's key reaches from the top of ``tree``; one hash per shard."""
    return _least_draw(key, tree, 1.0)["shard"]


def with_slots(rows: DataFrame, shard_col: str, order: list[str], slot_col: str = "slot") -> DataFrame:
    """Number the rows of each shard from 0 without gaps, bucket by bucket of a hash of ``order``."""
    rows = rows.withColumn("_bucket", F.pmod(F.xxhash64(*order), F.lit(BUCKETS)).cast("int"))
    sizes = rows.groupBy(shard_col, "_bucket").agg(F.count("*").alias("_n"))
    before = Window.partitionBy(shard_col).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select(shard_col, "_bucket", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    inner = F.row_number().over(Window.partitionBy(shard_col, "_bucket").orderBy(*order)) - 1
    numbered = rows.withColumn("_inner", inner)
    # ``starts`` has a row per shard and bucket, however many rows there are.
    return numbered.join(F.broadcast(starts), [shard_col, "_bucket"]).withColumn(
        slot_col, F.col("_before") + F.col("_inner")).drop("_bucket", "_inner", "_before")


def assign_shards(docs: DataFrame, tree: Node, id_col: str = "doc_id", text_col: str = "text",
                  grown: Node | None = None) -> DataFrame:
    """Per row: id, size (bytes of the text plus 1), text_crc32, shard, slot and, with ``grown``, grown_shard.

    The id alone decides the shard; null is an id like any other.  A null text
    counts as empty.  Repeated rows get slots of their own in one shard.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(F.col(id_col).alias(id_col), (F.octet_length(text) + 1).cast("bigint").alias("size"),
                       F.crc32(text).alias("text_crc32"), shard_of(F.col(id_col), tree).alias("shard"),
                       *([shard_of(F.col(id_col), grown).alias("grown_shard")] if grown else []))
    return with_slots(rows, "shard", [id_col, "text_crc32", "size"])


def with_shards(docs: DataFrame, tree: Node, id_col: str = "doc_id", shard_col: str = "shard") -> DataFrame:
    """``docs`` with a shard column, which replaces one of that name; no shuffle."""
    return docs.withColumn(shard_col, shard_of(docs[id_col], tree))


def write_shards(docs: DataFrame, path: str, tree: Node, id_col: str = "doc_id") -> None:
    """Write one Parquet folder per shard; the files of a shard may come from many tasks."""
    with_shards(docs, tree, id_col).write.partitionBy("shard").parquet(path)
