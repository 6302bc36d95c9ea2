"""Mix sources to target weights by a low-discrepancy schedule of equal-token blocks.

Each source's documents, in an order that a hash shuffles, form a stream of words
that is cut into blocks of ``BLOCK_WORDS``.  Slot i of the schedule maps the point
``frac(i * golden ratio)`` through the sources' cumulative target shares, so that
every stretch of the schedule holds each source near its share.  A source's n-th
slot takes its n-th block; past the end of its stream it begins again.  A source
too small for a slot of the schedule gets one behind it, as long as its target.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketloom.session import ensure_checkpoint_dir

BLOCK_WORDS = 256
MOST_REPEATS = 3
WEIGHTS = (1, 2, 3)
#: (sqrt(5) - 1) / 2 as a fraction of 2**32: the points are exact integers.
GOLDEN = 2654435769
#: A source's documents are put in order in 2**BUCKET_BITS parts.
BUCKET_BITS = 10
SLOTS_PER_RUN = 1 << 14
WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("bigint")


def targets(sizes: dict[str | None, int], weights: tuple[float, ...] = WEIGHTS,
            most: float = MOST_REPEATS) -> dict[str | None, float]:
    """Words each source should give; together as many as there are.

    Sources in code point order, null last, take the weights in turn.  No source
    gives more than ``most`` times its size; the others share the rest by weight.
    """
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    out, left, open_ = {}, float(sum(sizes.values())), set(names)
    while open_:
        total = sum(weight[s] for s in open_)
        full = [s for s in names if s in open_ and left * weight[s] / total > most * sizes[s]]
        if not full:
            return out | {s: left * weight[s] / total for s in open_}
        for s in full:
            out[s] = float(most * sizes[s])
            open_.discard(s)
        left -= sum(out[s] for s in full)
    return out


def schedule(shares: DataFrame, slots: int) -> DataFrame:
    """(slot, source, turn): the source of each slot and how many slots it had before.

    ``shares`` has (source, low, high): each source's stretch of the 2**32 points.
    Turns are counted in runs of ``SLOTS_PER_RUN`` slots and then carried over.
    """
    cell = 1 << 20  # a point meets only the sources that reach into its cell
    known = shares.where("high > low").withColumn("cell", F.explode(F.sequence(
        F.floor(F.col("low") / cell), F.floor((F.col("high") - 1) / cell))))
    point = F.pmod(F.col("id") * F.lit(GOLDEN), F.lit(1 << 32))
    drawn = shares.sparkSession.range(slots).select(
        F.col("id").alias("slot"), point.alias("point"), F.floor(F.col("id") / SLOTS_PER_RUN).alias("run"))
    drawn = drawn.withColumn("cell", F.floor(F.col("point") / cell)).join(F.broadcast(known), "cell").where(
        "point >= low and point < high").select("slot", "run", "source")
    counts = drawn.groupBy("source", "run").agg(F.count("*").alias("n"))
    before = Window.partitionBy("source").orderBy("run").rowsBetween(Window.unboundedPreceding, -1)
    counts = counts.select("source", "run", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    inner = F.row_number().over(Window.partitionBy("source", "run").orderBy("slot")) - 1
    return drawn.withColumn("inner", inner).join(counts, ["source", "run"]).select(
        "slot", "source", (F.col("before") + F.col("inner")).alias("turn"))


def mix_blocks(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
               weights: tuple[float, ...] = WEIGHTS, most: int = MOST_REPEATS, seed: int = 7,
               block: int = BLOCK_WORDS) -> DataFrame:
    """The mix: (slot, first, words) for each piece of a document that the schedule takes.

    ``first`` is the piece's first word in its document, from 0.  Each row also
    has id, digest, size, source_size and target, and ``place``, which tells
    repeated rows apart.  A document that gives nothing has one row without a
    slot.  Null sources form one source.  The list of sources is held in memory.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    named = F.coalesce(F.concat(F.lit("="), F.col(source_col).cast("string")), F.lit(""))
    rows = docs.select(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("digest"), named.alias("source"),
                       word_count(F.col(text_col)).alias("size"))
    rows = rows.withColumn("order", F.xxhash64("id", "digest", F.lit(seed))).withColumn(
        "bucket", F.shiftrightunsigned("order", 64 - BUCKET_BITS)).checkpoint()
    buckets = rows.groupBy("source", "bucket").agg(F.sum("size").alias("n")).checkpoint()
    sizes = {r.source: r.n for r in buckets.groupBy("source").agg(F.sum("n").alias("n")).collect()}
    goal = {k or "": v for k, v in targets({k or None: n for k, n in sizes.items()}, weights, most).items()}
    total, low, shares = sum(sizes.values()), 0.0, []
    for source in goal:
        high = low + (goal[source] / total if total else 0)
        shares.append((source, sizes[source], goal[source], round(low * 2**32), round(high * 2**32)))
        low = high
    shares = docs.sparkSession.createDataFrame(
        shares, "source string, source_size bigint, target double, low bigint, high bigint")
    slots = math.ceil(total / block)
    planned = schedule(shares, slots).withColumn("room", F.lit(block)).checkpoint()
    small = shares.where("source_size > 0").join(planned.select("source").distinct(), "source", "left_anti")
    planned = planned.unionByName(small.select(
        (F.row_number().over(Window.orderBy("source")) + F.lit(slots - 1)).cast("bigint").alias("slot"), "source",
        F.lit(0).cast("bigint").alias("turn"), F.greatest(F.round("target"), F.lit(1)).cast("int").alias("room")))
    before = Window.partitionBy("source").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = buckets.select("source", "bucket", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    here = Window.partitionBy("source", "bucket").orderBy("order", "id", "digest")
    inner = F.coalesce(F.sum("size").over(here.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    placed = rows.select("*", inner.alias("inner"), F.row_number().over(here).alias("place")).join(
        starts, ["source", "bucket"]).join(F.broadcast(shares.drop("low", "high")), "source")
    # A source's stream begins again after its last word, ``most`` times at most.
    passes = placed.withColumn("pass", F.explode(F.sequence(F.lit(0), F.lit(most - 1)))).withColumn(
        "start", F.col("pass") * F.col("source_size") + F.col("before") + F.col("inner"))
    last = F.greatest(F.col("start"), F.col("start") + F.col("size") - 1)
    pieces = passes.withColumn("turn", F.explode(F.sequence(
        F.floor(F.col("start") / block), F.floor(last / block))))
    first = F.greatest(F.col("turn") * block - F.col("start"), F.lit(0))
    room = F.coalesce("room", F.lit(block))
    words = F.greatest(F.least(F.col("turn") * block + room - F.col("start"), F.col("size")) - first, F.lit(0))
    taken = pieces.join(planned, ["source", "turn"], "left").where("slot is not null or pass = 0")
    return taken.select("slot", "id", "digest", "bucket", "place", "source", "size", "source_size", "target",
                        first.alias("first"), F.when(F.col("slot").isNotNull(), words).otherwise(0).alias("words"))


def mix_sources(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
                **options) -> DataFrame:
    """Per row: id, digest, size, source_size, target, taken (words the mix takes) and passes.

    ``passes`` counts how often the document's first word is taken: the number
    of whole copies for a mix that doesn't cut documents.  Documents without a
    word give nothing and have no pass.
    """
    rows = mix_blocks(docs, id_col, text_col, source_col, **options).groupBy(
        "source", "bucket", "place", "id", "digest", "size", "source_size", "target")
    return rows.agg(
        F.sum("words").cast("bigint").alias("taken"),
        F.count(F.when((F.col("first") == 0) & (F.col("words") > 0), 1)).cast("int").alias("passes"),
    ).drop("source", "bucket", "place").withColumnRenamed("id", id_col)


def mixed_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
                    **options) -> DataFrame:
    """``docs``, whole, each as often as the mix starts it; all columns stay as they are.

    Of documents without a word, which no weight concerns, one copy stays.
    """
    found = mix_sources(docs, id_col, text_col, source_col, **options)
    passes = found.groupBy(F.col(id_col).alias("mix_id"), F.col("digest").alias("mix_digest")).agg(
        F.max(F.when(F.col("size") == 0, 1).otherwise(F.col("passes"))).alias("mix_passes"))
    same = docs[id_col].eqNullSafe(passes["mix_id"]) & (F.xxhash64(docs[text_col]) == passes["mix_digest"])
    kept = docs.join(passes.where("mix_passes > 0"), same)
    row = F.struct(*(docs[c] for c in docs.columns))
    return kept.select(F.explode(F.array_repeat(row, passes["mix_passes"])).alias("row")).select("row.*")
