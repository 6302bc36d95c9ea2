"""Benchmark decontamination: test n-grams against the word windows of every text.

A window is ten consecutive words of a benchmark item, or a whole shorter item.
The windows' hashes form a broadcast table; each text's own windows look their
hash up there, and a hit is verified word by word.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketloom.llm.sizes import broadcast_if_small
from marketloom.session import ensure_checkpoint_dir

WINDOW_WORDS = 10
#: Window hashes that a plan can carry.
SET_WINDOWS = 50_000
WORD_GAP = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def words_of(text: Column) -> Column:
    """Words in A-Z lower case; null has none."""
    folded = F.translate(F.coalesce(text, F.lit("")), UPPER, LOWER)
    return F.filter(F.split(folded, WORD_GAP), lambda w: w != "")


def benchmark_windows(benchmark: DataFrame, item_col: str = "item_id", text_col: str = "text",
                      width: int = WINDOW_WORDS) -> DataFrame:
    """(hash, n, words, items): each distinct window and the items, as strings, that hold it.

    An item without an id counts as one with an empty id.
    """
    items = benchmark.select(F.coalesce(F.col(item_col).cast("string"), F.lit("")).alias("item"), words_of(F.col(text_col)).alias("words"))
    size = F.least(F.size("words"), F.lit(width))
    items = items.where(F.size("words") > 0).withColumn("n", size)
    starts = F.explode(F.sequence(F.lit(1), F.size("words") - F.col("n") + 1))
    windows = items.withColumn("at", starts).select("item", "n", F.slice("words", F.col("at"), F.col("n")).alias("window"))
    return windows.groupBy(F.xxhash64("window").alias("hash"), "n", "window").agg(
        F.collect_set("item").alias("items"))


def _window_hash(size: int) -> str:
    """SQL for the hash of the words from ``at`` on; it equals the hash of their array, without building one."""
    return f"xxhash64({', '.join(f'words[at + {k}]' for k in range(size))})"


def _with_candidates(texts: DataFrame, windows: DataFrame, most: int = SET_WINDOWS) -> DataFrame:
    """``texts`` with ``starts``: (at, n) of each own window whose hash the benchmark has.

    Up to ``most`` hashes travel with the plan as a hash set, and no row is made
    for a window; more of them are joined with a row per window of the texts.
    """
    sizes = sorted(r.n for r in windows.select("n").distinct().collect())  # as many as a window has words, at most
    if not sizes:
        return texts.withColumn("starts", F.expr("cast(array() as array<struct<at: int, n: int>>)"))
    places = "case when size(words) >= {n} then sequence(0, size(words) - {n}) else cast(array() as array<int>) end"
    if windows.count() <= most:
        sets = {n: ", ".join(f"{r.hash}L" for r in windows.where(F.col("n") == n).select("hash").collect()) for n in sizes}
        # Most windows of other texts hold a word that no item has: three looks spare them the hash of all words.
        known = ", ".join(f"'{r.word}'" for r in windows.select(F.explode("window").alias("word")).distinct().collect())
        looks = {n: " and ".join(f"words[at + {k}] in ({known})" for k in sorted({0, n // 2, n - 1})) for n in sizes}
        own = [f"transform(filter({places.format(n=n)}, at -> {looks[n]} and {_window_hash(n)} in ({sets[n]})), "
               f"at -> struct(at as at, {n} as n))" for n in sizes]
        return texts.withColumn("starts", F.expr(f"concat({', '.join(own)})"))
    own = [f"transform({places.format(n=n)}, at -> struct(at as at, {n} as n, {_window_hash(n)} as hash))"
           for n in sizes]
    rows = texts.distinct().select("id", "digest", F.explode_outer(F.expr(f"concat({', '.join(own)})")).alias("w"))
    met = rows.select("id", "digest", "w.*").join(windows.select("hash", "n").distinct(), ["hash", "n"])
    starts = met.groupBy(F.col("id").alias("own_id"), F.col("digest").alias("own_digest")).agg(
        F.collect_list(F.struct("at", "n")).alias("starts"))
    same = F.col("id").eqNullSafe(F.col("own_id")) & (F.col("digest") == F.col("own_digest"))
    return texts.join(starts, same, "left").drop("own_id", "own_digest")


def find_contamination(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                       width: int = WINDOW_WORDS) -> DataFrame:
    """Per row: id, digest of the text, n_words, hits (word positions from 0) and items that occur.

    Null and empty texts have no words and no hits; repeated rows stay; items
    without a word match nothing.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    windows = benchmark_windows(benchmark, width=width).checkpoint()
    texts = docs.select(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("digest"),
                        words_of(F.col(text_col)).alias("words"))
    # The outer form keeps texts without a candidate; place is null or 0 once for each row.
    found = _with_candidates(texts, windows).select(
        "id", "digest", F.size("words").alias("n_words"), F.posexplode_outer(F.transform("starts", lambda s: F.struct(
            s["at"].alias("at"), F.slice("words", s["at"] + 1, s["n"]).alias("window")))).alias("place", "s"))
    known = windows.select("hash", F.col("window").alias("known"), "items")
    met = found.withColumn("hash", F.xxhash64("s.window")).join(broadcast_if_small(known, 1_000_000), "hash", "left")
    hit = F.col("s.window") == F.col("known")
    span = F.sequence(F.col("s.at"), F.col("s.at") + F.size("s.window") - 1)
    per_row = met.groupBy("id", "digest").agg(
        F.count(F.when(F.coalesce("place", F.lit(0)) == 0, 1)).alias("copies"), F.max("n_words").alias("n_words"),
        F.array_distinct(F.flatten(F.collect_set(F.when(hit, span)))).alias("hits"),
        F.array_distinct(F.flatten(F.collect_set(F.when(hit, F.col("items"))))).alias("items"))
    return per_row.withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int")))).select(
        F.col("id").alias(id_col), "digest", "n_words", "hits", "items")


def keep_uncontaminated(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                        width: int = WINDOW_WORDS) -> DataFrame:
    """The rows of ``docs``, with all their columns, that hold no window of the benchmark."""
    found = find_contamination(docs, benchmark, id_col, text_col, width).where(F.size("hits") > 0)
    bad = found.select(F.col(id_col).alias("bad_id"), F.col("digest").alias("bad_digest")).distinct().checkpoint()
    same = docs[id_col].eqNullSafe(bad["bad_id"]) & (F.xxhash64(docs[text_col]) == bad["bad_digest"])
    return docs.join(broadcast_if_small(bad), same, "left_anti")


def remove_spans(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 width: int = WINDOW_WORDS) -> DataFrame:
    """``docs`` with the hit words cut out of their texts; the signs between other words stay."""
    found = find_contamination(docs, benchmark, id_col, text_col, width).where(F.size("hits") > 0)
    bad = found.select(F.col(id_col).alias("bad_id"), F.col("digest").alias("bad_digest"), "hits").dropDuplicates(
        ["bad_id", "bad_digest"]).checkpoint()
    text = docs[text_col]
    same = docs[id_col].eqNullSafe(bad["bad_id"]) & (F.xxhash64(text) == bad["bad_digest"])
    # Each piece is one word and the signs behind it, the first piece also those before it.
    pieces = F.regexp_extract_all(text, F.lit(
        r"(?s)(^[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]*)?[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
        r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]*"), F.lit(0))
    left = F.array_join(F.filter(pieces, lambda _, at: ~F.array_contains(bad["hits"], at)), "")
    columns = [F.when(bad["hits"].isNull(), text).otherwise(left).alias(c) if c == text_col else docs[c]
               for c in docs.columns]
    return docs.join(bad, same, "left").select(*columns)
