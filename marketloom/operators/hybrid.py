"""Page search by shared words and by vectors together.

Each question ranks all pages twice, by a word score (BM25) and by the best
cosine of a page's chunks, and the two ranks are fused.  Pairs of questions and
pages are never written out: blocks of both meet in a task, which returns only
the best of each kind.  The first ``CONSTANT + 2 k`` pages of the two lists hold
every page that can reach the best ``k``; a second meeting counts how many pages
stand before each of these, which gives their exact ranks.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketloom.functions.vectors import usable
from marketloom.session import ensure_checkpoint_dir

BLOCK_PAGES, BLOCK_QUESTIONS = 2_000, 500
CONSTANT = 60
KINDS = ("word", "vector")


def words_of(text: Column | str) -> Column:
    """Runs of letters and digits in lower case."""
    return F.transform(F.regexp_extract_all(text, F.lit(r"[\p{L}\p{Nd}]+"), F.lit(0)), F.lower)


def word_weights(texts: DataFrame, asked: DataFrame) -> DataFrame:
    """``(page_id, weights)``: what each word in ``asked`` (column word) adds to the page's score."""
    pages = texts.select("page_id", words_of("content").alias("words")).withColumn("length", F.size("words"))
    count, mean = pages.agg(F.count("*"), F.avg("length")).first()
    found = (pages.select("page_id", "length", F.explode("words").alias("word")).join(asked, "word", "left_semi")
             .groupBy("page_id", "length", "word").agg(F.count("*").alias("f"))).checkpoint()
    rarity = found.groupBy("word").agg(F.count("*").alias("n")).select(
        "word", F.log(1 + (F.lit(count) - F.col("n") + 0.5) / (F.col("n") + 0.5)).alias("rarity"))
    weight = F.col("rarity") * 2.2 * F.col("f") / (F.col("f") + 0.3 + 0.9 * F.col("length") / F.lit(mean))
    return found.join(rarity, "word").groupBy("page_id").agg(
        F.collect_list(F.struct("word", weight.alias("weight"))).alias("weights"))


def _word_scores(questions: pd.DataFrame, pages: pd.DataFrame) -> np.ndarray:
    """Sum of the weights of shared words per question and page; NaN where none is shared."""
    ids = {w: k for k, w in enumerate(sorted({w for words in questions["words"] for w in words}))}
    table = np.zeros((len(ids), len(pages)))
    for at, weights in enumerate(pages["weights"]):
        for pair in weights if weights is not None else ():
            if pair["word"] in ids:
                table[ids[pair["word"]], at] = pair["weight"]
    rows = [table[[ids[w] for w in words]].sum(axis=0) for words in questions["words"]]
    scores = np.stack(rows)
    return np.where(scores > 0, np.round(scores, 6), np.nan)


def _vector_scores(questions: pd.DataFrame, pages: pd.DataFrame) -> np.ndarray:
    """Highest cosine of a page's vectors per question and page; NaN where there is none."""
    scores = np.full((len(questions), len(pages)), np.nan)
    asked = np.flatnonzero(questions["qvec"].notna())
    owner = [at for at, vectors in enumerate(pages["vectors"]) if vectors is not None for _ in vectors]
    if len(asked) and owner:
        left = np.stack([np.asarray(v, dtype=np.float64) for v in questions["qvec"].iloc[asked]])
        right = np.stack([np.asarray(v, dtype=np.float64) for vs in pages["vectors"] if vs is not None for v in vs])
        with np.errstate(invalid="ignore", divide="ignore"):
            left, right = (m / np.linalg.norm(m, axis=1, keepdims=True) for m in (left, right))
        first = np.flatnonzero(np.diff(owner, prepend=-1))
        best = np.fmax.reduceat(left @ right.T, first, axis=1)
        scores[np.ix_(asked, np.asarray(owner)[first])] = np.round(best, 6)
    return scores


def _best_of_block(most: int) -> Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame]:
    """The pages of a block that are among its ``most`` best of either kind, per question."""
    def run(questions: pd.DataFrame, pages: pd.DataFrame) -> pd.DataFrame:
        found = [pd.DataFrame({"query_id": [], "page_id": [], "word": [], "vector": []})]
        if len(questions) and len(pages):
            ids = pages["page_id"].to_numpy()
            both = _word_scores(questions, pages), _vector_scores(questions, pages)
            for row, query in enumerate(questions["query_id"]):
                at = np.unique(np.concatenate([  # NaN is sorted last
                    np.lexsort((ids, -s[row]))[:min(most, np.count_nonzero(~np.isnan(s[row])))] for s in both]))
                found.append(pd.DataFrame({"query_id": query, "page_id": ids[at], "word": both[0][row, at],
                                           "vector": both[1][row, at]}))
        return pd.concat(found[1:] or found)

    return run


def _count_before(questions: pd.DataFrame, pages: pd.DataFrame) -> pd.DataFrame:
    """How many pages of a block stand before each candidate of a question, by words and by vectors."""
    found = [pd.DataFrame({"query_id": [], "page_id": [], "word": [], "vector": []})]
    if len(questions) and len(pages):
        ids = pages["page_id"].to_numpy()
        both = _word_scores(questions, pages), _vector_scores(questions, pages)
        for row, (query, candidates) in enumerate(zip(questions["query_id"], questions["candidates"], strict=True)):
            own = np.array([c["page_id"] for c in candidates])
            counts = {}
            for kind, scores in zip(KINDS, both, strict=True):
                mine = np.array([c[kind] for c in candidates], dtype=np.float64)[:, None]
                counts[kind] = ((scores[row] > mine) | ((scores[row] == mine) & (ids < own[:, None]))).sum(axis=1)
            found.append(pd.DataFrame({"query_id": query, "page_id": own, **counts}))
    return pd.concat(found[1:] or found)


def _meet(questions: DataFrame, pages: DataFrame, run: Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame],
          kind: str) -> DataFrame:
    """``run`` on each pair of a block of questions and a block of pages."""
    teams, parts = (max(1, -(-rows.count() // most)) for rows, most in ((questions, BLOCK_QUESTIONS), (pages, BLOCK_PAGES)))

    def dealt(rows: DataFrame, key: str, own: str, blocks: int, other: str, others: int):
        return rows.withColumns({own: F.pmod(F.xxhash64(key), F.lit(blocks)), other: F.explode(
            F.sequence(F.lit(0), F.lit(others - 1)))}).groupBy(F.col("_team").cast("long"), F.col("_part").cast("long"))

    return dealt(questions, "query_id", "_team", teams, "_part", parts).cogroup(
        dealt(pages, "page_id", "_part", parts, "_team", teams)).applyInPandas(
            run, f"query_id long, page_id long, word {kind}, vector {kind}")


def search_pages(questions: DataFrame, texts: DataFrame, vectors: DataFrame, k: int = 10, width: int = 32) -> DataFrame:
    """The ``k`` best pages per question with both ranks.

    ``questions``: query_id, text and qvec; ``texts``: page_id and content, one
    row per page; ``vectors``: page_id and embedding, usable ones of ``width``.
    A page counts in a list only if it has that score: a shared word, or a
    vector where the question has one too.  A question without either has no row.
    """
    ensure_checkpoint_dir(texts.sparkSession)
    asked = questions.select(
        "query_id", F.array_distinct(F.coalesce(words_of("text"), F.array().cast("array<string>"))).alias("words"),
        F.when(usable("qvec", F.lit(width)) & F.exists("qvec", lambda x: x != 0), F.col("qvec")).alias("qvec")).checkpoint()
    weights = word_weights(texts, asked.select(F.explode("words").alias("word")).distinct())
    chunks = vectors.where(F.exists("embedding", lambda x: x != 0)).groupBy("page_id").agg(
        F.collect_list("embedding").alias("vectors"))
    pages = texts.select("page_id").join(weights, "page_id", "left").join(chunks, "page_id", "left").checkpoint()

    most = CONSTANT + 2 * k
    found = _meet(asked, pages, _best_of_block(most), "double").select(
        "query_id", "page_id", *[F.nanvl(kind, F.lit(None).cast("double")).alias(kind) for kind in KINDS])
    place = {f"{kind}_place": F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc_nulls_last(kind), "page_id"))
             for kind in KINDS}
    reach = [F.col(kind).isNotNull() & (F.col(f"{kind}_place") <= most) for kind in KINDS]
    candidates = found.withColumns(place).where(reach[0] | reach[1]).select("query_id", "page_id", *KINDS).checkpoint()

    lists = candidates.groupBy("query_id").agg(F.collect_list(F.struct("page_id", *KINDS)).alias("candidates"))
    before = _meet(asked.join(lists, "query_id"), pages, _count_before, "long").groupBy("query_id", "page_id").agg(
        *[F.sum(kind).alias(f"{kind}_before") for kind in KINDS])
    ranked = candidates.join(before, ["query_id", "page_id"]).select("query_id", "page_id", *[
        F.when(F.col(kind).isNotNull(), F.col(f"{kind}_before") + 1).alias(f"{kind}_rank") for kind in KINDS])
    parts = [F.coalesce(1 / (CONSTANT + F.col(f"{kind}_rank")), F.lit(0.0)) for kind in KINDS]
    ranked = ranked.withColumn("score", F.round(parts[0] + parts[1], 12))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "page_id"))
    return ranked.withColumn("rank", rank).where(F.col("rank") <= k).select(
        "query_id", "rank", "page_id", "word_rank", "vector_rank", "score")
