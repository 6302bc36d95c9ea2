"""Compare chunking methods and vector widths by what their chunks retrieve."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketloom.functions.chunking import chunk_column
from marketloom.functions.vectors import Encoder, hashing_encoder
from marketloom.operators.filings import wrap_chunks
from marketloom.operators.retrieval import top_k
from marketloom.session import ensure_checkpoint_dir

WINDOW_WORDS, STEP_WORDS = 100, 85


def word_windows(text: Column | str, size: int = WINDOW_WORDS, step: int = STEP_WORDS) -> Column:
    """Overlapping windows of ``size`` words, one every ``step`` words, until one reaches the last word."""
    words = F.filter(F.split(text, r"(?U)\s+"), lambda w: w != "")
    more = F.greatest(F.ceil((F.size(words) - size) / F.lit(step)), F.lit(0)).cast("int")
    windows = F.transform(F.sequence(F.lit(0), more), lambda k: F.array_join(F.slice(words, k * step + 1, size), " "))
    return F.when(F.size(words) > 0, windows).otherwise(F.array().cast("array<string>"))


CHUNKINGS: dict[str, Callable[[str], Column]] = {
    "recursive": chunk_column,
    "wrap": lambda text: wrap_chunks(F.regexp_replace(text, r"(?U)\s", " ")),
    "words": word_windows,
}


def compare_chunkings(texts: DataFrame, questions: DataFrame, chunkings: dict[str, Callable[[str], Column]] | None = None,
                      widths: tuple[int, ...] = (384, 768), k: int = 10,
                      encoder: Callable[[int], Encoder] = hashing_encoder) -> DataFrame:
    """Mean precision and recall at ``k`` per chunking method and vector width.

    ``texts`` needs page_id and content, ``questions`` query_id, text and
    relevant_pages.  One encoder gives the vectors of chunks and questions.
    Questions with a relevant page count, also where they find nothing.
    """
    ensure_checkpoint_dir(texts.sparkSession)
    chunkings = chunkings or CHUNKINGS
    split = F.array(*[F.struct(F.lit(name).alias("method"), chunk("content").alias("texts"))
                      for name, chunk in chunkings.items()])
    chunks = texts.select("page_id", F.inline(split)).select(
        "page_id", "method", F.posexplode("texts").alias("chunk_index", "text")).checkpoint()
    judged = questions.select("query_id", "text", F.array_distinct(F.array_compact("relevant_pages")).alias("relevant")).where(
        "size(relevant) > 0").checkpoint()

    def vectors(rows: DataFrame, name: str) -> DataFrame:
        made = F.array(*[F.struct(F.lit(w).alias("width"), encoder(w)(F.col("text")).alias(name)) for w in widths])
        return rows.select("*", F.inline(made)).where(F.col(name).isNotNull()).withColumns({
            "model": F.concat_ws(" ", "method", "width"), "cell": F.lit(0)}).drop("text")

    methods = F.explode(F.array(*map(F.lit, chunkings))).alias("method")
    hits = top_k(vectors(chunks, "embedding"), vectors(judged.select("query_id", "text", methods), "qvec"), k, None)
    pages = hits.groupBy("query_id", "model").agg(F.collect_set("page_id").alias("pages"))
    runs = judged.select("query_id", "relevant", methods).select(
        "*", F.explode(F.array(*map(F.lit, widths))).alias("width")).withColumn("model", F.concat_ws(" ", "method", "width"))
    matches = F.coalesce(F.size(F.array_intersect("relevant", "pages")), F.lit(0))
    scores = runs.join(pages, ["query_id", "model"], "left").groupBy("method", "width").agg(
        F.count("*").alias("queries"), F.avg(matches / k).alias("precision"), F.avg(matches / F.size("relevant")).alias("recall"))
    return scores.join(chunks.groupBy("method").agg(F.count("*").alias("chunks")), "method", "left").select(
        "method", "width", F.coalesce("chunks", F.lit(0)).alias("chunks"), "queries", "precision", "recall")
