"""News pages to articles, chunks and vectors.

Pages are fetched HTML, filed under a symbol.  The main story text and the
metadata come from built-in regex expressions (``functions.html``); chunking
is the one Arrow UDF; vectors come from a pluggable encoder.  Shuffles: the
latest fetch per source (an aggregate on ``source`` that combines on the map
side), the id registry (join on
``source``), and grouping vectors per page (on ``page_id``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketloom.functions import html as H
from marketloom.functions.chunking import chunk_column
from marketloom.functions.columns import greatest_per_key, utc_wall_time, with_columns_once
from marketloom.functions.vectors import Encoder, hashing_encoder, usable
from marketloom.schemas import MODEL_WIDTHS
from marketloom.sources.tables import read_if_exists

ID_BUCKETS = 1024


def page_symbol(col: Column | str = "symbol") -> Column:
    """The page's symbol trimmed and upper-cased; null stays null."""
    c = F.col(col) if isinstance(col, str) else col
    return F.nullif(F.upper(F.trim(c)), F.lit(""))


def main_text(pages: DataFrame) -> DataFrame:
    """``(page_id, content)`` for pages with non-empty main text."""
    return (H.with_main_text(pages.select("page_id", "html")).select("page_id", "content")
            .filter(F.col("content") != ""))


def published_time(html: Column | str) -> Column:
    """Publication time as UTC wall time: the ISO instant, else the date at 00:00."""
    instant = F.try_to_timestamp(H.meta_value(html, "property", "article:published_time"))
    date = H.meta_value(html, "name", "date")
    day = F.when(date.rlike(r"^\d{4}-\d{2}-\d{2}$"), F.try_to_date(date, "yyyy-MM-dd"))
    return F.coalesce(utc_wall_time(instant), day.cast("timestamp_ntz"))


def metadata_columns(html: Column | str = "html") -> list[Column]:
    """Title, author, publication time and address of pages without scripts and comments."""
    return [H.title_text(html).alias("title"),
            H.meta_value(html, "name", "author").alias("author"),
            published_time(html).alias("published"),
            H.link_href(html, "canonical").alias("url")]


def metadata(pages: DataFrame) -> DataFrame:
    """Title, author, publication time and canonical URL of every page."""
    visible = with_columns_once(pages.select("page_id", "html"), {"_page": H.drop_invisible("html")})
    return visible.select("page_id", *metadata_columns("_page"))


def with_names(pages: DataFrame, tickers: DataFrame, how: str = "inner") -> DataFrame:
    """Pages joined to the security master on the normalised symbol.

    ``inner`` keeps known pages and adds the trimmed company ``name``;
    ``left_anti`` reports pages whose symbol is null or unknown.
    """
    p = pages.withColumn("symbol", page_symbol())
    t = tickers.select("symbol", F.regexp_replace("name", r"^\s+|\s+$", "").alias("name"))
    return p.join(t, "symbol", how)


def known_symbol_pages(pages: DataFrame, tickers: DataFrame) -> DataFrame:
    return with_names(pages, tickers).select("page_id", "symbol", "name")


def page_texts(pages: DataFrame, tickers: DataFrame) -> DataFrame:
    """Every page with its normalised symbol, whether it is known, metadata and text.

    The HTML is parsed once here; article building and the report of
    dropped pages both read this table, so callers checkpoint it.
    """
    t = tickers.select("symbol", F.lit(True).alias("known")).distinct()
    joined = pages.withColumn("symbol", page_symbol()).join(t, "symbol", "left")
    visible = with_columns_once(joined, {"_visible": H.drop_invisible("html")})
    described = visible.select("source", "page_id", "symbol", "fetched_at",
                               F.coalesce("known", F.lit(False)).alias("known"), *metadata_columns("_visible"), "html")
    return H.with_main_text(described).drop("html")


def article_rows(pages: DataFrame, tickers: DataFrame, texts: DataFrame | None = None) -> DataFrame:
    """One article per source: known symbol, non-empty text, latest fetch.

    Columns: ``source, page_id, symbol, fetched_at, title, author, url,
    published, content``.  ``texts`` may pass an already computed
    :func:`page_texts` table.
    """
    texts = texts if texts is not None else page_texts(pages, tickers)
    latest = greatest_per_key(texts.filter("known and content <> ''"), ["source"],
                              ["fetched_at", "page_id"])
    return latest.drop("known")


def dropped_pages(pages: DataFrame, tickers: DataFrame, texts: DataFrame | None = None) -> DataFrame:
    """Pages left out of the article table, with the reason."""
    texts = texts if texts is not None else page_texts(pages, tickers)
    reason = (F.when(F.col("symbol").isNull(), "null_symbol")
              .when(~F.col("known"), "unknown_symbol")
              .when(F.col("content") == "", "empty_text"))
    return (texts.select("page_id", "source", "symbol", reason.alias("reason"))
            .filter(F.col("reason").isNotNull()))


def assign_ids(spark: SparkSession, rows: DataFrame, key: str, registry: str,
               id_col: str = "article_id") -> DataFrame:
    """Attach a stable BIGINT id per ``key``, recorded in a registry table.

    Keys already in the registry keep their id; new keys get ids above the
    stored maximum, so an id is never reused.  New ids are dense and
    deterministic: keys are hashed into ``ID_BUCKETS`` buckets, ranked by
    key within a bucket, and offset by the sizes of the earlier buckets.
    Only the bucket sizes (at most ``ID_BUCKETS`` rows) are broadcast.
    """
    keys = rows.select(key).distinct()
    known = read_if_exists(spark, registry)
    if known is None:
        base, fresh = 0, keys
    else:
        base = known.agg(F.max(id_col)).first()[0] or 0
        fresh = keys.join(known.select(key), key, "left_anti")
    bucket = F.pmod(F.xxhash64(key), F.lit(ID_BUCKETS))
    ranked = (fresh.withColumn("_b", bucket)
              .withColumn("_r", F.row_number().over(Window.partitionBy("_b").orderBy(key))))
    sizes = ranked.groupBy("_b").agg(F.max("_r").alias("_n"))
    offsets = sizes.withColumn(
        "_off", F.coalesce(F.sum("_n").over(
            Window.orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    new_ids = (ranked.join(F.broadcast(offsets.select("_b", "_off")), "_b")
               .select(key, (F.lit(base) + F.col("_off") + F.col("_r")).cast("bigint").alias(id_col)))
    new_ids.write.mode("append").parquet(registry)
    return rows.join(spark.read.parquet(registry), key)


def article_chunks(articles: DataFrame, text_col: str = "content",
                   keys: tuple[str, ...] = ("page_id",)) -> DataFrame:
    """One row per recursive chunk of each article, ``chunk_index`` from 0.

    The chunks go straight into the generator: of a column, the optimizer would
    test the size first and so split every text twice.
    """
    return (articles.select(*keys, F.posexplode(chunk_column(text_col)).alias("chunk_index", "chunk_text"))
            .withColumn("chunk_index", F.col("chunk_index").cast("int")))


def embed(chunks: DataFrame, encoder: Encoder | None = None, model: str = "hash-md5-32",
          text_col: str = "chunk_text") -> DataFrame:
    """Add ``model`` and ``embedding`` (null where encoding fails) to each chunk."""
    enc = encoder or hashing_encoder(32)
    return chunks.withColumns({"model": F.lit(model), "embedding": enc(F.col(text_col))})


def embedded_chunks(articles: DataFrame, encoder: Encoder | None = None, model: str = "hash-md5-32") -> DataFrame:
    """The chunks of each article that have a vector, nested in chunk order; articles without one are left out.

    Chunks without a vector are left out as they are collected: a filter would be
    pushed below the encoder's column and so run the encoder twice.
    """
    chunk = F.when(F.size("embedding") > 0, F.struct("chunk_index", "chunk_text", "embedding"))
    return (embed(article_chunks(articles, keys=("article_id",)), encoder, model).groupBy("article_id")
            .agg(F.array_sort(F.collect_list(chunk)).alias("chunks")).filter(F.size("chunks") > 0))


def _model_width() -> Column:
    widths = F.create_map(*[F.lit(x) for kv in MODEL_WIDTHS.items() for x in kv])
    return widths[F.col("model")]


def usable_vectors(vectors: DataFrame) -> DataFrame:
    """Usable chunk vectors, once per ``(page_id, chunk_index, model)``.

    Usable means present, finite and of the model's width.  Identical repeats
    count once; a chunk whose repeats disagree is dropped.  One aggregate on
    the key checks agreement (least and greatest hash of the copies) and
    keeps one copy; it combines before its shuffle, so a chunk repeated in a
    great many rows stays one row per task.
    """
    keys = ["page_id", "chunk_index", "model"]
    h = F.xxhash64(F.coalesce(F.col("embedding").cast("string"), F.lit("<null>")))
    per_chunk = vectors.groupBy(*keys).agg(
        (F.min(h) == F.max(h)).alias("_agree"), F.any_value("embedding").alias("embedding"))
    return (per_chunk.filter(F.col("_agree") & usable("embedding", _model_width()))
            .select(*keys, "embedding"))


def chunk_counts(vectors: DataFrame) -> DataFrame:
    """Per page and model: distinct chunks, usable chunks and the largest index."""
    per_chunk = vectors.groupBy("page_id", "model", "chunk_index").agg(
        (F.min(F.xxhash64(F.coalesce(F.col("embedding").cast("string"), F.lit("<null>"))))
         == F.max(F.xxhash64(F.coalesce(F.col("embedding").cast("string"), F.lit("<null>")))))
        .alias("agree"),
        F.min(usable("embedding", _model_width()).cast("int")).alias("ok"))
    return per_chunk.groupBy("page_id", "model").agg(
        F.count(F.lit(1)).alias("chunks"),
        F.count_if(F.col("agree") & (F.col("ok") == 1)).alias("usable"),
        F.max("chunk_index").alias("max_index"))


def nest_vectors(pages: DataFrame, vectors: DataFrame, model: str = "enc-a-32") -> DataFrame:
    """Each page with its usable vectors of ``model`` nested in chunk order.

    Pages with no usable vector are dropped; a missing chunk never shifts the
    others because each vector keeps its own ``chunk_index``.
    """
    good = usable_vectors(vectors.filter(F.col("model") == model))
    nested = good.groupBy("page_id").agg(F.array_sort(F.collect_list(
        F.struct("chunk_index", "embedding"))).alias("chunks"))
    return (pages.select("page_id", "source", page_symbol().alias("symbol"), "fetched_at")
            .join(nested, "page_id"))


def vectors_with_keys(pages: DataFrame, vectors: DataFrame) -> DataFrame:
    """Every usable chunk vector of a known page with the page's symbol and publication date only."""
    visible = with_columns_once(pages.select("page_id", "symbol", "html"), {"_page": H.drop_invisible("html")})
    keys = visible.select("page_id", page_symbol().alias("symbol"), published_time("_page").alias("date"))
    return usable_vectors(vectors).join(keys, "page_id").select(
        "page_id", "chunk_index", "model", "symbol", "date", "embedding")


def flat_chunks(nested: DataFrame) -> DataFrame:
    """The flat view of a nested article table: one row per chunk."""
    return nested.select(*[c for c in nested.columns if c != "chunks"], F.inline("chunks"))


# A candidate symbol in story text: capital letters standing alone, with no
# letter, digit or underscore on either side.
MENTION_PATTERN = r"(?<![\p{L}\p{N}_])[A-Z]+(?![\p{L}\p{N}_])"


def symbol_mentions(pages: DataFrame, tickers: DataFrame) -> DataFrame:
    """Listed symbols a page's title or story names, other than the one it is filed under.

    ``pages`` needs ``page_id, source, symbol, title, content`` (as
    :func:`page_texts` gives them); a page filed under no symbol reports every
    symbol it names, which proposes a symbol for it.  Returns ``page_id,
    source, symbol, mentioned, mentioned_name, mentions``.

    Candidate words are counted per page and word before the join, a partial
    aggregate that shrinks a frequent word to one row per page; the security
    master is a fixed-size dimension that the planner broadcasts from its
    statistics.
    """
    text = F.concat_ws("\n", "title", "content")
    words = pages.select("page_id", "source", "symbol", F.explode(
        F.regexp_extract_all(text, F.lit(MENTION_PATTERN), 0)).alias("mentioned"))
    counted = (words.filter(~F.col("mentioned").eqNullSafe(F.col("symbol")))
               .groupBy("page_id", "source", "symbol", "mentioned")
               .agg(F.count(F.lit(1)).alias("mentions")))
    names = tickers.select(F.col("symbol").alias("mentioned"),
                           F.regexp_replace("name", r"^\s+|\s+$", "").alias("mentioned_name"))
    return (counted.join(names, "mentioned")
            .select("page_id", "source", "symbol", "mentioned", "mentioned_name", "mentions"))
