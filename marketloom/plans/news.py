"""News jobs over the project tables: each takes ``(spark, folder)``.

``folder`` holds ``news_pages.parquet`` (fetched HTML), ``tickers.parquet``
and ``chunk_vectors.parquet`` (vectors two encoders returned for chunks).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketloom.functions.columns import utc_date
from marketloom.functions.html import ENTITY_CODES
from marketloom.functions.vectors import Encoder, hashing_encoder
from marketloom.operators import news as N
from marketloom.session import ensure_checkpoint_dir, job_dir, shared_dir
from marketloom.sources.tables import read_table

ARTICLE_COLUMNS = ("article_id", "source", "page_id", "symbol", "title", "author", "url",
                   "content")
DEFAULT_MODEL = "hash-md5-32"


def build_articles(spark: SparkSession, pages: DataFrame, tickers: DataFrame, out: str,
                   registry: str) -> DataFrame:
    """The article table, stored by symbol, with ids from ``registry``.

    Writes ``out/dropped`` (pages left out and why) and ``out/articles``
    partitioned by symbol and ordered by fetch time within each symbol.  The
    write is range-partitioned on ``(symbol, fetched_at)``, so a symbol with
    a large share of the news is split over several writers.
    """
    ensure_checkpoint_dir(spark)
    texts = N.page_texts(pages, tickers).checkpoint()
    N.dropped_pages(pages, tickers, texts).write.mode("overwrite").parquet(
        os.path.join(out, "dropped"))
    rows = N.article_rows(pages, tickers, texts).checkpoint()
    with_ids = N.assign_ids(spark, rows, "source", registry)
    (with_ids.repartitionByRange("symbol", "fetched_at").sortWithinPartitions("symbol", "fetched_at")
     .write.mode("overwrite").partitionBy("symbol").parquet(os.path.join(out, "articles")))
    return spark.read.schema(with_ids.schema).parquet(os.path.join(out, "articles"))


def ingest(spark: SparkSession, pages: DataFrame, tickers: DataFrame, out: str, registry: str,
           encoder: Encoder | None = None, model: str = DEFAULT_MODEL) -> DataFrame:
    """Pages to stored articles with their chunks and vectors nested inside.

    One nested row per article makes an article and its chunk vectors one
    write, all or nothing.  Chunks whose encoding failed are left out, and an
    article with no embedded chunk is not stored.  Returns the stored table.
    """
    articles = build_articles(spark, pages, tickers, os.path.join(out, "build"), registry)
    stored = articles.join(N.embedded_chunks(articles, encoder, model), "article_id").withColumn("model", F.lit(model))
    (stored.repartitionByRange("symbol", "fetched_at").sortWithinPartitions("symbol", "fetched_at")
     .write.mode("overwrite").partitionBy("symbol").parquet(os.path.join(out, "stored")))
    return spark.read.parquet(os.path.join(out, "stored"))


def html_main_text(spark: SparkSession, folder: str) -> DataFrame:
    return N.main_text(read_table(spark, folder, "news_pages"))


def html_metadata(spark: SparkSession, folder: str) -> DataFrame:
    return N.metadata(read_table(spark, folder, "news_pages"))


def _stored_articles(spark: SparkSession, folder: str, job: str, registry: str | None) -> DataFrame:
    registry = registry or os.path.join(shared_dir(spark), "marketloom", "article_ids")
    return build_articles(spark, read_table(spark, folder, "news_pages"),
                          read_table(spark, folder, "tickers"), job_dir(spark, job), registry)


def news_articles(spark: SparkSession, folder: str, registry: str | None = None) -> DataFrame:
    """The article table with stable ids, read back from its stored layout.

    All runs share one id registry, in the shared folder unless ``registry``
    names another, so an article keeps its id and no id is used again.  Runs
    that share a registry must follow one another.
    """
    return _stored_articles(spark, folder, "news_articles", registry).select(*ARTICLE_COLUMNS)


def articles_known_symbols(spark: SparkSession, folder: str) -> DataFrame:
    """Pages with a known symbol and the company name; the rest are reported."""
    pages, tickers = read_table(spark, folder, "news_pages"), read_table(spark, folder, "tickers")
    (N.with_names(pages, tickers, "left_anti").select("page_id", "source", "symbol")
     .write.mode("overwrite").parquet(os.path.join(job_dir(spark, "articles_known_symbols"),
                                                   "unknown_symbol_pages")))
    return N.known_symbol_pages(pages, tickers)


def articles_by_symbol(spark: SparkSession, folder: str, registry: str | None = None) -> DataFrame:
    """Articles and distinct authors per symbol and UTC month of fetching.

    The articles are stored by symbol and fetch time first, and counted from there.
    """
    arts = _stored_articles(spark, folder, "articles_by_symbol", registry)
    return (arts.withColumn("month", F.trunc(utc_date("fetched_at"), "month"))
            .groupBy("symbol", "month")
            .agg(F.count(F.lit(1)).alias("articles"),
                 F.count_distinct("author").alias("authors")))


def news_symbol_mentions(spark: SparkSession, folder: str) -> DataFrame:
    """Pages whose title or story names a listed symbol they are not filed under.

    A page filed under no symbol gets a proposed symbol; a filed page that
    names another company may belong under that symbol too, or explain a
    price move there.
    """
    tickers = read_table(spark, folder, "tickers")
    texts = N.page_texts(read_table(spark, folder, "news_pages"), tickers)
    return N.symbol_mentions(texts, tickers)


def chunk_recursive(spark: SparkSession, folder: str) -> DataFrame:
    pages = read_table(spark, folder, "news_pages")
    return N.article_chunks(N.main_text(pages))


def embed_chunks(spark: SparkSession, folder: str) -> DataFrame:
    """Chunks of every page's main text with a hashing-encoder vector."""
    pages = read_table(spark, folder, "news_pages")
    return N.embed(N.article_chunks(N.main_text(pages)), hashing_encoder(32), DEFAULT_MODEL)


def usable_chunk_vectors(spark: SparkSession, folder: str) -> DataFrame:
    return N.usable_vectors(read_table(spark, folder, "chunk_vectors"))


def chunks_per_article(spark: SparkSession, folder: str) -> DataFrame:
    return N.chunk_counts(read_table(spark, folder, "chunk_vectors"))


def articles_with_chunk_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Pages with their usable ``enc-a-32`` vectors, stored nested and read back."""
    nested = N.nest_vectors(read_table(spark, folder, "news_pages"),
                            read_table(spark, folder, "chunk_vectors"), "enc-a-32")
    out = job_dir(spark, "articles_with_chunk_vectors")
    nested.write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def article_metadata_subset(spark: SparkSession, folder: str) -> DataFrame:
    """Usable chunk vectors with the article's id, symbol and date, stored by symbol and read back.

    The write is range-partitioned on symbol and page, so a symbol with a large
    share of the vectors is split over several writers.
    """
    rows = N.vectors_with_keys(read_table(spark, folder, "news_pages"), read_table(spark, folder, "chunk_vectors"))
    out, order = job_dir(spark, "article_metadata_subset"), ("symbol", "page_id", "model", "chunk_index")
    rows.repartitionByRange(*order).sortWithinPartitions(*order).write.partitionBy("symbol").parquet(out)
    return spark.read.schema(rows.schema).parquet(out).select(*rows.columns)


def news_ingest(spark: SparkSession, folder: str) -> DataFrame:
    base = job_dir(spark, "news_ingest")
    return ingest(spark, read_table(spark, folder, "news_pages"),
                  read_table(spark, folder, "tickers"), base, os.path.join(base, "id_registry"))


# Reference SQL (DuckDB dialect).
_WS = r"[\s\x{0B}\x{85}\x{A0}\x{2000}-\x{200A}\x{2028}\x{2029}\x{3000}]"


# Entity names that the reference SQL decodes; "amp" comes last there.
SQL_ENTITIES = (
    "lt gt quot apos nbsp ndash mdash lsquo rsquo ldquo rdquo hellip bull middot copy reg trade euro "
    "pound yen cent sect deg plusmn times divide frac12 frac14 frac34"
).split()


def _decode_sql(expr: str) -> str:
    """DuckDB expression decoding the same character references as the library."""
    out = (f"list_reduce(list_prepend({expr}, list_distinct(regexp_extract_all({expr}, "
           f"'&#([0-9]{{1,5}});', 1))), lambda acc, n: replace(acc, '&#' || n || ';', "
           f"chr(CAST(n AS INTEGER))))")
    for name, char in ((f"&{n};", chr(ENTITY_CODES[n])) for n in SQL_ENTITIES):
        quoted = char.replace("'", "''")
        out = f"replace({out}, '{name}', '{quoted}')"
    return f"replace({out}, '&amp;', '&')"


MAIN_TEXT_CTE = r"""
WITH pg AS (
  SELECT *, regexp_replace(html,
    '(?is)<script\b[^>]*>.*?(?:</script\s*>|$)|<style\b[^>]*>.*?(?:</style\s*>|$)|<!--.*?(?:-->|$)',
    ' ', 'g') AS page
  FROM news_pages
), chosen AS (
  SELECT *, CASE
    WHEN regexp_matches(page, '(?i)<article\b') THEN regexp_extract(page, '(?is)<article\b[^>]*>(.*?)(?:</article\s*>|$)', 1)
    WHEN regexp_matches(page, '(?i)<main\b') THEN regexp_extract(page, '(?is)<main\b[^>]*>(.*?)(?:</main\s*>|$)', 1)
    ELSE regexp_replace(regexp_replace(regexp_replace(regexp_replace(
      CASE WHEN regexp_matches(page, '(?i)<body\b') THEN regexp_extract(page, '(?is)<body\b[^>]*>(.*?)(?:</body\s*>|$)', 1)
           ELSE regexp_replace(page, '(?is)<head\b.*?</head\s*>', ' ') END,
      '(?is)<nav\b[^>]*>.*?</nav\s*>', chr(10), 'g'), '(?is)<header\b[^>]*>.*?</header\s*>', chr(10), 'g'),
      '(?is)<footer\b[^>]*>.*?</footer\s*>', chr(10), 'g'), '(?is)<aside\b[^>]*>.*?</aside\s*>', chr(10), 'g')
  END AS inner_html
  FROM pg
), stripped AS (
  SELECT *, regexp_replace(regexp_replace(inner_html,
    '(?i)</?(?:p|div|h1|h2|h3|h4|h5|h6|li|tr|br|article|main|section)\b[^>]*>', chr(10), 'g'),
    '<[^>]*>', '', 'g') AS bare
  FROM chosen
), texts AS (
  SELECT *, coalesce(array_to_string(list_filter(list_transform(
      regexp_split_to_array(""" + _decode_sql("bare") + r""", '\r?\n|\r'),
      lambda l: regexp_replace(l, '^""" + _WS + r"""+|""" + _WS + r"""+$', '', 'g')),
    lambda l: l <> ''), chr(10)), '') AS content
  FROM stripped
)
"""

MAIN_TEXT_SQL = MAIN_TEXT_CTE + "SELECT page_id, content FROM texts WHERE content <> ''"

_META = (r"""coalesce(
  nullif(regexp_extract(html, '(?is)<meta\b[^>]*?\b{k}\s*=\s*["'']?{v}["'']?[^>]*?\bcontent\s*=\s*"([^"]*)"', 1), ''),
  nullif(regexp_extract(html, '(?is)<meta\b[^>]*?\bcontent\s*=\s*"([^"]*)"[^>]*?\b{k}\s*=\s*["'']?{v}["'']?', 1), ''))""")

METADATA_SQL = r"""
SELECT page_id,
  nullif(regexp_replace(""" + _decode_sql(
    r"""regexp_extract(html, '(?is)<title\b[^>]*>(.*?)</title\s*>', 1)""") + r""",
    '^""" + _WS + r"""+|""" + _WS + r"""+$', '', 'g'), '') AS title,
  nullif(trim(""" + _decode_sql(_META.format(k="name", v="author")) + r"""), '') AS author,
  coalesce(timezone('UTC', TRY_CAST(nullif(trim(""" + _META.format(k="property", v="article:published_time") + r"""), '') AS TIMESTAMPTZ)),
           CAST(TRY_CAST(nullif(trim(""" + _META.format(k="name", v="date") + r"""), '') AS DATE) AS TIMESTAMP)) AS published,
  nullif(trim(coalesce(
    nullif(regexp_extract(html, '(?is)<link\b[^>]*?\brel\s*=\s*["'']?canonical["'']?[^>]*?\bhref\s*=\s*"([^"]*)"', 1), ''),
    nullif(regexp_extract(html, '(?is)<link\b[^>]*?\bhref\s*=\s*"([^"]*)"[^>]*?\brel\s*=\s*["'']?canonical["'']?', 1), ''))), '') AS url
FROM news_pages"""

USABLE_CTE = r"""
WITH cv AS (
  SELECT *, coalesce(embedding IS NOT NULL
      AND len(embedding) = CASE model WHEN 'enc-a-32' THEN 32 WHEN 'enc-b-48' THEN 48 END
      AND list_bool_and(list_transform(embedding, lambda x: coalesce(isfinite(x), false))), false) AS ok,
    coalesce(CAST(embedding AS VARCHAR), '<null>') AS sig
  FROM chunk_vectors
), per_chunk AS (
  SELECT page_id, chunk_index, model, count(DISTINCT sig) = 1 AS agree, bool_and(ok) AS ok,
         any_value(embedding) AS embedding
  FROM cv GROUP BY ALL
)
"""

VECTOR_KEYS_SQL = USABLE_CTE + ", meta AS (" + METADATA_SQL + r""")
SELECT c.page_id, c.chunk_index, c.model, nullif(upper(trim(p.symbol)), '') AS symbol, m.published AS date, c.embedding
FROM per_chunk c JOIN news_pages p ON p.page_id = c.page_id JOIN meta m ON m.page_id = c.page_id
WHERE c.agree AND c.ok"""

KNOWN_SYMBOL_PAGES_SQL = r"""
SELECT p.page_id, t.symbol, regexp_replace(t.name, '^\s+|\s+$', '', 'g') AS name
FROM news_pages p JOIN tickers t ON nullif(upper(trim(p.symbol)), '') = t.symbol"""

ARTICLES_BY_SYMBOL_SQL = MAIN_TEXT_CTE + r"""
, latest AS (
  SELECT *, nullif(upper(trim(symbol)), '') AS sym FROM texts
  WHERE nullif(upper(trim(symbol)), '') IN (SELECT symbol FROM tickers)
  QUALIFY row_number() OVER (PARTITION BY source ORDER BY fetched_at DESC, page_id DESC) = 1
)
SELECT sym AS symbol, CAST(date_trunc('month', timezone('UTC', fetched_at)) AS DATE) AS month,
       count(*) AS articles,
       count(DISTINCT nullif(trim(""" + _decode_sql(_META.format(k="name", v="author")) + r"""), '')) AS authors
FROM latest WHERE content <> '' GROUP BY ALL"""

SYMBOL_MENTIONS_SQL = MAIN_TEXT_CTE + r"""
, meta AS (""" + METADATA_SQL + r"""
), words AS (
  SELECT t.page_id, t.source, nullif(upper(trim(t.symbol)), '') AS sym,
         unnest(regexp_split_to_array(concat_ws(chr(10), m.title, t.content), '[^\p{L}\p{N}_]+')) AS word
  FROM texts t JOIN meta m USING (page_id)
)
SELECT w.page_id, w.source, w.sym AS symbol, w.word AS mentioned,
       regexp_replace(t.name, '^\s+|\s+$', '', 'g') AS mentioned_name, count(*) AS mentions
FROM words w JOIN tickers t ON t.symbol = w.word
WHERE regexp_matches(w.word, '^[A-Z]+$') AND w.word IS DISTINCT FROM w.sym
GROUP BY ALL"""

USABLE_VECTORS_SQL = USABLE_CTE + """
SELECT page_id, chunk_index, model, embedding FROM per_chunk WHERE agree AND ok"""

CHUNK_COUNTS_SQL = USABLE_CTE + """
SELECT page_id, model, count(*) AS chunks, count(*) FILTER (WHERE agree AND ok) AS usable,
       max(chunk_index) AS max_index
FROM per_chunk GROUP BY ALL"""

NESTED_VECTORS_SQL = USABLE_CTE + """
SELECT p.page_id, p.source, nullif(upper(trim(p.symbol)), '') AS symbol, p.fetched_at,
       list({'chunk_index': c.chunk_index, 'embedding': c.embedding} ORDER BY c.chunk_index) AS chunks
FROM news_pages p JOIN per_chunk c ON p.page_id = c.page_id
WHERE c.model = 'enc-a-32' AND c.agree AND c.ok
GROUP BY p.page_id, p.source, p.symbol, p.fetched_at"""
