"""Quote-feed jobs over the project tables: each takes ``(spark, folder)``.

``folder`` holds ``quote_lines.parquet``, one row per line of the raw feed.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketloom.functions.columns import utc_date
from marketloom.operators import best_quotes as best
from marketloom.operators import quotes as Q
from marketloom.session import job_dir
from marketloom.sources.tables import read_table
from marketloom.streaming.upsert import upsert_partitions


def load_quotes(spark: SparkSession, lines: DataFrame, out: str) -> DataFrame:
    """The feed load: quarantine to ``out/quarantine``, points to ``out/quotes``.

    Lines are parsed once, into ``out/parsed`` (typed points, and the text
    and reason of invalid lines); the quarantine and the points both read
    that table.  The regex parse is the costly step of the load, so writing
    its result once is cheaper than parsing twice, and it cuts the lineage:
    a lost executor later in the load re-reads parsed rows, not raw lines.

    The quote table is partitioned by UTC date.  A load merges its points with
    the stored ones of its dates, so a second delivery adds points and a rerun
    keeps one row per point.  Rows are range-partitioned on
    ``(day, ticker, time)``: a day, or a ticker that carries a large share of
    the feed, is split over several writers, each writing one sorted run.
    """
    staged = os.path.join(out, "parsed")
    (Q.parse_lines(lines).filter(~F.col("skip"))
     .select("file_name", F.when(~F.col("valid"), F.col("text")).alias("text"), "valid",
             "reason", *Q.QUOTE_COLUMNS)
     .write.mode("overwrite").parquet(staged))
    parsed = spark.read.parquet(staged)
    (parsed.filter(~F.col("valid")).select("file_name", F.col("text").alias("line"), "reason")
     .write.mode("overwrite").parquet(os.path.join(out, "quarantine")))
    points = parsed.filter("valid").select(*Q.QUOTE_COLUMNS).withColumn("day", utc_date("time"))
    stored = os.path.join(out, "quotes")
    upsert_partitions(spark, points, stored, "day", Q.dedupe_points, ("ticker", "time"))
    return spark.read.schema(points.schema).parquet(stored)


def write_feed_lines(exported: DataFrame, out: str) -> DataFrame:
    """Write canonical feed lines as one text file set per UTC day; returns the stored lines."""
    (exported.repartitionByRange("day", "line").sortWithinPartitions("day", "line")
     .write.mode("overwrite").partitionBy("day").text(out))
    return exported.sparkSession.read.schema("line string, day date").text(out).select("day", "line")


def quote_feed_load(spark: SparkSession, folder: str) -> DataFrame:
    lines = read_table(spark, folder, "quote_lines")
    stored = load_quotes(spark, lines, job_dir(spark, "quote_feed_load"))
    return stored.select(*Q.QUOTE_COLUMNS)


def quote_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    return Q.quarantine(read_table(spark, folder, "quote_lines"))


def quote_export_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The de-duplicated feed as canonical lines, written as text files by day and read back."""
    lines = Q.export_lines(Q.parse_feed(read_table(spark, folder, "quote_lines")))
    return write_feed_lines(lines, job_dir(spark, "quote_export_lines"))


def best_quotes(spark: SparkSession, folder: str) -> DataFrame:
    """The best bid and ask of all exchanges for each ticker at every moment."""
    return best.best_quotes(Q.parse_feed(read_table(spark, folder, "quote_lines")))


def quote_spread_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Daily spread statistics per ticker: a feed-quality and liquidity monitor.

    A day with many crossed points or a sudden jump in the mean spread
    points at a broken feed file or a halted ticker.
    """
    return Q.spread_stats(Q.parse_feed(read_table(spark, folder, "quote_lines")))


def quotes_to_bars(spark: SparkSession, folder: str) -> DataFrame:
    return Q.minute_bars(read_table(spark, folder, "quote_lines"))


# Reference SQL (DuckDB dialect).  QUOTE_PARSE_CTE defines `parsed` (every
# non-skipped line with its validity and reason) and `points` (de-duplicated).
QUOTE_PARSE_CTE = r"""
WITH s AS (
  SELECT file_name, regexp_replace(line, '^\s+|\s+$', '', 'g') AS text FROM quote_lines
), p AS (
  SELECT file_name, text, string_split(text, ' ') AS parts FROM s
  WHERE text <> '' AND NOT starts_with(text, '#')
), f AS (
  SELECT *, parts[1] AS head, parts[2] AS fields, parts[3] AS stamp,
         regexp_replace(parts[1], '^[^,]*', '') AS tags FROM p
), g AS (
  SELECT *,
    CASE WHEN regexp_matches(tags, '(^|,)ticker=') THEN regexp_extract(tags, '(?:^|,)ticker=([^,]*)', 1) END AS ticker_raw,
    CASE WHEN regexp_matches(tags, '(^|,)exchange=') THEN regexp_extract(tags, '(?:^|,)exchange=([^,]*)', 1) END AS exchange,
    CASE WHEN regexp_matches(fields, '(^|,)bid=') THEN regexp_extract(fields, '(?:^|,)bid=([^,]*)', 1) END AS bid_t,
    CASE WHEN regexp_matches(fields, '(^|,)ask=') THEN regexp_extract(fields, '(?:^|,)ask=([^,]*)', 1) END AS ask_t,
    CASE WHEN regexp_matches(fields, '(^|,)value=') THEN regexp_extract(fields, '(?:^|,)value=([^,]*)', 1) END AS value_t,
    CASE WHEN regexp_matches(stamp, '^-?\d+$') THEN TRY_CAST(stamp AS BIGINT) END AS nanos
  FROM f
), parsed AS (
  SELECT file_name, text, upper(ticker_raw) AS ticker, exchange,
         make_timestamp((nanos - ((nanos % 1000) + 1000) % 1000) // 1000) AS time,
         CAST(bid_t AS DOUBLE) AS bid, CAST(ask_t AS DOUBLE) AS ask, CAST(value_t AS DOUBLE) AS value,
         coalesce(len(parts) = 3 AND regexp_matches(head, '^stock_price(,[^,=]+=[^,=]+)+$')
           AND ticker_raw IS NOT NULL AND ticker_raw <> ''
           AND regexp_matches(fields, '^[^,=]+=[^,=]+(,[^,=]+=[^,=]+)*$')
           AND regexp_matches(bid_t, '^[+-]?(\d+(\.\d*)?|\.\d+)$')
           AND regexp_matches(ask_t, '^[+-]?(\d+(\.\d*)?|\.\d+)$')
           AND regexp_matches(value_t, '^[+-]?(\d+(\.\d*)?|\.\d+)$')
           AND nanos IS NOT NULL, false) AS valid,
         coalesce(len(parts) = 3 AND ticker_raw IS NOT NULL AND ticker_raw <> ''
           AND (bid_t IS NULL OR ask_t IS NULL OR value_t IS NULL), false) AS lacks
  FROM g
), points AS (
  SELECT ticker, exchange, time, bid, ask, value FROM (
    SELECT *, row_number() OVER (PARTITION BY ticker, exchange, time
                                 ORDER BY value DESC, bid DESC, ask DESC) AS rn
    FROM parsed WHERE valid) WHERE rn = 1
)
"""

QUOTE_POINTS_SQL = QUOTE_PARSE_CTE + "SELECT * FROM points"

QUOTE_QUARANTINE_SQL = QUOTE_PARSE_CTE + """
SELECT file_name, text AS line, CASE WHEN lacks THEN 'missing_field' ELSE 'malformed' END AS reason
FROM parsed WHERE NOT valid"""

QUOTE_EXPORT_SQL = QUOTE_PARSE_CTE + """
SELECT DATE '1970-01-01' + CAST(floor(epoch_us(time) / 86400000000) AS INTEGER) AS day,
       'stock_price,ticker=' || ticker || coalesce(',exchange=' || exchange, '')
       || ' bid=' || printf('%.2f', bid) || ',ask=' || printf('%.2f', ask)
       || ',value=' || printf('%.2f', value) || ' ' || CAST(epoch_us(time) * 1000 AS VARCHAR) AS line
FROM points"""

QUOTE_MINUTE_BARS_SQL = QUOTE_PARSE_CTE + """
SELECT ticker, minute, arg_min(value, (time, value)) AS open, max(value) AS high, min(value) AS low,
       arg_max(value, (time, value)) AS close, count(*) AS ticks
FROM (SELECT *, make_timestamp((epoch_us(time) // 60000000) * 60000000) AS minute FROM points)
GROUP BY ticker, minute"""

QUOTE_SPREAD_SQL = QUOTE_PARSE_CTE + """
, spreads AS (
  SELECT *, CAST(floor(CAST(CAST(ask AS VARCHAR) AS DECIMAL(38, 10)) * 100) AS BIGINT)
          - CAST(floor(CAST(CAST(bid AS VARCHAR) AS DECIMAL(38, 10)) * 100) AS BIGINT) AS spread
  FROM points
)
SELECT ticker, DATE '1970-01-01' + CAST(floor(epoch_us(time) / 86400000000) AS INTEGER) AS day,
       count(*) AS points, count(*) FILTER (WHERE bid > ask) AS crossed,
       avg(spread) AS mean_spread, max(spread) AS max_spread
FROM spreads GROUP BY ALL"""


BEST_QUOTES_SQL = QUOTE_PARSE_CTE + """
, placed AS (SELECT *, epoch_us(time) // 86400000000 AS day FROM points WHERE exchange IS NOT NULL
), moments AS (SELECT DISTINCT ticker, day, time FROM placed
), seen AS (SELECT DISTINCT ticker, day, exchange FROM placed
), quotes AS (
  SELECT g.ticker, g.time, g.exchange, p.bid, p.ask
  FROM (SELECT ticker, day, time, exchange FROM moments JOIN seen USING (ticker, day)) g
  ASOF JOIN placed p ON p.ticker = g.ticker AND p.day = g.day AND p.exchange = g.exchange AND g.time >= p.time
)
SELECT ticker, time, max(bid) AS bid, arg_min(exchange, (-bid, exchange)) AS bid_exchange, min(ask) AS ask,
       arg_min(exchange, (ask, exchange)) AS ask_exchange, count(*) AS exchanges
FROM quotes GROUP BY ticker, time"""
