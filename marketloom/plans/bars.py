"""Bar jobs over the project tables: each takes ``(spark, folder)``.

``folder`` holds ``ohlc_rows.parquet`` (one row per raw CSV line) and
``tickers.parquet`` (the security master).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketloom.functions.columns import utc_date
from marketloom.operators import bars as B
from marketloom.operators import deliveries as D
from marketloom.operators.layouts import compare_layouts
from marketloom.operators.sessions import session_gaps
from marketloom.session import ensure_checkpoint_dir, job_dir
from marketloom.sources import bar_files
from marketloom.sources.tables import read_if_exists, read_table
from marketloom.streaming.upsert import in_partitions_of, replace_partitions, upsert_partitions

FEB_2024 = (1706745600, 1709251200)  # [2024-02-01, 2024-03-01) in epoch seconds


def _inputs(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, folder, "ohlc_rows"), read_table(spark, folder, "tickers")


def load_clean_bars(spark: SparkSession, raw: DataFrame, tickers: DataFrame, out: str) -> DataFrame:
    """The bar load: writes the table, the quarantine and the orphan report.

    ``out/bars`` is partitioned by UTC day.  Bars are stored with the delivery
    they came from, and the copy that arrived last wins: deliveries may be
    loaded in any order, and a rerun or a restart after a failure leaves one row
    per key.  ``out/quarantine`` lists rejected files with the reason and
    ``out/unknown_symbols`` the symbols a foreign key would refuse.  Returns the
    stored table.
    """
    B.file_quarantine(raw).write.mode("overwrite").parquet(os.path.join(out, "quarantine"))
    B.unknown_symbols(raw, tickers).write.mode("overwrite").parquet(
        os.path.join(out, "unknown_symbols"))
    rows = B.bar_copies(raw, tickers).withColumn("day", utc_date("time"))
    stored = os.path.join(out, "bars")
    upsert_partitions(spark, rows, stored, "day",
                      lambda copies: B.latest_copy(copies, ["day", "symbol", "time"], list(B.NEWEST)), ("symbol", "time"))
    return spark.read.schema(rows.schema).parquet(stored)


def load_deliveries(spark: SparkSession, raw: DataFrame, tickers: DataFrame, out: str) -> DataFrame:
    """Load the deliveries in ``raw`` that are new, and return the log of all deliveries.

    ``out/history`` keeps every delivered version of a bar, by UTC day, with what
    it changed; it is also the ledger of loaded deliveries.  ``out/bars`` holds
    the current bars.  Only the days that new deliveries touch are compared and
    rewritten, the history last, so a run that fails is simply repeated.  One run
    or many, in any order, give the same tables and the same log.  Rejected files
    are added to ``out/quarantine`` with the reason.
    """
    ensure_checkpoint_dir(spark)
    history, quarantine = os.path.join(out, "history"), os.path.join(out, "quarantine")
    rejected, known = B.file_quarantine(raw), read_if_exists(spark, quarantine)
    if known is not None:
        rejected = rejected.join(known, "file_path", "left_anti").checkpoint()
    rejected.write.mode("append").parquet(quarantine)
    versions, stored = D.delivered_bars(raw, tickers).withColumn("day", utc_date("time")), read_if_exists(spark, history)
    if stored is not None:
        loaded = stored.select(*D.DELIVERY).distinct()
        versions = versions.join(loaded, list(D.DELIVERY), "left_anti").checkpoint()
        versions = versions.unionByName(in_partitions_of(stored, versions, "day").select(*versions.columns))
    versions = D.with_changes(versions).checkpoint()
    replace_partitions(versions.where("current").select("day", *B.BAR_COLUMNS), os.path.join(out, "bars"), "day",
                       ("symbol", "time"))
    replace_partitions(versions, history, "day", ("symbol", "time"))
    return D.delivery_log(spark.read.schema(versions.schema).parquet(history))


def bars_incremental_load(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Load new deliveries into the tables under ``out`` and log what each delivery changed.

    Without ``out``, the tables are new ones in the shared folder.
    """
    raw, tickers = _inputs(spark, folder)
    return load_deliveries(spark, raw, tickers, out or job_dir(spark, "bars_incremental_load"))


def bars_session_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Missing minutes inside each exchange's regular session, per symbol and day."""
    raw, tickers = _inputs(spark, folder)
    return session_gaps(B.accepted_rows(raw), tickers, read_table(spark, folder, "exchange_hours"))


def bars_clean_load(spark: SparkSession, folder: str) -> DataFrame:
    """Raw bar rows to the stored clean bar table (read back from storage)."""
    raw, tickers = _inputs(spark, folder)
    stored = load_clean_bars(spark, raw, tickers, job_dir(spark, "bars_clean_load"))
    return stored.select(*B.BAR_COLUMNS)


def bars_file_clean(spark: SparkSession, folder: str) -> DataFrame:
    """Each accepted raw file, line for line, in cents and whole shares; also written as one CSV a file."""
    raw, _ = _inputs(spark, folder)
    rows = B.clean_file_rows(raw)
    bar_files.write_clean_files(rows, job_dir(spark, "bars_file_clean"))
    return rows


def bars_file_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    raw, _ = _inputs(spark, folder)
    return B.file_quarantine(raw)


def bars_unknown_symbols(spark: SparkSession, folder: str) -> DataFrame:
    raw, tickers = _inputs(spark, folder)
    return B.unknown_symbols(raw, tickers)


def bars_duplicate_keys(spark: SparkSession, folder: str) -> DataFrame:
    raw, _ = _inputs(spark, folder)
    return B.duplicate_keys(raw)


def bars_column_check(spark: SparkSession, folder: str) -> DataFrame:
    raw, _ = _inputs(spark, folder)
    return B.column_violations(raw)


def bars_time_partition(spark: SparkSession, folder: str) -> DataFrame:
    """Clean bars stored by UTC day; returns the stored table with ``day``."""
    raw, tickers = _inputs(spark, folder)
    out = job_dir(spark, "bars_time_partition")
    return bar_files.write_bars_by_day(B.clean_bars(raw, tickers), out).select("day", *B.BAR_COLUMNS)


def bars_compact_by_symbol(spark: SparkSession, folder: str) -> DataFrame:
    """Clean bars rewritten zstd-compressed, by symbol and newest first per day."""
    raw, tickers = _inputs(spark, folder)
    base = job_dir(spark, "bars_compact_by_symbol")
    stored = os.path.join(base, "by_day")
    bar_files.write_bars_by_day(B.clean_bars(raw, tickers), stored)
    compacted = bar_files.compact_bars(spark, stored, os.path.join(base, "compacted"))
    return compacted.select(*B.BAR_COLUMNS)


def bars_layout_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Size of the clean bars in five storage layouts, and the time of their usual reads."""
    return compare_layouts(B.clean_bars(*_inputs(spark, folder)), job_dir(spark, "bars_layout_comparison"))


def bars_rollup(spark: SparkSession, folder: str) -> DataFrame:
    raw, tickers = _inputs(spark, folder)
    return B.rollup(B.clean_bars(raw, tickers))


def bars_daily_local(spark: SparkSession, folder: str) -> DataFrame:
    raw, tickers = _inputs(spark, folder)
    return B.daily_local(B.clean_bars(raw, tickers), "America/New_York")


def latest_bars(spark: SparkSession, folder: str) -> DataFrame:
    """Each symbol's ten newest clean bars in February 2024."""
    raw, tickers = _inputs(spark, folder)
    return B.latest_bars(B.clean_bars(raw, tickers, *FEB_2024), 10)


def symbol_day_documents(spark: SparkSession, folder: str) -> DataFrame:
    """One document per symbol and day, written as JSON lines by date and read back."""
    raw, tickers = _inputs(spark, folder)
    return bar_files.write_day_documents(B.symbol_day_documents(B.clean_bars(raw, tickers)),
                                         job_dir(spark, "symbol_day_documents"))


def bars_gap_report(spark: SparkSession, folder: str) -> DataFrame:
    """Runs of missing minutes between clean bars, per symbol and UTC day.

    A long run inside a day points at lines a raw file dropped; the report
    lets a re-delivery request name the exact minutes.
    """
    raw, tickers = _inputs(spark, folder)
    return B.gap_runs(B.clean_bars(raw, tickers))


def tickers_column_check(spark: SparkSession, folder: str) -> DataFrame:
    """Security-master rows that break a column rule, rules in order."""
    t = read_table(spark, folder, "tickers")
    name = F.col("name")
    trimmed = F.regexp_replace(name, r"^\s+|\s+$", "")
    checks = [
        ("symbol_length", F.length("symbol") > 5),
        ("symbol_case", F.col("symbol") != F.upper("symbol")),
        ("name_missing", name.isNull() | (trimmed == "")),
        ("name_padding", name != trimmed),
    ]
    violations = F.filter(F.array(*[F.when(c, F.lit(n)) for n, c in checks]),
                          lambda v: v.isNotNull())
    return (t.select("symbol", violations.alias("violations"))
            .filter(F.size("violations") > 0))


# Reference SQL (DuckDB dialect) stating what each bar job returns; the tests
# run it over the same tables and compare.  CLEAN_BARS_CTE defines `accepted`
# (rows of files without a bad value) and `clean` (the clean bar table).
CLEAN_BARS_CTE = """
WITH bad AS (
  SELECT DISTINCT file_path FROM ohlc_rows
  WHERE open IS NULL OR high IS NULL OR low IS NULL OR close IS NULL OR volume IS NULL
     OR NOT isfinite(open) OR NOT isfinite(high) OR NOT isfinite(low)
     OR NOT isfinite(close) OR NOT isfinite(volume)
), accepted AS (
  SELECT r.*, upper(split_part(r.file_path, '/', 2)) AS symbol, to_timestamp(r."timestamp") AS time
  FROM ohlc_rows r WHERE r.file_path NOT IN (SELECT file_path FROM bad)
), clean AS (
  SELECT time, symbol,
         CAST(floor(open * 100.0) AS BIGINT) AS open, CAST(floor(high * 100.0) AS BIGINT) AS high,
         CAST(floor(low * 100.0) AS BIGINT) AS low, CAST(floor(close * 100.0) AS BIGINT) AS close,
         CAST(trunc(volume) AS BIGINT) AS volume
  FROM (SELECT *, row_number() OVER (PARTITION BY symbol, time
                                     ORDER BY arrived_at DESC, file_path DESC, line_no DESC) AS rn
        FROM accepted WHERE symbol IN (SELECT symbol FROM tickers)) WHERE rn = 1
)
"""

CLEAN_BARS_SQL = CLEAN_BARS_CTE + "SELECT * FROM clean"

BARS_BY_DAY_SQL = CLEAN_BARS_CTE + """
SELECT DATE '1970-01-01' + CAST(floor(epoch(time) / 86400) AS INTEGER) AS day, * FROM clean"""

FILE_QUARANTINE_SQL = """
SELECT file_path, upper(split_part(file_path, '/', 2)) AS symbol, count(*) AS rows,
       count(*) FILTER (WHERE bad) AS bad_rows,
       CAST(min(line_no) FILTER (WHERE bad) AS INTEGER) AS first_bad_line,
       CASE WHEN bool_or(has_null) THEN 'missing' ELSE 'not_finite' END AS reason
FROM (SELECT file_path, line_no,
             (open IS NULL OR high IS NULL OR low IS NULL OR close IS NULL OR volume IS NULL) AS has_null,
             (open IS NULL OR high IS NULL OR low IS NULL OR close IS NULL OR volume IS NULL
              OR NOT isfinite(open) OR NOT isfinite(high) OR NOT isfinite(low)
              OR NOT isfinite(close) OR NOT isfinite(volume)) AS bad
      FROM ohlc_rows)
GROUP BY file_path HAVING count(*) FILTER (WHERE bad) > 0"""

CLEAN_FILE_ROWS_SQL = CLEAN_BARS_CTE + """
SELECT file_path, line_no, symbol, time,
       CAST(floor(open * 100.0) AS BIGINT) AS open, CAST(floor(high * 100.0) AS BIGINT) AS high,
       CAST(floor(low * 100.0) AS BIGINT) AS low, CAST(floor(close * 100.0) AS BIGINT) AS close,
       CAST(trunc(volume) AS BIGINT) AS volume
FROM accepted"""

UNKNOWN_SYMBOLS_SQL = CLEAN_BARS_CTE + """
SELECT symbol, count(DISTINCT file_path) AS files, count(*) AS rows FROM accepted
WHERE symbol NOT IN (SELECT symbol FROM tickers WHERE symbol IS NOT NULL) GROUP BY symbol"""

DUPLICATE_KEYS_SQL = CLEAN_BARS_CTE + """
SELECT symbol, time, count(*) AS copies, count(DISTINCT file_path) AS files,
       count(DISTINCT (open, high, low, close, volume)) > 1 AS differing
FROM accepted GROUP BY symbol, time HAVING count(*) > 1"""

COLUMN_VIOLATIONS_SQL = CLEAN_BARS_CTE + """
SELECT file_path, line_no, v AS violations FROM (
  SELECT file_path, line_no, list_filter([
    CASE WHEN length(symbol) > 5 THEN 'symbol_length' END,
    CASE WHEN least(o, h, l, c) < -2147483648 OR greatest(o, h, l, c) > 2147483647 THEN 'price_range' END,
    CASE WHEN vol < -2147483648 OR vol > 2147483647 THEN 'volume_range' END,
    CASE WHEN h < l THEN 'high_low' END,
    CASE WHEN o < l OR o > h OR c < l OR c > h THEN 'open_close_range' END,
    CASE WHEN least(o, h, l, c, vol) < 0 THEN 'negative' END], lambda x: x IS NOT NULL) AS v
  FROM (SELECT file_path, line_no, symbol, CAST(floor(open * 100.0) AS BIGINT) AS o,
               CAST(floor(high * 100.0) AS BIGINT) AS h, CAST(floor(low * 100.0) AS BIGINT) AS l,
               CAST(floor(close * 100.0) AS BIGINT) AS c, CAST(trunc(volume) AS BIGINT) AS vol
        FROM accepted))
WHERE len(v) > 0"""

ROLLUP_SQL = CLEAN_BARS_CTE + """
SELECT interval, symbol, bucket_start, arg_min(open, time) AS open, max(high) AS high,
       min(low) AS low, arg_max(close, time) AS close, CAST(sum(volume) AS BIGINT) AS volume,
       count(*) AS bars
FROM (SELECT *, '5 minutes' AS interval, to_timestamp(floor(epoch(time) / 300) * 300) AS bucket_start FROM clean
      UNION ALL
      SELECT *, '1 hour', to_timestamp(floor(epoch(time) / 3600) * 3600) FROM clean
      UNION ALL
      SELECT *, '1 day', to_timestamp(floor(epoch(time) / 86400) * 86400) FROM clean)
GROUP BY interval, symbol, bucket_start"""

DAILY_LOCAL_SQL = CLEAN_BARS_CTE + """
SELECT symbol, CAST(timezone('America/New_York', time) AS DATE) AS day,
       arg_min(open, time) AS open, max(high) AS high, min(low) AS low,
       arg_max(close, time) AS close, CAST(sum(volume) AS BIGINT) AS volume, count(*) AS bars
FROM clean GROUP BY ALL"""

LATEST_BARS_SQL = CLEAN_BARS_CTE + """
SELECT symbol, CAST(rank AS INTEGER) AS rank, time, open, high, low, close, volume FROM (
  SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY time DESC) AS rank FROM clean
  WHERE epoch(time) >= 1706745600 AND epoch(time) < 1709251200)
WHERE rank <= 10"""

SYMBOL_DAY_DOCUMENTS_SQL = CLEAN_BARS_CTE + """
SELECT symbol, DATE '1970-01-01' + CAST(floor(epoch(time) / 86400) AS INTEGER) AS date,
       list({'time': printf('%02d:%02d:%02d', s // 3600, (s % 3600) // 60, s % 60),
             'price': close / 100.0, 'volume': volume} ORDER BY time) AS ticks
FROM (SELECT *, CAST(epoch(time) AS BIGINT) % 86400 AS s FROM clean) GROUP BY ALL"""

GAP_RUNS_SQL = CLEAN_BARS_CTE + """
, marks AS (
  SELECT symbol, DATE '1970-01-01' + CAST(floor(epoch(time) / 86400) AS INTEGER) AS day,
         CAST(floor(epoch(time) / 60) AS BIGINT) AS m
  FROM clean
), runs AS (
  SELECT *, lag(m) OVER (PARTITION BY symbol, day ORDER BY m) AS prev FROM marks
)
SELECT symbol, day, to_timestamp((prev + 1) * 60) AS gap_start, to_timestamp((m - 1) * 60) AS gap_end,
       m - prev - 1 AS missing_minutes
FROM runs WHERE m - prev > 1"""

TICKER_VIOLATIONS_SQL = """
SELECT symbol, v AS violations FROM (
  SELECT symbol, list_filter([
    CASE WHEN length(symbol) > 5 THEN 'symbol_length' END,
    CASE WHEN symbol <> upper(symbol) THEN 'symbol_case' END,
    CASE WHEN name IS NULL OR regexp_replace(name, '^\\s+|\\s+$', '', 'g') = '' THEN 'name_missing' END,
    CASE WHEN name <> regexp_replace(name, '^\\s+|\\s+$', '', 'g') THEN 'name_padding' END],
    lambda x: x IS NOT NULL) AS v FROM tickers)
WHERE len(v) > 0"""

DELIVERY_LOG_SQL = CLEAN_BARS_CTE + """
, versions AS (
  SELECT file_path, arrived_at, symbol, time, CAST(floor(open * 100.0) AS BIGINT) AS o,
         CAST(floor(high * 100.0) AS BIGINT) AS h, CAST(floor(low * 100.0) AS BIGINT) AS l,
         CAST(floor(close * 100.0) AS BIGINT) AS c, CAST(trunc(volume) AS BIGINT) AS v
  FROM accepted WHERE symbol IN (SELECT symbol FROM tickers)
  QUALIFY row_number() OVER (PARTITION BY file_path, arrived_at, symbol, time ORDER BY line_no DESC) = 1
), compared AS (
  SELECT *, (o, h, l, c, v) AS bar,
         lag((o, h, l, c, v)) OVER (PARTITION BY symbol, time ORDER BY arrived_at, file_path) AS before
  FROM versions
)
SELECT file_path, arrived_at, count(*) FILTER (WHERE before IS NULL) AS added,
       count(*) FILTER (WHERE before IS NOT NULL AND before <> bar) AS corrected,
       count(*) FILTER (WHERE before = bar) AS unchanged
FROM compared GROUP BY ALL"""

SESSION_GAPS_SQL = CLEAN_BARS_CTE + """
, located AS (
  SELECT DISTINCT a.symbol, t.exchange, h.opens, h.closes, h.time_zone, timezone(h.time_zone, a.time) AS local
  FROM accepted a JOIN tickers t ON t.symbol = a.symbol JOIN exchange_hours h ON h.exchange = t.exchange
  WHERE h.time_zone IS NOT NULL AND h.closes > h.opens
), marked AS (
  SELECT *, CAST(local AS DATE) AS day, strftime(local, '%H:%M') >= opens AND strftime(local, '%H:%M') < closes AS inside
  FROM located
), trading AS (SELECT DISTINCT exchange, day FROM marked WHERE inside
), spans AS (
  SELECT symbol, exchange, opens, closes, time_zone, min(day) AS first, max(day) AS last FROM marked GROUP BY ALL
), due AS (
  SELECT s.symbol, t.day, s.time_zone, unnest(generate_series(t.day + CAST(s.opens AS TIME),
           t.day + CAST(s.closes AS TIME) - INTERVAL 1 MINUTE, INTERVAL 1 MINUTE)) AS local
  FROM spans s JOIN trading t ON t.exchange = s.exchange AND t.day BETWEEN s.first AND s.last
), missing AS (
  SELECT d.symbol, d.day, timezone(d.time_zone, d.local) AS time FROM due d
  WHERE NOT EXISTS (SELECT 1 FROM marked m WHERE m.symbol = d.symbol AND m.local = d.local)
), runs AS (
  SELECT *, epoch(time) // 60 - row_number() OVER (PARTITION BY symbol, day ORDER BY time) AS run FROM missing
)
SELECT symbol, day, min(time) AS first_missing, max(time) AS last_missing, count(*) AS minutes
FROM runs GROUP BY symbol, day, run"""
