"""Minute-bar cleaning, checks and rollups.

Raw bars arrive as CSV files, one per symbol and trading day, under
``ohlc/{SYMBOL}/{YYYY-MM-DD}.csv``; the folder is the only place the symbol
appears.  A file with a missing or non-finite value is rejected whole.  The
clean table holds integer cents and whole shares, one row per symbol and
minute, the copy from the latest delivery winning.

Scale notes.  Bad files are found with a partial aggregate (one small row per
file) and removed with an anti join that adaptive execution turns into a
broadcast only when the measured list is under the broadcast threshold, and
into a shuffle join otherwise.  The only full shuffle of the cleaning is the
de-duplication on ``(symbol, time)``: an aggregate that keeps the newest copy
on the map side, over a key fine enough that a hot symbol does not make a
hot task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketloom.functions.columns import (
    epoch_to_timestamp, floor_to_seconds, greatest_per_key, local_date, not_finite,
    path_segment, to_cents, truncate_to_long, utc_date,
)

PRICES = ("open", "high", "low", "close")
VALUES = PRICES + ("volume",)
BAR_COLUMNS = ("time", "symbol", "open", "high", "low", "close", "volume")
# Of several copies of a bar, the one with the greatest of these counts.
NEWEST = ("arrived_at", "file_path", "line_no")
INT32_MIN, INT32_MAX = -(2 ** 31), 2 ** 31 - 1

# Rollup intervals of the stored coarser bars, with their length in seconds.
ROLLUP_INTERVALS = {"5 minutes": 300, "1 hour": 3600, "1 day": 86400}


def file_symbol(path: Column | str = "file_path") -> Column:
    """The symbol of a bar file: its folder, upper-cased."""
    return F.upper(path_segment(path, 2))


def bad_value_row() -> Column:
    """True for a raw bar row holding a null, NaN or infinite value."""
    flag = F.lit(False)
    for name in VALUES:
        flag = flag | not_finite(name)
    return flag


def null_value_row() -> Column:
    flag = F.lit(False)
    for name in VALUES:
        flag = flag | F.col(name).isNull()
    return flag


def file_quarantine(raw: DataFrame) -> DataFrame:
    """One row per raw file that must be rejected whole, with the reason.

    ``reason`` is ``missing`` when a bad row has a null value, otherwise
    ``not_finite``.
    """
    bad = bad_value_row()
    per_file = raw.groupBy("file_path").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(bad).alias("bad_rows"),
        F.min(F.when(bad, F.col("line_no"))).alias("first_bad_line"),
        F.max(null_value_row()).alias("has_null"),
    )
    return (per_file.filter(F.col("bad_rows") > 0)
            .select("file_path", file_symbol().alias("symbol"), "rows", "bad_rows",
                    "first_bad_line",
                    F.when(F.col("has_null"), "missing").otherwise("not_finite").alias("reason")))


def bad_files(raw: DataFrame) -> DataFrame:
    """Distinct paths of files holding at least one bad row."""
    return raw.filter(bad_value_row()).select("file_path").distinct()


def accepted_rows(raw: DataFrame, raw_for_checks: DataFrame | None = None) -> DataFrame:
    """Rows of files with no bad value, with ``symbol`` and ``time`` added.

    ``raw_for_checks`` is the unfiltered input used to find bad files; pass it
    when ``raw`` has been narrowed (for example to a time range) so that a bad
    row outside the range still rejects its file.
    """
    checks = raw if raw_for_checks is None else raw_for_checks
    kept = raw.join(bad_files(checks), "file_path", "left_anti")
    return kept.withColumns({"symbol": file_symbol(), "time": epoch_to_timestamp("timestamp")})


def to_bar_units(rows: DataFrame) -> DataFrame:
    """Prices to floor cents and volume truncated to whole shares."""
    return rows.withColumns({**{p: to_cents(p) for p in PRICES},
                             "volume": truncate_to_long("volume")})


def clean_file_rows(raw: DataFrame) -> DataFrame:
    """Every line of every accepted file, converted, in the raw file order."""
    return (to_bar_units(accepted_rows(raw))
            .select("file_path", "line_no", "symbol", "time", *PRICES, "volume"))


def known_symbols(df: DataFrame, tickers: DataFrame, how: str = "left_semi") -> DataFrame:
    """Keep (``left_semi``) or report (``left_anti``) rows by symbol membership.

    The security master is a fixed-size dimension; the planner broadcasts it
    from its file statistics, under the broadcast threshold only.
    """
    return df.join(tickers.select("symbol").distinct(), "symbol", how)


def latest_copy(df: DataFrame, keys: list[str], newest: list[str]) -> DataFrame:
    """One row per ``keys``: the newest, the greatest ``newest`` tuple.

    An aggregate that combines before its shuffle, so a key delivered in a
    great many copies does not become one hot task.
    """
    return greatest_per_key(df, keys, newest)


def bar_copies(raw: DataFrame, tickers: DataFrame) -> DataFrame:
    """All copies of the clean bars, with the delivery that each came from (``NEWEST``)."""
    return to_bar_units(known_symbols(accepted_rows(raw), tickers)).select(*BAR_COLUMNS, *NEWEST)


def clean_bars(raw: DataFrame, tickers: DataFrame,
               time_from: int | None = None, time_to: int | None = None) -> DataFrame:
    """The clean bar table: one row per ``(symbol, time)`` of known symbols.

    Among copies of a key the row from the file that arrived last wins, then
    the greater file path, then the greater line number.  ``time_from`` and
    ``time_to`` (epoch seconds, half-open) narrow the scan; the filter is put
    on the raw column so it reaches the Parquet reader, while bad-file
    detection still sees every row.
    """
    rows = raw
    if time_from is not None:
        rows = rows.filter(F.col("timestamp") >= time_from)
    if time_to is not None:
        rows = rows.filter(F.col("timestamp") < time_to)
    kept = known_symbols(accepted_rows(rows, raw), tickers)
    latest = latest_copy(kept, ["symbol", "time"], list(NEWEST))
    return to_bar_units(latest).select(*BAR_COLUMNS)


def unknown_symbols(raw: DataFrame, tickers: DataFrame) -> DataFrame:
    """Symbols of accepted rows that the security master lacks, with counts."""
    orphans = known_symbols(accepted_rows(raw), tickers, "left_anti")
    per_file = orphans.groupBy("symbol", "file_path").agg(F.count(F.lit(1)).alias("n"))
    return per_file.groupBy("symbol").agg(F.count(F.lit(1)).alias("files"),
                                          F.sum("n").alias("rows"))


def duplicate_keys(raw: DataFrame) -> DataFrame:
    """Keys ``(symbol, time)`` that accepted files deliver more than once.

    Copies are first counted per ``(symbol, time, file)`` and then per key, so a
    key repeated across very many files never builds a list of its files: both
    levels are plain partial aggregates that combine before their shuffle.
    """
    values = F.struct(*VALUES)
    per_file = accepted_rows(raw).groupBy("symbol", "time", "file_path").agg(
        F.count(F.lit(1)).alias("_n"), F.min(values).alias("_lo"), F.max(values).alias("_hi"))
    grouped = per_file.groupBy("symbol", "time").agg(
        F.sum("_n").alias("copies"),
        F.count(F.lit(1)).alias("files"),
        (F.min("_lo") != F.max("_hi")).alias("differing"),
    )
    return grouped.filter(F.col("copies") > 1).select("symbol", "time", "copies", "files",
                                                       "differing")


def column_violations(raw: DataFrame) -> DataFrame:
    """Accepted rows that break a column rule of the bar table, rules in order."""
    rows = to_bar_units(accepted_rows(raw).withColumn("raw_volume", F.col("volume")))
    p = {c: F.col(c) for c in VALUES}

    def out_of_int32(c: Column) -> Column:
        return (c < INT32_MIN) | (c > INT32_MAX)

    checks = [
        ("symbol_length", F.length("symbol") > 5),
        ("price_range", out_of_int32(p["open"]) | out_of_int32(p["high"])
         | out_of_int32(p["low"]) | out_of_int32(p["close"])),
        # Accepted rows have a volume; beyond 64 bits its conversion gives null.
        ("volume_range", out_of_int32(p["volume"]) | p["volume"].isNull()),
        ("high_low", p["high"] < p["low"]),
        ("open_close_range", (p["open"] < p["low"]) | (p["open"] > p["high"])
         | (p["close"] < p["low"]) | (p["close"] > p["high"])),
        ("negative", (p["open"] < 0) | (p["high"] < 0) | (p["low"] < 0) | (p["close"] < 0)
         | (F.col("raw_volume") <= -1)),
    ]
    violations = F.filter(F.array(*[F.when(cond, F.lit(name)) for name, cond in checks]),
                          lambda v: v.isNotNull())
    return (rows.select("file_path", "line_no", violations.alias("violations"))
            .filter(F.size("violations") > 0))


def ohlcv_aggs() -> list[Column]:
    """Open of the earliest bar, close of the latest, extremes, volume, count."""
    return [
        F.min_by("open", "time").alias("open"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        F.max_by("close", "time").alias("close"),
        F.sum("volume").alias("volume"),
        F.count(F.lit(1)).alias("bars"),
    ]


def rollup(bars: DataFrame, intervals: dict[str, int] | None = None) -> DataFrame:
    """Coarser OHLCV bars per symbol for each interval, buckets UTC-aligned.

    Each bar is tagged with its bucket in every interval and all intervals are
    aggregated in one pass: a single shuffle on ``(interval, symbol,
    bucket_start)`` after a map-side partial aggregate.
    """
    intervals = intervals or ROLLUP_INTERVALS
    tags = F.array(*[F.struct(F.lit(name).alias("interval"),
                              floor_to_seconds("time", secs).alias("bucket_start"))
                     for name, secs in intervals.items()])
    tagged = bars.select("*", F.inline(tags))
    return (tagged.groupBy("interval", "symbol", "bucket_start").agg(*ohlcv_aggs()))


def daily_local(bars: DataFrame, zone: str = "America/New_York") -> DataFrame:
    """Daily OHLCV bars per symbol on calendar days of ``zone``."""
    return (bars.withColumn("day", local_date("time", zone))
            .groupBy("symbol", "day").agg(*ohlcv_aggs()))


def latest_bars(bars: DataFrame, n: int = 10) -> DataFrame:
    """Each symbol's ``n`` newest bars, rank 1 the newest.

    The rank filter plans as a per-partition group limit before the shuffle,
    so a hot symbol sends at most ``n`` rows per input partition.
    """
    w = Window.partitionBy("symbol").orderBy(F.desc("time"))
    return (bars.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= n)
            .select("symbol", "rank", "time", *PRICES, "volume"))


def symbol_day_documents(bars: DataFrame) -> DataFrame:
    """One row per symbol and UTC day with its bars as ``{time, price, volume}``.

    ``time`` is ``HH:mm:ss`` in UTC, so sorting the structs sorts by time.
    A day holds at most 1,440 minute bars, which bounds each group.
    """
    secs = F.pmod(F.unix_seconds("time"), 86400)
    hhmmss = F.format_string("%02d:%02d:%02d", (secs / 3600).cast("int"),
                             ((secs % 3600) / 60).cast("int"), (secs % 60).cast("int"))
    tick = F.struct(hhmmss.alias("time"), (F.col("close") / 100.0).alias("price"),
                    F.col("volume").alias("volume"))
    return (bars.withColumn("date", utc_date("time"))
            .groupBy("symbol", "date")
            .agg(F.array_sort(F.collect_list(tick)).alias("ticks")))


def gap_runs(bars: DataFrame) -> DataFrame:
    """Runs of minutes with no clean bar between two bars of one symbol and UTC day.

    Each bar is compared with the previous bar of its symbol-day; when more
    than one minute separates them, the minutes in between form one run:
    ``symbol, day, gap_start, gap_end, missing_minutes`` (start and end are
    the first and last missing minute).  Minutes before a day's first bar or
    after its last are not counted, since no trading session is assumed.

    The window partitions by ``(symbol, day)``; a day holds at most 1,440
    minute bars, so a symbol with a large share of all rows still spreads
    over as many tasks as it has days.
    """
    minute = F.floor(F.unix_seconds("time") / 60)
    w = Window.partitionBy("symbol", "day").orderBy("_m")
    marks = (bars.select("symbol", utc_date("time").alias("day"), minute.alias("_m"))
             .withColumn("_prev", F.lag("_m").over(w)))
    return (marks.filter(F.col("_m") - F.col("_prev") > 1)
            .select("symbol", "day",
                    F.timestamp_seconds((F.col("_prev") + 1) * 60).alias("gap_start"),
                    F.timestamp_seconds((F.col("_m") - 1) * 60).alias("gap_end"),
                    (F.col("_m") - F.col("_prev") - 1).cast("bigint").alias("missing_minutes")))
