"""Bar jobs against their reference SQL, plus edge cases on rows built here."""

from __future__ import annotations

import datetime as dt
import math
import os

import pytest
from pyspark.sql import functions as F

from marketloom.operators import bars as B
from marketloom.plans import bars as P
from marketloom.schemas import OHLC_ROWS, TICKERS
from tests.compare import assert_same

CASES = [
    (P.bars_file_quarantine, P.FILE_QUARANTINE_SQL),
    (P.bars_file_clean, P.CLEAN_FILE_ROWS_SQL),
    (P.bars_unknown_symbols, P.UNKNOWN_SYMBOLS_SQL),
    (P.bars_duplicate_keys, P.DUPLICATE_KEYS_SQL),
    (P.bars_column_check, P.COLUMN_VIOLATIONS_SQL),
    (P.bars_clean_load, P.CLEAN_BARS_SQL),
    (P.bars_time_partition, P.BARS_BY_DAY_SQL),
    (P.bars_compact_by_symbol, P.CLEAN_BARS_SQL),
    (P.bars_rollup, P.ROLLUP_SQL),
    (P.bars_daily_local, P.DAILY_LOCAL_SQL),
    (P.latest_bars, P.LATEST_BARS_SQL),
    (P.symbol_day_documents, P.SYMBOL_DAY_DOCUMENTS_SQL),
    (P.tickers_column_check, P.TICKER_VIOLATIONS_SQL),
    (P.bars_gap_report, P.GAP_RUNS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf, job, sql):
    n = assert_same(job(spark, sf), sf, sql)
    assert n > 0 or job is P.bars_column_check


@pytest.mark.parametrize("job,sql", CASES[:6], ids=[c[0].__name__ for c in CASES[:6]])
def test_odd_tables(spark, odd, job, sql):
    assert_same(job(spark, odd), odd, sql)


def _raw(spark, rows):
    t0 = dt.datetime(2024, 1, 3, tzinfo=dt.timezone.utc)
    full = [(p, t0, n, ts, o, h, lo, c, v) for (p, n, ts, o, h, lo, c, v) in rows]
    return spark.createDataFrame(full, OHLC_ROWS)


def test_cents_and_volume_follow_double_arithmetic(spark):
    # Made-up bar lines for the test.
    raw = _raw(spark, [
        ("ohlc/abc/d.csv", 1, 1704067200, 1.15, 0.29, 10.005, -1.005, 99.9),
        ("ohlc/abc/d.csv", 2, 1704067260, 1.0, 1.0, 1.0, 1.0, -1.9),
        ("ohlc/abc/d.csv", 3, 1704067320, 1.0, 1.0, 1.0, 1.0, 2.5e6),
    ])
    got = {r.line_no: r for r in B.clean_file_rows(raw).collect()}
    assert (got[1].open, got[1].high, got[1].low, got[1].close) == (114, 28, 1000, -101)
    assert [got[i].volume for i in (1, 2, 3)] == [99, -1, 2500000]
    assert got[1].symbol == "ABC"
    assert got[1].time == dt.datetime(2024, 1, 1, 0, 0)


@pytest.mark.parametrize("bad", [None, math.nan, math.inf, -math.inf])
def test_one_bad_value_rejects_the_whole_file(spark, bad):
    # Made-up bar lines for the test.
    raw = _raw(spark, [
        ("ohlc/AA/1.csv", 1, 60, 1.0, 1.0, 1.0, 1.0, 1.0),
        ("ohlc/AA/1.csv", 2, 120, 1.0, bad, 1.0, 1.0, 1.0),
        ("ohlc/AA/2.csv", 1, 60, 2.0, 2.0, 2.0, 2.0, 2.0),
    ])
    kept = B.clean_file_rows(raw).select("file_path").distinct().collect()
    assert [r.file_path for r in kept] == ["ohlc/AA/2.csv"]
    q = B.file_quarantine(raw).collect()
    assert len(q) == 1 and q[0].first_bad_line == 2
    assert q[0].reason == ("missing" if bad is None else "not_finite")


def test_latest_delivery_wins_and_rerun_is_stable(spark):
    # Made-up deliveries for the test.
    early = dt.datetime(2024, 1, 3, tzinfo=dt.timezone.utc)
    late = early + dt.timedelta(hours=5)
    rows = [("ohlc/AA/d.csv", early, 1, 60, 1.0, 1.0, 1.0, 1.0, 1.0),
            ("ohlc/AA/d_r1.csv", late, 1, 60, 2.0, 2.0, 2.0, 2.0, 2.0),
            ("ohlc/AA/d.csv", early, 2, 120, 1.0, 1.0, 1.0, 1.0, 1.0),
            ("ohlc/AA/d.csv", early, 3, 120, 3.0, 3.0, 3.0, 3.0, 3.0)]
    raw = spark.createDataFrame(rows, OHLC_ROWS)
    tickers = spark.createDataFrame([("AA", "A", None, 1)], TICKERS)
    got = {r.time.minute: r.close for r in B.clean_bars(raw, tickers).collect()}
    assert got == {1: 200, 2: 300}
    again = {r.time.minute: r.close for r in B.clean_bars(raw.repartition(3), tickers).collect()}
    assert again == got


def test_stored_table_is_partitioned_and_rerun_keeps_one_copy(spark, tiny, scratch):
    raw = spark.read.parquet(os.path.join(tiny, "ohlc_rows.parquet"))
    tickers = spark.read.parquet(os.path.join(tiny, "tickers.parquet"))
    out = os.path.join(scratch, "load")
    first = P.load_clean_bars(spark, raw, tickers, out).count()
    stored = P.load_clean_bars(spark, raw, tickers, out)
    assert stored.count() == first
    assert stored.groupBy("symbol", "time").count().filter("count > 1").count() == 0
    one_day = stored.filter(F.col("day") == dt.date(2024, 1, 2))
    plan = one_day._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(day" in plan


def test_rollup_of_rollups_equals_direct_rollup(spark, sf):
    raw = spark.read.parquet(os.path.join(sf, "ohlc_rows.parquet"))
    tickers = spark.read.parquet(os.path.join(sf, "tickers.parquet"))
    bars = B.clean_bars(raw, tickers)
    five = B.rollup(bars, {"5 minutes": 300}).withColumnRenamed("bucket_start", "time")
    hourly_from_five = (five.withColumn("b", F.timestamp_seconds(F.floor(F.unix_seconds("time") / 3600) * 3600))
                        .groupBy("symbol", "b")
                        .agg(F.min_by("open", "time").alias("open"), F.max("high").alias("high"),
                             F.min("low").alias("low"), F.max_by("close", "time").alias("close"),
                             F.sum("volume").alias("volume"), F.sum("bars").alias("bars")))
    direct = B.rollup(bars, {"1 hour": 3600}).drop("interval").withColumnRenamed("bucket_start", "b")
    assert hourly_from_five.select(*direct.columns).exceptAll(direct).count() == 0
    assert direct.exceptAll(hourly_from_five.select(*direct.columns)).count() == 0


def test_gap_report_on_odd_tables(spark, odd):
    assert_same(P.bars_gap_report(spark, odd), odd, P.GAP_RUNS_SQL)


def test_gap_runs_match_a_minute_by_minute_count(spark):
    # Made-up clean bars: gaps inside a day, a lone bar, and a second day.
    day = 1704240000  # 2024-01-03 00:00 UTC
    minutes = {"AA": [0, 1, 5, 6, 7, 20, 1439], "BB": [600], "CC": [3, 4, 5]}
    rows = [(dt.datetime.fromtimestamp(day + 60 * m, dt.timezone.utc), s, 1, 1, 1, 1, 1)
            for s, ms in minutes.items() for m in ms]
    rows.append((dt.datetime.fromtimestamp(day + 86400 + 120, dt.timezone.utc), "AA", 1, 1, 1, 1, 1))
    bars = spark.createDataFrame(rows, "time timestamp, symbol string, open long, high long, "
                                       "low long, close long, volume long")
    got = sorted((r.symbol, r.missing_minutes, r.gap_start, r.gap_end)
                 for r in B.gap_runs(bars).collect())
    want = []
    for s, ms in minutes.items():
        present = set(ms)
        run = []
        for m in range(min(ms), max(ms) + 2):
            if m not in present and m <= max(ms):
                run.append(m)
            elif run:
                want.append((s, len(run), dt.datetime(2024, 1, 3) + dt.timedelta(minutes=run[0]),
                             dt.datetime(2024, 1, 3) + dt.timedelta(minutes=run[-1])))
                run = []
    assert got == sorted(want)


def test_a_second_delivery_adds_to_the_stored_day(spark, scratch):
    def rows(symbol, close):  # made-up bars of one minute
        at = dt.datetime(2024, 1, 2, 15, 0)
        return spark.createDataFrame([(f"ohlc/{symbol}/2024-01-02.csv", at, 1, 1704205980, 1.0, 1.0, 1.0, close, 5.0)],
                                     OHLC_ROWS)

    tickers = spark.createDataFrame([("AA", "A", None, 1), ("BB", "B", None, 2)], TICKERS)
    out = os.path.join(scratch, "load")
    assert P.load_clean_bars(spark, rows("ZZ", 1.0), tickers, out).count() == 0
    for symbol, close in [("AA", 1.0), ("BB", 2.0), ("BB", 2.0), ("AA", 3.0)]:
        stored = P.load_clean_bars(spark, rows(symbol, close), tickers, out)
    assert {r.symbol: r.close for r in stored.collect()} == {"AA": 300, "BB": 200}
    assert stored.count() == 2
