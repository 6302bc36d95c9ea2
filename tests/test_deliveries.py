"""Deliveries loaded one by one, session gaps and the research panel."""

from __future__ import annotations

import datetime as dt
import gzip
import itertools
import math
import os

import pytest
from pyspark.sql import functions as F

from marketloom.operators import bars as B
from marketloom.operators import panel
from marketloom.operators.sessions import session_gaps
from marketloom.plans import bars as P
from marketloom.schemas import EPS_RESPONSES, EXCHANGE_HOURS, NEWS_PAGES, OHLC_ROWS, TICKERS
from tests.compare import spark_rows
UTC = dt.timezone.utc


def delivery(path, hour, *lines):
    """Made-up raw rows: (minute, close) or (minute, close, volume) per line."""
    at = dt.datetime(2024, 1, 3, hour, tzinfo=UTC)
    return [(path, at, n, 1704205800 + 60 * m, 1.0, 1.0, 1.0, close, *(rest or [5.0]))
            for n, (m, close, *rest) in enumerate(lines, 1)]


DELIVERIES = [
    delivery("ohlc/aa/d.csv", 1, (0, 1.0), (1, 1.0), (1, 2.0), (2, 1.0)),
    delivery("ohlc/AA/d_r1.csv", 5, (0, 1.0), (1, 1.5), (3, 1.0)),
    delivery("ohlc/AA/d_r2.csv", 9, (1, 2.0), (3, 1.001)),
    delivery("ohlc/AA/bad.csv", 9, (0, 7.0), (1, math.nan)),
    delivery("ohlc/NONE/d.csv", 9, (0, 7.0)),
]
LOG = [("ohlc/AA/d_r1.csv", 5, 1, 1, 1), ("ohlc/AA/d_r2.csv", 9, 0, 1, 1), ("ohlc/aa/d.csv", 1, 3, 0, 0)]


@pytest.mark.parametrize("runs", [[[0, 1, 2, 3, 4]], [[0], [1], [2], [3, 4]], [[2, 3], [1, 4], [0]], [[0, 2], [0, 1, 2, 3], [4]]])
def test_runs_in_any_order_give_one_table_and_log(spark, scratch, runs):
    tickers = spark.createDataFrame([("AA", "A", None, 1)], TICKERS)
    every = spark.createDataFrame(list(itertools.chain(*DELIVERIES)), OHLC_ROWS)
    out, plain = os.path.join(scratch, "log"), os.path.join(scratch, "plain")
    for run in runs:
        raw = spark.createDataFrame([row for k in run for row in DELIVERIES[k]], OHLC_ROWS)
        log = P.load_deliveries(spark, raw, tickers, out)
        loaded = P.load_clean_bars(spark, raw, tickers, plain)
    assert sorted((r.file_path, r.arrived_at.hour, r.added, r.corrected, r.unchanged) for r in log.collect()) == LOG
    want = spark_rows(B.clean_bars(every, tickers))
    assert [r[5] for r in want] == [100, 200, 100, 100]
    assert spark_rows(spark.read.parquet(os.path.join(out, "bars")).select(*B.BAR_COLUMNS)) == want
    assert spark_rows(loaded.select(*B.BAR_COLUMNS)) == want
    bad = spark.read.parquet(os.path.join(out, "quarantine")).collect()
    assert [(r.file_path, r.reason) for r in bad] == [("ohlc/AA/bad.csv", "not_finite")]


def test_sessions_follow_the_clock_change(spark):
    """New York changes its clocks on 10 March 2024: 09:30 is 14:30 UTC before and 13:30 UTC after."""
    hours = spark.createDataFrame([("X", "America/New_York", "09:30", "09:35"), ("CLOSED", "America/New_York", None, None),
                                   ("BACK", "America/New_York", "10:00", "09:00")], EXCHANGE_HOURS)
    tickers = spark.createDataFrame([("AA", None, "X", 1), ("BB", None, "X", 2), ("CC", None, "CLOSED", 3),
                                     ("DD", None, "BACK", 4), ("EE", None, None, 5)], TICKERS)

    def at(day, hour, minute):
        return dt.datetime(2024, 3, day, hour, minute, tzinfo=UTC)

    # Made-up bars.  AA lacks the whole of 11 March, on which BB trades; its bar of 12 March lies after the session.
    bars = [("AA", at(8, 14, 30)), ("AA", at(8, 14, 30)), ("AA", at(8, 14, 33)), ("AA", at(12, 20, 0)),
            *[("BB", at(11, 13, m)) for m in range(30, 35)], ("BB", at(12, 13, 32)),
            *[(s, at(d, 14, 0)) for s in ("CC", "DD", "EE", "FF") for d in (8, 12)]]
    got = session_gaps(spark.createDataFrame(bars, "symbol string, time timestamp"), tickers, hours)
    rows = sorted((r.symbol, r.day.day, r.first_missing.strftime("%H:%M"), r.last_missing.strftime("%H:%M"), r.minutes)
                  for r in got.collect())
    assert rows == [("AA", 8, "14:31", "14:32", 2), ("AA", 8, "14:34", "14:34", 1), ("AA", 11, "13:30", "13:34", 5),
                    ("AA", 12, "13:30", "13:34", 5), ("BB", 12, "13:30", "13:31", 2), ("BB", 12, "13:33", "13:34", 2)]


def test_later_pages_and_replies_never_change_a_day(spark):
    # Made-up bars, pages and replies.
    def at(day, hour=12):
        return dt.datetime(2024, 1, day, hour, tzinfo=UTC)

    def reply(number, day, period, eps, **more):
        values = {"symbol": " aa ", "filing_period": period, "eps_basic": eps, "eps_diluted": "1"} | more
        return number, "p", at(day, 23), str({k: v for k, v in values.items() if v}).replace("'", '"')

    bars = spark.createDataFrame([(at(d, h), "AA", 1, 1, 1, d * 100 + h, 7) for d in (2, 3, 4, 5) for h in (10, 11)],
                                 "time timestamp, symbol string, open long, high long, low long, close long, volume long")
    pages = [(1, "a.html", "aa", at(3), ""), (2, "a.html", "AA ", at(4), ""), (3, "b.html", "AA", at(3), ""),
             (4, "c.html", None, at(3), "")]
    replies = [reply(1, 3, "2023-09-30", "(0.42)"), reply(2, 4, "2023-06-30", "9.99"), reply(3, 4, "2023-13-01", "8"),
               reply(4, 5, "2023-09-30", None, eps_basic_classA="0.5", eps_diluted_classA="1")]

    def panel_of(pages, replies):
        got = panel.symbol_day_panel(bars, spark.createDataFrame(pages, NEWS_PAGES), spark.createDataFrame(replies, EPS_RESPONSES))
        return sorted((r.day.day, r.close, r.volume, r.articles, r.filing_period and r.filing_period.month, r.eps and float(r.eps))
                      for r in got.collect())

    whole = panel_of(pages, replies)
    assert whole == [(2, 211, 14, 0, None, None), (3, 311, 14, 2, 9, -0.42), (4, 411, 14, 0, 9, -0.42), (5, 511, 14, 0, 9, 0.5)]
    known = panel_of([p for p in pages if p[3] < at(4, 0)], [r for r in replies if r[2] < at(4, 0)])
    assert known[:2] == whole[:2]


def test_negative_volume_beyond_64_bits_is_reported(spark):
    raw = spark.createDataFrame(delivery("ohlc/AA/d.csv", 1, (0, 1.0, -1e20), (1, 1.0, -0.5)), OHLC_ROWS)
    assert [r.violations for r in B.column_violations(raw).collect()] == [["volume_range", "negative"]]


def test_log_counts_every_bar_of_the_tables(spark, sf):
    log = P.bars_incremental_load(spark, sf).agg(F.sum("added"), F.sum(F.col("added") + F.col("corrected") + F.col("unchanged")))
    assert log.first()[0] == P.bars_clean_load(spark, sf).count() < log.first()[1]
