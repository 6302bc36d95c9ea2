"""Company names and yearly changes from filings, and best quotes over exchanges."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from marketloom.operators import companies as C
from marketloom.operators.best_quotes import best_quotes
from marketloom.plans import filings as PF
from marketloom.plans import quotes as PQ
from marketloom.schemas import FILING_FILES, QUOTES, TICKERS
from tests.compare import assert_same, spark_rows


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", [(PF.security_master_update, PF.COMPLETED_MASTER_SQL), (PQ.best_quotes, PQ.BEST_QUOTES_SQL)],
                         ids=["master", "quotes"])
def test_matches_reference_sql(spark, data_root, tables, job, sql):
    folder = os.path.join(data_root, tables)
    assert assert_same(job(spark, folder), folder, sql) > 0


def filing(path, name=None, period=None, body="x"):
    """A made-up submission."""
    head = "".join(f"{label}:\t{value}\n" for label, value in ((C.NAME, name), (C.PERIOD, period)) if value is not None)
    return f"{path}/full-submission.txt", f"<SEC-HEADER>\n{head}</SEC-HEADER>\n<DOCUMENT>{body}</DOCUMENT>".encode()


def test_names_of_the_latest_filing_complete_the_master(spark):
    tickers = spark.createDataFrame([("A", " Alpha  Corp ", None, 1), ("B", " ", None, 2), ("C", "Cee", None, 3), ("D", None, None, 4)], TICKERS)
    files = spark.createDataFrame([
        filing("A/10-K/1", "ALPHA CORP", "20240331"), filing("A/10-Q/2", "Old Name", "20231231"), filing("B/8-K/1", "Bee", "20231399"),
        filing("B/8-K/0", "Bee before"), filing("C/10-Q/1", "Sea", "20240331"), filing("C/10-Q/2", " ", "20250331"), filing("E/10-Q/1", "New")],
        FILING_FILES)
    got = sorted((r.symbol, r.name, r.filing_name, r.status) for r in C.completed_master(tickers, files).collect())
    assert got == [("A", "Alpha  Corp", "ALPHA CORP", "kept"), ("B", "Bee", "Bee", "named"), ("C", "Cee", "Sea", "differs"),
                   ("D", None, None, "kept"), ("E", "New", "New", "added")]


def test_reports_are_compared_with_the_year_before(spark):
    def body(revenue, risk):
        return (f"<p>Item 1. Money</p><p>Total revenue was ${revenue}; net income was $(5)</p><p>Item <b>1A</b>. Risk</p><p>{risk}</p>"
                "<p>Item 2. Other</p><p>not counted</p>")
    files = spark.createDataFrame([
        filing("A/10-Q/1", period="20230331", body=body("1,000", "costs rise")), filing("A/10-Q/2", period="20230330", body=body("7", "x")),
        filing("A/10-Q/3", period="20240329", body=body("1,500", "Costs<i>rise</i> &amp; costs fall")),
        filing("A/10-Q/4", period="20240630", body="<p>none</p>"), filing("A/10-Q/5", period="2024"), filing("B/10-Q/1", period="20240331")], FILING_FILES)
    got = {r.path[:8]: tuple(r)[2:] for r in C.year_changes(files).collect()}
    day = dt.date
    # Words with their heading: item, a, risk, costs, rise against item, a, risk, costs (2), rise, fall.
    assert got["A/10-Q/3"][:4] == (day(2024, 3, 29), "A/10-Q/1/full-submission.txt", 500, 0)
    assert got["A/10-Q/3"][4] == pytest.approx(6 / (5 * 9) ** 0.5)
    assert got["A/10-Q/1"] == (day(2023, 3, 31), None, None, None, None)
    assert set(got) == {"A/10-Q/1", "A/10-Q/2", "A/10-Q/3", "A/10-Q/4", "B/10-Q/1"}


def test_busy_days_are_swept_in_stretches(spark, sf):
    points = PQ.quote_feed_load(spark, sf)
    whole = spark_rows(best_quotes(points))
    assert len(whole) > 100 and spark_rows(best_quotes(points, most=3)) == whole


def test_a_task_sorts_few_points_however_many_there_are(spark, monkeypatch):
    monkeypatch.setitem(best_quotes.__globals__, "TASK_POINTS", 10)
    points = spark.range(1000).select(F.lit("ABC").alias("ticker"), F.lit("IEX").alias("exchange"), F.timestamp_seconds("id").alias("time"),
                                      F.lit(1.0).alias("bid"), F.lit(2.0).alias("ask"))
    found = best_quotes(points)
    assert found.rdd.getNumPartitions() == 100
    assert found.count() == 1000


def test_best_quotes_of_one_moment(spark):
    # Made-up points: a tie, a crossed quote, a new day, and a point without an exchange.
    def at(day, second):
        return dt.datetime(2024, 1, day, 15, 0, second, tzinfo=dt.timezone.utc)

    rows = [("T", "N", at(2, 0), 10.0, 11.0, 1.0), ("T", "B", at(2, 1), 10.0, 12.0, 1.0), ("T", "A", at(2, 1), 11.5, 13.0, 1.0),
            ("T", "N", at(2, 2), 9.0, 14.0, 1.0), ("T", None, at(2, 3), 99.0, 1.0, 1.0), ("T", "B", at(3, 0), 1.0, 2.0, 1.0)]
    got = sorted((r.time.day, r.time.second, r.bid, r.bid_exchange, r.ask, r.ask_exchange, r.exchanges)
                 for r in best_quotes(spark.createDataFrame(rows, QUOTES)).collect())
    assert got == [(2, 0, 10.0, "N", 11.0, "N", 1), (2, 1, 11.5, "A", 11.0, "N", 3), (2, 2, 11.5, "A", 12.0, "B", 3), (3, 0, 1.0, "B", 2.0, "B", 1)]
