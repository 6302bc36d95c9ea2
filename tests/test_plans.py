"""Physical plans: pruning, broadcasts and no Python in the native steps."""

from __future__ import annotations

from marketloom.operators import bars as B
from marketloom.operators import quotes as Q
from marketloom.plans import bars as P
from marketloom.sources.tables import read_table


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_clean_bars_plan(spark, sf):
    raw, tickers = read_table(spark, sf, "ohlc_rows"), read_table(spark, sf, "tickers")
    plan = _plan(B.clean_bars(raw, tickers, *P.FEB_2024))
    assert "PushedFilters: [IsNotNull(timestamp), GreaterThanOrEqual(timestamp,1706745600)" in plan
    assert "BroadcastHashJoin" in plan
    assert "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan


def test_security_master_is_not_shuffled_before_its_broadcast(spark, sf):
    tickers = read_table(spark, sf, "tickers")
    assert "RoundRobinPartitioning" not in _plan(tickers)


def test_quote_parse_has_no_python(spark, sf):
    plan = _plan(Q.parse_feed(read_table(spark, sf, "quote_lines")))
    assert "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan
    assert "Generate inline" in plan


def test_latest_copy_combines_before_its_shuffle(spark, sf):
    raw, tickers = read_table(spark, sf, "ohlc_rows"), read_table(spark, sf, "tickers")
    plan = _plan(B.clean_bars(raw, tickers))
    partial = plan.index("partial_max_by")
    shuffle = plan.index("Exchange hashpartitioning(symbol")
    assert shuffle < partial  # the tree prints parents first: the partial step is below it
    assert "Window" not in plan


def test_quote_points_are_deduplicated_without_a_window(spark, sf):
    plan = _plan(Q.parse_feed(read_table(spark, sf, "quote_lines")))
    assert "partial_max_by" in plan and "Window" not in plan
