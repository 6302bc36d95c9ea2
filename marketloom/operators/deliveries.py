"""Bars delivery by delivery: what each one added, corrected or repeated.

A delivery is one raw file as it arrived.  Every bar is compared with the one
that the delivery before it left for the same symbol and minute, so the history
of a minute is a window on ``(symbol, time)``: a fine key, over which a busy
symbol spreads.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketloom.operators.bars import BAR_COLUMNS, VALUES, accepted_rows, known_symbols, latest_copy, to_bar_units

DELIVERY = ("file_path", "arrived_at")


def delivered_bars(raw: DataFrame, tickers: DataFrame) -> DataFrame:
    """One row per delivery, symbol and minute; of a minute's lines the last one counts."""
    kept = known_symbols(accepted_rows(raw), tickers)
    last = latest_copy(kept, [*DELIVERY, "symbol", "time"], ["line_no"])
    return to_bar_units(last).select(*DELIVERY, *BAR_COLUMNS)


def with_changes(versions: DataFrame) -> DataFrame:
    """Add ``change`` (added, corrected or unchanged) and ``current`` to all versions of some bars.

    Versions of a bar follow each other by arrival, then by file path; the last one is current.
    """
    history = Window.partitionBy("symbol", "time").orderBy("arrived_at", "file_path")
    bar = F.struct(*VALUES)
    before = F.lag(bar).over(history)
    change = F.when(before.isNull(), "added").when(before.eqNullSafe(bar), "unchanged").otherwise("corrected")
    return versions.withColumns({"change": change, "current": F.lead("time").over(history).isNull()})


def delivery_log(history: DataFrame) -> DataFrame:
    """How many bars each delivery added, corrected and left unchanged."""
    return history.groupBy(*DELIVERY).agg(
        *[F.count_if(F.col("change") == kind).alias(kind) for kind in ("added", "corrected", "unchanged")])
