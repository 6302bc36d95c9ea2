"""Broadcast hints that depend on a counted size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Rows of a few numbers each that every executor can hold; about 50 MB.
BROADCAST_ROWS = 500_000


def broadcast_if_small(table: DataFrame, most: int = BROADCAST_ROWS) -> DataFrame:
    """``table`` with a broadcast hint if it has at most ``most`` rows, else as it is.

    The table is counted, so it should be a checkpoint or a stored table of narrow rows.
    """
    return F.broadcast(table) if table.count() <= most else table
