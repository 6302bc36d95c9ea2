"""Join rows with facts about their groups where a few groups hold most of the rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Fewer groups than this can each hold more than this share of all rows.
HOT_GROUPS = 1000


def join_groups(rows: DataFrame, groups: DataFrame, key: str, size_col: str) -> DataFrame:
    """``rows`` left-joined with ``groups`` (one row per ``key``, its number of rows in ``size_col``).

    Groups with more than a thousandth of the rows that ``groups`` counts are
    joined by broadcast: there are fewer than a thousand of them, however many
    rows there are.  The other groups are small, so the shuffle of their join has
    no hot key.  Both tables are read more than once and should be stored.
    """
    total = groups.agg(F.sum(size_col)).first()[0] or 0
    large = F.col(size_col) * HOT_GROUPS > total
    hot = groups.where(large)
    return (rows.join(F.broadcast(hot), key)
            .unionByName(rows.join(F.broadcast(hot.select(key)), key, "left_anti")
                         .join(groups.where(~large), key, "left")))
