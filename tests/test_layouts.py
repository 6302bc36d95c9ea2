"""Every storage layout of the bars answers the usual reads alike."""

from __future__ import annotations

from marketloom.operators.layouts import compare_layouts
from marketloom.plans import bars as P
from tests.compare import duck_rows

READS_SQL = P.CLEAN_BARS_CTE + """
SELECT 'all', count(*), sum(volume) FROM clean
UNION ALL SELECT 'range', count(*), sum(volume) FROM clean
  WHERE floor(epoch(time) / 86400) = (SELECT max(floor(epoch(time) / 86400)) FROM clean)
UNION ALL SELECT 'symbol', count(*), sum(volume) FROM clean
  WHERE symbol = (SELECT symbol FROM clean GROUP BY symbol ORDER BY count(*) DESC, symbol LIMIT 1)
UNION ALL SELECT 'latest', count(*), sum(v) FROM (SELECT arg_max(volume, time) AS v FROM clean GROUP BY symbol)"""


def test_layouts_return_the_same_bars(spark, tiny, scratch):
    rows = P.bars_layout_comparison(spark, tiny).collect()
    want = {read: (count, int(volume)) for read, count, volume in duck_rows(tiny, READS_SQL)}
    assert len({(r.layout, r["read"]) for r in rows}) == len(rows) == 20
    for row in rows:
        assert (row.rows, row.volume) == want[row["read"]]
        assert row.stored_bytes > 0 and row.seconds > 0
    none = compare_layouts(P.bars_clean_load(spark, tiny).limit(0), f"{scratch}/none").collect()
    assert len(none) == 20 and not any(r.rows for r in none)
