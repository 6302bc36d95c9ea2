"""The best bid and ask over all exchanges at every moment.

A ticker's day is swept in time order with one quote per exchange in memory.  A day
with very many points is cut into equal stretches of time that are swept apart; each
begins with the quotes that the exchanges had when it starts.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketloom.functions.columns import SECONDS_PER_DAY, utc_date
from marketloom.session import ensure_checkpoint_dir

#: Points of one ticker and day that a sweep takes on average at most.
SWEEP_POINTS = 100_000
#: Points that a task sorts on average at most.
TASK_POINTS = 250_000
BEST = "ticker string, time timestamp, bid double, bid_exchange string, ask double, ask_exchange string, exchanges bigint"


def _sweep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows come by ticker, day and stretch, then by time; all points of one time count before its row is made."""
    group, time, shown, quotes = None, None, False, {}
    out: list[tuple] = []

    def close() -> None:
        if shown:
            bid, bidder = min((-bid, name) for name, (bid, _) in quotes.items())
            ask, asker = min((ask, name) for name, (_, ask) in quotes.items())
            out.append((group[0], time, -bid, bidder, ask, asker, len(quotes)))

    for batch in batches:
        rows = zip(*(batch.column(c).to_pylist() for c in ("ticker", "day", "stretch", "micros", "carried", "exchange", "bid", "ask")))
        for ticker, day, stretch, micros, carried, exchange, bid, ask in rows:
            if (ticker, day, stretch) != group or micros != time:
                close()
                if (ticker, day, stretch) != group:
                    group, quotes = (ticker, day, stretch), {}
                time, shown = micros, False
            quotes[exchange] = (bid, ask)
            shown = shown or not carried
        yield _rows(out)
        out.clear()
    close()
    yield _rows(out)


def _rows(found: list[tuple]) -> pa.RecordBatch:
    kinds = [pa.string(), pa.timestamp("us", "UTC"), pa.float64(), pa.string(), pa.float64(), pa.string(), pa.int64()]
    columns = zip(*found) if found else [()] * len(kinds)
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)],
                                      [part.split()[0] for part in BEST.split(", ")])


def best_quotes(points: DataFrame, most: int = SWEEP_POINTS) -> DataFrame:
    """One row per ticker and time at which any exchange has a point.

    ``points`` are de-duplicated quote points; those without an exchange take no
    part.  An exchange's quote is its latest point of the same UTC day.
    """
    ensure_checkpoint_dir(points.sparkSession)
    points = points.where("exchange is not null").select(
        "ticker", utc_date("time").alias("day"), F.unix_micros("time").alias("micros"), "exchange", "bid", "ask").checkpoint()
    sizes = points.groupBy("ticker", "day").agg(F.count("*").alias("points")).checkpoint()
    busy = F.broadcast(sizes.select("ticker", "day", F.ceil(F.col("points") / most).alias("stretches")).where("stretches > 1"))
    second = F.pmod(F.floor(F.col("micros") / 1_000_000), F.lit(SECONDS_PER_DAY))
    cut = points.join(busy, ["ticker", "day"], "left").withColumn("stretch", F.coalesce(
        F.floor(second * F.col("stretches") / SECONDS_PER_DAY), F.lit(0))).withColumn("carried", F.lit(False))
    # An exchange's last point of a stretch holds until the next stretch in which it has one.
    last = cut.where("stretches > 1").groupBy("ticker", "day", "exchange", "stretches", "stretch").agg(
        F.max_by("bid", "micros").alias("bid"), F.max_by("ask", "micros").alias("ask"), F.max("micros").alias("micros"))
    following = F.lead("stretch").over(Window.partitionBy("ticker", "day", "exchange").orderBy("stretch"))
    until = last.withColumn("until", F.coalesce(following, F.col("stretches") - 1)).where("until > stretch")
    carried = until.withColumn("stretch", F.explode(F.sequence(F.col("stretch") + 1, F.col("until")))).select(
        "ticker", "day", "stretch", "exchange", "micros", "bid", "ask", F.lit(True).alias("carried"))
    total = sizes.agg(F.sum("points")).first()[0] or 0
    tasks = max(points.sparkSession.sparkContext.defaultParallelism * 2, -(-total // TASK_POINTS))
    rows = cut.drop("stretches").unionByName(carried).repartition(tasks, "ticker", "day", "stretch")
    return rows.sortWithinPartitions("ticker", "day", "stretch", "micros").mapInArrow(_sweep, BEST)
