"""Minutes without a bar inside the regular trading session of a symbol's exchange.

No calendar is needed: an exchange trades on the days on which any of its symbols
has a bar in the session.  Sessions are local times, so their instants move with
daylight saving.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketloom.functions.columns import utc_date


def _minute(instant: Column) -> Column:
    return F.floor(F.unix_seconds(instant) / 60)


def _session_minute(day: str, clock: str) -> Column:
    """The minute (since 1970, in UTC) at which a local clock time of ``day`` falls."""
    local = F.concat(F.col(day).cast("string"), F.lit(" "), F.col(clock)).try_cast("timestamp_ntz")
    seconds = F.timestamp_diff("SECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), local)
    return _minute(F.to_utc_timestamp(F.timestamp_seconds(seconds), F.col("time_zone")))


def session_gaps(bars: DataFrame, tickers: DataFrame, hours: DataFrame) -> DataFrame:
    """Unbroken runs of session minutes in which a symbol has no bar, whole missing days included.

    ``bars`` needs symbol and time; repeated bars count once.  A symbol is due
    on its exchange's trading days from the day of its first bar to that of its
    last.  Symbols without an exchange, hours or a time zone give no row.

    The runs are the steps of more than a minute between neighbouring bars of a
    symbol-day, the session's two ends included, so each window holds a day.
    """
    open_hours = hours.where("time_zone is not null and closes > opens")
    listed = tickers.select("symbol", "exchange").join(open_hours, "exchange")
    located = bars.select("symbol", "time").join(listed, "symbol").withColumns({
        "day": utc_date(F.from_utc_timestamp("time", F.col("time_zone"))), "minute": _minute(F.col("time"))})
    days = located.groupBy("symbol", "exchange", "day").agg(
        F.max((F.col("minute") >= _session_minute("day", "opens"))
              & (F.col("minute") < _session_minute("day", "closes"))).alias("traded"))
    trading = days.where("traded").select("exchange", F.col("day").alias("due")).distinct()
    spans = days.groupBy("symbol", "exchange").agg(F.min("day").alias("first"), F.max("day").alias("last"))
    sessions = (spans.join(trading, "exchange").where("due between first and last")
                .select("symbol", F.col("due").alias("day"), "exchange").join(open_hours, "exchange")
                .select("symbol", "day", _session_minute("day", "opens").alias("opening"),
                        _session_minute("day", "closes").alias("closing")))
    ends = sessions.select("symbol", "day", F.explode(F.array(F.col("opening") - 1, F.col("closing"))).alias("minute"))
    inside = located.where((F.col("minute") >= _session_minute("day", "opens"))
                           & (F.col("minute") < _session_minute("day", "closes"))).select("symbol", "day", "minute")
    before = F.lag("minute").over(Window.partitionBy("symbol", "day").orderBy("minute"))
    steps = inside.unionByName(ends).withColumn("before", before).where("minute - before > 1")
    return steps.select("symbol", "day", F.timestamp_seconds((F.col("before") + 1) * 60).alias("first_missing"),
                        F.timestamp_seconds((F.col("minute") - 1) * 60).alias("last_missing"),
                        (F.col("minute") - F.col("before") - 1).cast("bigint").alias("minutes"))
