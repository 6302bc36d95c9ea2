"""One research row per symbol and trading day: price, volume, news and known earnings.

Nothing on a row was known later than its day: an article counts on the day of its
first fetch, and earnings are those of the newest quarter reported by then.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketloom.functions.columns import utc_date
from marketloom.operators.eps import eps_amount, real_date, validate
from marketloom.operators.news import page_symbol


def daily_news(pages: DataFrame) -> DataFrame:
    """Articles per symbol and UTC day of their first fetch under that symbol."""
    first = pages.select(page_symbol().alias("symbol"), "source", "fetched_at").where("symbol is not null").groupBy(
        "symbol", "source").agg(F.min("fetched_at").alias("first"))
    return first.groupBy("symbol", utc_date("first").alias("day")).agg(F.count("*").alias("articles"))


def _quarter_eps(reply: Column, shape: Column) -> Column:
    """Three-month basic EPS, of Class A where there are classes."""
    key = (F.when(shape == "two_class", "eps_basic_classA_GOOGL").when(shape == "one_class", "eps_basic_classA")
           .otherwise("eps_basic"))
    return eps_amount(F.try_element_at(reply, key))


def daily_earnings(replies: DataFrame) -> DataFrame:
    """Per symbol and UTC day, the newest quarter among the replies received on it, as ``known``."""
    known = F.struct(real_date(F.col("m")["filing_period"]).alias("filing_period"), "received_at", "response_id",
                     _quarter_eps(F.col("m"), F.col("shape")).alias("eps"))
    return (validate(replies).where("status = 'ok'")
            .select(F.upper(F.trim(F.col("m")["symbol"])).alias("symbol"), utc_date("received_at").alias("day"),
                    known.alias("known"))
            .groupBy("symbol", "day").agg(F.max("known").alias("known")))


def symbol_day_panel(bars: DataFrame, pages: DataFrame, replies: DataFrame) -> DataFrame:
    """Join both time axes onto the days with a clean bar.

    Each input is first reduced to a row per symbol and day.  The earnings known
    by a day are then a running maximum over the symbol's days, so a window holds
    the days of one symbol, however many bars and pages they have.
    """
    prices = bars.groupBy("symbol", utc_date("time").alias("day")).agg(
        F.max_by("close", "time").alias("close"), F.sum("volume").alias("volume"))
    days = prices.join(daily_news(pages), ["symbol", "day"], "left").withColumn("traded", F.lit(True))
    until = Window.partitionBy("symbol").orderBy("day").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    both = days.unionByName(daily_earnings(replies), allowMissingColumns=True)
    return both.withColumn("known", F.max("known").over(until)).where("traded").select(
        "symbol", "day", "close", "volume", F.coalesce("articles", F.lit(0)).cast("bigint").alias("articles"),
        "known.filing_period", "known.eps")
