"""The tagged-line quote feed: parse, quarantine, de-duplicate, export, bar.

A feed line reads
``stock_price,ticker=ABC,exchange=NYSE bid=10.01,ask=10.03,value=10.02 1704205980123456789``:
the measurement and comma-separated ``key=value`` tags, a space, the
comma-separated fields, a space and epoch nanoseconds.  Tag and field order
is free.  Parsing is a chain of built-in string expressions, so it runs in
generated code with no Python.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketloom.functions.columns import greatest_per_key, to_cents, to_exact_cents, utc_date

MEASUREMENT = "stock_price"
_PAIR = r"[^,=]+=[^,=]+"
_DECIMAL = r"^[+-]?(\d+(\.\d*)?|\.\d+)$"
QUOTE_COLUMNS = ("ticker", "exchange", "time", "bid", "ask", "value")


# Characters a line is stripped of at both ends: the whitespace class of
# Java regular expressions (space, tab, newline, vertical tab, form feed, CR).
WHITESPACE = " \t\n\u000b\f\r"


def _pair(text: Column, key: str) -> Column:
    """The first ``key=value`` pair of a comma-separated list, '' when absent.

    Plain string search: it takes a fraction of the time of a regular expression.
    """
    listed = F.concat(F.lit(","), text)
    at = F.instr(listed, f",{key}=")
    return F.when(at > 0, F.substring_index(F.substr(listed, at + 1), ",", 1)).otherwise(F.lit(""))


def _value(pair: str, key: str) -> Column:
    """The value of a pair found by :func:`_pair`; null when the key is absent."""
    c = F.col(pair)
    return F.when(c != "", F.substr(c, F.lit(len(key) + 2), F.length(c)))


def parse_lines(lines: DataFrame) -> DataFrame:
    """Add parse results to raw feed lines.

    Adds ``text`` (the line stripped at both ends), ``skip`` (blank or
    comment), ``valid``, ``reason`` for invalid lines, and the typed
    ``ticker, exchange, time, bid, ask, value``.

    Each search runs once per line: one projection finds the
    parts and pairs, and the checks and typed values read those columns.
    The results leave one struct through ``inline``: a generator is a
    boundary the optimizer does not push predicates across, so a filter on
    ``valid`` runs after the parse instead of being inlined (with every
    regex repeated) into the scan.
    """
    text = F.btrim("line", F.lit(WHITESPACE))
    df = lines.select(*lines.columns, text.alias("text")).withColumn("_parts", F.split("text", " "))
    parts = F.col("_parts")
    head, fields = parts[0], F.get(parts, 1)
    comma = F.instr(head, ",")
    tags = F.when(comma > 0, F.substr(head, comma, F.length(head))).otherwise(F.lit(""))
    stamp = F.get(parts, 2)
    pieces = df.select(
        *lines.columns, "text", F.size(parts).alias("_n"), head.alias("_head"),
        fields.alias("_fields"), F.when(stamp.rlike(r"^-?\d+$"), stamp.try_cast("bigint")).alias("_nanos"),
        _pair(tags, "ticker").alias("_ticker"), _pair(tags, "exchange").alias("_exchange"),
        *[_pair(fields, k).alias(f"_{k}") for k in ("bid", "ask", "value")])
    ticker_raw = _value("_ticker", "ticker")
    bid, ask, value = (_value(f"_{k}", k) for k in ("bid", "ask", "value"))
    nanos = F.col("_nanos")
    three = F.col("_n") == 3
    has_ticker = ticker_raw.isNotNull() & (ticker_raw != "")
    head_ok = F.col("_head").rlike(rf"^{MEASUREMENT}(,{_PAIR})+$")
    fields_ok = F.col("_fields").rlike(rf"^{_PAIR}(,{_PAIR})*$")
    numbers_ok = bid.rlike(_DECIMAL) & ask.rlike(_DECIMAL) & value.rlike(_DECIMAL)
    # A column of its own: within the generator the checks would run at each use.
    checked = pieces.withColumn("_valid", F.coalesce(
        three & head_ok & has_ticker & fields_ok & numbers_ok & nanos.isNotNull(), F.lit(False)))
    valid = F.col("_valid")
    lacks_field = bid.isNull() | ask.isNull() | value.isNull()
    micros = F.expr("_nanos div 1000") - (nanos % 1000 < 0).cast("bigint")  # exact, rounded down
    skip = (F.col("text") == "") | F.col("text").startswith("#")
    parsed = F.struct(
        skip.alias("skip"),
        (~skip & valid).alias("valid"),
        F.when(skip | valid, None)
        .when(three & has_ticker & lacks_field, "missing_field")
        .otherwise("malformed").alias("reason"),
        F.upper(ticker_raw).alias("ticker"),
        _value("_exchange", "exchange").alias("exchange"),
        F.timestamp_micros(micros).alias("time"),
        bid.try_cast("double").alias("bid"),
        ask.try_cast("double").alias("ask"),
        value.try_cast("double").alias("value"))
    return checked.select(*lines.columns, "text", F.inline(F.array(parsed)))


def quarantine(lines: DataFrame) -> DataFrame:
    """Invalid feed lines with the reason, repeats kept as separate rows."""
    parsed = parse_lines(lines)
    return (parsed.filter(~F.col("skip") & ~F.col("valid"))
            .select("file_name", F.col("text").alias("line"), "reason"))


def dedupe_points(points: DataFrame, extra_keys: tuple[str, ...] = ()) -> DataFrame:
    """One row per ``(ticker, exchange, time)``: greatest value, then bid, then ask.

    A null exchange equals a null exchange.  ``extra_keys`` may add columns
    that are functions of the key (such as the minute) so that a later
    aggregation on them can reuse the same shuffle.
    """
    return greatest_per_key(points, ["ticker", "exchange", "time", *extra_keys],
                            ["value", "bid", "ask"])


def parse_feed(lines: DataFrame) -> DataFrame:
    """Valid feed lines as quote points, de-duplicated."""
    valid = parse_lines(lines).filter("valid").select(*QUOTE_COLUMNS)
    return dedupe_points(valid)


def export_lines(quotes: DataFrame) -> DataFrame:
    """Quote points as canonical feed lines, with their UTC day."""
    exch = F.when(F.col("exchange").isNull(), F.lit("")).otherwise(
        F.concat(F.lit(",exchange="), F.col("exchange")))
    line = F.concat(
        F.lit(MEASUREMENT + ",ticker="), F.col("ticker"), exch,
        F.lit(" bid="), F.format_string("%.2f", "bid"),
        F.lit(",ask="), F.format_string("%.2f", "ask"),
        F.lit(",value="), F.format_string("%.2f", "value"),
        F.lit(" "), (F.unix_micros("time") * 1000).cast("string"))
    return quotes.select(utc_date("time").alias("day"), line.alias("line"))


def minute_bars(lines: DataFrame) -> DataFrame:
    """One-minute bars per ticker from de-duplicated quote values.

    Exchanges are merged.  Open is the earliest point's value (lowest on a
    tie), close the latest's (highest on a tie).  The input is shuffled once,
    on ``(ticker, minute)``: that partitioning serves the de-duplication
    and both aggregation levels.  Ties on time are first collapsed per
    ``(ticker, minute, time)`` so the final aggregate stays a hash aggregate.
    """
    valid = (parse_lines(lines).filter("valid").select(*QUOTE_COLUMNS)
             .withColumn("minute", F.timestamp_seconds(F.floor(F.unix_seconds("time") / 60) * 60))
             .repartition("ticker", "minute"))
    points = dedupe_points(valid, ("minute",))
    per_time = points.groupBy("ticker", "minute", "time").agg(
        F.min("value").alias("lo"), F.max("value").alias("hi"), F.count(F.lit(1)).alias("n"))
    return per_time.groupBy("ticker", "minute").agg(
        F.min_by("lo", "time").alias("open"),
        F.max("hi").alias("high"),
        F.min("lo").alias("low"),
        F.max_by("hi", "time").alias("close"),
        F.sum("n").alias("ticks"))


def bar_agreement(quote_bars: DataFrame, bars: DataFrame) -> DataFrame:
    """One-minute quote bars beside the clean minute bars of the same symbol and minute.

    ``quote_bars`` is :func:`minute_bars` output, ``bars`` the clean bar
    table in integer cents.  Quote prices become cents by the rule of the bar
    table, so equal prices never differ.
    Returns ``symbol, time``, open and close of both feeds, their differences
    in cents (quote minus bar), the quote tick count and the bar volume, for
    every minute both feeds cover.

    Both sides are keyed by ``(symbol, minute)``, so the inner join shuffles
    on that fine key and a symbol with many quotes spreads over its minutes.
    """
    q = quote_bars.select(F.col("ticker").alias("symbol"), F.col("minute").alias("time"),
                          to_cents("open").alias("quote_open"),
                          to_cents("close").alias("quote_close"), "ticks")
    b = bars.select("symbol", "time", F.col("open").alias("bar_open"),
                    F.col("close").alias("bar_close"), F.col("volume").alias("bar_volume"))
    return (q.join(b, ["symbol", "time"])
            .select("symbol", "time", "bar_open", "quote_open",
                    (F.col("quote_open") - F.col("bar_open")).alias("open_diff"),
                    "bar_close", "quote_close",
                    (F.col("quote_close") - F.col("bar_close")).alias("close_diff"),
                    "ticks", "bar_volume"))


def spread_stats(points: DataFrame) -> DataFrame:
    """Per ticker and UTC day: points, crossed points and the bid-ask spread in cents.

    ``points`` are de-duplicated quote points, exchanges merged.  The spread
    is ask minus bid in cents taken from the decimal text of each price, so
    it is exact; a crossed point (bid above ask) has a negative spread and is
    counted separately.  Every measure combines on the map side, so a ticker
    that carries a large share of the feed is one row per task before the
    shuffle.
    """
    spread = to_exact_cents("ask") - to_exact_cents("bid")
    return (points.groupBy("ticker", utc_date("time").alias("day")).agg(
        F.count(F.lit(1)).alias("points"),
        F.count_if(F.col("bid") > F.col("ask")).alias("crossed"),
        F.avg(spread).alias("mean_spread"),
        F.max(spread).alias("max_spread")))
