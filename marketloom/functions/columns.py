"""Column expressions shared by the jobs, and a helper of the Arrow functions.

All expressions are built-in ones of Spark, so they stay inside whole-stage code
generation; none depends on the session time zone unless its name says so.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86400
# Values of an Arrow batch that are Python objects at one time.
SLICE_ROWS = 256


def path_segment(path: Column | str, index: int) -> Column:
    """The ``index``-th (1-based) slash-separated segment of a path."""
    return F.element_at(F.split(F.col(path) if isinstance(path, str) else path, "/"), index)


def epoch_to_timestamp(seconds: Column | str) -> Column:
    """Epoch seconds to a timestamp instant."""
    return F.timestamp_seconds(F.col(seconds) if isinstance(seconds, str) else seconds)


def to_cents(price: Column | str) -> Column:
    """``floor(price * 100)`` in binary double arithmetic, so 1.15 gives 114.

    The multiply is done on doubles on purpose: it is what the raw bar files
    have always been converted with, and decimal arithmetic would move 593 in
    10,000 values by a cent.  Use :func:`to_exact_cents` for decimal cents.
    """
    c = F.col(price) if isinstance(price, str) else price
    return F.floor(c * F.lit(100.0)).cast("bigint")


def to_exact_cents(price: Column | str) -> Column:
    """Cents from the decimal value of the price text (1.15 gives 115)."""
    c = F.col(price) if isinstance(price, str) else price
    return F.floor(c.cast("string").try_cast("decimal(38,10)") * 100).cast("bigint")


def truncate_to_long(value: Column | str) -> Column:
    """Truncate toward zero (-1.9 gives -1); null when out of the 64-bit range."""
    c = F.col(value) if isinstance(value, str) else value
    return c.try_cast("bigint")


def not_finite(value: Column | str) -> Column:
    """True for null, NaN, +infinity and -infinity."""
    c = F.col(value) if isinstance(value, str) else value
    return c.isNull() | F.isnan(c) | (F.abs(c) == F.lit(float("inf")))


def utc_date(ts: Column | str) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_seconds(c) / SECONDS_PER_DAY).cast("int"))


def local_date(ts: Column | str, zone: str) -> Column:
    """Calendar date of an instant in ``zone`` (daylight saving included)."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return utc_date(F.from_utc_timestamp(c, zone))


def floor_to_seconds(ts: Column | str, seconds: int) -> Column:
    """Start of the epoch-aligned bucket of ``seconds`` length holding ``ts``."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.timestamp_seconds(F.floor(F.unix_seconds(c) / seconds) * seconds)


def strip_unicode(text: Column | str) -> Column:
    """Strip white space at both ends, newlines and Unicode spaces included."""
    c = F.col(text) if isinstance(text, str) else text
    return F.regexp_replace(c, r"(?U)^\s+|\s+$", "")


def utc_wall_time(ts: Column | str) -> Column:
    """An instant as a ``TIMESTAMP_NTZ`` holding its UTC wall time."""
    c = F.col(ts) if isinstance(ts, str) else ts
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return F.timestamp_add("MICROSECOND", F.unix_micros(c), epoch)


def with_columns_once(df: DataFrame, columns: dict[str, Column]) -> DataFrame:
    """Add ``columns`` computed exactly once per row.

    The optimizer inlines column aliases into later expressions and pushes
    filters down with the aliases substituted, so an expensive expression
    (a chain of regexes over a whole page) can end up evaluated many times
    per row.  Emitting the values through a generator (``inline`` of a
    one-element array) is a boundary the optimizer does not inline across.
    """
    packed = F.struct(*[c.alias(n) for n, c in columns.items()])
    return df.select("*", F.inline(F.array(packed)))


def greatest_per_key(df: DataFrame, keys: list[str], by: list[str]) -> DataFrame:
    """One row per ``keys``: the row whose ``by`` tuple is greatest.

    Tuples compare column by column and a null loses to any value.  This is
    an aggregate, not a window: ``max_by`` combines on the map side, so a key
    repeated in a very large share of the rows reaches the shuffle as one
    row per task instead of as one huge window group.  ``by`` should
    identify a row within its key; rows tied on it must be equal.  Columns
    keep their order.
    """
    rest = [c for c in df.columns if c not in keys]
    best = F.max_by(F.struct(*rest), F.struct(*by)).alias("_best")
    return (df.groupBy(*keys).agg(best)
            .select(*keys, *[F.col("_best").getField(c).alias(c) for c in rest])
            .select(*df.columns))


def map_slices(values: pa.Array, make: Callable[[Any], Any], kind: pa.DataType) -> pa.Array:
    """``make`` of every value as an Arrow array, with one short slice as Python objects at a time."""
    made = [pa.array([make(v) for v in values.slice(at, SLICE_ROWS).to_pylist()], kind)
            for at in range(0, len(values), SLICE_ROWS)]
    return pa.concat_arrays(made) if made else pa.array([], kind)
