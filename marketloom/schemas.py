"""Explicit schemas of the project tables and of the tables the jobs store."""

from __future__ import annotations

from pyspark.sql import types as T

S, L, I, D, TS = T.StringType(), T.LongType(), T.IntegerType(), T.DoubleType(), T.TimestampType()
VEC = T.ArrayType(T.FloatType())


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


# Security master.
TICKERS = _struct(("symbol", S), ("name", S), ("exchange", S), ("cik", L))

# Regular session per exchange: local clock times (HH:MM) in a named time zone.
EXCHANGE_HOURS = _struct(("exchange", S), ("time_zone", S), ("opens", S), ("closes", S))

# One row per line of a raw minute-bar CSV file as delivered.
OHLC_ROWS = _struct(("file_path", S), ("arrived_at", TS), ("line_no", I), ("timestamp", L),
                    ("open", D), ("high", D), ("low", D), ("close", D), ("volume", D))

# One row per line of the tagged-line quote feed.
QUOTE_LINES = _struct(("file_name", S), ("line", S))

NEWS_PAGES = _struct(("page_id", L), ("source", S), ("symbol", S), ("fetched_at", TS), ("html", S))

CHUNK_VECTORS = _struct(("page_id", L), ("chunk_index", I), ("model", S), ("embedding", VEC))

FILING_FILES = _struct(("path", S), ("content", T.BinaryType()))

EPS_RESPONSES = _struct(("response_id", L), ("filing_path", S), ("received_at", TS), ("payload", S))

QUESTIONS = _struct(("query_id", L), ("asked_at", TS), ("symbol", S), ("filing_path", S),
                    ("text", S), ("embedding_a", VEC), ("embedding_b", VEC),
                    ("relevant_pages", T.ArrayType(L)))

TABLES: dict[str, T.StructType] = {
    "tickers": TICKERS,
    "exchange_hours": EXCHANGE_HOURS,
    "ohlc_rows": OHLC_ROWS,
    "quote_lines": QUOTE_LINES,
    "news_pages": NEWS_PAGES,
    "chunk_vectors": CHUNK_VECTORS,
    "filing_files": FILING_FILES,
    "eps_responses": EPS_RESPONSES,
    "questions": QUESTIONS,
}

# The clean bar table: integer cents and whole shares, keyed by (symbol, time).
BARS = _struct(("time", TS), ("symbol", S), ("open", L), ("high", L), ("low", L),
               ("close", L), ("volume", L))

# A parsed quote point, keyed by (ticker, exchange, time).
QUOTES = _struct(("ticker", S), ("exchange", S), ("time", TS), ("bid", D), ("ask", D), ("value", D))

# Vector widths of the two encoders whose output the shop stores.
MODEL_WIDTHS = {"enc-a-32": 32, "enc-b-48": 48}
