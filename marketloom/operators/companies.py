"""What submission headers say: company names for the security master, and periods to compare reports by."""

from __future__ import annotations

from collections import Counter

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketloom.functions.columns import greatest_per_key, path_segment, strip_unicode, with_columns_once
from marketloom.functions.html import FILING_BLOCK_TAGS, visible_lines
from marketloom.operators.filings import SUBMISSION, element_lines, first_document, money_after, scan, section_paragraphs

NAME, PERIOD = "COMPANY CONFORMED NAME", "CONFORMED PERIOD OF REPORT"
#: Stands for an inline tag, which parts words but no heading.
INLINE_TAG = "\x02"


def header_value(content: Column, label: str) -> Column:
    """The rest of the first header line that starts with ``label:``, trimmed; '' if there is none."""
    header = F.regexp_replace(content.cast("string"), r"(?is)<document>.*", "")
    return strip_unicode(F.regexp_extract(header, rf"(?m)^{label}:([^\r\n]*)", 1))


def header_date(content: Column) -> Column:
    """The period of report, null unless it is a real date written YYYYMMDD."""
    text = header_value(content, PERIOD)
    return F.when(text.rlike(r"^[0-9]{8}$"), F.try_to_date(text, "yyyyMMdd"))


def stated_names(files: DataFrame) -> DataFrame:
    """``(symbol, filing_name)``: the name in each symbol's latest submission of any form that states one."""
    content = F.col("content")
    read = files.where((F.size(F.split("path", "/")) == 4) & (path_segment("path", 4) == SUBMISSION)
                       & F.is_valid_utf8(content.cast("string")))
    named = read.select(path_segment("path", 1).alias("symbol"), "path", header_value(content, NAME).alias("filing_name"),
                        header_date(content).alias("period")).where("filing_name <> ''")
    return greatest_per_key(named, ["symbol"], ["period", "path"]).select("symbol", "filing_name")


def completed_master(tickers: DataFrame, files: DataFrame) -> DataFrame:
    """The security master with names and symbols that only filings state, and what each row owes to them.

    ``status``: ``added`` for a new symbol, ``named`` where only the filing gives a
    name, ``differs`` where the names differ in more than case and white space,
    else ``kept``.
    """
    own = tickers.select("symbol", F.nullif(strip_unicode("name"), F.lit("")).alias("own"), "exchange", "cik",
                         F.lit(True).alias("listed"))
    both = own.join(stated_names(files), "symbol", "full")

    def plain(name: str) -> Column:
        return F.lower(F.regexp_replace(name, r"(?U)\s+", ""))

    status = (F.when(F.col("listed").isNull(), "added").when(F.col("own").isNull() & F.col("filing_name").isNotNull(), "named")
              .when(plain("own") != plain("filing_name"), "differs").otherwise("kept"))
    return both.select("symbol", F.coalesce("own", "filing_name").alias("name"), "exchange", "cik", "filing_name",
                       status.alias("status"))


@F.pandas_udf(T.StringType())
def _risk_text(reports: pd.Series) -> pd.Series:
    return reports.map(lambda blocks: " ".join(section_paragraphs(list(blocks), "RISK_FACTORS", INLINE_TAG, True)))


@F.pandas_udf(T.DoubleType())
def word_similarity(first: pd.Series, second: pd.Series) -> pd.Series:
    """Cosine of the word counts of two lists of words; null if either has none."""
    def cosine(a, b) -> float | None:
        if a is None or b is None or not len(a) or not len(b):
            return None
        a, b = Counter(a), Counter(b)
        lengths = sum(n * n for n in a.values()) * sum(n * n for n in b.values())
        return sum(n * b[w] for w, n in a.items()) / lengths**0.5

    return pd.Series([cosine(a, b) for a, b in zip(first, second, strict=True)], dtype="float64")


def year_changes(files: DataFrame) -> DataFrame:
    """Each quarterly report beside the same company's report for the same month a year before."""
    docs = with_columns_once(scan(files), {"document": first_document("content", "valid_utf8"),
                                           "period": header_date(F.col("content"))}).drop("content")
    docs = docs.where("document is not null and period is not null")
    text = F.array_join(element_lines("document"), "\n")
    blocks = visible_lines(F.regexp_replace("document", r"\r?\n|\r", "\x0b"), FILING_BLOCK_TAGS, ("td", "th"), INLINE_TAG)
    reports = docs.select(
        "path", "symbol", "period", (F.year("period") * 12 + F.month("period")).alias("month"),
        money_after(text, "total revenue was").alias("revenue"), money_after(text, "net income was").alias("net_income"),
        F.filter(F.split(F.lower(_risk_text(blocks)), r"\P{L}+"), lambda w: w != "").alias("words"))
    before = greatest_per_key(reports, ["symbol", "month"], ["period", "path"]).select(
        "symbol", (F.col("month") + 12).alias("month"), F.col("path").alias("before_path"),
        *[F.col(c).alias(f"before_{c}") for c in ("revenue", "net_income", "words")])
    return reports.join(before, ["symbol", "month"], "left").select(
        "path", "symbol", "period", "before_path", (F.col("revenue") - F.col("before_revenue")).alias("revenue_change"),
        (F.col("net_income") - F.col("before_net_income")).alias("net_income_change"),
        word_similarity("words", "before_words").alias("risk_similarity"))
