"""Quarterly-report submissions: scan, first document, text, sections, signals.

An archive holds ``{SYMBOL}/{FORM}/{accession}/full-submission.txt`` files
plus stray index pages and listings.  The body of a report is the first
``<DOCUMENT>`` block of its submission; later blocks are exhibits.  All
steps are narrow column expressions on one row per filing, so the only
cost that grows with a filing is the regex scan over its own text.
"""

from __future__ import annotations

import re

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketloom.functions.columns import path_segment, strip_unicode, with_columns_once
from marketloom.functions.html import FILING_BLOCK_TAGS, visible_lines
from marketloom.functions.summaries import central_sentences, sentences

FORM = "10-Q"
SUBMISSION = "full-submission.txt"

# Item numbers of a quarterly report and the section each one opens.
SECTION_TYPES = {
    "1": "FINANCIAL_STATEMENTS",
    "1A": "RISK_FACTORS",
    "2": "MANAGEMENT_DISCUSSION",
    "3": "MARKET_RISK",
    "4": "CONTROLS_PROCEDURES",
}

HEADING = r"(?iU)^item\s+([0-9]+[a-z]?)\."


def scan(files: DataFrame) -> DataFrame:
    """Quarterly-report submissions with symbol, filing id and UTF-8 validity.

    ``files`` has ``path`` (relative to the archive root) and ``content``
    (bytes), as the ``binaryFile`` source or the ``filing_files`` table give.
    Other forms, index pages and listings are skipped, not failed.
    """
    parts = F.split("path", "/")
    is_report = ((F.size(parts) == 4) & (F.get(parts, 1) == FORM)
                 & (F.get(parts, 3) == SUBMISSION))
    return (files.filter(is_report)
            .select("path", path_segment("path", 1).alias("symbol"),
                    path_segment("path", 3).alias("filing_id"),
                    F.is_valid_utf8(F.col("content").cast("string")).alias("valid_utf8"),
                    "content"))


def first_document(content: Column | str, valid: Column | str) -> Column:
    """Stripped body of the first ``<DOCUMENT>`` pair; null if none or blank.

    Tags match in any letter case and the body may span lines; later blocks
    are ignored.  Invalid UTF-8 gives null.
    """
    text = F.col(content).cast("string") if isinstance(content, str) else content.cast("string")
    body = F.regexp_extract(text, r"(?is)<document>(.*?)</document>", 1)
    ok = F.col(valid) if isinstance(valid, str) else valid
    return F.when(ok, F.nullif(strip_unicode(body), F.lit("")))


def with_document(files: DataFrame) -> DataFrame:
    """Scanned reports with ``document`` (the first block's body) added.

    The body is computed once per report and the raw bytes dropped, so
    later steps never rescan the whole submission.
    """
    return with_columns_once(scan(files), {
        "document": first_document("content", "valid_utf8")}).drop("content")


def element_lines(document: Column | str) -> Column:
    """Text elements of a report body as a filing parser sees them, in order.

    Block tags (paragraphs, headings, rows, tables, list items and the
    submission's own SGML tags) end an element; cells of a row are joined by
    a space so each table row is one element; entities are decoded.
    """
    return visible_lines(document, FILING_BLOCK_TAGS, cell_tags=("td", "th"))


def text_status(files: DataFrame) -> DataFrame:
    """One row per report with its text status and, when done, its text.

    Status is the first failure: ``read_failed`` (not UTF-8),
    ``no_document`` (no block or a blank one), ``empty_text`` (no visible
    text), else ``done``.  Text is each element followed by a newline.
    """
    docs = with_columns_once(with_document(files), {"_el": element_lines("document")})
    status = (F.when(~F.col("valid_utf8"), "read_failed")
              .when(F.col("document").isNull(), "no_document")
              .when(F.size("_el") == 0, "empty_text")
              .otherwise("done"))
    text = F.concat(F.array_join("_el", "\n"), F.lit("\n"))
    return docs.select("path", "symbol", "filing_id", status.alias("status"),
                       F.when(status == "done", text).alias("text"))


def elements(files: DataFrame) -> DataFrame:
    """One row per text element of each report: ``(path, position, text)``."""
    docs = with_document(files).filter(F.col("document").isNotNull())
    return docs.select("path", "symbol", "filing_id",
                       F.posexplode(element_lines("document")).alias("position", "text"))


def sections(files: DataFrame) -> DataFrame:
    """Item headings of each report, numbered in order, with their section."""
    docs = with_document(files).filter(F.col("document").isNotNull())
    headings = F.filter(element_lines("document"), lambda s: s.rlike(HEADING))
    out = docs.select("path", F.posexplode(headings).alias("pos", "line"))
    item = F.upper(F.regexp_extract("line", HEADING, 1))
    mapping = F.create_map(*[F.lit(x) for kv in SECTION_TYPES.items() for x in kv])
    return out.select("path", (F.col("pos") + 1).cast("int").alias("ordinal"),
                      item.alias("item"),
                      F.coalesce(mapping[item], F.lit("OTHER")).alias("section"))


def money_after(text: Column, phrase: str) -> Column:
    """Whole amount after ``phrase $`` (commas dropped, sign kept, ``(x)`` negative)."""
    plain = F.regexp_extract(text, rf"(?i){phrase}\s*\$\s*(-?[0-9][0-9,]*)", 1)
    paren = F.regexp_extract(text, rf"(?i){phrase}\s*\$\s*\(([0-9][0-9,]*)\)", 1)
    value = F.when(plain != "", F.regexp_replace(plain, ",", "")).when(
        paren != "", F.concat(F.lit("-"), F.regexp_replace(paren, ",", "")))
    return value.try_cast("bigint")


def signals(files: DataFrame) -> DataFrame:
    """Revenue, net income and counts of risk and forward-looking phrases."""
    docs = with_document(files).filter(F.col("document").isNotNull())
    text = F.array_join(element_lines("document"), "\n")
    return docs.select(
        "path",
        money_after(text, "total revenue was").alias("revenue"),
        money_after(text, "net income was").alias("net_income"),
        F.regexp_count(text, F.lit(r"(?i)\brisk\b")).cast("bigint").alias("risk_mentions"),
        F.regexp_count(text, F.lit(r"(?i)we expect")).cast("bigint").alias("forward_mentions"))


def wrap_text(document: Column | str) -> Column:
    """Report body with every tag and every white-space character as a space."""
    no_tags = F.regexp_replace(document if isinstance(document, Column) else F.col(document),
                               r"<[^>]*>", " ")
    return F.regexp_replace(no_tags, r"(?U)\s", " ")


def wrap_chunks(text: Column | str, width: int = 8000) -> Column:
    """Greedy word-preserving chunks of at most ``width`` characters.

    Each chunk is the longest run of whole words, with their spacing, that
    fits; spaces between chunks are dropped and an overlong word stands
    alone.  One regex pass per document, no Python.
    """
    c = F.col(text) if isinstance(text, str) else text
    pattern = rf"(?sU)(\S(?:.{{0,{width - 2}}}\S)?|\S+)(?: +|$)"
    return F.regexp_extract_all(c, F.lit(pattern), 1)


def chunk_wrap(files: DataFrame, width: int = 8000) -> DataFrame:
    """One row per wrapped chunk of each report's first document."""
    docs = with_document(files).filter(F.col("document").isNotNull())
    return docs.select("path", F.posexplode(wrap_chunks(wrap_text("document"), width))
                       .alias("chunk_index", "chunk_text")).withColumn(
        "chunk_index", F.col("chunk_index").cast("int"))


# Stands for a line break of the markup itself, which ends a line but no sentence.
SOFT_BREAK = "\x0b"


def section_paragraphs(blocks: list[str], section: str, inline_tag: str = "", with_headings: bool = False) -> list[str]:
    """The text below the headings of a section, each up to the next heading.

    ``inline_tag`` stands in the blocks for a tag inside a line; it becomes a space.
    """
    inside, out = False, []
    for block in blocks:
        kept = []
        for line in block.split(SOFT_BREAK):
            plain = line.replace(inline_tag, "") if inline_tag else line
            heading = re.match(r"item\s+([0-9]+[a-z]?)\.", plain.strip(), re.IGNORECASE)
            if heading:
                out.append(" ".join(kept))
                kept, inside = [], SECTION_TYPES.get(heading[1].upper()) == section
            if inside and (with_headings or not heading):
                kept.append(line.replace(inline_tag, " ") if inline_tag else line)
        out.append(" ".join(kept))
    return [text for text in out if text.strip()]


@F.pandas_udf(T.ArrayType(T.StringType()))
def _highlights(reports: pd.Series) -> pd.Series:
    def pick(blocks) -> list[str] | None:
        found = [s for text in section_paragraphs(list(blocks), "MANAGEMENT_DISCUSSION") for s in sentences(text)]
        # Table rows and captions end without a stop; they count only where nothing else is said.
        whole = [s for s in found if re.search(r"""[.!?]["')\]\u2019\u201d]*$""", s)]
        return central_sentences(whole or found) or None

    return reports.map(pick)


def discussion_highlights(files: DataFrame) -> DataFrame:
    """One to five sentences that best sum up management's discussion, per report that has one."""
    docs = with_document(files).where("document is not null")
    blocks = visible_lines(F.regexp_replace("document", r"\r?\n|\r", SOFT_BREAK), FILING_BLOCK_TAGS, cell_tags=("td", "th"))
    return docs.select("path", _highlights(blocks).alias("highlights")).where("highlights is not null")
