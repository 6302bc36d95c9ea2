"""Filing and extraction-reply jobs against their reference SQL, plus edge cases."""

from __future__ import annotations

import os
import re

import pytest
from pyspark.sql import functions as F
from marketloom.operators import filings as FL
from marketloom.plans import filings as PF
from marketloom.schemas import EPS_RESPONSES, FILING_FILES


def _files(spark, items):
    return spark.createDataFrame([(p, c) for p, c in items], FILING_FILES)


def test_scan_skips_other_forms_and_stray_files(spark):
    # Made-up archive entries, one with invalid UTF-8 bytes on purpose.
    files = _files(spark, [
        ("AAA/10-Q/1/full-submission.txt", b"<DOCUMENT>x</DOCUMENT>"),
        ("AAA/10-K/2/full-submission.txt", b"<DOCUMENT>x</DOCUMENT>"),
        ("AAA/10-Q/3/filing-index.html", b"<html></html>"),
        ("AAA/.listing-0-0.tmp", b""),
        ("AAA/10-Q/4/full-submission.txt", b"\xff\xfe<DOCUMENT>x</DOCUMENT>"),
    ])
    got = {r.path: r.valid_utf8 for r in FL.scan(files).collect()}
    assert got == {"AAA/10-Q/1/full-submission.txt": True, "AAA/10-Q/4/full-submission.txt": False}


def test_first_document_rules(spark):
    # Made-up submissions for the test.
    files = _files(spark, [
        ("A/10-Q/1/full-submission.txt", b"a<document>\n x \n</DOCUMENT><DOCUMENT>y</DOCUMENT>"),
        ("A/10-Q/2/full-submission.txt", b"no tags at all"),
        ("A/10-Q/3/full-submission.txt", b"<DOCUMENT>never closed"),
        ("A/10-Q/4/full-submission.txt", b"<DOCUMENT> \n </DOCUMENT>"),
        ("A/10-Q/5/full-submission.txt", b"<DOCUMENT><p> </p></DOCUMENT>"),
    ])
    docs = {r.filing_id: r.document for r in FL.with_document(files).collect()}
    assert docs == {"1": "x", "2": None, "3": None, "4": None, "5": "<p> </p>"}
    status = {r.filing_id: r.status for r in FL.text_status(files).collect()}
    assert status == {"1": "done", "2": "no_document", "3": "no_document", "4": "no_document",
                      "5": "empty_text"}


def test_text_keeps_every_cell_and_ends_lines(spark):
    # Made-up report markup for the test.
    html = (b"<DOCUMENT><TYPE>10-Q\n<html><body><h2>Item 1. Money</h2><p>Tom &amp; Jerry&#8217;s"
            b"</p><table><tr><th>eps basic</th><td>(0.42)</td></tr></table></body></html>"
            b"</DOCUMENT>")
    files = _files(spark, [("A/10-Q/1/full-submission.txt", html)])
    text = FL.text_status(files).first().text
    assert text == "10-Q\nItem 1. Money\nTom & Jerry’s\neps basic (0.42)\n"


def test_wrap_chunks_match_a_greedy_word_packer(spark, sf):
    def greedy(text, width):
        words, chunks, cur = list(re.finditer(r"\S+", text)), [], None
        for w in words:
            if cur is None:
                cur = [w.start(), w.end()]
            elif w.end() - cur[0] <= width:
                cur[1] = w.end()
            else:
                chunks.append(text[cur[0]:cur[1]])
                cur = [w.start(), w.end()]
        if cur:
            chunks.append(text[cur[0]:cur[1]])
        return chunks

    files = FL.with_document(spark.read.parquet(os.path.join(sf, "filing_files.parquet")))
    rows = files.filter("document IS NOT NULL").select(
        FL.wrap_text("document").alias("t"),
        FL.wrap_chunks(FL.wrap_text("document"), 200).alias("c200"),
        FL.wrap_chunks(FL.wrap_text("document"), 8000).alias("c8000")).collect()
    assert rows
    for r in rows:
        assert r.c200 == greedy(r.t, 200)
        assert r.c8000 == greedy(r.t, 8000)
        assert "".join(r.c200).replace(" ", "") == r.t.replace(" ", "")


def test_overlong_word_is_its_own_chunk(spark):
    df = spark.createDataFrame([("aa bb\ncc well-known d",)], "t string")
    got = df.select(FL.wrap_chunks(FL.wrap_text("t"), 5).alias("c")).first().c
    assert got == ["aa bb", "cc", "well-known", "d"]


def _replies(spark, payloads):
    import datetime as dt
    t = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    return spark.createDataFrame([(i, f"A/10-Q/{i}/full-submission.txt", t, p)
                                  for i, p in enumerate(payloads)], EPS_RESPONSES)


def test_no_success_gives_null_time_per_success():
    import datetime as dt
    t = dt.datetime(2024, 1, 1)
    assert PF.summary_row("x", 0, 3, t, t)[-1] is None
