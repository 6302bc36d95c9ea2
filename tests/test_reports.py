"""Highlights, figure checks and chunking methods on texts made here."""

from __future__ import annotations

import re

import pytest

from marketloom.functions.summaries import central_sentences, sentences
from marketloom.operators import comparison as C
from marketloom.operators import filings as FL
from marketloom.plans import filings as PF
from marketloom.schemas import FILING_FILES

UNIT = "AA/10-Q/{}/full-submission.txt"


def reports(spark, *bodies):
    """Made-up submissions with one document each."""
    rows = [(UNIT.format(k), f"<DOCUMENT>{body}</DOCUMENT>".encode()) for k, body in enumerate(bodies)]
    return spark.createDataFrame(rows, FILING_FILES)


def test_sentences_are_whole():
    text = 'Sales of Kern Inc. rose by 1.5% to $2.1 million. "We expect more!" (See note 3.) Is U.S. demand up?  Yes, vs. 2022'
    assert sentences(text) == ["Sales of Kern Inc. rose by 1.5% to $2.1 million.", '"We expect more!"', "(See note 3.)",
                               "Is U.S. demand up?", "Yes, vs. 2022"]


def test_central_sentences_do_not_depend_on_their_place():
    telling = ["Revenue grew because demand for chips grew.", "Demand for chips lifted revenue and margins."]
    filler = ["Nothing else changed.", "Offices moved north.", "Two leases end soon.", "Our auditors stay."]
    for order in (telling + filler, filler + telling, filler[:2] + telling + filler[2:]):
        got = central_sentences([*order, "Chips, revenue, demand: all grew."])
        assert got == [s for s in order + ["Chips, revenue, demand: all grew."] if s in got] and 1 <= len(got) <= 3
        assert set(got) & set(telling)
    assert central_sentences([]) == [] and central_sentences(["One.", "One."]) == ["One."]
    assert len(central_sentences([f"Word{chr(97 + k)} stands here alone." for k in range(26)])) <= 5


def test_highlights_come_from_the_discussion(spark):
    files = reports(
        spark,
        "<h2>Item 1. Statements</h2><p>Not this one.</p><h2>Item 2. Discussion</h2><p>Costs &amp; sales\nrose.</p><table><tr><td>5</td>"
        "</tr></table><p>Item 3. Risk</p><p>Nor this one.</p>",
        "<p>item 2. Contents</p><p>Item 3. Contents</p><p>ITEM  2. Discussion<br>Only words without a stop</p>",
        "<p>Item 2. Discussion</p> <p>&nbsp;</p>", "<p>No heading at all.</p>",
        "<p\nclass=a>Item\n2. Not a heading, as its line ends.</p>")
    got = {r.path: r.highlights for r in FL.discussion_highlights(files).collect()}
    assert got == {UNIT.format(0): ["Costs & sales rose."], UNIT.format(1): ["Only words without a stop"]}


def test_highlights_of_all_reports(spark, sf):
    headed = {r.path for r in PF.filing_sections(spark, sf).where("section = 'MANAGEMENT_DISCUSSION'").collect()}
    texts = {r.path: re.sub(r"\s+", " ", r.text) for r in PF.filing_text_extract(spark, sf).where("text is not null").collect()}
    got = {r.path: r.highlights for r in PF.discussion_highlights(spark, sf).collect()}
    assert got and set(got) <= headed
    for path, found in got.items():
        places = [texts[path].index(s) for s in found]
        assert 1 <= len(found) == len(set(found)) <= 5 and places == sorted(places)


@pytest.mark.parametrize("count,sizes", [(0, []), (1, [1]), (100, [100]), (101, [100, 16]), (185, [100, 100]), (186, [100, 100, 16])])
def test_word_windows(spark, count, sizes):
    table = spark.createDataFrame([(" \n".join(f"w{k}" for k in range(count)),)], "t string")
    windows = [w.split() for w in table.select(C.word_windows("t").alias("w")).first().w]
    assert [len(w) for w in windows] == sizes
    assert [w[0] for w in windows] == [f"w{85 * k}" for k in range(len(sizes))]


def test_chunkings_are_scored_by_the_pages_they_find(spark):
    # Made-up stories; each question uses the words of the page judged relevant.
    texts = spark.createDataFrame([(k, f"{w} " * 30 + "shared words") for k, w in enumerate(["oil", "gold", "corn"])],
                                  "page_id long, content string")
    questions = spark.createDataFrame([(1, "oil", [0, 0]), (2, "gold", [1, 9]), (3, "?", [2]), (4, "corn", [])],
                                      "query_id long, text string, relevant_pages array<long>")
    got = {(r.method, r.width): r for r in C.compare_chunkings(texts, questions, k=1).collect()}
    assert set(got) == {(m, w) for m in C.CHUNKINGS for w in (384, 768)}
    for row in got.values():
        assert (row.chunks, row.queries) == (3, 3)
        assert row.precision == pytest.approx(2 / 3) and row.recall == pytest.approx((1 + 0.5 + 0) / 3)


def test_angle_brackets_of_a_filing_are_text(spark):
    files = reports(spark, "<p>5 < 6 and 7 > 2</p>")
    assert [r.text for r in FL.elements(files).collect()] == ["5 < 6 and 7 > 2"]
    assert FL.text_status(files).first().text == "5 < 6 and 7 > 2\n"
