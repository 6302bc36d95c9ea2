"""Report trees, walks and text extraction, checked against brute-force rules."""

from __future__ import annotations

import json
import math
import os
import re

import pytest
from pyspark.sql import functions as F

from marketloom.operators import extract as X
from marketloom.operators import trees as TR
from marketloom.operators.filings import scan
from marketloom.plans import qa
from marketloom.schemas import FILING_FILES, QUESTIONS


def _files(spark, docs):
    rows = [(f"S{i}/10-Q/{i}/full-submission.txt", f"<DOCUMENT>{d}</DOCUMENT>".encode())
            for i, d in enumerate(docs)]
    return spark.createDataFrame(rows, FILING_FILES)


@pytest.mark.parametrize("n,nodes", [(1, 2), (10, 11), (11, 15), (55, 67)])
def test_node_counts(spark, n, nodes):
    # Made-up report text: n words of 4 letters wrap into n chunks at width 4.
    files = _files(spark, [" ".join(["abcd"] * n)])
    tree = TR.build_trees(TR.wrapped_reports(scan(files), width=4))
    assert tree.count() == nodes
    if n > 10:
        parents = {r.node_id: r.parent_id for r in tree.collect()}
        assert parents["chunk_7"] == "group_1" and parents["group_1"] == "root"
        assert parents["chunk_10"] == "group_2"


def test_metadata_and_nested_tree_as_json(spark):
    # Made-up report of eleven words, one per chunk, so that groups of five lie between root and chunks.
    words = [f"w{k:03d}" for k in range(11)]
    reports = TR.wrapped_reports(scan(_files(spark, ["<b>" + " ".join(words) + "</b>"])), width=4)
    rows = {r.node_id: r for r in TR.node_metadata(TR.build_trees(reports), reports).collect()}
    assert {k: (json.loads(r.metadata)["ticker"], json.loads(r.metadata)["depth"]) for k, r in rows.items()} == (
        {"root": ("S0", 0)} | {f"group_{k}": ("S0", 1) for k in range(3)} | {f"chunk_{k}": ("S0", 2) for k in range(11)})
    assert all("b" in json.loads(r.metadata)["tags"] for r in rows.values())
    assert [k for k, r in rows.items() if r.tree_json] == ["root"]
    tree = json.loads(rows["root"].tree_json)
    assert [c["node_id"] for c in tree["children"]] == ["group_0", "group_1", "group_2"]
    leaves = [leaf for child in tree["children"] for leaf in child["children"]]
    assert [(leaf["node_id"], leaf["summary"]) for leaf in leaves] == [(f"chunk_{k}", w) for k, w in enumerate(words)]


def test_every_node_but_root_has_one_existing_parent(spark, sf):
    tree = qa.summary_tree(spark, sf).collect()
    ids = {(r.path, r.node_id) for r in tree}
    for r in tree:
        if r.node_id == "root":
            assert r.parent_id is None and r.level == 0
        else:
            assert (r.path, r.parent_id) in ids and r.summary is not None
        assert (r.raw_text is not None) == r.node_id.startswith("chunk_")


def test_child_lookup_matches_brute_force(spark):
    files = _files(spark, [" ".join(["abcd"] * 12), "a b"])
    reports = TR.wrapped_reports(scan(files), width=4)
    got = {(r.path, r.current, r.target): r.found for r in TR.child_lookup(reports).collect()}
    tree = TR.build_trees(reports).collect()
    by_path = {}
    for r in tree:
        by_path.setdefault(r.path, {})[r.node_id] = r.parent_id
    want = {}
    for path, parents in by_path.items():
        for cur in parents:
            for tgt in list(parents) + ["missing"]:
                want[(path, cur, tgt)] = tgt == cur or parents.get(tgt) == cur
    assert got == want
    assert got[("S0/10-Q/0/full-submission.txt", "root", "group_0")]
    assert not got[("S0/10-Q/0/full-submission.txt", "root", "chunk_0")]


@pytest.mark.parametrize("reply,kind,payload", [
    ("NAVIGATE: chunk_1 ANSWER: x", "answer", "x"),
    ("ANSWER: a ANSWER: b", "answer", "a"),
    ("NAVIGATE:  group_2 ", "navigate", "group_2"),
    ("hello", "error", None),
])
def test_decision(spark, reply, kind, payload):
    d = spark.createDataFrame([(reply,)], "r string").select(TR.decision(F.col("r")).alias("d")).first().d
    assert d.kind == kind
    assert (d.answer if kind == "answer" else d.target) == payload


def test_walk_reaches_an_answer_in_grouped_and_flat_trees(spark):
    import datetime as dt
    # Made-up reports: one long enough for group nodes, one flat.
    long_doc = " ".join(f"word{i} topic{i % 7}." for i in range(60))
    files = _files(spark, [long_doc, "Revenue rose. Margins fell sharply."])
    nodes = TR.build_trees(TR.wrapped_reports(scan(files), width=40))
    t = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    qs = spark.createDataFrame([
        (1, t, None, "S0/10-Q/0/full-submission.txt", "what about topic3", [0.0], [0.0], []),
        (2, t, None, "S1/10-Q/1/full-submission.txt", "did margins fall", [0.0], [0.0], []),
        (3, t, None, None, "no filing", [0.0], [0.0], [])], QUESTIONS)
    final, trace = TR.walk(spark, qs, nodes)
    got = {r.query_id: r for r in final.collect()}
    assert got[1].status == "answered" and got[1].visited[0] == "root" and len(got[1].visited) == 3
    assert got[1].visited[1].startswith("group_") and got[1].visited[2].startswith("chunk_")
    assert got[2].status == "answered" and "Margins fell" in got[2].answer
    assert got[3].status == "no_tree"
    assert trace.filter("query_id = 1").count() == 3


def test_unknown_target_ends_the_walk(spark):
    import datetime as dt
    files = _files(spark, ["a b c"])
    nodes = TR.build_trees(TR.wrapped_reports(scan(files)))
    t = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    qs = spark.createDataFrame([(1, t, None, "S0/10-Q/0/full-submission.txt", "q", [0.0], [0.0], [])],
                               QUESTIONS)
    final, _ = TR.walk(spark, qs, nodes, navigator=lambda c: F.lit("NAVIGATE: chunk_99"))
    row = final.first()
    assert row.status == "error" and "chunk_99" in row.answer


def test_refresh_rebuilds_only_changed_trees(spark, scratch):
    files = _files(spark, ["first report text", "second report text"])
    reports = TR.wrapped_reports(scan(files))
    out1 = os.path.join(scratch, "v1")
    v1 = qa.store_trees(spark, reports, out1, summarize=lambda c: F.concat(F.lit("v1 "), c))
    changed = _files(spark, ["first report text", "second report, revised"])
    v2 = qa.store_trees(spark, TR.wrapped_reports(scan(changed)), os.path.join(scratch, "v2"),
                        previous=out1, summarize=lambda c: F.concat(F.lit("v2 "), c))
    leaf = {r.path: r.summary for r in v2.filter("node_id = 'chunk_0'").collect()}
    assert leaf["S0/10-Q/0/full-submission.txt"].startswith("v1 ")
    assert leaf["S1/10-Q/1/full-submission.txt"].startswith("v2 ")
    assert v1.count() == v2.count()


def test_text_extraction_recovers_reply_values(spark, sf):
    files = scan(spark.read.parquet(os.path.join(sf, "filing_files.parquet")))
    plain = {r.path: r for r in X.eps_plain(files).collect()}
    classes = {(r.path, r.share_class): r for r in X.eps_by_class(files).collect()}
    pref = {r.path: r for r in X.preferred(files).collect()}
    replies = spark.read.parquet(os.path.join(sf, "eps_responses.parquet")).collect()
    import json
    checked = 0
    for rep in replies:
        try:
            p = json.loads(rep.payload)
        except ValueError:
            continue
        if rep.filing_path in plain and "eps_basic" in p and re.fullmatch(r"-?\d+\.\d+", str(p["eps_basic"])):
            assert float(plain[rep.filing_path].eps_basic) == float(p["eps_basic"])
            checked += 1
        if (rep.filing_path, "classA") in classes and re.fullmatch(r"-?\d+\.\d+", str(p.get("eps_basic_classA"))):
            assert float(classes[(rep.filing_path, "classA")].eps_basic) == float(p["eps_basic_classA"])
            checked += 1
    assert checked > 0
    for r in pref.values():
        if r.dps is not None:
            assert math.isclose(r.dps, round(r.par_value * r.dividend_rate * r.depositary_ratio, 6))


def test_text_extraction_reads_income_statements(spark):
    # Made-up statements in the wording of quarterly reports.
    plain = """<p>For the quarterly period ended June 29, 2024</p><table>
      <tr><td></td><td>Three Months Ended</td><td>Nine Months Ended</td></tr>
      <tr><td>Earnings (loss) per share:</td></tr>
      <tr><td>Basic</td><td>$</td><td>1.40</td><td>$</td><td>1.27</td><td>$</td><td>(5.16</td><td>)</td><td>$</td><td>4.67</td></tr>
      <tr><td>Diluted</td><td>$</td><td>1.39</td><td>$</td><td>1.26</td><td>$</td><td>(5.13</td><td>)</td><td>$</td><td>4.64</td></tr>
      <tr><td>Shares used in computing earnings per share:</td></tr>
      <tr><td>Basic</td><td>15,348.5</td><td>15,697.6</td><td>15,401.0</td><td>15,792.5</td></tr></table>
      <p>Depositary Shares, each representing a 1/1,000th interest in a share of 6.00% Series A Preferred Stock,
      liquidation preference $25,000 per share</p>"""
    classes = """<p>Three months ended March 31, 2024</p><table>
      <tr><td>Basic net loss per share, Class A</td><td>$(0.42)</td><td>$(0.30)</td></tr>
      <tr><td>Diluted net loss per share, Class A</td><td>$(0.42)</td><td>$(0.31)</td></tr>
      <tr><td>Basic net loss per share, Class B</td><td>$(0.21)</td><td>$0.10</td></tr></table>"""
    files = scan(_files(spark, [plain, classes]))
    row, = X.eps_plain(files).collect()
    assert (str(row.filing_period), *map(float, row[-4:])) == ("2024-06-29", 1.40, 1.39, -5.16, -5.13)
    found = {r.share_class: (r.eps_basic, r.eps_diluted, r.eps_basic9) for r in X.eps_by_class(files).collect()}
    assert {k: [v and float(v) for v in vs] for k, vs in found.items()} == {
        "classA": [-0.42, -0.42, None], "classB": [-0.21, None, None]}
    terms, = X.preferred(files).collect()
    assert (terms.dividend_rate, terms.par_value, terms.depositary_ratio, terms.dps) == (0.06, 25000, 0.001, 1.5)


def test_summary_tree_reuses_the_trees_of_the_last_run(spark, tiny, scratch):
    first = {(r.path, r.node_id): r.summary for r in qa.summary_tree(spark, tiny, scratch).collect()}
    again = {(r.path, r.node_id): r.summary for r in qa.summary_tree(spark, tiny, scratch).collect()}
    assert first == again and first


def test_walk_calls_the_navigator_once_per_walk_and_round(spark):
    import datetime as dt
    calls = spark.sparkContext.accumulator(0)

    @F.udf("string")
    def counted(node_id, children):
        calls.add(1)
        if children:
            return "NAVIGATE: " + children[0]["id"]
        return "ANSWER: leaf " + node_id

    def navigator(context):
        return counted(context["node_id"], context["children"])

    # Made-up reports and questions: a grouped tree and a flat one.
    long_doc = " ".join(f"word{i} topic{i % 7}." for i in range(60))
    files = _files(spark, [long_doc, "Revenue rose. Margins fell sharply."])
    nodes = TR.build_trees(TR.wrapped_reports(scan(files), width=40))
    t = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    qs = spark.createDataFrame([
        (1, t, None, "S0/10-Q/0/full-submission.txt", "q1", [0.0], [0.0], []),
        (2, t, None, "S1/10-Q/1/full-submission.txt", "q2", [0.0], [0.0], [])], QUESTIONS)
    final, trace = TR.walk(spark, qs, nodes, navigator=navigator)
    assert {r.status for r in final.collect()} == {"answered"}
    assert calls.value == trace.count() == 3 + 2


def test_a_word_of_the_last_leaf_leads_the_walk_there(spark):
    import datetime as dt
    # Made-up report of twelve leaves; only the last of the first group names the plant.
    leaves = [f"Filler text number {i} says little today." for i in range(12)]
    leaves[4] = "Other words come first here. A plant in Oslo."
    nodes = TR.build_trees(TR.wrapped_reports(scan(_files(spark, [" ".join(leaves)])), width=46))
    t = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    qs = spark.createDataFrame([(1, t, None, "S0/10-Q/0/full-submission.txt", "oslo", [0.0], [0.0], [])], QUESTIONS)
    final, _ = TR.walk(spark, qs, nodes)
    row = final.first()
    assert row.status == "answered" and "Oslo" in row.answer
    by_id = {r.node_id: r for r in nodes.collect()}
    assert row.memory == by_id[row.current].summary  # the group on the way adds nothing
    assert by_id["root"].summary


def test_summaries_draw_on_every_part():
    from marketloom.functions.summaries import summary_text
    assert summary_text("Short one. Revenue grew as revenue in Asia grew.\n\nCosts fell.") == (
        "Revenue grew as revenue in Asia grew.\n\nCosts fell.")
    assert summary_text("Alpha beta. Revenue rose. Revenue fell.") == "Revenue rose. Revenue fell."
    assert summary_text(None) == summary_text(" ") == ""
