"""News jobs against their reference SQL, plus text, chunk and id edge cases."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from marketloom.functions.chunking import split_text
from marketloom.functions.html import main_text
from marketloom.operators import news as N
from marketloom.plans import news as P
from marketloom.schemas import CHUNK_VECTORS, NEWS_PAGES
from tests.compare import assert_same

CASES = [
    (P.html_main_text, P.MAIN_TEXT_SQL),
    (P.html_metadata, P.METADATA_SQL),
    (P.articles_known_symbols, P.KNOWN_SYMBOL_PAGES_SQL),
    (P.articles_by_symbol, P.ARTICLES_BY_SYMBOL_SQL),
    (P.usable_chunk_vectors, P.USABLE_VECTORS_SQL),
    (P.chunks_per_article, P.CHUNK_COUNTS_SQL),
    (P.articles_with_chunk_vectors, P.NESTED_VECTORS_SQL),
    (P.news_symbol_mentions, P.SYMBOL_MENTIONS_SQL),
    (P.article_metadata_subset, P.VECTOR_KEYS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf, job, sql):
    assert assert_same(job(spark, sf), sf, sql) > 0


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_odd_tables(spark, odd, job, sql):
    assert_same(job(spark, odd), odd, sql)


def _text(spark, html):
    return spark.createDataFrame([(html,)], "html string").select(main_text("html").alias("t")).first().t


def test_main_text_drops_boilerplate(spark):
    # Made-up page for the test.
    html = ("<html><head><title>T</title><script>var x = \"</p>\";</script></head><body>"
            "<nav>Home | Markets</nav><header>Desk</header><!-- ad -->"
            "<article><h1>Head &amp; line</h1><p>First <b>bold\n<p>Second&#8217;s"
            "<div>Third</div></article><footer>(c)</footer></body></html>")
    assert _text(spark, html) == "Head & line\nFirst bold\nSecond’s\nThird"


def test_main_falls_back_to_main_then_body(spark):
    assert _text(spark, "<body><nav>x</nav><main><p>M</p></main></body>") == "M"
    assert _text(spark, "<body><nav>x</nav><aside>y</aside><p>B</p><footer>f</footer></body>") == "B"
    assert _text(spark, "<body><article>  </article><p>B</p></body>") == ""


def test_metadata_missing_gives_nulls(spark):
    # Made-up pages for the test.
    pages = spark.createDataFrame(
        [(1, "a.html", "A", dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc), "<p>text only</p>"),
         (2, "b.html", "A", dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc),
          '<meta CONTENT="Ann" NAME="author"><meta property="article:published_time" '
          'content="2024-03-13T11:34:09-05:00"><link href="u" rel="canonical">')], NEWS_PAGES)
    got = {r.page_id: r for r in N.metadata(pages).collect()}
    assert (got[1].title, got[1].author, got[1].published, got[1].url) == (None, None, None, None)
    assert got[2].author == "Ann" and got[2].url == "u"
    assert got[2].published == dt.datetime(2024, 3, 13, 16, 34, 9)


def test_chunks_without_separator():
    chunks = split_text("x" * 2500)
    assert [len(c) for c in chunks] == [1000, 1000, 900]


def test_chunks_at_paragraphs_have_no_overlap():
    a, b = "a" * 600, "b" * 600
    assert split_text(a + "\n\n" + b) == [a, b]


def test_chunks_overlap_by_whole_words():
    words = " ".join(f"w{i:03d}" for i in range(400))
    chunks = split_text(words)
    assert all(len(c) <= 1000 for c in chunks)
    for prev, nxt in zip(chunks, chunks[1:]):
        tail = prev[-200:].split(" ", 1)[-1]
        assert nxt.startswith(tail) or len(tail) == 0


@settings(max_examples=60, deadline=None)
@given(st.lists(st.sampled_from(["alpha", "be", "\n", "\n\n", " ", "x" * 300, "y" * 1200]),
                max_size=40))
def test_chunks_respect_size_and_lose_no_word(parts):
    text = "".join(parts)
    chunks = split_text(text)
    assert all(0 < len(c) <= 1000 for c in chunks)
    joined = " ".join(chunks)
    for word in text.split():
        for i in range(0, len(word), 1000):
            assert word[i:i + 900][:50] in joined


def test_usable_vectors_rules(spark):
    # Made-up vectors for the test.
    rows = [(1, 0, "enc-a-32", [0.1] * 32), (1, 0, "enc-a-32", [0.1] * 32),
            (1, 1, "enc-a-32", [0.1] * 32), (1, 1, "enc-a-32", [0.2] * 32),
            (1, 2, "enc-a-32", [0.1] * 31), (1, 3, "enc-a-32", None),
            (1, 4, "enc-a-32", [float("nan")] + [0.1] * 31), (1, 5, "enc-b-48", [0.3] * 48),
            (1, 6, "enc-a-32", [])]
    cv = spark.createDataFrame(rows, CHUNK_VECTORS)
    got = sorted((r.chunk_index, r.model) for r in N.usable_vectors(cv).collect())
    assert got == [(0, "enc-a-32"), (5, "enc-b-48")]
    counts = {r.model: (r.chunks, r.usable, r.max_index) for r in N.chunk_counts(cv).collect()}
    assert counts == {"enc-a-32": (6, 1, 6), "enc-b-48": (1, 1, 5)}


def test_nested_chunks_keep_their_own_vectors(spark):
    # Made-up pages and vectors for the test.
    t = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    pages = spark.createDataFrame([(1, "s.html", " abc ", t, ""), (2, "t.html", None, t, "")],
                                  NEWS_PAGES)
    cv = spark.createDataFrame([(1, 0, "enc-a-32", [0.0] * 32), (1, 1, "enc-a-32", None),
                                (1, 2, "enc-a-32", [2.0] * 32), (2, 0, "enc-a-32", None)],
                               CHUNK_VECTORS)
    nested = N.nest_vectors(pages, cv).collect()
    assert len(nested) == 1 and nested[0].symbol == "ABC"
    assert [(c.chunk_index, c.embedding[0]) for c in nested[0].chunks] == [(0, 0.0), (2, 2.0)]
    flat = N.flat_chunks(N.nest_vectors(pages, cv))
    assert flat.count() == 2


def test_article_ids_are_stable_and_never_reused(spark, sf, scratch):
    pages = spark.read.parquet(os.path.join(sf, "news_pages.parquet"))
    tickers = spark.read.parquet(os.path.join(sf, "tickers.parquet"))
    registry = os.path.join(scratch, "ids")
    first_half = pages.filter(F.col("page_id") % 2 == 0)
    a1 = {r.source: r.article_id for r in
          N.assign_ids(spark, N.article_rows(first_half, tickers), "source", registry).collect()}
    a2 = {r.source: r.article_id for r in
          N.assign_ids(spark, N.article_rows(pages, tickers), "source", registry).collect()}
    assert all(a2[s] == i for s, i in a1.items())
    assert len(set(a2.values())) == len(a2)
    assert min(i for s, i in a2.items() if s not in a1) > max(a1.values())
    a3 = {r.source: r.article_id for r in
          N.assign_ids(spark, N.article_rows(pages, tickers), "source", registry).collect()}
    assert a3 == a2


def test_news_articles_one_row_per_source(spark, sf):
    arts = P.news_articles(spark, sf)
    assert arts.count() == arts.select("source").distinct().count() > 0
    assert arts.filter(F.col("content") == "").count() == 0


def test_articles_keep_their_ids_when_a_page_is_added(spark, tiny, scratch):
    pages = spark.read.parquet(os.path.join(tiny, "news_pages.parquet"))
    tickers = spark.read.parquet(os.path.join(tiny, "tickers.parquet"))
    last = pages.agg(F.max("source")).first()[0]
    registry = os.path.join(scratch, "ids")
    runs = []
    for name, part in (("none", pages.limit(0)), ("some", pages.filter(F.col("source") != last)), ("all", pages)):
        stored = P.build_articles(spark, part, tickers, os.path.join(scratch, name), registry)
        runs.append({r.source: r.article_id for r in stored.collect()})
    assert runs[0] == {} and runs[1] and runs[1].items() <= runs[2].items()
    assert len(set(runs[2].values())) == len(runs[2])


def test_ingest_stores_chunks_with_vectors(spark, tiny):
    stored = P.news_ingest(spark, tiny)
    rows = stored.collect()
    assert rows
    for r in rows:
        idx = [c.chunk_index for c in r.chunks]
        assert idx == sorted(idx) and all(len(c.embedding) == 32 for c in r.chunks)
        assert all(len(c.chunk_text) <= 1000 for c in r.chunks)


def test_embed_chunks_gives_unit_vectors(spark, tiny):
    rows = P.embed_chunks(spark, tiny).collect()
    assert rows
    for r in rows:
        if r.embedding is not None:
            assert abs(sum(x * x for x in r.embedding) - 1.0) < 1e-4


def test_every_text_is_split_and_encoded_once(spark, capsys):
    N.embed(N.article_chunks(spark.createDataFrame([(1, "One two")], "page_id long, content string"))).explain()
    assert capsys.readouterr().out.count("ArrowEvalPython") == 2


def test_articles_without_a_vector_are_left_out(spark, capsys):
    texts = ["Shares rose. " * 200, "...", None]
    found = N.embedded_chunks(spark.createDataFrame(list(enumerate(texts)), "article_id long, content string"))
    rows = found.collect()
    assert [r.article_id for r in rows] == [0]
    assert [c.chunk_text for c in rows[0].chunks] == split_text(texts[0])
    assert [c.chunk_index for c in rows[0].chunks] == list(range(len(rows[0].chunks)))
    found.explain()
    plan = capsys.readouterr().out.split("Initial Plan")[-1]
    assert plan.count("ArrowEvalPython") == 2


def test_symbol_mentions_need_standalone_capitals(spark):
    # Made-up page texts and security master for the test.
    tickers = spark.createDataFrame(
        [("ABC", "Abc Corp ", "NYSE", 1), ("XYZ", None, None, 2), ("QRSTUV", "Otc Co", None, 3), ("F", "Motor Co", None, 4)],
        "symbol string, name string, exchange string, cik long")
    pages = spark.createDataFrame([
        (1, "abc_1.html", "ABC", "ABC beats", "ABC and XYZ; XYZ again. xXYZ XYZ9 ÉXYZ QRSTUV"),
        (2, "none_2.html", None, None, "Shares of ABC and F rose, not FF or F1"),
        (3, "abc_3.html", "ABC", "Quiet day", ""),
    ], "page_id long, source string, symbol string, title string, content string")
    got = sorted(tuple(r) for r in N.symbol_mentions(pages, tickers).collect())
    assert got == [(1, "abc_1.html", "ABC", "QRSTUV", "Otc Co", 1),
                   (1, "abc_1.html", "ABC", "XYZ", None, 2),
                   (2, "none_2.html", None, "ABC", "Abc Corp", 1), (2, "none_2.html", None, "F", "Motor Co", 1)]


def test_references_are_decoded_once_and_completely(spark):
    from marketloom.functions.html import decode_entities, meta_value
    cases = {"&#x24;5 &#x5C; &#36;": "$5 \\ $", "caf&eacute; &amp;lt; &#38;lt;": "café &lt; &lt;", "&#128512;&#x1F600;": "😀😀",
             "&#0; &nope; & &": "� &nope; & &", "plain": "plain", "": ""}
    table = spark.createDataFrame([(k,) for k in cases], "t string")
    assert {r.t: r.d for r in table.select("t", decode_entities("t").alias("d")).collect()} == cases
    page = spark.createDataFrame([('<meta name="author-id" content="7"><meta name="author" content="A">',)], "h string")
    assert page.select(meta_value("h", "name", "author")).first()[0] == "A"


@pytest.mark.parametrize("html,text", [
    ("<article><p>One</p><article>Two</article><p>Three</p></article><p>Out</p>", "One\nTwo\nThree"),
    ("<body><aside>a<aside>b</aside>c</aside><p>Story</p><nav>n</nav></body>", "Story"),
    ("<body><nav>open<p>Story</p></body>", "open\nStory"),
    ('<main><p title="a > b">Kept</p><img alt=\'x > y\'> too</main>', "Kept\ntoo"),
    ("<ARTICLE>No end", "No end"),
    ("<body><main-menu>Menu</main-menu><article-list>List</article-list><main><p>Story</p></main></body>", "Story"),
    ("<article><p>5 < 6 and 7 > 2, a<b>c</b> <3</p></article>", "5 < 6 and 7 > 2, ac <3"),
    ("<article><p title=don't>First</p><img alt=\"27\"\"><p data-x='a\">b'>Second</p></article>", "First\nSecond"),
    ("<article><p>Kept</p><scripted>also</scripted><script>no</script ><p>too <a href=", "Kept\nalso\ntoo"),
])
def test_main_text_of_nested_elements_and_quoted_attributes(spark, html, text):
    got = spark.createDataFrame([(html,)], "html string")
    assert got.select(main_text("html").alias("t")).first().t == text


@pytest.mark.parametrize("head,want", [
    # Made-up page heads: title, author, address.
    ("<!-- <title>old</title> --><script>'<title>js</title>'</script><title lang=en> New &amp; <b></title>", ("New & <b>", None, None)),
    ("<meta name=author content=Smith><link rel=canonical href=/a/b?x=1&amp;y=2>", (None, "Smith", "/a/b?x=1&y=2")),
    ("<meta data-content='no' content='Ann \"A\" Lee' name=\"Author\"/>", (None, 'Ann "A" Lee', None)),
    ("<meta name='description' content='name=author content=Bob'><meta name=author content=>", (None, None, None)),
    ("<meta name='x' content='a > b'><LINK HREF='u' REL='shortlink canonical'><link rel=canonical href=v>", (None, None, "u")),
    ("<metadata name=author content=No><meta name=author-id content=7><meta name=author content=\"O'Neil\">", (None, "O'Neil", None)),
])
def test_metadata_is_read_as_html(spark, head, want):
    page = spark.createDataFrame([(1, f"<html><head>{head}</head><body></body></html>")], "page_id long, html string")
    got = N.metadata(page).first()
    assert (got.title, got.author, got.url) == want
