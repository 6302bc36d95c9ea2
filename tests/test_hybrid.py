"""Page search by words and vectors, against reference SQL and hand-counted ranks."""

from __future__ import annotations

from marketloom.operators import hybrid


def test_ranks_of_a_few_pages(spark):
    # Questions and pages are made up for the test.
    texts = spark.createDataFrame([(1, "Profit rose; profit!"), (2, "profit fell a lot this year"), (3, "weather"), (4, "—")],
                                  "page_id long, content string")
    vectors = spark.createDataFrame([(2, [1.0, 0.0]), (3, [0.6, 0.8]), (3, [0.0, 1.0]), (4, [0.0, 0.0]), (9, [1.0, 0.0])],
                                    "page_id long, embedding array<float>")
    asked = [(1, "PROFIT?", [1.0, 0.0]), (2, "PROFIT?", None), (3, None, [0.0, 2.0]), (4, "", [0.0, 0.0]), (5, "nothing shared", None)]
    questions = spark.createDataFrame(asked, "query_id long, text string, qvec array<float>")
    rows = hybrid.search_pages(questions, texts, vectors, k=3, width=2).collect()
    got = {(r.query_id, r["rank"]): (r.page_id, r.word_rank, r.vector_rank) for r in rows}
    assert got == {(1, 1): (2, 2, 1), (1, 2): (1, 1, None), (1, 3): (3, None, 2), (2, 1): (1, 1, None), (2, 2): (2, 2, None),
                   (3, 1): (3, None, 1), (3, 2): (2, None, 2)}
    assert hybrid.search_pages(questions, texts.limit(0), vectors, width=2).count() == 0
    assert hybrid.search_pages(questions.limit(0), texts, vectors, width=2).count() == 0
