"""Topics of pages: nearness to the own centre, number of groups and typical words."""

from __future__ import annotations

import numpy as np

from marketloom.functions.html import with_main_text
from marketloom.operators import topics as T
from marketloom.operators.news import usable_vectors


def test_few_different_vectors_give_fewer_topics(spark):
    # Pages and vectors are made up for the test.
    rows = [(k, [1.0, 0.0] if k % 3 else [0.0, 2.0]) for k in range(9)] + [(9, [0.0, 0.0]), (10, [1.0, 0.0]), (10, [-1.0, 0.0])]
    vectors = spark.createDataFrame(rows, "page_id long, embedding array<float>")
    pages = spark.createDataFrame([(k, "Gold rose" if k % 3 else "oil") for k in range(12)], "page_id long, content string")
    got = {row.page_id: (row.topic, tuple(row.words)) for row in T.page_topics(pages, pages, vectors).collect()}
    assert set(got) == set(range(9)) and {topic for topic, _ in got.values()} == {1, 2}
    assert got[1] == got[2] == got[8] != got[0] == got[3]
    assert got[1][1] == ("gold", "rose") and got[0][1] == ("oil",)
    one = T.page_topics(pages, pages.limit(0), vectors.where("page_id % 3 > 0 and page_id < 9"))
    assert {(row.topic, len(row.words)) for row in one.collect()} == {(1, 0)}
    assert T.page_topics(pages, pages, vectors.limit(0)).count() == 0
