"""Small tables that the tests of the training-data operators share."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, size string, score string"


def sentence(rng: random.Random, words: int) -> str:
    return " ".join("".join(rng.choice("abcdefghiklmnoprstu") for _ in range(rng.randint(2, 7))) for _ in range(words))


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Made-up rows: nulls, empty and very long texts, ties, repeated rows, columns with clashing names."""
    rng = random.Random(5)
    base = sentence(rng, 120)
    near = base.split()
    near[60] = "changed"
    rows = [(1, base), (2, base), (2, base), (3, " ".join(near)), (4, sentence(rng, 90)), (5, None), (6, ""),
            (7, " \n\t "), (8, "two words"), (9, "Two, WORDS!"), (None, sentence(rng, 30)), (10, sentence(rng, 60_000)),
            (11, "ünï ×÷ 中文 12 #2 e\u0301 ' it's"), (11, "another text of one id"), (12, "!!!")]
    return spark.createDataFrame(
        [(i, t, "en", None if k % 4 == 0 else f"s{k % 3}", 0, "x", "y") for k, (i, t) in enumerate(rows)], SCHEMA)


@pytest.fixture(scope="session")
def no_docs(odd_docs):
    return odd_docs.limit(0)
