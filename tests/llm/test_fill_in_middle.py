"""Rotated documents against plain slices, and the exact way back."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from marketloom.llm import fill_in_middle as M
from tests.llm.conftest import sentence


def sliced(doc_id, text, seed=1, plain_percent=10, spm_percent=20):
    """(n, form, prefix, middle, output) by slicing the text."""
    text = text or ""
    digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[8 * k:8 * k + 8], 16) for k in range(4)]
    n = len(text)
    a, b = sorted((h[0] % (n + 1), h[1] % (n + 1)))
    if not text or any(s in text for s in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 100 - plain_percent:
        return n, "plain", None, None, text
    p, m, s = "<P>" + text[:a], "<M>" + text[a:b], "<S>" + text[b:]
    return (n, "spm", a, b - a, s + p + m) if h[3] % 100 < spm_percent else (n, "psm", a, b - a, p + s + m)


@pytest.mark.parametrize("options", [{}, {"seed": 7, "plain_percent": 0, "spm_percent": 50}])
def test_documents_equal_slices_and_come_back(spark, odd_docs, no_docs, options):
    rows = [(r.doc_id, r.text) for r in odd_docs.collect()]
    # Made-up texts with whole and broken sentinels.
    rows += [(30 + k, t) for k, t in enumerate(["a <P> b", "<S>", "x<M>", "<P<S<M>"[:-1] * 9, "<<>P>S>M", "é", "\U0001F600<" * 99])]
    rng = random.Random(4)
    rows += [(100 + k, sentence(rng, 12) + "é中\U0001F600"[k % 3]) for k in range(200)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    out = M.rotate_documents(docs, **options)
    back = M.restore_documents(out.withColumnRenamed("doc_id", "row id")).collect()
    got = sorted((r.doc_id is None, r.doc_id or 0, r.n, r.form, r.prefix_chars, r.middle_chars, r.output) for r in out.collect())
    want = sorted((i is None, i or 0, *sliced(i, t, **options)) for i, t in rows)
    assert [tuple(map(str, r)) for r in got] == [tuple(map(str, r)) for r in want]
    assert {r[3] for r in got} == {"plain", "psm", "spm"}
    assert sorted((str(r["row id"]), r.restored) for r in back) == sorted((str(i), t or "") for i, t in rows)
    assert M.rotate_documents(no_docs).count() == 0


@given(st.binary(max_size=300), st.integers(0, 300), st.integers(0, 300))
def test_exchange_swaps_neighbours(data, a, b):
    a, b = sorted((min(a, len(data)), min(b, len(data))))
    buffer = bytearray(data)
    M.exchange(buffer, a, b, len(data))
    assert buffer == data[:a] + data[b:] + data[a:b]


def test_reversal_of_more_than_one_step(monkeypatch):
    monkeypatch.setattr(M, "STEP", 7)
    for size in (0, 1, 13, 14, 15, 100):
        data = np.arange(size)
        M.reverse(data)
        assert data.tolist() == list(range(size))[::-1]
