"""Exact copies against a plain grouping of the whole texts."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
import pytest
import xxhash

from marketloom.llm import exact_copies as E
from tests.llm.conftest import sentence


def plain_groups(rows):
    """{(id, keep_id, size, digest): kept rows} by grouping the texts themselves."""
    groups = {}
    for i, text in rows:
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]+", " ", text or ""), []).append(i)
    want = {}
    for text, ids in groups.items():
        keep = min((i for i in ids if i is not None), default=None)
        for i in ids:
            want[i, keep, len(ids), hashlib.sha256(text.encode()).hexdigest()] = int(i == keep)
    return want


def found_groups(found):
    got = {}
    for r in found.collect():
        key = r.doc_id, r.keep_id, r.group_size, r.text_sha256
        got[key] = got.get(key, 0) + int(r.kept)
    return got


def test_groups_equal_a_plain_grouping(spark, odd_docs, no_docs):
    rows = [(r.doc_id, r.text) for r in odd_docs.collect()]
    long = rows[11][1]
    # Made-up copies of the very long text: other white space, a changed end, a changed start, one word moved.
    rows += [(20, long.replace(" ", "\n\t", 50)), (21, long + " "), (22, long[:-1] + "#"), (23, "#" + long[1:]),
             (24, " ".join(long.split()[1:] + long.split()[:1])), (25, "a" * 50_000), (26, "a" * 50_000), (27, "a" * 50_001)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string").repartition(5)
    assert found_groups(E.find_copies(docs)) == plain_groups(rows)
    assert E.find_copies(no_docs).count() == 0


def test_a_large_group_and_many_small_ones(spark):
    rng = random.Random(3)
    texts = [sentence(rng, 40) for _ in range(300)]
    rows = [(i, "the same text" if i % 3 == 0 else texts[i * 7 % 300]) for i in range(4000)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    assert found_groups(E.find_copies(docs)) == plain_groups(rows)
    assert E.drop_copies(docs).count() == len({t for _, t in rows})


def test_a_shared_identifier_is_found_and_replaced(spark):
    def weak(chunk, seed):
        return xxhash.xxh3_128_digest(chunk, seed) if seed else bytes([chunk[0]] * 16)

    rows = [(1, "one text"), (2, "other text"), (3, "one text"), (4, "only here")]
    assert found_groups(E.find_copies(spark.createDataFrame(rows, "doc_id bigint, text string"), digest=weak)) == \
        plain_groups(rows)


@pytest.mark.parametrize("before", ["", "x", "some other text " * 300])
def test_cuts_depend_on_the_text_alone(before):
    text = sentence(random.Random(1), 5000).encode()
    data = np.frombuffer(before.encode() + text, np.uint8)
    first, second = E.cut_places(data, np.array([0, len(before), len(data)]))
    alone, = E.cut_places(np.frombuffer(text, np.uint8), np.array([0, len(text)]))
    assert [c - len(before) for c in second] == alone
    sizes = np.diff(alone)
    assert sizes[:-1].min() >= E.LEAST and sizes.max() <= E.MOST and 900 < sizes.mean() < 1800


def test_an_insertion_changes_few_chunks():
    text = sentence(random.Random(2), 20_000).encode()
    chunks = []
    for version in (text, text[:60_000] + b"new words " + text[60_000:]):
        cuts, = E.cut_places(np.frombuffer(version, np.uint8), np.array([0, len(version)]))
        chunks.append({version[a:b] for a, b in zip(cuts, cuts[1:])})
    assert len(chunks[1] - chunks[0]) <= 3
