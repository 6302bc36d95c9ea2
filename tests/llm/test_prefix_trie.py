"""The prefix trie against one that is built turn by turn in a dictionary."""

from __future__ import annotations

import hashlib
import random
import re

import pytest

from marketloom.llm.prefix_trie import common_turns, prefix_trie

TURNS = "conv_id bigint, place bigint, role string, text string, n bigint, head string"


def plain_trie(rows, ids):
    """Nodes by a dictionary of prefixes."""
    talks = {i: [] for i in ids}
    for i, place, role, text in rows:
        talks.setdefault(i, []).append((place is not None, place or 0, role or "", text or ""))
    members = {}
    for i, turns in talks.items():
        path = tuple(t[2:] for t in sorted(turns))
        for d in range(len(path) + 1):
            members.setdefault(path[:d], []).append((i, len(path) == d))
    out = []
    for path, who in members.items():
        below = [p for p in members if p[:len(path)] == path]
        leaves = [p for p in below if not any(q[:-1] == p for q in members if q)]
        saved = sum((len(members[p]) - 1) * len(re.findall(r"[^\x20\x09-\x0D]+", p[-1][1])) for p in below if p)
        ends = ",".join(str(i) for i, end in sorted(who) if end)
        out.append((min(who)[0], len(path), min(members[path[:-1]])[0] if path else None, len(who),
                    sum(q[:-1] == path for q in members if q), len(leaves), saved, hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(out, key=str)


def talks(seed: int, count: int):
    """Made-up chats that share beginnings, some of them long, some whole."""
    rng = random.Random(seed)
    start = [("system", f"rule {k} of the house") for k in range(9)]
    rows = []
    for i in range(count):
        turns = start[:rng.choice([0, 0, 9, 9, 9, rng.randint(0, 9)])]
        turns = turns + [(rng.choice(["user", "assistant"]), rng.choice(["yes", "no  no", "", "why\tnot so"]))
                         for _ in range(rng.randint(0, 4))]
        rows += [(i * 3, place, role, text) for place, (role, text) in enumerate(turns)]
    return rows, [i * 3 for i in range(count)]


def nodes(spark, rows, ids, **options):
    turns = spark.createDataFrame([(*r, 0, "x") for r in rows], TURNS)
    conversations = spark.createDataFrame([(i,) for i in ids], "conv_id bigint")
    return sorted((tuple(r) for r in prefix_trie(turns, conversations, **options).collect()), key=str)


@pytest.mark.parametrize("container", [2, 7, 2000])
def test_nodes_equal_a_dictionary_of_prefixes(spark, container):
    rows, ids = talks(container, 150)
    assert nodes(spark, rows, ids, container=container) == plain_trie(rows, ids)


def test_odd_conversations(spark):
    """Nulls, a repeated row, a long text, a long conversation, one that many share, and none at all."""
    rows = [(1, None, "user", "first"), (1, 0, None, None), (1, 0, None, None), (2, None, "user", "first"),
            (2, 5, "user", "word " * 50_000), (-4, 0, "use", "rfirst")]
    rows += [(9, k, "user", str(k % 3)) for k in range(300)] + [(10, k, "user", str(k % 3)) for k in range(299)]
    rows += [(i, 0, "user", "hello") for i in range(5000, 7500)]
    ids = sorted({r[0] for r in rows} | {77})
    want = plain_trie([r for r in rows if r[0] < 5000], [i for i in ids if i < 5000])
    got = nodes(spark, rows, ids)
    shared = next(r for r in got if r[3] == 2500)
    many = hashlib.sha256(",".join(map(str, range(5000, 7500))).encode()).hexdigest()
    assert shared == (5000, 1, -4, 2500, 0, 1, 2499, many)
    root = next(r for r in got if r[1] == 0)
    plain_root = next(r for r in want if r[1] == 0)
    assert root[3:7] == (plain_root[3] + 2500, plain_root[4] + 1, plain_root[5] + 1, plain_root[6] + 2499)
    assert [r for r in got if r not in (shared, root)] == [r for r in want if r != plain_root]


def test_no_turns_and_no_conversations(spark):
    assert nodes(spark, [], []) == []
    assert nodes(spark, [], [3, 4]) == plain_trie([], [3, 4])


def test_common_turns():
    a, b = b"a" * 16, b"b" * 16
    assert [common_turns(x, y) for x, y in ((b"", a), (a, a + b), (a + b, a + a), (b + a, a + a))] == [0, 1, 1, 0]
