"""Readers of raw page folders and filing archives, on files made here."""

from __future__ import annotations

import os
from marketloom.sources.tables import spread_rows


def test_greatest_per_key_matches_a_sort(spark):
    from marketloom.functions.columns import greatest_per_key
    # Made-up rows: one key repeated many times, nulls in the ordering columns.
    rows = [("hot", i % 7, None if i % 5 == 0 else f"f{i % 3}", i, f"v{i}") for i in range(300)]
    rows += [("cold", None, None, 1, "a"), ("cold", None, "x", 0, "b"), ("lone", 2, "y", 3, "c")]
    df = spark.createDataFrame(rows, "k string, t int, f string, n int, v string")
    got = {r.k: tuple(r) for r in greatest_per_key(df, ["k"], ["t", "f", "n"]).collect()}

    def order(r):
        return tuple((x is not None, x if x is not None else 0) for x in r[1:4])

    want = {}
    for r in rows:
        if r[0] not in want or order(r) > order(want[r[0]]):
            want[r[0]] = r
    assert got == want
    assert greatest_per_key(df, ["k"], ["t", "f", "n"]).columns == df.columns


def test_rows_of_few_files_are_spread_over_all_cores(spark):
    spread = spread_rows(spark.range(100).coalesce(1))
    assert spread.rdd.getNumPartitions() >= 2 * spark.sparkContext.defaultParallelism
    assert spread.count() == 100
