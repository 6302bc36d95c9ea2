"""Approximate nearest neighbours by balanced posting lists.

A bounded sample gives the centroids; every vector is then written to the list
of its nearest centroid and, if it lies near a border, to those of the next ones.
A graph over the centroids, held in memory, finds the lists for a vector or a
query.  A query reads the lists whose centroids are at most a given ratio
farther than the nearest one and scores their vectors exactly.  Queries whose
lists hold too few vectors are compared with all vectors, block by block.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketloom.session import ensure_checkpoint_dir

#: Vectors the centroids are fitted on at most, and most centroids; hashes of the vectors choose the sample.
SAMPLE_VECTORS, MOST_CENTROIDS = 50_000, 8_192
#: Vectors per list aimed at, and the most that one task compares with queries at once.
LIST_VECTORS, PART_VECTORS = 256, 4_096
#: A vector goes to at most so many lists, no farther than this ratio to the nearest centroid's distance.
COPIES, COPY_RATIO = 5, 1.1
#: A query reads at most so many lists, pruned by this ratio.
LISTS, LIST_RATIO = 32, 1.15
#: Where vectors differ in length, a list's centroid tells less of its longest members: a query then
#: reads more lists, in proportion to the greatest over the mean squared length, up to this factor.
MOST_SPREAD = 8.0
NEIGHBOURS, ENTRIES = 24, 64
#: Queries whose scores are held in memory at once.
QUERY_ROWS = 1_024


def _distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.maximum((a**2).sum(1)[:, None] - 2 * a @ b.T + (b**2).sum(1)[None], 0)


@dataclass(frozen=True)
class CentroidGraph:
    """Centroids, each with its nearest others, and a few of them where a search may start."""

    centroids: np.ndarray
    links: np.ndarray
    entries: np.ndarray
    reach: float

    def lift(self, vectors: np.ndarray, queries: bool = False) -> np.ndarray:
        """Add the coordinate that turns the largest inner product into the least distance."""
        if queries:
            return np.hstack([vectors, np.zeros((len(vectors), 1), np.float32)])
        rest = np.sqrt(np.maximum(self.reach**2 - (vectors.astype(np.float64)**2).sum(1), 0))
        return np.hstack([vectors, rest[:, None].astype(np.float32)])

    def search(self, vectors: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
        """(centroids, distances), nearest first, by a best-first walk that all vectors take in step."""
        most, rows = min(most, len(self.centroids)), np.arange(len(vectors))[:, None]
        width = min(len(self.centroids), most + NEIGHBOURS)
        first = _distances(vectors, self.centroids[self.entries])
        near = np.argsort(first, axis=1, kind="stable")[:, :width]
        found, away = self.entries[near], np.take_along_axis(first, near, 1)
        done = np.zeros(found.shape, dtype=bool)
        while True:
            open_ = np.where(done, np.inf, away)
            best = open_.argmin(1)
            live = np.isfinite(open_[rows[:, 0], best])
            if found.shape[1] > most:  # what is farther than the lists found so far leads to no nearer one
                live &= open_[rows[:, 0], best] <= np.sort(away, axis=1)[:, most - 1]
            if not live.any():
                break
            done[rows[:, 0], best] = True
            new = self.links[found[rows[:, 0], best]]
            gaps = self.centroids[new] - vectors[:, None]
            new_away = np.einsum("ijk,ijk->ij", gaps, gaps)
            found = np.hstack([found, new])
            away, done = np.hstack([away, new_away]), np.hstack([done, np.zeros(new.shape, bool)])
            order = np.lexsort((~done, found), axis=1)
            found, away, done = (np.take_along_axis(x, order, 1) for x in (found, away, done))
            again = np.hstack([np.zeros((len(found), 1), bool), found[:, 1:] == found[:, :-1]])
            away = np.where(again, np.inf, away)
            done |= again
            keep = np.argsort(away, axis=1, kind="stable")[:, :width]
            found, away, done = (np.take_along_axis(x, keep, 1) for x in (found, away, done))
        return found[:, :most], np.sqrt(away[:, :most])


def fit_centroids(sample: np.ndarray, reach: float, lists: int, turns: int = 10) -> CentroidGraph:
    """k-means whose crowded clusters repel, then the graph over its centroids."""
    blank = CentroidGraph(np.zeros((0, 0)), np.zeros(0), np.zeros(0), reach)
    points, lists = blank.lift(sample), max(1, min(lists, len(sample)))
    centroids = points[np.linspace(0, len(points) - 1, lists).astype(int)].copy()
    crowd = np.zeros(lists)
    for _ in range(turns):
        own = np.concatenate([(_distances(points[a:a + 4096], centroids) + crowd).argmin(1)
                              for a in range(0, len(points), 4096)])
        sizes = np.bincount(own, minlength=lists)
        order = np.argsort(own, kind="stable")
        full = np.flatnonzero(sizes)
        sums = np.add.reduceat(points[order], (np.cumsum(sizes) - sizes)[full], axis=0)
        centroids[full] = sums / sizes[full][:, None]
        spread = ((points - centroids[own])**2).sum(1).mean()
        crowd = 0.1 * spread * np.log(np.maximum(sizes, 0.5) * lists / len(points))
    links = np.concatenate([np.argsort(_distances(centroids[a:a + 1024], centroids), axis=1)[:, :NEIGHBOURS + 1]
                            for a in range(0, lists, 1024)])
    entries = np.unique(np.linspace(0, lists - 1, min(lists, ENTRIES)).astype(int))
    return CentroidGraph(centroids, links, entries, reach)


def _matrix(column: pa.Array) -> np.ndarray:
    values = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return values.flatten().to_numpy(zero_copy_only=False).reshape(len(values), -1)


def _route(graph, most: int, ratio: float, queries: bool, name: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 1024):
                part = batch.slice(start, 1024)
                vectors = graph.value.lift(_matrix(part.column("vector")).astype(np.float32), queries)
                found, away = graph.value.search(vectors, most)
                row, column = np.nonzero(away <= ratio * away[:, :1] + 1e-6)
                rows = pa.array(row)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(found[row, column].astype(np.int64)), part.column(name).take(rows),
                     part.column("vector").take(rows)], ["list", name, "vector"])
    return run


def best_of(queries: np.ndarray, vectors: np.ndarray, ids: np.ndarray, most: int):
    """(query row, id, score) of each query's ``most`` largest inner products, ties to smaller ids.

    A matrix product finds the candidates; their scores are then summed one by
    one, so that equal vectors get equal scores wherever they stand.
    """
    queries, vectors = queries.astype(np.float64), vectors.astype(np.float64)
    rough = queries @ vectors.T
    if rough.shape[1] > most:
        edge = np.partition(rough, rough.shape[1] - most, axis=1)[:, -most]
        row, column = np.nonzero(rough >= (edge - 1e-9 * (1 + np.abs(edge)))[:, None])
    else:
        row, column = (x.reshape(-1) for x in np.indices(rough.shape))
    scores = (queries[row] * vectors[column]).sum(axis=1)
    order = np.lexsort((ids[column], -scores, row))
    row, column, scores = row[order], column[order], scores[order]
    place = np.arange(len(row)) - np.searchsorted(row, row)
    keep = place < most
    return row[keep], ids[column[keep]], scores[keep]


def nearest_neighbours(vectors: DataFrame, is_query, most: int = 20, id_col: str = "vec_id",
                       vector_col: str = "embedding") -> DataFrame:
    """(query_id, rank, id, score): the ``most`` nearest rows of each row that ``is_query`` (a condition) picks.

    Nearest is the largest inner product; a row is not its own neighbour.  Null
    ids, and vectors that are null, empty, zero, hold a null, NaN or infinity, or
    are not as wide as most of the table, take no part.  Rows that repeat an id
    count once, with the least vector.  Of equal vectors, only the first
    ``most + 1`` by id can be in an answer, so only those are listed.
    """
    spark = vectors.sparkSession
    ensure_checkpoint_dir(spark)
    vector = F.col("vector")
    usable = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).alias("vector")).where(
        F.col("id").isNotNull() & vector.isNotNull() & usable & F.exists(vector, lambda x: x != 0))
    rows = rows.groupBy("id").agg(F.min("vector").alias("vector")).select(
        "*", F.xxhash64("vector").alias("digest"), F.size("vector").alias("width"),
        F.aggregate("vector", F.lit(0.0), lambda a, x: a + x.cast("double") * x).alias("square")).checkpoint()
    widths = rows.groupBy("width").agg(F.count("*").alias("n"), F.max("square").alias("most"), F.avg("square").alias("mean"))
    usual = widths.orderBy(F.desc("n"), "width").first()
    kind = vectors.schema[id_col].dataType.simpleString()
    result = f"digest bigint, id {kind}, score double"
    if usual is None:
        return spark.createDataFrame([], f"query_id {kind}, rank int, {id_col} {kind}, score double")
    rows = rows.where(F.col("width") == usual.width).select("id", "vector", "digest")
    sample = rows.orderBy(F.xxhash64("digest"), "id").limit(SAMPLE_VECTORS).select("vector").toArrow()
    lists = min(MOST_CENTROIDS, math.ceil(usual.n / LIST_VECTORS))
    graph = spark.sparkContext.broadcast(fit_centroids(
        _matrix(sample.column("vector")).astype(np.float32), math.sqrt(usual.most), lists))

    equal = F.row_number().over(Window.partitionBy("digest").orderBy("id"))
    shape = vectors.schema[vector_col].dataType.simpleString()
    candidates = rows.withColumn("n", equal).where(F.col("n") <= most + 1).select("id", "vector")
    listed = candidates.mapInArrow(
        _route(graph, COPIES, COPY_RATIO, False, "id"), f"list bigint, id {kind}, vector {shape}").checkpoint()
    asked = rows.where(is_query(F.col("id"))).select("id", "digest", "vector")
    read = math.ceil(LISTS * min(usual.most / usual.mean, MOST_SPREAD))
    routed = asked.groupBy("digest").agg(F.min("vector").alias("vector")).mapInArrow(
        _route(graph, read, LIST_RATIO, True, "digest"), f"list bigint, digest bigint, vector {shape}")
    parts = listed.groupBy("list").agg(F.ceil(F.count("*") / PART_VECTORS).alias("parts"))
    listed = listed.join(parts, "list").withColumn("part", F.pmod(F.xxhash64("id"), "parts"))
    routed = routed.join(parts, "list").withColumn("part", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("parts") - 1)))

    def score(queries: pa.Table, members: pa.Table) -> pa.Table:
        if not queries.num_rows or not members.num_rows:
            return pa.table({"digest": pa.array([], pa.int64()), "id": members.column("id").slice(0, 0),
                             "score": pa.array([], pa.float64())})
        asked, digests = _matrix(queries.column("vector")), queries.column("digest").to_numpy()
        known, names, best = _matrix(members.column("vector")), members.column("id").to_numpy(), []
        for start in range(0, len(asked), QUERY_ROWS):
            row, ids, scores = best_of(asked[start:start + QUERY_ROWS], known, names, most + 1)
            best.append(pa.table({"digest": digests[start + row], "id": ids, "score": scores}))
        return pa.concat_tables(best)

    found = routed.select("list", "part", "digest", "vector").groupBy("list", "part").cogroup(
        listed.select("list", "part", "id", "vector").groupBy("list", "part")).applyInArrow(score, result)
    order = [F.desc("score"), F.col("id")]
    first = F.row_number().over(Window.partitionBy("digest").orderBy(*order))
    found = found.distinct().withColumn("n", first).where(F.col("n") <= most + 1).drop("n").checkpoint()
    enough = found.groupBy("digest").agg(F.count("*").alias("n")).where(F.col("n") > most)
    short = asked.groupBy("digest").agg(F.min("vector").alias("vector")).join(enough, "digest", "left_anti").checkpoint()
    if not short.isEmpty():
        blocks = math.ceil(usual.n / PART_VECTORS)
        every = short.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
        whole = every.select("block", "digest", "vector").groupBy("block").cogroup(
            candidates.withColumn("block", F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int")).select(
                "block", "id", "vector").groupBy("block")).applyInArrow(score, result)
        whole = whole.withColumn("n", first).where(F.col("n") <= most + 1).drop("n")
        found = found.join(short, "digest", "left_anti").unionByName(whole)
    pairs = asked.select(F.col("id").alias("query_id"), "digest").join(found, "digest").where("query_id <> id")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(*order))
    return pairs.withColumn("rank", rank).where(F.col("rank") <= most).select(
        "query_id", "rank", F.col("id").alias(id_col), "score")
