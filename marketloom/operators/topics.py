"""Group pages by what they are about, and name each group by typical words."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketloom.operators.hybrid import words_of
from marketloom.session import ensure_checkpoint_dir

#: Grouping ends once no more than this share of the pages would change their group.
MOVING_SHARE = 0.005
ROUNDING = 1e-7
TELLING_LETTERS = 4


def _unit(vector: str) -> Column:
    """The vector at length 1; null for length 0."""
    length = F.sqrt(F.aggregate(vector, F.lit(0.0), lambda a, x: a + x * x))
    return F.when(length > 0, F.transform(vector, lambda x: x / length))


def page_vectors(vectors: DataFrame) -> DataFrame:
    """``(page_id, vector)``: the mean of a page's chunk vectors; chunks and mean have length 1."""
    chunks = vectors.select("page_id", F.col("embedding").cast("array<double>").alias("vector")).withColumn("vector", _unit("vector"))
    means = chunks.where(F.col("vector").isNotNull()).groupBy("page_id").agg(
        vector_to_array(Summarizer.mean(array_to_vector("vector"))).alias("vector"))
    return means.withColumn("vector", _unit("vector")).where(F.col("vector").isNotNull())


def _nearest(centres: np.ndarray) -> Column:
    """Struct of the nearest centre's number and the squared distance to it."""
    @F.pandas_udf("at int, distance double")
    def nearest(vectors: pd.Series) -> pd.DataFrame:
        rows = np.stack(vectors.to_list())
        at = ((centres ** 2).sum(axis=1) - 2 * rows @ centres.T).argmin(axis=1)
        return pd.DataFrame({"at": at.astype(np.int32), "distance": ((rows - centres[at]) ** 2).sum(axis=1)})

    return nearest("vector")


def _would_move(centres: np.ndarray, means: np.ndarray) -> Column:
    """Whether another mean is nearer than that of the page's group; a difference of rounding doesn't count."""
    @F.pandas_udf("boolean")
    def moves(vectors: pd.Series) -> pd.Series:
        rows = np.stack(vectors.to_list())
        own = ((centres ** 2).sum(axis=1) - 2 * rows @ centres.T).argmin(axis=1)
        nearest = ((means ** 2).sum(axis=1) - 2 * rows @ means.T).argmin(axis=1)
        there, here = (np.linalg.norm(rows - means[at], axis=1) for at in (nearest, own))
        return pd.Series(here > there + ROUNDING)

    return moves("vector")


def group_vectors(pages: DataFrame, groups: int = 20, seed: int = 7) -> DataFrame:
    """``(page_id, topic)``: ``groups`` groups by nearness, numbered from 1.

    There are fewer only if fewer vectors differ.  K-means gives the first
    centres; then each page goes to its nearest centre and centres move to the
    mean of their pages, until almost no page would move.  An empty group
    starts again at the page farthest from its centre.  Only the centres
    reach the driver.
    """
    ensure_checkpoint_dir(pages.sparkSession)
    pages = pages.select("page_id", "vector").checkpoint()
    total, wanted = pages.count(), pages.select("vector").distinct().limit(groups).count()
    if not total:
        return pages.select("page_id", F.lit(1).alias("topic"))
    if wanted > 1:
        fitted = KMeans(k=wanted, seed=seed, maxIter=20).fit(pages.select(array_to_vector("vector").alias("features")))
        centres = np.stack(fitted.clusterCenters())
    else:
        centres = np.array([pages.first().vector])
    while True:
        found = pages.groupBy(_nearest(centres)["at"].alias("at")).agg(
            Summarizer.mean(array_to_vector("vector")).alias("mean")).orderBy("at").collect()
        means = np.stack([row["mean"].toArray() for row in found])
        if len(means) < wanted:
            far = pages.orderBy(_nearest(means)["distance"].desc(), "page_id").first()
            centres = np.vstack([means, far.vector])
            continue
        moving = pages.where(_would_move(centres, means)).count()
        if moving <= MOVING_SHARE * total:
            return pages.select("page_id", (_nearest(centres)["at"] + 1).alias("topic"))
        centres = means


def typical_words(topics: DataFrame, texts: DataFrame, pages: int, most: int = 5) -> DataFrame:
    """``(topic, words)``: words that a larger share of the topic's pages holds than of all ``pages`` pages.

    The largest differences come first, and words of four letters or more before shorter ones.
    """
    held = texts.select("page_id", F.array_distinct(words_of("content")).alias("words")).join(topics, "page_id", "left")
    counts = held.select("topic", F.explode("words").alias("word")).groupBy("topic", "word").agg(F.count("*").alias("n"))
    counts = counts.withColumn("everywhere", F.sum("n").over(Window.partitionBy("word")))
    sizes = topics.groupBy("topic").agg(F.count("*").alias("size"))
    more = F.col("n") / F.col("size") - F.col("everywhere") / F.lit(pages)
    rated = counts.join(F.broadcast(sizes), "topic").withColumn("more", more).where(F.col("more") > 0)
    order = Window.partitionBy("topic").orderBy((F.char_length("word") < TELLING_LETTERS), F.desc("more"), "word")
    best = rated.withColumn("place", F.row_number().over(order)).where(F.col("place") <= most)
    return best.groupBy("topic").agg(F.transform(F.array_sort(F.collect_list(F.struct("place", "word"))), lambda w: w["word"]).alias("words"))


def page_topics(pages: DataFrame, texts: DataFrame, vectors: DataFrame, groups: int = 20) -> DataFrame:
    """``(page_id, topic, words)`` for each of ``pages`` that has a vector; no typical word gives an empty list."""
    topics = group_vectors(page_vectors(vectors).join(pages.select("page_id"), "page_id", "left_semi"), groups).checkpoint()
    words = typical_words(topics, texts, pages.count())
    return topics.join(F.broadcast(words), "topic", "left").select(
        "page_id", "topic", F.coalesce("words", F.array().cast("array<string>")).alias("words"))
