"""Toxicity by multiple-instance learning: sentence scores, joined by noisy-or.

Only documents are labelled.  A sentence's score is a logistic function of the
summed weights of its words and word beginnings; a document is toxic unless
every sentence is clean: ``1 - prod(1 - score)``.  Training lowers the log loss
of that document score, so that weight gathers in the sentences that explain
the labels, and the same weights then point at the offending sentences.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketloom.llm.wordhash import U64, Words, find_words, text_slices

#: Labelled documents the model is fitted on at most; they are chosen by a hash of their id.
TRAINING_DOCUMENTS = 12_000
#: Features whose G-test statistic is lower could differ between the labels by chance; they get no weight.
LEAST_SURPRISE = 22.0
TURNS, RATE, PENALTY = 80, 1.0, 2e-5
#: Logit of a sentence without a telling word.
START = -11.0
BUCKET_BITS = 20
PREFIX_BYTES = 4
THRESHOLD = 0.3
SENTENCE_ENDS = np.isin(np.arange(256), [10, 33, 46, 63])


@dataclass(frozen=True)
class ToxicityModel:
    """A weight per hashed feature, and the score logit of a sentence without any."""

    weights: np.ndarray
    bias: float


def _features(words: Words) -> np.ndarray:
    """Two feature numbers per word: the whole word and its first letters."""
    shift = U64(64 - BUCKET_BITS)
    whole, start = words.hashes() >> shift, (words.hashes(PREFIX_BYTES) ^ U64(0xA5A5A5A5A5A5A5A5)) >> shift
    return np.stack([whole, start], axis=1).astype(np.int32)


def _sentences(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """(first word of each sentence, its document); a sentence has at least one word."""
    ends = np.cumsum(SENTENCE_ENDS[words.data], dtype=np.int64)
    place = ends[words.start] if len(words.start) else np.zeros(0, np.int64)
    owner = np.repeat(np.arange(words.documents), words.counts)
    new = np.ones(len(place), dtype=bool)
    new[1:] = (place[1:] != place[:-1]) | (owner[1:] != owner[:-1])
    first = np.flatnonzero(new)
    return first, owner[first]


def _clean_logs(logits: np.ndarray) -> np.ndarray:
    """log(1 - sigmoid(x)), without overflow."""
    return -np.logaddexp(0, logits)


def _telling(texts: pa.ChunkedArray | pa.Array, toxic: np.ndarray) -> np.ndarray:
    """Features that toxic and other documents hold at clearly different rates (a G-test).

    A sentence that several documents share counts once, else copies would lend weight to all their words.
    """
    counts, lengths, known = np.zeros((2, 1 << BUCKET_BITS)), np.zeros(2), np.zeros(0, U64)
    for start, data, offsets in text_slices(texts):
        words = find_words(data, offsets)
        first, owner = _sentences(words)
        if not len(first):
            continue
        size = np.diff(np.append(first, len(words.start)))
        own = np.unique(np.add.reduceat(words.hashes(), first), return_index=True)
        new = own[1][~np.isin(own[0], known)]
        known = np.concatenate([known, own[0]])
        fresh = np.zeros(len(first), dtype=bool)
        fresh[new] = True
        sentence = np.repeat(np.arange(len(first)), size)
        keep = fresh[sentence]
        seen = np.unique((np.repeat(sentence[keep], 2) << BUCKET_BITS) | _features(words)[keep].reshape(-1))
        label = toxic[start + owner[seen >> BUCKET_BITS]].astype(int)
        np.add.at(counts, (label, seen & ((1 << BUCKET_BITS) - 1)), 1)
        lengths += np.bincount(label, minlength=2)
    expected = np.maximum(counts.sum(axis=0) * (lengths / lengths.sum())[:, None], 1e-9)
    return 2 * (counts * np.log(np.maximum(counts, 1e-9) / expected)).sum(axis=0) >= LEAST_SURPRISE


def fit(texts: pa.ChunkedArray | pa.Array, toxic: np.ndarray) -> ToxicityModel:
    """A model of labelled texts; without both labels, one that gives each sentence the usual start."""
    weights = np.zeros(1 << BUCKET_BITS, dtype=np.float32)
    toxic = toxic.astype(bool)
    if toxic.all() or not toxic.any():
        return ToxicityModel(weights, START)
    telling = _telling(texts, toxic)
    features, places, owners, docs, sentences = [], [], [], 0, 0
    for _, data, offsets in text_slices(texts):
        words = find_words(data, offsets)
        first, document = _sentences(words)
        feature = _features(words)
        place = np.repeat(np.arange(len(first)), np.diff(np.append(first, len(words.start)))) + sentences
        row, column = np.nonzero(telling[feature])
        features.append(feature[row, column])
        places.append(place[row])
        owners.append(document + docs)
        docs, sentences = docs + words.documents, sentences + len(first)
    owner, sentence = np.concatenate(owners), np.concatenate(places)
    names, feature = np.unique(np.concatenate(features), return_inverse=True)
    w, squares = np.zeros(len(names)), np.full(len(names), 1e-8)
    for _ in range(TURNS):
        logits = START + np.bincount(sentence, w[feature], minlength=sentences)
        clean = np.minimum(np.bincount(owner, _clean_logs(logits), minlength=docs), -1e-9)
        pull = np.where(toxic, -np.exp(clean) / -np.expm1(clean), 1.0)  # d loss / d log(clean), negated
        slope = pull[owner] / (1 + np.exp(-np.clip(logits, -40, 40)))
        gradient = np.bincount(feature, slope[sentence], minlength=len(names)) / docs + PENALTY * w
        squares += gradient**2
        w -= RATE * gradient / np.sqrt(squares)
    weights[names] = w
    return ToxicityModel(weights, START)


def _fit_sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The weights other than 0 of a model of all ``(text, toxic)`` rows of the partition."""
    rows = list(batches)
    if rows:
        table = pa.Table.from_batches(rows)
        weights = fit(table.column("text"), table.column("toxic").to_numpy()).weights
        feature = np.flatnonzero(weights).astype(np.int32)
        yield pa.RecordBatch.from_arrays([pa.array(feature), pa.array(weights[feature])], ["feature", "weight"])


def train(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
          label_col: str = "toxic", most: int = TRAINING_DOCUMENTS) -> ToxicityModel:
    """Fit on at most ``most`` labelled documents.

    A document with several labels counts as toxic if one says so; null labels
    and ids don't count.  The chosen ids, not the texts, decide what is read.
    One task fits the model on the bounded sample; only its weights leave it.
    """
    chosen = labels.where(F.col(label_col).isNotNull() & F.col(id_col).isNotNull()).groupBy(
        F.col(id_col).alias("id")).agg((F.max(label_col) > 0).alias("toxic"))
    chosen = chosen.orderBy(F.xxhash64("id"), "id").limit(most)
    table = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).join(
        F.broadcast(chosen), "id").orderBy(F.xxhash64("id"), F.xxhash64("text")).limit(most)
    found = table.select("text", "toxic").mapInArrow(_fit_sample, "feature int, weight float").toArrow()
    weights = np.zeros(1 << BUCKET_BITS, dtype=np.float32)
    weights[found.column("feature").to_numpy()] = found.column("weight").to_numpy()
    return ToxicityModel(weights, START)


def _scores(model: ToxicityModel, words: Words):
    """(document scores, sentence logits, first word and document of each sentence).

    A sentence adds to its document's score only what its words add to the usual
    start, so that no number of sentences without a telling word makes a text toxic.
    """
    first, owner = _sentences(words)
    values = model.weights[_features(words)].sum(axis=1, dtype=np.float64)
    logits = model.bias + (np.add.reduceat(values, first) if len(first) else np.zeros(0))
    clean = np.minimum(_clean_logs(logits) - _clean_logs(model.bias), 0)
    return np.abs(np.expm1(np.bincount(owner, clean, minlength=words.documents))), logits, first, owner


def score_documents(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text",
                    threshold: float = THRESHOLD) -> DataFrame:
    """Per row: id, score (0 to 1) and the sentences scoring ``threshold`` or more, with their scores.

    Null texts and texts without a word score 0 and have no sentence.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, data, offsets in text_slices(batch.column("text")):
                words = find_words(data, offsets)
                scores, logits, first, owner = _scores(shared.value, words)
                bad = np.flatnonzero(logits >= np.log(threshold / (1 - threshold)))
                last = np.append(first, len(words.start))[bad + 1] - 1
                spans = [data[a:b].tobytes().decode("utf-8", "replace")
                         for a, b in zip(words.start[first[bad]], words.end[last], strict=True)]
                cuts = np.searchsorted(owner[bad], np.arange(words.documents + 1)).astype(np.int32)
                found = pa.StructArray.from_arrays(
                    [pa.array(spans, pa.string()), pa.array(1 / (1 + np.exp(-logits[bad])))], ["sentence", "score"])
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id").slice(start, words.documents), pa.array(scores),
                     pa.ListArray.from_arrays(cuts, found)], ["id", "score", "sentences"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(
        run, f"id {kind}, score double, sentences array<struct<sentence string, score double>>"
    ).withColumnRenamed("id", id_col)


def keep_clean(docs: DataFrame, model: ToxicityModel, text_col: str = "text",
               threshold: float = THRESHOLD) -> DataFrame:
    """The rows of ``docs``, with all their columns, whose text scores below ``threshold``."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    place = docs.columns.index(text_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, data, offsets in text_slices(batch.column(place)):
                words = find_words(data, offsets)
                clean = _scores(shared.value, words)[0] < threshold
                yield batch.slice(start, words.documents).filter(pa.array(clean))

    return docs.mapInArrow(run, docs.schema)
