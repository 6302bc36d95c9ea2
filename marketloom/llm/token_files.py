"""Token files: documents as ids in id order, range-coded, and their reader.

A token file set is a Parquet folder.  A row is a run of whole documents:
``part`` and ``run`` give its place, ``documents`` lists each document's id and
number of token ids, ``blocks`` holds the coded blocks of all their token ids
(see ``token_codec``), and ``n_ids`` counts them.  Parquet supplies the atomic
commit and lets tasks read runs independently.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketloom.llm.chunks import ChunkCache
from marketloom.llm.token_codec import decode, encode
from marketloom.llm.wordhash import text_slices

#: A run is closed once it has so many token ids.
RUN_IDS = 4_000_000


@lru_cache(maxsize=2)
def _tokenizer(tokenizer_json: str) -> tuple[ChunkCache, int]:
    """A cache of the tokenizer's ids for stretches of text, and its number of ids."""
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(tokenizer_json)
    model, folds = tokenizer.model, tokenizer.normalizer and tokenizer.normalizer.normalize_str("A") == "a"

    def encode_all(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        found: list[list[int] | None] = [None] * len(texts)
        rest = []
        for k, text in enumerate(texts):
            if folds and text.isascii() and text.isalpha():  # one piece, which only the model cuts further
                found[k] = [token.id for token in model.tokenize(text.lower())]
            else:
                rest.append(k)
        coded = tokenizer.encode_batch_fast([texts[k] for k in rest], add_special_tokens=False)
        for k, ids in zip(rest, coded, strict=True):
            found[k] = ids.ids
        sizes = np.fromiter(map(len, found), dtype=np.int32, count=len(found))
        return np.fromiter(chain.from_iterable(found), dtype=np.int32, count=int(sizes.sum())), sizes

    added = [token.content for token in tokenizer.get_added_tokens_decoder().values()]
    return ChunkCache(encode_all, split_signs=True, whole=added), tokenizer.get_vocab_size(with_added_tokens=True)


def write_token_files(docs: DataFrame, path: str, tokenizer_file: str, end_id: int = 2,
                      id_col: str = "doc_id", text_col: str = "text") -> None:
    """Write every document's token ids, and ``end_id`` behind each, in ascending id order.

    Null texts are empty and hold the end id only; null ids come first; rows
    with one id follow each other in an order that their texts decide.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        shared = docs.sparkSession.sparkContext.broadcast(file.read())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cache, limit = _tokenizer(shared.value)
        part, runs, names, sizes, tokens, held = TaskContext.get().partitionId(), 0, [], [], [], 0

        def close() -> pa.RecordBatch:
            ids, sizes_ = np.concatenate(tokens), pa.array(np.concatenate(sizes))
            documents = pa.StructArray.from_arrays(
                [pa.chunked_array(names).combine_chunks(), sizes_], ["id", "n_tokens"])
            return pa.RecordBatch.from_arrays(
                [pa.array([part]), pa.array([runs]), pa.array([len(ids)]), pa.array([limit]),
                 pa.ListArray.from_arrays(pa.array([0, len(documents)], pa.int32()), documents),
                 pa.array([encode(ids, limit)], pa.list_(pa.binary()))],
                ["part", "run", "n_ids", "id_limit", "documents", "blocks"])

        for batch in batches:
            for first, data, offsets in text_slices(batch.column("text")):
                ids, per = cache.sequences(data, offsets, end_id)
                names.append(batch.column("id").slice(first, len(per)))
                sizes.append(per)
                tokens.append(ids)
                held += len(ids)
                if held >= RUN_IDS:
                    yield close()
                    runs, names, sizes, tokens, held = runs + 1, [], [], [], 0
        if held:
            yield close()

    kind = docs.schema[id_col].dataType.simpleString()
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).withColumn(
        "tie", F.xxhash64("text"))
    rows.repartitionByRange("id", "tie").sortWithinPartitions("id", "tie").select("id", "text").mapInArrow(
        run, f"part bigint, run bigint, n_ids bigint, id_limit bigint, "
             f"documents array<struct<id {kind}, n_tokens bigint>>, blocks array<binary>"
    ).write.parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Per document of the files, in any order: id, start, n_tokens and ids_crc32.

    ``start`` counts the ids of all documents before it; ``ids_crc32`` is taken
    from the decoded ids as little-endian unsigned 32-bit numbers.
    """
    files = spark.read.parquet(path)
    before = Window.orderBy("part", "run").rowsBetween(Window.unboundedPreceding, -1)
    starts = files.select("part", "run", F.coalesce(F.sum("n_ids").over(before), F.lit(0)).alias("before"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                part, number, count, limit, blocks = (
                    batch.column(c)[row].as_py() for c in ("part", "run", "n_ids", "id_limit", "blocks"))
                documents = batch.column("documents")[row].values
                sizes = documents.field("n_tokens").to_numpy()
                ids = decode(blocks, count, limit).astype("<u4")
                ends = np.cumsum(sizes)
                sums = [zlib.crc32(ids[a:b]) for a, b in zip(ends - sizes, ends, strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(sizes), part)), pa.array(np.full(len(sizes), number)),
                     documents.field("id"), pa.array(ends - sizes), pa.array(sizes), pa.array(sums, pa.int64())],
                    ["part", "run", "id", "inner", "n_tokens", "ids_crc32"])

    kind = files.schema["documents"].dataType.elementType["id"].dataType.simpleString()
    found = files.mapInArrow(run, f"part bigint, run bigint, id {kind}, inner bigint, n_tokens bigint, ids_crc32 bigint")
    return found.join(F.broadcast(starts), ["part", "run"]).select(
        "id", (F.col("before") + F.col("inner")).alias("start"), "n_tokens", "ids_crc32")
