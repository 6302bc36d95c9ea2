"""Counts of greedy longest-match word pieces, in time linear in a word's length.

The vocabulary is a trie.  Where a word leaves the trie, a failure link leads to
the node for what remains after the pieces that are certain by then, and a count
of those pieces is stored with the link.  Adding up these counts gives the number
of pieces without building one.
"""

from __future__ import annotations

import json
from collections import deque
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketloom.llm.chunks import ChunkCache
from marketloom.llm.wordhash import text_slices

#: Added to a word's last byte: pieces that end a word are other pieces than those inside one.
LAST = 256
WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+"


def byte_letters() -> dict[str, int]:
    """The letters by which byte-level vocabularies write bytes: printable ones stand for themselves."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


def pieces_of(tokenizer_json: str) -> list[tuple[int, ...]]:
    """The vocabulary's pieces as byte sequences, a word's last byte raised by ``LAST``."""
    model, letters, out = json.loads(tokenizer_json)["model"], byte_letters(), []
    suffix = model["end_of_word_suffix"]
    for piece in model["vocab"]:
        last = piece.endswith(suffix) and piece != suffix
        body = piece.removesuffix(suffix) if last else piece
        if body and all(c in letters for c in body):
            codes = [letters[c] for c in body]
            codes[-1] += LAST * last
            out.append(tuple(codes))
    return out


class PieceCounter:
    """The automaton: children by (node, byte), and per node a failure link and its count of pieces."""

    def __init__(self, pieces: list[tuple[int, ...]]):
        self.next: dict[int, int] = {}
        whole, parent, code = [False], [0], [0]
        for piece in pieces:
            node = 0
            for c in piece:
                key = node << 9 | c
                if key not in self.next:
                    self.next[key] = len(whole)
                    whole.append(False)
                    parent.append(node)
                    code.append(c)
                node = self.next[key]
            whole[node] = True
        children: list[list[int]] = [[] for _ in whole]
        for node in range(1, len(whole)):
            children[parent[node]].append(node)
        self.fail, self.popped = [-1] * len(whole), [0] * len(whole)
        queue = deque(children[0])
        while queue:
            node = queue.popleft()
            queue.extend(children[node])
            if whole[node]:
                self.fail[node], self.popped[node] = 0, 1
                continue
            at, count = self.fail[parent[node]], self.popped[parent[node]]
            while at >= 0 and (at << 9 | code[node]) not in self.next:
                count += self.popped[at]
                at = self.fail[at]
            if at >= 0:
                self.fail[node], self.popped[node] = self.next[at << 9 | code[node]], count

    def count(self, word: bytes) -> int:
        """Pieces of one word; a word that pieces can't cover is one unknown piece."""
        codes, node, count = [*word], 0, 0
        codes[-1] += LAST
        follow, fail, popped = self.next, self.fail, self.popped
        for c in codes:
            while (step := follow.get(node << 9 | c)) is None:
                count += popped[node]
                node = fail[node]
                if node < 0:
                    return 1
            node = step
        while node > 0:
            count += popped[node]
            node = fail[node]
        return 1 if node < 0 else count


@lru_cache(maxsize=2)
def _cache(tokenizer_json: str) -> ChunkCache:
    counter, pattern = PieceCounter(pieces_of(tokenizer_json)), regex.compile(WORD_PATTERN)

    def encode(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        counts = [sum(counter.count(w.encode()) for w in pattern.findall(text.lower())) for text in texts]
        return np.array(counts, dtype=np.int32), np.ones(len(texts), dtype=np.int32)

    return ChunkCache(encode)


def count_tokens(docs: DataFrame, tokenizer_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row: id and n_tokens, the greedy longest-match pieces of its whole text.

    Words are runs of letters, single digits and runs of other signs, in lower
    case.  Null and empty texts have no token.  Repeated rows stay.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        shared = docs.sparkSession.sparkContext.broadcast(file.read())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cache = _cache(shared.value)
        for batch in batches:
            for first, data, offsets in text_slices(batch.column("text")):
                counts = cache.lengths(data, offsets)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id").slice(first, len(counts)), pa.array(counts)], ["id", "n_tokens"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(
        run, f"id {kind}, n_tokens bigint").withColumnRenamed("id", id_col)
