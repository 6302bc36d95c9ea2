"""Short extractive summaries and highlights that draw on the whole text."""

from __future__ import annotations

import math
import re
from collections import Counter

import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql import types as T

PART_BREAK = re.compile(r"\n\s*\n")
SENTENCE_BREAK = re.compile(r"(?<=[.!?])\s+")
LONG_WORD = re.compile(r"\w{4,}")


def summary_text(text: str | None) -> str:
    """The most telling sentence of every part of ``text``; of a single part, the two most telling.

    Blank lines separate parts.  A sentence is the more telling, the more often
    its longer words occur in the whole text, on average; ties go to the earlier one.
    """
    parts = [[s.strip() for s in SENTENCE_BREAK.split(part) if s.strip()]
             for part in PART_BREAK.split(text or "")]
    parts = [part for part in parts if part]
    counts = Counter(LONG_WORD.findall((text or "").lower()))

    def weight(sentence: str) -> float:
        words = LONG_WORD.findall(sentence.lower())
        return sum(counts[w] for w in words) / (len(words) + 1)

    kept = []
    for part in parts:
        best = sorted(range(len(part)), key=lambda i: -weight(part[i]))[:2 if len(parts) == 1 else 1]
        kept.append(" ".join(part[i] for i in sorted(best)))
    return "\n\n".join(kept)


@F.pandas_udf(T.StringType())
def telling_sentences(texts: pd.Series) -> pd.Series:
    """:func:`summary_text` of every row."""
    return texts.map(summary_text)


# Where a sentence ends: a stop, white space, and what can start a sentence.
SENTENCE_END = re.compile(r"""(?<=[.!?])(["')\]\u2019\u201d]*)\s+(?=["'(\[$\u2018\u201c]*[A-Z\d\u00c0-\u00de])""")
# A stop behind one of these belongs to the word: titles, company forms and single letters.
ABBREVIATION = re.compile(r"(?:^|[\s(])(?:Mr|Mrs|Ms|Dr|St|No|vs|Inc|Corp|Co|Ltd|(?:[A-Z]\.)*[A-Z])\.$")
WORD = re.compile(r"[^\W\d_]+")


def sentences(text: str) -> list[str]:
    """The sentences of a paragraph, word for word, with single spaces."""
    out, start = [], 0
    for end in SENTENCE_END.finditer(text):
        if not ABBREVIATION.search(text[start:end.start()]):
            out.append(text[start:end.end(1)])
            start = end.end()
    return [" ".join(s.split()) for s in [*out, text[start:]] if s.strip()]


def central_sentences(found: list[str], most: int = 5, alike: float = 0.6) -> list[str]:
    """Up to ``most`` different sentences, a third of all at most, that are most similar to all others.

    Sentences are unit vectors of their words, rare words weighing more.  A
    sentence's similarities to all sentences add up to its product with the sum
    of their vectors, so the cost grows with the text and not with its pairs.
    Sentences too much alike to a chosen one are passed over.  Equally good ones
    go by their order; the result keeps the order of the text.
    """
    found = list(dict.fromkeys(found))
    words = [Counter(w.lower() for w in WORD.findall(s)) for s in found]
    spread = Counter(w for counts in words for w in counts)
    vectors = []
    for counts in words:
        vector = {w: n * math.log(1 + len(found) / spread[w]) for w, n in counts.items()}
        length = math.sqrt(sum(x * x for x in vector.values())) or 1.0
        vectors.append({w: x / length for w, x in vector.items()})
    total: Counter[str] = Counter()
    for vector in vectors:
        total.update(vector)

    def product(a: dict[str, float], b: dict[str, float]) -> float:
        return sum(x * b.get(w, 0.0) for w, x in a.items())

    chosen: list[int] = []
    for at in sorted(range(len(found)), key=lambda i: (-round(product(vectors[i], total), 9), i)):
        if all(product(vectors[at], vectors[c]) < alike for c in chosen):
            chosen.append(at)
        if len(chosen) >= min(most, -(-len(found) // 3)):
            break
    return [found[i] for i in sorted(chosen)]
