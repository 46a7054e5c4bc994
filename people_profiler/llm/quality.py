"""Scoring documents for quality with gradient-boosted trees.

Spark measures every document once (shares of character kinds, repetition,
word shapes). The trees are grown on histograms of a bounded sample of
labelled documents and flattened into arrays, which each task walks for a
whole batch of documents at a time.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from people_profiler.llm.storage import stored

STATISTICS = (
    "log_words", "word_length", "upper", "digits", "punctuation", "symbols", "white_space", "non_ascii",
    "distinct_words", "top_word", "repeated_next", "distinct_pairs", "upper_words", "marked_words",
    "lone_marks", "distinct_lines", "line_length", "byte_entropy",
)


def _kind(characters: str) -> np.ndarray:
    return np.isin(np.arange(256), [ord(c) for c in characters])


UPPER, DIGITS = _kind("ABCDEFGHIJKLMNOPQRSTUVWXYZ"), _kind("0123456789")
LETTERS = UPPER | _kind("abcdefghijklmnopqrstuvwxyz") | (np.arange(256) >= 128)
PUNCTUATION, SYMBOLS, SPACE = _kind(".,;:!?'\"()-"), _kind("#$%&*+/<=>@[\\]^_`{|}~"), _kind(" \t\n\v\f\r")


def document_statistics(text: str) -> list[float]:
    """The STATISTICS of one whole text; all 0 for a text without words."""
    data = text.encode()
    words = data.split()
    if not words:
        return [0.0] * len(STATISTICS)
    n, size = len(words), len(data)
    by_byte = np.bincount(np.frombuffer(data, np.uint8), minlength=256)
    share = by_byte[by_byte > 0] / size
    frequency = Counter(words)
    lines = data.split(b"\n")
    letters = max(1, int(by_byte[LETTERS].sum()))
    # Marks such as "$$$" or "!!" at the end of words, and marks standing alone.
    marked = sum(c for w, c in frequency.items() if len(w) > 2 and w[-1] == w[-2] and not LETTERS[w[-1]])
    alone = sum(c for w, c in frequency.items() if len(w) < 4 and not any(LETTERS[b] or DIGITS[b] for b in w))
    return [
        float(np.log1p(n)),
        (size - int(by_byte[SPACE].sum())) / n,
        int(by_byte[UPPER].sum()) / letters,
        *(int(by_byte[kind].sum()) / size for kind in (DIGITS, PUNCTUATION, SYMBOLS, SPACE)),
        int(by_byte[128:].sum()) / size,
        len(frequency) / n,
        max(frequency.values()) / n,
        sum(map(bytes.__eq__, words, words[1:])) / n,
        len(set(zip(words, words[1:], strict=False))) / max(1, n - 1),
        sum(c for w, c in frequency.items() if len(w) > 1 and w.isupper()) / n,
        marked / n,
        alone / n,
        len(set(lines)) / len(lines),
        float(np.log1p(size / len(lines))),
        float(-(share * np.log2(share)).sum()),
    ]


def measured(docs: DataFrame) -> DataFrame:
    """``doc_id, statistics`` for every document, from its whole text."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [document_statistics(text.as_py() or "") for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(rows, pa.list_(pa.float32()))], ["doc_id", "statistics"]
            )

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        measure, "doc_id long, statistics array<float>"
    )


@dataclass
class Trees:
    """Complete binary trees of one depth, as arrays. Node ``i`` has children
    ``2 i + 1`` and ``2 i + 2``; a row goes right where its value is above the
    node's threshold."""

    feature: np.ndarray
    threshold: np.ndarray
    leaf: np.ndarray
    base: float

    def probability(self, rows: np.ndarray) -> np.ndarray:
        total, every = np.full(len(rows), self.base), np.arange(len(rows))
        inner = self.feature.shape[1]
        for feature, threshold, leaf in zip(self.feature, self.threshold, self.leaf, strict=True):
            node = np.zeros(len(rows), np.int64)
            for _ in range(inner.bit_length()):
                node = 2 * node + 1 + (rows[every, feature[node]] > threshold[node])
            total += leaf[node - inner]
        return 1 / (1 + np.exp(-np.clip(total, -30, 30)))


def grow_trees(
    rows: np.ndarray, labels: np.ndarray, trees: int = 80, depth: int = 4, rate: float = 0.15, bins: int = 64
) -> Trees:
    """Fit boosted trees for the probability of label 1 (logistic loss).

    Each value is replaced by its quantile bin once; splits are then chosen
    from per-bin sums of gradients. Without rows the score is 0.5 everywhere.
    """
    inner, features = 2**depth - 1, len(STATISTICS) if not len(rows) else rows.shape[1]
    feature = np.zeros((trees, inner), np.int64)
    threshold = np.full((trees, inner), np.inf)
    leaf = np.zeros((trees, 2**depth))
    if not len(rows):
        return Trees(feature, threshold, leaf, 0.0)
    edges = [np.unique(np.quantile(column, np.linspace(0, 1, bins + 1)[1:-1])) for column in rows.T]
    binned = np.stack([np.searchsorted(e, c, side="left") for e, c in zip(edges, rows.T, strict=True)])
    share = np.clip(labels.mean(), 1e-3, 1 - 1e-3)
    base = float(np.log(share / (1 - share)))
    total, penalty = np.full(len(rows), base), 5.0
    for tree in range(trees):
        p = 1 / (1 + np.exp(-total))
        gradient, weight, node = labels - p, p * (1 - p), np.zeros(len(rows), np.int64)
        for level in range(depth):
            first, width = 2**level - 1, 2**level
            best = np.full(width, 1e-6)
            for f, column in enumerate(binned):
                key = (node - first) * bins + column
                g = np.bincount(key, gradient, width * bins).reshape(width, bins).cumsum(1)
                h = np.bincount(key, weight, width * bins).reshape(width, bins).cumsum(1)
                all_g, all_h = g[:, -1:], h[:, -1:]
                gain = g**2 / (h + penalty) + (all_g - g) ** 2 / (all_h - h + penalty) - all_g**2 / (all_h + penalty)
                gain = gain[:, : len(edges[f])]
                if not gain.shape[1]:
                    continue
                at = gain.argmax(1)
                better = np.flatnonzero(gain[np.arange(width), at] > best)
                best[better] = gain[better, at[better]]
                feature[tree, first + better] = f
                threshold[tree, first + better] = edges[f][at[better]]
            node = 2 * node + 1 + (rows[np.arange(len(rows)), feature[tree, node]] > threshold[tree, node])
        place = node - inner
        g, h = (np.bincount(place, x, 2**depth) for x in (gradient, weight))
        leaf[tree] = rate * g / (h + penalty)
        total += leaf[tree, place]
    return Trees(feature, threshold, leaf, base)


def score_quality(
    docs: DataFrame, labels: DataFrame, training_rows: int = 100_000, held_out_remainder: int | None = 1
) -> DataFrame:
    """Score every document: ``doc_id, held_out, score, predicted``.

    ``labels`` holds ``doc_id, quality`` (1: good). ``score`` is between 0 and
    1, higher where label 1 is likelier; ``predicted`` is 1 from 0.5 on.
    Documents whose ``crc32(doc_id as text) mod 3`` equals
    ``held_out_remainder`` (None: none) never train the model. At most
    ``training_rows`` labelled documents, chosen by a hash of their id, do.

    Empty and null texts are scored like any other, from statistics of 0.
    Null ids are scored and never held out. Repeated rows are scored each for
    itself. Without any usable label every score is 0.5. Further columns are
    ignored.
    """
    remainder = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3
    held_out = F.coalesce(remainder == held_out_remainder, F.lit(False)) if held_out_remainder is not None else F.lit(False)
    statistics = stored(measured(docs), "document-statistics").withColumn("held_out", held_out)
    known = labels.where("quality in (0, 1)").groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(
        F.max("quality").alias("quality")
    )
    sample = (
        statistics.where(~F.col("held_out"))
        .join(known, "doc_id")
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(training_rows)
        .select("statistics", "quality")
        .toArrow()
    )
    rows = np.array(sample.column("statistics").to_pylist(), np.float32).reshape(-1, len(STATISTICS))
    model = grow_trees(rows, sample.column("quality").to_numpy().astype(float))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = np.asarray(batch.column(1).flatten(), np.float32).reshape(-1, len(STATISTICS))
            scores = model.probability(values)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(2), pa.array(scores), pa.array((scores >= 0.5).astype(np.int32))],
                ["doc_id", "held_out", "score", "predicted"],
            )

    return statistics.select("doc_id", "statistics", "held_out").mapInArrow(
        score, "doc_id long, held_out boolean, score double, predicted int"
    )
