"""Packing tokenised documents into training sequences of a fixed window.

Documents are cut into pieces no longer than the window. The lengths of all
pieces form a small histogram, whatever the size of the corpus. Shallow
combinations of lengths that fill a window exactly are enumerated, and
non-negative least squares finds how often each must be used to use up the
histogram. The repeat counts are rounded down, the lengths left over are
packed greedily, largest first, and the resulting plan is applied to the
pieces by their rank within each length.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from people_profiler.llm.storage import stored
from people_profiler.llm.tokens import token_encoder

PIECES = "doc_id long, start long, length long, doc_tokens long, ids binary, size_class int, slice int, nth long"


def cut_documents(docs: DataFrame, tokenizer_file: str, window: int, end_id: int, classes: int) -> DataFrame:
    """Tokenise each text, append ``end_id`` and cut it into pieces of at most
    ``window`` ids. ``size_class`` is the length rounded up to one of
    ``classes`` steps; ``nth`` numbers a task's (``slice``) pieces per class."""
    step = window // classes

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, task = token_encoder(tokenizer_file), TaskContext.get().partitionId()
        seen: Counter[int] = Counter()
        for batch in batches:
            rows, starts, lengths, totals, ids, sizes, nth = [], [], [], [], [], [], []
            for row, text in enumerate(batch.column(1)):
                tokens = np.append(encode(text.as_py() or ""), np.uint32(end_id)).astype("<u4")
                for start in range(0, len(tokens), window):
                    piece = tokens[start : start + window]
                    size = -(-len(piece) // step)
                    rows.append(row)
                    starts.append(start)
                    lengths.append(len(piece))
                    totals.append(len(tokens))
                    ids.append(piece.tobytes())
                    sizes.append(size)
                    nth.append(seen[size])
                    seen[size] += 1
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0).take(pa.array(rows, pa.int64())),
                    *(pa.array(x, pa.int64()) for x in (starts, lengths, totals)),
                    pa.array(ids, pa.binary()),
                    pa.array(sizes, pa.int32()),
                    pa.array([task] * len(rows), pa.int32()),
                    pa.array(nth, pa.int64()),
                ],
                ["doc_id", "start", "length", "doc_tokens", "ids", "size_class", "slice", "nth"],
            )

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(cut, PIECES)


def filling_combinations(classes: int) -> np.ndarray:
    """Every combination of one to three sizes that fills the window exactly,
    as a matrix of counts: one row per size 1 .. classes, one column each."""
    found = [(classes,)] + [(a, classes - a) for a in range(1, classes // 2 + 1)]
    for a in range(1, classes // 3 + 1):
        found += [(a, b, classes - a - b) for b in range(a, (classes - a) // 2 + 1)]
    counts = np.zeros((classes, len(found)))
    for column, sizes in enumerate(found):
        for size in sizes:
            counts[size - 1, column] += 1
    return counts


def non_negative_least_squares(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The x >= 0 with the smallest ||a x - b||, by the active-set method."""
    x, active = np.zeros(a.shape[1]), np.zeros(a.shape[1], bool)
    tolerance = 1e-9 * max(1.0, float(np.abs(b).max(initial=0)))
    for _ in range(3 * a.shape[0]):
        gradient = a.T @ (b - a @ x)
        gradient[active] = -np.inf
        best = int(gradient.argmax())
        if gradient[best] <= tolerance:
            break
        active[best] = True
        while True:
            columns = np.flatnonzero(active)
            solved = np.linalg.lstsq(a[:, columns], b, rcond=None)[0]
            if (solved > 0).all():
                x[:] = 0
                x[columns] = solved
                break
            low = solved <= 0
            old = x[columns]
            step = float((old[low] / np.maximum(old[low] - solved[low], 1e-300)).min())
            x[columns] = old + step * (solved - old)
            active[columns[x[columns] <= tolerance]] = False
            x[~active] = 0
            if not active.any():
                break
    return x


def plan_sequences(histogram: dict[int, int], classes: int) -> list[tuple[dict[int, int], int]]:
    """Sequence patterns ``({size: pieces of that size}, repeats)`` that use
    every piece of ``histogram`` exactly once."""
    left = np.zeros(classes, np.int64)
    for size, n in histogram.items():
        left[size - 1] = n
    combinations = filling_combinations(classes)
    repeats = np.floor(non_negative_least_squares(combinations, left.astype(float)) + 1e-6).astype(np.int64)
    plan = []
    for column in np.flatnonzero(repeats):
        pattern = {int(s) + 1: int(combinations[s, column]) for s in np.flatnonzero(combinations[:, column])}
        n = min(int(repeats[column]), *(int(left[s - 1]) // k for s, k in pattern.items()))
        if n > 0:
            plan.append((pattern, n))
            for s, k in pattern.items():
                left[s - 1] -= n * k
    while left.any():
        pattern, space = Counter(), classes
        while space:
            fitting = [s for s in np.flatnonzero(left[:space]) if left[s] > pattern[int(s) + 1]]
            if not fitting:
                break
            pattern[int(fitting[-1]) + 1] += 1
            space -= int(fitting[-1]) + 1
        n = min(int(left[s - 1]) // k for s, k in pattern.items())
        plan.append((dict(pattern), n))
        for s, k in pattern.items():
            left[s - 1] -= n * k
    return plan


def pack(
    docs: DataFrame,
    tokenizer_file: str,
    window: int = 2048,
    end_id: int = 1,
    classes: int = 256,
    derived: dict[str, Column] | None = None,
) -> DataFrame:
    """Pack all documents into sequences of at most ``window`` tokens.

    One row per piece: ``doc_id, start`` (ids of its document before it),
    ``length, doc_tokens, sequence_id, offset`` (its place in the sequence,
    without gaps) and the ``derived`` columns, by default the piece's ``ids``
    as little-endian unsigned 32-bit numbers. ``derived`` columns may use any
    piece column; leaving ``ids`` out keeps them from being stored.

    Null and empty texts give one piece holding only ``end_id``; repeated rows
    are packed each for itself; an empty table gives no rows; further columns
    of ``docs`` are ignored. ``classes`` must divide ``window``.
    """
    if window % classes:
        raise ValueError("classes must divide window")
    derived = {"ids": F.col("ids")} if derived is None else derived
    place = ["doc_id", "start", "length", "doc_tokens", "size_class", "slice", "nth"]
    pieces = stored(
        cut_documents(docs, tokenizer_file, window, end_id, classes).select(
            *place, *(c.alias(name) for name, c in derived.items())
        ),
        "pieces",
    )
    per_slice = stored(pieces.groupBy("size_class", "slice").agg(F.count("*").alias("n")), "piece-counts")
    histogram = {r.size_class: r.n for r in per_slice.groupBy("size_class").agg(F.sum("n").alias("n")).collect()}
    slots, first_sequence, used = [], 0, Counter()
    for pattern, repeats in plan_sequences(histogram, classes):
        for size, per_sequence in pattern.items():
            slots.append((size, used[size], used[size] + repeats * per_sequence, first_sequence, per_sequence))
            used[size] += repeats * per_sequence
        first_sequence += repeats
    plan = docs.sparkSession.createDataFrame(
        slots, "size_class int, first_rank long, end_rank long, first_sequence long, per_sequence long"
    )
    earlier = Window.partitionBy("size_class").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    ranks = per_slice.select("size_class", "slice", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    rank = F.col("before") + F.col("nth")
    placed = (
        pieces.join(ranks, ["size_class", "slice"])
        .withColumn("rank", rank)
        # The plan has a few hundred rows at any corpus size: it is bounded by
        # the number of size classes.
        .join(F.broadcast(plan), "size_class")
        .where((F.col("rank") >= F.col("first_rank")) & (F.col("rank") < F.col("end_rank")))
        .withColumn(
            "sequence_id",
            F.col("first_sequence") + F.floor((F.col("rank") - F.col("first_rank")) / F.col("per_sequence")),
        )
    )
    before = Window.partitionBy("sequence_id").orderBy("size_class", "rank").rowsBetween(Window.unboundedPreceding, -1)
    return placed.select(
        "doc_id",
        "start",
        "length",
        "doc_tokens",
        "sequence_id",
        F.coalesce(F.sum("length").over(before), F.lit(0)).alias("offset"),
        *derived,
    )


def sequences(packed: DataFrame) -> DataFrame:
    """One row per sequence, ``sequence_id, ids``, from packed pieces that
    carry their ``ids``; a sequence never has more than a window of them."""
    ordered = F.sort_array(F.collect_list(F.struct("offset", "ids")))
    return packed.groupBy("sequence_id").agg(
        F.reduce(ordered, F.lit(b""), lambda all_ids, piece: F.concat(all_ids, piece["ids"])).alias("ids")
    )
