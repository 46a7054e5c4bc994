"""Exact search for the vectors with the largest inner products.

Vectors are grouped by length into blocks, longest first within a task. A first
pass over one block per query gives each query a score that its results must
reach. Blocks whose vectors are too short for that are never sent to the query.
For every other block, that score, the query's length and the block's longest
vector give a cosine the block's vectors must reach: none can if it is above 1;
if it is high, single coordinates rule vectors out; otherwise short vectors are
ruled out by length. What is left is scored exactly.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from people_profiler.llm.storage import stored
from people_profiler.runtime import maybe_broadcast, shuffle_partitions

BLOCK, QUERIES = 2048, 512
# From this cosine on, coordinates rule out more than lengths do.
COORDINATE_COSINE = 0.9
EXACT = 2.0**53
BLOCKS = "width int, top double, part int, ids binary, rows binary, data binary"


def _packed(width: int, ids: np.ndarray, rows: np.ndarray, data: np.ndarray) -> dict:
    """A block of vectors, longest first, with the number of its task."""
    lengths = np.sqrt((data * data).sum(axis=1))
    order = np.argsort(-lengths, kind="stable")
    return {
        "width": width,
        "top": float(lengths[order[0]]),
        "part": TaskContext.get().partitionId(),
        "ids": ids[order].tobytes(),
        "rows": rows[order].tobytes(),
        "data": np.ascontiguousarray(data[order]).tobytes(),
    }


SCHEMA = pa.schema(
    [("width", pa.int32()), ("top", pa.float64()), ("part", pa.int32()), ("ids", pa.binary()), ("rows", pa.binary()), ("data", pa.binary())]
)


def blocks_by_length(vectors: DataFrame) -> DataFrame:
    """Pack ``vec_id, values`` (doubles) into blocks of vectors of similar
    length and equal width. ``rows`` numbers every row of the table."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row = TaskContext.get().partitionId() << 40
        for batch in batches:
            ids = batch.column(0).to_numpy()
            widths = batch.column(1).value_lengths().to_numpy()
            ends = np.cumsum(widths)
            values = batch.column(1).flatten().to_numpy()
            for width in np.unique(widths):
                of_width = np.flatnonzero(widths == width)
                for at in range(0, len(of_width), BLOCK):
                    chosen = of_width[at : at + BLOCK]
                    data = values[(ends[chosen] - width)[:, None] + np.arange(width)]
                    yield pa.RecordBatch.from_pylist([_packed(int(width), ids[chosen], row + chosen, data)], SCHEMA)
            row += len(ids)

    length = F.reduce("values", F.lit(0.0), lambda s, x: s + x * x)
    by_length = vectors.withColumn("length", length).repartitionByRange(
        shuffle_partitions(vectors.sparkSession), F.desc("length"), "vec_id"
    )
    return by_length.sortWithinPartitions(F.desc("length")).select("vec_id", "values").mapInArrow(pack, BLOCKS)


def _unpacked(width: int, ids: bytes, rows: bytes, data: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    return np.frombuffer(ids, np.int64), np.frombuffer(rows, np.int64), np.frombuffer(data).reshape(-1, width)


def query_blocks(blocks: DataFrame, every: int) -> DataFrame:
    """The rows whose id is divisible by ``every``, packed anew."""

    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[int, list] = {}

        def flush(width: int) -> pa.RecordBatch:
            parts = held.pop(width)
            return pa.RecordBatch.from_pylist([_packed(width, *map(np.concatenate, zip(*parts, strict=True)))], SCHEMA)

        for batch in batches:
            for block in batch.to_pylist():
                ids, rows, data = _unpacked(block["width"], block["ids"], block["rows"], block["data"])
                if (wanted := ids % every == 0).any():
                    held.setdefault(block["width"], []).append((ids[wanted], rows[wanted], data[wanted]))
                    if sum(len(x[0]) for x in held[block["width"]]) >= QUERIES:
                        yield flush(block["width"])
        for width in list(held):
            yield flush(width)

    return blocks.select("width", "top", "ids", "rows", "data").mapInArrow(pick, BLOCKS)


def _scores(queries: np.ndarray, data: np.ndarray) -> np.ndarray:
    """Exact integer inner products. Doubles hold them while lengths are
    moderate; beyond, Python's integers do, held to the range of a long."""
    longest = [np.sqrt((x * x).sum(axis=1).max(initial=0)) for x in (queries, data)]
    if longest[0] * longest[1] < EXACT:
        return (queries @ data.T).astype(np.int64)
    whole = [np.array([[int(v) for v in row] for row in x], object).reshape(x.shape) for x in (queries, data)]
    return np.clip(whole[0] @ whole[1].T, -(2**63), 2**63 - 1).astype(np.int64)


def _candidates(query: np.ndarray, length: float, data: np.ndarray, lengths: np.ndarray, least: float) -> np.ndarray:
    """Vectors of a block (longest first) that may reach the score ``least``."""
    if least <= 0 or not length:
        return np.arange(len(data))
    slack = 1 - 1e-9
    if least * slack > length * lengths[0]:
        return np.empty(0, np.int64)
    cosine = least / (length * lengths[0]) * slack
    long_enough = np.searchsorted(-lengths, -least / length * slack, side="right")
    if cosine < COORDINATE_COSINE:
        return np.arange(long_enough)
    # A unit vector at this cosine from the query can't be far from it in the
    # query's largest coordinate.
    focus = int(np.abs(query).argmax())
    at, cosine = query[focus] / length, min(1.0, cosine)
    reach = np.sqrt((1 - cosine**2) * max(0.0, 1 - at**2)) + 1e-9
    own = data[:long_enough, focus] / np.maximum(lengths[:long_enough], 1e-300)
    low = -1.0 if at * cosine - reach < -1 or -at >= cosine else at * cosine - reach
    high = 1.0 if at >= cosine else at * cosine + reach
    return np.flatnonzero((own >= low - 1e-9) & (own <= high + 1e-9))


FOUND = pa.schema([("query_row", pa.int64()), ("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.int64())])


def _best(pairs: DataFrame, k: int) -> DataFrame:
    """The ``k`` best of each query in each pair of blocks."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                pair = {name: batch.column(name)[i].as_py() for name in batch.schema.names}
                q_ids, q_rows, queries = _unpacked(pair["width"], pair["q_ids"], pair["q_rows"], pair["q_data"])
                ids, rows, data = _unpacked(pair["width"], pair["ids"], pair["rows"], pair["data"])
                least = dict(zip(pair["known_rows"] or [], pair["known"] or [], strict=True))
                lengths = np.sqrt((data * data).sum(axis=1))
                found = []
                for row, query_id, query in zip(q_rows, q_ids, queries, strict=True):
                    length = float(np.sqrt(query @ query))
                    chosen = _candidates(query, length, data, lengths, least.get(int(row), -np.inf))
                    chosen = chosen[rows[chosen] != row]
                    if not len(chosen):
                        continue
                    scores = _scores(query[None, :], data[chosen])[0]
                    if len(scores) > k:
                        enough = scores >= np.partition(scores, len(scores) - k)[len(scores) - k]
                        chosen, scores = chosen[enough], scores[enough]
                    order = np.lexsort((ids[chosen], -scores))[:k]
                    found += [
                        {"query_row": int(row), "query_id": int(query_id), "vec_id": int(ids[chosen[o]]), "score": int(scores[o])}
                        for o in order
                    ]
                yield pa.RecordBatch.from_pylist(found, FOUND)

    return pairs.mapInArrow(search, "query_row long, query_id long, vec_id long, score long")


def largest_products(vectors: DataFrame, k: int = 5, every: int = 50, scale: float = 256) -> DataFrame:
    """The ``k`` rows with the largest inner product for each query:
    ``query_id, rank, vec_id, score``.

    Components are turned into ``floor(scale * x)``. Queries are the rows whose
    ``vec_id`` is divisible by ``every``; candidates are all rows but the
    query's own. Ties go to the smaller vec_id.

    Rows without id, null vectors and vectors holding null or non-finite
    components take no part. Only vectors of equal width are compared, and an
    empty vector counts as a null one. Repeated rows are candidates, and
    queries, each for itself. Scores beyond a long are held to its range.
    Further columns are ignored.
    """
    scaled = F.transform(F.col("embedding").cast("array<double>"), lambda x: x * scale)
    usable = lambda x: x.isNotNull() & (F.abs(x) < float("inf"))
    whole = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), scaled.alias("values")).where(
        F.col("vec_id").isNotNull() & (F.size("values") > 0) & F.forall("values", usable)
    )
    # From 2**53 on, doubles are whole numbers.
    floors = F.transform("values", lambda x: F.when(F.abs(x) < EXACT, F.floor(x).cast("double")).otherwise(x))
    blocks = stored(blocks_by_length(whole.select("vec_id", floors.alias("values"))), "vector-blocks")
    queries = stored(query_blocks(blocks, every), "query-blocks").select(
        "width", F.col("top").alias("q_top"), F.xxhash64("rows").alias("query_block"), *[F.col(c).alias(f"q_{c}") for c in ("ids", "rows", "data")]
    )
    # One long-vector block per width gives every query a first lower bound.
    longest = blocks.groupBy("width").agg(F.max_by(F.struct("ids", "rows", "data"), "top").alias("first"))
    unknown = [F.lit(None).cast("array<long>").alias("known_rows"), F.lit(None).cast("array<long>").alias("known")]
    first = _best(queries.join(longest, "width").select("*", "first.*", *unknown).drop("first", "query_block", "q_top"), k)
    bounds = stored(
        first.groupBy("query_row").agg(F.min("score").alias("score"), F.count("*").alias("n")).where(F.col("n") == k),
        "bounds",
    )
    of_block = stored(
        queries.select("query_block", F.col("q_rows")).mapInArrow(_rows_of_block, "query_block long, query_row long")
        .join(bounds, "query_row")
        .groupBy("query_block")
        .agg(F.collect_list("query_row").alias("known_rows"), F.collect_list("score").alias("known")),
        "block-bounds",
    )
    # Query blocks meet candidate blocks in a grid: columns by length, rows by
    # chance, as many of each as move the fewest vectors.
    parts = shuffle_partitions(vectors.sparkSession)
    columns = min(parts, math.ceil(math.sqrt(4 * parts * every)))
    lanes = math.ceil(4 * parts / columns)
    column = F.floor(F.col("part") * columns / parts).cast("int").alias("column")
    tops = blocks.groupBy("width", column).agg(F.max("top").alias("top"))
    # What the best of a column must reach for the least demanding query.
    unknown_rows = F.coalesce(F.size("known"), F.lit(0)) * 8 < F.octet_length("q_rows")
    within_reach = F.array_min("known") * (1 - 1e-9) <= F.col("q_top") * F.col("top")
    asked = (
        queries.join(of_block, "query_block", "left")
        .withColumn("lane", F.pmod("query_block", F.lit(lanes)).cast("int"))
        .join(maybe_broadcast(tops), "width")
        .where(unknown_rows | within_reach)
        .drop("top")
    )
    candidates = blocks.select("width", "ids", "rows", "data", column, F.explode(F.sequence(F.lit(0), F.lit(lanes - 1))).alias("lane"))
    met = asked.join(candidates, ["width", "column", "lane"])
    ranked = Window.partitionBy("query_row", "query_id").orderBy(F.desc("score"), "vec_id")
    return (
        _best(met.drop("column", "lane", "q_top", "query_block"), k)
        .withColumn("rank", F.row_number().over(ranked))
        .where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )


def _rows_of_block(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block, rows in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
            numbers = np.frombuffer(rows, np.int64)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(numbers), block)), pa.array(numbers)], ["query_block", "query_row"]
            )
