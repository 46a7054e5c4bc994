"""Whitening of embeddings: uncorrelated components of unit variance.

Entries are turned into whole numbers, so that equal vectors are found exactly
and sums don't depend on how Spark splits the rows. The components come from
the scatter of the distinct vectors: pivoted Cholesky turns it into a triangular
factor, and one-sided Jacobi rotates the factor's columns until they are
orthogonal. Their squared lengths are the eigenvalues, their directions the
components. The rows only ever meet sums, in blocks of equal width.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from people_profiler.llm.storage import stored
from people_profiler.runtime import maybe_broadcast

BLOCK = 2048
# Fitted models are sent to every task only if they are this few.
FEW_WIDTHS = 64
LARGEST = 2.0**62
LONG_MAX = 2**63 - 1
EPS = float(np.finfo(float).eps)


def _whole_vectors(batch: pa.RecordBatch, scale: float) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """``(width, ids, entries)`` of the usable vectors of a batch, by width."""
    ids, lists = batch.column(0).to_numpy(zero_copy_only=False), batch.column(1)
    widths = lists.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
    values = lists.flatten().to_numpy(zero_copy_only=False).astype(float)
    ends = np.cumsum(widths)
    bad = np.concatenate([[0], np.cumsum(~np.isfinite(values))])
    usable = (widths > 0) & (bad[ends] == bad[ends - widths])
    for width in np.unique(widths[usable]):
        of_width = np.flatnonzero(usable & (widths == width))
        for at in range(0, len(of_width), BLOCK):
            chosen = of_width[at : at + BLOCK]
            data = values[(ends[chosen] - width)[:, None] + np.arange(width)]
            with np.errstate(over="ignore"):
                whole = np.clip(np.floor(data * scale), -LARGEST, LARGEST).astype(np.int64)
            yield int(width), ids[chosen], whole


def _distinct_vectors(vectors: DataFrame, scale: float) -> DataFrame:
    """Every vector of whole numbers once, packed into blocks: ``width, data``."""

    def shortest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Each vector is kept in the fewest bytes that hold it, which makes the
        # form unique and the shuffle small.
        for batch in batches:
            for width, _, data in _whole_vectors(batch, scale):
                reach = np.maximum(data.max(axis=1), -1 - data.min(axis=1))
                kinds = np.searchsorted([2**7, 2**15, 2**31], reach, side="right")
                packed = np.empty(len(data), object)
                for kind, form in enumerate(("<i1", "<i2", "<i4", "<i8")):
                    for i in np.flatnonzero(kinds == kind):
                        packed[i] = data[i].astype(form).tobytes()
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(data), width, np.int32)), pa.array(packed, pa.binary())], ["width", "data"]
                )

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            widths = batch.column(0).to_numpy()
            for width in np.unique(widths):
                chosen = batch.column(1).take(pa.array(np.flatnonzero(widths == width)))
                rows = [np.frombuffer(x, f"<i{len(x) // width}").astype(np.int64) for x in chosen.to_pylist()]
                for at in range(0, len(rows), BLOCK):
                    data = np.concatenate(rows[at : at + BLOCK]).tobytes()
                    yield pa.RecordBatch.from_pydict({"width": pa.array([width], pa.int32()), "data": [data]})

    once = vectors.mapInArrow(shortest, "width int, data binary").distinct()
    return stored(once.mapInArrow(blocks, "width int, data binary").sortWithinPartitions("width"), "distinct-vectors")


def _per_width(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[dict, np.ndarray]]:
    for batch in batches:
        for i in range(batch.num_rows):
            row = {name: batch.column(name)[i].as_py() for name in batch.schema.names}
            yield row, np.frombuffer(row["data"], np.int64).reshape(-1, row["width"])


def _totals(fit: DataFrame) -> DataFrame:
    """``width, n, high, low``: number of vectors, and the exact sum of each
    dimension as ``high * 2**31 + low``."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row, data in _per_width(batches):
            sums = [(data >> 31).sum(axis=0), (data & (2**31 - 1)).sum(axis=0)]
            yield pa.RecordBatch.from_pydict(
                {
                    "width": pa.array(np.full(row["width"], row["width"], np.int32)),
                    "at": pa.array(np.arange(row["width"], dtype=np.int32)),
                    "n": pa.array(np.full(row["width"], len(data))),
                    "high": pa.array(sums[0]),
                    "low": pa.array(sums[1]),
                }
            )

    sums = fit.mapInArrow(add, "width int, at int, n long, high long, low long")
    in_order = lambda part: F.transform(F.array_sort(F.collect_list(F.struct("at", part))), lambda x: x[part])
    return (
        sums.groupBy("width", "at")
        .agg(F.sum("n").alias("n"), F.sum("high").alias("high"), F.sum("low").alias("low"))
        .groupBy("width")
        .agg(F.max("n").alias("n"), in_order("high").alias("high"), in_order("low").alias("low"))
    )


def _centre(row: dict) -> tuple[list[int], np.ndarray, np.ndarray]:
    """Exact sums, the whole numbers nearest to the means, and what the means
    lie above them."""
    total = [(h << 31) + low for h, low in zip(row["high"], row["low"], strict=True)]
    near = [(2 * t + row["n"]) // (2 * row["n"]) for t in total]
    rest = [(t - row["n"] * c) / row["n"] for t, c in zip(total, near, strict=True)]
    return total, np.array(near, np.int64), np.array(rest)


def _summed_matrices(blocks: DataFrame, product) -> DataFrame:
    """``width, at, line``: the lines of the sum over all blocks of the matrix
    that ``product(row, data)`` gives. Tasks add up theirs first."""

    def lines(width: int, matrix: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_pydict(
            {
                "width": pa.array(np.full(len(matrix), width, np.int32)),
                "at": pa.array(np.arange(len(matrix), dtype=np.int32)),
                "line": pa.array(list(matrix), pa.list_(pa.float64())),
            }
        )

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        width, matrix = 0, None
        for row, data in _per_width(batches):
            if matrix is not None and width != row["width"]:
                yield lines(width, matrix)
                matrix = None
            more = product(row, data)
            width, matrix = row["width"], more if matrix is None else matrix + more
        if matrix is not None:
            yield lines(width, matrix)

    def merge(key: tuple, group: pa.Table) -> pa.Table:
        line = np.array(group["line"].combine_chunks().flatten()).reshape(group.num_rows, -1).sum(axis=0)
        return pa.table({"width": [key[0]], "at": [key[1]], "line": [line]}, SUMMED)

    parts = blocks.mapInArrow(add, "width int, at int, line array<double>")
    return parts.groupBy("width", "at").applyInArrow(merge, "width int, at int, line array<double>")


SUMMED = pa.schema([("width", pa.int32()), ("at", pa.int32()), ("line", pa.list_(pa.float64()))])


def triangular_factor(scatter: np.ndarray) -> np.ndarray:
    """Pivoted Cholesky: columns whose products with themselves add up to
    ``scatter``, largest remaining variance first, as many as its rank."""
    left, columns = scatter.diagonal().copy(), []
    least = left.max(initial=0) * len(left) * EPS
    done = np.zeros((len(left), 0))
    while len(columns) < len(left) and left.max() > least:
        pivot = int(left.argmax())
        column = (scatter[:, pivot] - done @ done[pivot]) / np.sqrt(left[pivot])
        columns.append(column)
        done = np.column_stack(columns)
        left = left - column * column
        left[pivot] = 0
    return done


def orthogonal_columns(factor: np.ndarray) -> np.ndarray:
    """One-sided Jacobi: rotate pairs of columns until all are orthogonal.
    Pairs that share no column are rotated together."""
    columns = factor.T.copy()
    count = len(columns)
    players = np.arange(count + count % 2)
    turned = count > 1
    while turned:
        turned = False
        for _ in range(len(players) - 1):
            a, b = players[: len(players) // 2], players[len(players) // 2 :][::-1]
            playing = (a < count) & (b < count)
            a, b = a[playing], b[playing]
            x, y = columns[a], columns[b]
            xx, yy, xy = (x * x).sum(axis=1), (y * y).sum(axis=1), (x * y).sum(axis=1)
            needed = np.abs(xy) > np.sqrt(xx) * np.sqrt(yy) * EPS * np.sqrt(factor.shape[0]) * 2
            if needed.any():
                turned = True
                a, b, x, y = a[needed], b[needed], x[needed], y[needed]
                slope = (yy[needed] - xx[needed]) / (2 * xy[needed])
                tangent = np.where(slope < 0, -1.0, 1.0) / (np.abs(slope) + np.hypot(1, slope))
                cosine = (1 / np.hypot(1, tangent))[:, None]
                sine = cosine * tangent[:, None]
                columns[a], columns[b] = cosine * x - sine * y, sine * x + cosine * y
            players = np.concatenate([players[:1], players[-1:], players[1:-1]])
    return columns.T


def principal_components(scatter: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """The largest eigenvalues of ``scatter`` above zero, at most ``most``, and
    their unit eigenvectors as columns. The largest entry of each is positive."""
    columns = orthogonal_columns(triangular_factor(scatter))
    lengths = np.sqrt((columns * columns).sum(axis=0))
    order = np.argsort(-lengths, kind="stable")[:most]
    order = order[lengths[order] > lengths.max(initial=0) * np.sqrt(len(scatter) * EPS)]
    units = columns[:, order] / lengths[order]
    return lengths[order] ** 2, units * np.sign(units[np.abs(units).argmax(axis=0), np.arange(len(order))])


MODEL = "width int, variances array<double>, axes binary, trace double"


def _models(fit: DataFrame, totals: DataFrame, most: int) -> DataFrame:
    """The components of each width, with their variances and how far the
    whitened vectors' covariance is from the identity."""

    def scatter(row: dict, data: np.ndarray) -> np.ndarray:
        _, near, _ = _centre(row)
        centred = (data - near).astype(float)
        return centred.T @ centred

    def fitted(key: tuple, group: pa.Table) -> pa.Table:
        group = group.sort_by("at")
        first = {name: group[name][0].as_py() for name in ("n", "high", "low")}
        rest = _centre(first)[2]
        matrix = np.array(group["line"].combine_chunks().flatten()).reshape(key[0].as_py(), -1)
        covariance = matrix / first["n"] - np.outer(rest, rest)
        variances, axes = principal_components(covariance, most)
        return pa.table(
            {
                "width": pa.array([key[0].as_py()], pa.int32()),
                "variances": pa.array([variances], pa.list_(pa.float64())),
                "axes": pa.array([axes.tobytes()], pa.binary()),
                "trace": pa.array([float(np.trace(covariance))]),
            }
        )

    centred = _summed_matrices(fit.join(maybe_broadcast(totals, FEW_WIDTHS), "width"), scatter)
    models = stored(centred.join(totals, "width").groupBy("width").applyInArrow(fitted, MODEL).join(totals, "width"), "components")

    def moments(row: dict, data: np.ndarray) -> np.ndarray:
        whitened = np.column_stack([np.ones(len(data)), _whitened(row, data)])
        return whitened.T @ whitened

    def difference(key: tuple, group: pa.Table) -> pa.Table:
        matrix = np.array(group.sort_by("at")["line"].combine_chunks().flatten()).reshape(group.num_rows, -1)
        mean = matrix[0, 1:] / matrix[0, 0]
        off = matrix[1:, 1:] / matrix[0, 0] - np.outer(mean, mean) - np.eye(len(mean))
        return pa.table({"width": pa.array([key[0].as_py()], pa.int32()), "identity_error": [float(np.abs(off).max(initial=0))]})

    whitened = _summed_matrices(fit.join(maybe_broadcast(models, FEW_WIDTHS), "width"), moments)
    errors = whitened.groupBy("width").applyInArrow(difference, "width int, identity_error double")
    return stored(models.join(errors, "width"), "whitening-models")


def _whitened(row: dict, data: np.ndarray) -> np.ndarray:
    _, near, rest = _centre(row)
    axes = np.frombuffer(row["axes"]).reshape(row["width"], -1)
    return ((data - near) - rest) @ axes / np.sqrt(row["variances"])


def _deviations(row: dict, data: np.ndarray) -> np.ndarray:
    """Sum over the dimensions of ``(n * x - S) ** 2``, exact, at most a long."""
    total, near, rest = _centre(row)
    n = row["n"]
    about = ((((data - near) - rest) * n) ** 2).sum(axis=1)
    if about.max() < LARGEST and max(map(abs, total)) < LARGEST and n * float(np.abs(data).max()) < LARGEST:
        return ((data * n - np.array(total, np.int64)) ** 2).sum(axis=1)
    exact = np.full(len(data), LONG_MAX)
    for i in np.flatnonzero(about < LARGEST * 4):
        exact[i] = min(LONG_MAX, sum((n * int(x) - t) ** 2 for x, t in zip(data[i], total, strict=True)))
    return exact


def whiten(vectors: DataFrame, components: int = 16, scale: float = 64) -> DataFrame:
    """The largest principal components of every vector, each with mean 0 and
    variance 1 over the distinct vectors: ``vec_id, component, n, deviation,
    whitened, explained, identity_error``.

    Entries become ``floor(scale * entry)``. ``n`` counts the distinct vectors,
    ``deviation`` is the sum over the dimensions of ``(n * x - S) ** 2`` with S
    the sum over the distinct vectors, ``explained`` the component's share of
    all variance, and ``identity_error`` the largest difference of the whitened
    vectors' covariance from the identity.

    Null and empty vectors and those with null or non-finite entries are left
    out. Vectors of another width are fitted for themselves. Repeated rows are
    returned each, but fitted once. A component without variance is left out,
    so vectors that are all equal give no rows, like an empty table. Whole
    numbers are held to 2**62 and deviations to the largest long. Further
    columns are ignored.
    """
    rows = vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>"))
    fit = _distinct_vectors(rows, scale)
    models = _models(fit, stored(_totals(fit), "vector-sums"), components)

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for width, ids, data in _whole_vectors(pa.RecordBatch.from_arrays([pa.array(np.arange(batch.num_rows)), batch.column(1)], ["row", "embedding"]), scale):
                yield pa.RecordBatch.from_pydict(
                    {
                        "width": pa.array([width], pa.int32()),
                        "ids": pa.array([batch.column(0).take(pa.array(ids)).to_pylist()], pa.list_(pa.int64())),
                        "data": [data.tobytes()],
                    }
                )

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row, data in _per_width(batches):
            count = len(row["variances"])
            repeated = lambda x: np.repeat(x, count)
            explained = np.array(row["variances"]) / row["trace"] if count else np.empty(0)
            ids = pa.array(row["ids"], pa.int64()).take(pa.array(repeated(np.arange(len(data)))))
            yield pa.RecordBatch.from_arrays(
                [
                    ids,
                    pa.array(np.tile(np.arange(1, count + 1, dtype=np.int32), len(data))),
                    pa.array(np.full(len(ids), row["n"])),
                    pa.array(repeated(_deviations(row, data))),
                    pa.array(_whitened(row, data).ravel()),
                    pa.array(np.tile(explained, len(data))),
                    pa.array(np.full(len(ids), row["identity_error"])),
                ],
                ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"],
            )

    packed = rows.mapInArrow(blocks, "width int, ids array<long>, data binary")
    return packed.join(maybe_broadcast(models, FEW_WIDTHS), "width").mapInArrow(
        project,
        "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double",
    )
