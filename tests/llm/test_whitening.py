"""Whitening against a plain numpy version, on vectors made up here."""

from __future__ import annotations

import numpy as np
import pytest

from people_profiler.llm import whitening

SCHEMA = "vec_id long, embedding array<float>, width int, n long, data string"


def _plain(vectors: list[list[float]], scale: float = 64):
    """Exact sums in Python integers, eigenvectors by numpy."""
    whole = [[int(np.floor(np.float64(np.float32(c)) * scale)) + 1_000_000 for c in v] for v in vectors]
    fit = sorted(set(map(tuple, whole)))
    n, sums = len(fit), [sum(column) for column in zip(*fit, strict=True)]
    centred = np.array([[(n * x - s) / n for x, s in zip(v, sums, strict=True)] for v in fit])
    variances, axes = np.linalg.eigh(centred.T @ centred / n)
    deviations = [sum((n * x - s) ** 2 for x, s in zip(v, sums, strict=True)) for v in whole]
    of_rows = np.array([[(n * x - s) / n for x, s in zip(v, sums, strict=True)] for v in whole])
    return n, deviations, variances[::-1], of_rows @ axes[:, ::-1]


def test_equals_a_plain_version(spark):
    random = np.random.default_rng(5)
    vectors = (random.normal(size=(300, 20)) * np.linspace(3, 0.3, 20) @ random.normal(size=(20, 20)) + 7).tolist()
    vectors += vectors[:40] + [vectors[0]] * 100
    rows = [(i, v, 1, 2, "x") for i, v in enumerate(vectors)]
    odd = [(900, None, 0, 0, ""), (901, [None] + vectors[0][1:], 0, 0, ""), (902, [float("nan")] * 20, 0, 0, ""), (903, [], 0, 0, ""), (904, [float("inf")] * 20, 0, 0, "")]
    found = whitening.whiten(spark.createDataFrame(rows + odd, SCHEMA)).collect()
    n, deviations, variances, projected = _plain(vectors)
    assert len(found) == len(vectors) * 16
    whitened = np.zeros((len(vectors), 16))
    for r in found:
        assert (r.n, r.deviation) == (n, deviations[r.vec_id])
        assert r.explained == pytest.approx(variances[r.component - 1] / variances.sum(), rel=1e-10)
        assert r.identity_error < 1e-10
        whitened[r.vec_id, r.component - 1] = r.whitened
    expected = projected[:, :16] / np.sqrt(variances[:16])
    signs = np.sign((whitened * expected).sum(axis=0))
    assert np.abs(whitened - expected * signs).max() < 1e-8


def test_vectors_of_little_variance_and_odd_widths(spark):
    vectors = [(1, [1.0, 2.0]), (2, [1.0, 4.0]), (None, [1.0, 4.0]), (4, [5.0]), (5, [5.0]), (6, [1e30, 0.0, 1.0]), (7, [0.0, 1.0, 1.0])]
    table = spark.createDataFrame(vectors, "vec_id long, embedding array<double>")
    found = {(r.vec_id, r.component): r for r in whitening.whiten(table).collect()}
    # Equal vectors have no component, and two different ones have one.
    assert set(found) == {(1, 1), (2, 1), (None, 1), (6, 1), (7, 1)}
    assert found[1, 1].deviation == 128**2
    assert [found[i, 1].whitened for i in (1, 2, None)] == [-1, 1, 1]
    assert found[6, 1].deviation == 2**63 - 1
    assert whitening.whiten(table.where("false")).count() == 0


def test_components_of_a_wide_and_flat_scatter():
    random = np.random.default_rng(1)
    data = random.normal(size=(50, 90)) * np.logspace(0, -4, 90)
    data -= data.mean(axis=0)
    lengths, axes = whitening.principal_components(data.T @ data, 90)
    expected = np.linalg.svd(data, compute_uv=False) ** 2
    assert np.allclose(lengths[:30], expected[:30], rtol=1e-8)
    assert np.allclose(axes.T @ axes, np.eye(len(lengths)), atol=1e-12)
