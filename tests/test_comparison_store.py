"""Stored comparisons equal the single views, and replace each other whole."""

from __future__ import annotations

import math
import os
from collections import Counter

import pytest

from people import frame, person
from people_profiler.jobs import compare as compare_jobs
from people_profiler.plans.compare import VIEWS
from people_profiler.sources import comparison_store


def _rounded(df, columns) -> Counter:
    return Counter(tuple(f"{v:.9g}" if isinstance(v, float) else v for v in r) for r in df.select(*columns).collect())


def test_stored_views_equal_the_single_ones(spark, data_root, scratch):
    tables = os.path.join(data_root, "sf0.001")
    people, requests = (spark.read.parquet(f"{tables}/{n}.parquet") for n in ("person_records", "compare_requests"))
    manifest = {(r.pair_id, r.view): r for r in comparison_store.write_comparisons(people, requests, scratch).collect()}
    pairs, sizes = requests.collect(), Counter(r.dataset for r in people.select("dataset").collect())
    assert manifest.keys() == {(r.pair_id, v) for r in pairs for v in VIEWS}
    for name in VIEWS:
        direct = getattr(compare_jobs, name)(spark, tables)
        assert _rounded(comparison_store.read_view(spark, scratch, name), direct.columns) == _rounded(direct, direct.columns), name
        counts = Counter(r.pair_id for r in direct.select("pair_id").collect())
        for r in pairs:
            found = manifest[r.pair_id, name]
            assert tuple(found)[2:] == (counts[r.pair_id], sizes[r.left_dataset], sizes[r.right_dataset])


def test_a_stopped_or_repeated_comparison(spark, scratch, monkeypatch):
    rows = [person(dataset="a", gender="F", age=a, monthly_income=float(m)) for a, m in [(20, 5), (30, 9), (30, 9), (44, 1)]]
    people = frame(spark, [*rows, person(dataset="b", gender="M", age=7)])
    pair = lambda *p: spark.createDataFrame(list(p), "pair_id long, left_dataset string, right_dataset string")
    comparison_store.write_comparisons(people, pair((1, "a", "b"), (2, "b", "gone")), scratch)
    stored = lambda: sorted((r.pair_id, r.side, r.gender, r.n) for r in comparison_store.read_view(spark, scratch, "compare_gender_counts").collect())
    before = [(1, "left", "F", 4), (1, "right", "M", 1), (2, "left", "M", 1)]
    assert stored() == before
    r = {(x.side, x.col_a, x.col_b): x.r for x in comparison_store.read_view(spark, scratch, "compare_correlation").where("pair_id = 1").collect()}
    assert r["right", "age", "age"] is None and r["left", "age", "age"] == pytest.approx(1)
    # Pearson's r of (20, 5), (30, 9) twice and (44, 1), by hand.
    assert r["left", "age", "monthly_income"] == pytest.approx(-60 / math.sqrt(292 * 44))

    def stop(*_, **__):
        raise InterruptedError

    with monkeypatch.context() as patched, pytest.raises(InterruptedError):
        patched.setitem(VIEWS, "compare_age_kde", stop)
        comparison_store.write_comparisons(people, pair((1, "b", "b")), scratch)
    assert stored() == before
    comparison_store.write_comparisons(people, pair((1, "b", "b")), scratch)
    assert stored() == [(1, "left", "M", 1), (1, "right", "M", 1), (2, "left", "M", 1)]
