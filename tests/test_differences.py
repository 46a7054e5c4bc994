"""Differences of compared datasets against plain Python."""

from __future__ import annotations

from collections import Counter
from pathlib import Path

import pytest

from people import frame, person, table_rows
from people_profiler.jobs import compare
from people_profiler.plans import differences
from people_profiler.schema import DIMENSIONS, NUMERIC_FIELDS, PERSON_FIELDS

REQUESTS = "pair_id long, left_dataset string, right_dataset string"


def _sides(people, request):
    return [[p for p in people if p["dataset"] == request[f"{side}_dataset"]] for side in ("left", "right")]


def distances(people, requests):
    out = {}
    for request in requests:
        for column in DIMENSIONS + NUMERIC_FIELDS:
            left, right = (Counter(p[column] for p in rows if p[column] is not None) for rows in _sides(people, request))
            n_left, n_right = left.total(), right.total()
            distance = None
            if n_left and n_right:
                gaps = [left[v] / n_left - right[v] / n_right for v in sorted(left.keys() | right.keys())]
                distance = sum(map(abs, gaps)) / 2
                if column in NUMERIC_FIELDS:
                    distance = max(abs(sum(gaps[: i + 1])) for i in range(len(gaps)))
            out[request["pair_id"], column] = (n_left, n_right, distance)
    return out


def reconciled(people, requests):
    out = Counter()
    for request in requests:
        values = []
        for rows in _sides(people, request):
            seen = {}
            for p in rows:
                if p["aadhaar_id"] is not None:
                    seen.setdefault(p["aadhaar_id"], set()).update((f, p[f]) for f in PERSON_FIELDS)
            values.append(seen)
        for i, side in enumerate(("left", "right")):
            for who, cells in values[i].items():
                other = values[1 - i].get(who)
                for field, value in {("aadhaar_id", who)} if other is None else cells - other:
                    number = field in NUMERIC_FIELDS
                    text, figure = (None, value) if number else (value, None)
                    out[request["pair_id"], who, field, side, text, figure] += 1
    return out


def _check(found_distances, found_values, people, requests):
    got = {(r.pair_id, r.column_name): (r.n_left, r.n_right, r.distance) for r in found_distances.collect()}
    want = distances(people, requests)
    assert got.keys() == want.keys()
    for key, value in want.items():
        assert got[key] == pytest.approx(value, abs=1e-12), key
    assert Counter(tuple(r) for r in found_values.collect()) == reconciled(people, requests)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_given_tables(spark, data_root, scale):
    people, requests = (table_rows(data_root, scale, name) for name in ("person_records", "compare_requests"))
    tables = str(Path(data_root) / scale)
    _check(compare.compare_distances(spark, tables), compare.reconcile_datasets(spark, tables), people, requests)


def test_shared_people_repeats_nulls_and_empty_sides(spark):
    rows = [
        person("a", aadhaar_id="1", gender="F", age=30, monthly_income=10.5, city="Pune"),
        person("a", aadhaar_id="1", gender="F", age=31, city="pune"),
        person("a", aadhaar_id="2", gender="", age=1),
        person("a", gender="M"),
        person("b", aadhaar_id="1", gender="F", age=30, monthly_income=11.0, city=""),
        person("b", aadhaar_id="3", state="Goa"),
    ]
    rows += rows[:1] * 50
    pairs = [(1, "a", "b"), (2, "b", "a"), (3, "a", "a"), (4, "a", "none"), (5, "none", "nil"), (6, "a", "b")]
    people, requests = frame(spark, rows), spark.createDataFrame(pairs, REQUESTS)
    found = differences.compare_distances(people, requests), differences.reconcile_datasets(people, requests)
    _check(*found, [r.asDict() for r in people.collect()], [r.asDict() for r in requests.collect()])
    same = [r for r in found[0].collect() if r.pair_id == 3 and r.n_left]
    assert same and all(r.distance == 0 for r in same)
    nobody = people.where("false")
    assert differences.reconcile_datasets(nobody, requests).isEmpty()
    assert all(r.distance is None for r in differences.compare_distances(nobody, requests).collect())
