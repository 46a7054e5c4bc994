"""Answers of every kind of SQL against plain Python over the same rows."""

from __future__ import annotations

from collections import Counter, defaultdict
from pathlib import Path

import pytest

from people import table_rows
from people_profiler.functions.sql_text import accepts
from people_profiler.jobs import sql
from people_profiler.plans.sql_answers import ANSWERS


def expected(people):
    by_dataset = defaultdict(list)
    for p in people:
        by_dataset[p["dataset"]].append(p)
    out = set()
    for dataset, rows in by_dataset.items():
        add = lambda family, k1, v, k2=None: out.add((family, dataset, k1, k2, v))
        count = lambda field: Counter(p[field] for p in rows if p[field] is not None)
        pairs = Counter((p["gender"], p["category"]) for p in rows if None not in (p["gender"], p["category"]))
        for (gender, category), n in pairs.items():
            add("sql_query", gender, n, category)
            add("sql_grouping_sets", gender, n, category)
        for place in (0, 1):
            totals = Counter()
            for pair, n in pairs.items():
                totals[pair[place]] += n
            for value, n in totals.items():
                add("sql_grouping_sets", *((value, n) if place == 0 else (None, n, value)))
        for group, n in Counter("minor" if p["age"] < 18 else "adult" for p in rows if p["age"] is not None).items():
            add("sql_filter_project", group, n)
        occupations = count("occupation")
        highest = max((p["monthly_income"] for p in rows if p["monthly_income"] is not None), default=None)
        for occupation, n in occupations.items():
            same = [p for p in rows if p["occupation"] == occupation]
            if n > 5:
                add("sql_aggregate", occupation, len({p["aadhaar_id"] for p in same} - {None}))
            high = sum(p["monthly_income"] is not None and p["monthly_income"] > highest / 2 for p in same)
            if high:
                add("sql_theta_join", occupation, high)
            add("sql_window", occupation, 1 + sum(other > n for other in occupations.values()))
        states = Counter((p["state"], p["gender"]) for p in rows if p["state"] is not None)
        for state in {s for s, _ in states}:
            if states[state, "Female"] and states[state, "Male"]:
                add("sql_equi_join", state, states[state, "Female"] - states[state, "Male"])
        old = {p["category"] for p in rows if p["age"] is not None and p["age"] > 100}
        for category, n in count("category").items():
            if category not in old:
                add("sql_subquery", category, n)
        for city, n in sorted(count("city").items(), key=lambda c: (-c[1], c[0]))[:3]:
            add("sql_top_k", city, n)
        for name in count("first_name").keys() & count("father_name").keys():
            add("sql_set_ops", name, 1)
        for start, n in Counter(p["dob"][:4] for p in rows if p["dob"] is not None).items():
            add("sql_scalar_functions", start, n)
        for word, n in Counter(w for p in rows for w in (p["street"] or "").split(" ") if w).items():
            add("sql_nested_functions", word, n)
    return out


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_answers(spark, data_root, scale):
    want = expected(table_rows(data_root, scale, "person_records"))
    got = [tuple(r) for r in sql.sql_family_outputs(spark, str(Path(data_root) / scale)).collect()]
    assert len(got) == len(set(got)) and {g[0] for g in got} == set(ANSWERS)
    assert set(got) == want


def test_every_question_is_an_acceptable_request():
    assert all(accepts(text) for text in ANSWERS.values())
