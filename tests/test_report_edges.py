"""Report tables on small hand-built inputs with odd rows."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from people import frame, person
from people_profiler.plans import report


def test_age_bar_counts_bands_and_keeps_empty_ones(spark):
    ages = [0, 1, 20, 21, 100, 101, None, -3]
    df = frame(spark, [person(age=a) for a in ages])
    got = {r["band_index"]: r["n"] for r in report.age_distribution_bar(df).collect()}
    assert got == {0: 2, 1: 1, 2: 0, 3: 0, 4: 1}


def test_band_edges_match_pandas_cut(spark):
    ages = list(range(-2, 105)) + [None]
    df = frame(spark, [person(age=a) for a in ages])
    got = {(r["age"], r["band_index"]) for r in report.with_age_band(df).select("age", "band_index").collect()}
    cut = pd.cut(pd.Series([a for a in ages if a is not None]), bins=[0, 20, 40, 60, 80, 100], labels=False)
    want = {(a, None if pd.isna(c) else int(c)) for a, c in zip([a for a in ages if a is not None], cut)}
    want.add((None, None))
    assert got == want


def test_crosstab_fill_rules(spark):
    rows = [
        person(gender="F", category="A", occupation="Teacher"),
        person(gender="M", category="B", occupation="Farmer"),
        person(gender=None, category="A", occupation="Farmer"),
        person(gender="", category="A", occupation=None),
    ]
    df = frame(spark, rows)
    a1 = {(r["gender"], r["category"]): r["n"] for r in report.gender_vs_category_stacked(df).collect()}
    assert a1[("F", "B")] is None and a1[("F", "A")] == 1 and a1[("", "A")] == 1
    a8 = {(r["occupation"], r["gender"]): r["n"] for r in report.gender_by_occupation_stacked(df).collect()}
    assert a8[("Teacher", "M")] == 0 and a8[("Farmer", "M")] == 1
    a15 = {(r["category"], r["gender"]) for r in report.gender_within_category(df).collect()}
    assert ("B", "F") not in a15


def test_many_groups_are_all_kept(spark):
    rows = [person(gender=g, category=c) for g in ["F", "M", "O", "X"] for c in "ABCDEF"]
    out = report.gender_within_category(frame(spark, rows))
    assert out.count() == 24


def test_state_map_matches_exact_names_only(spark):
    rows = [person(state=s) for s in ["Goa", "goa", "Delhi", None, "Goa "]]
    geo = spark.createDataFrame([("Goa", 15.3, 74.1)], "state string, lat double, lon double")
    got = {r["state"]: r for r in report.state_counts_map(frame(spark, rows), geo).collect()}
    assert len(got) == 5
    assert got["Goa"]["matched"] and not got["goa"]["matched"] and not got["Goa "]["matched"]
    assert (got["Delhi"]["lat"], got["Delhi"]["lon"]) == (0.0, 0.0)
    assert got[None]["label"] == "None: 1 persons"


def test_constant_column_gives_one_bin_and_no_curve(spark):
    rows = [person(gender="F", age=30, monthly_income=5000.0) for _ in range(3)]
    df = frame(spark, rows)
    hist = report.age_distribution_histogram(df).collect()
    assert [(r["bin_lo"], r["bin_hi"], r["n"]) for r in hist] == [(30.0, 31.0, 3)]
    assert report.monthly_income_vs_gender_violin(df).count() == 0


def test_income_density_integrates_to_one(spark):
    rng = np.random.default_rng(3)
    rows = [person(monthly_income=float(v)) for v in rng.normal(30000, 8000, size=300).round(2)]
    out = report.monthly_income_distribution_probability(frame(spark, rows)).collect()
    assert sum(r["density"] * (r["bin_hi"] - r["bin_lo"]) for r in out) == pytest.approx(1.0)
    assert sum(r["n"] for r in out) == 300


def test_results_do_not_depend_on_partitioning(spark):
    rng = np.random.default_rng(7)
    rows = [
        person(dataset=f"d{i % 3}", occupation=f"o{i % 5}", age=int(a), monthly_income=float(m))
        for i, (a, m) in enumerate(zip(rng.integers(0, 110, 400), rng.integers(1000, 90000, 400)))
    ]
    df = frame(spark, rows)
    one = sorted(map(tuple, report.age_distribution_vs_occupation_boxplot(df.coalesce(1)).collect()))
    many = sorted(map(tuple, report.age_distribution_vs_occupation_boxplot(df.repartition(13)).collect()))
    assert one == many
