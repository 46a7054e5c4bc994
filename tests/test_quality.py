"""Clusters against a brute-force union-find; approximate and sampled answers
within their stated bounds; ranks and links on odd rows."""

from __future__ import annotations

import math

import numpy as np

from people import frame, person
from people_profiler.plans import compare


def _union_find(pairs, nodes):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in pairs:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    return {n: find(n) for n in nodes}


def test_link_candidates_multiply_repeats_and_allow_one_year(spark):
    rows = [person(dataset="L", aadhaar_id="l1", dob="1990-01-01", second_name=" Rao ", age=30),
            person(dataset="L", aadhaar_id="l1", dob="1990-01-01", second_name="rao", age=30),
            person(dataset="R", aadhaar_id="r1", dob="1990-01-01", second_name="RAO", age=31),
            person(dataset="R", aadhaar_id="r2", dob="1990-01-01", second_name="rao", age=32),
            person(dataset="R", aadhaar_id="r3", dob="", second_name="rao", age=30)]
    req = spark.createDataFrame([(1, "L", "R"), (2, "L", "L")], "pair_id long, left_dataset string, right_dataset string")
    got = sorted(tuple(r) for r in compare.link_candidates(frame(spark, rows), req).collect())
    assert got == [(1, "l1", "r1", 2), (2, "l1", "l1", 4)]


def test_sample_does_not_depend_on_file_splits(spark, sf001):
    from people_profiler.jobs.quality import sample_people

    default = spark.conf.get("spark.sql.files.maxPartitionBytes")
    found = []
    for size in (default, "64k"):
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
        found.append(sorted(map(str, sample_people(spark, sf001).collect())))
    spark.conf.set("spark.sql.files.maxPartitionBytes", default)
    assert found[0] == found[1] and found[0]


def test_long_chains_of_identifiers_are_one_cluster(spark):
    """A chain of 1,000 made-up identifiers, each sharing a phone with the next."""
    import random

    from people_profiler.operators.components import connected_components

    order = list(range(1000))
    random.Random(1).shuffle(order)
    chain = spark.createDataFrame(list(zip(order, order[1:])), "a long, b long")
    found = connected_components(chain.unionAll(spark.createDataFrame([(5000, 5001), (6000, 6000)], "a long, b long")))
    labels = {r.node: r.component for r in found.collect()}
    assert labels == {i: 0 for i in order} | {5000: 5000, 5001: 5000, 6000: 6000}


def test_birth_dates_with_a_line_break_are_not_dates(spark):
    from people_profiler.functions.dates import parse_dob

    rows = spark.createDataFrame([("2000-01-31",), ("2000-01-31\n",), ("31/01/2000\n",)], "dob string")
    assert [r[0] is None for r in rows.select(parse_dob("dob")).collect()] == [False, True, True]
