"""Plan shape: no Python in the hot path, lookups broadcast, filters pushed down."""

from __future__ import annotations

import os
import re

from people_profiler.jobs import report as report_jobs
from people_profiler.jobs import sql as sql_jobs


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_no_python_udfs_and_geo_broadcast(spark, sf001):
    for name in ["state_counts_map", "age_distribution_histogram", "monthly_income_vs_gender_violin"]:
        plan = _plan(getattr(report_jobs, name)(spark, sf001))
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "BroadcastHashJoin" in _plan(report_jobs.state_counts_map(spark, sf001)) or "BroadcastExchange" in _plan(
        report_jobs.state_counts_map(spark, sf001)
    )


def test_scan_reads_only_needed_columns(spark, sf001):
    plan = report_jobs.gender_within_category(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<dataset:string,gender:string,category:string>" in plan
    assert os.path.isdir(sf001)


def test_no_cross_joins_or_python_in_any_report_compare_or_quality_job(spark, sf001):
    from people_profiler.jobs import compare as compare_jobs
    from people_profiler.jobs import quality as quality_jobs

    banned = ["CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"]
    for module in (report_jobs, compare_jobs, quality_jobs):
        for name, fn in vars(module).items():
            if callable(fn) and getattr(fn, "__module__", "") == module.__name__ and not name.startswith("_"):
                if name in ("people", "geo"):
                    continue
                plan = _plan(fn(spark, sf001))
                assert not [b for b in banned if b in plan], name


def test_exploded_words_are_counted_before_they_are_sorted(spark, sf001):
    plan = _plan(sql_jobs.sql_nested_functions(spark, sf001))
    operators = re.findall(r"(?m)^[\s:+*|-]*(?:\(\d+\) )?(\w+)", plan)
    above = [o for o in operators[: operators.index("Generate")] if o != "Project"]
    assert above[-1] == "HashAggregate"
