"""SQL requests: checks, binding under the name data, errors and exports."""

from __future__ import annotations

import datetime as dt
import json
import pathlib

import pytest

from people_profiler.plans import sql_families, sql_requests

T0 = dt.datetime(2025, 1, 1)


@pytest.fixture()
def setup(spark, scratch):
    stored = spark.createDataFrame(
        [("7_people", '{"age":30,"gender":"F"}'), ("7_people", '{"age":"41","gender":"M"}'), ("7_people", "")],
        "topic string, value string",
    )
    datasets = sql_requests.store_datasets(stored, f"{scratch}/records")
    requests = spark.createDataFrame(
        [
            (1, 7, "People", "SELECT gender, count(*) AS n FROM data GROUP BY gender", True, T0),
            (2, 7, "people", "WITH t AS (SELECT * FROM data) SELECT * FROM t", False, T0),
            (3, 7, "people", "select * from metadata", False, T0),
            (4, 7, "other", "select * from data", False, T0),
            (5, 7, "people", "select * from data.x", True, T0),
            (6, 7, "people", "select * from data where age = 'none'", True, T0),
            (7, 7, "people", "SELECT CAST(gender AS INT) AS g FROM data", True, T0),
            (8, 7, "people", "SELECT gender, count(*) AS n FROM data GROUP BY gender", False, T0),
        ],
        "request_id long, owner_id long, table_name string, sql_text string, download boolean, submitted_at timestamp",
    )
    validated = sql_requests.validate(requests, stored.select("topic"))
    return requests, validated, datasets


def test_outcomes_per_request(spark, setup):
    requests, validated, datasets = setup
    got = {r["request_id"]: r for r in sql_requests.run_requests(spark, requests, validated, datasets).collect()}
    assert got[1]["status"] == "ok" and got[1]["n_rows"] == 2
    assert got[2]["status"] == "rejected" and got[2]["error"] == sql_requests.REJECT_NOT_SELECT
    assert got[3]["status"] == "rejected" and got[3]["error"] == sql_requests.REJECT_NO_DATA
    assert got[4]["status"] == "no_dataset" and got[4]["error"] == sql_requests.NO_DATASET
    assert got[5]["status"] == "error" and got[5]["error"]
    assert got[6]["status"] == "ok" and got[6]["n_rows"] == 0
    # Counting rows alone would not notice that a selected column fails.
    assert got[7]["status"] == "error" and "CAST" in got[7]["error"]
    assert not [t for t in spark.catalog.listTables() if t.name.startswith("data_")]


def test_result_rows_in_full(spark, setup):
    rows = sql_requests.result_rows(spark, *setup).collect()
    shared = [json.loads(r["result_row"]) for r in rows if r["request_id"] == 1]
    assert sorted(shared, key=str) == [{"gender": "F", "n": 1}, {"gender": "M", "n": 1}]
    assert {r["request_id"] for r in rows if r["failed"]} == {5, 7}
    assert {r["request_id"] for r in rows} == {1, 5, 7}


def test_columns_by_case_and_damaged_lines(spark, scratch):
    """Lines made up to be read wrongly by a lenient reader."""
    lines = ['{"age":1}', '{"Age":2}', "{'age':3}", '{"age":4} junk', '{"age":\r5}', "", '[{"age":6},{"age":7}]']
    stored = spark.createDataFrame([("1_d", x) for x in lines], "topic string, value string")
    datasets = sql_requests.store_datasets(stored, f"{scratch}/records")
    found = [tuple(r) for r in datasets.run("1_d", "SELECT age, Age, _corrupt_record FROM data").collect()]
    assert sorted(found, key=str) == sorted(
        [(1, None, None), (None, 2, None), (None, None, lines[2]), (None, None, lines[3]), (5, None, None), (6, None, None), (7, None, None)], key=str
    )


def test_only_faults_of_the_statement_are_results(spark, scratch):
    stored = spark.createDataFrame([("1_d", '{"a":1}')], "topic string, value string")
    datasets = sql_requests.store_datasets(stored, f"{scratch}/records")
    for text, at_fault in [("SELECT b FROM data", True), ("SELECT 1 / (a - 1) FROM data", True), ("SELECT raise_error('x') FROM data", True)]:
        with pytest.raises(Exception) as caught:
            datasets.run("1_d", text).collect()
        assert sql_requests.statement_error(spark, caught.value) is at_fault
    lost = datasets.run("1_d", "SELECT * FROM data")
    for file in (pathlib.Path(scratch) / "records").rglob("*.txt"):
        file.unlink()
    with pytest.raises(Exception) as caught:
        lost.collect()
    assert not sql_requests.statement_error(spark, caught.value)


def test_binding_is_private_to_each_call(spark):
    a = spark.createDataFrame([(1,)], "x int")
    b = spark.createDataFrame([(1,), (2,)], "x int")
    qa = sql_families.sql_query(spark, a, "SELECT count(*) AS n FROM data")
    qb = sql_families.sql_query(spark, b, "SELECT count(*) AS n FROM data")
    assert (qa.first()["n"], qb.first()["n"]) == (1, 2)
    with pytest.raises(sql_families.RejectedQueryError):
        sql_families.sql_query(spark, a, "DROP TABLE data")
