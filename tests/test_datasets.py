"""Ingest, append, parsing and export on small hand-built uploads."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from people_profiler.schema import PERSON_FIELDS
from people_profiler.sources import  topics

T0 = dt.datetime(2025, 1, 1)

UPLOADS = "upload_id bigint, owner_id bigint, table_name string, kind string, file_name string, uploaded_at timestamp"
LINES = "upload_id bigint, line_no bigint, value string, received_at timestamp"


def uploads(spark, rows):
    return spark.createDataFrame(rows, UPLOADS)


def lines(spark, rows):
    return spark.createDataFrame([(u, n, v, T0) for u, n, v in rows], LINES)


def test_create_rejects_a_name_already_created_and_rerun_is_idempotent(spark, scratch):
    up = uploads(
        spark,
        [
            (1, 7, "My Data", "create", "a.json", T0),
            (2, 7, "my_data", "create", "b.json", T0 + dt.timedelta(hours=1)),
            (3, 7, "MY DATA", "append", "c.json", T0 + dt.timedelta(hours=2)),
            (4, 8, "never made", "append", "d.json", T0),
        ],
    )
    ln = lines(spark, [(1, 1, '{"age":1}'), (1, 1, '{"age":1}'), (1, 2, ""), (2, 1, "x"), (3, 5, '{"age":1}')])
    store = f"{scratch}/store"
    first = {r["upload_id"]: r for r in topics.ingest_uploads(spark, up, ln, store).collect()}
    assert first[1]["accepted"] and first[1]["topic"] == "7_my_data" and first[1]["n_lines"] == 2
    assert not first[2]["accepted"] and first[2]["reason"] == "duplicate_name"
    assert first[3]["accepted"] and first[4]["accepted"] and first[4]["n_lines"] == 0
    stored = topics.read_lines(spark, store)
    assert stored.where("upload_id = 2").count() == 0
    assert stored.count() == 3
    again = {r["upload_id"]: r for r in topics.ingest_uploads(spark, up, ln, store).collect()}
    assert again == first
    assert topics.read_lines(spark, store).count() == 3
    sizes = {r["topic"]: r["n_lines"] for r in topics.dataset_sizes(topics.upload_log(spark, store)).collect()}
    assert sizes == {"7_my_data": 3, "8_never_made": 0}
    catalog = topics.catalog(topics.upload_log(spark, store)).collect()
    assert [(r["topic"], r["display_name"]) for r in catalog] == [("7_my_data", "MY DATA")]


def test_an_interrupted_ingest_stores_no_line_twice(spark, scratch, monkeypatch):
    up = uploads(spark, [(1, 7, "People", "create", "f", T0)])
    ln = spark.createDataFrame([(1, 0, "{}", T0), (1, 1, "{}", T0), (1, 1, "{}", T0)], LINES)
    write = topics.write_lines

    def write_and_stop(lines, store):
        write(lines, store)
        raise KeyboardInterrupt

    monkeypatch.setattr(topics, "write_lines", write_and_stop)
    with pytest.raises(KeyboardInterrupt):
        topics.ingest_uploads(spark, up, ln, f"{scratch}/store")
    monkeypatch.undo()
    assert topics.ingest_uploads(spark, up, ln, f"{scratch}/store").first()["accepted"]
    assert sorted(r["line_no"] for r in topics.read_lines(spark, f"{scratch}/store").collect()) == [0, 1]


def test_positions_follow_upload_order(spark):
    stored = spark.createDataFrame(
        [("t", 2, None, T0 + dt.timedelta(days=1), 1, "c"), ("t", 1, None, T0, 9, "b"), ("t", 1, None, T0, 3, "a")],
        "topic string, upload_id long, entry_id long, uploaded_at timestamp, line_no long, value string",
    )
    got = [(r["position"], r["line"]) for r in topics.replay(stored).orderBy("position").collect()]
    assert got == [(0, "a"), (1, "b"), (2, "c")]


def test_keys_inventory_types(spark):
    df = spark.createDataFrame(
        [("t", '{"age":1,"x":{"a":1},"y":[1],"z":null,"s":"v","b":true}'), ("t", "[1]"), ("t", '{"age":"2"}')],
        "topic string, line string",
    )
    from people_profiler.plans.lines import extra_keys_inventory

    got = {(r["key_name"], r["value_type"]): (r["n_lines"], r["is_person_field"]) for r in extra_keys_inventory(df).collect()}
    assert got[("age", "number")] == (1, True) and got[("age", "string")] == (1, True)
    assert got[("x", "object")] == (1, False) and got[("y", "array")] == (1, False)
    assert got[("z", "null")] == (1, False) and got[("b", "boolean")] == (1, False)


def test_form_entries_parse_back_to_the_form_values(spark, sf001):
    import re

    import pandas as pd

    from people_profiler.jobs.datasets import append_form_entries

    got = append_form_entries(spark, sf001).toPandas().set_index("entry_id")
    src = pd.read_parquet(f"{sf001}/form_entries.parquet").set_index("entry_id")
    assert len(got) == len(src)

    def number(text, pattern, kind):
        if text is None:
            return 0
        t = text.strip()
        return kind(t) if re.fullmatch(pattern, t) else None

    for entry_id, row in src.iterrows():
        line = json.loads(got.loc[entry_id, "line"])
        assert list(line) == PERSON_FIELDS
        for f in PERSON_FIELDS:
            if f == "age":
                want = number(row[f], r"[+-]?[0-9]+", int)
                if want is not None and abs(want) >= 2**63:
                    want = None
            elif f == "monthly_income":
                want = number(row[f], r"[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?", float)
            else:
                want = "" if row[f] is None else row[f]
            assert line[f] == want, (entry_id, f, row[f], line[f])
        assert got.loc[entry_id, "topic"] == f"{row['owner_id']}_" + row["folder_name"].replace(" ", "_").lower()
