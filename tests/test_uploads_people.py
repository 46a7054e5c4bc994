"""Consolidated people, upload history and releases, against plain Python."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter, defaultdict

import pytest

from people import frame, person
from people_profiler.jobs import datasets, quality
from people_profiler.plans import people as people_plans
from people_profiler.plans import uploads
from people_profiler.schema import PERSON_FIELDS

T0 = dt.datetime(2025, 1, 1)
FOLDERS = ["sf0.001", "odd"]


@pytest.fixture(params=FOLDERS)
def tables(request, data_root):
    path = os.path.join(data_root, request.param)
    if not os.path.isdir(path):
        pytest.skip("no such tables here")
    return path


def _typed(spark, tables):
    """Typed lines in storage order, with the time of their upload."""
    times = {r.upload_id: r.uploaded_at for r in spark.read.parquet(f"{tables}/uploads.parquet").collect()}
    where = {(r.topic, r.position): r.upload_id for r in datasets.replay_topic(spark, tables).collect()}
    found = [(r, where[r.topic, r.position]) for r in datasets.typed_people(spark, tables).collect()]
    return sorted(((times[u], u, r.topic, r.position, r) for r, u in found), key=lambda x: (x[2], x[3]))


def test_people_have_the_latest_value_of_every_field(spark, tables):
    records = [(at, 0, position, topic, r.asDict()) for at, _, topic, position, r in _typed(spark, tables)]
    entries = spark.read.parquet(f"{tables}/form_entries.parquet").collect()
    whole = lambda t: int(t) if t is not None and t.strip().lstrip("+-").isdigit() else None
    number = lambda t: float(t) if t is not None and t.strip().lstrip("+-").replace(".", "", 1).isdigit() else None
    for e in entries:
        topic = f"{e.owner_id}_{e.folder_name.replace(' ', '_').lower()}"
        records.append((e.submitted_at, 1, e.entry_id, topic, e.asDict() | {"age": whole(e.age), "monthly_income": number(e.monthly_income)}))
    expected = defaultdict(lambda: dict.fromkeys(PERSON_FIELDS) | {"n_records": 0})
    for at, _, _, topic, r in sorted(records, key=lambda x: x[:3]):
        if r["aadhaar_id"]:
            person = expected[topic, r["aadhaar_id"]]
            person |= {f: r[f] for f in PERSON_FIELDS if r[f] not in (None, "")}
            person |= {"n_records": person["n_records"] + 1, "updated_at": at}
    found = datasets.consolidate_people(spark, tables).collect()
    assert len(found) == len(expected)
    for r in found:
        assert {k: v for k, v in r.asDict().items() if k != "topic"} == expected[r.topic, r.aadhaar_id]


def test_ties_between_records_of_one_time(spark):
    line = lambda upload, no, **f: ("t", T0, upload, no, *[(f | {"aadhaar_id": "1"}).get(x) for x in PERSON_FIELDS])
    types = ", ".join(f"{f} {'long' if f == 'age' else 'double' if f == 'monthly_income' else 'string'}" for f in PERSON_FIELDS)
    lines = [line(9, 1, city="late"), line(2, 8, city="early", state="kept", age=4), line(9, 0, city="mid", age=5)]
    records = people_plans.upload_records(spark.createDataFrame(lines, f"topic string, uploaded_at timestamp, upload_id long, line_no long, {types}"))
    found = people_plans.consolidate(records).first()
    assert (found.city, found.state, found.age, found.n_records, found.dob) == ("late", "kept", 5, 3, None)
    assert people_plans.consolidate(records.where("false")).count() == 0


def _seen(lines: list[tuple], accepted: dict[int, tuple]) -> set[tuple]:
    """``lines``: (uploaded_at, upload_id, line_no, text) in order."""
    known, here, counts = defaultdict(set), defaultdict(set), {u: [0, 0, 0, 0] for u in accepted}
    for at, upload, _, text in sorted(lines):
        owner = accepted[upload][0]
        if text.strip():
            kind = 1 if known[owner, text] - {upload} else 2 if text in here[upload] else 3
            known[owner, text].add(upload)
            here[upload].add(text)
            counts[upload][0] += 1
            counts[upload][kind] += 1
    return {(u, accepted[u][1], *c) for u, c in counts.items()}


def test_reuploaded_content(spark, tables):
    log = {r.upload_id: r for r in datasets.ingest_dataset(spark, tables).collect() if r.accepted}
    sent = {r.upload_id: r for r in spark.read.parquet(f"{tables}/uploads.parquet").collect()}
    accepted = {u: (sent[u].owner_id, r.topic) for u, r in log.items()}
    lines = [(sent[r.upload_id].uploaded_at, r.upload_id, r.line_no, r.line) for r in datasets.replay_topic(spark, tables).collect()]
    assert {tuple(r) for r in datasets.reuploaded_content(spark, tables).collect()} == _seen(lines, accepted)


def test_a_line_that_every_upload_has(spark):
    accepted = {u: (u % 2, f"{u % 2}_t") for u in range(60)}
    lines = [(T0, u, n, "same" if n % 3 else f"{u % 7}") for u in accepted for n in range(30)]
    decided = spark.createDataFrame([(u, o, t, True) for u, (o, t) in accepted.items()], "upload_id long, owner_id long, topic string, accepted boolean")
    stored = spark.createDataFrame(lines, "uploaded_at timestamp, upload_id long, line_no long, value string")
    assert {tuple(r) for r in uploads.reuploaded_content(decided, stored).collect()} == _seen(lines, accepted)


def test_released_groups_have_enough_people(spark, data_root, scratch):
    """Made-up people: one very large group of one person, small states, nulls."""
    rows = [person(aadhaar_id="1", gender="F", age=30, state="Goa", occupation="x")] * 500
    rows += [person(aadhaar_id=str(i), gender="M", age=30, state=["Goa", "Kerala", None, "Sikkim"][min(i % 8, 3)], monthly_income=float(i)) for i in range(40)]
    rows += [person(aadhaar_id=str(i), gender="M", age=50, state=f"s{i}") for i in range(4)] + [person(gender="M", age=50)] * 9
    rows += [person(dataset=None, aadhaar_id=str(i), gender=None, state=f"s{i}") for i in range(5)]
    band = lambda age: (age - 1) // 20 if age is not None and 0 < age <= 100 else None
    at = {f: i + 1 for i, f in enumerate(PERSON_FIELDS)}

    def expected(rows, k):
        wide = lambda r: (r[0], r[at["gender"]], band(r[at["age"]]))
        people = lambda rows, key: {g: len(ids - {None}) for g, ids in _grouped(rows, key).items()}
        narrow = people(rows, lambda r: (*wide(r), r[at["state"]]))
        small = [r for r in rows if narrow[*wide(r), r[at["state"]]] < k]
        enough = people(small, wide)
        shown = [(*wide(r), r[at["state"]], False, *(r[at[f]] for f in ("occupation", "category", "monthly_income"))) for r in rows if narrow[*wide(r), r[at["state"]]] >= k]
        return Counter(shown + [(*wide(r), None, True, *(r[at[f]] for f in ("occupation", "category", "monthly_income"))) for r in small if enough[wide(r)] >= k])

    def _grouped(rows, key):
        groups = defaultdict(set)
        for r in rows:
            groups[key(r)].add(r[at["aadhaar_id"]])
        return groups

    found = people_plans.release(frame(spark, rows), 5, f"{scratch}/release")
    assert Counter(tuple(r) for r in found.collect()) == expected(rows, 5)
    counts = {r.dataset: (r.n_released, r.n_held_back) for r in spark.read.parquet(f"{scratch}/release/counts").collect()}
    assert sum(map(sum, counts.values())) == len(rows) and counts[None] == (5, 0)
    tables = os.path.join(data_root, "sf0.001")
    people = [tuple(r) for r in spark.read.parquet(f"{tables}/person_records.parquet").select("dataset", *PERSON_FIELDS).collect()]
    assert Counter(tuple(r) for r in quality.anonymised_release(spark, tables).collect()) == expected(people, 5)
