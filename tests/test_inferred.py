"""Datasets under their own schemas, against a plain Python reading."""

from __future__ import annotations

import json
import os
from collections import Counter, defaultdict

import pytest

from people_profiler.jobs import datasets

# Made-up lines: every kind of value, and lines that are not records.
LINES = [
    ("a", '{"age":30,"x":{"k":1,"j":null},"big":1,"Age":true,"list":[1,2.0],"f":1}'),
    ("a", '{"age":"31","x":{"z":"é","k":2.5},"big":12345678901234567890,"f":30000,"age":31.50}'),
    ("a", ' [{"f":1e2,"none":null},{"none":null,"a,b":"say \\"hi\\",\\nthere"}] '),
    ("a", "{bad"),
    ("a", " \t"),
    ("a", "[]"),
    ("a", '{"f":NaN}'),
    ("a", '{"half":"\\ud800","e":{}}'),
    ("b", '{"age":5}'),
    ("b", '{"age":5}'),
    ("c", ""),
]


def _plain_type(values: list) -> str:
    kinds = {type(v) for v in values if v is not None}
    if kinds == {dict}:
        keys = sorted({k for v in values if v for k in v})
        return f"struct<{','.join(f'{k}:{_plain_type([v.get(k) for v in values if v])}' for k in keys)}>"
    if kinds == {list}:
        return f"array<{_plain_type([x for v in values if v for x in v])}>"
    return {(int,): "bigint", (float,): "double", (bool,): "boolean", (float, int): "double"}.get(tuple(sorted(kinds, key=str)), "string")


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_stored_datasets_read_alike_in_plain_python(spark, data_root, folder):
    tables = os.path.join(data_root, folder)
    if not os.path.isdir(tables):
        pytest.skip("no such tables here")
    records = defaultdict(list)
    for r in datasets.stored_lines(spark, tables).select("topic", "value").collect():
        try:
            value = json.loads(r.value)
        except ValueError:
            value = None if r.value.strip() else []
        found = value if isinstance(value, list) else [value]
        records[r.topic] += found if all(isinstance(x, dict) for x in found) else [{"_corrupt_record": r.value}]
    expected = {
        (topic, i, name, _plain_type([r.get(name) for r in rows]))
        for topic, rows in records.items()
        for i, name in enumerate(sorted({k for r in rows for k in r}))
    }
    assert {tuple(r) for r in datasets.inferred_schemas(spark, tables).collect()} == expected
    written = datasets.export_inferred_csv(spark, tables).collect()
    assert Counter(r.topic for r in written) == Counter({t: len(rows) for t, rows in records.items() if rows})
    texts = Counter((r.topic, dict(zip(r.header.split("\x1f"), r.record.split("\x1f"), strict=True)).get("street")) for r in written)
    shown = lambda v: "null" if v is None else v
    assert all(texts[t, shown(r.get("street"))] for t, rows in records.items() for r in rows if "street" in r)
