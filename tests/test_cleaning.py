"""Clean copies and column dependencies against plain Python."""

from __future__ import annotations

import itertools
import re
import unicodedata
from collections import Counter, defaultdict
from pathlib import Path

import pytest

from people import  table_rows
from people_profiler.jobs import quality as jobs
from people_profiler.plans import cleaning
from people_profiler.schema import PERSON_FIELDS, TEXT_FIELDS

COLUMNS = ["dataset", *PERSON_FIELDS]
# Unicode's white space: tab to carriage return, the space and its relatives.
SPACES = [*range(9, 14), 32, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]
WHITE = "[" + "".join(map(chr, SPACES)) + "]+"
WIDE, ACUTE = chr(0x3000), chr(0x301)


def cleaned(people, states):
    """The clean rows with their counts, and the changed values per field."""
    rows = []
    for p in people:
        tidy = {f: re.sub(WHITE, " ", unicodedata.normalize("NFC", p[f])).strip(" ") or None for f in TEXT_FIELDS if p[f] is not None}
        rows.append({**p, **tidy})
    entries = defaultdict(list)
    for state in states:
        entries[state.lower()].append(state)
    votes = defaultdict(Counter)
    for p, f in itertools.product(rows, cleaning.SPELLED_FIELDS):
        if p[f] is not None:
            votes[p["dataset"], f, p[f].lower()][p[f]] += 1
    for p, f in itertools.product(rows, cleaning.SPELLED_FIELDS):
        if p[f] is not None:
            known = entries[p[f].lower()] if f == "state" else []
            vote = votes[p["dataset"], f, p[f].lower()]
            p[f] = known[0] if len(known) == 1 else min(vote, key=lambda v: (-vote[v], v))
    changed = Counter((p["dataset"], f) for p, q in zip(people, rows, strict=True) for f in TEXT_FIELDS if p[f] != q[f])
    return Counter(tuple(p[c] for c in COLUMNS) for p in rows), changed


def dependencies(people):
    out = {}
    for dataset in {p["dataset"] for p in people}:
        rows = [p for p in people if p["dataset"] == dataset]
        for a, b in itertools.permutations(PERSON_FIELDS, 2):
            partners = defaultdict(Counter)
            for p in rows:
                if p[a] not in (None, "") and p[b] not in (None, ""):
                    partners[p[a]][p[b]] += 1
            n = sum(c.total() for c in partners.values())
            out[dataset, a, b] = (n, len(partners), n - sum(max(c.values()) for c in partners.values()))
    return out


def _check_clean(spark, found, out, people, states):
    rows, changed = cleaned(people, states)
    assert Counter({tuple(r)[:-1]: r.n for r in found.collect()}) == rows and found.count() == len(rows)
    stored = spark.read.parquet(f"{out}/changes").collect()
    assert Counter({(r.dataset, r.field): r.n_changed for r in stored}) == changed
    assert len(stored) == len({p["dataset"] for p in people}) * len(TEXT_FIELDS)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_given_tables(spark, data_root, scratch, scale):
    people = table_rows(data_root, scale, "person_records")
    states = [r["state"] for r in table_rows(data_root, scale, "state_geo")]
    tables = str(Path(data_root) / scale)
    given, geo = (spark.read.parquet(f"{tables}/{name}.parquet") for name in ("person_records", "state_geo"))
    found = cleaning.store_clean(given, geo, f"{scratch}/clean")
    _check_clean(spark, found, f"{scratch}/clean", people, states)
    again = cleaning.store_clean(found.drop("n"), geo, f"{scratch}/again")
    assert again.count() == found.count()
    assert spark.read.parquet(f"{scratch}/again/changes").where("n_changed > 0").isEmpty()
    got = {tuple(r)[:3]: tuple(r)[3:] for r in jobs.column_dependencies(spark, tables).collect()}
    assert got == dependencies(people)
