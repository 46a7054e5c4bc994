"""Hand-built person rows for edge-case tests (all values made up)."""

from __future__ import annotations

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from people_profiler.schema import PERSON_FIELDS, TYPED_SCHEMA
from pyspark.sql import types as T

SCHEMA = T.StructType([T.StructField("dataset", T.StringType())] + TYPED_SCHEMA.fields)


def person(dataset="d1", **fields):
    row = {f: None for f in PERSON_FIELDS}
    row.update(fields)
    return (dataset, *[row[f] for f in PERSON_FIELDS])


def frame(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def table_rows(root, scale, name):
    """A test table's rows as dicts; skips the test if the folder is missing."""
    folder = Path(root) / scale
    if not folder.exists():
        pytest.skip(f"no {scale} tables")
    return pq.read_table(folder / f"{name}.parquet").to_pylist()
