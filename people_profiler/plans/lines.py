"""Questions about the raw lines of datasets: schema drift."""

from __future__ import annotations

import json
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from people_profiler.functions.lines import OBJECT, line_kind
from people_profiler.schema import PERSON_FIELDS


def json_value_type(shape: F.Column) -> F.Column:
    """JSON type name from a variant schema string."""
    return (
        F.when(shape == "STRING", F.lit("string"))
        .when(shape == "BOOLEAN", F.lit("boolean"))
        .when(shape == "VOID", F.lit("null"))
        .when(shape.startswith("OBJECT"), F.lit("object"))
        .when(shape.startswith("ARRAY"), F.lit("array"))
        .otherwise(F.lit("number"))
    )


def _top_level_types(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = {str: "string", int: "number", float: "number", bool: "boolean", type(None): "null", dict: "object", list: "array"}

    class Pairs(list):
        """An object with repeated keys kept."""

    for batch in batches:
        rows = []
        for topic, line in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
            pairs = json.loads(line, object_pairs_hook=Pairs, parse_int=float)
            rows += {(topic, key, "object" if isinstance(value, Pairs) else names[type(value)]) for key, value in pairs}
        columns = zip(*rows, strict=True) if rows else [[]] * 3
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.string()) for c in columns], ["topic", "key_name", "value_type"])


def extra_keys_inventory(replayed: DataFrame) -> DataFrame:
    """Per dataset, top-level key and JSON value type: the number of lines
    (one JSON object each) having that key with a value of that type, and
    whether the key is one of the sixteen person fields. A line that repeats a
    key counts once for each type its values have."""
    objects = replayed.where(line_kind("line") == OBJECT).select("topic", "line", F.from_json("line", "map<string,variant>").alias("values"))
    shapes = F.transform(
        F.map_entries("values"),
        lambda e: F.struct(
            e["key"].alias("key_name"),
            json_value_type(F.coalesce(F.schema_of_variant(e["value"]), F.lit("VOID"))).alias("value_type"),
        ),
    )
    typed = objects.select("topic", F.inline(F.array_distinct(shapes)))
    # Spark's variants can't hold an object that repeats a key further inside.
    rest = objects.where("values IS NULL").select("topic", "line")
    typed = typed.unionAll(rest.mapInArrow(_top_level_types, "topic string, key_name string, value_type string"))
    return (
        typed.groupBy("topic", "key_name", "value_type")
        .agg(F.count(F.lit(1)).alias("n_lines"))
        .withColumn("is_person_field", F.col("key_name").isin(PERSON_FIELDS))
    )
