"""Clean copies of datasets: tidy text, one spelling per value, no repeats."""

from __future__ import annotations

import unicodedata

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from people_profiler.runtime import freeze, maybe_broadcast, null_safe_join
from people_profiler.schema import PERSON_FIELDS, TEXT_FIELDS

# Columns that reports group by or place on maps.
SPELLED_FIELDS = ["gender", "occupation", "category", "city", "state"]


@F.arrow_udf(T.StringType())
def _composed(text: pa.Array) -> pa.Array:
    # Arrow's own utf8_normalize leaves accents apart, whatever form it is given.
    return pa.array([t and unicodedata.normalize("NFC", t) for t in text.to_pylist()], pa.string())


def tidy(name: str) -> Column:
    """Text in Unicode form NFC without white space at its ends, each inner run
    of it one space; NULL if nothing is left."""
    # ASCII text is composed already and stays out of Python.
    composed = F.coalesce(_composed(F.when(F.col(name).rlike(r"[^\x00-\x7F]"), F.col(name))), F.col(name))
    return F.nullif(F.trim(F.regexp_replace(composed, r"\p{IsWhite_Space}+", " ")), F.lit(""))


def spellings(people: DataFrame, geo: DataFrame) -> DataFrame:
    """``dataset, field, value, spelling`` of each value to be written otherwise.

    Values of a dataset and field that differ only in case take the spelling
    that most rows have, the least one on a tie, and states that of the only
    entry of the state table that they match."""
    cells = F.array(*[F.struct(F.lit(f).alias("field"), F.col(f).alias("value")) for f in SPELLED_FIELDS])
    counts = freeze(
        people.select("dataset", F.inline(cells))
        .where("value IS NOT NULL")
        .groupBy("dataset", "field", "value", F.lower("value").alias("folded"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    commonest = F.min(F.struct((-F.col("n")).alias("rank"), "value"))["value"]
    chosen = counts.groupBy("dataset", "field", "folded").agg(commonest.alias("commonest"))
    entries = geo.groupBy(F.lower("state").alias("folded")).agg(F.count(F.lit(1)).alias("n"), F.min("state").alias("entry"))
    entries = maybe_broadcast(entries.where("n = 1").select("folded", "entry", F.lit("state").alias("field")))
    chosen = chosen.join(entries, ["field", "folded"], "left").withColumn("spelling", F.coalesce("entry", "commonest"))
    return (
        counts.join(chosen, ["dataset", "field", "folded"])
        .where("value != spelling")
        .select("dataset", "field", "value", "spelling")
    )


def clean(people: DataFrame, geo: DataFrame) -> DataFrame:
    """The clean rows with ``n``, the source rows in each, and ``changed``, per
    text field how many values of these rows were changed."""
    given = [F.col(f).alias(f"given_{f}") for f in TEXT_FIELDS]
    tidied = freeze(people.select("dataset", *[tidy(f).alias(f) if f in TEXT_FIELDS else f for f in PERSON_FIELDS], *given))
    respelled = freeze(spellings(tidied, geo))
    rows = tidied
    for field in SPELLED_FIELDS:
        found = respelled.where(F.col("field") == field).select("dataset", F.col("value").alias(field), "spelling")
        rows = null_safe_join(rows, maybe_broadcast(found), ["dataset", field], "left")
        rows = rows.withColumn(field, F.coalesce("spelling", field)).drop("spelling")
    changed = [F.count_if(~F.col(f).eqNullSafe(F.col(f"given_{f}"))).alias(f"changed_{f}") for f in TEXT_FIELDS]
    return (
        rows.groupBy("dataset", *PERSON_FIELDS)
        .agg(F.count(F.lit(1)).alias("n"), *changed)
        .select("dataset", *PERSON_FIELDS, "n", F.struct(*[F.col(f"changed_{f}").alias(f) for f in TEXT_FIELDS]).alias("changed"))
    )


def store_clean(people: DataFrame, geo: DataFrame, out: str) -> DataFrame:
    """Write the clean rows below ``out/records`` and how many values of each
    dataset and text field were changed below ``out/changes`` (``dataset, field,
    n_changed``); return the rows as written."""
    cleaned = freeze(clean(people, geo))
    cleaned.drop("changed").write.mode("errorifexists").parquet(f"{out}/records")
    fields = [F.struct(F.lit(f).alias("field"), F.sum(f"changed.{f}").alias("n_changed")) for f in TEXT_FIELDS]
    cleaned.groupBy("dataset").agg(F.array(*fields).alias("fields")).select("dataset", F.inline("fields")).write.mode(
        "errorifexists"
    ).parquet(f"{out}/changes")
    return people.sparkSession.read.parquet(f"{out}/records")
