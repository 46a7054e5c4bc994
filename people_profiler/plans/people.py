"""One current record per person, and releases that hide who they are."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from people_profiler.functions.bands import band_index
from people_profiler.functions.lines import typed_fields
from people_profiler.functions.names import topic_name
from people_profiler.runtime import freeze, maybe_broadcast, null_safe_join
from people_profiler.schema import PERSON_FIELDS

FIELDS = [f for f in PERSON_FIELDS if f != "aadhaar_id"]


def _order(at: str, form: int, source: str, line: Column) -> Column:
    """What makes a record later than another one: its time, then being a form
    entry, then its place in storage order."""
    return F.struct(
        F.col(at).alias("at"), F.lit(form).alias("form"), F.col(source).cast("long").alias("source"), line.alias("line")
    ).alias("order")


def upload_records(typed_lines: DataFrame) -> DataFrame:
    """Typed lines (``topic, uploaded_at, upload_id, line_no`` and the person
    fields) as records to consolidate."""
    return typed_lines.select("topic", _order("uploaded_at", 0, "upload_id", F.col("line_no")), *PERSON_FIELDS)


def form_records(entries: DataFrame) -> DataFrame:
    """Form entries as records to consolidate, without the form's defaults."""
    return entries.select(
        topic_name("owner_id", "folder_name").alias("topic"),
        _order("submitted_at", 1, "entry_id", F.lit(0).cast("long")),
        *typed_fields(),
    )


def consolidate(records: DataFrame) -> DataFrame:
    """One row per dataset and identifier with the latest value of every field:
    ``topic, aadhaar_id``, the other person fields, ``n_records, updated_at``.

    Null and empty values never replace others, so the fields of a person may
    come from different records. Records without an identifier are left out.
    All fields are found in one aggregation that tasks begin on their own rows,
    so a person with very many records is no burden.
    """

    def latest(field: str) -> Column:
        given = F.col(field).isNotNull() & (F.col(field).cast("string") != "")
        return F.max(F.when(given, F.struct("order", F.col(field).alias("value"))))["value"].alias(field)

    return (
        records.where("aadhaar_id IS NOT NULL AND aadhaar_id != ''")
        .groupBy("topic", "aadhaar_id")
        .agg(*map(latest, FIELDS), F.count(F.lit(1)).alias("n_records"), F.max("order.at").alias("updated_at"))
    )


def anonymise(people: DataFrame, k: int) -> DataFrame:
    """Every person record with what may be told about it: ``dataset, gender,
    band_index, state, state_hidden, occupation, category, monthly_income`` and
    ``released``.

    A record is released with its state if at least ``k`` different people
    share its dataset, gender, age band and state. The rest lose their state
    and are released if at least ``k`` different people among them share the
    dataset, gender and age band. Records without an identifier are released
    like others but don't make a group larger.
    """
    wide = ["dataset", "gender", "band_index"]
    rows = people.withColumn("band_index", band_index("age"))
    # A few values per person: from here on, groups count people, not rows.
    persons = freeze(rows.select(*wide, "state", "aadhaar_id").distinct())
    count = F.count("aadhaar_id") >= k
    narrow = freeze(persons.groupBy(*wide, "state").agg(count.alias("keeps_state")))
    hidden = null_safe_join(persons, maybe_broadcast(narrow.where("NOT keeps_state")), [*wide, "state"])
    enough = hidden.select(*wide, "aadhaar_id").distinct().groupBy(*wide).agg(count.alias("enough"))
    groups = null_safe_join(narrow, enough, wide, "left").select(
        *wide, "state", "keeps_state", (F.col("keeps_state") | F.col("enough")).alias("released")
    )
    return null_safe_join(rows, maybe_broadcast(freeze(groups)), [*wide, "state"]).select(
        *wide,
        F.when(F.col("keeps_state"), F.col("state")).alias("state"),
        (~F.col("keeps_state")).alias("state_hidden"),
        "occupation",
        "category",
        "monthly_income",
        "released",
    )


def release(people: DataFrame, k: int, out: str) -> DataFrame:
    """Write the released records below ``out/records`` and how many rows of
    each dataset were released and held back below ``out/counts``; return the
    records as written."""
    told = freeze(anonymise(people, k))
    told.where("released").drop("released").write.mode("errorifexists").parquet(f"{out}/records")
    told.groupBy("dataset").agg(
        F.count_if(F.coalesce("released", F.lit(False))).alias("n_released"),
        F.count_if(~F.coalesce("released", F.lit(False))).alias("n_held_back"),
    ).write.mode("errorifexists").parquet(f"{out}/counts")
    return people.sparkSession.read.parquet(f"{out}/records")
