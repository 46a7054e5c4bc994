"""Dataset jobs over the ``uploads``, ``upload_lines`` and ``form_entries``
tables of a tables folder.

Jobs that store data write into a fresh folder below the session's
checkpoint directory and return what they read back. Jobs that only read a
dataset derive the stored lines straight from the upload tables, which is
the same set of rows an ingest would store.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from people_profiler.plans import lines as line_plans
from people_profiler.plans import people as people_plans
from people_profiler.plans import uploads as upload_plans
from people_profiler.runtime import freeze, fresh_dir
from people_profiler.schema import PERSON_FIELDS
from people_profiler.sources import csv_export, forms, inferred, scans, topics
from people_profiler.sources.tables import read_table


def _uploads(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, tables_dir, "uploads"), read_table(spark, tables_dir, "upload_lines")


def stored_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    uploads, lines = _uploads(spark, tables_dir)
    return topics.accepted_lines(uploads, lines)


def replayed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return topics.replay(stored_lines(spark, tables_dir))


def fixed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scans.scan_fixed(replayed(spark, tables_dir))


def ingest_dataset(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingest every upload into a new store; one decision row per upload."""
    uploads, lines = _uploads(spark, tables_dir)
    return topics.ingest_uploads(spark, uploads, lines, fresh_dir(spark, "store"))


def append_dataset(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Create the datasets, then append the append uploads to them in a
    second run; report each dataset's size after all appends."""
    uploads, lines = _uploads(spark, tables_dir)
    store = fresh_dir(spark, "store")
    topics.ingest_uploads(spark, uploads.where(F.col("kind") == "create"), lines, store)
    topics.ingest_uploads(spark, uploads, lines, store)
    return topics.dataset_sizes(topics.upload_log(spark, store))


def append_form_entries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode every form entry and append it to its dataset's folder."""
    encoded = forms.encode_entries(read_table(spark, tables_dir, "form_entries"))
    store = fresh_dir(spark, "store")
    forms.append_entries(encoded, store)
    return encoded.drop("submitted_at")


def dataset_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    uploads, lines = _uploads(spark, tables_dir)
    store = fresh_dir(spark, "store")
    topics.ingest_uploads(spark, uploads, lines, store)
    return topics.catalog(topics.upload_log(spark, store))


def replay_topic(spark: SparkSession, tables_dir: str) -> DataFrame:
    return replayed(spark, tables_dir)


def scan_fixed_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fixed(spark, tables_dir)


def typed_people(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scans.typed(fixed(spark, tables_dir))


def inferred_schemas(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The columns and types that each dataset's own lines have."""
    return inferred.infer_schemas(stored_lines(spark, tables_dir)).drop("shape")


def _shaped_lines(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    """The stored lines, and the shape of each dataset. Both are kept, as the
    shapes take a pass over all lines and are read more than once."""
    stored = freeze(stored_lines(spark, tables_dir).select("topic", "value"))
    return stored, freeze(inferred.dataset_shapes(inferred.infer_schemas(stored)))


def scan_inferred_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every record of every dataset as JSON under the dataset's own schema."""
    stored, shapes = _shaped_lines(spark, tables_dir)
    out = fresh_dir(spark, "records")
    inferred.write_records(stored, shapes, out)
    return spark.read.text(out).select("topic", F.col("value").alias("record"))


def export_inferred_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write each dataset as gzip CSV under its own schema and read the files back."""
    stored, shapes = _shaped_lines(spark, tables_dir)
    out = fresh_dir(spark, "inferred-export")
    inferred.write_csv(stored, shapes, out)
    return inferred.read_csv(spark, out)


def quarantine_bad_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Split stored lines into good and quarantined outputs; return the quarantine."""
    out = fresh_dir(spark, "quarantine")
    scans.split_good_and_bad(replayed(spark, tables_dir), f"{out}/good", f"{out}/bad")
    return spark.read.parquet(f"{out}/bad").select(
        "topic", "position", "upload_id", "line_no", "reason", "line"
    )


def preview_dataset(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first 200 stored rows of every dataset, ranking only the lines of
    uploads that can reach the first 200 positions."""
    return scans.preview_from_stored(stored_lines(spark, tables_dir))


def export_dataset_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write one gzip CSV folder per dataset and read the files back."""
    out = fresh_dir(spark, "export")
    rows = scans.scan_fixed(stored_lines(spark, tables_dir).withColumnRenamed("value", "line"), keep=["topic"])
    csv_export.write_csv(rows.hint("rebalance", "topic"), out, partition_by=["topic"])
    schema = T.StructType(
        [T.StructField(f, T.StringType()) for f in PERSON_FIELDS] + [T.StructField("topic", T.StringType())]
    )
    back = csv_export.read_csv(spark, out, schema)
    return back.select("topic", *PERSON_FIELDS)


def extra_keys_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    return line_plans.extra_keys_inventory(stored_lines(spark, tables_dir).withColumnRenamed("value", "line"))


def _typed_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored lines as typed person rows, with the upload they came from."""
    keep = ["topic", "uploaded_at", "upload_id", "line_no"]
    lines = stored_lines(spark, tables_dir).select(*keep, F.col("value").alias("line"))
    return scans.typed(scans.scan_fixed(lines, keep), keep)


def consolidate_people(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One current record per person, from uploads and form entries."""
    uploaded = people_plans.upload_records(_typed_lines(spark, tables_dir))
    entered = people_plans.form_records(read_table(spark, tables_dir, "form_entries"))
    return people_plans.consolidate(uploaded.unionByName(entered))


def upload_shift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How each upload shifts the make-up of its dataset."""
    return upload_plans.upload_shift(_typed_lines(spark, tables_dir))


def reuploaded_content(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each upload its owner had uploaded before."""
    decided = topics.decide_uploads(read_table(spark, tables_dir, "uploads"))
    return upload_plans.reuploaded_content(decided, stored_lines(spark, tables_dir))
