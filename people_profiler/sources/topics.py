"""Named, append-only datasets ("topics") of raw JSON lines.

A store folder holds two tables:

* ``lines/`` - every stored line, partitioned by ``topic`` (one folder per
  dataset), with the upload (or form entry) it came from, its arrival time
  and line number. Lines are only ever appended.
* ``uploads/`` - the log of processed uploads with the decision taken,
  written last. A create whose name an accepted create in the log has is
  rejected. An upload already in the log is not stored again, and neither are
  lines that an interrupted ingest stored before it reached the log, so
  re-running an ingest over the same input changes nothing.

Dataset names follow :func:`people_profiler.functions.names.topic_name`.
Uploads are processed in order of ``uploaded_at`` then ``upload_id``: the
first create of a name wins, later creates of it are rejected, and appends
are always accepted, even to a name never created.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from people_profiler.functions.names import display_name, topic_name
from people_profiler.operators.ranking import running_total
from people_profiler.runtime import freeze, maybe_broadcast, null_safe_join, path_exists

DUPLICATE_NAME = "duplicate_name"

# Line numbers that one task ranks at a time.
BLOCK_LINES = 100_000

STORED_LINE_SCHEMA = T.StructType(
    [
        T.StructField("upload_id", T.LongType()),
        T.StructField("entry_id", T.LongType()),
        T.StructField("uploaded_at", T.TimestampType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("value", T.StringType()),
        T.StructField("topic", T.StringType()),
    ]
)

UPLOAD_LOG_SCHEMA = T.StructType(
    [
        T.StructField("upload_id", T.LongType()),
        T.StructField("owner_id", T.LongType()),
        T.StructField("topic", T.StringType()),
        T.StructField("kind", T.StringType()),
        T.StructField("uploaded_at", T.TimestampType()),
        T.StructField("accepted", T.BooleanType()),
        T.StructField("reason", T.StringType()),
        T.StructField("n_lines", T.LongType()),
    ]
)


def _paths(store: str) -> dict[str, str]:
    root = store.rstrip("/")
    return {"lines": f"{root}/lines", "uploads": f"{root}/uploads"}


def _read_or_empty(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    if path_exists(spark, path):
        return spark.read.schema(schema).parquet(path)
    return spark.createDataFrame([], schema)


def distinct_lines(upload_lines: DataFrame) -> DataFrame:
    """One row per (upload_id, line_no): repeated deliveries are identical."""
    return upload_lines.dropDuplicates(["upload_id", "line_no"])


def line_counts(upload_lines: DataFrame) -> DataFrame:
    """upload_id, n_lines: distinct line numbers of each upload."""
    return (
        upload_lines.select("upload_id", "line_no")
        .distinct()
        .groupBy("upload_id")
        .agg(F.count(F.lit(1)).alias("n_lines"))
    )


def decide_uploads(uploads: DataFrame, registered: DataFrame | None = None) -> DataFrame:
    """upload_id, owner_id, topic, kind, uploaded_at, accepted, reason.

    ``registered`` lists topics created earlier (column ``topic``); creates of
    those names are rejected as well.
    """
    named = uploads.select(
        "upload_id", "owner_id", topic_name("owner_id", "table_name").alias("topic"), "kind", "uploaded_at"
    )
    first_create = (
        named.where(F.col("kind") == "create")
        .groupBy("topic")
        .agg(F.min_by("upload_id", F.struct("uploaded_at", "upload_id")).alias("_first_create"))
    )
    if registered is not None:
        first_create = first_create.join(registered.select("topic").distinct(), "topic", "left_anti")
    decided = named.join(first_create, "topic", "left")
    is_create = F.col("kind") == "create"
    accepted = ~is_create | (F.col("upload_id") == F.col("_first_create"))
    accepted = F.coalesce(accepted, F.lit(False))
    return decided.select(
        "upload_id",
        "owner_id",
        "topic",
        "kind",
        "uploaded_at",
        accepted.alias("accepted"),
        F.when(~accepted, F.lit(DUPLICATE_NAME)).alias("reason"),
    )


def accepted_lines(uploads: DataFrame, upload_lines: DataFrame) -> DataFrame:
    """The lines a store would hold after ingesting ``uploads`` into an empty
    store: topic, upload_id, entry_id, uploaded_at, line_no, value."""
    decided = decide_uploads(uploads).where("accepted").select("upload_id", "topic", "uploaded_at")
    return distinct_lines(_attach_lines(upload_lines, decided))


def stored_topics(uploads: DataFrame, upload_lines: DataFrame) -> DataFrame:
    """topic: the datasets that :func:`accepted_lines` gives lines for."""
    accepted = decide_uploads(uploads).where("accepted").select("upload_id", "topic")
    return accepted.join(upload_lines.select("upload_id"), "upload_id", "left_semi").select("topic").distinct()


def _attach_lines(lines: DataFrame, decided: DataFrame) -> DataFrame:
    # One row per upload: broadcast when its size is proven small, else the
    # join shuffles and adaptive execution splits a bulk upload's lines.
    side = maybe_broadcast(decided)
    return lines.join(side, "upload_id").select(
        "topic",
        "upload_id",
        F.lit(None).cast("long").alias("entry_id"),
        "uploaded_at",
        "line_no",
        "value",
    )


def ingest_uploads(
    spark: SparkSession, uploads: DataFrame, upload_lines: DataFrame, store: str
) -> DataFrame:
    """Store every accepted upload's lines under its dataset and return the
    decision per upload: upload_id, topic, accepted, reason, n_lines.

    Uploads already in the store's log keep their earlier decision and are
    not stored twice. Rejected uploads write nothing.
    """
    p = _paths(store)
    log = _read_or_empty(spark, p["uploads"], UPLOAD_LOG_SCHEMA)
    created = log.where(F.col("accepted") & (F.col("kind") == "create"))
    fresh = uploads.join(log.select("upload_id"), "upload_id", "left_anti")
    decided = decide_uploads(fresh, created)
    counted = (
        decided.join(line_counts(upload_lines), "upload_id", "left")
        .withColumn("n_lines", F.coalesce(F.col("n_lines"), F.lit(0)).cast("long"))
        .select(*UPLOAD_LOG_SCHEMA.names)
    )
    # The decision is taken once; the line write and the log read this copy.
    counted = freeze(counted)
    taken = counted.where("accepted").select("upload_id", "topic", "uploaded_at")
    lines = distinct_lines(_attach_lines(upload_lines, taken))
    # An earlier run may have stopped between writing lines and the log.
    unlogged = read_lines(spark, store).join(
        maybe_broadcast(taken.select("topic", "upload_id")), ["topic", "upload_id"], "left_semi"
    )
    write_lines(lines.join(unlogged.select("upload_id", "line_no"), ["upload_id", "line_no"], "left_anti"), store)
    counted.write.mode("append").parquet(p["uploads"])
    result = _read_or_empty(spark, p["uploads"], UPLOAD_LOG_SCHEMA)
    return result.join(uploads.select("upload_id"), "upload_id", "left_semi").select(
        "upload_id", "topic", "accepted", "reason", "n_lines"
    )


def write_lines(stored: DataFrame, store: str) -> None:
    """Append lines to their dataset folders, never rewriting existing files.

    Rows are rebalanced by dataset first, so each folder gets few files; with
    adaptive execution a dataset holding a large share of the lines is split
    over several tasks instead of one.
    """
    (
        stored.hint("rebalance", "topic")
        .select(*STORED_LINE_SCHEMA.names)
        .write.mode("append")
        .partitionBy("topic")
        .parquet(_paths(store)["lines"])
    )


def read_lines(spark: SparkSession, store: str) -> DataFrame:
    """All stored lines of a store: topic, upload_id, entry_id, uploaded_at, line_no, value."""
    p = _paths(store)["lines"]
    return _read_or_empty(spark, p, STORED_LINE_SCHEMA).select(*STORED_LINE_SCHEMA.names)


def upload_log(spark: SparkSession, store: str) -> DataFrame:
    return _read_or_empty(spark, _paths(store)["uploads"], UPLOAD_LOG_SCHEMA)


def replay(stored: DataFrame) -> DataFrame:
    """Every stored line with its 0-based position in storage order: by
    arrival of its upload (``uploaded_at``, ``upload_id``), then line number.
    Columns: topic, position, upload_id, line_no, line.

    Uploads are cut into blocks of line numbers. Running totals over the blocks'
    sizes give each block's first position, and lines are only ranked within
    their block, so a bulk upload is spread over many tasks."""
    block = ["topic", "uploaded_at", "upload_id", "entry_id", "block"]
    lines = stored.withColumn("block", F.floor(F.col("line_no") / BLOCK_LINES))
    sizes = lines.groupBy(*block).agg(F.count(F.lit(1)).alias("n"))
    starts = running_total(sizes, ["topic"], block[1:], weight="n", cum_col="end").select(
        *block, (F.col("end") - F.col("n")).alias("start")
    )
    within = F.row_number().over(Window.partitionBy(*block).orderBy("line_no"))
    return null_safe_join(lines.withColumn("rank", within), maybe_broadcast(starts), block).select(
        "topic", (F.col("start") + F.col("rank") - 1).cast("long").alias("position"), "upload_id", "line_no", F.col("value").alias("line")
    )


def dataset_sizes(log: DataFrame) -> DataFrame:
    """Per dataset with an accepted upload: owner, number of accepted uploads,
    stored lines and first and last upload time."""
    acc = log.where("accepted")
    return acc.groupBy("topic").agg(
        F.first("owner_id").alias("owner_id"),
        F.count(F.lit(1)).alias("n_uploads"),
        F.sum("n_lines").cast("long").alias("n_lines"),
        F.min("uploaded_at").alias("first_upload_at"),
        F.max("uploaded_at").alias("last_upload_at"),
    )


def catalog(log: DataFrame) -> DataFrame:
    """The home page list: datasets with an accepted create, by owner, with
    display name, stored lines, creation and last upload time."""
    sizes = dataset_sizes(log)
    created = log.where(F.col("accepted") & (F.col("kind") == "create")).select(
        "topic", F.col("uploaded_at").alias("created_at")
    )
    joined = sizes.join(created, "topic")
    return joined.select(
        "owner_id",
        "topic",
        display_name("topic").alias("display_name"),
        "n_lines",
        "created_at",
        "last_upload_at",
    ).where(F.col("display_name").isNotNull())
