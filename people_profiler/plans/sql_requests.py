"""SQL requests against datasets.

A request names a dataset by owner and typed table name and carries SQL
text. It runs only when the text passes two checks (it starts with
``select`` and names ``data`` as a whole word) and the dataset has stored
lines. The dataset is read under the schema its own lines have and
bound under the name ``data`` through a CTE over a per-call temporary view,
so concurrent requests never see each other's rows. Column names can be written
in any case, unless the dataset has two that differ only by case.

The checks are not a sandbox: an accepted query can still read any table
or file the session can reach (for example ``SELECT * FROM parquet.`/path`
data``). Deploy with a session whose catalog and file access fit the users.

Each distinct (dataset, SQL text) is run once, several at a time, and its full
result is written to storage as JSON rows; row counts, previews and result
rows are read from there, so none of them pass through the driver. Planning
SQL text is inherently a driver-side step, one ``spark.sql`` call per text.
"""

from __future__ import annotations

import hashlib
import json
import uuid

from py4j.java_gateway import is_instance_of
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from people_profiler.functions.names import topic_name
from people_profiler.functions.sql_text import names_data, starts_select
from people_profiler.runtime import freeze, fresh_dir, read_folders, run_concurrently
from people_profiler.sources import csv_export, inferred

PREVIEW_ROWS = 200

# Messages shown instead of running a request.
REJECT_NOT_SELECT = "only queries that start with SELECT can be run"
REJECT_NO_DATA = "the query must read the dataset as the table named data"
NO_DATASET = "the dataset does not exist or has no lines"

RESULT_ROWS = "result string, position long, row_json string"
# Conditions that Spark names for failed reads, writes and its own faults.
NOT_THE_STATEMENT = ("INTERNAL_ERROR", "FAILED_READ_FILE", "TASK_WRITE_FAILED", "WRITING_JOB_ABORTED", "_LEGACY_ERROR")
# Statements that run side by side.
WORKERS = 8

OUTCOME_SCHEMA = T.StructType(
    [
        T.StructField("result", T.StringType()),
        T.StructField("topic", T.StringType()),
        T.StructField("sql_text", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("columns", T.StringType()),
        T.StructField("error", T.StringType()),
    ]
)


def validate(requests: DataFrame, stored_topics: DataFrame) -> DataFrame:
    """request_id, topic, starts_select, names_data, accepted, dataset_exists.

    ``stored_topics`` lists the datasets that have at least one stored line
    (column ``topic``)."""
    checked = requests.select(
        "request_id",
        topic_name("owner_id", "table_name").alias("topic"),
        starts_select("sql_text").alias("starts_select"),
        names_data("sql_text").alias("names_data"),
    ).withColumn("accepted", F.col("starts_select") & F.col("names_data"))
    present = stored_topics.select("topic").distinct().withColumn("dataset_exists", F.lit(True))
    return checked.join(present, "topic", "left").select(
        "request_id",
        "topic",
        "starts_select",
        "names_data",
        "accepted",
        F.coalesce("dataset_exists", F.lit(False)).alias("dataset_exists"),
    )


def bind_data(spark: SparkSession, dataset: DataFrame, sql_text: str) -> DataFrame:
    """Run ``sql_text`` with ``dataset`` bound as ``data`` in a unique view."""
    view = f"data_{uuid.uuid4().hex}"
    dataset.createOrReplaceTempView(view)
    try:
        # The returned frame holds the dataset's plan and needs no view.
        return spark.sql(f"WITH data AS (SELECT * FROM {view})\n{sql_text}")
    finally:
        spark.catalog.dropTempView(view)


class Datasets:
    """Stored datasets, each with the schema of its own lines."""

    def __init__(self, spark: SparkSession, root: str, shapes: dict[str, str]):
        self.root, self.shapes = root, shapes
        self.any_case = spark
        self.by_case = spark.newSession()
        self.by_case.conf.set("spark.sql.caseSensitive", "true")
        self.by_case.conf.set("spark.sql.session.timeZone", spark.conf.get("spark.sql.session.timeZone"))

    def run(self, topic: str, sql_text: str) -> DataFrame:
        """The result of a statement on a dataset."""
        # Blank lines alone make a dataset without columns or records.
        shape = self.shapes.get(topic, "{}")
        names = json.loads(shape)
        spark = self.any_case if len({n.lower() for n in names}) == len(names) else self.by_case
        if names:
            dataset = inferred.read_records(spark, inferred.topic_folder(spark, self.root, topic), shape)
        else:
            dataset = spark.createDataFrame([], T.StructType())
        return bind_data(spark, dataset, sql_text)


def store_datasets(stored: DataFrame, root: str) -> Datasets:
    """Write the records of all lines (``topic, value``) below ``root``. The
    driver keeps one schema per dataset, to plan statements with."""
    shapes = freeze(inferred.dataset_shapes(inferred.infer_schemas(stored)))
    inferred.write_records(stored, shapes, root)
    return Datasets(stored.sparkSession, root, {r["topic"]: r["shape"] for r in shapes.collect()})


def statement_error(spark: SparkSession, error: Exception) -> bool:
    """Whether a statement itself is at fault, and not the cluster that ran it:
    Spark names a condition for every fault of a statement or its values."""
    if isinstance(error, (AnalysisException, csv_export.EmptyResultError)):
        return True
    cause = getattr(error, "_origin", None) or getattr(error, "java_exception", None)
    throwable = spark.sparkContext._jvm.org.apache.spark.SparkThrowable
    while cause is not None:
        if is_instance_of(spark.sparkContext._gateway, cause, throwable):
            condition = cause.getCondition() or ""
            if condition and not condition.startswith(NOT_THE_STATEMENT):
                return True
        cause = cause.getCause()
    return False


def _runnable(validated: DataFrame, requests: DataFrame) -> DataFrame:
    ok = validated.where(F.col("accepted") & F.col("dataset_exists")).select("request_id", "topic")
    return ok.join(requests.select("request_id", "sql_text", "download"), "request_id")


def _distinct_texts(runnable: DataFrame) -> list[tuple[str, str]]:
    rows = runnable.select("topic", "sql_text").distinct().orderBy("topic", "sql_text").collect()
    return [(r["topic"], r["sql_text"]) for r in rows]


def as_json_rows(result: DataFrame) -> DataFrame:
    """position, row_json: every row as a JSON object, in the result's order.
    Repeated column names stay repeated keys."""
    unique = result.toDF(*[f"_{i}" for i in range(len(result.columns))])
    shown = csv_export.flatten_for_csv(unique)
    row = F.struct(*[F.col(f"_{i}").alias(name) for i, name in enumerate(result.columns)])
    return shown.select(
        F.monotonically_increasing_id().alias("position"),
        F.to_json(row, {"ignoreNullFields": "false"}).alias("row_json"),
    )


def store_results(
    spark: SparkSession, requests: DataFrame, validated: DataFrame, datasets: Datasets
) -> tuple[DataFrame, DataFrame]:
    """Run every runnable text once and store its full result.

    Returns the outcomes (result, topic, sql_text, status 'ok' or 'error',
    columns, error in full) and the result rows (result, position, row_json).
    """
    out = fresh_dir(spark, "query-results")

    def run(topic: str, sql_text: str) -> tuple:
        name = hashlib.sha256(f"{topic}\n{sql_text}".encode()).hexdigest()
        try:
            result = datasets.run(topic, sql_text)
            as_json_rows(result).write.parquet(f"{out}/ok/result={name}")
            return name, topic, sql_text, "ok", ",".join(result.columns), None
        except Exception as exc:  # an invalid user query is a result, not a crash
            if not statement_error(spark, exc):
                raise
            return name, topic, sql_text, "error", None, str(exc)

    texts = _distinct_texts(_runnable(validated, requests))
    outcomes = spark.createDataFrame(run_concurrently([lambda t=t: run(*t) for t in texts], WORKERS), OUTCOME_SCHEMA)
    if outcomes.where("status = 'ok'").isEmpty():
        return outcomes, spark.createDataFrame([], RESULT_ROWS)
    rows = read_folders(spark, f"{out}/ok", RESULT_ROWS)
    # A failed write may leave files behind.
    return outcomes, rows.join(outcomes.where("status = 'ok'").select("result"), "result", "left_semi")


def run_requests(
    spark: SparkSession, requests: DataFrame, validated: DataFrame, datasets: Datasets
) -> DataFrame:
    """Per request: request_id, topic, status ('ok', 'error', 'rejected' or
    'no_dataset'), n_rows of the full result, its columns, and the error."""
    outcomes, rows = store_results(spark, requests, validated, datasets)
    counted = rows.groupBy("result").agg(F.count("*").alias("_rows"))
    found = outcomes.join(counted, "result", "left").withColumn(
        "n_rows", F.when(F.col("status") == "ok", F.coalesce("_rows", F.lit(0)))
    )
    joined = validated.join(requests.select("request_id", "sql_text"), "request_id").join(
        found, ["topic", "sql_text"], "left"
    )
    status = (
        F.when(~F.col("accepted"), F.lit("rejected"))
        .when(~F.col("dataset_exists"), F.lit("no_dataset"))
        .otherwise(F.col("status"))
    )
    message = (
        F.when(~F.col("starts_select"), F.lit(REJECT_NOT_SELECT))
        .when(~F.col("names_data"), F.lit(REJECT_NO_DATA))
        .when(~F.col("dataset_exists"), F.lit(NO_DATASET))
        .otherwise(F.col("error"))
    )
    return joined.select("request_id", "topic", status.alias("status"), "n_rows", "columns", message.alias("error"))


def preview_requests(
    spark: SparkSession, requests: DataFrame, validated: DataFrame, datasets: Datasets
) -> DataFrame:
    """What the query page shows of each runnable request: request_id, topic,
    row_json, error. At most 200 result rows, each as JSON; a failing query has
    one row with its error."""
    outcomes, rows = store_results(spark, requests, validated, datasets)
    place = F.row_number().over(Window.partitionBy("result").orderBy("position"))
    first = rows.withColumn("_n", place).where(F.col("_n") <= PREVIEW_ROWS).select("result", "row_json")
    shown = outcomes.join(first, "result", "left").where("row_json IS NOT NULL OR status = 'error'")
    return (
        _runnable(validated, requests)
        .join(shown, ["topic", "sql_text"])
        .select("request_id", "topic", "row_json", "error")
    )


def result_rows(
    spark: SparkSession, requests: DataFrame, validated: DataFrame, datasets: Datasets
) -> DataFrame:
    """All result rows of all runnable requests: request_id, failed,
    result_row, error.

    Requests with the same dataset and text share one result, listed under the
    smallest request_id. An empty result has no row, a failing query has one
    with its error."""
    outcomes, rows = store_results(spark, requests, validated, datasets)
    owners = _runnable(validated, requests).groupBy("topic", "sql_text").agg(F.min("request_id").alias("request_id"))
    owned = outcomes.join(owners, ["topic", "sql_text"])
    good = owned.select("result", "request_id").join(rows, "result")
    return good.select(
        "request_id", F.lit(False).alias("failed"), F.col("row_json").alias("result_row"), F.lit(None).cast("string").alias("error")
    ).unionAll(
        owned.where("status = 'error'").select("request_id", F.lit(True), F.lit(None).cast("string"), "error")
    )


def export_requests(
    spark: SparkSession, requests: DataFrame, validated: DataFrame, datasets: Datasets, out_root: str
) -> DataFrame:
    """Write the full result of every runnable download request as gzip CSV
    under ``out_root/request_id=<id>``: request_id, topic, status, n_rows,
    error. An empty result is an error and writes nothing."""
    runnable = _runnable(validated, requests).where("download")

    def export(request_id: int, topic: str, sql_text: str) -> tuple:
        target = f"{out_root.rstrip('/')}/request_id={request_id}"
        try:
            csv_export.write_csv(datasets.run(topic, sql_text), target)
            return request_id, topic, "ok", csv_export.count_csv_records(spark, target), None
        except csv_export.EmptyResultError as exc:
            return request_id, topic, "empty", 0, str(exc)
        except Exception as exc:  # an invalid user query exports nothing
            if not statement_error(spark, exc):
                raise
            return request_id, topic, "error", None, str(exc)

    wanted = runnable.select("request_id", "topic", "sql_text").orderBy("request_id").collect()
    outcomes = run_concurrently([lambda r=r: export(*r) for r in wanted], WORKERS)
    return spark.createDataFrame(outcomes, "request_id bigint, topic string, status string, n_rows bigint, error string")
