"""SQL request jobs over ``sql_requests``, ``uploads`` and ``upload_lines``.

The datasets are written once per job, one folder each, so that each request
reads its dataset under the schema that its own lines have.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from people_profiler.jobs.datasets import stored_lines
from people_profiler.plans import sql_answers, sql_families, sql_requests
from people_profiler.runtime import freeze, fresh_dir
from people_profiler.sources import topics
from people_profiler.sources.tables import read_table


def _prepared(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame, sql_requests.Datasets]:
    requests = read_table(spark, tables_dir, "sql_requests")
    validated = sql_request_validation(spark, tables_dir)
    asked = validated.where("accepted AND dataset_exists").select("topic").distinct()
    stored = freeze(stored_lines(spark, tables_dir).select("topic", "value").join(asked, "topic", "left_semi"))
    return requests, validated, sql_requests.store_datasets(stored, fresh_dir(spark, "records"))


def sql_request_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    requests = read_table(spark, tables_dir, "sql_requests")
    uploads, lines = (read_table(spark, tables_dir, name) for name in ("uploads", "upload_lines"))
    return sql_requests.validate(requests, topics.stored_topics(uploads, lines))


def run_sql_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    requests, validated, datasets = _prepared(spark, tables_dir)
    return sql_requests.run_requests(spark, requests, validated, datasets)


def sql_preview(spark: SparkSession, tables_dir: str) -> DataFrame:
    requests, validated, datasets = _prepared(spark, tables_dir)
    return sql_requests.preview_requests(spark, requests, validated, datasets)


def sql_result_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    requests, validated, datasets = _prepared(spark, tables_dir)
    return sql_requests.result_rows(spark, requests, validated, datasets)


def export_query_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    requests, validated, datasets = _prepared(spark, tables_dir)
    return sql_requests.export_requests(spark, requests, validated, datasets, fresh_dir(spark, "query-export"))


def _family(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    people = read_table(spark, tables_dir, "person_records")
    return sql_families.sql_query(spark, people, sql_families.FAMILIES[name])


def sql_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _family(spark, tables_dir, "sql_query")


def sql_filter_project(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _family(spark, tables_dir, "sql_filter_project")


def sql_aggregate(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _family(spark, tables_dir, "sql_aggregate")


def sql_equi_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _family(spark, tables_dir, "sql_equi_join")


def sql_theta_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _family(spark, tables_dir, "sql_theta_join")


def sql_subquery(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _family(spark, tables_dir, "sql_subquery")


def sql_grouping_sets(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _family(spark, tables_dir, "sql_grouping_sets")


def sql_window(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _family(spark, tables_dir, "sql_window")


def sql_top_k(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _family(spark, tables_dir, "sql_top_k")


def sql_set_ops(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _family(spark, tables_dir, "sql_set_ops")


def sql_scalar_functions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _family(spark, tables_dir, "sql_scalar_functions")


def sql_nested_functions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _family(spark, tables_dir, "sql_nested_functions")


def sql_family_outputs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Answer one question per kind of SQL over every dataset, in one table."""
    return sql_answers.answer_all(spark, read_table(spark, tables_dir, "person_records"))
