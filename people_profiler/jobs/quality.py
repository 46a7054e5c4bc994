"""Data-quality and analysis jobs over ``person_records``."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from people_profiler.plans import cleaning, quality
from people_profiler.plans import people as people_plans
from people_profiler.runtime import fresh_dir
from people_profiler.sources.tables import read_table

# Reference date of the birth-date check and settings of the sampling job.
AS_OF = dt.date(2025, 7, 1)
SAMPLE_FRACTION = 0.01
SAMPLE_SEED = 42
TOP_K = 3
# People who must share what a released record tells.
LEAST_GROUP = 5


def _people(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "person_records")


def age_band(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.age_band(_people(spark, tables_dir))


def slice_by_value(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records of the first state of the state table in code-point order."""
    first_state = read_table(spark, tables_dir, "state_geo").agg(F.min("state")).first()[0]
    return quality.slice_by_value(_people(spark, tables_dir), "state", first_state)


def distinct_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.distinct_values(_people(spark, tables_dir))


def column_null_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.column_null_profile(_people(spark, tables_dir))


def column_dependencies(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.column_dependencies(_people(spark, tables_dir))


def clean_datasets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store a clean copy of every dataset and return its rows."""
    geo = read_table(spark, tables_dir, "state_geo")
    return cleaning.store_clean(_people(spark, tables_dir), geo, fresh_dir(spark, "clean"))


def duplicate_aadhaar_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.duplicate_aadhaar_ids(_people(spark, tables_dir))


def shared_identifier_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.shared_identifier_clusters(_people(spark, tables_dir))


def unknown_states(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.unknown_states(_people(spark, tables_dir), read_table(spark, tables_dir, "state_geo"))


def income_rank_within_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.income_rank_within_state(_people(spark, tables_dir))


def top_earners_per_occupation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.top_earners_per_occupation(_people(spark, tables_dir), TOP_K)


def income_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.income_rollup(_people(spark, tables_dir))


def age_dob_consistency(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.age_dob_consistency(_people(spark, tables_dir), AS_OF)


def approx_distinct_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.approx_distinct_ids(_people(spark, tables_dir))


def approx_income_quartiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.approx_income_quartiles(_people(spark, tables_dir))


def sample_people(spark: SparkSession, tables_dir: str) -> DataFrame:
    people = _people(spark, tables_dir)
    row = F.struct("_metadata.file_name", "_metadata.row_index")
    return quality.sample_people(people, SAMPLE_FRACTION, SAMPLE_SEED, row)


def anonymised_release(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Release person records without identifying fields or small groups."""
    return people_plans.release(_people(spark, tables_dir), LEAST_GROUP, fresh_dir(spark, "release"))
