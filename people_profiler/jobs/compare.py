"""Comparison jobs over ``compare_requests`` and ``person_records``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from people_profiler.plans import compare, differences
from people_profiler.runtime import fresh_dir
from people_profiler.sources import comparison_store
from people_profiler.sources.tables import read_table


def _inputs(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, tables_dir, "person_records"), read_table(spark, tables_dir, "compare_requests")


def compare_correlation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return compare.compare_correlation(*_inputs(spark, tables_dir))


def compare_pair_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    return compare.compare_pair_points(*_inputs(spark, tables_dir))


def compare_pair_histograms(spark: SparkSession, tables_dir: str) -> DataFrame:
    return compare.compare_pair_histograms(*_inputs(spark, tables_dir))


def compare_gender_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return compare.compare_gender_counts(*_inputs(spark, tables_dir))


def compare_income_age_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    return compare.compare_income_age_points(*_inputs(spark, tables_dir))


def compare_age_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    return compare.compare_age_histogram(*_inputs(spark, tables_dir))


def compare_age_kde(spark: SparkSession, tables_dir: str) -> DataFrame:
    return compare.compare_age_kde(*_inputs(spark, tables_dir))


def compare_age_box_by_gender(spark: SparkSession, tables_dir: str) -> DataFrame:
    return compare.compare_age_box_by_gender(*_inputs(spark, tables_dir))


def compare_id_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    return compare.compare_id_overlap(*_inputs(spark, tables_dir))


def link_candidates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return compare.link_candidates(*_inputs(spark, tables_dir))


def compare_distances(spark: SparkSession, tables_dir: str) -> DataFrame:
    return differences.compare_distances(*_inputs(spark, tables_dir))


def reconcile_datasets(spark: SparkSession, tables_dir: str) -> DataFrame:
    return differences.reconcile_datasets(*_inputs(spark, tables_dir))


def write_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store all views of every requested comparison and return the manifest."""
    return comparison_store.write_comparisons(*_inputs(spark, tables_dir), fresh_dir(spark, "comparisons"))
