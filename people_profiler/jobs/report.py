"""Report tables over the ``person_records`` table of a tables folder.

Each function takes ``(spark, tables_dir)`` and returns one report table
computed per snapshot dataset.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from people_profiler.plans import report
from people_profiler.sources.tables import read_table


def people(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "person_records")


def geo(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "state_geo")


def gender_vs_category_stacked(spark: SparkSession, tables_dir: str) -> DataFrame:
    return report.gender_vs_category_stacked(people(spark, tables_dir))


def occupation_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    return report.occupation_count(people(spark, tables_dir))


def age_distribution_bar(spark: SparkSession, tables_dir: str) -> DataFrame:
    return report.age_distribution_bar(people(spark, tables_dir))


def category_distribution_pie(spark: SparkSession, tables_dir: str) -> DataFrame:
    return report.category_distribution_pie(people(spark, tables_dir))


def gender_by_occupation_stacked(spark: SparkSession, tables_dir: str) -> DataFrame:
    return report.gender_by_occupation_stacked(people(spark, tables_dir))


def age_by_category_bar(spark: SparkSession, tables_dir: str) -> DataFrame:
    return report.age_by_category_bar(people(spark, tables_dir))


def category_within_occupation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return report.category_within_occupation(people(spark, tables_dir))


def occupation_within_age_group(spark: SparkSession, tables_dir: str) -> DataFrame:
    return report.occupation_within_age_group(people(spark, tables_dir))


def gender_within_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    return report.gender_within_category(people(spark, tables_dir))


def occupation_within_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    return report.occupation_within_category(people(spark, tables_dir))


def occupation_within_gender_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    return report.occupation_within_gender_category(people(spark, tables_dir))


def state_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return report.state_counts(people(spark, tables_dir))


def state_counts_map(spark: SparkSession, tables_dir: str) -> DataFrame:
    return report.state_counts_map(people(spark, tables_dir), geo(spark, tables_dir))


def age_vs_monthly_income_by_gender_scatter(spark: SparkSession, tables_dir: str) -> DataFrame:
    return report.age_vs_monthly_income_by_gender_scatter(people(spark, tables_dir))


def age_distribution_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    return report.age_distribution_histogram(people(spark, tables_dir))


def monthly_income_distribution_probability(spark: SparkSession, tables_dir: str) -> DataFrame:
    return report.monthly_income_distribution_probability(people(spark, tables_dir))


def age_distribution_by_gender_stacked(spark: SparkSession, tables_dir: str) -> DataFrame:
    return report.age_distribution_by_gender_stacked(people(spark, tables_dir))


def age_distribution_vs_occupation_boxplot(spark: SparkSession, tables_dir: str) -> DataFrame:
    return report.age_distribution_vs_occupation_boxplot(people(spark, tables_dir))


def monthly_income_distribution_by_category_boxplot(spark: SparkSession, tables_dir: str) -> DataFrame:
    return report.monthly_income_distribution_by_category_boxplot(people(spark, tables_dir))


def monthly_income_vs_gender_violin(spark: SparkSession, tables_dir: str) -> DataFrame:
    return report.monthly_income_vs_gender_violin(people(spark, tables_dir))


def monthly_income_vs_gender_violin_box(spark: SparkSession, tables_dir: str) -> DataFrame:
    return report.monthly_income_vs_gender_violin_box(people(spark, tables_dir))


def box_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return report.box_outliers(people(spark, tables_dir))
