"""Stored comparisons: one table per view, all pairs in it, and a manifest.

Layout below a store folder::

    views/<view>/version=<version>/   the rows of one view, by pair_id
    manifest/version=<version>/       pair_id, view, n_rows, left_rows, right_rows

As with stored reports, every write is a new version whose manifest comes last.
The latest version with a manifest counts for a pair, so a repeated comparison
replaces the pair's rows as a whole and a stopped one changes nothing.
"""

from __future__ import annotations

import functools

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from people_profiler.plans.compare import VIEWS, named_people
from people_profiler.runtime import freeze, maybe_broadcast, path_exists, run_concurrently
from people_profiler.sources.report_store import new_version

MANIFEST = "pair_id long, view string, n_rows long, left_rows long, right_rows long, version string"


def _latest(spark: SparkSession, store: str) -> DataFrame:
    if not path_exists(spark, f"{store}/manifest"):
        return spark.createDataFrame([], MANIFEST)
    written = spark.read.schema(MANIFEST).parquet(f"{store}/manifest")
    return written.join(written.groupBy("pair_id").agg(F.max("version").alias("version")), ["pair_id", "version"])


def read_manifest(spark: SparkSession, store: str) -> DataFrame:
    """``pair_id, view, n_rows, left_rows, right_rows`` of all stored pairs."""
    return _latest(spark, store).select("pair_id", "view", "n_rows", "left_rows", "right_rows")


def read_view(spark: SparkSession, store: str, view: str) -> DataFrame:
    """The current rows of one view, all pairs."""
    current = maybe_broadcast(_latest(spark, store).select("pair_id", "version").distinct())
    rows = spark.read.option("mergeSchema", "true").parquet(f"{store}/views/{view}")
    return rows.join(current, ["pair_id", "version"]).select(*rows.drop("version").columns)


def write_comparisons(people: DataFrame, requests: DataFrame, store: str) -> DataFrame:
    """Compute and store all eight views of every requested pair, and return
    the manifest rows of these pairs.

    The rows are read once: all views come from one table that counts each
    combination of dataset, gender, age and income.
    """
    spark, version = people.sparkSession, new_version()
    values = freeze(
        named_people(people, requests).groupBy("dataset", "gender", "age", "monthly_income").agg(F.count(F.lit(1)).alias("n_people"))
    )

    def write(view: str) -> DataFrame:
        path = f"{store}/views/{view}/version={version}"
        VIEWS[view](values, requests, weight="n_people").write.parquet(path)
        return spark.read.parquet(path).select("pair_id", F.lit(view).alias("view"))

    written = functools.reduce(DataFrame.unionAll, run_concurrently([lambda v=v: write(v) for v in VIEWS], workers=8))
    counts = written.groupBy("pair_id", "view").agg(F.count(F.lit(1)).alias("n_rows"))
    sizes = values.groupBy("dataset").agg(F.sum("n_people").alias("n"))
    size = lambda side: sizes.select(F.col("dataset").alias(f"{side}_dataset"), F.col("n").alias(f"{side}_rows"))
    manifest = (
        requests.select("pair_id", "left_dataset", "right_dataset", F.explode(F.array(*map(F.lit, VIEWS))).alias("view"))
        .join(size("left"), "left_dataset", "left")
        .join(size("right"), "right_dataset", "left")
        .join(counts, ["pair_id", "view"], "left")
        .select("pair_id", "view", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("n_rows", "left_rows", "right_rows")])
    )
    manifest.write.parquet(f"{store}/manifest/version={version}")
    return read_manifest(spark, store).join(requests.select("pair_id"), "pair_id", "left_semi")
