"""Reading the input tables of a deployment.

Each table is one Parquet file or folder named ``<name>.parquet`` below a
tables folder. Reads are lazy, so column pruning and filters reach the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")
