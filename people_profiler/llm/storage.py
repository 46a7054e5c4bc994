"""Written intermediate tables of the corpus jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame

from people_profiler.runtime import fresh_dir


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` below the session's shared checkpoint folder and read it
    back: the rows are computed once, later steps see exactly these rows, and
    a lost executor costs a re-read instead of a recomputation."""
    path = fresh_dir(df.sparkSession, label)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
