"""Session-level helpers shared by every job: where to keep intermediate
tables, how to cut lineage, and when a side of a join is small enough to
broadcast.

Intermediate tables live under the session's ``spark.checkpoint.dir``, which
on a cluster names a shared folder every executor can reach. Only when no
such folder is configured and Spark runs in local mode do we create one in
the machine's temporary directory.
"""

from __future__ import annotations

import hashlib
import tempfile
import threading
import uuid

from concurrent.futures import ThreadPoolExecutor

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Largest number of rows a computed side table may have before we stop
# broadcasting it and let the planner shuffle both sides instead.
BROADCAST_ROW_LIMIT = 200_000


def checkpoint_root(spark: SparkSession) -> str:
    """Return the checkpoint folder of the session, configuring it if needed."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by all executors"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="people-profiler-"))
    return sc.getCheckpointDir()


def fresh_dir(spark: SparkSession, label: str) -> str:
    """A new, unused folder below the checkpoint root for one job's output."""
    return f"{checkpoint_root(spark).rstrip('/')}/people_profiler/{label}-{uuid.uuid4().hex}"


def freeze(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the checkpoint folder and cut its lineage.

    Used where a later step must see exactly the same rows and partitioning as
    an earlier one (for example partition ids taken after a range shuffle).
    The copy is reliable, so a lost executor does not force recomputation.
    """
    checkpoint_root(df.sparkSession)
    # Cache first so the rows are computed once, not once for the count that
    # makes the checkpoint eager and again for writing it.
    cached = df.persist(StorageLevel.MEMORY_AND_DISK)
    frozen = cached.checkpoint(eager=True)
    cached.unpersist()
    return frozen


def run_concurrently(tasks, workers: int = 4) -> list:
    """Run independent Spark actions from a few driver threads.

    Spark schedules jobs from different threads side by side, so many small
    jobs (one per report table) keep the executors busy instead of queueing.
    Results come back in task order; the first failure is raised.
    """
    with ThreadPoolExecutor(max_workers=workers) as pool:
        return [f.result() for f in [pool.submit(t) for t in tasks]]


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def maybe_broadcast(df: DataFrame, limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Broadcast hint for ``df`` only when its row count is proven small.

    The count is an action, so call this on tables that are already
    materialised or cheap to compute (lookup tables, per-group statistics).
    Beyond the limit the plain frame is returned and Spark chooses a shuffle
    join, with adaptive execution splitting skewed keys.
    """
    return F.broadcast(df) if df.limit(limit + 1).count() <= limit else df


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: list[str], how: str = "inner"
) -> DataFrame:
    """Join on ``keys`` treating NULL as equal to NULL, keeping one copy of each key."""
    if not keys:
        raise ValueError("null_safe_join needs at least one key")
    renamed = right
    for k in keys:
        renamed = renamed.withColumnRenamed(k, f"__r_{k}")
    cond: Column | None = None
    for k in keys:
        c = left[k].eqNullSafe(renamed[f"__r_{k}"])
        cond = c if cond is None else cond & c
    joined = left.join(renamed, cond, how)
    if how in ("right", "right_outer", "full", "full_outer", "outer"):
        for k in keys:
            joined = joined.withColumn(k, F.coalesce(left[k], renamed[f"__r_{k}"]))
    return joined.drop(*[f"__r_{k}" for k in keys])


def hadoop_fs(spark: SparkSession, path: str):
    """Hadoop FileSystem object and Path for ``path`` (through the JVM gateway)."""
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, jpath


def input_fingerprint(spark: SparkSession, paths: list[str]) -> str:
    """A short text that changes when any of ``paths`` gains, loses or
    rewrites files (total size, file count and modification time)."""
    parts = []
    for path in paths:
        fs, jpath = hadoop_fs(spark, path)
        status = fs.getFileStatus(jpath)
        summary = fs.getContentSummary(jpath)
        parts.append(f"{path}|{summary.getLength()}|{summary.getFileCount()}|{status.getModificationTime()}")
    return hashlib.sha1("\n".join(parts).encode("utf-8")).hexdigest()[:16]


LISTING_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
_listing = threading.Lock()


def read_folders(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame:
    """Read a Parquet table that is spread over many partition folders.

    Spark lists such folders with a task for each of them, which takes far
    longer than the listing itself. Here each core gets a few tasks. The
    session's own setting is back in place afterwards."""
    with _listing:
        before = spark.conf.get(LISTING_TASKS)
        spark.conf.set(LISTING_TASKS, str(min(int(before), 2 * spark.sparkContext.defaultParallelism)))
        try:
            return spark.read.schema(schema).parquet(path)
        finally:
            spark.conf.set(LISTING_TASKS, before)


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = hadoop_fs(spark, path)
    return bool(fs.exists(jpath))


def delete_path(spark: SparkSession, path: str) -> None:
    """Remove a path this library wrote earlier in the same run."""
    fs, jpath = hadoop_fs(spark, path)
    if fs.exists(jpath):
        fs.delete(jpath, True)


def write_bytes(spark: SparkSession, path: str, data: bytes) -> None:
    """Write a small file (markers, schemas, headers) from the driver."""
    fs, jpath = hadoop_fs(spark, path)
    out = fs.create(jpath, True)
    try:
        out.write(bytearray(data))
    finally:
        out.close()


def read_small_text(spark: SparkSession, path: str) -> str:
    """Read a small text file (a marker or schema) from the driver."""
    fs, jpath = hadoop_fs(spark, path)
    stream = fs.open(jpath)
    try:
        return spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def write_marker(spark: SparkSession, path: str, text: str) -> None:
    write_bytes(spark, path, text.encode("utf-8"))
