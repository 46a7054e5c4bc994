"""Connected components of a graph given as a table of edges.

Every node takes its smallest neighbour (or itself) as parent, parents are
followed to their roots by doubling the step each time, and the graph is
contracted to the edges between different roots. Chains, stars and cliques all
vanish in a few rounds, so no cap on rounds is needed, and no task ever holds
the neighbours of a node.
"""

from __future__ import annotations

import functools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from people_profiler.runtime import fresh_dir


def _kept(df: DataFrame) -> DataFrame:
    path = fresh_dir(df.sparkSession, "components")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _roots(parents: DataFrame) -> DataFrame:
    """Follow ``node, parent`` until every parent is its own parent."""
    while True:
        above = parents.select(F.col("node").alias("parent"), F.col("parent").alias("above"))
        jumped = _kept(
            parents.join(above, "parent").select(
                "node", F.col("above").alias("parent"), (F.col("above") != F.col("parent")).alias("moved")
            )
        )
        parents = jumped.select("node", "parent")
        if jumped.where("moved").isEmpty():
            return parents


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``edges`` (columns ``a, b``, not
    null): the smallest node it is connected with, itself included.

    Edges may repeat, point either way or join a node with itself. An empty
    table gives no rows.
    """
    current, levels = edges.select("a", "b"), []
    while True:
        ends = current.select(F.col("a").alias("node"), F.col("b").alias("other")).unionAll(current.select("b", "a"))
        nodes = _kept(ends.groupBy("node").agg(F.least("node", F.min("other")).alias("parent")))
        levels.append(_roots(nodes))
        for end in ("a", "b"):
            root = levels[-1].select(F.col("node").alias(end), F.col("parent").alias(f"{end}_root"))
            current = current.join(root, end)
        current = _kept(
            current.where("a_root != b_root").select(F.col("a_root").alias("a"), F.col("b_root").alias("b")).distinct()
        )
        if current.isEmpty():
            break

    def lift(labels: DataFrame, level: DataFrame) -> DataFrame:
        up = level.select(F.col("node").alias("parent"), F.col("parent").alias("above"))
        return labels.join(up, "parent", "left").select("node", F.coalesce("above", "parent").alias("parent"))

    return functools.reduce(lift, levels).withColumnRenamed("parent", "component")
