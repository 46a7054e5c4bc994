"""Running totals, running maxima and ordinals within groups, without one
task per group.

A window ``partitionBy(group).orderBy(...)`` sends every row of a group to a
single task, which breaks when one group (one dataset, one bulk upload)
holds a large share of all rows. Here the rows are range-partitioned on
(group, order), so a large group is spread over many slices. Each slice
aggregates its own rows; a small table of per-slice aggregates gives every
slice the value carried in from the slices before it; the final window runs
per (group, slice), which is bounded by the size of a range partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from people_profiler.runtime import freeze, null_safe_join, shuffle_partitions

SUM = "sum"
MAX = "max"


def running_aggregates(
    df: DataFrame,
    keys: list[str],
    order: list[str],
    specs: dict[str, tuple[str, str]],
    group_totals: dict[str, str] | None = None,
) -> DataFrame:
    """Add one inclusive running aggregate per entry of ``specs``.

    ``specs`` maps an output column to ``(input column, "sum" | "max")``;
    rows of the same ``keys`` are taken in ``order`` (unique within a group
    for a well-defined result). NULL inputs are ignored, as in SQL.
    ``group_totals`` maps further output columns to a ``specs`` entry whose
    whole-group value (over all rows of the group) is wanted as well.
    """
    spark = df.sparkSession
    sort_cols = [F.col(c) for c in keys + order]
    # Freeze the range split so that slice aggregates and rows agree even if
    # a stage is recomputed after an executor loss.
    sliced = freeze(
        df.repartitionByRange(shuffle_partitions(spark), *sort_cols).withColumn(
            "_slice", F.spark_partition_id()
        )
    )
    agg_fn = {SUM: F.sum, MAX: F.max}
    per_slice = sliced.groupBy(*keys, "_slice").agg(
        *[agg_fn[how](F.col(src)).alias(f"_s_{out}") for out, (src, how) in specs.items()]
    )
    before = Window.partitionBy(*keys).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(*keys)
    totals = group_totals or {}
    carried = per_slice.select(
        *keys,
        "_slice",
        *[agg_fn[how](F.col(f"_s_{out}")).over(before).alias(f"_c_{out}") for out, (src, how) in specs.items()],
        *[agg_fn[specs[of][1]](F.col(f"_s_{of}")).over(whole).alias(name) for name, of in totals.items()],
    )
    joined = null_safe_join(sliced, carried, keys + ["_slice"])
    within = (
        Window.partitionBy(*keys, "_slice")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    out = joined
    for name, (src, how) in specs.items():
        local = agg_fn[how](F.col(src)).over(within)
        carry = F.col(f"_c_{name}")
        if how == SUM:
            value = F.coalesce(carry, F.lit(0)) + F.coalesce(local, F.lit(0))
        else:
            value = F.greatest(carry, local)
        out = out.withColumn(name, value)
    return out.drop("_slice", *[f"_c_{n}" for n in specs])


def running_total(
    df: DataFrame,
    keys: list[str],
    order: list[str],
    weight: str | None = None,
    cum_col: str = "_cum",
    total_col: str = "_total",
) -> DataFrame:
    """Add ``cum_col``, the inclusive running sum of ``weight`` (1 per row by
    default) over rows of the same ``keys`` sorted by ``order``, and
    ``total_col``, the sum over the whole group."""
    w: Column = F.col(weight) if weight else F.lit(1).cast("long")
    with_w = df.withColumn("_w", w)
    return running_aggregates(
        with_w, keys, order, {cum_col: ("_w", SUM)}, group_totals={total_col: cum_col}
    ).drop("_w")


def ordinal(df: DataFrame, keys: list[str], order: list[str], out: str = "position") -> DataFrame:
    """0-based rank of each row within its ``keys`` group by ``order``.

    ``keys + order`` must identify a row. Only those columns go through the
    range shuffle and the checkpoint; the ranks are joined back to the full
    rows afterwards, so wide rows (long text) are shuffled once by their key
    instead of being sorted and written to the checkpoint folder.
    """
    narrow = df.select(*keys, *order)
    ranked = (
        running_total(narrow, keys, order, cum_col="_cum", total_col="_group_rows")
        .select(*keys, *order, (F.col("_cum") - 1).cast("long").alias(out))
    )
    if set(df.columns) <= set(keys + order):
        return ranked
    return null_safe_join(df, ranked, keys + order)
