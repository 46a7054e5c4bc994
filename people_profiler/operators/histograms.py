"""Histograms with the two bin rules of the report and the comparison.

Both pre-aggregate to (group, value, count) before attaching the per-group
width, so the join only sees distinct values and the bin count is a partial
(map-side) aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from people_profiler.functions.binning import round_width, sturges_fd_bins
from people_profiler.operators.counts import row_count
from people_profiler.operators.quantiles import LINEAR, quantiles
from people_profiler.runtime import null_safe_join

RANGE_OVER_20 = "range"
SPREAD = "spread"


def round_width_histogram(
    df: DataFrame,
    width_keys: list[str],
    value: str,
    rough: str = RANGE_OVER_20,
    extra_keys: list[str] | None = None,
    with_density: bool = False,
) -> DataFrame:
    """Histogram on bins [i*w, (i+1)*w) with w the smallest 1, 2 or 5 times a
    power of ten strictly above a rough width (1 when that is 0).

    ``rough`` is ``"range"`` for (max - min) / 20, or ``"spread"`` for
    2 * population standard deviation / N^0.4. The width is shared by all
    rows of ``width_keys``; bins are counted per ``width_keys + extra_keys``.
    Only non-empty bins are returned: keys, bin_lo, bin_hi, n [, density].
    """
    extra = extra_keys or []
    vals = df.where(F.col(value).isNotNull())
    for k in extra:
        vals = vals.where(F.col(k).isNotNull())
    v = F.col(value).cast("double")
    stats = vals.groupBy(*width_keys).agg(
        F.min(v).alias("_min"),
        F.max(v).alias("_max"),
        F.count(F.lit(1)).alias("_N"),
        F.stddev_pop(v).alias("_sdp"),
    )
    if rough == RANGE_OVER_20:
        rough_w = (F.col("_max") - F.col("_min")) / F.lit(20.0)
    elif rough == SPREAD:
        rough_w = F.lit(2.0) * F.col("_sdp") / F.pow(F.col("_N").cast("double"), F.lit(0.4))
    else:
        raise ValueError(f"unknown rough width rule {rough}")
    widths = stats.select(*width_keys, round_width(rough_w).alias("_w"), "_N")
    counted = vals.groupBy(*width_keys, *extra, value).agg(F.count(F.lit(1)).alias("_cnt"))
    binned = null_safe_join(counted, widths, width_keys).withColumn(
        "_bin", F.floor(F.col(value).cast("double") / F.col("_w"))
    )
    out = binned.groupBy(*width_keys, *extra, "_bin", "_w", "_N").agg(F.sum("_cnt").alias("n"))
    cols = [
        *width_keys,
        *extra,
        (F.col("_bin") * F.col("_w")).alias("bin_lo"),
        ((F.col("_bin") + 1) * F.col("_w")).alias("bin_hi"),
        F.col("n").cast("long").alias("n"),
    ]
    if with_density:
        cols.append((F.col("n") / (F.col("_N") * F.col("_w"))).alias("density"))
    return out.select(*cols)


def auto_bins(df: DataFrame, keys: list[str], value: str, weight: str | None = None) -> DataFrame:
    """Per group: n, min, max, k equal bins and their width w (see
    :func:`sturges_fd_bins`); a group with zero range gets one bin of width 1
    centred on its value."""
    q = quantiles(df, keys, value, {"q1": 0.25, "q3": 0.75}, LINEAR, weight)
    rng = F.col("max") - F.col("min")
    k = sturges_fd_bins(F.col("n"), rng, F.col("q3") - F.col("q1"))
    return q.select(
        *keys,
        "n",
        "min",
        "max",
        k.alias("k"),
        F.when(rng > 0, rng / k).otherwise(F.lit(1.0)).alias("w"),
        F.when(rng > 0, F.col("min")).otherwise(F.col("min") - F.lit(0.5)).alias("origin"),
    )


def auto_histogram(df: DataFrame, keys: list[str], value: str, weight: str | None = None) -> DataFrame:
    """Equal-width histogram over [min, max] (last bin closed), empty bins
    included: keys, bin_index, bin_lo, bin_hi, n, plus the bin width ``w``."""
    bins = auto_bins(df, keys, value, weight)
    counted = (
        df.where(F.col(value).isNotNull())
        .groupBy(*keys, value)
        .agg(row_count(weight).alias("_cnt"))
    )
    number = F.col(value).cast("double")
    near = F.floor((number - F.col("origin")) / F.col("w")).cast("int")
    # Rounding in the division can miss by one; the edges given out decide.
    edge = lambda i: F.col("origin") + i * F.col("w")
    placed = near + F.when(number >= edge(near + 1), 1).when(number < edge(near), -1).otherwise(0)
    idx = F.least(placed, F.col("k") - 1)
    per_bin = (
        null_safe_join(counted, bins.select(*keys, "origin", "w", "k"), keys)
        .withColumn("bin_index", idx)
        .groupBy(*keys, "bin_index")
        .agg(F.sum("_cnt").alias("n"))
    )
    grid = bins.select(
        *keys, "origin", "w", F.explode(F.sequence(F.lit(0), F.col("k") - 1)).alias("bin_index")
    )
    return null_safe_join(grid, per_bin, keys + ["bin_index"], "left").select(
        *keys,
        F.col("bin_index").cast("int").alias("bin_index"),
        (F.col("origin") + F.col("bin_index") * F.col("w")).alias("bin_lo"),
        (F.col("origin") + (F.col("bin_index") + 1) * F.col("w")).alias("bin_hi"),
        F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n"),
        "w",
    )
