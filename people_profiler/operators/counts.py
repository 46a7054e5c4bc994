"""Frequency counts and cross-tabulations in long form."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from people_profiler.runtime import null_safe_join


def row_count(weight: str | None = None) -> Column:
    """Rows of a group; with ``weight`` each row counts as that many."""
    return F.sum(weight).cast("long") if weight else F.count(F.lit(1))


def count_by(
    df: DataFrame, keys: list[str], drop_null: list[str] | None = None, weight: str | None = None
) -> DataFrame:
    """Rows per combination of ``keys``; rows with NULL in ``drop_null`` are
    left out first (NULL in other keys is a group of its own).

    With ``weight`` each row counts as that many rows, so tables of counts
    (for example streamed combination counts) roll up the same way."""
    rows = df
    for c in drop_null or []:
        rows = rows.where(F.col(c).isNotNull())
    return rows.groupBy(*keys).agg(row_count(weight).alias("n"))


def crosstab(
    df: DataFrame, by: list[str], row: str, column: str, fill_zero: bool, weight: str | None = None
) -> DataFrame:
    """Full grid of ``row`` x ``column`` values seen within each ``by`` group,
    with the number of rows having both values. A pair that never occurs has
    n = 0 when ``fill_zero`` is set, else NULL. NULL values are left out.
    """
    counts = count_by(df, by + [row, column], drop_null=[row, column], weight=weight)
    rows = counts.select(*by, row).distinct()
    cols = counts.select(*by, column).distinct()
    if not by:
        raise ValueError("crosstab needs at least one grouping column")
    grid = null_safe_join(rows, cols, by)
    out = null_safe_join(grid, counts, by + [row, column], "left")
    n = F.coalesce(F.col("n"), F.lit(0)) if fill_zero else F.col("n")
    return out.select(*by, row, column, n.cast("long").alias("n"))
