"""Bin-width rules used by the histograms."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_width(rough: Column) -> Column:
    """Smallest 1, 2 or 5 times a power of ten strictly above ``rough``; 1 if
    ``rough`` is 0.

    Candidates are taken around the decade of ``rough`` so that rounding in
    ``log10`` cannot pick the wrong one.
    """
    k = F.floor(F.log10(rough))
    cands = [
        F.lit(float(m)) * F.pow(F.lit(10.0), k + F.lit(j))
        for j in (-1, 0, 1)
        for m in (1, 2, 5)
    ] + [F.pow(F.lit(10.0), k + F.lit(2))]
    smallest = F.least(*[F.when(c > rough, c) for c in cands])
    return F.when(rough <= 0, F.lit(1.0)).otherwise(smallest)


def sturges_fd_bins(n: Column, value_range: Column, iqr: Column) -> Column:
    """Number of equal bins: ceil(range / target), target the smaller of the
    Sturges and Freedman-Diaconis widths (Sturges alone when the IQR is 0);
    one bin when the range is 0."""
    sturges = value_range / (F.log2(n.cast("double")) + F.lit(1.0))
    fd = F.lit(2.0) * iqr / F.pow(n.cast("double"), F.lit(1.0 / 3.0))
    target = F.when(iqr > 0, F.least(sturges, fd)).otherwise(sturges)
    return F.when(value_range > 0, F.ceil(value_range / target).cast("int")).otherwise(F.lit(1))
