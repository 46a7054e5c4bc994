"""Reusable DataFrame operators: counts and cross-tabs, distributed running totals, exact quantiles, histograms and densities."""
