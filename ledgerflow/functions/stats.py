"""Exact order statistics over bounded arrays.

The option screen scores each contract against at most a few dozen daily
observations, so its statistics are computed on a sorted array per symbol
with higher-order functions: one aggregation, no Python, no extra shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def sorted_median(values: Column) -> Column:
    """Median of an ascending numeric array: middle value, or the mean of the
    middle two for an even size; 0.0 for an empty array."""
    n = F.size(values)
    half = (n / 2).cast("int")
    odd = F.element_at(values, half + 1).cast("double")
    even = (F.element_at(values, half) + F.element_at(values, half + 1)) / F.lit(2.0)
    return (F.when(n == 0, F.lit(0.0))
            .when(n % 2 == 1, odd)
            .otherwise(even.cast("double")))


def median_abs_deviation(values: Column, median: Column) -> Column:
    """Unscaled median of ``|v - median|`` over an array; 0.0 when empty."""
    deviations = F.array_sort(F.transform(values, lambda v: F.abs(v - median)))
    return sorted_median(deviations)


def nearest_rank(values: Column, pct: float) -> Column:
    """Nearest-rank percentile of an ascending array, never interpolated.

    The 0-based index is ``ceil(pct / 100 * n) - 1`` clamped to ``0 .. n-1``;
    an empty array gives 0.0.
    """
    n = F.size(values)
    idx = F.ceil(F.lit(pct / 100.0) * n.cast("double")).cast("int") - 1
    idx = F.greatest(F.lit(0), F.least(idx, n - 1))
    return F.when(n == 0, F.lit(0.0)).otherwise(
        F.element_at(values, idx + 1).cast("double"))
