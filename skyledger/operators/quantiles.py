"""Exact grouped statistics computed from a frequency table, so that no group is held in memory."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def value_frequencies(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Build a frequency table with one row per key and distinct ``value``.

    Each row has the value's ``count``, the number of values ``below`` it, and the ``size`` and ``mean`` of its
    group. Counts are pre-aggregated before the shuffle, so a group's cost is bounded by its distinct values.
    """
    window = Window.partitionBy(*key).orderBy("value")
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    cumulative_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    group_size = F.sum("count").over(full_window)
    return (
        df.groupBy(*key, "value")
        .count()
        .withColumns(
            {
                "below": F.sum("count").over(cumulative_window) - F.col("count"),
                "size": group_size,
                "mean": F.sum(F.col("value") * F.col("count")).over(full_window)
                / group_size,
            }
        )
    )


def quantile(share: float) -> Column:
    """Aggregate ``value_frequencies`` rows into the interpolated value at position ``(size - 1) * share``."""
    position = (F.col("size") - 1) * share
    lower = F.max(F.when(F.col("below") <= F.floor(position), F.col("value")))
    upper = F.max(F.when(F.col("below") <= F.ceil(position), F.col("value")))
    return lower + (upper - lower) * F.max(position - F.floor(position))


def standard_deviation() -> Column:
    """Aggregate ``value_frequencies`` rows into the sample standard deviation (null for a single value)."""
    sum_of_squares = F.sum(F.pow(F.col("value") - F.col("mean"), 2) * F.col("count"))
    return F.sqrt(F.try_divide(sum_of_squares, F.max("size") - 1))
