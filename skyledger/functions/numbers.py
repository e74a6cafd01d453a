"""Null handling, rounding and aggregates that stay well defined on constant or empty groups."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Differences within this tolerance are treated as floating-point error.
EPSILON = 1e-9


def present(value: Column | str) -> Column:
    """Replace NaN with null. Spark's aggregates skip nulls but propagate NaN."""
    return F.nanvl(value, F.lit(None).cast("double"))


def zero_filled(value: Column | str) -> Column:
    """Replace null, NaN and negative zero with zero."""
    return F.coalesce(present(value), F.lit(0.0)) + 0.0


def to_hundredths(value: Column) -> Column:
    """Round to two decimals as NumPy does: scale in double precision, round half to even, and scale back.

    Spark's ``round`` and ``bround`` use the decimal representation instead, and differ on values like 10.075.
    """
    return F.rint(value * 100) / 100 + 0.0


def snap_to_zero(value: Column) -> Column:
    """Replace values within ``EPSILON`` of zero with exactly zero."""
    return F.when(F.abs(value) <= EPSILON, 0.0).otherwise(value)


def floor_to(value: Column, step: Column | float) -> Column:
    """Round down to a multiple of ``step``. Spark's ``floor`` would saturate at 2^63."""
    nearest = F.rint(value / step)
    return (nearest - (nearest > value / step).cast("double")) * step + 0.0


def sum_hundredths(column: str) -> Column:
    """Sum two-decimal values as whole hundredths, so the result is exact regardless of summation order."""
    return F.sum(F.rint(F.col(column) * 100))


def exact_mean(column: str) -> Column:
    """Compute the mean of two-decimal values deterministically, regardless of partitioning."""
    return F.try_divide(sum_hundredths(column), F.count(column) * 100)


def varies(value: Column | str) -> Column:
    """Check whether a group has at least two distinct values.

    Comparing min and max is exact, whereas a variance merged across partitions can be nonzero for a constant group.
    """
    return F.min(value) < F.max(value)


def sample_stddev(value: Column | str) -> Column:
    """Compute the sample standard deviation: null for a single value and exactly zero for a constant group."""
    return F.when(varies(value), F.stddev_samp(value)).when(F.count(value) > 1, 0.0)


def pearson(a: Column | str, b: Column | str) -> Column:
    """Compute the Pearson correlation of two non-null columns; null if one is constant, where ``corr`` would fail."""
    coefficient = F.try_divide(F.covar_pop(a, b), F.stddev_pop(a) * F.stddev_pop(b))
    return F.when(varies(a) & varies(b), clamp(coefficient, -1.0, 1.0))


def clamp(value: Column, low: Column | float, high: Column | float) -> Column:
    """Clamp the value to ``[low, high]``, preserving nulls."""
    return F.when(value < low, low).when(value > high, high).otherwise(value)
