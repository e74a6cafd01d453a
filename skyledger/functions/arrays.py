"""Helpers for expressions over short arrays and structs."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def make_struct(**fields: Column) -> Column:
    """Build a struct with one field per keyword argument."""
    return F.struct(*(value.alias(name) for name, value in fields.items()))


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once however often ``func`` references it."""
    return F.transform(F.array(value), lambda x: func(x))[0]


def array_sum(values: Column, func: Callable[[Column], Column] = lambda x: x) -> Column:
    """Sum an array of doubles, applying ``func`` to each element first."""
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + func(x))
