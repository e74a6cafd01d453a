"""Helpers for dates and timezone-naive UTC timestamps. Nothing here depends on the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from skyledger.functions.arrays import bind

SECOND = 1_000_000
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE

# The only accepted formats. A plain cast would also accept ``2020`` or ``2020-1-1 x``.
DAY_PATTERN = r"(?!0000)\d{4}-\d{2}-\d{2}"
MINUTE_PATTERN = DAY_PATTERN + r"T\d{2}:\d{2}"


def parse_date(text: Column) -> Column:
    """Parse a ``yyyy-MM-dd`` date, returning null if it is invalid."""
    return F.when(text.rlike(rf"\A{DAY_PATTERN}\z"), text.try_cast("date"))


def parse_times(texts: Column, pattern: str) -> Column:
    """Parse an array of strings as timestamps; return null unless all are valid and match ``pattern``."""
    # One regex match over the joined strings is several times cheaper than one per element.
    matches_pattern = F.array_join(texts, ",", "?").rlike(rf"\A(?:{pattern},?)*+\z")
    timestamps = F.when(matches_pattern, texts.try_cast("array<timestamp_ntz>"))
    return bind(
        timestamps, lambda parsed: F.when(F.forall(parsed, F.isnotnull), parsed)
    )


def to_calendar_date(timestamp_column: str) -> Column:
    """Return the calendar date of a timestamp."""
    return F.col(timestamp_column).cast("date")


def to_epoch_micros(timestamp_column: str) -> Column:
    """Convert a timestamp to microseconds since the Unix epoch. ``MINUTE`` and ``HOUR`` use the same unit.

    ``unix_micros`` would convert through the session time zone and be affected by its daylight-saving transitions.
    """
    elapsed = F.col(timestamp_column) - F.lit("1970-01-01").cast("timestamp_ntz")
    # Casting an interval truncates to whole seconds. A decimal cast would keep the fraction, but is far slower.
    seconds = elapsed.cast("bigint")
    return seconds * SECOND + (
        (elapsed - seconds.cast("interval second")) * SECOND
    ).cast("bigint")


def year_and_month(date_column: str = "obs_date") -> list[Column]:
    """Extract ``year`` and ``month`` columns from a date."""
    return [F.year(date_column).alias("year"), F.month(date_column).alias("month")]
