"""Deduplicate and aggregate decoded archive readings. Loads can overlap and revise earlier values."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions.times import to_calendar_date
from skyledger.operators.rows import (
    repartition_to_fit_memory,
    last_per_key,
    nan_to_null,
)
from skyledger.schemas import ARCHIVE_SOURCE, COORDINATES, HOURLY_MEASURES, MEASURES

LOAD_ORDER = ("fetched_at", "load_id")

_CITY_DAY = ("city", "obs_date")


def newest_hours(hourly_df: DataFrame) -> DataFrame:
    """Return the row from the latest load for each city and hour, even if its values are null."""
    return _latest_hourly_with_date(hourly_df).drop("obs_date")


def latest_daily_readings(daily_df: DataFrame) -> DataFrame:
    """Return the row from the latest load for each city and day, even if its values are null."""
    return _keep_latest_load(daily_df)


def hourly_means() -> list[Column]:
    """Return a mean aggregate expression for each hourly measure, ignoring nulls per measure."""
    return [F.avg(measure).alias(measure) for measure in HOURLY_MEASURES]


def daily_means(hourly_df: DataFrame) -> DataFrame:
    """Compute mean humidity, pressure and wind speed per city and UTC day, with no minimum ``hours`` count."""
    grouped = _latest_hourly_with_date(hourly_df).groupBy(*_CITY_DAY)
    return grouped.agg(F.count("*").alias("hours"), *hourly_means())


def combine_feeds(daily_df: DataFrame, hourly_df: DataFrame) -> DataFrame:
    """Left join the latest daily reading per city and day with the means of that day's hourly readings."""
    joined_df = latest_daily_readings(daily_df).join(
        daily_means(hourly_df), ["city", "obs_date"], "left"
    )
    source = F.lit(ARCHIVE_SOURCE).alias("source")
    return joined_df.select(
        "city", "obs_date", "load_id", "fetched_at", *MEASURES, source, *COORDINATES
    )


def _latest_hourly_with_date(hourly_df: DataFrame) -> DataFrame:
    return _keep_latest_load(
        hourly_df.withColumn("obs_date", to_calendar_date("obs_ts")), "obs_ts"
    )


def _keep_latest_load(readings: DataFrame, *extra_keys: str) -> DataFrame:
    # Partition by city and day so that deduplication and the daily aggregation share one shuffle.
    repartitioned_df = repartition_to_fit_memory(readings, _CITY_DAY)
    return nan_to_null(
        last_per_key(repartitioned_df, (*_CITY_DAY, *extra_keys), LOAD_ORDER)
    )
