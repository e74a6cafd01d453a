"""Streaming daily aggregates that handle late, duplicate and revised input."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from skyledger.functions.arrays import array_sum
from skyledger.functions.times import HOUR, to_calendar_date, to_epoch_micros
from skyledger.operators.rows import nan_to_null
from skyledger.schemas import DAY_KEY, HOURLY_MEASURES, MEASURES
from skyledger.sources.current import decode_readings_with_duplicates
from skyledger.sources.readings import LOAD_ORDER, hourly_means
from skyledger.sources.responses import deduplicate_responses
from skyledger.storage.table import Table, by_month, by_year
from skyledger.streaming.sinks import StreamConfig, upsert_changes

_MEANS_SCHEMA = "humidity double, pressure double, wind_speed double"
_CITY_DAY = ("city", "obs_date")
_HOURS_PER_DAY = 24


def hourly_means_table(spark: SparkSession, path: str) -> Table:
    """Return the table of daily means, partitioned by year because a single load may span many months."""
    return Table(
        spark,
        path,
        f"city string, obs_date date, hours bigint, {_MEANS_SCHEMA}",
        by_year("obs_date"),
        _CITY_DAY,
    )


def polled_days_table(spark: SparkSession, path: str) -> Table:
    """Return the table of daily poll summaries, partitioned by month because polls arrive within days."""
    min_max_schema = "temp_min double, temp_max double, max_rain_1h double"
    schema = f"city_slug string, obs_date date, readings bigint, {min_max_schema}, {_MEANS_SCHEMA}"
    return Table(spark, path, schema, by_month("obs_date"), DAY_KEY)


def follow_hourly_means(
    hourly: DataFrame, progress: StreamConfig, result: Table
) -> StreamingQuery:
    """Maintain ``daily_means`` incrementally, using the latest version of each hour and ignoring stale ones.

    The state has one row per city and day, with a slot for the latest version of each hour, so it does not
    grow when hours are refetched. Rare timestamps that are not on the hour keep their versions in a list.
    """
    version = F.struct("obs_ts", *LOAD_ORDER, *HOURLY_MEASURES)
    hour = F.when(F.pmod(to_epoch_micros("obs_ts"), F.lit(HOUR)) == 0, F.hour("obs_ts"))
    daily_df = (
        nan_to_null(hourly)
        .withColumns({"obs_date": to_calendar_date("obs_ts"), "hour": hour})
        .groupBy(*_CITY_DAY)
        .agg(
            F.array(
                *(
                    F.max(F.when(F.col("hour") == slot, version))
                    for slot in range(_HOURS_PER_DAY)
                )
            ).alias("slots"),
            F.sort_array(F.collect_set(F.when(F.col("hour").isNull(), version))).alias(
                "others"
            ),
        )
    )

    def is_latest(reading: Column, index: Column) -> Column:
        return ~reading["obs_ts"].eqNullSafe(F.get("others", index + 1)["obs_ts"])

    def mean(measure: str) -> Column:
        values = F.array_compact(F.col("used")[measure])
        return F.try_divide(array_sum(values), F.array_size(values)).alias(measure)

    latest_df = daily_df.withColumn(
        "used", F.concat(F.array_compact("slots"), F.filter("others", is_latest))
    )
    means_df = latest_df.select(
        *_CITY_DAY,
        F.array_size("used").cast("bigint").alias("hours"),
        *map(mean, HOURLY_MEASURES),
    )
    return upsert_changes(means_df, _CITY_DAY, result, progress)


def follow_polled_days(
    responses: DataFrame, progress: StreamConfig, result: Table
) -> StreamingQuery:
    """Maintain ``summarize_polls`` incrementally. The summary represents a day better than its first poll alone.

    The state holds each request ID and the running aggregates for each day.
    """
    readings = decode_readings_with_duplicates(responses).select(
        "request_id", *DAY_KEY, *MEASURES
    )
    return upsert_changes(summarize_polls(readings), DAY_KEY, result, progress)


def summarize_polls(readings: DataFrame) -> DataFrame:
    """Deduplicate readings by request, then compute the count, extremes and means per city and day."""
    return (
        deduplicate_responses(readings)
        .groupBy(*DAY_KEY)
        .agg(
            F.count("*").alias("readings"),
            F.min("temp_min").alias("temp_min"),
            F.max("temp_max").alias("temp_max"),
            F.max("precipitation").alias("max_rain_1h"),
            *hourly_means(),
        )
    )
