"""Detect gaps in the daily series, list the ranges to backfill and interpolate short gaps.

Both jobs derive each gap from its boundary dates, which avoids generating a date spine per city.
"""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.functions.names import slug_of
from skyledger.functions.numbers import snap_to_zero, present
from skyledger.operators.date_sets import (
    date_block,
    date_mask,
    date_runs,
    days_in_range,
)
from skyledger.operators.skew import salted_join
from skyledger.plans.observations import filter_dated
from skyledger.schemas import ARCHIVE_END, ARCHIVE_SOURCE, ARCHIVE_START, DAY_KEY

# Precipitation is excluded because it does not vary smoothly from day to day.
SMOOTH_MEASURES = ("temp_min", "temp_max", "humidity", "pressure", "wind_speed")


def find_missing_ranges(
    cities: DataFrame,
    history: DataFrame,
    start: date = ARCHIVE_START,
    end: date = ARCHIVE_END,
) -> DataFrame:
    """Return the date ranges from ``start`` to ``end`` with no archive rows, for each registered city."""
    slugs = cities.select("city", slug_of("city").alias("city_slug"))
    archive_rows = history.filter(
        (F.col("source") == ARCHIVE_SOURCE) & F.col("obs_date").between(start, end)
    )
    # A sentinel date just after the range closes each city's trailing gap, even if the city has no history.
    sentinels = slugs.select(
        "city_slug", F.lit(end + timedelta(days=1)).alias("obs_date")
    )
    blocks = (
        archive_rows.select(*DAY_KEY)
        .unionByName(sentinels)
        .groupBy("city_slug", date_block())
    )
    previous_end = F.lag("end_date").over(
        Window.partitionBy("city_slug").orderBy("start_date")
    )
    gaps = date_runs(blocks.agg(date_mask().alias("mask")), ["city_slug"]).select(
        "city_slug",
        F.coalesce(F.date_add(previous_end, 1), F.lit(start)).alias("hole_start"),
        F.date_sub("start_date", 1).alias("hole_end"),
    )
    ranges = gaps.toDF("city_slug", "start_date", "end_date").withColumn(
        "days", days_in_range()
    )
    return salted_join(slugs, ranges.filter(F.col("days") > 0), ["city_slug"]).drop(
        "city_slug"
    )


def interpolate_history(history: DataFrame, max_gap_days: int = 7) -> DataFrame:
    """Linearly interpolate each measure across gaps of up to ``max_gap_days`` between two observed days."""
    days = (
        filter_dated(history)
        .groupBy(*DAY_KEY)
        .agg(*(F.avg(present(name)).alias(name) for name in SMOOTH_MEASURES))
    )
    return interpolate_gaps(days, max_gap_days)


def interpolate_gaps(days: DataFrame, max_gap_days: int = 7) -> DataFrame:
    """Like ``interpolate_history``, but for input that already has one row per city and date and no NaNs."""
    preceding_window = (
        Window.partitionBy("city_slug")
        .orderBy("obs_date")
        .rowsBetween(Window.unboundedPreceding, -1)
    )

    def find_preceding_gap(measure: str) -> Column:
        observed_date = F.when(F.col(measure).isNotNull(), F.col("obs_date"))
        return F.struct(
            F.lit(measure).alias("measure"),
            (
                F.datediff(observed_date, F.max(observed_date).over(preceding_window))
                - 1
            ).alias("gap_days"),
            F.last(measure, ignorenulls=True).over(preceding_window).alias("opening"),
            F.col(measure).alias("closing"),
        )

    gaps = (
        days.select(
            *DAY_KEY, F.array(*map(find_preceding_gap, SMOOTH_MEASURES)).alias("gaps")
        )
        .select(*DAY_KEY, F.inline("gaps"))
        .filter(F.col("gap_days").between(1, max_gap_days))
        .withColumn("days_back", F.explode(F.sequence(F.lit(1), "gap_days")))
    )
    daily_change = (F.col("closing") - F.col("opening")) / (F.col("gap_days") + 1)
    return gaps.select(
        "city_slug",
        "measure",
        F.date_sub("obs_date", "days_back").alias("obs_date"),
        snap_to_zero(F.col("closing") - daily_change * F.col("days_back")).alias(
            "value"
        ),
        "gap_days",
    )
