"""The two base views of the weather history used by the analyses.

*Facts* are the star schema's fact rows: duplicates are kept and missing measures are filled with zero. *Days*
are daily aggregates across all sources: one row per city and date, ignoring missing values.

Daily aggregation happens before any sorting, so a window over a city's days holds at most one row per
calendar date, regardless of how many input rows the city has.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from skyledger.functions.numbers import present
from skyledger.functions.times import year_and_month
from skyledger.plans.observations import (
    cleaned,
    filter_dated,
    filter_fact_eligible,
    with_derived_measures,
)
from skyledger.schemas import DAY_KEY, FACT_MEASURES, HOURLY_MEASURES

# Rainfall above this is non-zero when rounded to two decimals, so it counts as a rainy day in the star schema.
WET_DAY_THRESHOLD_MM = 0.005
MIN_DAYS_PER_MONTH = 20
MONTHS_PER_YEAR = 12


def facts(history: DataFrame) -> DataFrame:
    """Return one fact per eligible row, keyed by slug so a city whose coordinates changed is not counted twice."""
    return with_derived_measures(cleaned(filter_fact_eligible(history))).select(
        *DAY_KEY, "source", *FACT_MEASURES, "rainy_day"
    )


def days(history: DataFrame) -> DataFrame:
    """Aggregate by city and date: ``low``, ``high``, their midpoint ``temp``, ``rain`` and other measures' means."""
    daily = (
        filter_dated(history)
        .groupBy(*DAY_KEY)
        .agg(
            F.min(present("temp_min")).alias("low"),
            F.max(present("temp_max")).alias("high"),
            F.max(present("precipitation")).alias("rain"),
            *(F.avg(present(measure)).alias(measure) for measure in HOURLY_MEASURES),
        )
    )
    return daily.withColumn("temp", (F.col("low") + F.col("high")) / 2)


def get_non_null_days(history: DataFrame, col_name: str) -> DataFrame:
    """Return the daily aggregates where ``col_name`` is not null."""
    return days(history).filter(F.col(col_name).isNotNull())


def covered_months(history: DataFrame) -> DataFrame:
    """Return the mean ``temp`` for each city, ``year`` and ``month`` with sufficient data coverage."""
    return compute_monthly_means(days(history))


def compute_monthly_means(daily: DataFrame) -> DataFrame:
    """Average daily ``temp`` by city and month, keeping months with at least ``MIN_DAYS_PER_MONTH`` values."""
    by_city_month = daily.groupBy("city_slug", *year_and_month())
    means = by_city_month.agg(
        F.avg("temp").alias("temp"), F.count("temp").alias("days")
    )
    return means.filter(F.col("days") >= MIN_DAYS_PER_MONTH).drop("days")


def month_index() -> Column:
    """Combine ``year`` and ``month`` into a sequential month index named ``period``."""
    return (F.col("year") * MONTHS_PER_YEAR + F.col("month")).alias("period")


def build_temperature_profiles(history: DataFrame) -> DataFrame:
    """Build a ``profile`` of twelve monthly mean temperatures for each city with data in every calendar month."""
    means = F.array(
        *(
            F.avg(F.when(F.month("obs_date") == index + 1, F.col("temp")))
            for index in range(MONTHS_PER_YEAR)
        )
    )
    profiles = (
        get_non_null_days(history, "temp")
        .groupBy("city_slug")
        .agg(means.alias("profile"))
    )
    return profiles.filter(F.forall("profile", lambda mean: mean.isNotNull()))


def city_date_window(*partition_cols: Column | str) -> WindowSpec:
    """Return a date-ordered window partitioned by city and ``partition_cols``. Range frames count calendar days."""
    return Window.partitionBy("city_slug", *partition_cols).orderBy(
        F.unix_date("obs_date")
    )


def previous_day_value(value: Column | str, window: WindowSpec) -> Column:
    """Return the value on the previous calendar date, or null if the partition has no row for that date."""
    is_consecutive = F.datediff("obs_date", F.lag("obs_date").over(window)) == 1
    return F.when(is_consecutive, F.lag(value).over(window))


def rolling_sum(value: Column, num_days: int, offset: int = 0) -> Column:
    """Sum ``value`` per city over ``num_days`` calendar days, ending ``offset`` days from each row's date.

    Uses the difference of two cumulative sums, because a sliding frame would be re-aggregated for every row.
    """
    sum_through_end, sum_before_start = (
        F.sum(value).over(
            city_date_window().rangeBetween(Window.unboundedPreceding, end)
        )
        for end in (offset, offset - num_days)
    )
    return F.zeroifnull(sum_through_end) - F.zeroifnull(sum_before_start)
