"""Time series aggregates for the dashboard, computed from the fact rows."""

from itertools import product

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyledger.analytics.series import facts
from skyledger.functions.numbers import exact_mean, sum_hundredths
from skyledger.functions.times import year_and_month

_SOURCE_LEVELS = (["source"], [])
_TIME_LEVELS = (["year", "month"], ["year"], [])
_DRILL_COLUMNS = ("source", "year", "month")
_ROLLUP_AGGREGATES = {
    "facts": F.sum,
    "temp_hundredths": F.sum,
    "lowest_temp": F.min,
    "highest_temp": F.max,
    "rain_hundredths": F.sum,
    "rainy_days": F.sum,
}


def aggregate_by_month(history: DataFrame) -> DataFrame:
    """Aggregate temperature and rainfall by city and month, with the prior year's temperature for that month."""
    monthly = (
        facts(history)
        .groupBy("city_slug", *year_and_month())
        .agg(
            F.count("*").alias("facts"),
            exact_mean("temp_mean").alias("mean_temp"),
            (sum_hundredths("precipitation") / 100).alias("total_precipitation"),
            F.sum("rainy_day").alias("rainy_days"),
        )
    )
    prior_year_window = (
        Window.partitionBy("city_slug", "month").orderBy("year").rangeBetween(-1, -1)
    )
    return monthly.withColumn(
        "last_year_temp", F.max("mean_temp").over(prior_year_window)
    )


def build_drilldown_rollup(history: DataFrame) -> DataFrame:
    """Roll up metrics with and without city and source, at monthly, yearly and all-time grain.

    Dimensions outside a row's grouping set are null. Fact rows are pre-aggregated by month before the
    grouping sets are expanded. The all-city levels are built from the per-city ones, so cities can be
    counted without a distinct count.
    """
    monthly = (
        facts(history)
        .groupBy("city_slug", "source", *year_and_month())
        .agg(
            F.count("*").alias("facts"),
            sum_hundredths("temp_mean").alias("temp_hundredths"),
            F.min("temp_min").alias("lowest_temp"),
            F.max("temp_max").alias("highest_temp"),
            sum_hundredths("precipitation").alias("rain_hundredths"),
            F.sum("rainy_day").alias("rainy_days"),
        )
    )
    agg_exprs = [
        agg_fn(name).alias(name) for name, agg_fn in _ROLLUP_AGGREGATES.items()
    ]
    keys = ("city_slug", *_DRILL_COLUMNS)
    city_grouping_sets = [
        ["city_slug", *source, *time]
        for source, time in product(_SOURCE_LEVELS, _TIME_LEVELS)
    ]
    per_city = monthly.groupingSets(city_grouping_sets, *keys).agg(*agg_exprs)
    rollup = per_city.groupingSets([keys, _DRILL_COLUMNS], *keys).agg(
        F.count("*").alias("cities"), *agg_exprs
    )
    return rollup.select(
        *keys,
        "facts",
        "cities",
        (F.col("temp_hundredths") / (F.col("facts") * 100)).alias("mean_temp"),
        "lowest_temp",
        "highest_temp",
        (F.col("rain_hundredths") / 100).alias("total_precipitation"),
        "rainy_days",
    )


def publish_drilldown_rollup(history: DataFrame, path: str) -> DataFrame:
    """Write a Parquet snapshot of the dashboard rollup to a new directory and read it back."""
    rollup = build_drilldown_rollup(history)
    rollup.write.parquet(path)
    return history.sparkSession.read.schema(rollup.schema).parquet(path)
