"""City rankings and comparisons by temperature, stability and variability."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.analytics.series import (
    previous_day_value,
    get_non_null_days,
    facts,
    city_date_window,
)
from skyledger.functions.numbers import exact_mean, sample_stddev, sum_hundredths
from skyledger.operators.numbering import with_ranks
from skyledger.operators.rows import top_n_per_key
from skyledger.schemas import DAY_KEY, FACT_MEASURES


def rank_by_mean_temperature(history: DataFrame) -> DataFrame:
    """Compute each city's mean and maximum temperature from its fact rows and rank by the mean, hottest first."""
    city_stats = (
        facts(history)
        .groupBy("city_slug")
        .agg(
            F.count("*").alias("facts"),
            exact_mean("temp_mean").alias("mean_temp"),
            F.max("temp_max").alias("highest_temp"),
        )
    )
    return with_ranks(city_stats, {"heat_rank": -F.col("mean_temp")})


def rank_by_stability(history: DataFrame) -> DataFrame:
    """Rank cities by mean absolute day-over-day temperature change, most stable first.

    Changes across date gaps are ignored. A city without two consecutive dates gets a null change and rank.
    """
    daily_temps = (
        facts(history).groupBy(*DAY_KEY).agg(exact_mean("temp_mean").alias("temp"))
    )
    changes = daily_temps.withColumn(
        "change", F.abs(F.col("temp") - previous_day_value("temp", city_date_window()))
    )
    city_stats = changes.groupBy("city_slug").agg(
        F.count("change").alias("day_pairs"), F.avg("change").alias("mean_change")
    )
    return with_ranks(city_stats, {"stability_rank": F.col("mean_change")})


def compute_variability(history: DataFrame) -> DataFrame:
    """Compute each city's standard deviation per measure, mean daily temperature range and share of rainy rows."""
    total_range = sum_hundredths("temp_max") - sum_hundredths("temp_min")
    return (
        facts(history)
        .groupBy("city_slug")
        .agg(
            F.count("*").alias("facts"),
            *(
                sample_stddev(measure).alias(f"sd_{measure}")
                for measure in FACT_MEASURES
            ),
            (total_range / (F.count("*") * 100)).alias("mean_range"),
            F.avg("rainy_day").alias("rainy_share"),
        )
    )


def build_yearly_scorecard(history: DataFrame, min_days: int = 300) -> DataFrame:
    """For each year, rank cities with at least ``min_days`` days of data by heat, stability and variability."""
    daily = get_non_null_days(history, "temp").withColumn("year", F.year("obs_date"))
    changes = daily.withColumn(
        "change",
        F.abs(F.col("temp") - previous_day_value("temp", city_date_window("year"))),
    )
    yearly_stats = changes.groupBy("city_slug", "year").agg(
        F.count("*").alias("days"),
        F.avg("temp").alias("mean_temp"),
        F.avg("change").alias("mean_change"),
        sample_stddev("temp").alias("sd_temp"),
    )
    sort_keys = {
        "heat_rank": -F.col("mean_temp"),
        "stability_rank": F.col("mean_change"),
        "variability_rank": -F.col("sd_temp"),
    }
    return with_ranks(
        yearly_stats.filter(F.col("days") >= min_days), sort_keys, within=["year"]
    )


def get_hottest_cities_by_day(history: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each date's ``top_n`` cities by maximum temperature, with the number of ``cities`` reporting one."""
    highs = get_non_null_days(history, "high").select(*DAY_KEY, "high")
    top_cities = top_n_per_key(
        highs, ["obs_date"], [F.desc("high"), "city_slug"], top_n
    )
    city_counts = highs.groupBy("obs_date").agg(F.count("*").alias("cities"))
    return top_cities.join(city_counts, "obs_date").select(
        "obs_date", "place", "city_slug", "high", "cities"
    )
