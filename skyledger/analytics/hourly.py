"""Intraday weather analyses, based on the latest version of each hourly reading."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyledger.functions.times import HOUR, to_epoch_micros
from skyledger.operators.runs import run_number
from skyledger.schemas import HOURLY_MEASURES
from skyledger.sources.readings import hourly_means, newest_hours

QUANTILES = {"p05": 0.05, "p50": 0.5, "p95": 0.95, "p99": 0.99}
# A KLL sketch of this size has a rank error below 0.15% at 99% confidence, and is exact for smaller inputs.
_SKETCH_SIZE = 2000


def aggregate_by_hour_of_day(hourly: DataFrame) -> DataFrame:
    """Compute mean humidity, pressure and wind speed, and maximum wind speed, by city and UTC hour."""
    by_city_hour = newest_hours(hourly).groupBy(
        "city", F.hour("obs_ts").alias("utc_hour")
    )
    return by_city_hour.agg(
        F.count("*").alias("hours"),
        *hourly_means(),
        F.max("wind_speed").alias("max_wind")
    )


def find_pressure_drops(hourly: DataFrame, min_drop_hpa: float = 10.0) -> DataFrame:
    """Find runs of consecutive hours where pressure is at least ``min_drop_hpa`` lower than 24 hours earlier.

    Readings are deduplicated first, so a city's window holds one row per hour however often it was fetched.
    """
    time_window = Window.partitionBy("city").orderBy("instant")
    pressure_24h_ago = F.max("pressure").over(
        time_window.rangeBetween(-24 * HOUR, -24 * HOUR)
    )
    pressure_drops = (
        newest_hours(hourly.drop("humidity"))
        .withColumn("instant", to_epoch_micros("obs_ts"))
        .withColumn("fall", pressure_24h_ago - F.col("pressure"))
        .filter(F.col("fall") >= min_drop_hpa)
        .withColumn(
            "follows", F.col("instant") - F.lag("instant").over(time_window) == HOUR
        )
        .withColumn("episode", run_number(F.col("follows"), time_window))
    )
    episodes = pressure_drops.groupBy("city", "episode").agg(
        F.min("obs_ts").alias("start_ts"),
        F.max("obs_ts").alias("end_ts"),
        F.count("*").alias("hours"),
        F.max("fall").alias("max_fall"),
        F.max("wind_speed").alias("max_wind"),
    )
    return episodes.drop("episode")


def estimate_quantiles(hourly: DataFrame) -> DataFrame:
    """Compute approximate quantiles of each hourly measure, per city and overall (null ``city``).

    Each estimate is an observed value with a small rank error. One bounded-size KLL sketch is built per city
    and measure, and the overall quantiles come from merging those sketches.
    """
    # Deduplication spreads a city's rows across partitions. Repartition by city to avoid a partial sketch per row.
    city_sketches = (
        newest_hours(hourly)
        .repartition("city")
        .groupBy("city")
        .agg(
            *(
                F.kll_sketch_agg_double(measure, _SKETCH_SIZE).alias(measure)
                for measure in HOURLY_MEASURES
            )
        )
    )
    sketches = city_sketches.unpivot("city", list(HOURLY_MEASURES), "measure", "sketch")
    merged = sketches.groupingSets(
        [["city", "measure"], ["measure"]], "city", "measure"
    ).agg(F.kll_merge_agg_double("sketch", _SKETCH_SIZE).alias("sketch"))
    non_empty = merged.withColumn("hours", F.kll_sketch_get_n_double("sketch")).filter(
        F.col("hours") > 0
    )
    estimates = F.kll_sketch_get_quantile_double(
        "sketch", F.lit(list(QUANTILES.values()))
    )
    return non_empty.select(
        "city",
        "measure",
        "hours",
        *(estimates[i].alias(name) for i, name in enumerate(QUANTILES))
    )
