"""Data quality checks on the stored history, including reconciliation with the star schema."""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.functions.names import star_name
from skyledger.functions.numbers import present, zero_filled
from skyledger.operators.date_sets import date_block, date_mask
from skyledger.operators.rows import (
    stack_variants,
    with_columns_evaluated_once,
    nan_to_null,
)
from skyledger.operators.runs import run_number
from skyledger.plans.observations import cleaned, filter_dated, filter_fact_eligible
from skyledger.plans.star import CITY_KEY, distinct_city_locations
from skyledger.schemas import COORDINATES, DAY_KEY, KNOWN_SOURCES, MEASURES

# Physically plausible (min, max) bounds for each measure.
PLAUSIBLE_RANGES = {
    "temp_min": (-90.0, 60.0),
    "temp_max": (-90.0, 60.0),
    "precipitation": (0.0, math.inf),
    "humidity": (0.0, 100.0),
    "pressure": (850.0, 1100.0),
    "wind_speed": (0.0, math.inf),
}


def null_if_implausible(value: Column, measure: str) -> Column:
    """Return ``value``, or null if it is outside the plausible range for ``measure``."""
    return F.when(value.between(*PLAUSIBLE_RANGES[measure]), value)


def plausible_temp() -> Column:
    """Return the mean of the daily ``low`` and ``high`` temperatures, or null if either is implausible."""
    return (
        null_if_implausible(F.col("low"), "temp_min")
        + null_if_implausible(F.col("high"), "temp_max")
    ) / 2


def find_rule_violations(history: DataFrame) -> DataFrame:
    """Return one row per stored row and violated plausibility ``rule``, with the invalid ``value``."""
    violations = {
        measure: F.when(~present(measure).between(*bounds), F.col(measure))
        for measure, bounds in PLAUSIBLE_RANGES.items()
    }
    violations["min_above_max"] = F.when(
        present("temp_min") > present("temp_max"), F.col("temp_min")
    )
    invalid_rows = history.filter(F.coalesce(*violations.values()).isNotNull())
    rules = stack_variants(
        "rule", {rule: {"value": value} for rule, value in violations.items()}
    )
    return invalid_rows.select(*DAY_KEY, "source", rules).filter(
        F.col("value").isNotNull()
    )


def measure_zero_fill_bias(history: DataFrame) -> DataFrame:
    """Count missing values per city and measure, and compute the mean with and without zero-filling."""

    def summarize_measure(measure: str) -> Column:
        return F.struct(
            F.lit(measure).alias("measure"),
            F.count("*").alias("row_count"),
            (F.count("*") - F.count(present(measure))).alias("missing"),
            F.avg(present(measure)).alias("mean_present"),
            F.avg(zero_filled(measure)).alias("mean_filled"),
        )

    city_stats = (
        filter_fact_eligible(history)
        .groupBy("city_slug")
        .agg(F.array(*map(summarize_measure, MEASURES)).alias("measures"))
    )
    return city_stats.select("city_slug", F.inline("measures"))


def location_periods(history: DataFrame) -> DataFrame:
    """Return each city's coordinates as SCD Type 2 periods from ``valid_from`` to ``valid_to`` (exclusive).

    ``valid_to`` is null for the latest period. A date with multiple coordinate pairs uses the smallest.
    Returning to an earlier location starts a new period.
    """
    with_coordinates = nan_to_null(filter_dated(history)).dropna(subset=COORDINATES)
    daily_locations = with_coordinates.groupBy(*DAY_KEY).agg(
        F.min(F.struct(*COORDINATES)).alias("place")
    )
    date_window = Window.partitionBy("city_slug").orderBy("obs_date")
    periods = (
        daily_locations.withColumn(
            "stayed", F.col("place") == F.lag("place").over(date_window)
        )
        .withColumn("period", run_number(F.col("stayed"), date_window))
        .groupBy("city_slug", "period", "place.latitude", "place.longitude")
        .agg(F.min("obs_date").alias("valid_from"), F.count("*").alias("days"))
    )
    valid_to = F.lead("valid_from").over(
        Window.partitionBy("city_slug").orderBy("valid_from")
    )
    return periods.select(
        "city_slug", "valid_from", valid_to.alias("valid_to"), *COORDINATES, "days"
    )


def reconcile_with_star(history: DataFrame) -> DataFrame:
    """Count the rows per slug that the star schema would drop, keep as duplicates or fan out, without building it."""
    is_usable = F.col("obs_date").isNotNull() & F.col("source").isin(*KNOWN_SOURCES)
    count_exprs = {
        "stored_rows": F.count("*"),
        "undated_rows": F.count_if(F.col("obs_date").isNull()),
        "usable_rows": F.count_if(is_usable),
        "usable_dates": F.bit_count(date_mask(is_usable)),
    }
    block_counts = history.groupBy("city_slug", date_block()).agg(
        *(expr.alias(name) for name, expr in count_exprs.items())
    )
    slug_counts = block_counts.groupBy("city_slug").agg(
        *(F.sum(name).alias(name) for name in count_exprs)
    )
    dim_city_counts = (
        distinct_city_locations(cleaned(history))
        .select(*CITY_KEY)
        .distinct()
        .groupBy("city")
        .count()
    )
    joined = (
        with_columns_evaluated_once(slug_counts, city=star_name("city_slug"))
        .join(dim_city_counts, "city", "left")
        .fillna({"count": 0})
    )
    return joined.select(
        "city_slug",
        "stored_rows",
        "undated_rows",
        (F.col("stored_rows") - F.col("undated_rows") - F.col("usable_rows")).alias(
            "unknown_source_rows"
        ),
        (F.col("usable_rows") - F.col("usable_dates")).alias("surplus_rows"),
        F.col("count").alias("city_rows"),
        (F.col("usable_rows") * F.col("count")).alias("fact_rows"),
    )
