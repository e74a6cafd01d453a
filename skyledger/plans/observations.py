"""Transform stored rows into observations, the cleaned input for the star schema and the comparisons.

Measures are filled and rounded to two decimals before others are derived, so 0.004 mm is not a rainy day.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions.numbers import present, to_hundredths, zero_filled
from skyledger.schemas import (
    COORDINATES,
    CURRENT_SOURCE,
    HISTORY_COLUMNS,
    KMH_PER_MS,
    KNOWN_SOURCES,
    MEASURES,
)
from skyledger.sources.history_csv import file_has_column


def filter_dated(history: DataFrame) -> DataFrame:
    return history.filter(F.col("obs_date").isNotNull())


def filter_fact_eligible(history: DataFrame) -> DataFrame:
    """Return the rows eligible for the fact table: those with a date and one of the two known sources."""
    return filter_dated(history).filter(F.col("source").isin(*KNOWN_SOURCES))


def cleaned(history: DataFrame) -> DataFrame:
    """Drop undated rows, fill missing numeric values with zero and round the measures to two decimals."""
    measures = {name: to_hundredths(zero_filled(name)) for name in MEASURES}
    return _filter_dated_and_fill_coordinates(history).withColumns(measures)


def harmonized(history: DataFrame) -> DataFrame:
    """Clean the history as ``cleaned`` does, but leave missing measures null and convert wind speeds to km/h."""
    measures = {name: present(name) for name in MEASURES}
    measures["wind_speed"] *= F.when(
        F.col("source") == CURRENT_SOURCE, KMH_PER_MS
    ).otherwise(1.0)
    return _filter_dated_and_fill_coordinates(history).withColumns(
        {name: to_hundredths(value) for name, value in measures.items()}
    )


def clean_lines(lines: DataFrame) -> DataFrame:
    """Fill and round parsed CSV lines as ``cleaned`` does, taking the city name from the file name.

    Columns that are absent from a file stay null.
    """
    filled = {
        name: F.when(file_has_column(name), zero_filled(name))
        for name in (*MEASURES, *COORDINATES)
    }
    measures = {name: to_hundredths(filled[name]) for name in MEASURES}
    return lines.withColumns(filled | measures | {"city": F.col("title")}).select(
        *HISTORY_COLUMNS
    )


def with_derived_measures(observations: DataFrame) -> DataFrame:
    """Add ``temp_mean`` (midpoint of ``temp_min`` and ``temp_max``) and ``rainy_day`` (1 if precipitation > 0)."""
    return observations.withColumns(
        {
            "temp_mean": to_hundredths((F.col("temp_min") + F.col("temp_max")) / 2),
            "rainy_day": (F.col("precipitation") > 0).cast("int"),
        }
    )


def _filter_dated_and_fill_coordinates(history: DataFrame) -> DataFrame:
    return filter_dated(history).withColumns(
        {name: zero_filled(name) for name in COORDINATES}
    )
