"""Entry points that fit each model to the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from skyledger.models import (
    clusters,
    components,
    forecasts,
    homogenization,
    imputation,
    levels,
    seasons,
)
from skyledger.sources.tables import read_history, read_table


def seasonal_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model each city's temperature as a level, a linear trend and an annual harmonic."""
    return seasons.seasonal_fit(read_history(spark, data_dir))


def measure_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the principal components of the six weather measures."""
    return components.compute_principal_components(read_history(spark, data_dir))


def climate_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the cities into five climate types."""
    return clusters.cluster_by_climate(read_history(spark, data_dir))


def adjusted_city_heat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each city's temperature level, adjusted for which months its history covers."""
    return levels.fit_temperature_levels(
        read_table(spark, data_dir, "cities"), read_history(spark, data_dir)
    )


def homogenize_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove artificial breaks from each city's monthly temperatures by comparing it with its neighbours."""
    return homogenization.homogenize_months(
        read_table(spark, data_dir, "cities"), read_history(spark, data_dir)
    )


def homogenized_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each city's warming trend before and after homogenization."""
    return homogenization.compare_raw_and_adjusted_trends(
        homogenize_series(spark, data_dir)
    )


def forecast_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return next-day temperature forecasts and observed values for the holdout period."""
    return forecasts.next_day_temperature(read_history(spark, data_dir))


def forecast_skill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each city's temperature forecasts against a persistence (previous-day) baseline."""
    return forecasts.compute_temperature_skill(forecast_temperature(spark, data_dir))


def predict_rainy_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return next-day rain probabilities and observed outcomes for the holdout period."""
    return forecasts.next_day_rain(read_history(spark, data_dir))


def impute_humidity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate humidity for days where it is missing, and for holdout days as validation."""
    return imputation.estimated_humidity(read_history(spark, data_dir))
