"""Entry points that run each analysis on the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from skyledger.analytics import (
    comparisons,
    dashboard,
    exploration,
    extremes,
    geography,
    hourly,
    normals,
    trends,
)
from skyledger.analytics.series import covered_months
from skyledger.operators.rows import limit_split_size, repartition_to_fit_memory
from skyledger.sources.tables import read_history, read_table
from skyledger.storage.scratch import materialize, scratch_path


def city_heat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank cities by mean temperature, hottest first."""
    return comparisons.rank_by_mean_temperature(read_history(spark, data_dir))


def city_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank cities by day-over-day temperature change, most stable first."""
    return comparisons.rank_by_stability(read_history(spark, data_dir))


def city_variability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each city's standard deviation per measure, mean daily temperature range and share of rainy days."""
    return comparisons.compute_variability(read_history(spark, data_dir))


def city_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare heat, stability and variability for each city and year with sufficient data coverage."""
    return comparisons.build_yearly_scorecard(read_history(spark, data_dir))


def hottest_cities_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten hottest cities for each date."""
    return comparisons.get_hottest_cities_by_day(read_history(spark, data_dir))


def describe_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute descriptive statistics with exact quartiles for each city and measure."""
    return exploration.compute_summary_stats(read_history(spark, data_dir))


def measure_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations between measures for each city."""
    return exploration.compute_correlations(read_history(spark, data_dir))


def measure_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute histograms by city and measure for distribution charts."""
    return exploration.compute_histograms(read_history(spark, data_dir))


def exploration_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic sample of up to twenty days per city and year."""
    return exploration.sample_by_city_year(read_history(spark, data_dir))


def monthly_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate temperature and rainfall by city and month, with the prior year's temperature for that month."""
    return dashboard.aggregate_by_month(read_history(spark, data_dir))


def dashboard_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the dashboard rollup at every drill-down level of city, source and time, and read it back."""
    return dashboard.publish_drilldown_rollup(
        read_history(spark, data_dir), scratch_path(spark, "dashboard")
    )


def climate_normals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute temperature normals by city and calendar month."""
    return normals.compute_monthly_normals(read_history(spark, data_dir))


def clipped_normals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute sigma-clipped monthly normals that are robust to spikes and fill values."""
    return normals.compute_sigma_clipped_normals(read_history(spark, data_dir))


def temperature_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each day's temperature z-score relative to its city and calendar month."""
    return normals.compute_daily_anomalies(read_history(spark, data_dir))


def rolling_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each city's trailing 7-, 30- and 365-day mean temperatures."""
    return normals.compute_rolling_means(read_history(spark, data_dir))


def heat_waves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of at least three consecutive days with highs above the city's 90th percentile."""
    return extremes.find_heat_waves(read_history(spark, data_dir))


def rain_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the number and length of each city's dry and wet spells."""
    return extremes.summarize_dry_and_wet_spells(read_history(spark, data_dir))


def record_temperatures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days that set a new record high or low for their city and calendar month."""
    return extremes.find_record_breaking_days(read_history(spark, data_dir))


def yearly_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize frost, heat and heavy rain by city and year."""
    return extremes.compute_yearly_extremes(read_history(spark, data_dir))


def climate_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each city's warming trend in degrees per year from its yearly means."""
    return trends.compute_warming_trend(read_history(spark, data_dir))


def trend_significance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate a robust warming trend and its significance for each city using the seasonal Kendall test."""
    history = read_history(spark, data_dir)
    with limit_split_size(history):
        monthly_means = materialize(
            covered_months(repartition_to_fit_memory(history, ["city_slug"], sorts=2))
        )
    return trends.seasonal_kendall(monthly_means)


def latitude_band_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly temperature anomalies by latitude band."""
    return trends.compute_latitude_band_anomalies(
        read_table(spark, data_dir, "cities"), read_history(spark, data_dir)
    )


def nearest_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each city's three nearest registered cities."""
    return geography.nearest(read_table(spark, data_dir, "cities"))


def metro_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster registered cities into urban areas by linking those at most 20 km apart."""
    return geography.cluster_urban_areas(read_table(spark, data_dir, "cities"))


def neighbour_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the daily temperatures of cities within 50 km of each other."""
    return geography.compute_neighbour_agreement(
        read_table(spark, data_dir, "cities"), read_history(spark, data_dir)
    )


def fill_from_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing daily temperatures from nearby cities, regardless of gap length."""
    return geography.estimate_from_neighbours(
        read_table(spark, data_dir, "cities"), read_history(spark, data_dir)
    )


def climate_analogs(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each city, find the five cities with the most similar monthly temperature profiles."""
    return geography.find_climate_analogs(read_history(spark, data_dir))


def daily_cycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate humidity, pressure and wind speed by city and UTC hour of day."""
    return hourly.aggregate_by_hour_of_day(
        read_table(spark, data_dir, "hourly_readings")
    )


def pressure_falls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find episodes of sharply falling pressure, with the maximum wind speed of each."""
    return hourly.find_pressure_drops(read_table(spark, data_dir, "hourly_readings"))


def approx_hourly_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of the hourly measures, per city and overall."""
    return hourly.estimate_quantiles(read_table(spark, data_dir, "hourly_readings"))
