"""Data quality report entry points that run on the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from skyledger.quality import feeds, gaps, history, registry, snapshots
from skyledger.sources.tables import read_history, read_responses, read_table


def backfill_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date ranges to backfill so that every registered city has a complete archive history."""
    return gaps.find_missing_ranges(
        read_table(spark, data_dir, "cities"), read_history(spark, data_dir)
    )


def interpolate_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interpolate gaps of up to a week, as an alternative to zero-filling."""
    return gaps.interpolate_history(read_history(spark, data_dir))


def city_location_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return validity periods for each city's coordinates, showing the changes that cause duplicate facts."""
    return history.location_periods(read_history(spark, data_dir))


def star_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the stored rows per city that the star schema drops, keeps as duplicates or fans out."""
    return history.reconcile_with_star(read_history(spark, data_dir))


def zero_fill_bias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing values and the effect of zero-filling on the mean, per city and measure."""
    return history.measure_zero_fill_bias(read_history(spark, data_dir))


def implausible_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored values that are physically implausible."""
    return history.find_rule_violations(read_history(spark, data_dir))


def city_registry_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit registered cities for slug collisions, star schema name mismatches and missing coordinates or history."""
    return registry.audit_registry(
        read_table(spark, data_dir, "cities"), read_history(spark, data_dir)
    )


def feed_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count requests by outcome and cities with no accepted response, per day and feed."""
    return feeds.daily_health(
        read_responses(spark, data_dir, "archive"),
        read_responses(spark, data_dir, "current"),
    )


def approx_hourly_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count fetched rows and approximate distinct cities and city-hours per month, per year and overall."""
    return feeds.estimate_coverage(read_table(spark, data_dir, "hourly_readings"))


def archive_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how often and how much the archive revises hourly values between fetches."""
    return feeds.summarize_revisions(read_table(spark, data_dir, "hourly_readings"))


def snapshot_vs_archive_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the error from using a day's first current reading as its min/max temperature and total precipitation."""
    daily = read_table(spark, data_dir, "daily_readings")
    return snapshots.compare_with_daily(
        read_responses(spark, data_dir, "current"), daily
    )


def snapshot_vs_archive_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each current reading with the latest hourly archive reading at or before it."""
    hourly = read_table(spark, data_dir, "hourly_readings")
    return snapshots.compare_with_hourly(
        read_responses(spark, data_dir, "current"), hourly
    )
