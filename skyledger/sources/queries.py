"""Request planning, validation, decoding and CSV export queries over the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from skyledger.sources import archive, current, readings
from skyledger.sources.fetch import plan_requests
from skyledger.sources.history_csv import export_histories, read_exported_histories
from skyledger.sources.responses import (
    is_accepted,
    deduplicate_responses,
    quarantine,
    reject_table,
)
from skyledger.sources.tables import read_history, read_responses, read_table
from skyledger.storage.scratch import materialize, scratch_path


def city_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan the requests for a run, one per registered city and feed."""
    return plan_requests(read_table(spark, data_dir, "cities"))


def validate_archive_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each archive request's validation result and quarantine rejected responses with their bodies."""
    results = _quarantine_and_get_verdicts(
        archive.validate_archive(read_responses(spark, data_dir, "archive")), "load_id"
    )
    return results.select("request_id", "load_id", "city", "feed", "accepted", "reason")


def validate_current_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each poll's validation result, masking the API key in errors, and quarantine rejected responses."""
    results = _quarantine_and_get_verdicts(
        current.validate_current(read_responses(spark, data_dir, "current"))
    )
    return results.select("request_id", "city", "accepted", "reason", "message")


def decode_archive_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each accepted daily response into one typed row per day."""
    return archive.decode_daily(read_table(spark, data_dir, "archive_responses"))


def decode_archive_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each accepted hourly response into one typed row per hour."""
    return archive.decode_hourly(read_table(spark, data_dir, "archive_responses"))


def decode_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one reading per accepted poll, using the fetch date as the observation date."""
    return current.decode_readings(read_responses(spark, data_dir, "current"))


def hourly_to_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily means from the latest version of each hourly reading."""
    return readings.daily_means(read_table(spark, data_dir, "hourly_readings"))


def join_daily_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the latest daily readings with the daily means of the hourly readings."""
    daily_df, hourly_df = (
        read_table(spark, data_dir, f"{feed}_readings") for feed in ("daily", "hourly")
    )
    return readings.combine_feeds(daily_df, hourly_df)


def export_history_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one CSV per city and read back the exported rows."""
    folder = scratch_path(spark, "history-csv")
    export_histories(read_history(spark, data_dir), folder)
    return read_exported_histories(spark, folder)


def _quarantine_and_get_verdicts(
    validated_df: DataFrame, *extra_columns: str
) -> DataFrame:
    rejects = reject_table(
        validated_df.sparkSession, scratch_path(validated_df.sparkSession, "rejects")
    )
    results = materialize(validated_df.select(*rejects.schema.names, *extra_columns))
    quarantine(results, rejects)
    return deduplicate_responses(results).withColumn("accepted", is_accepted())
