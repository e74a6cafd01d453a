"""Queries that replay an input table through a streaming job in several batches, restarting the job between them."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from skyledger.analytics.extremes import compute_monthly_extremes
from skyledger.functions.times import to_epoch_micros
from skyledger.plans.trials import create_sandbox_rejects, create_sandbox_store
from skyledger.sources.tables import read_history, read_table, stored_history
from skyledger.storage.scratch import materialize, scratch_path
from skyledger.streaming import daily, loading, monitoring
from skyledger.streaming.landing import replay


def stream_current_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored history after appending the first current reading to arrive for each missing day."""
    store = create_sandbox_store(spark, data_dir)
    _replay_polls(
        spark,
        data_dir,
        loading.follow_current,
        store=store,
        rejects=create_sandbox_rejects(spark),
    )
    return stored_history(store)


def stream_archive_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored history after replacing city histories with archive loads as they complete."""
    store = create_sandbox_store(spark, data_dir)
    job = partial(
        loading.follow_archive, store=store, rejects=create_sandbox_rejects(spark)
    )
    replay(
        read_table(spark, data_dir, "archive_responses"),
        to_epoch_micros("fetched_at"),
        job,
    )
    return stored_history(store)


def stream_hourly_to_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily means of the hourly measures, updated incrementally with each load."""
    result = daily.hourly_means_table(spark, scratch_path(spark, "hourly-means"))
    job = partial(daily.follow_hourly_means, result=result)
    replay(
        read_table(spark, data_dir, "hourly_readings"),
        to_epoch_micros("fetched_at"),
        job,
    )
    return result.read()


def stream_current_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily aggregates of each city's polls."""
    result = daily.polled_days_table(spark, scratch_path(spark, "polled-days"))
    _replay_polls(spark, data_dir, daily.follow_polled_days, result=result)
    return result.read()


def stream_latest_conditions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each city's latest valid reading and whether its feed has failed since."""
    result = monitoring.conditions_table(spark, scratch_path(spark, "conditions"))
    _replay_polls(spark, data_dir, monitoring.follow_conditions, result=result)
    return result.read()


def stream_record_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the live readings that broke their city's historical high or low for that calendar month."""
    monthly_extremes = materialize(
        compute_monthly_extremes(read_history(spark, data_dir))
    )
    alerts = monitoring.alert_table(spark, scratch_path(spark, "alerts"))
    _replay_polls(
        spark,
        data_dir,
        monitoring.follow_records,
        records=monthly_extremes,
        alerts=alerts,
    )
    return alerts.read()


def stream_feed_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each city's failed polls grouped into outages."""
    result = monitoring.outage_table(spark, scratch_path(spark, "outages"))
    _replay_polls(spark, data_dir, monitoring.follow_outages, result=result)
    return result.read()


def _replay_polls(spark: SparkSession, data_dir: str, job: Callable, **targets) -> None:
    replay(
        read_table(spark, data_dir, "current_responses"),
        to_epoch_micros("landed_at"),
        partial(job, **targets),
    )
