"""Streaming monitors for the current feed: latest conditions, record-breaking temperatures and outages."""

import sys

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from skyledger.functions.times import MINUTE, to_epoch_micros
from skyledger.operators.rows import stack_variants
from skyledger.operators.runs import run_number
from skyledger.operators.skew import salted_join
from skyledger.schemas import MEASURES
from skyledger.sources.current import validate_current, decode_readings_with_duplicates
from skyledger.sources.responses import is_accepted, deduplicate_responses
from skyledger.storage.scratch import materialized
from skyledger.storage.table import Table, by_month
from skyledger.streaming.sinks import StreamConfig, for_each_batch, upsert_changes

_FAILURE_COLUMNS = ("request_id", "city", "fetched_at")


def conditions_table(spark: SparkSession, path: str) -> Table:
    measure_fields = ", ".join(f"{measure} double" for measure in MEASURES)
    reading_fields = f"request_id bigint, fetched_at timestamp_ntz, {measure_fields}"
    schema = (
        f"city string, last_polled_at timestamp_ntz, {reading_fields}, stale boolean"
    )
    return Table(spark, path, schema, order=["city"])


def alert_table(spark: SparkSession, path: str) -> Table:
    schema = "request_id bigint, kind string, city_slug string, fetched_at timestamp_ntz, value double, record double"
    return Table(spark, path, schema, by_month("fetched_at"))


def outage_table(spark: SparkSession, path: str) -> Table:
    schema = (
        "city string, start_at timestamp_ntz, end_at timestamp_ntz, failures bigint"
    )
    return Table(spark, path, schema, order=["end_at"])


def follow_conditions(
    responses: DataFrame, progress: StreamConfig, result: Table
) -> StreamingQuery:
    """Upsert each city's latest valid reading, flagged ``stale`` if a later poll failed or none has succeeded.

    The state is one row per city, and only cities with a new poll are written.
    """
    valid_reading = F.when(
        is_accepted(), F.struct("fetched_at", "request_id", *MEASURES)
    )
    latest_by_city = (
        validate_current(responses)
        .groupBy("city")
        .agg(
            F.max("fetched_at").alias("last_polled_at"),
            F.max(valid_reading).alias("reading"),
        )
    )
    is_stale = ~F.col("reading.fetched_at").eqNullSafe(F.col("last_polled_at"))
    conditions = latest_by_city.select(
        "city", "last_polled_at", "reading.*", is_stale.alias("stale")
    )
    return upsert_changes(conditions, ["city"], result, progress)


def follow_records(
    responses: DataFrame, progress: StreamConfig, records: DataFrame, alerts: Table
) -> StreamingQuery:
    """Append record-breaking readings to ``alerts``, deduplicating against that table instead of streaming state.

    Every batch reads ``records``, so materialize it first.
    """

    def process_batch(readings: DataFrame, _: int) -> None:
        with materialized(
            find_record_breaking_readings(readings, records), alerts.spark
        ) as batch_alerts:
            alerts.insert_missing(batch_alerts, ["request_id", "kind"])

    return for_each_batch(
        decode_readings_with_duplicates(responses), alerts, progress, process_batch
    )


def find_record_breaking_readings(readings: DataFrame, records: DataFrame) -> DataFrame:
    """Return the readings above their city's monthly high or below its low, from ``compute_monthly_extremes``."""
    alert_kinds = {
        "high": {
            "value": F.col("temp_max"),
            "record": F.col("high"),
            "beyond": F.col("temp_max") > F.col("high"),
        },
        "low": {
            "value": F.col("temp_min"),
            "record": F.col("low"),
            "beyond": F.col("temp_min") < F.col("low"),
        },
    }
    with_month = readings.withColumn("month", F.month("obs_date"))
    joined = salted_join(
        with_month, records, ["city_slug", "month"], spread_by=["request_id"]
    )
    candidates = joined.select(
        "request_id", "city_slug", "fetched_at", stack_variants("kind", alert_kinds)
    )
    return candidates.filter("beyond").drop("beyond").distinct()


def follow_outages(
    responses: DataFrame,
    progress: StreamConfig,
    result: Table,
    max_gap_minutes: int = 30,
    min_failures: int = 2,
) -> StreamingQuery:
    """Sessionize each city's failed polls into outages: runs of failures at most ``max_gap_minutes`` apart.

    A batch merges its new failures only with the runs adjacent in time; a late failure may bridge two runs.
    A state table holds all runs, partitioned by end date, including those still below ``min_failures``.
    """
    max_gap_micros = max_gap_minutes * MINUTE
    runs = Table(
        result.spark,
        f"{progress.folder}/runs",
        result.schema,
        "unix_date(date(end_at))",
    )

    def process_batch(failures: DataFrame, batch_id: int) -> None:
        with materialized(
            _bucket_failures(failures, max_gap_micros), result.spark
        ) as new_runs:
            # Each batch commits to the state table once, as its last step, so a higher version means it already finished.
            if runs.version().number > batch_id:
                return
            adjacent_runs = _find_adjacent_runs(runs, new_runs, max_gap_minutes)
            with materialized(
                _merge_runs(new_runs.unionByName(adjacent_runs), max_gap_micros)
            ) as merged:
                replaced_keys = merged.select(
                    "city", F.explode("parts").alias("end_at")
                )
                result.replace(
                    replaced_keys, merged.filter(F.col("failures") >= min_failures)
                )
                runs.replace(replaced_keys, merged)

    failures = deduplicate_responses(
        validate_current(responses).filter(~is_accepted()).select(*_FAILURE_COLUMNS)
    )
    return for_each_batch(failures, result, progress, process_batch)


def _bucket_failures(failures: DataFrame, max_gap_micros: int) -> DataFrame:
    """Pre-aggregate failures into one run per city and gap-sized bucket, to limit skew from a city that keeps failing."""
    buckets = failures.groupBy(
        "city", F.floor(to_epoch_micros("fetched_at") / max_gap_micros).alias("slot")
    )
    bounds = F.min("fetched_at").alias("start_at"), F.max("fetched_at").alias("end_at")
    return buckets.agg(*bounds, F.count("*").alias("failures")).drop("slot")


def _find_adjacent_runs(
    runs: Table, new_runs: DataFrame, max_gap_minutes: int
) -> DataFrame:
    """Return stored runs within the maximum gap of each city's span of new runs, pruning earlier date partitions."""
    gap = F.make_dt_interval(mins=F.lit(max_gap_minutes))
    since = F.min("start_at") - gap
    until = F.max("end_at") + gap
    [first_day] = new_runs.agg(F.unix_date(since.cast("date"))).first()
    recent_runs = runs.read([] if first_day is None else range(first_day, sys.maxsize))
    candidates = recent_runs.join(
        new_runs.groupBy("city").agg(since.alias("since"), until.alias("until")), "city"
    )
    return candidates.filter("end_at >= since AND start_at <= until").select(
        *recent_runs.columns
    )


def _merge_runs(runs: DataFrame, max_gap_micros: int) -> DataFrame:
    """Merge runs that overlap or are within the maximum gap; ``parts`` lists the end times of the replaced runs."""
    city_window = Window.partitionBy("city").orderBy("start_at")
    max_previous_end = F.max(to_epoch_micros("end_at")).over(
        city_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        runs.withColumn(
            "follows", to_epoch_micros("start_at") - max_previous_end <= max_gap_micros
        )
        .withColumn("outage", run_number(F.col("follows"), city_window))
        .groupBy("city", "outage")
        .agg(
            F.min("start_at").alias("start_at"),
            F.max("end_at").alias("end_at"),
            F.sum("failures").alias("failures"),
            F.collect_set("end_at").alias("parts"),
        )
    )
