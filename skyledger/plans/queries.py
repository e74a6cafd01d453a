"""Batch job entry points that run on the tables in a data directory and write only to scratch storage."""

from pyspark.sql import DataFrame, SparkSession

from skyledger.concurrency import run_concurrently
from skyledger.operators.rows import repartition_small_scan
from skyledger.plans import ingest, maintenance, repair, star
from skyledger.plans.daily_run import RunPaths, RunResult, refresh
from skyledger.plans.observations import cleaned, clean_lines, harmonized
from skyledger.plans.trials import create_sandbox_rejects, create_sandbox_store
from skyledger.plans.warehouse import Warehouse
from skyledger.sources.current import decode_readings_with_duplicates
from skyledger.sources.history_csv import explode_file_lines
from skyledger.sources.queries import join_daily_hourly
from skyledger.sources.tables import (
    read_history,
    read_responses,
    read_table,
    responses_path,
    stored_history,
)
from skyledger.storage.scratch import materialize, scratch_path


def daily_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily pipeline and return the exported facts joined to their dimensions."""
    return _run_in_sandbox(spark, data_dir).star.described_facts()


def refresh_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily pipeline and report rows written, failures and failure reasons per stage and city."""
    return _run_in_sandbox(spark, data_dir).report


def ingest_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the history of each city with a complete archive load and return the updated store."""
    store = create_sandbox_store(spark, data_dir)
    ingest.load_archive(
        read_responses(spark, data_dir, "archive"), store, create_sandbox_rejects(spark)
    )
    return stored_history(store)


def ingest_history_keep_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Like ``ingest_history``, but preserve current readings for days missing from the archive."""
    store = create_sandbox_store(spark, data_dir)
    responses = read_responses(spark, data_dir, "archive")
    ingest.load_archive(
        responses, store, create_sandbox_rejects(spark), keep_current=True
    )
    return stored_history(store)


def ingest_history_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge complete archive loads by day and return the store, preserving days missing from the loads."""
    store = create_sandbox_store(spark, data_dir)
    ingest.merge_archive(
        read_responses(spark, data_dir, "archive"), store, create_sandbox_rejects(spark)
    )
    return stored_history(store)


def replacement_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview ``ingest_history``: count the days each overwritten city would keep, gain and lose."""
    return ingest.preview_replacement(
        read_responses(spark, data_dir, "archive"), read_history(spark, data_dir)
    )


def ingest_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert the first current reading for each missing day and return the updated store."""
    store = create_sandbox_store(spark, data_dir)
    ingest.load_current(
        read_responses(spark, data_dir, "current"), store, create_sandbox_rejects(spark)
    )
    return stored_history(store)


def new_days_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview ``ingest_current``: return the rows it would insert."""
    readings = materialize(
        decode_readings_with_duplicates(read_responses(spark, data_dir, "current"))
    )
    return ingest.select_new_days(readings, read_history(spark, data_dir))


def history_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert decoded archive loads by day and return the store with each row's merge action."""
    return maintenance.upsert_days(
        join_daily_hourly(spark, data_dir), create_sandbox_store(spark, data_dir)
    )


def history_compact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the store by city and day and return it with the original row count per key."""
    discards = maintenance.discard_table(spark, scratch_path(spark, "discards"))
    return maintenance.compact(create_sandbox_store(spark, data_dir), discards)


def repair_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the repaired daily history to a table and return its contents."""
    table = repair.repaired_table(spark, scratch_path(spark, "repaired"))
    table.overwrite(repair.repair_days(read_history(spark, data_dir)))
    return table.read()


def dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the date dimension from the history."""
    return star.date_dimension(cleaned(read_history(spark, data_dir)))


def dim_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the city dimension from the history. A city whose coordinates changed has multiple rows."""
    return star.city_dimension(
        star.distinct_city_locations(cleaned(read_history(spark, data_dir)))
    )


def fact_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the facts from the history and join them to their dimensions."""
    return star.build_star(cleaned(read_history(spark, data_dir))).described_facts()


def fact_weather_harmonized(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build corrected facts: preserve nulls, avoid fan-out on coordinate changes and normalize wind units."""
    observations = harmonized(read_history(spark, data_dir))
    return star.build_star(observations, corrected=True).described_facts()


def star_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the star schema from the history files, export its four CSV tables and return the exported facts."""
    bad_lines = maintenance.bad_line_table(spark, scratch_path(spark, "bad-lines"))
    lines = maintenance.parse_and_quarantine_lines(
        explode_file_lines(
            repartition_small_scan(read_table(spark, data_dir, "history_files"))
        ),
        bad_lines,
    )
    return (
        star.build_star(clean_lines(lines))
        .export(scratch_path(spark, "star-csv"))
        .described_facts()
    )


def star_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the star schema from the history, append new current readings and return the added facts."""
    warehouse = Warehouse(spark, scratch_path(spark, "warehouse"))
    _, new_days = run_concurrently(
        spark,
        lambda: warehouse.publish(
            star.build_star(cleaned(read_history(spark, data_dir)))
        ),
        lambda: new_days_only(spark, data_dir),
    )
    return warehouse.extend(cleaned(new_days)).described_facts()


def _run_in_sandbox(spark: SparkSession, data_dir: str) -> RunResult:
    paths = RunPaths(
        archive_responses=responses_path(spark, data_dir, "archive"),
        current_responses=responses_path(spark, data_dir, "current"),
        store=str(create_sandbox_store(spark, data_dir)),
        rejects=scratch_path(spark, "rejects"),
        export=scratch_path(spark, "star-csv"),
    )
    return refresh(spark, paths)
