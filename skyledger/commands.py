"""Scheduler entry points, each taking a SparkSession and string paths.

``cli`` exposes each job as a subcommand, using its docstring as the help text and its
keyword parameters as the options.
"""

import os
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from skyledger.analytics.extremes import compute_monthly_extremes
from skyledger.catalog import QUERIES
from skyledger.plans import daily_run, ingest, maintenance
from skyledger.plans.observations import cleaned, clean_lines, harmonized
from skyledger.plans.repair import repair_days, repaired_table
from skyledger.plans.star import build_star
from skyledger.plans.warehouse import Warehouse
from skyledger.schemas import ARCHIVE_END, ARCHIVE_START, TABLE_SCHEMAS
from skyledger.sources.fetch import fetch_and_land
from skyledger.sources.history_csv import read_folder_lines
from skyledger.sources.responses import reject_table
from skyledger.sources.services import ServiceClient
from skyledger.sources.tables import (
    history_store,
    read_registry,
    read_responses_from_path,
)
from skyledger.storage.scratch import materialize
from skyledger.storage.table import Table
from skyledger.streaming import daily, loading, monitoring
from skyledger.streaming.landing import read_landing_stream
from skyledger.streaming.sinks import StreamConfig

API_KEY_VARIABLE = "SKYLEDGER_API_KEY"

# Streaming jobs that maintain a result table: name -> (source table, result table factory, job).
LIVE_TABLES = {
    "hourly-means": (
        "hourly_readings",
        daily.hourly_means_table,
        daily.follow_hourly_means,
    ),
    "polled-days": (
        "current_responses",
        daily.polled_days_table,
        daily.follow_polled_days,
    ),
    "conditions": (
        "current_responses",
        monitoring.conditions_table,
        monitoring.follow_conditions,
    ),
    "outages": (
        "current_responses",
        monitoring.outage_table,
        monitoring.follow_outages,
    ),
}


def run_daily(
    spark: SparkSession,
    *,
    cities: str,
    root: str,
    run: str | None = None,
    start: date = ARCHIVE_START,
    end: date = ARCHIVE_END,
    tasks: int | None = None,
    keep_current: bool = False,
) -> None:
    """Fetch every city's weather, load it into the store and export the star schema."""
    client = _build_services(tasks)
    run_result = daily_run.fetch_and_refresh(
        read_registry(spark, cities), client, root, run, start, end, keep_current
    )
    _finalize_run(run_result, f"{root}/report")


def fetch(
    spark: SparkSession,
    *,
    cities: str,
    landing: str,
    run: str | None = None,
    start: date = ARCHIVE_START,
    end: date = ARCHIVE_END,
    tasks: int | None = None,
) -> None:
    """Call both weather APIs for every registered city and write the responses to the landing zone."""
    client = _build_services(tasks)
    landed_df = fetch_and_land(
        read_registry(spark, cities), client, landing, run, start, end
    )
    landed_df.groupBy("feed", "status").count().orderBy("feed", "status").show()


def refresh(
    spark: SparkSession,
    *,
    archive: str,
    current: str,
    store: str,
    rejects: str,
    export: str,
    report: str | None = None,
    keep_current: bool = False,
) -> None:
    """Load landed responses into the store, then rebuild and export the star schema."""
    paths = daily_run.RunPaths(archive, current, store, rejects, export)
    _finalize_run(daily_run.refresh(spark, paths, keep_current), report)


def load_archive(
    spark: SparkSession,
    *,
    archive: str,
    store: str,
    rejects: str,
    keep_current: bool = False,
) -> None:
    """Overwrite the history of every city that has a complete archive load."""
    responses_df = read_responses_from_path(spark, archive, "archive")
    ingest.load_archive(
        responses_df,
        history_store(spark, store),
        reject_table(spark, rejects),
        keep_current,
    )


def merge_archive(
    spark: SparkSession, *, archive: str, store: str, rejects: str
) -> None:
    """Upsert archive loads into the store by city and day, preserving days they do not cover."""
    responses_df = read_responses_from_path(spark, archive, "archive")
    ingest.merge_archive(
        responses_df, history_store(spark, store), reject_table(spark, rejects)
    )


def load_current(
    spark: SparkSession, *, current: str, store: str, rejects: str
) -> None:
    """Insert the first current-conditions reading per city and day, skipping days already in the store."""
    responses_df = read_responses_from_path(spark, current, "current")
    ingest.load_current(
        responses_df, history_store(spark, store), reject_table(spark, rejects)
    )


def backfill(
    spark: SparkSession,
    *,
    cities: str,
    root: str,
    run: str | None = None,
    start: date = ARCHIVE_START,
    end: date = ARCHIVE_END,
    tasks: int | None = None,
) -> None:
    """Fetch and merge only the archive days missing from the store."""
    daily_run.backfill(
        read_registry(spark, cities), ServiceClient(tasks=tasks), root, run, start, end
    )


def export_star(
    spark: SparkSession, *, store: str, export: str, harmonize: bool = False
) -> None:
    """Rebuild the star schema from the store and export it as four CSV tables."""
    transform = harmonized if harmonize else cleaned
    daily_run.export_star(
        transform(history_store(spark, store).read()), export, corrected=harmonize
    )


def star_from_csv(
    spark: SparkSession, *, folder: str, rejects: str, export: str
) -> None:
    """Build and export the star schema directly from a directory of history CSV files."""
    lines_df = maintenance.parse_and_quarantine_lines(
        read_folder_lines(spark, folder), maintenance.bad_line_table(spark, rejects)
    )
    daily_run.export_star(clean_lines(lines_df), export)


def extend_star(
    spark: SparkSession, *, store: str, warehouse: str, export: str | None = None
) -> None:
    """Publish the store as a Parquet star schema, or append new days to an existing one, preserving its keys."""
    observations_df = cleaned(history_store(spark, store).read())
    target_warehouse = Warehouse(spark, warehouse)
    if target_warehouse.facts.exists():
        target_warehouse.extend(observations_df)
    else:
        target_warehouse.publish(build_star(observations_df))
    if export:
        target_warehouse.read().export(export)


def adopt(spark: SparkSession, *, history: str, store: str) -> None:
    """Initialize a store from an existing Parquet history table without copying the data."""
    history_store(spark, store).adopt(history)


def import_csv(spark: SparkSession, *, folder: str, store: str, rejects: str) -> None:
    """Load a directory of history CSV files into the store."""
    quarantine_table = maintenance.bad_line_table(spark, rejects)
    maintenance.import_lines(
        read_folder_lines(spark, folder), history_store(spark, store), quarantine_table
    )


def export_csv(spark: SparkSession, *, store: str, folder: str, rejects: str) -> None:
    """Export the store as one CSV per city, in a format compatible with import-csv."""
    quarantine_table = maintenance.bad_line_table(spark, rejects)
    maintenance.publish_histories(
        history_store(spark, store).read(), folder, quarantine_table
    )


def compact(spark: SparkSession, *, store: str, rejects: str) -> None:
    """Deduplicate the store by city and day, and compact its small files."""
    history_table = history_store(spark, store)
    with history_table.exclusive():
        maintenance.compact(history_table, maintenance.discard_table(spark, rejects))
        history_table.merge_layers()


def repair(spark: SparkSession, *, store: str, result: str) -> None:
    """Write a daily table with invalid values removed and short gaps filled, leaving the store unchanged."""
    repaired_table(spark, result).overwrite(
        repair_days(history_store(spark, store).read())
    )


def read(spark: SparkSession, *, path: str, output: str | None = None) -> None:
    """Show the store, a quarantine table or a streaming result table, or export it as plain Parquet."""
    _write_or_show(Table.open(spark, path).read(), output)


def superseded(spark: SparkSession, *, path: str, keep_versions: int = 1) -> None:
    """List the data directories no longer referenced by a table's latest versions."""
    print(*Table.open(spark, path).superseded(keep_versions), sep="\n")


def stream_ingest(
    spark: SparkSession,
    service: str,
    *,
    landed: str,
    progress: str,
    store: str,
    rejects: str,
    every: str | None = None,
    keep_current: bool = False,
) -> None:
    """Stream one service's responses from the landing zone into the store."""
    responses_df = read_landing_stream(
        spark, landed, TABLE_SCHEMAS[f"{service}_responses"]
    )
    sink_args = (
        StreamConfig(progress, every),
        history_store(spark, store),
        reject_table(spark, rejects),
    )
    if service == "archive":
        loading.follow_archive(
            responses_df, *sink_args, keep_current
        ).awaitTermination()
    else:
        loading.follow_current(responses_df, *sink_args).awaitTermination()


def stream_table(
    spark: SparkSession,
    table: str,
    *,
    landed: str,
    progress: str,
    result: str,
    every: str | None = None,
) -> None:
    """Run a streaming query that updates a result table as new input arrives."""
    source_name, open_result_table, start_stream = LIVE_TABLES[table]
    source_df = read_landing_stream(spark, landed, TABLE_SCHEMAS[source_name])
    start_stream(
        source_df, StreamConfig(progress, every), open_result_table(spark, result)
    ).awaitTermination()


def stream_alerts(
    spark: SparkSession,
    *,
    landed: str,
    progress: str,
    store: str,
    alerts: str,
    every: str | None = None,
) -> None:
    """Emit an alert for each live reading outside the store's historical monthly extremes."""
    responses_df = read_landing_stream(
        spark, landed, TABLE_SCHEMAS["current_responses"]
    )
    extremes_df = materialize(
        compute_monthly_extremes(history_store(spark, store).read())
    )
    alert_table = monitoring.alert_table(spark, alerts)
    monitoring.follow_records(
        responses_df, StreamConfig(progress, every), extremes_df, alert_table
    ).awaitTermination()


def prepare_reports(spark: SparkSession, *, cities: str, root: str) -> None:
    """Write the city registry and parsed archive loads to the root directory as inputs for report queries."""
    daily_run.write_report_inputs(read_registry(spark, cities), root)


def query(
    spark: SparkSession, name: str, *, data: str, output: str | None = None
) -> None:
    """Run a query on a data directory, and show the first rows or write the result as Parquet."""
    _write_or_show(QUERIES[name](spark, data), output)


def _finalize_run(run_result: daily_run.RunResult, path: str | None) -> None:
    """Optionally save the run report, print a summary, and exit with an error if a stage failed for every city."""
    report_df = materialize(run_result.report)
    if path:
        Table(report_df.sparkSession, path, report_df.schema).overwrite(report_df)
    city_counts = {
        (stage, outcome): count
        for stage, outcome, count in report_df.groupBy("stage", "outcome")
        .count()
        .collect()
    }
    for (stage, outcome), count in sorted(city_counts.items()):
        print(f"{stage} stage, {outcome}: {count} cities")
    for (feed, reason), count in run_result.reject_counts.items():
        print(f"{feed} feed, rejected for {reason}: {count} requests")
    if failed_stages := {stage for stage, _ in city_counts} - {
        stage for stage, outcome in city_counts if outcome != "failed"
    }:
        raise SystemExit(
            f"Every city failed in the {' and the '.join(sorted(failed_stages))} stage"
        )


def _write_or_show(result: DataFrame, output: str | None) -> None:
    if output:
        result.write.parquet(output)
    else:
        result.show(truncate=False)


def _build_services(tasks: int | None) -> ServiceClient:
    if not os.environ.get(API_KEY_VARIABLE):
        raise SystemExit(
            f"Set {API_KEY_VARIABLE} to the key for the current-conditions service"
        )
    return ServiceClient(os.environ[API_KEY_VARIABLE], tasks=tasks)
