"""The daily pipeline: fetch, load the archive history, append the current readings, export the star schema."""

from __future__ import annotations

import logging
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from skyledger.concurrency import run_concurrently
from skyledger.plans.ingest import (
    FETCH_ORDER,
    append_readings,
    load_archive,
    merge_archive,
)
from skyledger.plans.observations import cleaned
from skyledger.plans.report import current_report
from skyledger.plans.star import Star, build_star
from skyledger.quality.gaps import find_missing_ranges
from skyledger.schemas import ARCHIVE_END, ARCHIVE_START
from skyledger.sources.archive import VARIABLES, load_readings
from skyledger.sources.current import validate_current
from skyledger.sources.fetch import (
    fetch_and_land,
    fetch_ranges,
    landed_path,
    default_run_label,
)
from skyledger.sources.responses import reject_table
from skyledger.sources.services import ServiceClient
from skyledger.sources.tables import (
    history_store,
    managed_table,
    landing_folder,
    read_table,
    read_responses_from_path,
)
from skyledger.storage.scratch import materialize

_log = logging.getLogger(__name__)


class EmptyHistoryError(RuntimeError):
    """Raised when there is no history to build the star schema from."""


@dataclass(frozen=True)
class RunPaths:
    """Paths to a run's landed responses, history store, reject table and star schema export."""

    archive_responses: str
    current_responses: str
    store: str
    rejects: str
    export: str

    @staticmethod
    def under(root: str, run_label: str) -> RunPaths:
        """Return the default paths under ``root``, with the responses landed for ``run_label`` as input."""
        response_paths = (
            landed_path(landing_folder(root), service, run_label)
            for service in ("archive", "current")
        )
        return RunPaths(
            *response_paths,
            f"{root}/city_history",
            f"{root}/rejects",
            f"{root}/star_schema",
        )


@dataclass(frozen=True)
class RunResult:
    """The exported star schema, a ``report`` row per stage and city, and rejected request counts by (feed, reason)."""

    star: Star
    report: DataFrame
    reject_counts: dict[tuple[str, str], int]


def fetch_and_refresh(
    cities: DataFrame,
    services: ServiceClient,
    root: str,
    run_label: str | None = None,
    start: date = ARCHIVE_START,
    end: date = ARCHIVE_END,
    keep_current: bool = False,
) -> RunResult:
    """Fetch responses for every city and ``refresh`` from them. A restart skips requests that already landed."""
    run_label = run_label or default_run_label()
    fetch_and_land(cities, services, landing_folder(root), run_label, start, end)
    return refresh(cities.sparkSession, RunPaths.under(root, run_label), keep_current)


def refresh(
    spark: SparkSession, paths: RunPaths, keep_current: bool = False
) -> RunResult:
    """Load the archive responses, then the current ones, export the star schema and return the run's result.

    Invalid responses are quarantined without blocking other cities. Each stage updates the store atomically
    and is idempotent, so an interrupted run can simply be restarted. Raises ``LeaseHeldError`` while another
    run holds the store's lease. A missing store raises ``EmptyHistoryError``, so that the existing export is
    not overwritten with an empty one.
    """
    store = history_store(spark, paths.store)
    rejects = reject_table(spark, paths.rejects)
    with store.exclusive() as lease:
        # Parsing the current responses does not touch the store, so it can run alongside the archive load.
        archive_report, validated_current = run_concurrently(
            spark,
            lambda: load_archive(
                read_responses_from_path(spark, paths.archive_responses, "archive"),
                store,
                rejects,
                keep_current,
            ),
            lambda: materialize(
                validate_current(
                    read_responses_from_path(spark, paths.current_responses, "current")
                )
            ),
        )
        report = archive_report + current_report(
            validated_current,
            append_readings(validated_current, store, rejects, FETCH_ORDER),
        )

        def export() -> Star:
            if not store.exists():
                raise EmptyHistoryError(f"The store at {paths.store} holds no history")
            return build_star(cleaned(store.read())).export(paths.export, lease)

        star, reject_counts = run_concurrently(
            spark, export, lambda: _log_reject_counts(report.rejects)
        )
    return RunResult(star, report.cities, reject_counts)


def export_star(observations: DataFrame, folder: str, corrected: bool = False) -> Star:
    """Run only the export stage. Empty input raises ``EmptyHistoryError`` and leaves the existing export intact."""
    if observations.isEmpty():
        raise EmptyHistoryError(f"There is no history to export to {folder}")
    return build_star(observations, corrected).export(folder)


def backfill(
    cities: DataFrame,
    services: ServiceClient,
    root: str,
    run_label: str | None = None,
    start: date = ARCHIVE_START,
    end: date = ARCHIVE_END,
) -> None:
    """Fetch and merge the date ranges missing from the store under ``root``, leaving other days unchanged."""
    spark = cities.sparkSession
    run_label = f"backfill-{run_label or default_run_label()}"
    paths = RunPaths.under(root, run_label)
    store = history_store(spark, paths.store)
    ranges = find_missing_ranges(cities, store.read(), start, end).join(cities, "city")
    merge_archive(
        fetch_ranges(ranges, services, landing_folder(root), run_label),
        store,
        reject_table(spark, paths.rejects),
    )


def write_report_inputs(cities: DataFrame, root: str) -> None:
    """Write the city registry and the decoded readings of all archive loads to the data folder ``root``."""
    responses = read_table(cities.sparkSession, root, "archive_responses")
    tables = {f"{feed}_readings": load_readings(responses, feed) for feed in VARIABLES}
    for name, df in (tables | {"cities": cities}).items():
        managed_table(cities.sparkSession, root, name).overwrite(df)


def _log_reject_counts(rejects: DataFrame) -> dict[tuple[str, str], int]:
    counts = {
        (feed, reason): num_requests
        for feed, reason, num_requests in sorted(rejects.collect())
    }
    for (feed, reason), num_requests in counts.items():
        _log.warning(
            "Rejected %d requests of the %s feed: %s", num_requests, feed, reason
        )
    return counts
