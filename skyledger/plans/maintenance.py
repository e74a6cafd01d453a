"""History store maintenance: CSV import and export, upserts by city and day, and deduplication."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.functions.names import slug_of
from skyledger.operators.date_sets import build_date_set, with_membership
from skyledger.operators.rows import last_per_key, top_n_per_key, nan_to_null
from skyledger.operators.skew import salted_join
from skyledger.schemas import (
    ARCHIVE_SOURCE,
    COORDINATES,
    CURRENT_SOURCE,
    DAY_KEY,
    HISTORY_COLUMNS,
    MEASURES,
    TABLE_SCHEMAS,
)
from skyledger.sources.history_csv import (
    export_lines,
    format_history_lines,
    parse_lines,
)
from skyledger.sources.readings import LOAD_ORDER
from skyledger.sources.tables import stored_history
from skyledger.storage.scratch import materialize
from skyledger.storage.table import Table


def bad_line_table(spark: SparkSession, path: str) -> Table:
    """Return the quarantine table for malformed CSV lines. ``copies`` counts a line's occurrences in its file."""
    return Table(
        spark, path, "file_name string, line string, reason string, copies bigint"
    )


def discard_table(spark: SparkSession, path: str) -> Table:
    """Return the quarantine table for rows that compaction removes from each store version."""
    schema = f"{TABLE_SCHEMAS['city_history']}, reason string, copies bigint, store_version int"
    return Table(spark, path, schema, "store_version")


def parse_and_quarantine_lines(lines: DataFrame, bad_lines: Table) -> DataFrame:
    """Parse CSV lines once, quarantine the malformed ones and return the valid rows."""
    parsed = materialize(parse_lines(lines))
    is_malformed = F.col("reason").isNotNull()
    bad_lines.insert_missing(
        _count_copies(parsed.filter(is_malformed), ["file_name", "line", "reason"]),
        ["file_name", "line"],
    )
    return parsed.filter(~is_malformed).drop("reason", "line")


def import_lines(lines: DataFrame, store: Table, bad_lines: Table) -> DataFrame:
    """Replace the history of the slug in each file's name with that file's valid rows, and return those rows."""
    valid_rows = parse_and_quarantine_lines(lines, bad_lines)
    store.replace(valid_rows.select("city_slug").distinct(), valid_rows)
    return valid_rows


def publish_histories(history: DataFrame, folder: str, bad_lines: Table) -> None:
    """Export the history as CSV files in ``folder``, so that its dated rows round-trip through an import.

    A row containing a line break would be read back as two rows, so it is quarantined instead.
    """
    lines = format_history_lines(history)
    has_line_break = F.concat_ws("", "city", "source").contains("\n")
    rejected_lines = _count_copies(
        format_history_lines(history.filter(has_line_break)), ["file_name", "line"]
    )
    bad_lines.insert_missing(
        rejected_lines.withColumn("reason", F.lit("line_break")), ["file_name", "line"]
    )
    export_lines(
        lines.withColumn("line", F.when(~F.col("line").contains("\n"), F.col("line"))),
        folder,
    )


def upsert_days(incoming: DataFrame, store: Table) -> DataFrame:
    """Upsert ``combine_feeds`` rows into the store, replacing all stored rows for the same city and day.

    Returns the merged store with an ``action`` for each row: inserted, updated or kept.
    Stored and incoming days are compared as date sets, so the stored rows are shuffled at most once.
    """
    key, series_key = list(DAY_KEY), ["city_slug"]
    with store.exclusive():
        existing = stored_history(store)
        latest = last_per_key(
            incoming.withColumn("city_slug", slug_of("city")), key, LOAD_ORDER
        )
        written = nan_to_null(store.upsert(latest, key))
        incoming_dates = materialize(build_date_set(written, series_key))
        existing_dates = materialize(
            build_date_set(existing, series_key).join(
                incoming_dates, "series_block", "left_semi"
            )
        )
        unchanged = (
            with_membership(existing, incoming_dates, series_key, "replaced")
            .filter(~F.col("replaced"))
            .drop("replaced")
        )
        has_null_key = F.col("city_slug").isNull() | F.col("obs_date").isNull()
        action = (
            F.when(has_null_key, "kept")
            .when(F.col("occupied"), "updated")
            .otherwise("inserted")
        )
        merged = (
            with_membership(written, existing_dates, series_key, "occupied")
            .withColumn("action", action)
            .drop("occupied")
        )
        return unchanged.withColumn("action", F.lit("kept")).unionByName(merged)


def compact(store: Table, discards: Table) -> DataFrame:
    """Deduplicate the store to one intact row per city and day, and return those rows with their ``copies``.

    Rows are ranked by source (archive, then current feed, then any other), then by fewest null measures, then
    by ascending values. All other rows, including undated ones, are quarantined before the store is modified.

    Duplicates are rare, so they are detected from the two key columns alone and only their rows are ranked.
    Only the affected days are rewritten; ``merge_layers`` then consolidates the store into a few sorted files.
    """
    key = list(DAY_KEY)
    is_undated = F.col("obs_date").isNull()
    with store.exclusive():
        history = stored_history(store)
        version = store.version().number
        affected_keys = materialize(
            _count_copies(history, key).filter((F.col("copies") > 1) | is_undated)
        )
        affected_rows = salted_join(history, affected_keys, key, "left").filter(
            F.col("copies").isNotNull() | is_undated
        )
        candidates = materialize(_count_copies(affected_rows, HISTORY_COLUMNS))
        retained = materialize(
            top_n_per_key(
                candidates.filter(~is_undated), key, deduplication_order(), 1
            ).select(*HISTORY_COLUMNS)
        )
        if not affected_keys.isEmpty():
            discards.upsert(
                _find_discarded_rows(candidates, retained).withColumn(
                    "store_version", F.lit(version)
                ),
                ["store_version"],
            )
            store.replace(affected_keys.select(*key), retained)
        return salted_join(stored_history(store), affected_keys, key, "left").fillna(
            {"copies": 1}
        )


def deduplication_order() -> list[Column]:
    """Return the sort order for rows with the same city and day, highest priority first."""
    source = F.col("source")
    source_rank = (
        F.when(source == ARCHIVE_SOURCE, 0)
        .when(source == CURRENT_SOURCE, 1)
        .otherwise(2)
    )
    null_count = sum(F.col(measure).isNull().cast("int") for measure in MEASURES)
    return [
        source_rank,
        null_count,
        *map(F.asc_nulls_last, (*MEASURES, *COORDINATES, "city", "source")),
    ]


def _count_copies(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    return df.groupBy(*columns).agg(F.count("*").alias("copies"))


def _find_discarded_rows(candidates: DataFrame, retained: DataFrame) -> DataFrame:
    """Return ``candidates`` minus one copy of each retained row, with the ``reason`` for discarding them."""
    row_struct = F.struct(*HISTORY_COLUMNS)
    return (
        salted_join(
            candidates,
            retained.select(*DAY_KEY, row_struct.alias("winner")),
            DAY_KEY,
            "left",
        )
        .withColumn(
            "copies",
            F.col("copies") - row_struct.eqNullSafe(F.col("winner")).cast("int"),
        )
        .filter(F.col("copies") > 0)
        .withColumn(
            "reason", F.when(F.col("obs_date").isNull(), "undated").otherwise("surplus")
        )
    )
