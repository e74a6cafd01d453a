"""Load landed responses into the history store. Every job here is idempotent and safe to restart."""

from collections.abc import Callable, Sequence
from functools import partial
from typing import TypeVar

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.concurrency import run_concurrently
from skyledger.functions.names import slug_of
from skyledger.operators.date_sets import date_block, date_mask
from skyledger.operators.rows import first_per_key, in_date_range, last_per_key
from skyledger.operators.skew import salted_join
from skyledger.plans.observations import filter_dated
from skyledger.plans.report import StageReport, current_report, history_report
from skyledger.schemas import (
    ARCHIVE_SOURCE,
    COORDINATES,
    CURRENT_SOURCE,
    DAY_KEY,
    HISTORY_COLUMNS,
)
from skyledger.sources.archive import SERIES_COLUMNS, validate_archive, unnest
from skyledger.sources.current import validate_current
from skyledger.sources.readings import LOAD_ORDER, hourly_means
from skyledger.sources.responses import is_accepted, deduplicate_responses, quarantine
from skyledger.storage.scratch import materialize, materialized
from skyledger.storage.table import Table

FETCH_ORDER = ("fetched_at", "request_id")

_Result = TypeVar("_Result")


def load_archive(
    responses: DataFrame, store: Table, rejects: Table, keep_current: bool = False
) -> StageReport:
    """Replace the history of every city that has a complete load, leaving other cities unchanged.

    A replaced city's current readings are deleted too, unless ``keep_current`` is set, which retains them for
    days missing from the load. Each response body is parsed once.
    """

    def replace(accepted: DataFrame) -> StageReport:
        loads = materialize(select_latest_loads(accepted))
        written = replace_histories(
            store,
            loads.select("city_slug"),
            build_history_rows(accepted, loads),
            keep_current,
        )
        return history_report(validated, written, loads)

    with store.exclusive():
        validated = materialize(validate_archive(responses))
        return route_responses(validated, rejects, replace)


def merge_archive(responses: DataFrame, store: Table, rejects: Table) -> None:
    """Upsert all complete loads by city and day, so that days outside a load's date range are preserved.

    Each day's row comes from the latest-fetched load that contains it and replaces all stored rows for that key.
    """

    def merge(accepted: DataFrame) -> None:
        with materialized(find_complete_loads(accepted)) as loads:
            store.upsert(
                last_per_key(
                    build_history_rows(accepted, loads),
                    DAY_KEY,
                    [*LOAD_ORDER, "element"],
                ),
                DAY_KEY,
            )

    with store.exclusive(), materialized(validate_archive(responses)) as validated:
        route_responses(validated, rejects, merge)


def preview_replacement(responses: DataFrame, history: DataFrame) -> DataFrame:
    """Count the days that ``load_archive`` would replace, add and remove for each affected city."""
    accepted = materialize(validate_archive(responses).filter(is_accepted()))
    loads = materialize(select_latest_loads(accepted))

    def build_date_masks(df: DataFrame, output_column: str) -> DataFrame:
        return df.groupBy("city_slug", date_block()).agg(
            date_mask().alias(output_column)
        )

    def count_days(mask: Column) -> Column:
        return F.zeroifnull(F.sum(F.bit_count(mask)))

    loaded_masks = build_date_masks(_unnest_feed(accepted, loads, "daily"), "loaded")
    masks = build_date_masks(filter_dated(history), "stored").join(
        loaded_masks, ["city_slug", "block"], "full"
    )
    overlapping_days = count_days(F.col("stored").bitwiseAND(F.col("loaded")))
    return (
        loads.join(masks, "city_slug", "left")
        .groupBy("city_slug", "load_id")
        .agg(
            overlapping_days.alias("days_replaced"),
            (count_days(F.col("loaded")) - overlapping_days).alias("days_gained"),
            (count_days(F.col("stored")) - overlapping_days).alias("days_lost"),
        )
    )


def load_current(responses: DataFrame, store: Table, rejects: Table) -> StageReport:
    """Append the first-fetched reading per city and day, unless the store has that day from any source."""
    validated = materialize(validate_current(responses))
    return current_report(
        validated, append_readings(validated, store, rejects, first_by=FETCH_ORDER)
    )


def append_readings(
    validated: DataFrame, store: Table, rejects: Table, first_by: Sequence[str]
) -> DataFrame:
    """Quarantine rejects from materialized ``validate_current`` output; append and return readings for new days."""

    def append(readings: DataFrame) -> DataFrame:
        return store.append(
            select_new_days(
                readings, store.read(store.partitions_of(readings)), first_by
            )
        )

    with store.exclusive():
        return route_responses(validated, rejects, append)


def route_responses(
    validated: DataFrame,
    rejects: Table,
    process_accepted: Callable[[DataFrame], _Result],
) -> _Result:
    """Process accepted responses and quarantine rejected ones concurrently. ``validated`` must be materialized."""
    accepted = validated.filter(is_accepted())
    return run_concurrently(
        rejects.spark,
        partial(process_accepted, accepted),
        partial(quarantine, validated, rejects),
    )[0]


def find_complete_loads(accepted: DataFrame) -> DataFrame:
    """Return the loads with an accepted response for both feeds, and their ``daily`` and ``hourly`` request ids.

    If a feed has several responses, the one with the highest request id is used. The daily response determines
    the load's city and fetch time.
    """
    feed = F.col("feed")
    loads = accepted.groupBy("load_id").agg(
        F.max(
            F.when(feed == "daily", F.struct("request_id", "city", "fetched_at"))
        ).alias("call"),
        F.max(F.when(feed == "hourly", F.col("request_id"))).alias("hourly"),
    )
    return loads.dropna().select(
        slug_of("call.city").alias("city_slug"),
        "call.fetched_at",
        "load_id",
        F.col("call.request_id").alias("daily"),
        "hourly",
    )


def select_latest_loads(accepted: DataFrame) -> DataFrame:
    """Return the most recently fetched complete load for each city slug."""
    return last_per_key(find_complete_loads(accepted), ["city_slug"], LOAD_ORDER)


def build_history_rows(accepted: DataFrame, loads: DataFrame) -> DataFrame:
    """Build a history row per ``element`` of each load's daily response, with daily means from its hourly response.

    Only the arrays of ``loads`` are unnested, and hourly values are averaged in the task that unnests them.
    """
    join_key = ["load_id", "obs_date"]
    means = (
        _unnest_feed(accepted, loads, "hourly").groupBy(*join_key).agg(*hourly_means())
    )
    daily = (
        _unnest_feed(accepted, loads, "daily")
        .join(means, join_key, "left")
        .withColumn("source", F.lit(ARCHIVE_SOURCE))
    )
    return daily.select(*HISTORY_COLUMNS, *LOAD_ORDER, "element")


def replace_histories(
    store: Table, slugs: DataFrame, df: DataFrame, keep_current: bool = False
) -> DataFrame:
    """Replace the histories of ``slugs`` with ``df``, optionally keeping current readings; return the new rows."""
    df = df.select(*HISTORY_COLUMNS)
    if keep_current:
        readings = store.read().filter(
            (F.col("source") == CURRENT_SOURCE) & F.col("obs_date").isNotNull()
        )
        affected_readings = readings.join(slugs, "city_slug", "left_semi")
        loaded_days = df.select(*DAY_KEY).distinct()
        df = df.unionByName(
            salted_join(affected_readings, loaded_days, DAY_KEY, "left_anti")
        )
    return store.replace(slugs, df).filter(F.col("source") == ARCHIVE_SOURCE)


def select_new_days(
    readings: DataFrame, history: DataFrame, first_by: Sequence[str] = FETCH_ORDER
) -> DataFrame:
    """Return the first reading for each city and day that is not already in ``history``.

    The readings' date range is collected first and pushed down to the scan, so that one day's readings are
    compared against only a few days of history.
    """
    existing_days = history.filter(in_date_range(readings)).select(*DAY_KEY).distinct()
    first_readings = first_per_key(
        readings.select(*HISTORY_COLUMNS, *first_by), DAY_KEY, first_by
    )
    return first_readings.join(existing_days, list(DAY_KEY), "left_anti").select(
        *HISTORY_COLUMNS
    )


def _unnest_feed(accepted: DataFrame, loads: DataFrame, feed: str) -> DataFrame:
    """Unnest each load's response for the given feed."""
    metadata_columns = ("city", *COORDINATES, *LOAD_ORDER)
    requests = loads.select("city_slug", F.col(feed).alias("request_id"))
    series = accepted.filter(F.col("feed") == feed).select(
        "request_id", *metadata_columns, *SERIES_COLUMNS
    )
    return unnest(
        deduplicate_responses(salted_join(series, requests, ["request_id"])),
        feed,
        "city_slug",
        *metadata_columns
    )
