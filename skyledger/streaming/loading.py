"""Streaming ingestion of responses into the history store."""

from functools import partial

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from skyledger.concurrency import run_concurrently
from skyledger.operators.rows import last_per_key
from skyledger.plans.ingest import (
    append_readings,
    find_complete_loads,
    build_history_rows,
    replace_histories,
    select_latest_loads,
)
from skyledger.schemas import HISTORY_COLUMNS
from skyledger.sources.archive import validate_archive
from skyledger.sources.current import validate_current
from skyledger.sources.readings import LOAD_ORDER
from skyledger.sources.responses import is_accepted, quarantine
from skyledger.storage.files import StoragePath
from skyledger.storage.scratch import materialized
from skyledger.storage.table import Table
from skyledger.streaming.sinks import StreamConfig, for_each_batch

ARRIVAL_ORDER = ("landed_at", "request_id")

_LOAD_SELECTION_COLUMNS = (*LOAD_ORDER, "daily", "hourly")
_LATEST_LOADS_SCHEMA = "city_slug string, fetched_at timestamp_ntz, load_id bigint, daily bigint, hourly bigint"


def follow_current(
    responses: DataFrame, progress: StreamConfig, store: Table, rejects: Table
) -> StreamingQuery:
    """Append the first reading to arrive for each missing city and day, with no limit on lateness.

    Readings are deduplicated against the store itself, so days loaded from the archive are skipped too.
    """

    def process_batch(batch_df: DataFrame, _: int) -> None:
        with materialized(batch_df, store.spark) as validated:
            append_readings(validated, store, rejects, first_by=ARRIVAL_ORDER)

    return for_each_batch(validate_current(responses), store, progress, process_batch)


def follow_archive(
    responses: DataFrame,
    progress: StreamConfig,
    store: Table,
    rejects: Table,
    keep_current: bool = False,
) -> StreamingQuery:
    """Replace a city's history whenever a newer load completes, even if its responses arrive out of order.

    Each batch stages its parsed responses in its own partition, and the streaming state tracks the partitions of
    every load. A batch therefore reads only the partitions of its own loads, compares those loads with a table of
    each city's latest load, and writes only the histories that change. Set ``keep_current`` if ``follow_current``
    writes to the same store.
    """
    spark = store.spark
    staging_path = f"{progress.folder}/responses"
    latest_loads = Table(
        spark,
        f"{progress.folder}/winners",
        _LATEST_LOADS_SCHEMA,
        order=["city_slug"],
        merge_bytes=0,
    )
    initial_version = _starting_version(store, progress)
    # In a stream, current_timestamp() is the batch timestamp, which stays the same when the batch is retried.
    timestamped = responses.withColumn("arrival", F.unix_millis(F.current_timestamp()))
    validated = validate_archive(timestamped, carry=["arrival"])
    arrivals_by_load = timestamped.groupBy("load_id").agg(
        F.collect_set("arrival").alias("arrivals")
    )

    def read_staged(*arrivals: int) -> DataFrame:
        paths = [f"{staging_path}/arrival={arrival}" for arrival in arrivals] or [
            staging_path
        ]
        return (
            spark.read.schema(validated.schema)
            .option("basePath", staging_path)
            .parquet(*paths)
        )

    def commit(changes: DataFrame, history_rows: DataFrame) -> None:
        replace_histories(
            store, changes.select("city_slug"), history_rows, keep_current
        )
        latest_loads.upsert(changes, ["city_slug"])

    def recompute_latest_loads() -> None:
        """Reselect from all staged loads, restoring a city's initial history if its only load moved to another city."""
        accepted = read_staged().filter(is_accepted())
        with materialized(
            _find_changed_loads(select_latest_loads(accepted), latest_loads.read())
        ) as changes:
            restored = store.read(version=initial_version).join(
                changes.filter("load_id IS NULL"), "city_slug", "left_semi"
            )
            commit(
                changes,
                build_history_rows(accepted, changes)
                .select(*HISTORY_COLUMNS)
                .unionByName(restored),
            )

    def apply_new_loads(new_responses: DataFrame, related_responses: DataFrame) -> None:
        accepted = related_responses.filter(is_accepted())
        loads = find_complete_loads(
            accepted.join(new_responses.select("load_id"), "load_id", "left_semi")
        )
        with materialized(
            _find_superseding_loads(loads, latest_loads.read())
        ) as changes:
            if changes.filter("load_id IS NULL").isEmpty():
                commit(changes, build_history_rows(accepted, changes))
            else:
                recompute_latest_loads()

    def process_batch(batch_df: DataFrame, _: int) -> None:
        observation = Observation()
        is_response = F.col("request_id").isNotNull()
        observed = batch_df.observe(
            observation,
            F.max(F.when(is_response, F.col("arrival"))).alias("own"),
            F.collect_set("arrival").alias("related"),
        )
        observed.filter(is_response).write.partitionBy("arrival").parquet(
            staging_path, mode="append"
        )
        if observation.get["own"] is not None:
            new_responses = read_staged(observation.get["own"])
            related_responses = read_staged(*observation.get["related"])
            run_concurrently(
                spark,
                partial(apply_new_loads, new_responses, related_responses),
                partial(quarantine, new_responses, rejects),
            )

    partition_refs = arrivals_by_load.select(F.explode("arrivals").alias("arrival"))
    combined = validated.unionByName(partition_refs, allowMissingColumns=True)
    return for_each_batch(combined, store, progress, process_batch, mode="update")


def _starting_version(store: Table, progress: StreamConfig) -> int:
    """Return the store version from when this stream first started, recording it on the first call."""
    version_file = StoragePath(store.spark, progress.folder) / "starting-version"
    if not version_file.exists():
        version_file.publish_text(str(store.version().number))
    return int(version_file.read_text())


def _find_superseding_loads(loads: DataFrame, latest_loads: DataFrame) -> DataFrame:
    """Return the latest of ``loads`` for each slug where it supersedes the stored load or none is stored.

    A retry can also give a stored load a different city or an earlier fetch time. Its slug then gets a row of nulls.
    """
    stored = latest_loads.select(
        "city_slug", F.struct(*_LOAD_SELECTION_COLUMNS).alias("held")
    )
    candidates = last_per_key(loads, ["city_slug"], LOAD_ORDER).join(
        stored, "city_slug", "left"
    )
    superseding = candidates.filter(
        F.col("held").isNull() | (F.struct(*_LOAD_SELECTION_COLUMNS) > F.col("held"))
    ).drop("held")
    incoming = loads.select(
        "load_id", F.col("city_slug").alias("claimant"), "fetched_at"
    )
    invalidated = stored.join(
        incoming, F.col("held.load_id") == F.col("load_id")
    ).filter(
        (F.col("claimant") != F.col("city_slug"))
        | (F.col("fetched_at") < F.col("held.fetched_at"))
    )
    return superseding.unionByName(
        invalidated.select("city_slug"), allowMissingColumns=True
    )


def _find_changed_loads(
    selected_loads: DataFrame, latest_loads: DataFrame
) -> DataFrame:
    """Return the slugs whose selected load differs from the stored one, with nulls if they no longer have a load."""
    stored = latest_loads.select(
        "city_slug", F.struct(*_LOAD_SELECTION_COLUMNS).alias("held")
    )
    return (
        selected_loads.join(stored, "city_slug", "full")
        .filter(~F.struct(*_LOAD_SELECTION_COLUMNS).eqNullSafe(F.col("held")))
        .drop("held")
    )
