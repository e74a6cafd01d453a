"""Tests for streaming jobs with out-of-order data, interruptions and replayed batches."""

import random
import uuid
from datetime import timedelta
from functools import partial

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from skyledger.analytics.extremes import compute_monthly_extremes
from skyledger.commands import LIVE_TABLES
from skyledger.functions.times import to_epoch_micros
from skyledger.schemas import TABLE_SCHEMAS
from skyledger.sources.responses import reject_table
from skyledger.sources.tables import history_store
from skyledger.streaming import daily, loading, monitoring
from skyledger.streaming.landing import read_landing_stream, replay
from skyledger.streaming.sinks import StreamConfig
from tests.building import (
    NOON,
    build_archive_response,
    arrow_table,
    build_daily_body,
    day,
    make_dataframe,
    hour,
    load,
    build_current_response,
    history_row,
)
from tests.comparing import assert_same_rows
from tests.measuring import measured
from tests.stopping import stopped_at_every_commit


def minutes_after_noon(minutes: float):
    return NOON + timedelta(minutes=minutes)


@pytest.fixture
def feed(spark, tmp_path):
    """Return a factory for functions that land rows and run a job to completion, optionally interrupting every commit."""
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()

    def make_ingest(table_name, job, **job_kwargs):
        def run_job():
            stream_df = read_landing_stream(
                spark, str(landing_dir), TABLE_SCHEMAS[table_name]
            )
            job(
                stream_df, StreamConfig(str(tmp_path / "progress")), **job_kwargs
            ).awaitTermination()

        def ingest(*rows, with_interruptions=False):
            pq.write_table(
                arrow_table(table_name, rows),
                landing_dir / f"{uuid.uuid4().hex}.parquet",
            )
            (
                partial(stopped_at_every_commit, run_job)
                if with_interruptions
                else run_job
            )()

        return ingest

    return make_ingest


@pytest.fixture
def tables(spark, tmp_path):
    store = history_store(spark, str(tmp_path / "store"))
    store.append(make_dataframe(spark, "city_history", [history_row("a", day(1), 0.0)]))
    return {"store": store, "rejects": reject_table(spark, str(tmp_path / "rejects"))}


def read_store(tables):
    return tables["store"].read().select("city_slug", "obs_date", "temp_min")


def test_replay_delivers_all_rows_in_order_across_batches(spark):
    batches = []

    def collect_batches(stream_df, config):
        writer = config.writer(stream_df).foreachBatch(
            lambda batch_df, _: batches.append(sorted(batch_df.collect()))
        )
        return writer.start()

    replay(spark.range(600).repartition(5), F.col("id"), collect_batches)
    assert len(batches) == 3
    assert [row.id for batch in batches for row in batch] == list(range(600))


def test_out_of_order_polls_produce_same_store_regardless_of_batch_count(
    spark, tmp_path
):
    rng = random.Random(3)
    responses = [
        build_current_response(
            request_id,
            rng.choice("ABC"),
            minutes_after_noon(rng.randrange(9000)),
            request_id,
            landed_at=minutes_after_noon(rng.randrange(50)),
        )
        for request_id in range(300)
    ]
    stores = {
        num_batches: history_store(spark, str(tmp_path / str(num_batches)))
        for num_batches in (3, 8)
    }
    for num_batches, store in stores.items():
        job = partial(
            loading.follow_current,
            store=store,
            rejects=reject_table(spark, str(tmp_path / "rejects")),
        )
        replay(
            make_dataframe(spark, "current_responses", responses).repartition(5),
            to_epoch_micros("landed_at"),
            job,
            num_batches,
        )
    assert stores[8].version().number == 8
    assert_same_rows(stores[8].read(), stores[3].read())


def test_keeps_first_arriving_reading_per_city_and_day(feed, tables):
    ingest = feed("current_responses", loading.follow_current, **tables)
    first_response = build_current_response(2, "A", minutes_after_noon(10), 2.0)
    ingest(
        first_response,
        build_current_response(
            1, "A", minutes_after_noon(0), 1.0, landed_at=minutes_after_noon(20)
        ),
        build_current_response(3, "A", status=500),
        with_interruptions=True,
    )
    ingest(
        first_response,
        build_current_response(4, "A", minutes_after_noon(-10), 4.0),
        build_current_response(5, "A", minutes_after_noon(-24 * 60), 5.0),
    )
    yesterday = minutes_after_noon(-24 * 60).date()
    assert_same_rows(
        read_store(tables),
        [("a", day(1), 0.0), ("a", NOON.date(), 2.0), ("a", yesterday, 5.0)],
    )
    assert tables["rejects"].read().count() == 1


def test_load_requires_both_feeds_and_is_not_overwritten_by_older_load(
    spark, feed, tables
):
    ingest = feed("archive_responses", loading.follow_archive, **tables)
    old_daily, old_hourly = load(
        2, "A", [day(2)], 2.0, fetched_at=minutes_after_noon(-5)
    )
    new_daily, new_hourly = load(1, "A", [day(3)], 3.0)
    ingest(old_daily, new_hourly)
    assert_same_rows(read_store(tables), [("a", day(1), 0.0)])
    ingest(new_daily, with_interruptions=True)
    assert_same_rows(read_store(tables), [("a", day(3), 3.0)])

    tables["store"].append(
        make_dataframe(spark, "city_history", [history_row("a", day(4), 4.0)])
    )
    ingest(old_hourly, new_daily, new_hourly)
    assert_same_rows(read_store(tables), [("a", day(3), 3.0), ("a", day(4), 4.0)])


def test_history_is_restored_when_load_is_reassigned_to_another_city(feed, tables):
    ingest = feed("archive_responses", loading.follow_archive, **tables)
    ingest(*load(1, "A", [day(3)], 3.0))
    ingest(
        build_archive_response(12, 1, "B", "daily", build_daily_body([day(5)])),
        with_interruptions=True,
    )
    assert_same_rows(read_store(tables), [("a", day(1), 0.0), ("b", day(5), 1.0)])


def test_previous_load_is_restored_when_retry_backdates_latest_load(feed, tables):
    ingest = feed("archive_responses", loading.follow_archive, **tables)
    ingest(
        *load(1, "A", [day(2)], 2.0, fetched_at=minutes_after_noon(-5)),
        *load(2, "A", [day(3)], 3.0),
    )
    ingest(
        build_archive_response(
            22,
            2,
            "A",
            "daily",
            build_daily_body([day(5)]),
            fetched_at=minutes_after_noon(-10),
        )
    )
    assert_same_rows(read_store(tables), [("a", day(2), 2.0)])


def test_hourly_reading_is_updated_only_by_newer_version(spark, tmp_path, feed):
    result_table = daily.hourly_means_table(spark, str(tmp_path / "result"))
    ingest = feed("hourly_readings", daily.follow_hourly_means, result=result_table)
    old_timestamp = minutes_after_noon(-900 * 24 * 60)
    ingest(
        hour("A", minutes_after_noon(0), 5, humidity=10.0),
        hour("A", minutes_after_noon(60), 5, humidity=20.0),
        hour("A", old_timestamp),
    )
    unaffected_files = set(
        result_table.read(
            result_table.partitions_of(result_table.read().filter("humidity IS NULL"))
        ).inputFiles()
    )
    ingest(
        hour("A", minutes_after_noon(0), 6, humidity=40.0),
        hour("A", minutes_after_noon(60), 4, humidity=99.0),
        with_interruptions=True,
    )
    expected = [(NOON.date(), 2, 30.0), (old_timestamp.date(), 1, None)]
    assert_same_rows(
        result_table.read().select("obs_date", "hours", "humidity"), expected
    )
    assert unaffected_files and unaffected_files < set(result_table.read().inputFiles())


def test_replay_writes_landing_files_without_buffering_rows(spark, tmp_path):
    rows = [
        hour(
            "A",
            minutes_after_noon(60 * n),
            load_id,
            minutes_after_noon(load_id),
            humidity=load_id,
        )
        for n in (0, 1)
        for load_id in range(3)
    ]
    result_table = daily.hourly_means_table(spark, str(tmp_path / "result"))
    job = partial(daily.follow_hourly_means, result=result_table)
    with measured(spark) as metrics:
        replay(
            make_dataframe(spark, "hourly_readings", rows).coalesce(1),
            to_epoch_micros("fetched_at"),
            job,
        )
    tasks = (task for stage_tasks in metrics.tasks.values() for task in stage_tasks)
    [landing_task] = (
        task for task in tasks if task["Output Metrics"]["Records Written"] == len(rows)
    )
    assert landing_task["Peak Execution Memory"] == 0
    assert result_table.version().number == 3
    assert_same_rows(result_table.read(), [("A", NOON.date(), 2, 2.0, None, None)])


def test_daily_aggregates_deduplicate_polls(spark, tmp_path, feed):
    result_table = daily.polled_days_table(spark, str(tmp_path / "result"))
    ingest = feed("current_responses", daily.follow_polled_days, result=result_table)
    ingest(
        build_current_response(1, "A", temp=1.0),
        build_current_response(2, "a", temp=None),
    )
    ingest(
        build_current_response(1, "A", temp=1.0),
        build_current_response(3, "A", temp=7.0),
        build_current_response(4, "A", status=500),
        with_interruptions=True,
    )
    assert_same_rows(
        result_table.read(), [("a", NOON.date(), 3, 1.0, 7.0, 0.0, 70.0, 1015.0, 2.5)]
    )


def test_late_reading_does_not_overwrite_newer_reading(spark, tmp_path, feed):
    result_table = monitoring.conditions_table(spark, str(tmp_path / "result"))
    ingest = feed(
        "current_responses", monitoring.follow_conditions, result=result_table
    )
    ingest(
        build_current_response(1, "A", minutes_after_noon(0), 1.0),
        build_current_response(2, "B", minutes_after_noon(0), 2.0),
        build_current_response(3, "C", status=500),
    )
    ingest(
        build_current_response(4, "A", minutes_after_noon(-5), 4.0),
        build_current_response(5, "B", minutes_after_noon(5), status=500),
        with_interruptions=True,
    )
    expected = [("A", 1.0, False), ("B", 2.0, True), ("C", None, True)]
    assert_same_rows(result_table.read().select("city", "temp_min", "stale"), expected)


def test_each_alert_is_raised_once(spark, tmp_path, feed):
    july_rows = [
        history_row(slug, day(183 + n), float(n))
        for slug, num_days in {"a": 10, "b": 9}.items()
        for n in range(num_days)
    ]
    extremes_df = compute_monthly_extremes(
        make_dataframe(spark, "city_history", july_rows * 2)
    )
    result_table = monitoring.alert_table(spark, str(tmp_path / "alerts"))
    ingest = feed(
        "current_responses",
        monitoring.follow_records,
        records=extremes_df,
        alerts=result_table,
    )
    ingest(
        build_current_response(1, "A", temp=9.5),
        build_current_response(2, "A", temp=9.0),
        build_current_response(3, "B", temp=50.0),
    )
    ingest(
        build_current_response(1, "A", temp=9.5),
        build_current_response(4, "A", temp=-1.0),
        with_interruptions=True,
    )
    alerts_df = result_table.read().select("request_id", "kind", "value", "record")
    assert_same_rows(alerts_df, [(1, "high", 9.5, 9.0), (4, "low", -1.0, 0.0)])


def test_late_failure_merges_adjacent_outages(spark, tmp_path, feed):
    result_table = monitoring.outage_table(spark, str(tmp_path / "result"))
    ingest = feed("current_responses", monitoring.follow_outages, result=result_table)

    def build_failed_responses(*minutes):
        return [
            build_current_response(minute, "A", minutes_after_noon(minute), status=503)
            for minute in minutes
        ]

    ingest(
        *build_failed_responses(0, 30, 90, 100, 131),
        build_current_response(999, "A", minutes_after_noon(15)),
    )
    assert_same_rows(
        result_table.read(),
        [
            ("A", minutes_after_noon(0), minutes_after_noon(30), 2),
            ("A", minutes_after_noon(90), minutes_after_noon(100), 2),
        ],
    )
    ingest(*build_failed_responses(30, 60), with_interruptions=True)
    assert_same_rows(
        result_table.read(), [("A", minutes_after_noon(0), minutes_after_noon(100), 5)]
    )


def build_micro_batch(table_name: str, batch_number: int) -> list[dict]:
    """Build one day's input rows for five cities; half of the current responses are failures."""
    batch_time = minutes_after_noon(batch_number * 24 * 60)
    base_id = 100 * batch_number
    if table_name == "archive_responses":
        loads = (
            load(base_id + i, f"C{i}", [day(1), day(2)], fetched_at=batch_time)
            for i in range(5)
        )
        return [response for responses in loads for response in responses]
    if table_name == "hourly_readings":
        return [
            hour(
                f"C{i % 5}",
                batch_time + timedelta(hours=i // 5),
                batch_number,
                humidity=1.0,
            )
            for i in range(20)
        ]
    return [
        build_current_response(
            base_id + i, f"C{i % 5}", batch_time, status=200 if i < 10 else 500
        )
        for i in range(20)
    ]


@pytest.mark.parametrize("name", [*LIVE_TABLES, "archive"])
def test_per_batch_io_stays_bounded_as_batches_accumulate(
    spark, tmp_path, tables, name
):
    if name == "archive":
        table_name = "archive_responses"
        start_query = partial(loading.follow_archive, **tables)
        result_table = tables["store"]
    else:
        table_name, open_result_table, job = LIVE_TABLES[name]
        result_table = open_result_table(spark, str(tmp_path / "result"))
        start_query = partial(job, result=result_table)
    landing_dir = tmp_path / "landing"
    batch_metrics = {}
    landing_dir.mkdir()
    query = start_query(
        read_landing_stream(spark, str(landing_dir), TABLE_SCHEMAS[table_name]),
        StreamConfig(str(tmp_path / "progress"), "0 seconds"),
    )
    try:
        for batch_number in range(1, 21):
            pq.write_table(
                arrow_table(table_name, build_micro_batch(table_name, batch_number)),
                tmp_path / "draft",
            )
            with measured(spark) as batch_metrics[batch_number]:
                (tmp_path / "draft").rename(landing_dir / f"{batch_number}.parquet")
                while (
                    sum(progress.numInputRows > 0 for progress in query.recentProgress)
                    < batch_number
                ):
                    query.processAllAvailable()
    finally:
        query.stop()
    assert 0 < batch_metrics[20].rows_written <= 1.5 * batch_metrics[2].rows_written
    assert 0 < batch_metrics[20].rows_read <= 1.5 * batch_metrics[2].rows_read
    assert result_table.read().count() == {"conditions": 5, "archive": 11}.get(
        name, 100
    )
