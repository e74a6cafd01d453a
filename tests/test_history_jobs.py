"""Test the write semantics, idempotency and crash recovery of jobs that modify the history store."""

from datetime import datetime, timedelta

import pyarrow.parquet as pq
import pytest

from skyledger import commands
from skyledger.plans import ingest, maintenance
from skyledger.session import changed_settings
from skyledger.sources.readings import combine_feeds, daily_means
from skyledger.sources.responses import reject_table
from skyledger.sources.tables import read_city_history, history_store, stored_history
from tests.building import (
    NAN,
    NOON,
    build_archive_response,
    city,
    day,
    make_dataframe,
    hour,
    load,
    build_current_response,
    history_row,
)
from tests.comparing import assert_same_rows, get_query_plan
from tests.measuring import measured
from tests.stopping import stopped_at_every_commit

CURRENT_SOURCE = {"source": "openweather"}


@pytest.fixture
def store(spark, tmp_path):
    rows = [
        history_row("a", day(1), 0.0),
        history_row("a", day(2), 0.0, **CURRENT_SOURCE),
        *[history_row("a", day(3), 0.0, **CURRENT_SOURCE)] * 2,
        history_row("a", None, 0.0, **CURRENT_SOURCE),
        history_row("b", day(1), 0.0),
    ]
    table = history_store(spark, str(tmp_path / "store"))
    table.append(make_dataframe(spark, "city_history", rows))
    return table


@pytest.fixture
def rejects(spark, tmp_path):
    return reject_table(spark, str(tmp_path / "rejects"))


def read_store(store):
    return store.read().select("city_slug", "obs_date", "temp_min")


@pytest.mark.parametrize(
    ("keep_current", "spared"), [(False, []), (True, [("a", day(3), 0.0)] * 2)]
)
def test_only_complete_loads_overwrite_city_history(
    spark, store, rejects, keep_current, spared
):
    responses = [
        *load(1, "A", [day(2)], 1.0),
        *load(2, "a", [day(9)], 2.0, fetched_at=NOON - timedelta(days=1)),
        load(3, "B", [day(2)])[0],
        build_archive_response(31, 3, "B", "hourly", "{}", status=500),
    ]
    responses_df = make_dataframe(spark, "archive_responses", responses)
    stopped_at_every_commit(
        lambda: ingest.load_archive(responses_df, store, rejects, keep_current)
    )
    assert_same_rows(
        read_store(store), [("a", day(2), 1.0), *spared, ("b", day(1), 0.0)]
    )
    assert_same_rows(
        rejects.read().select("request_id", "reason", "body"), [(31, "http", "{}")]
    )


def test_merge_archive_upserts_only_loaded_days(spark, store, rejects):
    responses = [
        *load(1, "A", [day(3), day(4)], 1.0),
        *load(2, "a", [day(4), day(5)], 2.0, fetched_at=NOON - timedelta(1)),
    ]
    stopped_at_every_commit(
        lambda: ingest.merge_archive(
            make_dataframe(spark, "archive_responses", responses), store, rejects
        )
    )
    merged_rows = [
        ("a", day(n), temp) for n, temp in enumerate([0.0, 0.0, 1.0, 1.0, 2.0], start=1)
    ]
    assert_same_rows(
        read_store(store), [*merged_rows, ("a", None, 0.0), ("b", day(1), 0.0)]
    )


def test_read_city_history_pushes_down_city_filter(spark, tmp_path):
    store = history_store(spark, str(tmp_path))
    store.append(
        make_dataframe(
            spark, "city_history", (history_row(f"town_{n}", day(1)) for n in range(20))
        )
    )
    history_df = read_city_history(store, "Town 7")
    assert [row.city_slug for row in history_df.collect()] == ["town_7"]
    assert "EqualTo(city_slug,town_7)" in get_query_plan(history_df, "formatted")
    assert read_city_history(store, "Nowhere").isEmpty()


def test_single_day_merge_writes_one_row_without_rewriting_files(
    spark, tmp_path, rejects
):
    store = history_store(spark, str(tmp_path / "store"))
    rows = (history_row(slug, day(n), 0.0) for slug in "abc" for n in range(1, 1001))
    store.append(make_dataframe(spark, "city_history", rows))
    original_mtimes = {
        file: file.stat().st_mtime_ns
        for file in (tmp_path / "store").rglob("*.parquet")
    }
    ingest.merge_archive(
        make_dataframe(spark, "archive_responses", load(1, "A", [day(400)], 7.0)),
        store,
        rejects,
    )

    [new_file] = set((tmp_path / "store").rglob("*.parquet")) - original_mtimes.keys()
    assert (new_file.parent.name, pq.read_metadata(new_file).num_rows) == (
        "part=2021",
        1,
    )
    assert original_mtimes == {
        file: file.stat().st_mtime_ns for file in original_mtimes
    }
    assert (
        store.read().count() == 3000
        and store.read([2021]).filter("temp_min = 7").count() == 1
    )
    assert all(
        "part=2020" in file for file in store.read([2020], version=1).inputFiles()
    )


def test_empty_load_clears_city_history(spark, store, rejects):
    ingest.load_archive(
        make_dataframe(spark, "archive_responses", load(1, "A", [])), store, rejects
    )
    assert_same_rows(read_store(store), [("b", day(1), 0.0)])


def test_load_current_inserts_earliest_reading_once_per_missing_day(
    spark, store, rejects
):
    existing_rows = read_store(store).collect()
    responses = [
        build_current_response(1, "A", datetime(2020, 1, 1, 8), 1.0),
        build_current_response(2, "A", datetime(2020, 1, 4, 9), 2.0),
        build_current_response(4, "A", datetime(2020, 1, 4, 8), 4.0),
        build_current_response(3, "a", datetime(2020, 1, 4, 8), None),
        build_current_response(5, "A", datetime(2020, 1, 4, 7), status=429),
        build_current_response(6, "C", datetime(2020, 1, 1, 8), 6.0),
    ]
    stopped_at_every_commit(
        lambda: ingest.load_current(
            make_dataframe(spark, "current_responses", responses), store, rejects
        )
    )
    assert_same_rows(
        read_store(store), [*existing_rows, ("a", day(4), None), ("c", day(1), 6.0)]
    )
    assert rejects.read().count() == 1


def test_missing_store_is_treated_as_empty(spark, tmp_path, rejects):
    store = history_store(spark, str(tmp_path / "absent"))
    ingest.load_current(
        make_dataframe(spark, "current_responses", [build_current_response(1, "A")]),
        store,
        rejects,
    )
    assert_same_rows(read_store(store), [("a", NOON.date(), 3.0)])


def test_upsert_is_idempotent(spark, store):
    daily_rows = [
        city("A")
        | {"load_id": 1, "fetched_at": NOON, "obs_date": day(n), "temp_min": NAN}
        for n in (3, 4)
    ]
    hourly_rows = [
        hour("A", datetime(2020, 1, 4, n), humidity=value)
        for n, value in enumerate([1.0, NAN, None, 2.0])
    ]
    incoming_df = combine_feeds(
        make_dataframe(spark, "daily_readings", daily_rows),
        make_dataframe(spark, "hourly_readings", hourly_rows),
    )
    first_df, second_df = (
        maintenance.upsert_days(incoming_df, store) for _ in range(2)
    )
    changed_df = first_df.filter("action != 'kept'").select(
        "obs_date", "temp_min", "humidity", "action"
    )
    assert_same_rows(
        changed_df, [(day(3), None, None, "updated"), (day(4), None, 1.5, "inserted")]
    )
    assert_same_rows(second_df.drop("action"), first_df.drop("action"))
    assert store.read().count() == 6


def test_upsert_without_broadcast_shuffles_store_once(spark, tmp_path):
    rows = [
        history_row(f"c{city_index}", day(n), 0.0)
        for city_index in range(20)
        for n in range(1, 501)
    ]
    rows += [
        history_row("c0", None, 0.0),
        history_row("c0", day(1), NAN),
        history_row("c0", day(500), 0.0),
    ]
    store = history_store(spark, str(tmp_path / "large"))
    store.append(make_dataframe(spark, "city_history", rows))
    daily_rows = [
        city("C0") | {"load_id": 1, "fetched_at": NOON, "obs_date": day(n)}
        for n in range(302, 602, 2)
    ]
    incoming_df = combine_feeds(
        make_dataframe(spark, "daily_readings", daily_rows),
        make_dataframe(spark, "hourly_readings", []),
    )
    with changed_settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": -1}
    ), measured(spark) as metrics:
        merged_rows = maintenance.upsert_days(incoming_df, store).collect()
    assert metrics.rows_shuffled < 1.2 * len(rows)
    assert_same_rows([row[:-1] for row in merged_rows], stored_history(store))
    actions = [row.action for row in merged_rows]
    assert [actions.count(action) for action in ("updated", "inserted", "kept")] == [
        100,
        50,
        len(rows) - 101,
    ]


def test_daily_means_shuffles_once_with_bounded_rows_per_task(spark, monkeypatch):
    monkeypatch.setattr("skyledger.operators.rows.ROWS_PER_TASK", 1000)
    timestamps = [datetime(2020, 1, 1) + timedelta(hours=n) for n in range(24 * 400)]
    hourly_rows = [
        hour("A", ts, load_id, humidity=float(load_id * ts.hour))
        for load_id in (2, 1)
        for ts in timestamps
    ]
    with measured(spark) as metrics:
        means = daily_means(
            make_dataframe(spark, "hourly_readings", hourly_rows)
        ).collect()
    assert_same_rows(
        means, [("A", day(n), 24, 23.0, None, None) for n in range(1, 401)]
    )
    assert metrics.most_rows_shuffled_to_a_task < 2000
    assert metrics.rows_shuffled < 1.01 * len(hourly_rows)


def test_compaction_records_every_discarded_row(spark, store, tmp_path):
    duplicate_rows = [
        history_row("a", day(2), None),
        history_row("b", day(1), -1.0),
        history_row("b", day(1), 5.0, humidity=50.0),
    ]
    store.append(make_dataframe(spark, "city_history", duplicate_rows))
    discards = maintenance.discard_table(spark, str(tmp_path / "discards"))
    stopped_at_every_commit(lambda: maintenance.compact(store, discards))
    assert_same_rows(
        read_store(store),
        [
            ("a", day(1), 0.0),
            ("a", day(2), None),
            ("a", day(3), 0.0),
            ("b", day(1), 5.0),
        ],
    )
    assert_same_rows(
        discards.read().select("city_slug", "obs_date", "temp_min", "reason", "copies"),
        [
            ("a", None, 0.0, "undated", 1),
            *(("a", day(n), 0.0, "surplus", 1) for n in (2, 3)),
            *(("b", day(1), temp, "surplus", 1) for temp in (0.0, -1.0)),
        ],
    )


def test_compaction_merges_appended_files_and_rerun_is_noop(spark, tmp_path):
    store = history_store(spark, str(tmp_path / "store"))
    for n in (1, 2):
        store.append(make_dataframe(spark, "city_history", [history_row("a", day(n))]))
    for _ in range(2):
        commands.compact(spark, store=str(store), rejects=str(tmp_path / "discards"))
    assert (
        store.read().count(),
        len(store.read().inputFiles()),
        store.version().number,
    ) == (2, 1, 3)
