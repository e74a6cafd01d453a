"""Test request planning and fetching with in-process fake transports and a dummy API key."""

import io
import time
import urllib.error
import urllib.request
import uuid
from functools import partial
from pathlib import Path
from urllib.parse import urlencode

import pytest
from pyspark.sql import functions as F

from skyledger.catalog import QUERIES
from skyledger.plans.daily_run import (
    RunPaths,
    backfill,
    fetch_and_refresh,
    refresh,
    write_report_inputs,
)
from skyledger.sources.fetch import (
    fetch_and_land,
    landed_path,
    plan_requests,
    read_landed,
)
from skyledger.sources.services import ServiceClient, http_get
from skyledger.sources.tables import history_store
from tests.building import (
    NAN,
    city,
    build_current_body,
    build_daily_body,
    day,
    make_dataframe,
    build_hourly_body,
    history_row,
)
from tests.comparing import assert_same_rows

API_KEY = "made up/key"
CITIES = [
    city("Fine"),
    city("Refused", 99.0),
    city("Unreachable", None),
    city("Undefined", NAN),
]
CURRENT_REQUEST = city("A") | {"feed": "current", "units": "metric", "lang": "fr"}


def weather(
    call_log: Path, url: str, parameters: dict, timeout: float
) -> tuple[int, str]:
    (call_log / uuid.uuid4().hex).touch()
    latitude = parameters.get("latitude", parameters.get("lat"))
    if latitude is None or latitude != latitude:
        raise ConnectionError(f"{url}?{urlencode(parameters)} with {parameters}")
    if latitude > 90:
        return 400, f"refused {parameters}"
    if "daily" in parameters:
        return 200, build_daily_body([parameters["start_date"]])
    return 200, (
        build_hourly_body([]) if "hourly" in parameters else build_current_body()
    )


@pytest.fixture
def call_log(tmp_path) -> Path:
    (tmp_path / "calls").mkdir()
    return tmp_path / "calls"


@pytest.fixture
def fetch(spark, tmp_path, call_log):
    def run_fetch(cities, label="first"):
        client = ServiceClient(API_KEY, partial(weather, call_log))
        return fetch_and_land(
            make_dataframe(spark, "cities", cities),
            client,
            str(tmp_path / "landing"),
            label,
        )

    return run_fetch


def test_sends_expected_parameters_to_each_service(spark):
    registry_df = spark.createDataFrame(
        [("Orrowby", "47.30", "8.64")], "city string, latitude string, longitude string"
    )
    calls = []
    client = ServiceClient(
        API_KEY, lambda *args: calls.append(args) or (200, "{}"), "archive", "current"
    )
    for request in plan_requests(registry_df, day(1), day(2)).collect():
        client.call(request.asDict())
    archive_params = {
        "latitude": 47.3,
        "longitude": 8.64,
        "start_date": day(1),
        "end_date": day(2),
        "timezone": "UTC",
    }
    assert calls == [
        (
            "archive",
            archive_params
            | {"daily": "temperature_2m_min,temperature_2m_max,precipitation_sum"},
            10,
        ),
        (
            "archive",
            archive_params
            | {"hourly": "relative_humidity_2m,pressure_msl,windspeed_10m"},
            10,
        ),
        (
            "current",
            {
                "lat": 47.3,
                "lon": 8.64,
                "appid": API_KEY,
                "units": "metric",
                "lang": "fr",
            },
            10,
        ),
    ]


def test_city_failures_are_isolated_and_skip_hourly_request(fetch):
    landed_df = fetch(CITIES).selectExpr(
        "city", "latitude", "feed", "status", "error IS NOT NULL"
    )
    failures = [
        ("Refused", 99.0, 400, False),
        ("Unreachable", None, None, True),
        ("Undefined", NAN, None, True),
    ]
    expected = [
        (name, latitude, feed, *rest)
        for name, latitude, *rest in failures
        for feed in ("daily", "current")
    ]
    assert_same_rows(
        landed_df,
        expected
        + [("Fine", 10.0, feed, 200, False) for feed in ("daily", "hourly", "current")],
    )


def test_api_key_is_redacted_from_rows_and_repr(fetch):
    text = str(fetch(CITIES).collect()) + repr(ServiceClient(API_KEY))
    assert "***" in text and "made" not in text


def test_reads_and_reruns_do_not_repeat_requests(spark, fetch, call_log, tmp_path):
    assert (
        fetch(CITIES).count()
        == fetch(CITIES).count()
        == len(list(call_log.iterdir()))
        == 9
    )
    assert (
        fetch([*CITIES, city("Added")]).count() == len(list(call_log.iterdir())) == 12
    )
    second_run_ids = {row.request_id for row in fetch(CITIES, "second").collect()}
    first_run_ids = {
        row.request_id
        for row in read_landed(spark, str(tmp_path / "landing")).collect()
    } - second_run_ids
    assert (len(first_run_ids), len(second_run_ids)) == (12, 9) and max(
        first_run_ids
    ) < min(second_run_ids)


def test_large_registry_is_fetched_in_batches_without_duplicate_requests(
    spark, call_log, tmp_path
):
    client = ServiceClient(
        API_KEY, partial(weather, call_log), tasks=1, visits_per_task=3
    )
    landed_df = fetch_and_land(
        make_dataframe(spark, "cities", CITIES), client, str(tmp_path / "landing")
    )
    assert (
        landed_df.count()
        == landed_df.select("request_id").distinct().count()
        == len(list(call_log.iterdir()))
        == 9
    )
    assert len({Path(file).name for file in landed_df.inputFiles()}) == 3


def test_partial_output_from_killed_run_is_not_committed(spark, fetch, tmp_path):
    uncommitted_dir = tmp_path / "landing" / "_temporary" / "0" / "task_1"
    fetch(CITIES).withColumn("run", F.lit("killed")).write.partitionBy(
        "service", "run"
    ).parquet(str(uncommitted_dir))
    assert fetch(CITIES, "killed").count() == 9


def test_refresh_ingests_landed_responses(spark, fetch, tmp_path):
    fetch(CITIES)
    landing_paths = (
        landed_path(str(tmp_path / "landing"), service)
        for service in ("archive", "current")
    )
    star = refresh(
        spark,
        RunPaths(
            *landing_paths,
            *(str(tmp_path / name) for name in ("store", "rejects", "export")),
        ),
    ).star
    facts_df = star.described_facts().select("city", "source_id", "temp_mean")
    assert_same_rows(facts_df, [("Fine", 1, 3.0), ("Fine", 2, 3.0)])


def test_end_to_end_daily_run_output_is_queryable(spark, call_log, tmp_path):
    cities_df = make_dataframe(spark, "cities", CITIES)
    root = str(tmp_path / "root")
    for _ in range(2):
        star = fetch_and_refresh(
            cities_df, ServiceClient(API_KEY, partial(weather, call_log)), root, "first"
        ).star
    assert (star.fact_weather.count(), len(list(call_log.iterdir()))) == (2, 9)

    write_report_inputs(cities_df, root)
    assert_same_rows(QUERIES["city_heat"](spark, root), [("fine", 2, 3.0, 5.0, 1)])
    assert_same_rows(
        QUERIES["join_daily_hourly"](spark, root).select("city", "obs_date"),
        [("Fine", day(1))],
    )
    assert (
        QUERIES["city_registry_audit"](spark, root).filter("has_history").first().city
        == "Fine"
    )
    assert (
        sum(row.requests for row in QUERIES["feed_health"](spark, root).collect()) == 9
    )
    assert QUERIES["ingest_current"](spark, root).count() == 2


def test_backfill_requests_only_missing_days_and_preserves_existing_rows(
    spark, call_log, tmp_path
):
    root = str(tmp_path / "root")
    store = history_store(spark, RunPaths.under(root, "any").store)
    store.append(
        make_dataframe(
            spark,
            "city_history",
            [history_row("a", day(2), 0.0), history_row("b", day(9), 0.0)],
        )
    )
    cities_df = make_dataframe(spark, "cities", [city("A")])
    client = ServiceClient(transport=partial(weather, call_log))
    for label in ("first", "first", "second"):
        backfill(cities_df, client, root, label, day(1), day(3))
    assert len(list(call_log.iterdir())) == 4
    expected = [
        ("a", day(1), 1.0),
        ("a", day(2), 0.0),
        ("a", day(3), 1.0),
        ("b", day(9), 0.0),
    ]
    assert_same_rows(store.read().select("city_slug", "obs_date", "temp_min"), expected)


def test_run_label_must_be_valid_directory_name(fetch):
    with pytest.raises(ValueError, match="label"):
        fetch(CITIES, "../elsewhere")


def test_hanging_request_times_out():
    start_time = time.monotonic()
    response = ServiceClient(API_KEY, lambda *_: time.sleep(30), timeout=0.2).call(
        CURRENT_REQUEST
    )
    assert response["status"] is None and "TimeoutError" in response["error"]
    assert time.monotonic() - start_time < 5


def test_http_get_returns_status_and_body_on_http_error(monkeypatch):
    def raise_http_error(url, timeout):
        raise urllib.error.HTTPError(
            url, 429, "slow down", {}, io.BytesIO(f"{url} é".encode())
        )

    monkeypatch.setattr(urllib.request, "urlopen", raise_http_error)
    assert http_get("https://example.invalid", {"a": "x y"}, 1) == (
        429,
        "https://example.invalid?a=x+y é",
    )
