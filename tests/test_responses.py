"""Test validation and decoding of response bodies. The malformed bodies and API keys are synthetic."""

from datetime import datetime

import pytest

from skyledger.sources.archive import validate_archive, decode_daily, decode_hourly
from skyledger.sources.current import validate_current, decode_readings
from skyledger.sources.responses import quarantine, reject_table
from tests.building import (
    NOON,
    build_archive_response,
    build_current_body,
    build_daily_body,
    day,
    make_dataframe,
    build_hourly_body,
    build_current_response,
)
from tests.comparing import assert_same_rows

MIDNIGHT = ["2020-01-01T00:00"]


def build_malformed_bodies(valid_body: str) -> list[str | None]:
    """Return bodies that are not exactly one valid JSON object. Spark's own parser would accept most of them."""
    invalid_fields = [
        '"x": NaN',
        "'x': 1",
        '"x": 01',
        '"x": [1,]',
        '"x": "a\tb"',
        '"x": "\\q"',
        "x: 1",
        '"x": 1 /* c */',
    ]
    suffixes = [" x", "{}", ",{}", "]", "]}", ',{"_seal": 0}]}', "}"]
    return [
        *(
            None,
            "",
            " ",
            "null",
            "7",
            '"text"',
            "<html>",
            valid_body[:-1],
            f"[{valid_body}]",
        ),
        *(valid_body + suffix for suffix in suffixes),
        *(f"{valid_body[:-1]}, {field}}}" for field in invalid_fields),
    ]


def collect_rejection_reasons(validated_df) -> list[str | None]:
    return [
        reason
        for (reason,) in validated_df.orderBy("request_id").select("reason").collect()
    ]


def test_validate_archive_assigns_rejection_reasons(spark):
    dates = [day(1)]
    cases = [
        *(
            ("daily", body, "json")
            for body in build_malformed_bodies(build_daily_body(dates))
        ),
        ("weekly", "{", "json"),
        ("weekly", build_daily_body(dates), "missing_key"),
        ("hourly", build_daily_body(dates), "missing_key"),
        ("daily", build_daily_body(dates).replace("daily", "Daily"), "missing_key"),
        *(
            ("daily", f'{{"daily": {payload}}}', "missing_key")
            for payload in ("null", "5", '""', "{}", '[{"time": []}]')
        ),
        *(
            ("daily", build_daily_body(dates, time=time), "missing_key")
            for time in (None, "2020-01-01", '["2020-01-01"]', {})
        ),
        (
            "hourly",
            build_hourly_body(MIDNIGHT).replace("pressure_msl", "pressure"),
            "missing_key",
        ),
        *(
            ("daily", build_daily_body(dates, precipitation_sum=invalid), "length")
            for invalid in (None, 1, "[1]", {}, [], [1, "x"])
        ),
        ("hourly", build_hourly_body(["never"], pressure_msl=None), "length"),
        *(
            ("daily", build_daily_body(dates, time=[time]), "time")
            for time in (None, 20200101, "2021-02-29", MIDNIGHT[0], [])
        ),
        ("hourly", build_hourly_body(["2020-01-01"], pressure_msl=["x"]), "time"),
        *(
            ("daily", build_daily_body(dates, precipitation_sum=[value]), "value")
            for value in ("1", "NaN", True, [1], {})
        ),
        ("daily", build_daily_body(dates * 2, precipitation_sum=[1, "1"]), "value"),
        ("daily", build_daily_body([]), None),
        (
            "daily",
            build_daily_body(
                dates * 5, precipitation_sum=[None, 1, 0.5, 1e-40, 10**30]
            ),
            None,
        ),
        (
            "daily",
            '\n{ "hourly": 5, "x": {"k": 1, "k": 2},\t"daily": {"time": ["2020-01-01"]} }\r\n',
            None,
        ),
        (
            "hourly",
            build_hourly_body(MIDNIGHT, pressure_msl=[None], other=["x", "y"]),
            None,
        ),
    ]
    responses = (
        build_archive_response(index, index, "A", feed, body)
        for index, (feed, body, _) in enumerate(cases)
    )
    reasons = collect_rejection_reasons(
        validate_archive(make_dataframe(spark, "archive_responses", responses))
    )
    assert [
        (feed, body, reason)
        for (feed, body, _), reason in zip(cases, reasons, strict=True)
    ] == cases


def test_validate_current_assigns_rejection_reasons(spark):
    cases = [
        *((body, "json") for body in build_malformed_bodies(build_current_body())),
        *(
            (build_current_body(wind=wind, rain=5), "missing_key")
            for wind in (None, 3, {}, {"Speed": 1}, '{"speed": 1}')
        ),
        (build_current_body(main=[{"temp_min": 1}]), "missing_key"),
        (build_current_body().replace("humidity", "dew"), "missing_key"),
        *(
            (build_current_body("text", rain=rain), "rain")
            for rain in (None, 0, [], "{}")
        ),
        *((build_current_body(value), "value") for value in ("3", "", False, [3], {})),
        (build_current_body(rain={"1h": "0.3"}), "value"),
        *(
            (build_current_body(None, rain=rain), None)
            for rain in ({}, {"1h": None}, {"3h": "x"}, {"1h": 1e-3})
        ),
        (
            build_current_body(
                notices=[{"rain": None, "text": '"rain": null'}], _seal="x", items=3
            ),
            None,
        ),
    ]
    responses = (
        build_current_response(request_id, "A", body=body)
        for request_id, (body, _) in enumerate(cases)
    )
    reasons = collect_rejection_reasons(
        validate_current(make_dataframe(spark, "current_responses", responses))
    )
    assert [
        (body, reason) for (body, _), reason in zip(cases, reasons, strict=True)
    ] == cases


def test_request_failures_take_precedence_over_body_errors(spark):
    overrides = [{"error": ""}, {"status": None}, {"status": 500, "error": "lost"}]
    overrides += [{"status": 400, "body": "x"}, {"status": 399}]
    responses_df = make_dataframe(
        spark,
        "current_responses",
        (
            build_current_response(request_id, "A") | override
            for request_id, override in enumerate(overrides)
        ),
    )
    assert collect_rejection_reasons(validate_current(responses_df)) == [
        "transport",
        "transport",
        "transport",
        "http",
        None,
    ]


def test_decode_daily_explodes_arrays_with_nulls_for_missing_measures(spark):
    body = '{"latitude": 1, "daily": {"time": ["2020-01-02", "2020-01-02"], "temperature_2m_max": [0.1, null]}}'
    responses_df = make_dataframe(
        spark,
        "archive_responses",
        [build_archive_response(7, 8, "A", "daily", body)] * 2,
    )
    provenance = (8, "A", 10.0, 20.0, "open-meteo", day(2))
    assert_same_rows(
        decode_daily(responses_df),
        [(7, 1, *provenance, None, 0.1, None), (7, 2, *provenance, None, None, None)],
    )


def test_decoding_preserves_double_precision(spark):
    values = [
        0.1,
        1013.2500000000001,
        66.66666666666667,
        5e-324,
        1.7976931348623157e308,
        2**53 + 1,
        -12.345,
    ]
    response = build_archive_response(
        1,
        1,
        "A",
        "hourly",
        build_hourly_body(MIDNIGHT * len(values), pressure_msl=values),
    )
    decoded = (
        decode_hourly(make_dataframe(spark, "archive_responses", [response]))
        .orderBy("element")
        .collect()
    )
    assert [row.pressure for row in decoded] == [float(value) for value in values]


@pytest.mark.parametrize(
    ("members", "rain"),
    [({}, 0.0), ({"rain": {"3h": 2}}, 0.0), ({"rain": {"1h": 0.3}}, 0.3)],
)
def test_reading_date_is_derived_from_fetch_timestamp(spark, members, rain):
    fetched_at = datetime(2020, 1, 1, 23, 59)
    response = build_current_response(
        1,
        "New York",
        fetched_at,
        landed_at=NOON,
        body=build_current_body(dt=0, **members),
    )
    responses_df = make_dataframe(spark, "current_responses", [response] * 2)
    expected = (
        1,
        fetched_at,
        "new_york",
        day(1),
        3.0,
        3.0,
        rain,
        70.0,
        1015.0,
        2.5,
        "New York",
        "openweather",
        10.0,
        20.0,
    )
    assert_same_rows(decode_readings(responses_df), [expected])


def test_quarantine_deduplicates_rejects_and_redacts_api_keys(spark, tmp_path):
    responses = [
        build_current_response(
            1,
            "A",
            error="GET /now?AppId=made-up&q=1 failed, appid=made-up\tagain appid=",
            body=None,
        ),
        build_current_response(2, "A", status=401, body="bad appid=made-up"),
        build_current_response(3, "A"),
    ]
    rejects = reject_table(spark, str(tmp_path))
    for _ in range(2):
        quarantine(
            validate_current(make_dataframe(spark, "current_responses", responses * 2)),
            rejects,
        )
    assert_same_rows(
        rejects.read().select("request_id", "reason", "message", "body"),
        [
            (
                1,
                "transport",
                "GET /now?AppId=***&q=1 failed, appid=***\tagain appid=***",
                None,
            ),
            (2, "http", None, "bad appid=***"),
        ],
    )
