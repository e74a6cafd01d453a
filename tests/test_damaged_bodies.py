"""Fuzz the response validators with synthetic corrupted bodies and compare them with ``json`` reference parsers."""

import copy
import json
import random
import re
from collections import Counter
from collections.abc import Iterator
from datetime import datetime

import pytest

from skyledger.sources.archive import VARIABLES, validate_archive
from skyledger.sources.current import validate_current
from tests.building import (
    build_archive_response,
    build_current_body,
    build_daily_body,
    day,
    make_dataframe,
    build_hourly_body,
    build_current_response,
)

REPLACEMENT_VALUES = [
    None,
    True,
    0,
    -1.5,
    1e-9,
    "",
    "7",
    "null",
    "{}",
    "2020-01-03",
    "2020-01-03T05:00",
    [],
    [None],
    [[]],
    {},
]
NOISE_TOKENS = [*"{}[]\",:\\ \t\n0-.eT'", "null", "NaN", "\\u0074", "\ufeff"]
TIME_PATTERNS = {
    "daily": r"\d{4}-\d\d-\d\d",
    "hourly": r"\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d",
}


def generate_corrupted_bodies(body: str, count: int) -> Iterator[str]:
    """Yield copies of the body with random JSON members replaced or removed, often with character edits too."""
    rng = random.Random(body)
    for _ in range(count):
        document = json.loads(body)
        for _ in range(rng.randrange(3)):
            container, key = rng.choice(
                list(iter_json_members(document)) or [({"x": 0}, "x")]
            )
            if rng.random() < 0.3:
                del container[key]
            else:
                container[key] = copy.deepcopy(rng.choice(REPLACEMENT_VALUES))
        text = json.dumps(document, indent=rng.choice([None, 1]))
        if rng.random() < 0.4:
            offset = rng.randrange(len(text) + 1)
            text = (
                text[:offset]
                + rng.choice(["", *NOISE_TOKENS])
                + text[offset + rng.choice([0, 0, 1, 1, 9]) :]
            )
        yield text


def iter_json_members(value) -> Iterator[tuple]:
    for key in (
        value
        if isinstance(value, dict)
        else range(len(value)) if isinstance(value, list) else ()
    ):
        yield value, key
        yield from iter_json_members(value[key])


def parse_json_object(text: str) -> dict | None:
    try:
        document = json.loads(text, parse_constant=int)
    except ValueError:
        return None
    return document if isinstance(document, dict) else None


def has_keys(member, *keys: str) -> bool:
    return isinstance(member, dict) and all(key in member for key in keys)


def are_numbers(values) -> bool:
    return all(type(value) in (int, float, type(None)) for value in values)


def is_valid_time(value, feed: str) -> bool:
    try:
        return bool(
            re.fullmatch(TIME_PATTERNS[feed], value) and datetime.fromisoformat(value)
        )
    except (TypeError, ValueError):
        return False


def parse_archive_body(text: str, feed: str) -> str | tuple:
    """Return the timestamps and measures of an archive body, or its rejection reason."""
    if (document := parse_json_object(text)) is None:
        return "json"
    feed_data = document.get(feed)
    variables = VARIABLES[feed].values()
    if not has_keys(
        feed_data, "time", *(variables if feed == "hourly" else ())
    ) or not isinstance(feed_data["time"], list):
        return "missing_key"
    arrays = [feed_data[name] for name in variables if name in feed_data]
    if not all(
        isinstance(array, list) and len(array) == len(feed_data["time"])
        for array in arrays
    ):
        return "length"
    if not all(is_valid_time(value, feed) for value in feed_data["time"]):
        return "time"
    if not all(map(are_numbers, arrays)):
        return "value"
    return list(map(datetime.fromisoformat, feed_data["time"])), list(
        map(feed_data.get, variables)
    )


def current_reading(text: str) -> str | tuple:
    """Return the six measures of a current-weather body, or its rejection reason."""
    if (document := parse_json_object(text)) is None:
        return "json"
    keys = ("temp_min", "temp_max", "humidity", "pressure")
    if not (
        has_keys(document.get("main"), *keys)
        and has_keys(document.get("wind"), "speed")
    ):
        return "missing_key"
    if not has_keys(rain := document.get("rain", {})):
        return "rain"
    values = [*map(document["main"].get, keys), document["wind"]["speed"]]
    return (
        (*values, rain.get("1h") or 0)
        if are_numbers([*values, rain.get("1h")])
        else "value"
    )


def assert_same_parse_results(
    bodies: list[str], actual: list, expected: list, outcomes: int
) -> None:
    assert [
        case
        for case in zip(bodies, actual, expected, strict=True)
        if case[1] != case[2]
    ] == []
    outcome_counts = Counter(
        result if isinstance(result, str) else "accepted" for result in expected
    )
    assert len(outcome_counts) == outcomes and min(outcome_counts.values()) > 50


@pytest.mark.parametrize(
    ("feed", "body"),
    [
        ("daily", build_daily_body([day(59), day(60)])),
        ("hourly", build_hourly_body(["2020-02-29T23:00", "2020-03-01T00:00"])),
    ],
    ids=["daily", "hourly"],
)
def test_validate_archive_matches_reference_parser(spark, feed, body):
    bodies = list(
        generate_corrupted_bodies(f'{{"units": {{"time": "iso8601"}}, {body[1:]}', 4000)
    )
    responses_df = make_dataframe(
        spark,
        "archive_responses",
        (
            build_archive_response(n, n, "A", feed, text)
            for n, text in enumerate(bodies)
        ),
    )
    actual = [
        row.reason or (row.times, row.measures)
        for row in validate_archive(responses_df).orderBy("request_id").collect()
    ]
    assert_same_parse_results(
        bodies, actual, [parse_archive_body(text, feed) for text in bodies], outcomes=6
    )


def test_validate_current_matches_reference_parser(spark):
    bodies = list(
        generate_corrupted_bodies(
            build_current_body(rain={"1h": 0.3}, notices=[{"rain": "heavy"}]), 6000
        )
    )
    responses_df = make_dataframe(
        spark,
        "current_responses",
        (build_current_response(n, "A", body=text) for n, text in enumerate(bodies)),
    )
    columns = (
        "reason",
        "temp_min",
        "temp_max",
        "humidity",
        "pressure",
        "wind_speed",
        "precipitation",
    )
    actual = [
        row.reason or row[1:]
        for row in validate_current(responses_df)
        .orderBy("request_id")
        .select(*columns)
        .collect()
    ]
    assert_same_parse_results(
        bodies, actual, list(map(current_reading, bodies)), outcomes=5
    )
