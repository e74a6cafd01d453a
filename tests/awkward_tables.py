"""A small dataset of edge cases that the table schemas allow but a clean sample would not contain.

Names, keys and malformed bodies are synthetic test data.
"""

import math
import random
from collections.abc import Iterator
from datetime import date, datetime, timedelta
from pathlib import Path

from tests.building import (
    NAN,
    NOON,
    build_archive_response,
    city,
    build_current_body,
    build_daily_body,
    day,
    hour,
    build_hourly_body,
    load,
    build_current_response,
    history_row,
    write_tables,
)

# Daylight saving time starts in New York on this date: clocks skip from 02:00 to 03:00.
CLOCK_CHANGE = datetime(2025, 3, 9)

ODD_NAMES = [
    'Say "Hi", 100%',
    " Lead/Trail\\ ",
    "Two\nLines",
    "a=b:c*[d]",
    "",
    "Meteo ",
    "Zoë's état",
    "Ёж.csv",
]
CITIES = [
    city("Alpha", 45.0, 7.0),
    city("ALPHA", 45.1, 7.0),
    city("Meteo Alpha", 45.0, 7.0),
    city("Beta Town", 45.0, 7.2),
    city("Beta_Town", -0.0, NAN),
    city("Gamma", 45.0, 6.8),
    city("Flat", 45.2, 7.1),
    city("Blank", None, 7.0),
    city("Fill", -10.0, 179.95),
    city("Dateline", -10.0, -179.95),
    city("Meridian East", -10.1, 180.0),
    city("Meridian West", -10.1, -180.0),
    *(
        city(f"Pole {longitude}", 90.0, float(longitude))
        for longitude in range(-120, 180, 60)
    ),
    city("Near Pole", 89.9, 33.0),
    city("Beyond", 91.0, 0.0),
    city("Lonely", -60.0, -40.0),
    *(city(name, 1.0, 1.0) for name in ODD_NAMES),
]


def write_edge_case_tables(folder: Path) -> str:
    rng = random.Random(7)
    tables = {
        "city_history": _generate_history(rng),
        "archive_responses": _generate_archive_responses(),
        "current_responses": _generate_current_responses(rng),
        "daily_readings": _generate_daily_readings(rng),
        "hourly_readings": _generate_hourly_readings(rng),
    }
    return write_tables(
        folder,
        cities=CITIES,
        **{
            name: _shuffle_with_duplicates(list(rows), rng)
            for name, rows in tables.items()
        },
    )


def _shuffle_with_duplicates(rows: list[dict], rng: random.Random) -> list[dict]:
    """Return the rows in random order, with some duplicated and one repeated many times to create skew."""
    rows += rng.sample(rows, len(rows) // 20) + [rows[len(rows) // 3]] * (
        len(rows) // 4
    )
    rng.shuffle(rows)
    return rows


def _maybe_missing(value: float, rng: random.Random) -> float | None:
    return rng.choice([None, NAN]) if rng.random() < 0.04 else value


def _fetch_time(load_id: int) -> datetime:
    """Return a load's fetch time. Three loads share each timestamp, and higher ids get earlier ones."""
    return NOON - timedelta(days=load_id // 3)


def _generate_history(rng: random.Random) -> Iterator[dict]:
    day_ranges = {
        "alpha": (1, 1900),
        "meteo_alpha": (367, 1461),
        "beta_town": (2, 1890),
        "gamma": (700, 1870),
        "fill": (1, 800),
    }
    for city_index, (slug, (first_day, last_day)) in enumerate(day_ranges.items()):
        for day_number in range(first_day, last_day + 1):
            temp = round(
                4 * city_index - 9 * math.cos(day_number / 58.1) + rng.gauss(0, 3), 3
            )
            for _ in range(
                rng.choices([0, 1, 2], [2, 95, 3])[0]
                if first_day < day_number < last_day
                else 1
            ):
                yield history_row(
                    slug,
                    day(day_number),
                    temp_min=_maybe_missing(round(temp - rng.uniform(-1, 6), 3), rng),
                    temp_max=_maybe_missing(float(round(temp + 4)), rng),
                    precipitation=_maybe_missing(
                        rng.choice([0.0, 0.0, -0.0, 0.004, 0.005, 0.006, 2.5, 10.0]),
                        rng,
                    ),
                    humidity=_maybe_missing(rng.uniform(20, 101), rng),
                    pressure=_maybe_missing(rng.uniform(845, 1050), rng),
                    wind_speed=_maybe_missing(
                        rng.choice([0.125, 1.005, 10.075, -0.004, 7.0]), rng
                    ),
                    source=rng.choices(
                        ["open-meteo", "openweather", "Open-Meteo", "", None],
                        [90, 7, 1, 1, 1],
                    )[0],
                    latitude=(
                        rng.choice([None, NAN, -0.0])
                        if day_number == 400
                        else 10.0 + (500 < day_number < 600)
                    ),
                )
    yield history_row("fill", day(100), temp_min=0.0, temp_max=9999.0)
    yield history_row("fill", day(101), temp_min=-99.9, temp_max=1.0)
    yield from (
        history_row("flat", day(day_number), 0.1, precipitation=0.0)
        for day_number in range(1, 1100)
    )
    yield from (history_row("blank", day(day_number)) for day_number in range(1, 40))
    yield from (
        history_row(slug, None, 5.0) for slug in ("alpha", "undated", "meteo_gamma")
    )
    yield history_row("unknown", date(2031, 2, 3), 5.0, source="manual")
    yield history_row("ancient", date(1899, 12, 31), -5.0, city=None)
    for name in ODD_NAMES:
        yield history_row(
            name.lower().replace(" ", "_"), day(3), 1e-7, city=name, pressure=1.5e12
        )


def _generate_archive_responses() -> Iterator[dict]:
    days = [day(1), day(2), day(2), day(1900)]
    yield from load(1, "Alpha", days, 1.0)
    yield from load(2, "ALPHA", days, 2.0)
    yield from load(3, "Alpha", days, 3.0, fetched_at=NOON - timedelta(hours=1))
    yield from load(4, "Gamma", [])
    yield from load(5, "Flat", days)
    yield build_archive_response(
        58,
        5,
        "Newcomer",
        "daily",
        build_daily_body(days, precipitation_sum=[None, 1, 2e0, 0]),
        latitude=NAN,
    )
    yield build_archive_response(59, 5, "Flat", "hourly", None, status=500)
    yield build_archive_response(60, 6, "Beta Town", "daily", build_daily_body(days))
    yield build_archive_response(
        61, 6, "Beta Town", "hourly", build_hourly_body(["2020-01-01T24:00"])
    )
    yield build_archive_response(
        70, 7, ODD_NAMES[0], "daily", '{"daily": {"time": ["2025-03-09"]}, "hourly": 5}'
    )
    hours = [
        "2025-03-09T02:30",
        "2025-03-09T02:30",
        "2025-03-09T23:59",
        "2025-03-10T00:00",
    ]
    yield build_archive_response(
        71,
        7,
        "Elsewhere",
        "hourly",
        build_hourly_body(hours, pressure_msl=[1000, 1001, None, 3]),
    )
    yield build_archive_response(80, 8, "Alpha", "current", build_current_body())
    yield build_archive_response(81, 8, "Alpha", "Daily", build_daily_body(days))
    yield build_archive_response(90, 9, "Fill", "daily", build_daily_body(days)[:-1])
    yield build_archive_response(
        91, 9, "Fill", "daily", build_daily_body(days, temperature_2m_max=[1.0])
    )
    yield build_archive_response(
        92, 9, "Fill", "daily", build_daily_body([day(1)], temperature_2m_max=["1.0"])
    )
    yield build_archive_response(
        93, 9, "Fill", "daily", build_daily_body(days), error="connection lost"
    )


def _generate_current_responses(rng: random.Random) -> Iterator[dict]:
    outcomes = [
        {"status": 503},
        {
            "status": None,
            "error": "no answer from /now?APPID=made-up&x=1 appid=made-up-too",
        },
        {"body": build_current_body(rain=None)},
        {"body": build_current_body() + " {}"},
        {"body": build_current_body(None, rain={"1h": None})},
        {"body": build_current_body(rain={"1h": 0.3, "3h": "n/a"})},
        *[{}] * 4,
    ]
    names = [
        "Alpha",
        "ALPHA",
        "Meteo Alpha",
        "Beta Town",
        "Beta_Town",
        "Flat",
        "Stranger",
        *ODD_NAMES[:5],
    ]
    for request_id in rng.sample(range(2**40, 2**40 + 1000), 700):
        start = rng.choice(
            [
                CLOCK_CHANGE,
                CLOCK_CHANGE,
                NOON + timedelta(hours=9),
                datetime(1969, 12, 31, 21),
            ]
        )
        fetched_at = start + timedelta(
            minutes=30 * rng.randrange(16), microseconds=rng.choice([0, 0, 1])
        )
        row = build_current_response(
            request_id,
            rng.choice(names),
            fetched_at,
            float(rng.randrange(-30, 40)),
            latitude=_maybe_missing(10.0, rng),
        )
        yield row | {
            "landed_at": fetched_at + timedelta(days=rng.choice([0, 0, 400]))
        } | rng.choice(outcomes)
    yield build_current_response(1, "Never Served", status=401)


def _generate_daily_readings(rng: random.Random) -> Iterator[dict]:
    for load_id, name in enumerate(
        ["Alpha", "Alpha", "ALPHA", "Alpha", "Beta Town", "Stranger"]
    ):
        for offset in range(-20, 20):
            values = {
                measure: _maybe_missing(rng.randrange(80) / 4, rng)
                for measure in ("temp_min", "temp_max", "precipitation")
            }
            time_columns = {
                "fetched_at": _fetch_time(load_id),
                "obs_date": CLOCK_CHANGE.date() + timedelta(offset),
            }
            if rng.random() < 0.8:
                yield city(name, NAN if load_id == 2 else 10.0) | {
                    "load_id": load_id
                } | time_columns | values


def _generate_hourly_readings(rng: random.Random) -> Iterator[dict]:
    for load_id, name in enumerate(
        ["Alpha", "Alpha", "ALPHA", "Alpha", "Beta Town", "Flat", ""]
    ):
        start = CLOCK_CHANGE - timedelta(days=3, minutes=20 * (name == "Beta Town"))
        for offset in range(120):
            values = {
                "humidity": (
                    None
                    if name == "Flat"
                    else _maybe_missing(float(rng.randrange(60, 63)), rng)
                ),
                "pressure": _maybe_missing(1060 - offset / 2 + rng.randrange(5), rng),
                "wind_speed": _maybe_missing(rng.randrange(40) / 4, rng),
            }
            if rng.random() < (0.25 if name == "Flat" else 0.85):
                yield hour(
                    name,
                    start + timedelta(hours=offset),
                    load_id,
                    _fetch_time(load_id),
                    **values,
                )
    yield hour("Alpha", datetime(1969, 12, 31, 22, 45), 0, humidity=50.0)
