"""Builders for small input tables. All names, bodies and keys are synthetic test data."""

import json
from collections.abc import Iterable
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from skyledger.schemas import TABLE_SCHEMAS
from skyledger.sources.tables import table_path

NAN = float("nan")
NOON = datetime(2025, 7, 11, 12)

_ARROW_TYPES = {
    "string": pa.string(),
    "double": pa.float64(),
    "bigint": pa.int64(),
    "int": pa.int32(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}


def arrow_table(table_name: str, rows: Iterable[dict]) -> pa.Table:
    """Build an Arrow table with an input table's schema, filling omitted columns with null."""
    columns = (column.split() for column in TABLE_SCHEMAS[table_name].split(", "))
    return pa.Table.from_pylist(
        list(rows), pa.schema({name: _ARROW_TYPES[dtype] for name, dtype in columns})
    )


def make_dataframe(
    spark: SparkSession, table_name: str, rows: Iterable[dict]
) -> DataFrame:
    return spark.createDataFrame(
        arrow_table(table_name, rows), TABLE_SCHEMAS[table_name]
    )


def write_tables(folder: Path, **tables: Iterable[dict]) -> str:
    """Write every input table to ``folder`` as Parquet and return its path. Omitted tables are written empty."""
    folder.mkdir(exist_ok=True)
    for name in TABLE_SCHEMAS:
        pq.write_table(
            arrow_table(name, tables.get(name, [])), table_path(str(folder), name)
        )
    return str(folder)


def day(day_number: int) -> date:
    """Return the date for a day number, where day 1 is 2020-01-01."""
    return date(2019, 12, 31) + timedelta(days=day_number)


def city(
    name: str, latitude: float | None = 10.0, longitude: float | None = 20.0
) -> dict:
    return {"city": name, "latitude": latitude, "longitude": longitude}


def history_row(
    slug: str, observation_date: date | None, temp: float | None = None, **columns
) -> dict:
    """Build an archive-sourced history row with ``temp`` as both its minimum and maximum temperature."""
    row = {
        "city_slug": slug,
        "obs_date": observation_date,
        "temp_min": temp,
        "temp_max": temp,
        "source": "open-meteo",
    }
    return city(slug) | row | columns


def build_daily_body(days: Iterable[date], **overrides) -> str:
    times = [str(observation_date) for observation_date in days]
    defaults = {
        "temperature_2m_min": 1.0,
        "temperature_2m_max": 5.0,
        "precipitation_sum": 0.5,
    }
    return json.dumps(
        {
            "daily": {"time": times}
            | {k: [v] * len(times) for k, v in defaults.items()}
            | overrides
        }
    )


def build_hourly_body(hours: Iterable[str], **overrides) -> str:
    times = list(hours)
    defaults = {
        "relative_humidity_2m": 60,
        "pressure_msl": 1010.5,
        "windspeed_10m": 9.0,
    }
    return json.dumps(
        {
            "hourly": {"time": times}
            | {k: [v] * len(times) for k, v in defaults.items()}
            | overrides
        }
    )


def build_current_body(temp: float | None = 3.0, **members) -> str:
    main = {"temp_min": temp, "temp_max": temp, "humidity": 70, "pressure": 1015}
    return json.dumps({"main": main, "wind": {"speed": 2.5}} | members)


def build_archive_response(
    request_id: int, load_id: int, name: str, feed: str, body: str | None, **columns
) -> dict:
    response = {
        "request_id": request_id,
        "load_id": load_id,
        "feed": feed,
        "body": body,
        "status": 200,
    }
    return (
        city(name)
        | response
        | {"start_date": day(1), "end_date": day(9), "fetched_at": NOON}
        | columns
    )


def load(
    load_id: int, name: str, days: Iterable[date], temp: float = 1.0, **columns
) -> list[dict]:
    """Build a complete load's daily and hourly responses, with request ids ``10 * load_id`` and ``10 * load_id + 1``."""
    days = list(days)
    daily_body = build_daily_body(days, temperature_2m_min=[temp] * len(days))
    hourly_body = build_hourly_body(
        f"{observation_date}T06:00" for observation_date in days
    )
    return [
        build_archive_response(
            10 * load_id, load_id, name, "daily", daily_body, **columns
        ),
        build_archive_response(
            10 * load_id + 1, load_id, name, "hourly", hourly_body, **columns
        ),
    ]


def build_current_response(
    request_id: int,
    name: str,
    polled_at: datetime = NOON,
    temp: float | None = 3.0,
    **columns,
) -> dict:
    response = {
        "request_id": request_id,
        "fetched_at": polled_at,
        "landed_at": polled_at,
        "status": 200,
    }
    return city(name) | response | {"body": build_current_body(temp)} | columns


def hour(
    name: str,
    observed_at: datetime,
    load_id: int = 1,
    fetched_at: datetime = NOON,
    **values,
) -> dict:
    return {
        "city": name,
        "obs_ts": observed_at,
        "load_id": load_id,
        "fetched_at": fetched_at,
    } | values
