"""Column groups, source labels and the declared schema of every input table."""

from datetime import date

# Values of the ``source`` column in stored rows.
ARCHIVE_SOURCE = "open-meteo"
CURRENT_SOURCE = "openweather"
KNOWN_SOURCES = (ARCHIVE_SOURCE, CURRENT_SOURCE)

# Expected date range of every city's history (inclusive).
ARCHIVE_START = date(2020, 1, 1)
ARCHIVE_END = date(2025, 7, 3)

# The archive reports wind in km/h and the current feed in m/s.
KMH_PER_MS = 3.6

DAILY_MEASURES = ("temp_min", "temp_max", "precipitation")
HOURLY_MEASURES = ("humidity", "pressure", "wind_speed")
MEASURES = (*DAILY_MEASURES, *HOURLY_MEASURES)
FACT_MEASURES = ("temp_min", "temp_max", "temp_mean", "precipitation", *HOURLY_MEASURES)

COORDINATES = ("latitude", "longitude")
DAY_KEY = ("city_slug", "obs_date")
HISTORY_COLUMNS = (*DAY_KEY, *MEASURES, "city", "source", *COORDINATES)

TABLE_SCHEMAS = {
    "cities": "city string, latitude double, longitude double",
    "archive_responses": (
        "request_id bigint, load_id bigint, city string, latitude double, longitude double, feed string, "
        "start_date date, end_date date, fetched_at timestamp_ntz, status int, body string, error string"
    ),
    "current_responses": (
        "request_id bigint, city string, latitude double, longitude double, fetched_at timestamp_ntz, "
        "landed_at timestamp_ntz, status int, body string, error string"
    ),
    "daily_readings": (
        "load_id bigint, city string, latitude double, longitude double, fetched_at timestamp_ntz, "
        "obs_date date, temp_min double, temp_max double, precipitation double"
    ),
    "hourly_readings": (
        "load_id bigint, city string, fetched_at timestamp_ntz, obs_ts timestamp_ntz, "
        "humidity double, pressure double, wind_speed double"
    ),
    "city_history": (
        "city_slug string, obs_date date, temp_min double, temp_max double, precipitation double, "
        "humidity double, pressure double, wind_speed double, city string, source string, "
        "latitude double, longitude double"
    ),
    "history_files": "file_name string, content string",
}
