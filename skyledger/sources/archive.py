"""Parse archive service responses, which hold parallel arrays of daily or hourly values for a date range."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from skyledger.functions.arrays import bind, make_struct
from skyledger.functions.json_text import (
    all_of,
    has_keys,
    get_member_keys,
    parse_object,
)
from skyledger.functions.times import (
    DAY_PATTERN,
    MINUTE_PATTERN,
    to_calendar_date,
    parse_times,
)
from skyledger.operators.rows import last_per_key, with_columns_evaluated_once
from skyledger.schemas import (
    ARCHIVE_SOURCE,
    COORDINATES,
    DAILY_MEASURES,
    HOURLY_MEASURES,
    TABLE_SCHEMAS,
)
from skyledger.sources.responses import (
    diagnostic_columns,
    is_accepted,
    deduplicate_responses,
    with_rejection_reason,
)

# Maps each measure to its variable name in the archive API, by feed.
VARIABLES = {
    "daily": {
        "temp_min": "temperature_2m_min",
        "temp_max": "temperature_2m_max",
        "precipitation": "precipitation_sum",
    },
    "hourly": {
        "humidity": "relative_humidity_2m",
        "pressure": "pressure_msl",
        "wind_speed": "windspeed_10m",
    },
}
_TIME_PATTERNS = {"daily": DAY_PATTERN, "hourly": MINUTE_PATTERN}

CALL_COLUMNS = ("request_id", "load_id", "city", *COORDINATES, "feed", "fetched_at")
SERIES_COLUMNS = ("times", "measures")


def validate_archive(
    responses: DataFrame,
    feeds: Sequence[str] = tuple(VARIABLES),
    carry: Sequence[str] = (),
) -> DataFrame:
    """Validate and parse each landed response without a shuffle. Malformed bodies never fail the job.

    ``reason`` is the first validation error, or null for an accepted response:

    - ``transport``, ``http``, ``json``: a transport failure, an HTTP error, or a body that is not a JSON object;
    - ``missing_key``: there is no ``time`` array under the feed's key, or an hourly measure is missing
      (daily measures are optional);
    - ``length``: a measure is not an array of the same length as ``time``;
    - ``time``: an element of ``time`` is not a valid date or minute-precision timestamp;
    - ``value``: an element of a measure is neither a number nor null.

    Accepted rows have ``times`` and ``measures``, which holds one array per measure in ``VARIABLES`` order.
    Rejected rows retain their body. Responses whose feed is not in ``feeds`` are rejected. The ``carry``
    columns are passed through unchanged.
    """

    def dispatch_by_feed(
        build_expr: Callable[[str], Column], otherwise: Column
    ) -> Column:
        for feed in feeds:
            otherwise = F.when(F.col("feed") == feed, build_expr(feed)).otherwise(
                otherwise
            )
        return otherwise

    parsed_df = with_columns_evaluated_once(
        responses, series=dispatch_by_feed(_parse_series, F.lit(None))
    )
    length = F.array_size("series.times")
    is_valid = F.forall(
        "series.measures", lambda values: F.array_size(values) == length
    )
    return with_rejection_reason(
        parsed_df, is_valid, dispatch_by_feed(_validation_error, F.lit("missing_key"))
    ).select(
        *CALL_COLUMNS,
        *carry,
        "status",
        "reason",
        *diagnostic_columns(),
        *(
            F.when(is_accepted(), F.col("series")[name]).alias(name)
            for name in SERIES_COLUMNS
        ),
    )


def unnest(accepted_df: DataFrame, feed: str, *passthrough_columns: str) -> DataFrame:
    """Explode the arrays into ``passthrough_columns``, 1-based ``element``, ``obs_ts``, ``obs_date`` and measures."""
    measures = VARIABLES[feed]
    # Zipping with a null array would drop all rows, whereas an empty array is padded with nulls.
    arrays = (
        F.coalesce(F.col("measures")[i], F.array()).alias(measure)
        for i, measure in enumerate(measures)
    )
    exploded_df = accepted_df.select(
        *passthrough_columns,
        F.posexplode(F.arrays_zip("times", *arrays)).alias("index", "point"),
    )
    return exploded_df.select(
        *passthrough_columns,
        (F.col("index") + 1).alias("element"),
        F.col("point.times").alias("obs_ts"),
        to_calendar_date("point.times").alias("obs_date"),
        *(f"point.{measure}" for measure in measures),
    )


def decode_daily(responses: DataFrame) -> DataFrame:
    """Decode each accepted daily response into one typed row per day, with the request's city and coordinates."""
    lineage_columns = ("load_id", "city", *COORDINATES)
    daily_df = unnest(
        _parse_accepted_responses(responses, "daily"),
        "daily",
        "request_id",
        *lineage_columns,
    )
    source = F.lit(ARCHIVE_SOURCE).alias("source")
    return daily_df.select(
        "request_id", "element", *lineage_columns, source, "obs_date", *DAILY_MEASURES
    )


def decode_hourly(responses: DataFrame) -> DataFrame:
    """Decode each accepted hourly response into one typed row per hour."""
    hourly_df = unnest(
        _parse_accepted_responses(responses, "hourly"),
        "hourly",
        "request_id",
        "load_id",
        "city",
    )
    return hourly_df.select(
        "request_id",
        "element",
        "load_id",
        "city",
        "obs_ts",
        "obs_date",
        *HOURLY_MEASURES,
    )


def load_readings(responses: DataFrame, feed: str) -> DataFrame:
    """Build the ``daily`` or ``hourly`` readings table, keeping the last row per load and timestamp."""
    readings = unnest(_parse_accepted_responses(responses, feed), feed, *CALL_COLUMNS)
    columns = StructType.fromDDL(TABLE_SCHEMAS[f"{feed}_readings"]).names
    return last_per_key(
        readings, ["load_id", "obs_ts"], ["request_id", "element"]
    ).select(*columns)


def _parse_accepted_responses(responses: DataFrame, feed: str) -> DataFrame:
    # Deduplicate before parsing so that the shuffle also distributes the large bodies across tasks.
    return validate_archive(
        deduplicate_responses(responses.filter(F.col("feed") == feed)), [feed]
    ).filter(is_accepted())


def _parse_series(feed: str) -> Column:
    """Parse ``times`` and ``measures`` from the body. Missing or unparseable fields are null."""

    def build_series(arrays: Column) -> Column:
        measures = F.array(*(arrays[name] for name in VARIABLES[feed].values()))
        return make_struct(
            times=parse_times(arrays["time"], _TIME_PATTERNS[feed]), measures=measures
        )

    return bind(_parse_arrays(feed, "double"), build_series)


def _validation_error(feed: str) -> Column:
    """Return a well-formed body's validation error, if any. Elements are read as strings so any value parses."""
    names = VARIABLES[feed].values()

    def find_first_error(parsed: Column) -> Column:
        keys = parsed["keys"]
        string_arrays = parsed["texts"]
        has_required_keys = _parse_arrays(feed)["time"].isNotNull() & has_keys(
            keys, names if feed == "hourly" else ["time"]
        )
        length = F.array_size(string_arrays["time"])
        lengths_match = all_of(
            ~F.array_contains(keys, name)
            | (F.array_size(string_arrays[name]) == length)
            for name in names
        )
        return (
            F.when(~has_required_keys, "missing_key")
            .when(~lengths_match, "length")
            .when(
                parse_times(string_arrays["time"], _TIME_PATTERNS[feed]).isNull(),
                "time",
            )
            .when(F.col("series.times").isNull(), "value")
        )

    return bind(
        make_struct(
            keys=get_member_keys("body", feed), texts=_parse_arrays(feed, "string")
        ),
        find_first_error,
    )


def _parse_arrays(feed: str, element_type: str | None = None) -> Column:
    """Parse a feed's ``time`` array from the body, plus its measure arrays if ``element_type`` is given."""
    measure_fields = (
        f"{name} array<{element_type}>"
        for name in VARIABLES[feed].values()
        if element_type
    )
    return parse_object(
        "body", f"{feed} struct<{', '.join(['time array<string>', *measure_fields])}>"
    )[feed]
