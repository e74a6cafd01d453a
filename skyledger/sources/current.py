"""Parse current-conditions service responses, which hold one snapshot of a city's weather per poll."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions.json_text import (
    all_of,
    has_keys,
    get_member_keys,
    parse_object,
)
from skyledger.functions.names import slug_of
from skyledger.functions.times import to_calendar_date
from skyledger.operators.rows import with_columns_evaluated_once
from skyledger.schemas import COORDINATES, CURRENT_SOURCE, HISTORY_COLUMNS
from skyledger.sources.responses import (
    diagnostic_columns,
    is_accepted,
    deduplicate_responses,
    with_rejection_reason,
)

# The JSON key for each measure, grouped by parent object. The keys are required, but their values may be null.
_REQUIRED_FIELDS = {
    "main": {
        "temp_min": "temp_min",
        "temp_max": "temp_max",
        "humidity": "humidity",
        "pressure": "pressure",
    },
    "wind": {"wind_speed": "speed"},
}
_BODY_SCHEMA = (
    "main struct<temp_min double, temp_max double, humidity double, pressure double>",
    "wind struct<speed double>",
    "rain struct<`1h` double>",
)


def validate_current(responses: DataFrame) -> DataFrame:
    """Validate and flatten each landed response without a shuffle. Malformed bodies never fail the job.

    ``reason`` is the first validation error, or null for an accepted response:

    - ``transport``, ``http``, ``json``: a transport failure, an HTTP error, or a body that is not a JSON object;
    - ``missing_key``: a required key is missing;
    - ``rain``: ``rain`` is present but is not an object;
    - ``value``: a measure is neither a number nor null.

    Accepted rows also have the history columns, with the UTC fetch date as the observation date.
    Precipitation is the last hour's rainfall, which the service omits when there was no rain.
    """
    required_measures = {
        measure: F.col(f"members.{member}.{key}")
        for member in _REQUIRED_FIELDS
        for measure, key in _REQUIRED_FIELDS[member].items()
    }
    # A missing field and an explicit null both parse as null, but a body without the text "null" rules out the latter.
    is_rain_unambiguous = F.col("members.rain").isNotNull() | ~F.col("body").contains(
        "null"
    )
    is_valid = all_of(
        [
            *(value.isNotNull() for value in required_measures.values()),
            is_rain_unambiguous,
        ]
    )
    validated_df = with_rejection_reason(
        with_columns_evaluated_once(
            responses, members=parse_object("body", *_BODY_SCHEMA)
        ),
        is_valid,
        _validation_error(),
    )
    return validated_df.select(
        *(
            "request_id",
            "city",
            *COORDINATES,
            "fetched_at",
            "landed_at",
            "status",
            "reason",
        ),
        *diagnostic_columns(),
        F.lit("current").alias("feed"),
        F.lit(CURRENT_SOURCE).alias("source"),
        slug_of("city").alias("city_slug"),
        to_calendar_date("fetched_at").alias("obs_date"),
        *(value.alias(measure) for measure, value in required_measures.items()),
        F.coalesce("members.rain.1h", F.lit(0.0)).alias("precipitation"),
    )


def decode_readings_with_duplicates(responses: DataFrame) -> DataFrame:
    """Decode every accepted response without deduplicating, for jobs that are unaffected by duplicates."""
    return (
        validate_current(responses)
        .filter(is_accepted())
        .select("request_id", "fetched_at", *HISTORY_COLUMNS)
    )


def decode_readings(responses: DataFrame) -> DataFrame:
    """Return one reading per accepted request, without rounding or unit conversion."""
    return deduplicate_responses(decode_readings_with_duplicates(responses))


def _validation_error() -> Column:
    has_required_keys = all_of(
        has_keys(get_member_keys("body", member), keys.values())
        for member, keys in _REQUIRED_FIELDS.items()
    )
    has_rain = F.array_contains(F.json_object_keys("body"), "rain")
    return (
        F.when(~has_required_keys, "missing_key")
        .when(has_rain & get_member_keys("body", "rain").isNull(), "rain")
        .when(F.col("members").isNull(), "value")
    )
