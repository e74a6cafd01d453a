"""Response handling shared by both services: initial validation, API key masking and quarantine."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.functions.json_text import parse_object
from skyledger.operators.rows import with_columns_evaluated_once
from skyledger.storage.table import Table, by_month

MASK = "***"
REJECT_SCHEMA = (
    "request_id bigint, feed string, city string, fetched_at timestamp_ntz, status int, "
    "reason string, message string, body string"
)


def with_rejection_reason(
    responses: DataFrame, is_valid: Column, validation_error: Column
) -> DataFrame:
    """Add a rejection ``reason`` column, which is null for accepted responses.

    ``is_valid`` is a fast path that accepts most bodies after one typed parse. Only the rest are parsed again,
    to distinguish malformed JSON from a ``validation_error`` in a well-formed object. They may still be accepted.
    """
    reason = (
        F.when(F.col("error").isNotNull() | F.col("status").isNull(), "transport")
        .when(F.col("status") >= 400, "http")
        .when(is_valid, None)
        .when(parse_object("body").isNull(), "json")
        .otherwise(validation_error)
    )
    return with_columns_evaluated_once(responses, reason=reason)


def mask_api_key(text: Column | str) -> Column:
    """Mask the value of every ``appid`` URL parameter in the text."""
    return F.regexp_replace(text, r"(?i)(appid=)[^&\s]*", f"$1{MASK}")


def diagnostic_columns() -> list[Column]:
    """Return the error ``message`` and, for rejected responses, the ``body``, both with the API key masked."""
    body = F.when(F.col("reason").isNotNull(), mask_api_key("body"))
    return [mask_api_key("error").alias("message"), body.alias("body")]


def is_accepted() -> Column:
    return F.col("reason").isNull()


def deduplicate_responses(responses: DataFrame) -> DataFrame:
    """Deduplicate by ``request_id``, since a response can land more than once."""
    return responses.dropDuplicates(["request_id"])


def reject_table(spark: SparkSession, path: str) -> Table:
    """Return the quarantine table for rejected responses from both services."""
    return Table(spark, path, REJECT_SCHEMA, by_month("fetched_at"))


def quarantine(checked: DataFrame, rejects: Table) -> None:
    """Idempotently insert each rejected response and its reason into the quarantine table."""
    rejected_df = deduplicate_responses(
        checked.filter(~is_accepted()).select(*rejects.schema.names)
    )
    rejects.insert_missing(rejected_df, ["request_id", "feed"])
