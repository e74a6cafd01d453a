"""Compare snapshots from the current feed with archive values for the same city and time."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions.numbers import snap_to_zero
from skyledger.functions.times import HOUR, to_epoch_micros
from skyledger.operators.rows import first_per_key, last_per_key, stack_variants
from skyledger.plans.ingest import FETCH_ORDER
from skyledger.schemas import DAILY_MEASURES, HOURLY_MEASURES, KMH_PER_MS
from skyledger.sources.current import decode_readings_with_duplicates
from skyledger.sources.readings import latest_daily_readings, newest_hours


def compare_with_daily(responses: DataFrame, daily: DataFrame) -> DataFrame:
    """Measure the error from using each day's first snapshot as the daily value, per city and measure."""
    join_keys = ["city", "obs_date"]
    readings = decode_readings_with_duplicates(responses).select(
        *join_keys, *FETCH_ORDER, *DAILY_MEASURES
    )
    archive = latest_daily_readings(daily).select(
        *join_keys, F.struct(*DAILY_MEASURES).alias("archive")
    )
    errors = {
        name: {"error": F.col(name) - F.col(f"archive.{name}")}
        for name in DAILY_MEASURES
    }
    pairs = (
        first_per_key(readings, join_keys, FETCH_ORDER)
        .join(archive, join_keys)
        .select("city", stack_variants("measure", errors))
    )
    return (
        pairs.filter(F.col("error").isNotNull())
        .groupBy("city", "measure")
        .agg(
            F.count("*").alias("pairs"),
            snap_to_zero(F.avg("error")).alias("bias"),
            snap_to_zero(F.avg(F.abs("error"))).alias("mean_abs_error"),
        )
    )


def compare_with_hourly(
    responses: DataFrame, hourly: DataFrame, max_age_hours: int = 3
) -> DataFrame:
    """Return each reading minus the latest hourly archive value at most ``max_age_hours`` older, with wind in km/h.

    The as-of join runs as an equi-join on city and a time bucket of that length, which avoids skew from
    frequently polled cities. An archive row can only match readings in its own bucket or the next. Archive
    rows outside the polling period are filtered out during the scan.
    """

    def to_time_bucket(timestamp_col: str) -> Column:
        return F.floor(to_epoch_micros(timestamp_col) / (max_age_hours * HOUR))

    max_age = F.expr(f"INTERVAL {max_age_hours} HOURS")
    first_poll, last_poll = (
        responses.select(agg_fn("fetched_at")).scalar() for agg_fn in (F.min, F.max)
    )
    archive = newest_hours(
        hourly.filter(F.col("obs_ts").between(first_poll - max_age, last_poll))
    )
    bucketed_archive = archive.select(
        F.col("city").alias("archive_city"),
        F.explode(
            F.array(to_time_bucket("obs_ts"), to_time_bucket("obs_ts") + 1)
        ).alias("serves"),
        "obs_ts",
        F.struct(*HOURLY_MEASURES).alias("archive"),
    )
    join_condition = (
        (F.col("city") == F.col("archive_city"))
        & (to_time_bucket("fetched_at") == F.col("serves"))
        & F.col("obs_ts").between(F.col("fetched_at") - max_age, F.col("fetched_at"))
    )
    candidates = (
        decode_readings_with_duplicates(responses)
        .join(bucketed_archive, join_condition, "left")
        .select(
            "request_id",
            "city",
            "fetched_at",
            "obs_ts",
            snap_to_zero(F.col("humidity") - F.col("archive.humidity")).alias(
                "humidity_diff"
            ),
            snap_to_zero(F.col("pressure") - F.col("archive.pressure")).alias(
                "pressure_diff"
            ),
            snap_to_zero(
                F.col("wind_speed") * KMH_PER_MS - F.col("archive.wind_speed")
            ).alias("wind_diff"),
        )
    )
    return last_per_key(candidates, ["request_id"], ["obs_ts"])
