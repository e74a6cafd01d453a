"""Build a cleaned daily table from the raw store for cross-city comparison, flagging every repair."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.operators.rows import top_n_per_key, nan_to_null
from skyledger.plans.maintenance import deduplication_order
from skyledger.plans.observations import filter_dated
from skyledger.quality.gaps import SMOOTH_MEASURES, interpolate_gaps
from skyledger.quality.history import null_if_implausible
from skyledger.schemas import CURRENT_SOURCE, DAY_KEY, KMH_PER_MS, MEASURES
from skyledger.storage.scratch import materialize
from skyledger.storage.table import Table, by_year


def repaired_table(spark: SparkSession, path: str) -> Table:
    measures_ddl = ", ".join(f"{name} double" for name in MEASURES)
    schema = f"city_slug string, obs_date date, {measures_ddl}, source string, removed string, estimated string"
    return Table(spark, path, schema, by_year("obs_date"), DAY_KEY)


def repair_days(history: DataFrame) -> DataFrame:
    """Deduplicate by city and day, null out implausible values, convert wind to km/h and fill short gaps.

    Deduplication keeps the same row as compaction. ``removed`` lists the implausible measures, and
    ``estimated`` lists those interpolated from the remaining values. Longer gaps stay null.
    """
    days = materialize(
        _nullify_implausible_values(
            top_n_per_key(
                nan_to_null(filter_dated(history)), DAY_KEY, deduplication_order(), 1
            )
        )
    )
    estimates = (
        interpolate_gaps(days)
        .groupBy(*DAY_KEY)
        .agg(
            *(
                F.max(F.when(F.col("measure") == name, F.col("value"))).alias(
                    f"{name}_estimate"
                )
                for name in SMOOTH_MEASURES
            )
        )
    )
    filled = {name: F.coalesce(name, f"{name}_estimate") for name in SMOOTH_MEASURES}
    estimated = _concat_matching_names(
        {name: F.col(f"{name}_estimate").isNotNull() for name in SMOOTH_MEASURES}
    )
    with_estimates = days.join(estimates, list(DAY_KEY), "full").fillna({"removed": ""})
    return with_estimates.withColumns(filled).select(
        *days.columns, estimated.alias("estimated")
    )


def _nullify_implausible_values(days: DataFrame) -> DataFrame:
    values = {name: null_if_implausible(F.col(name), name) for name in MEASURES}
    min_above_max = (values["temp_min"] > values["temp_max"]).eqNullSafe(True)
    values |= {
        name: F.when(~min_above_max, values[name]) for name in ("temp_min", "temp_max")
    }
    values["wind_speed"] *= F.when(
        F.col("source") == CURRENT_SOURCE, KMH_PER_MS
    ).otherwise(1.0)
    removed = _concat_matching_names(
        {
            name: F.col(name).isNotNull() & value.isNull()
            for name, value in values.items()
        }
    )
    return days.withColumns(values | {"removed": removed}).select(
        *DAY_KEY, *MEASURES, "source", "removed"
    )


def _concat_matching_names(conditions: dict[str, Column]) -> Column:
    return F.concat_ws(
        ",", *(F.when(condition, name) for name, condition in conditions.items())
    )
