"""Next-day temperature and rain forecasts, trained across all cities and evaluated on a later holdout period.

Each day's features come from windows that end on the previous day. They are relative to the city's own recent
weather, so one model generalizes to every climate, including unseen cities. Implausible values are excluded
from features and training, but every holdout day is still forecast.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.analytics.series import (
    WET_DAY_THRESHOLD_MM,
    previous_day_value,
    get_non_null_days,
    rolling_sum,
    city_date_window,
)
from skyledger.models.regression import fit_linear, fit_logistic
from skyledger.quality.history import null_if_implausible, plausible_temp
from skyledger.schemas import DAY_KEY
from skyledger.storage.scratch import materialize

HOLDOUT_START = date(2025, 1, 1)


def next_day_temperature(
    history: DataFrame, holdout_start: date = HOLDOUT_START
) -> DataFrame:
    """Return ``predicted`` and ``actual`` temperatures for days from ``holdout_start`` with a previous-day value.

    The model learns how far the temperature reverts from its last value towards its trailing means, and
    towards the mean of the same season in the previous year.
    """
    valid_temp = F.col("trusted")
    last_valid_temp = F.last(valid_temp, ignorenulls=True).over(
        city_date_window().rowsBetween(Window.unboundedPreceding, -1)
    )
    features = {
        f"pull_{window_days}": F.zeroifnull(
            _trailing_mean(valid_temp, window_days) - last_valid_temp
        )
        for window_days in (2, 4, 10, 30)
    }
    features["pull_last_year"] = F.zeroifnull(
        _trailing_mean(valid_temp, 61, ending=-335) - last_valid_temp
    )
    examples = materialize(
        get_non_null_days(history, "temp")
        .withColumn("trusted", plausible_temp())
        .select(
            *DAY_KEY,
            F.col("temp").alias("actual"),
            previous_day_value("temp", city_date_window()).alias("previous_temp"),
            last_valid_temp.alias("anchor"),
            (valid_temp - last_valid_temp).alias("change"),
            *(value.alias(name) for name, value in features.items()),
        )
        .filter(F.col("previous_temp").isNotNull())
    )
    training = examples.filter(
        (F.col("obs_date") < holdout_start) & F.col("change").isNotNull()
    )
    predicted_change = fit_linear(training, list(features), "change", default=0.0)
    predicted = F.coalesce(F.col("anchor") + predicted_change, "previous_temp").alias(
        "predicted"
    )
    return examples.filter(F.col("obs_date") >= holdout_start).select(
        *DAY_KEY, "actual", "previous_temp", predicted
    )


def next_day_rain(history: DataFrame, holdout_start: date = HOLDOUT_START) -> DataFrame:
    """Return the rain ``probability`` and ``rainy_day`` for days from ``holdout_start`` with a previous-day value."""
    rainy_day = F.col("rainy_day")
    preceding_window = city_date_window().rowsBetween(Window.unboundedPreceding, -1)

    def lag_one_day(value: Column | str) -> Column:
        return previous_day_value(value, city_date_window())

    def lagged_anomaly(measure: str, window_days: int) -> Column:
        return lag_one_day(measure) - _trailing_mean(F.col(measure), window_days)

    features = {
        "wet_yesterday": lag_one_day(rainy_day),
        "wet_without_pressure": lag_one_day(
            F.when(F.col("pressure").isNull(), rainy_day - 0.5)
        ),
        "wet_month": _trailing_mean(rainy_day, 30),
        "wet_overall": (F.sum(rainy_day).over(preceding_window) + 1)
        / (F.count("*").over(preceding_window) + 2),
        "pressure_level": lag_one_day("pressure")
        - F.avg("pressure").over(preceding_window),
        "pressure_tendency": lagged_anomaly("pressure", 2),
        "humidity_level": lag_one_day("humidity")
        - F.avg("humidity").over(preceding_window),
    }
    examples = materialize(
        get_non_null_days(history, "rain")
        .withColumns(
            {
                name: null_if_implausible(F.col(name), name)
                for name in ("pressure", "humidity")
            }
        )
        .withColumn("rainy_day", (F.col("rain") > WET_DAY_THRESHOLD_MM).cast("int"))
        .select(
            *DAY_KEY,
            rainy_day,
            *(value.cast("double").alias(name) for name, value in features.items()),
        )
        .filter(F.col("wet_yesterday").isNotNull())
        .fillna(0.0, list(features))
    )
    probability = fit_logistic(
        examples.filter(F.col("obs_date") < holdout_start), list(features), "rainy_day"
    )
    return examples.filter(F.col("obs_date") >= holdout_start).select(
        *DAY_KEY, rainy_day, probability.alias("probability")
    )


def compute_temperature_skill(forecasts: DataFrame) -> DataFrame:
    """Compare forecast error with a persistence baseline, per city and overall (null ``city_slug``).

    ``skill`` is the model's relative reduction in root mean squared error compared with that baseline.
    """

    def rmse(prediction_column: str) -> Column:
        return F.sqrt(F.avg(F.pow(F.col(prediction_column) - F.col("actual"), 2)))

    return forecasts.rollup("city_slug").agg(
        F.count("*").alias("days"),
        F.avg(F.col("predicted") - F.col("actual")).alias("bias"),
        rmse("predicted").alias("rmse"),
        rmse("previous_temp").alias("baseline_rmse"),
        (1 - F.try_divide(rmse("predicted"), rmse("previous_temp"))).alias("skill"),
    )


def _trailing_mean(value: Column, window_days: int, ending: int = -1) -> Column:
    return F.try_divide(
        *(
            rolling_sum(term, window_days, ending)
            for term in (value, value.isNotNull().cast("int"))
        )
    )
