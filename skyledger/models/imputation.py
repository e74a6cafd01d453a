"""Impute humidity from temperature and rain for days whose hourly feed is missing."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.analytics.series import WET_DAY_THRESHOLD_MM, days
from skyledger.functions.numbers import clamp
from skyledger.models.forecasts import HOLDOUT_START
from skyledger.models.regression import fit_linear
from skyledger.quality.history import PLAUSIBLE_RANGES
from skyledger.schemas import DAY_KEY
from skyledger.storage.scratch import materialize

_MAX_DAILY_RANGE = 40.0
_TYPICAL_HUMIDITY = 70.0
# Shrinkage prior: a city's offset gets half weight when it is based on this many days.
_OFFSET_PRIOR_DAYS = 3


def estimated_humidity(
    history: DataFrame, holdout_start: date = HOLDOUT_START
) -> DataFrame:
    """Return an ``estimate`` for days missing humidity (``role`` gap) and days from ``holdout_start`` on (test).

    A regression pooled over all cities is corrected by each city's mean residual. Both are fitted only on
    days before ``holdout_start``, so the test rows measure the accuracy of the imputed values.
    """
    features = {
        "daily_range": clamp(
            F.abs(F.col("high") - F.col("low")), 0.0, _MAX_DAILY_RANGE
        ),
        "warmth": clamp(F.col("temp"), *PLAUSIBLE_RANGES["temp_max"]),
        "wet": (F.col("rain") > WET_DAY_THRESHOLD_MM).cast("double"),
        "log_rain": F.log1p(F.greatest("rain", F.lit(0.0))),
    }
    with_features = days(history).dropna(subset=["temp", "rain"]).withColumns(features)
    examples = materialize(with_features.select(*DAY_KEY, "humidity", *features))

    humidity = F.col("humidity")
    in_training_split = (F.col("obs_date") < holdout_start) & humidity.isNotNull()
    training = examples.filter(
        in_training_split & humidity.between(*PLAUSIBLE_RANGES["humidity"])
    )
    pooled_estimate = fit_linear(
        training, list(features), "humidity", default=_TYPICAL_HUMIDITY
    )
    offset = F.sum(humidity - pooled_estimate) / (F.count("*") + _OFFSET_PRIOR_DAYS)
    offsets = training.groupBy("city_slug").agg(offset.alias("offset"))
    return (
        examples.filter(~in_training_split)
        .join(offsets, "city_slug", "left")
        .select(
            *DAY_KEY,
            F.when(humidity.isNull(), "gap").otherwise("test").alias("role"),
            humidity,
            clamp(
                pooled_estimate + F.zeroifnull("offset"), *PLAUSIBLE_RANGES["humidity"]
            ).alias("estimate"),
        )
    )
