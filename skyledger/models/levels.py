"""Temperature levels that are comparable across cities whose histories cover different months."""

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.analytics.geography import latitude_bands
from skyledger.analytics.series import covered_months, month_index
from skyledger.storage.scratch import materialize


def fit_temperature_levels(
    cities: DataFrame, history: DataFrame, penalty: float = 1.0
) -> DataFrame:
    """Fit each city's ``level`` in the model: monthly temperature = level + month effect of its latitude band.

    The fit minimizes the squared errors plus ``penalty`` times the squared effects. A level is the city's
    mean minus the mean effect of its months, so levels can be eliminated from the normal equations. This leaves
    one linear system per band with one unknown per month, regardless of the number of cities. Spark aggregates
    the coefficients of each system, and one task solves it exactly.
    """
    with_bands = covered_months(history).join(latitude_bands(cities), "city_slug")
    months = materialize(with_bands.select("city_slug", "band", month_index(), "temp"))
    departure = F.col("temp") - F.avg("temp").over(Window.partitionBy("city_slug"))
    periods = (
        months.withColumn("departure", departure)
        .groupBy("band", "period")
        .agg(
            (F.count("*") + penalty).alias("diagonal"),
            F.sum("departure").alias("departure"),
        )
    )
    systems = periods.groupBy("band").cogroup(
        _compute_overlap_corners(months).groupBy("corner_band")
    )
    effects = materialize(
        systems.applyInPandas(_solve_band, "band int, period int, effect double")
    )
    return (
        months.join(effects, ["band", "period"])
        .groupBy("city_slug", "band")
        .agg(
            F.count("*").alias("months"),
            F.avg("temp").alias("raw_mean"),
            F.avg(F.col("temp") - F.col("effect")).alias("level"),
        )
    )


def _compute_overlap_corners(months: DataFrame) -> DataFrame:
    """Build a sparse 2D difference array whose prefix sums give the month-by-month overlap matrix.

    A city with n months adds 1/n to each pair of months it covers, but only emits rows where its coverage
    starts or stops. A gap-free history therefore produces four rows instead of one per pair of months.
    """

    def to_boundaries(periods: Column, sign: int) -> Column:
        return F.transform(
            periods,
            lambda period: F.struct(period.alias("period"), F.lit(sign).alias("sign")),
        )

    covered = F.collect_list("period")
    shifted = F.transform(covered, lambda period: period + 1)
    starts = F.array_except(covered, shifted)
    stops = F.array_except(shifted, covered)
    coverage = months.groupBy("city_slug", F.col("band").alias("corner_band")).agg(
        F.concat(to_boundaries(starts, 1), to_boundaries(stops, -1)).alias("edges"),
        F.count("*").alias("months"),
    )
    corners = coverage.withColumn("a", F.explode("edges")).withColumn(
        "b", F.explode("edges")
    )
    weight = F.sum(F.col("a.sign") * F.col("b.sign") / F.col("months")).alias("weight")
    return corners.groupBy(
        "corner_band", F.col("a.period").alias("row"), F.col("b.period").alias("column")
    ).agg(weight)


def _solve_band(periods: pd.DataFrame, corners: pd.DataFrame) -> pd.DataFrame:
    periods = periods.sort_values("period")
    deltas = np.zeros((len(periods) + 1, len(periods) + 1))
    index_of = periods["period"].searchsorted
    np.add.at(
        deltas,
        (index_of(corners["row"]), index_of(corners["column"])),
        corners["weight"],
    )
    overlap = deltas.cumsum(axis=0).cumsum(axis=1)[:-1, :-1]
    effects = np.linalg.solve(
        np.diag(periods["diagonal"]) - overlap, periods["departure"]
    )
    return periods[["band", "period"]].assign(effect=effects)
