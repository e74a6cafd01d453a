"""Harmonic regression of each city's temperature: a level, a linear trend and an annual cycle."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.analytics.series import get_non_null_days
from skyledger.schemas import ARCHIVE_START

DAYS_PER_YEAR = 365.25


def seasonal_fit(history: DataFrame, min_days: int = 730) -> DataFrame:
    """Return the least-squares ``level``, ``trend`` per year, seasonal ``amplitude`` and ``rmse`` per city.

    Cities with fewer than ``min_days`` days are excluded. Time is measured from the start of the archive.
    The fit needs only the means and covariances of its terms, so all cities are fitted in one aggregation,
    followed by Cramer's rule on each row.
    """
    years = F.datediff("obs_date", F.lit(ARCHIVE_START)) / DAYS_PER_YEAR
    terms = {
        "trend": years,
        "cosine": F.cos(2 * math.pi * years),
        "sine": F.sin(2 * math.pi * years),
    }
    variables = sorted([*terms, "temp"])
    moments = (
        get_non_null_days(history, "temp")
        .withColumns(terms)
        .groupBy("city_slug")
        .agg(
            F.count("*").alias("days"),
            *(F.avg(name).alias(f"mean_{name}") for name in variables),
            *(
                F.covar_pop(a, b).alias(f"{a}_{b}")
                for a in variables
                for b in variables
                if a <= b
            ),
        )
        .filter(F.col("days") >= min_days)
    )

    def covariance(a: str, b: str) -> Column:
        return F.col("_".join(sorted([a, b])))

    def determinant(replaced_term: str | None = None) -> Column:
        return _determinant_3x3(
            [
                [covariance(a, "temp" if b == replaced_term else b) for b in terms]
                for a in terms
            ]
        )

    fitted = moments.withColumn("determinant", determinant()).withColumns(
        {term: F.try_divide(determinant(term), "determinant") for term in terms}
    )
    residual_variance = covariance("temp", "temp") - sum(
        F.col(term) * covariance(term, "temp") for term in terms
    )
    return fitted.select(
        "city_slug",
        "days",
        (
            F.col("mean_temp")
            - sum(F.col(term) * F.col(f"mean_{term}") for term in terms)
        ).alias("level"),
        "trend",
        F.hypot("cosine", "sine").alias("amplitude"),
        F.sqrt(F.abs(residual_variance)).alias("rmse"),
    )


def _determinant_3x3(matrix: Sequence[Sequence[Column]]) -> Column:
    (a, b, c), (d, e, f), (g, h, i) = matrix
    return a * (e * i - f * h) - b * (d * i - f * g) + c * (d * h - e * g)
