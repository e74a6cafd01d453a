"""Descriptive statistics, correlations, histograms and samples for exploring the daily history."""

from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.analytics.series import get_non_null_days, facts
from skyledger.functions.arrays import make_struct
from skyledger.functions.numbers import clamp, snap_to_zero, floor_to, varies
from skyledger.operators.quantiles import (
    value_frequencies,
    quantile,
    standard_deviation,
)
from skyledger.operators.rows import stack_variants
from skyledger.schemas import FACT_MEASURES

BIN_WIDTHS = {
    "temp_mean": 2.0,
    "precipitation": 1.0,
    "humidity": 5.0,
    "pressure": 5.0,
    "wind_speed": 5.0,
}


def compute_summary_stats(history: DataFrame) -> DataFrame:
    """Compute count, mean, standard deviation, min, max and exact quartiles of fact rows by city and measure."""
    unpivoted = facts(history).unpivot(
        "city_slug", list(FACT_MEASURES), "measure", "value"
    )
    keys = ("city_slug", "measure")
    return (
        value_frequencies(unpivoted, keys)
        .groupBy(*keys)
        .agg(
            F.max("size").alias("facts"),
            snap_to_zero(F.max("mean")).alias("mean"),
            snap_to_zero(standard_deviation()).alias("sd"),
            F.min("value").alias("lowest"),
            snap_to_zero(quantile(0.25)).alias("q1"),
            snap_to_zero(quantile(0.5)).alias("median"),
            snap_to_zero(quantile(0.75)).alias("q3"),
            F.max("value").alias("highest"),
        )
    )


def compute_correlations(history: DataFrame) -> DataFrame:
    """Compute pairwise Pearson correlations of the fact measures per city; null if either measure is constant.

    A single aggregation sums the values and their products after scaling to whole hundredths. This is exact
    and far cheaper than a running covariance for every pair.
    """
    scaled = facts(history).withColumns(
        {name: F.rint(F.col(name) * 100) for name in FACT_MEASURES}
    )

    def summarize_measure(name: str) -> Column:
        sum_squares = F.sum(F.col(name) * F.col(name))
        return make_struct(
            name=F.lit(name),
            total=F.sum(name),
            squares=sum_squares,
            varies=varies(name),
        )

    measure_stats = {name: summarize_measure(name) for name in FACT_MEASURES}
    pairs = (
        make_struct(
            a=measure_stats[a], b=measure_stats[b], products=F.sum(F.col(a) * F.col(b))
        )
        for a, b in combinations(FACT_MEASURES, 2)
    )
    city_stats = scaled.groupBy("city_slug").agg(
        F.count("*").alias("facts"), F.array(*pairs).alias("pairs")
    )

    a, b, n = F.col("a"), F.col("b"), F.col("facts")
    denominator = F.sqrt(
        _comoment(a.squares, a.total, a.total, n)
        * _comoment(b.squares, b.total, b.total, n)
    )
    coefficient = clamp(
        F.try_divide(_comoment(F.col("products"), a.total, b.total, n), denominator),
        -1.0,
        1.0,
    )
    return city_stats.select("city_slug", "facts", F.inline("pairs")).select(
        "city_slug",
        a["name"].alias("measure_a"),
        b["name"].alias("measure_b"),
        "facts",
        F.when(a.varies & b.varies, coefficient).alias("correlation"),
    )


def compute_histograms(
    history: DataFrame, bin_widths: dict[str, float] = BIN_WIDTHS
) -> DataFrame:
    """Compute the count and ``share`` of fact rows in each non-empty bin, by city and measure."""
    bins = {
        measure: {"bin_start": floor_to(F.col(measure), width)}
        for measure, width in bin_widths.items()
    }
    binned = facts(history).select("city_slug", stack_variants("measure", bins))
    counts = binned.groupBy("city_slug", "measure", "bin_start").agg(
        F.count("*").alias("facts")
    )
    total = F.sum("facts").over(Window.partitionBy("city_slug", "measure"))
    return counts.withColumn("share", F.col("facts") / total)


def sample_by_city_year(
    history: DataFrame, days_per_year: int = 20, seed: int = 0
) -> DataFrame:
    """Return a stratified sample of up to ``days_per_year`` days per city and year.

    Rows are ordered by a hash of the seed, city and date, so the sample is deterministic.
    """
    city_year_window = Window.partitionBy("city_slug", "year")
    hash_window = city_year_window.orderBy(
        F.xxhash64(F.lit(seed), "city_slug", "obs_date"), "obs_date"
    )
    unbounded_window = hash_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    ranked = (
        get_non_null_days(history, "temp")
        .withColumn("year", F.year("obs_date"))
        .withColumns(
            {
                "draw": F.row_number().over(hash_window),
                "days": F.count("*").over(unbounded_window),
            }
        )
    )
    return ranked.filter(F.col("draw") <= days_per_year).select(
        "city_slug", "year", "draw", "days", "obs_date", "temp"
    )


def _comoment(sum_products: Column, sum_a: Column, sum_b: Column, n: Column) -> Column:
    """Return the mean-centered sum of products. Subtracting rounded means first keeps the large terms exact."""
    mean_a = F.rint(sum_a / n)
    mean_b = F.rint(sum_b / n)
    residual_a = sum_a - n * mean_a
    residual_b = sum_b - n * mean_b
    return (
        sum_products
        - mean_b * sum_a
        - mean_a * residual_b
        - residual_a * residual_b / n
    )
