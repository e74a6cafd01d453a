"""Climate normals, daily temperature anomalies and rolling means for each city."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.analytics.series import get_non_null_days, rolling_sum, city_date_window
from skyledger.functions.arrays import array_sum, bind, make_struct
from skyledger.functions.numbers import EPSILON, snap_to_zero
from skyledger.schemas import DAY_KEY

# Real temperatures are well below this magnitude, but some fill values far exceed it.
_LARGE_VALUE_THRESHOLD = 1e3


def compute_monthly_normals(history: DataFrame) -> DataFrame:
    """Compute temperature normals by city and calendar month. Each group has at most 31 rows per year."""
    by_city_month = get_non_null_days(history, "temp").groupBy(
        "city_slug", F.month("obs_date").alias("month")
    )
    deciles = F.percentile("temp", [0.1, 0.9])
    return by_city_month.agg(
        F.count("*").alias("days"),
        F.array_size(F.collect_set(F.year("obs_date"))).cast("bigint").alias("years"),
        *(
            snap_to_zero(F.avg(measure)).alias(f"mean_{measure}")
            for measure in ("temp", "low", "high")
        ),
        snap_to_zero(deciles[0]).alias("p10"),
        snap_to_zero(deciles[1]).alias("p90"),
    )


def compute_daily_anomalies(history: DataFrame, min_samples: int = 30) -> DataFrame:
    """Score each day's temperature against a baseline of all days for the same city and calendar month.

    ``z_score`` is null if the baseline has fewer than ``min_samples`` days or no variance.
    """
    baseline_window = Window.partitionBy("city_slug", "month")
    with_baseline = (
        get_non_null_days(history, "temp")
        .withColumn("month", F.month("obs_date"))
        .withColumns(
            {
                "normal": F.avg("temp").over(baseline_window),
                "spread": F.stddev_samp("temp").over(baseline_window),
                "peers": F.count("*").over(baseline_window),
            }
        )
    )
    has_valid_baseline = (F.col("peers") >= min_samples) & (F.col("spread") >= EPSILON)
    z_score = F.when(
        has_valid_baseline, F.try_divide(F.col("temp") - F.col("normal"), "spread")
    )
    return with_baseline.select(
        *DAY_KEY,
        "temp",
        snap_to_zero(F.col("normal")).alias("normal"),
        snap_to_zero(z_score).alias("z_score"),
    )


def compute_rolling_means(history: DataFrame) -> DataFrame:
    """Compute trailing mean temperatures over 7, 30 and 365 calendar days, and the 30-day standard deviation."""
    window_7d, window_30d = (
        city_date_window().rangeBetween(1 - num_days, 0) for num_days in (7, 30)
    )
    rolling = get_non_null_days(history, "temp").select(
        *DAY_KEY,
        F.avg("temp").over(window_7d).alias("mean_7"),
        F.avg("temp").over(window_30d).alias("mean_30"),
        _long_window_mean(F.col("temp"), 365).alias("mean_365"),
        F.count("*").over(window_30d).alias("days_30"),
        F.stddev_samp("temp").over(window_30d).alias("sd_30"),
    )
    return rolling.withColumns(
        {
            name: snap_to_zero(F.col(name))
            for name in ("mean_7", "mean_30", "mean_365", "sd_30")
        }
    )


def compute_sigma_clipped_normals(
    history: DataFrame, num_sigmas: float = 3.0
) -> DataFrame:
    """Compute monthly normals, iteratively sigma-clipping outliers until none remain.

    ``rounds`` counts the iterations that removed a value. Each group has at most 31 days per year, so it is
    collected into an array once and clipped within its row, avoiding a shuffle on every iteration.
    """
    by_city_month = get_non_null_days(history, "temp").groupBy(
        "city_slug", F.month("obs_date").alias("month")
    )
    groups = by_city_month.agg(F.sort_array(F.collect_list("temp")).alias("temps"))

    def clip(temps: Column, iteration: Column) -> Column:
        """Run one clipping iteration, returning the mean, standard deviation and inliers of ``temps``."""
        size = F.array_size(temps)

        def clip_with_mean(mean: Column) -> Column:
            def build_state(sd: Column) -> Column:
                threshold = num_sigmas * F.coalesce(sd, F.lit(0.0)) + EPSILON
                inliers = F.filter(temps, lambda temp: F.abs(temp - mean) <= threshold)
                return make_struct(
                    size=size, mean=mean, sd=sd, passes=iteration, kept=inliers
                )

            sum_squares = array_sum(temps, lambda temp: (temp - mean) * (temp - mean))
            return bind(F.sqrt(F.try_divide(sum_squares, size - 1)), build_state)

        return bind(F.try_divide(array_sum(temps), size), clip_with_mean)

    def clip_unless_converged(state: Column, _: Column) -> Column:
        has_outliers = F.array_size(state["kept"]) < state["size"]
        return F.when(has_outliers, clip(state["kept"], state["passes"] + 1)).otherwise(
            state
        )

    # Each iteration before convergence removes at least one value, so one iteration per value is enough.
    clipped = groups.withColumn(
        "final",
        F.aggregate("temps", clip(F.col("temps"), F.lit(0)), clip_unless_converged),
    )
    num_days = F.array_size("temps").cast("bigint")
    return clipped.select(
        "city_slug",
        "month",
        num_days.alias("days"),
        (num_days - F.col("final.size")).alias("removed"),
        F.col("final.passes").alias("rounds"),
        F.col("final.mean").alias("mean_temp"),
        snap_to_zero(F.col("final.sd")).alias("sd_temp"),
    )


def _long_window_mean(value: Column, num_days: int) -> Column:
    """Compute a trailing mean over ``num_days`` calendar days using cumulative sums.

    A very large value in a cumulative sum would cause precision loss for all later rows, so these rare
    values are summed separately for each window.
    """
    in_range = F.abs(value) < _LARGE_VALUE_THRESHOLD
    day = F.unix_date("obs_date")
    unbounded_window = city_date_window().rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    outliers = F.collect_list(
        F.when(~in_range, make_struct(day=day, value=value))
    ).over(unbounded_window)
    outlier_sum = array_sum(
        outliers,
        lambda x: F.when(
            (day - x["day"]).between(0, num_days - 1), x["value"]
        ).otherwise(0.0),
    )
    return (rolling_sum(F.when(in_range, value), num_days) + outlier_sum) / rolling_sum(
        F.lit(1), num_days
    )
