"""Heat waves, dry and wet spells, temperature records and yearly counts of extreme days."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.analytics.series import (
    WET_DAY_THRESHOLD_MM,
    days,
    get_non_null_days,
    city_date_window,
)
from skyledger.functions.numbers import present
from skyledger.operators.date_sets import (
    date_block,
    date_mask,
    date_runs,
    days_in_range,
)
from skyledger.operators.rows import stack_variants
from skyledger.plans.observations import filter_dated
from skyledger.schemas import DAY_KEY

FROST_DAY_THRESHOLD = 0.0
SUMMER_DAY_THRESHOLD = 25.0
TROPICAL_NIGHT_THRESHOLD = 20.0
HEAVY_RAIN_THRESHOLD_MM = 10.0


def find_heat_waves(
    history: DataFrame, percentile: int = 90, min_days: int = 3
) -> DataFrame:
    """Find runs of at least ``min_days`` consecutive days with highs above the city's nearest-rank ``percentile``."""
    rank_window = Window.partitionBy("city_slug").orderBy("high")
    city_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    meets_rank = (
        F.row_number().over(rank_window).cast("bigint") * 100
        >= F.count("*").over(city_window) * percentile
    )
    hot_days = (
        get_non_null_days(history, "high")
        .withColumn("reached", meets_rank)
        .withColumn(
            "threshold",
            F.min(F.when(F.col("reached"), F.col("high"))).over(city_window),
        )
        .filter(F.col("high") > F.col("threshold"))
    )
    # Gaps and islands: date minus row number is constant within a run of consecutive dates.
    run_id = F.unix_date("obs_date") - F.row_number().over(city_date_window())
    runs = (
        hot_days.withColumn("run", run_id)
        .groupBy("city_slug", "run")
        .agg(
            F.min("obs_date").alias("start_date"),
            F.max("obs_date").alias("end_date"),
            F.count("*").alias("days"),
            F.max("high").alias("peak"),
            F.max("threshold").alias("threshold"),
        )
    )
    return runs.filter(F.col("days") >= min_days).drop("run")


def summarize_dry_and_wet_spells(history: DataFrame) -> DataFrame:
    """Return the count, mean length and longest of each city's dry and wet spells. Ties go to the earliest."""
    keys = ["city_slug", "kind"]
    rain = present("precipitation")
    blocks = (
        filter_dated(history)
        .groupBy("city_slug", date_block())
        .agg(
            date_mask(rain.isNotNull()).alias("known"),
            date_mask(rain > WET_DAY_THRESHOLD_MM).alias("wet"),
        )
    )
    masks_by_kind = {
        "wet": {"mask": F.col("wet")},
        "dry": {"mask": F.col("known").bitwiseXOR(F.col("wet"))},
    }
    runs = date_runs(
        blocks.select("city_slug", "block", stack_variants("kind", masks_by_kind)), keys
    )
    spells = runs.withColumn("days", days_in_range().cast("bigint"))
    return spells.groupBy(*keys).agg(
        F.count("*").alias("spells"),
        F.avg("days").alias("mean_days"),
        F.max("days").alias("longest_days"),
        F.min_by("start_date", F.struct(-F.col("days"), "start_date")).alias(
            "longest_start"
        ),
    )


def find_record_breaking_days(
    history: DataFrame, min_prior_days: int = 60
) -> DataFrame:
    """Find days that set a new record high or low for their city and calendar month."""
    prior_window = city_date_window("month").rowsBetween(Window.unboundedPreceding, -1)

    def build_record_exprs(kind: str, sign: int) -> dict[str, Column]:
        # The sign makes the record the minimum for both highs and lows, so ties resolve to the earliest date.
        value = F.col(kind)
        candidate = F.struct(
            (value * sign).alias("order"), "obs_date", value.alias("value")
        )
        prior_record = F.min(F.when(value.isNotNull(), candidate)).over(prior_window)
        is_new_record = (F.count(kind).over(prior_window) >= min_prior_days) & (
            value * sign < prior_record["order"]
        )
        return {"value": value, "record": prior_record, "broke": is_new_record}

    exprs = {
        "high": build_record_exprs("high", -1),
        "low": build_record_exprs("low", 1),
    }
    flagged_days = (
        days(history)
        .withColumn("month", F.month("obs_date"))
        .select(
            *DAY_KEY,
            *(
                expr.alias(f"{kind}_{name}")
                for kind in exprs
                for name, expr in exprs[kind].items()
            ),
        )
    )
    cols_by_kind = {
        kind: {name: F.col(f"{kind}_{name}") for name in exprs[kind]} for kind in exprs
    }
    return (
        flagged_days.select(*DAY_KEY, stack_variants("kind", cols_by_kind))
        .filter("broke")
        .select(
            *DAY_KEY,
            "kind",
            "value",
            F.col("record.value").alias("old_record"),
            F.col("record.obs_date").alias("old_record_date"),
        )
    )


def compute_monthly_extremes(history: DataFrame, min_days: int = 10) -> DataFrame:
    """Compute ``high`` and ``low`` by city and calendar month; each is null below ``min_days`` days of data."""
    agg_specs = {
        "high": (F.max, present("temp_max")),
        "low": (F.min, present("temp_min")),
    }
    blocks = (
        filter_dated(history)
        .groupBy("city_slug", F.month("obs_date").alias("month"), date_block())
        .agg(
            *(agg(value).alias(kind) for kind, (agg, value) in agg_specs.items()),
            *(
                F.bit_count(date_mask(value.isNotNull())).alias(f"{kind}_days")
                for kind, (_, value) in agg_specs.items()
            ),
        )
    )
    return blocks.groupBy("city_slug", "month").agg(
        *(
            F.when(F.sum(f"{kind}_days") >= min_days, agg(kind)).alias(kind)
            for kind, (agg, _) in agg_specs.items()
        )
    )


def compute_yearly_extremes(history: DataFrame) -> DataFrame:
    """Count frost, heat and heavy-rain days by city and year, with the maximum 1-day and 5-day rainfall."""
    window_5d = city_date_window().rangeBetween(-4, 0)
    rain_5d = F.when(
        F.count("rain").over(window_5d) == 5, F.sum("rain").over(window_5d)
    )
    by_city_year = (
        days(history)
        .withColumn("rain_5d", rain_5d)
        .groupBy("city_slug", F.year("obs_date").alias("year"))
    )
    return by_city_year.agg(
        F.count("*").alias("days"),
        F.count_if(F.col("low") < FROST_DAY_THRESHOLD).alias("frost_days"),
        F.count_if(F.col("high") > SUMMER_DAY_THRESHOLD).alias("summer_days"),
        F.count_if(F.col("low") > TROPICAL_NIGHT_THRESHOLD).alias("tropical_nights"),
        F.count_if(F.col("rain") >= HEAVY_RAIN_THRESHOLD_MM).alias("heavy_rain_days"),
        F.max("rain").alias("max_rain_1d"),
        F.max("rain_5d").alias("max_rain_5d"),
    )
