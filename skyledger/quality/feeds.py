"""Reliability metrics for the two weather APIs: failed requests, coverage and revisions to fetched values."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.functions.numbers import varies
from skyledger.functions.times import to_calendar_date, year_and_month
from skyledger.operators.rows import nan_to_null
from skyledger.operators.skew import salted_join
from skyledger.schemas import HOURLY_MEASURES
from skyledger.sources.archive import validate_archive
from skyledger.sources.current import validate_current
from skyledger.sources.readings import LOAD_ORDER
from skyledger.sources.responses import is_accepted
from skyledger.storage.scratch import materialize

# 2**14 registers give a HyperLogLog sketch a standard error of 0.8%.
_SKETCH_BITS = 14


def daily_health(
    archive_responses: DataFrame, current_responses: DataFrame
) -> DataFrame:
    """Count requests by outcome and cities with no accepted response, per feed and fetch date."""

    def count_deliveries(validated: DataFrame) -> DataFrame:
        by_request = validated.groupBy(
            "request_id",
            "feed",
            to_calendar_date("fetched_at").alias("fetch_date"),
            "city",
            "reason",
        )
        return by_request.agg(F.count("*").alias("deliveries"))

    reason = F.col("reason")
    count_exprs = {
        "deliveries": F.sum("deliveries"),
        "requests": F.count("*"),
        "accepted": F.count_if(is_accepted()),
        "transport_errors": F.count_if(reason == "transport"),
        "http_errors": F.count_if(reason == "http"),
        "bad_bodies": F.count_if(~reason.isin("transport", "http")),
    }
    requests = count_deliveries(validate_archive(archive_responses)).unionByName(
        count_deliveries(validate_current(current_responses))
    )
    city_counts = requests.groupBy("feed", "fetch_date", "city").agg(
        *(expr.alias(name) for name, expr in count_exprs.items())
    )
    return city_counts.groupBy("feed", "fetch_date").agg(
        *(F.sum(name).alias(name) for name in count_exprs),
        F.count("*").alias("cities_asked"),
        F.count_if(F.col("accepted") == 0).alias("cities_unserved"),
    )


def estimate_coverage(hourly: DataFrame) -> DataFrame:
    """Count fetched rows and approximate distinct cities and city-hours per month, per year and overall.

    HyperLogLog sketches are built once per month, then merged for the yearly and overall rollups.
    """
    key_hashes = {
        "cities": F.xxhash64("city"),
        "city_hours": F.xxhash64("city", "obs_ts"),
    }
    monthly_sketches = hourly.groupBy(*year_and_month("obs_ts")).agg(
        F.count("*").alias("row_count"),
        *(
            F.hll_sketch_agg(key_hash, _SKETCH_BITS).alias(name)
            for name, key_hash in key_hashes.items()
        ),
    )

    def estimate_distinct(name: str) -> Column:
        # An unmerged sketch's estimate depends on row order. Union it with itself to make the result deterministic.
        sketch = F.hll_union_agg(name)
        return F.hll_sketch_estimate(F.hll_union(sketch, sketch)).alias(name)

    agg_exprs = [
        F.zeroifnull(F.sum("row_count")).alias("row_count"),
        *map(estimate_distinct, key_hashes),
    ]
    rollups = monthly_sketches.groupingSets(
        [["year", "month"], ["year"]], "year", "month"
    ).agg(*agg_exprs)
    return rollups.unionByName(
        monthly_sketches.agg(*agg_exprs), allowMissingColumns=True
    )


def summarize_revisions(hourly: DataFrame) -> DataFrame:
    """Summarize how often and how much hourly values change between consecutive loads, per city and measure.

    Days covered by a single load are filtered out first, and rows are deduplicated before the window sort.
    Partitioning by hour as well as city avoids skew from frequently fetched cities.
    """
    load_window = Window.partitionBy("obs_ts", "city").orderBy(*LOAD_ORDER)
    join_keys = ["city", "obs_date"]
    with_dates = hourly.withColumn("obs_date", to_calendar_date("obs_ts"))
    refetched = (
        with_dates.groupBy(*join_keys)
        .agg(varies("load_id").alias("refetched"))
        .filter("refetched")
        .select(*join_keys)
    )
    versions = (
        nan_to_null(
            salted_join(with_dates, materialize(refetched), join_keys, "left_semi")
        )
        .drop("obs_date")
        .distinct()
    )
    pairs = versions.withColumns(
        {
            f"old_{name}": F.lag(name).over(load_window)
            for name in ("load_id", *HOURLY_MEASURES)
        }
    ).filter(F.col("old_load_id").isNotNull())

    def summarize_measure(measure: str) -> Column:
        old, new = F.col(f"old_{measure}"), F.col(measure)
        change = F.when(old != new, F.abs(new - old))
        return F.struct(
            F.lit(measure).alias("measure"),
            F.count("*").alias("pairs"),
            F.count(change).alias("changed"),
            F.count_if(old.isNull() & new.isNotNull()).alias("gained"),
            F.count_if(old.isNotNull() & new.isNull()).alias("lost"),
            F.avg(change).alias("mean_change"),
            F.max(change).alias("max_change"),
        )

    city_stats = pairs.groupBy("city").agg(
        F.array(*map(summarize_measure, HOURLY_MEASURES)).alias("measures")
    )
    return city_stats.select("city", F.inline("measures"))
