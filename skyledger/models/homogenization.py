"""Detect and remove artificial breaks in temperature series, following Menne and Williams (2009).

Neighbouring cities have similar weather, so their difference series is flat until one is relocated or changes
source. A changepoint is attributed to a city when most of its pairwise comparisons show it. Where the history
records a relocation or source change, that date is tested directly, and one neighbour is enough to confirm it.
"""

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyledger.analytics.geography import get_slug_locations
from skyledger.analytics.series import (
    MIN_DAYS_PER_MONTH,
    days,
    month_index,
    compute_monthly_means,
)
from skyledger.analytics.trends import seasonal_kendall
from skyledger.functions.arrays import make_struct
from skyledger.functions.geo import has_valid_coordinates
from skyledger.functions.times import year_and_month
from skyledger.operators.rows import limit_split_size, repartition_to_fit_memory
from skyledger.operators.runs import run_number
from skyledger.operators.spatial import find_nearest_in_groups
from skyledger.quality.history import plausible_temp
from skyledger.schemas import COORDINATES, KNOWN_SOURCES
from skyledger.storage.scratch import materialize

MAX_NEIGHBOURS = 6
MAX_DISTANCE_KM = 300.0
# Neighbours are selected per three-year span, among the cities that cover most months of that span.
SPAN_YEARS = 3
MIN_SPAN_MONTHS = 30
MIN_SEGMENT_MONTHS = 6
MIN_JUMP = 0.3
# Well above the usual 2, because the best of many splits is tested and months are not independent.
MIN_T_SCORE = 5.0
MIN_RECORDED_T_SCORE = 3.5
TIMING_TOLERANCE_MONTHS = 2

_PAIR_KEYS = ("city_slug", "neighbour")
_CITY_MONTH_KEYS = ("city_slug", "year", "month")
# Prefer a recorded change date unless another split explains more variance by this factor.
_RECORDED_CHANGE_BOOST = 1.25


def homogenize_months(cities: DataFrame, history: DataFrame) -> DataFrame:
    """Return each city's well-covered months, with earlier segments adjusted to the level of the latest.

    ``jump`` is the size of the break at the start of a month, if any, and ``adjustment`` is the sum of all
    later jumps. ``recorded`` flags a month whose most frequent source or coordinates changed. ``neighbours``
    counts the city's pairwise comparisons. A city is ``examined`` if it has at least two, or one that spans a
    recorded change; otherwise no break can be attributed to it and its series is left unadjusted.
    Days with implausible temperatures are excluded.
    """
    clean_days = days(
        repartition_to_fit_memory(history, ["city_slug"], sorts=2)
    ).withColumn("temp", plausible_temp())
    flagged_months = _with_recorded_changes(
        compute_monthly_means(clean_days).withColumn("period", month_index()), history
    )
    with limit_split_size(history):
        months = materialize(flagged_months)
    differences = materialize(
        _compute_pair_differences(months, materialize(_find_neighbours(cities, months)))
    )
    spans = materialize(_summarize_pair_spans(differences))
    breaks = _confirm_changepoints(_detect_changepoints(differences), spans)
    is_examined = (F.count("*") >= 2) | F.bool_or("spans_change")
    neighbour_stats = spans.groupBy("city_slug").agg(
        F.count("*").alias("neighbours"), is_examined.alias("examined")
    )

    later_months = (
        Window.partitionBy("city_slug")
        .orderBy(F.desc("period"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    row_count = months.count()
    join_keys = ["city_slug", "period"]
    with_breaks = repartition_to_fit_memory(months, join_keys, size=row_count).join(
        breaks, join_keys, "left"
    )
    return (
        repartition_to_fit_memory(with_breaks, ["city_slug"], sorts=2, size=row_count)
        .join(neighbour_stats, "city_slug", "left")
        .withColumn("adjustment", F.zeroifnull(F.sum("jump").over(later_months)))
        .select(
            "city_slug",
            "year",
            "month",
            F.zeroifnull("neighbours").alias("neighbours"),
            F.col("examined").eqNullSafe(True).alias("examined"),
            "temp",
            "recorded",
            "jump",
            "adjustment",
            (F.col("temp") + F.col("adjustment")).alias("adjusted_temp"),
        )
    )


def compare_raw_and_adjusted_trends(homogenized: DataFrame) -> DataFrame:
    """Compute each city's robust warming trend and its significance for the raw and adjusted series.

    ``breaks`` is null for a city that could not be examined, to distinguish it from one with no breaks.
    """
    months = materialize(homogenized)

    def fit_trend(temp_col: str, prefix: str) -> DataFrame:
        fitted = seasonal_kendall(months.withColumn("temp", F.col(temp_col))).select(
            "city_slug", "slope", "z_score"
        )
        return fitted.toDF("city_slug", f"{prefix}_slope", f"{prefix}_z_score")

    break_count = F.when(F.bool_or("examined"), F.count("jump"))
    breaks = months.groupBy("city_slug", "neighbours").agg(break_count.alias("breaks"))
    return breaks.join(fit_trend("temp", "raw"), "city_slug").join(
        fit_trend("adjusted_temp", "adjusted"), "city_slug"
    )


def _with_recorded_changes(months: DataFrame, history: DataFrame) -> DataFrame:
    """Add ``recorded``: whether the month's most frequent source or location differs from the last known one."""
    preceding = (
        Window.partitionBy("city_slug")
        .orderBy("period")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    relocated, source_changed = (
        F.col(name) != F.last(name, ignorenulls=True).over(preceding)
        for name in ("place", "source")
    )
    with_metadata = months.join(
        _get_modal_source_and_place(history).hint("merge"), list(_CITY_MONTH_KEYS)
    )
    by_city = repartition_to_fit_memory(
        with_metadata, ["city_slug"], size=history.count() // MIN_DAYS_PER_MONTH
    )
    return by_city.select(
        *months.columns, (relocated | source_changed).eqNullSafe(True).alias("recorded")
    )


def _get_modal_source_and_place(history: DataFrame) -> DataFrame:
    """Return the most frequent known ``source`` and ``place`` per city and month, breaking ties by lowest value."""
    source = F.when(F.col("source").isin(*KNOWN_SOURCES), F.col("source"))
    metadata = {
        "source": source,
        "place": F.when(has_valid_coordinates(), F.xxhash64(*COORDINATES)),
    }
    df = history.withColumns(metadata).select("city_slug", *year_and_month(), *metadata)
    # Counting keeps one entry per source and place, whereas ``mode`` would sort every input row of a task.
    counts = repartition_to_fit_memory(
        df.groupBy(*df.columns).count(), _CITY_MONTH_KEYS, size=history.count()
    )
    for name in metadata:
        rank = -F.sum("count").over(Window.partitionBy(*_CITY_MONTH_KEYS, name))
        counts = counts.withColumn(
            name,
            F.when(F.col(name).isNotNull(), make_struct(rank=rank, value=F.col(name))),
        )
    return counts.groupBy(*_CITY_MONTH_KEYS).agg(
        *(F.min(name)["value"].alias(name) for name in metadata)
    )


def _find_neighbours(cities: DataFrame, months: DataFrame) -> DataFrame:
    """Find each slug's nearest neighbours per span. Any two slugs that cover a span share at least 24 months."""
    spans = months.withColumn(
        "group", F.explode(F.sequence(F.col("year") - (SPAN_YEARS - 1), "year"))
    )
    covered = (
        spans.groupBy(F.col("city_slug").alias("name"), "group")
        .count()
        .filter(F.col("count") >= MIN_SPAN_MONTHS)
    )
    nearest = find_nearest_in_groups(
        get_slug_locations(cities).join(covered, "name"),
        MAX_NEIGHBOURS,
        MAX_DISTANCE_KM,
    )
    return nearest.select("name", "neighbour").distinct().toDF(*_PAIR_KEYS)


def _compute_pair_differences(months: DataFrame, pairs: DataFrame) -> DataFrame:
    """Compute the deseasonalized temperature difference (city minus neighbour) for each shared month.

    ``recorded`` flags the first shared month after a change in the city only, given enough months on both sides.
    ``excused`` flags the first after a change in the neighbour, which is then excluded from the vote on that break.
    """
    change_count = F.count_if("recorded").over(
        Window.partitionBy("city_slug").orderBy("period")
    )
    city_df = repartition_to_fit_memory(months, ["city_slug"]).withColumn(
        "changes", change_count
    )
    neighbour_df = city_df.selectExpr(
        "city_slug AS neighbour",
        "period",
        "temp AS their_temp",
        "changes AS their_changes",
    )
    diff = F.col("temp") - F.col("their_temp")
    pair_window = Window.partitionBy(*_PAIR_KEYS).orderBy("period")
    city_changed, neighbour_changed = (
        F.col(name) != F.lag(name).over(pair_window)
        for name in ("changes", "their_changes")
    )
    centred_window = pair_window.rowsBetween(
        -MIN_SEGMENT_MONTHS, MIN_SEGMENT_MONTHS - 1
    )
    has_enough_months = F.count("*").over(centred_window) == 2 * MIN_SEGMENT_MONTHS
    # The joins fan out each pair to one row per month, and the windows buffer the result in several sort orders at once.
    pair_months = city_df.join(pairs.hint("merge"), "city_slug")
    join_keys = ["neighbour", "period"]
    row_count = (
        months.groupBy("city_slug")
        .count()
        .join(pairs, "city_slug")
        .agg(F.zeroifnull(F.sum("count")))
        .first()[0]
    )
    # Months and pairs are much larger in memory than on disk, so the hints prevent a broadcast join.
    joined = repartition_to_fit_memory(pair_months, join_keys, size=row_count).join(
        neighbour_df.hint("merge"), join_keys
    )
    by_pair = repartition_to_fit_memory(joined, _PAIR_KEYS, sorts=4, size=row_count)
    # Estimate seasonality between recorded changes; otherwise it would absorb part of each jump.
    demeaned = by_pair.withColumn(
        "swing",
        diff
        - F.avg(diff).over(Window.partitionBy(*_PAIR_KEYS, "changes", "their_changes")),
    )
    return demeaned.select(
        *_PAIR_KEYS,
        "period",
        (city_changed & ~neighbour_changed & has_enough_months)
        .eqNullSafe(True)
        .alias("recorded"),
        neighbour_changed.eqNullSafe(True).alias("excused"),
        (diff - F.avg("swing").over(Window.partitionBy(*_PAIR_KEYS, "month"))).alias(
            "difference"
        ),
    )


def _summarize_pair_spans(differences: DataFrame) -> DataFrame:
    """Return each pair's ``first`` and ``last`` period, ``spans_change`` flag and neighbour change periods (``excuses``)."""
    return (
        repartition_to_fit_memory(differences, _PAIR_KEYS)
        .groupBy(*_PAIR_KEYS)
        .agg(
            F.min("period").alias("first"),
            F.max("period").alias("last"),
            F.bool_or("recorded").alias("spans_change"),
            F.collect_list(F.when(F.col("excused"), F.col("period"))).alias("excuses"),
        )
    )


def _detect_changepoints(differences: DataFrame) -> DataFrame:
    """Find each ``jump`` and its ``period`` by binary segmentation, splitting until no significant step remains."""
    final_segments = []
    segments = differences.withColumn("segment", F.lit(0))
    while True:
        with_splits = materialize(
            _with_best_split(repartition_to_fit_memory(segments, _PAIR_KEYS))
        )
        final_segments.append(with_splits.filter(F.col("split").isNull()))
        segments = with_splits.filter(F.col("split").isNotNull())
        if segments.isEmpty():
            break
        segment_id = F.when(
            F.col("period") >= F.col("split"), F.col("split")
        ).otherwise(F.col("segment"))
        segments = segments.withColumn("segment", segment_id).drop("split")

    levels = (
        reduce(DataFrame.union, final_segments)
        .groupBy(*_PAIR_KEYS, "segment")
        .agg(
            F.min("period").alias("period"),
            F.min_by("recorded", "period").alias("recorded"),
            F.avg("difference").alias("level"),
        )
    )
    jump = F.col("level") - F.lag("level").over(
        Window.partitionBy(*_PAIR_KEYS).orderBy("period")
    )
    return levels.select(*_PAIR_KEYS, "period", "recorded", jump.alias("jump")).filter(
        F.abs("jump") >= MIN_JUMP
    )


def _with_best_split(segments: DataFrame) -> DataFrame:
    """Add ``split``: the period of the segment's highest-scoring significant mean shift, or null if there is none."""
    segment_window = Window.partitionBy(*_PAIR_KEYS, "segment").orderBy("period")
    full_window = segment_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    preceding = segment_window.rowsBetween(Window.unboundedPreceding, -1)
    n_total = F.count("*").over(full_window)
    n_before = F.count("*").over(preceding)
    n_after = n_total - n_before
    mean_shift = (
        (F.avg("difference").over(full_window) - F.avg("difference").over(preceding))
        * n_total
        / n_after
    )
    explained_ss = mean_shift * mean_shift * n_before * n_after / n_total
    residual_ss = F.var_pop("difference").over(full_window) * n_total - explained_ss
    t_threshold = F.when(F.col("recorded"), MIN_RECORDED_T_SCORE).otherwise(MIN_T_SCORE)
    is_significant = (
        (F.least(n_before, n_after) >= MIN_SEGMENT_MONTHS)
        & (F.abs(mean_shift) >= MIN_JUMP)
        & (explained_ss * (n_total - 2) >= t_threshold**2 * residual_ss)
    )
    score = explained_ss * F.when(F.col("recorded"), _RECORDED_CHANGE_BOOST).otherwise(
        1
    )
    scored = segments.withColumn("merit", F.when(is_significant, score))
    return scored.withColumn(
        "split", F.max_by("period", "merit").over(full_window)
    ).drop("merit")


def _confirm_changepoints(jumps: DataFrame, spans: DataFrame) -> DataFrame:
    """Keep jumps found in a majority of the city's eligible pairs, and in at least two unless the change is recorded."""
    sign_window = Window.partitionBy("city_slug", F.signum("jump")).orderBy("period")
    neighbour_changed = F.exists(
        "excuses",
        lambda month: F.abs(month - F.col("period")) <= TIMING_TOLERANCE_MONTHS,
    )
    candidates = (
        jumps.join(spans, list(_PAIR_KEYS))
        .filter(~neighbour_changed)
        .withColumn(
            "close",
            F.col("period") - F.lag("period").over(sign_window)
            <= TIMING_TOLERANCE_MONTHS,
        )
        .withColumn("event", run_number(F.col("close"), sign_window) * F.signum("jump"))
        .groupBy("city_slug", "event")
        .agg(
            F.mode("period", deterministic=True).alias("period"),
            F.median("jump").alias("jump"),
            F.bool_or("recorded").alias("recorded"),
            F.array_size(F.collect_set("neighbour")).alias("votes"),
        )
    )
    in_span = F.col("period").between(
        F.col("first") + MIN_SEGMENT_MONTHS, F.col("last") + 1 - MIN_SEGMENT_MONTHS
    )
    eligible_count = F.count_if(in_span & ~neighbour_changed).alias("witnesses")
    vote_counts = (
        candidates.join(spans, "city_slug")
        .groupBy(*candidates.columns)
        .agg(eligible_count)
    )
    confirmed = vote_counts.filter(
        (F.col("recorded") | (F.col("votes") >= 2))
        & (F.col("votes") * 2 > F.col("witnesses"))
    )
    return confirmed.groupBy("city_slug", "period").agg(F.sum("jump").alias("jump"))
