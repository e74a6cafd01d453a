"""Test that approximate and sampled results stay within their stated error bounds."""

import math
from collections import defaultdict

import numpy as np
from pyspark.sql import functions as F

from skyledger import sql
from skyledger.analytics import exploration, hourly, normals
from skyledger.analytics.queries import approx_hourly_quantiles, exploration_sample
from skyledger.quality.feeds import estimate_coverage
from skyledger.quality.queries import approx_hourly_coverage
from skyledger.schemas import HOURLY_MEASURES
from skyledger.sources.tables import read_history, read_table
from tests.building import day, make_dataframe, history_row
from tests.comparing import assert_same_rows, run_sql


def test_approx_quantiles_are_observed_values_within_rank_tolerance(spark, data_dir):
    groups = defaultdict(list)
    for name, _, *values in run_sql(sql.render_statement("newest_hours"), data_dir)[1]:
        for measure, value in zip(HOURLY_MEASURES, values):
            if value is not None:
                groups[name, measure].append(value)
                groups[None, measure].append(value)
    rows = approx_hourly_quantiles(spark, data_dir).collect()
    assert_same_rows(
        [row[:3] for row in rows],
        [(*key, len(values)) for key, values in groups.items()],
    )
    for row in rows:
        values = np.array(groups[row.city, row.measure])
        for name, probability in hourly.QUANTILES.items():
            assert row[name] in values
            assert (values < row[name]).sum() <= (probability + 0.005) * len(values) + 1
            assert (values <= row[name]).sum() >= (probability - 0.005) * len(
                values
            ) - 1


def test_approx_coverage_is_within_tolerance(spark, data_dir):
    exact_counts = {
        row[:2]: row[2:]
        for row in run_sql(sql.render_statement("exact_hourly_coverage"), data_dir)[1]
    }
    rows = approx_hourly_coverage(spark, data_dir).collect()
    assert_same_rows(
        [row[:3] for row in rows],
        [(*period, counts[0]) for period, counts in exact_counts.items()],
    )
    for row in rows:
        for estimate, exact in zip(row[3:], exact_counts[row[:2]][1:]):
            assert abs(estimate - exact) <= max(2, 0.05 * exact)


def test_approx_coverage_ignores_duplicates_order_and_partitioning(spark, sample_dir):
    hourly_df = read_table(spark, sample_dir, "hourly_readings")
    variants = (
        hourly_df.coalesce(1),
        hourly_df.union(hourly_df).repartition(5),
        hourly_df.orderBy(F.desc("obs_ts")).coalesce(1),
    )
    baseline, *results = (
        estimate_coverage(df).drop("row_count").collect() for df in variants
    )
    for result in results:
        assert_same_rows(result, baseline)


def test_sample_is_stratified_unbiased_and_deterministic(spark, data_dir):
    temps_by_city_year = defaultdict(dict)
    for slug, obs_date, _, _, _, temp, _ in run_sql(
        sql.render_statement("city_days"), data_dir
    )[1]:
        if temp is not None:
            temps_by_city_year[slug, obs_date.year][obs_date] = temp
    sample = exploration_sample(spark, data_dir).collect()
    expected_draws = [
        (*key, draw + 1, len(days))
        for key, days in temps_by_city_year.items()
        for draw in range(min(20, len(days)))
    ]
    assert_same_rows([row[:4] for row in sample], expected_draws)
    assert all(row.temp == temps_by_city_year[row[:2]][row.obs_date] for row in sample)
    assert len({(row.city_slug, row.obs_date) for row in sample}) == len(sample)

    before_median = [
        row.obs_date < sorted(temps_by_city_year[row[:2]])[row.days // 2]
        for row in sample
        if row.days > 40
    ]
    assert abs(np.mean(before_median) - 0.5) <= 0.02 + 2 / math.sqrt(len(before_median))
    assert_same_rows(
        exploration.sample_by_city_year(read_history(spark, data_dir).repartition(7)),
        sample,
    )


def test_large_fill_value_affects_only_windows_containing_it(spark):
    rows = [
        history_row("a", day(1), 1e36),
        *(history_row("a", day(n), 0.1) for n in range(2, 400)),
    ]
    rolling_df = normals.compute_rolling_means(
        make_dataframe(spark, "city_history", rows)
    )
    later_means = [
        row.mean_365 for row in rolling_df.collect() if row.obs_date > day(365)
    ]
    assert len(later_means) == 34 and np.allclose(later_means, 0.1, rtol=1e-12)


def test_large_fill_value_does_not_mask_later_spike(spark):
    temps = dict.fromkeys(range(1, 411), 10.0) | {1: 1e36, 400: 9999.0}
    rows = (history_row("a", day(n), temp) for n, temp in temps.items())
    rolling_df = normals.compute_rolling_means(
        make_dataframe(spark, "city_history", rows)
    )
    assert (
        rolling_df.filter(F.col("obs_date") == day(410)).first().mean_365
        == (364 * 10 + 9999) / 365
    )


def test_histogram_bins_extreme_and_negative_values(spark):
    history_df = make_dataframe(
        spark,
        "city_history",
        (history_row("a", day(1), temp) for temp in (1e36, -1e36, -0.01, -2.0, 3.99)),
    )
    bins_df = (
        exploration.compute_histograms(history_df)
        .filter("measure = 'temp_mean'")
        .select("bin_start")
    )
    assert_same_rows(bins_df, [(1e36,), (-1e36,), (-2.0,), (2.0,)])


def test_sigma_clipping_iterates_until_convergence(spark):
    temps = [1.0] * 16 + [10.0**power for power in range(1, 16)]
    history_df = make_dataframe(
        spark,
        "city_history",
        (history_row("a", day(n + 1), temp) for n, temp in enumerate(temps)),
    )
    assert_same_rows(
        normals.compute_sigma_clipped_normals(history_df),
        [("a", 1, 31, 15, 15, 1.0, 0.0)],
    )
