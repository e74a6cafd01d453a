"""Check report query plans for column pruning, predicate pushdown, shuffle counts and partial aggregation."""

import re

import pytest

from skyledger.catalog import QUERIES
from tests.comparing import get_query_plan

# Maximum number of shuffles allowed per report.
EXPECTED_SHUFFLE_COUNTS = {
    "city_requests": 0,
    "implausible_values": 0,
    "city_variability": 1,
    "decode_archive_hourly": 1,
    "measure_correlations": 1,
    "zero_fill_bias": 1,
    **dict.fromkeys(
        [
            "city_location_periods",
            "climate_normals",
            "climate_trend",
            "clipped_normals",
            "daily_cycle",
            "describe_measures",
            "exploration_sample",
            "heat_waves",
            "hourly_to_daily",
            "interpolate_gaps",
            "measure_histograms",
            "monthly_series",
            "pressure_falls",
            "rain_spells",
            "record_temperatures",
            "rolling_temperature",
            "seasonal_model",
            "temperature_anomalies",
            "yearly_extremes",
        ],
        2,
    ),
}


@pytest.mark.parametrize("name", EXPECTED_SHUFFLE_COUNTS)
def test_plan_limits_shuffles_and_aggregates_before_first_shuffle(
    spark, sample_dir, name
):
    *downstream_stages, scan_stage = get_query_plan(
        QUERIES[name](spark, sample_dir)
    ).split("Exchange ")
    assert len(downstream_stages) <= EXPECTED_SHUFFLE_COUNTS[name]
    assert not downstream_stages or "partial_" in scan_stage
    assert not any(
        stage.startswith("SinglePartition")
        for stage in [*downstream_stages, scan_stage]
    )


@pytest.mark.parametrize(
    ("name", "columns"),
    [
        ("dim_date", {"obs_date"}),
        ("heat_waves", {"city_slug", "obs_date", "temp_max"}),
        ("rain_spells", {"city_slug", "obs_date", "precipitation"}),
        ("rolling_temperature", {"city_slug", "obs_date", "temp_min", "temp_max"}),
        ("climate_trend", {"city_slug", "obs_date", "temp_min", "temp_max", "source"}),
        ("approx_hourly_coverage", {"city", "obs_ts"}),
        (
            "pressure_falls",
            {"load_id", "city", "fetched_at", "obs_ts", "pressure", "wind_speed"},
        ),
    ],
)
def test_unused_columns_are_pruned(spark, sample_dir, name, columns):
    read_schemas = re.findall(
        r"ReadSchema: (.*)",
        get_query_plan(QUERIES[name](spark, sample_dir), "formatted"),
    )
    assert set(re.findall(r"(\w+):", " ".join(read_schemas))) == columns


@pytest.mark.parametrize(
    ("name", "condition"),
    [
        ("city_variability", "In(source"),
        ("decode_archive_daily", "EqualTo(feed,daily)"),
        ("backfill_requests", "LessThanOrEqual(obs_date"),
        ("new_days_only", "GreaterThanOrEqual(obs_date"),
    ],
)
def test_filters_are_pushed_down(spark, sample_dir, name, condition):
    pushed_filters = re.findall(
        r"PushedFilters: (.*)",
        get_query_plan(QUERIES[name](spark, sample_dir), "formatted"),
    )
    assert condition in " ".join(pushed_filters)
