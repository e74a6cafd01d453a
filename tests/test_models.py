"""Validate the models against NumPy solvers, injected effects and holdout data."""

import math
from datetime import date

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from skyledger import sql
from skyledger.analytics.queries import trend_significance
from skyledger.models import (
    clusters,
    components,
    forecasts,
    homogenization,
    imputation,
    queries,
)
from skyledger.models.forecasts import HOLDOUT_START
from skyledger.models.regression import fit_linear, fit_logistic
from skyledger.schemas import MEASURES
from skyledger.sources.tables import read_history, read_table, table_path
from tests.building import city, day, make_dataframe, history_row, write_tables
from tests.comparing import assert_same_rows, run_sql
from tests.measuring import measured


def table(name: str, data_dir: str) -> pd.DataFrame:
    columns, rows = run_sql(sql.render_statement(name), data_dir)
    return pd.DataFrame(rows, columns=columns)


def get_holdout_rows_with_lag(daily_pdf: pd.DataFrame, value_col: str) -> list[tuple]:
    """Return (slug, date, value, previous day's value) for each holdout day where both values are present."""
    values = (
        daily_pdf.dropna(subset=value_col)
        .set_index(["city_slug", "obs_date"])[value_col]
        .to_dict()
    )
    lagged = {
        (slug, date.fromordinal(obs_date.toordinal() + 1)): value
        for (slug, obs_date), value in values.items()
    }
    return [
        (*key, values[key], lagged[key])
        for key in values
        if key in lagged and key[1] >= HOLDOUT_START
    ]


def test_seasonal_fit_matches_least_squares(spark, data_dir):
    expected = []
    for slug, city_pdf in (
        table("city_days", data_dir).dropna(subset="temp").groupby("city_slug")
    ):
        if len(city_pdf) >= 730:
            t = np.array(
                [(obs_date - day(1)).days / 365.25 for obs_date in city_pdf.obs_date]
            )
            design = np.column_stack(
                [np.ones_like(t), t, np.cos(2 * np.pi * t), np.sin(2 * np.pi * t)]
            )
            coefs = np.linalg.lstsq(design, city_pdf.temp.to_numpy())[0]
            rmse = np.sqrt(np.mean((design @ coefs - city_pdf.temp) ** 2))
            expected.append(
                (slug, len(city_pdf), coefs[0], coefs[1], math.hypot(*coefs[2:]), rmse)
            )
    assert_same_rows(queries.seasonal_model(spark, data_dir), expected)


def test_principal_components_decompose_correlation_matrix(spark, data_dir):
    history_pdf = (
        table("stored_history", data_dir)
        .query("source == 'open-meteo'")
        .dropna(subset=["obs_date", *MEASURES])
    )
    result_pdf = queries.measure_components(spark, data_dir).toPandas()
    eigenvectors = (
        result_pdf.pivot(index="measure", columns="component", values="loading")
        .loc[list(MEASURES)]
        .to_numpy()
    )
    eigenvalues = 6 * result_pdf.groupby("component").variance_share.first().to_numpy()
    assert set(result_pdf.row_count) == {len(history_pdf)} and list(
        eigenvalues
    ) == sorted(eigenvalues, reverse=True)
    np.testing.assert_allclose(eigenvectors.T @ eigenvectors, np.eye(6), atol=1e-9)
    np.testing.assert_allclose(
        eigenvectors * eigenvalues @ eigenvectors.T,
        history_pdf[list(MEASURES)].corr(),
        atol=1e-9,
    )


def test_constant_measure_yields_no_principal_components(spark):
    rows = [
        history_row(
            "a", day(n), **dict.fromkeys(MEASURES, float(n)) | {"pressure": 0.1}
        )
        for n in range(1, 9)
    ]
    assert components.compute_principal_components(
        make_dataframe(spark, "city_history", rows)
    ).isEmpty()


def test_heat_levels_match_dense_ridge_solution(spark, data_dir):
    monthly_pdf = table("covered_months", data_dir).merge(
        table("latitude_bands", data_dir)
    )
    expected = []
    for band, band_pdf in monthly_pdf.groupby("band"):
        city_dummies, month_dummies = (
            pd.get_dummies(key, dtype=float)
            for key in (band_pdf.city_slug, band_pdf.year * 12 + band_pdf.month)
        )
        num_months = month_dummies.shape[1]
        design = np.block(
            [
                [city_dummies.to_numpy(), month_dummies.to_numpy()],
                [np.zeros((num_months, city_dummies.shape[1])), np.eye(num_months)],
            ]
        )
        coefs = np.linalg.lstsq(
            design, np.concatenate([band_pdf.temp, np.zeros(num_months)])
        )[0]
        temps = band_pdf.groupby("city_slug").temp
        expected += [
            (slug, band, temps.size()[slug], temps.mean()[slug], level)
            for slug, level in zip(city_dummies, coefs)
        ]
    assert_same_rows(queries.adjusted_city_heat(spark, data_dir), expected)


def test_each_city_is_assigned_to_nearest_centroid(spark, data_dir):
    result_pdf = queries.climate_clusters(spark, data_dir).toPandas()
    result_pdf = result_pdf.merge(table("climate_profiles", data_dir), how="outer")
    profiles = np.stack(result_pdf.profile)
    assert set(result_pdf.cluster) == {1, 2, 3, 4, 5}
    centroids = np.stack(
        [
            profiles[result_pdf.cluster == cluster_id].mean(axis=0)
            for cluster_id in range(1, 6)
        ]
    )
    distances = np.linalg.norm(profiles[:, None] - centroids, axis=2)
    assert list(distances.argmin(axis=1) + 1) == list(result_pdf.cluster)
    expected_stats = np.column_stack(
        [distances.min(axis=1), profiles.mean(axis=1), np.ptp(profiles, axis=1)]
    )
    np.testing.assert_allclose(
        result_pdf[["distance", "mean_temp", "seasonal_range"]],
        expected_stats,
        atol=1e-9,
    )


@pytest.mark.parametrize(
    ("temps", "count"),
    [
        ([0.1] * 7, 1),
        ([0.1] * 30 + [0.2, 9.0], 3),
        ([0.1] * 60 + [1.0, 2.0, 3.0, 4.0, 5.0], 5),
    ],
)
def test_cluster_count_is_capped_by_distinct_profiles(spark, temps, count):
    rows = (
        history_row(f"c{n}", date(2020, month, 1), temp)
        for n, temp in enumerate(temps)
        for month in range(1, 13)
    )
    actual = clusters.cluster_by_climate(
        make_dataframe(spark, "city_history", rows)
    ).collect()
    assert len(actual) == len(temps) and {row.cluster for row in actual} == set(
        range(1, count + 1)
    )


def test_forecasts_cover_every_holdout_day_with_lagged_value(spark, data_dir):
    daily_pdf = table("city_days", data_dir)
    temp_forecasts = queries.forecast_temperature(spark, data_dir).collect()
    assert_same_rows(
        [row[:4] for row in temp_forecasts],
        get_holdout_rows_with_lag(daily_pdf, "temp"),
    )
    assert all(math.isfinite(row.predicted) for row in temp_forecasts)
    rain_forecasts = queries.predict_rainy_day(spark, data_dir).collect()
    expected = [
        (slug, obs_date, int(rain > 0.005))
        for slug, obs_date, rain, _ in get_holdout_rows_with_lag(daily_pdf, "rain")
    ]
    assert_same_rows([row[:3] for row in rain_forecasts], expected)
    assert all(0 <= row.probability <= 1 for row in rain_forecasts)


def test_temperature_forecast_beats_persistence_baseline(spark, sample_dir):
    forecast_pdf = queries.forecast_temperature(spark, sample_dir).toPandas()
    rmse, baseline_rmse = (
        np.sqrt(np.mean((forecast_pdf[column] - forecast_pdf.actual) ** 2))
        for column in ("predicted", "previous_temp")
    )
    assert rmse < 0.95 * baseline_rmse


def test_forecast_skill_is_scored_per_city_and_overall(spark, sample_dir):
    forecast_pdf = queries.forecast_temperature(spark, sample_dir).toPandas()
    expected = []
    for slug, group_pdf in [(None, forecast_pdf), *forecast_pdf.groupby("city_slug")]:
        rmse, baseline_rmse = np.sqrt(
            group_pdf[["predicted", "previous_temp"]]
            .sub(group_pdf.actual, axis=0)
            .pow(2)
            .mean()
        )
        expected.append(
            (
                slug,
                len(group_pdf),
                np.mean(group_pdf.predicted - group_pdf.actual),
                rmse,
                baseline_rmse,
                1 - rmse / baseline_rmse,
            )
        )
    assert_same_rows(queries.forecast_skill(spark, sample_dir), expected)


def test_fit_is_stable_when_one_training_row_is_added(spark):
    def fit_and_predict(num_rows: int) -> tuple[float, float]:
        train_df = spark.range(num_rows).selectExpr(
            "double(id) AS x", "2.0D * id AS y", "int(id >= 50) AS high"
        )
        models = fit_linear(train_df, ["x"], "y", default=0.0), fit_logistic(
            train_df, ["x"], "high"
        )
        return tuple(spark.sql("SELECT 90D AS x").select(*models).first())

    assert fit_and_predict(99) == pytest.approx(fit_and_predict(100), rel=0.01)
    assert (
        fit_and_predict(99)[0] == pytest.approx(180, rel=0.01)
        and fit_and_predict(99)[1] > 0.9
    )
    assert fit_and_predict(10)[0] == pytest.approx(180, rel=0.1)


def test_rain_forecast_beats_base_rate(spark, sample_dir):
    daily_pdf = table("city_days", sample_dir).dropna(subset="rain")
    base_rate = np.mean(daily_pdf.rain[daily_pdf.obs_date < HOLDOUT_START] > 0.005)
    forecast_pdf = queries.predict_rainy_day(spark, sample_dir).toPandas()
    assert np.mean(
        (forecast_pdf.probability - forecast_pdf.rainy_day) ** 2
    ) <= 0.75 * np.mean((base_rate - forecast_pdf.rainy_day) ** 2)


def test_humidity_imputation_fills_all_gaps_and_beats_mean_baseline(spark, sample_dir):
    daily_pdf = table("city_days", sample_dir).dropna(subset=["temp", "rain"])
    train_mask = (daily_pdf.obs_date < HOLDOUT_START) & daily_pdf.humidity.notna()
    imputed_pdf = queries.impute_humidity(spark, sample_dir).toPandas()
    columns = ["city_slug", "obs_date", "humidity"]
    assert_same_rows(
        imputed_pdf[columns].to_numpy(), daily_pdf.loc[~train_mask, columns].to_numpy()
    )
    assert imputed_pdf.estimate.between(0, 100).all() and list(
        imputed_pdf.role == "gap"
    ) == list(imputed_pdf.humidity.isna())
    baseline_mae = (
        (daily_pdf.humidity[train_mask].mean() - imputed_pdf.humidity).abs().mean()
    )
    assert (
        imputed_pdf.estimate - imputed_pdf.humidity
    ).abs().mean() <= 0.75 * baseline_mae


@pytest.mark.parametrize(
    ("model", "answer", "altered", "since"),
    [
        (forecasts.next_day_temperature, "predicted", MEASURES, date(2025, 2, 1)),
        (forecasts.next_day_rain, "probability", MEASURES, date(2025, 2, 1)),
        (imputation.estimated_humidity, "estimate", ["humidity"], HOLDOUT_START),
    ],
)
def test_predictions_have_no_data_leakage(
    spark, awkward_dir, model, answer, altered, since
):
    history_df = read_history(spark, awkward_dir)
    shift = F.when(F.col("obs_date") >= since, 3.0).otherwise(0.0)
    perturbed_df = history_df.withColumns(
        {name: F.col(name) + shift for name in altered}
    )
    expected, actual = (
        model(df)
        .where(F.col("obs_date") <= date(2025, 2, 1))
        .select("city_slug", "obs_date", answer)
        .collect()
        for df in (history_df, perturbed_df)
    )
    assert expected
    assert_same_rows(actual, expected)


def test_models_use_fallbacks_without_training_data(spark):
    rows = [
        history_row("a", date(2025, 1, day_num), 999.0, precipitation=1.0)
        for day_num in (1, 2)
    ]
    history_df = make_dataframe(spark, "city_history", rows)
    assert forecasts.next_day_temperature(history_df).first().predicted == 999.0
    assert forecasts.next_day_rain(history_df).first().probability == 0.5
    assert imputation.estimated_humidity(history_df).first().estimate == 70.0


def test_injected_changepoints_are_detected_and_attributed_to_correct_city(spark):
    rng = np.random.default_rng(8)
    day_nums = np.arange(1, 2193)
    base_temps = -8 * np.cos(day_nums / 58.13) + np.repeat(rng.normal(0, 2, 274), 8)
    changepoints = {
        ("c0", date(2022, 5, 1)): 2.0,
        ("c1", date(2021, 7, 1)): -1.5,
        ("c1", date(2024, 3, 1)): 1.0,
        ("far", date(2023, 1, 1)): 3.0,
    }
    cities = [*(city(f"C{n}", 45 + n / 10) for n in range(6)), city("Far", -45.0)]
    rows = []
    for offset, slug in enumerate(entry["city"].lower() for entry in cities):
        temps = (
            base_temps
            + offset
            + np.sin(day_nums / 58.13) * offset / 3
            + rng.normal(0, 0.7, len(day_nums))
        )
        for day_num, temp in zip(day_nums.tolist(), temps.tolist()):
            total_shift = sum(
                shift
                for (shifted_slug, start), shift in changepoints.items()
                if shifted_slug == slug and day(day_num) >= start
            )
            rows.append(
                history_row(
                    slug,
                    day(day_num),
                    9999.0 if day_num == 100 + offset else temp + total_shift,
                )
            )

    monthly_df = homogenization.homogenize_months(
        make_dataframe(spark, "cities", cities),
        make_dataframe(spark, "city_history", rows),
    )
    detected = {
        (row.city_slug, date(row.year, row.month, 1)): row.jump
        for row in monthly_df.collect()
        if row.jump
    }
    assert detected == pytest.approx(
        {key: shift for key, shift in changepoints.items() if key[0] != "far"}, abs=0.25
    )
    assert monthly_df.count() == 72 * len(cities)

    trends = {
        row.city_slug: row
        for row in homogenization.compare_raw_and_adjusted_trends(monthly_df).collect()
    }
    assert trends["c0"].raw_slope - trends["c3"].raw_slope > 0.3
    assert trends["c0"].adjusted_slope == pytest.approx(
        trends["c3"].raw_slope, abs=0.08
    )
    assert trends["c3"].adjusted_slope == trends["c3"].raw_slope
    neighbour_and_break_counts = [
        (trends[slug].neighbours, trends[slug].breaks) for slug in ("c1", "c3", "far")
    ]
    assert neighbour_and_break_counts == [(5, 2), (5, 0), (0, None)]


def test_recorded_relocation_is_detected_with_one_neighbour_when_closer_ones_lack_overlap(
    spark,
):
    rng = np.random.default_rng(9)
    relocation_date = date(2021, 9, 1)
    cities = [
        city("Moved", 45.0),
        city("Witness", 46.0),
        *(city(f"Later{n}", 45.0 + n / 100) for n in range(7)),
    ]
    rows = [
        history_row(f"later{n}", day(day_num), 0.0)
        for n in range(7)
        for day_num in range(1462, 2558)
    ]
    for day_num in range(1, 1462):
        base_temp = rng.normal(10, 3)
        is_relocated = day(day_num) >= relocation_date
        rows.append(
            history_row(
                "moved",
                day(day_num),
                base_temp + 1.5 * is_relocated + rng.normal(0, 0.5),
                latitude=45.0 + is_relocated,
            )
        )
        rows.append(history_row("witness", day(day_num), base_temp))

    input_dfs = make_dataframe(spark, "cities", cities), make_dataframe(
        spark, "city_history", rows
    )
    monthly_rows = homogenization.homogenize_months(*input_dfs).collect()
    detected = [
        (row.city_slug, row.year, row.month, row.recorded, row.jump)
        for row in monthly_rows
        if row.jump
    ]
    assert detected == [("moved", 2021, 9, True, pytest.approx(1.5, abs=0.2))]
    assert {
        row.city_slug: row.examined for row in monthly_rows if row.neighbours == 1
    } == {"moved": True, "witness": False}


def test_pair_differences_limit_rows_per_task(spark, monkeypatch):
    monthly_df = spark.range(40 * 60).selectExpr(
        "string(id % 40) AS city_slug",
        "id DIV 40 AS period",
        "id DIV 40 % 12 AS month",
        "sin(id) AS temp",
        "id % 97 = 0 AS recorded",
    )
    pairs_df = spark.range(40 * 6).selectExpr(
        "string(id DIV 6) AS city_slug", "string(id % 40) AS neighbour"
    )
    expected = homogenization._compute_pair_differences(monthly_df, pairs_df).collect()
    monkeypatch.setattr("skyledger.operators.rows.ROWS_PER_TASK", 4000)
    actual = (
        homogenization._compute_pair_differences(monthly_df, pairs_df)
        .withColumn("task", F.spark_partition_id())
        .collect()
    )
    assert_same_rows([row[:-1] for row in actual], expected)
    assert (
        len(actual) == 40 * 6 * 60
        and np.bincount([row.task for row in actual]).max() < 2000
    )


def test_homogenized_trend_limits_rows_per_task(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("skyledger.operators.rows.ROWS_PER_TASK", 2000)
    cities = [city(f"c{n}", 45.0, 8.0 * n - 170) for n in range(40)]
    rows = [
        history_row(f"c{n}", day(day_num), day(day_num).year - 2020.0)
        for n in range(40)
        for day_num in range(1, 1097)
    ]
    data_dir = write_tables(tmp_path, cities=cities, city_history=rows)
    with measured(spark) as metrics:
        trends = (
            queries.homogenized_trend(spark, data_dir)
            .select("raw_slope", "adjusted_slope")
            .collect()
        )
    assert_same_rows(trends, [(1.0, 1.0)] * len(cities))
    assert metrics.most_rows_shuffled_to_a_task < len(rows) / 5


def test_trend_comparison_limits_rows_per_task(spark, monkeypatch):
    monkeypatch.setattr("skyledger.operators.rows.ROWS_PER_TASK", 6000)
    monthly_df = spark.range(200 * 120).selectExpr(
        "string(id DIV 120) AS city_slug",
        "2000 + id % 120 DIV 12 AS year",
        "1 + id % 12 AS month",
        "0 AS neighbours",
        "false AS examined",
        "double(id % 120 DIV 12) AS temp",
        "double(NULL) AS jump",
        "double(id % 120 DIV 12) / 2 AS adjusted_temp",
    )
    with measured(spark) as metrics:
        trends = (
            homogenization.compare_raw_and_adjusted_trends(monthly_df)
            .select("raw_slope", "adjusted_slope")
            .collect()
        )
    assert_same_rows(trends, [(1.0, 0.5)] * 200)
    assert metrics.most_rows_shuffled_to_a_task < 6000


def test_trend_significance_limits_rows_per_task(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("skyledger.operators.rows.ROWS_PER_TASK", 2000)
    rows = [
        history_row(f"c{n}", day(day_num), day(day_num).year - 2020.0)
        for n in range(40)
        for day_num in range(1, 1097)
    ]
    data_dir = write_tables(tmp_path, city_history=rows)
    with measured(spark) as metrics:
        trends = (
            trend_significance(spark, data_dir)
            .select("pairs", "slope", "score")
            .collect()
        )
    assert_same_rows(trends, [(36, 1.0, 36)] * 40)
    assert metrics.most_rows_shuffled_to_a_task < len(rows) / 5


def test_large_history_is_read_in_bounded_splits(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("skyledger.operators.rows.ROWS_PER_TASK", 2000)
    rows = [
        history_row(f"c{n}", day(day_num), 0.0)
        for n in range(40)
        for day_num in range(1, 732)
    ]
    make_dataframe(spark, "city_history", rows).repartition(30).write.parquet(
        table_path(str(tmp_path), "city_history")
    )
    input_dfs = make_dataframe(spark, "cities", [city("c0", 45.0)]), read_history(
        spark, str(tmp_path)
    )
    with measured(spark) as metrics:
        assert homogenization.homogenize_months(*input_dfs).count() == 40 * 24
    tasks = [task for stage_tasks in metrics.tasks.values() for task in stage_tasks]
    assert (
        max(task["Shuffle Write Metrics"]["Shuffle Records Written"] for task in tasks)
        < 4000
    )
    assert spark.conf.get("spark.sql.files.minPartitionNum", None) is None


def test_changepoint_detection_limits_rows_per_task(spark, monkeypatch):
    monkeypatch.setattr("skyledger.operators.rows.ROWS_PER_TASK", 1000)
    differences_df = spark.range(300 * 60).selectExpr(
        "string(id DIV 360) AS city_slug",
        "string(id DIV 60 % 6) AS neighbour",
        "id % 60 AS period",
        "false AS recorded",
        "if(id % 60 < 24, 0D, 2D) AS difference",
    )
    with measured(spark) as metrics:
        changepoints = (
            homogenization._detect_changepoints(differences_df)
            .select("period", "jump")
            .collect()
        )
    assert_same_rows(changepoints, [(24, 2.0)] * 300)
    assert metrics.most_rows_shuffled_to_a_task < 2000


def test_recorded_changes_use_most_frequent_source_and_location_per_month(spark):
    archive, current = "open-meteo", "openweather"
    metadata_by_month = [
        [(archive, 45.0)],
        [(archive, 45.0), (current, 45.0)],
        [
            (archive, 45.0),
            (archive, 45.0),
            (current, 45.0),
            (current, 46.0),
            (current, 47.0),
        ],
        [(None, None), ("unknown", 99.0)],
        [(None, None), (None, None), (current, 46.0)],
        [(archive, 45.0), (current, 46.0), (current, 46.0)],
    ]
    rows = [
        history_row("c", date(2020, month, 1), 0.0)
        | {"source": source, "latitude": latitude}
        for month, metadata in enumerate(metadata_by_month, 1)
        for source, latitude in metadata
    ]
    monthly_df = spark.range(1, 7).selectExpr(
        "'c' AS city_slug", "2020 AS year", "int(id) AS month", "id AS period"
    )
    result_df = homogenization._with_recorded_changes(
        monthly_df, make_dataframe(spark, "city_history", rows)
    )
    assert [row.recorded for row in result_df.orderBy("month").collect()] == [
        False,
        False,
        True,
        False,
        True,
        False,
    ]


def test_changepoints_injected_into_sample_are_detected_with_few_false_positives(
    spark, sample_dir, tmp_path
):
    data_dir = sample_dir.replace("sf0.01", "sf0.1")
    baseline_pdf = queries.homogenize_series(spark, data_dir).toPandas()
    month_counts = baseline_pdf[baseline_pdf.neighbours > 0].groupby("city_slug").size()
    target_slugs = list(month_counts.index[month_counts >= 60][::4])
    # Many neighbours have no data until late 2022, so no method could detect an earlier changepoint.
    is_relocated = (
        F.col("city_slug").isin(target_slugs) & (F.col("obs_date") >= date(2024, 2, 1))
    ).cast("int")
    shifts = {"temp_min": 3.0, "temp_max": 3.0, "latitude": 0.01}
    shifted_cols = {
        name: F.col(name) + shift * is_relocated for name, shift in shifts.items()
    }
    perturbed_df = read_history(spark, data_dir).withColumns(shifted_cols)
    perturbed_df.write.parquet(table_path(str(tmp_path), "city_history"))
    read_table(spark, data_dir, "cities").write.parquet(
        table_path(str(tmp_path), "cities")
    )

    monthly_pdf = queries.homogenize_series(spark, str(tmp_path)).toPandas()
    detected_pdf = monthly_pdf.dropna(subset="jump")
    true_positives_pdf = detected_pdf[
        detected_pdf.city_slug.isin(target_slugs)
        & (detected_pdf.year == 2024)
        & (detected_pdf.month == 2)
    ]
    examined_slugs = set(monthly_pdf.city_slug[monthly_pdf.examined])
    assert (
        len(target_slugs) >= 10
        and len(true_positives_pdf) >= 0.7 * len(target_slugs)
        and true_positives_pdf.jump.median() == pytest.approx(3, abs=0.4)
    )
    assert len(detected_pdf) - len(true_positives_pdf) <= 0.03 * len(examined_slugs)

    trends_pdf = (
        queries.homogenized_trend(spark, str(tmp_path))
        .toPandas()
        .set_index("city_slug")
    )
    assert set(trends_pdf.index[trends_pdf.breaks.notna()]) == examined_slugs
    assert (trends_pdf.raw_slope - trends_pdf.adjusted_slope)[
        true_positives_pdf.city_slug
    ].min() > 0.3
