"""Tests for the star schema and the daily run that exports it."""

import csv
from dataclasses import replace
from datetime import datetime
from pathlib import Path
from unittest import mock

import pytest
from pyspark.sql import functions as F

from skyledger.plans.daily_run import EmptyHistoryError, RunPaths, refresh
from skyledger.plans.observations import cleaned, harmonized
from skyledger.plans.star import build_star
from skyledger.plans.warehouse import Warehouse
from skyledger.sources.tables import history_store, read_history, table_path
from skyledger.storage.lease import LeaseHeldError, LeaseExpiredError
from tests.building import (
    build_archive_response,
    city,
    build_daily_body,
    day,
    make_dataframe,
    build_hourly_body,
    load,
    build_current_response,
    history_row,
    write_tables,
)
from tests.comparing import assert_same_rows
from tests.stopping import stopped_at_every_commit

NEW_YORK = city("New York", 40.71, -74.0)
DAILY_BODY = build_daily_body(
    [day(1), day(2), day(3)],
    temperature_2m_min=[1.0, None, -2.5],
    temperature_2m_max=[6.25, 8.0, 3.0],
    precipitation_sum=[0.004, 2.5, None],
)
HOURLY_BODY = build_hourly_body(
    [
        f"2020-01-{day_hour}:00"
        for day_hour in ("01T00", "01T01", "01T02", "02T00", "02T23", "04T00")
    ],
    relative_humidity_2m=[60, 61, 61, 80, None, 50],
    pressure_msl=[1010.0, 1011.0, 1012.0, None, None, 1000.0],
    windspeed_10m=[10.0, 12.0, 14.0, 5.0, 6.0, 1.0],
)
CURRENT_BODY = (
    '{"main": {"temp_min": 2.0, "temp_max": 4.5, "humidity": 70, "pressure": 1015},'
    ' "wind": {"speed": 3.6}, "rain": {"1h": 0.3}}'
)
EXPECTED_EXPORT = {
    "dim_date.csv": [
        "time,date_id,année,mois,jour",
        "2020-01-01,1,2020,1,1",
        "2020-01-02,2,2020,1,2",
        "2020-01-03,3,2020,1,3",
        "2020-01-05,4,2020,1,5",
    ],
    "dim_ville.csv": ["nom,latitude,longitude,ville_id", "New York,40.71,-74.0,1"],
    "dim_source.csv": [
        "source_id,nom_source,description",
        "1,open-meteo,API historique",
        "2,openweather,API temps réel",
    ],
    "fact_weather.csv": [
        "date_id,ville_id,source_id,temperature_2m_min,temperature_2m_max,temp_mean,precipitation_sum,"
        "humidity,pressure,wind_speed,rainy_day,id",
        "1,1,1,1.0,6.25,3.62,0.0,60.67,1011.0,12.0,0,1",
        "2,1,1,0.0,8.0,4.0,2.5,80.0,0.0,5.5,1,2",
        "3,1,1,-2.5,3.0,0.25,0.0,0.0,0.0,0.0,0,3",
        "4,1,2,2.0,4.5,3.25,0.3,70.0,1015.0,3.6,1,4",
    ],
}


def create_locations(root: Path, **responses) -> RunPaths:
    landing_dir = write_tables(root / "landed", **responses)
    input_paths = (
        table_path(landing_dir, f"{service}_responses")
        for service in ("archive", "current")
    )
    return RunPaths(
        *input_paths, *(str(root / name) for name in ("store", "rejects", "export"))
    )


def read_exported_lines(directory: Path) -> list[str]:
    parts = [
        list(csv.reader(part_file.read_text(encoding="utf-8").splitlines()))
        for part_file in sorted(directory.glob("*.csv"))
    ]
    return [
        ",".join(fields)
        for fields in [parts[0][0], *(row for part in parts for row in part[1:])]
    ]


def test_daily_run_exports_same_star_schema_when_interrupted_at_every_commit(
    spark, tmp_path
):
    archive_responses = [
        build_archive_response(1, 1, "", "daily", DAILY_BODY) | NEW_YORK,
        build_archive_response(2, 1, "", "hourly", HOURLY_BODY) | NEW_YORK,
    ]
    current_responses = [
        build_current_response(
            day_number, "", datetime(2020, 1, day_number), body=CURRENT_BODY
        )
        | NEW_YORK
        for day_number in (3, 5)
    ]
    paths = create_locations(
        tmp_path,
        archive_responses=archive_responses,
        current_responses=current_responses,
    )
    stopped_at_every_commit(lambda: refresh(spark, paths))
    assert {
        name: read_exported_lines(tmp_path / "export" / name)
        for name in EXPECTED_EXPORT
    } == EXPECTED_EXPORT


@pytest.mark.parametrize(("keep_current", "readings"), [(False, 1), (True, 2)])
def test_previous_readings_are_retained_only_with_keep_current(
    spark, tmp_path, keep_current, readings
):
    for day_number in (8, 9):
        current_responses = [
            build_current_response(day_number, "A", datetime(2020, 1, day_number))
        ]
        paths = create_locations(
            tmp_path,
            archive_responses=load(day_number, "A", [day(1)]),
            current_responses=current_responses,
        )
        star = refresh(spark, paths, keep_current).star
    assert star.fact_weather.filter("source_id = 2").count() == readings


def test_empty_history_raises_and_preserves_existing_export(spark, tmp_path):
    existing_file = tmp_path / "export" / "dim_date.csv"
    existing_file.parent.mkdir()
    existing_file.write_text("earlier")
    with pytest.raises(EmptyHistoryError):
        refresh(spark, create_locations(tmp_path))
    assert existing_file.read_text() == "earlier"


def test_write_failure_or_expired_lease_preserves_previous_export(spark, tmp_path):
    old_star, new_star = (
        build_star(
            cleaned(make_dataframe(spark, "city_history", [history_row(slug, day(1))]))
        )
        for slug in ("old", "new")
    )

    def snapshot_files() -> dict[Path, bytes]:
        return {
            path: path.read_bytes() for path in tmp_path.rglob("*") if path.is_file()
        }

    old_star.export(str(tmp_path))
    files_before = snapshot_files()
    failing_df = new_star.fact_weather.withColumn(
        "id", F.when(F.col("id") > 0, F.raise_error("stop")).otherwise(F.col("id"))
    )
    with pytest.raises(Exception, match="stop"):
        replace(new_star, fact_weather=failing_df).export(str(tmp_path))
    with pytest.raises(LeaseExpiredError):
        new_star.export(
            str(tmp_path), mock.Mock(verify=mock.Mock(side_effect=LeaseExpiredError))
        )
    assert snapshot_files() == files_before

    assert new_star.export(str(tmp_path)).described_facts().first().city == "New"
    [backup_dir] = (tmp_path / "_earlier").iterdir()
    assert read_exported_lines(backup_dir / "dim_ville.csv")[1].startswith("Old")


def test_concurrent_run_is_rejected(spark, tmp_path):
    paths = create_locations(
        tmp_path, current_responses=[build_current_response(1, "A")]
    )
    with history_store(spark, paths.store).exclusive(), pytest.raises(LeaseHeldError):
        refresh(spark, paths)


def test_coordinate_change_duplicates_facts_unless_join_key_includes_coordinates(spark):
    history_df = make_dataframe(
        spark,
        "city_history",
        [history_row("a", day(1)), history_row("a", day(2), latitude=11.0)],
    )
    columns = ["id", "city_id", "date_id", "temp_mean"]
    duplicated_facts = [(1, 1, 1, 0.0), (2, 1, 2, 0.0), (3, 2, 1, 0.0), (4, 2, 2, 0.0)]
    assert_same_rows(
        build_star(cleaned(history_df)).fact_weather.select(columns), duplicated_facts
    )
    corrected_star = build_star(harmonized(history_df), corrected=True)
    assert_same_rows(
        corrected_star.fact_weather.select(columns), [(1, 1, 1, None), (2, 2, 2, None)]
    )


def test_unknown_source_populates_dimensions_but_not_facts(spark):
    build_star(
        cleaned(
            make_dataframe(
                spark, "city_history", [history_row("a", day(1), source="manual")]
            )
        )
    ).register_views()
    row_counts = [
        spark.table(name).count()
        for name in ("dim_date", "dim_city", "dim_source", "fact_weather")
    ]
    assert row_counts == [1, 1, 2, 0]


def test_ids_do_not_depend_on_partitioning(spark, awkward_dir):
    history_df = read_history(spark, awkward_dir)
    baseline_df, repartitioned_df = (
        build_star(cleaned(df)).described_facts()
        for df in (history_df, history_df.repartition(11))
    )
    assert_same_rows(repartitioned_df, baseline_df)


def test_warehouse_extend_preserves_surrogate_keys_and_is_idempotent(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path))
    initial_star = build_star(
        cleaned(make_dataframe(spark, "city_history", [history_row("m", day(5))]))
    )
    warehouse.publish(initial_star)
    new_rows = [
        history_row("m", day(1)),
        history_row("meteo_m", day(5)),
        history_row("a", day(9)),
        history_row("m", day(9), latitude=1.0),
    ]
    stopped_at_every_commit(
        lambda: warehouse.extend(
            cleaned(make_dataframe(spark, "city_history", new_rows))
        )
    )
    assert_same_rows(
        warehouse.read()
        .described_facts()
        .select("id", "date_id", "obs_date", "city_id", "city", "latitude"),
        [
            (1, 1, day(5), 1, "M", 10.0),
            (2, 1, day(5), 1, "M", 10.0),
            (3, 2, day(1), 1, "M", 10.0),
            (4, 3, day(9), 2, "A", 10.0),
            (5, 3, day(9), 3, "M", 1.0),
        ],
    )
    with pytest.raises(FileExistsError):
        warehouse.publish(initial_star)
