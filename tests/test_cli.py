"""End-to-end CLI tests, from CSV files and landed API responses to exports."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from skyledger.cli import main
from skyledger.commands import API_KEY_VARIABLE
from skyledger.plans.daily_run import EmptyHistoryError
from skyledger.sources.tables import history_store, read_registry, table_path
from skyledger.storage.table import Table
from skyledger.streaming.monitoring import alert_table, conditions_table
from tests.building import (
    arrow_table,
    day,
    load,
    build_current_response,
    history_row,
    write_tables,
)
from tests.comparing import assert_same_rows


def run_cli(*args: str, **options) -> None:
    main([*args, *(f"--{name}={value}" for name, value in options.items())])


def write_input_table(table_dir: Path, table_name: str, rows) -> Path:
    table_dir.mkdir()
    pq.write_table(arrow_table(table_name, rows), table_dir / "first.parquet")
    return table_dir


def test_batch_commands(spark, tmp_path, capsys):
    (tmp_path / "files").mkdir()
    (tmp_path / "files" / "meteo_old.csv").write_text(
        "time,source\n" + "2020-01-01,open-meteo\n" * 2
    )
    landing_dir = write_tables(
        tmp_path / "in",
        archive_responses=load(1, "A", [day(1)]),
        current_responses=[build_current_response(1, "A")],
    )
    response_paths = {
        service: table_path(landing_dir, f"{service}_responses")
        for service in ("archive", "current")
    }
    store_path = tmp_path / "store"

    run_cli(
        "import-csv",
        folder=tmp_path / "files",
        store=store_path,
        rejects=tmp_path / "lines",
    )
    run_cli("compact", store=store_path, rejects=tmp_path / "discards")
    run_cli(
        "refresh",
        **response_paths,
        store=store_path,
        rejects=tmp_path / "rejects",
        export=tmp_path / "star",
    )
    run_cli(
        "export-csv",
        store=store_path,
        folder=tmp_path / "out",
        rejects=tmp_path / "lines",
    )
    run_cli(
        "import-csv",
        folder=tmp_path / "out",
        store=tmp_path / "copy",
        rejects=tmp_path / "lines",
    )
    run_cli("repair", store=store_path, result=tmp_path / "repaired")
    assert "history stage, replaced: 1 cities" in capsys.readouterr().out
    run_cli("superseded", path=store_path)
    run_cli("read", path=tmp_path / "discards", output=tmp_path / "plain")

    assert (
        spark.read.csv(str(tmp_path / "star" / "fact_weather.csv"), header=True).count()
        == 3
    )
    assert {path.name for path in (tmp_path / "out").iterdir()} == {
        "meteo_a.csv",
        "meteo_old.csv",
    }
    assert_same_rows(
        *(
            history_store(spark, str(path)).read()
            for path in (tmp_path / "copy", store_path)
        )
    )
    assert Table.open(spark, tmp_path / "repaired").read().count() == 3
    assert capsys.readouterr().out.startswith(str(store_path))
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "plain")).select("city_slug", "reason"),
        [("old", "surplus")],
    )


def test_refresh_reports_failure_on_invalid_api_key(spark, tmp_path, capsys):
    # The API key in this error message is a dummy test value.
    current_responses = [
        build_current_response(1, "A", status=401),
        build_current_response(2, "B", error="refused: ?appid=not-a-real-key"),
    ]
    landing_dir = write_tables(
        tmp_path / "in",
        archive_responses=load(1, "A", [day(1)]),
        current_responses=current_responses * 2,
    )
    response_paths = {
        service: table_path(landing_dir, f"{service}_responses")
        for service in ("archive", "current")
    }
    with pytest.raises(SystemExit, match="Every city failed in the current stage"):
        run_cli(
            "refresh",
            **response_paths,
            **{
                name: tmp_path / name
                for name in ("store", "rejects", "export", "report")
            },
        )

    stdout = capsys.readouterr().out
    assert (
        "current feed, rejected for http: 1 requests" in stdout
        and "not-a-real-key" not in stdout
    )
    assert_same_rows(
        Table.open(spark, tmp_path / "report").read(),
        [
            ("history", "a", "replaced", 2, 0, 1, None, None),
            ("current", "a", "failed", 1, 1, 0, "current", "http"),
            ("current", "b", "failed", 1, 1, 0, "current", "transport"),
        ],
    )
    assert read_exported_facts(spark, tmp_path / "export", "id").count() == 1


def read_exported_facts(spark, export_dir: Path, *columns: str):
    return spark.read.csv(
        str(export_dir / "fact_weather.csv"), header=True, inferSchema=True
    ).select(*columns)


def test_pipeline_stages_can_run_individually(spark, tmp_path):
    initial_archive_path = write_input_table(
        tmp_path / "whole", "archive_responses", load(1, "A", [day(2), day(3)], 1.0)
    )
    incremental_archive_path = write_input_table(
        tmp_path / "short", "archive_responses", load(2, "A", [day(1), day(3)], 2.0)
    )
    current_path = write_input_table(
        tmp_path / "polls", "current_responses", [build_current_response(1, "A")]
    )
    store_path = tmp_path / "store"
    warehouse_path = tmp_path / "warehouse"

    run_cli(
        "load-archive",
        archive=initial_archive_path,
        store=store_path,
        rejects=tmp_path / "rejects",
    )
    run_cli("extend-star", store=store_path, warehouse=warehouse_path)
    run_cli(
        "merge-archive",
        archive=incremental_archive_path,
        store=store_path,
        rejects=tmp_path / "rejects",
    )
    run_cli(
        "load-current",
        current=current_path,
        store=store_path,
        rejects=tmp_path / "rejects",
    )
    run_cli(
        "extend-star",
        store=store_path,
        warehouse=warehouse_path,
        export=tmp_path / "grown",
    )
    run_cli("export-star", "--harmonize", store=store_path, export=tmp_path / "rebuilt")

    incremental_df = read_exported_facts(
        spark, tmp_path / "grown", "id", "date_id", "temperature_2m_min"
    )
    assert_same_rows(
        incremental_df, [(1, 1, 1.0), (2, 2, 1.0), (3, 3, 2.0), (4, 4, 3.0)]
    )
    rebuilt_df = read_exported_facts(
        spark, tmp_path / "rebuilt", "date_id", "temperature_2m_min", "wind_speed"
    )
    assert_same_rows(
        rebuilt_df, [(1, 2.0, 9.0), (2, 1.0, 9.0), (3, 2.0, 9.0), (4, 3.0, 9.0)]
    )


def test_star_from_csv_does_not_overwrite_export_when_input_is_empty(spark, tmp_path):
    for name in ("files", "empty"):
        (tmp_path / name).mkdir()
    (tmp_path / "files" / "meteo_a.csv").write_text(
        "time,source,humidity\n2020-01-01,open-meteo,\n"
    )
    output_paths = {"rejects": tmp_path / "lines", "export": tmp_path / "star"}
    run_cli("star-from-csv", folder=tmp_path / "files", **output_paths)
    with pytest.raises(EmptyHistoryError):
        run_cli("star-from-csv", folder=tmp_path / "empty", **output_paths)
    facts_df = read_exported_facts(
        spark, tmp_path / "star", "humidity", "precipitation_sum", "rainy_day"
    )
    assert_same_rows(facts_df, [(0.0, None, 0)])


def test_streaming_commands(spark, tmp_path):
    july_history = [history_row("b", day(183 + offset), 0.0) for offset in range(10)]
    current_path = write_input_table(
        tmp_path / "polls",
        "current_responses",
        [build_current_response(1, "A"), build_current_response(2, "B")],
    )
    archive_path = write_input_table(
        tmp_path / "calls", "archive_responses", load(1, "A", [day(1)])
    )
    table_paths = {"store": tmp_path / "store", "rejects": tmp_path / "rejects"}

    run_cli(
        "adopt",
        history=write_input_table(tmp_path / "history", "city_history", july_history),
        store=table_paths["store"],
    )
    run_cli(
        "stream-alerts",
        landed=current_path,
        progress=tmp_path / "p0",
        store=table_paths["store"],
        alerts=tmp_path / "alerts",
    )
    run_cli(
        "stream-ingest",
        "current",
        landed=current_path,
        progress=tmp_path / "p1",
        **table_paths,
    )
    run_cli(
        "stream-ingest",
        "archive",
        "--keep-current",
        landed=archive_path,
        progress=tmp_path / "p2",
        **table_paths,
    )
    run_cli(
        "stream-table",
        "conditions",
        landed=current_path,
        progress=tmp_path / "p3",
        result=tmp_path / "conditions",
    )

    assert history_store(spark, str(table_paths["store"])).read().count() == 13
    assert conditions_table(spark, str(tmp_path / "conditions")).read().count() == 2
    assert alert_table(spark, str(tmp_path / "alerts")).read().first().request_id == 2


def test_query_command(spark, tmp_path, sample_dir, capsys):
    run_cli("query", "city_heat", data=sample_dir)
    assert "heat_rank" in capsys.readouterr().out
    run_cli("query", "dim_date", data=sample_dir, output=tmp_path / "dates")
    assert spark.read.parquet(str(tmp_path / "dates")).count() > 0


def test_fetch_requires_api_key(spark, tmp_path, monkeypatch):
    monkeypatch.delenv(API_KEY_VARIABLE, raising=False)
    with pytest.raises(SystemExit, match=API_KEY_VARIABLE):
        run_cli("fetch", cities=tmp_path / "cities.csv", landing=tmp_path)


def test_read_registry_supports_csv(spark, tmp_path):
    (tmp_path / "cities.csv").write_text(
        'longitude,city,latitude\n8.64,"Here, There",47.3\n'
    )
    assert (
        read_registry(spark, str(tmp_path / "cities.csv")).first().city == "Here, There"
    )
