"""Test history CSV import and export. The malformed lines are synthetic test data."""

import csv
from pathlib import Path

import pytest

from skyledger import sql
from skyledger.plans.maintenance import (
    bad_line_table,
    import_lines,
    publish_histories,
    parse_and_quarantine_lines,
)
from skyledger.plans.observations import clean_lines
from skyledger.plans.star import build_star
from skyledger.session import changed_settings
from skyledger.sources.history_csv import (
    HEADERS,
    export_histories,
    explode_file_lines,
    read_folder_lines,
)
from skyledger.sources.tables import history_store, read_table
from tests.building import NAN, day, make_dataframe, history_row
from tests.comparing import assert_matches_sql, assert_same_rows

MEASURES_HEADER = "time,temperature_2m_min,temperature_2m_max,precipitation_sum,humidity,pressure,wind_speed"
CSV_FILES = {
    "meteo_new_york.csv": (
        f"{MEASURES_HEADER},ville,source,latitude,longitude\n"
        '2020-01-01,1.005,6.25,,NaN,n/a,3,"York, ""New"" ",open-meteo,40.711,-74\n'
        "2020-01-02,2\n"
        "2020-02-30,1,1,1,1,1,1,x,open-meteo,1,1\n"
        "2020-01-03,1,1,1,1,1,1,x,open-meteo,1,1,\n"
    ),
    "meteo_são_paulo+100%.csv": (
        f"\ufeff\r\n{MEASURES_HEADER},latitude,longitude,ville,source\r\n\r\n"
        + "2020-01-01,1,2,3,4,5,6,-23.5,-46.6,São Paulo,openweather\r\n" * 2
        + f"{MEASURES_HEADER},latitude,longitude,ville,source\r\n"
    ),
    "other.csv": "note,source,time,humidity\nhello,open-meteo,2020-01-05,",
    "meteo_empty.csv": "",
    "meteo_header.csv": MEASURES_HEADER,
    **dict.fromkeys(
        ["a.txt", "b.CSV", "c.csv.bak", "old/d.csv", "year=2020/e.csv", "f.csv/g.csv"],
        "time\n2020-01-01",
    ),
}
EXPECTED_ROWS = [
    (
        "new_york",
        day(1),
        1.005,
        6.25,
        None,
        None,
        None,
        3.0,
        'York, "New" ',
        "open-meteo",
        40.711,
        -74.0,
    ),
    ("new_york", day(2), 2.0, *[None] * 9),
    *[
        (
            "são_paulo+100%",
            day(1),
            1.0,
            2.0,
            3.0,
            4.0,
            5.0,
            6.0,
            "São Paulo",
            "openweather",
            -23.5,
            -46.6,
        )
    ]
    * 2,
    ("other", day(5), *[None] * 7, "open-meteo", None, None),
]


@pytest.fixture
def folder(tmp_path) -> str:
    for name, content in CSV_FILES.items():
        path = tmp_path / "files" / name
        path.parent.mkdir(exist_ok=True)
        path.write_bytes(content.encode())
    return str(tmp_path / "files")


@pytest.fixture
def bad_lines(spark, tmp_path):
    return bad_line_table(spark, str(tmp_path / "bad"))


@pytest.mark.parametrize("stretch_bytes", [10_000, 100, 1])
def test_import_maps_columns_by_file_header_for_any_split_size(
    spark, tmp_path, folder, bad_lines, stretch_bytes
):
    store = history_store(spark, str(tmp_path / "store"))
    for _ in range(2):
        import_lines(read_folder_lines(spark, folder, stretch_bytes), store, bad_lines)
    assert_same_rows(store.read(), EXPECTED_ROWS)
    assert_same_rows(
        bad_lines.read().selectExpr("file_name", "left(line, 10)", "reason", "copies"),
        [
            ("meteo_new_york.csv", "2020-02-30", "bad_date", 1),
            ("meteo_new_york.csv", "2020-01-03", "too_many_cells", 1),
            ("meteo_são_paulo+100%.csv", "time,tempe", "bad_date", 1),
        ],
    )


def test_cleaning_fills_only_columns_present_in_file(spark, folder, bad_lines):
    cleaned_df = clean_lines(
        parse_and_quarantine_lines(read_folder_lines(spark, folder), bad_lines)
    )
    assert_same_rows(
        cleaned_df.select("city", "temp_min", "humidity", "latitude").distinct(),
        [
            ("New York", 1.0, 0.0, 40.711),
            ("New York", 2.0, 0.0, 0.0),
            ("São Paulo+100%", 1.0, 4.0, -23.5),
            ("Other", None, 0.0, None),
        ],
    )
    # Zero-filling the short line's coordinates adds a second New York dimension row, which duplicates its only fact.
    facts_df = build_star(cleaned_df).described_facts().select("city", "temp_mean")
    assert_same_rows(
        facts_df,
        [*[("New York", 3.62)] * 2, ("Other", None), *[("São Paulo+100%", 1.5)] * 2],
    )


def test_import_from_files_table_matches_sql(spark, sample_dir, bad_lines):
    lines_df = parse_and_quarantine_lines(
        explode_file_lines(read_table(spark, sample_dir, "history_files")), bad_lines
    )
    assert_matches_sql(
        lines_df.select("file_name", *HEADERS),
        sql.render_statement("import_history_csv"),
        sample_dir,
    )
    assert_matches_sql(
        clean_lines(lines_df).select(*HEADERS),
        sql.render_statement("clean_observations"),
        sample_dir,
    )


def read_exported_csv(export_dir: Path, slug: str) -> list[list[str]]:
    with (export_dir / f"meteo_{slug}.csv").open(encoding="utf-8", newline="") as file:
        return list(csv.reader(file))


def test_export_layout(spark, tmp_path):
    rows = [
        history_row("a", day(2), 1 / 3, city=' "É", x ', humidity=NAN),
        history_row("a", day(1), source=""),
    ]
    export_histories(make_dataframe(spark, "city_history", rows), str(tmp_path))
    assert read_exported_csv(tmp_path, "a") == [
        f"{MEASURES_HEADER},ville,source,latitude,longitude".split(","),
        ["2020-01-01", *[""] * 6, "a", "", "10.0", "20.0"],
        [
            "2020-01-02",
            repr(1 / 3),
            repr(1 / 3),
            *[""] * 4,
            ' "É", x ',
            "open-meteo",
            "10.0",
            "20.0",
        ],
    ]


def test_export_overwrites_only_exported_cities(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep")
    export_histories(
        make_dataframe(
            spark, "city_history", [history_row("a", day(1)), history_row("b", day(1))]
        ),
        str(tmp_path),
    )
    export_histories(
        make_dataframe(spark, "city_history", [history_row("a", day(2))]), str(tmp_path)
    )
    assert [
        [line[0] for line in read_exported_csv(tmp_path, slug)[1:]] for slug in "ab"
    ] == [["2020-01-02"], ["2020-01-01"]]
    assert (tmp_path / "notes.txt").read_text() == "keep"


@pytest.mark.parametrize("stretch_bytes", [10_000, 7])
def test_reads_special_file_names_and_preserves_trailing_carriage_return(
    spark, tmp_path, bad_lines, stretch_bytes
):
    file_names = [
        "_b.csv",
        ".c.csv",
        "meteo_a:b.csv",
        "a%20b.csv",
        "%%d.csv",
        "x*[y]{z}.csv",
    ]
    (tmp_path / "odd files").mkdir()
    for name in file_names:
        (tmp_path / "odd files" / name).write_bytes(
            b"time,source\n2020-01-01,open-meteo\r"
        )
    lines_df = parse_and_quarantine_lines(
        read_folder_lines(spark, str(tmp_path / "odd files"), stretch_bytes), bad_lines
    )
    assert_same_rows(
        lines_df.select("file_name", "source"),
        [(name, "open-meteo\r") for name in file_names],
    )


def test_export_import_round_trip(spark, tmp_path, folder, bad_lines):
    slugs = ["a/b", "../up", "a%2Fb", "_:*", "nul\0", "é" * 200, ""]
    valid_rows = [
        history_row(slug, day(1), 1e-7 / 3, city=' "x",\r ') for slug in slugs
    ] * 2
    invalid_rows = [
        history_row("new_york", None),
        history_row("são_paulo+100%", day(1), city="two\nlines"),
    ]
    store = history_store(spark, str(tmp_path / "store"))
    for _ in range(2):
        publish_histories(
            make_dataframe(spark, "city_history", valid_rows + invalid_rows),
            folder,
            bad_lines,
        )
    import_lines(read_folder_lines(spark, folder), store, bad_lines)
    assert_same_rows(
        store.read(),
        [
            *make_dataframe(spark, "city_history", valid_rows).collect(),
            EXPECTED_ROWS[-1],
        ],
    )
    quarantined = [
        ("meteo_new_york.csv", "bad_date"),
        ("meteo_são_paulo+100%.csv", "line_break"),
    ]
    assert_same_rows(bad_lines.read().select("file_name", "reason"), quarantined)


def test_export_writes_one_file_per_city_with_small_partitions(spark, tmp_path):
    history_df = make_dataframe(
        spark,
        "city_history",
        (history_row(slug, day(n)) for slug in "abc" for n in range(1, 2001)),
    )
    small_partition_settings = {
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        "spark.sql.execution.arrow.maxRecordsPerBatch": 300,
    }
    with changed_settings(spark, small_partition_settings):
        export_histories(history_df.repartition(6), str(tmp_path))
    assert sorted(path.name for path in tmp_path.iterdir()) == [
        "meteo_a.csv",
        "meteo_b.csv",
        "meteo_c.csv",
    ]
    assert [line[0] for line in read_exported_csv(tmp_path, "b")[1:]] == [
        str(day(n)) for n in range(1, 2001)
    ]
