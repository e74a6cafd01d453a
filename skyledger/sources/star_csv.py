"""Read and write the star schema as four CSV tables, with the French names and headers the dashboards expect."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from skyledger.sources.csv_format import csv_reader, csv_writer
from skyledger.storage.files import StoragePath

# For each table: its folder, then the header and type of every column in file order.
LAYOUTS = {
    "dim_date": (
        "dim_date.csv",
        {
            "obs_date": ("time", "date"),
            "date_id": ("date_id", "bigint"),
            "year": ("année", "int"),
            "month": ("mois", "int"),
            "day": ("jour", "int"),
        },
    ),
    "dim_city": (
        "dim_ville.csv",
        {
            "city": ("nom", "string"),
            "latitude": ("latitude", "double"),
            "longitude": ("longitude", "double"),
            "city_id": ("ville_id", "bigint"),
        },
    ),
    "dim_source": (
        "dim_source.csv",
        {
            "source_id": ("source_id", "bigint"),
            "source": ("nom_source", "string"),
            "description": ("description", "string"),
        },
    ),
    "fact_weather": (
        "fact_weather.csv",
        {
            "date_id": ("date_id", "bigint"),
            "city_id": ("ville_id", "bigint"),
            "source_id": ("source_id", "bigint"),
            "temp_min": ("temperature_2m_min", "double"),
            "temp_max": ("temperature_2m_max", "double"),
            "temp_mean": ("temp_mean", "double"),
            "precipitation": ("precipitation_sum", "double"),
            "humidity": ("humidity", "double"),
            "pressure": ("pressure", "double"),
            "wind_speed": ("wind_speed", "double"),
            "rainy_day": ("rainy_day", "int"),
            "id": ("id", "bigint"),
        },
    ),
}


@contextmanager
def staged_tables(folder: StoragePath) -> Iterator[str]:
    """Yield a staging folder for the four tables. If the block succeeds, they replace those in ``folder``.

    The previous tables are backed up under ``_earlier``. The fact table is moved out first and published last,
    so even a crash between renames never exposes facts alongside dimensions from a different run.
    """
    run_id = f"{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
    staging_dir = folder / f"_staging-{run_id}"
    backup_dir = folder / "_earlier" / run_id
    names = [name for name, _ in LAYOUTS.values()]
    try:
        yield str(staging_dir)
        for name in reversed(names):
            if (folder / name).exists():
                backup_dir.make_folder()
                (folder / name).move_to(backup_dir / name)
        for name in names:
            (staging_dir / name).move_to(folder / name)
    finally:
        staging_dir.remove()


def export_table(rows: DataFrame, folder: str, table: str) -> None:
    """Write one of the four tables as a directory of CSV part files under ``folder``."""
    name, columns = LAYOUTS[table]
    renamed_df = rows.select(*columns).toDF(*(header for header, _ in columns.values()))
    csv_writer(renamed_df).csv(f"{folder}/{name}")


def read_exported_table(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Read a table written by ``export_table``, restoring the library's column names."""
    name, columns = LAYOUTS[table]
    schema = ", ".join(
        f"`{header}` {data_type}" for header, data_type in columns.values()
    )
    df = csv_reader(spark, schema, free_text=table == "dim_city").csv(
        f"{folder}/{name}"
    )
    # The star schema has no null strings, but the CSV reader parses an empty name as null.
    return df.toDF(*columns).fillna("")
