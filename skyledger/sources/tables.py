"""Readers for the input tables of a data folder and for the history store.

A data folder stores each table as ``<name>.parquet``. The daily run's root folder is also a valid data folder:
responses are in its landing folder, and every other table is a managed ``Table`` stored under its name.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.functions.names import slug_of
from skyledger.operators.rows import repartition_small_scan, nan_to_null
from skyledger.schemas import DAY_KEY, TABLE_SCHEMAS
from skyledger.sources.fetch import landed_path, typed_coordinates
from skyledger.storage.files import StoragePath
from skyledger.storage.table import Table, by_year


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def landing_folder(root: str) -> str:
    return f"{root}/landing"


def managed_table(spark: SparkSession, root: str, name: str) -> Table:
    """Return the job-managed table called ``name`` under ``root``."""
    path = f"{root}/{name}"
    return (
        history_store(spark, path)
        if name == "city_history"
        else Table(spark, path, TABLE_SCHEMAS[name])
    )


def responses_path(spark: SparkSession, data_dir: str, service: str) -> str:
    """Return the path of the ``archive`` or ``current`` service's responses in a data folder."""
    landing_path = landed_path(landing_folder(data_dir), service)
    return (
        landing_path
        if StoragePath(spark, landing_path).exists()
        else table_path(data_dir, f"{service}_responses")
    )


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema to avoid schema inference."""
    if name.endswith("_responses"):
        return spark.read.schema(TABLE_SCHEMAS[name]).parquet(
            responses_path(spark, data_dir, name.partition("_")[0])
        )
    table = managed_table(spark, data_dir, name)
    return (
        table.read()
        if table.version().number
        else table.scan([table_path(data_dir, name)])
    )


def read_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "city_history")


def read_responses(spark: SparkSession, data_dir: str, service: str) -> DataFrame:
    """Read a data folder's ``archive`` or ``current`` responses using ``read_responses_from_path``."""
    return read_responses_from_path(
        spark, responses_path(spark, data_dir, service), service
    )


def read_responses_from_path(spark: SparkSession, path: str, service: str) -> DataFrame:
    """Read one service's landed responses into enough partitions to parse them in parallel."""
    return repartition_small_scan(
        spark.read.schema(TABLE_SCHEMAS[f"{service}_responses"]).parquet(path)
    )


def read_registry(spark: SparkSession, path: str) -> DataFrame:
    """Read the city registry (``city``, ``latitude``, ``longitude``) from Parquet or a CSV with a header."""
    cities = (
        spark.read.csv(path, header=True, escape='"')
        if path.endswith(".csv")
        else spark.read.parquet(path)
    )
    return cities.select("city", *typed_coordinates())


def history_store(spark: SparkSession, path: str) -> Table:
    """Return the history table at ``path``: unrounded daily records for every city from both sources.

    It is partitioned by year and sorted by slug, so the file count scales with data size, not the number of cities.
    """
    return Table(
        spark, path, TABLE_SCHEMAS["city_history"], by_year("obs_date"), DAY_KEY
    )


def stored_history(store: Table) -> DataFrame:
    """Read all stored rows, converting NaN to null."""
    return nan_to_null(store.read())


def read_city_history(store: Table, city: str) -> DataFrame:
    """Read one city's stored rows (empty if it has no history). The scan skips the files of other slugs."""
    return nan_to_null(store.read().filter(F.col("city_slug") == slug_of(F.lit(city))))
