"""Temporary output tables for running jobs against a data directory without modifying it."""

from pyspark.sql import SparkSession

from skyledger.sources.responses import reject_table
from skyledger.sources.tables import history_store, read_history, table_path
from skyledger.storage.files import StoragePath
from skyledger.storage.scratch import scratch_path
from skyledger.storage.table import Table


def create_sandbox_store(spark: SparkSession, data_dir: str) -> Table:
    """Create a store in scratch storage, seeded with the history in ``data_dir``."""
    store = history_store(spark, scratch_path(spark, "history"))
    parquet_path = table_path(data_dir, "city_history")
    if StoragePath(spark, parquet_path).exists():
        return store.adopt(parquet_path)
    store.append(read_history(spark, data_dir))
    return store


def create_sandbox_rejects(spark: SparkSession) -> Table:
    """Create an empty quarantine table for rejected responses in scratch storage."""
    return reject_table(spark, scratch_path(spark, "rejects"))
