"""Intermediate tables in the cluster's shared folder, ``spark.checkpoint.dir``.

A written table outlives any executor, cuts the lineage, gives the optimizer a true size, and lets each
reader prune the columns that it does not need.
"""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from skyledger.storage.files import StoragePath

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_application_folders: dict[tuple[str, str], str] = {}


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path accessible to all executors. Its contents are deleted when the application exits."""
    return f"{_application_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to scratch space once and read them back. The files last until the application exits."""
    return _write_and_read(
        rows, scratch_path(rows.sparkSession, "stage"), rows.sparkSession
    )


@contextmanager
def materialized(
    rows: DataFrame, spark: SparkSession | None = None
) -> Iterator[DataFrame]:
    """Like ``materialize``, but clean up when the block exits, so a long-running stream does not leak files.

    A stream's own session may have adaptive query execution disabled; pass ``spark`` to read with another.
    """
    spark = spark or rows.sparkSession
    path = scratch_path(spark, "stage")
    try:
        yield _write_and_read(rows, path, spark)
    finally:
        StoragePath(spark, path).remove()


def _write_and_read(rows: DataFrame, path: str, spark: SparkSession) -> DataFrame:
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def _application_folder(spark: SparkSession) -> str:
    shared_dir = _shared_folder(spark)
    cache_key = (spark.sparkContext.applicationId, shared_dir)
    if cache_key not in _application_folders:
        folder = StoragePath(spark, shared_dir) / f"skyledger-{uuid.uuid4().hex}"
        folder.make_folder()
        folder.remove_at_exit()
        _application_folders[cache_key] = str(folder)
    return _application_folders[cache_key]


def _shared_folder(spark: SparkSession) -> str:
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if spark.sparkContext.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
        )
    return tempfile.gettempdir()
