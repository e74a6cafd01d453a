"""Spark sessions tuned for these jobs. The settings do not affect job results."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager, suppress

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # Optimize skewed joins even if it requires an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Every micro-batch runs the same plans. These two settings let batches reuse the compiled code.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    # Recording a Python call site for every column makes plans several times slower to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

LOCAL_SETTINGS = {
    "spark.ui.showConsoleProgress": "false",
    "spark.driver.memory": "8g",
    "spark.driver.extraJavaOptions": (
        "-XX:+IgnoreUnrecognizedVMOptions -XX:+UseParallelGC -XX:+UseTransparentHugePages "
        "-Xms3g -Xmn1500m -XX:MetaspaceSize=512m -XX:ReservedCodeCacheSize=512m"
    ),
    # At this heap size, each task would otherwise zero a 64 MB page for every sort and aggregation.
    "spark.buffer.pageSize": "2m",
    # Local files are cheap to open, so pack many small files per task and split medium-sized ones.
    "spark.sql.files.openCostInBytes": "256k",
}


def build_session(settings: dict[str, str] | None = None) -> SparkSession:
    """Get or create the session for a job. The master and cluster resources come from ``spark-submit``."""
    return (
        SparkSession.builder.appName("skyledger")
        .config(map=SETTINGS | (settings or {}))
        .getOrCreate()
    )


def local_session(cores: int, settings: dict[str, str] | None = None) -> SparkSession:
    """Get or create a local-mode session for experiments, tests and datasets of up to a few gigabytes."""
    parallelism_settings = {
        "spark.master": f"local[{cores}]",
        "spark.sql.shuffle.partitions": str(cores),
    }
    return build_session(LOCAL_SETTINGS | parallelism_settings | (settings or {}))


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def fits_broadcast(rows: DataFrame) -> bool:
    """Return whether Spark's size estimate, based on file sizes, is within the broadcast threshold."""
    return (
        _estimated_bytes(rows)
        <= _sql_conf(rows.sparkSession).autoBroadcastJoinThreshold()
    )


def fills_all_cores(scan_df: DataFrame) -> bool:
    """Return whether a scan's files are large enough to give every core a full input split."""
    cores = scan_df.sparkSession.sparkContext.defaultParallelism
    return (
        _estimated_bytes(scan_df)
        >= cores * _sql_conf(scan_df.sparkSession).filesMaxPartitionBytes()
    )


@contextmanager
def changed_settings(
    spark: SparkSession, settings: dict[str, object]
) -> Iterator[None]:
    """Temporarily override session settings, restoring them on exit."""
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, str(value))
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


@contextmanager
def in_own_session(rows: DataFrame, settings: dict[str, object]) -> Iterator[DataFrame]:
    """Yield ``rows`` in an isolated session whose ``settings`` concurrent jobs cannot see or reset."""
    spark = rows.sparkSession
    isolated_session = rows.sparkSession.newSession()
    view = f"rows_{uuid.uuid4().hex}"
    for name, value in spark.conf.getAll.items() - isolated_session.conf.getAll.items():
        # Application-level settings cannot be set per session and do not need to be copied.
        with suppress(AnalysisException):
            isolated_session.conf.set(name, value)
    rows.createGlobalTempView(view)
    try:
        with changed_settings(isolated_session, settings):
            yield isolated_session.table(
                f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view}"
            )
    finally:
        spark.catalog.dropGlobalTempView(view)


def _estimated_bytes(rows: DataFrame) -> int:
    return int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def _sql_conf(spark: SparkSession):
    return spark._jsparkSession.sessionState().conf()
