"""Streaming sources backed by landing folders."""

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from skyledger.session import in_own_session
from skyledger.storage.files import StoragePath
from skyledger.storage.scratch import scratch_path
from skyledger.streaming.sinks import StreamConfig

MIN_DELIVERIES = 3
ROWS_PER_CORE_AND_DELIVERY = 5_000_000


def read_landing_stream(
    spark: SparkSession, folder: str, schema: StructType | str
) -> DataFrame:
    """Stream the Parquet files that land anywhere under ``folder``.

    Each micro-batch reads all new files. A size limit would split a delivery by file, ignoring arrival order.
    """
    return (
        spark.readStream.schema(schema)
        .option("recursiveFileLookup", True)
        .parquet(folder)
    )


def replay(
    df: DataFrame,
    arrival: Column,
    job: Callable[[DataFrame, StreamConfig], StreamingQuery],
    num_batches: int | None = None,
) -> None:
    """Replay a table through a streaming ``job``, as a backfill or a test run.

    ``arrival`` is a numeric column that increases with time. Its range is split into ``num_batches`` equal
    intervals (by default derived from the row count), and each interval's rows land unchanged as one batch.
    After each batch lands, the job is restarted from its checkpoint.
    """
    spark = df.sparkSession
    cores = df.sparkSession.sparkContext.defaultParallelism
    root = StoragePath(spark, scratch_path(spark, "replay"))
    staging_dir = root / "waiting"
    landing_dir = root / "landed"
    start, end, row_count = (
        value or 0
        for value in df.agg(F.min(arrival), F.max(arrival), F.count("*")).first()
    )
    num_batches = num_batches or max(
        MIN_DELIVERIES, math.ceil(row_count / (cores * ROWS_PER_CORE_AND_DELIVERY))
    )
    batch_id = F.least(
        F.floor((arrival - start) / (end - start + 1) * num_batches),
        F.lit(num_batches - 1),
    )
    # Allow more concurrent writers than batches; otherwise each task sorts all its rows before writing.
    writer_conf = {"spark.sql.maxConcurrentOutputFileWriters": num_batches + 1}
    with in_own_session(df.withColumn("delivery", batch_id), writer_conf) as batched_df:
        # Write about one file per core, so even a small batch is read in parallel.
        writer = batched_df.write.option(
            "maxRecordsPerFile", row_count // (num_batches * cores) + 1
        )
        writer.partitionBy("delivery").parquet(str(staging_dir))

    landing_dir.make_folder()
    stream = read_landing_stream(spark, str(landing_dir), df.schema)
    config = StreamConfig(str(root / "progress"))
    for index in range(num_batches):
        name = f"delivery={index}"
        if (staging_dir / name).exists():
            (staging_dir / name).move_to(landing_dir / name)
            job(stream, config).awaitTermination()
