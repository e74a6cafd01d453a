"""Streaming sinks that write micro-batches to tables."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from skyledger.session import changed_settings
from skyledger.storage.table import Table

# How long a batch waits for another job that is writing the same table.
WAIT_SECONDS = 3600.0

# State grows with the number of cities, so keep it off-heap in RocksDB and use changelog checkpointing.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class StreamConfig:
    """A streaming job's trigger interval and the location of its checkpoint and state tables.

    Without an ``interval`` such as ``"5 minutes"``, the job processes all available input and then stops.
    """

    folder: str
    interval: str | None = None

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        return stream_df.writeStream.option(
            "checkpointLocation", f"{self.folder}/checkpoint"
        ).trigger(**trigger)


def for_each_batch(
    stream_df: DataFrame,
    target: Table,
    config: StreamConfig,
    process_batch: Callable[[DataFrame, int], object],
    mode: str = "append",
) -> StreamingQuery:
    """Call ``process_batch`` with each micro-batch and its id while holding the write lock on ``target``."""

    def process_with_lock(batch_df: DataFrame, batch_id: int) -> None:
        with target.exclusive(WAIT_SECONDS):
            process_batch(batch_df, batch_id)

    with changed_settings(stream_df.sparkSession, _STATE_SETTINGS):
        return (
            config.writer(stream_df)
            .outputMode(mode)
            .foreachBatch(process_with_lock)
            .start()
        )


def upsert_changes(
    aggregates: DataFrame,
    key_columns: Sequence[str],
    result: Table,
    config: StreamConfig,
) -> StreamingQuery:
    """Upsert a streaming aggregate into ``result``. Each batch writes its changed rows without reading existing ones."""
    return for_each_batch(
        aggregates,
        result,
        config,
        lambda batch_df, _: result.upsert(batch_df, key_columns),
        mode="update",
    )
