"""Collect Spark execution metrics for a block of code from the test session's event log."""

import json
from collections import defaultdict
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field
from pathlib import Path

from pyspark.sql import SparkSession


def build_event_log_config(log_dir: Path) -> dict[str, str]:
    """Return the Spark config for writing a single uncompressed event log file to ``log_dir``."""
    return {
        "spark.eventLog.enabled": "true",
        "spark.eventLog.dir": str(log_dir),
        "spark.eventLog.compress": "false",
        "spark.eventLog.rolling.enabled": "false",
        "spark.eventLog.includeTaskMetricsAccumulators": "false",
        "spark.sql.ui.explainMode": "simple",
    }


@dataclass
class ExecutionMetrics:
    """Task metrics keyed by stage ID, and the physical plan of every action and write keyed by job description."""

    tasks: dict[int, list[dict]] = field(default_factory=lambda: defaultdict(list))
    plans: dict[str, list[str]] = field(default_factory=lambda: defaultdict(list))

    @property
    def rows_read(self) -> int:
        return sum(
            task["Input Metrics"]["Records Read"]
            for tasks in self.tasks.values()
            for task in tasks
        )

    @property
    def rows_written(self) -> int:
        return sum(
            task["Output Metrics"]["Records Written"]
            for tasks in self.tasks.values()
            for task in tasks
        )

    @property
    def rows_shuffled(self) -> int:
        return sum(self._shuffle_reads())

    @property
    def most_rows_shuffled_to_a_task(self) -> int:
        return max(self._shuffle_reads())

    def _shuffle_reads(self) -> list[int]:
        return [
            task["Shuffle Read Metrics"]["Total Records Read"]
            for tasks in self.tasks.values()
            for task in tasks
        ]


class EventLogReader:
    """Incrementally collect task metrics and query plans logged after the reader is created."""

    def __init__(self, spark: SparkSession):
        self.activity = ExecutionMetrics()
        self._listeners = spark.sparkContext._jsc.sc().listenerBus()
        self._file = next(Path(spark.conf.get("spark.eventLog.dir")).glob("local*"))
        self._listeners.waitUntilEmpty(60_000)
        self._position = self._file.stat().st_size

    def catch_up(self) -> ExecutionMetrics:
        self._listeners.waitUntilEmpty(60_000)
        with self._file.open("rb") as log_file:
            log_file.seek(self._position)
            while (line := log_file.readline()).endswith(b"\n"):
                self._position += len(line)
                event_type = line[: line.find(b",")]
                if event_type.endswith(b'TaskEnd"') and "Task Metrics" in (
                    event := json.loads(line)
                ):
                    self.activity.tasks[event["Stage ID"]].append(event["Task Metrics"])
                elif event_type.endswith(b'SQLExecutionStart"'):
                    event = json.loads(line)
                    self.activity.plans[event["description"]].append(
                        event["physicalPlanDescription"]
                    )
        return self.activity


@contextmanager
def measured(spark: SparkSession) -> Iterator[ExecutionMetrics]:
    """Yield execution metrics for the ``with`` block. They are populated only after the block exits."""
    reader = EventLogReader(spark)
    yield reader.activity
    reader.catch_up()
