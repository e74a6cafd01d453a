"""A merge-on-read Parquet table with atomic commits, whose write cost is proportional to the changed data.

Spark's overwrite deletes a partition before moving the new one in, so a crash in between loses rows. Here
each write goes to a new folder, a *layer*, and is committed by a small version file listing the table's
current layers. A layer that replaces rows records their keys as tombstones, and reads filter out older rows
with those keys. Data files are never deleted; ``superseded`` lists what a retention policy may drop.
"""

from __future__ import annotations

import json
import logging
import os
import re
import uuid
from collections.abc import Collection, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field
from functools import partial, reduce
from itertools import chain
from threading import get_ident

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from skyledger.concurrency import run_concurrently
from skyledger.operators.rows import repartition_by_range
from skyledger.operators.skew import salted_join
from skyledger.storage.files import StoragePath
from skyledger.storage.lease import LEASE_SECONDS, LeaseClaim, lease

UNPARTITIONED = "0"
MAX_LAYERS = 12
# A layer this large may supersede as much older data, too much to keep scanning until MAX_LAYERS forces compaction.
MERGE_BYTES = 1 << 30

_PARTITION_COLUMN = "part"

_log = logging.getLogger(__name__)


def by_month(column: str) -> str:
    """Return a partition expression for the calendar month of a non-null date or timestamp column."""
    return f"year({column}) * 100 + month({column})"


def by_year(column: str) -> str:
    """Return a partition expression for the year of a date column, mapping null to 0."""
    return f"coalesce(year({column}), 0)"


@dataclass(frozen=True)
class Layer:
    """Metadata for one write: its size and either its ``folders`` by partition or an ``adopted`` Parquet table.

    ``hides`` maps comma-joined key columns to tombstone folders, which hold the keys deleted from older layers.
    Tombstones are also partitioned if the key determines the partition.
    """

    bytes: int
    folders: dict[str, str] = field(default_factory=dict)
    hides: dict[str, dict[str, str]] = field(default_factory=dict)
    adopted: str | None = None


@dataclass
class Version:
    """A table snapshot after ``number`` commits: at most ``MAX_LAYERS`` layers, oldest first."""

    schema: str
    partitioning: str
    number: int = 0
    layers: list[Layer] = field(default_factory=list)

    @property
    def partition(self) -> Column:
        return F.expr(self.partitioning).cast("bigint")

    def follows_from(self, key: Collection[str]) -> bool:
        """Return whether the ``key`` columns alone determine a row's partition."""
        columns = {column["name"] for column in json.loads(self.schema)["fields"]}
        return columns.intersection(re.findall(r"\w+", self.partitioning)) <= set(key)


class Table:
    """A versioned table at ``path``, treated as empty until its first write.

    ``partitioning`` is a low-cardinality integer SQL expression, such as a period; it cannot change after
    the first write. Files are sorted by ``order`` to enable data skipping with Parquet statistics.
    Lower ``merge_bytes`` for a table that is fully scanned as often as it is written.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str | os.PathLike,
        schema: StructType | str,
        partitioning: str = UNPARTITIONED,
        order: Sequence[str] = (),
        merge_bytes: int = MERGE_BYTES,
    ):
        self.spark = spark
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self._root = StoragePath(spark, path)
        self._layout = (self.schema.json(), partitioning)
        self._order = order
        self._merge_bytes = merge_bytes
        self._last_seen = 0
        self._claims: dict[int, LeaseClaim] = {}

    @staticmethod
    def open(spark: SparkSession, path: str | os.PathLike) -> Table:
        """Open the existing table at ``path`` using its stored schema."""
        version = Table(spark, path, StructType()).version()
        if not version.number:
            raise FileNotFoundError(f"No table has been written at {path}")
        return Table(spark, path, StructType.fromJson(json.loads(version.schema)))

    def __str__(self) -> str:
        return str(self._root)

    def version(self, number: int | None = None) -> Version:
        """Load the given version, defaulting to the latest."""
        number = self._latest_number() if number is None else number
        if number == 0:
            return Version(*self._layout)
        metadata = json.loads(self._version_file(number).read_text())
        return Version(
            **metadata | {"layers": [Layer(**layer) for layer in metadata["layers"]]}
        )

    def exists(self) -> bool:
        """Return whether the table has any data files."""
        return any(layer.folders or layer.adopted for layer in self.version().layers)

    def read(
        self, partitions: Collection[int] | None = None, version: int | None = None
    ) -> DataFrame:
        """Read a snapshot of some or all partitions. Later writes do not affect the result."""
        snapshot = self.version(version)
        return self._visible(snapshot.layers, snapshot, partitions)

    def partitions_of(self, df: DataFrame) -> list[int]:
        """Return the distinct partition values of the rows or keys in ``df``."""
        return [
            partition
            for (partition,) in df.select(self.version().partition).distinct().collect()
        ]

    def superseded(self, keep_versions: int = 1) -> list[str]:
        """List the data folders not referenced by any of the latest ``keep_versions`` versions."""
        with self.exclusive():
            retained = (
                self.version(number)
                for number in range(self._latest_number(), 0, -1)[
                    : max(keep_versions, 1)
                ]
            )
            layers = [layer for version in retained for layer in version.layers]
            folders = (
                mapping.values()
                for layer in layers
                for mapping in (layer.folders, *layer.hides.values())
            )
            referenced = {folder.partition("/")[0] for folder in chain(*folders)}
            return [
                str(self._root / name)
                for name in self._root.names("write-*")
                if name not in referenced
            ]

    @contextmanager
    def exclusive(
        self, wait: float = 0.0, duration: float = LEASE_SECONDS
    ) -> Iterator[LeaseClaim]:
        """Hold the write lease for a ``with`` block, or raise ``LeaseHeldError`` after ``wait`` seconds."""
        if get_ident() in self._claims:
            yield self._claims[get_ident()]
            return
        with lease(self._root / "_leases", wait, duration) as claim:
            self._claims[get_ident()] = claim
            try:
                yield claim
            finally:
                del self._claims[get_ident()]

    def adopt(self, parquet_path: str | os.PathLike) -> Table:
        """Initialize from an existing Parquet table without copying it. The source files must not change."""
        source = StoragePath(self.spark, parquet_path)
        with self._next_version() as version:
            if version.number:
                raise FileExistsError(f"The table at {self} has already been written")
            version.layers.append(Layer(source.size(), adopted=source.qualified()))
        return self

    def append(self, df: DataFrame) -> DataFrame:
        """Append ``df`` and return the written rows."""
        return self.upsert(df, key=())

    def upsert(self, df: DataFrame, key: Sequence[str]) -> DataFrame:
        """Insert ``df``, replacing existing rows with the same key, and return the written rows."""
        with self._next_version() as version:
            size, folders = self._write(df, version)
            if folders:
                version.layers.append(
                    Layer(size, folders, {",".join(key): folders} if key else {})
                )
        return self._scan(folders.values())

    def replace(self, keys: DataFrame, df: DataFrame) -> DataFrame:
        """Replace the existing rows that match ``keys`` with ``df``, and return the written rows."""
        with self._next_version() as version:
            (size, folders), tombstones = run_concurrently(
                self.spark,
                partial(self._write, df, version),
                partial(self._write_keys, [keys], version),
            )
            version.layers.append(Layer(size, folders, tombstones))
        return self._scan(folders.values())

    def overwrite(self, df: DataFrame) -> None:
        """Replace the entire table with ``df``."""
        with self._next_version() as version:
            version.layers = [Layer(*self._write(df, version))]

    def insert_missing(self, df: DataFrame, key: Sequence[str]) -> None:
        """Insert only the rows whose key is not yet in the table, making the call idempotent."""
        with self.exclusive():
            partitions = {
                partition
                for layer in self.version().layers
                for partition in layer.folders
            }
            existing_df = self.read(
                self.partitions_of(df) if len(partitions) > 1 else None
            )
            self.append(df.join(existing_df.select(*key), list(key), "left_anti"))

    def merge_layers(self) -> None:
        """Compact the table into one sorted layer, dropping deleted rows. No-op if it has at most one layer."""
        with self.exclusive():
            if len(self.version().layers) > 1:
                with self._next_version() as version:
                    self._merge_from(0, version)

    def scan(self, paths: list[str], columns: Sequence[str] | None = None) -> DataFrame:
        """Read Parquet folders using some or all columns of this table's schema."""
        schema = StructType(
            [self.schema[name] for name in columns or self.schema.names]
        )
        if not paths:
            null_columns = (
                F.lit(None).cast(column.dataType).alias(column.name)
                for column in schema
            )
            return self.spark.range(1).select(*null_columns).filter(F.lit(False))
        return self.spark.read.schema(schema).parquet(*paths).select(*schema.names)

    def _scan(
        self, folders: Collection[str], columns: Sequence[str] | None = None
    ) -> DataFrame:
        return self.scan([str(self._root / folder) for folder in folders], columns)

    def _visible(
        self,
        layers: list[Layer],
        version: Version,
        partitions: Collection[int] | None = None,
    ) -> DataFrame:
        """Union ``layers``, excluding rows deleted by a later layer's tombstones."""

        def read_layer(layer: Layer) -> DataFrame:
            if layer.adopted:
                df = self.scan([layer.adopted])
                return (
                    df
                    if partitions is None
                    else df.filter(version.partition.isin(list(partitions)))
                )
            return self._scan(_prune_partitions(layer.folders, partitions))

        layer_dfs = [
            read_layer(layer).withColumn("_layer", F.lit(index))
            for index, layer in enumerate(layers)
        ]
        df = reduce(DataFrame.union, layer_dfs or [self.scan([])])
        for tombstones in self._hidden_keys(layers, version, partitions):
            # Wrap the join key in a struct for null-safe equality.
            join_key = F.struct(*tombstones.drop("_layer").columns).alias("_key")
            latest_tombstones = tombstones.groupBy(join_key).agg(
                F.max("_layer").alias("_oldest")
            )
            joined_df = salted_join(
                df.select("*", join_key), latest_tombstones, ["_key"], "left"
            )
            df = joined_df.filter(F.col("_layer") >= F.zeroifnull("_oldest")).select(
                *df.columns
            )
        return df.drop("_layer")

    def _hidden_keys(
        self,
        layers: list[Layer],
        version: Version,
        partitions: Collection[int] | None = None,
    ) -> list[DataFrame]:
        """Return one tombstone DataFrame per set of key columns, with the ``_layer`` that deleted each key."""
        tombstones_by_key: dict[str, list[DataFrame]] = {}
        for index, layer in enumerate(layers):
            for key, folders in layer.hides.items():
                columns = key.split(",")
                keys = self._scan(
                    _prune_partitions(
                        folders, partitions if version.follows_from(columns) else None
                    ),
                    columns,
                )
                tombstones_by_key.setdefault(key, []).append(
                    keys.withColumn("_layer", F.lit(index))
                )
        return [reduce(DataFrame.union, dfs) for dfs in tombstones_by_key.values()]

    @contextmanager
    def _next_version(self) -> Iterator[Version]:
        with self.exclusive() as claim:
            version = self.version()
            yield version
            if (start := _merge_start_index(version.layers, self._merge_bytes)) < len(
                version.layers
            ) - 1:
                self._merge_from(start, version)
            claim.verify()
            self._publish(version)

    def _merge_from(self, start: int, version: Version) -> None:
        layers_to_merge = version.layers[start:]
        df = self._visible(layers_to_merge, version).withColumn(
            _PARTITION_COLUMN, version.partition
        )
        retained_tombstones = (
            self._hidden_keys(layers_to_merge, version) if start else []
        )
        tombstones = self._write_keys(
            [keys.drop("_layer").distinct() for keys in retained_tombstones], version
        )
        version.layers[start:] = [
            Layer(
                *self._write(
                    repartition_by_range(df, [_PARTITION_COLUMN, *self._order]), version
                ),
                tombstones,
            )
        ]

    def _write(
        self, df: DataFrame, version: Version, key: Sequence[str] = ()
    ) -> tuple[int, dict[str, str]]:
        """Write full rows or only their ``key`` columns to a new folder; return its size and partition folders."""
        name = f"write-{uuid.uuid4().hex}"
        columns, order = (key, key) if key else (self.schema.names, self._order)
        output_df = df.select(*columns, version.partition.alias(_PARTITION_COLUMN))
        output_df.sortWithinPartitions(_PARTITION_COLUMN, *order).write.partitionBy(
            _PARTITION_COLUMN
        ).parquet(str(self._root / name))
        folders = (self._root / name).names(f"{_PARTITION_COLUMN}=*")
        return (self._root / name).size(), {
            folder.removeprefix(f"{_PARTITION_COLUMN}="): f"{name}/{folder}"
            for folder in folders
        }

    def _write_keys(
        self, key_dfs: list[DataFrame], version: Version
    ) -> dict[str, dict[str, str]]:
        tombstones = {}
        for keys in key_dfs:
            layout = (
                version
                if version.follows_from(keys.columns)
                else Version(version.schema, UNPARTITIONED)
            )
            tombstones[",".join(keys.columns)] = self._write(
                keys, layout, keys.columns
            )[1]
        return tombstones

    def _publish(self, version: Version) -> None:
        version.number += 1
        self._version_file(version.number).publish_text(json.dumps(asdict(version)))
        _log.info("Committed version %d of %s", version.number, self)

    def _latest_number(self) -> int:
        """Find the latest version by exponential search. Numbers are contiguous, so no listing is needed."""
        number, step = self._last_seen, 1
        while self._version_file(number + step).exists():
            number, step = number + step, 2 * step
        while step := step // 2:
            number += step if self._version_file(number + step).exists() else 0
        self._last_seen = number
        return number

    def _version_file(self, number: int) -> StoragePath:
        return self._root / "_versions" / f"{number:012d}.json"


def _prune_partitions(
    folders: dict[str, str], partitions: Collection[int] | None
) -> list[str]:
    return [
        folder
        for partition, folder in folders.items()
        if partitions is None or int(partition) in partitions
    ]


def _merge_start_index(layers: list[Layer], merge_bytes: int) -> int:
    """Return the index from which to compact the newest layers, or the last index if no compaction is needed.

    An older layer is included only if the newer ones total at least half its size, so a row is rewritten a
    logarithmic number of times over the table's lifetime, and small changes never rewrite a large layer.
    """
    sizes = [layer.bytes for layer in layers]
    start = len(layers) - 1
    if len(layers) > MAX_LAYERS or (
        layers and layers[-1].hides and sizes[-1] > merge_bytes
    ):
        while start >= MAX_LAYERS or (
            start and sizes[start - 1] <= 2 * sum(sizes[start:])
        ):
            start -= 1
    return start
