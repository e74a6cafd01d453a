"""Exact deduplication with an extendible hash index on shared storage (Fagin et al., 1979).

A directory maps the leading bits of a text's hash to a bucket. A bucket that would exceed its capacity is split
on its next bit, and the directory doubles if the bucket is already at the global depth. One task per bucket then
chains texts with the same hash and compares their bytes, so a hash collision never merges two different texts.
"""

from __future__ import annotations

import json
import math
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field
from hashlib import sha256
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from skyledger.llm.corpus import (
    WHITE_SPACE,
    map_batches,
    filter_kept_documents,
    text_or_empty,
)
from skyledger.storage.files import StoragePath
from skyledger.storage.scratch import materialized, scratch_path

BUCKET_BYTES = 32 << 20

# The directory has at most 2^24 four-byte slots, which bounds the data collected and broadcast.
_MAX_DEPTH = 24
# Memory overhead per entry in a bucket's task, excluding the text itself.
_ENTRY_BYTES = 400
_ROWS_PER_BATCH = 2048
# Matches runs of whitespace, except single spaces, which are already normalised.
_IRREGULAR_WHITESPACE_PATTERN = rf"[{WHITE_SPACE}]{{2,}}|[\x09-\x0D]"

# A bucket file has one *entry* per distinct text. It also records the documents inserted by the build that wrote
# it: a *proxy* was matched to its entry, and a *copy* was identified as a duplicate of a proxy before the shuffle.
_RECORD_SCHEMA = pa.schema(
    {
        "role": pa.string(),
        "bucket": pa.int32(),
        "key": pa.int64(),
        "doc_id": pa.int64(),
        "keep_id": pa.int64(),
        "group_size": pa.int64(),
        "text_sha256": pa.string(),
        "content": pa.binary(),
    }
)


class BucketDirectory:
    """An extendible hash directory whose ``slots`` map a key's leading ``depth`` bits to a bucket id.

    ``buckets`` holds each bucket's (prefix, local depth). A bucket covers all keys that start with its prefix.
    """

    def __init__(self, buckets: list[tuple[int, int]] | None = None):
        self.buckets = [tuple(bucket) for bucket in buckets or [(0, 0)]]
        self.depth = max(local_depth for _, local_depth in self.buckets)
        self.slots = np.zeros(1 << self.depth, np.int32)
        for bucket_id in range(len(self.buckets)):
            self.slots[self.key_range(bucket_id, self.depth)] = bucket_id

    def key_range(self, bucket_id: int, prefix_bits: int) -> slice:
        """Return the range of key prefixes of length ``prefix_bits`` that a bucket covers."""
        prefix, local_depth = self.buckets[bucket_id]
        return slice(
            prefix << (prefix_bits - local_depth),
            (prefix + 1) << (prefix_bits - local_depth),
        )

    def split(self, bucket_id: int) -> None:
        prefix, local_depth = self.buckets[bucket_id]
        if local_depth == self.depth:
            self.slots, self.depth = np.repeat(self.slots, 2), self.depth + 1
        self.buckets[bucket_id] = (2 * prefix, local_depth + 1)
        self.buckets.append((2 * prefix + 1, local_depth + 1))
        self.slots[self.key_range(len(self.buckets) - 1, self.depth)] = (
            len(self.buckets) - 1
        )

    def split_overfull(self, bytes_per_prefix: np.ndarray, capacity: float) -> None:
        """Split each bucket until it fits ``capacity`` or reaches the prefix length used by ``bytes_per_prefix``."""
        bits = len(bytes_per_prefix).bit_length() - 1
        bucket_id = 0
        while bucket_id < len(self.buckets):
            if (
                self.buckets[bucket_id][1] < bits
                and bytes_per_prefix[self.key_range(bucket_id, bits)].sum() > capacity
            ):
                self.split(bucket_id)
            else:
                bucket_id += 1


@dataclass(frozen=True)
class HashIndex:
    """A hash index stored under ``path`` as one Parquet file per bucket plus ``directory.json``, written last."""

    spark: SparkSession
    path: str

    @classmethod
    def build(
        cls,
        docs: DataFrame,
        path: str,
        earlier: HashIndex | None = None,
        bucket_bytes: int = BUCKET_BYTES,
        key_bits: int = 64,
        id_column: str = "doc_id",
        text_column: str = "text",
    ) -> HashIndex:
        """Write an index of ``docs``, merged with the ``earlier`` index if given, to the new folder ``path``.

        Texts are compared byte for byte after collapsing each run of ASCII whitespace to one space. A text already
        in the earlier index retains its ``keep_id``; otherwise the document with the smallest id is kept.
        Reducing ``key_bits`` only lengthens the collision chains. An earlier index overrides it with its own value.
        """
        spark = docs.sparkSession
        settings = (
            earlier._settings() if earlier else {"key_bits": key_bits, "buckets": None}
        )
        incoming = _build_incoming_records(
            docs, id_column, text_column, settings["key_bits"]
        )
        if earlier:
            incoming = incoming.unionByName(
                earlier._records("entry").select(*incoming.columns)
            )

        directory = BucketDirectory(settings["buckets"])
        _grow_directory(directory, incoming, bucket_bytes)
        slots = spark.sparkContext.broadcast(directory.slots)
        routed = map_batches(
            incoming,
            lambda batches: _route_to_buckets(batches, slots.value),
            _RECORD_SCHEMA,
        )
        indexed = map_batches(
            routed.repartitionById(len(directory.buckets), "bucket"),
            _build_bucket,
            _RECORD_SCHEMA,
        )
        indexed.write.parquet(f"{path}/buckets", compression="zstd")
        (StoragePath(spark, path) / "directory.json").publish_text(
            json.dumps(settings | {"buckets": directory.buckets})
        )
        return cls(spark, path)

    def directory(self) -> BucketDirectory:
        return BucketDirectory(self._settings()["buckets"])

    def entries(self) -> DataFrame:
        """Return one row per distinct text, with its normalised ``content``."""
        return self._records("entry").drop("role", "doc_id")

    def verdicts(self) -> DataFrame:
        """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` for each newly inserted row."""
        result_cols = ["keep_id", "group_size", "text_sha256"]
        proxies = self._records("proxy")
        # A proxy represents at most one batch, so this join has no hot key regardless of group size.
        lookup = (
            proxies.where("group_size > 1")
            .select("key", F.col("doc_id").alias("proxy_id"), *result_cols)
            .distinct()
        )
        copies = self._records("copy").select(
            "key", F.col("keep_id").alias("proxy_id"), "doc_id"
        )
        resolved_copies = copies.join(lookup, ["key", "proxy_id"])
        rows = proxies.select("doc_id", *result_cols).union(
            resolved_copies.select("doc_id", *result_cols)
        )
        return rows.select(
            "doc_id",
            "keep_id",
            "group_size",
            F.expr("doc_id = keep_id").alias("kept"),
            "text_sha256",
        )

    def _settings(self) -> dict:
        return json.loads(
            (StoragePath(self.spark, self.path) / "directory.json").read_text()
        )

    def _records(self, role: str) -> DataFrame:
        records = self.spark.read.schema(from_arrow_schema(_RECORD_SCHEMA)).parquet(
            f"{self.path}/buckets"
        )
        return records.where(F.col("role") == role)


def find_exact_duplicates(docs: DataFrame, **options) -> DataFrame:
    """Return the deduplication result for each row, using an index built in scratch space.

    ``options`` are passed to ``HashIndex.build``. Null text is treated as empty, and texts are compared in full
    regardless of length. Duplicate rows each count towards the group size and produce an output row. Rows with a
    null id cannot be referenced and are dropped.
    """
    return HashIndex.build(
        docs, scratch_path(docs.sparkSession, "hash-index"), **options
    ).verdicts()


def drop_exact_duplicates(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", **options
) -> DataFrame:
    """Return one full row per distinct text, even if several texts share an id. Rows with a null id are dropped."""
    dedup_results = find_exact_duplicates(
        docs, id_column=id_column, text_column=text_column, **options
    )
    return filter_kept_documents(
        docs,
        dedup_results,
        id_column,
        text_sha256=F.sha2(_normalize_text(text_column), 256),
    )


def _normalize_text(text_column: str) -> Column:
    return F.regexp_replace(
        text_or_empty(text_column), _IRREGULAR_WHITESPACE_PATTERN, " "
    ).cast("binary")


def _build_incoming_records(
    docs: DataFrame, id_column: str, text_column: str, key_bits: int
) -> DataFrame:
    texts = docs.select(
        F.col(id_column).cast("bigint").alias("keep_id"),
        _normalize_text(text_column).alias("content"),
    )
    return texts.where("keep_id IS NOT NULL").select(
        F.lit("proxy").alias("role"),
        F.shiftleft(F.xxhash64("content"), 64 - key_bits).alias("key"),
        "content",
        "keep_id",
        F.lit(1).cast("bigint").alias("group_size"),
    )


def _grow_directory(
    directory: BucketDirectory, incoming: DataFrame, bucket_bytes: int
) -> None:
    """Pre-size the directory for the distinct incoming texts, so that each bucket is written only once."""
    sizes = incoming.groupBy("key").agg(
        (F.max(F.length("content")) + _ENTRY_BYTES).alias("bytes")
    )
    with materialized(sizes) as sizes:
        total_bytes = sizes.agg(F.sum("bytes")).first()[0] or 1
        capacity = min(
            bucket_bytes,
            1.5 * total_bytes / incoming.sparkSession.sparkContext.defaultParallelism,
        )
        prefix_bits = min(
            _MAX_DEPTH,
            max(directory.depth, math.ceil(math.log2(total_bytes / capacity)) + 2),
        )
        prefix_totals = (
            sizes.groupBy(F.shiftrightunsigned("key", 64 - prefix_bits))
            .agg(F.sum("bytes"))
            .toArrow()
        )
    bytes_per_prefix = np.zeros(1 << prefix_bits, np.int64)
    bytes_per_prefix[prefix_totals[0].to_numpy()] = prefix_totals[1].to_numpy()
    directory.split_overfull(bytes_per_prefix, capacity)


def _route_to_buckets(
    batches: Iterator[pa.RecordBatch], slots: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Route each distinct text in a batch to its bucket. Duplicates omit the text and are spread across all buckets."""

    def route_batch(batch: pa.RecordBatch) -> Iterator[dict]:
        groups = defaultdict(list)
        for role, key, content, doc_id, size in zip(*batch.to_pydict().values()):
            groups[role, key, content].append((doc_id, size))
        for (role, key, content), members in groups.items():
            (keep_id, size), *copies = sorted(members)
            base_record = {"key": key, "keep_id": keep_id}
            bucket = slots[(key % (1 << 64) * len(slots)) >> 64]
            yield base_record | {
                "role": role,
                "bucket": bucket,
                "group_size": size + len(copies),
                "content": content,
            }
            for doc_id, _ in copies:
                yield base_record | {
                    "role": "copy",
                    "bucket": slots[hash((doc_id,)) % len(slots)],
                    "doc_id": doc_id,
                }

    return _batch_records(record for batch in batches for record in route_batch(batch))


@dataclass(slots=True)
class _IndexEntry:
    content: bytes
    size: int = 0
    kept_before: int | None = None
    proxies: list[int] = field(default_factory=list)

    def records(self, bucket: int, key: int) -> Iterator[dict]:
        base_record = {
            "bucket": bucket,
            "key": key,
            "keep_id": (
                min(self.proxies) if self.kept_before is None else self.kept_before
            ),
            "group_size": self.size,
            "text_sha256": sha256(self.content).hexdigest(),
        }
        yield base_record | {"role": "entry", "content": self.content}
        for doc_id in self.proxies:
            yield base_record | {"role": "proxy", "doc_id": doc_id}


def _build_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Insert a bucket's texts into per-key collision chains, storing each distinct text once."""
    chains: dict[tuple[int, int], list[_IndexEntry]] = defaultdict(list)
    for batch in batches:
        is_copy = pc.equal(batch["role"], "copy")
        yield batch.filter(is_copy).cast(_RECORD_SCHEMA)
        for row in batch.filter(pc.invert(is_copy)).to_pylist():
            chain = chains[row["bucket"], row["key"]]
            entry = next(
                (entry for entry in chain if entry.content == row["content"]), None
            )
            if entry is None:
                chain.append(entry := _IndexEntry(row["content"]))
            entry.size += row["group_size"]
            if row["role"] == "entry":
                entry.kept_before = row["keep_id"]
            else:
                entry.proxies.append(row["keep_id"])
    yield from _batch_records(
        record
        for key, chain in chains.items()
        for entry in chain
        for record in entry.records(*key)
    )


def _batch_records(records: Iterator[dict]) -> Iterator[pa.RecordBatch]:
    while chunk := list(islice(records, _ROWS_PER_BATCH)):
        yield pa.RecordBatch.from_pylist(chunk, _RECORD_SCHEMA)
