"""Pack token ids into binary training shards using best-fit decreasing (Ding et al., "Fewer Truncations", 2024).

A shard consists of three NumPy files that a data loader can memory-map:

- ``<shard>.ids.npy``: a matrix with one sequence per row, as uint16 if the vocabulary fits, otherwise uint32;
- ``<shard>.cu_seqlens.npy``: the cumulative segment lengths over the flattened matrix, from 0 to its size.
  A row's trailing padding is a separate segment, so attention never crosses it;
- ``<shard>.resets.npy``: a matrix of packed bits marking where the position id resets to 0.

The Parquet table ``segments`` maps each document segment to its location. Spark commits it last, and only
the shards it references are part of the output, since each task attempt writes under unique file names.
"""

import uuid
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, fields
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema

from skyledger.llm.corpus import to_record_batch, select_content_bytes, map_batches
from skyledger.llm.tokens import Encoder, Vocabulary
from skyledger.storage.files import StoragePath, resolve_arrow_path

SEQUENCE_LENGTH = 1024
SHARD_TOKENS = 1 << 23

_SEGMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "start": pa.int64(),
        "length": pa.int64(),
        "doc_tokens": pa.int64(),
        "shard": pa.string(),
        "row": pa.int64(),
        "offset": pa.int64(),
    }
)
_SEGMENT_WITH_IDS_SCHEMA = _SEGMENT_SCHEMA.append(pa.field("ids", pa.binary()))
_SEGMENTS_PER_READ = 1024


class Segment(NamedTuple):
    doc_id: int | None
    start: int
    doc_tokens: int
    ids: np.ndarray


class CapacityTree:
    """A segment tree that indexes partially filled rows by remaining capacity.

    A leaf stores its capacity if some row has exactly that much left, else 0; a node stores its subtree's maximum.
    Finding the best fit therefore takes O(log(capacity)) steps, regardless of the number of rows.
    """

    def __init__(self, capacity: int):
        self._leaves = 1 << capacity.bit_length()
        self._most = [0] * (2 * self._leaves)
        self._rows: list[list[int]] = [[] for _ in range(capacity + 1)]

    def add(self, row: int, remaining: int) -> None:
        self._rows[remaining].append(row)
        self._update(remaining)

    def take_tightest(self, length: int) -> tuple[int, int] | None:
        """Remove and return the best-fitting (row, remaining capacity) for ``length``, or None if no row fits."""
        if self._most[1] < length:
            return None
        node = 1
        while node < self._leaves:
            node = 2 * node + (self._most[2 * node] < length)
        remaining = node - self._leaves
        row = self._rows[remaining].pop()
        self._update(remaining)
        return row, remaining

    def _update(self, remaining: int) -> None:
        node = self._leaves + remaining
        subtree_max = remaining if self._rows[remaining] else 0
        while node and self._most[node] != subtree_max:
            self._most[node] = subtree_max
            node, subtree_max = node // 2, max(subtree_max, self._most[node ^ 1])


def best_fit_decreasing(lengths: Sequence[int], capacity: int) -> list[tuple[int, int]]:
    """Return a (row, offset) placement for each length (1 to ``capacity``). Ties are placed in input order."""
    open_rows, row_count = CapacityTree(capacity), 0
    placements = [(0, 0)] * len(lengths)
    for index in sorted(range(len(lengths)), key=lambda index: -lengths[index]):
        row, remaining = open_rows.take_tightest(lengths[index]) or (
            row_count,
            capacity,
        )
        row_count = max(row_count, row + 1)
        placements[index] = (row, capacity - remaining)
        if remaining > lengths[index]:
            open_rows.add(row, remaining - lengths[index])
    return placements


@dataclass(frozen=True)
class Shard:
    """The token ids, cumulative segment lengths and position reset mask of a shard."""

    ids: np.ndarray
    cu_seqlens: np.ndarray
    resets: np.ndarray

    @classmethod
    def of(
        cls,
        segments: Sequence[Segment],
        placements: Sequence[tuple[int, int]],
        width: int,
        pad_id: int,
    ) -> "Shard":
        ids = np.full((max(placements)[0] + 1, width), pad_id, segments[0].ids.dtype)
        boundaries = np.zeros(ids.size + 1, bool)
        for segment, (row, offset) in zip(segments, placements):
            ids[row, offset : offset + len(segment.ids)] = segment.ids
            boundaries[row * width + offset] = boundaries[
                row * width + offset + len(segment.ids)
            ] = True
        boundaries[-1] = True
        return cls(
            ids,
            np.flatnonzero(boundaries).astype("<i4"),
            np.packbits(boundaries[:-1].reshape(ids.shape), axis=1),
        )

    @classmethod
    def load(cls, folder: str, name: str) -> "Shard":
        filesystem, root = resolve_arrow_path(folder)
        arrays = []
        for field in fields(cls):
            with filesystem.open_input_file(f"{root}/{name}.{field.name}.npy") as file:
                arrays.append(np.load(file))
        return cls(*arrays)

    def save(self, folder: str, name: str) -> None:
        filesystem, root = resolve_arrow_path(folder)
        for field in fields(self):
            with filesystem.open_output_stream(
                f"{root}/{name}.{field.name}.npy"
            ) as file:
                np.save(file, getattr(self, field.name))

    def position_ids(self) -> np.ndarray:
        """Return each token's position within its segment."""
        columns = np.arange(self.ids.shape[1])
        resets = np.unpackbits(self.resets, axis=1, count=len(columns))
        return columns - np.maximum.accumulate(resets * columns, axis=1)


def write_shards(
    docs: DataFrame,
    path: str,
    vocabulary: Vocabulary,
    sequence_length: int = SEQUENCE_LENGTH,
    shard_tokens: int = SHARD_TOKENS,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Tokenize and pack all documents into the new folder ``path``, and return its ``segments`` table.

    Only documents longer than a sequence are split, into full sequences plus a remainder, and no tokens are lost.
    Each task packs about ``shard_tokens`` tokens at a time, so there is no shuffle and memory use is bounded. Rows
    are padded with the end-of-document token.

    A null or empty text yields only the end-of-document token. Duplicate rows are each packed, and null document
    ids are preserved. Empty input produces no shards and an empty table.
    """
    if not 0 < sequence_length <= shard_tokens < 1 << 29:
        raise ValueError("Expected 0 < sequence_length <= shard_tokens < 2^29")
    target = StoragePath(docs.sparkSession, path)
    target.make_folder()
    folder = target.qualified()

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for segments in _group_into_shards(
            _iter_segments(batches, Encoder(vocabulary), sequence_length), shard_tokens
        ):
            placements = best_fit_decreasing(
                [len(segment.ids) for segment in segments], sequence_length
            )
            name = f"shard-{uuid.uuid4().hex}"
            Shard.of(segments, placements, sequence_length, vocabulary.end_id).save(
                folder, name
            )
            placed_segments = zip(segments, placements)
            yield to_record_batch(
                (
                    (s.doc_id, s.start, len(s.ids), s.doc_tokens, name, *placement)
                    for s, placement in placed_segments
                ),
                _SEGMENT_SCHEMA,
            )

    map_batches(
        select_content_bytes(docs, id_column, text_column),
        pack_partition,
        _SEGMENT_SCHEMA,
    ).write.parquet(f"{path}/segments")
    return _read_segment_table(docs.sparkSession, path)


def read_segments(spark: SparkSession, path: str) -> DataFrame:
    """Read the ``segments`` table and add each segment's token ``ids`` (little-endian uint32) from its shard."""
    folder = StoragePath(spark, path).qualified()

    def load_token_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        loaded_name, matrix = None, None
        for batch in batches:
            for start in range(0, batch.num_rows, _SEGMENTS_PER_READ):
                chunk = batch.slice(start, _SEGMENTS_PER_READ)
                ids = []
                placements = chunk.select(
                    ["shard", "row", "offset", "length"]
                ).to_pydict()
                for name, row, offset, length in zip(*placements.values()):
                    if name != loaded_name:
                        loaded_name = name
                        matrix = Shard.load(folder, name).ids
                    ids.append(
                        matrix[row, offset : offset + length].astype("<u4").tobytes()
                    )
                yield chunk.append_column("ids", pa.array(ids, pa.binary()))

    return map_batches(
        _read_segment_table(spark, path), load_token_ids, _SEGMENT_WITH_IDS_SCHEMA
    )


def _read_segment_table(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(from_arrow_schema(_SEGMENT_SCHEMA)).parquet(
        f"{path}/segments"
    )


def _iter_segments(
    batches: Iterable[pa.RecordBatch], encoder: Encoder, sequence_length: int
) -> Iterator[Segment]:
    dtype = "<u2" if encoder.largest_id < 1 << 16 else "<u4"
    for encoded in encoder.encode_batches(batches):
        for doc_id, ids in encoded:
            for start in range(0, len(ids), sequence_length):
                yield Segment(
                    doc_id,
                    start,
                    len(ids),
                    ids[start : start + sequence_length].astype(dtype),
                )


def _group_into_shards(
    segments: Iterable[Segment], shard_tokens: int
) -> Iterator[list[Segment]]:
    buffer, token_count = [], 0
    for segment in segments:
        buffer.append(segment)
        token_count += len(segment.ids)
        if token_count >= shard_tokens:
            yield buffer
            buffer, token_count = [], 0
    if buffer:
        yield buffer
