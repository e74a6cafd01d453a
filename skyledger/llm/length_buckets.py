"""Sequence packing by power-of-two decomposition (Pouransari et al., "Dataset Decomposition", 2024).

Each document is split into chunks following the binary representation of its length, and each chunk becomes
one training sequence. Chunks are bucketed by length, so batches need no padding and no sequence crosses a
document boundary.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.llm.corpus import to_record_batch, select_content_bytes, map_batches
from skyledger.llm.tokens import Encoder, Vocabulary
from skyledger.operators.numbering import with_sequential_ids
from skyledger.storage.scratch import materialize

MAX_LENGTH = 1024

_CHUNK_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "start": pa.int64(),
        "length": pa.int64(),
        "doc_tokens": pa.int64(),
        "ids": pa.binary(),
    }
)


def split_power_of_two_chunks(
    num_tokens: int, max_length: int
) -> Iterator[tuple[int, int]]:
    """Yield the (start, length) of each chunk of a document, longest first."""
    start = 0
    while start < num_tokens:
        length = min(max_length, 1 << (num_tokens - start).bit_length() - 1)
        yield start, length
        start += length


def decompose_documents(
    docs: DataFrame,
    vocabulary: Vocabulary,
    max_length: int = MAX_LENGTH,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return one row per chunk: ``doc_id``, ``start``, ``length``, ``doc_tokens`` and ``ids`` (little-endian uint32).

    Every token, including the end-of-document token, belongs to exactly one chunk; texts are never truncated.
    A null or empty text produces one chunk containing only the end-of-document token. Rows are processed
    independently, so duplicate rows produce duplicate chunks and null ids are preserved. Empty input produces
    empty output. No shuffle is required.
    """
    if max_length < 1 or max_length.bit_count() != 1:
        raise ValueError(f"max_length must be a power of two, not {max_length}")

    def chunk_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for encoded in Encoder(vocabulary).encode_batches(batches):
            chunks = (
                (
                    doc_id,
                    start,
                    length,
                    len(ids),
                    ids[start : start + length].astype("<u4", copy=False).tobytes(),
                )
                for doc_id, ids in encoded
                for start, length in split_power_of_two_chunks(len(ids), max_length)
            )
            yield to_record_batch(chunks, _CHUNK_SCHEMA)

    return map_batches(
        select_content_bytes(docs, id_column, text_column), chunk_batches, _CHUNK_SCHEMA
    )


def assign_length_buckets(chunks: DataFrame) -> DataFrame:
    """Turn each chunk into a sequence by adding ``bucket`` (log2 of its length), ``sequence_id`` and ``offset``.

    The offset is always 0. The ids are unique but not consecutive, and are assigned without a shuffle.
    """
    return chunks.withColumns(
        {
            "bucket": F.bit_count(F.col("length") - 1),
            "sequence_id": F.monotonically_increasing_id(),
            "offset": F.lit(0).cast("bigint"),
        }
    )


def shuffle_within_buckets(sequences: DataFrame, seed: int = 0) -> DataFrame:
    """Reassign sequence ids from 0, ordered by bucket and in seeded random order within each bucket.

    Consecutive ids then form a shuffled batch of equal-length sequences, regardless of input partitioning.
    Buckets are sorted in parallel by range, because the full-length bucket can hold most of the corpus.
    """
    with_sort_key = sequences.withColumn(
        "_draw", F.xxhash64(F.lit(seed), "doc_id", "start", "doc_tokens")
    ).drop("sequence_id")
    return with_sequential_ids(
        materialize(with_sort_key), "sequence_id", ["bucket", "_draw"], after=-1
    ).select(*sequences.columns)


def write_buckets(sequences: DataFrame, path: str) -> None:
    """Write sequences as Parquet, partitioned by bucket."""
    sequences.write.partitionBy("bucket").parquet(path)
