"""Near-duplicate text detection using SimHash (Charikar, 2002) and a Gray-order hierarchical index.

With a single Gray order, similar fingerprints that differ in a leading bit sort far apart, so every task would
have to query most other partitions. Instead, the bits are split into more blocks than the maximum Hamming distance,
and fingerprints are ordered once per choice of prefix blocks. Every similar pair shares a prefix under some
permutation and therefore falls in one range, which a single task indexes and searches. No pair is missed.
"""

import math
from collections.abc import Iterator
from functools import reduce
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from skyledger.llm.components import DisjointSets, find_connected_components
from skyledger.llm.corpus import (
    split_batches,
    select_content_bytes,
    filter_kept_documents,
)
from skyledger.llm.gray_index import GrayIndex
from skyledger.operators.skew import replicate_to_tile_pairs, salted_join
from skyledger.storage.scratch import materialize

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
HASH_SEED = 42
RANGE_ROWS = 8192

_SHINGLES_PER_STEP = (1 << 16) - 1


def simhash(content: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Return the bits set in more than half of the XXH64 hashes of a text's shingles, counting duplicates.

    Only A to Z are lowercased, and words are split on ASCII whitespace only. A text shorter than a shingle is
    treated as a single shingle, and a text with no words has fingerprint 0.
    """
    words = content.lower().split()
    shingles = zip(
        *(
            islice(words, offset, None)
            for offset in range(min(shingle_words, len(words)))
        )
    )
    hashes = map(xxh64_intdigest, map(b" ".join, shingles), repeat(HASH_SEED))
    bit_counts = np.zeros(64, np.int64)
    shingle_count = 0
    while len(chunk := np.fromiter(islice(hashes, _SHINGLES_PER_STEP), "<u8")):
        bit_counts += (
            np.unpackbits(chunk.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
        shingle_count += len(chunk)
    return int.from_bytes(
        np.packbits(2 * bit_counts > shingle_count).tobytes(), "little"
    )


def compute_fingerprints(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each row's ``doc_id`` and its 64-bit ``fingerprint`` as a bigint."""

    def hash_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            fingerprints = np.array(
                [
                    simhash(content, shingle_words)
                    for content in batch["content"].to_pylist()
                ],
                np.uint64,
            )
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "fingerprint": fingerprints.view(np.int64)}
            )

    return select_content_bytes(docs, id_column, text_column).mapInArrow(
        hash_texts, "doc_id bigint, fingerprint bigint"
    )


def cluster_fingerprints(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    range_rows: int = RANGE_ROWS,
) -> DataFrame:
    """Add ``component_id``, the smallest ``doc_id`` reachable in hops of up to ``max_distance`` bits, and ``kept``.

    Fingerprints are deduplicated before the search. Each task indexes about ``range_rows`` of them and emits one
    edge per merged fingerprint, never all pairs. Oversized ranges are split into tiles and searched pairwise.
    """
    if not 0 <= max_distance < 32:
        raise ValueError(f"max_distance must be from 0 to 31, not {max_distance}")
    fingerprints = materialize(fingerprints.select("doc_id", "fingerprint").dropna())
    by_fingerprint = fingerprints.groupBy("fingerprint")
    distinct_fingerprints = materialize(
        by_fingerprint.agg(F.min("doc_id").alias("node"), F.count("*").alias("copies"))
    )
    labelled = distinct_fingerprints.join(
        find_connected_components(
            _find_similar_pairs(distinct_fingerprints, max_distance, range_rows)
        ),
        "node",
        "left",
    )
    # Most documents are their own component's representative, so only the other fingerprints need a lookup.
    duplicates = labelled.filter("copies > 1 OR component < node")
    component_lookup = materialize(
        duplicates.select(
            "fingerprint", F.coalesce("component", "node").alias("component")
        )
    )
    component_id = F.coalesce("component", "doc_id")
    return salted_join(
        fingerprints, component_lookup, ["fingerprint"], "left", ["doc_id"]
    ).select(
        "doc_id",
        "fingerprint",
        component_id.alias("component_id"),
        (F.col("doc_id") == component_id).alias("kept"),
    )


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint``, ``component_id`` and ``kept`` for each row.

    Texts are hashed in full regardless of length. Null and empty texts have fingerprint 0, which matches like any
    other. Duplicate rows each get a result. Rows with a null id cannot be referenced and are dropped.
    """
    return cluster_fingerprints(
        compute_fingerprints(docs, shingle_words, id_column, text_column), max_distance
    )


def drop_near_duplicates(
    docs: DataFrame, id_column: str = "doc_id", **options
) -> DataFrame:
    """Keep the full row with the smallest id per cluster. Rows sharing an id count as one; null ids are dropped."""
    return filter_kept_documents(
        docs, find_near_duplicates(docs, id_column=id_column, **options), id_column
    )


def _find_similar_pairs(
    distinct_fingerprints: DataFrame, max_distance: int, range_rows: int
) -> DataFrame:
    # Size ranges to be half full so that only heavily skewed ones need tiling.
    range_bits = max(
        1, math.ceil(math.log2(2 * max(distinct_fingerprints.count(), 1) / range_rows))
    )
    permutations = _choose_bit_permutations(max_distance, range_bits)
    permuted_bits = F.array(
        *(_permute_bits(F.col("fingerprint"), blocks) for blocks, _ in permutations)
    )
    exploded = distinct_fingerprints.select(
        "node", F.posexplode(permuted_bits).alias("order", "bits")
    )
    # Fingerprints with the same prefix form a contiguous range in Gray order.
    exploded = exploded.withColumn(
        "range", F.shiftrightunsigned("bits", 64 - range_bits)
    )

    def find_edges(group: pa.Table) -> pa.Table:
        group = group.sort_by("node")
        nodes, (_, prefix_mask) = (
            group["node"].to_numpy(),
            permutations[group["order"][0].as_py()],
        )
        sets = DisjointSets(len(nodes))
        for pairs in GrayIndex(group["bits"].to_numpy().view(np.uint64)).close_pairs(
            max_distance, prefix_mask
        ):
            sets.unite(*pairs)
        is_merged = nodes[sets.roots] != nodes
        return pa.table({"a": nodes[sets.roots][is_merged], "b": nodes[is_merged]})

    tiles = replicate_to_tile_pairs(exploded, ["order", "range"], "node", range_rows)
    return tiles.groupBy("order", "range", "low_tile", "high_tile").applyInArrow(
        find_edges, "a bigint, b bigint"
    )


def _choose_bit_permutations(
    max_distance: int, range_bits: int
) -> list[tuple[list[range], int]]:
    """Return the fewest permutations whose prefixes cover ``range_bits``, as (bit blocks, prefix mask) pairs."""
    for prefix_block_count in range(1, 65 - max_distance):
        block_count = max_distance + prefix_block_count
        blocks = [
            range(64 * i // block_count, 64 * (i + 1) // block_count)
            for i in range(block_count)
        ]
        if sum(sorted(map(len, blocks))[:prefix_block_count]) >= range_bits:
            break
    return [
        (
            [*prefix, *(block for block in blocks if block not in prefix)],
            (1 << 64) - (1 << (64 - sum(map(len, prefix)))),
        )
        for prefix in combinations(blocks, prefix_block_count)
    ]


def _permute_bits(bits: Column, blocks: list[range]) -> Column:
    """Rearrange the bit blocks into the given order, most significant first."""
    shifted_blocks, offset = [], 0
    for block in blocks:
        left_aligned = F.shiftleft(
            F.shiftrightunsigned(bits, block.start), 64 - len(block)
        )
        shifted_blocks.append(F.shiftrightunsigned(left_aligned, offset))
        offset += len(block)
    return reduce(lambda left, right: left.bitwiseOR(right), shifted_blocks)
