import random
import re
from itertools import combinations

import numpy as np
import pytest
import xxhash

from skyledger.llm import queries
from skyledger.llm.gray_index import GrayIndex, gray_rank
from skyledger.llm.simhash import (
    drop_near_duplicates,
    find_near_duplicates,
    cluster_fingerprints,
)
from tests.comparing import assert_same_rows
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    components_of,
    create_documents_df,
    generate_text,
    read_sample_rows,
)


def compute_expected_fingerprint(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingle_starts = range(max(len(words) - 3, 1) if words else 0)
    hashes = np.array(
        [
            xxhash.xxh64(" ".join(words[start : start + 4]).encode(), 42).intdigest()
            for start in shingle_starts
        ],
        np.uint64,
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * int((hashes >> np.uint64(bit) & np.uint64(1)).sum()) > len(hashes)
    )


def compute_expected_components(
    fingerprints: dict[int, int], max_distance: int = 4
) -> dict[int, int]:
    edges = (
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= max_distance
    )
    return components_of(fingerprints, edges)


def generate_similar_fingerprints(count: int) -> list[int]:
    """Generate fingerprints, most within Hamming distance 6 of an earlier one and about a third near the first."""
    rng = random.Random(count)
    fingerprints = [rng.getrandbits(64) for _ in range(count // 10)]
    while len(fingerprints) < count:
        flip_mask = sum(1 << bit for bit in rng.sample(range(64), rng.randint(0, 6)))
        fingerprints.append(
            flip_mask
            ^ (rng.choice(fingerprints) if len(fingerprints) % 3 else fingerprints[0])
        )
    return fingerprints


def test_gray_rank_inverts_gray_code():
    ranks = np.array([0, 1, 2, 3, 12345, 2**63, 2**64 - 1], np.uint64)
    assert gray_rank(ranks ^ (ranks >> np.uint64(1))).tolist() == ranks.tolist()


@pytest.mark.parametrize("equal_bits", [0, 0xFF << 56])
def test_index_close_pairs_match_brute_force(equal_bits):
    fingerprints = generate_similar_fingerprints(501)
    pair_batches = GrayIndex(np.array(fingerprints, np.uint64)).close_pairs(
        4, equal_bits
    )
    actual_pairs = sorted(
        tuple(sorted(pair))
        for left, right in pair_batches
        for pair in zip(left.tolist(), right.tolist())
    )
    xor_by_pair = {
        (a, b): fingerprints[a] ^ fingerprints[b]
        for a, b in combinations(range(len(fingerprints)), 2)
    }
    assert actual_pairs == [
        pair
        for pair, bits in xor_by_pair.items()
        if bits.bit_count() <= 4 and not bits & equal_bits
    ]


def test_each_bit_belongs_to_one_node_per_root_to_leaf_path():
    levels = GrayIndex(np.array(generate_similar_fingerprints(100), np.uint64)).levels
    for leaf in range(100):
        assert (
            sum(
                int(level.own[leaf // 4**height])
                for height, level in enumerate(reversed(levels))
            )
            == 2**64 - 1
        )


@pytest.mark.parametrize(
    ("max_distance", "range_rows"), [(4, 8192), (4, 40), (0, 40), (12, 60)]
)
def test_clustering_preserves_components_across_ranges_and_tiles(
    spark, max_distance, range_rows
):
    fingerprints = dict(enumerate(generate_similar_fingerprints(600)))
    signed_rows = [
        (doc_id, bits - (bits >> 63 << 64)) for doc_id, bits in fingerprints.items()
    ]
    fingerprints_df = spark.createDataFrame(
        signed_rows, "doc_id bigint, fingerprint bigint"
    )
    clustered_df = cluster_fingerprints(fingerprints_df, max_distance, range_rows)
    assert_same_rows(
        clustered_df.select("doc_id", "component_id"),
        compute_expected_components(fingerprints, max_distance).items(),
    )


def test_sample_matches_brute_force(spark, sample_dir):
    rows = read_sample_rows(sample_dir, "documents", "doc_id", "text")
    fingerprints = {doc_id: compute_expected_fingerprint(text) for doc_id, text in rows}
    components = compute_expected_components(fingerprints)
    expected = [
        (doc_id, f"{fingerprints[doc_id]:016x}", component_id, doc_id == component_id)
        for doc_id, component_id in components.items()
    ]
    assert_same_rows(queries.simhash_duplicates(spark, sample_dir), expected)


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []], ids=["odd", "empty"])
def test_handles_edge_case_rows(spark, rows):
    fingerprints = {
        doc_id: compute_expected_fingerprint(text)
        for doc_id, text, _ in rows
        if doc_id is not None
    }
    components = compute_expected_components(fingerprints)
    results = find_near_duplicates(create_documents_df(spark, rows)).collect()
    actual = [
        (row.doc_id, row.fingerprint % 2**64, row.component_id) for row in results
    ]
    assert_same_rows(
        actual,
        [
            (doc_id, fingerprints[doc_id], components[doc_id])
            for doc_id, *_ in rows
            if doc_id is not None
        ],
    )


def test_drop_near_duplicates_keeps_one_full_row_per_cluster(spark):
    text = generate_text(3000)
    docs_df = create_documents_df(
        spark,
        [
            (3, text),
            (2, f"{text} and more"),
            (2, f"{text} and more"),
            (9, generate_text(3000, 1)),
        ],
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.schema == docs_df.schema and sorted(
        row.doc_id for row in deduplicated_df.collect()
    ) == [2, 9]
