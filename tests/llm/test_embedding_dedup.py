import math

import numpy as np

from skyledger.llm import queries
from skyledger.llm.embedding_dedup import Forest, find_similar_vectors
from tests.comparing import assert_same_rows
from tests.llm.corpora import components_of, read_sample_rows
from tests.measuring import measured

EMBEDDINGS_SCHEMA = "vec_id bigint, embedding array<double>, node string, leaf int"


def normalize_rows(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def generate_vectors_at_cosine(
    vectors: np.ndarray, cosine: float, rng: np.random.Generator
) -> np.ndarray:
    noise = rng.standard_normal(vectors.shape)
    orthogonal = normalize_rows(
        noise - (noise * vectors).sum(axis=1, keepdims=True) * vectors
    )
    return cosine * vectors + math.sqrt(1 - cosine**2) * orthogonal


def create_embeddings_df(spark, rows):
    return spark.createDataFrame(
        [(*row, "in the way", 0) for row in rows], EMBEDDINGS_SCHEMA
    ).repartition(3)


def compute_expected_dedup_rows(ids: list[int], vectors: np.ndarray) -> list[tuple]:
    is_similar = (
        normalize_rows(vectors) @ normalize_rows(vectors).T >= 0.95
    ) & ~np.eye(len(ids), dtype=bool)
    components = components_of(
        ids, ((ids[a], ids[b]) for a, b in zip(*np.nonzero(np.triu(is_similar))))
    )
    link_counts = dict(zip(ids, is_similar.sum(axis=1).tolist()))
    return [
        (vec_id, link_counts[vec_id], components[vec_id], components[vec_id] == vec_id)
        for vec_id in ids
    ]


def test_links_pairs_just_above_threshold_and_none_below(spark):
    rng = np.random.default_rng(0)
    base_vectors = normalize_rows(rng.standard_normal((2000, 64)))
    vectors = np.vstack(
        [
            base_vectors,
            generate_vectors_at_cosine(base_vectors[:1000], 0.9501, rng),
            generate_vectors_at_cosine(base_vectors[1000:], 0.9499, rng),
        ]
    )
    rows = find_similar_vectors(
        create_embeddings_df(spark, enumerate(vectors.tolist()))
    ).collect()
    linked_rows = [row for row in rows if row.n_links]
    assert len(rows) == 4000 and len(linked_rows) >= 0.99 * 2000
    assert all(
        row.n_links == 1 and row.component_id == row.vec_id % 2000 < 1000
        for row in linked_rows
    )


def test_dense_cluster_link_counts_are_exact_across_leaves_and_tiles(spark):
    rng = np.random.default_rng(1)
    centre = normalize_rows(rng.standard_normal((1, 32)))
    cluster = generate_vectors_at_cosine(np.repeat(centre, 250, axis=0), 0.978, rng)
    vectors = np.vstack(
        [
            cluster,
            np.repeat(cluster[:2], 40, axis=0),
            3 * cluster[:5],
            rng.standard_normal((400, 32)),
        ]
    )
    ids = rng.permutation(len(vectors)).tolist()
    actual = find_similar_vectors(
        create_embeddings_df(spark, zip(ids, vectors.tolist())), tile_rows=100
    )
    assert_same_rows(actual, compute_expected_dedup_rows(ids, vectors))


def test_dense_cluster_shuffle_size_is_comparable_to_uniform_vectors(spark):
    rng = np.random.default_rng(3)
    uniform = normalize_rows(rng.standard_normal((3000, 32)))
    centre = np.repeat(uniform[:1], 1000, axis=0)
    clustered = np.vstack(
        [
            generate_vectors_at_cosine(centre, 0.995, rng),
            generate_vectors_at_cosine(centre[:20], 0.955, rng),
            uniform[1020:],
        ]
    )
    forest = Forest(trees=12, depth=8)
    shuffle_row_counts = []
    for vectors in (uniform, clustered):
        with measured(spark) as metrics:
            actual = find_similar_vectors(
                create_embeddings_df(spark, enumerate(vectors.tolist())),
                0.95,
                forest,
                100,
            ).collect()
        shuffle_row_counts.append(metrics.rows_shuffled)
    assert shuffle_row_counts[1] < 1.5 * shuffle_row_counts[0]
    assert_same_rows(actual, compute_expected_dedup_rows(list(range(3000)), clustered))


def test_forest_sized_for_a_billion_vectors_maintains_recall():
    rng = np.random.default_rng(2)
    forest = Forest.planned(10**9, 0.95, recall=0.99)
    base_vectors = normalize_rows(rng.standard_normal((500, 64)))
    base_leaves, similar_leaves = (
        forest.leaves(vectors).to_pylist()
        for vectors in (
            base_vectors,
            generate_vectors_at_cosine(base_vectors, 0.95, rng),
        )
    )
    assert (
        sum(not set(a).isdisjoint(b) for a, b in zip(base_leaves, similar_leaves))
        >= 0.98 * 500
    )


def test_handles_edge_case_vectors_and_ids(spark):
    unmatched_vectors = [
        *[None, [], [0.0, -0.0], [1.0, None], [math.nan, 1.0], [math.inf, 1.0]] * 2,
        [1.0, 1.0, 0.0],
    ]
    similar_rows = [
        (20, [1.0, 1.0]),
        (21, [1e300, 1e300]),
        (22, [1e-300, 1e-300]),
        (22, [1e-300, 1e-300]),
    ]
    actual = find_similar_vectors(
        create_embeddings_df(
            spark, [*enumerate(unmatched_vectors), *similar_rows, (None, [1.0, 1.0])]
        )
    )
    expected = [(vec_id, 0, vec_id, True) for vec_id in range(len(unmatched_vectors))]
    assert_same_rows(
        actual, expected + [(vec_id, 3, 20, vec_id == 20) for vec_id, _ in similar_rows]
    )


def test_empty_input_returns_no_rows(spark):
    assert find_similar_vectors(create_embeddings_df(spark, [])).collect() == []


def test_sample_results_match_brute_force(spark, sample_dir):
    ids, vectors = zip(
        *read_sample_rows(sample_dir, "embeddings", "vec_id", "embedding")
    )
    assert_same_rows(
        queries.embedding_duplicates(spark, sample_dir),
        compute_expected_dedup_rows(list(ids), np.array(vectors)),
    )
