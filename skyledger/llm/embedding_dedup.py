"""Near-duplicate embedding detection with a forest of random-projection spill trees (Liu et al., 2004).

Each tree recursively partitions the vectors with random hyperplanes, and a vector close to a hyperplane is assigned
to both children. Vectors that share a leaf are compared exactly, and the verified links are grouped into connected
components.

Hyperplanes cannot split a dense cluster of nearly identical vectors. However, two vectors within half the threshold
angle of the same centre are guaranteed to be linked. Links within such a *clique* are therefore derived from its
size, and its members are only compared with vectors outside it.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from statistics import NormalDist

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, FloatType

from skyledger.functions.numbers import EPSILON
from skyledger.llm.components import DisjointSets, find_connected_components
from skyledger.llm.corpus import split_batches
from skyledger.operators.skew import replicate_to_tile_pairs, salted_join
from skyledger.storage.scratch import materialize

MIN_COSINE = 0.95
RECALL = 0.999
LEAF_SIZE = 256
SPILL = 0.1
MIN_TREES = 8
TILE_ROWS = 1024
# Sample size used to find clique centres, and the minimum number of sampled vectors needed to form a clique.
CLIQUE_SAMPLE_SIZE = 2048
MIN_CLIQUE_SAMPLE_HITS = 4

# Maximum number of hyperplanes generated per tree level; nodes in deeper levels share them.
_PLANES_PER_LEVEL = 64


@dataclass(frozen=True)
class Forest:
    """A forest of spill trees generated from a seed, so every task builds the same trees without storing them.

    The hyperplanes pass through the origin and have standard normal coefficients. The probability of finding a pair
    therefore depends only on its angle, unlike with median splits, which cut through the middle of dense clusters.
    """

    trees: int
    depth: int
    spill: float = SPILL
    seed: int = 0

    @classmethod
    def planned(
        cls,
        n_vectors: int,
        min_cosine: float,
        recall: float = RECALL,
        leaf_size: int = LEAF_SIZE,
        spill: float = SPILL,
    ) -> "Forest":
        """Size a forest for about ``leaf_size`` vectors per leaf and the target ``recall`` at ``min_cosine``."""
        child_fraction = NormalDist().cdf(spill)
        depth = max(
            1, math.ceil(math.log(leaf_size / max(n_vectors, 1), child_fraction))
        )
        tree_miss_probability = (
            1 - (1 - _separation_probability(min_cosine, spill)) ** depth
        )
        n_trees = (
            math.ceil(math.log(1 - recall, tree_miss_probability))
            if tree_miss_probability
            else 1
        )
        return cls(max(MIN_TREES, n_trees), depth, spill)

    def leaves(self, unit_vectors: np.ndarray) -> pa.ListArray:
        """Return the ids of all leaves that each unit vector is assigned to, in ascending order."""
        all_rows, all_leaves = [], []
        for tree in range(self.trees):
            rng = np.random.default_rng([self.seed, tree])
            rows = np.arange(len(unit_vectors))
            nodes = np.zeros(len(unit_vectors), np.int64)
            for level in range(self.depth):
                planes = rng.standard_normal(
                    (min(1 << level, _PLANES_PER_LEVEL), unit_vectors.shape[1])
                )
                projections = np.einsum(
                    "ij,ij->i", unit_vectors[rows], planes[nodes % len(planes)]
                )
                left = projections <= self.spill
                right = projections >= -self.spill
                rows = np.concatenate([rows[left], rows[right]])
                nodes = np.concatenate([2 * nodes[left], 2 * nodes[right] + 1])
            all_rows.append(rows)
            all_leaves.append(nodes + (tree << self.depth))
        rows = np.concatenate(all_rows)
        leaves = np.concatenate(all_leaves)
        offsets = np.concatenate([[0], np.cumsum(np.bincount(rows))])
        return pa.ListArray.from_arrays(offsets, leaves[np.lexsort((leaves, rows))])


def find_similar_vectors(
    embeddings: DataFrame,
    min_cosine: float = MIN_COSINE,
    forest: Forest | None = None,
    tile_rows: int = TILE_ROWS,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """Return ``vec_id``, ``n_links``, ``component_id`` (the smallest id in the component) and ``kept`` for each row.

    Cosine similarity is computed in double precision, and pairs below ``min_cosine`` are never linked. The default
    forest has 99.9% recall at the threshold, and higher recall for more similar pairs. Identical vectors are
    deduplicated before the search. Links are counted within each task, so no pair list is materialized, and
    oversized leaves are compared in tile pairs. Only ``CLIQUE_SAMPLE_SIZE`` sampled vectors are collected.

    Null, empty and zero vectors, and vectors with a null or non-finite component, have no links. Vectors of
    different dimensions are never linked to each other. Duplicate rows count as separate vectors and each
    produces an output row. Rows with a null id cannot be referenced and are dropped.
    """
    if not 0 < min_cosine <= 1:
        raise ValueError(f"min_cosine must be above 0 and at most 1, not {min_cosine}")
    vectors = _prepare_vectors(embeddings, id_column, vector_column)
    grouped = vectors.dropna().groupBy("digest", "vector")
    distinct_vectors = materialize(
        grouped.agg(F.min("vec_id").alias("node"), F.count("*").alias("copies"))
    )
    forest = forest or Forest.planned(distinct_vectors.count(), min_cosine)

    matches = materialize(
        _compare_leaves(distinct_vectors, forest, min_cosine, tile_rows)
    )
    link_counts = matches.groupBy("node").agg(F.sum("links").alias("links"))
    components = find_connected_components(
        matches.selectExpr("root AS a", "node AS b").filter("a != b").distinct()
    )
    node_stats = (
        distinct_vectors.join(link_counts, "node", "left")
        .join(components, "node", "left")
        .drop("vector")
    )

    results = salted_join(
        vectors.drop("vector"), node_stats, ["digest"], "left", ["vec_id"]
    ).select(
        "vec_id",
        F.expr("coalesce(copies - 1, 0) + coalesce(links, 0)").alias("n_links"),
        F.coalesce("component", "node", "vec_id").alias("component_id"),
    )
    return results.withColumn("kept", F.expr("vec_id = component_id"))


def _prepare_vectors(
    embeddings: DataFrame, id_column: str, vector_column: str
) -> DataFrame:
    """Return ``vec_id``, ``vector`` and its ``digest``, which is null if the vector cannot be normalised."""
    input_type = embeddings.schema[vector_column].dataType
    is_float32 = (
        isinstance(input_type, ArrayType) and input_type.elementType == FloatType()
    )
    vector = F.col(vector_column).cast(
        "array<float>" if is_float32 else "array<double>"
    )
    is_finite = F.forall(vector, lambda x: F.abs(x) < math.inf)
    digest = F.when(
        is_finite & F.exists(vector, lambda x: x != 0),
        F.unhex(F.sha2(F.to_json(vector), 256)),
    )
    keyed = embeddings.filter(F.col(id_column).isNotNull())
    return keyed.select(
        F.col(id_column).cast("bigint").alias("vec_id"),
        vector.alias("vector"),
        digest.alias("digest"),
    )


def _compare_leaves(
    distinct_vectors: DataFrame, forest: Forest, min_cosine: float, tile_rows: int
) -> DataFrame:
    """Return the count of new ``links`` and the local component ``root`` for each linked ``node`` per tile pair.

    The result also has one row per clique member, counting its links within the clique.
    """
    clique_min_cosine = math.sqrt((1 + min_cosine) / 2) + EPSILON
    centres = _find_clique_centres(distinct_vectors, clique_min_cosine)

    def assign_leaves_and_cliques(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            for dim in pc.unique(batch["width"]):
                same_dim_batch = batch.filter(pc.equal(batch["width"], dim))
                unit_vectors = _to_unit_vectors(same_dim_batch["vector"])
                with_leaves = same_dim_batch.append_column(
                    "leaves", forest.leaves(unit_vectors)
                )
                yield with_leaves.append_column(
                    "clique", _assign_cliques(unit_vectors, centres, clique_min_cosine)
                )

    def compare_tile_pair(members: pa.Table) -> pa.Table:
        return _compare_tiles(members.sort_by("node"), min_cosine)

    vectors = distinct_vectors.select(
        "node", "copies", "vector", F.size("vector").alias("width")
    )
    schema = (
        f"{vectors.schema.toNullable().toDDL()}, leaves array<bigint>, clique bigint"
    )
    assigned = materialize(vectors.mapInArrow(assign_leaves_and_cliques, schema))
    members = assigned.select("*", F.posexplode("leaves").alias("before", "leaf"))
    members = members.withColumn("earlier", F.slice("leaves", 1, F.col("before"))).drop(
        "leaves", "before"
    )
    tiles = replicate_to_tile_pairs(
        members, ["width", "leaf"], "node", tile_rows, "clique"
    )
    tile_pairs = tiles.groupBy("width", "leaf", "low_tile", "high_tile")
    matches = tile_pairs.applyInArrow(
        compare_tile_pair, "node bigint, links bigint, root bigint"
    )

    cliques = assigned.groupBy("clique").agg(
        F.sum("copies").alias("size"), F.min("node").alias("root")
    )
    return matches.union(
        assigned.join(F.broadcast(cliques), "clique").selectExpr(
            "node", "size - copies", "root"
        )
    )


def _find_clique_centres(
    vectors: DataFrame, clique_min_cosine: float
) -> list[np.ndarray]:
    """Return the normalised centroid of each dense cluster in a sample of the vectors, largest cluster first."""
    sample = (
        vectors.orderBy(F.xxhash64("node"))
        .limit(CLIQUE_SAMPLE_SIZE)
        .select("vector")
        .toArrow()["vector"]
    )
    centres, dims = [], pc.list_value_length(sample)
    for dim in pc.unique(dims):
        unit_vectors = _to_unit_vectors(sample.filter(pc.equal(dims, dim)))
        adjacency = unit_vectors @ unit_vectors.T >= clique_min_cosine
        while (
            neighbour_counts := adjacency.sum(axis=1)
        ).max() >= MIN_CLIQUE_SAMPLE_HITS:
            cluster_mask = adjacency[neighbour_counts.argmax()].copy()
            vector_sum = unit_vectors[cluster_mask].sum(axis=0)
            centres.append(vector_sum / np.linalg.norm(vector_sum))
            adjacency[cluster_mask] = adjacency[:, cluster_mask] = False
    return centres


def _assign_cliques(
    unit_vectors: np.ndarray, centres: list[np.ndarray], clique_min_cosine: float
) -> pa.Array:
    """Return the index of the first centre that meets ``clique_min_cosine`` for each vector, or null if none does."""
    clique_ids = np.full(len(unit_vectors), -1)
    for clique_id, centre in enumerate(centres):
        if len(centre) == unit_vectors.shape[1]:
            clique_ids[
                (clique_ids < 0) & (unit_vectors @ centre >= clique_min_cosine)
            ] = clique_id
    return pa.array(clique_ids, mask=clique_ids < 0)


def _compare_tiles(members: pa.Table, min_cosine: float) -> pa.Table:
    nodes, copies, tile_ids = (
        members[name].to_numpy() for name in ("node", "copies", "tile")
    )
    low_tile = members["low_tile"][0].as_py()
    high_tile = members["high_tile"][0].as_py()
    left = np.flatnonzero(tile_ids == low_tile)
    right = np.flatnonzero(tile_ids == high_tile)
    unit_vectors = _to_unit_vectors(members["vector"])
    # Arrow converts null clique ids to NaN, so vectors without a clique never compare as being in the same one.
    cliques = members["clique"].to_numpy()
    is_match = (unit_vectors[left] @ unit_vectors[right].T >= min_cosine) & (
        cliques[left, None] != cliques[right]
    )
    if low_tile == high_tile:
        is_match = np.triu(is_match, 1)

    linked_left = is_match.any(axis=1)
    linked_right = is_match.any(axis=0)
    left = left[linked_left]
    right = right[linked_right]
    is_match = is_match[np.ix_(linked_left, linked_right)]
    if is_match.size:
        is_match &= ~_shares_earlier_leaf(
            members["earlier"].take(left), members["earlier"].take(right)
        )
    link_counts = np.zeros(len(nodes), np.int64)
    link_counts[left] += is_match @ copies[right]
    link_counts[right] += copies[left] @ is_match
    components, (rows, columns) = DisjointSets(len(nodes)), np.nonzero(is_match)
    components.unite(left[rows], right[columns])
    return pa.table(
        {"node": nodes, "links": link_counts, "root": nodes[components.roots]}
    ).filter(link_counts > 0)


def _shares_earlier_leaf(left: pa.ChunkedArray, right: pa.ChunkedArray) -> np.ndarray:
    """Return a mask of pairs that share an earlier leaf, so each link is counted only in its first shared leaf."""
    common_leaves = np.intersect1d(
        *(pc.list_flatten(leaf_lists).to_numpy() for leaf_lists in (left, right))
    )

    def build_incidence_matrix(leaf_lists: pa.ChunkedArray) -> np.ndarray:
        rows = pc.list_parent_indices(leaf_lists).to_numpy()
        leaves = pc.list_flatten(leaf_lists).to_numpy()
        is_shared = np.isin(leaves, common_leaves)
        matrix = np.zeros((len(leaf_lists), len(common_leaves)), np.float32)
        matrix[rows[is_shared], np.searchsorted(common_leaves, leaves[is_shared])] = 1
        return matrix

    return build_incidence_matrix(left) @ build_incidence_matrix(right).T > 0


def _to_unit_vectors(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    matrix = (
        pc.list_flatten(vectors).to_numpy().astype(np.float64).reshape(len(vectors), -1)
    )
    # Scale first to avoid overflow or underflow when squaring very large or very small components.
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _separation_probability(cosine: float, spill: float) -> float:
    """Return the probability that a random hyperplane separates two unit vectors, both outside the spill margin."""
    if cosine >= 1:
        return 0.0
    standard_normal, step = NormalDist(), 0.005
    residual_cdf = NormalDist(0, math.sqrt(1 - cosine**2)).cdf
    projections = np.arange(spill + step / 2, 6, step)
    return (
        2
        * step
        * sum(
            standard_normal.pdf(x) * residual_cdf(-spill - cosine * x)
            for x in projections
        )
    )
