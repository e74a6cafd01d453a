"""Exact k-nearest-neighbour search over vectors, without an all-pairs comparison.

The space is partitioned into one region per task, each with roughly the same number of vectors. A query first
searches its own region to get an upper bound on its neighbour distances, then searches only the regions within
that radius. Each task partitions its region the same way, into as many small cells as its vectors require.

Many items may share a position. Each distinct position is queried once, and contributes only as many
candidates as could appear in a result.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from skyledger.functions.numbers import EPSILON
from skyledger.operators.rows import top_n_per_key
from skyledger.operators.skew import (
    explode_tiles,
    assign_tile,
    salted_join,
    tile_counts,
)
from skyledger.session import shuffle_partitions
from skyledger.storage.scratch import materialize

CELL_ROWS = 512

# The sample collected to the driver is bounded by the number of tasks, as in Spark's range partitioning.
_SAMPLES_PER_REGION = 32
# A region with more candidates or queries than this is split into tiles that are compared pairwise.
_TILE_ROWS = 1 << 18
_QUERY_BATCH_SIZE = 2048
# A conservative bound on the rounding error of a matrix product, relative to its terms.
_DOT_PRODUCT_TOLERANCE = 1e-12

_QUERY_COLUMNS = ("position", "vector", "radius")
_MATCH_SCHEMA = pa.schema(
    {
        "position": pa.binary(),
        "rank": pa.float64(),
        "name": pa.string(),
        "distance": pa.float64(),
    }
)


@dataclass(frozen=True)
class TiePolicy:
    """Treats distances with the same ``rank`` as tied. Tied distances differ by at most ``width``."""

    rank: Callable[[np.ndarray], np.ndarray] = np.asarray
    width: float = 0.0


@dataclass(frozen=True)
class PartitionTree:
    """A k-d tree of ``depth`` levels of median splits on a sample's principal axes. Node n has children 2n and 2n+1."""

    depth: int
    axes: np.ndarray
    low: np.ndarray
    high: np.ndarray

    @staticmethod
    def of(sample: np.ndarray, depth: int) -> PartitionTree:
        depth = min(depth, len(sample).bit_length() - 1)
        centred = sample - sample.mean(axis=0)
        axes = np.linalg.eigh(centred.T @ centred)[1]
        low, high = (
            np.full((2 << depth, len(axes)), bound) for bound in (-np.inf, np.inf)
        )
        points_by_node = {1: sample @ axes}
        for node in range(1, 1 << depth):
            points = points_by_node.pop(node)
            axis = points.var(axis=0).argmax()
            lower, upper = np.array_split(points[points[:, axis].argsort()], 2)
            children = [2 * node, 2 * node + 1]
            low[children], high[children] = low[node], high[node]
            high[children[0], axis] = low[children[1], axis] = upper[0, axis]
            points_by_node.update(zip(children, (lower, upper)))
        return PartitionTree(depth, axes, low, high)

    def homes(self, vectors: np.ndarray) -> pa.ListArray:
        """Return one containing region for each vector."""
        return pc.list_slice(
            self.near(vectors, np.zeros(len(vectors))),
            0,
            1,
            return_fixed_size_list=False,
        )

    def near(self, vectors: np.ndarray, radii: np.ndarray) -> pa.ListArray:
        """Return the regions within each vector's search radius."""
        points = vectors @ self.axes
        rows = np.arange(len(points))
        nodes = np.ones(len(points), dtype=np.int32)
        for _ in range(self.depth):
            rows = rows.repeat(2)
            nodes = np.column_stack([2 * nodes, 2 * nodes + 1]).ravel()
            closest = points[rows].clip(self.low[nodes], self.high[nodes])
            in_radius = np.linalg.norm(points[rows] - closest, axis=1) <= radii[rows]
            rows, nodes = rows[in_radius], nodes[in_radius]
        return pa.ListArray.from_arrays(
            np.searchsorted(rows, np.arange(len(points) + 1)), nodes
        )


def find_nearest_neighbours(
    items: DataFrame, k: int, cell_rows: int = CELL_ROWS, ties: TiePolicy = TiePolicy()
) -> DataFrame:
    """Return each item's ``k`` nearest neighbours by Euclidean distance as ``name, place, neighbour, distance``.

    ``items`` must have a unique ``name`` and a ``vector`` of finite doubles. Ties are broken by name.
    """
    # A hash of the vector is a much cheaper sort and join key than the vector itself.
    items = materialize(
        items.withColumn("position", F.unhex(F.md5(F.col("vector").cast("string"))))
    )
    # Fetch one extra match per position, because self-matches are filtered out below.
    search = _KnnSearch(k + 1, cell_rows, ties)
    candidates = materialize(
        top_n_per_key(items, ["position"], ["name"], search.count, place="twin")
    )
    match_lists = (
        search.best_matches(candidates)
        .groupBy("position")
        .agg(
            F.sort_array(F.collect_list(F.struct("place", "name", "distance"))).alias(
                "best"
            )
        )
    )
    neighbours = F.slice(
        F.filter("best", lambda entry: entry["name"] != F.col("name")), 1, k
    )
    joined = salted_join(items, match_lists, ["position"], spread_by=["name"])
    joined = joined.select("name", F.posexplode(neighbours).alias("index", "entry"))
    ranked = joined.select("name", F.col("index") + 1, "entry.name", "entry.distance")
    return ranked.toDF("name", "place", "neighbour", "distance")


@dataclass(frozen=True)
class _KnnSearch:
    """Finds the ``count`` nearest candidates for each distinct position."""

    count: int
    cell_rows: int
    ties: TiePolicy

    def best_matches(self, candidates: DataFrame) -> DataFrame:
        depth = (shuffle_partitions(candidates.sparkSession) - 1).bit_length()
        sample = (
            candidates.orderBy(F.xxhash64("name"))
            .limit(_SAMPLES_PER_REGION << depth)
            .select("vector")
            .collect()
        )
        regions = PartitionTree.of(
            np.array([row.vector for row in sample] or [[0.0]]), depth
        )

        @F.arrow_udf("array<int>")
        def find_regions(vectors: pa.Array, radii: pa.Array) -> pa.Array:
            return regions.near(_to_matrix(vectors), radii.to_numpy())

        with_regions = materialize(
            candidates.withColumn("region", find_regions("vector", F.lit(0.0))[0])
        )
        local_matches = materialize(self._at_home(with_regions))
        bounds = local_matches.filter(F.col("place") == self.count).select(
            "position", "distance"
        )
        radius = F.coalesce(self._reach(F.col("distance")), F.lit(math.inf))
        cross_region_queries = (
            with_regions.filter(F.col("twin") == 1)
            .join(bounds, "position", "left")
            .withColumn("radius", radius)
            .withColumn(
                "region",
                F.explode(
                    F.array_remove(find_regions("vector", "radius"), F.col("region"))
                ),
            )
        )
        cross_region_matches = self._compare(
            materialize(cross_region_queries.select("region", *_QUERY_COLUMNS)),
            with_regions,
        )
        return self._best(local_matches.drop("place").unionByName(cross_region_matches))

    def _at_home(self, candidates: DataFrame) -> DataFrame:
        return self._best(
            self._compare(
                candidates.filter(F.col("twin") == 1).withColumn(
                    "radius", F.lit(math.inf)
                ),
                candidates,
            )
        )

    def _best(self, matches: DataFrame) -> DataFrame:
        return top_n_per_key(matches, ["position"], ["rank", "name"], self.count)

    def _compare(self, queries: DataFrame, candidates: DataFrame) -> DataFrame:
        """Find each query's nearest candidates within its radius, in every tile of its target region."""
        sides = queries.selectExpr("'rows' AS side", "region").union(
            candidates.selectExpr("'columns'", "region")
        )
        skewed_regions = (
            tile_counts(sides, ["side", "region"], _TILE_ROWS, "tiles")
            .filter("tiles > 1")
            .collect()
        )
        left = _with_tile_counts(queries, skewed_regions).select(
            "region",
            assign_tile("position", "rows").alias("row"),
            explode_tiles("columns").alias("column"),
            *_QUERY_COLUMNS,
        )
        right = _with_tile_counts(candidates, skewed_regions).select(
            F.col("region").alias("member_region"),
            explode_tiles("rows").alias("row"),
            assign_tile("name", "columns").alias("column"),
            "name",
            F.col("vector").alias("member"),
        )
        grouped = left.groupBy("region", "row", "column").cogroup(
            right.groupBy("member_region", "row", "column")
        )
        schema = "position binary, rank double, name string, distance double"
        return grouped.applyInArrow(
            lambda query_tile, candidate_tile: self._compare_tile(
                query_tile, candidate_tile
            ),
            schema,
        )

    def _compare_tile(self, queries: pa.Table, candidates: pa.Table) -> pa.Table:
        if not (len(queries) and len(candidates)):
            return _MATCH_SCHEMA.empty_table()
        candidates = candidates.sort_by("name")
        vectors = _to_matrix(candidates["member"])
        query_vectors = _to_matrix(queries["vector"])
        radii = queries["radius"].to_numpy().copy()
        cells = PartitionTree.of(
            vectors, ((len(vectors) - 1) // self.cell_rows).bit_length()
        )
        cell_members = dict(_group_queries_by_region(cells.homes(vectors)))

        def search(query_cells: pa.ListArray) -> tuple[np.ndarray, ...]:
            results = [(np.zeros(0, int), np.zeros(0, int), np.zeros(0))]
            for cell, query_indices in _group_queries_by_region(query_cells):
                for start in range(
                    0,
                    len(query_indices) if cell in cell_members else 0,
                    _QUERY_BATCH_SIZE,
                ):
                    batch = query_indices[start : start + _QUERY_BATCH_SIZE]
                    rows, columns, distances = self._closest(
                        query_vectors[batch], radii[batch], vectors[cell_members[cell]]
                    )
                    results.append(
                        (batch[rows], cell_members[cell][columns], distances)
                    )
            return self._leading(*map(np.concatenate, zip(*results)))

        rows, _, distances = search(cells.homes(query_vectors))
        is_kth = _positions_within_groups(rows) == self.count - 1
        radii[rows[is_kth]] = np.minimum(
            radii[rows[is_kth]], self._reach(distances[is_kth])
        )
        rows, columns, distances = search(cells.near(query_vectors, radii))
        matches = [
            queries["position"].take(rows),
            self.ties.rank(distances),
            candidates["name"].take(columns),
            distances,
        ]
        return pa.table(matches, schema=_MATCH_SCHEMA)

    def _reach(self, distance: Column | np.ndarray) -> Column | np.ndarray:
        """Return the search radius for ``distance``, padded to allow for rounding error and ties."""
        return distance * (1 + EPSILON) + EPSILON + self.ties.width

    def _leading(
        self, rows: np.ndarray, columns: np.ndarray, distances: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the top ``count`` matches for each query row, in rank order."""
        order = np.lexsort((columns, self.ties.rank(distances), rows))
        top_k = order[_positions_within_groups(rows[order]) < self.count]
        return rows[top_k], columns[top_k], distances[top_k]

    def _closest(
        self, queries: np.ndarray, radii: np.ndarray, candidates: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return query indices, candidate indices and distances for each query's nearest candidates.

        One matrix product approximates all pairwise distances; exact distances are computed only for pairs
        that may qualify. Ties are broken by the lowest candidate index.
        """
        centroid = candidates.mean(axis=0)
        a, b = queries - centroid, candidates - centroid
        sq_norms_a = (a * a).sum(axis=1)
        sq_norms_b = (b * b).sum(axis=1)
        sq_dists = sq_norms_a[:, None] - 2 * a @ b.T + sq_norms_b
        error = _DOT_PRODUCT_TOLERANCE * (sq_norms_a + sq_norms_b.max())
        if np.isinf(radii).any() and len(candidates) > self.count:
            kth_sq_dist = np.partition(sq_dists, self.count - 1, axis=1)[
                :, self.count - 1
            ]
            radii = np.minimum(radii, np.sqrt(kth_sq_dist + error) + self.ties.width)
        rows, columns = np.nonzero(sq_dists <= (radii**2 + error)[:, None])
        return self._leading(
            rows, columns, np.linalg.norm(queries[rows] - candidates[columns], axis=1)
        )


def _with_tile_counts(df: DataFrame, skewed_regions: list[Row]) -> DataFrame:
    """Add the tile grid size (``rows`` and ``columns``) of each record's region, which is 1x1 unless it is skewed."""
    for side in ("rows", "columns"):
        counts = [
            F.when(F.col("region") == region, tiles)
            for tile_side, region, tiles in skewed_regions
            if tile_side == side
        ]
        df = df.withColumn(side, F.coalesce(*counts, F.lit(1)))
    return df


def _group_queries_by_region(
    region_lists: pa.ListArray,
) -> Iterator[tuple[int, np.ndarray]]:
    """Return each distinct region with the ascending indices of the lists that contain it."""
    regions = region_lists.flatten().to_numpy()
    order = np.argsort(regions, kind="stable")
    unique_regions, starts = np.unique(regions[order], return_index=True)
    return zip(
        unique_regions.tolist(),
        np.split(region_lists.value_parent_indices().to_numpy()[order], starts[1:]),
    )


def _positions_within_groups(sorted_keys: np.ndarray) -> np.ndarray:
    return np.arange(len(sorted_keys)) - np.searchsorted(sorted_keys, sorted_keys)


def _to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return pc.list_flatten(vectors).to_numpy().reshape(len(vectors), -1)
