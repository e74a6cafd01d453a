"""Exact proximity searches on the sphere. Radius searches run as equi-joins on grid cells.

Every public function takes ``places``, a DataFrame with a unique ``name`` and a ``site`` from ``make_site``.
"""

import math
from collections.abc import Iterable
from functools import reduce
from itertools import product
from operator import add

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions.arrays import make_struct
from skyledger.functions.geo import (
    EARTH_RADIUS_KM,
    arc_km,
    to_cartesian,
    chord_km,
    distance_km,
)
from skyledger.operators.components import connected_components
from skyledger.operators.nearest import CELL_ROWS, TiePolicy, find_nearest_neighbours
from skyledger.operators.skew import salted_join, tiled_join
from skyledger.storage.scratch import materialize

AXES = ("x", "y", "z")
DISTANCE_DECIMALS = 6

# Margin added to the search radius to cover ties and floating-point error.
_TOLERANCE_KM = 2 * 10.0**-DISTANCE_DECIMALS
# Two cells with at most this many site pairs are compared by brute force; denser ones are subdivided.
_MAX_BRUTE_FORCE_PAIRS = 4096
_SUBDIVISION_FACTOR = 4


def find_pairs_within_radius(places: DataFrame, radius_km: float) -> DataFrame:
    """Return ``name_a``, ``name_b`` and ``distance_km`` for all pairs within ``radius_km``, with a < b."""
    points = _with_cartesian_coordinates(places).select(
        "name", "site", _grid_cell(chord_km(radius_km) + _TOLERANCE_KM)
    )
    probes = _explode_neighbour_cells(
        points, "cell", _neighbour_offsets(1), "cell"
    ).toDF("name_a", "site", "cell")
    members = points.toDF("name_b", "site_b", "cell")
    candidates = tiled_join(probes, members, ["cell"], "name_b").filter(
        F.col("name_a") < F.col("name_b")
    )
    pairs = candidates.select(
        "name_a",
        "name_b",
        distance_km(F.col("site"), F.col("site_b")).alias("distance_km"),
    )
    return pairs.filter(F.col("distance_km") <= radius_km)


def find_nearest_places(
    places: DataFrame, k: int, cell_rows: int = CELL_ROWS
) -> DataFrame:
    """Return each place's ``k`` nearest neighbours, at any distance, as ``name, place, neighbour, distance``.

    Chord length increases with great-circle distance, so the search can run on Cartesian vectors.
    Distances that are equal when rounded to ``DISTANCE_DECIMALS`` are ordered by name.
    """

    def to_rounded_arc_km(chords: np.ndarray) -> np.ndarray:
        diameter = 2 * EARTH_RADIUS_KM
        return (diameter * np.arcsin(np.minimum(chords / diameter, 1))).round(
            DISTANCE_DECIMALS
        )

    points = _with_cartesian_coordinates(places).select(
        "name", F.array(*AXES).alias("vector")
    )
    nearest = find_nearest_neighbours(
        points, k, cell_rows, TiePolicy(to_rounded_arc_km, _TOLERANCE_KM)
    )
    return nearest.withColumn("distance", arc_km(F.col("distance")))


def find_nearest_in_groups(places: DataFrame, k: int, radius_km: float) -> DataFrame:
    """Return ``group, name, neighbour`` for each place's ``k`` nearest within ``radius_km``, per integer ``group``.

    The group becomes a fourth axis that puts groups further apart than any two places, so one search covers all.
    """
    group_offset = F.col("group") * 4 * EARTH_RADIUS_KM
    points = (
        _with_cartesian_coordinates(places)
        .select(F.concat_ws(" ", "group", "name"), F.array(*AXES, group_offset))
        .toDF("name", "vector")
    )
    name, neighbour = (F.split(column, " ", 2) for column in ("name", "neighbour"))
    nearby = find_nearest_neighbours(points, k).filter(
        F.col("distance") <= chord_km(radius_km)
    )
    return nearby.select(
        name[0].cast("int").alias("group"),
        name[1].alias("name"),
        neighbour[1].alias("neighbour"),
    )


def cluster_by_distance(
    places: DataFrame, radius_km: float, brute_force_limit: int = _MAX_BRUTE_FORCE_PAIRS
) -> DataFrame:
    """Return ``name`` and ``group``, a cluster label shared by places connected by hops of at most ``radius_km``.

    Cells are small enough that all places in a cell are connected, so only edges between cells are needed. The
    Earth's surface area bounds the number of cells, and pairs of places in a dense area are never enumerated.
    """
    max_chord = chord_km(radius_km)
    width = max_chord / math.sqrt(len(AXES)) * (1 - 1e-9)
    points = _with_cartesian_coordinates(places)
    sites = materialize(points.select(*AXES).distinct())
    labels = connected_components(
        _find_connected_cells(sites, width, max_chord, brute_force_limit)
    )
    labelled = salted_join(
        points.select("name", _grid_cell(width)),
        labels.toDF("cell", "group"),
        ["cell"],
        "left",
    )
    return labelled.select("name", F.coalesce("group", "cell").alias("group"))


def _find_connected_cells(
    sites: DataFrame, width: float, max_chord: float, brute_force_limit: int
) -> DataFrame:
    """Return the cell pairs ``a``, ``b`` in which a site of one is within ``max_chord`` of a site of the other.

    Most pairs are resolved from each cell's bounding box and one sample site. Of the rest, sparse pairs are
    compared by brute force, and dense ones are subdivided into pairs of finer cells and classified again.
    """
    edges = []
    boxes = _bounding_boxes(sites, width)
    forward_offsets = [
        offset
        for offset in _neighbour_offsets(math.ceil(max_chord / width))
        if offset > (0, 0, 0)
    ]
    left, right = (
        boxes.select(F.col("cell").alias(side), *_suffixed_cell_columns(side))
        for side in "ab"
    )
    # Size estimates ignore the rows added by explode, so force a sort-merge join to prevent a broadcast.
    pairs = _explode_neighbour_cells(left, "a", forward_offsets, "b").join(
        right.hint("merge"), "b"
    )
    while True:
        classified = materialize(
            _classify_cell_pairs(
                pairs, max_chord, brute_force_limit, divisible=width > _TOLERANCE_KM**2
            )
        )
        linked, sparse, dense = (
            classified.filter(F.col("state") == state)
            for state in ("linked", "sparse", "dense")
        )
        edges += [
            linked.select("a", "b"),
            _filter_by_site_distance(sparse, sites, width, max_chord).select("a", "b"),
        ]
        if dense.isEmpty():
            return reduce(DataFrame.union, edges)
        width /= _SUBDIVISION_FACTOR
        pairs = _subdivide_cell_pairs(
            dense.join(linked, ["a", "b"], "left_anti"), _bounding_boxes(sites, width)
        )


def _classify_cell_pairs(
    pairs: DataFrame, max_chord: float, brute_force_limit: int, divisible: bool
) -> DataFrame:
    """Keep cell pairs whose bounding boxes are within ``max_chord`` and add a ``state``: linked, sparse or dense."""
    a, b = F.col("box_a"), F.col("box_b")
    box_distance = _euclidean_norm(
        F.greatest(a.low[axis] - b.high[axis], b.low[axis] - a.high[axis], F.lit(0.0))
        for axis in AXES
    )
    state = (
        F.when(_euclidean_distance(a["sample"], b["sample"]) <= max_chord, "linked")
        .when(a["size"] <= brute_force_limit / b["size"], "sparse")
        .otherwise("dense" if divisible else "sparse")
    )
    return pairs.filter(box_distance <= max_chord).select(
        "a", "b", "cell_a", "cell_b", state.alias("state")
    )


def _filter_by_site_distance(
    pairs: DataFrame, sites: DataFrame, width: float, max_chord: float
) -> DataFrame:
    cell_points = sites.select(_grid_cell(width), F.struct(*AXES))
    for side in "ab":
        pairs = pairs.join(
            cell_points.toDF(f"cell_{side}", f"point_{side}"), f"cell_{side}"
        )
    return pairs.filter(
        _euclidean_distance(F.col("point_a"), F.col("point_b")) <= max_chord
    )


def _subdivide_cell_pairs(pairs: DataFrame, child_boxes: DataFrame) -> DataFrame:
    """Expand each cell pair into pairs of child cells, keeping the original cell ids in ``a`` and ``b``."""
    parent = F.struct(
        *(
            F.floor(F.col(f"cell.{axis}") / _SUBDIVISION_FACTOR).alias(axis)
            for axis in AXES
        )
    )
    pairs = pairs.select(
        "a", "b", F.col("cell_a").alias("parent_a"), F.col("cell_b").alias("parent_b")
    )
    for side in "ab":
        pairs = pairs.join(
            child_boxes.select(
                parent.alias(f"parent_{side}"), *_suffixed_cell_columns(side)
            ),
            f"parent_{side}",
        )
    return pairs


def _bounding_boxes(sites: DataFrame, width: float) -> DataFrame:
    """Compute each non-empty cell's ``box``: its site count, bounding box corners and one sample site."""
    low, high = (
        F.struct(*(agg_func(axis).alias(axis) for axis in AXES))
        for agg_func in (F.min, F.max)
    )
    sample = F.struct(*(F.min_by(axis, F.xxhash64(*AXES)).alias(axis) for axis in AXES))
    return sites.groupBy(_grid_cell(width)).agg(
        make_struct(size=F.count("*"), low=low, high=high, sample=sample).alias("box")
    )


def _suffixed_cell_columns(side: str) -> list[Column]:
    return [F.col(name).alias(f"{name}_{side}") for name in ("cell", "box")]


def _with_cartesian_coordinates(places: DataFrame) -> DataFrame:
    return places.withColumns(to_cartesian(F.col("site")))


def _grid_cell(width: float) -> Column:
    return F.struct(*(F.floor(F.col(axis) / width).alias(axis) for axis in AXES)).alias(
        "cell"
    )


def _neighbour_offsets(max_steps: int) -> list[tuple[int, ...]]:
    """Return the offsets from a cell to all cells at most ``max_steps`` away along each axis."""
    return list(product(range(-max_steps, max_steps + 1), repeat=len(AXES)))


def _explode_neighbour_cells(
    df: DataFrame, cell_column: str, offsets: list[tuple[int, ...]], output_column: str
) -> DataFrame:
    """Replicate each row per offset, with ``cell_column`` shifted by that offset in ``output_column``."""
    offset = F.explode(
        F.expr(f"array({', '.join(f'array{delta}' for delta in offsets)})")
    )
    neighbour = F.struct(
        *(
            (F.col(cell_column)[axis] + F.col("offset")[i]).alias(axis)
            for i, axis in enumerate(AXES)
        )
    )
    return (
        df.withColumn("offset", offset)
        .withColumn(output_column, neighbour)
        .drop("offset")
    )


def _euclidean_norm(components: Iterable[Column]) -> Column:
    return F.sqrt(reduce(add, (component * component for component in components)))


def _euclidean_distance(a: Column, b: Column) -> Column:
    return _euclidean_norm(a[axis] - b[axis] for axis in AXES)
