"""Validate the distributed operators against brute-force reference implementations."""

import math
import random
from collections import defaultdict
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from skyledger.analytics.geography import get_city_locations
from skyledger.functions.geo import EARTH_RADIUS_KM
from skyledger.operators import quantiles
from skyledger.operators.components import connected_components
from skyledger.operators.date_sets import date_block, date_mask, date_runs
from skyledger.operators.nearest import find_nearest_neighbours
from skyledger.operators.numbering import with_sequential_ids, with_ranks
from skyledger.operators.rows import repartition_by_range
from skyledger.operators.skew import salted_join, tiled_join
from skyledger.operators.spatial import (
    cluster_by_distance,
    find_nearest_places,
    find_pairs_within_radius,
)
from tests.building import city, make_dataframe
from tests.comparing import assert_same_rows
from tests.measuring import measured


def collect_components(node_labels) -> set[frozenset]:
    nodes_by_label = defaultdict(set)
    for node, label in node_labels:
        nodes_by_label[label].add(node)
    return set(map(frozenset, nodes_by_label.values()))


def compute_expected_components(nodes, edges) -> set[frozenset]:
    component_by_node = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if b not in component_by_node[a]:
            merged = component_by_node[a] | component_by_node[b]
            component_by_node.update(dict.fromkeys(merged, merged))
    return set(component_by_node.values())


@pytest.mark.parametrize("partitions", [1, 9])
def test_sequential_ids_match_global_row_number(spark, partitions):
    df = (
        spark.range(3000)
        .select(F.greatest(F.hash("id") % 50, F.lit(0)).alias("value"))
        .repartition(partitions)
    )
    expected_df = df.withColumn(
        "number", F.row_number().over(Window.orderBy("value")) + 40
    )
    assert_same_rows(
        with_sequential_ids(df, "number", ["value"], after=40), expected_df
    )


def test_repartition_by_range_spreads_duplicates_across_partitions(spark):
    duplicates_df = spark.range(0, 8000, 1, 8).select((F.col("id") * 0).alias("value"))
    partition_sizes_df = (
        repartition_by_range(duplicates_df, ["value"], 4)
        .groupBy(F.spark_partition_id())
        .count()
    )
    assert partition_sizes_df.agg(F.max("count")).first()[0] <= 3000


@pytest.mark.parametrize("within", [[], ["part"]])
def test_ranks_match_window_rank(spark, within):
    rng = random.Random(3)
    scores = [
        None,
        0.0,
        -0.0,
        1e-7,
        1e300,
        -1e300,
        5.0000001,
        5.0,
        *(rng.gauss(20, 0.05) for _ in range(200)),
    ]
    df = spark.createDataFrame(
        [(n, n % 3, rng.choice(scores)) for n in range(900)],
        "n int, part int, score double",
    )
    rank = F.rank().over(
        Window.partitionBy(*within).orderBy(F.round("score", 6).asc_nulls_last())
    )
    expected_df = df.withColumn("rank", F.when(F.col("score").isNotNull(), rank))
    assert_same_rows(with_ranks(df, {"rank": F.col("score")}, within), expected_df)


def test_statistics_from_frequencies_match_numpy(spark):
    rng = random.Random(4)
    groups = {
        size: [float(rng.randrange(-5, 9)) for _ in range(size)]
        for size in (2, 3, 4, 5, 100)
    }
    df = spark.createDataFrame(
        [(key, value) for key in groups for value in groups[key]],
        "key int, value double",
    )
    probabilities = (0.0, 0.25, 0.9, 1.0)
    summary_df = (
        quantiles.value_frequencies(df, ["key"])
        .groupBy("key")
        .agg(quantiles.standard_deviation(), *map(quantiles.quantile, probabilities))
    )
    expected = [
        (key, np.std(values, ddof=1), *np.quantile(values, probabilities))
        for key, values in groups.items()
    ]
    assert_same_rows(summary_df, expected)


def test_date_runs_span_block_boundaries_and_epoch(spark):
    rng = random.Random(8)
    days_by_density = {
        density: [n for n in range(-200, 200) if rng.random() < density]
        for density in (0.1, 0.9, 1.0)
    }
    expected = []
    for density, epoch_days in days_by_density.items():
        starts, ends = (
            [n for n in epoch_days if n + step not in epoch_days] for step in (-1, 1)
        )
        expected += [(density, start, end) for start, end in zip(starts, ends)]
    df = spark.createDataFrame(
        [
            (density, n)
            for density in days_by_density
            for n in days_by_density[density] * 2
        ],
        "share double, n int",
    )
    grouped_by_block = df.withColumn("obs_date", F.date_from_unix_date("n")).groupBy(
        "share", date_block()
    )
    runs_df = date_runs(grouped_by_block.agg(date_mask().alias("mask")), ["share"])
    assert_same_rows(
        runs_df.select("share", F.unix_date("start_date"), F.unix_date("end_date")),
        expected,
    )


def test_tiled_join_matches_inner_join(spark):
    members_df = spark.range(90).select(
        F.least(F.col("id") % 9, F.lit(3)).alias("key"), F.col("id").alias("member")
    )
    probes_df = spark.range(12).select(
        (F.col("id") % 6).alias("key"), F.col("id").alias("probe")
    )
    assert_same_rows(
        tiled_join(probes_df, members_df, ["key"], "member", tile_rows=7),
        probes_df.join(members_df, "key"),
    )


def test_salted_join_splits_hot_key_when_joined_to_own_aggregate(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.shuffle.partitions", "16")
    session.conf.set("spark.sql.adaptive.forceOptimizeSkewedJoin", "false")
    for setting in (
        "skewJoin.skewedPartitionThresholdInBytes",
        "advisoryPartitionSizeInBytes",
    ):
        session.conf.set(f"spark.sql.adaptive.{setting}", "10k")
    skewed_df = session.range(0, 80_000, 1, 8).withColumn(
        "key", F.greatest(F.col("id") % 100, F.lit(90))
    )

    def get_max_partition_rows(joined_df) -> int:
        # Spark detects skew by size in bytes, so sum the ids to stop them being pruned from the shuffle.
        partition_stats_df = joined_df.groupBy(F.spark_partition_id()).agg(
            F.count("*").alias("rows"), F.sum("id")
        )
        return max(partition.rows for partition in partition_stats_df.collect())

    counts_df = skewed_df.groupBy("key").count()
    assert get_max_partition_rows(skewed_df.join(counts_df, "key")) > 70_000
    assert get_max_partition_rows(salted_join(skewed_df, counts_df, ["key"])) < 20_000


def test_connected_components_on_path_star_and_random_graphs(spark):
    rng = random.Random(5)
    edges = [(n, n + 1) for n in range(500)] + [(1000, n) for n in range(1001, 1300)]
    edges += [tuple(rng.sample(range(2000, 2300), 2)) for _ in range(150)] * 2
    actual = connected_components(
        spark.createDataFrame([*edges, (7, 7)], "a int, b int")
    ).collect()
    assert collect_components(actual) == compute_expected_components(
        {node for edge in edges for node in edge}, edges
    )


@pytest.fixture(scope="module")
def sites() -> dict[str, tuple[float, float]]:
    """Return locations covering sparse points, mixed-density clusters, the date line, a pole, duplicates and ties."""
    rng = random.Random(6)
    points = [(rng.uniform(-90, 90), rng.uniform(-180, 180)) for _ in range(60)]
    for stddev in (0.5, 0.01, 1e-6):
        points += [(rng.gauss(48, stddev), rng.gauss(2, stddev)) for _ in range(80)]
    points += [(rng.gauss(-16, 0.3), rng.gauss(0, 0.3) % 360 - 180) for _ in range(60)]
    points += [(90 - abs(rng.gauss(0, 0.4)), rng.uniform(-180, 180)) for _ in range(60)]
    points += [(5.0, 5.0)] * 30 + [(90.0, float(n)) for n in range(6)]
    points += [(a / 8, b / 8) for a in range(-2, 3) for b in range(-2, 3)]
    points += [(-40.0, 100 + n * 0.23) for n in range(40)]
    rng.shuffle(points)
    return {f"place {index}": point for index, point in enumerate(points)}


@pytest.fixture(scope="module")
def places(spark, sites):
    return get_city_locations(
        make_dataframe(
            spark, "cities", (city(name, *point) for name, point in sites.items())
        )
    )


def compute_haversine_km(a, b) -> float:
    (lat_a, lon_a), (lat_b, lon_b) = np.radians([a, b])
    haversine = (
        math.sin((lat_b - lat_a) / 2) ** 2
        + math.cos(lat_a) * math.cos(lat_b) * math.sin((lon_b - lon_a) / 2) ** 2
    )
    return 2 * EARTH_RADIUS_KM * math.asin(math.sqrt(haversine))


@pytest.fixture(scope="module")
def distances(sites) -> dict[tuple[str, str], float]:
    return {
        (a, b): compute_haversine_km(sites[a], sites[b])
        for a, b in combinations(sorted(sites), 2)
    }


def test_pairs_within_radius_match_brute_force(places, distances):
    assert_same_rows(
        find_pairs_within_radius(places, 50.0),
        [(*pair, km) for pair, km in distances.items() if km <= 50],
    )


@pytest.mark.parametrize("cell_rows", [1024, 10])
def test_nearest_places_match_brute_force(places, sites, distances, cell_rows):
    expected = []
    for name in sites:
        distance_by_site = {
            other: distances[min(name, other), max(name, other)]
            for other in sites
            if other != name
        }
        neighbours = sorted(
            distance_by_site,
            key=lambda other: (round(distance_by_site[other], 6), other),
        )[:3]
        expected += [
            (name, rank, other, distance_by_site[other])
            for rank, other in enumerate(neighbours, start=1)
        ]
    assert_same_rows(find_nearest_places(places, 3, cell_rows), expected)


def test_nearest_places_with_fewer_than_k_neighbours(spark):
    places_df = get_city_locations(
        make_dataframe(spark, "cities", [city("a", 0.0, 0.0), city("b", 0.0, 180.0)])
    )
    antipodal_km = math.pi * EARTH_RADIUS_KM
    assert_same_rows(
        find_nearest_places(places_df, 3),
        [("a", 1, "b", antipodal_km), ("b", 1, "a", antipodal_km)],
    )
    assert find_nearest_places(places_df.filter("name = 'a'"), 3).isEmpty()


@pytest.mark.parametrize("direct_pairs", [4096, 1])
def test_distance_clusters_match_brute_force(places, sites, distances, direct_pairs):
    expected = compute_expected_components(
        sites, (pair for pair, km in distances.items() if km <= 20)
    )
    assert (
        collect_components(cluster_by_distance(places, 20.0, direct_pairs).collect())
        == expected
    )


@pytest.mark.parametrize("cell_rows", [1024, 20, 3])
def test_nearest_neighbours_match_brute_force(spark, cell_rows):
    rng = np.random.default_rng(7)
    vectors = np.vstack(
        [rng.normal(size=(250, 12)) * np.geomspace(20, 0.3, 12), np.ones((100, 12))]
    )
    labels = [f"item {index:03}" for index in rng.permutation(len(vectors))]
    expected = []
    for name, vector in zip(labels, vectors):
        ranked = sorted(zip(np.linalg.norm(vectors - vector, axis=1), labels))
        neighbours = [(other, distance) for distance, other in ranked if other != name][
            :5
        ]
        expected += [
            (name, rank, *neighbour)
            for rank, neighbour in enumerate(neighbours, start=1)
        ]
    vectors_df = spark.createDataFrame(
        zip(labels, vectors.tolist()), "name string, vector array<double>"
    )
    assert_same_rows(find_nearest_neighbours(vectors_df, 5, cell_rows), expected)


@pytest.mark.parametrize("size", [49, 49_000])
def test_nearest_neighbour_search_takes_two_passes_regardless_of_input_size(
    spark, size
):
    rng = np.random.default_rng(size)
    vectors = (
        rng.normal(size=(size, 3)) * np.where(np.arange(size) % 3, 1, 1e-4)[:, None]
    )
    vectors_df = spark.createDataFrame(
        pa.table({"name": np.arange(size).astype(str), "vector": vectors.tolist()})
    )
    with measured(spark) as metrics:
        actual = (
            find_nearest_neighbours(vectors_df, 2)
            .filter("place = 2")
            .toArrow()
            .to_pydict()
        )
    assert (
        sum(
            "FlatMapCoGroupsInArrow" in plan
            for plans in metrics.plans.values()
            for plan in plans
        )
        == 2
    )

    distances = dict(zip(map(int, actual["name"]), actual["distance"]))
    assert len(distances) == size
    for index in rng.choice(size, 49, replace=False):
        assert distances[index] == pytest.approx(
            np.sort(np.linalg.norm(vectors - vectors[index], axis=1))[2]
        )


def test_tiling_dense_region_preserves_nearest_neighbours(spark, monkeypatch):
    vectors = np.random.default_rng(1).normal(size=(300, 4))
    vectors_df = spark.createDataFrame(
        pa.table({"name": np.arange(300).astype(str), "vector": vectors.tolist()})
    )
    expected = find_nearest_neighbours(vectors_df, 3).collect()
    monkeypatch.setattr("skyledger.operators.nearest._TILE_ROWS", 25)
    assert_same_rows(find_nearest_neighbours(vectors_df, 3), expected)
