"""Cluster cities into climate types by their twelve monthly temperatures."""

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.analytics.series import MONTHS_PER_YEAR, build_temperature_profiles
from skyledger.functions.arrays import array_sum, make_struct
from skyledger.functions.numbers import EPSILON, snap_to_zero
from skyledger.storage.scratch import materialize

Centres = list[list[float]]

# Clustering has converged once at most this fraction of cities is closer to another cluster's mean.
CONVERGENCE_TOLERANCE = 0.002

_SUBTYPES_PER_TYPE = 10
_SUBTYPE_ITERATIONS = 5
_NUM_RESTARTS = 100
_ITERATIONS_PER_RESTART = 15


def cluster_by_climate(history: DataFrame, k: int = 5, seed: int = 0) -> DataFrame:
    """Return each city's ``cluster``, one of ``k`` non-empty clusters, and its ``distance`` to the cluster mean.

    Fewer than ``k`` clusters are returned only if there are fewer than ``k`` distinct profiles.
    """
    cities = materialize(build_temperature_profiles(history))
    # Fetching k + 1 distinct profiles is enough to tell whether k-means needs to run.
    assignment_centres = means = sorted(
        (profile for (profile,) in cities.select("profile").distinct().take(k + 1)),
        key=sum,
    )
    if len(assignment_centres) > k:
        assignment_centres, means = _run_lloyd_iterations(
            cities, _initialize_centres(cities, k, seed), k
        )
    return cities.select(
        "city_slug",
        (array_sum(F.col("profile")) / MONTHS_PER_YEAR).alias("mean_temp"),
        (F.array_max("profile") - F.array_min("profile")).alias("seasonal_range"),
        _nearest_centre(assignment_centres)["cluster"].alias("cluster"),
        snap_to_zero(_distance_to_cluster_mean(assignment_centres, means)).alias(
            "distance"
        ),
    )


def _initialize_centres(cities: DataFrame, k: int, seed: int) -> Centres:
    """Return near-optimal initial centres, sorted coldest first.

    A single k-means run often ends 10% above the optimal sum of squares, so MLlib first reduces the cities to a
    few dozen subtypes, on which many random restarts are cheap.
    """
    # The default solver fails if there are fewer distinct profiles than subtypes.
    estimator = KMeans(
        k=k * _SUBTYPES_PER_TYPE, seed=seed, maxIter=_SUBTYPE_ITERATIONS, solver="row"
    )
    model = estimator.fit(cities.select(array_to_vector("profile").alias("features")))
    subtypes = np.array(model.clusterCenters())
    sizes = np.array(model.summary.clusterSizes[: len(subtypes)])
    rng = np.random.default_rng(seed)

    def run_weighted_kmeans() -> tuple[float, Centres]:
        centres = rng.permutation(subtypes)[:k]
        for _ in range(_ITERATIONS_PER_RESTART):
            squared_distances = ((subtypes[:, None] - centres) ** 2).sum(axis=2)
            weights = sizes * (
                squared_distances.argmin(axis=1) == np.arange(len(centres))[:, None]
            )
            weights = weights[weights.any(axis=1)]
            centres = weights @ subtypes / weights.sum(axis=1, keepdims=True)
        return sizes @ squared_distances.min(axis=1), sorted(centres.tolist(), key=sum)

    return min(run_weighted_kmeans() for _ in range(_NUM_RESTARTS))[1]


def _run_lloyd_iterations(
    cities: DataFrame, centres: Centres, k: int
) -> tuple[Centres, Centres]:
    """Run Lloyd's algorithm on all cities and return the centres used for assignment and the cluster means.

    A missing cluster is reseeded with the city farthest from its nearest centre.
    """
    assignment_centres = None
    profile = F.col("profile")
    nearest = F.col("nearest")
    while True:
        is_reassigned = (
            _distance_to_cluster_mean(assignment_centres, centres)
            > nearest["distance"] + EPSILON
            if assignment_centres
            else F.lit(True)
        )
        summaries = (
            cities.withColumn("nearest", _nearest_centre(centres))
            .groupBy(nearest["cluster"])
            .agg(
                F.array(*(F.avg(profile[month]) for month in range(MONTHS_PER_YEAR))),
                F.count("*"),
                F.count_if(is_reassigned),
                F.max(make_struct(distance=nearest["distance"], profile=profile)),
            )
        )
        cluster_ids, means, sizes, reassigned_counts, outliers = map(
            list, zip(*sorted(summaries.collect()))
        )
        if sum(reassigned_counts) <= CONVERGENCE_TOLERANCE * sum(sizes):
            return assignment_centres, centres
        if len(means) < k and max(outliers).distance > EPSILON:
            assignment_centres, centres = None, [*means, max(outliers).profile]
        else:
            assignment_centres, centres = [
                centres[cluster_id - 1] for cluster_id in cluster_ids
            ], means


def _nearest_centre(centres: Centres) -> Column:
    """Return a struct with the ``distance`` to the nearest centre and its 1-based ``cluster`` id."""
    return F.array_min(
        F.transform(
            _centres_literal(centres),
            lambda centre, i: make_struct(
                distance=_distance_to_centre(centre), cluster=i + 1
            ),
        )
    )


def _distance_to_cluster_mean(assignment_centres: Centres, means: Centres) -> Column:
    return _distance_to_centre(
        F.element_at(
            _centres_literal(means), _nearest_centre(assignment_centres)["cluster"]
        )
    )


def _distance_to_centre(centre: Column) -> Column:
    return F.sqrt(
        array_sum(F.zip_with("profile", centre, lambda a, b: (a - b) * (a - b)))
    )


def _centres_literal(centres: Centres) -> Column:
    return F.lit(centres).cast("array<array<double>>")
