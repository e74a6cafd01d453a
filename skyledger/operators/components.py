"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.storage.scratch import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``node`` and ``component`` for each node with an edge ``a``-``b`` to another node.

    Each iteration merges every node into the lowest-hash node of its neighbourhood and rewrites the edges
    between the merged nodes. Reseeding the hash removes a constant fraction of the nodes each time, so even
    a long chain takes a logarithmic number of iterations, each over less data than the last.
    """
    mappings = []
    active_edges = materialize(_normalize_edges(edges))
    for seed in count():
        pairs = (
            F.struct(F.col(node).alias("node"), F.col(other).alias("other"))
            for node in "ab"
            for other in "ab"
        )
        neighbourhoods = active_edges.select(F.inline(F.array(*pairs))).groupBy("node")
        mapping = materialize(
            neighbourhoods.agg(
                F.min_by("other", F.xxhash64(F.lit(seed), "other")).alias("component")
            )
        )
        mappings.append(mapping)
        for end in "ab":
            active_edges = (
                active_edges.join(mapping.toDF(end, "merged"), end)
                .drop(end)
                .withColumnRenamed("merged", end)
            )
        active_edges = materialize(_normalize_edges(active_edges))
        if active_edges.isEmpty():
            break

    labels = mappings.pop()
    for mapping in reversed(mappings):
        joined = mapping.join(labels.toDF("component", "final"), "component", "left")
        labels = joined.select(
            "node", F.coalesce("final", "component").alias("component")
        )
    return labels


def _normalize_edges(edges: DataFrame) -> DataFrame:
    without_self_loops = edges.filter(F.col("a") != F.col("b"))
    return without_self_loops.select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    ).distinct()
