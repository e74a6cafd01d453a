"""Connected components of a document graph, each labelled with its smallest document id."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.operators.skew import salted_join
from skyledger.storage.scratch import materialize

EDGES_PER_TASK = 1_000_000


class DisjointSets:
    """Vectorized union-find over 0 .. size - 1. ``roots`` maps each element to the smallest member of its set."""

    def __init__(self, size: int):
        self.roots = np.arange(size)

    def unite(self, left: np.ndarray, right: np.ndarray) -> None:
        while True:
            left, right = self.roots[left], self.roots[right]
            roots_differ = left != right
            if not roots_differ.any():
                return
            left = left[roots_differ]
            right = right[roots_differ]
            np.minimum.at(self.roots, np.maximum(left, right), np.minimum(left, right))
            while not np.array_equal(compressed := self.roots[self.roots], self.roots):
                self.roots = compressed


def find_connected_components(
    edges: DataFrame, links_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Label each ``node`` in the edges ``a``-``b`` with its ``component``, the smallest node reachable from it.

    In each iteration, a task runs union-find on a bounded range partition of the edges. A node in several
    partitions can have several roots; the edges between those roots form the next, much smaller graph. A
    high-degree node's edges are split across partitions, so no task has to hold a whole component. The result
    is materialized, so downstream joins are planned with accurate size statistics.
    """
    labels_by_iteration = []
    edges = materialize(edges.select("a", "b"))
    while (edge_count := edges.count()) or not labels_by_iteration:
        partitioned = edges.repartitionByRange(
            max(1, math.ceil(edge_count / links_per_task)), *edges.columns
        )
        local_roots = partitioned.mapInArrow(
            _find_local_roots, "node bigint, root bigint"
        )
        roots = local_roots.groupBy("node").agg(
            F.min("root").alias("component"), F.collect_set("root").alias("roots")
        )
        merged = materialize(roots)
        labels_by_iteration.append(merged.select("node", "component"))
        # Many nodes can emit the same edge. Keep ``node`` so that range partitioning also splits the duplicates.
        edges = merged.select(
            F.col("component").alias("a"), F.explode("roots").alias("b"), "node"
        ).filter("a != b")

    labels = labels_by_iteration.pop()
    for prior_labels in reversed(labels_by_iteration):
        joined = salted_join(
            prior_labels,
            labels.toDF("component", "final"),
            ["component"],
            "left",
            ["node"],
        )
        labels = materialize(
            joined.select("node", F.coalesce("final", "component").alias("component"))
        )
    return labels


def _find_local_roots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    endpoints = [
        np.stack([batch["a"].to_numpy(), batch["b"].to_numpy()]) for batch in batches
    ]
    if endpoints:
        nodes, node_indices = np.unique(
            np.hstack(endpoints).ravel(), return_inverse=True
        )
        disjoint_sets = DisjointSets(len(nodes))
        disjoint_sets.unite(*node_indices.reshape(2, -1))
        yield pa.record_batch({"node": nodes, "root": nodes[disjoint_sets.roots]})
