"""Mix sources to target weights without splitting documents, treating each budget as a subset-sum problem.

Each source is repeated in full as many times as its target allows. The remaining budget is filled from the
histogram of document sizes: a bounded knapsack determines how many documents of each size to select, and
seeded sampling determines which ones.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.functions.arrays import make_struct
from skyledger.operators.numbering import with_sequential_ids
from skyledger.storage.scratch import materialize

BUDGET_SHARE = 1.5
MAX_REPEATS = 2
KNAPSACK_BUDGET = 1 << 17

# Split each (source, size) group into 2^10 hash slices so that no single task has to rank the whole group.
_SLICE_BITS = 10


def assign_cyclic_weights(
    docs: DataFrame, weight_cycle: Sequence[float], source_column: str = "source"
) -> DataFrame:
    """Assign each ``source`` a ``weight`` from ``weight_cycle`` round-robin, in code point order with nulls last."""
    sources = docs.select(
        F.col(source_column).cast("string").alias("source")
    ).distinct()
    ranked = with_sequential_ids(
        materialize(sources.withColumn("unnamed", F.isnull("source"))),
        "rank",
        ["unnamed", "source"],
        -1,
    )
    weight = F.lit([float(weight) for weight in weight_cycle])[
        (F.col("rank") % len(weight_cycle)).cast("int")
    ]
    return ranked.select("source", weight.alias("weight"))


def plan_mix(
    docs: DataFrame,
    size: Column,
    weights: DataFrame,
    budget_share: float = BUDGET_SHARE,
    max_repeats: int = MAX_REPEATS,
    seed: int = 0,
    id_column: str = "doc_id",
    source_column: str = "source",
) -> DataFrame:
    """Return each row as a ``doc`` struct with its ``size``, ``source_size``, ``target`` and number of ``copies``.

    A budget of ``budget_share`` times the total size is allocated by ``weights`` (``source``, ``weight``). Each
    target is capped at ``max_repeats`` times the source size, and the excess is redistributed to other sources.
    Copy counts within a source differ by at most one. The result is deterministic for a given seed.

    Null is treated as a regular source, and a source without a weight gets no budget. A null size counts as 0;
    such documents are only included in full passes over their source. Duplicate rows and rows with a null id
    count as separate documents. Empty input produces empty output.
    """
    keyed_docs = docs.select(
        F.struct("*").alias("doc"),
        _source_key(source_column),
        F.greatest(size.cast("bigint"), F.lit(0)).alias("size"),
        F.xxhash64(F.lit(seed), id_column).alias("draw"),
    ).withColumn("slice", F.shiftright("draw", 64 - _SLICE_BITS))
    slice_key = ["source", "size", "slice"]
    slice_counts = materialize(keyed_docs.groupBy(*slice_key).count())
    quotas = _compute_quotas(slice_counts, weights, budget_share, max_repeats, seed)

    sorted_slices = F.sort_array(F.collect_list(F.struct("slice", "count"))).alias(
        "slices"
    )
    slice_quotas = _allocate_slice_quotas(
        slice_counts.groupBy("source", "size")
        .agg(sorted_slices)
        .join(quotas, ["source", "size"])
    )
    is_sampled = F.row_number().over(
        Window.partitionBy(*slice_key).orderBy("draw")
    ) <= F.col("quota")
    copies = F.col("passes") + is_sampled.cast("bigint")
    return keyed_docs.join(slice_quotas, slice_key).select(
        "doc", "size", "source_size", "target", copies.alias("copies")
    )


def apply_mix_plan(plan: DataFrame) -> DataFrame:
    """Expand a ``plan_mix`` result into the original rows, each repeated ``copies`` times."""
    return plan.select(
        "doc", F.explode(F.array_repeat(F.lit(0), F.col("copies").cast("int")))
    ).select("doc.*")


def fit_budget(
    sizes: np.ndarray, counts: np.ndarray, budget: int, seed: int = 0
) -> np.ndarray:
    """Return how many documents of each size to select, up to ``counts``, so their sizes sum to ``budget``.

    All but the last ``KNAPSACK_BUDGET`` is filled by selecting the same fraction of every size. This preserves
    the source's size distribution and keeps the knapsack table small for any corpus. The knapsack fills the
    remainder exactly, or as closely as the remaining documents allow.
    """
    fraction = max(0, budget - KNAPSACK_BUDGET) / max(1, int(sizes @ counts))
    selected, carry = np.zeros_like(counts), 0.0
    for index in np.argsort(-sizes)[: np.count_nonzero(sizes)]:
        carry += fraction * sizes[index] * counts[index]
        selected[index] = min(counts[index], carry // sizes[index])
        carry -= selected[index] * sizes[index]
    return selected + solve_bounded_knapsack(
        sizes, counts - selected, budget - int(sizes @ selected), seed
    )


def solve_bounded_knapsack(
    sizes: np.ndarray, counts: np.ndarray, budget: int, seed: int = 0
) -> np.ndarray:
    """Return the count per size, up to ``counts``, whose total size is closest to ``budget`` (the lower on a tie)."""
    capacity = budget + min(budget, int(sizes.max(initial=0)))
    bundles = []
    for index in np.flatnonzero(sizes):
        # Binary splitting: bundles of 1, 2, 4, ... documents can represent any quantity up to the count.
        remaining = min(counts[index], capacity // sizes[index])
        quantity = 1
        while remaining > 0:
            bundles.append((index, min(quantity, remaining)))
            remaining = remaining - quantity
            quantity = 2 * quantity
    np.random.default_rng(seed).shuffle(bundles)

    reachable = np.arange(capacity + 1) == 0
    backpointers = np.zeros(capacity + 1, np.int32)
    for bundle_index, (index, quantity) in enumerate(bundles):
        if reachable[budget]:
            break
        bundle_size = sizes[index] * quantity
        new_sums = (
            np.flatnonzero(reachable[:-bundle_size] & ~reachable[bundle_size:])
            + bundle_size
        )
        reachable[new_sums], backpointers[new_sums] = True, bundle_index

    sums = np.flatnonzero(reachable)
    total = sums[np.abs(sums - budget).argmin()]
    selected = np.zeros_like(counts)
    while total:
        index, quantity = bundles[backpointers[total]]
        selected[index] += quantity
        total -= sizes[index] * quantity
    return selected


def _source_key(column: str) -> Column:
    """Build a null-safe string join key for the source."""
    return F.coalesce(
        F.concat(F.lit("="), F.col(column).cast("string")), F.lit("")
    ).alias("source")


def _compute_quotas(
    slice_counts: DataFrame,
    weights: DataFrame,
    budget_share: float,
    max_repeats: int,
    seed: int,
) -> DataFrame:
    """Compute, per source and size, the full ``passes`` and the ``quota`` of documents that get one extra copy.

    Each source's histogram is a single row with one element per distinct size, regardless of document count.
    """
    histograms = (
        slice_counts.groupBy("source", "size")
        .agg(F.sum("count").alias("count"))
        .groupBy("source")
        .agg(
            F.sum(F.col("size") * F.col("count")).alias("source_size"),
            F.sort_array(F.collect_list(F.struct("size", "count"))).alias("histogram"),
        )
    )
    source_weights = weights.groupBy(_source_key("source")).agg(
        F.sum("weight").cast("double").alias("weight")
    )
    sources = materialize(
        histograms.join(source_weights, "source", "left").fillna({"weight": 0.0})
    )

    def fit_source_budgets(batches):
        for row in (
            batch.slice(index, 1).to_pylist()[0]
            for batch in batches
            for index in range(batch.num_rows)
        ):
            sizes, counts = np.array(
                [(entry["size"], entry["count"]) for entry in row.pop("histogram")]
            ).T
            passes, remainder = divmod(round(row["target"]), max(row["source_size"], 1))
            constants = {
                name: pa.repeat(value, len(sizes))
                for name, value in (row | {"passes": passes}).items()
            }
            yield pa.record_batch(
                constants
                | {"size": sizes, "quota": fit_budget(sizes, counts, remainder, seed)}
            )

    targets = sources.select(
        "source",
        "source_size",
        _compute_target_size(sources, budget_share, max_repeats),
        "histogram",
    )
    return targets.mapInArrow(
        fit_source_budgets,
        "source string, source_size long, target double, passes long, size long, quota long",
    )


def _allocate_slice_quotas(groups: DataFrame) -> DataFrame:
    """Allocate each group's ``quota`` to its ``slices`` in order, returning one row per slice."""

    def consume_quota(acc: Column, entry: Column) -> Column:
        """Advance ``acc`` until it holds the first slice that is not fully selected and its remaining quota."""
        return (
            F.when(acc["slice"] < entry["slice"], acc)
            .when(acc["quota"] < entry["count"], acc.withField("slice", entry["slice"]))
            .otherwise(acc.withField("quota", acc["quota"] - entry["count"]))
        )

    cutoff = F.aggregate(
        "slices",
        make_struct(slice=F.lit(1 << _SLICE_BITS).cast("bigint"), quota=F.col("quota")),
        consume_quota,
    )
    slices = groups.withColumn("cut", cutoff).select("*", F.inline("slices"))
    cutoff_offset = F.col("slice") - F.col("cut.slice")
    return slices.withColumn(
        "quota",
        F.when(cutoff_offset < 0, F.col("count"))
        .when(cutoff_offset == 0, F.col("cut.quota"))
        .otherwise(0),
    )


def _compute_target_size(
    sources: DataFrame, budget_share: float, max_repeats: int
) -> Column:
    """Compute targets by water-filling: raise the size per unit weight until the budget is spent or all are capped."""
    max_size = (F.col("source_size") * max_repeats).cast("double")
    weight = F.col("weight")
    size_per_weight = 0.0
    while True:
        is_capped = weight * size_per_weight > max_size
        remaining_budget = F.sum("source_size") * budget_share - F.sum(
            F.when(is_capped, max_size).otherwise(0)
        )
        next_size_per_weight = sources.agg(
            F.try_divide(remaining_budget, F.sum(F.when(~is_capped, weight)))
        ).first()[0]
        if next_size_per_weight is None or next_size_per_weight <= size_per_weight:
            return F.least(weight * size_per_weight, max_size).alias("target")
        size_per_weight = next_size_per_weight
