import re
from collections import Counter, defaultdict
from itertools import cycle, product

import numpy as np
import pytest
from pyspark.sql import functions as F

from skyledger.llm import queries, recipe
from skyledger.llm.corpus import word_count
from skyledger.llm.mixing import (
    solve_bounded_knapsack,
    fit_budget,
    apply_mix_plan,
    plan_mix,
)
from tests.llm.corpora import EDGE_CASE_ROWS, create_documents_df, read_sample_rows


def count_words(text: str | None) -> int:
    return len(re.findall(r"[^\x20\x09-\x0D]+", text or ""))


def compute_expected_targets(rows) -> dict:
    source_sizes = defaultdict(int)
    for _, text, source in rows:
        source_sizes[source] += count_words(text)
    weights = dict(
        zip(
            sorted(source_sizes, key=lambda source: (source is None, source)),
            cycle([5, 2, 1]),
        )
    )
    targets, budget = {}, 1.5 * sum(source_sizes.values())
    while weights:
        allocations = {
            source: budget * weight / sum(weights.values())
            for source, weight in weights.items()
        }
        capped_sources = [
            source
            for source in weights
            if allocations[source] > 2 * source_sizes[source]
        ]
        if not capped_sources:
            return targets | allocations
        for source in capped_sources:
            targets[source] = 2 * source_sizes[source]
            budget -= targets[source]
            del weights[source]
    return targets


@pytest.mark.parametrize("seed", range(5))
def test_knapsack_finds_total_closest_to_budget(seed):
    rng = np.random.default_rng(seed)
    sizes = rng.choice(60, 4, replace=False)
    counts = rng.integers(0, 6, 4)
    reachable_totals = {
        int(sizes @ selection)
        for selection in product(*(range(count + 1) for count in counts))
    }
    for budget in range(max(reachable_totals) + 3):
        selected_counts = solve_bounded_knapsack(sizes, counts, budget)
        assert (0 <= selected_counts).all() and (selected_counts <= counts).all()
        assert sizes @ selected_counts == min(
            reachable_totals, key=lambda total: (abs(total - budget), total)
        )


def test_fit_budget_meets_large_budget_exactly_and_preserves_distribution():
    sizes = np.arange(3000)
    counts = np.full(3000, 10**7)
    budget = int(sizes @ counts) // 3 + 1
    selected_counts = fit_budget(sizes, counts, budget)
    assert sizes @ selected_counts == budget
    assert selected_counts[100:] / counts[100:] == pytest.approx(1 / 3, abs=0.001)


def test_sample_mix_meets_source_targets(spark, sample_dir):
    rows = read_sample_rows(sample_dir, "documents", "doc_id", "text", "source")
    mix = {row.doc_id: row for row in queries.source_mix(spark, sample_dir).collect()}
    targets = compute_expected_targets(rows)
    source_sizes = Counter()
    sampled_sizes = Counter()
    for doc_id, text, source in rows:
        assert mix[doc_id]["size"] == count_words(text) and mix[doc_id].taken in (
            0,
            count_words(text),
            2 * count_words(text),
        )
        source_sizes[source] += count_words(text)
        sampled_sizes[source] += mix[doc_id].taken
    assert len(mix) == len(rows) and sampled_sizes == pytest.approx(targets, abs=0.5)
    for row in mix.values():
        assert (row.source_size, row.target) == (
            source_sizes[row.source],
            pytest.approx(targets[row.source]),
        )


@pytest.mark.parametrize(
    "rows", [EDGE_CASE_ROWS, EDGE_CASE_ROWS[:3], []], ids=["odd", "no words", "empty"]
)
def test_handles_edge_case_rows(spark, rows):
    docs_df = create_documents_df(spark, rows)
    plan_df = recipe.build_default_mix_plan(docs_df, word_count("text"))
    plan_rows = plan_df.collect()
    mixed_df = apply_mix_plan(plan_df)
    expected_sizes = Counter((doc_id, count_words(text)) for doc_id, text, _ in rows)
    assert Counter((row.doc.doc_id, row["size"]) for row in plan_rows) == expected_sizes
    assert {row.doc.source: row.target for row in plan_rows} == pytest.approx(
        compute_expected_targets(rows)
    )
    assert mixed_df.dtypes == docs_df.dtypes and mixed_df.count() == sum(
        row.copies for row in plan_rows
    )


def test_tie_breaking_depends_only_on_seed_and_unweighted_sources_are_excluded(spark):
    rows = [(doc_id, "", "a" if doc_id < 3000 else "b") for doc_id in range(4000)]
    weights_df = spark.createDataFrame([("a", 1.0)], "source string, weight double")

    def sample_doc_ids(num_partitions: int, seed: int) -> set[int]:
        plan_df = plan_mix(
            create_documents_df(spark, rows, num_partitions),
            F.lit(7),
            weights_df,
            budget_share=0.25,
            seed=seed,
        )
        return {
            row.doc_id for row in apply_mix_plan(plan_df).select("doc_id").collect()
        }

    baseline_ids = sample_doc_ids(1, 0)
    assert len(baseline_ids) == 1000 and max(baseline_ids) < 3000
    assert baseline_ids == sample_doc_ids(5, 0) != sample_doc_ids(5, 1)
