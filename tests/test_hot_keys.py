"""Test skew handling: with broadcast joins off and a third of the rows on one key, no task gets most of that key."""

import pytest
from pyspark.sql import functions as F

from skyledger.analytics.extremes import compute_monthly_extremes
from skyledger.operators.skew import replicate_to_tile_pairs, salted_join
from skyledger.plans.observations import cleaned
from skyledger.plans.star import build_star
from skyledger.session import changed_settings
from skyledger.storage.scratch import materialize
from skyledger.streaming.monitoring import find_record_breaking_readings
from tests.building import NOON, day, make_dataframe, history_row
from tests.comparing import assert_same_rows
from tests.measuring import measured

ROW_COUNT = 90_000
HOT_KEY_ROW_COUNT = ROW_COUNT // 3


@pytest.fixture(autouse=True)
def like_a_large_cluster(spark):
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.shuffle.partitions": 24,
        "spark.sql.adaptive.skewJoin.enabled": False,
    }
    with changed_settings(spark, settings):
        yield


@pytest.fixture
def history(spark):
    """Return a skewed history in which every third row is a duplicate of the same observation."""
    skewed_id = F.when(F.col("id") % 3 > 0, F.col("id")).otherwise(0)
    [template_row] = (
        make_dataframe(spark, "city_history", [history_row("", day(1), 5.0)])
        .fillna(1.0)
        .collect()
    )
    columns = {name: F.lit(value) for name, value in template_row.asDict().items()}
    columns |= {
        "city_slug": (skewed_id % 200).cast("string"),
        "obs_date": F.lit(day(1)) + (skewed_id / 200).cast("int"),
    }
    return materialize(
        spark.range(0, ROW_COUNT, 1, 8)
        .withColumns(columns)
        .withColumnRenamed("id", "request_id")
    )


def test_build_star_distributes_duplicates_across_tasks(spark, history):
    with measured(spark) as metrics:
        facts_df = materialize(build_star(cleaned(history)).described_facts())
    assert metrics.most_rows_shuffled_to_a_task < 0.5 * HOT_KEY_ROW_COUNT
    assert tuple(
        facts_df.agg(F.count("*"), F.count_distinct("id"), F.max("id")).first()
    ) == (ROW_COUNT, ROW_COUNT, ROW_COUNT)


def test_alerts_distribute_hot_key_across_tasks(spark, history):
    extremes_df = materialize(compute_monthly_extremes(history))
    readings_df = history.withColumns(
        {"fetched_at": F.lit(NOON), "temp_max": F.lit(6.0)}
    )
    # The alerts for this small table total under 1 MB, so AQE would otherwise coalesce them into one partition.
    small_partition_settings = {
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k"
    }
    with changed_settings(spark, small_partition_settings), measured(spark) as metrics:
        assert (
            find_record_breaking_readings(readings_df, extremes_df)
            .filter("city_slug LIKE '%0'")
            .count()
            > HOT_KEY_ROW_COUNT
        )
    assert metrics.most_rows_shuffled_to_a_task < 0.5 * HOT_KEY_ROW_COUNT


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_unsalted_join(spark, how):
    skewed_df = spark.range(3000).withColumn(
        "key", F.nullif(F.least(F.col("id") % 60, F.lit(40)), F.lit(7))
    )
    lookup_df = spark.range(10, 90).select(
        F.floor(F.col("id") / 2).alias("key"), F.col("id").alias("value")
    )
    assert_same_rows(
        salted_join(skewed_df, lookup_df, ["key"], how, ["id"]),
        skewed_df.join(lookup_df, "key", how),
    )


def test_tile_pairs_are_bounded_and_cover_all_pairs_per_key(spark):
    members_df = spark.range(120).withColumn("key", F.least(F.col("id") % 12, F.lit(2)))
    tiles_df = replicate_to_tile_pairs(members_df, ["key"], "id", 20)
    groups = (
        tiles_df.groupBy("key", "low_tile", "high_tile")
        .agg(F.collect_list("id"))
        .collect()
    )
    assert max(len(group[-1]) for group in groups) < 60
    assert (
        len({(a, b) for *_, ids in groups for a in ids for b in ids})
        == 10**2 + 10**2 + 100**2
    )


def test_tile_pairs_match_clique_members_only_with_non_members(spark):
    members_df = spark.range(400).selectExpr(
        "id", "id >= 300 AS key", "if(id >= 10, 1, NULL) AS clique"
    )
    tiles_df = replicate_to_tile_pairs(members_df, ["key"], "id", 20, "clique")
    groups = [
        ids
        for *_, ids in tiles_df.groupBy("key", "low_tile", "high_tile")
        .agg(F.collect_list("id"))
        .collect()
    ]
    assert all(set(range(10)) <= set(ids) for ids in groups)
    assert sorted(
        member_id for ids in groups for member_id in ids if member_id >= 10
    ) == list(range(10, 300))
