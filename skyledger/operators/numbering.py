"""Sequential IDs and global ranks, computed without a single-partition sort."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.operators.rows import repartition_by_range
from skyledger.storage.scratch import materialize

RANK_DECIMALS = 6
_BUCKETS_PER_LOG_UNIT = 1024


def with_sequential_ids(
    df: DataFrame,
    id_col: str,
    order_by: Sequence[str],
    after: int = 0,
    num_partitions: int | None = None,
) -> DataFrame:
    """Assign IDs ``after + 1``, ``after + 2``, ... sorted by ``order_by``, regardless of the input partitioning.

    Rows are range-partitioned, sorted and materialized once, which fixes each row's position in its partition.
    Only each partition's first position and row count are collected. If ``num_partitions`` is not set, Spark
    coalesces small partitions.
    """
    sorted_df = materialize(
        repartition_by_range(df, order_by, num_partitions)
        .sortWithinPartitions(*order_by)
        .withColumns(
            {
                "_range": F.spark_partition_id(),
                "_position": F.monotonically_increasing_id(),
            }
        )
    )
    partition_stats = sorted(
        sorted_df.groupBy("_range").agg(F.min("_position"), F.count("*")).collect()
    )
    offsets = [0] * (partition_stats[-1][0] + 1 if partition_stats else 1)
    for partition_id, first_position, row_count in partition_stats:
        offsets[partition_id] = after + 1 - first_position
        after += row_count
    offset = F.expr(f"array({', '.join(f'{value}L' for value in offsets)})")[
        F.col("_range")
    ]
    return sorted_df.select(*df.columns, (F.col("_position") + offset).alias(id_col))


def with_ranks(
    df: DataFrame, scores: dict[str, Column], within: Sequence[str] = ()
) -> DataFrame:
    """Add an ascending rank with gaps (1, 1, 3) for each named score. Null scores get a null rank.

    Scores tie if they are equal when rounded to ``RANK_DECIMALS``. The rows are materialized first, because a
    floating-point aggregate may not be bitwise identical when it is recomputed.
    """
    score_cols = {name: f"_{name}_score" for name in scores}
    scored = materialize(
        df.withColumns(
            {
                score_cols[name]: F.round(score, RANK_DECIMALS)
                for name, score in scores.items()
            }
        )
    )
    ranked = scored
    for name, score_col in score_cols.items():
        ranked = ranked.join(
            _rank_distinct_scores(scored, score_col, within, name),
            [*within, score_col],
            "left",
        )
    return ranked.select(*df.columns, *scores)


def _rank_distinct_scores(
    scored: DataFrame, score_col: str, within: Sequence[str], rank_col: str
) -> DataFrame:
    """Rank each distinct score by counting the rows in lower buckets and the lower-scoring rows in its own bucket.

    Buckets are about 0.001 wide on a log scale, so their number is bounded for any double values.
    """
    bucket = F.floor(
        F.signum(score_col) * F.log1p(F.abs(score_col)) * _BUCKETS_PER_LOG_UNIT
    )
    score_counts = (
        scored.filter(F.col(score_col).isNotNull())
        .groupBy(*within, score_col)
        .count()
        .withColumn("_band", bucket)
    )

    def count_preceding(partition_by: Sequence[str], order_by: str) -> Column:
        return F.sum("count").over(
            Window.partitionBy(*partition_by).orderBy(order_by)
        ) - F.col("count")

    bucket_counts = score_counts.groupBy(*within, "_band").agg(
        F.sum("count").alias("count")
    )
    start_ranks = bucket_counts.select(
        *within, "_band", (count_preceding(within, "_band") + 1).alias("_start")
    )
    rank = F.col("_start") + count_preceding([*within, "_band"], score_col)
    return score_counts.join(start_ranks, [*within, "_band"]).select(
        *within, score_col, rank.alias(rank_col)
    )
