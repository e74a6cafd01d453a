"""Shared DataFrame helpers for deduplication, reshaping and partitioning."""

import math
from collections.abc import Callable, Sequence
from contextlib import AbstractContextManager

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.functions.arrays import make_struct
from skyledger.functions.numbers import present
from skyledger.session import changed_settings, fills_all_cores, shuffle_partitions

# A task needs about 150 MB to sort this many rows of a dozen numeric and string columns.
ROWS_PER_TASK = 1_000_000

_MIN_PARTITIONS_KEY = "spark.sql.files.minPartitionNum"


def first_per_key(
    df: DataFrame, key: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the first row per key in sort order. The other columns break ties, so retries are deterministic."""
    return _deduplicate_by_key(df, key, order_by, F.min)


def last_per_key(
    df: DataFrame, key: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the last row per key in sort order."""
    return _deduplicate_by_key(df, key, order_by, F.max)


def _deduplicate_by_key(
    df: DataFrame, key: Sequence[str], order_by: Sequence[str], agg_func: Callable
) -> DataFrame:
    # Partial aggregation leaves one row per key in each task before the shuffle, even for hot keys.
    other_columns = (name for name in df.columns if name not in (*key, *order_by))
    deduplicated = df.groupBy(*key).agg(
        agg_func(F.struct(*order_by, *other_columns)).alias("row")
    )
    return deduplicated.select(
        *(name if name in key else f"row.{name}" for name in df.columns)
    )


def top_n_per_key(
    df: DataFrame,
    key: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    place: str = "place",
) -> DataFrame:
    """Return the first ``n`` rows per key, with a 1-based row number in the column named by ``place``.

    Spark applies the limit in every task before the shuffle, so no task receives a whole group.
    """
    ranked = df.withColumn(
        place, F.row_number().over(Window.partitionBy(*key).orderBy(*order_by))
    )
    return ranked.filter(F.col(place) <= n)


def nan_to_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null in every double column."""
    return df.withColumns(
        {name: present(name) for name, dtype in df.dtypes if dtype == "double"}
    )


def with_columns_evaluated_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns so that they are evaluated only once per row.

    The optimizer inlines a projected expression into every downstream filter that references it, unless the
    expression is non-deterministic. An always-true check on the partition id marks it as such.
    """
    always_true = F.spark_partition_id() >= 0
    return df.withColumns(
        {name: F.when(always_true, value) for name, value in columns.items()}
    )


def stack_variants(label_column: str, variants: dict[str, dict[str, Column]]) -> Column:
    """Generate one row per variant, with its name in ``label_column`` followed by its named values."""
    structs = (
        make_struct(**{label_column: F.lit(name)}, **values)
        for name, values in variants.items()
    )
    return F.inline(F.array(*structs))


def in_date_range(df: DataFrame) -> Column:
    """Build a filter for the ``obs_date`` range of ``df``. Bounds are collected eagerly for predicate pushdown."""
    bounds = df.agg(
        F.min(F.unix_date("obs_date")), F.max(F.unix_date("obs_date"))
    ).first()
    return F.col("obs_date").between(
        *(F.date_from_unix_date(F.lit(day)) for day in bounds)
    )


def repartition_by_range(
    df: DataFrame, order_by: Sequence[str], num_partitions: int | None = None
) -> DataFrame:
    """Range-partition ``df`` on the ``order_by`` columns.

    Ties are broken by the source partition id, which is stable across task retries. This lets even a large
    set of duplicates be split across several ranges.
    """
    partition_args = [num_partitions] if num_partitions else []
    with_origin = df.withColumn("_origin", F.spark_partition_id())
    return with_origin.repartitionByRange(*partition_args, *order_by, "_origin").drop(
        "_origin"
    )


def repartition_to_fit_memory(
    df: DataFrame, key: Sequence[str], sorts: int = 1, size: int | None = None
) -> DataFrame:
    """Repartition by ``key`` so that each task can hold ``sorts`` copies of its partition in memory.

    Spark sizes tasks by compressed bytes and never adds shuffle partitions, so its sorts grow with the table.
    Aggregates and windows whose keys include ``key`` need no further shuffle. All rows of a key go to one
    task, so choose a high-cardinality key. ``df`` is counted eagerly and returned unchanged if it fits in one
    task. If counting is expensive, or the tasks will multiply the rows, pass an upper bound as ``size``.
    """
    num_partitions = math.ceil(
        (df.count() if size is None else size) * sorts / ROWS_PER_TASK
    )
    return (
        df
        if num_partitions <= 1
        else df.repartition(
            max(num_partitions, shuffle_partitions(df.sparkSession)), *key
        )
    )


def limit_split_size(scan: DataFrame) -> AbstractContextManager[None]:
    """Temporarily raise the number of file splits so that each split of ``scan`` fits in a task's memory.

    Spark splits files by compressed bytes, and a task that shuffles to over 200 partitions first buffers its
    whole split in memory. ``scan`` is counted eagerly. The session is unchanged if it already has enough splits.
    """
    spark = scan.sparkSession
    num_splits = math.ceil(scan.count() / ROWS_PER_TASK)
    current_splits = int(
        spark.conf.get(_MIN_PARTITIONS_KEY, None)
        or spark.sparkContext.defaultParallelism
    )
    return changed_settings(
        spark, {_MIN_PARTITIONS_KEY: num_splits} if num_splits > current_splits else {}
    )


def repartition_small_scan(scan: DataFrame) -> DataFrame:
    """Repartition a small file scan evenly across all cores; return a large one unchanged.

    Spark would divide a small Parquet file into one split per core, but a single split may hold all the rows.
    """
    return (
        scan
        if fills_all_cores(scan)
        else scan.repartition(scan.sparkSession.sparkContext.defaultParallelism)
    )
