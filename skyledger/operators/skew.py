"""Joins that stay parallel when the join key is skewed."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.session import fits_broadcast, shuffle_partitions
from skyledger.storage.scratch import materialize

_SLOTS_PER_TASK = 16
_SALTS_PER_TASK = 4
# Below this row count, replicating the lookup would shuffle about as many rows as salting redistributes.
_MIN_SKEW_THRESHOLD = 256


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    key: Sequence[str],
    how: str = "inner",
    spread_by: Sequence[str] = (),
    skew_proxy: DataFrame | None = None,
) -> DataFrame:
    """Run an inner, left, semi or anti join, salting hot keys so that ``df`` is balanced across tasks.

    A ``lookup`` within the session's broadcast threshold is broadcast to avoid a shuffle. Otherwise, the keys
    of ``df`` are first counted in a fixed number of hash slots. If ``df`` is expensive to compute, pass a
    ``skew_proxy`` that has some of the key columns with the same distribution. Rows in a skewed slot are salted
    by a hash of their ``spread_by`` columns or, if none are given, round-robin, which splits even exact
    duplicates. Salts are stable across task retries. ``lookup`` is replicated only for the skewed slots. The
    join key must have the same types on both sides.
    """
    if fits_broadcast(lookup):
        return df.join(F.broadcast(lookup), list(key), how)
    num_partitions = shuffle_partitions(df.sparkSession)
    key_source = df if skew_proxy is None else skew_proxy
    slot = F.pmod(
        F.xxhash64(*(name for name in key if name in key_source.columns)),
        F.lit(num_partitions * _SLOTS_PER_TASK),
    )
    slot_counts = dict(key_source.groupBy(slot).count().collect())
    skew_threshold = max(
        sum(slot_counts.values()) / num_partitions, _MIN_SKEW_THRESHOLD
    )
    skew_ratios = {
        slot_id: count / skew_threshold for slot_id, count in slot_counts.items()
    }
    salt_counts = {
        slot_id: math.ceil(_SALTS_PER_TASK * ratio)
        for slot_id, ratio in skew_ratios.items()
        if ratio > 1
    }
    if not salt_counts:
        return df.join(lookup, list(key), how)

    salts_by_slot = F.expr(
        f"map({', '.join(f'{slot_id}L, {count}L' for slot_id, count in salt_counts.items())})"
    )
    num_salts = F.coalesce(F.try_element_at(salts_by_slot, slot), F.lit(1))
    if spread_by:
        salted = df.withColumn("_salt", F.pmod(F.xxhash64(*spread_by), num_salts))
    else:
        sorted_rows = df.sortWithinPartitions(F.xxhash64(*df.columns))
        salted = sorted_rows.withColumn(
            "_salt", F.pmod(F.monotonically_increasing_id(), num_salts)
        )
    # Duplicates compress so well that Spark, which sizes partitions by bytes, would coalesce them into a few tasks.
    salted = salted.repartition(num_partitions, *key, "_salt")
    return salted.join(
        lookup.withColumn("_salt", explode_tiles(num_salts)), [*key, "_salt"], how
    ).drop("_salt")


def replicate_to_tile_pairs(
    members: DataFrame,
    key: Sequence[str],
    id_column: str,
    tile_rows: int,
    clique_column: str | None = None,
) -> DataFrame:
    """Replicate each key's members into groups of bounded size, so that every pair shares a group.

    A key with more than ``tile_rows`` members is split into tiles, and each member is replicated for every pair
    ``low_tile`` <= ``high_tile`` that includes its own ``tile``. Other keys have the single pair (0, 0).

    Members with the same non-null ``clique_column`` value need not be paired. A hot key's largest clique gets
    its own tiles, which are paired only with tiles outside the clique, so its cost is linear, not quadratic.
    """
    label = (F.col(clique_column) if clique_column else F.lit(None)).cast("bigint")
    key_sizes = (
        members.groupBy(*key, label.alias("label"))
        .count()
        .groupBy(*key)
        .agg(
            F.sum("count").alias("size"),
            F.max(F.when(F.col("label").isNotNull(), F.struct("count", "label"))).alias(
                "largest"
            ),
        )
    )
    clique_size = F.zeroifnull("largest.count")
    hot_keys = key_sizes.filter(F.col("size") > tile_rows).select(
        *key,
        F.col("largest.label").alias("_clique"),
        F.ceil(clique_size / tile_rows).alias("_clique_tiles"),
        F.ceil((F.col("size") - clique_size) / tile_rows).alias("_tiles"),
    )
    with_tile_counts = salted_join(
        members, materialize(hot_keys), key, "left", [id_column]
    )
    in_clique = label == F.col("_clique")
    num_tiles = F.coalesce("_tiles", F.lit(1))
    tile = F.when(
        in_clique, num_tiles + assign_tile(id_column, "_clique_tiles")
    ).otherwise(assign_tile(id_column, num_tiles))
    num_pairs = F.when(in_clique, num_tiles).otherwise(
        num_tiles + F.zeroifnull("_clique_tiles")
    )
    paired = (
        with_tile_counts.filter(num_pairs > 0)
        .withColumn("tile", tile)
        .withColumn("_other", explode_tiles(num_pairs))
    )
    return paired.select(
        *members.columns,
        "tile",
        F.least("tile", "_other").alias("low_tile"),
        F.greatest("tile", "_other").alias("high_tile"),
    )


def tiled_join(
    probes: DataFrame,
    members: DataFrame,
    key: Sequence[str],
    id_column: str,
    tile_rows: int = 1024,
) -> DataFrame:
    """Inner-join on ``key``, matching each probe row against one tile of the key's members per task.

    Adaptive query execution only sees a join's input size. Tiling also distributes keys whose output is large.
    """
    counts = tile_counts(members, key, tile_rows, "_tiles")
    tiled = salted_join(members, counts, key, "inner", [id_column]).withColumn(
        "_tile", assign_tile(id_column, "_tiles")
    )
    replicated = salted_join(probes, counts, key).withColumn(
        "_tile", explode_tiles("_tiles")
    )
    return (
        replicated.drop("_tiles")
        .join(tiled.drop("_tiles").hint("merge"), [*key, "_tile"])
        .drop("_tile")
    )


def tile_counts(
    df: DataFrame, key: Sequence[str], tile_rows: int, output_column: str
) -> DataFrame:
    """Return the number of tiles each key needs, at about ``tile_rows`` rows per tile."""
    return df.groupBy(*key).agg(F.ceil(F.count("*") / tile_rows).alias(output_column))


def assign_tile(id_column: Column | str, num_tiles: Column | str) -> Column:
    """Assign each row to a tile by hash, so that the assignment is stable across task retries."""
    return F.pmod(F.xxhash64(id_column), num_tiles)


def explode_tiles(num_tiles: Column | str) -> Column:
    """Generate one row per tile, for the side of a join that must match the whole group."""
    count = F.col(num_tiles) if isinstance(num_tiles, str) else num_tiles
    return F.explode(F.sequence(F.lit(0).cast("bigint"), count - 1))
