"""Date sets encoded as bitmasks, one per 64-day block.

A job that only needs to know which dates a city has can aggregate its rows into masks on the map side. It then
shuffles one row per city and block instead of one per day, and deduplicates the dates in the process.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.operators.runs import run_number
from skyledger.operators.skew import salted_join
from skyledger.session import fits_broadcast, shuffle_partitions

_BLOCK_DAYS = 64


def date_block() -> Column:
    """Return the ``block`` grouping key: the first date of the block containing ``obs_date``."""
    return F.date_sub("obs_date", _day_offset_in_block()).alias("block")


def date_mask(condition: Column | None = None) -> Column:
    """Aggregate a block's dates into a bitmask, optionally restricted to rows that satisfy ``condition``."""
    bit = F.call_function("shiftleft", F.lit(1).cast("bigint"), _day_offset_in_block())
    return F.zeroifnull(F.bit_or(bit if condition is None else F.when(condition, bit)))


def build_date_set(df: DataFrame, series_keys: Sequence[str]) -> DataFrame:
    """Encode the dates present in each series as one ``mask`` per ``series_block``."""
    return df.groupBy(_series_block(series_keys)).agg(date_mask().alias("mask"))


def with_membership(
    df: DataFrame, dates: DataFrame, series_keys: Sequence[str], output_col: str
) -> DataFrame:
    """Add ``output_col``: whether the row's series and date are in ``dates``, using null-safe equality.

    ``dates`` is a result of ``build_date_set``.
    """
    # Hash join on the masks to avoid sorting the much larger side.
    masks = dates if fits_broadcast(dates) else dates.hint("shuffle_hash")
    joined = salted_join(
        df.select("*", _series_block(series_keys)), masks, ["series_block"], "left"
    )
    is_member = F.coalesce(
        F.getbit("mask", _day_offset_in_block()) == 1, F.col("mask").isNotNull()
    )
    return joined.select(*df.columns, is_member.alias(output_col))


def date_runs(blocks: DataFrame, series_keys: Sequence[str]) -> DataFrame:
    """Return ``start_date`` and ``end_date`` of each maximal run of dates, given one ``mask`` per series and block."""
    mask = F.col("mask")

    def find_bounds(shifted_mask: Column) -> Column:
        boundary_bits = mask.bitwiseAND(F.bitwise_not(shifted_mask))
        return F.filter(
            F.sequence(F.lit(0), F.lit(_BLOCK_DAYS - 1)),
            lambda offset: F.getbit(boundary_bits, offset) == 1,
        )

    bounds = F.arrays_zip(
        find_bounds(F.shiftleft(mask, 1)).alias("first"),
        find_bounds(F.shiftrightunsigned(mask, 1)).alias("last"),
    )
    # Shuffle the masks before exploding them. Based on their size alone, Spark would use too few partitions.
    num_partitions = shuffle_partitions(blocks.sparkSession)
    block_runs = blocks.repartition(num_partitions, *series_keys).select(
        *series_keys, "block", F.inline(bounds)
    )
    series_window = Window.partitionBy(*series_keys).orderBy("first")
    return (
        block_runs.withColumns(
            {bound: F.date_add("block", bound) for bound in ("first", "last")}
        )
        .withColumn(
            "adjoins", F.datediff("first", F.lag("last").over(series_window)) == 1
        )
        .withColumn("run", run_number(F.col("adjoins"), series_window))
        .groupBy(*series_keys, "run")
        .agg(F.min("first").alias("start_date"), F.max("last").alias("end_date"))
        .drop("run")
    )


def days_in_range() -> Column:
    """Return the number of days from ``start_date`` to ``end_date``, inclusive."""
    return F.datediff("end_date", "start_date") + 1


def _series_block(series_keys: Sequence[str]) -> Column:
    return F.struct(*series_keys, date_block()).alias("series_block")


def _day_offset_in_block() -> Column:
    return F.pmod(F.unix_date("obs_date"), F.lit(_BLOCK_DAYS))
