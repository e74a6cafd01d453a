"""Geospatial analyses of cities: nearest neighbours, urban areas, latitude bands and climate analogs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.analytics.series import get_non_null_days, build_temperature_profiles
from skyledger.functions.arrays import make_struct
from skyledger.functions.geo import make_site, has_valid_coordinates, is_valid_latitude
from skyledger.functions.names import slug_of
from skyledger.functions.numbers import snap_to_zero, floor_to, pearson
from skyledger.operators.nearest import find_nearest_neighbours
from skyledger.operators.skew import salted_join
from skyledger.operators.spatial import (
    cluster_by_distance,
    find_nearest_places,
    find_pairs_within_radius,
)
from skyledger.schemas import COORDINATES
from skyledger.session import shuffle_partitions
from skyledger.storage.scratch import materialize

BAND_DEGREES = 10
_DAYS_PER_BLOCK = 32


def get_city_locations(cities: DataFrame) -> DataFrame:
    """Return the ``name`` and ``site`` of registered cities with valid coordinates."""
    site = make_site(F.col("latitude"), F.col("longitude"))
    return cities.filter(has_valid_coordinates()).select(
        F.col("city").alias("name"), site.alias("site")
    )


def get_slug_locations(cities: DataFrame) -> DataFrame:
    """Return ``get_city_locations`` with slugs as names, keeping the minimum coordinate pair per slug."""
    by_slug = cities.filter(has_valid_coordinates()).groupBy(
        slug_of("city").alias("city")
    )
    return get_city_locations(
        by_slug.agg(F.min(F.struct(*COORDINATES)).alias("lowest")).select(
            "city", "lowest.*"
        )
    )


def latitude_bands(cities: DataFrame) -> DataFrame:
    """Assign each slug to a ``band`` by its minimum valid latitude. Bands are labelled by their southern edge."""
    by_slug = cities.filter(is_valid_latitude()).groupBy(
        slug_of("city").alias("city_slug")
    )
    return by_slug.agg(
        floor_to(F.min("latitude"), BAND_DEGREES).cast("int").alias("band")
    )


def nearest(cities: DataFrame, k: int = 3) -> DataFrame:
    """Find each city's ``k`` nearest neighbours by great-circle distance, with no distance limit."""
    return find_nearest_places(get_city_locations(cities), k).toDF(
        "city", "place", "neighbour", "distance_km"
    )


def cluster_urban_areas(cities: DataFrame, link_km: float = 20.0) -> DataFrame:
    """Cluster cities into connected components, linking those at most ``link_km`` apart.

    Each ``area`` is labelled with the city name that sorts first.
    """
    members = materialize(cluster_by_distance(get_city_locations(cities), link_km))
    areas = members.groupBy("group").agg(
        F.min("name").alias("area"), F.count("*").alias("area_size")
    )
    return salted_join(members, areas, ["group"]).select(
        F.col("name").alias("city"), "area", "area_size"
    )


def compute_neighbour_agreement(
    cities: DataFrame, history: DataFrame, radius_km: float = 50.0, min_days: int = 30
) -> DataFrame:
    """Compute the mean difference and correlation of daily temperatures for nearby cities with different slugs.

    Only cities with at least ``min_days`` days of data are paired. Their time series are joined in blocks of
    consecutive days, so the joins shuffle one row per pair and block instead of one per pair and day.
    """
    blocks = materialize(_build_temperature_blocks(history))
    pairs = _find_nearby_pairs(get_city_locations(cities), blocks, radius_km, min_days)
    pair_stats = (
        _join_common_days(pairs, blocks)
        .groupBy("name_a", "name_b", "distance_km")
        .agg(
            F.count("*").alias("days"),
            snap_to_zero(F.avg(F.col("a") - F.col("b"))).alias("mean_difference"),
            snap_to_zero(pearson("a", "b")).alias("correlation"),
        )
    )
    return pair_stats.filter(F.col("days") >= min_days).withColumnsRenamed(
        {"name_a": "city_a", "name_b": "city_b"}
    )


def estimate_from_neighbours(
    cities: DataFrame, history: DataFrame, radius_km: float = 50.0, min_days: int = 30
) -> DataFrame:
    """Impute each city's missing daily temperatures on dates where at least one donor city has a value.

    Donors are within ``radius_km`` and share at least ``min_days`` dates with the city. Each donor is
    bias-corrected by its mean difference on those dates. The ``estimate`` is the median across donors,
    which limits the impact of a single faulty one.
    """
    blocks = materialize(_build_temperature_blocks(history))
    pairs = _find_nearby_pairs(get_slug_locations(cities), blocks, radius_km, min_days)
    offsets = (
        _join_common_days(pairs, blocks)
        .groupBy("slug_a", "slug_b")
        .agg(F.count("*").alias("days"), F.avg(F.col("a") - F.col("b")).alias("offset"))
    )
    a = F.col("slug_a")
    b = F.col("slug_b")
    offset = F.col("offset")
    directed_pairs = F.inline(
        F.array(F.struct(a, b, offset), make_struct(slug_a=b, slug_b=a, offset=-offset))
    )
    donors = offsets.filter(F.col("days") >= min_days).select(directed_pairs)

    imputed = F.zip_with(
        "a",
        F.coalesce("b", F.array()),
        lambda donor, target: F.when(target.isNull(), donor - offset),
    )
    donor_blocks = _join_blocks(donors, blocks, "left")
    candidates = donor_blocks.select(
        b.alias("city_slug"), "block", F.posexplode(imputed).alias("slot", "offer")
    )
    obs_date = F.date_from_unix_date(
        (F.col("block") * _DAYS_PER_BLOCK + F.col("slot")).cast("int")
    ).alias("obs_date")
    return (
        candidates.filter(F.col("offer").isNotNull())
        .groupBy("city_slug", obs_date)
        .agg(
            F.count("*").alias("donors"),
            snap_to_zero(F.median("offer")).alias("estimate"),
        )
    )


def find_climate_analogs(history: DataFrame, k: int = 5) -> DataFrame:
    """Find each city's ``k`` nearest neighbours by 12-month temperature profile, regardless of location."""
    neighbours = find_nearest_neighbours(
        build_temperature_profiles(history).toDF("name", "vector"), k
    )
    return neighbours.toDF("city_slug", "place", "analog", "distance")


def _find_nearby_pairs(
    locations: DataFrame, blocks: DataFrame, radius_km: float, min_days: int
) -> DataFrame:
    """Find pairs within ``radius_km`` with different ``slug_a`` and ``slug_b`` and at least ``min_days`` days each."""
    eligible = (
        blocks.groupBy("city_slug")
        .agg(F.sum("days").alias("days"))
        .filter(F.col("days") >= min_days)
    )
    candidates = materialize(
        locations.join(eligible, slug_of("name") == F.col("city_slug"), "left_semi")
    )
    pairs = find_pairs_within_radius(candidates, radius_km)
    return pairs.withColumns(
        {f"slug_{side}": slug_of(f"name_{side}") for side in "ab"}
    ).filter("slug_a != slug_b")


def _join_common_days(pairs: DataFrame, blocks: DataFrame) -> DataFrame:
    """Return one row per pair and date where both temperatures, ``a`` and ``b``, are present."""
    daily_pairs = _join_blocks(pairs, blocks).select(
        *pairs.columns, F.inline(F.arrays_zip("a", "b"))
    )
    return daily_pairs.dropna(subset=["a", "b"])


def _join_blocks(pairs: DataFrame, blocks: DataFrame, how: str = "inner") -> DataFrame:
    """Join each pair to its cities' temperature arrays ``a`` and ``b``, one row per ``block`` of ``slug_a``.

    Pair rows are small but fan out into large blocks, so they are repartitioned across all tasks first. Both
    joins are salted to handle skew from cities that appear in a large share of the pairs.
    """
    pairs = materialize(pairs)
    series = blocks.select("city_slug", "block", "temps")
    repartitioned = pairs.repartition(
        shuffle_partitions(pairs.sparkSession), "slug_a", "slug_b"
    )
    with_a = salted_join(
        repartitioned,
        series.toDF("slug_a", "block", "a"),
        ["slug_a"],
        "inner",
        pairs.columns,
        pairs,
    )
    return salted_join(
        with_a,
        series.toDF("slug_b", "block", "b"),
        ["slug_b", "block"],
        how,
        pairs.columns,
        pairs,
    )


def _build_temperature_blocks(history: DataFrame) -> DataFrame:
    """Pack daily temperatures into a fixed-length ``temps`` array per city and ``block``; missing days are null."""
    epoch_day = F.unix_date("obs_date")
    index_cols = {
        "block": F.floor(epoch_day / _DAYS_PER_BLOCK),
        "slot": F.pmod(epoch_day, F.lit(_DAYS_PER_BLOCK)),
    }
    # A block's days span multiple partitions. Repartition first to avoid shuffling partially filled blocks.
    indexed_days = (
        get_non_null_days(history, "temp")
        .withColumns(index_cols)
        .repartition("city_slug", "block")
    )
    blocks = indexed_days.groupBy("city_slug", "block").agg(
        F.map_from_entries(F.collect_list(F.struct("slot", "temp"))).alias("by_slot"),
        F.count("*").alias("days"),
    )
    temps = F.array(*(F.col("by_slot")[slot] for slot in range(_DAYS_PER_BLOCK)))
    return blocks.select("city_slug", "block", temps.alias("temps"), "days")
