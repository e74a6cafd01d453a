"""Star schema with a daily weather fact table and date, city and source dimensions."""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skyledger.concurrency import run_concurrently
from skyledger.functions.names import star_name
from skyledger.functions.times import year_and_month
from skyledger.operators.numbering import with_sequential_ids
from skyledger.operators.rows import stack_variants, with_columns_evaluated_once
from skyledger.operators.skew import salted_join
from skyledger.plans.observations import filter_fact_eligible, with_derived_measures
from skyledger.schemas import (
    ARCHIVE_SOURCE,
    COORDINATES,
    CURRENT_SOURCE,
    FACT_MEASURES,
    MEASURES,
)
from skyledger.session import shuffle_partitions
from skyledger.sources.star_csv import export_table, read_exported_table, staged_tables
from skyledger.storage.files import StoragePath
from skyledger.storage.lease import LeaseClaim
from skyledger.storage.scratch import materialize

# Source dimension rows: label -> (id, description).
SOURCES = {ARCHIVE_SOURCE: (1, "API historique"), CURRENT_SOURCE: (2, "API temps réel")}

CITY_KEY = ("city", *COORDINATES)
FACT_KEYS = ("date_id", "city_id", "source_id")
FACT_VALUES = (*FACT_MEASURES, "rainy_day")
FACT_COLUMNS = (*FACT_KEYS, *FACT_VALUES, "id", "city_slug")

_MIN_ROWS_PER_TASK = 8192


@dataclass(frozen=True)
class Star:
    """The four star schema tables, built and exported together to keep their surrogate keys consistent."""

    dim_date: DataFrame
    dim_city: DataFrame
    dim_source: DataFrame
    fact_weather: DataFrame

    def described_facts(self) -> DataFrame:
        """Join the facts to their dimensions to add the date, city name and coordinates."""
        with_dates = self.fact_weather.join(F.broadcast(self.dim_date), "date_id")
        joined = salted_join(with_dates, self.dim_city, ["city_id"], spread_by=["id"])
        return joined.select("id", *FACT_KEYS, "obs_date", *CITY_KEY, *FACT_VALUES)

    def register_views(self) -> None:
        """Register each table as a temporary view of the same name for ``spark.sql``."""
        for name, df in vars(self).items():
            df.createOrReplaceTempView(name)

    def export(self, output_dir: str, claim: LeaseClaim | None = None) -> Star:
        """Overwrite the four CSV tables in ``output_dir`` and return a ``Star`` read back from them.

        Existing tables are replaced only after all four new ones are staged, and never if ``claim`` has expired.
        """
        spark = self.fact_weather.sparkSession
        with staged_tables(StoragePath(spark, output_dir)) as staging:
            run_concurrently(
                spark,
                *(
                    partial(export_table, df, staging, name)
                    for name, df in vars(self).items()
                ),
            )
            if claim:
                claim.verify()
        return Star(
            **{
                name: read_exported_table(spark, output_dir, name)
                for name in vars(self)
            }
        )


def build_star(observations: DataFrame, corrected: bool = False) -> Star:
    """Build the star schema from ``cleaned`` observations, with surrogate keys independent of partitioning.

    Rows from unknown sources populate the date and city dimensions but produce no facts. Facts join to
    cities on name alone, so a city with two coordinate pairs has every fact twice, once per ``city_id``.
    Days with missing precipitation count as not rainy.

    With ``corrected``, intended for ``harmonized`` observations, the join also matches on coordinates, so
    each row produces one fact. ``rainy_day`` stays null when precipitation is missing.
    """
    spark = observations.sparkSession
    location_cols = ["city_slug", *COORDINATES]
    # Compute both dimensions in one scan. Input dates are never null, so a null date marks the location grouping set.
    grouped = observations.groupingSets(
        [["obs_date"], location_cols], "obs_date", *location_cols
    ).agg(F.count("*").alias("rows"))
    members = materialize(
        with_columns_evaluated_once(grouped, city=star_name("city_slug"))
    )
    dates = members.filter("obs_date IS NOT NULL")
    locations = members.filter("obs_date IS NULL").select("city", *location_cols)
    dim_city, dim_date, [row_count] = run_concurrently(
        spark,
        lambda: city_dimension(locations),
        lambda: materialize(date_dimension(dates)),
        lambda: dates.agg(F.zeroifnull(F.sum("rows"))).first(),
    )
    # Size tasks by row count: duplicates compress so well that Spark would sort too many of them in one task.
    tasks = min(shuffle_partitions(spark), row_count // _MIN_ROWS_PER_TASK + 1)
    facts = fact_table(
        observations,
        dim_date,
        build_city_id_lookup(locations, dim_city, match_coordinates=corrected),
        tasks=tasks,
    )
    return Star(
        dim_date,
        dim_city,
        source_dimension(spark),
        facts if corrected else facts.fillna({"rainy_day": 0}),
    )


def date_dimension(observations: DataFrame, id_offset: int = 0) -> DataFrame:
    """Assign sequential ids to the observed dates. Date cardinality is low enough for a single-partition sort."""
    date_id = F.row_number().over(Window.orderBy("obs_date")).cast("bigint") + id_offset
    dates = observations.select("obs_date").distinct()
    return dates.select(
        "obs_date",
        date_id.alias("date_id"),
        *year_and_month(),
        F.day("obs_date").alias("day"),
    )


def distinct_city_locations(observations: DataFrame) -> DataFrame:
    """Return each slug's distinct coordinates, with the ``city`` name derived from the slug."""
    locations = observations.select("city_slug", *COORDINATES).distinct()
    return with_columns_evaluated_once(locations, city=star_name("city_slug"))


def city_dimension(locations: DataFrame, id_offset: int = 0) -> DataFrame:
    """Assign sequential ids to the distinct city locations, ordered by name and coordinates."""
    return with_sequential_ids(
        locations.select(*CITY_KEY).distinct(), "city_id", CITY_KEY, id_offset
    )


def source_dimension(spark: SparkSession) -> DataFrame:
    rows = {
        label: {
            "source_id": F.lit(source_id).cast("bigint"),
            "description": F.lit(description),
        }
        for label, (source_id, description) in SOURCES.items()
    }
    return (
        spark.range(0, 1, 1, 1)
        .select(stack_variants("source", rows))
        .select("source_id", "source", "description")
    )


def build_city_id_lookup(
    locations: DataFrame, dim_city: DataFrame, match_coordinates: bool
) -> DataFrame:
    """Build a ``city_id`` lookup keyed by slug, or by slug and coordinates if ``match_coordinates`` is set."""
    if match_coordinates:
        return locations.join(dim_city, list(CITY_KEY)).select(
            "city_slug", *COORDINATES, "city_id"
        )
    names = locations.select("city_slug", "city").distinct()
    return names.join(dim_city, "city").select("city_slug", "city_id")


def fact_table(
    observations: DataFrame,
    dim_date: DataFrame,
    city_lookup: DataFrame,
    id_offset: int = 0,
    tasks: int | None = None,
) -> DataFrame:
    """Build facts with foreign keys, sequential ids and their original slug, using ``build_city_id_lookup`` output.

    The date dimension has low cardinality, so it is broadcast. The city lookup grows with the data, so it is
    materialized first to let Spark choose the join strategy from its size. Derived measures are added after
    the sort that assigns the ids.
    """
    with_city_ids = salted_join(
        filter_fact_eligible(observations),
        materialize(city_lookup),
        city_lookup.drop("city_id").columns,
    )
    dates = F.broadcast(dim_date.select("obs_date", "date_id"))
    with_keys = with_city_ids.join(dates, "obs_date").withColumn(
        "source_id", _source_id()
    )
    sort_cols = ("city_id", "date_id", "source_id", *MEASURES, "city_slug")
    return with_derived_measures(
        with_sequential_ids(
            with_keys.select(*sort_cols), "id", sort_cols, id_offset, tasks
        )
    ).select(*FACT_COLUMNS)


def _source_id() -> Column:
    id_exprs = (
        F.when(F.col("source") == label, source_id)
        for label, (source_id, _) in SOURCES.items()
    )
    return F.coalesce(*id_exprs).cast("bigint")
