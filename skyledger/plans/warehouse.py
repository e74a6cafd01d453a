"""An append-only star schema whose surrogate keys stay stable across incremental loads."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.concurrency import run_concurrently
from skyledger.operators.rows import in_date_range
from skyledger.plans import star
from skyledger.plans.star import CITY_KEY, Star
from skyledger.schemas import DAY_KEY, FACT_MEASURES
from skyledger.storage.scratch import materialized
from skyledger.storage.table import Table

_FACT_SCHEMA = (
    "id bigint, date_id bigint, city_id bigint, source_id bigint, "
    f"{', '.join(f'{name} double' for name in FACT_MEASURES)}, rainy_day int, city_slug string"
)


class Warehouse:
    """Star schema tables stored as Parquet under ``path``."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self.dates = Table(
            spark,
            f"{path}/dim_date",
            "obs_date date, date_id bigint, year int, month int, day int",
        )
        self.cities = Table(
            spark,
            f"{path}/dim_city",
            "city string, latitude double, longitude double, city_id bigint",
        )
        self.facts = Table(spark, f"{path}/fact_weather", _FACT_SCHEMA)

    def read(self) -> Star:
        # Facts are written last and read first, so every foreign key has a matching dimension row.
        facts = self.facts.read()
        return Star(
            self.dates.read(),
            self.cities.read(),
            star.source_dimension(self._spark),
            facts,
        )

    def publish(self, initial_star: Star) -> None:
        """Write the initial load. Fails if already published, since overwriting would reassign surrogate keys."""
        with self.facts.exclusive():
            if self.facts.exists():
                raise FileExistsError(
                    f"A star has already been published at {self.facts}"
                )
            run_concurrently(
                self._spark,
                lambda: self.dates.overwrite(initial_star.dim_date),
                lambda: self.cities.overwrite(initial_star.dim_city),
            )
            self.facts.overwrite(initial_star.fact_weather)

    def extend(self, observations: DataFrame) -> Star:
        """Append a fact for each cleaned observation with a new (slug, date) key; return a ``Star`` of those facts.

        New dates, locations and facts get the next available ids. Each step is idempotent, so the next run
        completes an interrupted one.
        """
        with self.facts.exclusive(), materialized(
            self._unpublished(observations)
        ) as new_observations:
            locations = star.distinct_city_locations(new_observations)
            dim_date, dim_city, max_fact_id = run_concurrently(
                self._spark,
                lambda: self._extended_dates(new_observations),
                lambda: self._extended_cities(locations),
                lambda: _max_id(self.facts),
            )
            new_facts = star.fact_table(
                new_observations,
                dim_date,
                star.build_city_id_lookup(locations, dim_city, match_coordinates=True),
                max_fact_id,
            )
            self.facts.append(new_facts)
        return Star(dim_date, dim_city, star.source_dimension(self._spark), new_facts)

    def _unpublished(self, observations: DataFrame) -> DataFrame:
        dates = self.dates.read().filter(in_date_range(observations))
        # New readings have recent dates, so filtering on their minimum date_id prunes most facts during the scan.
        recent_facts = self.facts.read().filter(
            F.col("date_id") >= dates.agg(F.min("date_id")).first()[0]
        )
        return observations.join(
            recent_facts.join(dates, "date_id").select(*DAY_KEY).distinct(),
            list(DAY_KEY),
            "left_anti",
        )

    def _extended_dates(self, observations: DataFrame) -> DataFrame:
        new_dates = (
            observations.select("obs_date")
            .distinct()
            .join(self.dates.read(), "obs_date", "left_anti")
        )
        self.dates.append(star.date_dimension(new_dates, _max_id(self.dates)))
        return self.dates.read()

    def _extended_cities(self, locations: DataFrame) -> DataFrame:
        new_locations = locations.join(self.cities.read(), list(CITY_KEY), "left_anti")
        self.cities.append(star.city_dimension(new_locations, _max_id(self.cities)))
        return self.cities.read()


def _max_id(table: Table) -> int:
    """Return the maximum id. Ids are contiguous from 1, so Parquet row counts give it without a data scan."""
    return table.read().count()
