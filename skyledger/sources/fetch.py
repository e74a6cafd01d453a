"""Plan requests from the city registry, send them in parallel, and write the responses to the landing zone."""

import re
import secrets
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from datetime import date
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from skyledger.operators.numbering import with_sequential_ids
from skyledger.operators.rows import stack_variants
from skyledger.schemas import ARCHIVE_END, ARCHIVE_START, COORDINATES, TABLE_SCHEMAS
from skyledger.sources.archive import VARIABLES
from skyledger.sources.services import ServiceClient, utc_now
from skyledger.storage.files import StoragePath
from skyledger.storage.lease import lease

# The feeds of each service, in request order.
FEEDS = {"archive": ("daily", "hourly"), "current": ("current",)}
ALL_FEEDS = (*FEEDS["archive"], *FEEDS["current"])

_RESPONSE_SCHEMA = (
    f"{TABLE_SCHEMAS['archive_responses']}, landed_at timestamp_ntz, service string"
)
_PARAMETER_TYPES = {
    "start_date": "date",
    "end_date": "date",
    "variables": "string",
    "timezone": "string",
    "units": "string",
    "lang": "string",
}
_CALLS_PER_THREAD_AND_BATCH = 4


def plan_requests(
    cities: DataFrame, start: date = ARCHIVE_START, end: date = ARCHIVE_END
) -> DataFrame:
    """Build one request per city and feed. Parameters that do not apply to a feed are null."""
    requests = cities.select(
        "city",
        *typed_coordinates(),
        F.inline(_build_requests(ALL_FEEDS, F.lit(start), F.lit(end))),
    )
    return requests.select("city", "feed", *COORDINATES, *_PARAMETER_TYPES)


def fetch_and_land(
    cities: DataFrame,
    services: ServiceClient,
    landing_dir: str,
    run_label: str | None = None,
    start: date = ARCHIVE_START,
    end: date = ARCHIVE_END,
) -> DataFrame:
    """Call both services for every city, append responses and failures to ``landing_dir``, and return the run's rows.

    A city's hourly request is sent only after its daily request returns HTTP 200. ``run_label`` defaults to
    today's UTC date; reusing a label fetches only what that run has not landed yet. New IDs continue from
    the highest landed IDs.
    """
    requests_by_service = {
        service: {"requests": _build_requests(feeds, F.lit(start), F.lit(end))}
        for service, feeds in FEEDS.items()
    }
    request_groups = cities.select(
        "city", *typed_coordinates(), stack_variants("service", requests_by_service)
    )
    return _fetch_and_land_pending(
        request_groups, services, landing_dir, run_label or default_run_label()
    )


def fetch_ranges(
    ranges: DataFrame, services: ServiceClient, landing_dir: str, run_label: str
) -> DataFrame:
    """Like ``fetch_and_land``, but fetch only the archive, using each row's ``start_date`` and ``end_date``."""
    requests_by_service = {
        "archive": {
            "requests": _build_requests(
                FEEDS["archive"], F.col("start_date"), F.col("end_date")
            )
        }
    }
    return _fetch_and_land_pending(
        ranges.select(
            "city", *typed_coordinates(), stack_variants("service", requests_by_service)
        ),
        services,
        landing_dir,
        run_label,
    )


def typed_coordinates() -> list[Column]:
    """Cast the coordinates to doubles, since a manually maintained registry may store them as strings."""
    return [F.col(name).try_cast("double").alias(name) for name in COORDINATES]


def default_run_label() -> str:
    return utc_now().date().isoformat()


def read_landed(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Read all landed responses with their ``service`` and ``run``, without calling the services."""
    return spark.read.schema(f"{_RESPONSE_SCHEMA}, run string").parquet(landing_dir)


def landed_path(landing_dir: str, service: str, run_label: str | None = None) -> str:
    """Return a service's partition path for one run or all runs, used as input by the ingest jobs."""
    return f"{landing_dir}/service={service}" + (
        f"/run={run_label}" if run_label else ""
    )


def _fetch_and_land_pending(
    request_groups: DataFrame, services: ServiceClient, landing_dir: str, run_label: str
) -> DataFrame:
    """Fetch and land the run's pending request groups. Each group is one city's ``requests`` to one ``service``."""
    if not re.fullmatch(r"[\w.-]+", run_label):
        raise ValueError(f"A run's label names a folder, so it cannot be {run_label!r}")
    spark = request_groups.sparkSession

    def with_join_key(df: DataFrame, start: Column) -> DataFrame:
        return df.withColumn(
            "visit", F.struct("city", "service", start.alias("start_date"))
        )

    with lease(StoragePath(spark, landing_dir) / "_leases"):
        landed_df = read_landed(spark, landing_dir)
        completed_df = with_join_key(
            landed_df.where(F.col("run") == run_label), F.col("start_date")
        )
        pending_df = with_join_key(
            request_groups, F.col("requests")[0]["start_date"]
        ).join(completed_df, "visit", "left_anti")
        last_id = landed_df.agg(F.max("load_id")).first()[0] or 0
        numbered_df = with_sequential_ids(
            pending_df, "load_id", ["visit"], after=last_id
        ).drop("visit")
        num_tasks = services.tasks or spark.sparkContext.defaultParallelism
        batch_size = num_tasks * services.visits_per_task
        for first_id in range(
            last_id + 1, last_id + numbered_df.count() + 1, batch_size
        ):
            batch_df = numbered_df.where(
                F.col("load_id").between(first_id, first_id + batch_size - 1)
            ).repartition(num_tasks)
            _append_to_landing(
                _responses(batch_df, services).withColumn("run", F.lit(run_label)),
                landing_dir,
            )
    return read_landed(spark, landing_dir).where(F.col("run") == run_label)


def _responses(request_groups: DataFrame, services: ServiceClient) -> DataFrame:
    schema = StructType.fromDDL(_RESPONSE_SCHEMA)
    return request_groups.mapInArrow(
        partial(_fetch_batches, services=services, schema=to_arrow_schema(schema)),
        schema,
    )


def _append_to_landing(responses: DataFrame, landing_dir: str) -> None:
    # Use a random attempt ID so that Hadoop does not also commit files left behind by a killed run.
    writer = responses.write.option(
        "mapreduce.job.application.attempt.id", secrets.randbits(31)
    )
    writer.mode("append").partitionBy("service", "run").parquet(landing_dir)


def _build_requests(feeds: tuple[str, ...], start: Column, end: Column) -> Column:
    def build_request(feed: str) -> Column:
        if feed == "current":
            values = {"units": "metric", "lang": "fr"}
        else:
            variables = ",".join(VARIABLES[feed].values())
            values = {
                "start_date": start,
                "end_date": end,
                "variables": variables,
                "timezone": "UTC",
            }
        parameters = (
            F.lit(values.get(name)).cast(data_type).alias(name)
            for name, data_type in _PARAMETER_TYPES.items()
        )
        return F.struct(F.lit(feed).alias("feed"), *parameters)

    return F.array(*map(build_request, feeds))


def _fetch_batches(
    batches: Iterator[pa.RecordBatch], services: ServiceClient, schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    # Response bodies can be several megabytes, so yield them in small batches.
    batch_size = services.threads * _CALLS_PER_THREAD_AND_BATCH
    with ThreadPoolExecutor(services.threads) as pool:
        for batch in batches:
            for offset in range(0, batch.num_rows, batch_size):
                responses = pool.map(
                    partial(_fetch_city, services),
                    batch.slice(offset, batch_size).to_pylist(),
                )
                yield pa.RecordBatch.from_pylist(
                    [row for rows in responses for row in rows], schema
                )


def _fetch_city(services: ServiceClient, visit: dict) -> list[dict]:
    """Send one city's requests to one service, stopping after the first that does not return HTTP 200."""
    rows = []
    for parameters in visit["requests"]:
        request = visit | parameters
        request_id = visit["load_id"] * len(ALL_FEEDS) + ALL_FEEDS.index(
            request["feed"]
        )
        rows.append(
            request
            | services.call(request)
            | {"request_id": request_id, "landed_at": utc_now()}
        )
        if rows[-1]["status"] != 200:
            break
    return rows
