"""Per-city outcomes of each load stage, so a run in which every request failed is not mistaken for a success."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions.names import slug_of
from skyledger.sources.responses import is_accepted


@dataclass(frozen=True)
class StageReport:
    """``cities`` has one row per slug with a response; ``rejects`` counts rejected requests by feed and reason.

    Both exclude error messages and response bodies, so they cannot leak the API key. Both are evaluated lazily.
    """

    cities: DataFrame
    rejects: DataFrame

    def __add__(self, other: "StageReport") -> "StageReport":
        return StageReport(
            self.cities.union(other.cities), self.rejects.union(other.rejects)
        )


def history_report(
    validated: DataFrame, written: DataFrame, complete_loads: DataFrame
) -> StageReport:
    """Report each slug as ``replaced`` if it has a complete load, even an empty one, or ``failed`` otherwise."""
    city_counts = _aggregate_city_counts(validated, written).join(
        complete_loads.select("city_slug", "load_id"), "city_slug", "left"
    )
    return _build_stage_report(
        "history",
        validated,
        city_counts,
        F.when(F.col("load_id").isNotNull(), "replaced"),
    )


def current_report(validated: DataFrame, written: DataFrame) -> StageReport:
    """Report each slug as ``added`` (new rows), ``present`` (days already stored) or ``failed`` (all polls failed)."""
    outcome = F.when(F.col("rows_written") > 0, "added").when(
        F.col("requests") > F.col("rejected"), "present"
    )
    return _build_stage_report(
        "current", validated, _aggregate_city_counts(validated, written), outcome
    )


def _distinct_requests(validated: DataFrame) -> DataFrame:
    return validated.select(
        "request_id", slug_of("city").alias("city_slug"), "fetched_at", "feed", "reason"
    ).distinct()


def _aggregate_city_counts(validated: DataFrame, written: DataFrame) -> DataFrame:
    failure = F.when(
        ~is_accepted(), F.struct("fetched_at", "request_id", "feed", "reason")
    )
    request_counts = (
        _distinct_requests(validated)
        .groupBy("city_slug")
        .agg(
            F.count("*").alias("requests"),
            F.count("reason").alias("rejected"),
            F.max(failure).alias("last"),
        )
    )
    row_counts = written.groupBy("city_slug").agg(F.count("*").alias("rows_written"))
    return request_counts.join(row_counts, "city_slug", "left").fillna(
        {"rows_written": 0}
    )


def _build_stage_report(
    stage: str, validated: DataFrame, city_counts: DataFrame, success_outcome: Column
) -> StageReport:
    cities = city_counts.select(
        F.lit(stage).alias("stage"),
        "city_slug",
        success_outcome.otherwise("failed").alias("outcome"),
        *("requests", "rejected", "rows_written"),
        *(F.col("last")[name].alias(f"last_{name}") for name in ("feed", "reason")),
    )
    rejected = _distinct_requests(validated.filter(~is_accepted())).groupBy(
        "feed", "reason"
    )
    return StageReport(cities, rejected.agg(F.count("*").alias("requests")))
