"""Run queries on sample, edge-case and empty tables, comparing results with DuckDB SQL and checking all plans."""

import math
from concurrent.futures import ThreadPoolExecutor

import pytest

from skyledger import sql
from skyledger.catalog import QUERIES
from tests.building import write_tables
from tests.comparing import assert_same_rows, run_sql
from tests.measuring import EventLogReader

QUERIES_WITH_SQL = [name for name in QUERIES if name in sql.names()]
UNSCALABLE_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "BatchEvalPython",
)


@pytest.fixture(scope="module")
def folders(sample_dir, awkward_dir, tmp_path_factory) -> dict[str, str]:
    return {
        "sample": sample_dir,
        "awkward": awkward_dir,
        "empty": write_tables(tmp_path_factory.mktemp("empty")),
    }


@pytest.fixture(scope="module")
def events(spark) -> EventLogReader:
    return EventLogReader(spark)


@pytest.fixture(scope="module")
def outcomes(request, spark, folders, events):
    """Yield (DataFrame, rows) futures by selected query and folder, run concurrently as one query leaves cores idle."""

    def run_query(name: str, folder: str):
        spark.sparkContext.setJobDescription(name)
        df = QUERIES[name](spark, folders[folder])
        return df, df.collect()

    cases = [
        item.callspec.params
        for item in request.session.items
        if "outcomes" in item.fixturenames
    ]
    with ThreadPoolExecutor(5) as pool:
        yield {
            (case["name"], case["folder"]): pool.submit(run_query, **case)
            for case in cases
        }
        pool.shutdown(cancel_futures=True)


def assert_scalable_plans(events: EventLogReader, query_name: str) -> None:
    """Assert that the plans for the query's result and table writes contain no unscalable operators."""
    plans_by_job = events.catch_up().plans
    # Streaming queries set their own job description for each micro-batch.
    batch_jobs = [
        job
        for job in plans_by_job
        if query_name.startswith("stream") and "batch =" in job
    ]
    batch_plans = [plan for job in batch_jobs for plan in plans_by_job[job]]
    assert plans_by_job[query_name] and not any(
        operator in plan
        for plan in plans_by_job[query_name] + batch_plans
        for operator in UNSCALABLE_OPERATORS
    )


@pytest.mark.parametrize("folder", ["sample", "awkward"])
@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(outcomes, folders, events, name, folder):
    df, rows = outcomes[name, folder].result()
    columns, expected = run_sql(sql.render_statement(name), folders[folder])
    assert df.columns == columns
    assert_same_rows(rows, expected)
    assert_scalable_plans(events, name)


@pytest.mark.parametrize("folder", ["sample"])
@pytest.mark.parametrize(
    "name", [name for name in QUERIES if name not in QUERIES_WITH_SQL]
)
def test_query_without_sql_returns_finite_values(outcomes, events, name, folder):
    _, rows = outcomes[name, folder].result()
    assert rows and all(
        math.isfinite(value)
        for row in rows
        for value in row
        if isinstance(value, float)
    )
    assert_scalable_plans(events, name)


@pytest.mark.parametrize("folder", ["empty"])
@pytest.mark.parametrize("name", QUERIES)
def test_query_handles_empty_input(outcomes, name, folder):
    _, rows = outcomes[name, folder].result()
    assert rows == ([(None, None, 0, 0, 0)] if name == "approx_hourly_coverage" else [])


def test_unknown_statement_raises_key_error():
    with pytest.raises(KeyError, match="no_such_query"):
        sql.render_statement("no_such_query")
