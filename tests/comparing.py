"""Helpers for comparing results as multisets of rows and running SQL against a data directory."""

import io
import math
from collections.abc import Iterable, Sequence
from contextlib import redirect_stdout

import duckdb
from pyspark.sql import DataFrame

from skyledger.schemas import TABLE_SCHEMAS
from skyledger.sources.tables import table_path

TOLERANCE = 1e-8


def run_sql(statement: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    """Run a statement in DuckDB against the tables in ``data_dir`` and return the column names and rows."""
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            connection.read_parquet(table_path(data_dir, name)).create_view(name)
        result = connection.sql(statement)
        return result.columns, result.fetchall()


def get_query_plan(df: DataFrame, mode: str = "simple") -> str:
    with redirect_stdout(io.StringIO()) as output:
        df.explain(mode)
    return output.getvalue()


def collect_rows(df: DataFrame) -> list[tuple]:
    return [tuple(row) for row in df.collect()]


def assert_same_rows(
    actual: DataFrame | Iterable[Sequence], expected: DataFrame | Iterable[Sequence]
) -> None:
    """Assert that both inputs have the same rows, including duplicates, in any order and within float tolerance."""
    actual, expected = (
        sorted(
            collect_rows(rows) if isinstance(rows, DataFrame) else map(tuple, rows),
            key=_sort_key,
        )
        for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"got {actual_row}, expected {expected_row}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"


def assert_matches_sql(df: DataFrame, statement: str, data_dir: str) -> None:
    columns, expected = run_sql(statement, data_dir)
    assert df.columns == columns
    assert_same_rows(df, expected)


def _sort_key(row: tuple) -> tuple:
    exact_key = [
        (value is None, "" if isinstance(value, float) else str(value)) for value in row
    ]
    # A small offset moves decimal values off rounding boundaries, where floating-point error could change their order.
    floats = (value + 1e-7 / 3 for value in row if isinstance(value, float))
    return exact_key, [
        math.inf if math.isnan(value) else round(value, 6) for value in floats
    ]


def _values_match(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=TOLERANCE, abs_tol=TOLERANCE) or (
            math.isnan(a) and math.isnan(b)
        )
    return a == b
