"""Compare a DataFrame with expected rows or with a DuckDB query over the same tables."""

import math
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from pointfold.sources.tables import SCHEMAS

# Maps DuckDB type names to Spark type names where they differ.
_SPARK_TYPES = {"integer": "int", "varchar": "string", "timestamp": "timestamp_ntz"}


def run_sql(query: str, data_dir: str) -> tuple[list[tuple[str, str]], list[tuple]]:
    """Run ``query`` in DuckDB and return its ``(column name, Spark type)`` pairs and its rows."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(name)
        result = connection.execute(query)
        return [
            (name, _spark_type(str(dtype).lower()))
            for name, dtype, *_ in result.description
        ], result.fetchall()


def assert_matches_sql(result: DataFrame, query: str, data_dir: str) -> None:
    expected_dtypes, expected_rows = run_sql(query, data_dir)
    assert (
        result.dtypes == expected_dtypes
    ), f"{result.dtypes} instead of {expected_dtypes}"
    assert_rows(result, expected_rows)


def assert_rows(result: DataFrame, expected: list[tuple]) -> None:
    """Assert that the rows match in any order, comparing doubles to nine significant digits."""
    actual = [tuple(row) for row in result.collect()]
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(
        sorted(actual, key=_row_sort_key),
        sorted(expected, key=_row_sort_key),
        strict=True,
    ):
        assert _is_close(
            actual_row, expected_row
        ), f"{actual_row} instead of {expected_row}"


def _spark_type(dtype: str) -> str:
    return (
        f"array<{_spark_type(dtype[:-2])}>"
        if dtype.endswith("[]")
        else _SPARK_TYPES.get(dtype, dtype)
    )


def _row_sort_key(row: tuple) -> tuple:
    exact_values = [
        repr(value) for value in row if not isinstance(value, float | list | None)
    ]
    return exact_values, [
        f"{value + 0.0:.6e}" if isinstance(value, float) else "" for value in row
    ]


def _is_close(got, wanted) -> bool:
    if isinstance(got, list | tuple) and isinstance(wanted, list | tuple):
        return len(got) == len(wanted) and all(map(_is_close, got, wanted))
    if isinstance(got, float) and isinstance(wanted, float | int):
        both_nan = math.isnan(got) and math.isnan(wanted)
        return both_nan or math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return got == wanted
