"""Helpers for comparing actual and expected rows, ignoring order and with a float tolerance."""

import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def collect_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect a DataFrame as tuples, with timestamps in UTC regardless of the system time zone."""
    return _to_tuples((df.selectExpr(*columns) if columns else df).toArrow())


def _to_tuples(table: pa.Table) -> list[tuple]:
    columns = [
        (
            column.cast(pa.timestamp("us", "UTC"))
            if pa.types.is_timestamp(column.type)
            else column
        )
        for column in table.columns
    ]
    return list(zip(*(column.to_pylist() for column in columns)))


def _is_close(found: object, expected: object, tolerance: float = 1e-9) -> bool:
    if isinstance(found, float) and isinstance(expected, float | int):
        both_nan = math.isnan(found) and math.isnan(expected)
        return both_nan or math.isclose(
            found, expected, rel_tol=tolerance, abs_tol=tolerance
        )
    if isinstance(found, list) and isinstance(expected, list):
        # Lists hold single-precision values, so use a looser tolerance.
        return len(found) == len(expected) and all(
            _is_close(*pair, 1e-6) for pair in zip(found, expected)
        )
    return found == expected


def _order(row: Sequence) -> tuple:
    exact_values = [str(value) for value in row if not isinstance(value, float | list)]
    return exact_values, [
        f"{value + 0.0:.6f}" for value in row if isinstance(value, float)
    ]


def assert_same_rows(found: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    found = sorted(found, key=_order)
    expected = sorted(expected, key=_order)
    for found_row, expected_row in zip(found, expected):
        rows_match = len(found_row) == len(expected_row) and all(
            map(_is_close, found_row, expected_row)
        )
        assert rows_match, f"found {found_row!r:.1500}, expected {expected_row!r:.1500}"
    assert len(found) == len(
        expected
    ), f"found {len(found)} rows, expected {len(expected)}"


def run_sql(query: str, data_dir: str) -> pa.Table:
    """Run a SQL query in DuckDB, with the dataset's tables registered as views."""
    with duckdb.connect() as connection:
        for table_path in Path(data_dir).glob("*.parquet"):
            file_pattern = (
                table_path / "*.parquet" if table_path.is_dir() else table_path
            )
            connection.execute(
                f"CREATE VIEW {table_path.stem} AS SELECT * FROM '{file_pattern}'"
            )
        return pa.table(connection.sql(query))


def fetch_sql_rows(query: str, data_dir: str) -> list[tuple]:
    return _to_tuples(run_sql(query, data_dir))


def _column_types(table: pa.Table) -> list[tuple[str, str]]:
    def normalize_type(data_type: pa.DataType) -> str:
        if pa.types.is_list(data_type):
            return f"list of {data_type.value_type}"
        return "timestamp" if pa.types.is_timestamp(data_type) else str(data_type)

    return [(field.name, normalize_type(field.type)) for field in table.schema]


def assert_matches_sql(df: DataFrame, query: str, data_dir: str) -> None:
    found = df.toArrow()
    expected = run_sql(query, data_dir)
    assert _column_types(found) == _column_types(
        expected
    ), f"{_column_types(found)} is not {_column_types(expected)}"
    assert_same_rows(_to_tuples(found), _to_tuples(expected))
