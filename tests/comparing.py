"""Run the reference SQL in DuckDB and compare rows regardless of order."""

import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import pandas as pd
from pyspark.sql import DataFrame

from tillcast import plain_sql
from tillcast.sources.tables import LAYOUTS


def run_reference_sql(
    folder: str | Path, query_name: str
) -> tuple[list[str], list[tuple]]:
    """Run the named reference query against a data folder and return its column names and rows."""
    return run_statement(folder, plain_sql.build_statement(query_name))


def run_statement(folder: str | Path, statement: str) -> tuple[list[str], list[tuple]]:
    with duckdb.connect() as connection:
        for table in LAYOUTS:
            path = Path(folder) / f"{table}.parquet"
            if path.exists():
                connection.execute(f"CREATE VIEW {table} AS SELECT * FROM '{path}'")
        result = connection.sql(statement)
        return list(result.columns), result.fetchall()


def reference_sql_to_pandas(folder: str | Path, query_name: str) -> pd.DataFrame:
    columns, rows = run_reference_sql(folder, query_name)
    return pd.DataFrame(rows, columns=columns)


def list_data_files(folder: str | Path) -> set[Path]:
    return {
        path
        for path in Path(folder).rglob("*")
        if path.is_file() and "_progress" not in path.parts
    }


def estimate_size_bytes(df: DataFrame) -> int:
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def collect_rows(df: DataFrame) -> list[tuple]:
    return list(
        zip(*[column.to_pylist() for column in df.toArrow().columns], strict=True)
    )


def _sort_rows(rows: Iterable[Sequence]) -> list[Sequence]:
    def sort_key(row: Sequence) -> tuple:
        non_floats = [repr(value) for value in row if not isinstance(value, float)]
        return (
            non_floats,
            [value is None for value in row],
            [value for value in row if isinstance(value, float)],
        )

    return sorted(rows, key=sort_key)


def _values_equal(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-7)
    return left == right


def assert_same_rows(
    actual: DataFrame | Iterable[Sequence], expected: DataFrame | Iterable[Sequence]
) -> None:
    actual_rows, expected_rows = (
        _sort_rows(collect_rows(data) if isinstance(data, DataFrame) else data)
        for data in (actual, expected)
    )
    for left, right in zip(actual_rows, expected_rows, strict=False):
        assert len(left) == len(right) and all(
            map(_values_equal, left, right)
        ), f"found {left}, expected {right}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"found {len(actual_rows)} rows, expected {len(expected_rows)}"


def assert_matches_sql(actual: DataFrame, folder: str | Path, query_name: str) -> int:
    """Assert that `actual` matches the reference query's result and return the number of rows compared."""
    columns, rows = run_reference_sql(folder, query_name)
    assert actual.columns == columns
    assert_same_rows(actual, rows)
    return len(rows)
