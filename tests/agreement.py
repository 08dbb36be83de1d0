"""Helpers for comparing Spark results against DuckDB."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from basketry.sources.tables import SCHEMAS, table_path


def run_sql(folder: str, sql: str) -> pa.Table:
    """Run a query in DuckDB with the folder's tables registered as views."""
    with duckdb.connect(config={"temp_directory": ""}) as connection:
        for name in SCHEMAS:
            path = Path(table_path(folder, name))
            if path.exists():
                connection.read_parquet(
                    str(path / "*.parquet" if path.is_dir() else path)
                ).create_view(name)
        return connection.sql(sql).to_arrow_table()


def fetch_sql_rows(folder: str, sql: str) -> list[tuple]:
    """Return the result of `run_sql` as a list of tuples."""
    return list(zip(*(column.to_pylist() for column in run_sql(folder, sql).columns)))


def assert_tables_equal(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that columns, types and rows match, ignoring row order and small floating-point differences."""
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    sort_keys = [
        (f.name, "ascending")
        for f in sorted(actual.schema, key=lambda f: pa.types.is_floating(f.type))
    ]
    for left, right in zip(
        actual.sort_by(sort_keys).to_pylist(), expected.sort_by(sort_keys).to_pylist()
    ):
        assert left == right or all(
            _is_close(left[name], right[name]) for name in left
        ), f"{left} != {right}"


def assert_matches_sql(result: DataFrame, folder: str, sql: str) -> None:
    """Assert that a Spark result matches the DuckDB query's result on the same folder."""
    assert_tables_equal(result.toArrow(), run_sql(folder, sql))


def _is_close(actual: object, expected: object) -> bool:
    both_floats = isinstance(actual, float) and isinstance(expected, float)
    return (
        math.isclose(actual, expected, rel_tol=1e-12)
        if both_floats
        else actual == expected
    )
