"""Helpers for comparing Spark results with DuckDB results."""

from __future__ import annotations

import math
from functools import cache

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from playtally.sources.tables import SCHEMAS


@cache
def database(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Return a cached DuckDB connection with a view for each table in `data_dir`."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
    return connection


def _to_tuples(table: pa.Table) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in table.columns)))


def in_any_order(rows) -> list[tuple]:
    """Return the rows as sorted tuples. The sort ignores floats, whose last bits may differ."""

    def sort_key(row: tuple) -> list:
        return [(0,) if v is None or isinstance(v, float) else (1, v) for v in row]

    return sorted(map(tuple, rows), key=sort_key)


def rows_of(df: DataFrame) -> list[tuple]:
    """Collect a DataFrame as a sorted list of tuples."""
    return in_any_order(df.collect())


def assert_same_rows(actual, expected, ordered: bool = False) -> None:
    """Assert that two collections of rows are equal, comparing floats with a tolerance."""
    normalize = (lambda rows: list(map(tuple, rows))) if ordered else in_any_order
    actual = normalize(actual)
    expected = normalize(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert actual_row == expected_row or all(
            (
                math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12)
                if isinstance(a, float) and isinstance(b, float)
                else a == b
            )
            for a, b in zip(actual_row, expected_row, strict=True)
        ), f"{actual_row} is not {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def query_duckdb(sql: str, data_dir: str) -> list[tuple]:
    """Run `sql` in DuckDB against the tables in `data_dir` and return the rows."""
    return database(data_dir).sql(sql).fetchall()


def assert_matches_sql(
    actual: pa.Table, sql: str, data_dir: str, ordered: bool = False
) -> None:
    """Assert that `actual` has the same columns, types and rows as DuckDB's result for `sql`."""
    expected = database(data_dir).sql(sql).to_arrow_table()
    assert actual.schema.names == expected.schema.names, (
        actual.schema,
        expected.schema,
    )
    assert actual.schema.types == expected.schema.types, (
        actual.schema,
        expected.schema,
    )
    assert_same_rows(_to_tuples(actual), _to_tuples(expected), ordered)
