"""Helpers for comparing Spark and DuckDB results, ignoring row order."""

from __future__ import annotations

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from tillflow.schemas import BRONZE_EVENTS, SILVER_TABLES, TOPIC_MESSAGES

# Maps each Spark type returned by the queries to its DuckDB equivalent.
DUCKDB_TYPES = {
    "string": "VARCHAR",
    "int": "INTEGER",
    "bigint": "BIGINT",
    "double": "DOUBLE",
    "boolean": "BOOLEAN",
    "date": "DATE",
    "timestamp": "TIMESTAMP WITH TIME ZONE",
    "array<string>": "VARCHAR[]",
}


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Return an in-process DuckDB connection with a view for each table in ``data_dir``."""
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for table in (TOPIC_MESSAGES, BRONZE_EVENTS, *SILVER_TABLES):
        path = Path(data_dir) / f"{table.name}.parquet"
        if path.exists():
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(table.name)
    return connection


def to_tuples(data: DataFrame | pa.Table) -> list[tuple]:
    """Return rows as plain tuples, with timestamps in UTC."""
    table = data.toArrow() if isinstance(data, DataFrame) else data
    columns = [
        (
            column.cast(pa.timestamp("us", "UTC"))
            if pa.types.is_timestamp(column.type)
            else column
        )
        for column in table.columns
    ]
    return list(zip(*(column.to_pylist() for column in columns)))


def run_duckdb_query(data_dir: str, sql: str) -> list[tuple]:
    """Run ``sql`` in DuckDB against the tables in ``data_dir`` and return the rows."""
    with connect_duckdb(data_dir) as connection:
        return to_tuples(connection.sql(sql).to_arrow_table())


def _sort_key(row: tuple) -> tuple:
    non_float_key = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_key, [
        f"{value + 0.0:.6e}" for value in row if isinstance(value, float)
    ]


def _values_equal(one: object, other: object) -> bool:
    if isinstance(one, float) and isinstance(other, float):
        return (
            math.isnan(one)
            and math.isnan(other)
            or math.isclose(one, other, rel_tol=1e-11, abs_tol=1e-11)
        )
    return one == other


def assert_same_rows(
    actual: DataFrame | list[tuple], expected: DataFrame | list[tuple]
) -> None:
    """Assert that both inputs have the same rows, counting duplicates. Doubles are compared with a small tolerance."""
    actual, expected = (
        sorted(rows if isinstance(rows, list) else to_tuples(rows), key=_sort_key)
        for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_equal, actual_row, expected_row)
        ), f"{actual_row} instead of {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that ``df`` has the same schema and rows as ``sql`` run in DuckDB against ``data_dir``."""
    with connect_duckdb(data_dir) as connection:
        expected = connection.sql(sql)
        expected_schema = [
            (name, str(dtype)) for name, dtype in zip(expected.columns, expected.types)
        ]
        assert [
            (name, DUCKDB_TYPES[dtype]) for name, dtype in df.dtypes
        ] == expected_schema, f"{df.dtypes} {expected_schema}"
        assert_same_rows(df, to_tuples(expected.to_arrow_table()))


def assert_prunes_to_one_file(df: DataFrame) -> None:
    """Assert that a single-table query returns one row and that partition pruning limits the scan to one file."""
    assert len(df.collect()) == 1
    scan = df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert "period" in scan.metadata().apply("PartitionFilters")
    assert scan.metrics().apply("numFiles").value() == 1
