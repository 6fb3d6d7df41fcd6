"""Compare Spark results with the SQL definitions, and with each other."""

import math
from collections.abc import Iterable
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from ordergauge.definitions import load_sql_definition

DUCKDB_TO_SPARK_TYPES = {
    "VARCHAR": "string",
    "BIGINT": "bigint",
    "INTEGER": "int",
    "DOUBLE": "double",
    "BOOLEAN": "boolean",
    "DATE": "date",
    "TIMESTAMP": "timestamp_ntz",
}


def connect_duckdb(data_dir) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each table in ``data_dir``."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        source = path / "**" / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {path.stem} AS FROM read_parquet('{source}')")
    return connection


def fetch_sql_rows(data_dir, statement: str) -> list[tuple]:
    return connect_duckdb(data_dir).sql(statement).fetchall()


def rows_of(df: DataFrame) -> list[tuple]:
    return [tuple(row) for row in df.collect()]


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    def sort_key(value):
        return (
            value is not None,
            round(value, 6) if isinstance(value, float) else value,
        )

    return sorted(map(tuple, rows), key=lambda row: [sort_key(value) for value in row])


def assert_same_rows(actual, expected, *, ordered: bool = False) -> None:
    """Assert that DataFrames or row lists are equal as multisets, or as sequences if ``ordered``."""
    actual, expected = (
        rows_of(r) if isinstance(r, DataFrame) else r for r in (actual, expected)
    )
    if not ordered:
        actual, expected = sort_rows(actual), sort_rows(expected)
    for got, wanted in zip(actual, expected, strict=False):
        assert len(got) == len(wanted) and all(
            map(_values_equal, got, wanted)
        ), f"{got} != {wanted}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql_definition(
    df: DataFrame, name: str, data_dir, *, ordered: bool = False
) -> None:
    """The frame has the columns, types and rows of the SQL definition called ``name``."""
    expected = connect_duckdb(data_dir).sql(load_sql_definition(name))
    types = [DUCKDB_TO_SPARK_TYPES[str(data_type)] for data_type in expected.types]
    assert df.dtypes == list(zip(expected.columns, types, strict=True))
    assert_same_rows(df, expected.fetchall(), ordered=ordered)


def _values_equal(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-11, abs_tol=1e-11)
    return got == wanted
