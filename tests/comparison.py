"""Helpers for comparing Spark results against DuckDB reference queries."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from moodwire.schemas import TABLES


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run a DuckDB query against the landed tables in ``data_dir``."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in TABLES:
            path = Path(data_dir, f"{name}.parquet")
            connection.read_parquet(
                str(path / "*" if path.is_dir() else path)
            ).create_view(name)
        return connection.sql(sql).to_arrow_table()


def _sorted_rows(table: pa.Table) -> list[tuple]:
    rows = zip(*(column.to_pylist() for column in table.columns), strict=True)
    sort_key_mask = [not pa.types.is_floating(dtype) for dtype in table.schema.types]
    return sorted(
        rows,
        key=lambda row: [
            repr(v) for v, is_key in zip(row, sort_key_mask, strict=True) if is_key
        ],
    )


def _values_match(found: object, expected: object) -> bool:
    if isinstance(found, float) and isinstance(expected, float):
        both_nan = math.isnan(found) and math.isnan(expected)
        return both_nan or math.isclose(found, expected, rel_tol=1e-9, abs_tol=1e-12)
    return found == expected


def assert_same_table(result: DataFrame, expected: pa.Table) -> None:
    """Assert that column names, types and rows match, ignoring row order."""
    actual = result.toArrow()
    assert actual.column_names == expected.column_names
    assert [dtype.id for dtype in actual.schema.types] == [
        dtype.id for dtype in expected.schema.types
    ]
    assert actual.num_rows == expected.num_rows
    pairs = zip(
        _sorted_rows(actual.cast(expected.schema)), _sorted_rows(expected), strict=True
    )
    for actual_row, expected_row in pairs:
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect a small DataFrame as sorted tuples, nulls first."""
    collected = map(tuple, df.select(*columns or ["*"]).collect())
    return sorted(
        collected, key=lambda row: [(value is not None, value) for value in row]
    )
