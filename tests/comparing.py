"""Compare results ignoring row order, with a tolerance for floating-point summation order."""

import math
from collections.abc import Iterable
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from motewatch.plans.sql import load_query
from motewatch.sources.archive import TABLE_SCHEMAS


def query_duckdb(data_dir: Path, sql: str) -> pa.Table:
    """Run SQL in DuckDB over the archived tables."""
    with duckdb.connect() as conn:
        conn.execute("SET TimeZone = 'UTC'")
        for name in TABLE_SCHEMAS:
            conn.execute(f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'")
        return conn.sql(sql).to_arrow_table()


def assert_matches_reference_sql(result: DataFrame, job: str, data_dir: Path) -> None:
    expected = query_duckdb(data_dir, load_query(job))
    assert (
        result.schema.simpleString()
        == from_arrow_schema(expected.schema).simpleString()
    )
    assert_same_rows(result, expected)


def assert_same_rows(found, expected) -> None:
    """Assert that rows match in any order. Each side may be a DataFrame, Arrow table or tuples."""
    found, expected = (
        sorted(collect_rows(side), key=_row_sort_key) for side in (found, expected)
    )
    for found_row, expected_row in zip(found, expected):
        assert _values_match(
            found_row, expected_row
        ), f"found {found_row}, expected {expected_row}"
    assert len(found) == len(
        expected
    ), f"unmatched: {(found[len(expected):] or expected[len(found):])[:5]}"


def collect_rows(table: DataFrame | pa.Table | Iterable[tuple]) -> list[tuple]:
    if isinstance(table, DataFrame):
        table = table.collect()
    elif isinstance(table, pa.Table):
        table = table.to_pylist()
    return [_normalize_value(row) for row in table]


def _normalize_value(value):
    if isinstance(value, dict):
        value = tuple(value.values())
    if isinstance(value, list | tuple):
        return tuple(map(_normalize_value, value))
    if isinstance(value, datetime):
        return value.astimezone(UTC)
    return bytes(value) if isinstance(value, bytearray) else value


def _row_sort_key(row: tuple) -> tuple:
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    return non_floats, [
        f"{value + 0.0:.9e}" for value in row if isinstance(value, float)
    ]


def _values_match(found, expected) -> bool:
    if isinstance(found, tuple) and isinstance(expected, tuple):
        return len(found) == len(expected) and all(map(_values_match, found, expected))
    if isinstance(found, float) and isinstance(expected, float):
        both_nan = math.isnan(found) and math.isnan(expected)
        return both_nan or math.isclose(found, expected, rel_tol=1e-9, abs_tol=1e-9)
    return found == expected
