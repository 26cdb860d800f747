"""Compare results as multisets of rows: order is ignored, but duplicates count."""

import math
from collections import Counter
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from escrutinio.sources.tables import SCHEMAS


def _normalize_value(value):
    if isinstance(value, list | tuple):
        return tuple(map(_normalize_value, value))
    return round(value.timestamp() * 1e6) if isinstance(value, datetime) else value


def to_sorted_rows(result, *columns: str) -> list[tuple]:
    """Convert a DataFrame, Arrow table or iterable to sorted tuples, with timestamps as epoch microseconds."""
    if isinstance(result, DataFrame):
        result = (result.select(*columns) if columns else result).toArrow()
    if isinstance(result, pa.Table):
        result = zip(*(column.to_pylist() for column in result.columns))
    return sorted(
        map(_normalize_value, result),
        key=lambda row: repr([value for value in row if not isinstance(value, float)]),
    )


def quarantined(output_dir: str, *columns: str) -> list[tuple]:
    """Read the given columns of the quarantine table that a batch job wrote under `output_dir`."""
    return to_sorted_rows(
        pq.read_table(f"{output_dir}/quarantine", columns=list(columns))
    )


def _values_match(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    return left == right


def assert_rows_equal(actual, expected) -> None:
    """Assert that the rows match in any order, including duplicates, within floating-point tolerance."""
    actual, expected = to_sorted_rows(actual), to_sorted_rows(expected)
    row_matches = (
        len(a) == len(e) and all(map(_values_match, a, e))
        for a, e in zip(actual, expected)
    )
    if len(actual) != len(expected) or not all(row_matches):
        unexpected = Counter(actual) - Counter(expected)
        missing = Counter(expected) - Counter(actual)
        raise AssertionError(
            f"{len(actual)} rows, expected {len(expected)}\nsurplus: {list(unexpected)[:3]}\nlacking: {list(missing)[:3]}"
        )


def run_sql(statement: str, data_dir: str) -> pa.Table:
    """Run a SQL statement in DuckDB against the landing tables."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            path = Path(data_dir) / f"{name}.parquet"
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
            )
        return pa.table(connection.sql(statement))
