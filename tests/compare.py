"""Helpers to compare results with each other or their SQL specification, ignoring row order."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable
from functools import cache
from typing import Any

import duckdb
from pyspark.sql import DataFrame

from tillbook.queries.catalog import specification
from tillbook.sources.inputs import INPUT_SCHEMAS

# DuckDB widens integer sums to HUGEINT.
_SPARK_TYPES = {
    "VARCHAR": "string",
    "INTEGER": "int",
    "HUGEINT": "bigint",
    "TIMESTAMP": "timestamp_ntz",
}


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as a sorted list of tuples."""
    return _sort_rows(map(tuple, (df.select(*columns) if columns else df).collect()))


def assert_same_rows(actual: Iterable[tuple], expected: Iterable[tuple]) -> None:
    """Assert that the rows are equal as multisets, with a float tolerance well below a cent."""
    actual = Counter(actual)
    expected = Counter(expected)
    extra = _sort_rows((actual - expected).elements())
    missing = _sort_rows((expected - actual).elements())
    assert len(extra) == len(missing), f"surplus: {extra[:3]}, lacking: {missing[:3]}"
    mismatches = [(a, b) for a, b in zip(extra, missing) if not _rows_equal(a, b)]
    assert not mismatches, f"{len(mismatches)} rows differ, first: {mismatches[0]}"


def assert_matches_spec(result: DataFrame, name: str, data_dir: str) -> None:
    """Assert that the schema and rows match the query's SQL run in DuckDB over `data_dir`."""
    schema, rows = specified(name, data_dir)
    assert result.dtypes == list(schema.items())
    assert_same_rows(map(tuple, result.collect()), rows)


@cache
def specified(name: str, data_dir: str) -> tuple[dict[str, str], list[tuple]]:
    """Run a query's SQL in DuckDB and return its schema (with Spark type names) and rows."""
    with duckdb.connect(config={"threads": 2}) as conn:
        for table in INPUT_SCHEMAS:
            conn.execute(f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'")
        result = conn.sql(specification(name))
        dtypes = (
            _SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in result.types
        )
        return dict(zip(result.columns, dtypes)), result.fetchall()


def get_spec_records(name: str, data_dir: str) -> list[dict[str, Any]]:
    """Return the rows of a query's SQL as dicts, for use in brute-force calculations."""
    schema, rows = specified(name, data_dir)
    return [dict(zip(schema, row)) for row in rows]


def _sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    def sort_key(value: Any) -> tuple:
        return value is not None, round(value, 6) if isinstance(value, float) else value

    return sorted(rows, key=lambda row: [sort_key(value) for value in row])


def _rows_equal(actual: tuple, expected: tuple) -> bool:
    return all(_values_equal(a, b) for a, b in zip(actual, expected, strict=True))


def _values_equal(a: Any, b: Any) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-12, abs_tol=1e-9)
    return a == b
