"""Helpers for comparing Spark and DuckDB results, ignoring row order and floating-point rounding error."""

import math
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql.types import DoubleType

from holdfast.sources.schemas import SCHEMAS, columns_of_type


def run_sql(source_dir: str, sql: str) -> pa.Table:
    """Run a DuckDB query against the tables in `source_dir`, treating NaN as null."""
    with duckdb.connect() as connection:
        for name, schema in SCHEMAS.items():
            path = Path(source_dir, f"{name}.parquet")
            files = path / "*.parquet" if path.is_dir() else path
            double_cols = columns_of_type(schema, DoubleType)
            select_exprs = [
                f"IF(isnan({c}), NULL, {c}) AS {c}" if c in double_cols else c
                for c in schema.names
            ]
            if path.exists():
                connection.execute(
                    f"CREATE VIEW {name} AS SELECT {', '.join(select_exprs)} FROM '{files}'"
                )
        return pa.table(connection.sql(sql).arrow())


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    assert actual.column_names == expected.column_names
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows, expected {expected.num_rows}"
    for row, expected_row in zip(
        _sorted_rows(actual), _sorted_rows(expected), strict=True
    ):
        mismatches = {
            c: (row[c], expected_row[c])
            for c in row
            if not _values_match(row[c], expected_row[c])
        }
        assert not mismatches, f"{mismatches} in the row of {list(row.values())[:2]}"


def _sorted_rows(table: pa.Table) -> list[dict]:
    exact_cols = [
        field.name for field in table.schema if "double" not in str(field.type)
    ]
    double_cols = [name for name in table.column_names if name not in exact_cols]
    return sorted(
        table.to_pylist(),
        key=lambda row: [_to_sort_key(row[name]) for name in exact_cols + double_cols],
    )


def _to_sort_key(value) -> str:
    if isinstance(value, datetime):
        return str(value.astimezone(UTC))
    return f"{value + 0.0:.8g}" if isinstance(value, float) else repr(value)


def _values_match(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(actual, list) and isinstance(expected, list):
        return len(actual) == len(expected) and all(
            map(_values_match, actual, expected)
        )
    if isinstance(actual, dict) and isinstance(expected, dict):
        return list(actual) == list(expected) and all(
            map(_values_match, actual.values(), expected.values())
        )
    return type(actual) is type(expected) and actual == expected
