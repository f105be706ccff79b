"""Helpers for comparing Spark results with each other and with their reference SQL."""

import math
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

TABLES = (
    "tracked_events",
    "event_feed",
    "shard_lines",
    "metric_patterns",
    "attribute_plan",
)


def run_sql(sql: str, data_dir: str, tables: tuple[str, ...] = TABLES) -> pa.Table:
    """Run a DuckDB query over the Parquet tables in `data_dir`."""
    with duckdb.connect() as conn:
        for name in tables:
            path = Path(data_dir, f"{name}.parquet")
            files = path / "*.parquet" if path.is_dir() else path
            conn.read_parquet(str(files)).create_view(name)
        return conn.sql(sql).to_arrow_table()


def to_sorted_rows(df: DataFrame | pa.Table) -> list[tuple]:
    """Return the rows as tuples in a canonical order, with timestamps as naive UTC."""
    table = df.toArrow() if isinstance(df, DataFrame) else df
    rows = zip(*(map(_normalize_value, column.to_pylist()) for column in table.columns))
    is_float = [pa.types.is_floating(field.type) for field in table.schema]
    # Sort by float columns last so that rounding errors cannot change the row order.
    column_order = sorted(range(len(is_float)), key=is_float.__getitem__)
    return sorted(rows, key=lambda row: [_sort_key(row[i]) for i in column_order])


def assert_same_rows(actual: DataFrame, expected: DataFrame | pa.Table) -> None:
    """Assert that column names, types and rows are equal, ignoring row order."""
    actual_table = actual.toArrow()
    expected_table = expected.toArrow() if isinstance(expected, DataFrame) else expected
    assert _column_types(actual_table) == _column_types(
        expected_table
    ), f"{_column_types(actual_table)} != {_column_types(expected_table)}"
    assert (
        actual_table.num_rows == expected_table.num_rows
    ), f"{actual_table.num_rows} rows instead of {expected_table.num_rows}"
    for actual_row, expected_row in zip(
        to_sorted_rows(actual_table), to_sorted_rows(expected_table)
    ):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def _column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [(field.name, _type_name(field.type)) for field in table.schema]


def _type_name(data_type: pa.DataType) -> str:
    if pa.types.is_list(data_type):
        return f"list<{_type_name(data_type.value_type)}>"
    return "timestamp" if pa.types.is_timestamp(data_type) else str(data_type)


def _normalize_value(value):
    return value.replace(tzinfo=None) if isinstance(value, datetime) else value


def _sort_key(value):
    return (
        value is not None,
        repr(value) if isinstance(value, (list, dict)) else value,
    )


def _values_match(value, wanted) -> bool:
    if isinstance(value, float) and isinstance(wanted, float):
        return math.isclose(value, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return value == wanted
