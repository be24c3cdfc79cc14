"""Helpers for comparing Spark, DuckDB and plain Python results as multisets of rows."""

import math
from collections import Counter
from collections.abc import Iterable
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from ordersieve.sources.dataset import TABLE_SCHEMAS, table_path


def _normalize_value(value: object) -> object:
    """Normalize timestamps and floats so values, including NaN, compare equal across engines."""
    if isinstance(value, datetime):
        return value.replace(tzinfo=None) - value.utcoffset() if value.tzinfo else value
    if isinstance(value, float):
        return "NaN" if math.isnan(value) else float(f"{value:.14g}")
    return value


def _table_rows(table: pa.Table) -> list[tuple]:
    return list(
        zip(*[map(_normalize_value, column.to_pylist()) for column in table.columns])
    )


def _column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [(field.name, str(field.type).split("[")[0]) for field in table.schema]


def collect_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples, with timestamps in UTC and NaN as the string "NaN"."""
    return _table_rows((df.select(*columns) if columns else df).toArrow())


def assert_same_rows(
    actual: DataFrame | Iterable[tuple], expected: Iterable[tuple]
) -> None:
    """Assert that both inputs contain the same rows, including duplicates, in any order."""
    actual_counts = Counter(
        collect_rows(actual) if isinstance(actual, DataFrame) else actual
    )
    expected_counts = Counter(tuple(map(_normalize_value, row)) for row in expected)
    extra = list((actual_counts - expected_counts).elements())
    missing = list((expected_counts - actual_counts).elements())
    if extra or missing:
        raise AssertionError(
            f"{len(extra)} unexpected rows, such as {sorted(extra, key=repr)[:3]}; "
            f"{len(missing)} missing rows, such as {sorted(missing, key=repr)[:3]}"
        )


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the input tables in `data_dir`."""
    with duckdb.connect() as connection:
        for table in TABLE_SCHEMAS:
            path = Path(table_path(data_dir, table))
            files = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files)).create_view(table)
        return connection.sql(sql).to_arrow_table()


def collect_sql_rows(sql: str, data_dir: str) -> list[tuple]:
    """Run a DuckDB query and return its rows in the same format as `collect_rows`."""
    return _table_rows(run_sql(sql, data_dir))


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that `df` has the same column names, column types and rows as the query result."""
    actual = df.toArrow()
    expected = run_sql(sql, data_dir)
    assert _column_types(actual) == _column_types(
        expected
    ), f"{_column_types(actual)} != {_column_types(expected)}"
    assert_same_rows(_table_rows(actual), _table_rows(expected))
