"""Helpers for comparing DataFrames with expected rows or SQL results, ignoring row order."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame, SparkSession

from tallylight.session import BROADCAST_ROWS, HOT_KEY_ROWS, HUB_MEMBERS

# Low thresholds that force small test tables through the hot-key and large-table code paths.
FORCE_SKEW_CONF = {HOT_KEY_ROWS.key: 12, HUB_MEMBERS.key: 5, BROADCAST_ROWS.key: 3}


def _to_comparable(value):
    if isinstance(value, (list, tuple)):
        return tuple(_to_comparable(item) for item in value)
    if isinstance(value, dict):
        return _to_comparable(list(value.values()))
    if isinstance(value, float):
        return float(f"{value:.12g}")
    return bytes(value) if isinstance(value, bytearray) else value


def to_multiset(rows: DataFrame | Iterable) -> Counter:
    """Return the rows as a multiset of tuples."""
    return Counter(
        _to_comparable(row)
        for row in (rows.collect() if isinstance(rows, DataFrame) else rows)
    )


def assert_rows(actual: DataFrame | Iterable, expected: DataFrame | Iterable) -> None:
    actual_rows = to_multiset(actual)
    expected_rows = to_multiset(expected)
    assert (
        actual_rows == expected_rows
    ), f"unexpected: {list(actual_rows - expected_rows)[:5]}, missing: {list(expected_rows - actual_rows)[:5]}"


def collect_as_dict(df: DataFrame, key_col: str, value_col: str) -> dict:
    return {
        row[key_col]: row[value_col] for row in df.select(key_col, value_col).collect()
    }


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each table in `data_dir`."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        connection.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).create_view(path.stem)
    return connection


def fetch_sql_rows(data_dir: str, sql: str) -> list[tuple]:
    with connect_duckdb(data_dir) as connection:
        return connection.sql(sql).fetchall()


def assert_matches_sql(actual_df: DataFrame, data_dir: str, sql: str) -> None:
    """Assert that the DataFrame has the same column names, types and rows as the DuckDB query result."""
    arrow_table = actual_df.toArrow()
    with connect_duckdb(data_dir) as connection:
        expected = connection.sql(sql)
        actual = connection.from_arrow(arrow_table)
        assert list(zip(actual.columns, actual.types)) == list(
            zip(expected.columns, expected.types)
        )
        assert_rows(actual.fetchall(), expected.fetchall())


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, object]) -> Iterator[None]:
    previous_conf = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, str(value))
    try:
        yield
    finally:
        for key, value in previous_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
