"""Helpers for comparing Spark results with reference SQL queries."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from tillbook.sources.tables import TABLE_SCHEMAS


def run_sql(sql: str, data_dir: str | Path) -> pa.Table:
    """Run a DuckDB query against the tables in a data directory."""
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {name} AS SELECT * FROM '{files}'")
        return connection.sql(sql).to_arrow_table()


def _sort_key(row: tuple) -> tuple:
    non_float_keys = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_keys, [
        f"{value + 0:.4f}" for value in row if isinstance(value, float)
    ]


def _values_equal(got, expected) -> bool:
    if not (isinstance(got, float) and isinstance(expected, float)):
        return got == expected
    if math.isnan(got) or math.isnan(expected):
        return math.isnan(got) and math.isnan(expected)
    return math.isclose(got, expected, rel_tol=1e-10, abs_tol=1e-10)


def assert_same_rows(got: list[tuple], expected: list[tuple]) -> None:
    """Assert that the rows match in any order. Doubles use a tolerance to allow for differences in summation order."""
    got = sorted(map(tuple, got), key=_sort_key)
    expected = sorted(map(tuple, expected), key=_sort_key)
    for got_row, expected_row in zip(got, expected):
        assert len(got_row) == len(expected_row) and all(
            map(_values_equal, got_row, expected_row)
        ), (got_row, expected_row)
    assert len(got) == len(expected), (len(got), len(expected))


def collect_sorted_tuples(data: DataFrame | pa.Table) -> list[tuple]:
    """Collect all rows as tuples in a deterministic order."""
    table = data if isinstance(data, pa.Table) else data.toArrow()
    return sorted((tuple(row.values()) for row in table.to_pylist()), key=_sort_key)


def collect_dicts(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def assert_matches_sql(result_df: DataFrame, sql: str, data_dir: str | Path) -> None:
    got = result_df.toArrow()
    expected = run_sql(sql, data_dir)
    assert got.column_names == expected.column_names, (
        got.column_names,
        expected.column_names,
    )
    assert_same_rows(collect_sorted_tuples(got), collect_sorted_tuples(expected))
