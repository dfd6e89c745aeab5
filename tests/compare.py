"""Helpers for comparing a DataFrame with another one or with DuckDB results on the same feeds."""

import math
from collections import Counter
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from balcao.crosscheck import build_standalone_sql


def connect(data_dir: str | Path) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each Parquet table in `data_dir`."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.read_parquet(str(files)).create_view(path.stem)
    return connection


def expected(
    data_dir: str | Path, statement: str, query: str = "FROM result"
) -> pa.Table:
    """Run `query` in DuckDB with a cross-check statement available as the `result` CTE."""
    with connect(data_dir) as connection:
        sql = f"WITH result AS ({build_standalone_sql(statement)}) {query}"
        return connection.sql(sql).to_arrow_table()


def sorted_rows(table: DataFrame | pa.Table) -> list[tuple]:
    """Return the rows as tuples, in a deterministic order based only on their values."""
    arrow_table = table.toArrow() if isinstance(table, DataFrame) else table
    rows = zip(*(column.to_pylist() for column in arrow_table.columns), strict=True)
    return sorted(
        rows, key=lambda row: repr(([v for v in row if not isinstance(v, float)], row))
    )


def assert_tables_equal(
    actual: DataFrame | pa.Table, reference: DataFrame | pa.Table
) -> None:
    """Assert equal column names, order and types, and equal unordered rows with float tolerance."""
    actual, reference = (
        t.toArrow() if isinstance(t, DataFrame) else t for t in (actual, reference)
    )
    assert _columns(actual) == _columns(
        reference
    ), f"{_columns(actual)} != {_columns(reference)}"
    left = sorted_rows(actual)
    right = sorted_rows(reference)
    if len(left) != len(right) or not all(map(_rows_match, left, right)):
        unexpected = Counter(left) - Counter(right)
        missing = Counter(right) - Counter(left)
        raise AssertionError(
            f"{len(left)} rows against {len(right)} expected.\n"
            f"Unexpected: {list(unexpected)[:3]}\nMissing: {list(missing)[:3]}"
        )


def _columns(table: pa.Table) -> list[str]:
    return [f"{field.name} {field.type}" for field in table.schema]


def _rows_match(left: tuple, right: tuple) -> bool:
    return left == right or all(map(_values_match, left, right))


def _values_match(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    return left == right
