"""Shared test helpers."""

import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from gatelens.runtime import create_small_df


def run_sql(folder: str | Path, sql: str) -> pa.Table:
    """Run a DuckDB query with each Parquet table in the folder registered as a view."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for path in Path(folder).glob("*.parquet"):
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(path.stem)
        return connection.sql(sql).to_arrow_table()


def collect_rows(table: DataFrame | pa.Table) -> list[tuple]:
    """Collect all rows as Python tuples."""
    arrow_table = table.toArrow() if isinstance(table, DataFrame) else table
    return list(
        zip(*(column.to_pylist() for column in arrow_table.columns), strict=True)
    )


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: Iterable[Sequence]
) -> None:
    """Assert that the rows match, ignoring order. Floats are compared with a tolerance, and NaN equals NaN."""
    actual_rows = sorted(collect_rows(actual), key=_row_sort_key)
    expected_rows = sorted(map(tuple, expected), key=_row_sort_key)
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"
    for actual_row, expected_row in zip(actual_rows, expected_rows, strict=True):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} instead of {expected_row}"


def assert_matches_sql(result_df: DataFrame, folder: str | Path, sql: str) -> None:
    """Assert that column names, column types and rows match the result of a DuckDB query."""
    actual = result_df.toArrow()
    expected = run_sql(folder, sql)
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert_same_rows(actual, collect_rows(expected))


def make_points_df(spark: SparkSession, points: Iterable[Sequence[float]]) -> DataFrame:
    """Build a DataFrame of (q, s) points labelled by the manual rule, with service names that sort in input order."""
    rows = [
        (f"s{i:06}", float(q), float(s), int(q > 2.5 and s / q > 0.7))
        for i, (q, s) in enumerate(points)
    ]
    return create_small_df(spark, rows, "service string, q double, s double, label int")


def distance_matrix(
    points: np.ndarray, other_points: np.ndarray | None = None
) -> np.ndarray:
    """Return the matrix of pairwise Euclidean distances."""
    return np.linalg.norm(
        points[:, None] - (points if other_points is None else other_points)[None],
        axis=2,
    )


def _row_sort_key(row: tuple) -> tuple:
    exact_values = [
        repr(value)
        for value in row
        if not isinstance(value, float) and value is not None
    ]
    return exact_values, [
        f"{value + 0.0:.6g}" if isinstance(value, float) else str(value is None)
        for value in row
    ]


def _values_match(found: object, wanted: object) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(found) and math.isnan(wanted)
        )
    return found == wanted
