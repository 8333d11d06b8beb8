"""Helpers for comparing Spark results against reference SQL run in DuckDB."""

from __future__ import annotations

import csv
import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_type

from fraudsieve.plain_sql import plain_sql
from fraudsieve.schema import TABLE_SCHEMAS


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            connection.sql(
                f"CREATE VIEW {name} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
            )
        return pa.table(connection.sql(sql))


def expected_result(job: str, data_dir: str) -> pa.Table:
    """Compute a job's expected result from its reference SQL."""
    return run_sql(plain_sql(job), data_dir)


def read_csv_rows(folder: Path) -> list[dict]:
    """Read the rows of an exported table in file order, without Spark."""
    return [
        row
        for part in sorted(folder.glob("*.csv"))
        for row in csv.DictReader(part.read_text().splitlines())
    ]


def _is_close(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-11)
    if isinstance(left, list) and isinstance(right, list):
        return len(left) == len(right) and all(map(_is_close, left, right))
    return left == right


def _sorted_rows(table: pa.Table) -> list[dict]:
    """Return rows sorted by non-float columns first, so that floating-point error doesn't change the order."""
    scalar_fields = [
        field for field in table.schema if not pa.types.is_nested(field.type)
    ]
    sort_fields = sorted(
        scalar_fields, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by(
        [(field.name, "ascending") for field in sort_fields]
    ).to_pylist()


def assert_tables_equal(actual: DataFrame, expected: pa.Table | DataFrame) -> None:
    """Assert that both tables have the same columns, types and rows, ignoring row order."""
    expected = expected.toArrow() if isinstance(expected, DataFrame) else expected
    assert actual.dtypes == [
        (field.name, from_arrow_type(field.type).simpleString())
        for field in expected.schema
    ]
    actual_rows = _sorted_rows(actual.toArrow())
    expected_rows = _sorted_rows(expected)
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        differences = {
            name: (actual_row[name], expected_row[name])
            for name in actual_row
            if not _is_close(actual_row[name], expected_row[name])
        }
        assert not differences, f"(got, wanted) = {differences} in {actual_row}"
