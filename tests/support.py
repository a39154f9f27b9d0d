"""Test helpers for comparing results and inspecting query plans."""

from __future__ import annotations

import io
import math
from collections.abc import Iterator, Mapping
from contextlib import contextmanager, redirect_stdout
from pathlib import Path
from threading import Lock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from issuemill.schemas import TABLE_SCHEMAS

_STDOUT_LOCK = Lock()


def run_duckdb(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for table in TABLE_SCHEMAS:
            connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        return connection.sql(sql).to_arrow_table()


def _sorted_rows(table: pa.Table) -> list[tuple]:
    def non_float_sort_key(row: tuple) -> str:
        return repr([value for value in row if not isinstance(value, float)])

    return sorted(
        zip(*[column.to_pylist() for column in table.columns]), key=non_float_sort_key
    )


def _values_match(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    return left == right


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that column names, types and rows match the DuckDB result, ignoring row order."""
    actual = df.toArrow()
    expected = run_duckdb(sql, data_dir)
    names = actual.schema.names
    assert names == expected.schema.names, f"{names} are not {expected.schema.names}"
    assert (
        actual.schema.types == expected.schema.types
    ), f"{actual.schema} is not {expected.schema}"
    for actual_row, expected_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        mismatches = [
            cells
            for cells in zip(names, actual_row, expected_row)
            if not _values_match(*cells[1:])
        ]
        assert (
            not mismatches
        ), f"{mismatches} in the row that starts with {actual_row[:3]}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows in place of {len(expected)}"


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples, nulls first."""
    rows = map(tuple, df.select(*columns or "*").collect())
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def get_file_mtimes(directory: Path | str) -> dict[Path, int]:
    """Return the modification time, in nanoseconds, of every file under the directory."""
    return {
        path: path.stat().st_mtime_ns
        for path in Path(directory).rglob("*")
        if path.is_file()
    }


def get_query_plan(df: DataFrame) -> str:
    with _STDOUT_LOCK, redirect_stdout(io.StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


def count_scanned_rows(df: DataFrame) -> int:
    """Execute the DataFrame and count its file scans' output rows. The plan must not shuffle."""
    df.collect()
    leaves = df._jdf.queryExecution().executedPlan().collectLeaves()
    scans = [leaves.apply(i) for i in range(leaves.size())]
    return sum(scan.metrics().apply("numOutputRows").value() for scan in scans)


def count_stored_rows(directory: Path) -> int:
    """Count the rows in all Parquet part files under the directory."""
    return sum(
        pq.read_metadata(path).num_rows for path in directory.rglob("part-*.parquet")
    )


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override Spark session config, restoring the original values on exit."""
    original_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
