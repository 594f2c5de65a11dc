"""Helpers for comparing Spark and DuckDB results, regardless of the machine's time zone."""

import json
import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

# Reader options for RFC 4180 CSV files with a header row.
CSV_READ_OPTIONS = {
    "header": True,
    "multiLine": True,
    "escape": '"',
    "recursiveFileLookup": True,
}


def run_sql(data_dir: str, query: str) -> pa.Table:
    """Run a SQL query in DuckDB, with a view for each table in the directory."""
    with duckdb.connect() as conn:
        for path in Path(data_dir).glob("*.parquet"):
            files = f"{path}/*.parquet" if path.is_dir() else path
            conn.sql(f"CREATE VIEW {path.stem} AS FROM read_parquet('{files}')")
        return conn.sql(query).to_arrow_table()


def rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect a result's rows as plain tuples, preserving their order."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return list(zip(*(column.to_pylist() for column in table.columns)))


def _is_close(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, (float, int)):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(left, (list, tuple)) and isinstance(right, (list, tuple)):
        return len(left) == len(right) and all(map(_is_close, left, right))
    return left == right


def _sort_key(row: tuple) -> str:
    """Build a sort key from non-float values, since floats may differ by rounding error."""

    def is_float(value) -> bool:
        return isinstance(
            value[0] if isinstance(value, list) and value else value, float
        )

    return json.dumps([value for value in row if not is_float(value)], default=str)


def assert_same_rows(actual, expected, ordered: bool = False) -> None:
    """Assert that two results, or lists of tuples, have the same rows up to rounding error."""
    actual = actual if isinstance(actual, list) else rows(actual)
    expected = expected if isinstance(expected, list) else rows(expected)
    if not ordered:
        actual = sorted(actual, key=_sort_key)
        expected = sorted(expected, key=_sort_key)
    for actual_row, expected_row in zip(actual, expected):
        assert _is_close(
            actual_row, expected_row
        ), f"got {actual_row}, expected {expected_row}"
    assert len(actual) == len(expected)


def assert_matches_sql(
    result: DataFrame, data_dir: str, query: str, ordered: bool = False
) -> None:
    """Assert that a result's column names, types and rows match those of a DuckDB query."""
    expected = run_sql(data_dir, query)
    schema = from_arrow_schema(expected.schema, prefer_timestamp_ntz=True)
    assert result.dtypes == [
        (field.name, field.dataType.simpleString()) for field in schema
    ]
    assert_same_rows(result, expected, ordered)


def count_files_read(df: DataFrame) -> int:
    """Run a query over a single file-based table and return the number of files scanned."""
    df.collect()
    scan_node = df._jdf.queryExecution().executedPlan().collectLeaves().head()
    return scan_node.metrics().apply("numFiles").value()


def largest_partition_share(df: DataFrame) -> float:
    """Return the fraction of rows in the largest partition."""
    sizes = [size for _, size in rows(df.groupBy(F.spark_partition_id()).count())]
    return max(sizes) / sum(sizes)
