"""Helpers for collecting results as Python values and comparing them against DuckDB."""

import os
import re
from collections import Counter, defaultdict
from pathlib import Path

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cartweave import Tables
from cartweave.queries.statements import load_statement


def frame(spark: SparkSession, values, ddl: str) -> DataFrame:
    """Create a DataFrame from tuples via Arrow, so reading it needs no Python worker."""
    schema = StructType.fromDDL(ddl)
    records = [dict(zip(schema.names, row)) for row in values]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples, nulls first."""
    return sort_rows(tuple(row) for row in df.select(*columns or "*").collect())


def column(df: DataFrame, name: str) -> list:
    """Collect a single column as a sorted list."""
    return [value for (value,) in rows(df, name)]


def sort_rows(records) -> list[tuple]:
    """Sort rows by their non-float values first, so float rounding does not affect the order."""

    def sort_key(row):
        values = [(value is not None, value) for value in row]
        return [
            (True, 0) if isinstance(pair[1], float) else pair for pair in values
        ], values

    return sorted(records, key=sort_key)


def collect_tables(tables: Tables, names) -> dict[str, Counter]:
    """Collect each named table as a multiset of rows, skipping tables that do not exist."""
    return {
        name: Counter(map(repr, tables[name].collect()))
        for name in names
        if name in tables
    }


def get_writes_by_partition(tables: Tables, name: str) -> dict[str, set[str]]:
    """Map each current partition of a table to the writes that produced its files."""
    writes_by_partition = defaultdict(set)
    for (location,) in tables.stored(name).places().collect():
        write_id, _, partition = location.partition("/")
        writes_by_partition[partition].add(write_id)
    return dict(writes_by_partition)


def get_output_row_counts(executed_df: DataFrame, node_pattern: str) -> list[int]:
    """Return numOutputRows for each matching plan node. The plan must have run with AQE off."""
    counts = []
    stack = [executed_df._jdf.queryExecution().executedPlan()]
    while stack:
        node = stack.pop()
        stack += [node.children().apply(i) for i in range(node.children().size())]
        if re.match(node_pattern, node.simpleString(100)):
            counts.append(node.metrics().apply("numOutputRows").value())
    return counts


def corrupt_files(paths) -> None:
    """Corrupt files, preserving their modification times, so any job that reads one fails."""
    paths = list(paths)
    assert paths
    for path in paths:
        mtime_ns = path.stat().st_mtime_ns
        path.write_bytes(b"corrupted")
        os.utime(path, ns=(mtime_ns, mtime_ns))


def connect_duckdb(input_dir: Path | str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each base table."""
    connection = duckdb.connect()
    for path in Path(input_dir).glob("*.parquet"):
        connection.execute(f"CREATE VIEW {path.stem} AS FROM '{path}'")
    return connection


def assert_matches_sql(spark: SparkSession, query, input_dir: Path | str) -> int:
    """Assert that a query's normalized schema and rows match its SQL; return the row count."""
    result = query(spark, str(input_dir)).toArrow()
    cursor = connect_duckdb(input_dir).execute(load_statement(query))
    assert _normalize_column_types(
        duckdb.from_arrow(result).description
    ) == _normalize_column_types(cursor.description)
    actual = sort_rows(zip(*(values.to_pylist() for values in result.columns)))
    expected = sort_rows(cursor.fetchall())
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, expected):
        approx_values = (
            pytest.approx(v, rel=1e-9) if isinstance(v, float) else v
            for v in expected_row
        )
        assert actual_row == tuple(approx_values)
    return len(actual)


def _normalize_column_types(description) -> list[tuple[str, str]]:
    """Return (name, type) pairs, masking engine-specific integer widths and decimal precision."""
    width_pattern = re.compile(r"\w*INT\w*|\(\d+, ?\d+\)")
    return [
        (name, width_pattern.sub("#", str(data_type)))
        for name, data_type, *_ in description
    ]
