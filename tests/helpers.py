"""Helpers for building small DataFrames and comparing results regardless of row order."""

from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def create_arrow_table(schema, rows):
    """Build an Arrow table from tuples or dicts. Columns missing from a dict are null."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def create_dataframe(spark, schema, rows):
    return spark.createDataFrame(create_arrow_table(schema, rows), schema)


def _normalize_value(value):
    if isinstance(value, float):
        return round(value, 8)
    if isinstance(value, (list, tuple)):
        return tuple(map(_normalize_value, value))
    return value


def to_multiset(rows):
    return Counter(_normalize_value(row) for row in rows)


def assert_rows_equal(df, expected):
    """Assert that ``df`` has exactly the expected rows, in any order. Dicts match by column name."""
    columns = df.columns
    rows = [
        [row[name] for name in columns] if isinstance(row, dict) else row
        for row in expected
    ]
    actual_rows = to_multiset(df.collect())
    expected_rows = to_multiset(rows)
    assert not (
        actual_rows - expected_rows
    ), f"unexpected rows; missing are {list(expected_rows - actual_rows)[:3]}"
    assert not (expected_rows - actual_rows), "missing rows"


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def count_scanned_rows(df):
    """Run the query and count the rows output by its file scans. Requires AQE to be disabled."""
    df.collect()
    leaves = df._jdf.queryExecution().executedPlan().collectLeaves()
    scans = (leaves.apply(i) for i in range(leaves.size()))
    return sum(scan.metrics().apply("numOutputRows").value() for scan in scans)
