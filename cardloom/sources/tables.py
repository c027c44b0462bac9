"""Readers for the six input tables, stored as ``<data_dir>/<name>.parquet`` (file or directory)."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from cardloom import storage
from cardloom.schema import CARD_FIELDS, EXPORT_ONLY_FIELDS, SERVING_TABLE_SCHEMA

TABLE_SCHEMAS = {
    "card_archives": (
        "archive_id bigint, snapshot_date date, fetched_at timestamp_ntz, content binary"
    ),
    "raw_files": (
        "file_id bigint, snapshot_date date, landed_at timestamp_ntz, file_name string, "
        "content binary"
    ),
    "raw_cards": (
        "row_id bigint, snapshot_date date, landed_at timestamp_ntz, "
        + ", ".join(f"{name} string" for name in CARD_FIELDS + EXPORT_ONLY_FIELDS)
    ),
    "warehouse_lines": "export_id bigint, line_no bigint, snapshot_date date, line string",
    "served_cards": SERVING_TABLE_SCHEMA,
    "api_requests": (
        "request_id bigint, requested_at timestamp_ntz, logged_at timestamp_ntz, "
        "session_id bigint, route string, term string, page string, pageSize string"
    ),
}

TASK_BYTES = 128 * 1024 * 1024

# Fallback run date for an empty table.
EMPTY_TABLE_DATE = date(1970, 1, 1)


def get_table_path(data_dir: str, table_name: str) -> str:
    return f"{str(data_dir).rstrip('/')}/{table_name}.parquet"


def read_table(
    spark: SparkSession, data_dir: str, table_name: str, spread: bool = False
) -> DataFrame:
    """Read an input table with its declared schema.

    Set ``spread`` in jobs with expensive per-row work. It repartitions the table only if it has so
    few small files that most cores would be idle; large tables are read without a shuffle.
    """
    path = get_table_path(data_dir, table_name)
    df = spark.read.schema(TABLE_SCHEMAS[table_name]).parquet(path)
    if spread:
        parallelism = spark.sparkContext.defaultParallelism
        file_count, total_bytes = storage.get_disk_usage(spark, path)
        if 2 * max(file_count, total_bytes // TASK_BYTES) <= parallelism:
            return df.repartition(parallelism)
    return df


def list_snapshot_dates(df: DataFrame) -> list[date]:
    """Return the sorted distinct snapshot dates. At one per day, they are safe to collect."""
    return sorted(
        row.snapshot_date for row in df.select("snapshot_date").distinct().collect()
    )


def get_latest_snapshot_date(df: DataFrame) -> date:
    """Return the latest snapshot date, which jobs use as their default run date."""
    return df.agg(F.max("snapshot_date")).first()[0] or EMPTY_TABLE_DATE


def filter_by_snapshot_date(df: DataFrame, snapshot_date: date) -> DataFrame:
    """Filter to one snapshot date, using a literal to allow predicate pushdown."""
    return df.filter(col("snapshot_date") == lit(snapshot_date))


def read_latest_snapshot(
    spark: SparkSession, data_dir: str, table_name: str, spread: bool = False
) -> tuple[date, DataFrame]:
    """Return the latest snapshot date of an input table and the rows for that date."""
    latest_date = get_latest_snapshot_date(read_table(spark, data_dir, table_name))
    return latest_date, filter_by_snapshot_date(
        read_table(spark, data_dir, table_name, spread), latest_date
    )
