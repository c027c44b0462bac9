"""Manage date-partitioned external tables and views in the Spark catalog. Never deletes data files."""

import logging
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import ArrayType, IntegralType, StructField, StructType

from cardloom.functions.dates import partition_filter, partition_values
from cardloom.functions.lists import parse_list_sql
from cardloom.functions.numbers import lenient_integer_sql
from cardloom.functions.sql_text import sql_literal, sql_name
from cardloom.schema import PARTITION_FIELDS, with_partition_keys
from cardloom.sources.delimited import dialect
from cardloom.workspace import unique_name

log = logging.getLogger("cardloom")


def _format_partition_spec(run_date: date) -> str:
    key_values = zip(PARTITION_FIELDS, partition_values(run_date))
    return (
        "PARTITION (" + ", ".join(f"{key} = {value}" for key, value in key_values) + ")"
    )


def _rename(spark: SparkSession, table: str, name: str) -> None:
    spark.sql(f"ALTER TABLE {sql_name(table)} RENAME TO {sql_name(name)}")


def get_table_type(spark: SparkSession, name: str) -> str | None:
    """Return ``EXTERNAL``, ``MANAGED``, ``VIEW`` or ``TEMPORARY``, or None if there is no table."""
    quoted_name = sql_name(name)
    return (
        spark.catalog.getTable(quoted_name).tableType
        if spark.catalog.tableExists(quoted_name)
        else None
    )


def drop_table(spark: SparkSession, table: str) -> None:
    """Drop the table or view if it exists. Raise for a managed table, to avoid deleting its data."""
    table_type = get_table_type(spark, table)
    if table_type == "MANAGED":
        raise ValueError(f"{table} is not an external table")
    if table_type is not None:
        spark.sql(
            f"DROP {'TABLE' if table_type == 'EXTERNAL' else 'VIEW'} IF EXISTS {sql_name(table)}"
        )


def _release_table_name(
    spark: SparkSession, name: str, tolerated: str | None = None
) -> None:
    """Free a name for reuse. Managed tables own their files, so they are renamed, not dropped."""
    while (table_type := get_table_type(spark, name)) not in (None, tolerated):
        if table_type == "MANAGED":
            _rename(spark, name, backup_name := unique_name(f"{name}_retired"))
            log.warning("the managed table %s is now called %s", name, backup_name)
        else:
            drop_table(spark, name)


def resolve_table_name(spark: SparkSession, table: str) -> str | None:
    """Return ``table`` if it exists, else its staging table awaiting rename, else None."""
    existing_names = (
        name
        for name in (table, f"{table}_next")
        if spark.catalog.tableExists(sql_name(name))
    )
    return next(existing_names, None)


def finish_pending_replacement(spark: SparkSession, table: str) -> bool:
    """Complete a table swap interrupted after the drop, and return whether the table exists."""
    name = resolve_table_name(spark, table)
    if name not in (None, table):
        _rename(spark, name, table)
    return name is not None


@contextmanager
def replacing(spark: SparkSession, table: str) -> Iterator[str]:
    """Yield the name under which to build a table that replaces ``table`` on success.

    The existing table stays readable until the new one is complete and is kept if the build fails.
    """
    if not finish_pending_replacement(spark, table):
        yield table
        return
    staging_table = f"{table}_next"
    drop_table(spark, staging_table)
    yield staging_table
    _release_table_name(spark, table)
    _rename(spark, staging_table, table)


def create_external_table(
    spark: SparkSession,
    table: str,
    schema: StructType,
    location: str,
    fmt: str = "parquet",
    comment: str = "Trading cards by run date",
) -> None:
    """Create an external table with ``schema`` and the three partition keys, if it does not exist.

    The ``csv`` format means #-delimited text; use ``create_typed_view`` to read its lists as arrays.
    """
    options = ", ".join(
        f"{key} {sql_literal(value)}" for key, value in dialect().items()
    )
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {sql_name(table)} ({with_partition_keys(schema).toDDL()}) "
        f"USING {sql_name(fmt)} {f'OPTIONS ({options})' if fmt == 'csv' else ''} "
        f"PARTITIONED BY ({', '.join(PARTITION_FIELDS)}) "
        f"LOCATION {sql_literal(location)} COMMENT {sql_literal(comment)}"
    )


def replace_external_table(
    spark: SparkSession,
    table: str,
    schema: StructType,
    location: str,
    folders: Mapping[date, str],
    fmt: str = "parquet",
) -> None:
    """Replace any existing table or view with an external table over only the given partitions."""
    with replacing(spark, table) as name:
        create_external_table(spark, name, schema, location, fmt)
        for day, folder in folders.items():
            register_partition(spark, name, day, folder)


def register_partition(
    spark: SparkSession, table: str, run_date: date, location: str
) -> bool:
    """Add the partition for ``run_date`` unless it exists, and return whether it was added.

    ``ADD IF NOT EXISTS`` is not enough: the in-memory catalog relocates an existing partition.
    """
    is_new = not spark.sql(
        f"SHOW PARTITIONS {sql_name(table)} {_format_partition_spec(run_date)}"
    ).collect()
    if is_new:
        spark.sql(
            f"ALTER TABLE {sql_name(table)} ADD IF NOT EXISTS {_format_partition_spec(run_date)} "
            f"LOCATION {sql_literal(location)}"
        )
    return is_new


def set_partition_location(
    spark: SparkSession, table: str, run_date: date, location: str
) -> None:
    """Atomically add or repoint the partition for ``run_date``, leaving any old files in place."""
    if not register_partition(spark, table, run_date, location):
        spark.sql(
            f"ALTER TABLE {sql_name(table)} {_format_partition_spec(run_date)} "
            f"SET LOCATION {sql_literal(location)}"
        )


def get_partition_locations(spark: SparkSession, table: str) -> dict[date, str]:
    """Return the location of each of the table's partitions, keyed by date."""
    locations = {}
    for (path,) in spark.sql(f"SHOW PARTITIONS {sql_name(table)}").collect():
        day = date(*(int(part.partition("=")[2]) for part in path.split("/")))
        metadata = spark.sql(
            f"DESCRIBE EXTENDED {sql_name(table)} {_format_partition_spec(day)}"
        ).collect()
        locations[day] = next(
            value for name, value, _ in metadata if name == "Location"
        )
    return locations


def _typed(field: StructField) -> str:
    name = sql_name(field.name)
    if isinstance(field.dataType, ArrayType):
        return f"{parse_list_sql(name)} AS {name}"
    if isinstance(field.dataType, IntegralType):
        return f"{lenient_integer_sql(name, field.dataType.simpleString())} AS {name}"
    return name


def create_typed_view(
    spark: SparkSession, view: str, table: str, schema: StructType
) -> None:
    """Create or replace a view that parses a text table's arrays and integers as in ``schema``.

    No data is copied. The view is plain SQL stored in the catalog, so any session can query it
    without this library. Partition pruning and predicate pushdown on string columns still apply.
    """
    columns = ", ".join([*map(_typed, schema), *PARTITION_FIELDS])
    _release_table_name(spark, view, tolerated="VIEW")
    spark.sql(
        f"CREATE OR REPLACE VIEW {sql_name(view)} AS SELECT {columns} FROM {sql_name(table)}"
    )


def scan_table(
    spark: SparkSession, table: str, run_date: date | None = None
) -> DataFrame:
    """Refresh and read the table. If ``run_date`` is given, only that partition is scanned."""
    spark.catalog.refreshTable(sql_name(table))
    df = spark.table(sql_name(table))
    return df if run_date is None else df.filter(partition_filter(run_date))
