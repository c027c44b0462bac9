"""Load warehouse tables with either the latest snapshot only or a history partitioned by day."""

from collections.abc import Callable, Mapping, Sequence
from datetime import date, timedelta
from itertools import batched

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bool_or, col, size
from pyspark.sql.types import StructType

from cardloom.functions.dates import is_late_arrival, partition_values
from cardloom.operators.cleanse import (
    conform_schema,
    with_partition_columns,
    to_partitioned_warehouse_schema,
)
from cardloom.operators.joins import salted_join
from cardloom.schema import (
    CARD_FIELDS,
    PARTITION_FIELDS,
    TEXT_CARD_SCHEMA,
    WAREHOUSE_CARD_SCHEMA,
    WAREHOUSE_TABLE_SCHEMA,
    prepend_key_field,
    with_partition_keys,
)
from cardloom.sinks import catalog, files
from cardloom.sinks.reports import write_report
from cardloom.sinks.tables import StoredTable
from cardloom.sources.csv_files import scan_csv_files, filter_csv_files
from cardloom.sources.delimited import SEPARATOR, bind_by_position, line_fields
from cardloom.sources.tables import (
    get_latest_snapshot_date,
    filter_by_snapshot_date,
    read_latest_snapshot,
    read_table,
    list_snapshot_dates,
)
from cardloom.workspace import new_scratch_path, unique_name

EXPECTED_HEADER = SEPARATOR.join(CARD_FIELDS)


def _get_storage_name_and_schema(table: str, fmt: str) -> tuple[str, StructType]:
    return (
        (f"{table}_text", TEXT_CARD_SCHEMA)
        if fmt == "csv"
        else (table, WAREHOUSE_CARD_SCHEMA)
    )


def recreate_warehouse_table(
    spark: SparkSession,
    table: str,
    root: str,
    partition_dirs: Mapping[date, str],
    fmt: str,
) -> None:
    """Drop ``table``, whichever format it has, and recreate it over the given daily partitions.

    For ``parquet``, ``table`` is an external table. For ``csv``, the data is stored only as
    #-delimited text in ``<table>_text``, and ``table`` is a permanent typed view over it.
    """
    storage_table, schema = _get_storage_name_and_schema(table, fmt)
    catalog.replace_external_table(
        spark, storage_table, schema, f"{root}/table", partition_dirs, fmt
    )
    if fmt == "csv":
        catalog.create_typed_view(spark, table, storage_table, WAREHOUSE_CARD_SCHEMA)
    else:
        catalog.drop_table(spark, f"{table}_text")


def _upsert_warehouse_partition(
    spark: SparkSession,
    table: str,
    root: str,
    run_date: date,
    partition_dir: str,
    fmt: str,
) -> None:
    """Upsert one partition. An outdated Parquet table is recreated over its existing partitions."""
    (storage_table, schema), is_text = (
        _get_storage_name_and_schema(table, fmt),
        fmt == "csv",
    )
    exists = catalog.finish_pending_replacement(spark, storage_table)
    if catalog.get_table_type(spark, table) not in (
        None,
        "VIEW" if is_text else "EXTERNAL",
    ):
        raise ValueError(f"{table} is no {fmt} warehouse, so its days cannot be kept")
    current_schema = (
        catalog.scan_table(spark, storage_table).schema.simpleString()
        if exists
        else None
    )
    if current_schema == with_partition_keys(schema).simpleString():
        catalog.set_partition_location(spark, storage_table, run_date, partition_dir)
        if is_text:
            catalog.create_typed_view(
                spark, table, storage_table, WAREHOUSE_CARD_SCHEMA
            )
    elif exists and is_text:
        raise ValueError(
            f"the earlier days of {table} have other columns; migrate them first"
        )
    else:
        existing_dirs = (
            catalog.get_partition_locations(spark, storage_table) if exists else {}
        )
        recreate_warehouse_table(
            spark, table, root, existing_dirs | {run_date: partition_dir}, fmt
        )


def publish_daily_partition(
    cards: DataFrame,
    run_date: date,
    root: str,
    table: str,
    keep_history: bool = False,
    allow_empty: bool = True,
    fmt: str = "parquet",
) -> DataFrame:
    """Write one day's cards and register them as that day's partition of an external table.

    Each run writes a new directory under ``root/final`` and validates it first, so a rejected run
    leaves the table unchanged. The table is then recreated (see ``recreate_warehouse_table``),
    unless ``keep_history`` is set to retain its other partitions. Every step is safe to retry.

    Returns the partition's rows, read back from ``table``.
    """
    spark, (_, schema) = cards.sparkSession, _get_storage_name_and_schema(table, fmt)
    partition_dir = files.format_sink(
        cards, f"{root}/final/{unique_name('run')}", run_date, fmt
    )
    if (
        not allow_empty
        and files.read_format(spark, partition_dir, schema, fmt).isEmpty()
    ):
        raise ValueError(
            f"there are no cards for {run_date}, so {table} is left as it is"
        )
    if keep_history:
        _upsert_warehouse_partition(spark, table, root, run_date, partition_dir, fmt)
    else:
        recreate_warehouse_table(spark, table, root, {run_date: partition_dir}, fmt)
    return catalog.scan_table(spark, table, run_date)


def _filter_data_lines(lines: DataFrame) -> DataFrame:
    return lines.filter((col("line_no") > 1) & (col("line") != ""))


def load_delimited_lines(
    lines: DataFrame, run_date: date, root: str, table: str
) -> DataFrame:
    """Load one day's #-delimited lines into the warehouse table.

    Fields are mapped by position, so a file with an unexpected header would put values in the wrong
    columns. Such files are skipped and reported in ``root/headers``.
    """
    is_valid_header = (col("line_no") == 1) & (col("line") == EXPECTED_HEADER)
    header_checks = lines.groupBy("export_id").agg(
        bool_or(is_valid_header).alias("accepted")
    )
    is_accepted = col("accepted")
    report = write_report(
        header_checks, f"{root}/headers", ~is_accepted, "files have a wrong header"
    )
    valid_files = report.filter(is_accepted)
    valid_lines = salted_join(
        _filter_data_lines(lines), valid_files, ["export_id"], "left_semi"
    )
    records = valid_lines.select(line_fields(col("line")).alias("fields")).select(
        *bind_by_position(col("fields"), CARD_FIELDS)
    )
    return publish_daily_partition(
        conform_schema(records, WAREHOUSE_CARD_SCHEMA), run_date, root, table
    )


def split_ignoring_quotes(lines: DataFrame) -> DataFrame:
    """Split lines on every ``#``, ignoring quotes, and flag rows with the wrong field count."""
    fields = col("fields")
    split_df = _filter_data_lines(lines).withColumn(
        "fields", line_fields(col("line"), quoted=False)
    )
    return split_df.select(
        "export_id",
        "line_no",
        size(fields).alias("pieces"),
        (size(fields) != len(CARD_FIELDS)).alias("shifted"),
        *bind_by_position(fields, CARD_FIELDS),
    )


def get_history_table(spark: SparkSession, root: str) -> StoredTable:
    """Return the warehouse history table, which retains every daily partition."""
    return StoredTable(spark, root, WAREHOUSE_TABLE_SCHEMA, PARTITION_FIELDS)


def load_days(
    read_files: Callable[[Sequence[date]], DataFrame],
    history: StoredTable,
    start_date: date,
    end_date: date,
    days_per_commit: int = 7,
    reload: bool = False,
) -> list[date]:
    """Backfill ``history`` from ``start_date`` through ``end_date`` and return the loaded dates.

    ``read_files`` returns the CSV files for the given dates, like
    ``sources.raw_zone.scan_raw_files``. Each day is committed atomically and then marked finished.
    Finished days are skipped, or overwritten if ``reload`` is set. Days without files are left
    untouched so that a later run can load them.
    """
    finished_dates = history.notes
    date_range = (
        start_date + timedelta(days=offset)
        for offset in range((end_date - start_date).days + 1)
    )
    pending_dates = [
        day for day in date_range if reload or day.isoformat() not in finished_dates
    ]
    available_dates = (
        list_snapshot_dates(read_files(pending_dates)) if pending_dates else []
    )
    for batch_dates in batched(available_dates, days_per_commit):
        cards = to_partitioned_warehouse_schema(
            scan_csv_files(read_files(batch_dates).select("snapshot_date", "content"))
        )
        history.overwrite_partitions(cards, map(partition_values, batch_dates))
        history.note(dict.fromkeys(batch_dates, "finished"))
    return available_dates


def warehouse_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the latest cleansed files into a typed external table and return all its rows."""
    run_date, lines = read_latest_snapshot(spark, data_dir, "warehouse_lines")
    return load_delimited_lines(
        lines, run_date, new_scratch_path(spark, "warehouse"), unique_name("cards")
    )


def delimited_scan_unquoted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split all cleansed lines on every ``#`` to show which values end up in the wrong columns."""
    return split_ignoring_quotes(read_table(spark, data_dir, "warehouse_lines"))


def backfill_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the history table with every snapshot in the raw zone and return its rows."""
    history = get_history_table(spark, new_scratch_path(spark, "history"))
    csv_files = filter_csv_files(read_table(spark, data_dir, "raw_files", spread=True))

    def read_files(dates: Sequence[date]) -> DataFrame:
        return csv_files.filter(col("snapshot_date").isin(*dates))

    if snapshot_dates := list_snapshot_dates(read_table(spark, data_dir, "raw_files")):
        load_days(read_files, history, snapshot_dates[0], snapshot_dates[-1])
    return history.read()


def snapshot_overwrite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a history of on-time records, then reload the latest day including late arrivals.

    The reload runs twice to simulate a retry and leaves the other partitions unchanged.
    """
    history_dir = new_scratch_path(spark, "history")
    records = read_table(spark, data_dir, "raw_cards")
    is_late = is_late_arrival(col("landed_at"), col("snapshot_date")).alias("late")
    df = with_partition_columns(
        records.select("row_id", "snapshot_date", is_late, *CARD_FIELDS)
    )
    latest_df = filter_by_snapshot_date(df, get_latest_snapshot_date(records))
    for batch_df in (df.filter(~col("late")), latest_df, latest_df):
        files.snapshot_overwrite(batch_df, history_dir, keep_history=True)
    history_df = spark.read.schema(df.schema).parquet(history_dir)
    return history_df.select("row_id", "snapshot_date", "late", "id", "name", "setCode")


def partition_register(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register daily partitions on an external table, then drop it and rebuild it over them.

    Finally, re-register the first date with a different location, which must be a no-op.
    """
    root = new_scratch_path(spark, "partitions")
    table = unique_name("cards")
    schema = prepend_key_field("row_id", TEXT_CARD_SCHEMA)
    records = read_table(spark, data_dir, "raw_cards").select(
        "snapshot_date", *schema.names
    )
    records.write.partitionBy("snapshot_date").parquet(f"{root}/days")
    partition_dirs = {
        day: f"{root}/days/snapshot_date={day}" for day in list_snapshot_dates(records)
    }
    for _ in range(2):
        catalog.drop_table(spark, table)
        catalog.create_external_table(spark, table, schema, f"{root}/table")
        for day, partition_dir in partition_dirs.items():
            catalog.register_partition(spark, table, day, partition_dir)
    if partition_dirs:
        catalog.register_partition(
            spark, table, min(partition_dirs), partition_dirs[max(partition_dirs)]
        )
    table_df = catalog.scan_table(spark, table)
    return table_df.select("row_id", "id", "name", "setCode", *PARTITION_FIELDS)
