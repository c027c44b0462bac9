"""Streaming jobs for card archives, raw files and raw records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit
from pyspark.sql.streaming import DataStreamWriter

from cardloom.functions.dates import is_late_arrival
from cardloom.functions.numbers import is_numeric, numeric_at_most
from cardloom.functions.text import any_invalid_utf8
from cardloom.operators.cleanse import (
    cleanse,
    to_partitioned_warehouse_schema,
    to_serving_schema,
)
from cardloom.operators.ranking import latest
from cardloom.schema import (
    CARD_FIELDS,
    DEFAULT_ID_CAP,
    DETAIL_FIELDS,
    PARTITION_FIELDS,
    SERVING_TABLE_SCHEMA,
    WAREHOUSE_TABLE_SCHEMA,
    prepend_key_field,
)
from cardloom.sinks.raw_zone import land_members
from cardloom.sinks.tables import BatchAppendTable, StoredTable
from cardloom.sources.archives import CARD_MEMBER, archive_extract, distinct_archives
from cardloom.sources.csv_files import scan_csv_files, filter_csv_files
from cardloom.sources.raw_zone import scan_raw_files
from cardloom.sources.tables import list_snapshot_dates
from cardloom.streaming.runner import run_available_now, for_each_batch, replay_table
from cardloom.workspace import materialize, new_scratch_path


def build_cleanse_stream(files_df: DataFrame, root: str) -> DataStreamWriter:
    """Append typed records from incoming CSV files to ``root/cards``, partitioned by date.

    Spark's file sink tracks committed files in its metadata log, giving exactly-once output.
    """
    records_df = scan_csv_files(
        filter_csv_files(files_df).select("file_id", "snapshot_date", "content")
    )
    return (
        to_partitioned_warehouse_schema(records_df, keep=["file_id"])
        .writeStream.format("parquet")
        .partitionBy(*PARTITION_FIELDS)
        .options(path=f"{root}/cards", checkpointLocation=f"{root}/_checkpoint")
    )


def read_cleansed_cards(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.schema(
        prepend_key_field("file_id", WAREHOUSE_TABLE_SCHEMA)
    ).parquet(f"{root}/cards")


def refreshed_cards(spark: SparkSession, root: str) -> BatchAppendTable:
    return BatchAppendTable(spark, f"{root}/served", SERVING_TABLE_SCHEMA)


def get_download_log_table(spark: SparkSession, root: str) -> BatchAppendTable:
    """Return the log of distinct archives per day. ``problem`` holds any rejection reason."""
    schema = "archive_id bigint, digest string, problem string, snapshot_date date"
    return BatchAppendTable(spark, f"{root}/downloads", schema, ["snapshot_date"])


def refresh_on_arrival(downloads: DataFrame, root: str) -> DataStreamWriter:
    """Serve the latest snapshot: overwrite on a newer date and append on the same date."""
    spark = downloads.sparkSession
    serving_table = refreshed_cards(spark, root)
    download_log = get_download_log_table(spark, root)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if not (snapshot_dates := list_snapshot_dates(batch_df)):
            return
        new_archives_df = distinct_archives(batch_df, download_log.read(snapshot_dates))
        batch_date, (served_date,) = snapshot_dates[-1].isoformat(), max(
            download_log.partitions(), default=("",)
        )
        # Land only the snapshot to be served. Other archives are read just for the download log.
        should_serve = (col("snapshot_date") == lit(snapshot_dates[-1])) & lit(
            batch_date >= served_date
        )
        landing_dir = f"{root}/landed/{batch_id}"
        landed_df = land_members(new_archives_df.filter(should_serve), landing_dir)
        skipped_df = archive_extract(
            new_archives_df.filter(~should_serve), CARD_MEMBER, last_only=True
        )
        skipped_df = skipped_df.filter(coalesce("offset", lit(0)) == 0)
        log_columns = download_log.schema.names
        log_entries_df = materialize(
            landed_df.select(log_columns).union(skipped_df.select(log_columns)),
            "ledger",
        )
        if batch_date >= served_date:
            cards_df = to_serving_schema(
                scan_csv_files(
                    scan_raw_files(spark, landing_dir, snapshot_dates[-1:]).drop("path")
                )
            )
            if batch_date == served_date:
                serving_table.append(cards_df, batch_id)
            else:
                serving_table.overwrite(cards_df)
        # Write the download log last so that a retried batch still sees these archives as new.
        download_log.append(log_entries_df, batch_id)

    return for_each_batch(
        downloads.select("archive_id", "snapshot_date", "content"), root, process_batch
    )


def current_card_table(spark: SparkSession, root: str) -> BatchAppendTable:
    details_ddl = ", ".join(f"{name} string" for name in DETAIL_FIELDS)
    schema = f"id string, row_id bigint, snapshot_date date, {details_ddl}"
    return BatchAppendTable(spark, f"{root}/cards", schema)


def _get_latest_per_id(records: DataFrame) -> DataFrame:
    return latest(records, ["id"], ["snapshot_date", "row_id"])


def keep_latest(
    records: DataFrame, root: str, merge_share: float = 0.25
) -> DataStreamWriter:
    """Upsert the latest record for each ID by snapshot date, regardless of arrival order.

    Merging every micro-batch would repeatedly rewrite a large table. Instead, batches are appended
    and then compacted once pending records reach ``merge_share`` of the table, which keeps write
    volume proportional to the input. ``read_current_cards`` deduplicates on read, so its result is
    correct between compactions too.
    """
    table = current_card_table(records.sparkSession, root)

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        row_counts = table.notes
        pending_count = row_counts.get("pending", 0) + batch_df.count()
        if pending_count < merge_share * row_counts.get("merged", 0):
            table.append(_get_latest_per_id(batch_df), batch_id)
            table.note({"pending": pending_count})
        else:
            merged_df = materialize(
                _get_latest_per_id(batch_df.union(table.read())), "cards"
            )
            table.overwrite(merged_df)
            table.note({"pending": 0, "merged": merged_df.count()})

    cards_df = cleanse(records.filter(col("id").isNotNull())).select(
        *table.schema.names
    )
    return for_each_batch(cards_df, root, upsert_batch)


def read_current_cards(spark: SparkSession, root: str) -> DataFrame:
    """Read the latest record for each ID from the ``keep_latest`` table, including pending ones."""
    return _get_latest_per_id(current_card_table(spark, root).read())


def quality_table(spark: SparkSession, root: str) -> StoredTable:
    schema = (
        "snapshot_date date, records bigint, late bigint, bad_ids bigint, damaged bigint, "
        "publishable bigint, last_landed_at timestamp_ntz"
    )
    return StoredTable(spark, f"{root}/quality", schema)


def track_quality(
    records: DataFrame, root: str, cap: int = DEFAULT_ID_CAP
) -> DataStreamWriter:
    """Maintain running data quality metrics per snapshot. Streaming state is one row per day."""
    table = quality_table(records.sparkSession, root)
    metrics_df = records.groupBy("snapshot_date").agg(
        count("*").alias("records"),
        count_if(is_late_arrival(col("landed_at"), col("snapshot_date"))).alias("late"),
        count_if(~is_numeric(col("id"))).alias("bad_ids"),
        count_if(any_invalid_utf8(CARD_FIELDS)).alias("damaged"),
        count_if(numeric_at_most(col("id"), cap)).alias("publishable"),
        F.max("landed_at").alias("last_landed_at"),
    )
    writer = for_each_batch(
        metrics_df, root, lambda batch_df, _: table.overwrite(batch_df)
    )
    return writer.outputMode("complete")


def stream_cleanse_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all raw files and return the resulting warehouse table."""
    root = new_scratch_path(spark, "cleansed")
    run_available_now(
        build_cleanse_stream(replay_table(spark, data_dir, "raw_files"), root)
    )
    return read_cleansed_cards(spark, root)


def stream_serving_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all archives and return the resulting serving table."""
    root = new_scratch_path(spark, "refreshed")
    run_available_now(
        refresh_on_arrival(replay_table(spark, data_dir, "card_archives"), root)
    )
    return refreshed_cards(spark, root).read()


def stream_latest_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all raw records and return the latest record for each ID."""
    root = new_scratch_path(spark, "latest")
    run_available_now(keep_latest(replay_table(spark, data_dir, "raw_cards"), root))
    return read_current_cards(spark, root)


def stream_snapshot_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all raw records and return the data quality metrics for each snapshot."""
    root = new_scratch_path(spark, "quality")
    run_available_now(track_quality(replay_table(spark, data_dir, "raw_cards"), root))
    return quality_table(spark, root).read()
