"""The cleansing job and its output formats."""

from collections.abc import Callable, Sequence
from datetime import date
from functools import reduce
from operator import add

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, input_file_name, lit, regexp_extract

from cardloom.functions.cleaners import scalar_udf, tidy_text
from cardloom.operators import cleanse
from cardloom.schema import (
    CARD_FIELDS,
    LIST_FIELDS,
    FREE_TEXT_FIELDS,
    TEXT_CARD_SCHEMA,
    WAREHOUSE_CARD_SCHEMA,
    prepend_key_field,
)
from cardloom.sinks import files
from cardloom.sinks.raw_zone import land_files
from cardloom.sources.delimited import delimited_text_scan
from cardloom.sources.raw_zone import snapshot_scan
from cardloom.sources.tables import read_latest_snapshot, read_table
from cardloom.workspace import new_scratch_path

NUMBERED_CARD_SCHEMA = prepend_key_field("row_id", TEXT_CARD_SCHEMA)


def run_cleanse_job(
    spark: SparkSession,
    year: int | str,
    month: int | str,
    day: int | str,
    source_dir: str,
    target_dir: str,
    target_format: str = "csv",
    allow_empty: bool = False,
) -> DataFrame:
    """Cleanse one day's raw files, keeping every row, then write the snapshot and read it back.

    The snapshot overwrites ``YYYY/MM/DD`` under ``target_dir``. Unless ``allow_empty`` is set,
    empty input (e.g. from a mistyped source path) raises before anything is overwritten.
    """
    files.check_format(target_format)
    run_date = date(int(year), int(month), int(day))
    records = cleanse.select_existing_columns(
        snapshot_scan(spark, source_dir, run_date)
    )
    if not allow_empty and records.isEmpty():
        raise ValueError(
            f"{source_dir} has no cards for {run_date}; nothing was replaced"
        )
    output_dir = files.format_sink(
        cleanse.cleanse(records), target_dir, run_date, target_format
    )
    return files.read_format(spark, output_dir, TEXT_CARD_SCHEMA, target_format)


def apply_cleaner(
    df: DataFrame, columns: Sequence[str], cleaner: Callable[[str | None], str | None]
) -> DataFrame:
    """Apply a Python cleaner to the listed columns that exist and add a ``changed`` count per row."""
    existing_columns = [name for name in columns if name in df.columns]
    with_originals = df.withColumns(
        {f"_was_{name}": col(name) for name in existing_columns}
    )
    cleaned_df = cleanse.transform_columns(
        with_originals, existing_columns, scalar_udf(cleaner)
    )
    change_flags = [
        (~col(name).eqNullSafe(col(f"_was_{name}"))).cast("int")
        for name in existing_columns
    ]
    return cleaned_df.select(
        *df.columns, reduce(add, change_flags, lit(0)).alias("changed")
    )


def cleanse_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the latest snapshot's files in a raw zone and run the cleansing job on them."""
    root = new_scratch_path(spark, "cleansing")
    run_date, raw_files = read_latest_snapshot(
        spark, data_dir, "raw_files", spread=True
    )
    land_files(raw_files, f"{root}/raw")
    return run_cleanse_job(
        spark,
        run_date.year,
        run_date.month,
        run_date.day,
        f"{root}/raw",
        f"{root}/final",
        allow_empty=True,
    )


def format_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the latest cleansed snapshot in each format and read it back from its date directory."""
    root = new_scratch_path(spark, "formats")
    run_date, records = read_latest_snapshot(spark, data_dir, "raw_cards")
    cleansed_df = cleanse.cleanse(records).select(*NUMBERED_CARD_SCHEMA.names)
    date_path = regexp_extract(input_file_name(), r"([0-9]+/[0-9]+/[0-9]+)/[^/]*\z", 1)

    def round_trip(fmt: str) -> DataFrame:
        output_dir = files.format_sink(cleansed_df, f"{root}/{fmt}", run_date, fmt)
        return files.read_format(spark, output_dir, NUMBERED_CARD_SCHEMA, fmt).select(
            lit(fmt).alias("format"), "row_id", date_path.alias("folder"), *CARD_FIELDS
        )

    return reduce(DataFrame.union, map(round_trip, files.FORMATS))


def delimited_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export all raw records as #-delimited text and read them back."""
    output_dir = new_scratch_path(spark, "export")
    records = read_table(spark, data_dir, "raw_cards", spread=True)
    files.delimited_sink(records.select(*NUMBERED_CARD_SCHEMA.names), output_dir)
    return delimited_text_scan(spark, output_dir, NUMBERED_CARD_SCHEMA)


def conform_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast all raw records to the warehouse schema, replacing malformed values with null."""
    records = read_table(spark, data_dir, "raw_cards", spread=True)
    typed_df = cleanse.conform_schema(
        records, WAREHOUSE_CARD_SCHEMA, keep=["row_id", "snapshot_date"]
    )
    return cleanse.with_partition_columns(typed_df).drop("snapshot_date")


def cleanse_legacy_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleanse the free-text and list columns of all raw records to match the legacy Hive table."""
    records = read_table(spark, data_dir, "raw_cards")
    return cleanse.cleanse_legacy(
        records.select("row_id", *FREE_TEXT_FIELDS, *LIST_FIELDS)
    )


def custom_cleaner(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalise Unicode and whitespace in names, artists and free text with a Python UDF."""
    columns = ("name", "artist", *FREE_TEXT_FIELDS)
    records = read_table(spark, data_dir, "raw_cards", spread=True).select(
        "row_id", *columns
    )
    return apply_cleaner(records, columns, tidy_text)
