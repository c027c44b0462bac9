"""Parse raw CSV files, each according to its own header.

Each input row is a file with a binary ``content`` column; all other columns are passed through to
its records. Parsing is a chain of projections in the JVM and requires no shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    col,
    get,
    greatest,
    lit,
    posexplode_outer,
    size,
    transform,
    when,
)

from cardloom.functions.delimited import (
    decode_utf8,
    first_record,
    split_fields,
    split_records,
)
from cardloom.schema import CARD_FIELDS


def filter_csv_files(files_df: DataFrame) -> DataFrame:
    """Keep only ``.csv`` files, excluding logs, partial transfers and other files."""
    return files_df.filter(col("file_name").endswith(".csv"))


def parse_csv_header(content: Column) -> Column:
    """Return a file's column names, or an empty array if the file is empty."""
    column_names = split_fields(first_record(decode_utf8(content)))
    return coalesce(column_names, array().cast("array<string>"))


def count_csv_records(content: Column, sep: str = ",") -> Column:
    """Count the records in a file, excluding the header."""
    return greatest(size(split_records(decode_utf8(content), sep)) - 1, lit(0))


def parse_csv_records(files_df: DataFrame, with_header_row: bool = False) -> DataFrame:
    """Return one row per record, with a 1-based ``record_no`` and a ``fields`` array.

    ``with_header_row`` adds a row with ``record_no`` 0 and null ``fields`` for every file, so that
    files without records also appear in the output.
    """
    return _explode_records(_split_into_records(files_df), with_header_row)


def _split_into_records(files_df: DataFrame, sep: str = ",") -> DataFrame:
    """Replace each file's ``content`` with an array of its records."""
    return files_df.withColumn(
        "content", split_records(decode_utf8(col("content")), sep)
    )


def _explode_records(
    split_df: DataFrame, with_header_row: bool, sep: str = ",", null_marker: str = ""
) -> DataFrame:
    passthrough_cols = split_df.drop("content").columns
    records_df = split_df.select(
        *passthrough_cols, posexplode_outer("content").alias("record_no", "record")
    )
    record_no = coalesce("record_no", lit(0)).cast("bigint")
    if not with_header_row:
        records_df = records_df.filter(record_no > 0)
    fields = when(record_no > 0, split_fields(col("record"), sep, null_marker))
    return records_df.select(
        *passthrough_cols, record_no.alias("record_no"), fields.alias("fields")
    )


def scan_csv_files(
    files_df: DataFrame,
    columns: Sequence[str] = CARD_FIELDS,
    sep: str = ",",
    null_marker: str = "",
    named_by: Column | None = None,
) -> DataFrame:
    """Extract ``columns`` from every record as strings, matching header names exactly.

    Empty fields, missing columns and missing trailing fields are null. Decoding and column lookup
    happen once per file. This also keeps the generated per-record code small enough for the JVM to
    JIT-compile, which makes type conversion several times faster.

    ``named_by`` is an array of header names to look up instead, for names that vary between files.
    """
    header = col("header")
    indexes_col = col("places")
    lookup_names = (
        lit(list(columns)).cast("array<string>") if named_by is None else named_by
    )
    indexes = transform(
        lookup_names, lambda name: array_position(header, name).cast("int") - 1
    )
    with_header_df = _split_into_records(files_df, sep).withColumn(
        "header", split_fields(get("content", 0), sep)
    )
    value_cols = [
        get("fields", get(indexes_col, i)).alias(name) for i, name in enumerate(columns)
    ]
    records_df = _explode_records(
        with_header_df.withColumn("places", indexes).drop("header"),
        False,
        sep,
        null_marker,
    )
    return records_df.select(
        *files_df.drop("content").columns, "record_no", *value_cols
    )


def read_uniform_csv(
    spark: SparkSession, path: str, sep: str = ",", infer_types: bool = False
) -> DataFrame:
    """Read all columns of CSV files with identical headers using Spark's built-in reader.

    Columns are strings by default. ``infer_types`` requires a second pass and turns ``007`` into 7.
    """
    return spark.read.csv(
        path, sep=sep, header=True, multiLine=True, escape='"', inferSchema=infer_types
    )
