"""Reading, inspecting and compacting the raw CSV files."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_intersect,
    bit_or,
    bool_or,
    coalesce,
    col,
    count_distinct,
    decode,
    get,
    greatest,
    input_file_name,
    is_valid_utf8,
    length,
    lit,
    pmod,
    posexplode_outer,
    regexp_count,
    regexp_extract,
    regexp_replace,
    size,
    transform,
    when,
    xxhash64,
)

from cardloom.functions.delimited import decode_utf8, split_raw_fields, split_records
from cardloom.functions.numbers import is_numeric
from cardloom.schema import CARD_FIELDS, TEXT_CARD_SCHEMA
from cardloom.sinks.raw_zone import raw_landing, read_landed
from cardloom.sinks.tables import RowCountMismatchError
from cardloom.sources import csv_files
from cardloom.sources.tables import read_table
from cardloom.workspace import materialize, new_scratch_path

# One bit flag per value type; a column's type is inferred from the bitwise OR of its values' flags.
_INT = 1
_BIGINT = 2
_DOUBLE = 4
_BOOLEAN = 8
_STRING = 16

# Matches well-formed UTF-8 sequences, per the Unicode standard, in bytes decoded as Latin-1.
_VALID_UTF8_PATTERN = (
    r"(?:[\x00-\x7F]++"
    r"|[\xC2-\xDF][\x80-\xBF]"
    r"|(?:\xE0[\xA0-\xBF]|[\xE1-\xEC\xEE\xEF][\x80-\xBF]|\xED[\x80-\x9F])[\x80-\xBF]"
    r"|(?:\xF0[\x90-\xBF]|[\xF1-\xF3][\x80-\xBF]|\xF4[\x80-\x8F])[\x80-\xBF]{2})"
)
_BYTE_ORDER_MARK = "\xef\xbb\xbf"
_ENCODED_REPLACEMENT_CHAR = "\xef\xbf\xbd"


def infer_column_types(files: DataFrame) -> DataFrame:
    """Infer the narrowest type per file and column, and flag types that would drop leading zeros."""
    with_header = files.withColumn("header", csv_files.parse_csv_header(col("content")))
    records = csv_files.parse_csv_records(with_header, with_header_row=True)
    cells = records.select(
        "file_id", "fields", posexplode_outer("header").alias("index", "column_name")
    ).filter(col("index").isNotNull())

    value = get("fields", col("index"))
    numeric_flag = (
        when(value.contains("."), _DOUBLE)
        .when(value.try_cast("int").isNotNull(), _INT)
        .when(value.try_cast("bigint").isNotNull(), _BIGINT)
        .otherwise(_DOUBLE)
    )
    type_flag = (
        when(is_numeric(value), numeric_flag)
        .when(value.rlike(r"(?i)\A(?:true|false)\z"), _BOOLEAN)
        .when(value.isNotNull(), _STRING)
    )
    column_stats = cells.groupBy(
        "file_id", (col("index") + 1).alias("position"), "column_name"
    ).agg(
        F.count(value).alias("filled"),
        bit_or(type_flag).alias("kinds"),
        bool_or(value.rlike(r"\A[+-]?0[0-9]")).alias("padded"),
    )

    type_mask = col("kinds")
    inferred_type = (
        when(type_mask < _BIGINT, "int")
        .when(type_mask < _DOUBLE, "bigint")
        .when(type_mask < _BOOLEAN, "double")
        .when(type_mask == _BOOLEAN, "boolean")
        .otherwise("string")
    )
    return column_stats.select(
        "file_id",
        "position",
        "column_name",
        "filled",
        inferred_type.alias("inferred_type"),
        coalesce((type_mask < _BOOLEAN) & col("padded"), lit(False)).alias(
            "loses_zeros"
        ),
    )


def _count_where(values: Column, condition: Callable[[Column], Column]) -> Column:
    return size(F.filter(values, condition)).cast("bigint")


def check_headers(files: DataFrame) -> DataFrame:
    """Compare each file's header with the warehouse schema, and count short and long records."""
    content = col("content")
    header = col("header")
    field_counts = col("widths")
    records = split_records(decode_utf8(content))
    parsed = files.select(
        "file_id",
        csv_files.parse_csv_header(content).alias("header"),
        transform(records, lambda record: size(split_raw_fields(record))).alias(
            "widths"
        ),
    )
    expected = lit(list(CARD_FIELDS))
    is_reordered = array_intersect(header, expected) != array_intersect(
        expected, header
    )
    return parsed.select(
        "file_id",
        array_except(expected, header).alias("missing"),
        F.filter(header, lambda name: name.isNull() | ~name.isin(*CARD_FIELDS)).alias(
            "extra"
        ),
        is_reordered.alias("reordered"),
        greatest(size(field_counts) - 1, lit(0)).cast("bigint").alias("records"),
        _count_where(field_counts, lambda count: count < size(header)).alias(
            "short_records"
        ),
        _count_where(field_counts, lambda count: count > size(header)).alias(
            "long_records"
        ),
    )


def audit_encodings(files: DataFrame) -> DataFrame:
    """Check each file for invalid UTF-8 and for replacement characters introduced upstream."""
    raw_bytes = decode("content", "ISO-8859-1")
    is_invalid = ~is_valid_utf8(col("content").cast("string"))
    invalid_bytes = regexp_replace(raw_bytes, f"{_VALID_UTF8_PATTERN}++", "")
    valid_prefix = regexp_extract(raw_bytes, rf"\A{_VALID_UTF8_PATTERN}*+", 0)
    replacement_count = regexp_count(raw_bytes, lit(_ENCODED_REPLACEMENT_CHAR))
    audited = files.select(
        "file_id",
        length("content").cast("bigint").alias("size"),
        raw_bytes.startswith(_BYTE_ORDER_MARK).alias("has_bom"),
        when(is_invalid, length(invalid_bytes))
        .otherwise(0)
        .cast("bigint")
        .alias("invalid_bytes"),
        when(is_invalid, length(valid_prefix)).cast("bigint").alias("first_invalid"),
        replacement_count.cast("bigint").alias("stored_replacements"),
    )
    status = (
        when(col("invalid_bytes") > 0, "invalid")
        .when(col("stored_replacements") > 0, "damaged_upstream")
        .otherwise("clean")
    )
    return audited.withColumn("verdict", status)


def compact_daily_files(
    files: DataFrame, target_root: str, files_per_day: int = 1
) -> DataFrame:
    """Compact each day's files into one, validate the record counts, and return daily statistics.

    Files are parsed in parallel, but each output file is written by a single task. Increase
    ``files_per_day`` for days too large for one task. The target must not be the source directory.
    """
    files = files.select("snapshot_date", "content")
    records = csv_files.scan_csv_files(files)
    bucket = pmod(xxhash64("record_no", "id"), files_per_day)
    repartitioned = records.repartition("snapshot_date", bucket).drop("record_no")
    raw_landing(repartitioned, target_root, records_per_file=0)

    record_count = csv_files.count_csv_records(col("content"))
    source_stats = files.groupBy("snapshot_date").agg(
        F.count("*").alias("files_before"), F.sum(record_count).alias("expected")
    )
    target_stats = (
        read_landed(files.sparkSession, target_root, TEXT_CARD_SCHEMA)
        .withColumn("file", input_file_name())
        .groupBy("snapshot_date")
        .agg(
            count_distinct("file").alias("files_after"),
            F.count("*").alias("records"),
            count_distinct("id").alias("distinct_ids"),
            F.sum(length("text")).alias("text_chars"),
        )
    )
    stats = materialize(
        source_stats.join(target_stats, "snapshot_date", "left").fillna(0), "compaction"
    )
    if mismatch := stats.filter(col("records") != col("expected")).first():
        raise RowCountMismatchError(
            f"{mismatch.snapshot_date}: {mismatch.records} of {mismatch.expected} records"
        )
    return stats.filter(col("records") > 0).drop("expected")


def _read_csv_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return csv_files.filter_csv_files(
        read_table(spark, data_dir, "raw_files", spread=True)
    )


def csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all raw records as strings, with their source file and record number."""
    files = _read_csv_files(spark, data_dir).select(
        "file_id", "snapshot_date", "content"
    )
    return csv_files.scan_csv_files(files).select(
        "file_id", "record_no", "snapshot_date", *CARD_FIELDS
    )


def csv_infer_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the column types of each raw file from its values."""
    return infer_column_types(_read_csv_files(spark, data_dir))


def header_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing, extra and reordered columns, and short and long records, per raw file."""
    return check_headers(_read_csv_files(spark, data_dir))


def file_encoding_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether replacement characters come from invalid bytes or upstream corruption."""
    return audit_encodings(read_table(spark, data_dir, "raw_files"))


def compact_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact each day's raw files into a single CSV file."""
    return compact_daily_files(
        _read_csv_files(spark, data_dir), new_scratch_path(spark, "compacted")
    )
