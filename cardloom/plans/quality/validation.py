"""Validate records and snapshots before loading."""

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    lag,
    lit,
    max_by,
    size,
    struct,
    trim,
    try_divide,
    when,
)

from cardloom.functions.dates import partition_values
from cardloom.functions.lists import is_broken_list
from cardloom.functions.numbers import is_numeric, lenient_integer
from cardloom.functions.records import fingerprint, labels_that_apply
from cardloom.functions.text import any_invalid_utf8
from cardloom.operators.calendar import with_neighbour_days
from cardloom.operators.cleanse import with_partition_columns
from cardloom.schema import CARD_FIELDS, INTEGER_FIELDS, LIST_FIELDS, PARTITION_FIELDS
from cardloom.sinks.tables import StoredTable
from cardloom.sources.tables import read_table, list_snapshot_dates
from cardloom.workspace import new_scratch_path

MIN_RETENTION_RATIO = 0.9


def with_validation_errors(records: DataFrame) -> DataFrame:
    """Add a ``reasons`` column listing the catalog schema rules that each record violates."""
    keys = records.filter(col("id").isNotNull()).select("row_id", "snapshot_date", "id")
    latest_row_ids = keys.groupBy("snapshot_date", "id").agg(
        F.max("row_id").alias("row_id")
    )
    # Both joins use the unique row_id as the join key, so heavily duplicated ids cause no skew.
    superseded = keys.join(latest_row_ids, "row_id", "left_anti").select(
        "row_id", lit(True).alias("_superseded")
    )
    int_cols = map(col, INTEGER_FIELDS)
    list_cols = map(col, LIST_FIELDS)
    rules = {
        "bad_id": ~is_numeric(col("id")),
        "no_name": col("name").isNull() | (trim("name") == ""),
        "bad_integer": reduce(
            or_,
            (
                value.isNotNull() & lenient_integer(value, "int").isNull()
                for value in int_cols
            ),
        ),
        "bad_list": reduce(or_, map(is_broken_list, list_cols)),
        "damaged_text": any_invalid_utf8(CARD_FIELDS),
        "superseded": col("_superseded"),
    }
    flagged = records.join(superseded, "row_id", "left")
    return flagged.select(*records.columns, labels_that_apply(rules).alias("reasons"))


def load_validated(records: DataFrame, root: str) -> tuple[DataFrame, DataFrame]:
    """Write valid records to ``root/valid`` and the rest to ``root/quarantine``; return both.

    Both tables are partitioned by day, and a run overwrites only the days present in ``records``.
    """
    spark = records.sparkSession
    partitions = [partition_values(day) for day in list_snapshot_dates(records)]

    def write_table(df: DataFrame, name: str) -> DataFrame:
        output_df = with_partition_columns(df)
        table = StoredTable(spark, f"{root}/{name}", output_df.schema, PARTITION_FIELDS)
        table.overwrite_partitions(output_df, partitions)
        return table.read(partitions)

    quarantined = write_table(
        with_validation_errors(records).filter(size("reasons") > 0), "quarantine"
    )
    return (
        write_table(records.join(quarantined, "row_id", "left_anti"), "valid"),
        quarantined,
    )


def check_snapshot_completeness(
    records: DataFrame, min_retention: float = MIN_RETENTION_RATIO
) -> DataFrame:
    """Check whether each snapshot retains enough of the previous snapshot's ids to replace it."""
    day = col("snapshot_date")
    previous_day = col("previous_date")
    last_seen = lag(day).over(Window.partitionBy("id").orderBy(day))
    totals = (
        records.groupBy(day, "id")
        .count()
        .transform(with_neighbour_days, list_snapshot_dates(records))
        .withColumn("kept", col("id").isNotNull() & (last_seen == previous_day))
        .groupBy(day, previous_day)
        .agg(
            F.sum("count").alias("records"),
            count("id").alias("ids"),
            count_if("kept").alias("kept_ids"),
        )
    )
    previous_totals = totals.select(
        day.alias("previous_date"), col("ids").alias("previous_ids")
    )
    retention = try_divide("kept_ids", "previous_ids")
    return totals.join(previous_totals, "previous_date", "left").select(
        day,
        "records",
        "ids",
        "previous_date",
        when(previous_day.isNotNull(), col("kept_ids")).alias("kept_ids"),
        retention.alias("kept_share"),
        ((col("ids") > 0) & (retention.isNull() | (retention >= min_retention))).alias(
            "passed"
        ),
    )


def deduplicate(records: DataFrame) -> DataFrame:
    """Return the latest record per day and id, the number of ``copies`` and whether they conflict.

    Records with a null id are never treated as duplicates.
    """
    null_id_key = when(col("id").isNull(), col("row_id"))
    groups = (
        records.withColumn("content", fingerprint(CARD_FIELDS))
        .groupBy("snapshot_date", "id", null_id_key.alias("alone"))
        .agg(
            max_by(struct("row_id", *CARD_FIELDS), "row_id").alias("last"),
            count("*").alias("copies"),
            (F.min("content") != F.max("content")).alias("conflicting"),
        )
    )
    fields = (f"last.{name}" for name in CARD_FIELDS)
    return groups.select(
        "last.row_id", "snapshot_date", "copies", "conflicting", *fields
    )


def find_lossy_integer_casts(records: DataFrame) -> DataFrame:
    """Find raw values with lossy 64-bit or 32-bit integer casts, and report where they occur."""
    value = col("raw_value")
    values = (
        records.unpivot("snapshot_date", list(INTEGER_FIELDS), "field", "raw_value")
        .filter(value.isNotNull())
        .groupBy("field", value)
        .agg(
            count("*").alias("records"),
            F.min("snapshot_date").alias("first_date"),
            F.max("snapshot_date").alias("last_date"),
        )
    )
    loss_type = (
        when(~is_numeric(value), "junk")
        .when(lenient_integer(value).isNull(), "beyond_64")
        .when(lenient_integer(value, "int").isNull(), "beyond_32")
        .when(value.rlike(r"\.0*+[1-9]"), "fraction")
    )
    return values.filter(loss_type.isNotNull()).select(
        "field",
        value,
        loss_type.alias("loss"),
        lenient_integer(value).alias("warehouse_value"),
        "records",
        "first_date",
        "last_date",
    )


def validate_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load or quarantine every raw record and return its outcome with any failure reasons."""
    records = read_table(spark, data_dir, "raw_cards", spread=True)
    valid, quarantined = load_validated(records, new_scratch_path(spark, "validated"))
    invalid = quarantined.select(
        "row_id", "snapshot_date", lit(False).alias("valid"), "reasons"
    )
    return invalid.union(valid.select("row_id", "snapshot_date", lit(True), array()))


def snapshot_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each daily snapshot is complete enough to replace the previous one."""
    return check_snapshot_completeness(read_table(spark, data_dir, "raw_cards"))


def deduplicate_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep one record per id and day, distinguishing exact duplicates from conflicting ones."""
    return deduplicate(read_table(spark, data_dir, "raw_cards", spread=True))


def integer_loss_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report raw values that the integer columns cannot represent exactly."""
    return find_lossy_integer_casts(read_table(spark, data_dir, "raw_cards"))
