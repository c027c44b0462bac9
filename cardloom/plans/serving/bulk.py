"""Export the card catalog as files for MySQL LOAD DATA, which is much faster than JDBC inserts."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    concat_ws,
    count,
    lit,
    octet_length,
    replace,
    size,
    when,
    xxhash64,
)
from pyspark.sql.types import StringType

from cardloom import storage
from cardloom.operators.cleanse import (
    conform_schema,
    filter_by_id_cap,
    with_partition_columns,
    to_warehouse_schema,
)
from cardloom.schema import SERVING_CARD_SCHEMA, SERVING_TABLE_SCHEMA
from cardloom.sinks.database import validate_table_name
from cardloom.sinks.files import RECORDS_PER_FILE
from cardloom.sinks.reports import write_report
from cardloom.sinks.tables import RowCountMismatchError
from cardloom.sources.tables import (
    get_latest_snapshot_date,
    filter_by_snapshot_date,
    read_table,
)
from cardloom.workspace import materialize, new_scratch_path

# MySQL TEXT size limit and LOAD DATA escape sequences. The backslash must be escaped first.
MAX_TEXT_BYTES = 65_535
ESCAPES = {"\\": "\\\\", "\t": "\\t", "\n": "\\n", "\r": "\\r", "\0": "\\0"}


def _format_field(name: str) -> Column:
    value = col(name).cast("string")
    for character, escape in ESCAPES.items():
        value = replace(value, lit(character), lit(escape))
    return coalesce(value, lit("\\N"))


def build_load_lines(records: DataFrame, run_date: date) -> DataFrame:
    """Format each record as a load ``line``, or null if ``too_long`` lists any oversized fields."""
    cards = conform_schema(
        to_warehouse_schema(records, ["row_id"]), SERVING_CARD_SCHEMA, ["row_id"]
    )
    text_columns = (
        field.name for field in SERVING_CARD_SCHEMA if field.dataType == StringType()
    )
    too_long = array(
        *(when(octet_length(name) > MAX_TEXT_BYTES, name) for name in text_columns)
    )
    line = concat_ws("\t", *map(_format_field, SERVING_TABLE_SCHEMA.names))
    return (
        with_partition_columns(cards, lit(run_date))
        .withColumn("too_long", array_compact(too_long))
        .select("row_id", when(size("too_long") == 0, line).alias("line"), "too_long")
    )


def build_load_statements(table: str, files: list[str]) -> str:
    """Build a MySQL script that reloads the table from ``files`` (paths relative to the script)."""
    quoted_table = ".".join(
        f"`{part}`" for part in validate_table_name(table).split(".")
    )
    column_definitions = ",\n".join(
        f"  `{field.name}` {'TEXT' if field.dataType == StringType() else 'INT'}"
        for field in SERVING_TABLE_SCHEMA
    )
    column_names = ", ".join(f"`{column}`" for column in SERVING_TABLE_SCHEMA.names)
    load_statements = (
        f"LOAD DATA LOCAL INFILE '{file}' INTO TABLE {quoted_table} CHARACTER SET utf8mb4\n"
        rf"  FIELDS TERMINATED BY '\t' ESCAPED BY '\\' LINES TERMINATED BY '\n' ({column_names})"
        for file in files
    )
    ddl = f"CREATE TABLE IF NOT EXISTS {quoted_table} (\n{column_definitions}\n) CHARACTER SET utf8mb4"
    statements = [
        ddl,
        "START TRANSACTION",
        f"DELETE FROM {quoted_table}",
        *load_statements,
        "COMMIT",
    ]
    return "".join(f"{statement};\n" for statement in statements)


def _compute_checksum(lines: DataFrame) -> tuple:
    # The text reader strips a byte-order mark at the start of a file, so exclude BOMs from the hash.
    digest = xxhash64(replace(lines[0], lit("﻿"))).cast("decimal(38, 0)")
    return tuple(lines.agg(count("*"), F.sum(digest)).first())


def export_for_bulk_load(
    records: DataFrame, run_date: date, target: str, table: str, cap: int | None = None
) -> DataFrame:
    """Overwrite ``target/load`` with one day's files and return the ``build_load_lines`` result.

    The ``_load.sql`` script is written only after the files have been read back and their checksum
    verified. Rows that exceed the column size limit are written unchanged to ``target/too_long``.
    """
    spark = records.sparkSession
    load_dir = f"{target}/load"
    validate_table_name(table)
    snapshot_df = filter_by_id_cap(filter_by_snapshot_date(records, run_date), cap)
    lines = materialize(build_load_lines(snapshot_df, run_date), "lines")
    rejected_df = snapshot_df.join(
        lines.filter(col("line").isNull()).drop("line"), "row_id"
    )
    write_report(
        rejected_df, f"{target}/too_long", lit(True), "rows are too long to load"
    )

    valid_lines = lines.select("line").dropna()
    writer = valid_lines.write.mode("overwrite").option(
        "maxRecordsPerFile", RECORDS_PER_FILE
    )
    writer.text(load_dir, compression="none", lineSep="\n")
    if _compute_checksum(spark.read.text(load_dir, lineSep="\n")) != _compute_checksum(
        valid_lines
    ):
        raise RowCountMismatchError(
            f"{load_dir} does not hold the lines that were written"
        )
    statements = build_load_statements(table, storage.find(spark, load_dir, "part-*"))
    storage.create_text_file(spark, f"{load_dir}/_load.sql", statements)
    return lines


def serving_bulk_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the full latest snapshot as MySQL load lines, flagging oversized rows."""
    records = read_table(spark, data_dir, "raw_cards")
    target = new_scratch_path(spark, "bulk")
    return export_for_bulk_load(
        records, get_latest_snapshot_date(records), target, "cards"
    )
