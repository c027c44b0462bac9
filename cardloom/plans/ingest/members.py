"""Load each CSV member of the export into its own table, with additive schema evolution.

Each table's directory is named after a hash of the member name, and its physical columns are
``c0``, ``c1`` and so on. The original column names, which may differ only in case, are stored with
the member name in the table metadata (``notes``). A single job parses and writes all members, after
which each table is repointed to its own partition directories.
"""

import hashlib
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    broadcast,
    coalesce,
    col,
    count,
    explode,
    inline,
    length,
    lit,
    when,
)

from cardloom import storage
from cardloom.sinks.reports import write_report
from cardloom.sinks.tables import StoredTable, list_written_partitions
from cardloom.sources.archives import UNREADABLE, archive_extract, distinct_archives
from cardloom.sources.content import CHUNK_BYTES
from cardloom.sources.csv_files import parse_csv_header, scan_csv_files
from cardloom.sources.multiline import whole_records
from cardloom.sources.tables import read_table, list_snapshot_dates
from cardloom.workspace import (
    empty_dataframe,
    materialize,
    new_scratch_path,
    unique_name,
)

# Limit on (member, column name) pairs, which are all collected to the driver to build the schemas.
MAX_COLUMNS = 100_000

_CELLS = "member string, snapshot_date date, column_name string, value string"


def _places(num_columns: int) -> list[str]:
    return [f"c{index}" for index in range(num_columns)]


def _table(
    spark: SparkSession, root: str, key: str, num_columns: int = 0
) -> StoredTable:
    schema = ", ".join(
        ["snapshot_date date", *(f"{name} string" for name in _places(num_columns))]
    )
    return StoredTable(spark, f"{root}/tables/{key}", schema, ["snapshot_date"])


def get_member_tables(
    spark: SparkSession, root: str
) -> dict[str, tuple[StoredTable, list[str]]]:
    """Map each member to its stored table and that table's original column names."""
    tables = {}
    for key in storage.find(spark, f"{root}/tables", "*"):
        if metadata := _table(spark, root, key).notes:
            names = [
                metadata[physical_col] for physical_col in _places(len(metadata) - 1)
            ]
            tables[metadata["member"]] = _table(spark, root, key, len(names)), names
    return tables


def _extract_csv_members(
    downloads: DataFrame, root: str, chunk_bytes: int
) -> DataFrame:
    """Extract each CSV member as ``content``; large ones span several rows, each with the header."""
    chunks = archive_extract(
        distinct_archives(downloads),
        last_only=True,
        chunk_bytes=chunk_bytes,
        whole_lines=True,
    )
    is_unreadable = col("problem") == UNREADABLE
    chunks = materialize(
        chunks.filter(col("member").endswith(".csv") | is_unreadable), "members"
    )
    report = chunks.filter(is_unreadable).select("archive_id", "snapshot_date")
    write_report(report, f"{root}/unreadable", lit(True), "archives are unreadable")

    key_cols = ["archive_id", "snapshot_date", "member"]
    is_single_chunk = (col("offset") == 0) & col("md5").isNotNull()
    files = chunks.filter(is_single_chunk).select(*key_cols, "content")
    partial_chunks = chunks.filter(col("problem").isNull() & ~is_single_chunk)
    return (
        files
        if partial_chunks.isEmpty()
        else files.union(whole_records(partial_chunks, key_cols))
    )


def _merge_member_schemas(files: DataFrame, root: str) -> dict[str, list[str]]:
    """Map each member to its table's existing columns, followed by any new ones in the files."""
    header_cols = files.select(
        "member", explode(parse_csv_header(col("content"))).alias("name")
    )
    member_columns = header_cols.dropna().distinct().limit(MAX_COLUMNS + 1).collect()
    if len(member_columns) > MAX_COLUMNS:
        raise ValueError(f"the archives have more than {MAX_COLUMNS} different columns")
    tables = get_member_tables(files.sparkSession, root)
    schemas = {
        member: dict.fromkeys(existing_cols)
        for member, (_, existing_cols) in tables.items()
    }
    for member, name in sorted(member_columns):
        schemas.setdefault(member, {})[name] = None
    return {member: list(names) for member, names in schemas.items()}


def load_members(
    downloads: DataFrame, root: str, chunk_bytes: int = CHUNK_BYTES
) -> None:
    """Overwrite the downloads' date partitions in every CSV member's table, existing or new.

    Identical archives are deduplicated per day. Unreadable ones are listed in ``root/unreadable``.
    """
    spark = downloads.sparkSession
    days = list_snapshot_dates(downloads)
    files = _extract_csv_members(downloads, root, chunk_bytes)
    if not (schemas := _merge_member_schemas(files, root)):
        return
    table_keys = {
        member: f"m{hashlib.sha256(member.encode()).hexdigest()}" for member in schemas
    }
    lookup = {
        "member": list(schemas),
        "key": list(table_keys.values()),
        "names": list(schemas.values()),
    }
    with_schema = files.join(
        broadcast(spark.createDataFrame(pa.table(lookup))), "member"
    )
    physical_cols = _places(max(map(len, schemas.values())))
    partition_cols = ["key", "snapshot_date"]
    load_path = f"{root}/{unique_name('load')}"
    records = scan_csv_files(with_schema, physical_cols, named_by=col("names")).select(
        *partition_cols, *physical_cols
    )
    records.write.partitionBy(*partition_cols).parquet(load_path)

    partition_paths = {key: {} for key in table_keys.values()}
    for (key, day), path in list_written_partitions(
        spark, load_path, partition_cols
    ).items():
        partition_paths[key][(day,)] = path
    for member, names in schemas.items():
        table = _table(spark, root, table_keys[member], len(names))
        table.note({"member": member, **dict(zip(physical_cols, names))})
        table.repoint(partition_paths[table_keys[member]], days)


def profile_member_tables(spark: SparkSession, root: str) -> DataFrame:
    """Compute row, non-null, distinct and character counts per member, day and column."""
    unpivoted_dfs = [empty_dataframe(spark, _CELLS)]
    for member, (table, names) in get_member_tables(spark, root).items():
        name_value_pairs = arrays_zip(lit(names), array(*_places(len(names))))
        unpivoted_dfs.append(
            table.read().select(lit(member), "snapshot_date", inline(name_value_pairs))
        )
    value = col("value")
    frequency = col("count")
    group_cols = ["member", "snapshot_date", "column_name"]
    return (
        reduce(DataFrame.union, unpivoted_dfs)
        .groupBy(*group_cols, value)
        .count()
        .groupBy(*group_cols)
        .agg(
            F.sum(frequency).alias("records"),
            F.sum(when(value.isNotNull(), frequency).otherwise(0)).alias("filled"),
            count(value).alias("distinct_values"),
            F.sum(frequency * coalesce(length(value), lit(0))).alias("chars"),
        )
    )


def archive_tables_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each CSV member of all downloads into its own table, and profile the tables."""
    root = new_scratch_path(spark, "members")
    load_members(read_table(spark, data_dir, "card_archives", spread=True), root)
    return profile_member_tables(spark, root)
