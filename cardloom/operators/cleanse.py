"""Cleanse raw text exports and cast them to the warehouse and serving schemas without a shuffle."""

from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.types import ArrayType, DataType, IntegralType, StringType, StructType

from cardloom.functions.dates import partition_columns
from cardloom.functions.lists import (
    list_to_text,
    parse_list,
    split_list,
    unescape_list_literal,
)
from cardloom.functions.numbers import (
    lenient_integer,
    numeric_at_most,
    numeric_sort_key,
)
from cardloom.functions.text import flatten_newlines, stringify_nulls
from cardloom.schema import (
    CARD_FIELDS,
    DEFAULT_ID_CAP,
    LIST_FIELDS,
    FREE_TEXT_FIELDS,
    SERVING_CARD_SCHEMA,
    SERVING_TABLE_SCHEMA,
    WAREHOUSE_CARD_SCHEMA,
)

# Default collection item delimiter for Hive text tables.
HIVE_ITEM_SEPARATOR = "\x02"
# Sort key column that orders string ids numerically.
ID_KEY_COLUMN = "_id_key"


def select_existing_columns(
    df: DataFrame, names: Iterable[str] = CARD_FIELDS
) -> DataFrame:
    """Select the listed columns that exist, matching by exact name and preserving input order."""
    requested = set(names)
    return df.select(
        *(df[index] for index, name in enumerate(df.columns) if name in requested)
    )


def transform_columns(
    df: DataFrame, names: Iterable[str], transform: Callable[[Column], Column]
) -> DataFrame:
    """Apply ``transform`` to each listed column, skipping any missing from the input."""
    existing = set(df.columns)
    return df.withColumns(
        {name: transform(col(name)) for name in names if name in existing}
    )


def conform_schema(
    df: DataFrame, schema: StructType, keep: Sequence[str] = ()
) -> DataFrame:
    """Select the ``keep`` columns, followed by the ``schema`` columns cast to their target types.

    Columns are matched by exact name, and missing ones are filled with null. Strings are parsed
    into arrays or integers, arrays are serialized to JSON, and failed casts become null.
    """
    source_types = {field.name: field.dataType for field in df.schema}
    columns = [
        _cast_column(field.name, source_types.get(field.name), field.dataType)
        for field in schema
    ]
    return df.select(*keep, *columns)


def _cast_column(
    name: str, source_type: DataType | None, target_type: DataType
) -> Column:
    if source_type is None:
        return lit(None).cast(target_type).alias(name)
    column = col(name)
    if source_type.simpleString() == target_type.simpleString():
        return column
    if isinstance(source_type, StringType) and isinstance(target_type, ArrayType):
        return parse_list(column).alias(name)
    if isinstance(source_type, StringType) and isinstance(target_type, IntegralType):
        return lenient_integer(column, target_type).alias(name)
    if isinstance(source_type, ArrayType) and isinstance(target_type, StringType):
        return list_to_text(column).alias(name)
    return column.try_cast(target_type).alias(name)


def with_id_sort_key(df: DataFrame) -> DataFrame:
    """Add the numeric sort key for ``id`` unless the column already exists."""
    if ID_KEY_COLUMN in df.columns:
        return df
    return df.withColumn(ID_KEY_COLUMN, numeric_sort_key(col("id")))


def filter_by_id_cap(df: DataFrame, cap: int | None = DEFAULT_ID_CAP) -> DataFrame:
    """Keep rows whose string id is numeric and at most ``cap``, or all rows if ``cap`` is None.

    If the sort key is stored, as in ``layouts.ordered``, the filter is pushed down to the scan.
    """
    if cap is None:
        return df
    if ID_KEY_COLUMN in df.columns:
        return df.filter(col(ID_KEY_COLUMN) <= numeric_sort_key(lit(str(cap))))
    return df.filter(numeric_at_most(col("id"), cap))


def flatten_text_fields(raw_df: DataFrame) -> DataFrame:
    """Flatten newlines in the rules text and flavour text."""
    return transform_columns(raw_df, FREE_TEXT_FIELDS, flatten_newlines)


def cleanse(raw_df: DataFrame) -> DataFrame:
    """Flatten free-text fields and unescape lists that were quoted twice. Columns stay strings."""
    return transform_columns(
        flatten_text_fields(raw_df), LIST_FIELDS, unescape_list_literal
    )


def cleanse_legacy(raw_df: DataFrame) -> DataFrame:
    """Cleanse records to match the legacy Hive table, preserving its quirks for consumers.

    Null free-text values become the string ``None``, and lists are split only on Hive's item
    delimiter, so ``a,b`` is a single item.
    """
    cleansed_df = cleanse(transform_columns(raw_df, FREE_TEXT_FIELDS, stringify_nulls))
    return transform_columns(
        cleansed_df, LIST_FIELDS, lambda c: split_list(c, HIVE_ITEM_SEPARATOR)
    )


def with_partition_columns(df: DataFrame, day: Column | None = None) -> DataFrame:
    """Add partition columns derived from ``day``, which defaults to ``snapshot_date``."""
    return df.withColumns(
        partition_columns(col("snapshot_date") if day is None else day)
    )


def to_warehouse_schema(raw_df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Convert raw records to the warehouse schema: single-line text, arrays, 64-bit integers."""
    return conform_schema(flatten_text_fields(raw_df), WAREHOUSE_CARD_SCHEMA, keep)


def to_partitioned_warehouse_schema(
    raw_df: DataFrame, keep: Sequence[str] = ()
) -> DataFrame:
    """Apply ``to_warehouse_schema`` and append partition columns derived from ``snapshot_date``."""
    return with_partition_columns(
        to_warehouse_schema(raw_df, [*keep, "snapshot_date"])
    ).drop("snapshot_date")


def to_serving_schema(raw_df: DataFrame) -> DataFrame:
    """Convert raw records to the serving schema: lists as JSON strings, 32-bit integers."""
    typed_df = to_warehouse_schema(raw_df, ["snapshot_date"])
    return with_partition_columns(
        conform_schema(typed_df, SERVING_CARD_SCHEMA, ["snapshot_date"])
    ).drop("snapshot_date")


def export_for_serving(
    warehouse_df: DataFrame, cap: int | None = DEFAULT_ID_CAP
) -> DataFrame:
    """Filter warehouse rows by the id cap and cast them to the serving table schema."""
    return conform_schema(filter_by_id_cap(warehouse_df, cap), SERVING_TABLE_SCHEMA)
