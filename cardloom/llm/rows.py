"""Column expressions and DataFrame helpers shared by several operators."""

import string
from collections.abc import Sequence
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    lit,
    regexp_count,
    spark_partition_id,
    struct,
    translate,
    xxhash64,
)

from cardloom.workspace import materialize

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters only."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def word_count(text: Column) -> Column:
    """Count the words separated by ASCII whitespace, returning 0 for null."""
    return coalesce(regexp_count(text, lit(WORD_PATTERN)), lit(0)).cast("bigint")


def document_key() -> Column:
    """Build a document join key that handles null ids and ids shared by different texts.

    Keys sort by ``doc_id``, nulls last. Rows share a key only if both id and text are equal.
    """
    return struct(
        col("doc_id").isNull().alias("anonymous"),
        col("doc_id"),
        xxhash64("text").alias("content"),
    )


def pack_row(rows: DataFrame, **extra_cols: Column) -> DataFrame:
    """Pack the input columns into a ``row`` struct and add ``extra_cols`` without name clashes."""
    return rows.select(
        struct("*").alias("row"),
        *(column.alias(name) for name, column in extra_cols.items())
    )


def unpack_row(rows: DataFrame, **fields: Column) -> DataFrame:
    """Expand the ``row`` struct into top-level columns, adding or replacing ``fields``."""
    row = col("row")
    for name, column in fields.items():
        row = row.withField(name, column)
    return rows.select(row.alias("row")).select("row.*")


def create_lookup_table(spark: SparkSession, **columns: pa.Array) -> DataFrame:
    """Create a DataFrame from in-memory Arrow arrays, with a broadcast join hint."""
    return broadcast(spark.createDataFrame(pa.table(columns)))


def with_prefix_sum(
    rows: DataFrame, order_by: Sequence[str], weight_col: str
) -> tuple[DataFrame, int]:
    """Add ``before``, the exclusive prefix sum of ``weight_col``, and also return the grand total.

    Rows are range-partitioned and summed in parallel; one sum per partition is collected.
    """
    partitioned_df = rows.repartitionByRange(*order_by).withColumn(
        "_range", spark_partition_id()
    )
    partitioned_df = materialize(partitioned_df, "ranges")
    partition_sums = dict(
        sorted(partitioned_df.groupBy("_range").sum(weight_col).collect())
    )
    *offsets, total = accumulate(partition_sums.values(), initial=0)
    offsets_df = create_lookup_table(
        rows.sparkSession,
        _range=pa.array(partition_sums, pa.int32()),
        _offset=pa.array(offsets, pa.int64()),
    )
    window = (
        Window.partitionBy("_range")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    prefix_sum = col("_offset") + F.sum(weight_col).over(window) - col(weight_col)
    return (
        partitioned_df.join(offsets_df, "_range").select(
            *rows.columns, prefix_sum.alias("before")
        ),
        total,
    )
