"""Row numbering and top-k selection that avoid sending an entire group to a single task."""

from collections.abc import Sequence
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    desc,
    monotonically_increasing_id,
    row_number,
    shiftright,
    spark_partition_id,
)

from cardloom.workspace import materialize

# monotonically_increasing_id stores the row's offset within its partition in the lower 33 bits.
_ROW_OFFSET_BITS = 33


def top_k(
    rows: DataFrame, by: Sequence[str], order: Sequence[Column | str], k: int | None
) -> DataFrame:
    """Return the first ``k`` rows of each group with their 1-based ``position``.

    Spark also applies the limit map-side (for ``k`` up to ``windowGroupLimitThreshold``), so a
    skewed group shuffles at most ``k`` rows per input partition.
    """
    window = Window.partitionBy(*by).orderBy(*order)
    ranked_df = rows.withColumn("position", row_number().over(window))
    return ranked_df if k is None else ranked_df.filter(col("position") <= k)


def top_k_with_match_count(
    rows: DataFrame, by: Sequence[str], order: Sequence[Column | str], k: int | None
) -> DataFrame:
    """Return ``top_k`` for non-null keys, with each group's total row count as ``matches``."""
    counts_df = rows.groupBy(*by).agg(count("*").alias("matches"))
    return top_k(rows, by, order, k).join(counts_df, list(by))


def latest(
    rows: DataFrame, by: Sequence[str], order: Sequence[str] = ("row_id",)
) -> DataFrame:
    """Deduplicate on ``by``, keeping the row with the highest values in the ``order`` columns."""
    return top_k(rows, by, [desc(name) for name in order], 1).drop("position")


def get_latest_per_day_and_id(records_df: DataFrame) -> DataFrame:
    """Return the record with the highest ``row_id`` for each snapshot date and non-null id."""
    return latest(records_df.filter(col("id").isNotNull()), ["id", "snapshot_date"])


def range_partition_and_sort(
    rows: DataFrame, order: Sequence[Column | str]
) -> DataFrame:
    """Sort globally, breaking ties by input partition so large runs of equal keys are split too."""
    tagged_df = rows.withColumn("_origin", spark_partition_id())
    return tagged_df.orderBy(*order, "_origin").drop("_origin")


def with_global_row_number(
    rows: DataFrame, order: Sequence[Column | str], keep: Sequence[str] | None = None
) -> tuple[DataFrame, int]:
    """Return the rows with a global 1-based ``position``, along with the total row count.

    Rows are range-partitioned, sorted and materialized with their index within the partition. Only
    the partition sizes are collected, to compute each partition's offset. If ``keep`` lists
    columns, only those are materialized and returned.
    """
    keep = keep or rows.columns
    sorted_df = range_partition_and_sort(rows, order)
    indexed_df = materialize(
        sorted_df.select(*keep, monotonically_increasing_id().alias("_place")), "sorted"
    ).withColumn("_range", shiftright("_place", _ROW_OFFSET_BITS))
    partition_sizes = dict(sorted(indexed_df.groupBy("_range").count().collect()))
    *start_offsets, total_rows = accumulate(partition_sizes.values(), initial=0)
    offsets = pa.table(
        {
            "_range": pa.array(partition_sizes, pa.int64()),
            "_offset": pa.array(start_offsets, pa.int64()),
        }
    )
    position = col("_offset") + col("_place") % (1 << _ROW_OFFSET_BITS) + 1
    joined_df = indexed_df.join(
        broadcast(rows.sparkSession.createDataFrame(offsets)), "_range"
    )
    return joined_df.select(position.alias("position"), *keep), total_rows
