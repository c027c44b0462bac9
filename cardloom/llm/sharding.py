"""Shard a corpus by clustering its metadata along a Hilbert curve.

Rows that are close on the curve are close in every dimension, so each file covers a narrow range
of each, and a filter on any dimension can skip most files using Parquet statistics. The layout is
computed from the metadata alone; the texts are shuffled only once, into their output files.
"""

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    count,
    expr,
    floor,
    lit,
    octet_length,
    pmod,
    row_number,
    shiftleft,
    shiftrightunsigned,
    size,
    xxhash64,
)

from cardloom.llm.rows import pack_row, create_lookup_table, unpack_row, with_prefix_sum
from cardloom.session import get_shuffle_partitions
from cardloom.workspace import materialize

BITS_PER_DIMENSION = 6
RANGE_BYTES = 128 * 1024 * 1024
ROW_OVERHEAD_BYTES = 16

# Sort key layout, from high to low bits: Hilbert index, text hash, id hash.
_ID_BITS = 16
_MAX_CURVE_BITS = 36


def estimate_row_bytes(text: Column) -> Column:
    """Estimate row size as the text's UTF-8 byte length (0 for null) plus a fixed overhead."""
    return coalesce(octet_length(text), lit(0)).cast("bigint") + ROW_OVERHEAD_BYTES


def hilbert_index(coords: Sequence[np.ndarray], bits: int) -> np.ndarray:
    """Compute the Hilbert index of points with ``bits`` bits per coordinate (Skilling, 2004)."""
    axes = [np.array(axis, np.int64) for axis in coords]
    for level in range(bits - 1, 0, -1):
        low_mask = (1 << level) - 1
        for axis in axes:
            is_reflected = (axis >> level) & 1 == 1
            swap_mask = np.where(is_reflected, 0, (axes[0] ^ axis) & low_mask)
            axes[0] ^= np.where(is_reflected, low_mask, swap_mask)
            axis ^= swap_mask
    index, parity = np.zeros((2, len(axes[0])), np.int64)
    for level in range(bits - 1, -1, -1):
        for axis in axes:
            parity ^= (axis >> level) & 1
            index = index << 1 | parity
    return index


def _compute_cell_bounds(metadata_df: DataFrame, col_name: str, bits: int) -> list:
    """Return the lower bound of each equal-frequency cell after the first."""
    counts_df = metadata_df.filter(col(col_name).isNotNull()).groupBy(col_name).count()
    ranked_df, total = with_prefix_sum(counts_df, [col_name], "count")
    cell = floor((col("before") + col("count") / 2) * 2**bits / max(total, 1))
    bounds = []
    for cell_id, lower_bound in sorted(
        ranked_df.groupBy(cell).agg(F.min(col_name)).collect()
    ):
        bounds += [lower_bound] * (cell_id - len(bounds))
    return bounds


def _sort_key(bounds: dict[str, list], bits: int) -> Column:
    """Build a sort key from the Hilbert index, with text and id hashes as tiebreakers.

    The text hash keeps identical texts together; the id hash lets large groups of them be split.
    """
    tiebreaker_bits = 63 - bits * len(bounds)

    def bucketize(col_name: str) -> Column:
        if not bounds[col_name]:
            return lit(0)
        return size(
            F.filter(lit(bounds[col_name]), lambda bound: bound <= col(col_name))
        )

    def encode_key(tiebreaker: pa.Array, *coords: pa.Array) -> pa.Array:
        index = hilbert_index([axis.to_numpy() for axis in coords], bits)
        return pa.array(index << tiebreaker_bits | tiebreaker.to_numpy())

    content_hash = shiftrightunsigned("content", 64 - tiebreaker_bits + _ID_BITS)
    tiebreaker = shiftleft(content_hash, _ID_BITS) + pmod(
        xxhash64("doc_id"), 1 << _ID_BITS
    )
    return arrow_udf(encode_key, "bigint")(tiebreaker, *map(bucketize, bounds))


def _compute_key_ranges(
    metadata_df: DataFrame, key: Column, run_bytes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Split the keys into ranges of similar byte size; return their start keys and row counts."""
    key_stats = metadata_df.select(key.alias("key"), "size").groupBy("key")
    key_stats = key_stats.agg(count("*").alias("rows"), F.sum("size").alias("size"))
    cumulative_df, total_bytes = with_prefix_sum(key_stats, ["key"], "size")
    target_bytes = max(
        1,
        min(
            run_bytes,
            math.ceil(total_bytes / get_shuffle_partitions(metadata_df.sparkSession)),
        ),
    )
    ranges_df = cumulative_df.groupBy(floor(col("before") / target_bytes)).agg(
        F.min("key"), F.sum("rows")
    )
    _, start_keys, counts = (
        np.array(sorted(ranges_df.collect()), np.int64).reshape(-1, 3).T
    )
    return start_keys, counts


def assign_shards(
    docs: DataFrame,
    dimensions: Sequence[Column | str],
    shards: int,
    bits: int = BITS_PER_DIMENSION,
    run_bytes: int = RANGE_BYTES,
) -> DataFrame:
    """Assign each row a ``shard`` and a ``slot`` within it, both zero-based in Hilbert order.

    Shards are contiguous segments of the curve whose row counts differ by at most one. Each
    dimension, of any orderable type, is bucketed by exact quantiles into ``2**bits`` cells, with
    nulls in the first. Identical texts are adjacent within a cell, but large groups of them are
    split like any other rows. Duplicate rows each get a slot, and some shards are empty if there
    are fewer rows than shards. Input columns named ``shard`` or ``slot`` are replaced. The driver
    collects one row per key range of about ``run_bytes``, and each task sorts one such range.
    """
    if shards < 1 or not 0 < bits * len(dimensions) <= _MAX_CURVE_BITS:
        raise ValueError(
            f"there must be a shard, and from 1 to {_MAX_CURVE_BITS} bits of curve"
        )
    axes = {
        f"axis{n}": col(d) if isinstance(d, str) else d
        for n, d in enumerate(dimensions)
    }
    text = col("text")
    packed_df = pack_row(
        docs,
        doc_id=col("doc_id"),
        content=xxhash64(text),
        size=estimate_row_bytes(text),
        **axes,
    )
    metadata_df = materialize(packed_df.drop("row"), "metadata")
    key = _sort_key(
        {name: _compute_cell_bounds(metadata_df, name, bits) for name in axes}, bits
    )
    start_keys, counts = _compute_key_ranges(metadata_df, key, run_bytes)

    def find_range_ids(keys: pa.Array) -> pa.Array:
        return pa.array(
            np.searchsorted(start_keys, keys.to_numpy(), side="right") - 1, pa.int32()
        )

    range_id = arrow_udf(find_range_ids, "int")(key)
    range_ids = pa.array(range(len(counts)), pa.int32())
    offsets = pa.array(np.cumsum(counts) - counts)
    range_window = Window.partitionBy("run").orderBy("key", "content", "doc_id")
    ranked_df = (
        packed_df.select(
            "row", "content", "doc_id", key.alias("key"), range_id.alias("run")
        )
        # Hash partitioning would give some tasks several ranges and others none.
        .repartitionById(max(len(counts), 1), "run")
        .join(
            create_lookup_table(docs.sparkSession, run=range_ids, before=offsets),
            "run",
            "left",
        )
        .select(
            "row", (col("before") + row_number().over(range_window) - 1).alias("place")
        )
    )
    total = max(int(counts.sum()), 1)
    shard = f"(place * {shards}L div {total}L)"
    slot = f"place - ({shard} * {total}L + {shards - 1}L) div {shards}L"
    return unpack_row(ranked_df, shard=expr(shard).cast("int"), slot=expr(slot))


def write_shards(
    docs: DataFrame,
    path: str,
    dimensions: Sequence[Column | str],
    shards: int,
    **options,
) -> DataFrame:
    """Write the output of ``assign_shards`` to the new directory ``path`` and read it back.

    Each shard is a ``shard=N`` partition of Parquet files in slot order. Empty input writes no
    partitions.
    """
    sharded_df = assign_shards(docs, dimensions, shards, **options)
    writer = sharded_df.sortWithinPartitions("shard", "slot").write.option(
        "compression", "zstd"
    )
    writer.partitionBy("shard").parquet(path)
    return docs.sparkSession.read.schema(sharded_df.schema).parquet(path)
