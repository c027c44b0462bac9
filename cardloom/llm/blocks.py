"""Pairwise row comparison within blocks of bounded size, with large groups split into tiles."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from cardloom.llm.arrays import run_bounds

BlockFunction = Callable[[pa.RecordBatch, np.ndarray], pa.RecordBatch]


def assign_pair_blocks(
    df: DataFrame, group_col: str, member_col: str, num_buckets: Column
) -> DataFrame:
    """Hash each group into ``num_buckets`` buckets and assign a ``block`` to each bucket pair.

    Within a block, the rows of one bucket are flagged ``left`` and those of the other ``right``; a
    bucket paired with itself is both. Any two members of a group are compared in exactly one block.
    """
    num_buckets = num_buckets.cast("int")
    bucket = pmod(xxhash64(member_col, lit("part")), num_buckets).cast("int")
    other_bucket = col("_other")
    return df.withColumn("_other", explode(sequence(lit(0), num_buckets - 1))).select(
        *df.columns,
        xxhash64(
            group_col, least(bucket, other_bucket), greatest(bucket, other_bucket)
        ).alias("block"),
        (bucket <= other_bucket).alias("left"),
        (bucket >= other_bucket).alias("right"),
    )


def map_blocks(df: DataFrame, func: BlockFunction, schema: str) -> DataFrame:
    """Repartition by ``block`` and apply ``func`` to batches of complete blocks.

    The second argument to ``func`` holds each block's start offset, then the end of the last block.
    """

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pending = None
        for batch in batches:
            if pending is not None:
                batch = pa.concat_batches([pending, batch])
            bounds = run_bounds(batch["block"].to_numpy())[:-1]
            if len(bounds) > 1:
                yield func(batch[: bounds[-1]], bounds)
            pending = batch[bounds[-1] :]
        if pending is not None:
            yield func(pending, np.array([0, pending.num_rows]))

    return (
        df.repartition("block")
        .sortWithinPartitions("block")
        .mapInArrow(process_batches, schema)
    )
