"""Helpers for replaying stored tables as streams and running jobs over all available data."""

import math
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from cardloom import storage
from cardloom.sources.tables import TASK_BYTES, read_table, get_table_path
from cardloom.workspace import Scratch, new_scratch_path

ARRIVAL_COLUMNS = {
    "card_archives": "fetched_at",
    "raw_files": "landed_at",
    "raw_cards": "landed_at",
    "api_requests": "logged_at",
}

# Splitting a table below this file size only adds files without speeding up the batches.
MIN_FILE_BYTES = 512 * 1024


def replay_table(
    spark: SparkSession, data_dir: str, name: str, num_batches: int = 3
) -> DataFrame:
    """Read an input table as a stream of approximately ``num_batches`` micro-batches.

    A table with enough files is streamed in place. Otherwise it is first range-partitioned by
    arrival time into enough files for each batch to use all cores.
    """
    df = read_table(spark, data_dir, name)
    path = get_table_path(data_dir, name)
    num_files = len(df.inputFiles())
    if num_files < num_batches:
        batch_bytes = storage.get_disk_usage(spark, path)[1] // num_batches
        parallelism = min(
            spark.sparkContext.defaultParallelism, batch_bytes // MIN_FILE_BYTES
        )
        num_files = num_batches * max(1, parallelism, batch_bytes // TASK_BYTES)
        path = new_scratch_path(spark, "arrivals")
        df.repartitionByRange(num_files, ARRIVAL_COLUMNS[name]).write.parquet(path)
    reader = spark.readStream.option(
        "maxFilesPerTrigger", math.ceil(num_files / num_batches)
    )
    return reader.schema(df.schema).parquet(path)


def for_each_batch(
    stream_df: DataFrame, root: str, process_batch: Callable[[DataFrame, int], None]
) -> DataStreamWriter:
    """Return a writer that calls ``process_batch`` per micro-batch and checkpoints under ``root``.

    Intermediate tables are deleted after each batch, so scratch usage does not grow over time.
    """

    def process_with_cleanup(batch_df: DataFrame, batch_id: int) -> None:
        with Scratch():
            process_batch(batch_df, batch_id)

    writer = stream_df.writeStream.option("checkpointLocation", f"{root}/_checkpoint")
    return writer.foreachBatch(process_with_cleanup)


def run_available_now(writer: DataStreamWriter) -> None:
    """Process all data that has arrived since the last checkpoint, then stop."""
    writer.trigger(availableNow=True).start().awaitTermination()
