"""Tests that exiting a Scratch scope deletes its own intermediate tables and nothing else."""

from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark import cloudpickle

from cardloom import storage
from cardloom.streaming.runner import run_available_now, for_each_batch
from cardloom.workspace import Scratch, materialize, new_scratch_path


def is_stored(table):
    return storage.exists(table.sparkSession, table.inputFiles()[0])


def test_scratch_scope_deletes_only_its_own_tables(spark):
    df = spark.range(3)
    output_path = new_scratch_path(spark, "output")
    preexisting_df = materialize(df)
    with Scratch() as scope, ThreadPoolExecutor(1) as executor:
        scoped_df = materialize(preexisting_df)
        superseded_df = materialize(df)
        other_thread_df = executor.submit(materialize, df).result()
        scoped_df.write.parquet(output_path)
        scope.retire(superseded_df, preexisting_df, spark.read.parquet(output_path))
        assert is_stored(scoped_df) and not is_stored(superseded_df)
    assert not is_stored(scoped_df)
    assert (
        preexisting_df.count()
        == other_thread_df.count()
        == spark.read.parquet(output_path).count()
        == 3
    )


def test_keep_transfers_table_to_enclosing_scope(spark):
    with pytest.raises(ZeroDivisionError), Scratch() as outer_scope:
        with Scratch() as inner_scope:
            intermediate_df, result_df = (
                inner_scope.keep(materialize(spark.range(size))) for size in (2, 3)
            )
        assert intermediate_df.count() == 2
        outer_scope.keep(result_df)
        raise ZeroDivisionError
    assert not is_stored(intermediate_df)
    assert result_df.count() == 3


def test_materialize_is_picklable_inside_scratch_scope(spark):
    with Scratch():
        materialize(spark.range(1))
        assert cloudpickle.dumps(materialize)


def test_stream_deletes_intermediate_tables_after_each_batch(spark, tmp_path):
    def process_batch(batch_df, _):
        tables.append(materialize(batch_df))
        stored_counts.append(sum(map(is_stored, tables)))

    tables, stored_counts = [], []
    spark.range(0, 9, 1, 3).write.parquet(f"{tmp_path}/in")
    reader = spark.readStream.schema("id long").option("maxFilesPerTrigger", 1)
    run_available_now(
        for_each_batch(reader.parquet(f"{tmp_path}/in"), str(tmp_path), process_batch)
    )
    assert stored_counts == [1, 1, 1]
    assert not any(map(is_stored, tables))
