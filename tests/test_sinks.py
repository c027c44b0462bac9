"""Tests for the file, catalog, stored table and database sinks, including write failures."""

from datetime import date

import pytest
from pyspark.sql.functions import col, raise_error, when
from pyspark.sql.types import StructType

from cardloom import workspace
from cardloom.operators.cleanse import with_partition_columns
from cardloom.sinks import catalog
from cardloom.sinks import database as jdbc
from cardloom.sinks.editions import publish, read_published
from cardloom.sinks.tables import BatchAppendTable, RowCountMismatchError, StoredTable
from cardloom.workspace import unique_name
from tests.helpers import assert_rows_equal, create_dataframe

DAY, NEXT_DAY = date(2024, 1, 5), date(2024, 1, 6)
ID_SCHEMA = StructType().add("id", "string")


def ids(spark, *values):
    return create_dataframe(spark, ID_SCHEMA, [(value,) for value in values])


def inject_row_failure(df):
    """Return the same rows, but raise an error when the row with id 'bad' is evaluated."""
    id_col = col("id")
    return df.withColumn(
        "id", when(id_col == "bad", raise_error("stop")).otherwise(id_col)
    )


def test_drop_table_rejects_managed_table(spark):
    table_name = unique_name("managed")
    ids(spark, "1").write.saveAsTable(table_name)
    with pytest.raises(ValueError, match="not an external table"):
        catalog.drop_table(spark, table_name)


def test_failed_overwrite_preserves_existing_rows(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path), ID_SCHEMA)
    assert_rows_equal(table.read(), [])
    table.overwrite(ids(spark, "old"))
    table.note({"note": "${env:HOME} it's tokens.csv"})
    with pytest.raises(Exception, match="stop"):
        table.overwrite(inject_row_failure(ids(spark, "new", "bad").repartition(2)))
    with pytest.raises(RowCountMismatchError):
        table.overwrite(ids(spark, "new"), expected_rows=2)

    reopened_table = StoredTable(spark, str(tmp_path), ID_SCHEMA)
    old_df = table.read()
    reopened_table.overwrite(ids(spark, "new"), expected_rows=1)
    assert reopened_table.notes == {"note": "${env:HOME} it's tokens.csv"}
    assert_rows_equal(old_df, [("old",)])
    assert_rows_equal(spark.newSession().table(table.name), [("new",)])


def test_replayed_batch_appends_only_missing_rows(spark, tmp_path):
    schema = "n int, part int"
    table = BatchAppendTable(spark, str(tmp_path), schema, ["part"])
    for rows, batch_id in [
        ([(1, 1)], 0),
        ([(1, 1), (2, -2)], 0),
        ([], 1),
        ([(1, 1)], 2),
    ]:
        table.append(create_dataframe(spark, schema, rows), batch_id)
    assert_rows_equal(table.read(), [(1, 1), (2, -2), (1, 1)])
    assert_rows_equal(table.read([-2]), [(2, -2)])
    table.overwrite(create_dataframe(spark, schema, [(3, 3)]))
    assert_rows_equal(table.read(), [(3, 3)])


def test_append_fails_when_table_is_missing_from_catalog(spark, tmp_path):
    table = BatchAppendTable(spark, str(tmp_path), ID_SCHEMA)
    table.append(ids(spark, "1"), 0)
    catalog.drop_table(spark, table.name)
    with pytest.raises(RuntimeError, match="does not know"):
        table.append(ids(spark, "2"), 1)


def test_read_published_ignores_incomplete_version(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        read_published(spark, str(tmp_path))
    first_version_df = publish(ids(spark, "old"), str(tmp_path))
    with pytest.raises(Exception, match="stop"):
        publish(
            inject_row_failure(ids(spark, "new", "bad").repartition(2)), str(tmp_path)
        )
    assert_rows_equal(read_published(spark, str(tmp_path)), [("old",)])
    publish(ids(spark, "new"), str(tmp_path))
    assert_rows_equal(
        read_published(spark, str(tmp_path)).union(first_version_df),
        [("new",), ("old",)],
    )


def test_partitions_are_overwritten_and_read_independently(spark, tmp_path):
    schema = "id string, day date"
    table = StoredTable(spark, str(tmp_path), schema, ["day"])
    table.overwrite(create_dataframe(spark, schema, [("old", DAY), ("kept", NEXT_DAY)]))
    untouched_files = table.read([NEXT_DAY]).inputFiles()
    table.overwrite_partitions(create_dataframe(spark, schema, [("new", DAY)]), [DAY])
    assert_rows_equal(table.read(), [("new", DAY), ("kept", NEXT_DAY)])
    with pytest.raises(ValueError, match="outside"):
        table.overwrite_partitions(
            create_dataframe(spark, schema, [("stray", NEXT_DAY)]), [DAY]
        )
    table.overwrite_partitions(create_dataframe(spark, schema, []), [DAY])
    assert table.read().inputFiles() == untouched_files
    assert_rows_equal(spark.table(table.name), [("kept", NEXT_DAY)])


def test_cluster_requires_shared_directory_and_jdbc_url(spark, monkeypatch):
    assert workspace.new_scratch_path(spark, "x").startswith(
        spark.conf.get("spark.checkpoint.dir")
    )
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    monkeypatch.setattr(workspace, "SHARED_FOLDER_SETTING", "spark.cardloom.unset")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    with pytest.raises(RuntimeError, match="all executors share"):
        workspace.new_scratch_path(spark, "x")
    with pytest.raises(RuntimeError, match="jdbc.url"):
        jdbc.Database.from_session(spark)
