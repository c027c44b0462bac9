"""Tests for the warehouse table definition: catalog persistence, per-run refresh and crash recovery."""

import json
import os
import subprocess
import sys
from datetime import date
from pathlib import Path

import pytest
from pyspark.sql.types import StructType

from cardloom import cli
from cardloom.operators.cleanse import to_warehouse_schema
from cardloom.plans.warehouse import loading
from cardloom.schema import TEXT_CARD_SCHEMA, WAREHOUSE_TABLE_SCHEMA
from cardloom.sinks import catalog
from cardloom.sinks.database import Database
from cardloom.workspace import unique_name
from tests.helpers import assert_rows_equal, create_dataframe, get_executed_plan
from tests.test_ingest import put

OUTDATED_SCHEMA = StructType().add("id", "string").add("name", "string")


@pytest.fixture
def table():
    return unique_name("cards")


@pytest.fixture
def expose(spark, tmp_path, table):
    """Return a function that publishes one card (id = day) and returns the ids visible to a new session."""

    def publish_and_read_ids(day, fmt="parquet", **options):
        cards_df = to_warehouse_schema(
            create_dataframe(
                spark, TEXT_CARD_SCHEMA, [{"id": str(day), "colors": "W,U"}]
            )
        )
        loading.publish_daily_partition(
            cards_df, date(2024, 1, day), f"{tmp_path}/a b", table, fmt=fmt, **options
        )
        published_df = spark.newSession().table(table)
        assert (
            published_df.schema.simpleString() == WAREHOUSE_TABLE_SCHEMA.simpleString()
        )
        rows = published_df.collect()
        assert all(row.colors == ["W", "U"] for row in rows)
        return sorted(int(row.id) for row in rows)

    return publish_and_read_ids


def test_format_change_drops_previous_format_tables(spark, expose, table):
    for day, fmt in enumerate(["csv", "csv", "parquet", "csv"], start=1):
        assert expose(day, fmt) == [day]
        assert spark.catalog.tableExists(f"{table}_text") == (fmt == "csv")
    with pytest.raises(ValueError, match="cannot be kept"):
        expose(5, "parquet", keep_history=True)
    assert expose(5, "csv", keep_history=True) == [4, 5]
    filtered_df = spark.newSession().sql(
        f"SELECT * FROM {table} WHERE partition_day = 4 AND id = '4'"
    )
    assert "(1 paths)" in get_executed_plan(
        filtered_df
    ) and "EqualTo(id,4)" in get_executed_plan(filtered_df)


def test_history_survives_table_replacement_interrupted_after_drop(
    spark, expose, table, monkeypatch
):
    def raise_interrupted(*args):
        raise InterruptedError

    expose(1)
    locations = catalog.get_partition_locations(spark, table)
    catalog.replace_external_table(
        spark, table, OUTDATED_SCHEMA, f"{locations[date(2024, 1, 1)]}_old", locations
    )
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(catalog, "_rename", raise_interrupted)
        expose(2, keep_history=True)
    assert expose(3, keep_history=True) == [1, 2, 3]


def test_existing_managed_table_is_renamed_without_data_loss(spark, expose, table):
    create_dataframe(spark, OUTDATED_SCHEMA, [("mine", None)]).write.saveAsTable(table)
    spark.range(1).createTempView(table)
    assert expose(1, "csv") == [1] and spark.table(table).first().id == "1"
    (retired_table,) = spark.sql(f"SHOW TABLES LIKE '{table}_retired*'").collect()
    assert_rows_equal(spark.table(retired_table.tableName), [("mine", None)])


def test_cli_migrate_index_and_query_commands(spark, tmp_path, table, capsys):
    def run_cli(command):
        cli.main(command.split())
        return capsys.readouterr().out

    put(
        tmp_path / "runs/2023/12/01/a.csv",
        b"id#name#colors\n10#Spring#W,U\n9#Ore#\\N\n",
    )
    root_args = f"--source-root {tmp_path}/runs --warehouse-root {tmp_path}/warehouse"
    index_args = f"--index-root {tmp_path}/index"
    assert (
        run_cli(f"migrate {root_args} --warehouse-table {table}")
        == "2 cards of 1 days migrated\n"
    )
    assert (
        run_cli(f"index {index_args} --warehouse-table {table}") == "2 cards indexed\n"
    )
    assert "Spring" in run_cli(f"find name RING {index_args}") and "Ore" in run_cli(
        f"find id 9 {index_args}"
    )
    assert json.loads(run_cli(f"suggest name R --count 1 {index_args}")) == [
        {"value": "Ore", "cards": 1}
    ]
    cursor = json.loads(run_cli(f"page --page-size 1 {index_args}"))["next"]
    (card,) = json.loads(run_cli(f"page --cursor={cursor} {index_args}"))["cards"]
    assert (card["id"], card["colors"]) == ("10", ["W", "U"])
