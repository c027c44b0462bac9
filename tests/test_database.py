"""Tests for JDBC loads that retry only failed partitions, and for balanced index-range reads."""

from dataclasses import replace

import pytest
from pyspark.sql.functions import col

from cardloom.sinks import database as jdbc
from cardloom.sinks.tables import RowCountMismatchError


@pytest.fixture
def database(spark):
    return replace(jdbc.Database.embedded(spark), part_rows=10, batch_size=10)


def ranked(spark, num_rows, rank_expr="id"):
    name_expr = "repeat('x', CAST(pmod(hash(id), 50) AS int)) AS name"
    return spark.range(0, num_rows, 1, 1).selectExpr(
        "id", name_expr, f"CAST({rank_expr} AS int) AS edhrecRank"
    )


def twice(df, partition_filter):
    return df.union(df.filter(partition_filter))


def duplicate_half_of_partition(df, partition_filter):
    half_df = df.filter(partition_filter & (col("load_row") % 2 == 0))
    return df.filter(~partition_filter).union(half_df).union(half_df)


def drop_partition(df, partition_filter):
    return df.filter(~partition_filter)


def test_missing_partition_preserves_existing_rows_and_drops_staging_table(
    spark, database, monkeypatch
):
    jdbc.jdbc_truncate_reload(ranked(spark, 3), database, "cards")
    monkeypatch.setattr(jdbc._StagingArea, "_send", lambda staging, partitions: None)
    with pytest.raises(RowCountMismatchError, match="did not arrive"):
        jdbc.jdbc_truncate_reload(ranked(spark, 5), database, "cards")
    with jdbc.transaction(spark, database) as txn:
        assert txn.numbers("SELECT COUNT(*) FROM cards") == [(3,)]
        assert txn.numbers(
            "SELECT COUNT(*) FROM SYS.SYSTABLES WHERE TABLETYPE = 'T'"
        ) == [(1,)]
