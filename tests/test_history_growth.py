"""Scalability tests: history loads shuffle full card rows once and deduplicate hot keys first."""

import re
from datetime import date

import pytest
from pyspark.sql.functions import col

from cardloom.operators.joins import MIN_HOT_KEY_ROWS
from cardloom.plans.history import versions
from cardloom.sinks.tables import StoredTable
from cardloom.sources.tables import TABLE_SCHEMAS
from tests.helpers import assert_rows_equal, create_dataframe

DAYS = [date(2024, 1, day) for day in (1, 2, 4, 5, 6)]


def create_snapshots_df(spark, rows):
    """Build a raw_cards DataFrame from (id, snapshot_date, name) tuples, assigning row_id in input order."""
    fields = "row_id", "id", "snapshot_date", "name"
    cards = [dict(zip(fields, (row_id, *row))) for row_id, row in enumerate(rows)]
    return create_dataframe(spark, TABLE_SCHEMAS["raw_cards"], cards)


def read_validity_periods(table):
    return versions.read_history(table).select(
        "id", "version", "valid_from", "valid_to", "name"
    )


def test_full_card_rows_are_shuffled_once(
    spark, tmp_path, monkeypatch, capsys, as_if_large
):
    def write_spy(table, df, label):
        df.explain("formatted")
        exchange_inputs = re.findall(
            r"\) Exchange\nInput \[\d+\]: (.*)", capsys.readouterr().out
        )
        shuffle_counts.append(
            sum(
                bool(re.search(r"\b(text|card|old)#", columns))
                for columns in exchange_inputs
            )
        )
        return original_write(table, df, label)

    original_write = StoredTable._write
    shuffle_counts = []
    monkeypatch.setattr(StoredTable, "_write", write_spy)
    snapshots_df = create_snapshots_df(spark, [("1", day, "a") for day in DAYS])
    table = versions.get_version_table(spark, str(tmp_path))
    versions.rebuild_history(
        snapshots_df.filter(snapshots_df.snapshot_date < DAYS[-1]), table
    )
    versions.merge_snapshot(snapshots_df, DAYS[-1], table)
    # A merge shuffles two inputs: the daily snapshot and the open versions.
    assert shuffle_counts == [1, 2]


def test_hot_key_is_deduplicated_before_repartitioning_by_id(spark, tmp_path):
    rows = [("hot", day, str(n)) for day in DAYS[:2] for n in range(MIN_HOT_KEY_ROWS)]
    snapshots_df = create_snapshots_df(spark, [*rows, ("1", DAYS[0], "a")])
    assert versions._repartition_by_id(snapshots_df).count() == 3
    table = versions.get_version_table(spark, str(tmp_path))
    versions.rebuild_history(snapshots_df, table)
    assert_rows_equal(
        read_validity_periods(table),
        [("hot", 1, DAYS[0], None, rows[-1][2]), ("1", 1, *DAYS[:2], "a")],
    )


@pytest.mark.parametrize("merged_days", [0, 1])
def test_rebuild_and_merge_agree_on_nulls_duplicates_and_gaps(
    spark, tmp_path, merged_days
):
    rows = [("blank", day, None) for day in DAYS[:2]] + [(None, DAYS[2], "a")]
    rows += [("1", DAYS[0], "superseded"), ("1", DAYS[0], "a"), ("1", DAYS[1], "a")]
    rows += [("1", DAYS[3], "a"), ("1", DAYS[4], ""), ("blank", DAYS[4], None)]
    snapshots_df = create_snapshots_df(
        spark, [*rows, ("", DAYS[3], "a"), ("", DAYS[4], "a")]
    )
    snapshots_df = snapshots_df.union(snapshots_df)
    table = versions.get_version_table(spark, str(tmp_path))
    versions.rebuild_history(snapshots_df.limit(0), table)
    assert_rows_equal(read_validity_periods(table), [])
    split_index = len(DAYS) - merged_days
    versions.rebuild_history(
        snapshots_df.filter(col("snapshot_date").isin(DAYS[:split_index])), table
    )
    for day in DAYS[split_index:]:
        versions.merge_snapshot(snapshots_df, day, table)
    expected_rows = [
        ("blank", 1, DAYS[0], DAYS[2], None),
        ("blank", 2, DAYS[4], None, None),
        ("1", 1, DAYS[0], DAYS[2], "a"),
        ("1", 2, DAYS[3], DAYS[4], "a"),
        ("1", 3, DAYS[4], None, ""),
        ("", 1, DAYS[3], None, "a"),
    ]
    assert_rows_equal(read_validity_periods(table), expected_rows)
