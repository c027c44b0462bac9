"""Data integrity tests for batch jobs, checked against hand-computed results."""

import random
from datetime import date
from unittest.mock import DEFAULT, MagicMock

import pytest
from pyspark.sql.functions import udf
from cardloom.plans.history import changes
from cardloom.plans.ingest import members
from cardloom.plans.serving import bulk, guarded
from cardloom.plans.warehouse.star import StarSchema
from cardloom.schema import CARD_FIELDS
from cardloom.sinks import database
from cardloom.sinks.editions import read_published
from cardloom.sinks.tables import StoredTable, get_table_name
from cardloom.sources.csv_files import scan_csv_files
from cardloom.sources.tables import TABLE_SCHEMAS, filter_by_snapshot_date
from cardloom.workspace import unique_name
from tests import awkward, expected
from tests.helpers import assert_rows_equal, create_dataframe

DAYS = [date(2024, 1, day) for day in (1, 2, 3, 4)]


def raw_cards(spark, *snapshots):
    """Build a raw_cards DataFrame from consecutive daily snapshots, assigning row_id in input order."""
    dated_cards = [
        card | {"snapshot_date": day}
        for day, cards in zip(DAYS, snapshots)
        for card in cards
    ]
    rows = [card | {"row_id": row_id} for row_id, card in enumerate(dated_cards)]
    return create_dataframe(spark, TABLE_SCHEMAS["raw_cards"], rows)


def test_incomplete_snapshots_stay_unpublished_across_interrupted_runs(
    spark, tmp_path, monkeypatch
):
    def make_valid_cards(ids):
        return [{"id": str(card_id), "name": "n"} for card_id in ids]

    invalid = [
        {"id": "x1", "name": "n"},
        {"id": None, "name": " "},
        {"id": "1", "name": ""},
    ]
    snapshots = (
        invalid,
        make_valid_cards([*range(10), 0]) + invalid,
        make_valid_cards(range(8)),
        make_valid_cards(range(1, 12)),
    )
    raw_df = raw_cards(spark, *snapshots)
    root = str(tmp_path)
    original_repoint = StoredTable.repoint

    def fail_on_log_commit(table, *args):
        if table.root.endswith("/log"):
            raise InterruptedError
        original_repoint(table, *args)

    for day in DAYS[:3]:
        guarded.refresh_if_valid(raw_df, day, root)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(StoredTable, "repoint", fail_on_log_commit)
        guarded.refresh_if_valid(raw_df, DAYS[3], root)
    for day in DAYS:
        guarded.refresh_if_valid(raw_df, day, root)
    expected_rows = [
        (DAYS[0], 3, 0, 0, None, False, None, 0),
        (DAYS[1], 3, 1, 10, None, True, DAYS[1], 10),
        (DAYS[2], 0, 0, 8, 0.8, False, DAYS[1], 10),
        (DAYS[3], 0, 0, 11, 0.9, True, DAYS[3], 11),
    ]
    assert_rows_equal(guarded.get_run_log_table(spark, root).read(), expected_rows)
    expected_reasons = [(["bad_id"],), (["bad_id", "no_name"],), (["no_name"],)] * 2
    assert_rows_equal(
        spark.table(get_table_name(spark, f"{root}/quarantine")).select("reasons"),
        expected_reasons,
    )


def test_rejected_snapshot_is_published_once_complete(spark, tmp_path):
    def refresh_and_read_log(*row_counts):
        snapshots = [
            [{"id": str(card_id), "name": "n"} for card_id in range(count)]
            for count in row_counts
        ]
        guarded.refresh_if_valid(
            raw_cards(spark, *snapshots), DAYS[len(row_counts) - 1], str(tmp_path)
        )
        return (
            guarded.get_run_log_table(spark, str(tmp_path))
            .read()
            .select("published", "served_rows")
        )

    refresh_and_read_log(10)
    assert_rows_equal(refresh_and_read_log(10, 5), [(True, 10), (False, 10)])
    assert_rows_equal(refresh_and_read_log(10, 11), [(True, 10), (True, 11)])
    assert_rows_equal(refresh_and_read_log(12), [(True, 10), (True, 11)])


def test_refresh_scans_input_once(spark, tmp_path):
    rows_scanned = spark.sparkContext.accumulator(0)

    def count_row(name):
        rows_scanned.add(1)
        return name

    raw_df = raw_cards(
        spark, [{"id": card_id, "name": "n"} for card_id in ("1", "1", "2", "x")]
    )
    raw_df = raw_df.withColumn("name", udf(count_row).asNondeterministic()("name"))
    guarded.refresh_if_valid(raw_df, DAYS[0], str(tmp_path))
    assert rows_scanned.value == 4


def test_bulk_export_escapes_values_and_excludes_oversized_rows(spark, tmp_path):
    card = {
        "id": "﻿7",
        "name": "a\\\tb\r\n\0",
        "text": "x\ny",
        "colors": "é,",
        "type": "",
    }
    oversized_card = {
        "id": "8",
        "text": "é" * 32_768,
        "artist": "a" * 65_536,
        "name": "a" * 65_535,
    }
    numeric_fields = {"edhrecRank": "-2.9", "convertedManaCost": "3000000000"}
    raw_df = raw_cards(spark, [card | numeric_fields, oversized_card])
    expected_values = {
        "name": r"a\\\tb\r\n\0",
        "text": "x y",
        "colors": '["é",""]',
        "edhrecRank": "-2",
    }
    expected_line = (
        "\t".join((card | expected_values).get(name, r"\N") for name in CARD_FIELDS)
        + "\t2024\t1\t1"
    )
    for _ in range(2):
        lines_df = bulk.export_for_bulk_load(
            raw_df, DAYS[0], str(tmp_path), "shop.cards"
        )
    assert_rows_equal(lines_df, [(0, expected_line, []), (1, None, ["artist", "text"])])
    files = sorted(tmp_path.glob("load/part-*"))
    assert (
        b"".join(file.read_bytes() for file in files) == f"{expected_line}\n".encode()
    )
    script = (tmp_path / "load/_load.sql").read_text()
    assert all(
        f"INFILE '{file.name}' INTO TABLE `shop`.`cards`" in script for file in files
    )
    assert (script.count(" TEXT"), script.count("` INT,"), script.count("DELETE")) == (
        23,
        4,
        1,
    )
    assert_rows_equal(
        read_published(spark, f"{tmp_path}/too_long").select("id"), [("8",)]
    )


@pytest.mark.parametrize("name", ["cards; DROP TABLE x", "a b", "a.b.c", "", "cards\n"])
def test_invalid_table_names_are_rejected(name):
    with pytest.raises(ValueError, match="plain table name"):
        database.validate_table_name(name)


def test_mysql_reload_uses_only_transactional_statements_on_target_table(
    spark, monkeypatch
):
    connection, statements = MagicMock(), []
    connection.getMetaData().getIdentifierQuoteString.return_value = "`"
    connection.prepareStatement().executeLargeUpdate.return_value = 1
    connection.prepareStatement.side_effect = (
        lambda sql: statements.append(sql) or DEFAULT
    )
    connection.commit.side_effect = lambda: statements.append("COMMIT")
    monkeypatch.setattr(database, "_connect", lambda *args: connection)
    monkeypatch.setattr(database, "_write", MagicMock())
    monkeypatch.setattr(
        database.Transaction, "numbers", MagicMock(side_effect=[[], [(0, 1, 1)]])
    )
    monkeypatch.setattr(database.Transaction, "has_index", lambda *args: False)
    monkeypatch.setattr(database, "unique_name", lambda table: f"{table}_new")
    df = create_dataframe(spark, "id string, type string", [("1", "x")])
    database.jdbc_truncate_reload(
        df, database.Database("jdbc:mysql://made-up/shop"), "cards"
    )
    assert "; ".join(statements) == (
        "CREATE INDEX ix_new ON cards_new (`load_part`); COMMIT; COMMIT; COMMIT; "
        "DELETE FROM cards; "
        "INSERT INTO cards (`id`, `type`) SELECT `id`, `type` FROM cards_new; COMMIT; "
        "DROP TABLE cards_new; COMMIT"
    )


def test_surrogate_keys_match_between_full_and_incremental_loads(spark, tmp_path):
    first_snapshot = [
        {"name": "b", "types": "X,X", "colors": "W,"},
        {"name": "B", "artist": ""},
        {},
    ]
    raw_df = raw_cards(
        spark, first_snapshot, [{"name": "a", "setCode": "s", "colors": "U,W"}]
    )
    expected_rows = [
        (0, DAYS[0], None, 2, 0, 0, [1, 2, 3]),
        (1, DAYS[0], None, 1, 1, 0, []),
        (2, DAYS[0], None, 0, 0, 0, []),
        (3, DAYS[1], None, 3, 0, 1, [2, 4]),
    ]
    full_star = StarSchema(spark, f"{tmp_path}/once")
    incremental_star = StarSchema(spark, f"{tmp_path}/daily")
    full_star.load(raw_df)
    for day in (DAYS[0], DAYS[1], DAYS[1]):
        incremental_star.load(filter_by_snapshot_date(raw_df, day))
    assert_rows_equal(full_star.read(), expected_rows)
    assert_rows_equal(incremental_star.read(), expected_rows)


def test_member_tables_append_new_dates_and_overwrite_reloaded_dates(spark, tmp_path):
    def load_archives(*downloads):
        rows = [
            (archive_id, day, content)
            for archive_id, (day, content) in enumerate(downloads)
        ]
        schema = "archive_id bigint, snapshot_date date, content binary"
        members.load_members(create_dataframe(spark, schema, rows), str(tmp_path))

    files = (
        ("../a.csv", b"x\nold\n"),
        ("../a.csv", "x,\né,1\né\n".encode()),
        ("b.txt", b"x\n1\n"),
    )
    duplicate_download = DAYS[0], awkward.build_archive(*files)
    load_archives(
        duplicate_download,
        duplicate_download,
        (DAYS[1], awkward.build_archive(("gone.csv", b"x\n1\n"))),
    )
    load_archives(
        (DAYS[1], awkward.build_archive(("../a.csv", b"X,x\nab,\n"))),
        (DAYS[1], b"no archive"),
    )
    expected_rows = [
        ("../a.csv", DAYS[0], "x", 2, 2, 1, 2),
        ("../a.csv", DAYS[0], "X", 2, 0, 0, 0),
        ("../a.csv", DAYS[1], "x", 1, 0, 0, 0),
        ("../a.csv", DAYS[1], "X", 1, 1, 1, 2),
    ]
    assert_rows_equal(
        members.profile_member_tables(spark, str(tmp_path)), expected_rows
    )
    assert_rows_equal(read_published(spark, f"{tmp_path}/unreadable"), [(1, DAYS[1])])


def test_renumbered_ids_resolve_to_current_id(spark):
    def make_snapshot(**ids_by_name):
        cards = [
            (name, id_) for name, ids in ids_by_name.items() for id_ in ids.split()
        ]
        return [
            {"name": name, "id": id_, "setCode": "s", "number": "1"}
            for name, id_ in cards
        ]

    snapshots = (
        make_snapshot(a="1", b="2", c="5", d="9"),
        make_snapshot(a="x2", b="3", c="6 7"),
        make_snapshot(a="2", b="3", d="9"),
    )
    expected_rows = [
        ("a", "1", DAYS[0], "2", DAYS[2], False, False),
        ("a", "x2", DAYS[1], "2", DAYS[2], False, False),
        ("b", "2", DAYS[0], "3", DAYS[2], False, True),
        ("c", "5", DAYS[0], "6", DAYS[1], True, False),
    ]
    renumbered_df = changes.find_renumbered_ids(raw_cards(spark, *snapshots))
    assert_rows_equal(renumbered_df.drop("setCode", "number"), expected_rows)
