"""Tests that the permanent views and table functions match the library's own expressions."""

from datetime import date
from fractions import Fraction

import pytest

from cardloom import cli
from cardloom.functions.numbers import numeric_at_most_sql
from cardloom.operators.cleanse import to_warehouse_schema
from cardloom.plans.warehouse.loading import publish_daily_partition
from cardloom.schema import TEXT_CARD_SCHEMA
from cardloom.workspace import unique_name
from tests.helpers import assert_rows_equal, create_dataframe

CARDS = [
    {
        "id": "1",
        "name": "Spring",
        "artist": "Zoë",
        "colors": "W,U",
        "edhrecRank": "3.0",
    },
    {"id": "01", "name": "50% RING", "multiverseId": "7", "edhrecRank": "3000000000"},
    {"id": "1000.0", "name": "it's", "multiverseId": "7", "convertedManaCost": "0.5"},
    {"id": "1000.5", "name": "Ring", "types": '["a"', "convertedManaCost": "9" * 20},
    {"id": "x1", "types": '"[\\"a\\"]"', "keywords": '"[a]"', "edhrecRank": ""},
    {},
]


@pytest.fixture
def table():
    return unique_name("cards")


@pytest.fixture
def expose(spark, tmp_path, table):
    def publish_cards(day, fmt, **options):
        cards_df = create_dataframe(spark, TEXT_CARD_SCHEMA, CARDS + CARDS[:1])
        cards_df = cards_df if fmt == "csv" else to_warehouse_schema(cards_df)
        return publish_daily_partition(
            cards_df, date(2024, 1, day), str(tmp_path), table, fmt=fmt, **options
        )

    return publish_cards


@pytest.mark.parametrize("cap", [1000, 0, -3, 2**53 + 1])
def test_numeric_at_most_sql_compares_without_precision_loss(spark, cap):
    suffixes = ["", ".", ".000", "." + "0" * 40 + "1", "." + "9" * 40]
    numeric_ids = [
        f"{cap + offset:+045d}{suffix}" for offset in (-1, 0, 1) for suffix in suffixes
    ]
    numeric_ids += [
        "9" * 400,
        "-" + "9" * 400,
        "-0." + "0" * 400 + "1",
        "0." + "0" * 400 + "1",
    ]
    invalid_ids = [None, "", " -9", "-1e3", "-Infinity", "-9\n", "-9d"]
    ids_df = create_dataframe(
        spark, "id string", [(text,) for text in numeric_ids + invalid_ids]
    )
    expected_rows = [(text,) for text in numeric_ids if Fraction(text) <= cap]
    assert_rows_equal(ids_df.filter(numeric_at_most_sql("id", cap)), expected_rows)


def test_cli_declare_and_transfer_commands(spark, expose, table, capsys):
    expose(1, "csv")
    cli.main(["declare", "--warehouse-table", table, "--cap", "1"])
    cli.main(["transfer", f"SELECT * FROM {table}_served"])
    *declared_names, transfer_summary = capsys.readouterr().out.splitlines()
    assert (declared_names[0], declared_names[-1]) == (
        f"{table}_served",
        f"{table}_losses",
    )
    assert transfer_summary == "3 cards transferred"
