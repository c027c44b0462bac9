"""Tests for cleansing, loading and the daily job, including reruns after an interruption."""

import re
from datetime import date

import pytest
from cardloom.operators import cleanse
from cardloom.plans.warehouse import cleansing, loading
from cardloom.schema import CARD_FIELDS, WAREHOUSE_CARD_SCHEMA
from cardloom.sinks.catalog import scan_table
from cardloom.sinks.database import Database
from cardloom.sources.csv_files import scan_csv_files, filter_csv_files
from tests import expected
from tests.helpers import assert_rows_equal, create_dataframe

DAY, NEXT_DAY = date(2024, 1, 5), date(2024, 1, 6)


def test_columns_are_selected_in_source_order_and_conformed_by_name(spark):
    schema = "name string, `a.b` string, id string, Artist string"
    df = create_dataframe(spark, schema, [("A", "", "7", "B")])
    selected_df = cleanse.select_existing_columns(df)
    assert selected_df.columns == ["name", "id"]
    conformed_df = cleanse.conform_schema(cleanse.cleanse(df), WAREHOUSE_CARD_SCHEMA)
    assert conformed_df.schema.simpleString() == WAREHOUSE_CARD_SCHEMA.simpleString()
    assert_rows_equal(
        conformed_df, [dict.fromkeys(CARD_FIELDS) | {"id": "7", "name": "A"}]
    )


def test_apply_cleaner_skips_missing_columns(spark):
    df = create_dataframe(spark, "a string, b string", [("x", "y"), ("X", None)])
    cleaned_df = cleansing.apply_cleaner(df, ["a", "absent"], str.upper)
    assert_rows_equal(cleaned_df, [("X", "y", 1), ("X", None, 0)])
