"""Tests for the side outputs and rerun behavior of jobs that maintain a stored table."""

import math
from datetime import date

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import length, lit
from cardloom.plans.quality import encoding, profiles, validation
from cardloom.sinks.editions import read_published
from cardloom.sources.tables import filter_by_snapshot_date
from tests.awkward import DAYS
from tests.helpers import assert_rows_equal, create_dataframe


def test_completeness_check_finds_previous_snapshot_across_date_gaps(spark):
    days = [date(1900, 1, 1), date(2024, 1, 5), date(9999, 12, 31)]
    df = create_dataframe(
        spark, "snapshot_date date, id string", [(day, "1") for day in days]
    )
    result_df = validation.check_snapshot_completeness(df).select(
        "snapshot_date", "previous_date", "kept_ids"
    )
    assert_rows_equal(result_df, zip(days, [None, *days], [None, 1, 1]))


def test_repairs_are_applied_to_the_stored_records(spark, tmp_path):
    # The corrupted names are synthetic.
    names = ["Caf\ufffd \ufffd", "Café 🕯", "Cafe 🕯", "Cafe  🕯", "\ufffdaf\ufffd x"]
    rows = [(row_id, DAYS[0], "1", name) for row_id, name in enumerate(names)]
    rows += [(9, DAYS[0], None, names[0]), (10, DAYS[0], None, names[1])]
    source_df = create_dataframe(
        spark, "row_id long, snapshot_date date, id string, name string", rows
    )
    repairs_df = encoding.repair_records(source_df, str(tmp_path), ["name"])
    assert_rows_equal(
        repairs_df.select("row_id", "donor_row_id"), [(0, 2), (4, None), (9, None)]
    )
    stored_df = read_published(spark, f"{tmp_path}/records")
    assert_rows_equal(stored_df, [(0, DAYS[0], "1", "Cafe 🕯"), *rows[1:]])


def test_sketches_are_updated_incrementally_per_day(spark, tmp_path):
    def make_snapshot(day, start_id):
        ids_df = spark.range(start_id, start_id + 200_000).selectExpr(
            "CAST(id AS string)"
        )
        null_string = lit(None).cast("string")
        return ids_df.withColumns(
            {"snapshot_date": lit(day), "name": lit(""), "artist": null_string}
        )

    table = profiles.get_sketch_table(spark, str(tmp_path))
    for day, start_id in [(DAYS[0], 0), (DAYS[1], 900_000), (DAYS[1], 100_000)]:
        profiles.store_sketches(make_snapshot(day, start_id), table)
    latest_rows = filter_by_snapshot_date(
        profiles.estimate_distinct_counts(table), DAYS[1]
    ).collect()
    estimates = {row.field: row.to_date_estimate for row in latest_rows}
    assert estimates == {"id": pytest.approx(300_000, rel=0.03), "name": 1, "artist": 0}
    assert table.read().agg(F.max(length("sketch"))).first()[0] < 17_000
