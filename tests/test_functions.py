"""Example-based and property-based tests for column expressions. Corrupted text is synthetic."""

from datetime import date, datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import size, struct, transform

from cardloom.functions import dates, delimited, lists, numbers, text
from cardloom.functions.cleaners import scalar_udf, tidy_text
from tests import expected
from tests.helpers import create_dataframe

few_examples = settings(max_examples=8, deadline=None, database=None, derandomize=True)


def texts(*fragments):
    """Return a strategy for batches of short strings, to amortize Spark's per-job overhead."""
    return st.lists(
        st.lists(st.sampled_from(fragments), max_size=9).map("".join), min_size=150
    )


def evaluate_column_function(spark, function, values, dtype="string"):
    df = create_dataframe(spark, f"value {dtype}", [(value,) for value in values])
    return [row[0] for row in df.select(function(F.col("value"))).collect()]


CASES = {
    text.flatten_newlines: {
        "a\n\nb": "a  b",
        "a\r\nb": "a\r b",
        "a\\nb": "a\\nb",
        None: None,
    },
    text.stringify_nulls: {None: "None", "": "", "a": "a"},
    text.utf8_check: {"caf\ufffd": True, "café": False, None: None},
    text.fold_accents: {"ÉE\u0301": "ee", "øÆß": "øæß", "": "", None: None},
    text.words: {"It's 2 Cafés": ["it", "s", "cafés"], "12": [], None: None},
    lists.unescape_list_literal: {
        '"[\\"a\\",\\"b\\"]"': '"["a","b"]"',
        '"[\\"a\\b\\"]"': '"["ab"]"',
        '"[\\"a': '"[\\"a',
        "a\\,b": "a\\,b",
        None: None,
    },
    lists.parse_list: {
        "a,,b ": ["a", "", "b "],
        '"["a","b"]"': ["a", "b"],
        '"[\\"a\\"]"': ["a"],
        '["a,b"]': ["a,b"],
        "[]": [],
        "[1,2]": ["[1", "2]"],
        "": None,
        None: None,
    },
    lists.is_broken_list: {
        '["a"': True,
        '"[\\"a': True,
        '"[\\"a\\"]"': False,
        "a[": False,
    },
    numbers.lenient_integer: {
        "3.0": 3,
        "0.5": 0,
        "-2.7": -2,
        "+04.": 4,
        "n/a": None,
        "1\n": None,
        "-9223372036854775808.9": -(2**63),
        "9223372036854775808": None,
    },
    numbers.plain_int: {
        "007": 7,
        "999999999": 999999999,
        "1000000000": None,
        "+1": None,
        "": None,
    },
    dates.date_parts: {"2024-01-05": (2024, 1, 5)},
}


@pytest.mark.parametrize("function", CASES, ids=lambda function: function.__name__)
def test_column_function_returns_expected_values(spark, function):
    def as_column(col):
        result = function(col)
        return struct(*result) if isinstance(result, tuple) else result

    assert evaluate_column_function(spark, as_column, CASES[function]) == list(
        CASES[function].values()
    )


def test_list_to_text_is_compact_and_preserves_null(spark):
    actual = evaluate_column_function(
        spark, lists.list_to_text, [["a", "é"], [], None], "array<string>"
    )
    assert actual == ['["a","é"]', "[]", None]


def test_utf8_check_flags_invalid_bytes(spark):
    actual = evaluate_column_function(
        spark, lambda c: text.utf8_check(c.cast("string")), [b"\xe9", b"e"], "binary"
    )
    assert actual == [True, False]


def test_numeric_at_most_is_inclusive_and_exact(spark):
    accepted = [
        "9",
        "1000",
        "1000.000",
        "0012",
        "-3",
        "999.99999999999999999999",
        "-" + "9" * 400,
    ]
    rejected = [
        "1001",
        "1000.00000000000000000001",
        "9" * 400,
        "x",
        "1e2",
        " 9",
        "",
        None,
    ]
    actual = evaluate_column_function(
        spark, lambda c: numbers.numeric_at_most(c, 1000), accepted + rejected
    )
    assert actual == [True] * len(accepted) + [False] * len(rejected)


def test_snapshot_paths_are_zero_padded(spark):
    days = [date(2024, 1, 5), None]
    assert evaluate_column_function(
        spark, lambda c: dates.snapshot_path("raw/", c, "cards"), days, "date"
    ) == [
        "raw/2024/01/05/cards_2024-01-05.csv",
        None,
    ]
    assert dates.snapshot_dir("raw/", days[0]) == "raw/2024/01/05"


def test_timestamps_ignore_session_time_zone(spark):
    dst_gap_timestamp = datetime(2024, 3, 10, 2, 30, 0, 1)
    timestamps = [dst_gap_timestamp, datetime(1969, 12, 31, 23, 59, 59)]
    hours = evaluate_column_function(
        spark, dates.hour_start, timestamps, "timestamp_ntz"
    )
    assert hours == [datetime(2024, 3, 10, 2), datetime(1969, 12, 31, 23)]
    assert evaluate_column_function(
        spark, dates.epoch_micros, timestamps, "timestamp_ntz"
    ) == [
        1710037800_000001,
        -1_000000,
    ]


def test_scalar_udf_accepts_any_callable(spark):
    assert evaluate_column_function(spark, scalar_udf(str.upper), ["é"]) == ["É"]
    assert evaluate_column_function(
        spark, scalar_udf(lambda v: v is None, "boolean"), ["", None]
    ) == [False, True]


@given(st.text(" \t\r\n\xa0e\u0301a"))
def test_tidy_text_is_idempotent(value):
    assert tidy_text(tidy_text(value)) == tidy_text(value)


@few_examples
@given(texts('"', "[", "]", ",", "\\", "a", " ", '"a"', '"[\\"', '\\"]"', "1"))
def test_parse_list_matches_python_reference(spark, values):
    assert evaluate_column_function(spark, lists.parse_list, values) == [
        expected.items(v) for v in values
    ]


@few_examples
@given(texts("-", "+", ".", "0", "0", "1", "9", "12345678901234567890"))
def test_numeric_keys_sort_by_value(spark, values):
    sort_keys = dict(
        zip(values, evaluate_column_function(spark, numbers.numeric_sort_key, values))
    )
    parsed = {value: expected.parse_numeric(value) for value in values}
    assert all(
        (sort_keys[value] is None) == (parsed[value] is None) for value in values
    )
    numeric_values = [value for value in sort_keys if sort_keys[value] is not None]
    for a in numeric_values:
        assert [sort_keys[a] < sort_keys[b] for b in numeric_values] == [
            parsed[a] < parsed[b] for b in numeric_values
        ]
    assert evaluate_column_function(spark, numbers.lenient_integer, values) == list(
        map(expected.integer, values)
    )


@few_examples
@given(texts(",", ',"a,\r\n""",', ',"",', "\n", "\r\n", "\r", "a", " ", "🕯"))
def test_csv_splitting_matches_python_reference(spark, values):
    def split_csv(col):
        return transform(
            delimited.split_records(col), lambda r: delimited.split_fields(r)
        )

    assert evaluate_column_function(spark, split_csv, values) == [
        expected.parse_csv_rows(v.encode()) for v in values
    ]


def test_unbalanced_quote_does_not_corrupt_other_records(spark):
    actual = evaluate_column_function(
        spark, delimited.split_records, ['1,6" tall\n2,"a\nb"\n3,"open\n4,x']
    )
    assert actual == [['1,6" tall', '2,"a\nb"', '3,"open', "4,x"]]


def test_very_long_values_do_not_overflow_the_stack(spark):
    field = '"' + 'a""\n,' * 200_000 + '"'
    fields = evaluate_column_function(
        spark, lambda c: delimited.split_fields(delimited.first_record(c)), [field]
    )
    assert fields == [['a"\n,' * 200_000]]
    long_list = "[" + '"a",' * 100_000 + '""]'
    assert evaluate_column_function(
        spark, lambda c: size(lists.parse_list(c)), [long_list]
    ) == [100_001]
