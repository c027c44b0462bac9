"""Tests for periodic run detection, checked against a brute-force reference implementation."""

import random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col

from cardloom.llm import suffix_arrays
from cardloom.llm.periodic_runs import (
    find_runs,
    longest_run,
    find_maximal_runs,
    remove_runs,
)
from tests.helpers import assert_rows_equal, create_dataframe, get_executed_plan
from tests.llm.corpus import documents, edge_case_documents, padded, generate_text

SEQUENCES = st.lists(st.integers(0, 2), max_size=40)


def reference_periodic_runs(words, min_length=6, min_exponent=4, longest_period=None):
    token_ids = np.unique(words, return_inverse=True)[1]
    period_by_span = {}
    for period in range(1, min(len(words) // 2, longest_period or len(words)) + 1):
        repeats = token_ids[period:] == token_ids[:-period]
        bounds = np.flatnonzero(np.diff(repeats, prepend=False, append=False)).reshape(
            -1, 2
        )
        for start, end in bounds[bounds[:, 1] - bounds[:, 0] >= period].tolist():
            period_by_span.setdefault((start, end - start + period), period)
    runs = [
        (start, length, period) for (start, length), period in period_by_span.items()
    ]
    filtered_runs = [
        run for run in runs if run[1] >= max(min_length, min_exponent * run[2])
    ]
    return sorted(filtered_runs, key=lambda run: (run[0], run[2]))


def reference_findings(text, **run_options):
    words = [word.decode() for word in (text or "").encode().split()]
    runs = reference_periodic_runs(words, **run_options)
    dropped_indices = {
        n
        for start, length, period in runs
        for n in range(start + period, start + length)
    }
    remaining_words = (word for n, word in enumerate(words) if n not in dropped_indices)
    return runs, " ".join(remaining_words), len(words), len(dropped_indices)


def pad_with_sentinels(values):
    return np.array([-2, *values, -1])


@given(SEQUENCES)
def test_suffix_and_lcp_arrays_match_sorted_suffixes(values):
    symbols = pad_with_sentinels(values)
    suffixes, ranks = suffix_arrays.build_suffix_array(symbols)
    ordered_suffixes = [symbols[start:].tolist() for start in suffixes]
    assert (
        ordered_suffixes == sorted(ordered_suffixes)
        and (suffixes[ranks] == range(len(symbols))).all()
    )
    lcp = [
        [x == y for x, y in zip(a, b)].index(False)
        for a, b in zip(ordered_suffixes, ordered_suffixes[1:])
    ]
    assert suffix_arrays.build_lcp_array(symbols, suffixes, ranks).tolist() == [
        0,
        *lcp,
        0,
    ]


@given(SEQUENCES)
def test_each_branching_square_is_found_once(values):
    text = pad_with_sentinels(values).tolist()
    squares = [
        (end, q)
        for end in range(len(text))
        for q in range(1, end // 2 + 1)
        if text[end - 2 * q : end - q] == text[end - q : end]
        and text[end] != text[end - q]
    ]
    assert (
        sorted(zip(*suffix_arrays.find_branching_squares(pad_with_sentinels(values))))
        == squares
    )


@given(SEQUENCES)
def test_maximal_runs_match_reference(values):
    runs = find_maximal_runs(pad_with_sentinels(values)).T.tolist()
    assert [(start - 1, *rest) for start, *rest in runs] == reference_periodic_runs(
        values, 0, 2
    )


def test_maximal_runs_are_independent_of_batch_size(monkeypatch):
    previous, fibonacci = [0], [0, 1]
    while len(fibonacci) < 600:
        previous, fibonacci = fibonacci, fibonacci + previous
    monkeypatch.setattr(suffix_arrays, "_CELLS", 7)
    runs = find_maximal_runs(pad_with_sentinels(fibonacci)).T.tolist()
    assert [(start - 1, *rest) for start, *rest in runs] == reference_periodic_runs(
        fibonacci, 0, 2
    )


def test_find_runs_matches_reference_on_random_and_edge_case_documents(spark):
    rng = random.Random(0)

    def generate_repetitive_text():
        units = (rng.choices(["a", "A", "é"], k=rng.randint(1, 5)) for _ in range(6))
        words = [word for unit in units for word in unit * rng.randint(1, 7)]
        return "".join(word + rng.choice([" ", "\n", "\t\x0b"]) for word in words)

    rows = [(n, generate_repetitive_text()) for n in range(200)]
    rows += [
        (200, ("x " * 6 + "y ") * 4),
        (201, "x x x"),
        (202, "x x x"),
        (203, "x\xa0" * 9),
    ]
    rows = padded(rows + edge_case_documents())
    runs_df = find_runs(documents(spark, [row[:4] for row in rows]))
    assert_rows_equal(
        runs_df,
        [(*row, *reference_findings(row[1], longest_period=100)) for row in rows],
    )


def test_find_runs_handles_very_long_runs_and_periods(spark):
    unit = generate_text(random.Random(1), 30_000) + " end"
    docs_df = create_dataframe(
        spark, "text string, runs int", [("ha " * 300_000, 1), (f"go {unit} " * 4, 2)]
    )
    expected = [([(0, 300_000, 1)], "ha"), ([(0, 120_008, 30_002)], f"go {unit}")]
    runs_df = find_runs(docs_df)
    assert runs_df.columns == ["text", "runs", "collapsed", "n_words", "n_dropped"]
    assert_rows_equal(runs_df.select("runs", "collapsed"), expected)
    assert get_executed_plan(runs_df).count(
        "ArrowEvalPython"
    ) == 1 and "Exchange" not in get_executed_plan(runs_df)
    assert find_runs(docs_df.limit(0)).collect() == []


def test_longest_run_breaks_ties_by_earliest_start(spark):
    docs_df = create_dataframe(
        spark, "text string", [("a " * 6 + "b c " * 4 + "d " * 8,), ("a",)]
    )
    longest_df = find_runs(docs_df).select(longest_run(col("runs")))
    assert_rows_equal(longest_df, [((6, 8, 2),), (None,)])
    with pytest.raises(ValueError, match="twice"):
        find_runs(docs_df, min_exponent=1.5)


def test_remove_runs_preserves_whitespace_and_unaffected_rows(spark):
    cases = {
        " Title\n\n" + "\tbuy now\n" * 5 + "\nEnd \n": " Title\n\n\tbuy now\n\nEnd \n",
        ("é " * 6 + "y\xa0z\r\n") * 4: "é y\xa0z\r\n",
        "ha\x0b" * 300_000: "ha\x0b",
    }
    docs_df = documents(spark, list(enumerate(cases)) + edge_case_documents())
    assert_rows_equal(
        remove_runs(docs_df),
        padded(list(enumerate(cases.values())) + edge_case_documents()),
    )
    assert remove_runs(docs_df.limit(0)).collect() == []


def test_remove_runs_matches_reference_words(spark):
    rng = random.Random(2)
    texts = ["".join(rng.choices(["a ", "a\n\n", "b\t"], k=60)) for _ in range(200)]
    cleaned_df = remove_runs(
        create_dataframe(spark, "n int, text string", enumerate(texts)), 4, 2
    )
    for index, text in cleaned_df.collect():
        expected = reference_findings(texts[index], min_length=4, min_exponent=2)[1]
        assert text.split() == expected.split()
