"""Tests that fuzzy matching uses few signatures per name and misses no matches on skewed signatures."""

import random
from itertools import product
from string import ascii_lowercase

import pytest

from cardloom.operators import spelling
from cardloom.operators.joins import salted_join
from cardloom.plans.search.suggestions import suggest_corrections
from tests import expected
from tests.helpers import assert_rows_equal, create_dataframe


def find_near_matches(spark, terms, texts, max_edits=2):
    needles_df = create_dataframe(spark, "needle string", zip(terms))
    return spelling.edit_distance_join(
        needles_df, create_dataframe(spark, "haystack string", zip(texts)), max_edits
    )


@pytest.fixture
def joined(monkeypatch):
    """Count the input rows and output pairs of the signature joins."""

    def salted_join_spy(skewed_df, other_df, on):
        pairs_df = salted_join(skewed_df, other_df, on)
        counts["rows"] += skewed_df.count() + other_df.count()
        counts["pairs"] += pairs_df.count()
        return pairs_df

    counts = {"rows": 0, "pairs": 0}
    monkeypatch.setattr(spelling, "salted_join", salted_join_spy)
    return counts


def test_shuffles_few_signatures_per_name(spark, joined):
    rng = random.Random(0)
    names = ["".join(rng.choices(ascii_lowercase, k=24)) for _ in range(500)]
    matches_df = find_near_matches(spark, [name[1:] for name in names[:10]], names)
    assert_rows_equal(matches_df, [(name[1:], name, 1) for name in names[:10]])
    assert joined["rows"] < 10 * len(names)


def test_avoids_all_pairs_comparison_for_names_with_common_prefix(spark, joined):
    rng = random.Random(1)
    names = [
        "the same opening " + "".join(rng.choices(ascii_lowercase, k=8))
        for _ in range(2000)
    ]
    terms = [name[:-1] + "?" for name in names[:100]]
    assert_rows_equal(
        find_near_matches(spark, terms, names),
        [(*pair, 1) for pair in zip(terms, names)],
    )
    assert joined["pairs"] < len(terms) * len(names) / 10


@pytest.mark.parametrize(
    "edits, crowd", [(0, 1000), (1, 1000), (2, 1000), (3, 1000), (2, 3)]
)
def test_finds_all_matches_with_and_without_signature_skew(
    spark, monkeypatch, edits, crowd
):
    def apply_random_edits(text):
        for _ in range(edits):
            pos = rng.randint(0, len(text))
            text = text[:pos] + rng.choice(["", "🕯"]) + text[pos + rng.randint(0, 1) :]
        return text

    rng = random.Random(edits)
    limit = spelling.MAX_SHORT_TEXT_LENGTH
    lengths = [*range(10), *range(10), limit - 1, limit, limit + 1, limit + 2]
    texts = sorted({"".join(rng.choices("abcé", k=length)) for length in lengths})
    terms = {apply_random_edits(text) for text in texts for _ in range(40)}
    monkeypatch.setattr(spelling, "CROWD", crowd)
    matching_pairs = [
        pair
        for pair in product(terms, texts)
        if expected.is_within_edit_distance(*pair, edits)
    ]
    expected_rows = [(*pair, expected.edit_distance(*pair)) for pair in matching_pairs]
    assert_rows_equal(find_near_matches(spark, terms, texts, edits), expected_rows)


def test_nulls_duplicates_and_empty_inputs_add_no_suggestions(spark):
    terms = [None, "", "xy", "xy", "XY", "rinq"]
    log_df = create_dataframe(
        spark, "route string, term string", [*product(["name"], terms), (None, "rinx")]
    )
    cards_df = create_dataframe(
        spark, "name string", zip([None, "", "Ring", "Ring", "RING"])
    )
    expected_rows = [
        ("xy", 1, "", 2),
        ("XY", 1, "", 2),
        ("rinq", 1, "RING", 1),
        ("rinq", 2, "Ring", 1),
    ]
    assert_rows_equal(suggest_corrections(log_df, cards_df), expected_rows)
    assert_rows_equal(suggest_corrections(log_df.limit(0), cards_df), [])
    assert_rows_equal(suggest_corrections(log_df, cards_df.limit(0)), [])
