"""Scalability tests: batch lookups read about one posting per match, regardless of n-gram frequency."""

import random
from functools import partial

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import size

from cardloom.layouts import postings
from cardloom.operators.joins import split_hot_keys
from tests.helpers import assert_rows_equal, create_dataframe


@pytest.fixture(scope="module")
def names():
    rng = random.Random(0)
    return sorted({"".join(rng.choices("abcé", k=14)) for _ in range(2000)})


@pytest.fixture(scope="module")
def index(spark, names, tmp_path_factory):
    cards_df = create_dataframe(spark, "name string", [(name,) for name in names])
    return postings.SubstringIndex.build(
        cards_df, str(tmp_path_factory.mktemp("index")), ["name"]
    )


@pytest.fixture
def postings_read(monkeypatch):
    def join_spy(requests_df, table_df, on):
        joined_df = original_join(requests_df, table_df, on)
        if "block" in table_df.columns:
            posting_counts.append(joined_df.agg(F.sum(size("ids"))).first()[0] or 0)
        return joined_df

    original_join = postings._joined
    posting_counts = []
    monkeypatch.setattr(postings, "_joined", join_spy)
    return posting_counts


def create_name_terms_df(spark, terms):
    return create_dataframe(
        spark, "field string, term string", [("name", term) for term in terms]
    )


def test_suggestions_read_postings_proportional_to_matches(
    spark, names, index, postings_read
):
    terms = {name[-length:] for name in names[::20] for length in range(3, 10)}
    matches_by_term = {term: [name for name in names if term in name] for term in terms}
    expected_rows = [
        ("name", term, position, name, 1, len(matches))
        for term, matches in matches_by_term.items()
        for position, name in enumerate(matches[:3], start=1)
    ]
    assert_rows_equal(
        index.suggest_all(create_name_terms_df(spark, terms), 3), expected_rows
    )
    assert 0 < sum(postings_read) < 1.5 * sum(map(len, matches_by_term.values()))


def test_full_name_searches_read_few_postings_per_term(
    spark, names, index, postings_read
):
    terms = {*names[::5], *(name[::-1] for name in names[:100]), names[0] + "z"}
    matches_df = index.search_all(create_name_terms_df(spark, terms))
    assert_rows_equal(matches_df, [("name", term, term) for term in terms & set(names)])
    assert 0 < sum(postings_read) < 5 * len(terms)


def spy_on_row_counts(monkeypatch, function_name):
    """Patch a function in `postings` to record the row count of its first argument on each call."""

    def spy(df, *args):
        row_counts.append(df.count())
        return original(df, *args)

    original = getattr(postings, function_name)
    row_counts = []
    monkeypatch.setattr(postings, function_name, spy)
    return row_counts


def test_long_term_does_not_shuffle_ngram_positions_or_unused_posting_lists(
    spark, names, index, monkeypatch
):
    monkeypatch.setattr(postings, "fits_broadcast", lambda df: False)
    salted_join_counts, grid_join_counts = (
        spy_on_row_counts(monkeypatch, name) for name in ("salted_join", "grid_join")
    )
    terms = [*names[::40], "".join(names[:300])]
    matches_df = index.search_all(create_name_terms_df(spark, terms))
    assert_rows_equal(matches_df, [("name", name, name) for name in names[::40]])
    assert sum(salted_join_counts) < len(terms)
    assert 0 < max(grid_join_counts) < index.long_lists.count() / 10


def test_matches_are_not_exploded_until_joined_to_cards(spark, tmp_path, monkeypatch):
    names = [f"Lantern of the Marsh {number}" for number in range(1200)]
    names += ["Lantern of the Fen"] * 400
    cards_df = create_dataframe(spark, "name string", zip(names))
    index = postings.SubstringIndex.build(
        cards_df, str(tmp_path), ["name"], block_values=700
    )
    monkeypatch.setattr(postings, "fits_broadcast", lambda df: False)
    low_threshold_split = partial(split_hot_keys, min_hot_rows=1)
    monkeypatch.setattr(postings, "split_hot_keys", low_threshold_split, raising=False)
    materialized_counts = spy_on_row_counts(monkeypatch, "materialize")
    terms = {"lantern of the marsh", "Marsh 117", "the fen", "nowhere"}
    terms |= {
        convert_case("lantern"[start:])
        for start in range(8)
        for convert_case in (str.upper, str.lower)
    }
    expected_rows = [
        ("name", t, name) for t in terms for name in names if t.lower() in name.lower()
    ]
    assert_rows_equal(
        index.search_all(create_name_terms_df(spark, terms)), expected_rows
    )
    assert max(materialized_counts) < len(expected_rows) / 10
