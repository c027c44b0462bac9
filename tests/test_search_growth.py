"""Tests that multi-term search shuffle volume scales with the number of matches, not terms times texts."""

import random

from cardloom.operators import substrings
from cardloom.workspace import materialize
from tests.helpers import assert_rows_equal, create_dataframe


def test_shuffles_only_candidate_substrings_when_needles_exceed_broadcast_limit(
    spark, monkeypatch
):
    def materialize_spy(df, label):
        materialized[label] = materialize(df, label)
        return materialized[label]

    rng, materialized = random.Random(0), {}
    texts = ["".join(rng.choices("abcdefgh", k=30)) for _ in range(1000)]
    needles = {"", *"abcdefgh", "ab", *(text[5:17] for text in texts[:500])}
    monkeypatch.setattr(substrings, "materialize", materialize_spy)
    matches_df = substrings.substring_join(
        create_dataframe(spark, "haystack string", [(text,) for text in texts]),
        create_dataframe(spark, "needle string", [(needle,) for needle in needles]),
        broadcast_bytes=5000,
    )
    assert_rows_equal(
        matches_df,
        [(text, needle) for text in texts for needle in needles if needle in text],
    )
    assert materialized["pieces"].count() < len(texts) and materialized[
        "substrings"
    ].count() < len(texts)
