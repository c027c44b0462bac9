"""Scalability tests: shuffled candidate pairs grow linearly even when all sets are similar."""

import random

import numpy as np
from pyspark.sql import functions as F

from cardloom.operators import similarity
from tests.helpers import create_dataframe


def test_pairs_outside_top_k_are_pruned_before_ranking(spark, monkeypatch):
    def top_k_spy(df, by, order, k):
        if "similarity" in df.columns and "other_key" not in df.columns:
            candidate_counts.append(df.count())
        return original_top_k(df, by, order, k)

    rng = random.Random(0)
    original_top_k = similarity.top_k
    candidate_counts = []
    sets = [[*range(20), *rng.sample(range(20, 300), 5)] for _ in range(1000)]
    indicator_matrix = np.array(
        [np.isin(np.arange(300), items) for items in sets], float
    )
    intersection_sizes = indicator_matrix @ indicator_matrix.T
    exact_total = np.sort(intersection_sizes / (50 - intersection_sizes))[
        :, -6:-1
    ].sum()
    monkeypatch.setattr(similarity, "top_k", top_k_spy)
    sets_df = create_dataframe(spark, "key int, items array<int>", enumerate(sets))
    actual_total = (
        similarity.find_top_k_similar(sets_df, 5, 0.5)
        .agg(F.sum("similarity"))
        .first()[0]
    )
    assert 0.99 * exact_total <= actual_total <= exact_total + 1e-6
    # Every pair meets the threshold, so without pruning each set would have about 1,000 candidates.
    assert 0 < max(candidate_counts) < 100 * len(sets)
