"""Tests for model quality on held-out cards, and for approximate search against exact search."""

import hashlib
import math
from collections import Counter
from statistics import fmean, mode

import numpy as np
import pytest
import regex

from cardloom.plans.learning import neighbours, predictions, suggestions
from cardloom.sinks.editions import read_published
from cardloom.sources.tables import read_table
from tests import expected


@pytest.fixture(scope="module")
def large_dir(sample_root):
    return str(sample_root / "sf0.1")


@pytest.fixture(scope="module", params=["sf0.01", "sf0.1"])
def sized_dir(request, sample_root):
    return str(sample_root / request.param)


def held_out(name):
    return hashlib.md5(name.encode()).hexdigest()[0] in "0123"


def split(rows):
    labelled = [row for row in rows if row.label is not None]
    return [row for row in labelled if not row.held_out], [
        row for row in labelled if row.held_out
    ]


def test_color_model_meets_f1_threshold(spark, sized_dir):
    _, test_rows = split(predictions.predict_colors(spark, sized_dir).collect())
    confusion = Counter((row.label, row.probability >= 0.5) for row in test_rows)
    true_positives = confusion[True, True]
    errors = confusion[True, False] + confusion[False, True]
    f1 = 2 * true_positives / (2 * true_positives + errors)
    assert f1 >= (0.65 if len(test_rows) >= 5000 else 0.5)


def test_rarity_model_beats_majority_class_baseline(spark, sized_dir):
    train_rows, test_rows = split(
        predictions.predict_rarity(spark, sized_dir).collect()
    )
    majority_class = mode(row.label for row in train_rows)
    accuracy_gain = fmean(
        (row.predicted == row.label) - (majority_class == row.label)
        for row in test_rows
    )
    assert accuracy_gain > (0.08 if len(test_rows) >= 1000 else 0)


def test_rank_model_beats_mean_baseline(spark, sized_dir):
    train_rows, test_rows = split(predictions.estimate_rank(spark, sized_dir).collect())
    mean_log_rank = fmean(math.log(row.label) for row in train_rows)
    model_mse = fmean(math.log(row.estimate / row.label) ** 2 for row in test_rows)
    baseline_mse = fmean(
        (mean_log_rank - math.log(row.label)) ** 2 for row in test_rows
    )
    assert math.sqrt(model_mse / baseline_mse) < (0.8 if len(test_rows) >= 500 else 1)


def reference_rank(text):
    return int(text) or None if regex.fullmatch("[0-9]{1,9}", text or "") else None


# Maps each training function to (target field, alternative field value, label extractor).
LEARNERS = {
    predictions.learn_colors: (
        "colors",
        "W,U",
        lambda value: [
            color in (expected.items(value) or []) for color in predictions.COLORS
        ],
    ),
    predictions.learn_rarity: (
        "rarity",
        "mythic",
        lambda value: [value if value in predictions.RARITIES else None],
    ),
    predictions.learn_rank: ("edhrecRank", "5", lambda value: [reference_rank(value)]),
}


def build_indicator_matrix(sets):
    column_by_item = {item: index for index, item in enumerate(set().union(*sets))}
    matrix = np.zeros((len(sets), len(column_by_item)))
    for row, items in enumerate(sets):
        matrix[row, [column_by_item[item] for item in items]] = 1
    return matrix


def test_learned_suggestions_beat_alphabetical_baseline_on_held_out_sessions(
    spark, large_dir, tmp_path
):
    requests_df, cards_df = (
        read_table(spark, large_dir, name) for name in ("api_requests", "served_cards")
    )
    suggestions.rank_suggestions(requests_df, cards_df, str(tmp_path))
    evaluation_df = read_published(spark, f"{tmp_path}/evaluation")
    scores = {row.ordering: row for row in evaluation_df.collect()}
    assert scores["learned"].keystrokes > 1000
    baseline_mrr = scores["alphabetical"].mean_reciprocal_rank
    assert scores["learned"].mean_reciprocal_rank > 1.5 * baseline_mrr
