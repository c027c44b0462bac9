"""Tests for the quality and toxicity classifiers on held-out documents."""

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import avg, col

from cardloom.llm import quality, queries, toxicity
from cardloom.llm.tables import (
    is_held_out,
    sample_labelled_documents,
    read_training_labels,
)
from tests.helpers import assert_rows_equal, create_dataframe
from tests.llm.corpus import documents, edge_case_documents, padded, generate_text

LABELS_SCHEMA = "doc_id bigint, label int"
# Made-up words that stand in for real insults.
TOXIC_WORDS = ["grobnik", "snarfle", "dunderwit"]


def collect_scores(docs, score):
    return docs.select("doc_id", score.alias("score")).collect()


def test_quality_model_scores_held_out_and_edge_case_rows(spark):
    rng = random.Random(0)
    transforms = [str, str, str.upper, lambda text: text.replace(" ", " ### ")]
    rows = [
        (n, transforms[n % 4](generate_text(rng, 80))) for n in range(240)
    ] + edge_case_documents()
    labels = [(n, int(n % 4 < 2)) for n in range(160)] + [
        (0, 1),
        (200, None),
        (None, 0),
        (777, 0),
    ]
    docs = documents(spark, rows)
    model = quality.fit_quality_model(
        docs, create_dataframe(spark, LABELS_SCHEMA, labels), max_examples=120
    )
    assert len(model.labels) == 120
    scores = collect_scores(docs, quality.quality_score(spark, model, col("text")))
    assert len(scores) == len(rows) and all(0 <= row.score <= 1 for row in scores)
    score_by_id = dict(scores)
    assert all((score_by_id[n] >= 0.7) == (n % 4 < 2) for n in range(160, 240))
    assert (
        score_by_id[9000]
        == score_by_id[9001]
        == score_by_id[9002]
        == pytest.approx(model.labels.mean(), abs=1e-4)
    )


def test_detects_toxic_words_at_any_position(spark):
    rng = random.Random(1)

    def generate_toxic_text(num_words):
        words = generate_text(rng, num_words).split()
        for _ in range(3):
            words.insert(rng.randrange(num_words), rng.choice(TOXIC_WORDS))
        return " ".join(words)

    rows = [
        (n, generate_toxic_text(60) if n % 4 == 0 else generate_text(rng, 60))
        for n in range(300)
    ]
    toxic_rows = [(400, generate_text(rng, 100_000) + " GROBNIK, Snarfle! dunderwit")]
    toxic_rows += [row for row in rows if row[0] % 4 == 0]
    clean_rows = [row for row in rows if row[0] % 4] + edge_case_documents()
    docs = documents(spark, toxic_rows + clean_rows)
    labels = create_dataframe(
        spark, LABELS_SCHEMA, [(n, int(n % 4 == 0)) for n in range(200)] + [(201, None)]
    )
    assert_rows_equal(
        toxicity.drop_toxic(docs, toxicity.fit_toxicity_model(docs, labels)),
        padded(clean_rows),
    )


def test_learns_very_long_and_unsegmented_toxic_terms(spark):
    rng = random.Random(2)

    def generate_cjk_text():
        return "".join(chr(0x4E00 + rng.randrange(60)) for _ in range(30))

    def generate_document(doc_id):
        toxic_terms = {0: f" {'grobnik' * 50} ", 1: "\u9f98\u9f96\u9f93"}
        return f"{generate_text(rng, 30)} {generate_cjk_text()}{toxic_terms.get(doc_id % 8, '')}{generate_cjk_text()}"

    rows = [(n, generate_document(n)) for n in range(480)]
    docs = documents(spark, rows)
    labels = create_dataframe(
        spark, LABELS_SCHEMA, [(n, int(n % 8 < 2)) for n in range(400)]
    )
    filtered_df = toxicity.drop_toxic(docs, toxicity.fit_toxicity_model(docs, labels))
    assert_rows_equal(
        filtered_df.select("doc_id"), [(n,) for n in range(480) if n % 8 >= 2]
    )


def test_batched_knn_votes_match_reference_and_include_ties():
    rng = random.Random(3)
    train_texts = [generate_text(rng, 30) for _ in range(20)] * 2
    texts = [generate_text(rng, 30) for _ in range(300)]
    projection = np.random.default_rng(3).standard_normal((1024, 8)).astype(np.float32)
    labels = np.array([rng.randrange(2) for _ in train_texts], np.float32)

    def to_unit_vector(text):
        vector = quality.compute_term_vectors(pa.array([text]))[0] @ projection
        return vector / np.linalg.norm(vector)

    def reference_vote(vector):
        cosines = [float(vector @ example) for example in examples]
        votes = [
            (c, label) for c, label in zip(cosines, labels) if c >= sorted(cosines)[-3]
        ]
        assert len(votes) == 4
        return sum(cosine * label for cosine, label in votes) / sum(
            cosine for cosine, _ in votes
        )

    examples = np.array(list(map(to_unit_vector, train_texts)))
    votes = quality.QualityModel(projection, examples, labels, neighbours=3).vote(
        pa.array(texts)
    )
    assert votes == pytest.approx(
        [reference_vote(to_unit_vector(text)) for text in texts], abs=1e-4
    )


def test_batched_compression_savings_match_reference():
    def encode_word(word):
        return toxicity._encode_words(pa.array([word]))[0]

    def reference_saving(text):
        encoded = b"".join(map(encode_word, text.lower().split()))
        windows = (
            encoded[start : start + 272] + toxicity._PADDING
            for start in range(0, len(encoded), 256)
        )
        margins = sorted(
            len(clean_compressor.compress(w)) - len(toxic_compressor.compress(w))
            for w in windows
        )
        return min(
            sum(margin for margin in margins[-3:] if margin > 1),
            toxicity.MAX_BYTES_SAVED,
        )

    rng = random.Random(4)
    dictionaries = [
        toxicity._build_dictionary([w.encode() for w in words])
        for words in (TOXIC_WORDS, ["grobe"])
    ]
    toxic_compressor, clean_compressor = map(toxicity._build_compressor, dictionaries)
    segment_lists = ([generate_text(rng, 30) for _ in range(n % 5)] for n in range(25))
    texts = [
        f" {rng.choice(TOXIC_WORDS)} ".join(segments) for segments in segment_lists
    ]
    savings = toxicity.ToxicityModel(*dictionaries).savings(pa.array(texts)).tolist()
    assert savings == list(map(reference_saving, texts))
    assert [saving > 0 for saving in savings] == [n % 5 > 1 for n in range(25)]


@pytest.mark.parametrize("labels, good, toxic", [([], 0.5, 0.0), ([(1, 1)], 1.0, 1.0)])
def test_insufficient_labels_yield_constant_score(spark, labels, good, toxic):
    docs = documents(spark, [(1, "some text"), (2, None)])
    labels = create_dataframe(spark, LABELS_SCHEMA, labels)
    score = quality.quality_score(
        spark, quality.fit_quality_model(docs, labels), col("text")
    )
    assert {row.score for row in collect_scores(docs, score)} == {good}
    score = toxicity.toxicity_score(
        toxicity.fit_toxicity_model(docs, labels), col("text")
    )
    assert {row.score for row in collect_scores(docs, score)} == {toxic}


def test_sample_size_is_bounded_with_duplicate_ids(spark):
    docs = documents(spark, [(n % 10, f"text {n}") for n in range(100)])
    labels = create_dataframe(spark, LABELS_SCHEMA, [(n, n % 2) for n in range(10)] * 3)
    assert sample_labelled_documents(docs, labels, 3, per_label=True).count() == 6


@pytest.mark.parametrize(
    "query, column, bar",
    [
        (queries.quality_scores, "quality", 0.97),
        (queries.toxicity_scores, "toxic", 0.9),
    ],
)
def test_held_out_accuracy(spark, sample_root, query, column, bar):
    data_dir = str(sample_root / "sf0.1")
    assert (
        read_training_labels(spark, data_dir, column)
        .filter(is_held_out(col("doc_id")))
        .isEmpty()
    )
    held_out_df = query(spark, data_dir).filter("held_out")
    labelled_df = held_out_df.join(
        spark.read.parquet(f"{data_dir}/labels.parquet"), "doc_id"
    )
    accuracy = avg((col("predicted") == col(column)).cast("int"))
    assert (
        min(
            class_accuracy
            for _, class_accuracy in labelled_df.groupBy(column).agg(accuracy).collect()
        )
        >= bar
    )
