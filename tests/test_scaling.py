"""Scalability tests for inputs where a size limit would drop results or a naive join would be quadratic."""

import random

from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    current_date,
    lit,
    md5,
    overlay,
    posexplode,
)

from cardloom.operators import similarity
from cardloom.operators.similarity import (
    MAX_FALSE_NEGATIVE_RATE,
    tune_lsh_parameters,
    find_top_k_similar,
)
from cardloom.operators.spelling import build_single_edit_edges
from cardloom.operators.substrings import substring_join
from cardloom.plans.quality.encoding import find_repairs
from cardloom.schema import CARD_FIELDS
from tests.helpers import assert_rows_equal, create_dataframe, get_executed_plan


def test_finds_near_threshold_pairs_with_small_vocabulary(spark):
    rng = random.Random(0)
    vocabulary = [f"w{n}" for n in range(100)]
    rows = []
    for pair_id in range(4000):
        words = rng.sample(vocabulary, 26)
        rows += [(2 * pair_id, words[:20]), (2 * pair_id + 1, words[6:])]
    matches_df = find_top_k_similar(
        create_dataframe(spark, "key int, items array<string>", rows), 5, 0.5
    )
    assert matches_df.filter("key div 2 = other_key div 2").count() >= 0.95 * len(rows)


def test_candidate_pairs_are_bounded_for_templated_texts(spark, monkeypatch):
    def make_template(prefix, num_words):
        return [f"{prefix}{n}" for n in range(num_words)]

    def grid_join_spy(*args):
        pairs_df = original_grid_join(*args)
        pair_counts.append(pairs_df.count())
        return pairs_df

    rows = [make_template("a", 8) + [f"own{n}"] for n in range(2000)]
    rows += [
        make_template(prefix, 30) + [f"shared{n}"]
        for prefix in "bc"
        for n in range(1000)
    ]
    original_grid_join = similarity.grid_join
    pair_counts = []
    monkeypatch.setattr(similarity, "grid_join", grid_join_spy)
    matches_df = find_top_k_similar(
        create_dataframe(spark, "key int, items array<string>", enumerate(rows)), 5, 0.5
    )
    total_similarity = matches_df.agg(F.sum("similarity")).first()[0]
    assert total_similarity >= 0.99 * 10_000 * (8 / 10 + 30 / 32)
    # A full self-join within these LSH buckets would produce over 100 million pairs.
    assert sum(pair_counts) < 4 * 6 * similarity.LSH_BANDS * len(rows)


def test_lsh_rows_per_band_grows_with_input_size_and_preserves_recall(spark):
    rng, lsh_params = random.Random(0), []
    for num_sets in (50, 20_000):
        rows = [(n, rng.sample(range(60), 20)) for n in range(num_sets)]
        sets_df = create_dataframe(spark, "set_id bigint, hashes array<bigint>", rows)
        lsh_params.append(tune_lsh_parameters(sets_df, sets_df, 0.5, 5))
    assert lsh_params[0][0] == 5 < lsh_params[1][0]
    assert all(
        (1 - 0.5**rows_per_band) ** bands <= MAX_FALSE_NEGATIVE_RATE
        for rows_per_band, bands in lsh_params
    )


def test_repairs_single_card_with_many_distinct_values(spark):
    # Synthetic corruption: overwrite two characters of each value with U+FFFD at varying positions.
    id_col = col("id")
    replacement_char = lit("\ufffd")
    clean = concat(lit("The same opening "), md5(id_col.cast("string")))
    corrupted = overlay(
        overlay(clean, replacement_char, id_col % 49 + 1, 1),
        replacement_char,
        id_col % 47 + 1,
        1,
    )
    variants = posexplode(array(clean, corrupted)).alias("kind", "text")
    records_df = (
        spark.range(100_000)
        .select(id_col.alias("n"), variants)
        .select(
            (2 * col("n") + col("kind")).alias("row_id"),
            current_date().alias("snapshot_date"),
            *(lit("1").alias(name) for name in CARD_FIELDS if name != "text"),
            "text",
        )
    )
    assert (
        find_repairs(records_df).filter("donor_row_id = row_id - 1").count() == 100_000
    )


def test_substring_join_handles_long_text_without_broadcast(spark):
    rng = random.Random(1)
    text = "".join(rng.choices("abcdé", k=30_000))
    needles = [
        "",
        text[250:262],
        text[29_990:],
        text[100:900],
        "zz",
        text[100:900] + "z",
    ]
    texts_df = create_dataframe(
        spark, "n int, haystack string", [(1, text), (2, text), (3, None)]
    )
    needles_df = create_dataframe(
        spark, "needle string", [(needle,) for needle in needles]
    )
    matches_df = substring_join(texts_df, needles_df, broadcast_bytes=0).select(
        "n", "needle"
    )
    assert_rows_equal(
        matches_df, [(n, needle) for n in (1, 2) for needle in needles[:4]]
    )


def test_builds_single_edit_edges_for_long_strings(spark):
    text = "".join(random.Random(2).choices("abcdé", k=100_000))
    rows = [(text,), (text[:500] + text[501:],), ("zz" + text,)]
    for i, (length, edit_pos) in enumerate(
        [(256, 255), (257, 256), (257, 0), (600, 255), (600, 256)]
    ):
        segment = text[1000 * i :][:length]
        rows += [
            (segment,),
            (segment[:edit_pos] + segment[edit_pos + 1 :],),
            (segment[::-1],),
        ]
        rows += [(segment[::-1][:edit_pos] + "z" + segment[::-1][edit_pos + 1 :],)]
    edges_df = build_single_edit_edges(
        create_dataframe(spark, "name string", rows), "name"
    )
    assert edges_df.count() == 11 and "Python" not in get_executed_plan(edges_df)
