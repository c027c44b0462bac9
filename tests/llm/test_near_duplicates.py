"""Tests for SimHash and embedding near-duplicate detection against brute-force references."""

import random
from dataclasses import replace

import numpy as np
import pytest
import xxhash

from cardloom.llm import embedding_dedup, simhash
from cardloom.llm.bk_trees import BKForest
from cardloom.llm.embedding_dedup import Search, find_embedding_duplicates
from cardloom.operators.graphs import connected_components
from tests.helpers import assert_rows_equal, create_dataframe, get_executed_plan
from tests.llm.corpus import (
    documents,
    groups,
    edge_case_documents,
    padded,
    generate_text,
)

VECTORS_SCHEMA = (
    "vec_id bigint, embedding array<float>, label int, node string, copies string"
)


def reference_simhash(text):
    words = (text or "").encode().lower().split()
    shingles = [
        b" ".join(words[n : n + 3]) for n in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def is_near(first, second):
    return ((first ^ second) % 2**64).bit_count() <= 3


def test_simhash_grouping_and_deduplication_match_brute_force(spark):
    rng, rows = random.Random(0), []
    for _ in range(12):
        words = generate_text(rng, 400).split()
        for _ in range(8):
            rows.append((len(rows), " ".join(words)))
            words[rng.randrange(400)] = "changed"
    rows += [
        (500, rows[0][1].replace("b", "B").replace(" ", "\t ")),
        *edge_case_documents(),
    ]
    fingerprints = [reference_simhash(row[1]) for row in rows]
    group_ids = groups(fingerprints, is_near)
    assert len(set(group_ids)) < len(set(fingerprints))
    expected = [
        (row[0], f"{bits:016x}", rows[n][0])
        for row, bits, n in zip(rows, fingerprints, group_ids)
    ]
    docs = documents(spark, rows)
    assert_rows_equal(simhash.find_simhash_groups(docs), expected)
    assert_rows_equal(
        simhash.drop_near_duplicates(docs), padded([rows[n] for n in set(group_ids)])
    )


def test_drop_near_duplicates_shuffles_texts_once(spark, settings, tmp_path):
    settings(autoBroadcastJoinThreshold=-1, adaptive_enabled="false")
    documents(spark, [(1, "a b c"), (2, "a b c")]).write.parquet(f"{tmp_path}/docs")
    deduplicated_df = simhash.drop_near_duplicates(
        spark.read.parquet(f"{tmp_path}/docs")
    )
    text_side_plan = get_executed_plan(deduplicated_df).partition("FileScan")[0]
    assert text_side_plan.count("Exchange hashpartitioning") == 1


def test_oversized_shards_are_split_without_losing_links(spark):
    rng = random.Random(2)
    flip_masks = (sum(1 << bit for bit in rng.sample(range(40), 3)) for _ in range(300))
    values = sorted({-(1 << 62) ^ mask for mask in flip_masks})
    fingerprints_df = create_dataframe(
        spark, "bits bigint", [(value,) for value in values]
    )
    roots = connected_components(
        simhash.find_near_duplicate_links(fingerprints_df, 3, tree_size=16)
    )
    group_ids = groups(values, is_near)
    assert 1 < len(set(group_ids)) < len(values)
    assert_rows_equal(
        roots, [(v, values[n]) for v, n in zip(values, group_ids) if v != values[n]]
    )


@pytest.mark.parametrize("fingerprints", [10, 10**8, 10**11])
def test_any_three_bits_are_excluded_by_some_shard_mask(fingerprints):
    masks = simhash.compute_shard_masks(fingerprints, 3)
    rng = random.Random(3)
    for _ in range(500):
        flipped_bits = sum(1 << bit for bit in rng.sample(range(64), 3))
        assert any(mask & flipped_bits == 0 for mask in masks)


def test_bk_tree_range_search_matches_brute_force():
    rng = np.random.default_rng(4)
    values = rng.permutation(4096)[:400] - 2048
    tree_ids = rng.integers(0, 3, 400)
    actual = {
        pair
        for probes, matches in BKForest(tree_ids, values).search(tree_ids, values, 3)
        for pair in zip(probes.tolist(), matches.tolist())
    }
    entries = list(zip(tree_ids.tolist(), values.tolist()))
    assert actual == {
        (a, b)
        for tree_a, a in entries
        for tree_b, b in entries
        if tree_a == tree_b and is_near(a, b)
    }


def reference_embedding_groups(rows):
    def normalize(row):
        vector = np.array([np.nan] if row[1] is None else row[1], np.float32).astype(
            float
        )
        is_valid = row[2] is not None and np.isfinite(vector).all() and vector.any()
        return (
            (row[2], len(vector), vector / np.linalg.norm(vector)) if is_valid else None
        )

    def is_linked(first, second):
        return bool(
            first
            and second
            and first[:2] == second[:2]
            and first[2] @ second[2] >= 0.93
        )

    normalized = [normalize(row) for row in rows]
    for n, (row, first) in enumerate(zip(rows, groups(normalized, is_linked))):
        n_links = sum(
            is_linked(normalized[n], other)
            for m, other in enumerate(normalized)
            if m != n
        )
        yield row[0], n_links, rows[first][0], row[0] is not None and row[0] == rows[
            first
        ][0]


def test_embedding_groups_with_dense_clusters_chains_and_edge_cases(spark):
    rng = np.random.default_rng(5)
    random_vectors = rng.standard_normal((150, 24))
    near_duplicates = random_vectors[:30] + 0.25 * rng.standard_normal((30, 24))
    cluster = random_vectors[40] + 0.22 * rng.standard_normal((120, 24))
    angles = 0.1 * np.arange(50)
    chain = np.column_stack([np.cos(angles), np.sin(angles), np.zeros((50, 22))])
    vectors = np.concatenate(
        [random_vectors, near_duplicates, cluster, chain, random_vectors[[50] * 20]]
    ).tolist()
    rows = [(n, vector, 1) for n, vector in enumerate(vectors)]
    edge_cases = [
        None,
        [],
        [0.0] * 24,
        [np.nan] * 24,
        [np.inf] * 24,
        [None] * 24,
        [1.0, 2.0],
        [2.0, 4.0],
    ]
    rows += [(1000 + n, vector, 1) for n, vector in enumerate(edge_cases)] + [
        (1100, [0.0] * 24, 1)
    ]
    rows += [(2000, vectors[0], 2), (2001, vectors[0], None), (2002, vectors[0], None)]
    rows += [(3000, vectors[60], 3)] * 2 + [(None, vectors[61], 1)]
    df = create_dataframe(spark, VECTORS_SCHEMA, [(*row, "x", "y") for row in rows])
    search = Search(
        neighbours=4, max_neighbours=8, leaf_size=64, tile_size=32, min_recall=1.0
    )
    result = find_embedding_duplicates(df, search=search)
    assert_rows_equal(result.vectors, reference_embedding_groups(rows))
    assert result.recall == 1.0
    assert min(link.cosine for link in result.links.collect()) >= 0.93


def test_audit_warns_on_low_recall(spark):
    rng = np.random.default_rng(6)
    first = rng.standard_normal((400, 64))
    vectors = np.concatenate(
        [first, first + 0.33 * rng.standard_normal((400, 64))]
    ).tolist()
    df = create_dataframe(
        spark, VECTORS_SCHEMA, [(n, vector, 0) for n, vector in enumerate(vectors)]
    )
    search = Search(
        neighbours=1, max_neighbours=1, trees=1, leaf_size=2, max_attempts=1
    )
    with pytest.warns(UserWarning, match="audited links"):
        assert (
            find_embedding_duplicates(
                df, search=replace(search, exact_finish=False)
            ).recall
            < 0.9
        )


def generate_threshold_pairs(rng, count):
    first, orthogonal = rng.standard_normal((2, count, 64))
    first /= np.linalg.norm(first, axis=1, keepdims=True)
    orthogonal -= first * (orthogonal * first).sum(axis=1, keepdims=True)
    orthogonal /= np.linalg.norm(orthogonal, axis=1, keepdims=True)
    return np.concatenate([first, 0.931 * first + np.sqrt(1 - 0.931**2) * orthogonal])


def create_single_label_df(spark, *vectors):
    rows = [(n, vector, 0) for n, vector in enumerate(np.concatenate(vectors).tolist())]
    return create_dataframe(spark, VECTORS_SCHEMA, rows)


def test_falls_back_to_exact_search_when_recall_stays_low(spark):
    df = create_single_label_df(
        spark, generate_threshold_pairs(np.random.default_rng(10), 100)
    )
    search = Search(
        1, 2, trees=1, leaf_size=2, tile_size=64, max_attempts=1, audit_turn=150
    )
    result = find_embedding_duplicates(df, search=search)
    assert result.recall == 1.0
    assert_rows_equal(
        result.vectors, reference_embedding_groups(df.orderBy("vec_id").collect())
    )


def test_nn_descent_finds_links_across_leaves(spark, monkeypatch):
    def count_links():
        search = Search(trees=2, leaf_size=16, max_attempts=1, min_recall=0)
        return find_embedding_duplicates(df, search=search).links.count()

    vectors = np.random.default_rng(11).standard_normal((1500, 7))
    df = create_single_label_df(spark, vectors)
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    exact_link_count = np.triu(unit_vectors @ unit_vectors.T >= 0.93, 1).sum()
    assert count_links() >= 0.97 * exact_link_count
    monkeypatch.setattr(embedding_dedup, "_MAX_PASSES", 0)
    assert count_links() < 0.85 * exact_link_count


def test_finds_rare_pairs_missing_from_audit_sample(spark):
    rng = np.random.default_rng(7)
    df = create_single_label_df(
        spark, generate_threshold_pairs(rng, 100), rng.standard_normal((7800, 64))
    )
    result = find_embedding_duplicates(
        df, search=Search(neighbours=2, leaf_size=4, audit_nodes=2)
    )
    assert result.vectors.filter("n_links = 1").count() >= 194
    assert result.recall is None


def test_audit_detects_missed_pairs_despite_dense_cluster(spark):
    rng = np.random.default_rng(8)
    cluster = rng.standard_normal(64) + 0.02 * rng.standard_normal((1500, 64))
    df = create_single_label_df(
        spark,
        generate_threshold_pairs(rng, 20),
        cluster,
        rng.standard_normal((500, 64)),
    )
    search = Search(
        neighbours=2, max_neighbours=2, trees=1, leaf_size=4, max_attempts=1
    )
    with pytest.warns(UserWarning, match="audited links"):
        assert (
            find_embedding_duplicates(
                df, search=replace(search, exact_finish=False)
            ).recall
            < 0.9
        )


def test_oversized_leaves_are_split_without_losing_links(spark):
    rng = np.random.default_rng(9)
    cluster = rng.standard_normal(64) + 0.02 * rng.standard_normal((80, 64))
    df = create_single_label_df(spark, generate_threshold_pairs(rng, 100), cluster)
    search = Search(neighbours=1, max_neighbours=2, tile_size=16, max_attempts=1)
    result = find_embedding_duplicates(df, search=search).vectors
    assert_rows_equal(
        result, reference_embedding_groups(df.orderBy("vec_id").collect())
    )


def test_tree_and_probe_counts_scale_with_table_size():
    search = Search()
    sizes = [500, 5_000, 2**20, 10**9]
    assert [search.trees_for(size, 0.93) for size in sizes] == [1, 6, 17, 65]
    assert [search.probes_for(size) for size in sizes] == [500, 2000, 20_480, 632_456]
