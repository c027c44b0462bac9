"""Tests for the Merkle manifest against reference trees built level by level in memory."""

import hashlib
from dataclasses import replace
from itertools import batched, groupby

import pytest
from pyspark.sql.functions import lit

from cardloom.llm.butterfly import TreeShape
from cardloom.llm.manifest import read_manifest, update_manifest, write_manifest
from tests.helpers import assert_rows_equal, create_dataframe
from tests.llm.corpus import edge_case_documents

LEAVES_SCHEMA = "doc_id bigint, source string, lang string, n_chars bigint, text string"


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def plain_leaf(row):
    return digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))


def reference_merkle_tree(nodes, fanout):
    proofs, leaves_per_node = [[] for _ in nodes], 1
    while len(nodes) > 1:
        groups = list(batched(nodes, fanout))
        for leaf_index, proof in enumerate(proofs):
            group_index, offset = divmod(leaf_index // leaves_per_node, fanout)
            proof.append(
                (groups[group_index][:offset], groups[group_index][offset + 1 :])
            )
        nodes, leaves_per_node = [
            digest(*group) for group in groups
        ], leaves_per_node * fanout
    return nodes[0], proofs


def reference_manifest_entries(rows, fanout=3):
    def sort_key(row):
        return (
            row[1] is not None,
            (row[1] or "").encode(),
            row[0] is not None,
            row[0] or 0,
        )

    sorted_rows = sorted(rows, key=lambda row: (*sort_key(row), plain_leaf(row)))
    source_groups = [
        list(source_rows) for _, source_rows in groupby(sorted_rows, lambda row: row[1])
    ]
    trees = [
        reference_merkle_tree(list(map(plain_leaf, source_rows)), fanout)
        for source_rows in source_groups
    ]
    root, subroot_proofs = reference_merkle_tree(
        [subroot for subroot, _ in trees], fanout
    )
    return [
        (*row[:2], index, plain_leaf(row), subroot, root, proofs[index] + subroot_proof)
        for source_rows, (subroot, proofs), subroot_proof in zip(
            source_groups, trees, subroot_proofs
        )
        for index, row in enumerate(source_rows)
    ]


def reference_root_from_proof(node, proof):
    for left, right in proof:
        node = digest(*left, node, *right)
    return node


def make_rows_by_source_size(sizes):
    sources = [source for source, size in sizes.items() for _ in range(size)]
    return [
        (n * 7919 % 1009 - 300, source, "en", n, f"text {n}")
        for n, source in enumerate(sources)
    ]


@pytest.mark.parametrize(
    "shape", [TreeShape(3, 0), TreeShape(3, 1), TreeShape(2, 2), TreeShape()], ids=str
)
def test_proofs_are_independent_of_leaf_partitioning(spark, tmp_path, shape):
    sizes = {None: 10, "": 1, "a": 2, "B": 3, "b": 4, "￮": 27, "😀": 28, "hot": 250}
    rows = make_rows_by_source_size(sizes | dict.fromkeys("cdef", 1))
    rows += [
        (doc_id, source, lang, None, text)
        for doc_id, text, lang, source in edge_case_documents()
    ]
    conflicting_columns = {
        name: lit("x") for name in ("key", "tree", "index", "digest", "position")
    }
    docs = (
        create_dataframe(spark, LEAVES_SCHEMA, rows)
        .repartition(5)
        .withColumns(conflicting_columns)
    )
    write_manifest(docs, str(tmp_path), shape=shape)
    manifest = read_manifest(spark, str(tmp_path))
    expected = reference_manifest_entries(rows, shape.fanout)
    assert manifest.root == expected[0][5]
    assert_rows_equal(manifest.proofs(), expected)


def test_distinguishes_changed_missing_and_added_rows(spark, tmp_path, as_if_large):
    unchanged_rows = make_rows_by_source_size({"a": 20, None: 2})
    unchanged_rows += [(None, "a", None, None, None), (5000, "a", "", 0, "twin")] * 2
    old_rows = [
        (5000, "a", "", 0, "sibling"),
        (5001, "b", "en", 1, None),
        (5002, "b", "en", 1, "x"),
    ]
    new_rows = [(5001, "b", "en", 1, ""), (5003, "b", "en", 1, "x")]
    original_docs = create_dataframe(spark, LEAVES_SCHEMA, unchanged_rows + old_rows)
    manifest = write_manifest(original_docs, str(tmp_path), shape=TreeShape(3, 1))

    current_leaves = {plain_leaf(row): plain_leaf(row) for row in unchanged_rows}
    current_leaves[plain_leaf(old_rows[0])], current_leaves[plain_leaf(old_rows[1])] = (
        map(plain_leaf, (unchanged_rows[-1], new_rows[0]))
    )
    expected = []
    for doc_id, _, _, leaf, _, root, proof in reference_manifest_entries(
        unchanged_rows + old_rows
    ):
        computed_root = (
            reference_root_from_proof(current_leaves[leaf], proof)
            if leaf in current_leaves
            else None
        )
        expected.append((doc_id, leaf, computed_root, computed_root == root))
    assert sum(row[3] for row in expected) == len(unchanged_rows)
    docs = create_dataframe(spark, LEAVES_SCHEMA, unchanged_rows + new_rows)
    assert_rows_equal(
        manifest.verify(docs).select("doc_id", "leaf", "folded_root", "verified"),
        expected,
    )
    assert_rows_equal(
        manifest.unlisted(docs), [(row[0], plain_leaf(row)) for row in new_rows]
    )


def test_root_is_leaf_hash_for_single_row_and_none_for_empty_input(spark, tmp_path):
    row = (1, "a", "en", 2, "é")
    docs = create_dataframe(spark, LEAVES_SCHEMA, [row])
    leaf = digest("1:1", "1:a", "2:en", "1:2", "2:é")
    single_row_manifest = write_manifest(docs, f"{tmp_path}/one")
    assert_rows_equal(single_row_manifest.proofs(), [(1, "a", 0, leaf, leaf, leaf, [])])
    empty_manifest = write_manifest(docs.limit(0), f"{tmp_path}/none")
    assert empty_manifest.root is None and empty_manifest.verify(docs).collect() == []
    assert_rows_equal(empty_manifest.unlisted(docs), [(1, leaf)])


def test_incremental_update_matches_full_rebuild_and_reports_changes(spark, tmp_path):
    unchanged_rows = make_rows_by_source_size({"hot": 40, "": 2})
    common_row = (1, "a", "en", 1, "same")
    duplicate_row = (None, "a", None, None, None)
    old_rows = [
        common_row,
        duplicate_row,
        duplicate_row,
        duplicate_row,
        (2, "a", "en", 1, "old"),
        (3, None, "en", 1, "x"),
    ]
    new_rows = [
        common_row,
        duplicate_row,
        (2, "a", "en", 1, "new"),
        (4, "b", "en", 0, ""),
    ]
    original_docs = create_dataframe(spark, LEAVES_SCHEMA, unchanged_rows + old_rows)
    old_manifest = write_manifest(original_docs, f"{tmp_path}/1", shape=TreeShape(3, 2))
    updated_docs = create_dataframe(spark, LEAVES_SCHEMA, new_rows).withColumn(
        "key", lit("+hot")
    )
    new_manifest = update_manifest(
        old_manifest, updated_docs, f"{tmp_path}/2", withdrawn=[None, "absent"]
    )
    assert_rows_equal(
        new_manifest.proofs(), reference_manifest_entries(unchanged_rows + new_rows)
    )

    expected_changes = [
        ("a", None, 2, 0),
        ("a", 2, 1, 1),
        (None, 3, 1, 0),
        ("b", 4, 0, 1),
    ]
    assert_rows_equal(new_manifest.changes_since(old_manifest), expected_changes)
    assert new_manifest._leaves_unlike(old_manifest).count() == len(new_rows)
    assert (
        update_manifest(new_manifest, updated_docs.limit(0), f"{tmp_path}/3").root
        == new_manifest.root
    )
    with pytest.raises(ValueError, match="different fields"):
        new_manifest.changes_since(replace(old_manifest, fields=["text"]))
