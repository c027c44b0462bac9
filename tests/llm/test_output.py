"""Tests for source mixing, sharding and token files."""

import random
from collections import Counter
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import spark_partition_id
from tokenizers import Tokenizer

from cardloom.llm import mixing, sharding, simple8b
from cardloom.llm.token_files import read_token_files, write_token_files
from cardloom.llm.tokenizing import TextEncoder, tokenizer_path
from tests.helpers import (
    assert_rows_equal,
    to_multiset,
    create_dataframe,
    get_executed_plan,
)
from tests.llm.corpus import documents, edge_case_documents, padded, generate_text


def test_allocate_targets_redistributes_excess():
    assert mixing.allocate_targets(1000, [10, 90, 900, 0], [3, 2, 1, 1], 3) == [
        30,
        270,
        700,
        0,
    ]


def test_sources_reach_targets_with_exponentially_tilted_rates(spark):
    rng = random.Random(0)
    sources = ["hot"] * 30 + ["a"] * 9 + ["b"] * 5 + [None, "unwanted"]
    rows = [
        (n, generate_text(rng, rng.randrange(1, 60)), "en", rng.choice(sources))
        for n in range(1500)
    ]
    rows += [
        (2000, None, None, "a"),
        (2001, "", None, "wordless"),
        rows[0],
        (None, "x", "en", "b"),
    ]
    docs = documents(spark, rows)
    weights = {"hot": 1, "a": 1, "b": 1, None: 3, "wordless": 1}
    sized_df = mixing.compute_document_sizes(docs)
    plan = mixing.plan_mix(sized_df, weights)
    mixed_rows = mixing.assign_copies(sized_df, plan).collect()
    total_size = sum(row.size for row in mixed_rows)
    assert sum(source.target for source in plan.sources) == pytest.approx(total_size)
    for source in plan.sources:
        source_rows = [row for row in mixed_rows if row.source == source.source]
        assert (
            abs(sum(row.copies * row.size for row in source_rows) - source.target) <= 60
        )
        assert sum(row.rate * row.size for row in source_rows) == pytest.approx(
            source.target, rel=1e-3
        )
        for row in source_rows:
            assert row.rate == pytest.approx(
                min(3, np.exp(min(source.tilt * row.size, 9)))
            )
            assert np.floor(row.rate) <= row.copies <= np.ceil(row.rate) <= 3
    copies_by_id = {row.doc_id: row.copies for row in mixed_rows}
    expected = [row for row in padded(rows) for _ in range(copies_by_id[row[0]])]
    assert_rows_equal(mixing.mix_documents(docs.repartition(5), weights), expected)


def test_sampling_rates_match_bisection_reference(spark):
    def reference_rates(sizes, target):
        low, high = -9.0, 9.0
        for _ in range(60):
            rates = np.minimum(3, np.exp((tilt := (low + high) / 2) * sizes))
            low, high = (tilt, high) if rates @ sizes < target else (low, tilt)
        return rates

    sizes = {"a": np.arange(1, 31), "b": np.arange(1, 21)}
    rows = [
        (source, int(size))
        for source, source_sizes in sizes.items()
        for size in source_sizes
    ]
    docs = documents(
        spark, [(n, "x " * size, "en", source) for n, (source, size) in enumerate(rows)]
    )
    sized_df = mixing.compute_document_sizes(docs)
    mixed_df = mixing.assign_copies(
        sized_df, mixing.plan_mix(sized_df, {"a": 1, "b": 2})
    ).orderBy("doc_id")
    expected = np.concatenate(
        [reference_rates(sizes["a"], 225), reference_rates(sizes["b"], 450)]
    )
    assert [row.rate for row in mixed_df.collect()] == pytest.approx(expected, rel=1e-3)


def test_mix_handles_equal_sized_and_edge_case_documents(spark):
    rows = [(n, "two words", "en", "ab"[n < 100]) for n in range(400)]
    mixed_df = mixing.mix_documents(documents(spark, rows), {"a": 1, "b": 1})
    assert_rows_equal(mixed_df.groupBy("source").count(), [("a", 200), ("b", 200)])
    edge_cases = [(*row[:3], None) for row in edge_case_documents()]
    assert_rows_equal(
        mixing.mix_documents(documents(spark, edge_cases), {None: 1}),
        padded(edge_cases),
    )


@pytest.mark.parametrize("dimensions, bits", [(1, 4), (2, 4), (3, 3), (4, 2)])
def test_hilbert_curve_visits_every_cell_in_unit_steps(dimensions, bits):
    cells = np.array(list(product(range(2**bits), repeat=dimensions)))
    index = sharding.hilbert_index(list(cells.T), bits)
    assert sorted(index) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[np.argsort(index)], axis=0)).sum(axis=1) == 1).all()


def test_assign_shards_balances_partitions_without_hash_partitioning(spark):
    rng = random.Random(2)
    docs = documents(
        spark, [(n, generate_text(rng, 20), "en", "hot") for n in range(800)]
    )
    sharded_df = sharding.assign_shards(docs, ["source", "doc_id"], shards=4)
    assert "hashpartitioning" not in get_executed_plan(sharded_df)
    partition_sizes = dict(sharded_df.groupBy(spark_partition_id()).count().collect())
    assert len(partition_sizes) == 8 and max(partition_sizes.values()) < 115


@pytest.mark.parametrize("shards", [7, 2000])
def test_shards_are_balanced_contiguous_and_complete(spark, shards):
    rows = [(n, "copy" if n % 3 else f"text {n}", "en", "hot") for n in range(300)]
    rows += [(1, "copy", "en", "hot")] * 60 + edge_case_documents()
    sharded_rows = sharding.assign_shards(
        documents(spark, rows), ["source", "lang"], shards
    ).collect()
    assert to_multiset(row[:-2] for row in sharded_rows) == to_multiset(padded(rows))
    sizes = Counter(row.shard for row in sharded_rows)
    assert set(sizes) <= set(range(shards))
    assert {sizes[n] - len(rows) // shards for n in range(shards)} <= {0, 1}
    assert {row[-2:] for row in sharded_rows} == {
        (n, slot) for n in sizes for slot in range(sizes[n])
    }


def test_shards_are_consecutive_ranges_in_hilbert_order(spark):
    cells = list(product(range(8), repeat=2))
    schema = "doc_id bigint, text string, x int, y int, shard string, slot string"
    docs = create_dataframe(
        spark, schema, [(n, "t", *cell, "old", "old") for n, cell in enumerate(cells)]
    )
    hilbert_order = np.argsort(
        sharding.hilbert_index(list(np.array(cells).T), 3)
    ).tolist()
    expected = [
        (n, "t", *cells[n], *divmod(position, 16))
        for position, n in enumerate(hilbert_order)
    ]
    assert_rows_equal(sharding.assign_shards(docs, ["x", "y"], 4, bits=3), expected)


def test_written_shards_are_clustered_in_every_dimension(spark, tmp_path):
    grid = product(range(16), repeat=2)
    rows = [(n, "text", f"l{x:02d}", f"s{y:02d}") for n, (x, y) in enumerate(grid)]
    path = str(tmp_path / "shards")
    stored_rows = sharding.write_shards(
        documents(spark, rows), path, ["lang", "source"], 16
    ).collect()
    for shard, column in product(range(16), ("lang", "source")):
        assert len({row[column] for row in stored_rows if row.shard == shard}) == 4


RUNS = st.tuples(st.integers(0, 32), st.integers(1, 700), st.integers(0, 99))


@settings(deadline=None)
@given(st.lists(RUNS, max_size=8))
def test_simple8b_round_trip_by_block(runs):
    parts = [
        np.random.default_rng(seed).integers(0, 2**bits, size)
        for bits, size, seed in runs
    ]
    ids = np.concatenate([np.empty(0, int), *parts])
    packed = simple8b.encode(ids)
    block_size = simple8b.IDS_PER_BLOCK
    assert simple8b.decode(packed).tolist() == ids.tolist()
    for block in range(len(packed.offsets) - 1):
        assert (
            simple8b.decode(packed, block, block + 1)
            == ids[block * block_size :][:block_size]
        ).all()


def test_simple8b_escapes_rare_large_ids_without_increasing_bit_width():
    ids = np.where(np.arange(10_240) % 50 == 0, 2**32 - 1, 200)
    packed = simple8b.encode(ids)
    assert len(packed.escapes) == 205 and len(packed.words) <= len(ids) / 7 + 10


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_memoization_does_not_change_token_ids(name):
    tokenizer = Tokenizer.from_file(tokenizer_path(name))
    encoder = TextEncoder(tokenizer.to_str(), memo_words=50)
    parts = [*" \n\t\x0b\x1c\x85\xa0　aZİΣß1.'é́😀\x00", "'s", "<|endoftext|>", "the"]

    @settings(deadline=None)
    @given(st.lists(st.lists(st.sampled_from(parts)).map("".join), min_size=1))
    def check_encoding(texts):
        ids, counts = encoder.encode(pa.array(texts), 2)
        expected = [
            [*tokenizer.encode(text, add_special_tokens=False).ids, 2] for text in texts
        ]
        assert (ids.tolist(), counts.tolist()) == (
            sum(expected, []),
            list(map(len, expected)),
        )

    check_encoding()


def test_token_files_round_trip(spark, tmp_path, as_if_large):
    rng = random.Random(2)
    path = str(tmp_path / "tokens")
    rows = [
        (n - 50, generate_text(rng, rng.randrange(200))) for n in range(200)
    ] + edge_case_documents()
    write_token_files(documents(spark, rows), path, tokenizer_path())
    stored_rows = read_token_files(spark, path).orderBy("start").collect()
    tokenizer = Tokenizer.from_file(tokenizer_path())
    expected = [
        (r[0], [*tokenizer.encode(r[1] or "", add_special_tokens=False).ids, 2])
        for r in rows
    ]
    assert to_multiset(
        (row.doc_id, np.frombuffer(row.ids, "<u4").tolist()) for row in stored_rows
    ) == to_multiset(expected)
    assert [row.doc_id for row in stored_rows] == [
        None,
        *sorted(r[0] for r in rows if r[0] is not None),
    ]
    assert [row.start for row in stored_rows] == [
        0,
        *np.cumsum([row.n_tokens for row in stored_rows])[:-1],
    ]
    assert len(list(tmp_path.glob("tokens/*.s8b"))) > 1
    with pytest.raises(FileExistsError):
        write_token_files(documents(spark, rows), path, tokenizer_path())
