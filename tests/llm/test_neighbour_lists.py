"""Tests for sketch screening and neighbour list merging against exact cosines and a dict-based reference."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cardloom.llm.neighbour_lists import NeighbourRanking
from cardloom.llm.vector_blocks import sketched


def screened(ranking, vectors, block_size):
    nodes = np.arange(len(vectors))
    columns = {
        "node": nodes,
        "space": nodes * 0,
        "peers": nodes * 0,
        "vector": vectors.tolist(),
    }
    sketches = sketched(pa.record_batch(columns), range(1), lambda _: 0)["sketch"]
    floors = np.full(len(nodes), -2.0)
    bounds = np.arange(0, len(nodes) + 1, block_size)
    columns = {
        "block": nodes // block_size,
        "node": nodes,
        "sketch": sketches,
        "floor": floors,
    }
    return ranking.screen(pa.record_batch(columns), bounds).to_pylist()


@pytest.mark.parametrize("width", [2, 7, 64, 1536])
@pytest.mark.parametrize("threshold", [0.5, 0.93, 0.999])
def test_sketches_neither_prune_nor_link_pairs_at_threshold(width, threshold):
    # A heavy-tailed distribution yields vectors where one component uses most of the quantization range.
    first, orthogonal = np.random.default_rng(width).standard_cauchy((2, 500, width))
    first /= np.linalg.norm(first, axis=1, keepdims=True)
    orthogonal -= first * (orthogonal * first).sum(axis=1, keepdims=True)
    orthogonal *= np.sqrt(1 - threshold**2) / np.linalg.norm(
        orthogonal, axis=1, keepdims=True
    )
    pairs = np.stack([first, threshold * first + orthogonal], axis=1).reshape(-1, width)
    rows = screened(NeighbourRanking(threshold, 3, 6), pairs, 2)
    assert {row["node"] for row in rows if row["block"] is not None} == set(range(1000))
    assert not any(row["listed"] for row in rows)


def test_sketches_prune_unrelated_vectors_and_approximate_top_cosines():
    vectors = np.random.default_rng(0).standard_normal((300, 64))
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    top_cosines = -np.sort(-(unit_vectors @ unit_vectors.T))[:, 1:4]
    rows = screened(NeighbourRanking(0.93, 3, 6), vectors, 300)
    assert all(row["block"] is None for row in rows)
    assert np.abs([row["cosines"] for row in rows] - top_cosines).max() < 0.005
    assert screened(NeighbourRanking(0.93, 3, 6), vectors, 1) == []


@settings(deadline=None)
@given(
    st.lists(
        st.tuples(
            st.integers(0, 2), st.integers(0, 9), st.integers(6, 10), st.booleans()
        )
    )
)
def test_merge_keeps_nearest_neighbours_and_links(entries):
    types = {"others": pa.int64(), "cosines": pa.float64(), "new": pa.bool_()}
    schema = pa.schema(
        {"node": pa.int64()} | {name: pa.list_(t) for name, t in types.items()}
    )
    candidates = []
    neighbours_by_node = {}
    expected = []
    for node, neighbour, cosine_tenths, is_new in entries:
        candidates.append(
            dict(zip(schema.names, (node, [neighbour], [cosine_tenths / 10], [is_new])))
        )
        cosine, was_new = neighbours_by_node.setdefault(node, {}).get(
            neighbour, (0, True)
        )
        neighbours_by_node[node][neighbour] = (
            max(cosine, cosine_tenths / 10),
            is_new and was_new,
        )
    for node, neighbours in sorted(neighbours_by_node.items()):
        ranked = [
            (neighbour, *neighbours[neighbour])
            for neighbour in sorted(neighbours, key=lambda n: (-neighbours[n][0], n))
        ]
        links = [entry for entry in ranked[:4] if entry[1] >= 0.9]
        expected.append(
            [node, *map(list, zip(*ranked[: max(2, len(links))])), len(links)]
        )
    merged = NeighbourRanking(0.9, 2, 4).merge(
        pa.RecordBatch.from_pylist(candidates, schema)
    )
    assert [list(row.values()) for row in merged.to_pylist()] == expected
