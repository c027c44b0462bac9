"""Cosine similarity between vectors within a block, computed in double precision."""

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa

from cardloom.llm.arrays import run_bounds

_ROWS_PER_BATCH = 1024


def _iter_normalized_blocks(
    rows: pa.RecordBatch, bounds: np.ndarray
) -> Iterator[tuple[slice, np.ndarray]]:
    """Yield each block's row slice and its L2-normalized vectors."""
    vectors = rows["vector"]
    values = vectors.values.to_numpy(zero_copy_only=False)
    offsets = vectors.offsets.to_numpy()
    for start, end in pairwise(bounds.tolist()):
        block = (
            values[offsets[start] : offsets[end]]
            .reshape(end - start, -1)
            .astype(np.float64)
        )
        block /= np.abs(block).max(axis=1, keepdims=True)
        yield slice(start, end), block / np.sqrt(np.einsum("ij,ij->i", block, block))[
            :, None
        ]


def _group_by_space(rows: pa.RecordBatch) -> tuple[pa.RecordBatch, np.ndarray]:
    """Sort the rows by ``space`` and return them with the group boundaries."""
    rows = rows.take(np.argsort(rows["space"].to_numpy(), kind="stable"))
    return rows, run_bounds(rows["space"].to_numpy())


def sketched(
    rows: pa.RecordBatch, trees: range, depth: Callable[[int], int]
) -> pa.RecordBatch:
    """Return each ``node`` and ``space`` with a quantized ``sketch`` and per-tree hash ``codes``.

    A sketch is the vector quantized to int8. A code is a path in a random projection tree, with
    one bit per hyperplane for the side the vector falls on. The number of hyperplanes is ``depth``
    applied to the ``peers`` count of the vector's space.
    """
    rows, bounds = _group_by_space(rows)
    peer_counts = rows["peers"].to_numpy()
    sketches = []
    codes = np.zeros((rows.num_rows, len(trees)), np.int64)
    for block, vectors in _iter_normalized_blocks(rows, bounds):
        num_bits = depth(int(peer_counts[block.start]))
        for tree_idx, tree in enumerate(trees):
            planes = np.random.default_rng(tree).standard_normal(
                (vectors.shape[1], num_bits)
            )
            codes[block, tree_idx] = (vectors @ planes > 0) @ (1 << np.arange(num_bits))
        scaled = vectors * (127 / np.abs(vectors).max(axis=1, keepdims=True))
        sketches += map(np.ndarray.tobytes, np.rint(scaled).astype(np.int8))
    paths = pa.FixedSizeListArray.from_arrays(codes.ravel(), len(trees)).cast(
        pa.list_(pa.int64())
    )
    rows = rows.select(["node", "space"]).append_column(
        "sketch", pa.array(sketches, pa.binary())
    )
    return rows.append_column("codes", paths)


def _spanning_edges(adjacency: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return a sparse edge set that preserves connectivity; a clique needs one edge per member."""
    np.fill_diagonal(adjacency, True)
    parent = adjacency.argmax(axis=1)
    src, dst = (
        parent[idx] for idx in np.nonzero(adjacency & (parent[:, None] < parent))
    )
    src, dst = np.divmod(np.unique(src * len(parent) + dst), len(parent))
    non_roots = np.flatnonzero(parent != np.arange(len(parent)))
    return np.concatenate([non_roots, src]), np.concatenate([parent[non_roots], dst])


def _top_k_mask(cosines: np.ndarray, keep: int) -> np.ndarray:
    """Return a boolean mask of the ``keep`` highest values in each row."""
    keep = min(keep, cosines.shape[1])
    mask = np.zeros(cosines.shape, bool)
    np.put_along_axis(mask, np.argpartition(cosines, -keep)[:, -keep:], True, axis=1)
    return mask


def links_in_blocks(
    threshold: float, keep: int, rows: pa.RecordBatch, bounds: np.ndarray
) -> pa.RecordBatch:
    """Return each node's top ``keep`` edges in its block with a similarity above its ``floor``.

    Rows with a null ``cosine`` only record that a path connects two nodes. They preserve
    connectivity between dense clusters, which the members' top-k lists would otherwise lose.
    """
    nodes = rows["node"].to_numpy()
    floors = rows["floor"].to_numpy()
    edges = [(nodes[:0], nodes[:0], floors[:0])]
    for block, vectors in _iter_normalized_blocks(rows, bounds):
        cosines = vectors @ vectors.T
        block_nodes = nodes[block]
        np.fill_diagonal(cosines, -np.inf)
        adjacency = cosines >= threshold
        candidates = adjacency & (cosines > floors[block, None])
        if (over_limit := candidates.sum(axis=1) > keep).any():
            candidates[over_limit] = _top_k_mask(cosines[over_limit], keep)
        src, dst = np.nonzero(candidates)
        edges.append((block_nodes[src], block_nodes[dst], cosines[src, dst]))
        if adjacency.any():
            src, dst = _spanning_edges(adjacency)
            edges.append(
                (block_nodes[src], block_nodes[dst], np.full(len(src), np.nan))
            )
    node, neighbour, cosine = map(np.concatenate, zip(*edges, strict=True))
    cosine = pa.array(cosine, mask=np.isnan(cosine))
    return pa.record_batch({"node": node, "other": neighbour, "cosine": cosine})


def count_in_tiles(
    threshold: float, rows: pa.RecordBatch, bounds: np.ndarray
) -> pa.RecordBatch:
    """Count each node's neighbours within its tile, weighted by their ``copies``."""
    copies = rows["copies"].to_numpy()
    degrees = np.zeros(rows.num_rows, np.int64)
    is_left, is_right = (
        rows[side].to_numpy(zero_copy_only=False) for side in ("left", "right")
    )
    for block, vectors in _iter_normalized_blocks(rows, bounds):
        left = np.flatnonzero(is_left[block])
        right = np.flatnonzero(is_right[block])
        adjacency = (vectors[left] @ vectors[right].T >= threshold) & (
            left[:, None] != right
        )
        degrees[block.start + left] = adjacency @ copies[block][right]
        degrees[block.start + right] = copies[block][left] @ adjacency
    return pa.record_batch({"node": rows["node"], "links": degrees})


def count_probe_links(
    threshold: float, probes: pa.RecordBatch, rows: pa.RecordBatch
) -> pa.RecordBatch:
    """Count each probe node's neighbours in ``rows``, weighted by their ``copies``."""
    probes, probe_bounds = _group_by_space(probes)
    probe_spaces = probes["space"].to_numpy()
    probes_by_space = {
        probe_spaces[probe_block.start]: (probe_block, vectors)
        for probe_block, vectors in _iter_normalized_blocks(probes, probe_bounds)
    }
    rows, bounds = _group_by_space(rows)
    bounds = np.union1d(bounds, np.arange(0, rows.num_rows, _ROWS_PER_BATCH))
    spaces, nodes, copies = (
        rows[name].to_numpy() for name in ("space", "node", "copies")
    )
    degrees = np.zeros(probes.num_rows, np.int64)
    for block, vectors in _iter_normalized_blocks(rows, bounds):
        if spaces[block.start] in probes_by_space:
            probe_block, probe_vectors = probes_by_space[spaces[block.start]]
            not_self = probes["node"].to_numpy()[probe_block, None] != nodes[block]
            degrees[probe_block] += (
                (probe_vectors @ vectors.T >= threshold) & not_self
            ) @ copies[block]
    return pa.record_batch({"node": probes["node"], "links": degrees})
