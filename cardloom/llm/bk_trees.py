"""Vectorized BK-trees over 64-bit fingerprints, stored in flat arrays."""

from collections.abc import Iterator

import numpy as np

from cardloom.llm.arrays import expand_ranges

# An edge ID is ``parent * _NUM_DISTANCES + distance``; the root edge of tree ``t`` is ``-1 - t``.
_NUM_DISTANCES = 65


def _hamming_distance(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.bitwise_count((left ^ right).view(np.uint64)).astype(np.int64)


class BKForest:
    """One BK-tree per ID in ``tree_ids``. Children are keyed by Hamming distance to the parent."""

    def __init__(self, tree_ids: np.ndarray, values: np.ndarray):
        self._values = values
        edges = [np.empty(0, np.int64)]
        children = [np.empty(0, np.int64)]
        pending = np.arange(len(values))
        edge_ids = -1 - tree_ids
        while len(pending):
            # The first value on a free edge becomes its child; the rest descend into that subtree.
            new_edges, first_idx, inverse = np.unique(
                edge_ids, return_index=True, return_inverse=True
            )
            edges.append(new_edges)
            children.append(pending[first_idx])
            parents = pending[first_idx][inverse]
            pending, parents = pending[pending != parents], parents[pending != parents]
            edge_ids = parents * _NUM_DISTANCES + _hamming_distance(
                values[pending], values[parents]
            )
        order = np.argsort(np.concatenate(edges))
        self._edges = np.concatenate(edges)[order]
        self._children = np.concatenate(children)[order]

    def search(
        self, tree_ids: np.ndarray, probes: np.ndarray, radius: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield, level by level, each probe with the values in its tree within ``radius`` bits.

        By the triangle inequality, only edges within ``radius`` of the probe's distance to a node
        can lead to a match, so all others are pruned.
        """
        min_edge = max_edge = -1 - tree_ids
        while len(probes):
            starts = np.searchsorted(self._edges, min_edge)
            counts = np.searchsorted(self._edges, max_edge, side="right") - starts
            nodes = self._children[expand_ranges(starts, counts)]
            probes = np.repeat(probes, counts)
            distances = _hamming_distance(probes, self._values[nodes])
            is_match = distances <= radius
            yield probes[is_match], self._values[nodes[is_match]]
            min_edge = nodes * _NUM_DISTANCES + np.maximum(distances - radius, 0)
            max_edge = nodes * _NUM_DISTANCES + np.minimum(
                distances + radius, _NUM_DISTANCES - 1
            )
