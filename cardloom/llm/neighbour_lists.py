"""Per-node nearest-neighbour lists, and the block screening that generates their candidates.

A sketch is an int8-quantized vector, scaled so that its largest component is 127. The angular error
from quantization is bounded in terms of the sketch's norm. Sketches therefore closely approximate a
node's neighbour ranking and, for most nodes, rule out any link (a pair whose cosine similarity meets
the threshold) within the block.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from cardloom.llm.arrays import run_bounds

# Entries are sorted by descending cosine similarity, and the first ``listed`` of them are links.
LISTS_SCHEMA = "node bigint, others array<bigint>, cosines array<double>, new array<boolean>, listed int"
SCREENED_SCHEMA = f"{LISTS_SCHEMA}, block bigint, floor double"

_COSINES_PER_BATCH = 1 << 20
# Well above the float32 rounding error of a cosine similarity.
_ROUNDING_TOLERANCE = 1e-3


def _iter_stacked_blocks(
    sketches: pa.Array, bounds: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row indices and stacked sketches for each batch of same-shaped blocks."""
    values = np.frombuffer(b"".join(sketches.to_numpy(zero_copy_only=False)), np.int8)
    lengths = pc.binary_length(sketches).to_numpy().astype(np.int64)
    offsets = np.cumsum(lengths) - lengths
    starts = bounds[:-1]
    sizes = np.diff(bounds)
    for size, dim in set(zip(sizes.tolist(), lengths[starts].tolist(), strict=True)):
        matching_starts = starts[(sizes == size) & (lengths[starts] == dim), None]
        batch_size = _COSINES_PER_BATCH // (size * max(size, dim)) + 1
        for batch_starts in np.split(
            matching_starts, range(batch_size, len(matching_starts), batch_size)
        ):
            stack = values[offsets[batch_starts] + np.arange(size * dim)].reshape(
                -1, size, dim
            )
            yield batch_starts + np.arange(size), stack.astype(np.float32)


@dataclass(frozen=True)
class NeighbourRanking:
    """Keep each node's nearest ``neighbours``, plus further links up to ``longest`` entries in total."""

    threshold: float
    neighbours: int
    longest: int

    @property
    def below_links(self) -> float:
        """The largest cosine similarity strictly below the link threshold."""
        return math.nextafter(self.threshold, -math.inf)

    def merge(self, lists: pa.RecordBatch) -> pa.RecordBatch:
        """Merge each node's lists into one. An entry stays ``new`` only if every occurrence is new."""
        nodes = lists["node"].take(pc.list_parent_indices(lists["others"]))
        entries = (lists[name].flatten() for name in ("others", "cosines", "new"))
        return self._lists(
            *(column.to_numpy(zero_copy_only=False) for column in (nodes, *entries))
        )

    def offers(self, pairs: pa.RecordBatch) -> pa.RecordBatch:
        """Group ``node``, ``other`` and ``cosine`` rows into lists with every entry marked new."""
        return self._lists(
            *(column.to_numpy() for column in pairs.columns), np.ones(len(pairs), bool)
        )

    def screen(self, batch: pa.RecordBatch, bounds: np.ndarray) -> pa.RecordBatch:
        """Compare the ``sketch`` of each ``node`` with the other sketches in its ``block``.

        Returns each node's nearest candidates that score above its ``floor``. Cosines are capped
        below the threshold, so an approximate score never creates a link. A node that may have a
        link in a block also emits a row with no list, flagging that block for exact comparison.
        """
        nodes = batch["node"].to_numpy()
        floors = batch["floor"].to_numpy()
        matches = []
        needs_exact_check = np.zeros(len(nodes), bool)
        for row_indices, stack in _iter_stacked_blocks(batch["sketch"], bounds):
            _, size, dim = stack.shape
            norms = np.linalg.norm(stack, axis=2)
            cosines = (
                stack
                @ stack.transpose(0, 2, 1)
                / (norms[:, :, None] * norms[:, None, :])
            )
            cosines[:, np.arange(size), np.arange(size)] = -np.inf
            k = min(self.neighbours, size)
            nearest = np.argpartition(cosines, -k)[..., -k:]
            top_cosines = np.take_along_axis(cosines, nearest, 2).astype(np.float64)
            angle_error = np.arcsin(np.minimum(math.sqrt(dim) / 2 / norms, 1))
            max_angle = (
                math.acos(self.threshold)
                + angle_error
                + angle_error.max(axis=1, keepdims=True)
            )
            needs_exact_check[row_indices] = (
                top_cosines.max(axis=2)
                >= np.cos(np.minimum(max_angle, np.pi)) - _ROUNDING_TOLERANCE
            )
            top_cosines = np.minimum(top_cosines, self.below_links)
            block, row, _ = above_floor = np.nonzero(
                top_cosines > floors[row_indices, None]
            )
            matches.append(
                (
                    row_indices[block, row],
                    row_indices[block, nearest[above_floor]],
                    top_cosines[above_floor],
                )
            )
        node_rows, neighbour_rows, cosine = map(
            np.concatenate, zip(*matches, strict=True)
        )
        candidates = self._lists(
            nodes[node_rows], nodes[neighbour_rows], cosine, np.ones(len(cosine), bool)
        )
        flagged_rows = batch.select(["node", "block", "floor"]).filter(
            needs_exact_check
        )
        combined = pa.concat_tables(
            map(pa.table, (candidates, flagged_rows)), promote_options="default"
        )
        return pa.record_batch(
            [column.combine_chunks() for column in combined.columns],
            combined.column_names,
        )

    def _lists(
        self,
        node: np.ndarray,
        neighbour: np.ndarray,
        cosine: np.ndarray,
        is_new: np.ndarray,
    ) -> pa.RecordBatch:
        order = np.lexsort((neighbour, node))
        node, neighbour, is_first = (
            node[order],
            neighbour[order],
            np.ones(len(node), bool),
        )
        is_first[1:] = (node[1:] != node[:-1]) | (neighbour[1:] != neighbour[:-1])
        pair_starts = np.flatnonzero(is_first)
        node = node[pair_starts]
        neighbour = neighbour[pair_starts]
        cosine = np.maximum.reduceat(cosine[order], pair_starts)
        is_new = np.minimum.reduceat(is_new[order], pair_starts)

        order = np.lexsort((-cosine, node))
        bounds = run_bounds(node)
        rank = np.arange(len(node)) - np.repeat(bounds[:-1], np.diff(bounds))
        is_link = cosine[order] >= self.threshold
        within_limit = rank < self.longest
        keep_mask = within_limit & (is_link | (rank < self.neighbours))
        offsets = pa.array(np.append(0, np.cumsum(keep_mask))[bounds], pa.int32())
        columns = {"others": neighbour, "cosines": cosine, "new": is_new}
        selected = order[keep_mask]
        lists = {
            name: pa.ListArray.from_arrays(offsets, columns[name][selected])
            for name in columns
        }
        link_counts = np.add.reduceat(
            is_link & within_limit, bounds[:-1], dtype=np.int32
        )
        return pa.record_batch(
            {"node": node[bounds[:-1]], **lists, "listed": link_counts}
        )
