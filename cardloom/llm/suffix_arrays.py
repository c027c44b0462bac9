"""Branching tandem repeats from an enhanced suffix array (Abouelhoda, Kurtz and Ohlebusch, 2004).

The input is an array of 64-bit symbols. Its first and last symbols must be unique sentinels, and
the first must be the smallest symbol. The suffix array, its inverse and the LCP array replace the
suffix tree, which is never built.
"""

from itertools import pairwise

import numpy as np

from cardloom.llm.arrays import run_bounds, expand_ranges

# Approximate number of symbols compared, or suffixes tested, per batch.
_CELLS = 1 << 20


def build_suffix_array(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffix array and ranks. Each prefix-doubling step sorts only tied suffixes."""
    size = len(symbols)
    suffixes = np.arange(size)
    ranks = np.empty(size, np.int64)
    slots = np.arange(size)
    keys = symbols
    prefix_length = 1
    while len(slots):
        order = np.argsort(keys)
        suffixes[slots] = tied_suffixes = suffixes[slots[order]]
        bounds = run_bounds(keys[order])
        group_sizes = np.diff(bounds)
        ranks[tied_suffixes] = np.repeat(slots[bounds[:-1]], group_sizes)
        is_tied = np.repeat(group_sizes > 1, group_sizes)
        slots = slots[is_tied]
        tied_suffixes = tied_suffixes[is_tied]
        keys = ranks[tied_suffixes] * size + ranks[tied_suffixes + prefix_length]
        prefix_length = 2 * prefix_length
    return suffixes, ranks


def match_lengths(
    symbols: np.ndarray, first: np.ndarray, second: np.ndarray, step: int = 1
) -> np.ndarray:
    """Return the match length for each pair of distinct positions; ``step=-1`` scans backward."""
    lengths = np.zeros(len(first), np.int64)
    active = np.arange(len(first))
    width = 1
    while len(active):
        width = min(width, max(_CELLS // len(active), 1))
        offsets = step * (lengths[active, None] + np.arange(width))
        first_window = symbols.take(first[active, None] + offsets, mode="clip")
        second_window = symbols.take(second[active, None] + offsets, mode="clip")
        mismatches = first_window != second_window
        has_mismatch = mismatches.any(axis=1)
        lengths[active] += np.where(has_mismatch, mismatches.argmax(axis=1), width)
        active, width = active[~has_mismatch], 2 * width
    return lengths


def build_lcp_array(
    symbols: np.ndarray, suffixes: np.ndarray, ranks: np.ndarray
) -> np.ndarray:
    """Return each suffix's common prefix length with its predecessor in rank, plus a trailing 0.

    If the same symbol precedes both suffixes, the value is reducible: the match ends where the
    previous position's match ended. Only irreducible values are computed by direct comparison,
    which takes O(n log n) steps (Kärkkäinen, Manzini and Puglisi, 2009).
    """
    positions = np.arange(len(symbols))
    predecessors = suffixes[ranks - 1]
    irreducible = np.flatnonzero(symbols[positions - 1] != symbols[predecessors - 1])
    match_ends = np.zeros(len(symbols), np.int64)
    match_ends[irreducible] = irreducible + match_lengths(
        symbols, irreducible, predecessors[irreducible]
    )
    return np.append((np.maximum.accumulate(match_ends) - positions)[suffixes], 0)


def _find_first_below(
    values: np.ndarray, starts: np.ndarray, limits: np.ndarray
) -> np.ndarray:
    """Return the first index at or after each start with a value below its limit; it must exist."""
    values = np.append(values, 0) if len(values) % 2 else values
    indices = np.where(values[starts] < limits, starts, starts | 1)
    if len(unresolved := np.flatnonzero(values[indices] >= limits)):
        pair_minima = np.minimum(values[::2], values[1::2])
        limits = limits[unresolved]
        pair_starts = 2 * _find_first_below(
            pair_minima, starts[unresolved] // 2 + 1, limits
        )
        indices[unresolved] = pair_starts + (values[pair_starts] >= limits)
    return indices


class _LcpIntervals:
    """The LCP intervals with positive ``depth``, stored as rank ranges ``[begin, end)``.

    ``big_begin`` and ``big_end`` delimit each interval's largest child. All other children are
    listed in ``parent``, ``child_begin`` and ``child_end``.
    """

    def __init__(self, lcp: np.ndarray):
        size, splits = len(lcp), np.flatnonzero(lcp)
        # A stable sort by depth makes the split points of each interval contiguous.
        splits = splits[np.argsort(lcp[splits], kind="stable")]
        ends = _find_first_below(lcp, splits, lcp[splits])
        bounds = run_bounds(lcp[splits] * size + ends)
        run_starts = bounds[:-1]
        interval_ids = np.arange(len(bounds) - 1)
        self.depth = lcp[splits[run_starts]]
        self.end = ends[run_starts]
        self.begin = (
            size
            - 1
            - _find_first_below(lcp[::-1], size - 1 - splits[run_starts], self.depth)
        )

        begins = np.insert(splits, run_starts, self.begin)
        ends = np.insert(splits, bounds[1:], self.end)
        parent = np.repeat(interval_ids, np.diff(bounds) + 1)
        largest_key = np.maximum.reduceat(
            (ends - begins) * size + begins, run_starts + interval_ids
        )
        self.big_begin = largest_key % size
        self.big_end = self.big_begin + largest_key // size
        is_small = begins != self.big_begin[parent]
        self.parent = parent[is_small]
        self.child_begin = begins[is_small]
        self.child_end = ends[is_small]


def _in_range(ranks: np.ndarray, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
    return (begin <= ranks) & (ranks < end)


def find_branching_squares(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the end and period of every square ``ww`` not followed by the first symbol of ``w``.

    The suffixes starting at the two halves lie in different children of the LCP interval of ``w``,
    so at least one is outside the largest child. Only those suffixes are tested, each at most log n
    times: for a second half elsewhere in the interval, and for a first half in the largest child.
    """
    suffixes, ranks = build_suffix_array(symbols)
    intervals = _LcpIntervals(build_lcp_array(symbols, suffixes, ranks))
    child_sizes = intervals.child_end - intervals.child_begin
    ends = [np.zeros(0, np.int64)]
    periods = [np.zeros(0, np.int64)]
    for start, stop in pairwise(run_bounds(np.cumsum(child_sizes) // _CELLS)):
        child = np.repeat(np.arange(start, stop), child_sizes[start:stop])
        positions = suffixes[
            expand_ranges(intervals.child_begin[start:stop], child_sizes[start:stop])
        ]
        parent = intervals.parent[child]
        depth = intervals.depth[parent]
        right_ranks = ranks[positions + depth]
        left_ranks = ranks.take(positions - depth, mode="clip")
        is_first_half = _in_range(
            right_ranks, intervals.begin[parent], intervals.end[parent]
        )
        is_first_half &= ~_in_range(
            right_ranks, intervals.child_begin[child], intervals.child_end[child]
        )
        is_second_half = _in_range(
            left_ranks, intervals.big_begin[parent], intervals.big_end[parent]
        )
        ends += [
            (positions + 2 * depth)[is_first_half],
            (positions + depth)[is_second_half],
        ]
        periods += [depth[is_first_half], depth[is_second_half]]
    return np.concatenate(ends), np.concatenate(periods)
