"""Greedy string tiling of two token sequences (Wise, 1993)."""

import numpy as np

from cardloom.llm.arrays import RollingHash


class _TokenSequence:
    """A token sequence with its rolling Karp-Rabin hash and a mask of marked tokens."""

    def __init__(self, values: np.ndarray):
        self.values = values
        self.marked = np.zeros(len(values), bool)
        self._hash = RollingHash(values)

    def free_windows(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the starts and hashes of all windows of ``length`` with no marked tokens."""
        cumulative_marks = np.concatenate([[0], np.cumsum(self.marked)])
        starts = np.flatnonzero(cumulative_marks[length:] == cumulative_marks[:-length])
        return starts, self._hash.of(starts, starts + length)

    def is_free(self, start: int, length: int) -> bool:
        # Checking the endpoints suffices: earlier tiles are too long to lie strictly between them.
        return not (self.marked[start] or self.marked[start + length - 1])


def _has_common_window(
    pattern: _TokenSequence, text: _TokenSequence, length: int
) -> bool:
    return bool(
        np.isin(pattern.free_windows(length)[1], text.free_windows(length)[1]).any()
    )


def _mark_matches(pattern: _TokenSequence, text: _TokenSequence, length: int) -> int:
    """Mark non-overlapping matches of ``length`` from left to right and return their count."""
    (pattern_starts, pattern_hashes), (text_starts, text_hashes) = (
        seq.free_windows(length) for seq in (pattern, text)
    )
    match_indices = np.flatnonzero(np.isin(text_hashes, pattern_hashes))[::-1]
    starts_by_hash: dict[int, list[int]] = {}
    for start, key in zip(
        text_starts[match_indices].tolist(),
        text_hashes[match_indices].tolist(),
        strict=True,
    ):
        starts_by_hash.setdefault(key, []).append(start)
    num_tiles = 0
    for start, key in zip(
        pattern_starts.tolist(), pattern_hashes.tolist(), strict=True
    ):
        candidates = starts_by_hash.get(key)
        while candidates and pattern.is_free(start, length):
            text_start = candidates.pop()
            pattern_span = slice(start, start + length)
            text_span = slice(text_start, text_start + length)
            if (
                text.is_free(text_start, length)
                and (pattern.values[pattern_span] == text.values[text_span]).all()
            ):
                pattern.marked[pattern_span] = text.marked[text_span] = True
                num_tiles += 1
    return num_tiles


def compute_tile_lengths(
    pattern: np.ndarray, text: np.ndarray, min_length: int
) -> list[int]:
    """Return the tile lengths in descending order. Each token belongs to at most one tile.

    Each pass binary-searches for the longest run of unmarked tokens common to both sequences, then
    marks all matches of that length. Matches may occur at any position and in any order.
    """
    pattern_seq = _TokenSequence(pattern)
    text_seq = _TokenSequence(text)
    lengths: list[int] = []
    max_length = min(len(pattern), len(text))
    while max_length >= min_length and _has_common_window(
        pattern_seq, text_seq, min_length
    ):
        low = min_length
        high = max_length
        probe = max_length
        while low < high:
            low, high = (
                (probe, high)
                if _has_common_window(pattern_seq, text_seq, probe)
                else (low, probe - 1)
            )
            probe = (low + high + 1) // 2
        lengths += [low] * _mark_matches(pattern_seq, text_seq, low)
        max_length = low - 1
    return lengths
