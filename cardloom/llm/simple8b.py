"""Simple-8b encoding of unsigned 32-bit ids (Anh and Moffat, 2010), with escapes and blocks.

The top four bits of each 64-bit word select how many ids are packed into the remaining sixty. One
large id would increase the bit width of its neighbours, so ids at or above an escape limit are
stored as that limit, with their actual values in a separate escape list. Words never span blocks,
and each block's word and escape offsets are stored, so any block range decodes independently.
"""

from typing import NamedTuple

import numpy as np

IDS_PER_BLOCK = 1024

# Ids per word and bits per id for the sixteen selectors. The first two encode runs of zeros.
_SELECTOR_COUNTS = np.array([240, 120, 60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1])
_SELECTOR_WIDTHS = 60 // _SELECTOR_COUNTS
_SELECTOR_SHIFT = np.uint64(60)


class PackedIds(NamedTuple):
    """Encoded ids. ``offsets`` holds each block's word and escape offsets, then a row of totals."""

    limit: int
    offsets: np.ndarray
    words: np.ndarray
    escapes: np.ndarray


def _choose_escape_limit(ids: np.ndarray) -> int:
    """Return the maximum value of the bit width that minimizes the estimated encoded size."""

    def estimate_bits(width: int) -> float:
        return 64 * len(ids) / (60 // width) + 32 * np.count_nonzero(
            ids >= (1 << width) - 1
        )

    return (1 << min((8, 10, 12, 15, 20, 30), key=estimate_bits)) - 1


def _densest_selectors(codes: np.ndarray) -> np.ndarray:
    """For each start position, return the selector that packs the most codes within the block."""
    remaining_in_block = np.resize(
        np.arange(IDS_PER_BLOCK, 0, -1, dtype=np.int16), len(codes)
    )
    selectors = np.full(len(codes), len(_SELECTOR_COUNTS) - 1, np.uint8)
    window_max, window_size = codes, 1
    for count, width in zip(
        _SELECTOR_COUNTS[-2::-1].tolist(),
        _SELECTOR_WIDTHS[-2::-1].tolist(),
        strict=True,
    ):
        window_max = np.maximum(
            window_max[: window_size - count], window_max[count - window_size :]
        )
        window_size = count
        # Codes that fit a denser selector also fit all sparser ones, so decrement once per fit.
        fits = (window_max < 1 << width) & (
            remaining_in_block[: len(window_max)] >= count
        )
        if not fits.any():
            break
        selectors[: len(fits)] -= fits
    return selectors


def _find_word_starts(selectors: np.ndarray) -> np.ndarray:
    """Return the start position of each word, advancing all blocks by one word per iteration."""
    is_start = np.zeros(len(selectors), bool)
    positions = np.arange(0, len(selectors), IDS_PER_BLOCK)
    while len(positions):
        is_start[positions] = True
        positions = positions + _SELECTOR_COUNTS[selectors[positions]]
        positions = positions[
            (positions % IDS_PER_BLOCK != 0) & (positions < len(selectors))
        ]
    return np.flatnonzero(is_start)


def _payload_selectors(selectors: np.ndarray) -> np.ndarray:
    """Return the distinct selectors in use, excluding those for runs of zeros."""
    return np.flatnonzero(
        np.bincount(selectors, minlength=len(_SELECTOR_COUNTS)) * _SELECTOR_WIDTHS
    )


def encode(ids: np.ndarray) -> PackedIds:
    ids = np.asarray(ids, np.uint32)
    limit = _choose_escape_limit(ids)
    codes = np.minimum(ids, limit)
    escape_positions = np.flatnonzero(ids >= limit)
    selectors = _densest_selectors(codes)
    starts = _find_word_starts(selectors)
    selectors = selectors[starts]
    words = selectors.astype(np.uint64) << _SELECTOR_SHIFT
    for selector in _payload_selectors(selectors):
        word_indices = np.flatnonzero(selectors == selector)
        word_starts = starts[word_indices]
        payload = words[word_indices]
        for i in range(_SELECTOR_COUNTS[selector]):
            payload |= codes[word_starts + i].astype(np.uint64) << np.uint64(
                i * _SELECTOR_WIDTHS[selector]
            )
        words[word_indices] = payload
    block_bounds = np.arange(0, len(ids) + IDS_PER_BLOCK, IDS_PER_BLOCK)
    offsets = np.column_stack(
        [
            np.searchsorted(starts, block_bounds),
            np.searchsorted(escape_positions, block_bounds),
        ]
    )
    return PackedIds(limit, offsets.astype(np.uint32), words, ids[escape_positions])


def decode(packed: PackedIds, first_block: int = 0, end_block: int = -1) -> np.ndarray:
    """Decode the ids in blocks ``[first_block, end_block)``, or in all blocks by default."""
    word_slice, escape_slice = (
        slice(*bounds) for bounds in packed.offsets[[first_block, end_block]].T
    )
    words = packed.words[word_slice]
    selectors = (words >> _SELECTOR_SHIFT).astype(np.uint8)
    counts = _SELECTOR_COUNTS[selectors]
    starts = np.cumsum(counts) - counts
    ids = np.zeros(counts.sum(), np.uint32)
    for selector in _payload_selectors(selectors):
        word_indices = np.flatnonzero(selectors == selector)
        word_starts = starts[word_indices]
        payload = words[word_indices]
        width = int(_SELECTOR_WIDTHS[selector])
        for i in range(_SELECTOR_COUNTS[selector]):
            ids[word_starts + i] = (payload >> np.uint64(i * width)) & np.uint64(
                (1 << width) - 1
            )
    ids[ids == packed.limit] = packed.escapes[escape_slice]
    return ids
