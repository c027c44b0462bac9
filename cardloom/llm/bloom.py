"""Detect possibly duplicated hashes with a pair of Bloom filters."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf

from cardloom.llm.arrays import mix_hash64

MAX_FILTER_BYTES = 64 * 1024 * 1024
_BITS_PER_VALUE = 16
_NUM_HASH_BITS = 4
_SEGMENT_WORDS = 1 << 13
_SEGMENT_SCHEMA = "segment bigint, once binary, twice binary"


def _places(hashes: np.ndarray, num_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Map each hash to a word index and bit mask. Using one 64-bit word costs one memory access."""
    hashes = hashes.view(np.uint64)
    mixed = mix_hash64(hashes)
    mask = np.zeros(len(hashes), np.uint64)
    for i in range(_NUM_HASH_BITS):
        mask |= np.uint64(1) << ((mixed >> np.uint64(6 * i)) & np.uint64(63))
    return (hashes % np.uint64(num_words)).astype(np.int64), mask


def _insert_hashes(
    seen_once: np.ndarray, seen_twice: np.ndarray, hashes: np.ndarray
) -> None:
    hashes = np.sort(hashes)
    word_idx, mask = _places(hashes, len(seen_once))
    is_duplicate = (seen_once[word_idx] & mask) == mask
    is_duplicate[1:] |= hashes[1:] == hashes[:-1]
    np.bitwise_or.at(seen_twice, word_idx[is_duplicate], mask[is_duplicate])
    np.bitwise_or.at(seen_once, word_idx, mask)


def _build_segment_batch(
    segment: int, seen_once: np.ndarray, seen_twice: np.ndarray
) -> pa.RecordBatch:
    return pa.record_batch(
        {
            "segment": [segment],
            "once": [seen_once.tobytes()],
            "twice": [seen_twice.tobytes()],
        }
    )


def _merge_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge the partial filters per segment. A bit seen once in two of them counts as seen twice."""
    filters: dict[int, tuple[np.ndarray, np.ndarray]] = {}
    for batch in batches:
        for segment, *serialized in zip(*batch.columns, strict=True):
            seen_once, seen_twice = (
                np.frombuffer(value.as_py(), np.uint64) for value in serialized
            )
            acc_once, acc_twice = filters.get(
                segment.as_py(), (np.uint64(0), np.uint64(0))
            )
            filters[segment.as_py()] = acc_once | seen_once, acc_twice | seen_twice | (
                acc_once & seen_once
            )
    for segment, (seen_once, seen_twice) in filters.items():
        yield _build_segment_batch(segment, seen_once, seen_twice)


def build_duplicate_filter(
    hashes: DataFrame, max_bytes: int = MAX_FILTER_BYTES
) -> np.ndarray:
    """Build the seen-twice filter, up to ``max_bytes``, for a materialized column of 64-bit hashes.

    Each task builds a seen-once and a seen-twice filter. These are merged per segment on the
    executors, and only the final seen-twice filter is collected. It has no false negatives, but its
    false positive rate rises when the number of values exceeds its capacity.
    """
    num_words = max(1, min(hashes.count() * _BITS_PER_VALUE // 64, max_bytes // 8))

    def build_partial_filters(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        seen_once, seen_twice = np.zeros((2, num_words), np.uint64)
        for batch in batches:
            _insert_hashes(seen_once, seen_twice, batch.column(0).to_numpy())
        for start in range(0, num_words, _SEGMENT_WORDS):
            segment = slice(start, start + _SEGMENT_WORDS)
            yield _build_segment_batch(start, seen_once[segment], seen_twice[segment])

    # Build one pair of filters per core, regardless of the number of input files.
    num_cores = hashes.sparkSession.sparkContext.defaultParallelism
    partial_filters = hashes.coalesce(num_cores).mapInArrow(
        build_partial_filters, _SEGMENT_SCHEMA
    )
    merged = partial_filters.repartition("segment").mapInArrow(
        _merge_segments, _SEGMENT_SCHEMA
    )
    seen_twice = np.zeros(num_words, np.uint64)
    for start, bits in merged.select("segment", "twice").collect():
        seen_twice[start : start + len(bits) // 8] = np.frombuffer(bits, np.uint64)
    return seen_twice


def find_duplicate_candidates(
    df: DataFrame, value_hash: Column, max_bytes: int = MAX_FILTER_BYTES
) -> DataFrame:
    """Return rows with a duplicated hash, plus a few false positives. Materialize ``df`` first."""
    broadcast_filter = df.sparkSession.sparkContext.broadcast(
        build_duplicate_filter(df.select(value_hash), max_bytes)
    )

    def is_candidate(hashes: pa.Array) -> pa.Array:
        word_idx, mask = _places(hashes.to_numpy(), len(broadcast_filter.value))
        return pa.array((broadcast_filter.value[word_idx] & mask) == mask)

    return df.filter(arrow_udf(is_candidate, "boolean")(value_hash))
