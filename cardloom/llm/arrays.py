"""Vectorized text processing within a task, in chunks of bounded size."""

import codecs
from collections.abc import Callable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, make_valid_utf8

# Approximate bytes of text per chunk; one long text may exceed it. Each row adds a fixed overhead.
PIECE_BYTES = 1 << 20
_ROW_BYTES = 512

_HASH_BASE = 0x9E3779B97F4A7C15
_INVERSE_HASH_BASE = pow(_HASH_BASE, -1, 1 << 64)

# Maps the bytes of letters and digits to themselves and every other ASCII byte to a space.
ALPHANUMERIC_BYTE_MAP = bytes(
    b if b > 127 or chr(b).isalnum() else 32 for b in range(256)
)
# Scripts that are written without spaces between words.
_UNSPACED_SCRIPT_PATTERN = (
    r"([\p{Han}\p{Hiragana}\p{Katakana}\p{Khmer}\p{Lao}\p{Myanmar}\p{Thai}])"
)


def run_bounds(values: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal values, followed by the end of the last run."""
    if not len(values):
        return np.zeros(1, np.int64)
    return np.concatenate(
        [[0], np.flatnonzero(values[1:] != values[:-1]) + 1, [len(values)]]
    )


def expand_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the concatenated indices of the given ranges."""
    ends = np.cumsum(lengths)
    return np.repeat(starts - (ends - lengths), lengths) + np.arange(
        ends[-1] if len(ends) else 0
    )


def pieces(texts: pa.Array) -> Iterator[tuple[int, pa.Array]]:
    """Yield consecutive chunks of whole texts with their row offsets. Nulls become empty."""
    sizes = (
        pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64) + _ROW_BYTES
    )
    for start, end in pairwise(
        run_bounds((np.cumsum(sizes) - sizes) // PIECE_BYTES).tolist()
    ):
        yield start, texts[start:end].fill_null("")


def separate_long_texts(texts: pa.Array) -> tuple[pa.Array, dict[int, pa.Buffer]]:
    """Blank out texts over ``PIECE_BYTES`` and return them separately by row, without copying."""
    is_long = pc.binary_length(texts).fill_null(0).to_numpy() > PIECE_BYTES
    long_texts = {}
    for row in np.flatnonzero(is_long).tolist():
        text = texts[row : row + 1].cast(pa.large_binary())
        _, offsets, data = text.buffers()
        long_texts[row] = data[
            slice(*np.frombuffer(offsets, np.int64, 2, 8 * text.offset))
        ]
    if long_texts:
        texts = texts.take(pa.array(np.arange(len(texts)), mask=is_long)).fill_null("")
    return texts, long_texts


def iter_text_chunks(
    text: pa.Buffer,
    byte_map: bytes,
    preprocess: Callable[[pa.Array], pa.Array] = lambda texts: texts,
) -> Iterator[pa.Array]:
    """Split a long text into single-element arrays of about ``PIECE_BYTES`` each.

    Chunks end at word boundaries, so ``split_words`` finds the same words as in the whole text.
    ``preprocess`` is applied first and must work character by character, as ``fold`` does.
    """
    offsets = range(0, len(text), PIECE_BYTES)
    pending = []
    chunks = (text[offset : offset + PIECE_BYTES].to_pybytes() for offset in offsets)
    for decoded in codecs.iterdecode(chunks, "utf-8"):
        part = preprocess(pa.array([decoded]))[0].as_buffer().to_pybytes()
        if split_at := part.translate(byte_map).rfind(b" ") + 1:
            yield _flush_parts(pending, part[:split_at])
        pending.append(part[split_at:])
    yield _flush_parts(pending, b"")


def _flush_parts(parts: list[bytes], last: bytes) -> pa.Array:
    text = b"".join([*parts, last])
    parts.clear()
    return pa.array([text], pa.large_binary())


def apply_text_udf(
    func: Callable[[pa.Array], pa.Array], return_type: str, text: Column
) -> Column:
    """Apply a vectorized function to a column. Nulls become empty and invalid UTF-8 U+FFFD."""

    def apply_in_chunks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for _, texts in pieces(batch):
                yield func(texts)

    return arrow_udf(apply_in_chunks, return_type)(make_valid_utf8(text))


def fold(texts: pa.Array, pairs: bool = False) -> pa.Array:
    """Lowercase texts and turn non-ASCII characters other than letters, marks or digits to spaces.

    In scripts without spaces, each character becomes a word, or each bigram if ``pairs`` is set.
    """
    lowered = pc.replace_substring_regex(
        pc.utf8_lower(texts), r"[^\x00-\x7f\pL\pM\pN]+", " "
    )
    return pc.replace_substring_regex(
        lowered, _UNSPACED_SCRIPT_PATTERN, r"\1 \1" if pairs else r" \1 "
    )


def _powers(base: int, count: int) -> np.ndarray:
    return np.cumprod(np.full(count, base, np.uint64))


def mix_hash64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective 64-bit mix in which every output bit depends on all input bits."""
    for multiplier in (0xBF58476D1CE4E5B9, 0x94D049BB133111EB):
        values = (values ^ (values >> np.uint64(30))) * np.uint64(multiplier)
    return values ^ (values >> np.uint64(31))


class RollingHash:
    """Karp-Rabin hashes of arbitrary ranges of a sequence, computed from polynomial prefix sums."""

    def __init__(self, values: np.ndarray):
        self._sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values * _powers(_HASH_BASE, len(values)), out=self._sums[1:])
        self._unshift = _powers(_INVERSE_HASH_BASE, len(values))

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix_hash64(
            (self._sums[ends] - self._sums[starts]) * self._unshift[starts]
        )


def _hash_in_chunks(values: np.ndarray) -> np.ndarray:
    """Compute the ``RollingHash`` of a whole sequence one chunk at a time to bound memory use."""
    total = 0
    for start in range(0, len(values), PIECE_BYTES):
        chunk = values[start : start + PIECE_BYTES]
        total += int(chunk @ _powers(_HASH_BASE, len(chunk))) * pow(
            _HASH_BASE, start - 1, 1 << 64
        )
    return mix_hash64(np.array([total % (1 << 64)], np.uint64))


class WordBatch(NamedTuple):
    """The words of several texts in order, with their offsets in ``data``, text index and hash."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    text: np.ndarray
    hashes: np.ndarray


def split_words(texts: pa.Array, byte_map: bytes) -> WordBatch:
    """Tokenize texts. ``byte_map`` translates each byte before hashing; spaces delimit words."""
    encoded = texts.cast(pa.large_binary()).to_pylist()
    joined = b" ".join([*encoded, b""])
    translated = np.frombuffer(joined.translate(byte_map), np.uint8)
    starts, ends = (
        np.flatnonzero(np.diff(translated != 32, prepend=False)).reshape(-1, 2).T
    )
    cumulative_words = np.searchsorted(
        starts, np.cumsum([len(text) + 1 for text in encoded])
    )
    text_indices = np.repeat(
        np.arange(len(encoded)), np.diff(cumulative_words, prepend=0)
    )
    hashes = np.empty(len(starts), np.uint64)
    for first, stop in pairwise(run_bounds(starts // PIECE_BYTES)):
        # Only the last word that starts in a chunk can extend far beyond it.
        leading = slice(first, stop - 1)
        offset = starts[first]
        last = stop - 1
        rolling_hash = RollingHash(translated[offset : starts[last]])
        hashes[leading] = rolling_hash.of(
            starts[leading] - offset, ends[leading] - offset
        )
        hashes[last:stop] = _hash_in_chunks(translated[starts[last] : ends[last]])
    return WordBatch(
        np.frombuffer(joined, np.uint8), starts, ends, text_indices, hashes
    )
