"""Detect documents that contain a benchmark item, even when its passages are reordered.

The benchmark is split into blocks of bounded size. Each block is broadcast as an index of seeds
(token n-grams). Each task looks up its documents' seeds in that index and runs string tiling only
on the candidate pairs whose shared seeds could cover enough of the item.

A single-block benchmark needs one pass and no shuffle. A larger one needs one pass per block, which
materializes its matches and destroys its broadcast, so no machine holds more than one block.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    make_valid_utf8,
    min_by,
    octet_length,
    struct,
)

from cardloom.llm.arrays import (
    ALPHANUMERIC_BYTE_MAP,
    RollingHash,
    WordBatch,
    split_words,
    fold,
    apply_text_udf,
    pieces,
    run_bounds,
    separate_long_texts,
    expand_ranges,
    iter_text_chunks,
)
from cardloom.llm.rows import document_key, pack_row, unpack_row, with_prefix_sum
from cardloom.llm.tiling import compute_tile_lengths
from cardloom.operators.joins import broadcast_or_salted_join
from cardloom.workspace import materialize

BLOCK_BYTES = 16 * 1024 * 1024

# Placeholder for tokens that are not part of any match, so that no tile can span them.
_GAP_TOKEN = np.uint64(0)
_MATCH_SCHEMA = "struct<coverage: double, tiles: int, item_id: bigint>"
_MATCH_ARROW_TYPE = pa.struct(
    {"coverage": pa.float64(), "tiles": pa.int32(), "item_id": pa.int64()}
)


@dataclass(frozen=True)
class ContaminationRule:
    """Thresholds for deciding whether a document contains a benchmark item.

    Tiles of at least ``min_tile`` tokens must cover ``min_coverage`` of the item. They must also
    cover ``min_tokens``, or all of a shorter item, so that two common phrases do not cause a false
    positive. An item shorter than ``min_tile`` must appear in the document in full.
    """

    min_tile: int = 4
    min_coverage: float = 0.5
    min_tokens: int = 10

    def tokens_needed(self, item_lengths: np.ndarray) -> np.ndarray:
        coverage_tokens = np.ceil(self.min_coverage * item_lengths - 1e-9)
        return np.maximum(coverage_tokens, np.minimum(self.min_tokens, item_lengths))


class _BenchmarkIndex(NamedTuple):
    """Index of one benchmark block: concatenated item tokens and seed positions sorted by hash.

    ``occupied`` flags the hash slots that contain a seed, a prefilter that avoids most lookups.
    ``short`` maps each length below ``min_tile`` to the sorted hashes of the items of that length
    and their row indices.
    """

    item_ids: list[int | None]
    tokens: np.ndarray
    bounds: np.ndarray
    seeds: np.ndarray
    places: np.ndarray
    occupied: np.ndarray
    short: dict[int, tuple[np.ndarray, np.ndarray]]


def _tokens(texts: pa.Array) -> WordBatch:
    return split_words(fold(texts), ALPHANUMERIC_BYTE_MAP)


def _hash_seeds(
    tokens: np.ndarray, token_rows: np.ndarray, length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the position and hash of every n-gram of ``length`` tokens within a single text."""
    positions = np.arange(max(len(tokens) - length + 1, 0))
    positions = positions[token_rows[positions] == token_rows[positions + length - 1]]
    return positions, RollingHash(tokens).of(positions, positions + length)


def _build_index(items: pa.Table, min_tile: int) -> _BenchmarkIndex:
    batches = [
        (offset, _tokens(texts))
        for offset, texts in pieces(items["text"].combine_chunks())
    ]
    tokens = np.concatenate([words.hashes for _, words in batches])
    token_rows = np.concatenate([offset + words.text for offset, words in batches])
    positions, seeds = _hash_seeds(tokens, token_rows, min_tile)
    order = np.argsort(seeds, kind="stable")
    bounds = np.searchsorted(token_rows, np.arange(items.num_rows + 1))
    occupied = np.zeros(8 * len(seeds) + 1, bool)
    occupied[seeds % np.uint64(len(occupied))] = True
    item_ids = items["item_id"].to_pylist()
    short_items = {}
    for length in range(1, min_tile):
        if len(rows := np.flatnonzero(np.diff(bounds) == length)):
            indices = expand_ranges(bounds[rows], np.full(len(rows), length))
            hashes, first_idx = np.unique(
                _hash_seeds(tokens[indices], token_rows[indices], length)[1],
                return_index=True,
            )
            short_items[length] = hashes, rows[first_idx]
    return _BenchmarkIndex(
        item_ids, tokens, bounds, seeds[order], positions[order], occupied, short_items
    )


def _find_candidate_items(
    index: _BenchmarkIndex, shared_seeds: np.ndarray, rule: ContaminationRule
) -> np.ndarray:
    """Return the items where a document's ``shared_seeds`` cover enough tokens to allow a match."""
    starts = np.searchsorted(index.seeds, shared_seeds)
    counts = np.searchsorted(index.seeds, shared_seeds, side="right") - starts
    positions = np.sort(index.places[expand_ranges(starts, counts)])
    covered = np.minimum(
        np.diff(positions, append=positions[-1] + rule.min_tile), rule.min_tile
    )
    item_rows = np.searchsorted(index.bounds, positions, side="right") - 1
    run_starts = run_bounds(item_rows)[:-1]
    item_lengths = (
        index.bounds[item_rows[run_starts] + 1] - index.bounds[item_rows[run_starts]]
    )
    return item_rows[run_starts][
        np.add.reduceat(covered, run_starts) >= rule.tokens_needed(item_lengths)
    ]


def _find_shared_seeds(index: _BenchmarkIndex, seeds: np.ndarray) -> np.ndarray:
    """Return the indices of the ``seeds`` that also occur in the benchmark block."""
    candidates = np.flatnonzero(index.occupied[seeds % np.uint64(len(index.occupied))])
    lookup_idx = np.searchsorted(index.seeds, seeds[candidates]).clip(
        max=len(index.seeds) - 1
    )
    return candidates[index.seeds[lookup_idx] == seeds[candidates]]


def _condense_long_text(
    index: _BenchmarkIndex, text: pa.Buffer, min_tile: int
) -> np.ndarray:
    """Keep a long text's tokens in shared seeds or short items, collapsing the rest into gaps.

    Tiles consist only of such tokens, so the result yields the same tiles as the full text.
    """
    condensed = []
    tokens = np.zeros(0, np.uint64)
    is_shared = np.zeros(0, bool)
    for chunk in iter_text_chunks(text, ALPHANUMERIC_BYTE_MAP, fold):
        tokens = np.append(tokens, split_words(chunk, ALPHANUMERIC_BYTE_MAP).hashes)
        is_shared = np.pad(is_shared, (0, len(tokens) - len(is_shared)))
        token_rows = np.zeros(len(tokens), bool)
        positions, seeds = _hash_seeds(tokens, token_rows, min_tile)
        is_shared[
            positions[_find_shared_seeds(index, seeds), None] + np.arange(min_tile)
        ] = True
        for length, (hashes, _) in index.short.items():
            positions, seeds = _hash_seeds(tokens, token_rows, length)
            is_shared[positions[np.isin(seeds, hashes), None] + np.arange(length)] = (
                True
            )
        # Carry over the trailing tokens, which may start a seed that ends in the next chunk.
        cutoff = max(len(tokens) - min_tile + 1, 0)
        keep_mask = (is_shared | np.diff(is_shared, prepend=True))[:cutoff]
        condensed.append(np.where(is_shared, tokens, _GAP_TOKEN)[:cutoff][keep_mask])
        tokens = tokens[cutoff:]
        is_shared = is_shared[cutoff:]
    return np.concatenate([*condensed, np.where(is_shared, tokens, _GAP_TOKEN)])


def _tokenize_for_search(
    index: _BenchmarkIndex, texts: pa.Array, min_tile: int
) -> tuple[np.ndarray, np.ndarray]:
    """Tokenize the texts, condensing long ones, and return the tokens with their row indices."""
    texts, long_texts = separate_long_texts(texts)
    words = _tokens(texts)
    tokens, token_rows = words.hashes, words.text
    for row, text in long_texts.items():
        condensed = _condense_long_text(index, text, min_tile)
        position = np.searchsorted(token_rows, row)
        tokens = np.insert(tokens, position, condensed)
        token_rows = np.insert(token_rows, position, np.full(len(condensed), row))
    return tokens, token_rows


def _iter_matches(
    index: _BenchmarkIndex, texts: pa.Array, rule: ContaminationRule
) -> Iterator[tuple[int, int, float, int]]:
    """Yield (text row, item row, coverage, tile count) for every indexed item found in a text."""
    tokens, token_rows = _tokenize_for_search(index, texts, rule.min_tile)
    for length, (hashes, item_rows) in index.short.items():
        positions, seeds = _hash_seeds(tokens, token_rows, length)
        lookup_idx = np.searchsorted(hashes, seeds).clip(max=len(hashes) - 1)
        is_match = hashes[lookup_idx] == seeds
        for row, item_row in np.unique(
            [token_rows[positions[is_match]], item_rows[lookup_idx[is_match]]], axis=1
        ).T:
            yield row, item_row, 1.0, 1
    positions, seeds = _hash_seeds(tokens, token_rows, rule.min_tile)
    shared_idx = _find_shared_seeds(index, seeds)
    seed_rows = token_rows[positions[shared_idx]]
    seeds = seeds[shared_idx]
    for start, end in pairwise(run_bounds(seed_rows)):
        row = seed_rows[start]
        doc_tokens = tokens[slice(*np.searchsorted(token_rows, [row, row + 1]))]
        for item_row in _find_candidate_items(index, np.unique(seeds[start:end]), rule):
            item_tokens = index.tokens[
                index.bounds[item_row] : index.bounds[item_row + 1]
            ]
            tile_lengths = compute_tile_lengths(item_tokens, doc_tokens, rule.min_tile)
            if sum(tile_lengths) >= rule.tokens_needed(len(item_tokens)):
                yield row, item_row, sum(tile_lengths) / len(item_tokens), len(
                    tile_lengths
                )


def _blocks(benchmark: DataFrame, block_bytes: int) -> list[DataFrame]:
    """Split the items, ordered by id, into one block per ``block_bytes`` range of start offsets."""
    items = benchmark.filter(col("text").isNotNull()).select(
        col("item_id").cast("bigint"), make_valid_utf8("text").alias("text")
    )
    with_sizes = items.distinct().withColumn("bytes", octet_length("text") + 1)
    with_offsets, total_bytes = with_prefix_sum(
        with_sizes, ["item_id", "text"], "bytes"
    )
    block_starts = range(0, max(total_bytes, 1), block_bytes)
    return [
        with_offsets.filter(col("before").between(start, start + block_bytes - 1))
        for start in block_starts
    ]


def _broadcast_index(block: DataFrame, min_tile: int) -> Broadcast:
    """Broadcast the block's index as a tuple, which is empty if the block has no tokens."""
    items = block.toArrow().sort_by("before")
    index = _build_index(items, min_tile) if items.num_rows else None
    return block.sparkSession.sparkContext.broadcast(
        tuple(index) if index and len(index.tokens) else ()
    )


def _best_match(broadcast_index: Broadcast, rule: ContaminationRule) -> Column:
    """Return a column with the block's highest-coverage match for ``text``, or null if none."""

    def match_batch(texts: pa.Array) -> pa.Array:
        best_matches = [None] * len(texts)
        if broadcast_index.value:
            index = _BenchmarkIndex(*broadcast_index.value)
            for row, item_row, coverage, num_tiles in sorted(
                _iter_matches(index, texts, rule)
            ):
                if best_matches[row] is None or coverage > best_matches[row][0]:
                    best_matches[row] = coverage, num_tiles, index.item_ids[item_row]
        return pa.array(best_matches, _MATCH_ARROW_TYPE)

    return apply_text_udf(match_batch, _MATCH_SCHEMA, col("text"))


def _match_documents(
    docs: DataFrame, benchmark: DataFrame, rule: ContaminationRule, block_bytes: int
) -> DataFrame:
    """Return each document packed as ``row``, with its best ``match`` across all blocks."""
    blocks = _blocks(benchmark, block_bytes)
    if len(blocks) == 1:
        return pack_row(
            docs, match=_best_match(_broadcast_index(blocks[0], rule.min_tile), rule)
        )
    block_matches = []
    for block_id, block in enumerate(blocks):
        broadcast_index = _broadcast_index(block, rule.min_tile)
        matches = docs.select(
            document_key().alias("key"),
            _best_match(broadcast_index, rule).alias("match"),
        )
        matches = materialize(matches.filter(col("match").isNotNull()), "leaks")
        block_matches.append(matches.withColumn("block", lit(block_id)))
        broadcast_index.destroy()
    best_match_col = min_by("match", struct(-col("match.coverage"), "block")).alias(
        "match"
    )
    best_matches = (
        reduce(DataFrame.union, block_matches).groupBy("key").agg(best_match_col)
    )
    return broadcast_or_salted_join(
        pack_row(docs, key=document_key()), best_matches, ["key"], "left"
    )


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: ContaminationRule = ContaminationRule(),
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return each row's ``doc_id``, a ``contaminated`` flag and its best-matching benchmark item.

    The match is described by ``coverage``, ``tiles`` and ``item_id``; coverage ties go to the
    smallest id. A clean document has coverage 0, no tiles and a null ``item_id``.

    Tokens are lowercased alphanumeric sequences, so whitespace and punctuation are ignored. In
    scripts without spaces, each character is a token. Texts and items that are null or have no
    tokens never match, and an empty benchmark matches nothing. Very long texts are searched in
    full, in one-megabyte chunks, retaining only the tokens shared with benchmark items. Duplicate
    rows are preserved, and empty input returns no rows.
    """
    return _match_documents(docs, benchmark, rule, block_bytes).select(
        "row.doc_id",
        col("match").isNotNull().alias("contaminated"),
        coalesce("match.coverage", lit(0.0)).alias("coverage"),
        coalesce("match.tiles", lit(0)).alias("tiles"),
        "match.item_id",
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: ContaminationRule = ContaminationRule(),
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return the rows not flagged by ``find_contamination``, unchanged and including duplicates."""
    matched = _match_documents(docs, benchmark, rule, block_bytes)
    return unpack_row(matched.filter(col("match").isNull()))
