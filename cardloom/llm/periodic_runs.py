"""Detect and collapse periodic runs (consecutively repeated word sequences) in text.

Broken crawlers and looping generators produce such runs, and a model trained on them learns to
loop. Every run ends in a branching square with the same period. These squares are found with a
word-level suffix array, then left-rotated as far as possible to locate the start of each run.
"""

import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_max, array_position, coalesce, col, get

from cardloom.llm.arrays import apply_text_udf, run_bounds
from cardloom.llm.rows import pack_row, unpack_row
from cardloom.llm.suffix_arrays import find_branching_squares, match_lengths

MIN_LENGTH = 6
MIN_EXPONENT = 4

# Matches a word with its leading whitespace, or the trailing whitespace of a text.
_SPACED_WORD_PATTERN = re.compile(r"\s*+\S+|\s+", re.ASCII)
_RUN_FIELDS = ("start", "length", "period")
_RUN_RESULT_SCHEMA = (
    "struct<runs: array<struct<start: bigint, length: bigint, period: bigint>>, "
    "collapsed: string, n_words: bigint, n_dropped: bigint>"
)


def find_maximal_runs(symbols: np.ndarray) -> np.ndarray:
    """Return all runs of at least two periods as three rows: start, length and smallest period.

    Among squares with the same end position, the shortest is rotated first. Longer squares inside
    its run have a multiple of its period and are merged without rotation, keeping this O(n log n).
    """
    ends, periods = find_branching_squares(symbols)
    order = np.lexsort((periods, ends))
    ends = ends[order]
    periods = periods[order]
    run_batches = [np.zeros((3, 0), np.int64)]
    while len(ends):
        bounds = run_bounds(ends)
        end = ends[bounds[:-1]]
        period = periods[bounds[:-1]]
        prev_pos = end - 2 * period - 1
        length = 2 * period + match_lengths(
            symbols, prev_pos, prev_pos + period, step=-1
        )
        run_batches.append(np.stack([end - length, length, period]))
        unmerged = 2 * periods > np.repeat(length, np.diff(bounds))
        ends, periods = ends[unmerged], periods[unmerged]
    runs = np.concatenate(run_batches, axis=1)
    return runs[:, np.lexsort((runs[2], runs[0]))]


def _listed(
    values: pa.Array, parent_indices: np.ndarray, num_texts: int
) -> pa.ListArray:
    offsets = np.searchsorted(parent_indices, np.arange(num_texts + 1))
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def _detect_runs_batch(
    texts: pa.Array, min_length: int, min_exponent: float
) -> pa.StructArray:
    tokens = pc.ascii_split_whitespace(texts.cast(pa.string()))
    num_texts = len(texts)
    is_word = pc.not_equal(tokens.flatten(), "")
    words = tokens.flatten().filter(is_word)
    text_ids = pc.list_parent_indices(tokens).filter(is_word).to_numpy()
    offsets = np.searchsorted(text_ids, np.arange(num_texts + 1))

    # Give each text a disjoint symbol range, and insert a unique sentinel at each text boundary.
    symbols = text_ids * len(words) + words.dictionary_encode().indices.to_numpy()
    runs = find_maximal_runs(np.insert(symbols, offsets, np.arange(-num_texts - 1, 0)))
    position, length, period = runs[
        :, runs[1] >= np.maximum(min_length, min_exponent * runs[2])
    ]
    run_text_ids = np.searchsorted(offsets + np.arange(num_texts + 1), position) - 1
    start = position - run_text_ids - 1

    drop_starts, drop_ends = (
        np.bincount(start + n, minlength=len(words) + 1) for n in (period, length)
    )
    is_kept = np.cumsum(drop_starts - drop_ends)[:-1] == 0
    run_structs = pa.StructArray.from_arrays(
        [start - offsets[run_text_ids], length, period], _RUN_FIELDS
    )
    columns = {
        "runs": _listed(run_structs, run_text_ids, num_texts),
        "collapsed": pc.binary_join(
            _listed(words.filter(is_kept), text_ids[is_kept], num_texts), " "
        ),
        "n_words": np.diff(offsets),
        "n_dropped": np.bincount(text_ids[~is_kept], minlength=num_texts),
    }
    return pa.StructArray.from_arrays(list(columns.values()), list(columns))


def _validate_min_exponent(min_exponent: float) -> None:
    if min_exponent < 2:
        raise ValueError("a run repeats its period at least twice")


def find_runs(
    docs: DataFrame, min_length: int = MIN_LENGTH, min_exponent: float = MIN_EXPONENT
) -> DataFrame:
    """Add each row's periodic ``runs`` and its ``collapsed`` text with the repeats removed.

    Words are split on ASCII whitespace and compared exactly. A run is a maximal span with smallest
    ``period`` q that has at least ``min_length`` words and at least ``min_exponent`` * q words.
    Runs are sorted by ``start``, a zero-based word index, then by period; they may overlap and
    nest. A word is dropped if it falls after the first period of any run containing it.
    ``collapsed`` joins the remaining words with single spaces, and ``n_words`` and ``n_dropped``
    count the total and dropped words. These four columns replace input columns of the same names.

    Null, empty and blank texts have no runs and collapse to an empty string. Rows are processed
    independently with no shuffle, so null ids and duplicate rows are preserved, and empty input
    returns no rows. Periods are unbounded, so even a very long text is indexed in full. This takes
    O(n log n) time, and from 160 bytes per word for prose to 650 for a text that is a single run.
    """
    _validate_min_exponent(min_exponent)

    def detect_runs(texts: pa.Array) -> pa.StructArray:
        return _detect_runs_batch(texts, min_length, min_exponent)

    packed_df = pack_row(
        docs, found=apply_text_udf(detect_runs, _RUN_RESULT_SCHEMA, col("text"))
    )
    output_cols = ("runs", "collapsed", "n_words", "n_dropped")
    return unpack_row(packed_df, **{name: col("found")[name] for name in output_cols})


def _collapse_runs(text: str, runs: list[dict]) -> str:
    parts = _SPACED_WORD_PATTERN.findall(text)
    for start, length, period in map(dict.values, runs):
        parts[start + period : start + length] = [""] * (length - period)
    return "".join(parts)


def remove_runs(
    docs: DataFrame, min_length: int = MIN_LENGTH, min_exponent: float = MIN_EXPONENT
) -> DataFrame:
    """Remove the words that ``find_runs`` drops from ``text``, preserving its formatting.

    Each word is removed with its leading whitespace, so lines, paragraphs and indentation are
    preserved, unlike in ``collapsed``. Texts without runs, including nulls, stay byte-identical and
    are not serialized back from Python. Other columns, null ids and duplicate rows are unchanged,
    and empty input returns no rows. Very long texts cost the same as in ``find_runs``.
    """
    _validate_min_exponent(min_exponent)

    def collapse_batch(texts: pa.Array) -> pa.Array:
        runs_per_text = (
            _detect_runs_batch(texts, min_length, min_exponent)
            .field("runs")
            .to_pylist()
        )
        pairs = zip(texts, runs_per_text, strict=True)
        collapsed = [
            _collapse_runs(text.as_py(), runs) if runs else None for text, runs in pairs
        ]
        return pa.array(collapsed, pa.string())

    return docs.withColumn(
        "text", coalesce(apply_text_udf(collapse_batch, "string", col("text")), "text")
    )


def longest_run(runs: Column) -> Column:
    """Return the longest run, taking the first on ties, or null if there are no runs."""
    lengths = runs["length"]
    return get(runs, array_position(lengths, array_max(lengths)).cast("int") - 1)
