"""Multi-pattern substring search, implemented as equi-joins.

Testing every term against every text is a cross join, and an n-gram index still pairs each term
with all texts that share a frequent n-gram. Instead, each term is anchored by a prefix whose width
is a power of two. Each text's n-grams of those widths are joined to the anchors to find which term
lengths can start at each position, and only those substrings are extracted and joined to the terms.
Partial matches are never paired, so the row count is linear in the input plus output size.

Short terms are few and produce most matches, so they are broadcast regardless of the total term
count. The remaining terms use a shuffle join, with a Bloom filter to prune the n-grams first.
"""

from collections.abc import Sequence
from functools import reduce
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    broadcast,
    col,
    collect_list,
    collect_set,
    explode,
    inline,
    least,
    left,
    lit,
    sequence,
    sha2,
    struct,
    substr,
    to_json,
    unhex,
    when,
    xxhash64,
)

from cardloom.operators.joins import (
    BROADCAST_THRESHOLD_BYTES,
    estimate_row_bytes,
    apply_bloom_filter,
    salted_join,
)
from cardloom.session import get_shuffle_partitions
from cardloom.workspace import materialize

ANCHOR_WIDTHS = (0, 1, 2, 4, 8, 16, 32)

# Indexing into a UTF-8 string is a linear scan, so n-grams are extracted from overlapping chunks.
CHUNK_CHARS = 256
CHUNK_OVERLAP_CHARS = 2 * max(ANCHOR_WIDTHS)


def _build_anchors(needles: DataFrame, on: Sequence[str]) -> DataFrame:
    """Return each anchor prefix (``_piece``) with the ``_lengths`` of the needles it anchors."""
    length = F.length("needle")
    width = array_max(F.filter(lit(list(ANCHOR_WIDTHS)), lambda width: width <= length))
    prefix = left("needle", width).alias("_piece")
    return needles.groupBy(*on, prefix).agg(collect_set(length).alias("_lengths"))


def _with_length_and_hash(needles: DataFrame) -> DataFrame:
    return needles.withColumns(
        {"_length": F.length("needle"), "_hash": xxhash64("needle")}
    )


def _section() -> Column:
    """Return the chunk at ``_offset``, using ``explode`` so it is not recomputed per n-gram."""
    return explode(
        array(
            substr(
                "haystack", col("_offset") + 1, lit(CHUNK_CHARS + CHUNK_OVERLAP_CHARS)
            )
        )
    )


def _explode_ngrams(texts: DataFrame, widths: list[int]) -> DataFrame:
    """Explode texts into n-grams (``_piece``) of the given widths.

    Each row also has its chunk (``_section``) and the n-gram's ``_start`` within that chunk.
    """
    haystack = col("haystack")
    offset = col("_offset")
    width = col("_width")
    chunks = (
        texts.repartition(get_shuffle_partitions(texts.sparkSession))
        .withColumn("_size", F.length(haystack))
        .withColumn("_offset", explode(sequence(lit(0), "_size", lit(CHUNK_CHARS))))
        .withColumn("_section", _section())
    )
    num_ngrams = least(
        col("_size") - offset - width + 1, when(width == 0, 1).otherwise(CHUNK_CHARS)
    )
    return (
        chunks.withColumn("_width", explode(lit(widths)))
        .filter(num_ngrams > 0)
        .withColumn("_start", explode(sequence(lit(1), num_ngrams)))
        .withColumn("_piece", substr("_section", "_start", width))
    )


def _hash_candidate_substrings(
    anchor_matches: DataFrame, passthrough_cols: Sequence[str]
) -> DataFrame:
    """Return the position (``_at``) and substring ``_hash`` per anchor match and needle length."""
    length = col("_length")
    position = col("_offset") + col("_start")
    substring = when(
        length <= CHUNK_OVERLAP_CHARS, substr("_section", "_start", length)
    ).otherwise(substr("haystack", position, length))
    return (
        anchor_matches.withColumn("_length", explode("_lengths"))
        .filter(position + length - 1 <= col("_size"))
        .select(
            *passthrough_cols,
            position.alias("_at"),
            length,
            xxhash64(substring).alias("_hash")
        )
    )


def _broadcast_join(
    texts: DataFrame, needles: DataFrame, on: Sequence[str], widths: list[int]
) -> DataFrame:
    """Join texts to broadcast needles on the substring hash at ``_at``. No n-grams are shuffled."""
    anchor_matches = _explode_ngrams(texts, widths).join(
        broadcast(_build_anchors(needles, on)), [*on, "_piece"]
    )
    hashed_needles = broadcast(_with_length_and_hash(needles))
    return _hash_candidate_substrings(anchor_matches, texts.columns).join(
        hashed_needles, [*on, "_length", "_hash"]
    )


def _shuffle_join(
    texts: DataFrame, needles: DataFrame, on: Sequence[str], widths: list[int]
) -> DataFrame:
    """Join texts to needles on substring hash, for any number of needles.

    N-grams are shuffled as a text key, a position and a hash. Each full text is shuffled twice:
    once to extract the substrings at its anchors, and once to join it to its matches.
    """
    keyed_texts = texts.filter(col("haystack").isNotNull()).withColumn(
        "_text", unhex(sha2(to_json(struct(*on, "haystack")), 224))
    )
    keyed_texts = materialize(keyed_texts, "texts")
    distinct_texts = keyed_texts.select("_text", *on, "haystack").distinct()
    anchor = xxhash64(*on, "_piece").alias("_anchor")
    position = col("_offset") + col("_start")
    anchors = materialize(
        _build_anchors(needles, on).select(anchor, "_lengths"), "anchors"
    )
    ngrams = _explode_ngrams(distinct_texts, widths).select(
        "_text", position.alias("_at"), anchor
    )
    ngrams = materialize(apply_bloom_filter(ngrams, anchors, ["_anchor"]), "pieces")
    chunk_offset = ((col("_at") - 1) / CHUNK_CHARS).cast("int") * CHUNK_CHARS
    starts = struct((col("_at") - col("_offset")).alias("_start"), "_lengths")
    # The hints keep Spark from broadcasting the exploded side, whose size it underestimates.
    anchors_by_text = (
        salted_join(ngrams, anchors.hint("merge"), ["_anchor"])
        .withColumn("_offset", chunk_offset)
        .groupBy("_text", "_offset")
        .agg(collect_list(starts).alias("_starts"))
        .groupBy("_text")
        .agg(collect_list(struct("_offset", "_starts")).alias("_sections"))
    )
    anchor_matches = (
        distinct_texts.join(anchors_by_text, "_text")
        .withColumn("_size", F.length("haystack"))
        .select("_text", *on, "haystack", "_size", inline("_sections"))
        .withColumn("_section", _section())
        .select(
            "_text", *on, "haystack", "_size", "_offset", "_section", inline("_starts")
        )
    )
    hashed_needles = _with_length_and_hash(needles)
    join_keys = [*on, "_length", "_hash"]
    candidates = apply_bloom_filter(
        _hash_candidate_substrings(anchor_matches, ["_text", *on]),
        hashed_needles,
        join_keys,
    ).groupBy("_text", *join_keys)
    candidates = materialize(candidates.agg(F.min("_at").alias("_at")), "substrings")
    matches = salted_join(candidates, hashed_needles.hint("merge"), join_keys)
    return salted_join(keyed_texts, matches.drop(*on).hint("merge"), ["_text"])


def _select_anchor_widths(lengths: Sequence[int]) -> list[int]:
    return sorted(
        {max(width for width in ANCHOR_WIDTHS if width <= size) for size in lengths}
    )


def substring_join(
    texts: DataFrame,
    terms: DataFrame,
    on: Sequence[str] = (),
    broadcast_bytes: int = BROADCAST_THRESHOLD_BYTES,
) -> DataFrame:
    """Join each row of ``texts`` to each distinct row of ``terms`` whose needle it contains.

    ``texts`` must have a ``haystack`` column and ``terms`` a ``needle`` column; ``on`` lists extra
    equi-join keys. Matching is literal, and a pair appears once however often the needle occurs.
    The empty needle matches every text, and nulls match nothing. The shortest needles are broadcast
    up to an estimated total of ``broadcast_bytes``, and the rest are shuffled.
    """
    needle = col("needle")
    needles = materialize(terms.filter(needle.isNotNull()).distinct(), "needles")
    length = least(F.length(needle), lit(CHUNK_OVERLAP_CHARS))
    needle_sizes = needles.select(
        length.alias("length"), estimate_row_bytes().alias("bytes")
    )
    bytes_by_length = dict(
        sorted(needle_sizes.groupBy("length").sum("bytes").collect())
    ) or {0: 0}
    cutoff = sum(
        total <= broadcast_bytes for total in accumulate(bytes_by_length.values())
    )
    strategies = {
        _broadcast_join: list(bytes_by_length)[:cutoff],
        _shuffle_join: list(bytes_by_length)[cutoff:],
    }
    columns = *texts.columns, *needles.drop(*on).columns
    matches = (
        join_fn(
            texts,
            needles.filter(length.isin(lengths)),
            on,
            _select_anchor_widths(lengths),
        )
        # Keep only a needle's first occurrence. This check also rules out hash collisions.
        .filter(F.position(needle, "haystack") == col("_at")).select(*columns)
        for join_fn, lengths in strategies.items()
        if lengths
    )
    return reduce(DataFrame.union, matches)
