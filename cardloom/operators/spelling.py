"""Exact edit-distance matching, implemented as equi-joins on signatures."""

from itertools import combinations, product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    concat_ws,
    explode,
    floor,
    inline,
    isnull,
    least,
    left,
    levenshtein,
    lit,
    overlay,
    sequence,
    sha2,
    struct,
    substr,
    unhex,
    when,
    xxhash64,
)

from cardloom.operators.joins import salted_join
from cardloom.session import get_shuffle_partitions
from cardloom.workspace import materialize

# Texts up to this length may use deletion signatures, whose count grows quadratically with length.
# Longer texts use only segment signatures, since their segments are long enough to be selective.
MAX_SHORT_TEXT_LENGTH = 48

# Each text is split into this many more segments than the allowed edits can modify.
INTACT_SEGMENTS = 2

# Maximum number of short texts sharing a segment signature that are compared directly with a term.
# This is roughly the number of deletion signatures that one text might otherwise have to shuffle.
CROWD = MAX_SHORT_TEXT_LENGTH**2 // 2

_CHUNK_CHARS = 256


def build_text_key(text: Column) -> Column:
    """Return a fixed-size hash key for a text of any length."""
    return unhex(sha2(text, 224))


def _distinct_texts(rows: DataFrame, column: str) -> DataFrame:
    """Return the distinct non-null texts with their hash ``_key``."""
    texts = rows.select(column).filter(col(column).isNotNull()).distinct()
    repartitioned = texts.repartition(get_shuffle_partitions(rows.sparkSession))
    return repartitioned.withColumn("_key", build_text_key(col(column)))


def _build_deletion_signatures(
    texts: DataFrame, column: str, max_edits: int
) -> DataFrame:
    """Return each text's key with a signature per variant with up to ``max_edits`` deletions."""
    variant = col("_rest")
    position = col("_place")
    variants = texts.select("_key", col(column).alias("_rest"), lit(1).alias("_place"))
    for _ in range(max_edits):
        # Deleting at the position after the last character is a no-op.
        exploded = variants.withColumn(
            "_place", explode(sequence(position, F.length(variant) + 1))
        )
        variants = exploded.withColumn("_rest", overlay(variant, lit(""), position, 1))
    return variants.select("_key", xxhash64(variant).alias("_signature"))


def _enumerate_segment_layouts(max_edits: int, slack: int) -> Column:
    """Enumerate the ways to edit ``max_edits`` segments, resizing each by at most ``slack``.

    A layout lists the total length change, then the index and shift of each intact segment.
    """
    segments = range(max_edits + INTACT_SEGMENTS)
    layouts = set()
    for edited in combinations(segments, max_edits):
        for deltas in product(range(-slack, slack + 1), repeat=max_edits):
            layout = [sum(deltas)]
            for intact in (i for i in segments if i not in edited):
                layout += intact, sum(
                    delta for i, delta in zip(edited, deltas) if i < intact
                )
            layouts.add(tuple(layout))
    return lit(list(map(list, sorted(layouts))))


def _build_segment_signatures(
    texts: DataFrame, column: str, max_edits: int, slack: int
) -> DataFrame:
    """Emit a signature per row for each combination of segments the edits could leave intact.

    With ``slack=1``, segments are extracted for every length and shift a matching text could have.
    """
    text, layout = col(column), col("_layout")
    length = F.length(text) - layout[0]

    def boundary(index: Column) -> Column:
        return floor(index * length / (max_edits + INTACT_SEGMENTS)).cast("int")

    def hash_segment(index: Column, shift: Column) -> Column:
        start, end = boundary(index), boundary(index + 1)
        return xxhash64(index, text.substr(start + shift + 1, end - start))

    intact_hashes = (
        hash_segment(layout[2 * n + 1], layout[2 * n + 2])
        for n in range(INTACT_SEGMENTS)
    )
    with_layouts = texts.withColumn(
        "_layout", explode(_enumerate_segment_layouts(max_edits, slack))
    )
    return with_layouts.select(
        *texts.columns, xxhash64(length, *intact_hashes).alias("_signature")
    )


def _find_candidate_key_pairs(
    terms: DataFrame, texts: DataFrame, max_edits: int
) -> DataFrame:
    """Return candidate pairs that share a deletion signature or, if long, a segment signature.

    Signatures are shuffled with hash keys instead of full texts, and skewed ones are salted.
    """
    needles = _distinct_texts(terms, "needle")
    haystacks = _distinct_texts(texts, "haystack")
    needle_len = F.length("needle")
    haystack_len = F.length("haystack")
    probes = _build_deletion_signatures(
        needles.filter(needle_len <= MAX_SHORT_TEXT_LENGTH + max_edits),
        "needle",
        max_edits,
    ).union(
        _build_segment_signatures(
            needles.filter(needle_len > MAX_SHORT_TEXT_LENGTH - max_edits),
            "needle",
            max_edits,
            1,
        ).drop("needle")
    )
    index = _build_deletion_signatures(
        haystacks.filter(haystack_len <= MAX_SHORT_TEXT_LENGTH), "haystack", max_edits
    ).union(
        _build_segment_signatures(
            haystacks.filter(haystack_len > MAX_SHORT_TEXT_LENGTH),
            "haystack",
            max_edits,
            0,
        ).drop("haystack")
    )
    # Force a sort-merge join: Spark underestimates both exploded sides and might broadcast one.
    probes = probes.withColumnRenamed("_key", "_typed").hint("merge")
    keys = (
        salted_join(index, probes, ["_signature"]).select("_key", "_typed").distinct()
    )
    pairs = keys.join(haystacks, "_key").join(
        needles.withColumnRenamed("_key", "_typed"), "_typed"
    )
    return pairs.select("needle", "haystack")


def _split_short_and_fallback_texts(
    texts: DataFrame, column: str, hot_signatures: DataFrame, max_edits: int, slack: int
) -> tuple[DataFrame, DataFrame]:
    """Return the short texts with their signatures, and the texts that need the fallback join.

    Fallback texts are long or have a signature in ``hot_signatures``. A text that appears in both
    outputs is flagged with ``_<column>_aside`` in the first.
    """
    short_texts = texts.filter(
        F.length(column) <= MAX_SHORT_TEXT_LENGTH + slack * max_edits
    )
    long_texts = texts.filter(
        F.length(column) > MAX_SHORT_TEXT_LENGTH - slack * max_edits
    )
    skewed = _build_segment_signatures(short_texts, column, max_edits, slack).join(
        hot_signatures, "_signature", "left_semi"
    )
    fallback = materialize(skewed.select(column).union(long_texts).distinct(), "aside")
    flagged = short_texts.join(
        fallback.withColumn(f"_{column}_aside", lit(True)), column, "left"
    )
    return _build_segment_signatures(flagged, column, max_edits, slack), fallback


def edit_distance_join(terms: DataFrame, texts: DataFrame, max_edits: int) -> DataFrame:
    """Return distinct ``needle``/``haystack`` pairs within ``max_edits``, with their ``distance``.

    Matching texts always share a signature, so there are no false negatives, and each candidate is
    verified on the full strings. Short texts are shuffled with their few segment signatures and
    verified directly in the join. Only long texts and those with skewed signatures fall back to
    pairing by hash key.
    """
    needles = materialize(_distinct_texts(terms, "needle").drop("_key"), "needles")
    haystacks = materialize(
        _distinct_texts(texts, "haystack").drop("_key"), "haystacks"
    )
    short_texts = haystacks.filter(F.length("haystack") <= MAX_SHORT_TEXT_LENGTH)
    join_keys = ["_signature"]
    signature_counts = (
        _build_segment_signatures(short_texts, "haystack", max_edits, slack=0)
        .groupBy(*join_keys)
        .count()
    )
    hot_signatures = materialize(
        signature_counts.filter(col("count") > CROWD), "crowded"
    )
    probes, fallback_needles = _split_short_and_fallback_texts(
        needles, "needle", hot_signatures, max_edits, slack=1
    )
    index, fallback_haystacks = _split_short_and_fallback_texts(
        haystacks, "haystack", hot_signatures, max_edits, slack=0
    )

    distance = levenshtein("needle", "haystack", max_edits)
    fallback_pairs = _find_candidate_key_pairs(
        fallback_needles, fallback_haystacks, max_edits
    ).withColumn("distance", distance)
    is_direct = isnull("_needle_aside") | isnull("_haystack_aside")
    candidates = salted_join(
        probes,
        index.join(hot_signatures, join_keys, "left_anti").hint("merge"),
        join_keys,
    )
    direct_pairs = candidates.select(
        "needle", "haystack", when(is_direct, distance).alias("distance")
    )
    return direct_pairs.union(fallback_pairs).filter(col("distance") >= 0).distinct()


def _build_wildcard_signatures(texts: DataFrame, column: str) -> DataFrame:
    """Return each text's key with a hash of each single-wildcard pattern that the text matches.

    A pattern is a position plus the text with or without the character at that position. The text
    outside the position's chunk is hashed once per chunk, which keeps long texts cheap.
    """
    text, offset, position, gap = map(col, (column, "_begin", "_place", "_gap"))

    def build_chunk(gap: int) -> Column:
        outside = concat(
            left(text, offset), substr(text, offset + _CHUNK_CHARS + gap + 1)
        )
        inside = substr(text, offset + 1, lit(_CHUNK_CHARS + gap))
        return struct(lit(gap), sha2(outside, 224), inside)

    chunks = inline(array(build_chunk(0), build_chunk(1))).alias(
        "_gap", "_outside", "_inside"
    )
    num_positions = least(F.length("_inside") - gap + 1, lit(_CHUNK_CHARS))
    remainder = overlay("_inside", lit(""), position, gap)
    pattern = concat_ws(":", (offset + position).cast("string"), "_outside", remainder)
    return (
        texts.withColumn(
            "_begin", explode(sequence(lit(0), F.length(text), lit(_CHUNK_CHARS)))
        )
        .select("_key", offset, chunks)
        .filter(num_positions > 0)
        .withColumn("_place", explode(sequence(lit(1), num_positions)))
        .select("_key", build_text_key(pattern).alias("_pattern"))
    )


def build_single_edit_edges(texts: DataFrame, column: str) -> DataFrame:
    """Return edges (``a``, ``b``) between text keys that connect all texts at most one edit apart.

    Texts that match the same pattern, whose wildcard stands for zero or one character, are all
    within one edit of each other. Linking each to the minimum key instead of to all the others
    gives the same connected components. The alphabet size bounds the number of texts per pattern.
    """
    patterns = _build_wildcard_signatures(
        _distinct_texts(texts, column), column
    ).withColumnRenamed("_key", "a")
    edges = patterns.select(
        "a", F.min("a").over(Window.partitionBy("_pattern")).alias("b")
    )
    return edges.filter(col("a") != col("b")).distinct()
