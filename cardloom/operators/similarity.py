"""Nearest neighbour search over sets by Jaccard similarity, with a recall bound at any scale.

Each MinHash LSH band hashes two sets of similarity ``s`` to the same bucket with probability
``s ** depth``, where ``depth`` is the number of hashes per band. When texts share a small
vocabulary, the number of similar pairs alone grows quadratically, so the search starts with deep
bands, which produce small buckets. A set moves on to shallower bands only while a better neighbour
than its current ones could still have been missed.

The final pass uses enough bands for the threshold itself. At a fixed depth it would compare a fixed
fraction of all pairs, so its depth is tuned from measured bucket sizes: larger inputs get deeper
bands, and enough extra bands to maintain the same recall. Buckets are never truncated.

Texts generated from one template cause bucket skew at any depth. Sets that differ only in items
unique to them are equally similar to every other set, so a few representatives cover the group. In
other large buckets, each set is first compared with a few candidates and stops early if those are
provably close to optimal.

Candidate pairs far outnumber the sets, so they are pruned in the same stage as the bucket join.
Each set carries a bitmap sketch of its items and its current worst neighbour. Two sketches give an
upper bound on similarity, and a pair that cannot improve either set's top k is never shuffled.
Bands with many pairs are searched a few at a time, so that later bands can prune against the good
neighbours already found.
"""

import math
from collections.abc import Sequence
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_except,
    array_intersect,
    array_position,
    arrow_udf,
    bit_count,
    call_function,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    greatest,
    inline,
    least,
    lit,
    nullif,
    pmod,
    posexplode,
    shiftright,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from cardloom.operators.joins import grid_join, apply_bloom_filter, salted_join
from cardloom.operators.ranking import top_k
from cardloom.session import get_shuffle_partitions
from cardloom.workspace import Scratch, materialize

LSH_BANDS = 80
# Upper bound on the probability that a set misses any given one of its nearest neighbours.
MAX_FALSE_NEGATIVE_RATE = 0.08

_DEEP_BAND_FACTORS = (6, 2)
_TRIAL_BANDS = 8
_LARGE_BUCKET_SIZE = 64
_ITEMS_PER_CHUNK = 128

# Shuffling and sorting one index row costs about as much as evaluating this many candidate pairs.
_INDEX_ROW_COST = 32
# Bands with more pairs per index row than this are searched in slices of increasing size.
_PAIRS_PER_ROW = 8
_ALL_BANDS, _RISING_BANDS = (slice(None),), (slice(4), slice(4, 20), slice(20, None))
_BLOOM_FILTER_WORDS = 2**18

# The most frequent items each get a dedicated sketch bit; all others hash into the last word.
_SKETCH_COLUMNS = tuple(f"word_{word_index}" for word_index in range(4))
_EXACT_SKETCH_BITS = 64 * (len(_SKETCH_COLUMNS) - 1)
_PAYLOAD_COLUMNS = ("size", *_SKETCH_COLUMNS, "worst", "worst_id")


def _compute_lsh_buckets(depth: int, num_bands: int, band_slice: slice) -> Column:
    """Explode ``hashes`` to one bucket per selected band, each a digest of ``depth`` MinHashes."""

    def compute_band_hashes(sets: pa.Array) -> pa.Array:
        factors = np.random.default_rng(depth).integers(
            2**32, size=(depth, num_bands), dtype=np.uint32
        )
        factors = factors[:, band_slice] | 1
        items = sets.values.to_numpy(zero_copy_only=False).astype(np.uint32)
        min_hashes = np.empty_like(factors)
        buckets = np.empty((len(sets), factors.shape[1]), np.int64)
        for row, (start, end) in enumerate(pairwise(sets.offsets.to_numpy())):
            min_hashes.fill(2**32 - 1)
            for chunk_start in range(start, end, _ITEMS_PER_CHUNK):
                hashes = (
                    items[
                        chunk_start : min(chunk_start + _ITEMS_PER_CHUNK, end),
                        None,
                        None,
                    ]
                    * factors
                )
                np.minimum(min_hashes, hashes.min(axis=0), out=min_hashes)
            buckets[row] = (min_hashes.astype(np.int64) * factors).sum(axis=0)
        offsets = np.arange(len(sets) + 1, dtype=np.int32) * factors.shape[1]
        return pa.ListArray.from_arrays(offsets, buckets.ravel())

    return explode(arrow_udf(compute_band_hashes, "array<bigint>")(col("hashes")))


def _split_bands_into_batches(num_bands: int) -> list[int]:
    """Return 1-based IDs for batches of up to ``LSH_BANDS`` bands. Each ID salts its hashes."""
    return list(range(1, math.ceil(num_bands / LSH_BANDS) + 1))


def _build_lsh_index(
    sets: DataFrame,
    depth: int,
    num_bands: int,
    batch_id: int | None = None,
    band_slice: slice = slice(None),
) -> DataFrame:
    """Return each set's ``bucket`` per band, optionally limited to a slice of one batch."""
    batch_ids = _split_bands_into_batches(num_bands)
    rehashed = transform("hashes", lambda item: xxhash64(item, "turn"))
    return (
        sets.repartition(get_shuffle_partitions(sets.sparkSession))
        .withColumn("turn", explode(lit([batch_id] if batch_id else batch_ids)))
        .withColumn("hashes", rehashed)
        .withColumn(
            "bucket",
            _compute_lsh_buckets(
                depth, math.ceil(num_bands / len(batch_ids)), band_slice
            ),
        )
        .drop("turn", "hashes")
    )


def tune_lsh_parameters(
    sets: DataFrame,
    probe_ids: DataFrame,
    threshold: float,
    depth: int,
    row_cost: int = 1,
) -> tuple[int, int]:
    """Return the cheapest depth and band count that satisfy ``MAX_FALSE_NEGATIVE_RATE``.

    Depths are tried from ``depth`` upwards. The cost is ``row_cost`` per index row, plus the number
    of candidate pairs that the sets in ``probe_ids`` would generate.
    """
    probes = probe_ids.select("set_id", lit(True).alias("probe"))
    flagged_sets = sets.join(probes.hint("merge"), "set_id", "left")

    def get_required_bands(depth: int) -> int:
        return math.ceil(
            math.log(MAX_FALSE_NEGATIVE_RATE) / math.log1p(-(threshold**depth))
        )

    def estimate_cost(depth: int) -> float:
        bucket_cost = row_cost * count("*") + count("probe") * (count("*") - 1.0)
        buckets = (
            _build_lsh_index(flagged_sets, depth, _TRIAL_BANDS)
            .groupBy("bucket")
            .agg(bucket_cost.alias("rows"))
        )
        return get_required_bands(depth) * (buckets.agg(F.sum("rows")).first()[0] or 0)

    best_cost = estimate_cost(depth)
    while (next_cost := estimate_cost(depth + 1)) < best_cost:
        depth, best_cost = depth + 1, next_cost
    return depth, get_required_bands(depth)


def _with_sketches(sets: DataFrame) -> DataFrame:
    """Add each set's ``size`` and bitmap sketch columns."""
    counts = sets.select(explode("hashes").alias("item")).groupBy("item").count()
    top_items = [
        row.item
        for row in counts.orderBy(desc("count"), "item").take(_EXACT_SKETCH_BITS)
    ]
    top_items, one = lit(top_items).cast("array<bigint>"), lit(1).cast("bigint")

    def get_bit_position(item: Column) -> Column:
        dedicated_bit = nullif(array_position(top_items, item), lit(0)) - 1
        return coalesce(dedicated_bit, _EXACT_SKETCH_BITS + pmod(item, 64)).cast("int")

    def build_word(word_index: int) -> Column:
        def set_bit(bits: Column, position: Column) -> Column:
            return bits.bitwiseOR(call_function("shiftleft", one, position % 64))

        positions = F.filter(
            "places", lambda position: shiftright(position, 6) == word_index
        )
        return aggregate(positions, lit(0).cast("bigint"), set_bit)

    words = (
        build_word(word_index).alias(name)
        for word_index, name in enumerate(_SKETCH_COLUMNS)
    )
    with_positions = sets.withColumn("places", transform("hashes", get_bit_position))
    return with_positions.select(*sets.columns, F.size("hashes").alias("size"), *words)


def _prune_candidate_pairs(pairs: DataFrame, threshold: float) -> DataFrame:
    """Return the distinct pairs that could meet the threshold and improve either set's top k.

    ``similarity`` is null unless the sketches determine it exactly.
    """
    id_cols = col("set_id"), col("other_id")
    word_pairs = [(col(name), col(f"other_{name}")) for name in _SKETCH_COLUMNS]
    total_size = col("size") + col("other_size")
    # Each differing bit implies at least one item in the symmetric difference.
    max_overlap = shiftright(
        total_size - sum(bit_count(a.bitwiseXOR(b)) for a, b in word_pairs), 1
    )
    min_overlap = sum(bit_count(a.bitwiseAND(b)) for a, b in word_pairs[:-1])
    upper_bound = max_overlap / (total_size - max_overlap)

    def can_outrank_worst(prefix: str, candidate_id: Column) -> Column:
        worst = col(f"{prefix}worst")
        worst_id = col(f"{prefix}worst_id")
        return (upper_bound > worst) | (upper_bound == worst) & (
            candidate_id < worst_id
        )

    can_improve = can_outrank_worst("", id_cols[1]) | can_outrank_worst(
        "other_", id_cols[0]
    )
    return (
        pairs.filter(
            (upper_bound >= threshold) & can_improve & (id_cols[0] != id_cols[1])
        )
        .select(
            least(*id_cols).alias("set_id"),
            greatest(*id_cols).alias("other_id"),
            when(min_overlap == max_overlap, upper_bound).alias("similarity"),
        )
        .distinct()
    )


def _compute_set_profiles(sets: DataFrame) -> DataFrame:
    """Return each set's equivalence class (``kind``) and similarity upper bound (``ceiling``)."""
    by_item = sets.select("set_id", explode("hashes").alias("item")).groupBy("item")
    item_counts = by_item.agg(count("*").alias("sets"), F.min("set_id").alias("set_id"))
    unique_items = item_counts.filter(col("sets") == 1)
    unique_items = unique_items.groupBy("set_id").agg(
        collect_list("item").alias("private")
    )
    size = F.size("hashes")
    shared_items = coalesce(array_except("hashes", "private"), "hashes")
    return sets.join(unique_items, "set_id", "left").select(
        "set_id",
        xxhash64(size, shared_items).alias("kind"),
        least(F.size(shared_items) / size, size / (size + 1)).alias("ceiling"),
    )


def _find_nearest_neighbours(
    sets: DataFrame, k: int, threshold: float, num_bands: int
) -> DataFrame:
    """Return ``other_id`` and ``similarity`` for up to ``k`` neighbours per set, plus itself."""
    min_collision_prob, lsh_threshold = 1 - MAX_FALSE_NEGATIVE_RATE ** (
        1 / num_bands
    ), min(threshold, 0.9)
    min_depth = max(1, int(math.log(min_collision_prob) / math.log(lsh_threshold)))
    other_sets = sets.select(
        col("set_id").alias("other_id"), col("hashes").alias("other")
    )
    total_size = F.size("hashes") + F.size("other")
    shared = array(F.size(array_intersect("hashes", "other")))
    # Wrapping the intersection in an array evaluates it once for both the value and the filter.
    similarity = transform(shared, lambda overlap: overlap / (total_size - overlap))
    qualifying_similarity = explode(
        F.filter(similarity, lambda value: value >= threshold)
    )
    neighbours = sets.select(
        "set_id", col("set_id").alias("other_id"), lit(1.0).alias("similarity")
    )
    id_cols = col("set_id"), col("other_id")
    symmetric_pairs = array(
        *(
            struct(a.alias("set_id"), b.alias("other_id"))
            for a, b in (id_cols, id_cols[::-1])
        )
    )

    profiles = materialize(_compute_set_profiles(sets), "traits")
    targets = top_k(profiles, ["kind"], ["set_id"], k + 1).select("set_id")
    targets = targets.withColumn("is_target", lit(True))
    sketched_sets = materialize(
        _with_sketches(sets).join(targets, "set_id", "left"), "sketches"
    )

    def get_search_state() -> DataFrame:
        """Return sketched sets with ``is_probe`` and the k-th similarity as ``worst`` (or 0)."""
        worst_neighbour = F.max(struct((-col("similarity")).alias("worst"), "other_id"))
        cutoffs = neighbours.groupBy("set_id").agg(
            when(count("*") > k, -worst_neighbour["worst"])
            .otherwise(0.0)
            .alias("worst"),
            worst_neighbour["other_id"].alias("worst_id"),
        )
        probes = probe_ids.withColumn("is_probe", lit(True)).hint("merge")
        return sketched_sets.join(cutoffs.hint("merge"), "set_id").join(
            probes, "set_id", "left"
        )

    def refine_neighbours(index: DataFrame, partners: int | None) -> DataFrame:
        probes = index.filter("is_probe").select("bucket", "set_id", *_PAYLOAD_COLUMNS)
        other_payload = (col(name).alias(f"other_{name}") for name in _PAYLOAD_COLUMNS)
        target_rows = apply_bloom_filter(
            index.filter("is_target"), probes, ["bucket"], _BLOOM_FILTER_WORDS
        )
        target_rows = target_rows.select(
            "bucket", col("set_id").alias("other_id"), *other_payload
        )
        if partners is not None:
            target_rows = top_k(target_rows, ["bucket"], ["other_id"], partners).drop(
                "position"
            )
        pairs = grid_join(
            materialize(target_rows, "bands"), probes.hint("merge"), ["bucket"]
        )
        # Score each pair once, then emit it as a candidate for both of its sets.
        pairs = materialize(_prune_candidate_pairs(pairs, threshold), "pairs")
        exact_pairs = pairs.filter("similarity IS NOT NULL")
        scored = (
            pairs.filter("similarity IS NULL")
            .join(sets, "set_id")
            .join(other_sets, "other_id")
        )
        scored = scored.select(
            *id_cols, qualifying_similarity.alias("similarity")
        ).union(exact_pairs)
        candidates = (
            scored.select(inline(symmetric_pairs), "similarity")
            .union(neighbours)
            .distinct()
        )
        top_candidates = top_k(
            candidates, ["set_id"], [desc("similarity"), "other_id"], k + 1
        )
        return materialize(top_candidates.drop("position"), "neighbours")

    def search(
        depth: int,
        num_bands: int,
        band_slices: Sequence[slice] = _ALL_BANDS,
        shared: DataFrame | None = None,
        partners: int | None = None,
    ) -> None:
        """Update ``neighbours`` one band slice at a time.

        Buckets not in ``shared`` may be skipped. ``partners`` caps the targets per bucket.
        """
        nonlocal neighbours
        if probe_ids.isEmpty():
            return
        for batch_id, band_slice in product(
            _split_bands_into_batches(num_bands), band_slices
        ):
            with Scratch() as scratch:
                index = _build_lsh_index(
                    get_search_state(), depth, num_bands, batch_id, band_slice
                )
                if shared is not None:
                    index = apply_bloom_filter(
                        index, shared, ["bucket"], _BLOOM_FILTER_WORDS
                    )
                neighbours = scratch.keep(
                    refine_neighbours(materialize(index, "bands"), partners)
                )

    def get_unconverged_ids(depth: int | None = None) -> DataFrame:
        """Return probes neither near their ``ceiling`` nor within the recall bound at ``depth``."""
        mean_similarity = (F.sum("similarity") - 1) / k
        is_converged = mean_similarity >= (1 - MAX_FALSE_NEGATIVE_RATE) * F.max(
            "ceiling"
        )
        if depth is not None:
            is_converged |= (count("*") > k) & (
                F.min("similarity") ** depth >= min_collision_prob
            )
        by_set = (
            neighbours.join(probe_ids, "set_id")
            .join(profiles, "set_id")
            .groupBy("set_id")
        )
        return materialize(
            by_set.agg(is_converged.alias("done")).filter("NOT done").select("set_id")
        )

    probe_ids = profiles.filter(col("ceiling") >= threshold).select("set_id")
    index_row_count = profiles.count() * num_bands
    for depth in (min_depth * factor for factor in _DEEP_BAND_FACTORS):
        bucket_sizes = (
            _build_lsh_index(sets, depth, num_bands)
            .groupBy("bucket")
            .agg(count("*").alias("sets"))
        )
        shared = materialize(bucket_sizes.filter("sets > 1"), "buckets")
        max_bucket_size, pair_count = shared.agg(
            F.max("sets"), F.sum(col("sets") ** 2)
        ).first()
        band_slices = (
            _RISING_BANDS
            if (pair_count or 0) > _PAIRS_PER_ROW * index_row_count
            else _ALL_BANDS
        )
        if (max_bucket_size or 0) > _LARGE_BUCKET_SIZE:
            search(depth, num_bands, band_slices, shared, partners=k + 1)
            probe_ids = get_unconverged_ids()
        search(depth, num_bands, band_slices, shared)
        probe_ids = get_unconverged_ids(depth)
    search(
        *tune_lsh_parameters(sets, probe_ids, lsh_threshold, min_depth, _INDEX_ROW_COST)
    )
    return neighbours


def find_top_k_similar(
    rows: DataFrame, k: int, threshold: float, num_bands: int = LSH_BANDS
) -> DataFrame:
    """Find up to ``k`` keys per ``key`` whose ``items`` meet the Jaccard similarity threshold.

    The result has ``key``, ``other_key``, ``position`` and the exact ``similarity``. Identical sets
    are deduplicated before the search and always match each other. Keys with no items are dropped.
    """
    items = sort_array(array_distinct("items"))
    keyed_sets = materialize(
        rows.filter(F.size("items") > 0)
        .select("key", items.alias("items"))
        .withColumn("set_id", xxhash64("items")),
        "sets",
    )
    hashes = transform("items", lambda item: xxhash64(item)).alias("hashes")
    sets = materialize(keyed_sets.select("set_id", hashes).distinct(), "sets")
    neighbours = _find_nearest_neighbours(sets, k, threshold, num_bands)

    # Keep k + 1 keys, because each key is also a candidate for its own set.
    first_keys = top_k(keyed_sets, ["set_id"], ["key"], k + 1).select(
        col("set_id").alias("other_id"), col("key").alias("other_key")
    )
    matches = neighbours.join(first_keys, "other_id")
    top_matches = top_k(matches, ["set_id"], [desc("similarity"), "other_key"], k + 1)
    candidates = top_matches.groupBy("set_id").agg(
        sort_array(collect_list(struct("position", "other_key", "similarity"))).alias(
            "best"
        )
    )
    non_self_matches = F.slice(
        F.filter("best", lambda other: other["other_key"] != col("key")), 1, k
    )
    return (
        salted_join(keyed_sets.select("key", "set_id"), candidates, ["set_id"])
        .select("key", posexplode(non_self_matches).alias("index", "other"))
        .withColumn("position", col("index") + 1)
        .select("key", "other.other_key", "position", "other.similarity")
    )
