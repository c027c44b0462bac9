"""Detect near-duplicate documents using SimHash fingerprints and BK-tree search.

Fingerprints within Hamming distance ``r`` differ in at most ``r`` of their bit fields, so sharding
on every combination of all but ``r`` fields puts each such pair together in at least one shard.
Each shard is indexed as BK-trees of bounded size. Trees are replicated through the shuffle to each
probe block of their shard, so no machine ever holds the fingerprints of the whole corpus.
"""

from collections.abc import Iterator
from functools import partial
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    concat_ws,
    explode,
    get,
    greatest,
    least,
    lit,
    lower,
    lpad,
    regexp_extract_all,
    size,
    transform,
    xxhash64,
)
from pyspark.sql.types import StructType

from cardloom.llm.bk_trees import BKForest
from cardloom.llm.blocks import map_blocks, assign_pair_blocks
from cardloom.llm.rows import (
    WORD_PATTERN,
    ascii_lower,
    document_key,
    pack_row,
    unpack_row,
)
from cardloom.operators.graphs import connected_components, contract_edges
from cardloom.operators.joins import broadcast_or_salted_join, salted_join
from cardloom.operators.ranking import top_k
from cardloom.workspace import materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
TREE_SIZE = 1024

# Shard masks are sized so that a shard holds at most about this many unrelated fingerprints.
_SHARD_SIZE = 64
_PROBES_PER_BATCH = 2048


def _majority_bits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        hashes = batch["hashes"]
        values = hashes.values.to_numpy(zero_copy_only=False).astype("<i8", copy=False)
        majority = np.zeros((len(hashes), 64), bool)
        for row, (start, end) in enumerate(pairwise(hashes.offsets.to_numpy())):
            bits = np.unpackbits(values[start:end].view(np.uint8), bitorder="little")
            majority[row] = (
                bits.reshape(-1, 64).sum(axis=0, dtype=np.uint32) > (end - start) // 2
            )
        bits = np.packbits(majority, axis=1, bitorder="little").view("<i8").ravel()
        yield pa.record_batch({"key": batch["key"], "bits": bits})


def _compute_fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    """Return each document's ``key`` and its SimHash fingerprint as ``bits``.

    A bit is set if it is set in more than half of the shingles' XXH64 hashes. ASCII letters are
    lowercased, and repeated shingles count each time. A text shorter than ``shingle_words`` is a
    single shingle. Null texts and texts with no words have fingerprint 0.
    """
    text = coalesce("text", lit(""))
    words = col("words")
    num_shingles = least(size(words), greatest(size(words) - shingle_words + 1, lit(1)))
    hashes = transform(
        F.slice(words, 1, num_shingles),
        lambda word, i: xxhash64(
            concat_ws(" ", word, *(get(words, i + n) for n in range(1, shingle_words)))
        ),
    )
    hashed_df = docs.select(
        document_key().alias("key"),
        regexp_extract_all(ascii_lower(text), lit(WORD_PATTERN), 0).alias("words"),
    ).select("key", hashes.alias("hashes"))
    # A scalar UDF would make Spark buffer each batch's words until its results were returned.
    schema = StructType([hashed_df.schema["key"]]).add("bits", "long")
    return hashed_df.mapInArrow(_majority_bits, schema)


def compute_shard_masks(num_fingerprints: int, max_distance: int) -> list[int]:
    """Return signed bit masks such that near-duplicate fingerprints match under at least one."""
    required_bits = (num_fingerprints // _SHARD_SIZE).bit_length()
    num_fields = max_distance + 1
    while 64 * (num_fields - max_distance) // num_fields < required_bits:
        num_fields += 1
    boundaries = [1 << (64 * n // num_fields) for n in range(num_fields + 1)]
    field_masks = [high - low for low, high in pairwise(boundaries)]
    masks = map(sum, combinations(field_masks, num_fields - max_distance))
    return [mask - (1 << 64) if mask >> 63 else mask for mask in masks]


def _search_trees(
    radius: int, rows: pa.RecordBatch, bounds: np.ndarray
) -> pa.RecordBatch:
    """Query each block's BK-tree with its probes and return a spanning forest of the matches."""
    values = rows["bits"].to_numpy()
    tree_ids = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    build_idx, probe_idx = (np.flatnonzero(rows[side]) for side in ("left", "right"))
    forest = BKForest(tree_ids[build_idx], values[build_idx])
    links = [pa.table({"node": values[:0], "root": values[:0]})]
    for probes in np.array_split(probe_idx, len(probe_idx) // _PROBES_PER_BATCH + 1):
        matches = [
            pa.table({"node": probe[probe != match], "root": match[probe != match]})
            for probe, match in forest.search(tree_ids[probes], values[probes], radius)
        ]
        if any(pairs.num_rows for pairs in matches):
            links = [contract_edges(pa.concat_tables(links + matches))]
    return pa.record_batch(
        {"a": links[0]["node"].to_numpy(), "b": links[0]["root"].to_numpy()}
    )


def find_near_duplicate_links(
    distinct_df: DataFrame, max_distance: int, tree_size: int = TREE_SIZE
) -> DataFrame:
    """Return edges (``a``, ``b``) with the same connected components as the near-duplicate graph.

    In that graph, two ``bits`` values are adjacent if they differ in at most ``max_distance`` bits.
    """
    masks = compute_shard_masks(distinct_df.count(), max_distance)
    shard_keys = [
        xxhash64(lit(n), col("bits").bitwiseAND(mask)) for n, mask in enumerate(masks)
    ]
    sharded_df = distinct_df.select("bits", explode(array(*shard_keys)).alias("shard"))
    oversized_df = sharded_df.groupBy("shard").count().filter(col("count") > tree_size)
    num_trees = coalesce(ceil(col("count") / tree_size), lit(1))
    blocks_df = assign_pair_blocks(
        broadcast_or_salted_join(sharded_df, oversized_df, ["shard"], "left"),
        "shard",
        "bits",
        num_trees,
    )
    return map_blocks(
        blocks_df.select("block", "bits", "left", "right"),
        partial(_search_trees, max_distance),
        "a bigint, b bigint",
    )


def _assign_groups(
    docs: DataFrame, shingle_words: int, max_distance: int, tree_size: int
) -> DataFrame:
    """Return each document's ``key`` and ``bits``, with its group's minimum key as ``first``."""
    if not 0 <= max_distance < 64:
        raise ValueError("max_distance must be from 0 to 63")
    fingerprints_df = materialize(_compute_fingerprints(docs, shingle_words), "prints")
    distinct_df = materialize(
        fingerprints_df.groupBy("bits").agg(F.min("key").alias("first")), "prints"
    )
    links_df = materialize(
        find_near_duplicate_links(distinct_df, max_distance, tree_size), "links"
    )
    components_df = connected_components(links_df)
    members_df = distinct_df.join(
        components_df.withColumnRenamed("node", "bits"), "bits", "left"
    )
    members_df = materialize(
        members_df.withColumn("root", coalesce("root", "bits")), "groups"
    )
    min_keys_df = members_df.groupBy("root").agg(F.min("first").alias("first"))
    groups_df = salted_join(members_df.drop("first"), min_keys_df, ["root"]).drop(
        "root"
    )
    return salted_join(fingerprints_df, groups_df, ["bits"])


def find_simhash_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    tree_size: int = TREE_SIZE,
) -> DataFrame:
    """Return each row's ``doc_id``, hex ``fingerprint`` and ``component_id``.

    Documents are linked when their fingerprints differ in at most ``max_distance`` bits. Each group
    is a connected component, identified by its minimum id. The search is exact. Null texts and
    texts with no words share fingerprint 0 and so form one group. Duplicate rows are preserved,
    ``component_id`` is null only if every id in the group is null, and empty input returns no rows.
    """
    return _assign_groups(docs, shingle_words, max_distance, tree_size).select(
        "key.doc_id",
        lower(lpad(F.hex("bits"), 16, "0")).alias("fingerprint"),
        col("first.doc_id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep the full row with the minimum ``doc_id`` in each ``find_simhash_groups`` group.

    Ties between rows with the same id and text are broken arbitrarily.
    """
    groups_df = _assign_groups(docs, shingle_words, max_distance, TREE_SIZE)
    min_keys_df = groups_df.filter(col("key") == col("first")).select("key")
    # Cast to the exact stored key type so the window and the join share one shuffle of the texts.
    key = document_key().cast(min_keys_df.schema["key"].dataType)
    deduped_df = top_k(pack_row(docs, key=key), ["key"], ["key"], 1)
    return unpack_row(deduped_df.join(min_keys_df, "key", "left_semi"))
