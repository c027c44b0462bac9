"""Join strategies for skewed keys."""

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    explode,
    lit,
    map_from_arrays,
    octet_length,
    pmod,
    sequence,
    shiftright,
    shiftrightunsigned,
    spark_partition_id,
    struct,
    to_json,
    try_element_at,
    xxhash64,
)

from cardloom.functions.dates import MICROS_PER_SECOND
from cardloom.functions.numbers import floor_divide
from cardloom.session import get_shuffle_partitions
from cardloom.workspace import materialize

# A single task easily handles a key with fewer rows than this, regardless of skew.
MIN_HOT_KEY_ROWS = 10_000
BUCKETS_PER_TASK = 16

BROADCAST_THRESHOLD_BYTES = 64 * 1024 * 1024
_ROW_OVERHEAD_BYTES = 128

# A Bloom filter with this many 64-bit words uses about as much memory as the largest broadcast.
MAX_BLOOM_FILTER_WORDS = 2**21
_KEYS_PER_WORD = _BITS_PER_KEY = 4


def estimate_row_bytes() -> Column:
    """Estimate a row's size in bytes in a broadcast hash table."""
    return octet_length(to_json(struct("*"))).cast("bigint") + _ROW_OVERHEAD_BYTES


def fits_broadcast(df: DataFrame, limit: int = BROADCAST_THRESHOLD_BYTES) -> bool:
    """Scan ``df`` and return whether its estimated hash table size is at most ``limit`` bytes."""
    return (df.agg(F.sum(estimate_row_bytes())).first()[0] or 0) <= limit


def _join_bloom_filter(
    df: DataFrame, keys_df: DataFrame, on: Sequence[str], max_words: int, how: str
) -> DataFrame:
    """Build a Bloom filter from ``keys_df`` and join each row to its matching ``_word``/``_bits``."""
    _require_equal_types(df, keys_df, on)
    key_hash = xxhash64(*on)
    one = lit(1).cast("bigint")
    word_idx = shiftrightunsigned(key_hash, 32) % min(
        keys_df.count() // _KEYS_PER_WORD + 1, max_words
    )
    bit_positions = (
        shiftright(key_hash, 6 * n).bitwiseAND(63).cast("int")
        for n in range(_BITS_PER_KEY)
    )
    bits = (call_function("shiftleft", one, position) for position in bit_positions)
    mask = reduce(lambda acc, bit: acc.bitwiseOR(bit), bits)
    bloom_df = keys_df.groupBy(word_idx.alias("_word")).agg(bit_or(mask).alias("_bits"))
    might_contain = (word_idx == col("_word")) & (col("_bits").bitwiseAND(mask) == mask)
    return df.join(broadcast(bloom_df), might_contain, how)


def apply_bloom_filter(
    df: DataFrame,
    keys_df: DataFrame,
    on: Sequence[str],
    max_words: int = MAX_BLOOM_FILTER_WORDS,
) -> DataFrame:
    """Keep rows whose ``on`` columns might match ``keys_df``, without shuffling ``df``.

    The keys are broadcast as a Bloom filter of bounded size, so all true matches pass along with
    some false positives. Exceeding its capacity only raises the false positive rate.
    """
    return _join_bloom_filter(df, keys_df, on, max_words, "left_semi")


def with_bloom_filter_flag(
    df: DataFrame, keys_df: DataFrame, on: Sequence[str], flag_col: str
) -> DataFrame:
    """Add a boolean ``flag_col`` that is true for rows ``apply_bloom_filter`` would keep."""
    joined_df = _join_bloom_filter(df, keys_df, on, MAX_BLOOM_FILTER_WORDS, "left")
    return joined_df.withColumn(flag_col, col("_word").isNotNull()).drop(
        "_word", "_bits"
    )


def _compute_salt_counts(
    df: DataFrame, on: Sequence[str], min_hot_rows: int
) -> Column | None:
    """Return a column with the number of salts for each row's key, or None if no key is hot."""
    num_partitions = get_shuffle_partitions(df.sparkSession)
    bucket = pmod(xxhash64(*on), num_partitions * BUCKETS_PER_TASK).cast("int")
    bucket_sizes = dict(df.groupBy(bucket).count().collect())
    target_size = max(sum(bucket_sizes.values()) / num_partitions, min_hot_rows)
    # Aim for a quarter of the target size per salt, since several may hash to the same partition.
    hot_buckets = {
        key: math.ceil(4 * size / target_size)
        for key, size in bucket_sizes.items()
        if size > target_size
    }
    if not hot_buckets:
        return None
    salts_by_bucket = map_from_arrays(
        lit(list(hot_buckets)), lit(list(hot_buckets.values()))
    )
    return coalesce(try_element_at(salts_by_bucket, bucket), lit(1))


def build_hot_key_condition(df: DataFrame, on: Sequence[str]) -> Column:
    """Count the keys and return a predicate matching all hot keys, with few false positives."""
    num_salts = _compute_salt_counts(df, on, MIN_HOT_KEY_ROWS)
    return lit(False) if num_salts is None else num_salts > 1


def _add_salt(
    many: DataFrame, other: DataFrame, num_salts: Column, salt_col: str
) -> tuple[DataFrame, DataFrame]:
    """Assign one salt to each row of ``many`` and replicate ``other`` for every salt of its key."""
    # The partition id spreads exact duplicates across salts and is stable across task retries.
    row_hash = xxhash64(spark_partition_id(), *many.columns)
    salted_df = many.withColumn(salt_col, pmod(row_hash, num_salts).cast("int"))
    return salted_df, other.withColumn(
        salt_col, explode(sequence(lit(0), num_salts - 1))
    )


def _require_equal_types(left: DataFrame, right: DataFrame, on: Sequence[str]) -> None:
    if left.select(*on).dtypes != right.select(*on).dtypes:
        raise ValueError(
            f"{on} must have the same types on both sides, or they hash differently"
        )


def split_hot_keys(
    many: DataFrame,
    other: DataFrame,
    on: Sequence[str],
    min_hot_rows: int = MIN_HOT_KEY_ROWS,
) -> tuple[DataFrame, DataFrame]:
    """Add ``_salt`` to both sides to split the hot keys of ``many`` for a window over their union.

    Each key and salt in ``many`` gets exactly one copy of every row of ``other`` with that key.
    """
    _require_equal_types(many, other, on)
    num_salts = _compute_salt_counts(many, on, min_hot_rows)
    if num_salts is None:
        return many.withColumn("_salt", lit(0)), other.withColumn("_salt", lit(0))
    return _add_salt(many, other, num_salts, "_salt")


def salted_join(
    many: DataFrame,
    other: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    min_hot_rows: int = MIN_HOT_KEY_ROWS,
) -> DataFrame:
    """Equi-join two DataFrames, salting the hot keys of ``many`` across as many tasks as needed.

    A first pass counts the join keys of ``many`` into a fixed number of hash buckets. Rows in an
    oversized bucket are salted, and only the rows of ``other`` in that bucket are replicated.
    Unlike Spark's built-in skew join handling, this also works when ``other`` comes directly from
    an aggregation. Spark can still broadcast a side that it finds to be small.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"a salted join cannot be {how!r}")
    _require_equal_types(many, other, on)
    num_salts = _compute_salt_counts(many, on, min_hot_rows)
    if num_salts is None:
        return many.join(other, list(on), how)
    salted_df, replicated_df = _add_salt(many, other, num_salts, "_salt")
    return salted_df.join(replicated_df, [*on, "_salt"], how).drop("_salt")


def grid_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    min_hot_rows: int = MIN_HOT_KEY_ROWS,
) -> DataFrame:
    """Inner join like ``salted_join``, but salt hot keys on either side.

    A key that is hot on both sides is split into a grid of salts, and each pair of rows is joined
    in exactly one cell.
    """
    _require_equal_types(left, right, on)
    left_salts, right_salts = (
        _compute_salt_counts(side, on, min_hot_rows) for side in (left, right)
    )
    salt_cols = []
    if left_salts is not None:
        left, right = _add_salt(left, right, left_salts, "_left_salt")
        salt_cols.append("_left_salt")
    if right_salts is not None:
        right, left = _add_salt(right, left, right_salts, "_right_salt")
        salt_cols.append("_right_salt")
    return left.join(right, [*on, *salt_cols]).drop(*salt_cols)


def broadcast_or_salted_join(
    many: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    limit: int = BROADCAST_THRESHOLD_BYTES,
) -> DataFrame:
    """Broadcast join a computed, usually small lookup table, or use a salted join if it is too big.

    On its own, Spark learns the table's size only after it has started shuffling ``many``.
    """
    lookup_df = materialize(lookup_df, "lookup")
    if fits_broadcast(lookup_df, limit):
        return many.join(broadcast(lookup_df), list(on), how)
    return salted_join(many, lookup_df, on, how)


def as_of_join(
    requests_df: DataFrame,
    versions_df: DataFrame,
    key: str,
    request_time: Column,
    version_time: Column,
    value: Column,
    slot_width: int = 60 * MICROS_PER_SECOND,
    min_hot_rows: int = MIN_HOT_KEY_ROWS,
) -> DataFrame:
    """Add ``answer``, the maximum ``value`` for each request's key as of the request time.

    Times are integers; negate both to look forward instead of backward. To avoid a range join,
    requests and versions are unioned and bucketed into time slots. Each slot computes a running
    maximum seeded with the maximum of the key's earlier slots. A hot key therefore has one version
    per timestamp, is distributed across its slots, and has one row per slot in the cross-slot
    window. Slots with many requests are also salted, with their versions replicated for each salt.
    """
    slot = floor_divide(col("_at"), slot_width)
    values_df = (
        versions_df.filter(col(key).isNotNull())
        .groupBy(key, version_time.alias("_at"))
        .agg(F.max(value).alias("_value"))
        .withColumn("_slot", slot)
    )
    probe_df = requests_df.select(
        key, request_time.alias("_at"), struct("*").alias("_request")
    )
    probe_df = probe_df.withColumn("_slot", slot)
    prior_slots_window = (
        Window.partitionBy(key)
        .orderBy("_slot")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    carry_forward_df = (
        values_df.unionByName(probe_df, allowMissingColumns=True)
        .groupBy(key, "_slot")
        .agg(F.max("_value").alias("_best"))
        .select(key, "_slot", F.max("_best").over(prior_slots_window).alias("_value"))
        .filter(col("_value").isNotNull())
    )
    # Carried-forward values have a null timestamp, so they sort first within their slot.
    values_df = values_df.unionByName(carry_forward_df, allowMissingColumns=True)
    probe_df, values_df = split_hot_keys(
        probe_df, values_df, [key, "_slot"], min_hot_rows
    )
    # The default window frame includes ties, so a request sees versions with the same timestamp.
    running_max = F.max("_value").over(
        Window.partitionBy(key, "_slot", "_salt").orderBy("_at")
    )
    return (
        values_df.unionByName(probe_df, allowMissingColumns=True)
        .withColumn("answer", running_max)
        .filter(col("_request").isNotNull())
        .select("_request.*", "answer")
    )
