"""Detect and repair values corrupted by encoding errors."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    asc_nulls_first,
    coalesce,
    col,
    collect_list,
    greatest,
    length,
    lit,
    make_valid_utf8,
    map_from_entries,
    overlay,
    posexplode,
    position,
    regexp_count,
    regexp_extract_all,
    sha2,
    split,
    struct,
    to_json,
    transform,
    try_element_at,
    unhex,
    when,
    xxhash64,
)

from cardloom.functions import text
from cardloom.functions.text import REPLACEMENT_CHARACTER
from cardloom.operators.joins import salted_join
from cardloom.operators.ranking import latest, top_k
from cardloom.schema import CARD_FIELDS
from cardloom.sinks.editions import publish
from cardloom.sources.tables import read_table
from cardloom.workspace import materialize, new_scratch_path

REPAIRABLE_FIELDS = ("name", "artist", "flavorText", "text", "type")
BLOCK_CHARS = 8


def _values(records: DataFrame, fields: Sequence[str]) -> DataFrame:
    keys = ["row_id", "snapshot_date", col("id").alias("card_id")]
    return records.unpivot(keys, list(fields), "field", "value")


def find_corrupted_values(
    records: DataFrame, fields: Sequence[str] = CARD_FIELDS
) -> DataFrame:
    """Return each ``value`` containing U+FFFD, with its record, ``field`` and first bad offset."""
    value = make_valid_utf8("value")
    replacement_char = lit(REPLACEMENT_CHARACTER)
    candidates = _values(records.filter(text.any_invalid_utf8(tuple(fields))), fields)
    return candidates.filter(text.utf8_check(col("value"))).select(
        "row_id",
        "field",
        "snapshot_date",
        col("card_id").alias("id"),
        regexp_count(value, replacement_char).alias("damaged_chars"),
        position(replacement_char, value).alias("first_position"),
        value.alias("value"),
    )


def _find_corrupted_positions(value: Column) -> Column:
    positions = transform(
        split(value, ""),
        lambda char, index: when(char == REPLACEMENT_CHARACTER, index + 1),
    )
    return array_compact(positions)


def _mask_positions(value: Column, positions: Column) -> Column:
    replacement_char = lit(REPLACEMENT_CHARACTER)
    return aggregate(
        positions, value, lambda acc, pos: overlay(acc, replacement_char, pos, 1)
    )


def _blocks(values: DataFrame) -> DataFrame:
    """Split each distinct card field ``value``, identified by ``key``, into numbered blocks."""
    blocks = regexp_extract_all("value", lit(f"(?s).{{1,{BLOCK_CHARS}}}"), 0)
    hashed = values.withColumn("shape", xxhash64("id", "field", length("value")))
    return hashed.select("key", "shape", posexplode(blocks).alias("number", "block"))


def _find_repair_candidates(corrupted: DataFrame, clean: DataFrame) -> DataFrame:
    """Pair each corrupted ``key`` with every clean ``donor`` that matches its rarest block.

    Only the least corrupted blocks of a value are considered. The blocks of clean values are masked
    at the same positions and then counted. The number of mask patterns per block is bounded.
    """
    corrupted_chars = regexp_count("block", lit(REPLACEMENT_CHARACTER))
    candidate_blocks = (
        _blocks(corrupted)
        .withColumn("fewest", F.min(corrupted_chars).over(Window.partitionBy("key")))
        .filter(corrupted_chars <= greatest("fewest", lit(1)))
        .withColumn("places", _find_corrupted_positions(col("block")))
    )
    candidate_blocks = materialize(candidate_blocks, "blocks")
    mask_patterns = candidate_blocks.select("shape", "number", "places").distinct()

    def hash_block(block: Column) -> Column:
        return xxhash64("shape", "number", block).alias("anchor")

    masked_blocks = salted_join(
        _blocks(clean), mask_patterns, ["shape", "number"]
    ).select(
        col("key").alias("donor"),
        hash_block(_mask_positions(col("block"), col("places"))),
    )
    masked_blocks = materialize(masked_blocks, "blocks")
    block_hashes = candidate_blocks.select("key", hash_block(col("block")))
    counts = salted_join(
        block_hashes, masked_blocks.groupBy("anchor").count(), ["anchor"], "left"
    )
    rarest_blocks = top_k(counts, ["key"], [asc_nulls_first("count"), "anchor"], 1)
    return salted_join(masked_blocks, rarest_blocks.select("key", "anchor"), ["anchor"])


def find_repairs(
    records: DataFrame, fields: Sequence[str] = REPAIRABLE_FIELDS
) -> DataFrame:
    """Match each corrupted value to the latest compatible clean value of the same card.

    A corrupted value is compared only with clean values that share its card, field, length and
    rarest block, so the cost stays roughly linear in the number of values per card.
    """
    value = col("value")
    key = unhex(sha2(to_json(struct("id", "field", "value")), 224))
    corrupted = find_corrupted_values(records, fields).select(
        "row_id", "id", "field", value, key.alias("key")
    )
    corrupted = materialize(corrupted, "damaged")
    deduped = corrupted.filter(col("id").isNotNull()).drop("row_id").distinct()

    affected = salted_join(
        records, corrupted.select("id").distinct(), ["id"], "left_semi"
    )
    clean = (
        _values(affected, fields)
        .filter(~text.utf8_check(value))
        .groupBy(col("card_id").alias("id"), "field", value)
        .agg(F.max("row_id").alias("donor_row_id"))
    )
    clean = materialize(clean.withColumn("key", key), "sound")
    donors = clean.select(
        col("key").alias("donor"), value.alias("repaired"), "donor_row_id"
    )
    matches = (
        _find_repair_candidates(deduped, clean)
        .join(
            deduped.select(
                "key", value, _find_corrupted_positions(value).alias("places")
            ),
            "key",
        )
        .join(donors, "donor")
        .filter(_mask_positions(col("repaired"), col("places")) == value)
        .select("key", "repaired", "donor_row_id")
    )
    repairs = salted_join(
        corrupted, latest(matches, ["key"], ["donor_row_id"]), ["key"], "left"
    )
    return repairs.select(
        "row_id", "field", value.alias("damaged"), "repaired", "donor_row_id"
    )


def repair_records(
    records: DataFrame, root: str, fields: Sequence[str] = REPAIRABLE_FIELDS
) -> DataFrame:
    """Write all records, repaired where possible, to ``root/records`` and return the repairs.

    The repairs are also written to ``root/repairs``.
    """
    repairs = publish(find_repairs(records, fields), f"{root}/repairs")
    repairs_by_row = (
        repairs.filter(col("repaired").isNotNull())
        .groupBy("row_id")
        .agg(
            map_from_entries(collect_list(struct("field", "repaired"))).alias(
                "_repairs"
            )
        )
    )
    updates = {
        name: coalesce(try_element_at("_repairs", lit(name)), name) for name in fields
    }
    repaired = records.join(repairs_by_row, "row_id", "left").withColumns(updates)
    publish(repaired.select(*records.columns), f"{root}/records")
    return repairs


def utf8_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report every card value that contains the Unicode replacement character."""
    return find_corrupted_values(read_table(spark, data_dir, "raw_cards")).drop("value")


def encoding_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair corrupted names, artists, text and type lines from other records of the same card."""
    records = read_table(spark, data_dir, "raw_cards")
    return repair_records(records, new_scratch_path(spark, "repaired"))
