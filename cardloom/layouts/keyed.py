"""Key lookups on a bucketed table.

A point lookup is pruned to the key's bucket, and per-file Bloom filters skip files that do not
contain the key. A batch lookup shuffles only the keys, never the cards table.

Each bucket is written and joined by a single task, so a hot key would cause skew. The table is
therefore bucketed by a salted key: the key prefixed with a salt. The salt is 0 except for hot keys,
whose rows are spread across as many salt values as needed.
"""

import json
import math
import zlib
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    crc32,
    explode,
    lit,
    map_from_arrays,
    pmod,
    sequence,
    spark_partition_id,
    transform,
    try_element_at,
    xxhash64,
)

from cardloom.functions.sql_text import sql_literal, sql_name
from cardloom.operators.joins import MIN_HOT_KEY_ROWS
from cardloom.session import get_shuffle_partitions
from cardloom.sinks import catalog
from cardloom.workspace import materialize, unique_name

ROWS_PER_BUCKET = 1_000_000

# Rows are counted per hash class rather than per key, which bounds the data collected to the driver.
_HASH_CLASSES_PER_BUCKET = 16
_LOOKUP_PROPERTY = "cardloom.lookup"
_SALT_COLUMN = "key_slot"


def _hash_class(key: Column, num_classes: int) -> Column:
    return crc32(key.cast("binary")) % num_classes


def _salt_count(key: Column, num_classes: int, salt_counts: dict[int, int]) -> Column:
    if not salt_counts:
        return lit(1)
    count_map = map_from_arrays(lit(list(salt_counts)), lit(list(salt_counts.values())))
    return coalesce(
        try_element_at(count_map, _hash_class(key, num_classes).cast("int")), lit(1)
    )


def _slot(salt: Column, key: Column) -> Column:
    return concat(salt.cast("string"), lit(":"), key)


class KeyedCards:
    """A lookup table created by ``build``. Keys are compared as strings, and nulls never match."""

    def __init__(self, spark: SparkSession, table: str):
        self._rows = catalog.scan_table(spark, table)
        layout_json = (
            spark.sql(f"SHOW TBLPROPERTIES {sql_name(table)} ('{_LOOKUP_PROPERTY}')")
            .first()
            .value
        )
        self._classes, salt_counts = json.loads(layout_json)
        self._crowded = dict(salt_counts)

    @classmethod
    def build(
        cls,
        cards_df: DataFrame,
        key_column: str,
        root: str,
        table: str,
        num_buckets: int | None = None,
        min_hot_rows: int = MIN_HOT_KEY_ROWS,
    ) -> "KeyedCards":
        """Write the cards to a new directory, bucketed by a string key, then replace ``table``."""
        spark = cards_df.sparkSession
        key = col(key_column)
        cards_df = cards_df.filter(key.isNotNull())
        row_count = cards_df.count()
        num_buckets = num_buckets or max(
            get_shuffle_partitions(spark), math.ceil(row_count / ROWS_PER_BUCKET)
        )
        num_classes = num_buckets * _HASH_CLASSES_PER_BUCKET
        hot_threshold = max(row_count / num_buckets, min_hot_rows)
        hot_classes_df = (
            cards_df.groupBy(_hash_class(key, num_classes))
            .count()
            .filter(col("count") > hot_threshold)
        )
        salt_counts = {
            hash_class: math.ceil(4 * count / hot_threshold)
            for hash_class, count in hot_classes_df.collect()
        }

        row_hash = xxhash64(spark_partition_id(), *cards_df.columns)
        salted_key = _slot(
            pmod(row_hash, _salt_count(key, num_classes, salt_counts)), key
        )
        writer = (
            cards_df.withColumn(_SALT_COLUMN, salted_key)
            .repartition(num_buckets, _SALT_COLUMN)
            .write
        )
        writer = (
            writer.bucketBy(num_buckets, _SALT_COLUMN)
            .sortBy(_SALT_COLUMN)
            .format("parquet")
        )
        writer = writer.option(f"parquet.bloom.filter.enabled#{_SALT_COLUMN}", True)
        writer = writer.option("parquet.bloom.filter.adaptive.enabled", True)
        layout = sql_literal(json.dumps([num_classes, sorted(salt_counts.items())]))
        with catalog.replacing(spark, table) as staging_table:
            writer.saveAsTable(
                sql_name(staging_table), path=f"{root}/{unique_name('load')}"
            )
            spark.sql(
                f"ALTER TABLE {sql_name(staging_table)} SET TBLPROPERTIES ('{_LOOKUP_PROPERTY}' = {layout})"
            )
        return cls(spark, table)

    def lookup(self, keys: str | Iterable[str]) -> DataFrame:
        """Return the cards for one key or a small set of keys, reading only their buckets."""
        salted_keys = [
            f"{salt}:{key}"
            for key in ({keys} if isinstance(keys, str) else set(keys) - {None})
            for salt in range(
                self._crowded.get(zlib.crc32(key.encode()) % self._classes, 1)
            )
        ]
        return self._rows.filter(col(_SALT_COLUMN).isin(salted_keys)).drop(_SALT_COLUMN)

    def lookup_all(self, keys_df: DataFrame) -> DataFrame:
        """Left join ``keys_df`` to the cards, using its ``term`` column as the join key.

        Unmatched rows appear once with ``found`` set to false. The terms must be distinct.
        """
        keys_df = materialize(keys_df, "keys")
        term = col("term")
        salts = sequence(lit(0), _salt_count(term, self._classes, self._crowded) - 1)
        salted_keys_df = keys_df.withColumn(
            _SALT_COLUMN, explode(transform(salts, lambda salt: _slot(salt, term)))
        )
        matched_df = self._rows.join(salted_keys_df, _SALT_COLUMN).withColumn(
            "found", lit(True)
        )
        unmatched_df = keys_df.join(
            matched_df.select(term).distinct(), "term", "left_anti"
        )
        unmatched_df = unmatched_df.withColumn("found", lit(False))
        result_df = matched_df.unionByName(unmatched_df, allowMissingColumns=True)
        return result_df.select(
            *keys_df.columns, "found", *self._rows.drop(_SALT_COLUMN).columns
        )
