"""Daily profiling statistics for detecting drift in the source data."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    length,
    lit,
    percentile_approx,
    struct,
    when,
    xxhash64,
)

from cardloom.functions.numbers import plain_int
from cardloom.schema import CARD_FIELDS
from cardloom.sinks.tables import StoredTable
from cardloom.sources.tables import read_table
from cardloom.workspace import new_scratch_path

DISTINCT_COUNT_FIELDS = ("id", "name", "artist")
# 2**14 registers: at most 16 KB per sketch, for a standard error below 1%.
SKETCH_BITS = 14

RANK_QUANTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9, "p99": 0.99}
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000


def profile_columns(records: DataFrame) -> DataFrame:
    """Compute null, empty and distinct counts, max length and top value per day and card field.

    ``hazards`` counts values containing characters that are unsafe in ``#``-delimited text.
    """
    value, count = col("value"), col("count")

    def count_rows_where(condition: Column) -> Column:
        return F.sum(when(condition, count).otherwise(0))

    values = records.unpivot("snapshot_date", list(CARD_FIELDS), "field", "value")
    most_frequent = F.min(
        when(value.isNotNull(), struct((-count).alias("negated"), value))
    )
    return (
        values.groupBy("snapshot_date", "field", value)
        .count()
        .groupBy("snapshot_date", "field")
        .agg(
            F.sum(count).alias("records"),
            count_rows_where(value.isNull()).alias("nulls"),
            count_rows_where(value == "").alias("empties"),
            F.count(value).alias("distinct_values"),
            F.max(length(value)).alias("max_chars"),
            count_rows_where(value.rlike(r'[#"\n\r]')).alias("hazards"),
            most_frequent["value"].alias("top_value"),
            coalesce(-most_frequent["negated"], lit(0)).alias("top_count"),
        )
    )


def get_sketch_table(spark: SparkSession, root: str) -> StoredTable:
    """Return the table of daily HyperLogLog sketches, with one small row per day and field."""
    schema = "snapshot_date date, field string, filled bigint, sketch binary"
    return StoredTable(spark, root, schema)


def store_sketches(records: DataFrame, table: StoredTable) -> None:
    """Write sketches for each day in ``records``, replacing existing sketches for those days."""
    value = col("value")
    # Hash the values first, because the sketch ignores empty strings.
    hashed = when(value.isNotNull(), xxhash64(value))
    sketches = (
        records.unpivot("snapshot_date", list(DISTINCT_COUNT_FIELDS), "field", "value")
        .groupBy("snapshot_date", "field")
        .agg(
            F.count(value).alias("filled"),
            hll_sketch_agg(hashed, SKETCH_BITS).alias("sketch"),
        )
    )
    table.overwrite(
        sketches.union(table.read().join(sketches, "snapshot_date", "left_anti"))
    )


def estimate_distinct_counts(table: StoredTable) -> DataFrame:
    """Estimate daily and cumulative distinct counts using only the stored sketches."""
    cumulative = hll_union_agg("sketch").over(
        Window.partitionBy("field").orderBy("snapshot_date")
    )
    return table.read().select(
        "snapshot_date",
        "field",
        "filled",
        hll_sketch_estimate("sketch").alias("day_estimate"),
        hll_sketch_estimate(cumulative).alias("to_date_estimate"),
    )


def estimate_rank_quantiles(records: DataFrame) -> DataFrame:
    """Count popularity ranks and estimate their quantiles per day and rarity."""
    ranks = records.select(
        "snapshot_date", "rarity", plain_int(col("edhrecRank")).alias("rank")
    )
    quantiles = percentile_approx(
        "rank", list(RANK_QUANTILES.values()), QUANTILE_ACCURACY
    )
    return (
        ranks.filter(col("rank").isNotNull())
        .groupBy("snapshot_date", "rarity")
        .agg(
            F.count("*").alias("ranked"),
            *(
                quantiles[index].alias(name)
                for index, name in enumerate(RANK_QUANTILES)
            ),
        )
    )


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every card field for each snapshot date."""
    return profile_columns(read_table(spark, data_dir, "raw_cards", spread=True))


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct ids, names and artists, per snapshot and cumulatively."""
    table = get_sketch_table(spark, new_scratch_path(spark, "sketches"))
    store_sketches(read_table(spark, data_dir, "raw_cards"), table)
    return estimate_distinct_counts(table)


def approx_rank_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate popularity rank quantiles per snapshot and rarity."""
    return estimate_rank_quantiles(read_table(spark, data_dir, "raw_cards"))
