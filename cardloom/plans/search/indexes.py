"""Index tables that serve a single request without a full scan of the cards.

Both are sorted by key, so Parquet statistics prune a lookup to a few row groups. A rebuild
replaces them atomically.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    explode,
    least,
    left,
    length,
    lit,
    lower,
    sequence,
)

from cardloom.layouts.postings import SubstringIndex
from cardloom.operators.ranking import top_k_with_match_count
from cardloom.plans.search.suggestions import MAX_SUGGESTIONS
from cardloom.sinks.editions import publish
from cardloom.sources.tables import read_table
from cardloom.workspace import new_scratch_path

PREFIX_LENGTH = 5


def build_prefix_table(
    cards: DataFrame, path: str, k: int = MAX_SUGGESTIONS
) -> DataFrame:
    """Write and return the ``k`` most popular names for every short lowercase prefix."""
    lower_name = lower("name")
    lengths = sequence(lit(1), least(length(lower_name), lit(PREFIX_LENGTH)))
    prefixes = (
        cards.filter(col("name") != "")
        .groupBy("name")
        .agg(F.min("edhrecRank").alias("best_rank"))
        .withColumn("length", explode(lengths))
        .select(left(lower_name, col("length")).alias("prefix"), "name", "best_rank")
    )
    top_names = top_k_with_match_count(
        prefixes, ["prefix"], [asc_nulls_last("best_rank"), "name"], k
    )
    table = top_names.select("prefix", "position", "name", "best_rank", "matches")
    return publish(table.orderBy("prefix", "position"), path)


def suggest_by_prefix(prefix_table: DataFrame, prefix: str) -> DataFrame:
    """Return the stored suggestions for a prefix of up to ``PREFIX_LENGTH`` characters."""
    return prefix_table.filter(col("prefix") == lower(lit(prefix))).orderBy("position")


def autocomplete_prefix_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a table of the ten most popular names for every prefix of up to five characters."""
    cards = read_table(spark, data_dir, "served_cards")
    return build_prefix_table(cards, new_scratch_path(spark, "prefixes"))


def substring_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a trigram index of all names and artists and return its entries."""
    cards = read_table(spark, data_dir, "served_cards").select("id", "name", "artist")
    return SubstringIndex.build(cards, new_scratch_path(spark, "grams")).entries()
