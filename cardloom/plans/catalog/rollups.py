"""Aggregations for the catalog's filters and index pages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_distinct,
    explode,
    grouping_id,
    min_by,
    sort_array,
    struct,
    try_divide,
)

from cardloom.functions.lists import parse_list
from cardloom.functions.text import flatten_newlines
from cardloom.operators.ranking import latest, top_k
from cardloom.schema import LIST_FIELDS
from cardloom.sources.tables import read_table

FACETS = ("setCode", "rarity", "convertedManaCost")


def count_list_items(records: DataFrame) -> DataFrame:
    """Count records and names per day, list field and item, with the share of daily records."""
    items = array_distinct(parse_list(col("text")))
    counts = (
        records.unpivot(["snapshot_date", "name"], list(LIST_FIELDS), "field", "text")
        .select("snapshot_date", "name", "field", explode(items).alias("item"))
        .groupBy("snapshot_date", "field", "item")
        .agg(count("*").alias("records"), count_distinct("name").alias("names"))
    )
    # Only one row per day, so this is safe to broadcast.
    daily_totals = broadcast(records.groupBy("snapshot_date").count())
    share = col("records") / col("count")
    return (
        counts.join(daily_totals, "snapshot_date")
        .withColumn("share", share)
        .drop("count")
    )


def count_facets(cards: DataFrame) -> DataFrame:
    """Count cards for each combination of set, rarity and mana cost, including all subtotals.

    ``level`` is the grouping id, with bits 4, 2 and 1 set for the rolled-up facets. Reprints are
    pre-aggregated by name before the cube multiplies the row count by eight.
    """
    by_name = cards.groupBy(*FACETS, "name").agg(
        count("*").alias("cards"),
        F.sum("edhrecRank").alias("rank_sum"),
        count("edhrecRank").alias("ranked"),
    )
    facets = by_name.cube(*FACETS).agg(
        grouping_id().cast("int").alias("level"),
        F.sum("cards").alias("cards"),
        count_distinct("name").alias("names"),
        try_divide(F.sum("rank_sum"), F.sum("ranked")).alias("mean_rank"),
    )
    return facets.select("level", *FACETS, "cards", "names", "mean_rank")


def aggregate_by_name(records: DataFrame) -> DataFrame:
    """Aggregate all snapshots by name into printing counts, date range and latest type and text."""
    named_records = records.filter(col("name").isNotNull())
    printings = named_records.groupBy("name", "id", "setCode", "artist", "rarity").agg(
        count("*").alias("records"),
        F.min("snapshot_date").alias("first_seen"),
        F.max("snapshot_date").alias("last_seen"),
    )
    totals = printings.groupBy("name").agg(
        F.sum("records").alias("records"),
        count_distinct("id").alias("printings"),
        count_distinct("setCode").alias("sets"),
        count_distinct("artist").alias("artists"),
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
        sort_array(collect_set("rarity")).alias("rarities"),
    )
    latest_text = latest(named_records, ["name"], ["snapshot_date", "row_id"]).select(
        "name", "type", flatten_newlines(col("text")).alias("text")
    )
    return totals.join(latest_text, "name")


def summarise_artists(cards: DataFrame, top_n: int = 3) -> DataFrame:
    """Return each artist's card, name and set counts, main set and ``top_n`` best-ranked names."""
    cards_with_artist = cards.filter(col("artist").isNotNull())
    rank = col("rank")
    by_name = cards_with_artist.groupBy("artist", "name").agg(
        count("*").alias("cards"), F.min("edhrecRank").alias("rank")
    )
    totals = by_name.groupBy("artist").agg(
        F.sum("cards").alias("cards"), count("name").alias("names")
    )
    most_cards_first = struct(-col("count"), "setCode")
    set_stats = (
        cards_with_artist.filter(col("setCode").isNotNull())
        .groupBy("artist", "setCode")
        .count()
        .groupBy("artist")
        .agg(
            count("*").alias("sets"),
            min_by("setCode", most_cards_first).alias("main_set"),
        )
    )
    ranked = by_name.filter(col("name").isNotNull() & rank.isNotNull())
    top_names = (
        top_k(ranked, ["artist"], [rank, "name"], top_n)
        .groupBy("artist")
        .agg(
            sort_array(collect_list(struct("position", "name")))["name"].alias(
                "best_names"
            )
        )
    )
    return (
        totals.join(set_stats, "artist", "left")
        .join(top_names, "artist", "left")
        .fillna({"sets": 0})
        .withColumn("best_names", coalesce("best_names", array()))
    )


def list_item_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily record counts for each colour, keyword, type and other list item."""
    return count_list_items(read_table(spark, data_dir, "raw_cards", spread=True))


def catalog_facets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts of served cards for every combination of set, rarity and mana cost."""
    return count_facets(read_table(spark, data_dir, "served_cards"))


def name_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per card name, aggregated over all printings and snapshots."""
    return aggregate_by_name(read_table(spark, data_dir, "raw_cards"))


def artist_portfolio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the per-artist summary used for browsing by artist."""
    return summarise_artists(read_table(spark, data_dir, "served_cards"))
