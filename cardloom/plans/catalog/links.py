"""Graph-based entity resolution for cards and artists, and transitive card mentions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    explode,
    lit,
    lower,
    min_by,
    regexp_extract_all,
    struct,
    substr,
    trim,
)

from cardloom.operators.graphs import connected_components, compute_shortest_paths
from cardloom.operators.joins import salted_join
from cardloom.operators.spelling import build_single_edit_edges, build_text_key
from cardloom.sources.tables import read_table
from cardloom.workspace import materialize

MENTION_PATTERN = r'named "([^"]+)"'


def group_linked_ids(records: DataFrame) -> DataFrame:
    """Group ids connected by shared multiverse ids, using the minimum id as ``group_id``.

    Multiverse ids are graph nodes themselves, which avoids pairing up all the ids that share one.
    """
    cards = records.filter(col("id") != "")
    # The prefixes separate the two node types and make every id sort before any multiverse id.
    node = concat(lit("i"), "id")
    edges = cards.filter(col("multiverseId").rlike(r"\A[0-9]+\z")).select(
        node.alias("a"), concat(lit("m"), "multiverseId").alias("b")
    )
    components = connected_components(edges.distinct())
    members = materialize(
        cards.select("id", node.alias("node"))
        .distinct()
        .join(components.hint("merge"), "node", "left")
        .select("id", substr(coalesce("root", "node"), lit(2)).alias("group_id")),
        "members",
    )
    group_sizes = (
        members.groupBy("group_id").agg(count("*").alias("group_size")).hint("merge")
    )
    return salted_join(members, group_sizes, ["group_id"]).select(
        "id", "group_id", "group_size"
    )


def group_artist_spellings(records: DataFrame) -> DataFrame:
    """Map each raw artist name to the most frequent spelling reachable through single edits."""
    normalised_name = trim(lower("artist"))
    artists = materialize(
        records.groupBy("artist")
        .agg(count("*").alias("records"))
        .withColumn("form", normalised_name)
        .filter(col("form") != ""),
        "artists",
    )
    components = connected_components(build_single_edit_edges(artists, "form"))
    members = materialize(
        artists.withColumn("node", build_text_key(col("form")))
        .join(components.hint("merge"), "node", "left")
        .select("artist", "records", coalesce("root", "node").alias("group")),
        "members",
    )
    groups = members.groupBy("group").agg(
        min_by("artist", struct(-col("records"), "artist")).alias("preferred"),
        count("*").alias("spellings"),
    )
    return salted_join(members, groups.hint("merge"), ["group"]).drop("group")


def compute_mention_closure(cards: DataFrame) -> DataFrame:
    """Compute the transitive closure of rules-text mentions, with the minimum ``hops`` per pair."""
    targets = explode(regexp_extract_all("text", lit(MENTION_PATTERN), 1)).alias(
        "target"
    )
    mentions = cards.select(col("name").alias("source"), targets).distinct()
    names = cards.select(col("name").alias("target")).distinct()
    paths = compute_shortest_paths(
        salted_join(mentions, names, ["target"], "left_semi")
    )
    return paths.withColumnsRenamed({"source": "name", "target": "related_name"})


def card_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return groups of card ids linked by renumbering or shared external ids."""
    return group_linked_ids(read_table(spark, data_dir, "raw_cards"))


def artist_spelling_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return artist name variants, each mapped to a preferred spelling."""
    return group_artist_spellings(read_table(spark, data_dir, "raw_cards"))


def card_mention_closure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cards that each served card's rules text mentions, directly or transitively."""
    return compute_mention_closure(read_table(spark, data_dir, "served_cards"))
