"""Autocomplete suggestions, and spelling corrections for name searches with no results."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lower

from cardloom.operators.ranking import top_k, top_k_with_match_count
from cardloom.operators.spelling import edit_distance_join
from cardloom.operators.substrings import substring_join
from cardloom.plans.search.requests import get_distinct_terms
from cardloom.sources.tables import read_table
from cardloom.workspace import materialize

MAX_SUGGESTIONS = 10


def get_distinct_names(cards: DataFrame) -> DataFrame:
    """Return each distinct non-null ``name``, with its lowercase form as ``haystack``."""
    names = cards.filter(col("name").isNotNull()).select("name").distinct()
    return names.withColumn("haystack", lower("name"))


def suggest_completions(
    log: DataFrame, cards: DataFrame, k: int | None = MAX_SUGGESTIONS
) -> DataFrame:
    """Return the first ``k`` names containing each autocomplete term, and the total match count."""
    terms = get_distinct_terms(log, "autocomplete")
    hits = substring_join(get_distinct_names(cards), terms.select("needle")).select(
        "needle", "name"
    )
    top_hits = top_k_with_match_count(hits, ["needle"], ["name"], k)
    return top_hits.join(terms, "needle").select("term", "position", "name", "matches")


def suggest_corrections(
    log: DataFrame, cards: DataFrame, k: int = 3, max_edits: int = 2
) -> DataFrame:
    """Return the ``k`` closest names within ``max_edits`` for each name search with no results."""
    terms = get_distinct_terms(log, "name")
    names = get_distinct_names(cards)
    terms = materialize(terms, "terms")
    names = materialize(names, "names")
    matched = substring_join(names.select("haystack"), terms.select("needle")).select(
        "needle"
    )
    unmatched = materialize(
        terms.join(matched.distinct(), "needle", "left_anti"), "failed"
    )
    candidates = edit_distance_join(unmatched, names, max_edits).join(names, "haystack")
    closest = top_k(candidates, ["needle"], ["distance", "name"], k)
    return closest.join(unmatched, "needle").select(
        "term", "position", "name", "distance"
    )


def autocomplete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first ten suggestions for every logged autocomplete term."""
    log = read_table(spark, data_dir, "api_requests")
    return suggest_completions(log, read_table(spark, data_dir, "served_cards"))


def name_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest up to three similar names for every name search with no results."""
    log = read_table(spark, data_dir, "api_requests")
    return suggest_corrections(log, read_table(spark, data_dir, "served_cards"))
