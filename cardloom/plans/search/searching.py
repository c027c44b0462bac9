"""Search over names, artists and rules text."""

import math
from collections.abc import Sequence
from functools import reduce
from operator import add

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_contains,
    array_remove,
    arrays_overlap,
    avg,
    col,
    count,
    count_if,
    lit,
    lower,
    size,
)

from cardloom.functions.text import contains_ignoring_case, fold_accents, words
from cardloom.operators.joins import salted_join
from cardloom.operators.substrings import substring_join
from cardloom.plans.search.requests import (
    SEARCH_ROUTES,
    filter_by_routes,
    get_distinct_terms,
)
from cardloom.sources.tables import read_table

# Standard BM25 parameters: term frequency saturation (k1) and document length normalisation (b).
BM25_K1 = 1.2
BM25_B = 0.75


def count_field_values(
    cards: DataFrame, fields: Sequence[str] = SEARCH_ROUTES
) -> DataFrame:
    """Count the ``cards`` for each distinct non-null ``value`` of each ``field``."""
    values = cards.unpivot([], list(fields), "field", "value").filter(
        col("value").isNotNull()
    )
    return values.groupBy("field", "value").agg(count("*").alias("cards"))


def search_all(log: DataFrame, cards: DataFrame, route: str) -> DataFrame:
    """Join every distinct term of a search route to all matching cards.

    The terms are matched against the distinct values only, and reprints are joined afterwards.
    """
    keyed_cards = cards.withColumn("haystack", lower(route))
    hits = substring_join(
        keyed_cards.select("haystack").distinct(), get_distinct_terms(log, route)
    )
    return salted_join(keyed_cards, hits, ["haystack"]).select("term", *cards.columns)


def search_accent_folded(log: DataFrame, cards: DataFrame) -> DataFrame:
    """Return the values that match name and artist searches after accent folding.

    ``plain_hit`` is false for matches that the accent-sensitive search misses.
    """
    term, value = col("term"), col("value")
    terms = filter_by_routes(log, *SEARCH_ROUTES).select("route", "term").distinct()
    values = count_field_values(cards).withColumnRenamed("field", "route")
    hits = substring_join(
        values.withColumn("haystack", fold_accents(value)),
        terms.withColumn("needle", fold_accents(term)),
        on=["route"],
    )
    plain_hit = contains_ignoring_case(value, term).alias("plain_hit")
    return hits.select("route", "term", "value", "cards", plain_hit)


def score_rules_text(cards: DataFrame, query: Sequence[str]) -> DataFrame:
    """Return cards whose rules text has any query word, with ``matched_words`` and BM25 ``score``.

    The first pass collects corpus statistics and the second computes the scores, so no text is
    shuffled.
    """
    query_terms = sorted({word.lower() for word in query})
    text, tokens = col("text"), col("_tokens")
    documents = cards.filter(text.isNotNull()).withColumn(
        "_tokens", words(text, digits=True)
    )
    num_docs, avg_length, *doc_freqs = documents.agg(
        count("*"),
        avg(size(tokens)),
        *(count_if(array_contains(tokens, word)) for word in query_terms),
    ).first()

    length_norm = BM25_K1 * (1 - BM25_B + BM25_B * size(tokens) / (avg_length or 1.0))
    match_flags = [lit(0)]
    scores = [lit(0.0)]
    has_substring = lit(False)
    for word, doc_freq in zip(query_terms, doc_freqs):
        term_freq = size(tokens) - size(array_remove(tokens, word))
        idf = math.log(1 + (num_docs - doc_freq + 0.5) / (doc_freq + 0.5))
        match_flags.append((term_freq > 0).cast("int"))
        scores.append(idf * term_freq * (BM25_K1 + 1) / (term_freq + length_norm))
        has_substring |= lower(text).contains(word)
    # The substring prefilter avoids tokenising most documents a second time.
    return documents.filter(
        has_substring & arrays_overlap(tokens, lit(query_terms))
    ).select(
        *cards.columns,
        reduce(add, match_flags).alias("matched_words"),
        reduce(add, scores).alias("score"),
    )


def _search(spark: SparkSession, data_dir: str, route: str) -> DataFrame:
    cards = read_table(spark, data_dir, "served_cards").select(
        "id", "name", "artist", "setCode"
    )
    return search_all(read_table(spark, data_dir, "api_requests"), cards, route)


def search_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every logged name search, return all cards whose name contains the term."""
    return _search(spark, data_dir, "name")


def search_artist(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every logged artist search, return all cards whose artist contains the term."""
    return _search(spark, data_dir, "artist")


def search_ignoring_accents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the logged name and artist searches with accent-insensitive matching."""
    log = read_table(spark, data_dir, "api_requests")
    return search_accent_folded(log, read_table(spark, data_dir, "served_cards"))


def rules_text_search(
    spark: SparkSession,
    data_dir: str,
    query: Sequence[str] = ("siphon", "vigor", "rival"),
) -> DataFrame:
    """Return the served cards whose rules text contains any query word, scored by relevance."""
    cards = read_table(spark, data_dir, "served_cards").select("id", "name", "text")
    return score_rules_text(cards, query).drop("text")
