"""Serve logged requests from stored layouts that are built once and reusable across logs."""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, struct, when

from cardloom.layouts.keyed import KeyedCards
from cardloom.layouts.ordered import CardList, write_sorted_by_id
from cardloom.layouts.postings import SubstringIndex
from cardloom.operators.cleanse import filter_by_id_cap
from cardloom.plans.search.lookups import count_requests_per_key
from cardloom.plans.search.requests import (
    LOOKUP_ROUTES,
    SEARCH_ROUTES,
    filter_by_routes,
)
from cardloom.plans.search.suggestions import MAX_SUGGESTIONS
from cardloom.schema import CARD_FIELDS, DEFAULT_ID_CAP
from cardloom.sources.tables import read_table
from cardloom.workspace import new_scratch_path, unique_name

_RESULT_COLUMNS = ("id", "name", "artist", "setCode")


def indexed_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run every logged name and artist search by intersecting stored posting lists."""
    cards = read_table(spark, data_dir, "served_cards").select(*_RESULT_COLUMNS)
    index = SubstringIndex.build(
        cards, new_scratch_path(spark, "postings"), SEARCH_ROUTES
    )
    searches = filter_by_routes(
        read_table(spark, data_dir, "api_requests"), *SEARCH_ROUTES
    )
    return index.search_all(searches.withColumnRenamed("route", "field"))


def narrowed_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cards matching both the last name search and last artist search per session and day."""
    cards = read_table(spark, data_dir, "served_cards").select(*_RESULT_COLUMNS)
    index = SubstringIndex.build(
        cards, new_scratch_path(spark, "postings"), SEARCH_ROUTES
    )
    searches = filter_by_routes(
        read_table(spark, data_dir, "api_requests"), *SEARCH_ROUTES
    )

    def get_latest_term(route: str) -> Column:
        search = when(
            col("route") == route, struct("requested_at", "request_id", "term")
        )
        return F.max(search)["term"].alias(route)

    sessions = searches.dropna(subset=["session_id", "term"])
    sessions = sessions.groupBy("session_id", col("requested_at").cast("date"))
    requests = (
        sessions.agg(*map(get_latest_term, SEARCH_ROUTES))
        .select(*SEARCH_ROUTES)
        .dropna()
    )
    terms = (col("terms")[route].alias(f"{route}_term") for route in SEARCH_ROUTES)
    return index.search_combined(requests).select(*terms, "card.*")


def indexed_suggestions(
    spark: SparkSession, data_dir: str, k: int = MAX_SUGGESTIONS
) -> DataFrame:
    """Suggest ``k`` names and ``k`` artists per autocomplete term from catalog posting lists."""
    cards = read_table(spark, data_dir, "served_cards").select(*SEARCH_ROUTES)
    index = SubstringIndex.build(
        cards, new_scratch_path(spark, "postings"), SEARCH_ROUTES
    )
    requests = filter_by_routes(
        read_table(spark, data_dir, "api_requests"), "autocomplete"
    )
    return index.suggest_all(
        requests.withColumn("field", explode(lit(list(SEARCH_ROUTES)))), k
    )


def bucketed_lookups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up every requested id and multiverse id in a table bucketed by that key."""
    log, cards = (
        read_table(spark, data_dir, name) for name in ("api_requests", "served_cards")
    )

    def run_lookups(route: str) -> DataFrame:
        table = KeyedCards.build(
            cards, route, new_scratch_path(spark, "keyed"), unique_name("cards")
        )
        return table.lookup_all(
            count_requests_per_key(log, route).select(lit(route).alias("route"), "*")
        )

    return reduce(DataFrame.union, map(run_lookups, LOOKUP_ROUTES))


def capped_history(
    spark: SparkSession, data_dir: str, cap: int = DEFAULT_ID_CAP
) -> DataFrame:
    """Read all snapshots' records within the id cap from a copy clustered by numeric id."""
    columns = ("row_id", "snapshot_date", *CARD_FIELDS)
    records = read_table(spark, data_dir, "raw_cards").select(*columns)
    return filter_by_id_cap(
        write_sorted_by_id(records, new_scratch_path(spark, "by_id")), cap
    ).select(*columns)


def cards_after_lookups(
    spark: SparkSession, data_dir: str, count: int = 10
) -> DataFrame:
    """Return the next ``count`` cards in list order after each requested id, for browsing."""
    cards = read_table(spark, data_dir, "served_cards")
    requested_ids = filter_by_routes(
        read_table(spark, data_dir, "api_requests"), "id"
    ).selectExpr("term AS id")
    pages = CardList.build(cards, new_scratch_path(spark, "list")).following(
        requested_ids, count
    )
    return pages.select("after", "slot", "position", *_RESULT_COLUMNS)
