"""Request log analytics: request outcomes, impact of the id cap and most frequent terms."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_if,
    greatest,
    least,
    lit,
    lower,
    when,
)

from cardloom.functions.numbers import numeric_at_most
from cardloom.operators.joins import salted_join
from cardloom.operators.substrings import substring_join
from cardloom.plans.search.requests import (
    LOOKUP_ROUTES,
    ROUTES,
    SEARCH_ROUTES,
    TERM_ROUTES,
    has_pagination,
    filter_by_routes,
    deduplicate_requests,
    parse_pagination,
)
from cardloom.schema import DEFAULT_ID_CAP
from cardloom.sources.tables import read_table
from cardloom.workspace import materialize

_MATCH_COUNT_COLUMNS = ("cards", "capped", "values")


def _with_match_counts(requests: DataFrame, cards: DataFrame, cap: int) -> DataFrame:
    """Add match counts per request: ``cards``, ``capped`` (within the cap) and distinct ``values``.

    Distinct terms are matched against distinct values, so neither frequent terms nor heavily
    reprinted names cause join fan-out. The counts are 0 where nothing matches.
    """
    route = col("route")
    term = col("term")
    field = col("field")
    is_search = field.isin(*SEARCH_ROUTES)
    keyed_requests = requests.withColumn(
        "field", when(route == "autocomplete", "name").otherwise(route)
    ).withColumn("needle", when(is_search, lower(term)).otherwise(term))
    flagged_cards = cards.withColumn("under_cap", numeric_at_most(col("id"), cap))

    def count_by_value(fields: tuple[str, ...]) -> DataFrame:
        return (
            flagged_cards.unpivot("under_cap", list(fields), "field", "value")
            .groupBy("field", "value")
            .agg(count("*").alias("cards"), count_if("under_cap").alias("capped"))
            .withColumn("values", lit(1))
        )

    lookup_counts = count_by_value(LOOKUP_ROUTES).withColumnRenamed("value", "needle")
    search_values = (
        count_by_value(SEARCH_ROUTES)
        .withColumn("haystack", lower("value"))
        .drop("value")
    )
    search_counts = (
        substring_join(
            search_values,
            keyed_requests.filter(is_search).select("field", "needle"),
            on=["field"],
        )
        .groupBy("field", "needle")
        .agg(*(F.sum(name).alias(name) for name in _MATCH_COUNT_COLUMNS))
    )
    joined = salted_join(
        keyed_requests,
        lookup_counts.unionByName(search_counts),
        ["field", "needle"],
        "left",
    )
    return joined.fillna(0, _MATCH_COUNT_COLUMNS)


def compute_request_outcomes(log: DataFrame, cards: DataFrame) -> DataFrame:
    """Compute each request's ``status`` and, if it is ``ok``, the number of ``results``."""
    requests = log.select("request_id", "route", "term", "page", "pageSize")
    route, total = col("route"), cards.count()
    page, size = parse_pagination()
    status = (
        when(route.isNull() | ~route.isin(*ROUTES), "unknown_route")
        .when((route == "list") & (page.isNull() | size.isNull()), "bad_request")
        .when((route != "list") & col("term").isNull(), "bad_request")
        .otherwise("ok")
    )
    remaining = greatest(total - (page.cast("bigint") - 1) * size, lit(0))
    result_count = (
        when(
            route == "list",
            when(has_pagination(), least(size, remaining)).otherwise(total),
        )
        .when(route == "autocomplete", col("values"))
        .otherwise(col("cards"))
    )
    outcomes = _with_match_counts(requests, cards, DEFAULT_ID_CAP).withColumn(
        "status", status
    )
    outcomes = outcomes.withColumn("results", when(col("status") == "ok", result_count))
    return deduplicate_requests(outcomes, "route", "status", "results")


def measure_cap_impact(
    log: DataFrame, cards: DataFrame, cap: int = DEFAULT_ID_CAP
) -> DataFrame:
    """Count the requests per route that keep all, some or none of their results under the id cap."""
    requests = filter_by_routes(log, *LOOKUP_ROUTES, *SEARCH_ROUTES).filter(
        col("term").isNotNull()
    )
    terms = (
        deduplicate_requests(requests, "route", "term").groupBy("route", "term").count()
    )
    matches = col("cards")
    within_cap = col("capped")
    outcomes = {
        "requests": lit(True),
        "unanswered": matches == 0,
        "intact": (matches > 0) & (within_cap == matches),
        "reduced": (within_cap > 0) & (within_cap < matches),
        "lost": (matches > 0) & (within_cap == 0),
    }
    totals = [
        F.sum(when(condition, col("count")).otherwise(0)).alias(outcome)
        for outcome, condition in outcomes.items()
    ]
    return (
        _with_match_counts(materialize(terms, "terms"), cards, cap)
        .groupBy("route")
        .agg(*totals)
    )


def find_frequent_terms(log: DataFrame, one_in: int = 200) -> DataFrame:
    """Find the lowercase terms that account for at least ``1 / one_in`` of their route's requests.

    Deduplicating requests already requires a shuffle of the log. After that, exact counts cost no
    more than a sketch would, so ``estimate`` is exact.
    """
    requests = filter_by_routes(log, *TERM_ROUTES).filter(col("term").isNotNull())
    counts = (
        deduplicate_requests(
            requests.withColumn("term", lower("term")), "route", "term"
        )
        .groupBy("route", "term")
        .agg(count("*").alias("estimate"))
    )
    # Safe to broadcast: one row for each of the five routes.
    totals = broadcast(
        counts.groupBy("route").agg(F.sum("estimate").alias("route_requests"))
    )
    return counts.join(totals, "route").filter(
        col("estimate") * one_in >= col("route_requests")
    )


def answer_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the log against the served catalog and return each request's status and result count."""
    log = read_table(spark, data_dir, "api_requests")
    return compute_request_outcomes(log, read_table(spark, data_dir, "served_cards"))


def cap_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the lookups and searches that lose results when only ids up to the cap are served."""
    log = read_table(spark, data_dir, "api_requests")
    return measure_cap_impact(log, read_table(spark, data_dir, "served_cards"))


def approx_top_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequent terms and keys of each route, as candidates for caching."""
    return find_frequent_terms(read_table(spark, data_dir, "api_requests"))
