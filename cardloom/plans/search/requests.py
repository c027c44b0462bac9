"""Request log helpers for route filtering, deduplication and parameter parsing."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, lower, nullif, when

from cardloom.functions.numbers import plain_int
from cardloom.operators.routes import DEFAULT_PAGE_SIZE

# The lookup and search routes are named after the column that they match.
LOOKUP_ROUTES = ("id", "multiverseId")
SEARCH_ROUTES = ("name", "artist")
TERM_ROUTES = (*LOOKUP_ROUTES, *SEARCH_ROUTES, "autocomplete")
ROUTES = ("list", *TERM_ROUTES)


def filter_by_routes(log: DataFrame, *routes: str) -> DataFrame:
    return log.filter(col("route").isin(*routes))


def deduplicate_requests(log: DataFrame, *columns: str) -> DataFrame:
    """Return one row per request with the given columns. Duplicate log entries are exact copies."""
    return log.select("request_id", *columns).distinct()


def get_distinct_terms(log: DataFrame, route: str) -> DataFrame:
    """Return the distinct raw terms of a route, each with its lowercase form as ``needle``."""
    terms = (
        filter_by_routes(log, route)
        .filter(col("term").isNotNull())
        .select("term")
        .distinct()
    )
    return terms.withColumn("needle", lower("term"))


def has_pagination() -> Column:
    """Return whether a request specifies a page or a page size."""
    return col("page").isNotNull() | col("pageSize").isNotNull()


def parse_pagination() -> tuple[Column, Column]:
    """Parse page and page size, using defaults for missing values and null for invalid ones."""

    def parse_param(name: str, default: int) -> Column:
        raw = col(name)
        return when(raw.isNull(), default).otherwise(nullif(plain_int(raw), lit(0)))

    return parse_param("page", 1), parse_param("pageSize", DEFAULT_PAGE_SIZE)
