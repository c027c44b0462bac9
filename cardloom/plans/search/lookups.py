"""Batch key lookups for an entire request log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit, struct

from cardloom.functions.dates import epoch_micros
from cardloom.operators.joins import as_of_join, salted_join
from cardloom.plans.search.requests import filter_by_routes, deduplicate_requests
from cardloom.sources.tables import read_table


def count_requests_per_key(log: DataFrame, route: str) -> DataFrame:
    """Count the ``requests`` for each distinct ``term`` of a lookup route."""
    requests = deduplicate_requests(
        filter_by_routes(log, route).filter(col("term").isNotNull()), "term"
    )
    return requests.groupBy("term").agg(count("*").alias("requests"))


def look_up_keys(log: DataFrame, cards: DataFrame, route: str) -> DataFrame:
    """Join each key requested on a lookup route to its matching cards, keeping unmatched keys.

    ``requests`` is the key's request count, and ``found`` indicates whether any card matched.
    """
    keys = count_requests_per_key(log, route)
    keyed_cards = cards.withColumn("term", col(route))
    hits = salted_join(keyed_cards, keys, ["term"]).withColumn("found", lit(True))
    misses = keys.join(keyed_cards.select("term").distinct(), "term", "left_anti")
    results = hits.unionByName(
        misses.withColumn("found", lit(False)), allowMissingColumns=True
    )
    return results.select("term", "requests", "found", *cards.columns)


def look_up_as_of(log: DataFrame, records: DataFrame) -> DataFrame:
    """Join each id lookup to the latest record for that id that had landed by request time."""
    requests = deduplicate_requests(filter_by_routes(log, "id"), "term", "requested_at")
    # Order by snapshot date first, so late-arriving data never overrides a newer snapshot.
    version = struct("snapshot_date", "row_id", "name", "edhrecRank")
    versions = records.withColumnRenamed("id", "term")
    requested_at = epoch_micros(col("requested_at"))
    landed_at = epoch_micros(col("landed_at"))
    joined = as_of_join(requests, versions, "term", requested_at, landed_at, version)
    fields = ("row_id", "snapshot_date", "name", "edhrecRank")
    return joined.select(
        "request_id", "term", *(col("answer")[n].alias(n) for n in fields)
    )


def lookup_by_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the cards for all requested ids, keeping ids with no match."""
    log = read_table(spark, data_dir, "api_requests")
    return look_up_keys(log, read_table(spark, data_dir, "served_cards"), "id")


def lookup_by_multiverse_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the cards for all requested multiverse ids, keeping ids with no match."""
    log = read_table(spark, data_dir, "api_requests")
    return look_up_keys(
        log, read_table(spark, data_dir, "served_cards"), "multiverseId"
    )


def lookups_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve every id lookup against the data available at request time."""
    log = read_table(spark, data_dir, "api_requests")
    return look_up_as_of(log, read_table(spark, data_dir, "raw_cards"))
