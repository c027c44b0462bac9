"""Structured Streaming jobs over the API request log.

All tables here are partitioned by ``slot``, the time bucket of the request's event time (one hour
by default). A re-logged request is an exact duplicate, so deduplication only has to scan its own
bucket, and a micro-batch rewrites only the partitions it affects. The bucket width must be a whole
number of hours and must not change for the lifetime of a root directory.
"""

from collections.abc import Iterable
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_overlap,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    lit,
    sequence,
    struct,
    when,
)
from pyspark.sql.streaming import DataStreamWriter

from cardloom.functions.dates import epoch_micros, hour_start
from cardloom.functions.numbers import floor_divide
from cardloom.operators.joins import salted_join
from cardloom.operators.sessions import count_follow_up_requests, merge_bursts
from cardloom.plans.search.requests import (
    LOOKUP_ROUTES,
    ROUTES,
    SEARCH_ROUTES,
    filter_by_routes,
)
from cardloom.sinks.tables import BatchAppendTable, StoredTable
from cardloom.sources.tables import TABLE_SCHEMAS, read_table
from cardloom.streaming.runner import run_available_now, for_each_batch, replay_table
from cardloom.workspace import materialize, new_scratch_path

HOUR = timedelta(hours=1)
# A replay ingests whole days at a time, so narrower buckets bring no benefit.
REPLAY_BUCKET_WIDTH = timedelta(days=1)

LATENESS_THRESHOLD = timedelta(hours=1)
BURST_GAP = timedelta(seconds=3)
FOLLOW_UP_WINDOW = timedelta(seconds=60)


def _time_bucketed_table(spark: SparkSession, path: str, columns: str) -> StoredTable:
    return StoredTable(spark, path, f"{columns}, slot bigint", ["slot"])


def _time_bucketed_log(
    spark: SparkSession, path: str, columns: str
) -> BatchAppendTable:
    return BatchAppendTable(spark, path, f"{columns}, slot bigint", ["slot"])


def request_table(spark: SparkSession, root: str, name: str) -> BatchAppendTable:
    """Return the table of deduplicated requests that a job has ingested."""
    return _time_bucketed_log(spark, f"{root}/{name}", TABLE_SCHEMAS["api_requests"])


def _slot(timestamp: Column, width: timedelta) -> Column:
    if width < HOUR or width % HOUR:
        raise ValueError("a slot must be a whole number of hours")
    return floor_divide(epoch_micros(timestamp), width // timedelta(microseconds=1))


def _with_time_bucket(log: DataFrame, width: timedelta) -> DataFrame:
    return log.withColumn("slot", _slot(col("requested_at"), width))


def _collect_time_buckets(df: DataFrame, *bucket_exprs: Column) -> list[int]:
    """Collect the sorted distinct values of ``bucket_exprs``, or of ``slot`` if none are given."""
    exploded_buckets = explode(array(*bucket_exprs or [col("slot")]))
    return sorted(
        bucket for (bucket,) in df.select(exploded_buckets).distinct().collect()
    )


def _filter_new_requests(
    batch_df: DataFrame, table: StoredTable, buckets: Iterable[int]
) -> DataFrame:
    return batch_df.distinct().join(table.read(buckets), "request_id", "left_anti")


def answer_table(spark: SparkSession, root: str) -> BatchAppendTable:
    columns = (
        "request_id bigint, route string, term string, matches bigint, name string"
    )
    return _time_bucketed_log(spark, f"{root}/answers", columns)


def answer_lookups(
    log: DataFrame, cards: DataFrame, root: str, width: timedelta = HOUR
) -> DataStreamWriter:
    """Append one result per lookup with the number of matching cards and their minimum name.

    Cards are aggregated by lookup key once, at job startup.
    """
    answers = answer_table(log.sparkSession, root)
    key_stats_df = materialize(
        cards.unpivot("name", list(LOOKUP_ROUTES), "route", "term")
        .groupBy("route", "term")
        .agg(count("*").alias("matches"), F.min("name").alias("name")),
        "keys",
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if buckets := _collect_time_buckets(batch_df):
            joined_df = salted_join(
                batch_df, key_stats_df, ["route", "term"], "left"
            ).fillna({"matches": 0})
            answers.append(_filter_new_requests(joined_df, answers, buckets), batch_id)

    lookups_df = _with_time_bucket(filter_by_routes(log, *LOOKUP_ROUTES), width)
    return for_each_batch(
        lookups_df.select("request_id", "route", "term", "slot"), root, process_batch
    )


def traffic_table(spark: SparkSession, root: str) -> StoredTable:
    columns = (
        "hour_start timestamp_ntz, route string, requests bigint, sessions bigint, "
        "late_requests bigint"
    )
    return _time_bucketed_table(spark, f"{root}/traffic", columns)


def count_traffic(
    log: DataFrame, root: str, width: timedelta = HOUR
) -> DataStreamWriter:
    """Maintain counts per hour and route, writing late-arriving requests to ``root/late``."""
    spark = log.sparkSession
    on_time_table = request_table(spark, root, "on_time")
    late_table = request_table(spark, root, "late")
    traffic = traffic_table(spark, root)
    is_late = col("logged_at") > col("requested_at") + lit(LATENESS_THRESHOLD)
    route = (
        when(col("route").isin(*ROUTES), col("route")).otherwise("other").alias("route")
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if not (buckets := _collect_time_buckets(batch_df)):
            return
        on_time_table.append(
            _filter_new_requests(batch_df.filter(~is_late), on_time_table, buckets),
            batch_id,
        )
        late_table.append(
            _filter_new_requests(batch_df.filter(is_late), late_table, buckets),
            batch_id,
        )
        counts_df = (
            on_time_table.read(buckets)
            .union(late_table.read(buckets))
            .groupBy("slot", hour_start(col("requested_at")).alias("hour_start"), route)
            .agg(
                count_if(~is_late).alias("requests"),
                count_distinct(when(~is_late, col("session_id"))).alias("sessions"),
                count_if(is_late).alias("late_requests"),
            )
        )
        traffic.overwrite_partitions(counts_df, buckets)

    return for_each_batch(_with_time_bucket(log, width), root, process_batch)


def burst_table(spark: SparkSession, root: str) -> StoredTable:
    """Return the table of typing bursts, partitioned by the time bucket of their start."""
    columns = (
        "session_id bigint, started_at timestamp_ntz, ended_at timestamp_ntz, keystrokes bigint, "
        "last struct<request_id: bigint, term: string>"
    )
    return _time_bucketed_table(spark, f"{root}/bursts", columns)


def _merge_keystrokes(
    keystrokes_df: DataFrame, bursts: StoredTable, buckets: list[int], width: timedelta
) -> DataFrame:
    """Merge new keystrokes into the stored bursts of all affected partitions.

    These are ``buckets`` plus any earlier partition with a burst that extends into them. The
    table's ``reach`` metadata records the maximum burst span in buckets, which bounds the lookback.
    """
    end_bucket = _slot(col("ended_at"), width)
    max_span = bursts.notes.get("reach", 0)
    lookback_buckets = {
        bucket - offset for bucket in buckets for offset in range(1, max_span + 1)
    } - set(buckets)
    overlaps_batch = arrays_overlap(
        sequence("slot", end_bucket), lit(buckets).cast("array<bigint>")
    )
    affected_buckets = {
        *buckets,
        *_collect_time_buckets(bursts.read(lookback_buckets).filter(overlaps_batch)),
    }
    new_bursts_df = keystrokes_df.select(
        "session_id",
        col("requested_at").alias("started_at"),
        col("requested_at").alias("ended_at"),
        lit(1).alias("keystrokes"),
        struct("request_id", "term").alias("last"),
    )
    merged_df = merge_bursts(
        bursts.read(affected_buckets).drop("slot").union(new_bursts_df), BURST_GAP
    )
    return merged_df.withColumn("slot", _slot(col("started_at"), width))


def group_bursts(
    log: DataFrame, root: str, width: timedelta = HOUR
) -> DataStreamWriter:
    """Group each session's keystrokes into bursts. A late keystroke may merge two bursts."""
    keystrokes = request_table(log.sparkSession, root, "keystrokes")
    bursts = burst_table(log.sparkSession, root)
    staging = StoredTable(log.sparkSession, f"{root}/merged", bursts.schema)
    event_time = col("requested_at")
    gap = lit(BURST_GAP)
    max_span = F.max(_slot(col("ended_at"), width) - col("slot"))

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if not (
            buckets := _collect_time_buckets(
                batch_df, _slot(event_time - gap, width), _slot(event_time + gap, width)
            )
        ):
            return
        new_keystrokes_df = _filter_new_requests(batch_df, keystrokes, buckets)
        # Partitions are overwritten one at a time, so a retried batch must not merge them again.
        if staging.notes.get("batch") != batch_id:
            staging.overwrite(
                _merge_keystrokes(new_keystrokes_df, bursts, buckets, width)
            )
            staging.note({"batch": batch_id})
        span_by_bucket = dict(staging.read().groupBy("slot").agg(max_span).collect())
        bursts.note(
            {"reach": max([bursts.notes.get("reach", 0), *span_by_bucket.values()])}
        )
        bursts.overwrite_partitions(staging.read(), {*buckets, *span_by_bucket})
        # Append the keystrokes last so that a retried batch identifies the same ones as new.
        keystrokes.append(new_keystrokes_df, batch_id)

    autocomplete_df = filter_by_routes(log, "autocomplete").filter(
        col("session_id").isNotNull()
    )
    return for_each_batch(
        _with_time_bucket(autocomplete_df, width), root, process_batch
    )


def outcome_table(spark: SparkSession, root: str) -> StoredTable:
    columns = "request_id bigint, route string, term string, lookups bigint, first_lookup_id bigint"
    return _time_bucketed_table(spark, f"{root}/outcomes", columns)


def follow_searches(
    log: DataFrame, root: str, width: timedelta = HOUR
) -> DataStreamWriter:
    """Track, for each search, the lookups made in the same session within the next minute."""
    ingested_requests = request_table(log.sparkSession, root, "requests")
    outcomes = outcome_table(log.sparkSession, root)
    event_time = col("requested_at")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # A lookup near the start of a bucket also affects searches in the previous bucket.
        if not (
            buckets := _collect_time_buckets(
                batch_df, col("slot"), _slot(event_time - lit(FOLLOW_UP_WINDOW), width)
            )
        ):
            return
        ingested_requests.append(
            _filter_new_requests(batch_df, ingested_requests, buckets), batch_id
        )
        searches_df = filter_by_routes(
            ingested_requests.read(buckets), *SEARCH_ROUTES
        ).select("request_id", "session_id", "requested_at", "route", "term", "slot")
        lookup_buckets = {*buckets, *(bucket + 1 for bucket in buckets)}
        lookups_df = filter_by_routes(
            ingested_requests.read(lookup_buckets), *LOOKUP_ROUTES
        )
        follow_ups_df = count_follow_up_requests(
            searches_df, lookups_df, FOLLOW_UP_WINDOW
        )
        column_renames = {"followers": "lookups", "first_follower": "first_lookup_id"}
        outcomes.overwrite_partitions(
            follow_ups_df.withColumnsRenamed(column_renames), buckets
        )

    requests_df = filter_by_routes(log, *SEARCH_ROUTES, *LOOKUP_ROUTES)
    return for_each_batch(_with_time_bucket(requests_df, width), root, process_batch)


def stream_lookups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the request log and return the results of all id and multiverse id lookups."""
    root = new_scratch_path(spark, "lookups")
    cards = read_table(spark, data_dir, "served_cards")
    log = replay_table(spark, data_dir, "api_requests")
    run_available_now(answer_lookups(log, cards, root, REPLAY_BUCKET_WIDTH))
    return answer_table(spark, root).read().drop("slot")


def stream_route_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the request log and return request counts per hour and route."""
    root = new_scratch_path(spark, "traffic")
    run_available_now(
        count_traffic(
            replay_table(spark, data_dir, "api_requests"), root, REPLAY_BUCKET_WIDTH
        )
    )
    return traffic_table(spark, root).read().drop("slot")


def stream_typing_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the request log and return every typing burst with its final search term."""
    root = new_scratch_path(spark, "bursts")
    run_available_now(
        group_bursts(
            replay_table(spark, data_dir, "api_requests"), root, REPLAY_BUCKET_WIDTH
        )
    )
    bursts_df = burst_table(spark, root).read()
    return bursts_df.withColumn("final_term", col("last.term")).drop("last", "slot")


def stream_search_to_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the request log and return each search with its follow-up lookup count and first id."""
    root = new_scratch_path(spark, "outcomes")
    run_available_now(
        follow_searches(
            replay_table(spark, data_dir, "api_requests"), root, REPLAY_BUCKET_WIDTH
        )
    )
    return outcome_table(spark, root).read().drop("slot")
