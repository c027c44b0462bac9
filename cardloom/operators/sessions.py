"""Time-window aggregations within sessions that tolerate heavily skewed session sizes."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    explode,
    lit,
    max_by,
    pmod,
    struct,
    when,
)

from cardloom.functions.dates import epoch_micros
from cardloom.functions.numbers import floor_divide
from cardloom.operators.joins import MIN_HOT_KEY_ROWS, split_hot_keys
from cardloom.workspace import materialize

# Maximum number of a session's time slots in one window partition.
SLOTS_PER_TIME_BUCKET = 4096

_MICROSECOND = timedelta(microseconds=1)


def _aggregate_bursts(bursts_df: DataFrame, *keys: Column | str) -> DataFrame:
    return bursts_df.groupBy("session_id", *keys).agg(
        F.min("started_at").alias("started_at"),
        F.max("ended_at").alias("ended_at"),
        F.sum("keystrokes").alias("keystrokes"),
        max_by("last", struct("ended_at", "last")).alias("last"),
    )


def _reached(end_col: str, window: WindowSpec) -> Column:
    return F.max(end_col).over(window.rowsBetween(Window.unboundedPreceding, -1))


def _merge_bursts_by_keys(
    bursts_df: DataFrame, gap: timedelta, *keys: str
) -> DataFrame:
    window = Window.partitionBy("session_id", *keys).orderBy("started_at")
    is_continuation = col("started_at") <= _reached("ended_at", window) + lit(gap)
    flagged_df = bursts_df.withColumn("_opens", when(is_continuation, 0).otherwise(1))
    return _aggregate_bursts(
        flagged_df.withColumn("_burst", F.sum("_opens").over(window)), *keys, "_burst"
    )


def merge_bursts(
    bursts_df: DataFrame, gap: timedelta, slots_per_bucket: int = SLOTS_PER_TIME_BUCKET
) -> DataFrame:
    """Merge each session's bursts that overlap or are at most ``gap`` apart.

    A burst has ``started_at``, ``ended_at``, ``keystrokes`` and a ``last`` struct. A merged burst
    keeps the ``last`` with the latest ``ended_at``, breaking ties by the greatest ``last``.
    Bursts that start in the same slot of length ``gap`` always merge, so they are pre-aggregated,
    including map-side. Each time bucket of slots is then merged independently, which distributes a
    hot session across tasks. Bursts that cross a bucket's boundaries are aggregated into at most
    two rows per bucket, and only those rows go through the session-wide merge.
    """
    start = col("started_at")
    end = col("ended_at")
    slot_width = gap // _MICROSECOND

    def get_time_bucket(timestamp: Column) -> Column:
        bucket_idx = floor_divide(
            epoch_micros(timestamp), slot_width * slots_per_bucket
        )
        return struct("session_id", bucket_idx.alias("number"))

    slots_df = _aggregate_bursts(
        bursts_df, floor_divide(epoch_micros(start), slot_width).alias("_slot")
    )
    merged_df = _merge_bursts_by_keys(
        slots_df.withColumn("_stretch", get_time_bucket(start)), gap, "_stretch"
    )
    merged_df = materialize(merged_df, "bursts")
    session_window = Window.partitionBy("_stretch.session_id").orderBy(
        "_stretch.number"
    )
    bucket_ends_df = merged_df.groupBy("_stretch").agg(F.max(end).alias("_end"))
    prior_ends_df = bucket_ends_df.select(
        "_stretch", _reached("_end", session_window).alias("_reached")
    )
    boundary = when(start <= col("_reached") + lit(gap), "first").when(
        get_time_bucket(end + lit(gap)) != col("_stretch"), "last"
    )
    labelled_df = merged_df.join(prior_ends_df, "_stretch").withColumn(
        "_border", boundary
    )
    boundary_df = _aggregate_bursts(
        labelled_df.filter("_border IS NOT NULL"), "_stretch", "_border"
    )
    interior_df = labelled_df.filter("_border IS NULL").select(*bursts_df.columns)
    return interior_df.union(
        _merge_bursts_by_keys(boundary_df, gap).select(*bursts_df.columns)
    )


def count_follow_up_requests(
    requests_df: DataFrame,
    follow_ups_df: DataFrame,
    max_delay: timedelta,
    min_hot_rows: int = MIN_HOT_KEY_ROWS,
) -> DataFrame:
    """Add each request's follow-up count (``followers``) and first follow-up id (``first_follower``).

    A follow-up is in the same session and strictly later, by at most ``max_delay``. To avoid a
    range join, time is bucketed into slots of that length. A request's follow-ups are those later
    in its own slot plus those up to the same offset in the next slot. Both are running counts over
    one window partition per session and slot. Follow-ups are pre-aggregated per timestamp, and
    slots with many requests are salted, with those counts replicated for each salt.
    """
    slot_width = max_delay // _MICROSECOND
    request_time = epoch_micros(col("requested_at"))
    slot = floor_divide(request_time, slot_width)
    offset = pmod(request_time, slot_width).alias("_offset")
    probe_df = requests_df.select(
        "session_id", slot.alias("_slot"), offset, struct("*").alias("_leader")
    )
    slot_shift = col("_ahead")
    counts_df = (
        follow_ups_df.filter(col("session_id").isNotNull())
        .groupBy("session_id", "requested_at")
        .agg(count("*").alias("_count"), F.min("request_id").alias("_id"))
        .withColumn("_ahead", explode(lit([0, 1])))
        .select(
            "session_id",
            (slot - slot_shift).alias("_slot"),
            offset,
            slot_shift,
            "_count",
            "_id",
        )
    )
    probe_df, counts_df = split_hot_keys(
        probe_df, counts_df, ["session_id", "_slot"], min_hot_rows
    )

    slot_window = Window.partitionBy("session_id", "_slot", "_salt")
    after_offset = slot_window.orderBy(desc("_offset")).rangeBetween(
        Window.unboundedPreceding, -1
    )
    up_to_offset = slot_window.orderBy("_offset")

    def sum_counts(slots_ahead: int, frame: WindowSpec) -> Column:
        return F.sum(when(slot_shift == slots_ahead, col("_count")).otherwise(0)).over(
            frame
        )

    def get_first_id(slots_ahead: int, frame: WindowSpec) -> Column:
        return F.min(when(slot_shift == slots_ahead, struct("_offset", "_id"))).over(
            frame
        )["_id"]

    windowed_df = probe_df.unionByName(counts_df, allowMissingColumns=True).select(
        "_leader",
        (
            coalesce(sum_counts(0, after_offset), lit(0)) + sum_counts(1, up_to_offset)
        ).alias("followers"),
        coalesce(get_first_id(0, after_offset), get_first_id(1, up_to_offset)).alias(
            "first_follower"
        ),
    )
    result_df = windowed_df.filter(col("_leader").isNotNull())
    return result_df.select("_leader.*", "followers", "first_follower")
