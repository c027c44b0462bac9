"""Change detection between consecutive snapshots.

Records are first reduced to one row per day and key, so each key's window partition has at most
one row per snapshot.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    inline,
    lag,
    lead,
    lit,
    struct,
    when,
)

from cardloom.functions.numbers import plain_int
from cardloom.functions.records import differing_fields
from cardloom.operators.calendar import with_neighbour_days
from cardloom.operators.joins import salted_join
from cardloom.operators.ranking import get_latest_per_day_and_id, latest, top_k
from cardloom.schema import DETAIL_FIELDS
from cardloom.sources.tables import (
    get_latest_snapshot_date,
    filter_by_snapshot_date,
    read_table,
    list_snapshot_dates,
)

PRINTING_FIELDS = ("setCode", "number", "name")


def diff_snapshots(records: DataFrame) -> DataFrame:
    """Return the ids ``added``, ``removed`` or ``changed`` between consecutive snapshots."""
    day, previous_date, next_date = map(
        col, ("snapshot_date", "previous_date", "next_date")
    )
    id_window = Window.partitionBy("id").orderBy(day)
    cards = get_latest_per_day_and_id(records).select(
        "id", day, struct(*DETAIL_FIELDS).alias("card")
    )
    history = with_neighbour_days(cards, list_snapshot_dates(records)).withColumns(
        {
            "before": when(
                lag(day).over(id_window) == previous_date, lag("card").over(id_window)
            ),
            "stays": lead(day).over(id_window).eqNullSafe(next_date),
        }
    )

    def build_event(
        to_date: Column, from_date: Column, change_type: str, fields: Column
    ) -> Column:
        return struct(
            to_date.alias("snapshot_date"),
            from_date.alias("previous_date"),
            lit(change_type).alias("change"),
            fields.alias("changed_fields"),
        )

    card = col("card")
    before = col("before")
    no_fields = array().cast("array<string>")
    added = build_event(day, previous_date, "added", no_fields)
    changed = build_event(
        day, previous_date, "changed", differing_fields(before, card, DETAIL_FIELDS)
    )
    upsert_event = when(previous_date.isNotNull() & before.isNull(), added).when(
        before != card, changed
    )
    delete_event = when(
        ~col("stays"), build_event(next_date, day, "removed", no_fields)
    )
    events = history.select(
        "id", inline(array_compact(array(upsert_event, delete_event)))
    )
    return events.select(
        "snapshot_date", "id", "previous_date", "change", "changed_fields"
    )


def find_top_rank_movers(records: DataFrame, k: int = 20) -> DataFrame:
    """Return, per day, the ``k`` names whose rank rose most and the ``k`` whose rank fell most."""
    day, gain = col("snapshot_date"), col("gain")
    name_window = Window.partitionBy("name").orderBy(day)
    is_consecutive = lag(day).over(name_window) == col("previous_date")
    rank_changes = (
        records.filter(col("name").isNotNull())
        .groupBy("name", day)
        .agg(F.min(plain_int(col("edhrecRank"))).alias("current_rank"))
        .transform(with_neighbour_days, list_snapshot_dates(records))
        .withColumn(
            "previous_rank", when(is_consecutive, lag("current_rank").over(name_window))
        )
        .withColumn("gain", col("previous_rank") - col("current_rank"))
        .filter(gain != 0)
        .withColumn("direction", when(gain > 0, "up").otherwise("down"))
    )
    return top_k(
        rank_changes, ["snapshot_date", "direction"], [F.abs(gain).desc(), "name"], k
    ).select(
        day, "direction", "position", "name", "previous_rank", "current_rank", gain
    )


def find_renumbered_ids(records: DataFrame) -> DataFrame:
    """Map each printing's former ids to its current id, for use in redirects.

    A printing's natural key is its set, number and name. ``current_id`` is its id on the last date
    it was seen (``seen_until``), and ``last_date`` is the last date it had the old id. If it has
    several ids on ``seen_until``, it is flagged ``ambiguous`` and the minimum id is used. An old id
    is flagged ``reused`` if it appears in the latest snapshot, in which case a redirect would hide
    another card.
    """
    day = col("snapshot_date")
    id_history = (
        records.dropna(subset=["id", *PRINTING_FIELDS])
        .groupBy(*PRINTING_FIELDS, "id")
        .agg(F.max(day).alias("last_date"))
    )
    ids_by_last_date = id_history.groupBy(
        *PRINTING_FIELDS, col("last_date").alias("seen_until")
    ).agg(F.min("id").alias("current_id"), (count("*") > 1).alias("ambiguous"))
    current_ids = latest(ids_by_last_date, PRINTING_FIELDS, ["seen_until"])
    latest_snapshot = filter_by_snapshot_date(
        records, get_latest_snapshot_date(records)
    )
    active_ids = latest_snapshot.select("id", lit(True).alias("reused")).distinct()
    former_ids = salted_join(id_history, current_ids, PRINTING_FIELDS)
    former_ids = former_ids.filter(col("last_date") < col("seen_until"))
    return former_ids.join(active_ids, "id", "left").select(
        *PRINTING_FIELDS,
        col("id").alias("old_id"),
        "last_date",
        "current_id",
        "seen_until",
        "ambiguous",
        col("reused").isNotNull().alias("reused"),
    )


def snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cards added, removed or changed between consecutive daily snapshots."""
    return diff_snapshots(read_table(spark, data_dir, "raw_cards"))


def rank_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 names that rose most in rank and the 20 that fell most on each day."""
    return find_top_rank_movers(read_table(spark, data_dir, "raw_cards"))


def renumbered_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each printing's former ids to its current id so that saved links can be redirected."""
    return find_renumbered_ids(read_table(spark, data_dir, "raw_cards"))
