"""Card history as an SCD Type 2 table: one row per card version, with its validity period.

The table is partitioned by the date on which versions were closed. Merging a snapshot therefore
rewrites only the open partition and that date's partition, never older ones. Those are scanned
only for the version numbers of reappearing ids, and only the rows of those ids are shuffled.

The open partition also holds a copy of the versions closed by the last merge. It therefore has
everything needed to retry that merge, regardless of where an earlier attempt failed.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    explode,
    inline,
    lag,
    last,
    lead,
    lit,
    row_number,
    struct,
    when,
)

from cardloom.operators.calendar import with_neighbour_days
from cardloom.operators.joins import build_hot_key_condition, broadcast_or_salted_join
from cardloom.operators.ranking import get_latest_per_day_and_id
from cardloom.schema import DETAIL_FIELDS
from cardloom.sinks.tables import StoredTable
from cardloom.sources.tables import (
    filter_by_snapshot_date,
    read_table,
    list_snapshot_dates,
)
from cardloom.workspace import new_scratch_path

OPEN_PARTITION = "open"
HISTORY_SCHEMA = (
    "id string, version int, valid_from date, valid_to date, "
    + "".join(f"{name} string, " for name in DETAIL_FIELDS)
    + "closed_on string"
)


def get_version_table(spark: SparkSession, root: str) -> StoredTable:
    return StoredTable(spark, root, HISTORY_SCHEMA, ["closed_on"])


def read_history(table: StoredTable) -> DataFrame:
    """Read all versions, excluding the copies of closed versions in the open partition."""
    is_copy = (col("closed_on") == OPEN_PARTITION) & col("valid_to").isNotNull()
    return table.read().filter(~is_copy).drop("closed_on")


def _get_daily_cards(records: DataFrame) -> DataFrame:
    card = struct(*DETAIL_FIELDS).alias("card")
    return get_latest_per_day_and_id(records).select("id", "snapshot_date", card)


def _repartition_by_id(records: DataFrame) -> DataFrame:
    """Repartition by id so that deduplication and snapshot comparison share one shuffle.

    Hot ids are first deduplicated to their latest record per day to avoid skewed tasks.
    """
    records = records.filter(col("id").isNotNull())
    is_hot = build_hot_key_condition(records, ["id"])
    return (
        records.filter(~is_hot)
        .unionByName(get_latest_per_day_and_id(records.filter(is_hot)))
        .repartition("id")
    )


def _to_history_schema(versions: DataFrame, last_day: date | None) -> DataFrame:
    valid_to = col("valid_to")
    is_recent = valid_to.isNull() | (valid_to == lit(last_day))
    partitions = array_compact(
        array(valid_to.cast("string"), when(is_recent, OPEN_PARTITION))
    )
    closed_on = explode(partitions).alias("closed_on")
    return versions.select(
        "id", "version", "valid_from", "valid_to", "card.*", closed_on
    )


def rebuild_history(
    records: DataFrame, table: StoredTable, days: list[date] | None = None
) -> None:
    """Rebuild the history from the given snapshots, overwriting the table.

    If the result of ``list_snapshot_dates`` is already available, pass it as ``days`` to save a scan.
    """
    day = col("snapshot_date")
    days = list_snapshot_dates(records) if days is None else days
    window = Window.partitionBy("id").orderBy(day)
    is_consecutive = lag(day).over(window) == col("previous_date")
    is_unchanged = is_consecutive & (lag("card").over(window) == col("card"))
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    previous_end = lag("next_date").over(window)
    last_end = last("next_date").over(full_window)
    # Each version's first row carries the previous version's end date, so one sort order is enough.
    valid_to = coalesce(lead("earlier_end").over(window), "last_end")
    version = row_number().over(window)
    versions = (
        with_neighbour_days(_get_daily_cards(_repartition_by_id(records)), days)
        .withColumns(
            {
                "continues": is_unchanged,
                "earlier_end": previous_end,
                "last_end": last_end,
            }
        )
        .filter(~col("continues").eqNullSafe(True))
        .withColumns({"version": version, "valid_from": day, "valid_to": valid_to})
    )
    table.overwrite(_to_history_schema(versions, max(days, default=None)))
    if days:
        table.note(dict.fromkeys(days, "merged"))


def merge_snapshot(records: DataFrame, day: date, table: StoredTable) -> None:
    """Merge the snapshot for ``day`` into the history, giving the same result as a full rebuild.

    The last merged day can be rerun, even with additional records: its previous merge is rolled
    back first. Older days are skipped if already merged, and otherwise require a rebuild.
    """
    merge_states, merge_date = table.notes, lit(day)
    last_day = date.fromisoformat(max(merge_states, default=day.isoformat()))
    if day < last_day:
        if day.isoformat() in merge_states:
            return
        raise ValueError(
            f"{day} lies before {last_day}, so the history must be rebuilt"
        )
    if day > last_day and merge_states[last_day.isoformat()] != "merged":
        raise ValueError(
            f"the merge of {last_day} was stopped and must be run again first"
        )

    started_earlier = col("valid_from") < merge_date
    old_state = struct("valid_from", struct(*DETAIL_FIELDS).alias("card")).alias("old")
    # The cards are already partitioned by id and date, so joining on both avoids reshuffling them.
    cards = _get_daily_cards(filter_by_snapshot_date(records, day))
    join_keys = ["id", "snapshot_date"]
    recent = table.read([OPEN_PARTITION]).withColumn(
        "snapshot_date", coalesce("valid_to", merge_date)
    )
    active = (
        filter_by_snapshot_date(recent, day)
        .filter(started_earlier)
        .select(*join_keys, "version", old_state)
    )
    incoming_ids = cards.join(active, join_keys, "left_anti").select("id")
    prior_versions = table.read().filter(started_earlier).select("id", "version")
    reappearing = broadcast_or_salted_join(
        prior_versions, incoming_ids, ["id"], "left_semi"
    )
    max_versions = reappearing.groupBy("id").agg(F.max("version").alias("version"))
    max_versions = max_versions.withColumn("snapshot_date", merge_date)
    joined = active.unionByName(max_versions, allowMissingColumns=True).join(
        cards, join_keys, "full"
    )

    def build_version(
        version: Column, valid_from: Column, valid_to: Column, card: Column
    ) -> Column:
        return struct(
            version.alias("version"),
            valid_from.alias("valid_from"),
            valid_to.cast("date").alias("valid_to"),
            card.alias("card"),
        )

    old = col("old")
    card = col("card")
    version = coalesce("version", lit(0))
    is_changed = ~old["card"].eqNullSafe(card)
    old_row = build_version(
        version, old["valid_from"], when(is_changed, merge_date), old["card"]
    )
    new_row = build_version(version + 1, merge_date, lit(None), card)
    rows = array(
        when(old.isNotNull(), old_row), when(card.isNotNull() & is_changed, new_row)
    )
    versions = joined.select("id", inline(array_compact(rows)))
    table.note({day: "begun"})
    table.overwrite_partitions(_to_history_schema(versions, day), [OPEN_PARTITION, day])
    table.note({day: "merged"})


def card_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the card history from all earlier snapshots, then merge in the latest one."""
    table = get_version_table(spark, new_scratch_path(spark, "versions"))
    records = read_table(spark, data_dir, "raw_cards")
    days = list_snapshot_dates(records)
    for day in days[-1:]:
        rebuild_history(
            records.filter(col("snapshot_date") < lit(day)), table, days[:-1]
        )
        merge_snapshot(records, day, table)
    return read_history(table)
