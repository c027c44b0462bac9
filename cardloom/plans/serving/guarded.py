"""Unattended daily refresh that quarantines invalid records and rejects bad snapshots."""

from datetime import date

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    count,
    count_if,
    lit,
    make_date,
    size,
    trim,
    when,
)

from cardloom.functions.numbers import is_numeric
from cardloom.operators.cleanse import to_serving_schema
from cardloom.operators.joins import MIN_HOT_KEY_ROWS
from cardloom.operators.ranking import get_latest_per_day_and_id
from cardloom.plans.serving.publishing import serving_files
from cardloom.schema import PARTITION_FIELDS
from cardloom.sinks.tables import StoredTable
from cardloom.sources.tables import (
    filter_by_snapshot_date,
    read_table,
    list_snapshot_dates,
)
from cardloom.workspace import materialize, new_scratch_path

MIN_RETENTION_RATIO = 0.9


def get_run_log_table(spark: SparkSession, root: str) -> StoredTable:
    """Return the log of each snapshot's validation outcome and the resulting serving state."""
    columns = (
        "snapshot_date date, quarantined bigint, superseded bigint, accepted bigint, "
        "kept_share double, published boolean, served_date date, served_rows bigint"
    )
    return StoredTable(spark, f"{root}/log", columns, ["snapshot_date"])


def _build_validation_errors() -> Column:
    is_invalid_id = ~coalesce(is_numeric(col("id")), lit(False))
    is_missing_name = coalesce(trim("name"), lit("")) == ""
    return array_compact(
        array(when(is_invalid_id, "bad_id"), when(is_missing_name, "no_name"))
    )


def _compute_validation_counts(validated_df: DataFrame, serving_df: DataFrame) -> Row:
    """Compute all validation counts in a single pass over the incoming and currently served ids."""
    ids = validated_df.select("id", "_usable").unionByName(
        serving_df.select("id", lit(True).alias("_served")), allowMissingColumns=True
    )
    counts_by_id = ids.groupBy("id").agg(
        count_if("_usable").alias("usable"),
        count_if(~col("_usable")).alias("quarantined"),
        count_if("_served").alias("known"),
    )
    is_accepted = col("usable") > 0
    totals = counts_by_id.agg(
        *(F.sum(name).alias(name) for name in ("usable", "quarantined", "known")),
        count_if(is_accepted).alias("accepted"),
        F.sum(when(is_accepted, col("known"))).alias("kept"),
        F.max("usable").alias("most_per_id"),
    )
    return totals.fillna(0).first()


def _validate_and_publish(
    records: DataFrame, run_date: date, root: str, min_retention: float
) -> None:
    spark = records.sparkSession
    serving_table = serving_files(records.sparkSession, f"{root}/served")
    validated_df = records.withColumn("reasons", _build_validation_errors()).withColumn(
        "_usable", size("reasons") == 0
    )
    validated_df = materialize(validated_df, "judged")
    invalid_df = validated_df.filter(~col("_usable")).drop("_usable")
    quarantine_table = StoredTable(
        spark, f"{root}/quarantine", invalid_df.schema, ["snapshot_date"]
    )
    quarantine_table.overwrite_partitions(invalid_df, [run_date])

    counts = _compute_validation_counts(validated_df, serving_table.read())
    retention = counts.kept / counts.known if counts.known else None
    outcome = {
        "quarantined": counts.quarantined,
        "superseded": counts.usable - counts.accepted,
        "accepted": counts.accepted,
        "kept_share": retention,
        "published": counts.accepted > 0
        and (retention is None or retention >= min_retention),
    }
    get_run_log_table(spark, root).note({run_date: outcome})
    if outcome["published"]:
        valid_df = validated_df.filter("_usable")
        if counts.most_per_id < MIN_HOT_KEY_ROWS:
            # Skip the map-side sort and deduplication, which only pay off when there is a hot key.
            valid_df = valid_df.repartition("id")
        serving_table.overwrite(
            to_serving_schema(get_latest_per_day_and_id(valid_df)), counts.accepted
        )


def _summarise_serving_table(spark: SparkSession, root: str) -> DataFrame:
    served_date = F.max(make_date(*PARTITION_FIELDS)).alias("served_date")
    serving_df = serving_files(spark, f"{root}/served").read()
    return serving_df.agg(served_date, count("*").alias("served_rows"))


def refresh_if_valid(
    records: DataFrame,
    run_date: date,
    root: str,
    min_retention: float = MIN_RETENTION_RATIO,
) -> None:
    """Publish one day's raw records unless that would drop too many currently served ids.

    Records that lack a numeric id or a name go to ``root/quarantine`` with their ``reasons``. The
    rest are deduplicated to the latest record per id and atomically replace ``root/served`` if they
    retain at least ``min_retention`` of its ids. A rejected snapshot is revalidated on each rerun
    until a later one is published. The outcome is saved in the log's metadata before publishing, so
    retrying a run that failed between publishing and logging only writes the log entry.
    """
    spark = records.sparkSession
    run_log = get_run_log_table(records.sparkSession, root)
    served_date = _summarise_serving_table(spark, root).first().served_date
    if served_date is not None and run_date < served_date:
        return
    if run_date != served_date:
        _validate_and_publish(
            filter_by_snapshot_date(records, run_date), run_date, root, min_retention
        )
    log_values = {"snapshot_date": run_date, **run_log.notes[str(run_date)]}
    log_entry = _summarise_serving_table(spark, root).withColumns(
        {name: lit(v) for name, v in log_values.items()}
    )
    run_log.overwrite_partitions(log_entry, [run_date])


def checked_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh an initially empty serving table with each snapshot in order; return the run log."""
    root = new_scratch_path(spark, "checked")
    records = read_table(spark, data_dir, "raw_cards")
    for run_date in list_snapshot_dates(records):
        refresh_if_valid(records, run_date, root)
    return get_run_log_table(spark, root).read()
