"""Reconcile the serving table with its source, and sample that source for a preview catalog."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, size, struct, when

from cardloom.functions.records import differing_fields
from cardloom.operators.cleanse import flatten_text_fields
from cardloom.operators.ranking import get_latest_per_day_and_id
from cardloom.operators.sampling import stratified_sample
from cardloom.sources.tables import read_latest_snapshot, read_table

COMPARED_FIELDS = ("artist", "flavorText", "name", "rarity", "setCode", "text")


def reconcile(records: DataFrame, served: DataFrame) -> DataFrame:
    """Compare the served rows with one day's source records by id.

    The ``status`` is ``missing``, ``orphan``, ``repeated``, ``stale`` or ``ok``. For stale ids,
    ``stale_fields`` lists the fields that differ.
    """
    values = struct(*COMPARED_FIELDS)
    source = flatten_text_fields(get_latest_per_day_and_id(records)).select(
        "id", values.alias("source")
    )
    # Values are compared only for ids with one row, so any aggregate that returns that row works.
    target = (
        served.filter(col("id").isNotNull())
        .groupBy("id")
        .agg(count("*").alias("served_rows"), F.max(values).alias("stored"))
    )
    mismatched_fields = differing_fields(col("source"), col("stored"), COMPARED_FIELDS)
    status = (
        when(col("served_rows") == 0, "missing")
        .when(col("source").isNull(), "orphan")
        .when(col("served_rows") > 1, "repeated")
        .when(size(mismatched_fields) > 0, "stale")
        .otherwise("ok")
    )
    stale_fields = when(col("status") == "stale", mismatched_fields).otherwise(array())
    return (
        source.join(target, "id", "full")
        .fillna({"served_rows": 0})
        .withColumn("status", status)
        .select("id", "served_rows", "status", stale_fields.alias("stale_fields"))
    )


def serving_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the serving table against the latest snapshot by id."""
    _, records = read_latest_snapshot(spark, data_dir, "raw_cards")
    return reconcile(records, read_table(spark, data_dir, "served_cards"))


def preview_sample(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Sample 10% of the latest snapshot, stratified by rarity and deterministic for a given seed."""
    _, records = read_latest_snapshot(spark, data_dir, "raw_cards")
    cards = records.select("row_id", "id", "name", "rarity")
    return stratified_sample(cards, by="rarity", key="row_id", one_in=10, seed=seed)
