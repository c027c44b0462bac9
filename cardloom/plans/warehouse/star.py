"""Star schema for snapshots, with surrogate keys for names, artists, sets and list items."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    collect_list,
    explode,
    sort_array,
)

from cardloom.functions.lists import parse_list
from cardloom.operators.joins import broadcast_or_salted_join
from cardloom.operators.ranking import with_global_row_number
from cardloom.schema import CARD_FIELDS, LIST_FIELDS
from cardloom.sinks.tables import BatchAppendTable, RowCountMismatchError, StoredTable
from cardloom.sources.tables import read_table, list_snapshot_dates
from cardloom.workspace import materialize, new_scratch_path

# Maps each dimension field to the foreign key column that replaces it in the fact table.
DIMENSION_KEYS = {"name": "name_key", "artist": "artist_key", "setCode": "set_key"}
_FACT_FIELDS = [
    name for name in CARD_FIELDS if name not in (*DIMENSION_KEYS, *LIST_FIELDS)
]


class StarSchema:
    """Star schema tables under one root. Each dimension row has a ``key`` and a ``first_day``."""

    def __init__(self, spark: SparkSession, root: str):
        def get_daily_table(name: str, *columns: str) -> StoredTable:
            schema = ", ".join(["row_id bigint, snapshot_date date", *columns])
            return StoredTable(spark, f"{root}/{name}", schema, ["snapshot_date"])

        def get_dimension(name: str, columns: str) -> BatchAppendTable:
            return BatchAppendTable(
                spark, f"{root}/{name}", f"key bigint, first_day date, {columns}"
            )

        fields = [f"{key} bigint" for key in DIMENSION_KEYS.values()] + [
            f"{n} string" for n in _FACT_FIELDS
        ]
        self.facts = get_daily_table("facts", *fields)
        self.links = get_daily_table("fact_items", "item_key bigint")
        self.items = get_dimension("items", "field string, item string")
        self.dimensions = {
            name: get_dimension(f"{name}s", f"{name} string") for name in DIMENSION_KEYS
        }

    def load(self, records: DataFrame) -> None:
        """Append new dimension rows and overwrite the affected fact and bridge table partitions.

        New surrogate keys continue the existing sequence, ordered by first-seen date and then by
        value. Keys are therefore stable, and loading days in order gives the same keys as a single
        full load.
        """
        snapshot_dates = list_snapshot_dates(records)
        facts = records
        for name, key in DIMENSION_KEYS.items():
            key_lookup = _extend(self.dimensions[name], records, [name], key)
            facts = broadcast_or_salted_join(facts, key_lookup, [name], "left")
        unpivoted_df = records.unpivot(
            ["row_id", "snapshot_date"], list(LIST_FIELDS), "field", "value"
        )
        item = explode(array_distinct(parse_list(col("value")))).alias("item")
        items = materialize(
            unpivoted_df.select("row_id", "snapshot_date", "field", item), "items"
        )
        item_keys = _extend(self.items, items, ["field", "item"], "item_key")
        self.links.overwrite_partitions(
            broadcast_or_salted_join(items, item_keys, ["field", "item"]),
            snapshot_dates,
        )
        self.facts.overwrite_partitions(
            facts.fillna(0, list(DIMENSION_KEYS.values())), snapshot_dates
        )
        self._check(snapshot_dates)

    def read(self) -> DataFrame:
        """Return each fact's ``id``, dimension keys and sorted array of ``item_keys``."""
        sorted_item_keys = sort_array(collect_list("item_key")).alias("item_keys")
        items = self.links.read().groupBy("row_id").agg(sorted_item_keys)
        facts = self.facts.read().join(items, "row_id", "left")
        item_keys = coalesce("item_keys", array().cast("array<bigint>")).alias(
            "item_keys"
        )
        return facts.select(
            "row_id", "snapshot_date", "id", *DIMENSION_KEYS.values(), item_keys
        )

    def _check(self, snapshot_dates: list) -> None:
        foreign_keys = [
            (self.facts, key, self.dimensions[name])
            for name, key in DIMENSION_KEYS.items()
        ]
        for table, key, dimension in [
            *foreign_keys,
            (self.links, "item_key", self.items),
        ]:
            referenced_keys = (
                table.read(snapshot_dates)
                .select(col(key).alias("key"))
                .filter("key <> 0")
                .distinct()
            )
            if not referenced_keys.join(dimension.read(), "key", "left_anti").isEmpty():
                raise RowCountMismatchError(
                    f"{table.root} has a {key} that is not in {dimension.root}"
                )


def _extend(
    dimension: BatchAppendTable,
    df: DataFrame,
    natural_key: list[str],
    surrogate_key: str,
) -> DataFrame:
    """Append new values to the dimension and return its full natural-to-surrogate key lookup."""
    first_seen_df = (
        df.dropna(subset=natural_key)
        .groupBy(*natural_key)
        .agg(F.min("snapshot_date").alias("first_day"))
    )
    new_df = materialize(
        first_seen_df.join(dimension.read(), natural_key, "left_anti"), "entries"
    )
    numbered_df, new_count = with_global_row_number(new_df, ["first_day", *natural_key])
    if new_count:
        existing_count = dimension.read().count()
        dimension.append(
            numbered_df.withColumn("key", col("position") + existing_count),
            batch=existing_count,
        )
    return dimension.read().select(*natural_key, col("key").alias(surrogate_key))


def star_schema_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all raw records into a star schema and return the stored facts with their keys."""
    star = StarSchema(spark, new_scratch_path(spark, "star"))
    star.load(read_table(spark, data_dir, "raw_cards"))
    return star.read()
