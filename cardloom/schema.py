"""Card schemas for the text export, the warehouse and the serving layer."""

from pyspark.sql.types import (
    ArrayType,
    DataType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

# Export columns retained in the card catalog, in table order.
CARD_FIELDS = (
    "id",
    "artist",
    "availability",
    "borderColor",
    "colors",
    "convertedManaCost",
    "edhrecRank",
    "finishes",
    "flavorText",
    "keywords",
    "layout",
    "manaCost",
    "manaValue",
    "multiverseId",
    "name",
    "number",
    "power",
    "rarity",
    "setCode",
    "subtypes",
    "supertypes",
    "text",
    "toughness",
    "type",
    "types",
)
LIST_FIELDS = (
    "availability",
    "colors",
    "finishes",
    "keywords",
    "subtypes",
    "supertypes",
    "types",
)
INTEGER_FIELDS = ("convertedManaCost", "edhrecRank")
FREE_TEXT_FIELDS = ("flavorText", "text")
PARTITION_FIELDS = ("partition_year", "partition_month", "partition_day")

# Export columns dropped from the card catalog.
EXPORT_ONLY_FIELDS = ("frameVersion", "isReprint", "uuid")

DETAIL_FIELDS = tuple(name for name in CARD_FIELDS if name != "id")
SERVING_FIELDS = CARD_FIELDS + PARTITION_FIELDS

# Maximum id to publish, unless a job overrides it.
DEFAULT_ID_CAP = 1000


def _build_card_schema(lists: DataType, integers: DataType) -> StructType:
    types = dict.fromkeys(LIST_FIELDS, lists) | dict.fromkeys(INTEGER_FIELDS, integers)
    return StructType(
        [StructField(name, types.get(name, StringType())) for name in CARD_FIELDS]
    )


def with_partition_keys(schema: StructType) -> StructType:
    """Return the schema with the run's year, month and day partition columns appended."""
    return StructType(
        [*schema, *(StructField(name, IntegerType()) for name in PARTITION_FIELDS)]
    )


def prepend_key_field(name: str, schema: StructType) -> StructType:
    """Return the schema with a bigint key column, such as a row or file id, prepended."""
    return StructType([StructField(name, LongType()), *schema])


TEXT_CARD_SCHEMA = _build_card_schema(lists=StringType(), integers=StringType())
WAREHOUSE_CARD_SCHEMA = _build_card_schema(
    lists=ArrayType(StringType()), integers=LongType()
)
SERVING_CARD_SCHEMA = _build_card_schema(lists=StringType(), integers=IntegerType())

WAREHOUSE_TABLE_SCHEMA = with_partition_keys(WAREHOUSE_CARD_SCHEMA)
SERVING_TABLE_SCHEMA = with_partition_keys(SERVING_CARD_SCHEMA)
