"""All storage layouts of a catalog under one directory, and the queries they serve."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from cardloom.layouts.keyed import KeyedCards
from cardloom.layouts.ordered import CardList
from cardloom.layouts.postings import SubstringIndex
from cardloom.sinks.tables import get_table_name

KEY_FIELDS = ("id", "multiverseId")
TEXT_FIELDS = ("name", "artist")


class ServedCatalog:
    """The catalog stored under ``root``. Layouts are loaded lazily on first use."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")

    @classmethod
    def build(cls, cards: DataFrame, root: str) -> "ServedCatalog":
        """Write the cards to every layout. Each replaces its previous version once complete."""
        catalog = cls(cards.sparkSession, root)
        CardList.build(cards, f"{catalog.root}/list")
        SubstringIndex.build(cards, f"{catalog.root}/postings", TEXT_FIELDS)
        for field in KEY_FIELDS:
            KeyedCards.build(
                cards, field, f"{catalog.root}/by_{field}", catalog._table(field)
            )
        return catalog

    @cached_property
    def card_list(self) -> CardList:
        return CardList(self.spark, f"{self.root}/list")

    @cached_property
    def postings(self) -> SubstringIndex:
        return SubstringIndex(self.spark, f"{self.root}/postings")

    def find(self, field: str, term: str) -> DataFrame:
        """Find cards by exact match on ID or multiverse ID, or by substring of name or artist."""
        if field in KEY_FIELDS:
            return KeyedCards(self.spark, self._table(field)).lookup(term)
        if field in TEXT_FIELDS:
            return self.postings.search(field, term)
        raise ValueError(f"cards cannot be found by {field!r}")

    def suggest(self, field: str, term: str, k: int) -> DataFrame:
        """Return the first ``k`` names or artists containing the term, with a ``cards`` count."""
        if field not in TEXT_FIELDS:
            raise ValueError(f"there are no suggestions for {field!r}")
        return self.postings.suggest(field, term, k)

    def _table(self, field: str) -> str:
        return get_table_name(self.spark, f"{self.root}/by_{field}")
